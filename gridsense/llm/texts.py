"""How the text operators hand rows to Python tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the whole text as UTF-8 bytes; a null text is empty, other columns are left out."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def map_texts(docs: DataFrame, rows: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Applies a function to batches of (doc_id, text bytes) inside the tasks that read them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield rows(batch)

    return id_and_text(docs, id_col, text_col).mapInPandas(run, schema)


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id written as text, modulo the number of folds."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def fold_of(doc_id: int, folds: int) -> int:
    """The same fold inside a Python task."""
    return zlib.crc32(str(doc_id).encode()) % folds
