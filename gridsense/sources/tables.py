"""Reading the input tables and writing result tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from gridsense.schemas import READINGS_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


def pin_utc(spark: SparkSession) -> None:
    """Times in these tables are UTC and reports cut them into UTC dates and hours, so jobs run
    with the session time zone set to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one stored table; filters and projections applied later reach the Parquet scan."""
    pin_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def read_declared(spark: SparkSession, path: str, schema: StructType = READINGS_SCHEMA) -> DataFrame:
    """Reads Parquet with a declared schema instead of trusting the file footer.

    Columns are matched by name and cast to the declared types, so a file written with a
    narrower integer type or extra columns still yields exactly the declared table.
    """
    df = spark.read.parquet(path)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Materialises ``df`` at ``path`` and returns a DataFrame over the written files.

    Reading back cuts the lineage: later steps restart from shared storage, not from the plan,
    which keeps plans small and lets a lost executor's work be recovered from files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Reads comma-separated text with a header line, inferring column types.

    Quoted fields may hold the separator and quotes; empty fields read as NULL.  Set
    ``multi_line`` when quoted fields contain line breaks (each file is then read by one task,
    so large inputs should come as many files).
    Inference costs an extra pass over the files, so prefer :func:`read_csv_declared` for
    recurring loads.  Inferred integer columns are widened to 64 bits, so an id column does not
    change type as its values grow past 2^31.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("sep", sep).option("multiLine", multi_line).option("escape", '"')
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
          .csv(path))
    return df.select([df[f.name].cast(T.LongType()).alias(f.name)
                      if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)) else df[f.name]
                      for f in df.schema.fields])


def read_csv_declared(spark: SparkSession, path: str, schema: StructType,
                      header: bool = True, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Reads comma-separated text with a declared schema (no inference pass)."""
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("multiLine", multi_line).option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .csv(path))


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as CSV with a header, ISO times with zone, NULL as an empty field; text keeps
    its leading and trailing white space."""
    writer = (df.write.mode("errorifexists").option("header", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Registers ``df`` as temporary view ``view`` and runs ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
