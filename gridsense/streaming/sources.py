"""Streaming sources and the helpers that run a query until its input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gridsense.schemas import CURRENT_READINGS_SCHEMA
from gridsense.sources.storage import _fs_path


def _watch_path(spark: SparkSession, path: str) -> str:
    """A folder is watched as is; a single file is watched through a one-file glob."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_parquet(spark: SparkSession, path: str, schema: StructType = CURRENT_READINGS_SCHEMA,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the Parquet files landing at ``path`` (a folder, glob or single file).

    The schema is declared, as a file source requires; each file is read exactly once across
    restarts because the checkpoint records the files already taken."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_watch_path(spark, path))


def stream_csv(spark: SparkSession, path: str, schema: StructType = CURRENT_READINGS_SCHEMA,
               header: bool = True, max_files_per_trigger: int | None = None,
               multi_line: bool = False) -> DataFrame:
    """Streams CSV files landing in a folder, with a declared schema and header lines skipped."""
    reader = (spark.readStream.schema(schema).option("header", header).option("multiLine", multi_line)
              .option("escape", '"').option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def run_until_drained(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Starts ``writer`` with an available-now trigger: it processes everything that has landed,
    in as many micro-batches as the source limits allow, records progress in ``checkpoint`` and
    stops.  A later call with the same checkpoint resumes where this one ended."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stream_table(spark: SparkSession, path: str, view: str,
                 schema: StructType = CURRENT_READINGS_SCHEMA) -> DataFrame:
    """Streams an append-only Parquet table and registers it as a temporary view, so streaming
    queries can be written in SQL (``spark.sql("SELECT ... FROM <view> GROUP BY ...")``)."""
    stream = stream_parquet(spark, path, schema)
    stream.createOrReplaceTempView(view)
    return stream
