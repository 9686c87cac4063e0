"""Live features: each reading's window means from what had arrived by then, appended as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.operators.arrival import SUMS, add_sums, features_on_arrival, window_sums
from gridsense.sources.storage import committed_subfolders
from gridsense.streaming.jobs import FOLD_EVERY, add_first_deliveries, folder_number, last_fold, read_batches, write_once
from gridsense.streaming.sources import run_until_drained

FEATURES_SCHEMA = ("id long, ingest_time timestamp, mean_5m_reading_1 double, mean_5m_reading_2 double, "
                   "mean_5m_reading_3 double")
SUMS_SCHEMA = "device_id string, window long, " + ", ".join(
    f"{c} {'long' if c.startswith('n_') else 'double'}" for c in SUMS)

def known_windows(spark: SparkSession, dest: str, before: int) -> DataFrame:
    """Sums per device and window of all readings taken up by batches before ``before``."""
    base, covered = last_fold(spark, dest, before)
    sums = read_batches(spark, dest, SUMS_SCHEMA, before, covered)
    return add_sums(sums.union(spark.read.schema(SUMS_SCHEMA).parquet(base)) if base else sums)


def keep_sums(new: DataFrame, dest: str, number: int) -> None:
    """Stores the window sums of a batch, and now and then folds all so far into one table."""
    write_once(new, f"{dest}/batch={number}")
    if number % FOLD_EVERY == FOLD_EVERY - 1:
        write_once(known_windows(new.sparkSession, dest, number + 1), f"{dest}/folded={number}")


def _waiting(spark: SparkSession, dest: str, schema, before: int) -> DataFrame:
    """Readings of the newest instant, which the last batch before ``before`` left open."""
    folders = [p for p in committed_subfolders(spark, dest, "batch=") if folder_number(p) < before]
    return (spark.read.schema(schema).parquet(max(folders, key=folder_number)) if folders
            else spark.createDataFrame([], schema))


def follow_features(stream: DataFrame, workspace: str) -> DataFrame:
    """Appends the features of newly landed readings to a table keyed by id, and returns the table.

    Only the first delivery of an id counts.  Files land in order of ingest time, but a file may end
    amid readings of one instant, so readings of the newest instant wait for the next batch; the returned
    table has them too.  Rows once appended never change, and a later call with the same workspace goes
    on where this one ended.  Every step of a batch is written once, so a repeated batch adds nothing.
    """
    spark, schema = stream.sparkSession, stream.schema
    arrivals, waiting, sums, features = (f"{workspace}/{name}" for name in ("arrivals", "waiting", "windows", "features"))

    def take(batch: DataFrame, number: int) -> None:
        new = add_first_deliveries(batch, number, arrivals).union(_waiting(batch.sparkSession, waiting, schema, number))
        newest = new.select("ingest_time").union(batch.select("ingest_time")).agg(F.max("ingest_time")).first()[0]
        ready = new.where(F.col("ingest_time") < F.lit(newest))
        write_once(features_on_arrival(ready, known_windows(batch.sparkSession, sums, number)), f"{features}/batch={number}")
        write_once(new.where(F.col("ingest_time") == F.lit(newest)), f"{waiting}/batch={number}")
        keep_sums(window_sums(ready), sums, number)

    run_until_drained(stream.writeStream.foreachBatch(take), f"{workspace}/_checkpoint")
    end = 1 << 62
    open_rows = features_on_arrival(_waiting(spark, waiting, schema, end), known_windows(spark, sums, end))
    return read_batches(spark, features, FEATURES_SCHEMA).union(open_rows)
