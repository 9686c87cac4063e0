"""Sustained faults of the live feed: runs of abnormal readings, kept current as readings arrive.

A late reading can extend, join or split runs.  Runs that end before a device's earliest new reading, with
a normal one in between, cannot change; the device's later runs are found again from its readings.  The
table is the runs of each batch, less those that a later batch replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import is_abnormal
from gridsense.operators.sequence import running_count, with_neighbours
from gridsense.streaming.jobs import FOLD_EVERY, add_first_deliveries, last_fold, read_batches, write_once
from gridsense.streaming.sources import run_until_drained

# A run's key is the time and id of its first reading; ``after`` is that of the reading that ended it.
PLACE = "struct<reading_time:timestamp,id:bigint>"
RUNS_SCHEMA = f"device_id string, first {PLACE}, last {PLACE}, length long, after {PLACE}"
REPLACED_SCHEMA = f"device_id string, since {PLACE}"


def abnormal_runs(readings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive abnormal readings of each device, by time and id (RUNS_SCHEMA).

    Works per device and stretch of time, so no task holds a whole device."""
    place = F.struct("reading_time", "id")
    rows = readings.select("device_id", "reading_time", "id", is_abnormal().alias("abnormal"), place.alias("place"))
    line = with_neighbours(rows, "device_id", "reading_time", "id", ["abnormal", "place"], keep_parts=True)
    begins = F.col("abnormal") & ~F.coalesce(F.col("_prev.abnormal"), F.lit(False))
    ends = ~F.coalesce(F.col("_next.abnormal"), F.lit(False))
    return (running_count(line, begins, "reading_time", "id", "run").where("abnormal").groupBy("device_id", "run")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("length"),
                 F.max(F.when(ends, F.col("_next.place"))).alias("after")).drop("run"))


def current_runs(spark: SparkSession, dest: str, before: int) -> DataFrame:
    """The runs after all batches before ``before``."""
    base, start = last_fold(spark, dest, before)
    runs = read_batches(spark, f"{dest}/runs", RUNS_SCHEMA, before, start, numbered=True)
    if base:
        runs = runs.union(spark.read.schema(RUNS_SCHEMA).parquet(base).withColumn("batch", F.lit(start).cast("long")))
    replaced = read_batches(spark, f"{dest}/replaced", REPLACED_SCHEMA, before, start, numbered=True).select(
        F.col("device_id").alias("device"), "since", F.col("batch").alias("by"))
    gone = (F.col("device_id") == F.col("device")) & (F.col("by") > F.col("batch")) & (F.col("first") >= F.col("since"))
    return runs.join(replaced, gone, "left_anti").drop("batch")


def first_change(runs: DataFrame, new: DataFrame) -> DataFrame:
    """(device_id, since): from where on each device's runs can change by the ``new`` readings.

    That is its earliest new reading, or the start of the run before if no normal reading parts them."""
    earliest = new.groupBy("device_id").agg(F.min(F.struct("reading_time", "id")).alias("new"))
    before = (runs.join(earliest, "device_id").where("first <= new").groupBy("device_id")
              .agg(F.max(F.struct("first", "after")).alias("run")))
    parted = F.coalesce(F.col("run.after") < F.col("new"), F.lit(False))
    return earliest.join(before, "device_id", "left").select(
        "device_id", F.when(parted, F.col("new")).otherwise(F.coalesce("run.first", "new")).alias("since"))


def follow_outages(stream: DataFrame, workspace: str) -> DataFrame:
    """Keeps the table of runs current with newly landed readings, and returns it.

    Only the first delivery of an id counts; readings without device or time are left out.  Every step of a
    batch is written once, and a later call with the same workspace goes on where this one ended.
    """
    spark, schema = stream.sparkSession, stream.schema
    arrivals, table = f"{workspace}/arrivals", f"{workspace}/table"

    def placed(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        new = placed(add_first_deliveries(batch, number, arrivals))
        write_once(first_change(current_runs(session, table, number), new), f"{table}/replaced/batch={number}")
        since = session.read.schema(REPLACED_SCHEMA).parquet(f"{table}/replaced/batch={number}")
        start = since.agg(F.min("since.reading_time")).first()[0]
        if start is not None:
            # The time filter reaches the files' statistics, so old arrivals are skipped.
            rows = placed(read_batches(session, arrivals, schema, number + 1)).where(F.col("reading_time") >= F.lit(start))
            changed = rows.join(since, "device_id").where(F.struct("reading_time", "id") >= F.col("since"))
            write_once(abnormal_runs(changed), f"{table}/runs/batch={number}")
        if number % FOLD_EVERY == FOLD_EVERY - 1:
            write_once(current_runs(session, table, number + 1), f"{table}/folded={number}")

    run_until_drained(stream.writeStream.foreachBatch(take), f"{workspace}/_checkpoint")
    return current_runs(spark, table, 1 << 62).select(
        "device_id", F.col("first.id").alias("start_id"), F.col("first.reading_time").alias("start_time"),
        F.col("last.reading_time").alias("end_time"), "length")
