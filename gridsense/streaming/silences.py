"""Devices that stop sending: silences of more than an hour in the live feed, reported before they end.

Arrivals within one clock hour are never an hour apart, so each device's first and last arrival per clock
hour are all that the job keeps.  They combine in any order, whatever the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import time_bucket
from gridsense.streaming.jobs import FOLD_EVERY, last_fold, read_batches, write_once
from gridsense.streaming.sources import run_until_drained

ARRIVALS_SCHEMA = "device_id string, hour long, first timestamp, last timestamp"


def arrivals_by_hour(rows: DataFrame) -> DataFrame:
    """First and last arrival per device and clock hour; rows have ``first`` and ``last`` already."""
    return rows.groupBy("device_id", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def current_arrivals(spark: SparkSession, dest: str, before: int = 1 << 62) -> DataFrame:
    """Arrivals of all batches before ``before``."""
    base, covered = last_fold(spark, dest, before)
    rows = read_batches(spark, dest, ARRIVALS_SCHEMA, before, covered)
    return arrivals_by_hour(rows.union(spark.read.schema(ARRIVALS_SCHEMA).parquet(base)) if base else rows)


def silences(arrivals: DataFrame, devices: DataFrame) -> DataFrame:
    """(device_id, silent_since, back_at) for each time that one of ``devices`` was silent for over an hour.

    ``back_at`` is NULL while the silence lasts; a device that never sent anything has both times NULL."""
    gap = F.expr("INTERVAL 1 HOUR")
    newest = arrivals.agg(F.max("last")).first()[0]
    order = Window.partitionBy("device_id").orderBy("hour")
    steps = devices.join(arrivals, "device_id", "left").select(
        "device_id", F.col("last").alias("silent_since"), F.lead("first").over(order).alias("back_at"))
    over = F.coalesce("back_at", F.lit(newest).cast("timestamp")) > F.col("silent_since") + gap
    return steps.where(F.col("silent_since").isNull() | over)


def follow_silences(stream: DataFrame, devices: DataFrame, workspace: str) -> DataFrame:
    """Keeps the silences of ``devices`` current with newly landed readings, and returns all of them.

    Each batch reports the silences that it brought to light under ``reports/batch=<n>``, those that still
    last included.  A later call with the same workspace goes on where this one ended."""
    spark, table = stream.sparkSession, f"{workspace}/arrivals"

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        arrived = F.col("ingest_time")
        write_once(arrivals_by_hour(batch.select("device_id", time_bucket("ingest_time", 3600).alias("hour"),
                                                 arrived.alias("first"), arrived.alias("last"))), f"{table}/batch={number}")
        known = silences(current_arrivals(session, table, number), devices)
        found = silences(current_arrivals(session, table, number + 1), devices).where("silent_since IS NOT NULL")
        write_once(found.join(known, ["device_id", "silent_since"], "left_anti"), f"{workspace}/reports/batch={number}")
        if number % FOLD_EVERY == FOLD_EVERY - 1:
            write_once(current_arrivals(session, table, number + 1), f"{table}/folded={number}")

    run_until_drained(stream.writeStream.foreachBatch(take), f"{workspace}/_checkpoint")
    return silences(current_arrivals(spark, table), devices)
