"""Curation of the live feed: each reading once, bad values repaired, corrupted rows left out, ids corrected.

A bad value is repaired from the readings before and after it, so a late arrival can change what an earlier
batch repaired.  Each batch therefore curates its new readings and those next to them again.  To find these
without reading everything, the job notes in which hours each device has readings; the neighbours of a new
reading lie in its own hour or in the nearest hours on either side that have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import any_sentinel, corrected_device_id
from gridsense.operators.changes import delete_where
from gridsense.operators.repair import midpoints, repair_pass
from gridsense.operators.sequence import series_bucket, with_neighbours
from gridsense.schemas import LABEL, READING_COLS, READINGS_COLUMNS, READINGS_SCHEMA
from gridsense.streaming.jobs import FOLD_EVERY, add_first_deliveries, merged_updates, read_batches, write_once
from gridsense.streaming.sources import run_until_drained

HOUR = 3600
HOURS_SCHEMA = "series string, hour long"
# Buckets of readings without a time are ranges of ids, numbered below all hours.
FIRST_HOUR = -(2 ** 61)


def _with_hour(rows: DataFrame) -> DataFrame:
    """Adds the reading's series (one per device, one for readings without) and its hour in it."""
    series = F.coalesce(F.concat(F.lit("="), "device_id"), F.lit(""))
    return rows.withColumns({"series": series, "hour": series_bucket("reading_time", "id", HOUR)})


def _hours(rows: DataFrame) -> DataFrame:
    return _with_hour(rows).select("series", "hour").distinct()


def clean_rows(repaired: DataFrame) -> DataFrame:
    """Leaves out corrupted rows and corrects mistyped device ids."""
    return (delete_where(repaired, F.col(LABEL) == "CORRUPTED")
            .withColumn("device_id", corrected_device_id()).select(*READINGS_COLUMNS))


def hours_around(occupied: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``touched`` hours, and the two occupied ones before and after each.

    The nearest one holds a neighbour of a new reading, the next one that neighbour's own neighbour."""
    near = Window.partitionBy("series").orderBy("hour").rowsBetween(-2, 2)
    own = occupied.join(touched.select("series").distinct(), "series", "left_semi").distinct()
    marked = own.join(touched.withColumn("touched", F.lit(True)), ["series", "hour"], "left")
    return marked.withColumn("near", F.max("touched").over(near)).where("near").select("series", "hour")


def _within(hours: DataFrame) -> Column:
    """Condition on the reading time that the files' statistics can answer: between the first and last hour."""
    first, last = hours.where(F.col("hour") > FIRST_HOUR).agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        return F.col("reading_time").isNull()
    start, end = (F.timestamp_seconds(F.lit(h * HOUR)) for h in (first, last + 1))
    return F.col("reading_time").isNull() | ((F.col("reading_time") >= start) & (F.col("reading_time") < end))


def curated_changes(rows: DataFrame) -> DataFrame:
    """Curated live rows that are new or next to a new one.

    ``rows`` has ``live`` and ``new`` beside the readings; history rows only serve as neighbours."""
    line = with_neighbours(rows, "device_id", "reading_time", "id", [*READING_COLS, "new"])
    beside_new = F.coalesce(F.col("_prev.new"), F.lit(False)) | F.coalesce(F.col("_next.new"), F.lit(False))
    bad, middle = any_sentinel(), midpoints(READING_COLS)
    changed = line.where(F.col("live") & (F.col("new") | (bad & beside_new)))
    return clean_rows(changed.select(*[F.when(bad, middle[c]).otherwise(F.col(c)).alias(c) if c in READING_COLS
                                       else F.col(c) for c in READINGS_COLUMNS]))


def follow_curation(stream: DataFrame, history: DataFrame, workspace: str) -> DataFrame:
    """Adds newly landed readings to silver, and returns the curated live rows.

    ``history`` holds the readings before the feed, as they were before repair; it is stored at the first
    call.  Only the first delivery of an id counts.  A later call with the same workspace goes on where this
    one ended; :func:`read_silver` gives history and live rows together."""
    spark = stream.sparkSession
    before, arrivals, live = f"{workspace}/history", f"{workspace}/arrivals", f"{workspace}/silver_live"
    # In order of time, so that a batch reads only the files of its hours.
    write_once(history.select(*READINGS_COLUMNS).repartitionByRange("reading_time", "id")
               .sortWithinPartitions("reading_time"), before)
    stored = spark.read.schema(READINGS_SCHEMA).parquet(before)
    write_once(_hours(stored), f"{workspace}/history_hours")
    write_once(clean_rows(repair_pass(stored)), f"{workspace}/silver_history")

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        new = add_first_deliveries(batch, number, arrivals)
        write_once(_hours(new), f"{workspace}/hours/batch={number}")
        occupied = read_batches(session, f"{workspace}/hours", HOURS_SCHEMA, number + 1).union(
            session.read.schema(HOURS_SCHEMA).parquet(f"{workspace}/history_hours"))
        touched = session.read.schema(HOURS_SCHEMA).parquet(f"{workspace}/hours/batch={number}")
        write_once(hours_around(occupied, touched), f"{workspace}/around/batch={number}")
        around = session.read.schema(HOURS_SCHEMA).parquet(f"{workspace}/around/batch={number}")

        def part(rows: DataFrame, is_live: bool, is_new: bool) -> DataFrame:
            return rows.select(*READINGS_COLUMNS, F.lit(is_live).alias("live"), F.lit(is_new).alias("new"))

        rows = (part(session.read.schema(READINGS_SCHEMA).parquet(before), False, False)
                .union(part(read_batches(session, arrivals, stream.schema, number), True, False))
                .union(part(new, True, True)).where(_within(around)))
        write_once(curated_changes(_with_hour(rows).join(around, ["series", "hour"], "left_semi")),
                   f"{live}/batch={number}")
        if number % FOLD_EVERY == FOLD_EVERY - 1:
            write_once(merged_updates(session, live, READINGS_SCHEMA, ["id"], number + 1), f"{live}/folded={number}")

    run_until_drained(stream.writeStream.foreachBatch(take), f"{workspace}/_checkpoint")
    return merged_updates(spark, live, READINGS_SCHEMA, ["id"])


def read_silver(spark: SparkSession, workspace: str) -> DataFrame:
    """Silver as :func:`follow_curation` keeps it: the curated history and the latest state of each live row."""
    past = spark.read.schema(READINGS_SCHEMA).parquet(f"{workspace}/silver_history")
    return past.union(merged_updates(spark, f"{workspace}/silver_live", READINGS_SCHEMA, ["id"]))
