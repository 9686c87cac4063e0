"""Live scoring: predictions of every landed reading, appended as it arrives and put right by late ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsense.ml.lifecycle import LABEL, StatusModel
from gridsense.operators.arrival import SUMS, WINDOW_MICROS, recent_windows, window_sums
from gridsense.schemas import READING_COLS
from gridsense.functions.columns import epoch_micros
from gridsense.streaming.features import keep_sums, known_windows
from gridsense.streaming.jobs import add_first_deliveries, latest_by_batch, read_batches, write_once
from gridsense.streaming.sources import run_until_drained

PREDICTIONS_SCHEMA = "id long, prediction string"


def affected_windows(known: DataFrame, new: DataFrame) -> DataFrame:
    """(device_id, window, means) of the windows whose rows ``new`` window sums change or bring.

    A row's features are the means of the window before its own, so a change also reaches the next one.
    """
    first = new.agg(F.min("window")).first()[0]
    recent = recent_windows(known, first).join(
        new.select("device_id", "window", F.lit(True).alias("new")), ["device_id", "window"], "left")
    line = Window.partitionBy("device_id").orderBy("window")
    before = recent.select("device_id", "window", "new", F.lag(F.struct("new", *SUMS)).over(line).alias("before"))
    return before.where("new or before.new").select("device_id", "window", *[
        F.try_divide(F.col(f"before.sum_{c}"), F.col(f"before.n_{c}")).alias(f"mean_5m_{c}") for c in READING_COLS])


def follow_predictions(stream: DataFrame, model: StatusModel, workspace: str) -> DataFrame:
    """Scores newly landed readings and returns all deliveries with their status as sent and prediction.

    A batch scores the first deliveries it brings, and again those earlier ones whose features it
    changes; the latest prediction of an id counts.  So the result equals scoring the whole feed at once,
    however it was cut into batches.  Every step of a batch is written once, and a later call with the
    same workspace goes on where this one ended.
    """
    spark, schema = stream.sparkSession, stream.schema
    arrivals, sums, sent, predicted = (f"{workspace}/{name}" for name in ("arrivals", "windows", "sent", "predictions"))

    def take(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        write_once(batch.select("id", "ingest_time", F.col(LABEL).alias("label")), f"{sent}/batch={number}")
        new = window_sums(add_first_deliveries(batch, number, arrivals))
        keep_sums(new, sums, number)
        affected = affected_windows(known_windows(session, sums, number + 1), new)
        since = affected.agg(F.min("window")).first()[0]
        if since is None:
            return
        # The time filter reaches the files' statistics, so old arrivals are skipped.
        start = F.timestamp_micros(F.lit(since * WINDOW_MICROS))
        rows = read_batches(session, arrivals, schema, number + 1).where(F.col("reading_time") >= start)
        rows = rows.withColumn("window", F.floor(epoch_micros("reading_time") / WINDOW_MICROS))
        scored = model.with_weights(rows.join(affected, ["device_id", "window"])).select("id", F.when(
            F.col("mean_5m_reading_1").isNotNull(), model.prediction()).alias("prediction"))
        write_once(scored, f"{predicted}/batch={number}")

    run_until_drained(stream.writeStream.foreachBatch(take), f"{workspace}/_checkpoint")
    deliveries = read_batches(spark, sent, "id long, ingest_time timestamp, label string")
    latest = latest_by_batch(read_batches(spark, predicted, PREDICTIONS_SCHEMA, numbered=True), ["id"])
    return deliveries.join(latest.where("prediction is not null"), "id").select("id", "ingest_time", "label", "prediction")
