"""Early warning: the probability, at each reading, that its device reports a fault within the next hour.

A logistic regression on what is known at the reading: its values, its status, how long ago the device's
last fault was, and how often the device was about to fail in the training rows.  Nothing that comes after a
reading has a part in its probability.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import is_fault, valid_reading
from gridsense.operators.sequence import nearest_times
from gridsense.schemas import READING_COLS

HOUR = 3600
AHEAD = "fault_ahead"
MEASURES = [f"measure_{i}" for i in range(len(READING_COLS))]
SIGNS = ["faulty_now", "fault_recency", "device_odds"]
# A device's share of rows before a fault is mixed with that of as many average rows.
AVERAGE_ROWS = 20


def _seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def warning_rows(readings: DataFrame) -> DataFrame:
    """(id, device_id, reading_time, fault_ahead, inputs of the model) per reading with a device and a time.

    ``fault_ahead``: the device has a FAULT later than this reading, by at most one hour."""
    placed = readings.where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
    timed = nearest_times(placed, "device_id", "reading_time", "id", is_fault(), "last_fault", "next_fault")
    return timed.select(
        "id", "device_id", "reading_time",
        F.coalesce(_seconds("next_fault", "reading_time") <= HOUR, F.lit(False)).alias(AHEAD),
        *[F.when(valid_reading(c), F.col(c)).alias(m) for m, c in zip(MEASURES, READING_COLS)],
        is_fault().cast("double").alias("faulty_now"),
        # 1 right after a fault, 1/2 an hour later, 0 without one.
        F.coalesce(HOUR / (HOUR + _seconds("reading_time", "last_fault")), F.lit(0.0)).alias("fault_recency"))


@dataclass
class WarningModel:
    """A fitted model: the regression, and each device's log-odds of a fault ahead."""
    regression: PipelineModel
    devices: DataFrame
    average: float

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """(id, fault_ahead, probability) for each of ``rows``, as :func:`warning_rows` gives them.

        The regression is written out as a formula, so tasks need only its numbers, not the fitted object."""
        imputer, _, regression = self.regression.stages
        usual = imputer.surrogateDF.first()
        inputs = [F.coalesce(F.nanvl(m, F.lit(usual[m])), F.lit(usual[m])) for m in MEASURES] + [F.col(s) for s in SIGNS]
        margin = F.lit(float(regression.intercept))
        for weight, value in zip(regression.coefficients, inputs):
            margin += F.lit(float(weight)) * value
        return with_device_odds(rows, self.devices, self.average).select(
            "id", AHEAD, (1 / (1 + F.exp(-margin))).alias("probability"))

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.devices.withColumn("average", F.lit(self.average)).write.parquet(f"{path}/devices")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "WarningModel":
        devices = spark.read.parquet(f"{path}/devices")
        return WarningModel(PipelineModel.load(f"{path}/regression"), devices.drop("average"),
                            devices.agg(F.first("average")).first()[0])


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def with_device_odds(rows: DataFrame, devices: DataFrame, average: float) -> DataFrame:
    """Adds ``device_odds``; a device that ``devices`` lacks takes the ``average``."""
    return rows.join(devices, "device_id", "left").fillna({"device_odds": average})


def fit_warning(train: DataFrame) -> WarningModel:
    """Learns from rows of :func:`warning_rows`, which should be stored: the fit reads them many times."""
    hits, n = train.agg(F.count_if(AHEAD), F.count(F.lit(1))).first()
    if not n:
        raise ValueError("no readings to learn from")
    # One hit and one miss more than seen keep the share off 0 and 1.
    share = (hits + 1) / (n + 2)
    average = train.sparkSession.range(1).select(_log_odds(F.lit(share))).first()[0]
    smoothed = (F.count_if(AHEAD) + AVERAGE_ROWS * share) / (F.count(F.lit(1)) + AVERAGE_ROWS)
    devices = train.groupBy("device_id").agg(_log_odds(smoothed).alias("device_odds"))
    steps = [Imputer(inputCols=MEASURES, outputCols=[f"{m}_filled" for m in MEASURES]),
             VectorAssembler(inputCols=[f"{m}_filled" for m in MEASURES] + SIGNS, outputCol="features"),
             LogisticRegression(labelCol="label", regParam=1e-4)]
    rows = with_device_odds(train, devices, average).withColumn("label", F.col(AHEAD).cast("double"))
    return WarningModel(Pipeline(stages=steps).fit(rows), devices, average)
