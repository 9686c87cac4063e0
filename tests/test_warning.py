"""Early warning of faults: labels, calibration, and blindness to what comes later."""

import os
import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from gridsense.ml.warning import AHEAD, MEASURES, SIGNS, WarningModel, fit_warning, with_device_odds
from gridsense.operators.sequence import nearest_times
from gridsense.plans import ml
from gridsense.sources.tables import read_table
from tests.compare import duck

FAULT_AHEAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE device_id IS NOT NULL AND reading_time IS NOT NULL),
n AS (SELECT r.id, r.reading_time, coalesce(f.reading_time - r.reading_time <= INTERVAL 1 HOUR, false) AS ahead
      FROM r ASOF LEFT JOIN (SELECT * FROM r WHERE upper(trim(device_operational_status)) = 'FAULT') f
        ON r.device_id = f.device_id AND r.reading_time < f.reading_time
      WHERE r.reading_time <= (SELECT max(reading_time) FROM readings) - INTERVAL 1 HOUR)
SELECT id, ahead FROM (SELECT *, row_number() OVER (ORDER BY reading_time, id) AS n, count(*) OVER () AS total FROM n)
WHERE n > 0.75 * total ORDER BY id
"""


def test_nearest_times_equal_a_search(spark):
    # Made-up rows: many share a time, and buckets of ten seconds cut each device's series often.
    rng = random.Random(3)
    rows = [(i, rng.choice("AB"), rng.randint(0, 60), rng.random() < 0.2) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, key string, second int, hit boolean")
    timed = nearest_times(df.withColumn("time", F.timestamp_seconds("second")), "key", "time", "id", F.col("hit"),
                          "before", "after", bucket_seconds=10)
    got = {r["id"]: (r["b"], r["a"]) for r in timed.select(
        "id", F.unix_seconds("before").alias("b"), F.unix_seconds("after").alias("a")).collect()}
    for i, key, second, _ in rows:
        hits = [s for _, k, s, hit in rows if hit and k == key]
        assert got[i] == (max((s for s in hits if s < second), default=None), min((s for s in hits if s > second), default=None))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labels_and_calibration(spark, data_root, tmp_path, folder):
    tables_dir = os.path.join(data_root, folder)
    got = ml.fault_early_warning(spark, tables_dir, str(tmp_path / "job")).toPandas().sort_values("id")
    want = duck(tables_dir, FAULT_AHEAD_SQL)
    assert got["id"].tolist() == want["id"].tolist() and got["fault_ahead"].tolist() == want["ahead"].tolist()
    assert got["probability"].between(0, 1).all()
    # Better than giving every reading the same probability, even the one that fits these rows best.
    assert np.mean((got["probability"] - got["fault_ahead"]) ** 2) < np.var(got["fault_ahead"])
    rows = spark.read.parquet(str(tmp_path / "job" / "parts")).where("split = 'test'")
    again = WarningModel.load(spark, str(tmp_path / "job" / "model")).probabilities(rows).toPandas().sort_values("id")
    assert np.allclose(again["probability"], got["probability"])


def test_later_values_do_not_matter(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    before = ml.fault_early_warning(spark, source).toPandas()
    change = F.col("reading_time") > F.lit("2025-03-26 12:00:00").cast("timestamp")
    altered = read_table(spark, source, "readings").withColumns({
        "reading_1": F.when(change, 5.0).otherwise(F.col("reading_1")),
        "device_operational_status": F.when(change, "FAULT").otherwise(F.col("device_operational_status"))})
    altered.write.parquet(str(tmp_path / "readings.parquet"))
    after = ml.fault_early_warning(spark, str(tmp_path)).toPandas()
    times = read_table(spark, source, "readings").where(~change).select("id").distinct().toPandas()
    both = before.merge(after, on="id").merge(times, on="id")
    assert len(both) > 1000
    assert np.allclose(both["probability_x"], both["probability_y"], atol=1e-9)
    assert (both["fault_ahead_x"] != both["fault_ahead_y"]).any()


def test_scoring_is_a_plain_formula(spark):
    # Made-up rows; every seventh lacks its first value.
    i = F.col("id")
    rows = spark.range(500).select(
        "id", (i % 5).cast("string").alias("device_id"), (i % 3 == 0).alias(AHEAD),
        *[F.when(i % 7 != n, (i * (n + 3) % 11).cast("double")).alias(m) for n, m in enumerate(MEASURES)],
        (i % 4 == 0).cast("double").alias(SIGNS[0]), (1 / (1 + i % 6)).alias(SIGNS[1]))
    model = fit_warning(rows)
    scored = model.probabilities(rows)
    assert "UDF" not in scored._jdf.queryExecution().optimizedPlan().toString()
    usual, regression = model.regression.stages[0].surrogateDF.first(), model.regression.stages[2]
    want = {r["id"]: regression.predictProbability(Vectors.dense(
        [usual[m] if r[m] is None else r[m] for m in MEASURES] + [r[s] for s in SIGNS]))[1]
        for r in with_device_odds(rows, model.devices, model.average).collect()}
    assert {r["id"]: r["probability"] for r in scored.collect()} == pytest.approx(want)
