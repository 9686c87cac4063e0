"""Classifiers with more device ids than any dense encoding could hold, and ridge against the plain formula."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsense.ml import lifecycle as lc

FEATURES = ["reading_1", "device_type", "device_id"]


def readings(spark, rows: int, devices: int):
    """Readings made up for the test: device 0 sends a third of them, the others share the rest."""
    i = F.col("id")
    return spark.range(rows).select(
        "id", (i % 17).cast("double").alias("reading_1"), F.when(i % 2 == 0, "A").otherwise("B").alias("device_type"),
        F.when(i % 3 == 0, "device-0").otherwise(F.concat(F.lit("device-"), i % devices)).alias("device_id"),
        F.when((i % 17 > 11) | (i % devices == 1), "FAULT").otherwise("NOMINAL").alias("device_operational_status"))


@pytest.mark.parametrize("kind,params", [("ridge", {"min_value_rows": 1}), ("boosted_trees", {"n_estimators": 3})])
def test_150000_device_ids(spark, tmp_path, kind, params):
    rows = readings(spark, 450_000, 225_000)
    assert rows.select("device_id").distinct().count() > 150_000
    model = lc.fit_model(rows, kind, params, FEATURES)
    model.save(spark, str(tmp_path / "saved"))
    scored = lc.predict(lc.StatusModel.load(spark, str(tmp_path / "saved")), rows,
                        ["id", F.col("device_operational_status").alias("label")])
    right, total = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("int")), F.count("prediction")).first()
    assert total == 450_000 and right > 0.9
    assert model.spec.size < 600


def test_trees_learn_from_equally_busy_devices(spark):
    # Each of 2,000 devices has 0.05% of the rows, and nothing else tells the statuses apart.
    i = F.col("id")
    rows = spark.range(60_000).select(
        "id", F.rand(1).alias("reading_1"), F.lit("A").alias("device_type"),
        F.concat(F.lit("device-"), i % 2000).alias("device_id"),
        F.element_at(F.array(F.lit("FAULT"), F.lit("NOMINAL"), F.lit("STANDBY")),
                     (F.xxhash64(i % 2000) % 3 + 3).cast("int") % 3 + 1).alias("device_operational_status"))
    model = lc.fit_model(rows.where("id < 40000"), "boosted_trees", {"n_estimators": 5}, FEATURES)
    scored = lc.predict(model, rows.where("id >= 40000"), [F.col("device_operational_status").alias("label")])
    assert scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("fit_intercept,normalize", [(True, False), (False, False), (True, True)])
def test_ridge_equals_the_dense_solution(spark, fit_intercept, normalize):
    rows = readings(spark, 600, 23).withColumn("device_id", F.when(F.col("id") % 50 != 0, F.col("device_id")))
    model = lc.fit_model(rows, "ridge", {"alpha": 2.0, "fit_intercept": fit_intercept, "normalize": normalize,
                                          "min_value_rows": 1},
                         FEATURES)
    data = rows.toPandas()
    devices = sorted(data["device_id"].dropna().unique())
    x = np.column_stack([data["reading_1"], data["device_type"] == "A", data["device_type"] == "B",
                         *[data["device_id"] == d for d in devices]]).astype(float)
    t = np.where(data["device_operational_status"] == "FAULT", 1.0, -1.0)
    means = x.mean(axis=0) if fit_intercept else np.zeros(x.shape[1])
    centred = x - means
    penalty = 2.0 * ((centred ** 2).sum(axis=0) if normalize else np.ones(x.shape[1]))
    target = t - t.mean() if fit_intercept else t
    weights = np.linalg.solve(centred.T @ centred + np.diag(penalty), centred.T @ target)
    assert np.allclose(model.weights[0], weights[:3], atol=1e-6)
    own = {r.value: r.value_weights[0] for r in model.value_weights.collect()}
    assert np.allclose([own[d] for d in devices], weights[3:], atol=1e-6)
    if fit_intercept:
        assert model.intercepts[0] == pytest.approx(t.mean() - means @ weights, abs=1e-6)
