"""Boosted trees against a plain search for the best splits, and their passes over the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsense.ml import boosting
from gridsense.ml import lifecycle as lc


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up readings; four statuses that depend on both numbers.
    i = F.col("id")
    return spark.range(3000).select(
        "id", (i % 19).cast("double").alias("reading_1"), (i % 23).cast("double").alias("reading_2"),
        F.lit("A").alias("device_type"), F.element_at(F.array(*[F.lit(s) for s in ("FAULT", "NOMINAL", "OVERLOAD", "STANDBY")]), (
            1 + (i % 19 > 12).cast("int") + 2 * (i % 23 > 15).cast("int"))).alias("device_operational_status"))


def test_stumps_are_the_best_splits(rows):
    model = lc.fit_model(rows, "boosted_trees", {"n_estimators": 4}, ["reading_1", "reading_2"])
    data = rows.toPandas()
    x = data[["reading_1", "reading_2"]].to_numpy()
    for status, trees in zip(model.classes, model.trees):
        target = np.where(data["device_operational_status"] == status, 1.0, -1.0)
        margin, residual = np.zeros(len(x)), target
        for weight, tree in trees:
            splits = [(sum(((residual[s] - residual[s].mean()) ** 2).sum() for s in (x[:, f] <= v, x[:, f] > v)), f, v)
                      for f in (0, 1) for v in np.unique(x[:, f])[:-1]]
            left = x[:, tree["feature"]] <= tree["threshold"]
            rest = sum(((residual[s] - residual[s].mean()) ** 2).sum() for s in (left, ~left))
            assert rest == pytest.approx(min(splits)[0])
            assert (tree["left"]["value"], tree["right"]["value"]) == pytest.approx((residual[left].mean(), residual[~left].mean()))
            margin += weight * np.where(left, residual[left].mean(), residual[~left].mean())
            residual = 4 * target / (1 + np.exp(2 * target * margin))


def test_all_classes_and_settings_share_their_passes(rows, monkeypatch):
    passes = []
    plain = boosting._place_sums
    monkeypatch.setattr(boosting, "_place_sums", lambda *args: passes.append(1) or plain(*args))
    settings = [{"n_estimators": 3, "max_depth": 2}, {"n_estimators": 2, "max_depth": 1}, {"n_estimators": 1, "gamma": 0.5}]
    models = lc.fit_trees(rows, settings, ["reading_1", "reading_2"])
    assert len(passes) == 3 * 2
    alone = [lc.fit_model(rows, "boosted_trees", s, ["reading_1", "reading_2"]) for s in settings]
    assert [m.trees for m in models] == [m.trees for m in alone]


def test_cuts_part_all_rows_evenly(spark):
    # Made-up numbers; the second is a 1 in a thousand.
    rows = spark.range(0, 50_000, 1, 7).select(F.array(F.rand(1), (F.col("id") % 1000 == 0).cast("double")).alias("inputs"))
    even, rare = boosting.cut_points(rows, {"inputs": 2})
    assert len(even) == boosting.PLACES - 1 and rare[0] == 0.0
    assert np.allclose(even, np.arange(len(even)) / len(even), atol=0.01)


def test_device_shares_join_without_a_shuffle(spark, tmp_path):
    # Made-up rows of 50 devices.
    i = F.col("id")
    spark.range(2000).select("id", (i % 50).cast("string").alias("device_id"), (i % 7).cast("double").alias("reading_1"),
                             F.when(i % 3 == 0, "FAULT").otherwise("NOMINAL").alias("device_operational_status")) \
        .write.parquet(str(tmp_path / "rows"))
    vectors = lc.encode_training_rows(spark.read.parquet(str(tmp_path / "rows")), ["reading_1", "device_id"])
    plan = vectors.rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_single_splits_add_up_like_other_trees():
    rng = np.random.default_rng(5)
    places = list(rng.integers(0, boosting.PLACES, (2, 100), dtype=np.uint8))
    trees = [{"leaf": False, "feature": n % 2, "place": 20 * n + 9, "left": {"leaf": True, "value": 0.3 * n - 1},
              "right": {"leaf": True, "value": 0.5}} for n in range(5)]
    margin = sum((boosting.LEARNING_RATE if n else 1.0) * np.where(places[n % 2] <= 20 * n + 9, 0.3 * n - 1, 0.5) for n in range(5))
    target = np.where(np.arange(100) % 3 == 0, 1.0, -1.0)
    assert np.allclose(boosting._residuals(target > 0, trees, places), 4 * target / (1 + np.exp(2 * target * margin)))


def test_blocks_are_spread_over_tasks(rows, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 1000)
    assert lc.encode_training_rows(rows.coalesce(1), ["reading_1", "reading_2"]).rows.rdd.getNumPartitions() == 3


def test_deep_trees_leave_the_gradient():
    rng = np.random.default_rng(6)
    places = list(rng.integers(0, boosting.PLACES, (2, 100), dtype=np.uint8))
    leaves = [{"leaf": True, "value": v} for v in (0.4, -0.3, 0.9)]
    tree = {"leaf": False, "feature": 0, "place": 60, "left": leaves[0],
            "right": {"leaf": False, "feature": 1, "place": 30, "left": leaves[1], "right": leaves[2]}}
    margin = np.where(places[0] <= 60, 0.4, np.where(places[1] <= 30, -0.3, 0.9)) * (1 + boosting.LEARNING_RATE)
    target = np.where(np.arange(100) % 3 == 0, 1.0, -1.0)
    assert np.allclose(boosting._residuals(target > 0, [tree, tree], places), 4 * target / (1 + np.exp(2 * target * margin)))
