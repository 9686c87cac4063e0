"""Hand-worked cases on tiny frames built here, plus brute-force checks of the skew-safe
operators against the plain single-window forms."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridsense.ml.features import chronological_cutoff
from gridsense.operators import changes, metrics, windows
from gridsense.operators import sequence
from gridsense.operators.repair import interpolate_sentinels, lag_lead, repair
from gridsense.schemas import READINGS_SCHEMA
from gridsense.streaming.jobs import sliding_agg

S = 999.99
T0 = dt.datetime(2025, 3, 2, 0, 0, 0)


def readings(spark, rows):
    """rows: (id, minutes after T0 or None, device, status, r1, r2, r3)"""
    data = [(i, None if m is None else T0 + dt.timedelta(minutes=m), "TRANSFORMER", d, st, a, b, c)
            for i, m, d, st, a, b, c in rows]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def values(df, col="reading_1"):
    return [r[col] for r in df.orderBy("id").collect()]


def test_interior_and_edge_repair(spark):
    df = readings(spark, [(1, 0, "A", "N", 10.0, 1.0, 1.0), (2, 1, "A", "N", S, 7.0, 1.0),
                          (3, 2, "A", "N", 30.0, 3.0, 1.0), (4, 0, "B", "N", S, 1.0, 1.0),
                          (5, 1, "B", "N", 30.0, 1.0, 1.0)])
    fixed = repair(df, interpolate_sentinels(df, bucket_seconds=60))
    assert values(fixed) == [10.0, 20.0, 30.0, 15.0, 30.0]
    assert values(fixed, "reading_2") == [1.0, 2.0, 3.0, 0.5, 1.0]


def test_adjacent_sentinels(spark):
    df = readings(spark, [(1, 0, "A", "N", 10.0, 1.0, 1.0), (2, 1, "A", "N", S, 1.0, 1.0),
                          (3, 2, "A", "N", S, 1.0, 1.0), (4, 3, "A", "N", 30.0, 1.0, 1.0)])
    fixed = repair(df, interpolate_sentinels(df))
    assert values(fixed) == pytest.approx([10.0, 504.995, 514.995, 30.0])


def test_null_neighbour_gives_null_and_null_time_sorts_first(spark):
    df = readings(spark, [(1, None, "A", "N", 4.0, 1.0, 1.0), (2, 0, "A", "N", S, 1.0, 1.0),
                          (3, 1, "A", "N", None, 1.0, 1.0)])
    out = interpolate_sentinels(df, bucket_seconds=1).collect()
    assert len(out) == 1 and out[0]["reading_1"] is None and out[0]["reading_2"] == 1.0


def test_delete_keeps_null_status_and_merge_overwrites_with_null(spark):
    df = readings(spark, [(1, 0, "A", None, 1.0, 1.0, 1.0), (2, 1, "A", "CORRUPTED", 1.0, 1.0, 1.0),
                          (3, 2, "A", "corrupted", 1.0, 1.0, 1.0)])
    kept = changes.delete_where(df, F.col("device_operational_status") == "CORRUPTED")
    assert sorted(r.id for r in kept.collect()) == [1, 3]
    target = spark.createDataFrame([(1, 5.0)], "id BIGINT, v DOUBLE")
    source = spark.createDataFrame([(1, None), (2, 3.0)], "id BIGINT, v DOUBLE")
    merged = changes.merge_upsert(target, source, ["id"])
    assert sorted(merged.collect()) == [(1, None), (2, 3.0)]
    assert sorted(changes.merge_upsert(merged, source, ["id"]).collect()) == sorted(merged.collect())
    with pytest.raises(changes.DuplicateKeyError):
        changes.merge_upsert(target, source.union(source), ["id"])


def test_feature_boundary(spark):
    df = readings(spark, [(1, 1, "A", "N", 10.0, 1.0, 1.0), (2, 4, "A", "N", 20.0, 1.0, 1.0),
                          (3, 5, "A", "N", 40.0, 1.0, 1.0), (4, 20, "A", "N", 5.0, 1.0, 1.0)])
    feats = {r.id: r.mean_5m_reading_1 for r in windows.window_features(df).collect()}
    assert feats == {3: 15.0, 4: 40.0}


def test_sliding_window_membership(spark):
    df = spark.createDataFrame([(T0 + dt.timedelta(seconds=90), "T", "N", 1.0)],
                               "reading_time TIMESTAMP, device_type STRING, device_operational_status STRING, "
                               "reading_1 DOUBLE")
    starts = sorted(r.window_start for r in sliding_agg(df).collect())
    assert starts == [T0, T0 + dt.timedelta(minutes=1)]


def test_class_report_example(spark):
    pairs = spark.createDataFrame([("A", "A"), ("A", "A"), ("A", "B"), ("B", "B")], "label STRING, prediction STRING")
    rep = {r["class"]: r for r in metrics.class_report(metrics.confusion_counts(pairs)).collect()}
    assert rep["A"].f1_score == pytest.approx(0.8)
    assert rep["B"].f1_score == pytest.approx(2 / 3)
    assert rep["macro avg"].f1_score == pytest.approx(0.7333, abs=1e-4)
    assert rep["weighted avg"].f1_score == pytest.approx(0.7667, abs=1e-4)
    assert rep["weighted avg"].support == 4


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600, 7 * 86400])
def test_neighbours_equal_single_window(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    rows = []
    for i in range(400):
        minute = None if rng.random() < 0.05 else rng.randint(0, 3000)
        value = None if rng.random() < 0.1 else float(rng.randint(0, 9))
        rows.append((i, minute, rng.choice(["A", "B", None, "HOT", "HOT", "HOT"]), "N", value, 1.0, 1.0))
    df = readings(spark, rows)
    got = lag_lead(df, values=["reading_1"], bucket_seconds=bucket_seconds).select(
        "id", "reading_1_lag", "reading_1_lead")
    w = Window.partitionBy("device_id").orderBy(F.col("reading_time").asc_nulls_first(), "id")
    want = df.select("id", F.lag("reading_1", 1, 0.0).over(w).alias("reading_1_lag"),
                     F.lead("reading_1", 1, 0.0).over(w).alias("reading_1_lead"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_readings_without_time_span_many_buckets(spark, monkeypatch):
    # One device, half of whose readings have no time; ids may be negative.
    monkeypatch.setattr(sequence, "ID_RANGE_BITS", 4)
    rng = random.Random(8)
    rows = [(i, rng.choice([None, rng.randint(0, 300)]), "HOT", "N", float(rng.randint(0, 9)), 1.0, 1.0)
            for i in range(-100, 300)]
    df = readings(spark, rows)
    parts = sequence.partition_by_bucket(df.where("reading_time IS NULL"), "device_id", "reading_time", "id", 3600)
    sizes = [row["count"] for row in parts.groupBy("_seq_bucket").count().collect()]
    assert len(sizes) == 26 and max(sizes) <= 16  # ids -100 to 299 touch ranges -7 to 18
    got = lag_lead(df, values=["reading_1"], bucket_seconds=3600).select("id", "reading_1_lag", "reading_1_lead")
    w = Window.partitionBy("device_id").orderBy(F.col("reading_time").asc_nulls_first(), "id")
    want = df.select("id", F.lag("reading_1", 1, 0.0).over(w), F.lead("reading_1", 1, 0.0).over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_latest_per_key_matches_rank(spark):
    df = readings(spark, [(1, 0, "A", "N", 1.0, 1.0, 1.0), (2, 5, "A", "N", 2.0, 1.0, 1.0),
                          (3, 5, "A", "N", 3.0, 1.0, 1.0), (4, 1, "B", "N", 4.0, 1.0, 1.0)])
    got = windows.latest_per_key(df, "device_id", ["reading_time", "id"]).collect()
    assert sorted(r.id for r in got) == [3, 4]


def test_chronological_cutoff_brute_force(spark, monkeypatch):
    from gridsense.ml import features
    monkeypatch.setattr(features, "_EXACT_ROWS", 7)
    rng = random.Random(3)
    rows = [(i, None if rng.random() < 0.03 else rng.choice([0, 1, 1, 1, 2, 600, 601, 9000]),
             "A", "N", 1.0, 1.0, 1.0) for i in range(300)]
    df = readings(spark, rows)
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    for n in [1, 5, 17, 150, 299, 300]:
        cut = chronological_cutoff(df, n)
        want = ordered[n - 1]
        assert cut[1] == want[0]
    assert chronological_cutoff(df, 301) is None


def test_choose_bucket_seconds_shrinks_for_dense_devices(spark):
    rows = [(i, 0, "HOT", "N", 1.0, 1.0, 1.0) for i in range(50)]
    df = readings(spark, rows)
    assert sequence.choose_bucket_seconds(df, "device_id", "reading_time", target_rows=10) < 3600
    assert sequence.choose_bucket_seconds(df, "device_id", "reading_time", target_rows=10 ** 9) == 7 * 86400


def test_sql_over_stream_view(spark, sf01, tmp_path):
    from gridsense.streaming.jobs import run_complete
    from gridsense.streaming.sources import stream_table
    stream_table(spark, f"{sf01}/current_readings.parquet", "live_view_test")
    agg = spark.sql("SELECT device_type, count(*) AS n FROM live_view_test GROUP BY device_type")
    out = run_complete(agg, str(tmp_path / "t"), str(tmp_path / "cp")).toPandas()
    want = spark.read.parquet(f"{sf01}/current_readings.parquet").groupBy("device_type").count().toPandas()
    assert sorted(out["n"]) == sorted(want["count"])


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_row_number_within_matches_window(spark, tmp_path, slices):
    from gridsense.operators.ranking import row_number_within
    rng = random.Random(slices)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3]), f"r{i:04d}", float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "g BIGINT, run_id STRING, score DOUBLE")
    order = [F.desc("score"), F.asc("run_id")]
    got = row_number_within(df, "g", order, str(tmp_path / "w"), slices=slices)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("g", "run_id", "rank").collect()) == sorted(want.select("g", "run_id", "rank").collect())


@pytest.mark.parametrize("bucket_seconds", [1, 600, 7 * 86400])
def test_running_count_equals_single_window(spark, bucket_seconds):
    rng = random.Random(7 + bucket_seconds)
    rows = [(i, None if rng.random() < 0.05 else rng.randint(0, 5000), rng.choice(["A", None, "HOT", "HOT"]),
             rng.choice(["N", "F", None]), 1.0, 1.0, 1.0) for i in range(400)]
    df = readings(spark, rows)
    seq = sequence.with_neighbours(df, "device_id", "reading_time", "id", ["reading_1"],
                                   bucket_seconds=bucket_seconds, keep_parts=True)
    got = sequence.running_count(seq, F.col("device_operational_status") == "F", "reading_time", "id", "n")
    w = (Window.partitionBy("device_id").orderBy(F.col("reading_time").asc_nulls_first(), "id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.select("id", F.sum(F.coalesce(F.col("device_operational_status") == "F", F.lit(False))
                                 .cast("long")).over(w).alias("n"))
    assert sorted(got.select("id", "n").collect()) == sorted(want.collect())


def test_valid_neighbours_mode(spark):
    df = readings(spark, [(1, 0, "A", "N", 10.0, 1.0, 1.0), (2, 1, "A", "N", S, 7.0, 1.0),
                          (3, 2, "A", "N", S, 3.0, 1.0), (4, 3, "A", "N", 30.0, S, 1.0),
                          (5, 0, "B", "N", S, None, 1.0), (6, 1, "B", "N", None, 2.0, 1.0)])
    from gridsense.operators.repair import REPAIRED, repair_pass
    out = {r.id: r for r in repair_pass(df, mode="valid_neighbours", bucket_seconds=60).collect()}
    assert out[2].reading_1 == 20.0 and out[3].reading_1 == 20.0 and out[2].reading_2 == 7.0
    assert out[4].reading_2 == 3.0 and out[4].reading_1 == 30.0
    assert out[5].reading_1 is None and out[6][REPAIRED] is False


@pytest.mark.parametrize("bucket_seconds", [1, 600, 7 * 86400])
def test_nearest_valid_brute_force(spark, bucket_seconds):
    rng = random.Random(11 + bucket_seconds)
    rows = [(i, None if rng.random() < 0.05 else rng.randint(0, 4000), rng.choice(["A", "HOT", "HOT", None]), "N",
             rng.choice([None, S, 1.0, 2.0, 3.0]), 1.0, 1.0) for i in range(300)]
    df = readings(spark, rows)
    got = {r.id: (r.reading_1_prev_valid, r.reading_1_next_valid) for r in sequence.with_nearest_valid(
        df, "device_id", "reading_time", "id", ["reading_1"],
        lambda c: F.col(c).isNotNull() & (F.col(c) != S), bucket_seconds).collect()}
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r[2], []).append(r)
    for dev_rows in by_dev.values():
        dev_rows.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
        for i, r in enumerate(dev_rows):
            prev = next((x[4] for x in reversed(dev_rows[:i]) if x[4] not in (None, S)), None)
            nxt = next((x[4] for x in dev_rows[i + 1:] if x[4] not in (None, S)), None)
            assert got[r[0]] == (prev, nxt), r


def test_cross_counts_equal_the_counted_pairs(spark, sf01):
    from gridsense.operators.joins import plant_cross_counts
    readings_df = spark.read.parquet(f"{sf01}/readings.parquet").limit(300)
    plants_df = spark.read.parquet(f"{sf01}/plants.parquet").limit(40)
    rows, plant_rows, counted = readings_df.collect(), plants_df.collect(), Counter()
    readings_df = spark.createDataFrame(rows, readings_df.schema)
    plants_df = spark.createDataFrame(plant_rows, plants_df.schema)
    for r in rows:
        for p in plant_rows:
            counted[p.plant_id, p.plant_type, r.device_type, r.device_operational_status] += r.device_type is not None
    got = {tuple(row)[:4]: row["count"] for row in plant_cross_counts(readings_df, plants_df).collect()}
    assert got == dict(counted)
    assert plant_cross_counts(readings_df, plants_df.limit(0)).isEmpty()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_laws_on_random_frames(spark, seed):
    rng = random.Random(seed)
    target = [(i, rng.choice([None, float(i)])) for i in rng.sample(range(60), 30)]
    source = [(i, rng.choice([None, -float(i)])) for i in rng.sample(range(60), 20)]
    t = spark.createDataFrame(target, "id BIGINT, v DOUBLE")
    s = spark.createDataFrame(source, "id BIGINT, v DOUBLE")
    once = changes.merge_upsert(t, s, ["id"])
    twice = changes.merge_upsert(once, s, ["id"])
    rows = sorted(once.collect(), key=lambda r: r.id)
    assert rows == sorted(twice.collect(), key=lambda r: r.id)
    source_ids = {i for i, _ in source}
    assert len(rows) == len(target) + len(source_ids - {i for i, _ in target})
    by_id = {r.id: r.v for r in rows}
    assert all(by_id[i] == v for i, v in source)
    assert all(by_id[i] == v for i, v in target if i not in source_ids)


def test_tasks_hold_few_rows_of_a_busy_device(spark):
    # Made-up series: one device sends 600,000 readings within an hour.
    df = spark.range(600_000).select("id", F.lit("A").alias("device_id"),
                                     F.timestamp_seconds(F.col("id") / 200.0).alias("reading_time"))
    parts = sequence.partition_by_bucket(df, "device_id", "reading_time", "id", None)
    assert parts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 400_000


def test_tasks_grow_with_the_rows(spark):
    ids = spark.range(10)
    assert changes.partition_by_size(ids, 10_000_000, "id").rdd.getNumPartitions() == 40
