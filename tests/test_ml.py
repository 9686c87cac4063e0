import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridsense.plans import ml
from gridsense.schemas import READINGS_SCHEMA
from tests.compare import assert_same_rows, duck

CASES = [
    (ml.tumbling_means, ml.TUMBLING_MEANS_SQL),
    (ml.window_features, ml.WINDOW_FEATURES_SQL),
    (ml.training_set, ml.TRAINING_SET_SQL),
    (ml.refresh_features, ml.REFRESH_FEATURES_SQL),
    (ml.status_index, ml.STATUS_INDEX_SQL),
    (ml.chronological_split, ml.CHRONOLOGICAL_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_features_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))


def test_split_with_small_n_matches_sql(spark, sf01):
    data = ml.refresh(spark, sf01).training.read()
    got = ml.split_rows(data, n=5000).select("id", "split")
    assert_same_rows(got, duck(sf01, ml._split_sql("5000", ml.TRAINING_SET_SQL)))


def test_feature_vectors_against_brute_force(spark, sf01):
    got = ml.feature_vectors(spark, sf01, n=5000).toPandas().set_index("id")
    data = duck(sf01, ml.TRAINING_SET_SQL).sort_values(["reading_time", "id"]).reset_index(drop=True)
    train = data.iloc[:5000]
    types = sorted(train["device_type"].dropna().unique(), key=lambda s: s.encode())
    ids = sorted(train["device_id"].dropna().unique(), key=lambda s: s.encode())
    lengths = {len(v) for v in got["features"]}
    assert lengths == {6 + len(types) + len(ids)}
    for _, row in data.sample(300, random_state=1).iterrows():
        vec = np.array(got.loc[row["id"], "features"], dtype=float)
        nums = [row[c] for c in ml.NUMERIC_FEATURES]
        for a, b in zip(vec[:6], nums):
            assert (np.isnan(a) and (b is None or np.isnan(b))) or a == b
        onehot_t = [1.0 if row["device_type"] == t else 0.0 for t in types]
        onehot_d = [1.0 if row["device_id"] == d else 0.0 for d in ids]
        assert list(vec[6:]) == onehot_t + onehot_d


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_feature_vectors_are_dealt_out_by_their_size(spark, tmp_path, monkeypatch):
    start = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(minutes=i), "RECTIFIER", "common", "NOMINAL", 1.0, 2.0, 3.0) for i in range(2000)]
    spark.createDataFrame(rows, READINGS_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "readings.parquet"))
    monkeypatch.setattr(ml, "VECTOR_NUMBERS_PER_TASK", 2000, raising=False)
    found = rows_per_task(ml.feature_vectors(spark, str(tmp_path)))
    assert sum(found) == 1995 and max(found) <= 500


def test_six_hour_window_features(spark, sf01):
    from gridsense.operators.windows import window_features
    got = window_features(spark.read.parquet(f"{sf01}/readings.parquet"), size="6 hours", dedup=True)
    sql = ml.WINDOW_FEATURES_SQL.replace("INTERVAL 5 MINUTE", "INTERVAL 6 HOUR")
    assert_same_rows(got, duck(sf01, sql))
