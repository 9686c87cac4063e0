"""Live features and scoring, with files that land in two waves and end amid readings of one instant."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gridsense.plans import live, ml
from gridsense.streaming.features import follow_features
from gridsense.streaming.scoring import follow_predictions
from tests.compare import assert_same_rows, duck
from tests.landing import in_two_waves, live_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, pq.read_table(os.path.join(folder, "current_readings.parquet")).sort_by("ingest_time")


def test_features_do_not_depend_on_batches(spark, feed, tmp_path):
    folder, table = feed
    # Whole minutes make many readings arrive at the same instant.
    column = table.schema.get_field_index("ingest_time")
    table = table.set_column(column, "ingest_time", pc.ceil_temporal(table["ingest_time"], 1, "minute")
                             .cast(table.schema.field(column).type))
    os.makedirs(tmp_path / "tables")
    for name in os.listdir(folder):
        if name.endswith(".parquet") and name != "current_readings.parquet":
            os.symlink(os.path.join(folder, name), tmp_path / "tables" / name)
    pq.write_table(table, tmp_path / "tables" / "current_readings.parquet")
    got = in_two_waves(spark, table, str(tmp_path / "landing"), lambda s: follow_features(s, str(tmp_path / "job")))
    assert_same_rows(got, duck(str(tmp_path / "tables"), live.STREAM_WINDOW_FEATURES_SQL))


def test_query_matches_sql(spark, feed):
    assert_same_rows(live.stream_window_features(spark, feed[0]), duck(feed[0], live.STREAM_WINDOW_FEATURES_SQL))


def test_late_rows_see_and_are_seen_by_arrival(spark, tmp_path):
    # Made-up readings of one device: (id, minute of the reading, minute of arrival, status, value).
    rows = [(1, 1, 1, 10.0), (2, 6, 6, 20.0), (3, 2, 7, 30.0), (4, 11, 11, 1.0), (5, 21, 21, 5.0), (6, 16, 30, 7.0),
            (7, 22, 31, 6.0), (1, 1, 40, 10.0)]
    table = live_table([(*row[:3], "NOMINAL", row[3]) for row in rows])
    got = in_two_waves(spark, table, str(tmp_path / "landing"), lambda s: follow_features(s, str(tmp_path / "job")))
    means = {r["id"]: (r["mean_5m_reading_1"], r["mean_5m_reading_2"]) for r in got.collect()}
    # Reading 2 came before reading 3, which joined its window late; reading 5 came before reading 6.
    assert means == {2: (10.0, None), 4: (20.0, None), 5: (1.0, None), 6: (1.0, None), 7: (7.0, None)}


def test_stream_scores_equal_batch_scores(spark, feed, tmp_path):
    folder, table = feed
    model = ml.production_store(spark, folder).load_production(ml.MODEL_NAME)
    got = in_two_waves(spark, table, str(tmp_path / "landing"),
                       lambda s: follow_predictions(s, model, str(tmp_path / "job"))).toPandas()
    want = ml.batch_scoring(spark, folder).toPandas()
    key = ["id", "ingest_time", "prediction"]
    assert got[key].sort_values(key).values.tolist() == want[key].sort_values(key).values.tolist()
    assert len(got) > 1000


def test_second_session_scores_without_training(spark, sf01, tmp_path, monkeypatch):
    workspace = str(tmp_path / "models")
    chosen = ml.model_selection(spark, sf01, workspace).toPandas()
    assert (chosen["stage"] == "Production").sum() == 1
    assert chosen.loc[chosen["stage"] == "Production", "macro_f1"].iloc[0] == chosen["macro_f1"].max()

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(ml.lc, "fit_model", no_training)
    other = spark.newSession()
    scores = [ml.batch_scoring(s, sf01, workspace).toPandas().sort_values(["id", "ingest_time"]) for s in (spark, other)]
    assert scores[0].values.tolist() == scores[1].values.tolist() and len(scores[0])
    by_sql = ml.sql_scoring_function(other, sf01, workspace).toPandas().sort_values(["id", "ingest_time"])
    assert by_sql.values.tolist() == scores[0].values.tolist()

    days = ml.live_model_performance(other, sf01, workspace).toPandas()
    assert (days["needed_retrain"] == (days["weighted_f1"] < 0.6)).all()
    store = ml.production_store(spark, sf01, workspace)
    assert store.live_performance().count() == len(days) and store.runs().count() == 4
    deliveries = duck(sf01, "SELECT DISTINCT ON (id) id, device_operational_status AS label, "
                            "CAST(timezone('UTC', reading_time) AS DATE) AS day FROM current_readings ORDER BY id, ingest_time")
    pairs = scores[0].drop_duplicates("id").merge(deliveries, on="id").dropna(subset=["label"])
    assert days["scored"].sum() == len(pairs)
    first = days.sort_values("reading_date").iloc[0]
    today = pairs[pairs["day"].astype(str).str[:10] == str(first["reading_date"])]
    f1 = 0.0
    for label, rows in today.groupby("label"):
        right = (rows["prediction"] == label).sum()
        f1 += len(rows) * 2 * right / (len(rows) + (today["prediction"] == label).sum()) / len(today)
    assert first["weighted_f1"] == pytest.approx(f1)
