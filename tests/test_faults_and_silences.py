"""Outliers, simultaneous faults and silent devices against SQL, and on rows made up for the tests."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridsense.operators.overlaps import simultaneous
from gridsense.operators.ranking import exact_medians
from gridsense.plans import history, live, plants
from gridsense.streaming.silences import follow_silences
from tests.compare import assert_same_rows, duck
from tests.landing import in_two_waves, live_table

QUERIES = [(history.sensor_outliers, history.SENSOR_OUTLIERS_SQL),
           (plants.plant_simultaneous_faults, plants.PLANT_SIMULTANEOUS_FAULTS_SQL),
           (live.stream_silent_devices, live.STREAM_SILENT_DEVICES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    tables_dir = os.path.join(data_root, folder)
    want = duck(tables_dir, sql)
    assert len(want)
    assert_same_rows(query(spark, tables_dir), want)


def test_medians(spark, tmp_path):
    counts = spark.createDataFrame([("odd", 1.0, 2), ("odd", 5.0, 3), ("even", 1.0, 2), ("even", 4.0, 2), ("one", 7.0, 1)],
                                   "g string, value double, n long")
    assert dict(exact_medians(counts, ["g"], "value", str(tmp_path / "work")).collect()) == {"odd": 5.0, "even": 2.5, "one": 7.0}


def test_stretches(spark, tmp_path):
    # a lasts throughout, b and c take over from each other, d comes back after a gap.
    spans = spark.createDataFrame([("P", "a", 0, 100), ("P", "b", 10, 20), ("P", "c", 20, 30), ("P", "d", 40, 50),
                                   ("P", "b", 45, 60), ("Q", "a", 0, 10), ("Q", "b", 10, 20)],
                                  "plant string, device string, s long, e long")
    timed = spans.select("plant", "device", F.timestamp_seconds("s").alias("start_time"), F.timestamp_seconds("e").alias("end_time"))
    got = simultaneous(timed, "plant", "device", str(tmp_path / "work")).select(
        "plant", F.unix_seconds("start_time"), F.unix_seconds("end_time"), "most", "members")
    assert sorted(map(tuple, got.collect())) == [("P", 10, 30, 2, 3), ("P", 40, 60, 3, 3)]


def test_silences_are_reported_once_and_before_they_end(spark, tmp_path):
    # One reading arrives in each batch, at the given minutes; F never sends.
    table = live_table([(n, 0, minute, "NOMINAL", 1.0) for n, minute in enumerate([0, 60, 121, 150, 400])])
    other = table.set_column(3, "device_id", pa.array(["E"] * len(table))).slice(3, 1)
    table = pa.concat_tables([table.slice(0, 3), other, table.slice(4)])
    devices = spark.createDataFrame([("D",), ("E",), ("F",)], "device_id string")
    job = str(tmp_path / "job")
    got = in_two_waves(spark, table, str(tmp_path / "landing"), lambda s: follow_silences(s, devices, job), files=3)

    def minutes(rows):
        found = rows.select("device_id", *[(F.unix_seconds(c) / 60).cast("int") for c in ("silent_since", "back_at")])
        return sorted(map(tuple, found.collect()), key=str)

    assert minutes(got) == [("D", 121, 400), ("D", 60, 121), ("E", 150, None), ("F", None, None)]
    # E's silence came to light when D returned, and had not ended.
    assert minutes(spark.read.parquet(f"{job}/reports")) == [("D", 121, 400), ("D", 60, 121), ("E", 150, None)]
