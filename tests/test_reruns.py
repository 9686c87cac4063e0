"""Jobs that write tables give the same result when run again, or after a stop that left files behind."""

import os
import time

import pytest
from pyspark.sql import functions as F
from gridsense.plans import history, ml, quality, registry, silver
from gridsense.streaming import jobs


@pytest.fixture
def new_york(monkeypatch):
    """The driver's clock in another time zone than the session's."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_features_can_be_refreshed_twice_in_one_workspace(spark, sf01, tmp_path):
    ws = str(tmp_path)
    first, second = (ml.refresh(spark, sf01, ws) for _ in range(2))
    assert second.training_version == first.training_version + 1
    tables = [run.features.read(run.features_version) for run in (first, second)]
    assert tables[0].exceptAll(tables[1]).isEmpty() and tables[0].count() == tables[1].count()


def test_models_can_be_promoted_twice_on_one_log(spark, sf01, tmp_path):
    log = str(tmp_path / "log")
    first = registry.model_promotion(spark, sf01, log).count()
    assert first and registry.model_promotion(spark, sf01, log).count()


def test_insert_without_offending_readings(spark, sf01, tmp_path):
    readings = spark.read.parquet(f"{sf01}/readings.parquet").where("reading_1 <> 999.99").limit(50)
    readings.write.parquet(str(tmp_path / "readings.parquet"))
    kept = quality.constrained_insert(spark, str(tmp_path))
    assert kept.count() == readings.where("reading_2 <> 999.99 AND reading_3 <> 999.99").count()


def test_sentinel_filter_reaches_the_scan(spark, sf01):
    plan = history.sentinel_rows(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "999.99" in pushed


def test_tiers_resume_in_one_workspace(spark, sf01, tmp_path):
    os.makedirs(tmp_path / "bronze-unfinished" / "_temporary")
    first = quality.quality_tiers(spark, sf01, str(tmp_path)).count()
    assert first and quality.quality_tiers(spark, sf01, str(tmp_path)).count() == first


def test_first_deliveries_after_an_interrupted_batch(spark, tmp_path):
    spark.range(4).withColumn("ingest_time", F.current_timestamp()).write.parquet(str(tmp_path / "in"))
    os.makedirs(tmp_path / "out" / "batch=0" / "_temporary")
    schema = spark.read.parquet(str(tmp_path / "in")).schema
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        kept = jobs.append_first_delivery(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert sorted(r["id"] for r in kept.collect()) == [0, 1, 2, 3]


def test_times_do_not_depend_on_the_drivers_zone(spark, sf01, tmp_path, new_york):
    by_time, by_version = silver.read_as_of_time(spark, sf01), silver.read_as_of_version(spark, sf01)
    assert by_time.count() == by_version.count()
    events = registry.model_promotion(spark, sf01, str(tmp_path / "log"))
    dated = events.agg(F.max(F.unix_seconds("event_time"))).first()[0]
    assert abs(dated - time.time()) < 600
