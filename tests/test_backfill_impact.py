"""The report of a backfill merge: its numbers, and tasks whose size does not grow with the history."""

from pyspark.sql import functions as F

from gridsense.operators import changes
from gridsense.plans import silver


def test_tasks_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    # Made-up readings of one day, every id below 100 twice; the backfill has 50 known ids and 50 new ones.
    def readings(ids):
        return ids.select("id", F.lit("2025-03-02 10:00:00").cast("timestamp").alias("reading_time"),
                          *[F.lit("A").alias(c) for c in ("device_type", "device_id", "device_operational_status")],
                          *[F.lit(1.0).alias(f"reading_{i}") for i in (1, 2, 3)])

    readings(spark.range(1000).union(spark.range(100))).write.parquet(str(tmp_path / "readings.parquet"))
    readings(spark.range(950, 1050)).write.parquet(str(tmp_path / "backfill.parquet"))
    monkeypatch.setattr(changes, "ROWS_PER_TASK", 50)
    report = silver.backfill_impact_by_date(spark, str(tmp_path))
    assert ", 22), REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[1:] for r in report.collect()] == [(1000, 1050, 50, 50)]
