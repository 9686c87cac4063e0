"""Batch curation from raw history to gold: bronze, five silver snapshots, gold detail, gold counts.

Steps, each written as a silver snapshot so that every step restarts from shared storage:

0. load      readings without verbatim repeats               (CREATE TABLE AS SELECT)
1. upsert    backfill merged by id, matched rows replaced whole (MERGE)
2. repair    rows with a 999.99 reading interpolated between their device neighbours (MERGE)
3. delete    status exactly 'CORRUPTED' removed               (DELETE)
4. id fix    mistyped device ids cut to six characters        (UPDATE)

Gold detail is silver v4 inner-joined with plants on device; gold counts group it by plant,
plant type, device type and status.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import any_sentinel, corrected_device_id, is_mistyped_device_id
from gridsense.operators.changes import (check_merge_source, delete_where, drop_verbatim_repeats, merge_upsert,
                                         update_where)
from gridsense.operators.joins import enrich_inner
from gridsense.operators.repair import REPAIRED, repair_pass
from gridsense.operators.snapshots import SnapshotTable
from gridsense.schemas import READING_COLS, READINGS_SCHEMA
from gridsense.session import new_workspace
from gridsense.sources.tables import read_declared, read_table, table_path, write_and_reload

CURATE_TO_GOLD_SQL = """
WITH silver0 AS (SELECT DISTINCT * FROM readings),
silver1 AS (
  SELECT * FROM silver0 s WHERE NOT EXISTS (SELECT 1 FROM backfill b WHERE b.id = s.id)
  UNION ALL
  SELECT id, reading_time, device_type, device_id, device_operational_status,
         reading_1, reading_2, reading_3 FROM backfill),
nb AS (
  SELECT *,
    coalesce(reading_1 = 999.99, false) OR coalesce(reading_2 = 999.99, false)
      OR coalesce(reading_3 = 999.99, false) AS bad,
    lag(reading_1, 1, 0) OVER w AS p1, lead(reading_1, 1, 0) OVER w AS n1,
    lag(reading_2, 1, 0) OVER w AS p2, lead(reading_2, 1, 0) OVER w AS n2,
    lag(reading_3, 1, 0) OVER w AS p3, lead(reading_3, 1, 0) OVER w AS n3
  FROM silver1
  WINDOW w AS (PARTITION BY device_id ORDER BY reading_time ASC NULLS FIRST, id ASC)),
silver2 AS (
  SELECT id, reading_time, device_type, device_id, device_operational_status,
    CASE WHEN bad THEN (p1 + n1) / 2 ELSE reading_1 END AS reading_1,
    CASE WHEN bad THEN (p2 + n2) / 2 ELSE reading_2 END AS reading_2,
    CASE WHEN bad THEN (p3 + n3) / 2 ELSE reading_3 END AS reading_3
  FROM nb),
silver3 AS (
  SELECT * FROM silver2 WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED'),
silver4 AS (
  SELECT id, reading_time, device_type,
    CASE WHEN length(device_id) >= 9
          AND device_id = left(device_id, 6) || repeat(substr(device_id, 6, 1), length(device_id) - 6)
         THEN left(device_id, 6) ELSE device_id END AS device_id,
    device_operational_status, reading_1, reading_2, reading_3
  FROM silver3)
SELECT p.plant_id, p.plant_type, s.device_type, s.device_operational_status, count(*) AS count
FROM silver4 s JOIN plants p ON s.device_id = p.device_id
GROUP BY p.plant_id, p.plant_type, s.device_type, s.device_operational_status
"""

SILVER_OPERATIONS = ["CREATE TABLE AS SELECT", "MERGE", "MERGE", "DELETE", "UPDATE"]


@dataclass
class CurationRun:
    """Where one run of the curation job wrote its tables, and what it reported."""
    workspace: str
    silver: SnapshotTable
    bronze_path: str
    interpolations_path: str = ""
    gold_detail_path: str = ""
    gold_counts_path: str = ""
    report: dict = field(default_factory=dict)


def load_silver_history(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                        through: int = 4) -> CurationRun:
    """Runs the silver steps 0 to ``through`` and returns the run's tables."""
    ws = workspace or new_workspace(spark, "curation")
    bronze = read_declared(spark, table_path(tables_dir, "readings"), READINGS_SCHEMA)
    run = CurationRun(workspace=ws, silver=SnapshotTable(spark, f"{ws}/silver"), bronze_path=f"{ws}/bronze")
    obs = Observation("bronze")
    bronze.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(run.bronze_path)
    run.report["bronze_rows"] = obs.get["rows"]
    bronze = spark.read.parquet(run.bronze_path)
    silver = run.silver

    silver.commit(drop_verbatim_repeats(bronze), SILVER_OPERATIONS[0])
    if through >= 1:
        backfill = read_declared(spark, table_path(tables_dir, "backfill"), READINGS_SCHEMA)
        copies = Observation("backfill_copies")
        silver.commit(merge_upsert(silver.read(0), backfill, ["id"], observation=copies), SILVER_OPERATIONS[1],
                      check=lambda: check_merge_source(copies, "backfill"))
    if through >= 2:
        # One pass computes neighbours and repaired values for every row; the interpolation table
        # and the repaired snapshot are narrow projections of that work table.
        work = write_and_reload(repair_pass(silver.read(1)), f"{ws}/repair_work")
        run.interpolations_path = f"{ws}/interpolations"
        work.where(F.col(REPAIRED)).drop(REPAIRED).write.mode("errorifexists").parquet(run.interpolations_path)
        silver.commit(work.drop(REPAIRED), SILVER_OPERATIONS[2],
                      metrics={"sentinels_remaining": F.count(F.when(any_sentinel(READING_COLS), 1))})
        run.report["sentinels_remaining"] = silver.last_metrics["sentinels_remaining"]
    if through >= 3:
        v2 = silver.read(2)
        silver.commit(delete_where(v2, F.col("device_operational_status") == "CORRUPTED"), SILVER_OPERATIONS[3])
    if through >= 4:
        v3 = silver.read(3)
        obs_fix = Observation("id_fix")
        fixed = update_where(v3.observe(obs_fix, F.count(F.when(is_mistyped_device_id(), 1)).alias("fixed")),
                             {"device_id": corrected_device_id()}, is_mistyped_device_id())
        silver.commit(fixed, SILVER_OPERATIONS[4])
        run.report["ids_corrected"] = obs_fix.get["fixed"]
    return run


def curate(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> CurationRun:
    """The whole curation job; returns the run with the paths of every table it wrote."""
    run = load_silver_history(spark, tables_dir, workspace, through=4)
    plants = read_table(spark, tables_dir, "plants")
    run.gold_detail_path = f"{run.workspace}/gold_detail"
    gold = write_and_reload(enrich_inner(run.silver.read(4), plants), run.gold_detail_path)
    run.gold_counts_path = f"{run.workspace}/gold_counts"
    counts = (gold.groupBy("plant_id", "plant_type", "device_type", "device_operational_status")
              .agg(F.count(F.lit(1)).alias("count")))
    write_and_reload(counts, run.gold_counts_path)
    return run


def curate_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold count of curated readings per plant, plant type, device type and status."""
    run = curate(spark, tables_dir)
    return spark.read.parquet(run.gold_counts_path)
