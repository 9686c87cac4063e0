"""Reports over training runs and the model registry, and model promotion."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import count_if
from gridsense.operators import registry as reg
from gridsense.operators.changes import drop_verbatim_repeats
from gridsense.operators.ranking import row_number_within
from gridsense.session import new_workspace
from gridsense.sources.storage import path_exists
from gridsense.sources.tables import read_table

F1 = "macro_avg__f1_score"


def search_runs(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Runs with macro F1 above ``threshold``, ranked within their experiment, best first (ties by
    run id).  The ranking slices a large experiment over many tasks."""
    runs = (read_table(spark, tables_dir, "runs").where(F.col(F1).isNotNull() & (F.col(F1) > threshold))
            .select("experiment_id", "run_id", "model_name", F1))
    work = f"{new_workspace(spark, 'search_runs')}/sliced"
    ranked = row_number_within(runs, "experiment_id", [F.desc(F1), F.asc("run_id")], work)
    return ranked.select("experiment_id", "run_id", "model_name", F1, "rank")


SEARCH_RUNS_SQL = """
SELECT experiment_id, run_id, model_name, macro_avg__f1_score,
  CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY macro_avg__f1_score DESC, run_id ASC) AS INTEGER)
    AS rank
FROM runs WHERE macro_avg__f1_score IS NOT NULL AND macro_avg__f1_score > 0.5
"""


def best_and_worst_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment, the best and the worst scored run by macro F1 (ties to the smaller run id).

    Both extremes come from one partially aggregated pass: ``max`` of (score, -run_id) and ``min``
    of (score, run_id) expressed as struct orderings."""
    runs = read_table(spark, tables_dir, "runs").where(F.col(F1).isNotNull())
    # A string cannot be negated, so the best uses max(score) then min(run_id) among its ties.
    agg = runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("scored_runs"),
        F.max(F1).alias("best_f1"),
        F.min(F.struct(F.col(F1), F.col("run_id"))).alias("_worst"))
    best = (runs.join(agg.select("experiment_id", "best_f1"), "experiment_id")
            .where(F.col(F1) == F.col("best_f1")).groupBy("experiment_id")
            .agg(F.min("run_id").alias("best_run_id")))
    return agg.join(best, "experiment_id").select(
        "experiment_id", "scored_runs", "best_run_id", "best_f1",
        F.col("_worst.run_id").alias("worst_run_id"), F.col(f"_worst.{F1}").alias("worst_f1"))


BEST_AND_WORST_RUN_SQL = """
WITH r AS (SELECT * FROM runs WHERE macro_avg__f1_score IS NOT NULL)
SELECT experiment_id, count(*) AS scored_runs,
  arg_min(run_id, (-macro_avg__f1_score, run_id)) AS best_run_id, max(macro_avg__f1_score) AS best_f1,
  arg_min(run_id, (macro_avg__f1_score, run_id)) AS worst_run_id, min(macro_avg__f1_score) AS worst_f1
FROM r GROUP BY experiment_id
"""


def run_history_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: runs by status, best weighted F1 and the latest start."""
    runs = read_table(spark, tables_dir, "runs")
    return runs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        count_if(F.col("status") == "FINISHED").alias("finished"),
        count_if(F.col("status") == "FAILED").alias("failed"),
        count_if(F.col("status") == "RUNNING").alias("running"),
        F.max("weighted_avg__f1_score").alias("best_weighted_f1"),
        F.max("start_time").alias("last_start"))


RUN_HISTORY_BY_MODEL_SQL = """
SELECT model_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'FINISHED') AS finished,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS running,
  max(weighted_avg__f1_score) AS best_weighted_f1, max(start_time) AS last_start
FROM runs GROUP BY model_name
"""


def registry_current_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stage of every registered model version, from the stage log."""
    return reg.current_stages(read_table(spark, tables_dir, "model_versions"))


_CURRENT_SQL = """
SELECT model_name, version,
  arg_max(run_id, (event_time, CASE stage WHEN 'None' THEN 0 WHEN 'Staging' THEN 1
    WHEN 'Production' THEN 2 WHEN 'Archived' THEN 3 ELSE -1 END)) AS run_id,
  arg_max(stage, (event_time, CASE stage WHEN 'None' THEN 0 WHEN 'Staging' THEN 1
    WHEN 'Production' THEN 2 WHEN 'Archived' THEN 3 ELSE -1 END)) AS stage,
  max(event_time) AS since
FROM (SELECT DISTINCT * FROM model_versions) GROUP BY model_name, version
"""

REGISTRY_CURRENT_STAGES_SQL = _CURRENT_SQL


def production_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of each model that is in Production now."""
    return reg.production_versions(read_table(spark, tables_dir, "model_versions"))


PRODUCTION_VERSIONS_SQL = f"""
SELECT model_name, max(version) AS version, arg_max(run_id, version) AS run_id, arg_max(since, version) AS since
FROM ({_CURRENT_SQL}) WHERE stage = 'Production' GROUP BY model_name
"""


def promotion_events(runs: DataFrame, versions: DataFrame, now: dt.datetime) -> DataFrame:
    """New stage events that register and promote each model's best finished run.

    Per model: version = highest version + 1 (1 if none) with stage 'None' and 'Production', and
    the current Production version (if any) 'Archived', one microsecond after."""
    best = reg.best_finished_runs(runs)
    top = versions.groupBy("model_name").agg(F.max("version").alias("_top"))
    prod = reg.production_versions(versions).select("model_name", F.col("version").alias("_prod"))
    plan = (best.join(top, "model_name", "left").join(prod, "model_name", "left")
            .withColumn("_new", (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("int")))
    ts = F.lit(now).cast("timestamp")
    later = ts + F.expr("INTERVAL 1 MICROSECOND")
    register = plan.select("model_name", F.col("_new").alias("version"), "run_id", F.lit("None").alias("stage"),
                           ts.alias("event_time"))
    promote = plan.select("model_name", F.col("_new").alias("version"), "run_id",
                          F.lit("Production").alias("stage"), ts.alias("event_time"))
    old_run = versions.select("model_name", F.col("version").alias("_prod"),
                              F.col("run_id").alias("_old_run")).distinct()
    archive = (plan.where(F.col("_prod").isNotNull()).join(old_run, ["model_name", "_prod"], "left")
               .groupBy("model_name", "_prod").agg(F.min("_old_run").alias("run_id"))
               .select("model_name", F.col("_prod").cast("int").alias("version"), "run_id",
                       F.lit("Archived").alias("stage"), later.alias("event_time")))
    return register.unionByName(promote).unionByName(archive)


def model_promotion(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Registers each model's best finished run as a new version, promotes it to Production and
    archives the version it replaces.  The events are appended to a copy of the stage log, and
    the new events are returned."""
    runs = read_table(spark, tables_dir, "runs")
    versions = drop_verbatim_repeats(read_table(spark, tables_dir, "model_versions"))
    log_path = log_path or f"{new_workspace(spark, 'registry')}/model_versions"
    if not path_exists(spark, f"{log_path}/_SUCCESS"):
        versions.write.mode("errorifexists").parquet(log_path)
    now = dt.datetime.now(dt.timezone.utc)
    events = promotion_events(runs, spark.read.parquet(log_path), now)
    events = events.withColumn("description", F.lit(None).cast("string"))
    events_path = f"{log_path}_new_events-{uuid.uuid4().hex[:12]}"
    events.write.mode("errorifexists").parquet(events_path)
    spark.read.parquet(events_path).write.mode("append").parquet(log_path)
    return spark.read.parquet(events_path).select("model_name", "version", "run_id", "stage", "event_time")
