"""Training runs and the model registry's stage log, kept as ordinary tables.

``runs`` has one row per training run; ``model_versions`` one row per stage change of a model
version.  The current state of the registry is derived from the log, so promotion only appends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stages in the order that decides between two events logged at the same time.
STAGE_ORDER = ["None", "Staging", "Production", "Archived"]


def stage_rank(stage: Column) -> Column:
    rank = F.lit(-1)
    for i, name in enumerate(STAGE_ORDER):
        rank = F.when(stage == name, F.lit(i)).otherwise(rank)
    return rank


def current_stages(versions: DataFrame) -> DataFrame:
    """Stage and since-time of every model version, from its latest event.

    Latest means greatest ``event_time``; ties go to the later stage in :data:`STAGE_ORDER`.
    The max of a struct is aggregated partially on every task, so repeated events and busy
    models cost nothing extra."""
    packed = F.struct(F.col("event_time"), stage_rank(F.col("stage")).alias("_rank"), F.col("stage"),
                      F.col("run_id"))
    latest = versions.groupBy("model_name", "version").agg(F.max(packed).alias("_l"))
    return latest.select("model_name", "version", F.col("_l.run_id").alias("run_id"),
                         F.col("_l.stage").alias("stage"), F.col("_l.event_time").alias("since"))


def production_versions(versions: DataFrame) -> DataFrame:
    """The Production version of each model now (the highest, should several be)."""
    prod = current_stages(versions).where(F.col("stage") == "Production")
    best = prod.groupBy("model_name").agg(F.max(F.struct("version", "run_id", "since")).alias("_p"))
    return best.select("model_name", F.col("_p.version").alias("version"), F.col("_p.run_id").alias("run_id"),
                       F.col("_p.since").alias("since"))


def best_finished_runs(runs: DataFrame, metric: str = "macro_avg__f1_score") -> DataFrame:
    """Per model, the FINISHED run with the highest ``metric`` (ties to the smaller run id)."""
    ok = runs.where((F.col("status") == "FINISHED") & F.col(metric).isNotNull())
    top = ok.groupBy("model_name").agg(F.max(metric).alias("_score"))
    winners = ok.join(top, "model_name").where(F.col(metric) == F.col("_score"))
    return winners.groupBy("model_name").agg(F.min("run_id").alias("run_id"), F.max(metric).alias(metric))


def run_rank(runs: DataFrame, metric: str = "macro_avg__f1_score", group: str = "experiment_id") -> Column:
    """Position of a run within its group, by ``metric`` descending then run id ascending."""
    return F.row_number().over(Window.partitionBy(group).orderBy(F.desc(metric), F.asc("run_id")))
