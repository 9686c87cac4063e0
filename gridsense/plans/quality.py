"""Quality jobs: constrained inserts, row expectations, schema evolution and the tiered
bronze / dimension / silver / gold pipeline."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.operators.joins import enrich_left
from gridsense.operators.quality import (ConstrainedTable, ConstraintViolation, SchemaMismatch, append_evolving,
                                         expect_or_drop, expect_or_drop_observed, last_states, rule_failure_counts)
from gridsense.operators.snapshots import SnapshotTable
from gridsense.schemas import PLANTS_SCHEMA, READINGS_SCHEMA
from gridsense.session import new_workspace
from gridsense.sources.storage import committed_subfolders
from gridsense.sources.tables import read_declared, read_table, table_path, write_and_reload
from gridsense.streaming.jobs import run_append
from gridsense.streaming.sources import stream_parquet

# Rules of the clean silver table: no reading holds the bad-value marker.
NO_SENTINEL_RULES = {
    "reading1": "reading_1 != 999.99",
    "reading2": "reading_2 != 999.99",
    "reading3": "reading_3 != 999.99",
}

_ALL_RULES_SQL = " AND ".join(f"coalesce({e}, false)" for e in NO_SENTINEL_RULES.values())


def constrained_insert(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Creates a typed silver table with the three no-marker rules, inserts the readings that meet
    all rules, then attempts to insert readings whose reading_1 is 999.99, which is rejected as a
    whole.  Returns the table, which holds exactly the first insert."""
    ws = workspace or new_workspace(spark, "constrained")
    readings = read_table(spark, tables_dir, "readings")
    table = ConstrainedTable.create(spark, f"{ws}/silver_clean", READINGS_SCHEMA, NO_SENTINEL_RULES)
    table.insert(readings.where(F.expr(_ALL_RULES_SQL)))
    offending = readings.where(F.col("reading_1") == 999.99)
    if not offending.isEmpty():
        try:
            table.insert(offending)
        except ConstraintViolation:
            return table.read()
        raise AssertionError("an insert breaking a rule was accepted")
    return table.read()


CONSTRAINED_INSERT_SQL = f"SELECT * FROM readings WHERE {_ALL_RULES_SQL}"


def drop_bad_rows(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Drops readings failing any named no-marker rule, writes the kept rows as a table, and
    reports per rule how many rows failed it and how many were kept (one pass)."""
    ws = workspace or new_workspace(spark, "drop_bad_rows")
    readings = read_table(spark, tables_dir, "readings")
    kept, obs = expect_or_drop_observed(readings, {n: F.expr(e) for n, e in NO_SENTINEL_RULES.items()})
    kept.write.mode("errorifexists").parquet(f"{ws}/kept")
    m = obs.get
    rows = [(n, int(m[n]), int(m["_kept"])) for n in NO_SENTINEL_RULES]
    return spark.createDataFrame(rows, "rule STRING, failed BIGINT, kept BIGINT")


DROP_BAD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE NOT coalesce({e}, false)) AS failed, "
    f"count(*) FILTER (WHERE {_ALL_RULES_SQL}) AS kept FROM readings"
    for n, e in NO_SENTINEL_RULES.items())


QUARANTINE_RULES = {"status": "device_operational_status != 'CORRUPTED'", **NO_SENTINEL_RULES}


def quarantine_and_release(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Holds readings that break a quality rule in quarantine until the backfill brings a good row.

    Each run writes new versions of ``silver`` (the last row of every id that is not held), ``quarantine``
    (the held rows whole, with their reasons) and ``report`` (held and released ids per rule) under the
    workspace, so a run with the same input leaves the same tables.  Returns the state of every id that had
    a bad row."""
    ws = workspace or new_workspace(spark, "quarantine")
    history = read_table(spark, tables_dir, "readings").distinct().withColumn("arrival", F.lit(0))
    backfill = read_declared(spark, table_path(tables_dir, "backfill"), READINGS_SCHEMA).withColumn("arrival", F.lit(1))
    rules = {name: F.expr(rule) for name, rule in QUARANTINE_RULES.items()}
    states = write_and_reload(last_states(history.unionByName(backfill), rules, "id", "arrival"),
                              f"{ws}/states-{uuid.uuid4().hex[:12]}")
    SnapshotTable(spark, f"{ws}/silver").commit(states.where("NOT held").select("row.*"), "RELEASE")
    SnapshotTable(spark, f"{ws}/quarantine").commit(states.where("held").select("row.*", "failed_rules"), "HOLD")
    report = (states.select("held", F.explode("failed_rules").alias("rule")).groupBy("rule")
              .agg(F.count_if("held").alias("held"), F.count_if(~F.col("held")).alias("released")))
    SnapshotTable(spark, f"{ws}/report").commit(report, "REPORT")
    return states.where("failed_rules IS NOT NULL").select(
        "id", F.when(F.col("held"), "held").otherwise("released").alias("state"), "failed_rules")


QUARANTINE_AND_RELEASE_SQL = f"""
WITH r AS (SELECT *, 0 AS arrival FROM (SELECT DISTINCT * FROM readings) h UNION ALL SELECT *, 1 FROM backfill),
f AS (SELECT id, arrival, list_filter([{", ".join(
    f"CASE WHEN NOT coalesce({rule}, false) THEN '{name}' END" for name, rule in QUARANTINE_RULES.items())}],
    lambda n: n IS NOT NULL) AS failed FROM r)
SELECT id, CASE WHEN len(arg_max(failed, arrival)) > 0 THEN 'held' ELSE 'released' END AS state,
  arg_max(failed, arrival) FILTER (WHERE len(failed) > 0) AS failed_rules
FROM f GROUP BY id HAVING max(len(failed)) > 0
"""


def evolving_append(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Appends readings that carry two new random columns: refused by default, accepted with the
    widening option, after which old rows hold NULL in the new columns."""
    ws = workspace or new_workspace(spark, "evolving")
    path = f"{ws}/silver"
    target = read_table(spark, tables_dir, "readings").distinct()
    target.write.mode("errorifexists").parquet(path)
    new = spark.read.parquet(path).select("*", (F.rand(10000) / 8).alias("reading_4"),
                                          (F.rand(1000) / 9).alias("reading_5"))
    try:
        append_evolving(spark, path, new)
        raise AssertionError("an append with unknown columns was accepted")
    except SchemaMismatch:
        pass
    return append_evolving(spark, path, new, merge_schema=True)


def quality_tiers(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The tiered pipeline: bronze as read, the plant dimension, silver dropping rows that are
    CORRUPTED or hold a bad value (with failures counted per rule), and gold, silver left-joined
    with plants.  Silver and gold read bronze incrementally as a stream with a checkpoint, so the
    job resumes where it stopped.  Each table is registered in the session catalog with its tier
    as the ``quality`` table property.  Returns gold."""
    ws = workspace or new_workspace(spark, "tiers")
    db = "tiers_" + hashlib.sha256(ws.encode()).hexdigest()[:16]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{ws}/catalog'")

    def stored(df: DataFrame, name: str) -> str:
        """The folder of a table that is written once; what a stopped run left unfinished is ignored."""
        done = committed_subfolders(spark, ws, f"{name}-")
        if done:
            return min(done)
        path = f"{ws}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def register(name: str, path: str, tier: str) -> None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} USING parquet LOCATION '{path}' "
                  f"TBLPROPERTIES ('quality' = '{tier}')")

    bronze = stored(read_declared(spark, table_path(tables_dir, "readings"), READINGS_SCHEMA), "bronze")
    register("bronze", bronze, "Bronze")
    register("dim_plant", stored(read_declared(spark, table_path(tables_dir, "plants"), PLANTS_SCHEMA), "dim_plant"), "Dim")

    rules = {"not_corrupted": F.col("device_operational_status") != "CORRUPTED",
             "reading_1_valid": F.col("reading_1") != 999.99,
             "reading_2_valid": F.col("reading_2") != 999.99,
             "reading_3_valid": F.col("reading_3") != 999.99}
    bronze_stream = stream_parquet(spark, bronze, READINGS_SCHEMA)
    run_append(expect_or_drop(bronze_stream, rules), f"{ws}/silver", f"{ws}/_checkpoints/silver")
    stored(rule_failure_counts(spark.read.table(f"{db}.bronze"), rules), "silver_rule_failures")
    register("silver", f"{ws}/silver", "Silver")

    dim = spark.read.table(f"{db}.dim_plant")
    gold_stream = enrich_left(stream_parquet(spark, f"{ws}/silver", READINGS_SCHEMA), dim)
    gold = run_append(gold_stream, f"{ws}/gold", f"{ws}/_checkpoints/gold")
    register("gold", f"{ws}/gold", "Gold")
    return gold


QUALITY_TIERS_SQL = """
SELECT r.device_id, r.id, r.reading_time, r.device_type, r.device_operational_status,
  r.reading_1, r.reading_2, r.reading_3, p.plant_id, p.plant_type, p.start_date, p.end_date
FROM readings r LEFT JOIN plants p ON r.device_id = p.device_id
WHERE r.device_operational_status <> 'CORRUPTED' AND r.reading_1 <> 999.99
  AND r.reading_2 <> 999.99 AND r.reading_3 <> 999.99
"""
