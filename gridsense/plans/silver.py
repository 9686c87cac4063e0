"""Silver-table jobs: backfill merge, neighbour values, repair, status sequences, and the silver
table's snapshot history, time travel, clones, restore and expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import utc_date
from gridsense.operators.changes import drop_verbatim_repeats, merge_upsert, partition_by_size, row_changes
from gridsense.operators.metrics import class_report, class_report_sql, confusion_counts
from gridsense.operators.repair import interpolate_sentinels as interpolate
from gridsense.operators.repair import lag_lead as with_lag_lead
from gridsense.operators.sequence import with_neighbours
from gridsense.plans.curation import load_silver_history
from gridsense.schemas import READING_COLS, READINGS_SCHEMA
from gridsense.sources.tables import read_declared, read_table, table_path

STATUS = "device_operational_status"

_SILVER0 = "SELECT DISTINCT * FROM readings"
_SILVER1 = f"""
  SELECT * FROM ({_SILVER0}) s WHERE NOT EXISTS (SELECT 1 FROM backfill b WHERE b.id = s.id)
  UNION ALL
  SELECT id, reading_time, device_type, device_id, device_operational_status,
         reading_1, reading_2, reading_3 FROM backfill"""
_SERIES = "PARTITION BY device_id ORDER BY reading_time ASC NULLS FIRST, id ASC"


# --- backfill merge ------------------------------------------------------------------------------

def backfill_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver history with the backfill merged by id, written as silver version 1.

    Fails when the backfill holds an id twice."""
    run = load_silver_history(spark, tables_dir, through=1)
    return run.silver.read(1)


BACKFILL_UPSERT_SQL = _SILVER1


def backfill_impact_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading date: rows before and after the backfill merge, rows updated and rows inserted."""
    readings = read_table(spark, tables_dir, "readings")
    # Repeats share their id, so they are removed where the merge needs the rows, in tasks of bounded size.
    before = drop_verbatim_repeats(partition_by_size(readings, readings.count(), "id"))
    backfill = read_declared(spark, table_path(tables_dir, "backfill"), READINGS_SCHEMA)
    after = merge_upsert(before, backfill, ["id"])
    known = before.select("id").distinct().withColumn("_known", F.lit(True))
    flagged = backfill.join(known, "id", "left")
    date = utc_date("reading_time").alias("reading_date")
    zero = F.lit(0).cast("long")
    parts = [
        before.select(date, F.lit(1).cast("long").alias("rows_before"), zero.alias("rows_after"),
                      zero.alias("updated"), zero.alias("inserted")),
        after.select(date, zero.alias("rows_before"), F.lit(1).cast("long").alias("rows_after"),
                     zero.alias("updated"), zero.alias("inserted")),
        flagged.select(date, zero.alias("rows_before"), zero.alias("rows_after"),
                       F.when(F.col("_known"), 1).otherwise(0).cast("long").alias("updated"),
                       F.when(F.col("_known"), 0).otherwise(1).cast("long").alias("inserted")),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return tagged.groupBy("reading_date").agg(*[F.sum(c).cast("long").alias(c) for c in
                                                ["rows_before", "rows_after", "updated", "inserted"]])


BACKFILL_IMPACT_BY_DATE_SQL = f"""
WITH before AS ({_SILVER0}), after AS ({_SILVER1}),
f AS (SELECT b.*, EXISTS (SELECT 1 FROM before r WHERE r.id = b.id) AS known FROM backfill b),
t AS (
  SELECT CAST(timezone('UTC', reading_time) AS DATE) AS d, 1 AS rb, 0 AS ra, 0 AS u, 0 AS i FROM before
  UNION ALL SELECT CAST(timezone('UTC', reading_time) AS DATE), 0, 1, 0, 0 FROM after
  UNION ALL SELECT CAST(timezone('UTC', reading_time) AS DATE), 0, 0,
    CASE WHEN known THEN 1 ELSE 0 END, CASE WHEN known THEN 0 ELSE 1 END FROM f)
SELECT d AS reading_date, CAST(sum(rb) AS BIGINT) AS rows_before, CAST(sum(ra) AS BIGINT) AS rows_after,
  CAST(sum(u) AS BIGINT) AS updated, CAST(sum(i) AS BIGINT) AS inserted
FROM t GROUP BY d
"""


# --- neighbour values and repair -----------------------------------------------------------------

def lag_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the previous and next value of each reading of the same device."""
    out = with_lag_lead(read_table(spark, tables_dir, "readings"), dedup=True)
    cols = ["id", "device_id", "reading_time"]
    for v in READING_COLS:
        cols += [v, f"{v}_lag", f"{v}_lead"]
    return out.select(*cols)


LAG_LEAD_SQL = f"""
SELECT id, device_id, reading_time,
  reading_1, lag(reading_1, 1, 0) OVER w AS reading_1_lag, lead(reading_1, 1, 0) OVER w AS reading_1_lead,
  reading_2, lag(reading_2, 1, 0) OVER w AS reading_2_lag, lead(reading_2, 1, 0) OVER w AS reading_2_lead,
  reading_3, lag(reading_3, 1, 0) OVER w AS reading_3_lag, lead(reading_3, 1, 0) OVER w AS reading_3_lead
FROM ({_SILVER0}) WINDOW w AS ({_SERIES})
"""


def interpolate_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement values for every history row with a bad reading (mean of device neighbours)."""
    return interpolate(read_table(spark, tables_dir, "readings"), dedup=True)


def _interp_sql(source: str) -> str:
    return f"""
WITH nb AS (
  SELECT *,
    lag(reading_1, 1, 0) OVER w AS p1, lead(reading_1, 1, 0) OVER w AS n1,
    lag(reading_2, 1, 0) OVER w AS p2, lead(reading_2, 1, 0) OVER w AS n2,
    lag(reading_3, 1, 0) OVER w AS p3, lead(reading_3, 1, 0) OVER w AS n3
  FROM ({source}) WINDOW w AS ({_SERIES}))
SELECT id, reading_time, device_type, device_id, device_operational_status,
  (p1 + n1) / 2 AS reading_1, (p2 + n2) / 2 AS reading_2, (p3 + n3) / 2 AS reading_3
FROM nb WHERE reading_1 = 999.99 OR reading_2 = 999.99 OR reading_3 = 999.99
"""


INTERPOLATE_SENTINELS_SQL = _interp_sql(_SILVER0)


def repair_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after the backfill merge with interpolated readings written into the bad rows
    (silver version 2).  The interpolation table is written too, and the number of marker values
    still present (possible when both neighbours were bad) is reported by the run."""
    run = load_silver_history(spark, tables_dir, through=2)
    out = run.silver.read(2)
    out.repair_report = dict(run.report)
    return out


REPAIR_SILVER_SQL = f"""
WITH s AS ({_SILVER1}), i AS ({_interp_sql(_SILVER1)})
SELECT s.id, s.reading_time, s.device_type, s.device_id, s.device_operational_status,
  CASE WHEN i.id IS NULL THEN s.reading_1 ELSE i.reading_1 END AS reading_1,
  CASE WHEN i.id IS NULL THEN s.reading_2 ELSE i.reading_2 END AS reading_2,
  CASE WHEN i.id IS NULL THEN s.reading_3 ELSE i.reading_3 END AS reading_3
FROM s LEFT JOIN i ON s.id = i.id
"""


# --- status sequences ----------------------------------------------------------------------------

def _status_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "readings").where(F.col("device_id").isNotNull())
    seq = with_neighbours(df, "device_id", "reading_time", "id", [STATUS], dedup=True)
    return seq.where(F.col("_prev").isNotNull()).select(
        F.col(f"_prev.{STATUS}").alias("from_status"), F.col(STATUS).alias("to_status"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a device's status goes from one value to another between consecutive readings."""
    return _status_pairs(spark, tables_dir).groupBy("from_status", "to_status") \
        .agg(F.count(F.lit(1)).alias("transitions"))


_PAIRS = f"""
  SELECT lag(device_operational_status) OVER w AS from_status, device_operational_status AS to_status,
         row_number() OVER w AS rn
  FROM ({_SILVER0}) WHERE device_id IS NOT NULL WINDOW w AS ({_SERIES})"""

STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions FROM ({_PAIRS}) WHERE rn > 1 GROUP BY 1, 2
"""


def persistence_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the baseline that predicts each reading's status as the device's
    previous status."""
    pairs = _status_pairs(spark, tables_dir)
    return confusion_counts(pairs, label="to_status", prediction="from_status")


_PERSISTENCE_PAIRS = f"""
SELECT to_status AS label, from_status AS prediction, count(*) AS count FROM ({_PAIRS})
WHERE rn > 1 AND to_status IS NOT NULL AND from_status IS NOT NULL GROUP BY 1, 2
"""

PERSISTENCE_CONFUSION_COUNTS_SQL = _PERSISTENCE_PAIRS


def persistence_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the previous-status baseline."""
    return class_report(persistence_confusion_counts(spark, tables_dir))


PERSISTENCE_CLASS_REPORT_SQL = class_report_sql(_PERSISTENCE_PAIRS)


# --- snapshots of silver -------------------------------------------------------------------------

def silver_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions 0 to 4 of silver written by the curation steps, newest first."""
    run = load_silver_history(spark, tables_dir, through=4)
    return run.silver.history()


def read_as_of_version(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Silver as it was at ``version`` (after the backfill merge for version 1)."""
    run = load_silver_history(spark, tables_dir, through=4)
    return run.silver.read(version)


READ_AS_OF_VERSION_SQL = _SILVER1


def read_as_of_time(spark: SparkSession, tables_dir: str, when: dt.datetime | None = None) -> DataFrame:
    """Silver as it was at a point in time: the latest version committed at or before it.

    Without ``when``, the moment just after version 1 was committed is used."""
    run = load_silver_history(spark, tables_dir, through=4)
    if when is None:
        committed = run.silver.history().where(F.col("version") == 1).select(F.unix_micros("committed_at")).first()[0]
        when = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=committed)
    return run.silver.read_as_of_time(when)


def silver_version_changes(spark: SparkSession, tables_dir: str, earlier: int = 0, later: int = 4) -> DataFrame:
    """What the curation did to each reading between two versions of silver."""
    silver = load_silver_history(spark, tables_dir, through=max(4, earlier, later)).silver
    return row_changes(silver.read(earlier), silver.read(later))


_SILVER4 = f"""
SELECT id, reading_time, device_type,
  CASE WHEN length(device_id) >= 9 AND device_id = device_id[:6] || repeat(device_id[6], length(device_id) - 6)
    THEN device_id[:6] ELSE device_id END AS device_id,
  device_operational_status, reading_1, reading_2, reading_3
FROM ({REPAIR_SILVER_SQL}) v WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED'"""

SILVER_VERSION_CHANGES_SQL = f"""
WITH a AS ({_SILVER0}), b AS ({_SILVER4}),
d AS (SELECT coalesce(b.id, a.id) AS id,
    CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change,
    list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
                            for c in READINGS_SCHEMA.names if c != "id")}], lambda c: c IS NOT NULL) AS changed
  FROM a FULL JOIN b ON a.id = b.id)
SELECT id, change, CASE WHEN change = 'update' THEN changed END AS changed_columns
FROM d WHERE change <> 'update' OR len(changed) > 0
"""


def clone_version(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """An independent full copy of silver ``version`` as its own table, which records its source
    table and version."""
    run = load_silver_history(spark, tables_dir, through=4)
    clone = run.silver.deep_clone(version, f"{run.workspace}/silver_clone")
    return clone.read()


CLONE_VERSION_SQL = _SILVER1


def shallow_clone_version(spark: SparkSession, tables_dir: str, version: int = 1,
                          name: str = "silver_v1") -> DataFrame:
    """Names silver ``version`` as a view without copying data; expiry keeps that snapshot."""
    run = load_silver_history(spark, tables_dir, through=4)
    return run.silver.shallow_clone(version, name)


SHALLOW_CLONE_VERSION_SQL = _SILVER1


def rollback_to_version(spark: SparkSession, tables_dir: str, version: int = 1) -> DataFrame:
    """Restores silver ``version`` by writing its rows as the newest version (a RESTORE)."""
    run = load_silver_history(spark, tables_dir, through=4)
    run.silver.restore(version)
    return run.silver.read()


ROLLBACK_TO_VERSION_SQL = _SILVER1


def expire_snapshots(spark: SparkSession, tables_dir: str, retain_hours: float = 0.0) -> DataFrame:
    """Expires silver snapshots with zero retention while a shallow clone names version 1:
    every version but the latest and version 1 expires."""
    run = load_silver_history(spark, tables_dir, through=4)
    run.silver.shallow_clone(1, "silver_v1_kept")
    return run.silver.expire(retain_hours=retain_hours)


EXPIRE_SNAPSHOTS_SQL = """
SELECT CAST(v AS BIGINT) AS version, v NOT IN (1, 4) AS expired FROM range(5) t(v)
"""
