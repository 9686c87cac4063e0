"""Reports over the raw reading history: counts, lookups, data-quality profiles.

Each job reads the tables from ``tables_dir`` and returns a DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over views named after the tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import any_sentinel, corrected_device_id, count_if, is_abnormal, is_mistyped_device_id, \
    is_sentinel, utc_date, valid_reading
from gridsense.operators.changes import delete_where, drop_verbatim_repeats, update_where
from gridsense.operators.snapshots import SnapshotTable
from gridsense.operators.ranking import exact_medians
from gridsense.operators.sequence import running_count, with_neighbours
from gridsense.operators.windows import latest_per_key
from gridsense.schemas import INPUT_TABLES, READING_COLS, READINGS_COLUMNS, READINGS_SCHEMA, SENTINEL
from gridsense.session import new_workspace
from gridsense.sources.tables import read_declared, read_table, table_path

STATUS = "device_operational_status"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


# --- load ---------------------------------------------------------------------------------------

def load_bronze(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Reads the raw readings with the declared eight-column schema and stores them unchanged as the
    bronze table at ``dest``.  A rerun replaces the table: it commits a new full version, which is
    what readers of the table see, never a second copy appended to the first.  Row count and rows
    per reading date are measured during the write and kept on the returned frame's
    ``load_report`` attribute."""
    dest = dest or f"{new_workspace(spark, 'bronze')}/bronze"
    raw = read_declared(spark, table_path(tables_dir, "readings"), READINGS_SCHEMA)
    table = SnapshotTable(spark, dest)
    version = table.commit(raw, "WRITE")
    bronze = table.read(version)
    bronze.load_report = {"rows": table.history().where(F.col("version") == version).first()["rows"],
                          "path": table.version_path(version),
                          "rows_per_date": daily_counts_of(bronze)}
    return bronze


# --- simple counts -------------------------------------------------------------------------------

def daily_counts_of(df: DataFrame) -> DataFrame:
    return df.groupBy(utc_date("reading_time").alias("reading_date")).agg(F.count(F.lit(1)).alias("count"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC calendar date; rows without a time form one NULL date."""
    return daily_counts_of(_readings(spark, tables_dir))


DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', reading_time) AS DATE) AS reading_date, count(*) AS count
FROM readings GROUP BY 1
"""


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per status exactly as stored, commonest first."""
    return (_readings(spark, tables_dir).groupBy(STATUS).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.col(STATUS).asc_nulls_last()))


STATUS_COUNTS_SQL = """
SELECT device_operational_status, count(*) AS count FROM readings
GROUP BY 1 ORDER BY count DESC, device_operational_status ASC NULLS LAST
"""


def device_id_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per device id as stored, rarest first, so mistyped ids stand out."""
    return (_readings(spark, tables_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc("count"), F.col("device_id").asc_nulls_last()))


DEVICE_ID_RARITY_SQL = """
SELECT device_id, count(*) AS count FROM readings
GROUP BY 1 ORDER BY count ASC, device_id ASC NULLS LAST
"""


def distinct_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct status values as stored (no normalisation)."""
    return _readings(spark, tables_dir).select(STATUS).distinct()


DISTINCT_STATUSES_SQL = "SELECT DISTINCT device_operational_status FROM readings"


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table, in one job."""
    parts = [read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in INPUT_TABLES)


# --- lookups and projections ---------------------------------------------------------------------

def device_exceptions(spark: SparkSession, tables_dir: str, device_id: str = "9Y9N7T") -> DataFrame:
    """One device's readings whose status is present and not exactly NOMINAL.

    Both predicates reach the Parquet scan as pushed filters, so row groups of other devices are
    skipped using their statistics (more so after the table is clustered by device and status).
    """
    df = _readings(spark, tables_dir)
    return df.where((F.col("device_id") == device_id) & F.col(STATUS).isNotNull()
                    & (F.col(STATUS) != "NOMINAL"))


DEVICE_EXCEPTIONS_SQL = """
SELECT * FROM readings
WHERE device_id = '9Y9N7T' AND device_operational_status IS NOT NULL
  AND device_operational_status <> 'NOMINAL'
"""


def unlabeled_readings(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The history without its label: the seven columns a scoring job receives; written as a table."""
    dest = dest or f"{new_workspace(spark, 'unlabeled')}/unlabeled_readings"
    _readings(spark, tables_dir).drop(STATUS).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


UNLABELED_READINGS_SQL = """
SELECT id, reading_time, device_type, device_id, reading_1, reading_2, reading_3 FROM readings
"""


def preview_readings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows in id order (a top-n, so each task keeps only its own best n)."""
    return _readings(spark, tables_dir).orderBy("id").limit(n)


PREVIEW_READINGS_SQL = "SELECT * FROM readings ORDER BY id LIMIT 10"


def sentinel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where any reading holds the bad-value marker 999.99 exactly; repeats kept."""
    return _readings(spark, tables_dir).where(" OR ".join(f"{name} = {SENTINEL}D" for name in READING_COLS))


SENTINEL_ROWS_SQL = """
SELECT * FROM readings WHERE reading_1 = 999.99 OR reading_2 = 999.99 OR reading_3 = 999.99
"""


# --- single-step changes written as snapshots ----------------------------------------------------

def delete_corrupted(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Removes rows whose status is exactly 'CORRUPTED' and writes the result as a new snapshot.

    The rows removed are counted during the write; see ``delete_report`` on the result."""
    ws = workspace or new_workspace(spark, "delete_corrupted")
    table = SnapshotTable(spark, f"{ws}/history")
    table.commit(_readings(spark, tables_dir), "CREATE TABLE AS SELECT")
    before = table.read(0)
    obs = Observation("deleted")
    hit = F.coalesce(F.col(STATUS) == "CORRUPTED", F.lit(False))
    kept = delete_where(before.observe(obs, count_if(hit).alias("removed")), F.col(STATUS) == "CORRUPTED")
    version = table.commit(kept, "DELETE")
    out = table.read(version)
    out.delete_report = {"removed": obs.get["removed"], "version": version}
    return out


DELETE_CORRUPTED_SQL = """
SELECT * FROM readings WHERE device_operational_status IS DISTINCT FROM 'CORRUPTED'
"""


def correct_device_ids(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Cuts mistyped device ids (six characters plus three or more repeats of the sixth) to six
    characters and writes the result as a new snapshot; the number corrected is reported."""
    ws = workspace or new_workspace(spark, "correct_ids")
    table = SnapshotTable(spark, f"{ws}/history")
    table.commit(_readings(spark, tables_dir), "CREATE TABLE AS SELECT")
    before = table.read(0)
    obs = Observation("corrected")
    fixed = update_where(before.observe(obs, count_if(is_mistyped_device_id()).alias("corrected")),
                         {"device_id": corrected_device_id()}, is_mistyped_device_id())
    version = table.commit(fixed, "UPDATE")
    out = table.read(version)
    out.update_report = {"corrected": obs.get["corrected"], "version": version}
    return out


MISTYPED_SQL = ("length(device_id) >= 9 AND device_id = left(device_id, 6) "
                "|| repeat(substr(device_id, 6, 1), length(device_id) - 6)")

CORRECT_DEVICE_IDS_SQL = f"""
SELECT id, reading_time, device_type,
  CASE WHEN {MISTYPED_SQL} THEN left(device_id, 6) ELSE device_id END AS device_id,
  device_operational_status, reading_1, reading_2, reading_3
FROM readings
"""


# --- data-quality profiles -----------------------------------------------------------------------

def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that occur in two or more rows, with the number of copies and whether they are all equal.

    One shuffle on id: the distinct row variants are counted per id in the same aggregate."""
    df = _readings(spark, tables_dir)
    return (df.groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                                 F.count_distinct(F.struct(*df.columns)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select("id", "copies", (F.col("_variants") == 1).alias("identical")))


DUPLICATE_READINGS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT (id, reading_time, device_type, device_id,
  device_operational_status, reading_1, reading_2, reading_3)) = 1 AS identical
FROM readings GROUP BY id HAVING count(*) > 1
"""


def sentinel_rate_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: rows, bad values per reading, and the share of rows with any bad value."""
    df = drop_verbatim_repeats(_readings(spark, tables_dir))
    return (df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(is_sentinel("reading_1")).alias("bad_1"),
        count_if(is_sentinel("reading_2")).alias("bad_2"),
        count_if(is_sentinel("reading_3")).alias("bad_3"),
        count_if(any_sentinel()).alias("_bad"))
        .select("device_id", "rows", "bad_1", "bad_2", "bad_3",
                (F.col("_bad") / F.col("rows")).alias("bad_share")))


SENTINEL_RATE_BY_DEVICE_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings)
SELECT device_id, count(*) AS rows,
  count(*) FILTER (WHERE reading_1 = 999.99) AS bad_1,
  count(*) FILTER (WHERE reading_2 = 999.99) AS bad_2,
  count(*) FILTER (WHERE reading_3 = 999.99) AS bad_3,
  CAST(count(*) FILTER (WHERE reading_1 = 999.99 OR reading_2 = 999.99 OR reading_3 = 999.99) AS DOUBLE)
    / count(*) AS bad_share
FROM r GROUP BY device_id
"""


def device_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC date: rows, rows with a bad value, rows not NOMINAL, mean valid reading_1."""
    df = drop_verbatim_repeats(_readings(spark, tables_dir)).where(
        F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
    return df.groupBy("device_id", utc_date("reading_time").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(any_sentinel()).alias("bad_rows"),
        count_if(F.col(STATUS).isNull() | (F.col(STATUS) != "NOMINAL")).alias("not_nominal"),
        F.avg(F.when(valid_reading("reading_1"), F.col("reading_1"))).alias("mean_reading_1"))


DEVICE_DAILY_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE device_id IS NOT NULL AND reading_time IS NOT NULL)
SELECT device_id, CAST(timezone('UTC', reading_time) AS DATE) AS reading_date, count(*) AS rows,
  count(*) FILTER (WHERE reading_1 = 999.99 OR reading_2 = 999.99 OR reading_3 = 999.99) AS bad_rows,
  count(*) FILTER (WHERE device_operational_status IS NULL OR device_operational_status <> 'NOMINAL')
    AS not_nominal,
  avg(reading_1) FILTER (WHERE reading_1 IS NOT NULL AND reading_1 <> 999.99) AS mean_reading_1
FROM r GROUP BY 1, 2
"""


def latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's most recent reading (greatest time, then greatest id)."""
    df = _readings(spark, tables_dir).where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
    return latest_per_key(df, "device_id", ["reading_time", "id"]).select(*READINGS_COLUMNS)


LATEST_PER_DEVICE_SQL = """
SELECT DISTINCT id, reading_time, device_type, device_id, device_operational_status,
  reading_1, reading_2, reading_3
FROM (SELECT *, rank() OVER (PARTITION BY device_id ORDER BY reading_time DESC, id DESC) AS rk
      FROM readings WHERE device_id IS NOT NULL AND reading_time IS NOT NULL)
WHERE rk = 1
"""


# --- fault episodes ------------------------------------------------------------------------------

def fault_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive abnormal readings per device, in the device's reading order:
    episode number, first and last reading time, readings and the distinct statuses seen.

    The previous reading's state and the running count of episode starts are both computed per
    (device, time bucket) with offsets from neighbouring buckets, so a device with most of the
    readings is still spread over many tasks."""
    df = _readings(spark, tables_dir).where(F.col("device_id").isNotNull()).withColumn("_ab", is_abnormal())
    seq = with_neighbours(df, "device_id", "reading_time", "id", ["_ab"], dedup=True, keep_parts=True)
    starts = F.col("_ab") & ~F.coalesce(F.col("_prev._ab"), F.lit(False))
    numbered = running_count(seq, starts, "reading_time", "id", "episode")
    return (numbered.where(F.col("_ab")).groupBy("device_id", "episode")
            .agg(F.min("reading_time").alias("start_time"), F.max("reading_time").alias("end_time"),
                 F.count(F.lit(1)).alias("readings"),
                 F.sort_array(F.collect_set(STATUS)).alias("statuses")))


FAULT_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE device_id IS NOT NULL),
s AS (
  SELECT *, coalesce(upper(trim(device_operational_status)) <> 'NOMINAL', false) AS ab FROM r),
p AS (SELECT *, lag(ab) OVER w AS prev_ab FROM s
      WINDOW w AS (PARTITION BY device_id ORDER BY reading_time ASC NULLS FIRST, id)),
t AS (
  SELECT *, sum(CASE WHEN ab AND NOT coalesce(prev_ab, false) THEN 1 ELSE 0 END) OVER (
    PARTITION BY device_id ORDER BY reading_time ASC NULLS FIRST, id ROWS UNBOUNDED PRECEDING) AS episode
  FROM p)
SELECT device_id, CAST(episode AS BIGINT) AS episode, min(reading_time) AS start_time,
  max(reading_time) AS end_time, count(*) AS readings,
  list_sort(list_distinct(list(device_operational_status))) AS statuses
FROM t WHERE ab GROUP BY device_id, episode
"""


# --- outliers -----------------------------------------------------------------------------------

# Scores beyond this are outliers; 0.6745 makes the spread comparable to a standard deviation.
OUTLIER_SCORE, SPREAD_SCALE = 3.5, 0.6745


def sensor_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values far from what their device usually sends, to find bad ones that the marker misses.

    A value's score is its distance from the device's median, over the median of such distances.  Both
    medians are exact: equal values are counted first, and their order is found in slices of a device."""
    groups, work = ["device_id", "feature"], new_workspace(spark, "outliers")
    readings = drop_verbatim_repeats(_readings(spark, tables_dir)).where(F.col("device_id").isNotNull())
    values = readings.select("id", "device_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.when(valid_reading(c) & ~F.isnan(c), F.col(c)).alias("value"))
        for c in READING_COLS])).alias("v")).select("id", "device_id", "v.*").where(F.col("value").isNotNull())
    values.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    medians = exact_medians(counts, groups, "value", f"{work}/by_value")
    distance = F.abs(F.col("value") - F.col("median")).alias("distance")
    distances = counts.join(medians, groups).groupBy(*groups, distance).agg(F.sum("n").alias("n"))
    spreads = exact_medians(distances, groups, "distance", f"{work}/by_distance", "spread").where("spread > 0")
    score = F.round(F.lit(SPREAD_SCALE) * (F.col("value") - F.col("median")) / F.col("spread"), 6)
    return (values.join(medians.join(spreads, groups), groups).withColumn("score", score)
            .where(F.abs("score") > OUTLIER_SCORE).select("id", "feature", "device_id", "value", "median", "score"))


SENSOR_OUTLIERS_SQL = """
WITH v AS (SELECT id, device_id, unnest(['reading_1', 'reading_2', 'reading_3']) AS feature,
             unnest([reading_1, reading_2, reading_3]) AS value
           FROM (SELECT DISTINCT * FROM readings) r WHERE device_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY device_id, feature ORDER BY value) AS i,
        count(*) OVER (PARTITION BY device_id, feature) AS n
      FROM v WHERE value IS NOT NULL AND NOT isnan(value) AND value <> 999.99),
m AS (SELECT device_id, feature, sum(value) FILTER (WHERE i = (n + 1) // 2) AS low,
        sum(value) FILTER (WHERE i = n // 2 + 1) AS high FROM n GROUP BY 1, 2),
d AS (SELECT n.id, n.device_id, n.feature, n.value, n.n, (low + high) / 2 AS median, abs(value - (low + high) / 2) AS distance,
        row_number() OVER (PARTITION BY n.device_id, n.feature ORDER BY abs(value - (low + high) / 2)) AS i
      FROM n JOIN m ON n.device_id = m.device_id AND n.feature = m.feature),
s AS (SELECT device_id, feature, (sum(distance) FILTER (WHERE i = (n + 1) // 2)
        + sum(distance) FILTER (WHERE i = n // 2 + 1)) / 2 AS spread FROM d GROUP BY 1, 2),
r AS (SELECT d.id, d.feature, d.device_id, d.value, d.median, round(0.6745 * (d.value - d.median) / s.spread, 6) AS score
      FROM d JOIN s ON d.device_id = s.device_id AND d.feature = s.feature WHERE s.spread > 0)
SELECT * FROM r WHERE abs(score) > 3.5
"""
