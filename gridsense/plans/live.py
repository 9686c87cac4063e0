"""Jobs over the live readings feed, each run as a streaming query over ``current_readings``.

A job streams everything that has landed (available-now trigger), keeps its progress in a
checkpoint under its workspace, and returns the table its sink produced.  Without a workspace it starts
anew; with that of an earlier call it takes up only what has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import count_if, valid_reading
from gridsense.operators.changes import drop_verbatim_repeats, merge_upsert
from gridsense.operators.metrics import distribution_distance

from gridsense.schemas import CURRENT_READINGS_SCHEMA, READING_COLS
from gridsense.session import new_workspace
from gridsense.sources.tables import read_table, table_path
from gridsense.streaming import jobs
from gridsense.streaming.curation import follow_curation
from gridsense.streaming.features import follow_features
from gridsense.streaming.outages import follow_outages
from gridsense.streaming.silences import follow_silences
from gridsense.streaming.sources import stream_parquet


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(tables_dir, "current_readings"), CURRENT_READINGS_SCHEMA)


def stream_running_avg(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """All-time running mean of reading_1 per device type and status, ordered by device type."""
    ws = workspace or new_workspace(spark, "running_avg")
    table = jobs.run_complete(jobs.running_avg(_live(spark, tables_dir)), f"{ws}/table", f"{ws}/_checkpoint")
    return table.orderBy(F.col("device_type").asc_nulls_first())


STREAM_RUNNING_AVG_SQL = """
SELECT device_type, device_operational_status, avg(reading_1) AS average
FROM current_readings GROUP BY 1, 2 ORDER BY device_type ASC NULLS FIRST
"""


def stream_sliding_agg(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Count and mean reading_1 per device type and status in 2-minute windows sliding by 1."""
    ws = workspace or new_workspace(spark, "sliding_agg")
    agg = jobs.sliding_agg(_live(spark, tables_dir))
    return jobs.run_update_merge(agg, f"{ws}/table", f"{ws}/_checkpoint", agg.columns[:-2])


def _sliding_sql(join_plants: bool) -> str:
    src = ("SELECT r.*, p.plant_id, p.plant_type FROM current_readings r JOIN plants p ON r.device_id = p.device_id"
           if join_plants else "SELECT * FROM current_readings")
    keys = "plant_id, plant_type, device_type, device_operational_status" if join_plants \
        else "device_type, device_operational_status"
    return f"""
WITH r AS (SELECT *, date_trunc('minute', timezone('UTC', reading_time)) AS b FROM ({src}) s
           WHERE reading_time IS NOT NULL),
w AS (SELECT b AS ws, * FROM r UNION ALL SELECT b - INTERVAL 1 MINUTE AS ws, * FROM r)
SELECT ws AS window_start, ws + INTERVAL 2 MINUTE AS window_end, {keys},
  count(device_type) AS count, avg(reading_1) AS average
FROM w GROUP BY ws, {keys}
"""


STREAM_SLIDING_AGG_SQL = _sliding_sql(False)


def latest_windows(spark: SparkSession, tables_dir: str, k: int = 10, workspace: str | None = None) -> DataFrame:
    """The ``k`` latest rows of the sliding aggregate, newest window first; complete mode keeps
    just the sorted top rows in the sink table."""
    ws = workspace or new_workspace(spark, "latest_windows")
    agg = jobs.latest_rows(jobs.sliding_agg(_live(spark, tables_dir)), k)
    return jobs.latest_rows(jobs.run_complete(agg, f"{ws}/table", f"{ws}/_checkpoint"), k)


LATEST_WINDOWS_SQL = f"""
SELECT * FROM ({STREAM_SLIDING_AGG_SQL})
ORDER BY window_start DESC, device_type ASC NULLS FIRST, device_operational_status ASC NULLS FIRST LIMIT 10
"""


def stream_plant_agg(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Live readings joined to plants, counted and averaged in sliding windows per plant group."""
    ws = workspace or new_workspace(spark, "plant_agg")
    plants = read_table(spark, tables_dir, "plants")
    agg = jobs.plant_sliding_agg(_live(spark, tables_dir), plants)
    return jobs.run_update_merge(agg, f"{ws}/table", f"{ws}/_checkpoint", agg.columns[:-2])


STREAM_PLANT_AGG_SQL = _sliding_sql(True)

_DASHBOARD_ORDER = ("device_type", "plant_id", "plant_type", "device_operational_status")


def stream_plant_dashboard(spark: SparkSession, tables_dir: str, k: int = 10,
                           workspace: str | None = None) -> DataFrame:
    """The dashboard job: the ``k`` latest plant window rows, replacing the dashboard table after
    every micro-batch; progress is kept in a checkpoint so a restart resumes."""
    ws = workspace or new_workspace(spark, "plant_dashboard")
    plants = read_table(spark, tables_dir, "plants")
    agg = jobs.latest_rows(jobs.plant_sliding_agg(_live(spark, tables_dir), plants), k, _DASHBOARD_ORDER)
    table = jobs.run_complete(agg, f"{ws}/dashboard", f"{ws}/_checkpoint")
    return jobs.latest_rows(table, k, _DASHBOARD_ORDER)


STREAM_PLANT_DASHBOARD_SQL = f"""
SELECT * FROM ({STREAM_PLANT_AGG_SQL})
ORDER BY window_start DESC, device_type ASC NULLS FIRST, plant_id ASC NULLS FIRST,
  plant_type ASC NULLS FIRST, device_operational_status ASC NULLS FIRST LIMIT 10
"""


def stream_enrich_gold(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Live readings left-joined with plants, appended to the gold table as they arrive."""
    ws = workspace or new_workspace(spark, "enrich_gold")
    plants = read_table(spark, tables_dir, "plants")
    return jobs.enrich_gold(_live(spark, tables_dir), plants, f"{ws}/gold", f"{ws}/_checkpoint")


STREAM_ENRICH_GOLD_SQL = """
SELECT r.device_id, r.id, r.reading_time, r.device_type, r.device_operational_status,
  r.reading_1, r.reading_2, r.reading_3, r.ingest_time, p.plant_id, p.plant_type, p.start_date, p.end_date
FROM current_readings r LEFT JOIN plants p ON r.device_id = p.device_id
"""


def stream_watermarked_counts(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Five-minute counts per device type with a 10-minute watermark bounding the state; the
    table holds every window, closed or not, with its latest count."""
    ws = workspace or new_workspace(spark, "watermarked_counts")
    agg = jobs.watermarked_counts(_live(spark, tables_dir))
    return jobs.run_update_merge(agg, f"{ws}/changes", f"{ws}/_checkpoint", ["window_start", "device_type"])


def stream_upsert_readings(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """The latest delivery of every live reading, merged by id batch after batch."""
    ws = workspace or new_workspace(spark, "upsert_readings")
    return jobs.upsert_latest_by_id(_live(spark, tables_dir), f"{ws}/table", f"{ws}/_checkpoint")


STREAM_UPSERT_READINGS_SQL = """
SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, ingest_time DESC
"""


def stream_dedup_readings(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Each live reading appended to silver once: its first delivery by ingest time."""
    ws = workspace or new_workspace(spark, "dedup_readings")
    return jobs.append_first_delivery(_live(spark, tables_dir), f"{ws}/silver", f"{ws}/_checkpoint")


STREAM_DEDUP_READINGS_SQL = """
SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, ingest_time ASC
"""


def stream_window_features(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Five-minute features of every live reading from what had arrived when it came in, so that a
    model trained on them is scored on what it would see in service."""
    return follow_features(_live(spark, tables_dir), workspace or new_workspace(spark, "window_features"))


STREAM_WINDOW_FEATURES_SQL = """
WITH f AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', reading_time), TIMESTAMP '1970-01-01') AS ws
           FROM (SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, ingest_time) d
           WHERE device_id IS NOT NULL AND reading_time IS NOT NULL),
m AS (
  SELECT r.id, r.ingest_time, avg(o.reading_1) AS mean_5m_reading_1, avg(o.reading_2) AS mean_5m_reading_2,
    avg(o.reading_3) AS mean_5m_reading_3, row_number() OVER (PARTITION BY r.id ORDER BY o.ws DESC) AS rn
  FROM f r JOIN f o ON r.device_id = o.device_id AND o.ingest_time <= r.ingest_time AND o.ws < r.ws
  GROUP BY r.id, r.ingest_time, o.ws)
SELECT id, ingest_time, mean_5m_reading_1, mean_5m_reading_2, mean_5m_reading_3 FROM m WHERE rn = 1
"""


def stream_sessionized_outages(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Runs of consecutive abnormal live readings per device, to alert on sustained faults."""
    return follow_outages(_live(spark, tables_dir), workspace or new_workspace(spark, "outages"))


STREAM_SESSIONIZED_OUTAGES_SQL = """
WITH f AS (SELECT *, coalesce(upper(trim(device_operational_status)) <> 'NOMINAL', false) AS abnormal
           FROM (SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, ingest_time) d
           WHERE device_id IS NOT NULL AND reading_time IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE NOT abnormal) OVER (
        PARTITION BY device_id ORDER BY reading_time, id ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT device_id, arg_min(id, (reading_time, id)) AS start_id, min(reading_time) AS start_time,
  max(reading_time) AS end_time, count(*) AS length
FROM n WHERE abnormal GROUP BY device_id, run
"""


def stream_silent_devices(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """When devices in service stopped sending for more than an hour, and when they came back, so that dead
    sensors are noticed."""
    in_service = read_table(spark, tables_dir, "plants").where("end_date IS NULL").select("device_id").distinct()
    return follow_silences(_live(spark, tables_dir), in_service, workspace or new_workspace(spark, "silences"))


STREAM_SILENT_DEVICES_SQL = """
WITH s AS (SELECT DISTINCT device_id FROM plants WHERE end_date IS NULL),
a AS (SELECT device_id, ingest_time, lead(ingest_time) OVER (PARTITION BY device_id ORDER BY ingest_time) AS back_at,
        max(ingest_time) OVER () AS newest FROM current_readings)
SELECT s.device_id, a.ingest_time AS silent_since, a.back_at FROM s LEFT JOIN a ON s.device_id = a.device_id
WHERE a.ingest_time IS NULL OR coalesce(a.back_at, a.newest) > a.ingest_time + INTERVAL 1 HOUR
"""


def curate_live_feed(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Live readings as clean as the history: each once, bad values repaired from the device's neighbouring
    readings, corrupted ones left out and device ids corrected."""
    history = merge_upsert(drop_verbatim_repeats(read_table(spark, tables_dir, "readings")),
                           read_table(spark, tables_dir, "backfill"), ["id"])
    return follow_curation(_live(spark, tables_dir), history, workspace or new_workspace(spark, "curated_feed"))


CURATE_LIVE_FEED_SQL = """
WITH h AS (SELECT DISTINCT * FROM readings WHERE id NOT IN (SELECT id FROM backfill)),
l AS (SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, ingest_time),
s AS (SELECT *, false AS live FROM h UNION ALL BY NAME SELECT *, false AS live FROM backfill
      UNION ALL BY NAME SELECT * EXCLUDE (ingest_time), true AS live FROM l),
n AS (SELECT *, coalesce(reading_1 = 999.99, false) OR coalesce(reading_2 = 999.99, false)
        OR coalesce(reading_3 = 999.99, false) AS bad,
        (lag(reading_1, 1, 0) OVER w + lead(reading_1, 1, 0) OVER w) / 2 AS m1,
        (lag(reading_2, 1, 0) OVER w + lead(reading_2, 1, 0) OVER w) / 2 AS m2,
        (lag(reading_3, 1, 0) OVER w + lead(reading_3, 1, 0) OVER w) / 2 AS m3
      FROM s WINDOW w AS (PARTITION BY device_id ORDER BY reading_time NULLS FIRST, id))
SELECT id, reading_time, device_type,
  CASE WHEN length(device_id) >= 9
        AND device_id = left(device_id, 6) || repeat(substr(device_id, 6, 1), length(device_id) - 6)
       THEN left(device_id, 6) ELSE device_id END AS device_id, device_operational_status,
  CASE WHEN bad THEN m1 ELSE reading_1 END AS reading_1, CASE WHEN bad THEN m2 ELSE reading_2 END AS reading_2,
  CASE WHEN bad THEN m3 ELSE reading_3 END AS reading_3
FROM n WHERE live AND device_operational_status IS DISTINCT FROM 'CORRUPTED'
"""


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and reading, how far the live feed's values have moved from the history's.

    ``distance`` is the greatest difference between the two distributions: 0 if they agree, 1 if they do not
    overlap.  Missing and marked values are left out; a device of only one table has no distance."""
    live = read_table(spark, tables_dir, "current_readings")
    first = live.groupBy("id").agg(F.min(F.struct("ingest_time", "device_id", *READING_COLS)).alias("r")).select("r.*")
    both = (drop_verbatim_repeats(read_table(spark, tables_dir, "readings")).select(
                "device_id", *READING_COLS, F.lit(False).alias("later"))
            .union(first.select("device_id", *READING_COLS, F.lit(True))).where("device_id IS NOT NULL"))
    values = both.select("device_id", "later", F.explode(F.array(
        *[F.struct(F.lit(c).alias("feature"), F.when(valid_reading(c), F.col(c)).alias("value")) for c in READING_COLS]
        )).alias("v")).select("device_id", "later", "v.*")
    apart = distribution_distance(values.where("value IS NOT NULL"), ["device_id", "feature"], new_workspace(spark, "drift"))
    devices = both.select("device_id").distinct().select(
        "device_id", F.explode(F.array(*[F.lit(c) for c in READING_COLS])).alias("feature"))
    return devices.join(apart, ["device_id", "feature"], "left").select(
        "device_id", "feature", F.coalesce("n_before", F.lit(0)).alias("history_values"),
        F.coalesce("n_after", F.lit(0)).alias("live_values"), "distance")


FEATURE_DRIFT_REPORT_SQL = """
WITH l AS (SELECT DISTINCT ON (id) * FROM current_readings ORDER BY id, ingest_time),
r AS (SELECT device_id, 0 AS later, reading_1, reading_2, reading_3 FROM (SELECT DISTINCT * FROM readings) h
      UNION ALL SELECT device_id, 1, reading_1, reading_2, reading_3 FROM l),
v AS (SELECT device_id, later, unnest(['reading_1', 'reading_2', 'reading_3']) AS feature,
        unnest([reading_1, reading_2, reading_3]) AS x FROM r WHERE device_id IS NOT NULL),
n AS (SELECT device_id, feature, count(*) FILTER (WHERE later = 0 AND x <> 999.99) AS h,
        count(*) FILTER (WHERE later = 1 AND x <> 999.99) AS c FROM v GROUP BY 1, 2),
s AS (SELECT device_id, feature, count(*) FILTER (WHERE later = 0) OVER w AS h, count(*) FILTER (WHERE later = 1) OVER w AS c
      FROM v WHERE x <> 999.99 WINDOW w AS (PARTITION BY device_id, feature ORDER BY x))
SELECT n.device_id, n.feature, n.h AS history_values, n.c AS live_values,
  CASE WHEN n.h > 0 AND n.c > 0 THEN max(abs(s.h / n.h - s.c / n.c)) END AS distance
FROM n LEFT JOIN s ON n.device_id = s.device_id AND n.feature = s.feature GROUP BY n.device_id, n.feature, n.h, n.c
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, how late live readings land after their device time: deliveries, deliveries
    more than five minutes and more than a day late, and the greatest delay in seconds."""
    delivered = read_table(spark, tables_dir, "current_readings").where(F.col("reading_time").isNotNull())
    delay = (F.unix_micros("ingest_time") - F.unix_micros("reading_time")) / F.lit(1_000_000.0)
    return (delivered.select("device_id", delay.alias("_delay")).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), count_if(F.col("_delay") > 300).alias("late_5m"),
                 count_if(F.col("_delay") > 86400).alias("late_1d"),
                 F.max("_delay").alias("max_delay_seconds")))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT device_id, (epoch_us(ingest_time) - epoch_us(reading_time)) / 1000000.0 AS delay
           FROM current_readings WHERE reading_time IS NOT NULL)
SELECT device_id, count(*) AS deliveries, count(*) FILTER (WHERE delay > 300) AS late_5m,
  count(*) FILTER (WHERE delay > 86400) AS late_1d, CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY device_id
"""
