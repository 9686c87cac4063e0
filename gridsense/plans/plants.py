"""Reports that join readings with the plant dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import count_if, is_fault, valid_reading
from gridsense.operators import joins
from gridsense.operators.changes import drop_verbatim_repeats
from gridsense.operators.overlaps import simultaneous
from gridsense.operators.sequence import with_neighbours
from gridsense.operators.windows import asof_join
from gridsense.session import new_workspace
from gridsense.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "plants")


def gold_detail(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Readings inner-joined with their plants on device: the nine-column gold detail table."""
    readings, plants = _inputs(spark, tables_dir)
    dest = dest or f"{new_workspace(spark, 'gold')}/gold_detail"
    joins.enrich_inner(readings, plants).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


GOLD_DETAIL_SQL = """
SELECT p.plant_id, r.device_id, p.plant_type, r.device_type, r.device_operational_status,
  r.reading_time, r.reading_1, r.reading_2, r.reading_3
FROM readings r JOIN plants p ON r.device_id = p.device_id
"""


def plant_status_counts(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Joined readings per plant, plant type, device type and status; written as the gold aggregate.

    Readings are counted per device, type and status before the join, so the join and the final
    aggregate handle a few thousand rows however large the history is."""
    readings, plants = _inputs(spark, tables_dir)
    dest = dest or f"{new_workspace(spark, 'gold')}/gold_counts"
    joins.plant_group_counts(readings, plants).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


PLANT_STATUS_COUNTS_SQL = """
SELECT p.plant_id, p.plant_type, r.device_type, r.device_operational_status, count(*) AS count
FROM readings r JOIN plants p ON r.device_id = p.device_id
GROUP BY 1, 2, 3, 4
"""


def enrich_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings left-joined with plants on device; unknown devices keep NULL plant columns."""
    readings, plants = _inputs(spark, tables_dir)
    return joins.enrich_left(readings, plants)


ENRICH_LEFT_SQL = """
SELECT r.device_id, r.id, r.reading_time, r.device_type, r.device_operational_status,
  r.reading_1, r.reading_2, r.reading_3, p.plant_id, p.plant_type, p.start_date, p.end_date
FROM readings r LEFT JOIN plants p ON r.device_id = p.device_id
"""


def plant_cross_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the dashboard's unkeyed pairing of readings with plant rows (see
    :func:`gridsense.operators.joins.plant_cross_counts`)."""
    readings, plants = _inputs(spark, tables_dir)
    return joins.plant_cross_counts(readings, plants)


PLANT_CROSS_COUNTS_SQL = """
SELECT p.plant_id, p.plant_type, r.device_type, r.device_operational_status,
  count(r.device_type) AS count
FROM readings r CROSS JOIN plants p
GROUP BY 1, 2, 3, 4
"""


def unknown_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids that send readings but have no plant row, with counts and first and last time."""
    readings, plants = _inputs(spark, tables_dir)
    return joins.unknown_devices(readings, plants)


UNKNOWN_DEVICES_SQL = """
SELECT device_id, count(*) AS readings, min(reading_time) AS first_seen, max(reading_time) AS last_seen
FROM readings r
WHERE device_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plants p WHERE p.device_id = r.device_id)
GROUP BY device_id
"""


def plant_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and UTC hour: joined readings, valid reading_1 values and their mean.

    Readings are summed per device and hour first; the join multiplies those partial sums by the
    device's plant rows and the final aggregate adds them per plant and hour."""
    readings, plants = _inputs(spark, tables_dir)
    df = drop_verbatim_repeats(readings).where(F.col("reading_time").isNotNull())
    per_device = (df.groupBy("device_id", F.date_trunc("hour", "reading_time").alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("_n"), count_if(valid_reading("reading_1")).alias("_v"),
                       F.sum(F.when(valid_reading("reading_1"), F.col("reading_1"))).alias("_s")))
    joined = per_device.join(plants.select("device_id", "plant_id"), "device_id", "inner")
    return (joined.groupBy("plant_id", "hour_start")
            .agg(F.sum("_n").cast("long").alias("readings"), F.sum("_v").cast("long").alias("valid"),
                 F.sum("_s").alias("_s"))
            .select("plant_id", "hour_start", "readings", "valid",
                    F.when(F.col("valid") > 0, F.col("_s") / F.col("valid")).alias("mean_reading_1")))


PLANT_HOURLY_LOAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE reading_time IS NOT NULL)
SELECT p.plant_id, date_trunc('hour', timezone('UTC', r.reading_time)) AS hour_start, count(*) AS readings,
  count(*) FILTER (WHERE r.reading_1 IS NOT NULL AND r.reading_1 <> 999.99) AS valid,
  avg(r.reading_1) FILTER (WHERE r.reading_1 IS NOT NULL AND r.reading_1 <> 999.99) AS mean_reading_1
FROM r JOIN plants p ON r.device_id = p.device_id
GROUP BY 1, 2
"""


def plant_as_of_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plant each device belonged to on the UTC date of each reading: the placement with the
    latest start date on or before that date (end dates are ignored)."""
    readings, plants = _inputs(spark, tables_dir)
    rows = (drop_verbatim_repeats(readings)
            .where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
            .select("id", "device_id", "reading_time", F.to_date("reading_time").alias("_day")))
    placements = (plants.select("device_id", F.to_date("start_date", "yyyy-MM-dd").alias("_start"),
                                "plant_id", "plant_type").distinct())
    joined = asof_join(rows, placements, "device_id", "_day", "_start", ["plant_id", "plant_type"])
    return joined.select("id", "device_id", "reading_time", "plant_id", "plant_type")


PLANT_AS_OF_READING_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE device_id IS NOT NULL AND reading_time IS NOT NULL),
p AS (SELECT DISTINCT device_id, CAST(start_date AS DATE) AS start_day, plant_id, plant_type FROM plants),
m AS (
  SELECT r.id, r.device_id, r.reading_time, p.plant_id, p.plant_type,
    row_number() OVER (PARTITION BY r.id ORDER BY p.start_day DESC) AS rn
  FROM r JOIN p ON r.device_id = p.device_id
   AND p.start_day <= CAST(timezone('UTC', r.reading_time) AS DATE))
SELECT id, device_id, reading_time, plant_id, plant_type FROM m WHERE rn = 1
"""


def device_placement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's plant placements as closed date ranges, with the readings sent during each.

    A placement ends on its end date or the day before the device's next placement, whichever is
    earlier; a current one has no last day.  Readings are counted per device and day before the join."""
    readings, plants = _inputs(spark, tables_dir)
    later = (Window.partitionBy("device_id").orderBy(F.unix_date("first_day"))
             .rangeBetween(1, Window.unboundedFollowing))
    placements = (plants.select("device_id", "plant_id", F.to_date("start_date", "yyyy-MM-dd").alias("first_day"),
                                F.to_date("end_date", "yyyy-MM-dd").alias("end_day")).distinct()
                  .withColumn("last_day", F.least("end_day", F.date_sub(F.min("first_day").over(later), 1)))
                  .drop("end_day"))
    daily = (drop_verbatim_repeats(readings).where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
             .groupBy(F.col("device_id").alias("sender"), F.to_date("reading_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("sent")))
    during = ((F.col("device_id") == F.col("sender")) & (F.col("day") >= F.col("first_day"))
              & (F.col("last_day").isNull() | (F.col("day") <= F.col("last_day"))))
    return (placements.join(daily, during, "left").groupBy("device_id", "plant_id", "first_day", "last_day")
            .agg(F.coalesce(F.sum("sent"), F.lit(0)).cast("long").alias("readings")))


DEVICE_PLACEMENT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings),
p AS (
  SELECT DISTINCT device_id, plant_id, CAST(start_date AS DATE) AS first_day, CAST(end_date AS DATE) AS end_day
  FROM plants),
q AS (
  SELECT device_id, plant_id, first_day, least(end_day, (
    SELECT min(n.first_day) - 1 FROM p n WHERE n.device_id = p.device_id AND n.first_day > p.first_day)) AS last_day
  FROM p)
SELECT q.device_id, q.plant_id, q.first_day, CAST(q.last_day AS DATE) AS last_day, count(r.device_id) AS readings
FROM q LEFT JOIN r ON r.device_id = q.device_id
  AND CAST(timezone('UTC', r.reading_time) AS DATE) BETWEEN q.first_day AND coalesce(q.last_day, DATE '9999-12-31')
GROUP BY 1, 2, 3, 4
"""


def plant_daily_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and UTC day: readings, the share of them that are NOMINAL, and hours without any.

    Every plant has a row for every day between the first and the last reading of the history.
    Readings are counted per device and hour before they meet the plants."""
    readings, plants = _inputs(spark, tables_dir)
    timed = readings.where(F.col("reading_time").isNotNull())
    first, last = timed.agg(F.to_date(F.min("reading_time")), F.to_date(F.max("reading_time"))).first()
    nominal = F.upper(F.trim("device_operational_status")) == "NOMINAL"
    hourly = (drop_verbatim_repeats(timed).where(F.col("device_id").isNotNull())
              .groupBy("device_id", F.date_trunc("hour", "reading_time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), count_if(nominal).alias("good")))
    daily = (hourly.join(plants.select("plant_id", "device_id").distinct(), "device_id")
             .groupBy("plant_id", "hour").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
             .groupBy("plant_id", F.to_date("hour").alias("reading_date"))
             .agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("hours")))
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    calendar = plants.select("plant_id").distinct().select("plant_id", F.explode(days).alias("reading_date"))
    return calendar.join(daily, ["plant_id", "reading_date"], "left").select(
        "plant_id", "reading_date", F.coalesce("n", F.lit(0)).cast("long").alias("readings"),
        (F.col("good") / F.col("n")).alias("nominal_share"),
        (24 - F.coalesce("hours", F.lit(0))).cast("int").alias("silent_hours"))


PLANT_DAILY_AVAILABILITY_SQL = """
WITH r AS (
  SELECT DISTINCT *, timezone('UTC', reading_time) AS utc_time FROM readings WHERE reading_time IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(utc_time) AS DATE), CAST(max(utc_time) AS DATE), INTERVAL 1 DAY)) AS DATE)
    AS reading_date FROM r),
d AS (SELECT DISTINCT plant_id, device_id FROM plants),
j AS (SELECT d.plant_id, r.* FROM r JOIN d ON r.device_id = d.device_id)
SELECT p.plant_id, days.reading_date, count(j.utc_time) AS readings,
  count(*) FILTER (WHERE upper(trim(j.device_operational_status)) = 'NOMINAL') / nullif(count(j.utc_time), 0)
    AS nominal_share,
  CAST(24 - count(DISTINCT hour(j.utc_time)) AS INTEGER) AS silent_hours
FROM (SELECT DISTINCT plant_id FROM plants) p CROSS JOIN days
LEFT JOIN j ON j.plant_id = p.plant_id AND CAST(j.utc_time AS DATE) = days.reading_date
GROUP BY 1, 2
"""


def plant_simultaneous_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which at least two devices of a plant were in fault at once, to tell trouble of
    the whole plant from single broken devices.

    A FAULT reading puts its device in fault until the device's next reading."""
    readings, plants = _inputs(spark, tables_dir)
    placed = drop_verbatim_repeats(readings).where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
    line = with_neighbours(placed.withColumn("at", F.col("reading_time")), "device_id", "reading_time", "id", ["at"])
    faults = line.where(is_fault() & (F.col("_next.at") > F.col("at"))).select(
        "device_id", F.col("at").alias("start_time"), F.col("_next.at").alias("end_time"))
    work = new_workspace(spark, "simultaneous_faults")
    faults.join(plants.select("plant_id", "device_id").distinct(), "device_id").write.parquet(f"{work}/faults")
    together = simultaneous(spark.read.parquet(f"{work}/faults"), "plant_id", "device_id", work)
    return together.select("plant_id", "start_time", "end_time", F.col("most").alias("most_devices"),
                           F.col("members").alias("devices"))


PLANT_SIMULTANEOUS_FAULTS_SQL = """
WITH n AS (SELECT *, lead(reading_time) OVER (PARTITION BY device_id ORDER BY reading_time, id) AS until
           FROM (SELECT DISTINCT * FROM readings) r WHERE device_id IS NOT NULL AND reading_time IS NOT NULL),
f AS (SELECT p.plant_id, p.device_id, n.reading_time AS a, n.until AS b
      FROM n JOIN (SELECT DISTINCT plant_id, device_id FROM plants) p ON n.device_id = p.device_id
      WHERE upper(trim(device_operational_status)) = 'FAULT' AND n.until > n.reading_time),
e AS (SELECT plant_id, t, sum(step) AS step
      FROM (SELECT plant_id, a AS t, 1 AS step FROM f UNION ALL SELECT plant_id, b, -1 FROM f) GROUP BY 1, 2),
l AS (SELECT plant_id, t, lead(t) OVER w AS u, sum(step) OVER w AS level FROM e WINDOW w AS (PARTITION BY plant_id ORDER BY t)),
g AS (SELECT *, count(*) FILTER (WHERE level < 2) OVER (PARTITION BY plant_id ORDER BY t) AS run FROM l),
s AS (SELECT plant_id, min(t) AS start_time, max(u) AS end_time, CAST(max(level) AS BIGINT) AS most_devices
      FROM g WHERE level >= 2 GROUP BY plant_id, run)
SELECT s.plant_id, start_time, end_time, most_devices, count(DISTINCT device_id) AS devices
FROM s JOIN f ON f.plant_id = s.plant_id AND f.a < s.end_time AND f.b > s.start_time GROUP BY 1, 2, 3, 4
"""
