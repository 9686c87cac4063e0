"""Neighbour rows within each device's series, without sending a device to a single task.

A device's readings form a series ordered by ``(reading_time NULLS FIRST, id)``.  A plain
``Window.partitionBy(device)`` puts every reading of a device into one task; with one device
holding a large share of all rows that task becomes the whole job.  Here the series is cut into
epoch-aligned time buckets (ranges of ids where the time is missing) and the data is hash-partitioned
once on ``(device, bucket)``:

* verbatim repeats can be removed inside that partitioning (no extra shuffle),
* ``lag``/``lead`` run per ``(device, bucket)``,
* the first and last row of every bucket come from an aggregate on the same partitioning, and a
  window over that small per-bucket table gives each bucket the last row of the previous non-empty
  bucket and the first row of the next one,
* those edge values are joined back on ``(device, bucket)``; the large side is already
  partitioned on the join key, so only the small per-bucket table moves.

The result equals that of the single per-device window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import time_bucket
from gridsense.operators.changes import partition_by_size

# Candidate bucket lengths in seconds, from one second to one week.
BUCKET_CHOICES = [1, 10, 60, 600, 3600, 6 * 3600, 86400, 7 * 86400]

# Rows a single device-bucket should hold at most.
TARGET_ROWS_PER_BUCKET = 100_000

# Rows without a time are ordered by id alone, and cut into ranges of 2 to this power ids.
ID_RANGE_BITS = 20

_BUCKET = "_seq_bucket"
_KEY = "_seq_key"
_NULL_KEY = "_seq_null_key"


def choose_buckets(df: DataFrame, key: str, time: str, target_rows: int = TARGET_ROWS_PER_BUCKET) -> tuple[int, int]:
    """Largest bucket length whose busiest device-bucket is expected to stay under ``target_rows``, and the
    number of rows.

    One cheap aggregation (two columns read, combined on every task) counts rows per device and
    hour; only two numbers reach the driver.
    """
    hours = df.groupBy(F.col(key), F.col(time).isNotNull().alias("timed"), time_bucket(time, 3600).alias("h")).count()
    hourly, rows = hours.agg(F.max(F.when(F.col("timed"), F.col("count"))), F.sum("count")).first()
    if not hourly:
        return BUCKET_CHOICES[-1], rows or 0
    best = BUCKET_CHOICES[0]
    for seconds in BUCKET_CHOICES:
        if hourly * seconds / 3600.0 <= target_rows:
            best = seconds
    return best, rows


def choose_bucket_seconds(df: DataFrame, key: str, time: str, target_rows: int = TARGET_ROWS_PER_BUCKET) -> int:
    """The bucket length of :func:`choose_buckets`."""
    return choose_buckets(df, key, time, target_rows)[0]


def series_bucket(time: str, tie: str, bucket_seconds: int) -> Column:
    """Number of a row's bucket in its series: ranges of ``tie`` for rows without a time, then time buckets."""
    untimed = F.shiftright(F.col(tie).cast("long"), ID_RANGE_BITS) - F.lit(2 ** 62)
    return F.when(F.col(time).isNull(), untimed).otherwise(time_bucket(time, bucket_seconds))


def partition_by_bucket(df: DataFrame, key: str, time: str, tie: str, bucket_seconds: int | None,
                        dedup: bool = False) -> DataFrame:
    """``df`` hash-partitioned on (key, NULL-key flag, bucket), optionally without verbatim
    repeats.  Adds the three partitioning columns.

    Without ``bucket_seconds``, buckets and tasks are made small enough for the rows."""
    rows = 0
    if bucket_seconds is None:
        bucket_seconds, rows = choose_buckets(df, key, time)
    out = (df.withColumn(_KEY, F.coalesce(F.col(key).cast("string"), F.lit("")))
           .withColumn(_NULL_KEY, F.col(key).isNull())
           .withColumn(_BUCKET, series_bucket(time, tie, bucket_seconds)))
    out = partition_by_size(out, rows, _KEY, _NULL_KEY, _BUCKET)
    return out.distinct() if dedup else out


def with_neighbours(df: DataFrame, key: str, time: str, tie: str, values: list[str],
                    bucket_seconds: int | None = None, prev_name: str = "_prev",
                    next_name: str = "_next", dedup: bool = False, keep_parts: bool = False) -> DataFrame:
    """Adds struct columns ``prev_name`` and ``next_name`` holding ``values`` of the previous and
    next row of the same ``key``, ordered by ``time`` (NULLs first) then ``tie``.

    A struct is NULL when there is no such row; a NULL value inside a present struct means the
    neighbour's value itself is NULL.  NULL keys form one series.  ``tie`` must be unique within a
    key for the order to be total (with ``dedup`` verbatim repeats are removed first).  With
    ``keep_parts`` the partitioning columns stay, for :func:`running_count` to reuse.
    """
    parts = [_KEY, _NULL_KEY, _BUCKET]
    rows = partition_by_bucket(df, key, time, tie, bucket_seconds, dedup)

    edge_struct = F.struct(*[F.col(c) for c in [time, tie, *values]])
    def value_of(s: str) -> Column:
        return F.struct(*[F.col(f"{s}.{v}").alias(v) for v in values])

    edges = rows.groupBy(*parts).agg(F.min(edge_struct).alias("_first"), F.max(edge_struct).alias("_last"))
    by_bucket = Window.partitionBy(_KEY, _NULL_KEY).orderBy(_BUCKET)
    edges = edges.select(*parts, F.lag(value_of("_last")).over(by_bucket).alias("_before"),
                         F.lead(value_of("_first")).over(by_bucket).alias("_after"))

    in_bucket = Window.partitionBy(*parts).orderBy(F.col(time).asc_nulls_first(), F.col(tie).asc())
    value_struct = F.struct(*[F.col(v) for v in values])
    inner = rows.select("*", F.lag(value_struct).over(in_bucket).alias("_in_prev"),
                        F.lead(value_struct).over(in_bucket).alias("_in_next"))
    joined = inner.join(edges, parts, "left")
    out = joined.select(*df.columns, *(parts if keep_parts else []),
                        F.coalesce("_in_prev", "_before").alias(prev_name),
                        F.coalesce("_in_next", "_after").alias(next_name))
    return out


def running_count(parted: DataFrame, flag: Column, time: str, tie: str, name: str) -> DataFrame:
    """Adds ``name``: how many rows up to and including this one in the key's series have ``flag``
    true.  ``parted`` carries the partitioning columns of :func:`with_neighbours` (``keep_parts``).

    Counts run per (key, bucket); each bucket is offset by the flags of the key's earlier buckets,
    taken from a small per-bucket table."""
    parts = [_KEY, _NULL_KEY, _BUCKET]
    marked = parted.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
    upto = (Window.partitionBy(*parts).orderBy(F.col(time).asc_nulls_first(), F.col(tie).asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = marked.withColumn("_local", F.sum("_flag").over(upto))
    totals = marked.groupBy(*parts).agg(F.sum("_flag").alias("_total"))
    earlier = (Window.partitionBy(_KEY, _NULL_KEY).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*parts, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    out = local.join(offsets, parts, "left")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_flag", "_local", "_offset", *parts)


def neighbour_value(struct_col: str, field: str, missing: Column | None = None) -> Column:
    """One field of a neighbour struct; ``missing`` stands in when there is no neighbour."""
    value = F.col(f"{struct_col}.{field}")
    if missing is None:
        return value
    return F.when(F.col(struct_col).isNull(), missing).otherwise(value)


def with_nearest_valid(df: DataFrame, key: str, time: str, tie: str, values: list[str], valid,
                       bucket_seconds: int | None = None, dedup: bool = False) -> DataFrame:
    """Adds ``<v>_prev_valid`` and ``<v>_next_valid``: the nearest earlier and later value of each
    column in the key's series for which ``valid(column)`` holds (NULL when there is none).

    Within a (key, bucket) partition the values come from ``last``/``first`` ignoring NULLs;
    across buckets each bucket's last and first valid values are carried over the small
    per-bucket table, so no task holds a whole key."""
    parts = [_KEY, _NULL_KEY, _BUCKET]
    rows = partition_by_bucket(df, key, time, tie, bucket_seconds, dedup)
    kept = {v: F.when(valid(v), F.col(v)) for v in values}
    order = [F.col(time).asc_nulls_first(), F.col(tie).asc()]
    w = Window.partitionBy(*parts).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    inner = rows.select("*", *[F.last(kept[v], ignorenulls=True).over(before).alias(f"_ip_{v}") for v in values],
                        *[F.first(kept[v], ignorenulls=True).over(after).alias(f"_in_{v}") for v in values])
    marks = []
    for v in values:
        s = F.when(valid(v), F.struct(F.col(time), F.col(tie), F.col(v).alias("v")))
        marks += [F.max(s).getField("v").alias(f"_bl_{v}"), F.min(s).getField("v").alias(f"_bf_{v}")]
    edges = rows.groupBy(*parts).agg(*marks)
    by_bucket = Window.partitionBy(_KEY, _NULL_KEY).orderBy(_BUCKET)
    edges = edges.select(*parts, *[F.last(f"_bl_{v}", ignorenulls=True).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_ep_{v}") for v in values],
        *[F.first(f"_bf_{v}", ignorenulls=True).over(
            by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias(f"_en_{v}") for v in values])
    joined = inner.join(edges, parts, "left")
    return joined.select(*df.columns,
                         *[F.coalesce(f"_ip_{v}", f"_ep_{v}").alias(f"{v}_prev_valid") for v in values],
                         *[F.coalesce(f"_in_{v}", f"_en_{v}").alias(f"{v}_next_valid") for v in values])


def nearest_times(df: DataFrame, key: str, time: str, tie: str, flag: Column, before: str, after: str,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Adds ``before`` and ``after``: the times of the key's nearest rows with ``flag`` that are strictly
    earlier and later than the row (NULL when there is none).  Every row has a ``time``.

    Windows run per (key, bucket); the nearest times of other buckets come from a small per-bucket table."""
    parts = [_KEY, _NULL_KEY, _BUCKET]
    rows = partition_by_bucket(df, key, time, tie, bucket_seconds).withColumn("_hit", F.when(flag, F.col(time)))
    micros, in_bucket = F.unix_micros(time), Window.partitionBy(*parts)
    # Both frames grow from the partition's start, so each row is added once.
    earlier = in_bucket.orderBy(micros.asc()).rangeBetween(Window.unboundedPreceding, -1)
    later = in_bucket.orderBy(micros.desc()).rangeBetween(Window.unboundedPreceding, -1)
    inner = rows.select("*", F.max("_hit").over(earlier).alias("_near_before"), F.min("_hit").over(later).alias("_near_after"))
    by_bucket = Window.partitionBy(_KEY, _NULL_KEY)
    edges = rows.groupBy(*parts).agg(F.min("_hit").alias("_first"), F.max("_hit").alias("_last")).select(
        *parts, F.max("_last").over(by_bucket.orderBy(F.col(_BUCKET).asc()).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_far_before"),
        F.min("_first").over(by_bucket.orderBy(F.col(_BUCKET).desc()).rowsBetween(
            Window.unboundedPreceding, -1)).alias("_far_after"))
    return inner.join(edges, parts, "left").select(
        *df.columns, F.coalesce("_near_before", "_far_before").alias(before),
        F.coalesce("_near_after", "_far_after").alias(after))
