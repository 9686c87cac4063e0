"""Time-window aggregates, point-in-time features and as-of lookups.

Every operator here aggregates before it shuffles or works per (device, time bucket), so a
device with a large share of the readings never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import flatten_window
from gridsense.schemas import READING_COLS


def tumbling_means(df: DataFrame, key: str = "device_id", time: str = "reading_time",
                   values: list[str] = READING_COLS, size: str = "5 minutes",
                   prefix: str = "mean_5m_") -> DataFrame:
    """Mean of each value per key and epoch-aligned, half-open tumbling window.

    Rows without a time belong to no window.  NULL values are ignored; a window whose values are
    all NULL has a NULL mean.  The aggregate is computed partially on each task before the shuffle.
    """
    return (df.where(F.col(time).isNotNull())
            .groupBy(F.col(key), F.window(time, size).alias("window"))
            .agg(*[F.avg(v).alias(f"{prefix}{v}") for v in values])
            .select(key, *flatten_window("window"), *[f"{prefix}{v}" for v in values]))


def window_features(df: DataFrame, key: str = "device_id", time: str = "reading_time",
                    row_id: str = "id", values: list[str] = READING_COLS,
                    size: str = "5 minutes", prefix: str = "mean_5m_", dedup: bool = False,
                    keep_rows: bool = False) -> DataFrame:
    """Point-in-time features: each row gets the means of its key's latest closed window.

    The window chosen is the one with the greatest end not after the row's time (a row exactly at
    a window's end sees that window).  That is always the latest non-empty window *before* the
    row's own window, so one ``lag`` over the per-window aggregate, followed by an equi-join on the
    row's own window, gives the answer; this replaces a range join whose size is quadratic in the
    readings per device.

    The rows are hash-partitioned once on (key, window start).  Removing verbatim repeats
    (``dedup``), the per-window means and the final join all reuse that partitioning; only the
    small per-window table is shuffled again (by key, for the ``lag``).  Rows in a key's first
    window, or without key or time, get no row.  Returns ``row_id`` and the means, or with
    ``keep_rows`` every column of the row followed by the means.
    """
    cols = [f"{prefix}{v}" for v in values]
    rows = (df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .withColumn("_ws", F.window(time, size).start)
            .where(F.col("_ws").isNotNull())
            .repartition(key, "_ws"))
    if dedup:
        rows = rows.distinct()
    means = rows.groupBy(key, "_ws").agg(*[F.avg(v).alias(c) for v, c in zip(values, cols)])
    by_window = Window.partitionBy(key).orderBy("_ws")
    feats = (means.select(key, "_ws", F.lag(F.struct(*cols)).over(by_window).alias("_prev"))
             .where(F.col("_prev").isNotNull())
             .select(key, "_ws", *[F.col(f"_prev.{c}").alias(c) for c in cols]))
    joined = rows.join(feats, [key, "_ws"], "inner")
    if keep_rows:
        return joined.select(*df.columns, *cols)
    return joined.select(row_id, *cols)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per key.

    Implemented as ``max(struct(order..., row))`` per key, which is aggregated partially on each
    task before the shuffle, so a hot key costs one row per task, not one task for the key.
    """
    others = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in df.columns])


def asof_join(left: DataFrame, right: DataFrame, by: str, left_on: str, right_on: str,
              right_cols: list[str]) -> DataFrame:
    """For each left row, the right row of the same ``by`` whose ``right_on`` is the latest at or
    before the left row's ``left_on``; left rows without one are dropped.

    The right side is a dimension: its rows per key are turned into half-open validity ranges
    ``[right_on, next right_on)`` with a window over the (small) right table, so every left row
    matches at most one range through an equi-join on ``by`` plus a range filter.  Spark picks a
    broadcast join when the dimension's measured size allows it and a skew-split sort-merge join
    otherwise.
    """
    by_key = Window.partitionBy(by).orderBy(right_on)
    ranges = (right.select(by, right_on, *right_cols)
              .withColumn("_valid_to", F.lead(right_on).over(by_key))
              .withColumnRenamed(by, "_r_by").withColumnRenamed(right_on, "_valid_from"))
    cond = ((F.col(by) == F.col("_r_by")) & (F.col(left_on) >= F.col("_valid_from"))
            & (F.col("_valid_to").isNull() | (F.col(left_on) < F.col("_valid_to"))))
    return left.join(ranges, cond, "inner").drop("_r_by", "_valid_from", "_valid_to")
