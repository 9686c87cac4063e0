"""Feature tables, training sets and the chronological train/test split."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsense.operators.changes import assert_unique
from gridsense.operators.snapshots import SnapshotTable
from gridsense.operators.windows import window_features
from gridsense.schemas import READINGS_COLUMNS

FEATURE_COLUMNS = ["mean_5m_reading_1", "mean_5m_reading_2", "mean_5m_reading_3"]
TRAINING_COLUMNS = READINGS_COLUMNS + FEATURE_COLUMNS


def training_set(rows: DataFrame, features: DataFrame, key: str = "id",
                 first_feature: str = "mean_5m_reading_1") -> DataFrame:
    """Rows left-joined with their feature row by ``key``; rows without the first feature are
    dropped.  The label is kept as stored."""
    feats = features.select(key, *[c for c in features.columns if c != key])
    return rows.join(feats, key, "left").where(F.col(first_feature).isNotNull())


def write_feature_table(features: DataFrame, table: SnapshotTable, key: str = "id") -> int:
    """Replaces a keyed feature table by a new version, failing if a key repeats; returns the version."""
    assert_unique(features, [key], "feature table")
    return table.commit(features, "CREATE OR REPLACE")


def enriched_rows(readings: DataFrame, dedup: bool = True) -> DataFrame:
    """Every reading that has window features, with all its columns and the three means.

    This is the training data before its NULL first-feature filter, computed with a single
    shuffle: a reading's features come from its own window, so no lookup by id is needed."""
    return window_features(readings, dedup=dedup, keep_rows=True).select(*TRAINING_COLUMNS)


def compute_training_data(readings: DataFrame, dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Window features of the readings and the training data built from them."""
    enriched = enriched_rows(readings, dedup)
    return (enriched.select("id", *FEATURE_COLUMNS),
            enriched.where(F.col(FEATURE_COLUMNS[0]).isNotNull()))


# --- chronological split -------------------------------------------------------------------------

# Bucket widths in microseconds tried from coarse to fine when locating the cut-off.
_WIDTHS = [3600 * 1_000_000, 60 * 1_000_000, 1_000_000, 1_000, 1]

# Rows a single task may rank exactly once the cut-off bucket is small enough.
_EXACT_ROWS = 1_000_000

# Ranges of ids, as powers of two, tried where very many rows share a time: at most 65,536 ranges at a step.
_TIE_BITS = [48, 32, 16, 0]


def chronological_cutoff(df: DataFrame, n: int, time: str = "reading_time", tie: str = "id"):
    """The ``(time, tie)`` of the ``n``-th row in ``(time NULLS FIRST, tie)`` order, or None when
    ``n`` is not positive.

    No global sort: rows are counted per time bucket (a small table), the bucket holding the
    ``n``-th row is found from the running totals, and the search narrows inside that bucket with
    finer buckets until it holds few enough rows to rank exactly."""
    if n <= 0:
        return None
    micros = F.unix_micros(F.col(time))
    lo, hi = None, None
    remaining = n
    null_rows = df.where(F.col(time).isNull())
    null_count = null_rows.count()
    if remaining <= null_count:
        return _exact_cutoff(null_rows, remaining, null_count, time, tie)
    remaining -= null_count
    base = df.where(F.col(time).isNotNull())
    for width in _WIDTHS:
        scope = base
        if lo is not None:
            scope = scope.where((micros >= lo) & (micros < hi))
        counts = (scope.groupBy(F.floor(micros / width).alias("b")).count().orderBy("b").collect())
        running = 0
        chosen = None
        for r in counts:
            if running + r["count"] >= remaining:
                chosen = r
                break
            running += r["count"]
        if chosen is None:
            return None
        remaining -= running
        lo, hi = chosen["b"] * width, (chosen["b"] + 1) * width
        if chosen["count"] <= _EXACT_ROWS or width == 1:
            bucket = base.where((micros >= lo) & (micros < hi))
            return _exact_cutoff(bucket, remaining, chosen["count"], time, tie)
    return None


def _exact_cutoff(rows: DataFrame, k: int, n_rows: int, time: str, tie: str):
    """The ``k``-th of ``n_rows`` rows.  If they are too many for one task, they share a time, or have none:
    the search then narrows on ranges of ``tie`` first."""
    for bits in _TIE_BITS:
        if n_rows <= _EXACT_ROWS:
            break
        ranges = F.shiftright(F.col(tie).cast("long"), bits)
        for r in rows.groupBy(ranges.alias("range")).count().orderBy("range").collect():
            if r["count"] >= k:
                break
            k -= r["count"]
        rows, n_rows = rows.where(ranges == r["range"]), r["count"]
    if n_rows > _EXACT_ROWS:
        # Only copies of one row are left.
        row = rows.select(time, tie).first()
        return row[time], row[tie]
    ranked = rows.select(time, tie).withColumn(
        "_rk", F.row_number().over(Window.orderBy(F.col(time).asc_nulls_first(), F.col(tie))))
    row = ranked.where(F.col("_rk") == k).first()
    return None if row is None else (row[time], row[tie])


def in_first_part(cutoff, time: str = "reading_time", tie: str = "id"):
    """Column that is true for rows at or before ``cutoff`` in ``(time NULLS FIRST, tie)`` order."""
    if cutoff is None:
        return F.lit(False)
    cut_time, cut_tie = cutoff
    t, i = F.col(time), F.col(tie)
    if cut_time is None:
        return t.isNull() & (i <= F.lit(cut_tie))
    return t.isNull() | (t < F.lit(cut_time)) | ((t == F.lit(cut_time)) & (i <= F.lit(cut_tie)))


def chronological_split(df: DataFrame, n: int | None = None, fraction: float | None = None,
                        time: str = "reading_time", tie: str = "id") -> DataFrame:
    """Adds ``split``: 'train' for the earliest ``n`` rows (or ``floor(fraction * rows)``) in
    ``(time, tie)`` order, 'test' for the rest; with fewer rows than ``n`` everything trains."""
    if n is None:
        if fraction is None:
            raise ValueError("give n or fraction")
        n = int(math.floor(fraction * df.count()))
    cutoff = chronological_cutoff(df, n, time, tie)
    if cutoff is None and n > 0:
        return df.withColumn("split", F.lit("train"))
    return df.withColumn("split", F.when(in_first_part(cutoff, time, tie), "train").otherwise("test"))

