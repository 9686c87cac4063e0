"""Repair of bad readings by interpolation between a device's neighbouring readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsense.functions.columns import any_sentinel, is_sentinel, valid_reading
from gridsense.operators.changes import merge_columns
from gridsense.operators.sequence import neighbour_value, with_nearest_valid, with_neighbours
from gridsense.schemas import READING_COLS

REPAIRED = "_repaired"


def lag_lead(df: DataFrame, key: str = "device_id", time: str = "reading_time", tie: str = "id",
             values: list[str] = READING_COLS, missing: float = 0.0,
             bucket_seconds: int | None = None, dedup: bool = False) -> DataFrame:
    """Adds ``<v>_lag`` and ``<v>_lead``: the value in the previous and next row of the same key.

    Rows are ordered by ``time`` (NULLs first) then ``tie``.  Where there is no such row the value
    is ``missing``; a NULL neighbour value stays NULL.  With ``dedup`` verbatim repeats are removed
    within the same shuffle.
    """
    out = with_neighbours(df, key, time, tie, values, bucket_seconds, dedup=dedup)
    extra = {}
    for v in values:
        extra[f"{v}_lag"] = neighbour_value("_prev", v, F.lit(missing))
        extra[f"{v}_lead"] = neighbour_value("_next", v, F.lit(missing))
    return out.withColumns(extra).drop("_prev", "_next")


def midpoints(values: list[str]) -> dict:
    """For each of ``values``, the mean of the previous and next row's (see :func:`with_neighbours`), 0 for none."""
    return {v: (neighbour_value("_prev", v, F.lit(0.0)) + neighbour_value("_next", v, F.lit(0.0))) / 2
            for v in values}


def repair_pass(df: DataFrame, key: str = "device_id", time: str = "reading_time", tie: str = "id",
                values: list[str] = READING_COLS, bucket_seconds: int | None = None,
                dedup: bool = False, mode: str = "neighbours") -> DataFrame:
    """Every row, with ``values`` replaced in rows holding the bad-value marker in any of them, and
    a boolean column ``_repaired`` marking those rows.

    Each value of a bad row, good ones included, becomes ``(previous + next) / 2`` of its column
    within the key's series.  A missing neighbour counts as 0, a NULL neighbour gives NULL, and a
    neighbour that is itself bad is used as it is.  Neighbours and replacement come from one pass,
    so no join on the row id is needed to write the values back.

    With ``mode="valid_neighbours"`` only the bad values themselves are replaced, each by the mean
    of the nearest earlier and later valid (present, not bad) value of its column, or by the one
    that exists, or NULL when neither does.
    """
    if mode == "valid_neighbours":
        return _repair_valid(df, key, time, tie, values, bucket_seconds, dedup)
    seq = with_neighbours(df, key, time, tie, values, bucket_seconds, dedup=dedup)
    bad = any_sentinel(values)
    mids = midpoints(values)
    return seq.select(*[F.when(bad, mids[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                        for c in df.columns], bad.alias(REPAIRED))


def _repair_valid(df, key, time, tie, values, bucket_seconds, dedup) -> DataFrame:
    seq = with_nearest_valid(df, key, time, tie, values, valid_reading, bucket_seconds, dedup)
    fixed = {}
    for v in values:
        p, n = F.col(f"{v}_prev_valid"), F.col(f"{v}_next_valid")
        mean = F.when(p.isNotNull() & n.isNotNull(), (p + n) / 2).otherwise(F.coalesce(p, n))
        fixed[v] = F.when(is_sentinel(v), mean).otherwise(F.col(v))
    return seq.select(*[fixed[c].alias(c) if c in values else F.col(c) for c in df.columns],
                      any_sentinel(values).alias(REPAIRED))


def interpolate_sentinels(df: DataFrame, key: str = "device_id", time: str = "reading_time",
                          tie: str = "id", values: list[str] = READING_COLS,
                          bucket_seconds: int | None = None, dedup: bool = False,
                          mode: str = "neighbours") -> DataFrame:
    """Replacement values for every row holding the bad-value marker: the repaired rows of
    :func:`repair_pass`, with all their other columns."""
    out = repair_pass(df, key, time, tie, values, bucket_seconds, dedup, mode)
    return out.where(F.col(REPAIRED)).drop(REPAIRED)


def repair(df: DataFrame, interpolations: DataFrame, key: str = "id",
           values: list[str] = READING_COLS) -> DataFrame:
    """Writes interpolated values into the matching rows; every other row and column stays."""
    return merge_columns(df, interpolations, [key], values)
