"""Column expressions for the sensor tables.  Everything here is a built-in expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsense.schemas import LABEL, READING_COLS, SENTINEL


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: str | Column) -> Column:
    """True when the reading equals the bad-value marker exactly; NULL readings give False."""
    return F.coalesce(col(c) == F.lit(SENTINEL), F.lit(False))


def any_sentinel(cols: list[str] = READING_COLS) -> Column:
    """True when any of ``cols`` holds the bad-value marker (NULLs are not bad)."""
    return reduce(lambda a, b: a | b, [is_sentinel(c) for c in cols])


def valid_reading(c: str | Column) -> Column:
    """True when the reading is present and not the bad-value marker."""
    return col(c).isNotNull() & (col(c) != F.lit(SENTINEL))


def is_abnormal(status: str | Column = LABEL) -> Column:
    """True for a status that is present and not NOMINAL, whatever its case and surrounding spaces."""
    return F.coalesce(F.upper(F.trim(col(status))) != "NOMINAL", F.lit(False))


def is_fault(status: str | Column = LABEL) -> Column:
    """True for the status FAULT, whatever its case and surrounding spaces."""
    return F.coalesce(F.upper(F.trim(col(status))) == "FAULT", F.lit(False))


def is_mistyped_device_id(c: str | Column = "device_id") -> Column:
    """True for six characters followed by three or more copies of the sixth, nothing else."""
    c = col(c)
    tail = F.repeat(F.substring(c, 6, 1), F.length(c) - 6)
    return F.coalesce((F.length(c) >= 9) & (c == F.concat(F.substring(c, 1, 6), tail)), F.lit(False))


def corrected_device_id(c: str | Column = "device_id") -> Column:
    """The first six characters of a mistyped device id; any other value unchanged."""
    c = col(c)
    return F.when(is_mistyped_device_id(c), F.substring(c, 1, 6)).otherwise(c)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC (the session zone)."""
    return F.to_date(col(c))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true."""
    return F.count(F.when(cond, F.lit(1)))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, or 0.0 when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def epoch_micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def time_bucket(c: str | Column, seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp; NULL times share the lowest bucket."""
    micros = F.lit(int(seconds) * 1_000_000)
    return F.coalesce(F.floor(epoch_micros(c) / micros).cast("long"), F.lit(-(2 ** 63)))


def flatten_window(window_col: str = "window") -> list[Column]:
    """``window.start`` and ``window.end`` as two flat columns."""
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end")]
