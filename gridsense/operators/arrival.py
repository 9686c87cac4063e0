"""Point-in-time features as of arrival: what a live reading could know when it came in.

Readings can land late, so the latest closed window of a device depends on who asks.  Which window a
reading sees follows from when each window got its first reading, which is a small table (one row per
device and window); the window's means then come from its readings in order of arrival.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import epoch_micros
from gridsense.schemas import READING_COLS

WINDOW_MICROS = 5 * 60 * 1_000_000

# Arrival time of windows that were known before, and the end of a view that still holds.
_LONG_AGO, _OPEN = -(2 ** 63), 2 ** 63 - 1

SUMS = [f"{part}_{c}" for c in READING_COLS for part in ("n", "sum")]


def by_window(rows: DataFrame) -> DataFrame:
    """The rows with their window's number and their arrival in microseconds; rows without device or time go."""
    known = rows.where(F.col("device_id").isNotNull() & F.col("reading_time").isNotNull())
    return known.select("id", "device_id", "ingest_time", epoch_micros("ingest_time").alias("arrived"),
                        F.floor(epoch_micros("reading_time") / WINDOW_MICROS).alias("window"), *READING_COLS)


def _one_row(c: str) -> list[Column]:
    return [F.col(c).isNotNull().cast("long").alias(f"n_{c}"), F.coalesce(c, F.lit(0.0)).alias(f"sum_{c}")]


def window_sums(rows: DataFrame) -> DataFrame:
    """Per device and window, the number and sum of each reading, to carry over to later arrivals."""
    return add_sums(by_window(rows).select("device_id", "window", *[part for c in READING_COLS for part in _one_row(c)]))


def add_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("device_id", "window").agg(*[F.sum(c).alias(c) for c in SUMS])


def recent_windows(known: DataFrame, start: int | None) -> DataFrame:
    """The known windows from ``start`` on, and each device's latest one before: no later row sees others."""
    if start is None:
        return known.limit(0)
    last = known.where(F.col("window") < start).groupBy("device_id").agg(F.max(F.struct("window", *SUMS)).alias("last"))
    return known.where(F.col("window") >= start).select("device_id", "window", *SUMS).union(
        last.select("device_id", "last.*"))


def visible_windows(device: pd.DataFrame) -> pd.DataFrame:
    """For each of a device's windows with new readings: which earlier window they see, by arrival time.

    ``since`` is when a window got its first reading.  Going back from a window, each earlier one that
    was there sooner than all between them is what readings of that time see.
    """
    device = device.sort_values("window")
    windows, since = device["window"].to_numpy(), device["since"].to_numpy()
    sooner = np.full(len(windows), -1)  # the nearest earlier window that was there sooner
    rows = []
    for at in range(len(windows)):
        back = at - 1
        while back >= 0 and since[back] >= since[at]:
            back = sooner[back]
        sooner[at] = back
        if not device["asked"].iat[at]:
            continue
        until, back, first = _OPEN, at - 1, device["asked_from"].iat[at]
        while back >= 0 and until > first:
            rows.append((windows[at], since[back], until, windows[back]))
            until, back = since[back], sooner[back]
    found = pd.DataFrame(rows, columns=["window", "seen_from", "seen_until", "seen"])
    found.insert(0, "device_id", device["device_id"].iat[0] if len(device) else None)
    return found


def features_on_arrival(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(id, ingest_time, means) of each row's latest window that had a reading when the row arrived.

    The window ends at or before the row's time, and its means are over the readings that had arrived by
    then, the row's own instant included.  ``known`` has the sums of all readings that arrived before any
    of ``rows``.  Rows that see no window are left out.  No task holds more of a device than one window's
    readings, or one line per window.
    """
    own = by_window(rows)
    spans = own.groupBy("device_id", "window").agg(F.min("arrived").alias("asked_from"))
    views = spans.select("device_id", "window", F.col("asked_from").alias("since"), "asked_from")
    readings = own.select("device_id", "window", "arrived", *[part for c in READING_COLS for part in _one_row(c)])
    if known is not None:
        earlier = recent_windows(known, spans.agg(F.min("window")).first()[0])
        views = views.union(earlier.select("device_id", "window", F.lit(_LONG_AGO), F.lit(None).cast("long")))
        readings = readings.union(earlier.select("device_id", "window", F.lit(_LONG_AGO), *SUMS))
    views = views.groupBy("device_id", "window").agg(
        F.min("since").alias("since"), F.coalesce(F.min("asked_from"), F.lit(_OPEN)).alias("asked_from"),
        F.max(F.col("asked_from").isNotNull()).alias("asked"))
    seen = views.groupBy("device_id").applyInPandas(
        visible_windows, "device_id string, window long, seen_from long, seen_until long, seen long")
    asking = own.join(seen, ["device_id", "window"]).where("arrived >= seen_from and arrived < seen_until")

    # A row's question stands among the readings of the window that it sees, at its own arrival.
    none = [F.lit(None).cast("long" if c.startswith("n_") else "double").alias(c) for c in SUMS]
    line = readings.select("device_id", "window", "arrived", *SUMS, F.lit(None).cast("long").alias("id"),
                           F.lit(None).cast("timestamp").alias("ingest_time")).union(
        asking.select("device_id", F.col("seen").alias("window"), "arrived", *none, "id", "ingest_time"))
    so_far = (Window.partitionBy("device_id", "window").orderBy("arrived")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    means = [F.try_divide(F.sum(f"sum_{c}").over(so_far), F.sum(f"n_{c}").over(so_far)).alias(f"mean_5m_{c}")
             for c in READING_COLS]
    return line.select("id", "ingest_time", *means).where(F.col("id").isNotNull())
