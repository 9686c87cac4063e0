"""Live tables that land as files, in two waves with a stop between."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from gridsense.streaming.sources import stream_parquet

TIME = pa.timestamp("us", "UTC")
LIVE_SCHEMA = pa.schema([
    ("id", pa.int64()), ("reading_time", TIME), ("device_type", pa.string()), ("device_id", pa.string()),
    ("device_operational_status", pa.string()), *[(f"reading_{i}", pa.float64()) for i in (1, 2, 3)],
    ("ingest_time", TIME)])


def live_table(rows):
    """A live table of rows (id, minute of the reading, minute of arrival, status, value) of one device."""
    return pa.Table.from_pylist([
        {"id": i, "reading_time": None if at is None else at * 60_000_000, "device_type": "TRANSFORMER", "device_id": "D",
         "device_operational_status": status, "reading_1": value, "reading_2": None, "reading_3": value,
         "ingest_time": arrived * 60_000_000} for i, at, arrived, status, value in rows], LIVE_SCHEMA)


def land(table, folder, start, stop, files):
    """Writes rows ``start`` to ``stop`` as that many files, each newer than those before."""
    os.makedirs(folder, exist_ok=True)
    for i in range(files):
        first, last = (start + (stop - start) * k // files for k in (i, i + 1))
        path = os.path.join(folder, f"part-{first:08d}.parquet")
        pq.write_table(table.slice(first, last - first), path)
        os.utime(path, (1_700_000_000 + first, 1_700_000_000 + first))


def in_two_waves(spark, table, folder, start, files=2):
    """Runs ``start(stream)`` after each half of the table has landed; returns its last result."""
    result, half = None, len(table) // 2 + 1
    for first, last in ((0, half), (half, len(table))):
        land(table, folder, first, last, files)
        result = start(stream_parquet(spark, folder, max_files_per_trigger=1))
    return result
