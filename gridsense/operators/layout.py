"""File layout: Z-order clustering with files of a target size, and a per-file profile.

Each clustering column is cut into ranges that hold about equally many of its distinct values, and
the bits of the range numbers are interleaved into one Z-value, all with built-in expressions.  The
table is then range-partitioned on the Z-value, the columns themselves and tie-breaking columns
(Spark samples the boundaries), so a value with a large share of the rows spans many tasks.  Each
output file covers a narrow range of the columns, and Parquet statistics let selective filters skip
most files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 10 * 1024 * 1024
# Files that one task writes on a large table; fewer, larger tasks keep the shuffle small.
FILES_PER_TASK = 32

_RANGE_BITS = 6
# Distinct values per range, at most, that the range boundaries are chosen from.
_VALUES_PER_RANGE = 100


def range_bounds(df: DataFrame, col: str, ranges: int = 1 << _RANGE_BITS) -> list:
    """Lower bounds of all ranges of ``col`` but the first, from a bounded sample of its distinct
    values (those of lowest hash, so a rerun gives the same)."""
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct()
    sample = sorted(r[0] for r in distinct.orderBy(F.xxhash64(col), col).limit(ranges * _VALUES_PER_RANGE).collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def range_number(col: str, bounds: list) -> Column:
    """Number of the range that a value falls in; NULL falls in the first."""
    if not bounds:
        return F.lit(0).cast("long")
    reached = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col(col)))
    return F.when(F.col(col).isNull(), 0).otherwise(reached).cast("long")


def interleave_bits(a: Column, b: Column, bits: int = _RANGE_BITS) -> Column:
    """Z-value of two non-negative integers of ``bits`` bits: bit i of ``a`` goes to 2i+1, of
    ``b`` to 2i."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i))
    return z


def cluster_by_zorder(df: DataFrame, cols: list[str], tasks: int, ties: list[str] = []) -> DataFrame:
    """``df`` laid out over ``tasks`` partitions in Z-order of one or two columns; rows alike in
    them are ordered, and split over tasks, by ``ties``."""
    if len(cols) not in (1, 2):
        raise ValueError("Z-order supports one or two columns")
    numbers = [range_number(c, range_bounds(df, c)) for c in cols]
    order = ["_z", *cols, *ties]
    return (df.withColumn("_z", numbers[0] if len(cols) == 1 else interleave_bits(*numbers))
            .repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("_z"))


def write_clustered(df: DataFrame, path: str, cols: list[str], input_bytes: int, input_rows: int | None = None,
                    target_bytes: int = TARGET_FILE_BYTES, ties: list[str] = []) -> None:
    """Writes ``df`` in Z-order of ``cols`` in files near ``target_bytes``, judged by the input's
    bytes per row."""
    files = max(1, math.ceil(input_bytes / target_bytes))
    tasks = max(min(files, df.sparkSession.sparkContext.defaultParallelism), math.ceil(files / FILES_PER_TASK))
    writer = cluster_by_zorder(df, cols, tasks, ties).write.mode("errorifexists")
    if input_rows:
        writer = writer.option("maxRecordsPerFile", max(1, int(target_bytes / max(1.0, input_bytes / input_rows))))
    writer.parquet(path)


def file_profile(df: DataFrame, key: str = "device_id") -> DataFrame:
    """Per data file of a Parquet table: path, size in bytes, rows, least and greatest ``key``."""
    meta = df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("bytes"), F.col(key))
    return meta.groupBy("file_path").agg(F.first("bytes").cast("long").alias("bytes"),
                                         F.count(F.lit(1)).alias("rows"),
                                         F.min(key).alias(f"min_{key}"), F.max(key).alias(f"max_{key}"))
