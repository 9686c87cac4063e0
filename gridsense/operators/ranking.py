"""Row numbers within groups that stay balanced when one group holds a large share of the rows.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to one task.  Here the rows are
range-partitioned on ``(g, o)`` instead, so a large group is cut into consecutive slices on many
partitions.  The partition number of every row is written once (range boundaries come from a
sample, so they are fixed by materialising them), each slice is numbered locally, and each slice
is offset by the number of rows of its group in earlier slices, from a small table of counts per
(slice, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_rank_slice"


def row_number_within(df: DataFrame, group: str, order: list[Column], work_path: str,
                      name: str = "rank", slices: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its ``group`` by ``order``.

    ``order`` must be a total order within a group (add a unique tie-breaker).  ``work_path`` is a
    folder in shared storage for the sliced rows."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, F.col(group), *order).withColumn(_PID, F.spark_partition_id())
    sliced.write.mode("errorifexists").parquet(work_path)
    rows = spark.read.parquet(work_path)
    counts = rows.groupBy(_PID, group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(_PID, group).orderBy(*order)
    numbered = rows.withColumn("_local", F.row_number().over(local))
    out = numbered.join(offsets, [_PID, group], "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(_PID, "_local", "_offset")


def running_totals_within(df: DataFrame, groups: list[str], value: str, sums: list[str], work_path: str) -> DataFrame:
    """Adds ``up_to_<c>`` for each of ``sums``: its total over the group's rows with a value up to the row's.

    ``value`` must be unique within a group.  Rows are cut into slices by group and value as above, and each
    slice starts from the totals of the earlier ones."""
    spark = df.sparkSession
    order = [F.col(c) for c in [*groups, value]]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(tasks, *order).withColumn(_PID, F.spark_partition_id()).write.parquet(work_path)
    rows = spark.read.parquet(work_path)
    slices = rows.groupBy(_PID, *groups).agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select(_PID, *groups, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in sums])
    within = (Window.partitionBy(_PID, *groups).orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.select("*", *[F.sum(c).over(within).alias(f"_local_{c}") for c in sums])
    return local.join(earlier, [_PID, *groups]).select(
        *df.columns, *[(F.col(f"_before_{c}") + F.col(f"_local_{c}")).alias(f"up_to_{c}") for c in sums])


def exact_medians(counts: DataFrame, groups: list[str], value: str, work_path: str, name: str = "median") -> DataFrame:
    """(groups, ``name``): each group's exact median, the mean of the middle two if their number is even.

    ``counts`` has each value of a group once, with its number of occurrences ``n``."""
    running = running_totals_within(counts, groups, value, ["n"], work_path)
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("_total"))

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("up_to_n") >= position, F.col(value)))

    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return running.join(totals, groups).groupBy(*groups).agg(((at(low) + at(high)) / 2).alias(name))
