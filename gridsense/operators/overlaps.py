"""Stretches of time during which several members of a group are in some state at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsense.operators.ranking import running_totals_within
from gridsense.operators.sequence import running_count, with_neighbours


def simultaneous(spans: DataFrame, group: str, member: str, work_path: str, least: int = 2) -> DataFrame:
    """Maximal stretches of each group with at least ``least`` members in a span at every moment.

    ``spans`` has group, member, ``start_time`` and ``end_time`` (exclusive, later than the start); those of one
    member of a group do not overlap.  Returns (group, start_time, end_time, most: the greatest number at one
    moment, members: the different ones in the whole stretch).

    The number of members changes only where spans start or end.  It is a running total over these times,
    taken in slices, so no task holds a whole group.  A span meets consecutive stretches, whose numbers
    follow from its two ends; spans are never compared with each other."""
    ends = F.explode(F.array(F.struct(F.col("start_time").alias("time"), F.lit(1).alias("step")),
                             F.struct(F.col("end_time").alias("time"), F.lit(-1).alias("step"))))
    steps = spans.select(group, ends.alias("e")).groupBy(group, "e.time").agg(F.sum("e.step").alias("step"))
    level = running_totals_within(steps, [group], "time", ["step"], f"{work_path}/levels").select(
        group, "time", F.col("up_to_step").alias("level"), F.struct("time", F.col("up_to_step").alias("level")).alias("moment"))
    line = with_neighbours(level, group, "time", "level", ["moment"], keep_parts=True)
    shared = F.col("level") >= least
    begins = shared & (F.coalesce(F.col("_prev.moment.level"), F.lit(0)) < least)
    running_count(line.withColumn("begins", begins), begins, "time", "level", "stretch").select(
        group, "time", "level", "begins", "stretch", F.col("_next.moment.time").alias("until")).write.parquet(f"{work_path}/stretches")
    moments = spans.sparkSession.read.parquet(f"{work_path}/stretches")

    at_start = moments.select(group, F.col("time").alias("start_time"),
                              (F.col("stretch") + F.when(shared, 0).otherwise(1)).alias("from"))
    at_end = moments.select(group, F.col("time").alias("end_time"),
                            (F.col("stretch") - F.col("begins").cast("int")).alias("to"))
    met = (spans.join(at_start, [group, "start_time"]).join(at_end, [group, "end_time"]).where(F.col("from") <= F.col("to"))
           .select(group, member, F.explode(F.sequence("from", "to")).alias("stretch")))
    members = met.distinct().groupBy(group, "stretch").agg(F.count(F.lit(1)).alias("members"))
    stretches = moments.where(shared).groupBy(group, "stretch").agg(
        F.min("time").alias("start_time"), F.max("until").alias("end_time"), F.max("level").alias("most"))
    return stretches.join(members, [group, "stretch"]).drop("stretch")
