"""Joins of readings with the plant dimension.

The plant dimension is small, but it grows with the fleet, so no join here forces a broadcast:
Spark broadcasts it when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise uses a sort-merge join, which adaptive execution splits when one device is hot.
Aggregating joins pre-aggregate the readings per device before joining, so the join sees one row
per device and group instead of one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsense.schemas import PLANT_COLUMNS

GOLD_COLUMNS = ["plant_id", "device_id", "plant_type", "device_type", "device_operational_status",
                "reading_time", "reading_1", "reading_2", "reading_3"]

# Buckets over which plant groups are spread when groups are paired.
PAIR_BUCKETS = 64


def enrich_inner(facts: DataFrame, plants: DataFrame, on: str = "device_id") -> DataFrame:
    """Inner equi-join on the device only; dates play no part.  The nine-column gold detail."""
    dim = plants.select(on, "plant_id", "plant_type")
    return facts.join(dim, on, "inner").select(*GOLD_COLUMNS)


def enrich_left(facts: DataFrame, plants: DataFrame, on: str = "device_id") -> DataFrame:
    """Left equi-join on the device: unknown devices keep one row with NULL plant columns."""
    dim = plants.select(on, *PLANT_COLUMNS)
    others = [c for c in facts.columns if c != on]
    return facts.join(dim, on, "left").select(on, *others, *PLANT_COLUMNS)


def plant_group_counts(readings: DataFrame, plants: DataFrame,
                       group: list[str] = ("device_type", "device_operational_status")) -> DataFrame:
    """Count of joined rows per plant_id, plant_type and ``group`` over the inner join on device.

    Readings are counted per device and group first; the join then multiplies each count by the
    device's plant rows, and a final aggregate sums per plant group.
    """
    group = list(group)
    per_device = readings.groupBy("device_id", *group).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_device.join(plants.select("device_id", "plant_id", "plant_type"), "device_id", "inner")
    return (joined.groupBy("plant_id", "plant_type", *group)
            .agg(F.sum("_n").cast("long").alias("count")))


def unknown_devices(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Device ids that send readings but have no plant row, with reading count and time range."""
    per_device = (readings.where(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("readings"), F.min("reading_time").alias("first_seen"),
                       F.max("reading_time").alias("last_seen")))
    return per_device.join(plants.select("device_id"), "device_id", "left_anti")


def plant_cross_counts(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Counts of the unkeyed pairing of every reading with every plant row, per plant, plant type,
    device type and status.

    The pairing of readings is never materialised: readings are counted per device type and status
    (NULL device types count 0), plant rows per plant and type, and each pair of groups gets the
    product.  The plant groups are spread over buckets and every reading group, of which there are
    few, is repeated once per bucket, so an ordinary equi-join makes the pairs.
    """
    reading_groups = (readings.groupBy("device_type", "device_operational_status")
                      .agg(F.count("device_type").alias("_n")))
    plant_groups = plants.groupBy("plant_id", "plant_type").agg(F.count(F.lit(1)).alias("_p"))
    spread = plant_groups.withColumn("_b", F.pmod(F.xxhash64("plant_id", "plant_type"), F.lit(PAIR_BUCKETS)).cast("int"))
    repeated = reading_groups.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(PAIR_BUCKETS - 1))))
    paired = repeated.join(spread, "_b", "inner")
    return paired.select("plant_id", "plant_type", "device_type", "device_operational_status",
                         (F.col("_n") * F.col("_p")).cast("long").alias("count"))
