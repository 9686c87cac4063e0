import os

from pyspark.sql import functions as F

from gridsense.operators.layout import (cluster_by_zorder, file_profile, interleave_bits, range_bounds, range_number,
                                        write_clustered)
from gridsense.plans import layout
from tests.compare import assert_same_rows, duck


def test_range_numbers_keep_order_of_values_with_one_prefix(spark):
    df = spark.range(5000).select(F.format_string("PLANT-%06d", "id").alias("w"))
    bounds = range_bounds(df, "w")
    rows = df.select("w", range_number("w", bounds).alias("k")).orderBy("w").collect()
    keys = [r.k for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == 64
    assert spark.createDataFrame([(None,)], "w STRING").select(range_number("w", bounds)).first()[0] == 0


def test_clustering_splits_a_device_with_a_third_of_the_rows(spark):
    i = F.col("id")
    df = spark.range(60_000).select(
        "id", F.when(i % 3 == 0, "FLEET-000").otherwise(F.format_string("FLEET-%03d", i % 200)).alias("device_id"),
        F.when(i % 10 == 0, "FAULT").otherwise("NOMINAL").alias("status"))
    sizes = [r["count"] for r in cluster_by_zorder(df, ["device_id", "status"], 16, ["id"])
             .groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) < 2 * 60_000 / 16


def test_interleave_bits(spark):
    df = spark.range(1).select(interleave_bits(F.lit(0b11).cast("long"), F.lit(0b01).cast("long"), 2).alias("z"))
    assert df.first().z == 0b1011


def test_cluster_keeps_rows_and_narrows_files(spark, sf01, tmp_path):
    readings = spark.read.parquet(os.path.join(sf01, "readings.parquet"))
    before = str(tmp_path / "before")
    readings.repartition(16).write.parquet(before)
    after = str(tmp_path / "after")
    total = sum(os.path.getsize(os.path.join(before, f)) for f in os.listdir(before) if f.endswith(".parquet"))
    write_clustered(spark.read.parquet(before), after, ["device_id", "device_operational_status"],
                    total, readings.count(), target_bytes=total // 16)
    assert_same_rows(spark.read.parquet(after), readings.toPandas())

    def files_read(path):
        df = spark.read.parquet(path).where((F.col("device_id") == "9Y9N7T")
                                            & (F.col("device_operational_status") == "FAULT"))
        return df.select(F.col("_metadata.file_path")).distinct().count(), len(
            [f for f in os.listdir(path) if f.endswith(".parquet")])

    hit_before, _ = files_read(before)
    hit_after, _ = files_read(after)
    profile = file_profile(spark.read.parquet(after)).toPandas()
    assert profile["rows"].sum() == readings.count()
    narrow = profile[(profile["min_device_id"] <= "9Y9N7T") & (profile["max_device_id"] >= "9Y9N7T")]
    assert len(narrow) < len(profile)
    assert hit_after < hit_before


def test_cluster_and_compact_job(spark, sf01):
    assert_same_rows(layout.cluster_and_compact(spark, sf01), duck(sf01, layout.CLUSTER_AND_COMPACT_SQL))


def test_file_profile_sums_to_rows(spark, sf01):
    prof = layout.file_profile(spark, sf01).toPandas()
    assert prof["rows"].sum() == duck(sf01, "SELECT count(*) n FROM readings")["n"][0]
    assert (prof["bytes"] > 0).all()
