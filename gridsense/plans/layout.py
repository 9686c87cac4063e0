"""Layout jobs: clustering the bronze table into right-sized files and profiling its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.operators.layout import TARGET_FILE_BYTES, file_profile as profile_files, write_clustered
from gridsense.operators.snapshots import SnapshotTable
from gridsense.plans.history import load_bronze
from gridsense.session import new_workspace
from gridsense.sources.storage import list_files

CLUSTER_COLUMNS = ["device_id", "device_operational_status"]
TIE_COLUMNS = ["reading_time", "id"]


def compact_table(spark: SparkSession, table: SnapshotTable, cols: list[str] = CLUSTER_COLUMNS,
                  target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrites the latest version of ``table`` Z-ordered on ``cols`` into files near
    ``target_bytes``, as a new version recorded as OPTIMIZE.  No row changes."""
    latest = table.latest_version()
    src_bytes = sum(size for _, size in list_files(spark, table.version_path(latest)))
    src_rows = table.history().where(F.col("version") == latest).first()["rows"]
    return table.commit(table.read(latest), "OPTIMIZE",
                        writer=lambda df, path: write_clustered(df, path, cols, src_bytes, src_rows, target_bytes,
                                                                TIE_COLUMNS))


def cluster_and_compact(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES,
                        workspace: str | None = None) -> DataFrame:
    """Stores the readings as the bronze table, then rewrites it Z-ordered on device id and status
    into files of about 10 MiB as a new version.  Returns the rewritten table."""
    ws = workspace or new_workspace(spark, "cluster")
    table = SnapshotTable(spark, f"{ws}/bronze")
    table.commit(spark.read.parquet(f"{tables_dir}/readings.parquet"), "WRITE")
    version = compact_table(spark, table, CLUSTER_COLUMNS, target_bytes)
    return table.read(version)


CLUSTER_AND_COMPACT_SQL = "SELECT * FROM readings"


def file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, rows and device id range of every data file of the bronze table."""
    bronze = load_bronze(spark, tables_dir)
    return profile_files(bronze)
