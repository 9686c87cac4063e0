"""Streaming analytics over live readings: running and sliding-window aggregates, the plant
dashboard, gold enrichment, watermarked counts, upserts, deduplication and file ingestion.

Every job is a Structured Streaming query with a checkpoint, so it can be stopped and resumed
without losing or double-counting rows.  Jobs whose sink must be replaced or merged use
``foreachBatch`` writers that are idempotent per batch id: replaying a batch after a failure
rewrites that batch's output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsense.functions.columns import flatten_window
from gridsense.operators.joins import enrich_left
from gridsense.sources.storage import committed_subfolders, path_exists
from gridsense.streaming.sources import run_until_drained

STATUS = "device_operational_status"


# --- aggregates ----------------------------------------------------------------------------------

def running_avg(stream: DataFrame) -> DataFrame:
    """All-time mean of reading_1 per device type and status (stateful, complete output)."""
    return (stream.groupBy("device_type", STATUS).agg(F.avg("reading_1").alias("average"))
            .orderBy(F.col("device_type").asc_nulls_first()))


def sliding_agg(stream: DataFrame, size: str = "2 minutes", slide: str = "1 minute",
                keys: tuple[str, ...] = ("device_type", STATUS)) -> DataFrame:
    """Count (of rows with a device type) and mean reading_1 per sliding window and ``keys``.

    Windows are half-open and epoch-aligned; a row is in ``size / slide`` windows; rows without a
    time are in none."""
    return (stream.where(F.col("reading_time").isNotNull())
            .groupBy(F.window("reading_time", size, slide).alias("window"), *keys)
            .agg(F.count("device_type").alias("count"), F.avg("reading_1").alias("average"))
            .select(*flatten_window("window"), *keys, "count", "average"))


def plant_sliding_agg(stream: DataFrame, plants: DataFrame, size: str = "2 minutes",
                      slide: str = "1 minute") -> DataFrame:
    """Live readings inner-joined with the static plant dimension on device, then aggregated per
    sliding window, plant, plant type, device type and status."""
    joined = stream.join(plants.select("device_id", "plant_id", "plant_type"), "device_id", "inner")
    return sliding_agg(joined, size, slide, ("plant_id", "plant_type", "device_type", STATUS))


def latest_rows(agg: DataFrame, k: int = 10, ties: tuple[str, ...] = ("device_type", STATUS)) -> DataFrame:
    """The ``k`` newest window rows: window start descending, then ``ties`` ascending, NULLs first."""
    return agg.orderBy(F.desc("window_start"), *[F.col(c).asc_nulls_first() for c in ties]).limit(k)


def watermarked_counts(stream: DataFrame, size: str = "5 minutes", delay: str = "10 minutes") -> DataFrame:
    """Rows per tumbling window and device type, with a watermark on reading time that bounds the
    state and lets rows later than ``delay`` behind the newest time seen be dropped."""
    return (stream.where(F.col("reading_time").isNotNull())
            .withWatermark("reading_time", delay)
            .groupBy(F.window("reading_time", size).alias("window"), "device_type")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(*flatten_window("window"), "device_type", "count"))


# --- sinks ---------------------------------------------------------------------------------------

def write_once(df: DataFrame, path: str) -> None:
    """Writes ``df`` to ``path`` unless an earlier attempt already committed it there.

    The file committer only publishes files when a write job succeeds (a failed attempt leaves
    nothing readers see), and a committed folder carries a success marker, so replaying a batch
    after a failure neither duplicates nor deletes anything."""
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("append").parquet(path)


def write_batch_folder(dest: str):
    """``foreachBatch`` writer that stores each batch under ``dest/batch=<id>`` exactly once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{dest}/batch={batch_id}")
    return write


def read_latest_batch(spark: SparkSession, dest: str) -> DataFrame:
    """The table as replaced by the latest committed batch under ``dest``."""
    done = committed_subfolders(spark, dest, "batch=")
    latest = max(done, key=lambda p: int(p.rstrip("/").rsplit("=", 1)[1]))
    return spark.read.parquet(latest)


def run_complete(agg: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Runs a complete-mode aggregate; after every micro-batch the full result is committed as the
    table's newest state under ``dest/batch=<id>``, and readers take the latest committed one."""
    writer = agg.writeStream.outputMode("complete").foreachBatch(write_batch_folder(dest))
    run_until_drained(writer, checkpoint)
    if not committed_subfolders(agg.sparkSession, dest, "batch="):
        return agg.sparkSession.createDataFrame([], agg.schema)
    return read_latest_batch(agg.sparkSession, dest).select(*agg.columns)


def run_append(stream: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Appends a stateless stream to a Parquet table; the file sink's log makes it exactly once."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", dest)
    run_until_drained(writer, checkpoint)
    return stream.sparkSession.read.schema(stream.schema).parquet(dest)


# Batches whose changes are folded into one table, so that readers touch few folders.
FOLD_EVERY = 20


def last_fold(spark: SparkSession, dest: str, before: int) -> tuple[str | None, int]:
    """The newest table that batches before ``before`` were folded into, and the last batch that it covers."""
    folded = [p for p in committed_subfolders(spark, dest, "folded=") if folder_number(p) < before]
    path = max(folded, key=folder_number, default=None)
    return path, folder_number(path) if path else -1


def merged_updates(spark: SparkSession, dest: str, schema: StructType, keys: list[str], before: int = 1 << 62) -> DataFrame:
    """The latest row per key of the batches before ``before``."""
    base, covered = last_fold(spark, dest, before)
    changes = read_batches(spark, dest, schema, before, covered, numbered=True)
    if base:
        changes = changes.union(spark.read.schema(schema).parquet(base).withColumn("batch", F.lit(covered).cast("long")))
    return latest_by_batch(changes, keys).select(*schema.names)


def run_update_merge(agg: DataFrame, dest: str, checkpoint: str, keys: list[str]) -> DataFrame:
    """Runs an update-mode aggregate and returns its table: the latest row per key.

    Each batch writes only the rows that it changed, so its work follows the batch and not the table; now
    and then the changes are folded into one table."""
    spark, schema = agg.sparkSession, agg.schema

    def write(batch: DataFrame, number: int) -> None:
        write_once(batch, f"{dest}/batch={number}")
        if number % FOLD_EVERY == FOLD_EVERY - 1:
            write_once(merged_updates(batch.sparkSession, dest, schema, keys, number + 1), f"{dest}/folded={number}")

    run_until_drained(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return merged_updates(spark, dest, schema, keys)


def latest_by_batch(changes: DataFrame, keys: list[str], order: list[str] = ("batch",)) -> DataFrame:
    """The last change per key: greatest ``order`` wins."""
    others = [c for c in changes.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = changes.groupBy(*keys).agg(F.max(packed).alias("_l"))
    return best.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in others])


# --- upsert and deduplication by id --------------------------------------------------------------

def _first_per_id(batch: DataFrame, ascending: bool) -> DataFrame:
    cols = batch.columns
    packed = F.struct(F.col("ingest_time"), *[F.col(c) for c in cols if c != "ingest_time"])
    agg = F.min(packed) if ascending else F.max(packed)
    return batch.groupBy("id").agg(agg.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def folder_number(path: str) -> int:
    """The number at the end of a folder's name, as in ``batch=7``."""
    return int(path.rstrip("/").rsplit("=", 1)[1])


def read_upserted(spark: SparkSession, dest: str) -> DataFrame:
    """The upserted table: the newest compacted base plus the batches committed after it, reduced
    to the latest delivery per id."""
    bases = committed_subfolders(spark, dest, "base=")
    batches = committed_subfolders(spark, dest, "batch=")
    base_no = max((folder_number(b) for b in bases), default=-1)
    paths = [b for b in bases if folder_number(b) == base_no]
    paths += sorted(b for b in batches if folder_number(b) > base_no)
    return _first_per_id(spark.read.parquet(*paths), ascending=False)


def compact_upserts(spark: SparkSession, dest: str) -> None:
    """Folds the committed batches into a new base folder named after the newest batch it covers,
    so readers touch one base and the few batches after it.  Nothing is deleted."""
    batches = committed_subfolders(spark, dest, "batch=")
    if not batches:
        return
    newest = max(folder_number(b) for b in batches)
    write_once(read_upserted(spark, dest), f"{dest}/base={newest}")


def upsert_latest_by_id(stream: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Keeps the latest delivery (greatest ingest time) of each id.

    Each micro-batch is reduced to its latest row per id and stored under its own batch folder
    (written once, so a replay adds nothing).  When the input is drained the batches are merged
    into a compacted base by id; the table is that base plus any later batches, latest per id."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(_first_per_id(batch, ascending=False), f"{dest}/batch={batch_id}")
    run_until_drained(stream.writeStream.foreachBatch(write), checkpoint)
    compact_upserts(spark, dest)
    return read_upserted(spark, dest).select(*stream.columns)


def add_first_deliveries(batch: DataFrame, batch_id: int, dest: str) -> DataFrame:
    """Stores the batch's first deliveries of ids that are not in ``dest`` yet, and returns them.

    Only files whose ids overlap the batch's are searched.  Ids are given in order of arrival, so these
    are recent files, however large the table.  A replayed batch returns what it stored before."""
    spark, folder = batch.sparkSession, f"{dest}/batch={batch_id}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        first = _first_per_id(batch, ascending=True)
        earlier = [p for p in committed_subfolders(spark, dest, "batch=") if folder_number(p) != batch_id]
        if earlier:
            low, high = batch.agg(F.min("id"), F.max("id")).first()
            seen = (spark.read.schema("id " + batch.schema["id"].dataType.simpleString()).parquet(*earlier)
                    .where(F.col("id").between(low, high)).join(first.select("id"), "id", "left_semi"))
            first = first.join(seen, "id", "left_anti").select(*batch.columns)
        write_once(first, folder)
    return spark.read.schema(batch.schema).parquet(folder)


def append_first_delivery(stream: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Appends each id once: its first delivery (least ingest time).  Later deliveries, however
    late, are dropped by an anti-join against the ids already in the table.

    A batch's output goes to its own folder, written once; a replayed batch whose folder is
    already committed is skipped, so restarts neither lose nor duplicate rows."""
    spark = stream.sparkSession
    run_until_drained(stream.writeStream.foreachBatch(lambda batch, n: add_first_deliveries(batch, n, dest) and None),
                      checkpoint)
    return read_batches(spark, dest, stream.schema)


def read_batches(spark: SparkSession, dest: str, schema: StructType | str, before: int | None = None,
                 after: int = -1, numbered: bool = False) -> DataFrame:
    """All rows of the committed batches ``before`` one and ``after`` another; ``numbered`` adds the batch."""
    written = [p for p in committed_subfolders(spark, dest, "batch=")
               if folder_number(p) > after and (before is None or folder_number(p) < before)]
    rows = spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
    if not numbered:
        return rows
    if not written:
        return rows.withColumn("batch", F.lit(None).cast("long"))
    name = F.regexp_extract(F.input_file_name(), "/batch=([0-9]+)/", 1)
    return rows.withColumn("batch", F.try_to_number(name, F.lit("9999999999")).cast("long"))


def ingest_files(stream: DataFrame, bronze: str, checkpoint: str) -> DataFrame:
    """Appends newly landed files to bronze; the checkpoint lists files already ingested, so a
    restarted job never reads a file twice."""
    return run_append(stream, bronze, checkpoint)


def enrich_gold(stream: DataFrame, plants: DataFrame, dest: str, checkpoint: str) -> DataFrame:
    """Appends live readings left-joined with the static plant dimension to the gold table."""
    return run_append(enrich_left(stream, plants), dest, checkpoint)


def start_plant_dashboard(stream: DataFrame, plants: DataFrame, dest: str, checkpoint: str, k: int = 10,
                          every: str = "1 minute", name: str | None = None):
    """Starts the plant dashboard as a long-running query: every ``every`` it takes the newly
    landed readings, updates the sliding-window state and commits the ``k`` latest rows as the
    dashboard's newest state under ``dest``.  Stop it with ``query.stop()``; a restart with the
    same checkpoint resumes without losing or double-counting rows."""
    agg = latest_rows(plant_sliding_agg(stream, plants), k,
                      ("device_type", "plant_id", "plant_type", STATUS))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(write_batch_folder(dest))
              .option("checkpointLocation", checkpoint).trigger(processingTime=every))
    if name:
        writer = writer.queryName(name)
    return writer.start()
