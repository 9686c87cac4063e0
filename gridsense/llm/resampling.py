"""Importance resampling: draws the documents that look most like a target collection.

Texts are runs of one to three words, hashed to buckets.  A bucket's gain is the log of its share in the
target over its share in the documents; a document's weight is the sum of its gains.  Adding Gumbel noise
to the weights and keeping the highest draws documents without replacement, in proportion to the weights.

Words are split, numbered and joined to n-grams by Arrow kernels on whole columns; only the distinct
pairs of a batch are hashed one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.texts import read_table
from gridsense.session import new_workspace

BUCKETS = 10_000
LONGEST_RUN = 3

# Per cent of the documents that are drawn, and the fewest words of a document that may be drawn.
SHARE = 5
LEAST_WORDS = 20
SEED = 42

# Bytes of text handled at a time; a longer text is handled by itself.
SLICE_BYTES = 4 << 20

# What parts words: every ASCII character that is no digit or lower-case letter.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts a batch with a ``text`` column into pieces of about SLICE_BYTES of text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def hashed_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every run of 1 to LONGEST_RUN words, and the number of words of each text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BETWEEN)
    words, rows = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(filled).dictionary_encode()
    rows = rows.filter(filled).to_numpy()
    numbers = encoded.indices.to_numpy().astype(np.int64)
    known = [word.encode() for word in encoded.dictionary.to_pylist()]
    following = [b" " + word for word in known]

    hashes = np.array([crc32(word) for word in known], dtype=np.int64)
    runs, found_rows, buckets = numbers, [rows], [hashes[numbers] % BUCKETS]
    for length in range(2, LONGEST_RUN + 1):
        # A run is the number of the run before its last word, paired with that word.
        inside = rows[length - 1:] == rows[:len(rows) - length + 1]
        pairs = pa.array(runs[:-1] * len(known) + numbers[length - 1:]).dictionary_encode()
        first, last = np.divmod(pairs.dictionary.to_numpy(), max(len(known), 1))
        hashes = np.array([crc32(following[word], start) for start, word in
                           zip(hashes[first].tolist(), last.tolist())], dtype=np.int64)
        runs = pairs.indices.to_numpy().astype(np.int64)
        found_rows.append(rows[:len(inside)][inside])
        buckets.append(hashes[runs[inside]] % BUCKETS)
    return np.concatenate(found_rows), np.concatenate(buckets), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all whole texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for piece in slices(batch):
                total += np.bincount(hashed_runs(piece["text"])[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    whole = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sums = whole.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in sums.collect():  # one row per bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the source."""
    all_target, all_source = int(target.sum()) + BUCKETS, int(source.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), source.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; a text without words has weight 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                rows, buckets, n_words = hashed_runs(piece["text"])
                # Sums of whole numbers below 2^53 are exact in doubles.
                weights = np.bincount(rows, weights=gains[buckets], minlength=len(piece)).astype(np.int64)
                n_features = np.bincount(rows, minlength=len(piece))
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(n_words), pa.array(n_features), pa.array(weights)],
                    ["doc_id", "n_words", "n_features", "weight"])

    whole = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = whole.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise, fixed by the seed and the id; a null id counts as an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS,
             seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """Draws ``share`` per cent of the documents of at least ``least_words`` words, by likeness to ``target``.

    Returns every row's id, n_features, weight, score and rank (1, 2, ... for the drawn ones, highest
    score first, ties to the smaller id; null for the rest).  A null text has no words; repeated rows are
    counted, weighed and drawn one by one; rows without an id are ranked before others of their score.
    With an empty target all gains come from the documents alone; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(target, target_text_col), bucket_counts(docs, text_col))
    weigh_documents(docs, gains, id_col, text_col).withColumn(
        "score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")

    # All rows are sorted over many tasks, those that may be drawn first.  A row's place is its task's
    # number and its place in there, so ranks need only the number of rows of each task.
    may = F.col("n_words") >= least_words
    order = [(~may).asc(), F.col("score").desc(), F.col("doc_id").asc()]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (weights.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("task", F.shiftright("place", 33))
    sizes = sorted((r["task"], r["n"], r["able"]) for r in placed.groupBy("task").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(may).alias("able")).collect())
    drawn = sum(able for _, _, able in sizes) * share // 100
    earlier = accumulate((n for _, n, _ in sizes), initial=0)
    starts = spark.createDataFrame([(task, start) for (task, _, _), start in zip(sizes, earlier)],
                                   "task long, start long")
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(starts, "task").select("doc_id", "n_features", "weight", "score",
                                              F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws the documents whose wording is closest to the benchmark's, with every document's weight."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
