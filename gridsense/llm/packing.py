"""Packs documents into fixed-length training sequences from patterns of few lengths.

Lengths are counted exactly (at most one count per possible length).  Patterns of two to four
length classes that fill a sequence are enumerated, a non-negative least-squares fit says how often
to repeat each so that the counts are used up, and what rounding leaves over is packed best-fit.
The plan is built from the counts alone; every document then looks up its place by its rank among
the documents of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.llm.texts import map_texts, read_table
from gridsense.llm.tokens import default_tokenizer, word_encoder
from gridsense.session import new_workspace

SEQUENCE_TOKENS = 4096
END_ID = 1
# Length classes for the patterns: a class holds lengths up to its multiple of sequence / CLASSES.
CLASSES = 64
# Slices in which the documents of one length are ranked, so that a common length spans many tasks.
SLICES = 256


def encode_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text, ends it with the end id and cuts only what exceeds ``size``."""

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        encoder, end, out = word_encoder(tokenizer), END_ID.to_bytes(4, "little"), []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = encoder.text_ids(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                cut = ids[at:at + 4 * size]
                out.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
        return pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_texts(docs, rows, "doc_id long, piece int, start long, length long, ids_crc32 long",
                     id_col, text_col)


def fit_nonnegative(a: np.ndarray, b: np.ndarray, rounds: int = 3000) -> np.ndarray:
    """Least squares with non-negative coefficients, by accelerated projected gradient steps."""
    gram, target = a.T @ a, a.T @ b
    step = 1.0 / max(np.linalg.norm(gram, 2), 1e-12)
    x = ahead = np.zeros(a.shape[1])
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(0.0, ahead - step * (gram @ ahead - target))
        grown = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead = new + (momentum - 1) / grown * (new - x)
        x, momentum = new, grown
    return x


def length_patterns(classes: int) -> list[tuple[int, ...]]:
    """Every set of two to four classes, largest first, that fills a sequence of ``classes``."""
    found = []

    def extend(chosen: tuple[int, ...], left: int) -> None:
        if left == 0 and len(chosen) > 1:
            found.append(chosen)
        elif left and len(chosen) < 4:
            for part in range(min(left, chosen[-1] if chosen else classes - 1), 0, -1):
                extend((*chosen, part), left - part)

    extend((), classes)
    return found


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Packs counted lengths: (lengths of one sequence, how many such sequences).

    Works on counts, so its cost depends on the number of different lengths, at most ``size``.
    """
    left = {length: n for length, n in sorted(counts.items()) if n > 0 and length < size}
    planned: dict[tuple[int, ...], int] = defaultdict(int)
    if counts.get(size):
        planned[(size,)] = counts[size]
    width = max(1, size // CLASSES)
    n_classes = size // width
    by_class: dict[int, list[int]] = defaultdict(list)
    for length in left:
        by_class[-(-length // width)].append(length)
    patterns = [p for p in length_patterns(n_classes) if all(part in by_class for part in p)]
    if patterns:
        matrix = np.zeros((n_classes + 1, len(patterns)))
        for column, pattern in enumerate(patterns):
            for part in pattern:
                matrix[part, column] += 1
        target = np.zeros(n_classes + 1)
        for part, lengths in by_class.items():
            target[part] = sum(left[length] for length in lengths)
        scale = target.max()
        repeats = np.floor(fit_nonnegative(matrix, target / scale) * scale + 0.01).astype(np.int64)
        for column in np.argsort(-repeats, kind="stable"):
            need = int(repeats[column])
            while need > 0:
                # The longest documents left in each class fill the pattern; equal ones go together.
                chosen = []
                for part in patterns[column]:
                    rest = [n for n in by_class[part] if left[n] > chosen.count(n)]
                    if not rest:
                        break
                    chosen.append(rest[-1])
                if len(chosen) < len(patterns[column]):
                    break
                times = min(need, *(left[n] // chosen.count(n) for n in chosen))
                for n in chosen:
                    left[n] -= times
                planned[tuple(chosen)] += times
                need -= times
    # Best fit for the rest, longest first: into the sequence whose gap it leaves smallest.
    gaps: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for lengths, times in planned.items():
        gaps[size - sum(lengths)][lengths] = times
    for length in sorted(left, reverse=True):
        while left[length]:
            gap = next((g for g in range(length, size) if gaps.get(g)), None)
            if gap is None:
                per = size // length
                times, lengths = left[length] // per, (length,) * per
                if not times:
                    times, lengths = 1, (length,) * left[length]
                left[length] -= times * len(lengths)
            else:
                old, free = gaps[gap].popitem()
                fit = min(gap // length, left[length])
                times = min(free, left[length] // fit)
                if times < free:
                    gaps[gap][old] = free - times
                lengths = old + (length,) * fit
                left[length] -= times * fit
            slot = gaps[size - sum(lengths)]
            slot[lengths] = slot.get(lengths, 0) + times
    return [(lengths, times) for slot in gaps.values() for lengths, times in slot.items()]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset), by rank."""
    used: dict[int, int] = defaultdict(int)
    rows, first = defaultdict(list), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows[length].append((used[length], first, offset))
            used[length] += times
            offset += length
        first += times
    return {length: np.array(found, dtype=np.int64) for length, found in rows.items()}


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length, ...), gapless from offset 0.

    ``pieces`` must give the same rows each time it is read, so pass a written table.  Repeated rows
    are packed each time; an empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(plan_sequences(counts, size))
    order = [F.col(c) for c in ("doc_id", "piece", "start", "ids_crc32")]
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)))
    sizes = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = (sliced.withColumn("rank", F.row_number().over(Window.partitionBy("length", "slice").orderBy(*order)) - 1)
              .join(sizes, ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("earlier")).drop("slice", "earlier"))

    def place(batches):
        for batch in batches:
            batch["sequence_id"] = batch["offset"] = np.int64(0)
            for length, rows in batch.groupby("length").groups.items():
                table = places[length]
                ranks = batch.loc[rows, "rank"].to_numpy()
                hit = np.searchsorted(table[:, 0], ranks, side="right") - 1
                batch.loc[rows, "sequence_id"] = table[hit, 1] + ranks - table[hit, 0]
                batch.loc[rows, "offset"] = table[hit, 2]
            yield batch[names]

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs every document into sequences of at most ``size`` tokens; one row per piece.

    A null or empty text is one end token.  Columns other than the id and the text are ignored.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "packing")
    encode_pieces(docs, tokenizer, size, id_col, text_col).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), size)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
