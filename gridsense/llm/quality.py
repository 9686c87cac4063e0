"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector.  A word's vector is its index vector plus those of
its neighbours over the whole corpus.  A document pools the vectors of its words, punctuation runs and
repetitions, and a two-layer network turns that into a probability, calibrated by a temperature.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.texts import fold, id_and_text, map_texts, read_table
from gridsense.session import new_workspace

# Words share this many vectors by their hash, so the table has a fixed size however large the vocabulary.
SLOTS, DIMENSIONS = 1 << 14, 64
REPEATED = 0  # the slot that marks a word equal to the one before it
# Labelled documents that the network is fitted on, at most of each class.
SAMPLE_ROWS = 10_000
HIDDEN, EPOCHS, BATCH = 32, 60, 128
LABEL_FOLDS, HELD_OUT_FOLD = 4, 2
ACCEPT_AT = 0.7

_LETTERS = bytes(c for c in range(256) if c >= 128 or chr(c).isalnum())


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two positions and signs for each slot's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (2, SLOTS)), random.choice([-1.0, 1.0], (2, SLOTS))


POSITIONS, SIGNS = _index_vectors()


def slots_of(text: bytes) -> np.ndarray:
    """Slots of a text's words, then of its punctuation runs and repetitions."""
    text = text.lower()
    words, marks = text.split(), text.translate(None, _LETTERS).split()
    slots = np.fromiter(map(zlib.crc32, words + marks), np.uint32, len(words) + len(marks)).astype(np.int64)
    slots = slots % (SLOTS - 1) + 1
    own = slots[:len(words)]
    return np.concatenate([slots, np.full(np.count_nonzero(own[1:] == own[:-1]), REPEATED)])


def context_sums(texts: list[bytes]) -> np.ndarray:
    """For each slot, the sum of its neighbours' index vectors, and its count in the last column."""
    sums = np.zeros((SLOTS, DIMENSIONS + 1))
    flat = np.zeros(SLOTS * DIMENSIONS)
    for at in range(0, len(texts), 500):
        slots = np.concatenate([slots_of(text) for text in texts[at:at + 500]] + [np.zeros(0, np.int64)])
        for word, other in ((slots[1:], slots[:-1]), (slots[:-1], slots[1:])):
            for position, sign in zip(POSITIONS, SIGNS):
                flat += np.bincount(word * DIMENSIONS + position[other], sign[other], len(flat))
        sums[:, -1] += np.bincount(slots, minlength=SLOTS)
    sums[:, :-1] = flat.reshape(SLOTS, DIMENSIONS)
    return sums


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Word vectors from all texts: a table of fixed size, summed over tasks by slot range."""
    parts = 32

    def tasks(batches):
        total = np.zeros((SLOTS, DIMENSIONS + 1))
        for batch in batches:
            total += context_sums(list(batch["text"]))
        yield pd.DataFrame({"part": range(parts), "sums": [
            part.astype("<f4").tobytes() for part in np.split(total, parts)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, "<f4").astype(float) for part in rows["sums"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.astype("<f8").tobytes()]})

    texts = id_and_text(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text"))).select("text")
    summed = texts.mapInPandas(tasks, "part int, sums binary").groupBy("part").applyInPandas(add, "part int, sums binary")
    rows = summed.orderBy("part").collect()
    if not rows:
        return np.zeros((SLOTS, DIMENSIONS), np.float32)
    table = np.concatenate([np.frombuffer(bytes(r["sums"]), "<f8") for r in rows]).reshape(SLOTS, DIMENSIONS + 1)
    counts = table[:, -1:]
    vectors = table[:, :-1] / np.maximum(1, counts)
    for position, sign in zip(POSITIONS, SIGNS):
        vectors[np.arange(SLOTS), position] += sign
    # Common words say little: their vectors shrink with their share of all words.
    share = counts / max(1.0, counts.sum())
    return (vectors * np.sqrt(1e-3 / (1e-3 + share))).astype(np.float32)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of a text, with its share of repetitions and its length."""
    slots = slots_of(text)
    if not len(slots):
        return np.zeros(DIMENSIONS + 2, np.float32)
    counts = np.bincount(slots, minlength=1)
    used = np.flatnonzero(counts)
    mean = counts[used] @ vectors[used] / len(slots)
    return np.append(mean, [counts[REPEATED] / len(slots), np.log1p(len(slots)) / 10]).astype(np.float32)


class QualityNetwork:
    """A two-layer network with temperature-calibrated probabilities."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        random = np.random.default_rng(11)
        self.temperature, self.constant = 1.0, None
        if len(labels) < 10 or labels.min() == labels.max():
            # Too little to learn from: everything scores the share of good texts.
            self.constant = float(labels.mean()) if len(labels) else 0.5
            return
        held = np.arange(len(labels)) % 5 == 0
        self.centre, self.spread = features[~held].mean(0), features[~held].std(0) + 1e-6
        x, y = (features[~held] - self.centre) / self.spread, labels[~held].astype(float)
        shape = x.shape[1]
        w = [random.normal(0, shape ** -0.5, (shape, HIDDEN)), np.zeros(HIDDEN),
             random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // BATCH)):
                hidden = np.maximum(0, x[rows] @ w[0] + w[1])
                error = (1 / (1 + np.exp(-(hidden @ w[2] + w[3]))) - y[rows]) / len(rows)
                back = np.outer(error, w[2]) * (hidden > 0)
                gradients = [x[rows].T @ back + 1e-4 * w[0], back.sum(0), hidden.T @ error + 1e-4 * w[2],
                             error.sum(keepdims=True)]
                step += 1
                for i, g in enumerate(gradients):
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    w[i] = w[i] - 3e-3 * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        self.weights = w
        logits, truth = self._logits(features[held]), labels[held]
        losses = {t: np.logaddexp(0, -np.where(truth == 1, 1, -1) * logits / t).mean() for t in np.geomspace(0.3, 10, 60)}
        self.temperature = min(losses, key=losses.get)

    def _logits(self, features: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.maximum(0, (features - self.centre) / self.spread @ w[0] + w[1]) @ w[2] + w[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(features), self.constant)
        return 1 / (1 + np.exp(-np.clip(self._logits(features) / self.temperature, -50, 50)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text: the probability that its quality label is 1.

    ``labels`` (doc_id, quality) are the ones to learn from; null labels are left out.  Word vectors
    come from all texts.  Null and empty texts pool to zero and get a score too; repeated rows are each
    scored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs, text_col))

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": batch["doc_id"],
                             "features": [pooled(text, vectors.value).tobytes() for text in batch["text"]]})

    path = new_workspace(spark, "quality-features")
    map_texts(docs, rows, "doc_id long, features binary", id_col, text_col).write.parquet(path)
    features = spark.read.parquet(path)
    chosen = None
    for value in (0, 1):
        ids = (labels.where(F.col("quality") == value).select("doc_id", "quality")
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
        chosen = ids if chosen is None else chosen.union(ids)
    sample = features.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    network = QualityNetwork(np.array([np.frombuffer(bytes(r["features"]), "<f4") for r in sample]),
                             np.array([r["quality"] for r in sample]))

    def score(batches):
        for batch in batches:
            if len(batch):
                values = np.array([np.frombuffer(f, "<f4") for f in batch["features"]])
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": network.probabilities(values)})

    return features.mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD)
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", (fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_AT).cast("int").alias("predicted"))
