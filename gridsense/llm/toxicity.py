"""Toxicity by compression distance, with one zstandard dictionary for each kind of text.

A window that compresses clearly better with the toxic dictionary than with the ordinary one
resembles toxic text.  Windows are single words with their spaces, since insults stand alone among
ordinary words.  Most of a toxic text is ordinary too, so its dictionary is trained on the words whose
beginnings occur in a much larger share of toxic than of ordinary texts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.texts import fold, id_and_text, map_texts, read_table

# Labelled texts of each kind that the dictionaries and thresholds are fitted on, at most.
SAMPLE_TEXTS = 4000
TOXIC_DICTIONARY, ORDINARY_DICTIONARY = 8 << 10, 64 << 10
LEVEL = 3
# Both dictionaries and every window begin with this.  A lone word is too short for zstandard to compress
# at all; the shared start makes each window compressible, so the difference is the word's alone.
LEAD = b"0123456789abcdefghij9876543210"
LARGEST_GAP = 12
# Beginnings (with the space before the word) that mark samples of toxic text.
STEM_BYTES = 5
LEAST_TEXTS, LEAST_RATIO = 4, 8.0
LONGEST_WINDOW = 64
MEMO_WINDOWS = 700_000
LABEL_FOLDS, HELD_OUT_FOLD = 3, 1
REJECT_AT = 0.7


def windows(text: bytes) -> list[bytes]:
    """The words of a text, lower-cased, without marks around them."""
    return [word.strip(b".,;:!?\"'()") for word in text.lower().split()]


def _padded(word: bytes) -> bytes:
    return b" " + word[:LONGEST_WINDOW] + b" "


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


@dataclass
class ToxicityModel:
    """Two dictionaries, the byte gap that marks a window, and probabilities by marked windows."""

    toxic: bytes
    ordinary: bytes
    gap: int = 1
    probabilities: tuple[float, ...] = (0.5,)

    def __post_init__(self):
        self._memo: dict[bytes, int] = {}
        self._compressors = None

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "gap": self.gap,
                "probabilities": self.probabilities}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def word_gap(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one."""
        gap = self._memo.get(word)
        if gap is None:
            if self._compressors is None:
                self._compressors = [zstandard.ZstdCompressor(
                    level=LEVEL, write_content_size=False, write_dict_id=False,
                    dict_data=zstandard.ZstdCompressionDict(LEAD + data, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                    for data in (self.ordinary, self.toxic)]
            # A longer word is read in stretches, so all of it counts.
            stretches = [word[at:at + LONGEST_WINDOW] for at in range(0, len(word), LONGEST_WINDOW)] or [b""]
            ordinary, toxic = self._compressors
            gap = max(len(ordinary.compress(LEAD + _padded(s))) - len(toxic.compress(LEAD + _padded(s))) for s in stretches)
            if len(word) <= LONGEST_WINDOW:
                if len(self._memo) >= MEMO_WINDOWS:
                    self._memo.clear()
                self._memo[word] = gap
        return gap

    def marked(self, text: bytes, gap: int | None = None) -> int:
        """Windows of a text that the toxic dictionary compresses better by the gap or more."""
        least = gap or self.gap
        return sum(times for word, times in Counter(windows(text)).items() if self.word_gap(word) >= least)

    def probability(self, text: bytes) -> float:
        return self.probabilities[min(self.marked(text), len(self.probabilities) - 1)]


def fit_toxicity(texts: list[bytes], toxic: list[bool]) -> ToxicityModel:
    """Fits dictionaries on three quarters of labelled texts and thresholds on the rest.

    Without toxic or without ordinary texts there is nothing to tell apart: every text then scores
    the share of toxic ones (0 for no texts at all).
    """
    share = sum(toxic) / len(toxic) if toxic else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(b"", b"", 1, (share,))
    kinds = [[text for text, label in zip(texts, toxic) if label == kind] for kind in (True, False)]
    fitted = [[text for i, text in enumerate(kind) if i % 4 or len(kind) < 8] for kind in kinds]
    words = [[windows(text) for text in kind] for kind in fitted]
    stems = [Counter(stem for text in kind for stem in {_padded(w)[:STEM_BYTES] for w in text}) for kind in words]
    n_toxic, n_ordinary = len(words[0]), max(1, len(words[1]))
    chosen = {stem for stem, n in stems[0].items() if n >= min(LEAST_TEXTS, n_toxic)
              and n / n_toxic >= LEAST_RATIO * (stems[1][stem] + 0.5) / n_ordinary}
    toxic_words = [p for text in words[0] for w in text if (p := _padded(w))[:STEM_BYTES] in chosen]
    ordinary_words = [_padded(w) for text in words[1] for w in text]
    ordinary_words = ordinary_words[::len(ordinary_words) // 100_000 + 1]
    model = ToxicityModel(_dictionary(TOXIC_DICTIONARY, toxic_words or [b" "]),
                          _dictionary(ORDINARY_DICTIONARY, ordinary_words or [b" "]))
    held = [[text for i, text in enumerate(kind) if not i % 4 or len(kind) < 8] for kind in kinds]
    best = None
    for gap in range(1, LARGEST_GAP + 1):
        hits = [np.array([model.marked(text, gap) for text in kind]) for kind in held]
        recall, false = (hits[0] > 0).mean(), (hits[1] > 0).mean()
        # Ordinary texts are the many: an error among them weighs more.
        worth = recall - 4 * false
        if best is None or worth > best[0]:
            best = (worth, gap, hits)
    _, model.gap, hits = best
    scores = []
    for n in range(6):
        at = [((h == n) if n < 5 else (h >= n)).mean() for h in hits]
        at = [(a * len(h) + 0.2) / (len(h) + 1) for a, h in zip(at, hits)]
        scores.append(at[0] * share / (at[0] * share + at[1] * (1 - share)))
    model.probabilities = tuple(float(p) for p in np.maximum.accumulate(scores))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list:
    """Whole texts with their label, at most ``most`` of each class, chosen by a hash of the id."""
    chosen = None
    for value in (0, 1):
        ids = (labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
        chosen = ids if chosen is None else chosen.union(ids)
    return id_and_text(docs).join(chosen, "doc_id").orderBy("doc_id").collect()


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the model on a bounded sample of labelled documents."""
    rows = labelled_sample(docs, labels, "toxic", SAMPLE_TEXTS)
    return fit_toxicity([bytes(r["text"]) for r in rows], [bool(r["label"]) for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every whole text, the score a probability; empty and null texts score low."""

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": batch["doc_id"], "score": [model.probability(t) for t in batch["text"]]})

    return map_texts(docs, rows, "doc_id long, score double", id_col, text_col)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels outside the held-out fold."""
    return read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), LABEL_FOLDS) != HELD_OUT_FOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, train_toxicity(docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", (fold(F.col("doc_id"), LABEL_FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
