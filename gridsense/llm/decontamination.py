"""Finds benchmark items inside training documents with BM25 and block-max WAND.

The items form an inverted index; every passage of every document is a query against it.  An item's
score is the share of its own BM25 weight that the passage holds, so one threshold fits items of any
length.  WAND skips items, and blocks of postings, whose upper bounds cannot reach the threshold.
What is retrieved must also repeat the wording of the item's question and of its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.texts import map_texts, read_table

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
BLOCK = 32
K1, B = 1.2, 0.75
# Items indexed at a time; more items are searched in further blocks of this size.
INDEX_ITEMS = 20_000
LEAST_PASSAGE = 32
# Items that share one upper bound per word when passages are screened.
RUN = 4
BOUND_CELLS = 4_000_000

_WORD_BYTES = bytes(c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))
_LAST_SENTENCE = re.compile(r"(?s)^(.*[.!?\n])\s*(\S.*)$")


def words_of(text: str) -> list[bytes]:
    """Lower-case words; every ASCII mark parts words."""
    return text.lower().encode().translate(_WORD_BYTES).split()


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text: its last sentence answers the rest."""
    match = _LAST_SENTENCE.match(text.strip())
    return (match[1], match[2]) if match else (text, "")


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    size = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


class ItemIndex:
    """Inverted index of items (item_id, question, answer) with block maxima."""

    def __init__(self, items: list[tuple[int, str, str]]):
        kept = [(i, words_of(q or ""), words_of(a or "")) for i, q, a in items]
        self.items = [(i, q, a) for i, q, a in kept if q or a]
        counts = [Counter(q + a) for _, q, a in self.items]
        sizes = [sum(c.values()) for c in counts]
        self.longest = max(sizes, default=0)
        mean = sum(sizes) / max(1, len(sizes))
        frequency = Counter(word for c in counts for word in c)
        self.postings: dict[bytes, tuple[list[int], list[float], list[float]]] = {}
        weights = defaultdict(list)
        for item, (count, size) in enumerate(zip(counts, sizes)):
            norm = K1 * (1 - B + B * size / mean)
            own = {w: math.log(1 + (len(counts) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                   for w, n in count.items()}
            total = sum(own.values())
            for word, weight in own.items():
                weights[word].append((item, weight / total))
        for word, rows in weights.items():
            shares = [share for _, share in rows]
            self.postings[word] = ([item for item, _ in rows], shares,
                                   [max(shares[i:i + BLOCK]) for i in range(0, len(shares), BLOCK)])
        self.upper = {word: max(blocks) for word, (_, _, blocks) in self.postings.items()}
        self._index_blocks()

    def _index_blocks(self) -> None:
        """For each word, its greatest weight in every run of RUN items, as flat arrays."""
        self.numbers = {word: number for number, word in enumerate(self.postings)}
        self.runs = -(-len(self.items) // RUN)
        first, runs, tops = [0], [], []
        for items, shares, _ in self.postings.values():
            best: dict[int, float] = {}
            for item, share in zip(items, shares):
                best[item // RUN] = max(share, best.get(item // RUN, 0.0))
            runs += best.keys()
            tops += best.values()
            first.append(len(runs))
        self.run_first, self.run_of, self.run_top = np.array(first), np.array(runs, int), np.array(tops, float)

    def _hopeful(self, words: list[bytes], stride: int, passages: int) -> np.ndarray:
        """The passages, each two strides long, in which some run of items may reach the threshold."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(numbers >= 0)
        # A word lies in the passage that starts with its stride and in the one before.
        passage = np.concatenate([at // stride, at // stride - 1])
        pairs = passage * len(self.numbers) + np.tile(numbers[at], 2)
        pairs = np.unique(pairs[(passage >= 0) & (passage < passages)])
        passage, number = np.divmod(pairs, max(1, len(self.numbers)))
        sizes = self.run_first[number + 1] - self.run_first[number]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.run_first[number] - ends + sizes, sizes)
        cells = np.repeat(passage, sizes) * self.runs + self.run_of[rows]
        bounds = np.bincount(cells, self.run_top[rows], passages * self.runs).reshape(passages, self.runs)
        return np.flatnonzero(bounds.max(1) >= THRESHOLD - 1e-6)

    def search(self, words: set[bytes], threshold: float = THRESHOLD) -> list[tuple[int, float]]:
        """All (item, score) at or above the threshold for a passage's distinct words."""
        lists = [[self.postings[w][0][0], 0, self.upper[w], *self.postings[w]] for w in words if w in self.postings]
        found, least = [], threshold - 1e-9
        while lists:
            lists.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, None
            for at, cursor in enumerate(lists):
                bound += cursor[2]
                if bound >= least:
                    pivot = at
                    break
            if pivot is None:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            # Move every list before the pivot up to its item, then bound the item by block maxima.
            target = item
            for cursor in lists[:pivot + 1]:
                self._seek(cursor, target)
            here = [cursor for cursor in lists[:pivot + 1] if cursor[0] == item]
            if sum(cursor[5][cursor[1] // BLOCK] for cursor in here) >= least:
                score = sum(cursor[4][cursor[1]] for cursor in here)
                if score >= least:
                    found.append((item, score))
            for cursor in here:
                self._seek(cursor, item + 1)
            lists = [cursor for cursor in lists if cursor[1] < len(cursor[3])]
        return found

    @staticmethod
    def _seek(cursor: list, item: int) -> None:
        items, at = cursor[3], cursor[1]
        while at < len(items) and items[at] < item:
            # Whole blocks that end before the item are skipped.
            at = at + BLOCK if at + BLOCK < len(items) and items[at + BLOCK] < item else at + 1
        cursor[1] = at
        cursor[0] = items[at] if at < len(items) else math.inf

    def leaks(self, text: str) -> list[tuple[int, float, float, float]]:
        """(item id, score, question overlap, answer overlap) of the items that a text repeats."""
        words = words_of(text)
        if not words or not self.items:
            return []
        stride = max(LEAST_PASSAGE, self.longest)
        total = max(1, -(-(len(words) - stride) // stride))
        # Passages bounded at a time, so that memory follows neither the text nor the index.
        step = max(1, BOUND_CELLS // (2 * stride * self.runs))
        starts = [stride * (first + at) for first in range(0, total, step)
                  for at in self._hopeful(words[first * stride:(first + step + 1) * stride], stride,
                                          min(step, total - first)).tolist()]
        best: dict[int, tuple[float, float, float]] = {}
        for start in starts:
            passage = words[start:start + 2 * stride]
            distinct = {word for word in passage if word in self.upper}
            for item, score in self.search(distinct):
                _, question, answer = self.items[item]
                overlaps = []
                for part in (question, answer):
                    wanted = _shingles(part)
                    size = len(next(iter(wanted), ()))
                    held = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
                    overlaps.append(len(wanted & held) / len(wanted) if wanted else 1.0)
                if min(overlaps) >= OVERLAP and (item not in best or best[item][0] < score):
                    best[item] = (score, *overlaps)
        return [(self.items[item][0], *values) for item, values in sorted(best.items())]


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it repeats, with score and overlaps.

    ``items`` has item_id, question and answer; an item without any word is never found, and one
    without an answer is judged by its question.  Null and empty texts repeat nothing; repeated rows
    each give their pairs.  Items are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    blocks = max(1, math.ceil(items.count() / INDEX_ITEMS))
    items = items.select("item_id", "question", "answer")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in part.collect()]))

        def rows(batch: pd.DataFrame, index=index) -> pd.DataFrame:
            pairs = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for leak in index.value.leaks(text.decode("utf-8", "replace"))]
            return pd.DataFrame(pairs, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        pairs = map_texts(docs, rows, schema, id_col, text_col)
        found = pairs if found is None else found.union(pairs)
    return found


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, question, answer) from a table that holds each item as one text."""

    @F.pandas_udf("question string, answer string")
    def parts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_item(text or "") for text in texts], columns=["question", "answer"])

    return benchmark.select("item_id", parts("text").alias("parts")).select("item_id", "parts.*")


def document_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      benchmark_items(read_table(spark, tables_dir, "benchmark")))
