"""Language-model scores by context-tree weighting over the bytes of texts.

A text is a sequence of words, each closed by a space, and one end mark.  Every byte is coded as eight
binary choices; each choice is predicted from the bytes before it, across words, at all depths at once:
a node's Krichevsky-Trofimov estimate is mixed with those of its longer contexts in proportion to how
well each has coded the training text.  Every context of the training texts takes part, however rare.
Contexts that end in the same bytes form a branch, which is weighed in one task; what each byte costs
after each context is a table, which grows with the corpus and is joined to the texts.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.texts import fold, id_and_text, read_table
from gridsense.session import new_workspace

DEPTH = 6
# Contexts with the same last bytes, this many, are one branch.
BRANCH_DEPTH = 3
# Grams weighed at a time, about.
GROUP_GRAMS = 60_000
# Words at least this frequent (one in so many) are looked up in the tasks; there are at most that many.
FREQUENT_SHARE = 60_000
# The most frequent grams are looked up in the tasks, at most this many; the others are joined.
LOOKUP_GRAMS = 2_000_000
END = b"\n"
FOLDS, HELD_OUT_FOLD = 7, 2
MEMO_WORDS = 600_000
# Text whose grams a task counts at a time.
COUNTED_BYTES = 8_000_000


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words and the end mark."""
    return [*text.lower().split(), END]


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, the byte with the DEPTH bytes before it; and where texts start."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    grams = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        grams[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
    for place in range(DEPTH):
        grams[starts[sizes > place] + place] &= np.uint64((1 << 8 * (place + 1)) - 1)
    return grams, starts


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of a block with these counts."""
    def log_gamma(x):
        shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
        y = x + 6
        return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class ContextTree:
    """Binary nodes of contexts of several depths, with their estimates and mixing weights.

    A node is a context and the bits of the next byte so far.  The longest contexts are given with the
    zeros and ones that followed them and, if still longer ones were weighed elsewhere, the log
    probability of those together.  ``above`` has the same for the contexts one byte shorter than ``top``.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None = None,
                 depth: int = DEPTH, top: int = 0):
        self.levels = []
        for level in range(depth, top - 1, -1):
            own = _log_kt(zeros, ones)
            weight, block = np.zeros(len(keys)), own
            if longer is not None:
                weight = 1 / (1 + np.exp(np.clip(own - longer, -700, 700)))
                block = np.logaddexp(own, longer) - math.log(2)
            shorter, up = np.unique(keys & np.uint64((1 << 8 * level) - 1), return_inverse=True)
            self.levels.insert(0, (up, zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), weight))
            keys, (zeros, ones, longer) = shorter, (np.bincount(up, x, len(shorter)) for x in (zeros, ones, block))
        self.above = keys, zeros, ones, longer

    def chances(self, alone=np.array([0.5]), mixed=np.array([0.0]), share=np.array([1.0])):
        """For the longest contexts' nodes, the probability of a one, and what still longer ones need.

        The arguments are the same three values for the nodes ``above``: the probability if no longer
        context was seen; the part that shorter contexts add otherwise; and the share left to longer ones.
        """
        for up, seen, estimate, weight in self.levels:
            alone, mixed, share = alone[up], mixed[up], share[up]
            alone, mixed, share = (np.where(seen, mixed + share * estimate, alone),
                                   np.where(seen, mixed + share * (1 - weight) * estimate, alone),
                                   np.where(seen, share * weight, 0.0))
        return alone, mixed, share


def _nodes(grams: np.ndarray, counts: np.ndarray):
    """The binary nodes of grams with their zeros and ones; and each gram's eight nodes and bits."""
    byte, place = grams & np.uint64(255), np.arange(8, dtype=np.uint64)[:, None]
    node = (np.uint64(1) << place) | (byte >> (np.uint64(8) - place))
    bits = (byte >> (np.uint64(7) - place)) & np.uint64(1)
    keys, at = np.unique((grams ^ byte) | node, return_inverse=True)
    at = at.reshape(bits.shape)
    zeros, ones = (np.bincount(at.ravel(), (counts * (bits == bit)).ravel(), len(keys)) for bit in (0, 1))
    return (keys, zeros, ones), at, bits


def _costs(chances: np.ndarray, at: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The log10 probability of each gram's byte after its context."""
    return np.log10(np.where(bits == 1, chances[at], 1 - chances[at])).sum(0)


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in training texts."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
            if len(seen) > MEMO_WORDS:
                yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
                seen.clear()
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    return (texts.where(~F.col("held_out")).select("text").mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _gram_counts(texts: DataFrame) -> DataFrame:
    """Every gram of the texts, how often training texts have it (n) and how often all have it (used)."""

    def counted(texts: list[bytes], learn: bool) -> pd.DataFrame:
        grams, used = np.unique(_grams(texts)[0], return_counts=True)
        return pd.DataFrame({"gram": grams.astype(np.int64), "n": used * learn, "used": used})

    def count(batches):
        waiting, sizes = {True: [], False: []}, Counter()
        for batch in batches:
            for held_out, text in zip(batch["held_out"], batch["text"]):
                learn = not held_out
                waiting[learn].append(b" ".join(words_of(text)))
                sizes[learn] += len(text)
                if sizes[learn] > COUNTED_BYTES:
                    yield counted(waiting[learn], learn)
                    waiting[learn], sizes[learn] = [], 0
        for learn, rest in waiting.items():
            if rest:
                yield counted(rest, learn)

    return (texts.select("held_out", "text").mapInPandas(count, "gram long, n long, used long")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("used").alias("used")))


def _gram_costs(grams: DataFrame) -> DataFrame:
    """(gram, used, cost): the log10 probability of each gram's last byte after the bytes before it."""
    groups = max(1, math.ceil(grams.count() / GROUP_GRAMS))
    branch = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * BRANCH_DEPTH) - 1))
    branches = grams.groupBy(F.pmod(F.xxhash64(branch), F.lit(groups)).alias("group"))

    def grown(rows: pd.DataFrame):
        nodes, at, bits = _nodes(rows["gram"].to_numpy().astype(np.uint64), rows["n"].to_numpy())
        return ContextTree(*nodes, top=BRANCH_DEPTH), at, bits

    def above(rows: pd.DataFrame) -> pd.DataFrame:
        keys, *sums = grown(rows)[0].above
        return pd.DataFrame(dict(zip(("key", "zeros", "ones", "longer"), (keys.astype(np.int64), *sums))))

    # The shortest contexts have at most two bytes, so their number does not follow the corpus.
    short = (branches.applyInPandas(above, "key long, zeros double, ones double, longer double")
             .groupBy("key").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "longer")]).toArrow())
    keys, *sums = (short[name].to_numpy() for name in ("key", "zeros", "ones", "longer"))
    order = np.argsort(keys)
    keys = keys[order].astype(np.uint64)
    trunk = ContextTree(keys, *(x[order] for x in sums), depth=BRANCH_DEPTH - 1)
    shared = grams.sparkSession.sparkContext.broadcast((keys, trunk.chances()))

    def cost(rows: pd.DataFrame) -> pd.DataFrame:
        tree, at, bits = grown(rows)
        keys, values = shared.value
        place = np.searchsorted(keys, tree.above[0])
        chances = tree.chances(*(x[place] for x in values))[0]
        return pd.DataFrame({"gram": rows["gram"], "used": rows["used"], "cost": _costs(chances, at, bits)})

    return branches.applyInPandas(cost, "gram long, used long, cost double")


class GramTable:
    """Costs of the most frequent grams, found by hash in little memory.

    Grams are sorted by their slot, and ``starts`` says where each slot begins."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(grams).bit_length()))
        slots = self.slot(grams)
        order = np.argsort(slots)
        # A place after all others stands for grams that are not in the table.
        self.grams = np.append(grams[order], np.uint64(2 ** 64 - 1))
        self.costs = np.append(costs[order], 0.0)
        self.starts = np.searchsorted(slots[order], np.arange((1 << 64 - int(self.shift)) + 1)).astype(np.int32)

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The place of each gram, the last one for others."""
        slots = self.slot(grams)
        at = self.starts[slots]
        left = np.flatnonzero(self.grams[at] != grams)
        while len(left):
            at[left] += 1
            inside = at[left] < self.starts[slots[left] + np.uint64(1)]
            at[left[~inside]] = len(self.grams) - 1
            left = left[inside]
            left = left[self.grams[at[left]] != grams[left]]
        return at


def _most_used(costs: DataFrame) -> GramTable:
    level = F.floor(8 * F.log2("used"))
    room, least = LOOKUP_GRAMS, None
    for row in costs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    found = costs.where(F.lit(False) if least is None else level >= least).select("gram", "cost").toArrow()
    return GramTable(found["gram"].to_numpy().astype(np.uint64), found["cost"].to_numpy())


def _look_up(texts: list[bytes], known: GramTable) -> tuple[np.ndarray, list[np.ndarray]]:
    """The summed cost of each text's known grams, and its other grams."""
    grams, starts = _grams(texts)
    at = known.find(grams)
    others = np.flatnonzero(at == len(known.grams) - 1)
    return (np.add.reduceat(known.costs[at], starts),
            np.split(grams[others].astype(np.int64), np.searchsorted(others, starts[1:])))


def score_texts(docs: DataFrame, is_held_out=lambda doc_id: F.lit(False), id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Scores every whole text, learning from all but those that ``is_held_out``, a condition on doc_id, holds for.

    Returns doc_id, n_tokens (words and the end mark), n_known (of them seen in training),
    train_tokens, base_score (log10 probability under word counts with one added to each) and score
    (log10 probability under the context tree).  Null and empty texts are one end mark.  A repeated
    row comes back each time.  Without training text every word is unknown and every bit even.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "context-tree")
    # Ids pass through pandas as text, which keeps them exact beside nulls.
    texts = id_and_text(docs, id_col, text_col).select(
        F.col("doc_id").cast("string").alias("doc_id"), "text",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))

    _word_counts(texts).write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = {bytes(r["word"]): r["n"] for r in vocabulary.where(F.col("n") * FREQUENT_SHARE >= total).collect()}
    _gram_counts(texts).write.parquet(f"{folder}/grams")
    _gram_costs(spark.read.parquet(f"{folder}/grams")).write.parquet(f"{folder}/costs")
    costs = spark.read.parquet(f"{folder}/costs")
    model = spark.sparkContext.broadcast((frequent, _most_used(costs)))
    base = math.log10(total + distinct + 1)

    def score(batches):
        common, known = model.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                split = [words_of(text) for text in part["text"]]
                scores, others = _look_up([b" ".join(words) for words in split], known)
                rows = []
                for words, cost, grams in zip(map(Counter, split), scores, others):
                    rare = [word for word in words if word not in common]
                    usual = [(times, common[word]) for word, times in words.items() if word in common]
                    n = sum(words.values())
                    rows.append((n, sum(times for times, _ in usual),
                                 sum(times * math.log10(count + 1) for times, count in usual) - n * base,
                                 cost, rare, [words[word] for word in rare], grams))
                rows = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "rare", "times",
                                                   "grams"])
                rows.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield rows

    scored = texts.drop("held_out").mapInPandas(score, "doc_id string, n_tokens long, n_known long, base_score double, score double, "
                                      "rare array<binary>, times array<int>, grams array<long>")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts")
    # Rare words and grams are looked up by joins; each holds too few rows to weigh on one task.
    rare = (rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r"))
            .select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
            .join(vocabulary, "word")
            .groupBy("row").agg(F.sum("times").alias("rare_known"),
                                F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_score")))
    others = (rows.select("row", F.explode("grams").alias("gram")).join(costs, "gram")
              .groupBy("row").agg(F.sum("cost").alias("other_score")))
    return rows.drop("rare", "times", "grams").join(rare, "row", "left").join(others, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("other_score", F.lit(0.0))).alias("score"))


def document_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned without the held-out fold."""
    scored = score_texts(read_table(spark, tables_dir, "documents"),
                         lambda doc_id: fold(doc_id, FOLDS) == HELD_OUT_FOLD)
    return scored.withColumn("held_out", fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
