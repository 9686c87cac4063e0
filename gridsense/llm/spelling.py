"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Each word is closed by a terminator and written in all its rotations, so that the edited character can
always stand last.  Words that share everything before it then form a prefix range of the sorted
rotations; a range holds one word per character at most, besides the word without any.  Scanning the
ranges gives each word its number of neighbours and its commonest one, without listing pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.llm.texts import read_table
from gridsense.session import new_workspace

# Fewest characters and occurrences of a word, and how much commoner its proper form has to be.
LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_RATIO = 10

# One in so many words of a document loses a character, so that misspellings of known origin occur.
NOISE = 31

# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000

# Prefixes of more characters are represented by their 128-bit hash, so that long words stay small.
PLAIN_PREFIX = 64

# Stands after the last character of a word; words hold letters only.
END = "$"


def text_words(text: bytes, doc_id: object, least_length: int, noise: int) -> Iterator[tuple[str, int]]:
    """The distinct words of a text with their counts; ``noise`` 0 leaves them as they are."""
    # Runs of fewer characters cannot become long enough.
    runs = re.findall(f"[a-zÀ-ÿ]{{{least_length},}}", text.lower().decode("utf-8", "replace"))
    start = crc32(f"{doc_id}:".encode())
    for run, n in Counter(runs).items():
        if noise:
            drawn = crc32(run.encode(), start)
            if drawn % noise == 0:
                at = drawn % len(run)
                run = run[:at] + run[at + 1:]
                if len(run) < least_length:
                    continue
        yield run, n


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                noise: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n) of all words of whole texts that are long and common enough.

    A word is a maximal run of Latin letters, with ASCII capitals in lower case.  A null text has none;
    repeated rows count each time.  With ``noise``, one distinct word of a document in so many loses a
    character, chosen by the document's id (a null id counts as an empty one).
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for word, n in text_words(text, doc_id, least_length, noise):
                    held[word] += n
                if len(held) >= HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    # Ids travel as text: a missing one would turn its neighbours into floating-point numbers.
    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """(prefix, edit) for every way to take one character off a word, or to leave room for one more.

    edit is 0 for the whole word.  It is 1 for a word without one character, and 2 where dropping an
    equal character just before gives the same, so that each pair of words is counted once.
    """
    closed, size = word + END, len(word) + 1
    doubled = closed + closed
    for at in range(size):
        yield doubled[at:at + size], 0
        if at < len(word):
            yield doubled[at + 1:at + size], 2 if at and word[at] == word[at - 1] else 1


def rotated(words: DataFrame) -> DataFrame:
    """(prefix, edit, word, n) of every rotation of every word."""

    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for word, n in zip(batch["word"], batch["n"]):
                for prefix, edit in rotations(word):
                    if len(prefix) > PLAIN_PREFIX:
                        prefix = xxhash.xxh3_128_hexdigest(prefix.encode())
                    rows.append((prefix, edit, word, n))
                    held += len(word)
                    if held > 4 << 20:
                        yield pd.DataFrame(rows, columns=["prefix", "edit", "word", "n"])
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=["prefix", "edit", "word", "n"])

    # A word grows to many rotations, so the few files of the words are spread over all tasks first.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return words.repartition(tasks, "word").mapInPandas(rotate, "prefix string, edit int, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) of every word with a neighbour; best is its commonest one (n, word)."""
    # A range holds few words, so sorting it by count leaves each word's best partner in first or second place.
    ranged = Window.partitionBy("prefix").orderBy(F.col("n").desc(), "word")
    whole = ranged.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    partner = F.struct((-F.col("n")).alias("minus_n"), "word")
    scanned = rotated(words).select(
        "word", "edit", F.count(F.lit(1)).over(whole).alias("size"),
        F.count_if(F.col("edit") == 0).over(whole).alias("plain"),
        F.count_if(F.col("edit") == 1).over(whole).alias("counted"),
        F.first(partner).over(whole).alias("best"), F.nth_value(partner, 2).over(whole).alias("second"))
    # Shortened words are one replacement apart from each other, and one deletion from the plain word.
    near = (F.when(F.col("edit") == 0, F.col("counted"))
            .otherwise(F.col("size") - F.col("plain") - 1 + F.when(F.col("edit") == 1, F.col("plain")).otherwise(0)))
    best = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    return (scanned.where("size > 1").select("word", near.alias("near"), best.alias("best"))
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def roots(forms: DataFrame, most: int, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, root): where the chain of forms that begins at each word ends.

    Each step's form is at least ``ratio`` times as common, so chains are short; every round doubles
    the steps taken.  Rounds are written tables.
    """
    spark, folder = forms.sparkSession, new_workspace(forms.sparkSession, "spelling-roots")
    links = forms.select("word", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(max(1.0, math.log(max(most, 1), ratio)))) + 1):
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return links


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Adds each word's form: its commonest neighbour, if that is at least ``ratio`` times as common.

    ``words`` has distinct words of letters (word, n) and must give the same rows each time, so pass a
    written table.  ``ratio`` is 2 or more.  Returns word, form, root (the last of the chain of forms, or the word itself), n,
    n_near (its number of neighbours) and form_n.  Ties go to the first word in code-point order.
    """
    spark, folder = words.sparkSession, new_workspace(words.sparkSession, "spelling")
    proper = -F.col("best.minus_n") >= ratio * F.col("n")
    (words.join(near_words(words), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
             F.when(proper, F.col("best.word")).alias("form"), F.when(proper, -F.col("best.minus_n")).alias("form_n"))
     .write.parquet(folder))
    found = spark.read.parquet(folder)
    most = found.agg(F.max("form_n")).first()[0]
    ends = roots(found.where("form is not null"), most or 1, ratio)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                   "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with some characters dropped at random."""
    path = new_workspace(spark, "words")
    count_words(read_table(spark, tables_dir, "documents"), noise=NOISE).write.parquet(path)
    return spelling_variants(spark.read.parquet(path))
