"""Exact histogram of encoded document lengths, with the suffix sums that answer every limit.

A document's length is its number of tokens.  With, for each length L that occurs, the number of
documents and tokens at or beyond L, the total after cutting every document at any limit is one
lookup: tokens below the limit plus the limit times the documents at or beyond it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.llm.texts import id_and_text, read_table
from gridsense.llm.tokens import default_tokenizer, word_encoder
from gridsense.session import new_workspace

# Suffix sums run per range of this many lengths, then over the few ranges.
RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Counts documents by encoded length: one row (length, n_docs) per length that occurs.

    A null text counts as empty (length 0); repeated rows count each time; an empty table gives no
    row.  Other columns are ignored.  Tasks send one row per distinct length, not per document.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = word_encoder(tokenizer), Counter()
        for batch in batches:
            seen.update(len(encoder.text_ids(text)) // 4 for text in batch["text"])
        yield pd.DataFrame({"length": list(seen.keys()), "n_docs": list(seen.values())}, dtype="int64")

    texts = id_and_text(docs.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text")))
    counts = texts.select("text").mapInPandas(count, "length long, n_docs long")
    return counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Adds what every limit needs to each length L of a (length, n_docs) histogram.

    docs_at_least and tokens_at_least count documents of length L or more and their tokens;
    share_below is the share of documents shorter than L; truncated_tokens is the total when every
    document is cut at L tokens.
    """
    part = F.floor(F.col("length") / RANGE)
    rows = histogram.withColumn("part", part).withColumn("tokens", F.col("length") * F.col("n_docs"))
    ranges = rows.groupBy("part").agg(F.sum("n_docs").alias("part_docs"), F.sum("tokens").alias("part_tokens"))
    later = Window.orderBy(F.col("part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.col("part").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select(
        "part",
        F.coalesce(F.sum("part_docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("part_tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("part_docs").over(everything).alias("all_docs"),
        F.sum("part_tokens").over(everything).alias("all_tokens"))
    within = (Window.partitionBy("part").orderBy(F.col("length").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    docs_at_least = F.sum("n_docs").over(within) + F.col("later_docs")
    tokens_at_least = F.sum("tokens").over(within) + F.col("later_tokens")
    return (rows.join(ranges, "part")
            .withColumn("docs_at_least", docs_at_least)
            .withColumn("tokens_at_least", tokens_at_least)
            .select("length", "n_docs", "docs_at_least", "tokens_at_least",
                    (1 - F.col("docs_at_least") / F.col("all_docs")).alias("share_below"),
                    (F.col("all_tokens") - F.col("tokens_at_least")
                     + F.col("length") * F.col("docs_at_least")).alias("truncated_tokens")))


def totals_at_limits(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each context limit, the documents cut by it and the tokens that remain after cutting.

    ``sums`` comes from :func:`with_suffix_sums`; a limit need not be a length that occurs.  Over an
    empty histogram both are zero.
    """
    total = F.coalesce(F.max("tokens_at_least"), F.lit(0))
    answers = []
    for limit in limits:
        beyond = F.col("length") > limit
        docs = F.coalesce(F.max(F.when(beyond, F.col("docs_at_least"))), F.lit(0))
        tokens = F.coalesce(F.max(F.when(beyond, F.col("tokens_at_least"))), F.lit(0))
        answers.append(F.struct(F.lit(limit).cast("long").alias("limit"), docs.alias("docs_cut"),
                                (total - tokens + limit * docs).alias("tokens_kept")))
    return sums.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def length_quantiles(sums: DataFrame, shares: Sequence[float]) -> DataFrame:
    """For each share p, the smallest length that at least p of the documents do not exceed."""
    at_most = F.col("share_below") + F.col("n_docs") / F.col("all_docs")
    sums = sums.crossJoin(F.broadcast(sums.agg(F.max("docs_at_least").alias("all_docs"))))
    answers = [F.struct(F.lit(float(p)).alias("share"),
                        F.min(F.when(at_most >= p - 1e-12, F.col("length"))).alias("length"))
               for p in shares]
    return sums.agg(F.array(*answers).alias("answers")).select(F.inline("answers"))


def document_token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length histogram of all documents with its suffix sums, to choose a context length.

    The sums use the histogram twice, so it is written first and the texts are encoded once."""
    path = new_workspace(spark, "token-lengths")
    length_histogram(read_table(spark, tables_dir, "documents"), default_tokenizer()).write.parquet(path)
    return with_suffix_sums(spark.read.parquet(path))
