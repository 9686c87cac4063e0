"""Prepares a document collection for training: filters, deduplicates, decontaminates, redacts, packs.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run`` writes every stage's result to
the cluster's shared folder and reads it back for the next, so a lost executor costs one stage at most.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm import decontamination, packing, pii, simhash, toxicity
from gridsense.llm.texts import read_table
from gridsense.llm.tokens import default_tokenizer
from gridsense.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects; it learns from the labelled ones among them."""
    model = toxicity.train_toxicity(docs, toxicity.training_labels(spark, sf_dir))
    rejected = toxicity.score_toxicity(docs, model).where(F.col("score") >= toxicity.REJECT_AT)
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near-duplicates."""
    classes = simhash.near_duplicate_classes(docs)
    copies = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    items = decontamination.benchmark_items(read_table(spark, sf_dir, "benchmark"))
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts, and recounts their characters where that is recorded."""
    clean = pii.redact_documents(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every remaining document in training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the documents of a folder and returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_workspace(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
