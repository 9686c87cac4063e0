"""Nearest neighbours by inner product through learned partitions.

A bounded sample of the vectors is linked into a neighbour graph, which is cut into balanced parts
that keep neighbours together.  A small classifier learns to tell a vector's part.  Every row is
indexed under its most probable part; a query visits its several most probable parts, whose rows are
ranked exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsense.llm.texts import read_table

NEIGHBOURS = 20
# Vectors that the graph and the classifier are fitted on, at most.
SAMPLE_ROWS = 6000
GRAPH_LINKS = 10
# Rows of one part, and rows that one task ranks at a time.
PART_ROWS, TASK_ROWS = 2000, 4000
MOST_PARTS = 1024
# Share of the sample's true neighbours that the visited parts must hold.
AIM = 0.97
QUERY_STEP = 20


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared: not null, not zero, all parts finite."""
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
            .where(F.col(vector_col).isNotNull() & ~F.coalesce(bad, F.lit(True))
                   & F.exists("vector", lambda x: x != 0)))


def balanced_parts(links: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cuts a neighbour graph into parts of nearly equal size that keep linked rows together.

    Parts grow from seeds along links, then rows move to the part that holds most of their
    neighbours wherever it has room.
    """
    n = len(links)
    room = math.ceil(1.1 * n / parts)
    owner, size = np.full(n, -1), np.zeros(parts, int)
    part, queue = 0, []
    for seed in range(n):
        queue.append(seed)
        while queue:
            row = queue.pop(0)
            if owner[row] >= 0:
                continue
            if size[part] >= math.ceil(n / parts) and part + 1 < parts:
                part, queue = part + 1, []
            owner[row] = part
            size[part] += 1
            queue += [other for other in links[row].tolist() if owner[other] < 0]
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        rows = np.repeat(np.arange(n), links.shape[1])
        np.add.at(votes, (rows, owner[links.ravel()]), 1)
        np.add.at(votes, (links.ravel(), owner[rows]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), owner]
        moved = 0
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if size[best[row]] < room:
                size[owner[row]] -= 1
                size[best[row]] += 1
                owner[row] = best[row]
                moved += 1
        if not moved:
            break
    return owner


class PartRouter:
    """Neighbour graph, balanced parts and the classifier that names a vector's likely parts."""

    def __init__(self, sample: np.ndarray, parts: int):
        self.parts, self.visits, self.weights = parts, 1, None
        if parts < 2 or len(sample) <= 4 * parts:
            self.parts = 1
            return
        k = min(NEIGHBOURS, len(sample) - 1)
        near = []
        for at in range(0, len(sample), 1000):
            scores = sample[at:at + 1000] @ sample.T
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            order = np.argsort(-np.take_along_axis(scores, top, 1), axis=1)
            near.append(np.take_along_axis(top, order, 1))
        near = np.concatenate(near)
        owner = balanced_parts(near[:, :GRAPH_LINKS], parts)
        # Softmax regression on the vectors and random rectified features of them.
        random = np.random.default_rng(3)
        self.lift = random.normal(0, 1, (sample.shape[1], 128))
        x = self._features(sample)
        target = 0.5 * np.eye(parts)[owner] + 0.5 * np.eye(parts)[owner[near[:, :GRAPH_LINKS]]].mean(1)
        w, slope = np.zeros((x.shape[1], parts)), np.zeros((x.shape[1], parts))
        for _ in range(300):
            slope = 0.9 * slope + x.T @ (self._softmax(x @ w) - target) / len(x)
            w -= 0.5 * slope
        self.weights = w
        order = np.argsort(-(x @ w), axis=1)
        home = order[:, 0]
        rank = np.argsort(order, axis=1)
        seen = np.take_along_axis(rank, home[near], 1)
        shares = [(seen < visits).mean() for visits in range(1, parts + 1)]
        self.visits = 1 + next(i for i, share in enumerate(shares) if share >= AIM)

    def _features(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([unit * 4, np.maximum(0, unit @ self.lift), np.ones((len(unit), 1))])

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def route(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        if self.weights is None:
            return np.zeros((len(vectors), 1), int)
        return np.argsort(-(self._features(vectors) @ self.weights), axis=1)[:, :visits]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest rows found, by largest inner product.

    ``is_query`` is a condition on vec_id.  Every usable row is a candidate but for the query's own.
    Ties go to the smaller id.  Null, zero and non-finite vectors take no part; fewer than k
    candidates are all returned; an empty table gives an empty result.
    """
    spark, rows = vectors.sparkSession, usable(vectors, id_col, vector_col)
    total = rows.count()
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample, sample_ids = np.array([r["vector"] for r in chosen]), np.array([r["vec_id"] for r in chosen])
    router = PartRouter(sample, min(MOST_PARTS, len(sample) // 50, math.ceil(total / PART_ROWS)))
    shared = spark.sparkContext.broadcast((router, sample, sample_ids))

    def routed(visits: int):
        def run(batches):
            for batch in batches:
                if len(batch):
                    parts = shared.value[0].route(np.stack(batch["vector"]), visits)
                    batch["parts"] = list(parts.astype(np.int32))
                    yield batch
        return run

    def with_bound(batches):
        """Adds the k-th best score among the sample: no row below it can be one of the k nearest."""
        for batch in routed(router.visits)(batches):
            _, sample, ids = shared.value
            bounds = np.full(len(batch), -np.inf)
            if len(ids) > k:
                for at in range(0, len(batch), 1000):
                    part = batch.iloc[at:at + 1000]
                    scores = np.stack(part["vector"]) @ sample.T
                    scores[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                    best = np.partition(scores, -k, axis=1)[:, -k]
                    # Sums may round differently elsewhere.
                    bounds[at:at + 1000] = best - 1e-9 * np.abs(best)
            batch["bound"] = bounds
            yield batch

    schema = "vec_id long, vector array<double>, parts array<int>"
    indexed = rows.mapInPandas(routed(1), schema).withColumn("part", F.col("parts")[0]).drop("parts")
    # A part of any size is cut into slices, and its queries visit every slice.
    sizes = indexed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).cast("int").alias("slices"))
    candidates = indexed.join(sizes, "part").select(
        F.col("part").alias("held_part"), F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int").alias("held_slice"),
        "vec_id", "vector")
    queries = (rows.where(is_query(F.col("vec_id"))).mapInPandas(with_bound, f"{schema}, bound double")
               .withColumn("part", F.explode("parts")).drop("parts").join(sizes, "part")
               .select("part", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "vec_id", "vector", "bound"))

    def rank(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(wanted) and len(held):
            held = held.sort_values("vec_id")
            ids, matrix = held["vec_id"].to_numpy(), np.stack(held["vector"])
            for at in range(0, len(wanted), 500):
                block = wanted.iloc[at:at + 500]
                own = block["vec_id"].to_numpy()
                scores = np.stack(block["vector"]) @ matrix.T
                scores[own[:, None] == ids] = -np.inf
                # Everything that ties with the k-th best stays until the smaller ids are chosen.
                least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                least = np.maximum(least, block["bound"].to_numpy())
                q, c = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                found = pd.DataFrame({"query_id": own[q], "vec_id": ids[c], "score": scores[q, c]})
                out.append(found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                           .groupby("query_id").head(k))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def rank_sample(batches):
        """Each query's k best rows of the sample: they set its bound, and may lie in parts it does not visit."""
        _, sample, ids = shared.value
        held = pd.DataFrame({"vec_id": ids, "vector": list(sample)})
        for batch in batches:
            yield rank(batch.assign(bound=-np.inf), held)

    schema = "query_id long, vec_id long, score double"
    visited = (queries.groupBy("part", "slice").cogroup(candidates.groupBy("held_part", "held_slice"))
               .applyInPandas(rank, schema))
    sampled = rows.where(is_query(F.col("vec_id"))).mapInPandas(rank_sample, schema)
    # A row found both ways counts once.
    pair = Window.partitionBy("query_id", "vec_id")
    found = (visited.withColumn("way", F.lit(0)).union(sampled.withColumn("way", F.lit(1))).repartition("query_id")
             .withColumn("first_way", F.min("way").over(pair)).where(F.col("way") == F.col("first_way")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth embedding, among all of them."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), lambda vec_id: vec_id % QUERY_STEP == 0)
