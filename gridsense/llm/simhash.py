"""Near-duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Equal fingerprints are merged first.  Two fingerprints within d bits agree on one of d + 1 blocks of
bits, so each is sent to one group per block; a group that is too large is split again on blocks of
its remaining bits, which loses no pair.  Within a group fingerprints are sorted by Gray rank, where
neighbours share long bit patterns.  Upper nodes hold the bits that all their members share; pairs of
nodes that differ in too many shared bits are pruned with everything below them.  Links form a graph
whose connected components are the classes of near-duplicates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.llm.components import connected_components
from gridsense.llm.texts import map_texts, read_table
from gridsense.session import new_workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints that one group may hold before it is split on further bits.
GROUP_ROWS = 20_000
FANOUT = 8
# Node pairs looked at together, which bounds a task's memory.
CHUNK_PAIRS = 1 << 20


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles, repeats included; 0 without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(shingle, seed) for shingle in shingles], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every whole text, the fingerprint as a signed 64-bit integer."""

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        values = np.array([fingerprint(text, words) for text in batch["text"]], dtype=np.uint64)
        return pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return map_texts(docs, rows, "doc_id long, fingerprint long", id_col, text_col)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    rank = values.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def link_group(values: np.ndarray, distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints of a group that are connected within ``distance``.

    At most one link fewer than there are fingerprints comes back, however dense the group is.
    """
    values = np.asarray(values, dtype=np.uint64)
    values = values[np.argsort(gray_rank(values), kind="stable")]
    parent = np.arange(len(values))
    links = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(left: np.ndarray, right: np.ndarray) -> None:
        for a, b in zip(left.tolist(), right.tolist()):
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                links.append((int(values[a]), int(values[b])))

    near = np.flatnonzero(np.bitwise_count(values[1:] ^ values[:-1]) <= distance)
    join(near, near + 1)
    # Levels of (bits all members share, their pattern); level 0 holds the fingerprints.
    levels = [(np.full(len(values), ~np.uint64(0)), values)]
    while len(levels[-1][0]) > FANOUT:
        masks, patterns = levels[-1]
        cuts = np.arange(0, len(masks), FANOUT)
        all_set = np.bitwise_and.reduceat(patterns & masks, cuts)
        all_clear = np.bitwise_and.reduceat(~patterns & masks, cuts)
        levels.append((all_set | all_clear, all_set))
    top = len(levels[-1][0])
    left, right = np.triu_indices(top)
    waiting = [(len(levels) - 1, left, right)]
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > CHUNK_PAIRS // FANOUT ** 2 and level:
            half = len(left) // 2
            waiting += [(level, left[:half], right[:half]), (level, left[half:], right[half:])]
            continue
        masks, patterns = levels[level]
        differ = np.bitwise_count((patterns[left] ^ patterns[right]) & masks[left] & masks[right])
        left, right = left[differ <= distance], right[differ <= distance]
        if level == 0:
            apart = left < right
            join(left[apart], right[apart])
            continue
        # Nodes whose members are all connected to each other already have nothing to add.
        roots = np.array([root(i) for i in range(len(values))]) if len(left) else parent
        cuts = np.arange(0, len(values), FANOUT ** level)
        low, high = np.minimum.reduceat(roots, cuts), np.maximum.reduceat(roots, cuts)
        open_pairs = (low[left] != high[left]) | (low[right] != high[right]) | (low[left] != low[right])
        left, right = left[open_pairs], right[open_pairs]
        below = len(levels[level - 1][0])
        steps = np.arange(FANOUT)
        a = np.repeat(left[:, None] * FANOUT + steps, FANOUT, axis=1).ravel()
        b = np.tile(right[:, None] * FANOUT + steps, (1, FANOUT)).ravel()
        keep = (a <= b) & (a < below) & (b < below)
        waiting.append((level - 1, a[keep], b[keep]))
    return links


def _blocks(used: int, parts: int) -> list[int]:
    """Cuts the bits outside ``used`` into masks of nearly equal size."""
    free = [bit for bit in range(64) if not used >> bit & 1]
    return [sum(1 << bit for bit in free[len(free) * i // parts:len(free) * (i + 1) // parts]) for i in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) links between distinct fingerprints that connect all within ``distance`` bits."""
    spark = distinct.sparkSession

    def connect(batches):
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["used", "shared"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts = np.concatenate([[0], cuts])
            rest = batch.iloc[starts[-1]:]
            yield linked(batch["fingerprint"].to_numpy(), starts)
        if rest is not None:
            yield linked(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]))

    def linked(values, bounds):
        values, found = values.view(np.uint64), []
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start == 2:
                if int(values[start] ^ values[start + 1]).bit_count() <= distance:
                    found.append((int(values[start]), int(values[start + 1])))
            elif end - start > 2:
                found += link_group(values[start:end], distance)
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame(pairs, columns=["a", "b"])

    waiting = distinct.select("fingerprint", F.lit(0).cast("long").alias("used"))
    used_masks, links = [0], None
    while used_masks:
        masks = {used: _blocks(used, distance + 1) for used in used_masks}
        choices = F.create_map(*[x for used, blocks in masks.items() for x in (
            F.lit(_signed(used)), F.array(*[F.lit(_signed(block)) for block in blocks]))])
        grouped = (waiting.withColumn("block", F.explode(choices[F.col("used")]))
                   .select("fingerprint", F.col("used").bitwiseOR(F.col("block")).alias("used"))
                   .distinct().withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("used"))))
        path = new_workspace(spark, "simhash-groups")
        grouped.write.parquet(path)
        grouped = spark.read.parquet(path)
        large = grouped.groupBy("used", "shared").count().where(F.col("count") > GROUP_ROWS).drop("count")
        # A group whose bits are nearly all fixed cannot be large, so splitting ends.
        used_masks = [r["used"] & (1 << 64) - 1 for r in large.select("used").distinct().collect()]
        small = grouped.join(large, ["used", "shared"], "left_anti") if used_masks else grouped
        found = (small.repartition("used", "shared").sortWithinPartitions("used", "shared")
                 .select("used", "shared", "fingerprint").mapInPandas(connect, "a long, b long"))
        links = found if links is None else links.union(found)
        waiting = grouped.join(large, ["used", "shared"], "left_semi").select("fingerprint", "used")
    return links


def near_duplicate_classes(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; near-duplicates share a component id.

    The component id is the smallest document id reachable over links of at most ``distance``
    differing bits.  Texts without words (null, empty, blank) have fingerprint zero and link like any
    other.  Repeated rows come back each time; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "simhash-fingerprints")
    fingerprints(docs, words, id_col, text_col).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    classes = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its class of near-duplicates."""
    found = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
