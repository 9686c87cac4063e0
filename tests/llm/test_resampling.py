"""Importance resampling against a plain version that hashes every run of words by itself."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from gridsense.llm import resampling

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "river Stone amber quiet garden Été window 42 ladder naïve".split()


def prose(seed, n):
    # Made-up text: words of a short list in random order, with mixed marks between them.
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "\x00-"]) for _ in range(n))


def words_and_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, share=5, least_words=20):
    counted = [words_and_buckets(text) for _, text in docs]
    source, wanted = Counter(b for _, found in counted for b in found), Counter()
    for text in target:
        wanted.update(words_and_buckets(text)[1])
    all_source, all_wanted = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for (doc_id, _), (n_words, found) in zip(docs, counted):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
                     for b in found)
        drawn = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(found), weight, weight + noise, None, n_words])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:len(able) * share // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=repr)


@pytest.mark.parametrize("share", [5, 100])
def test_draw_matches_plain_version(spark, share, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE_BYTES", 3000)
    docs = [(i, prose(i % 90, 5 + i % 40)) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "-- \n"), (503, "one"), (504, "one two"), (505, prose(1, 20_000)),
             (None, prose(2, 60)), (2 ** 60 + 1, prose(3, 60)), (7, prose(7, 50)), (7, prose(7, 50))]
    target = [prose(5, 30), None, "", prose(6, 3)]
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, score int, bucket string")
    rows = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), share=share)
    assert rows.dtypes == [(name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")]
    assert sorted((tuple(row) for row in rows.collect()), key=repr) == expected(docs, target, share)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, prose(1, 40))], "doc_id long, text string")
    assert resampling.resample(none, some).collect() == []
    assert [tuple(r) for r in resampling.resample(some, none, share=100).collect()] == expected(
        [(1, prose(1, 40))], [], 100)
