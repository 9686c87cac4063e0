"""The text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridsense.llm import (components, context_tree, decontamination, lengths, licences, neighbours, packing, pii,
                           quality, simhash, toxicity)
from gridsense.llm.tokens import default_tokenizer

WORDS = "river stone amber quiet garden letter window copper ladder meadow basket yellow candle harbor".split()


def prose(seed, n):
    # Made-up text: words of a short list in random order.
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One."), (4, "One."), (5, "é" * 300), (6, prose(6, 30_000)),
       (None, "no id"), (7, prose(7, 60)), (8, prose(7, 60))]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(doc_id, text, "x", 1.5, 7) for doc_id, text in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, score double, length int")


def counted_tokens(text):
    return len(Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids)


def test_length_histogram_answers_every_limit(odd_docs):
    sizes = [counted_tokens(text) for _, text in ODD]
    sums = lengths.with_suffix_sums(lengths.length_histogram(odd_docs, default_tokenizer())).cache()
    assert {r["length"]: r["n_docs"] for r in sums.collect()} == Counter(sizes)
    for row in lengths.totals_at_limits(sums, [0, 1, 50, 5000, 10 ** 6]).collect():
        assert row["tokens_kept"] == sum(min(size, row["limit"]) for size in sizes)
        assert row["docs_cut"] == sum(size > row["limit"] for size in sizes)
    for row in lengths.length_quantiles(sums, [0.1, 0.5, 1.0]).collect():
        assert row["length"] == sorted(sizes)[math.ceil(row["share"] * len(sizes) - 1e-9) - 1]


def test_length_query_counts_every_document(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = lengths.document_token_lengths(spark, str(tmp_path)).collect()
    assert {r["length"]: r["n_docs"] for r in rows} == Counter(counted_tokens(text) for _, text in ODD)
    assert max(r["docs_at_least"] for r in rows) == len(ODD)


# Addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, kind, shown", [
    ("mail jane.doe (at) example (dot) com now", "email", "jane.doe (at) example (dot) com"),
    ("write to bob7 at mail dot example dot org", "email", "bob7 at mail dot example dot org"),
    ("card ４１１１１１１１１１１１１１１１ ok", "card", "４１１１１１１１１１１１１１１１"),
    ("host one nine two dot one six eight dot two zero dot one seven", "ip",
     "one nine two dot one six eight dot two zero dot one seven"),
    ("mail аnna@example.com", "email", "аnna@example.com"),
    ("x jo​hn@exam​ple.com", "email", "jo​hn@exam​ple.com"),
])
def test_disguises_map_back_to_the_source(text, kind, shown):
    plain = pii.find_plain(text)
    assert (kind, text.index(shown), text.index(shown) + len(shown)) in pii.find_disguised(text, plain)


def test_ordinary_prose_has_no_personal_data():
    for text in ("He was at the gate. One of two came.", "we met at example two. dot", "look at page 3.14 and one two"):
        assert pii.find_plain(text) == [] and pii.find_disguised(text, []) == []


def test_plain_spans_match_simple_patterns():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice("a1@.+ -(2") for _ in range(40))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in pii.find_plain(text) if s[0] == "email"] == emails
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if max(map(int, m[0].split("."))) <= 255]
        assert [s[1:] for s in pii.find_plain(text) if s[0] == "ip"] == ips


def test_redaction_keeps_rows_and_columns(spark, odd_docs):
    docs = odd_docs.union(spark.createDataFrame([(9, "a b@c.de z", "x", 1.0, 1)], odd_docs.schema))
    clean = {r["doc_id"]: r["text"] for r in pii.redact_documents(docs).collect()}
    assert clean[9] == "a [EMAIL] z" and clean[1] is None and clean[2] == "" and clean[7] == prose(7, 60)


def test_leaks_match_brute_force(spark):
    items = [(i, prose(100 + i, 25) + ".", prose(200 + i, 4)) for i in range(40)] + [(99, None, ""), (98, "!", None)]
    docs = [(i, f"{prose(i, 70)} {items[i][1]} {items[i][2]} {prose(i + 50, 90)}".upper()) for i in range(10)]
    docs += [(i, prose(i, 300)) for i in range(20, 30)] + [(30, None), (31, ""), (None, items[3][1] + items[3][2])]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(10)} | {(None, 3)}


def test_block_max_search_finds_all_above_threshold():
    items = [(i, prose(i, 12), "") for i in range(300)]
    index = decontamination.ItemIndex(items)
    for seed in range(50):
        words = set(prose(1000 + seed, 9).encode().split())
        scores = {item: sum(share for w in words if w in index.postings
                            for i, share in zip(*index.postings[w][:2]) if i == item) for item in range(300)}
        assert dict(index.search(words, 0.7)) == pytest.approx({i: s for i, s in scores.items() if s >= 0.7 - 1e-9})


def test_quality_learns_held_out_labels(spark):
    docs = [(i, prose(i, 80) if i % 3 else " | ".join(WORDS[i % 14] for _ in range(40))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(
        spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)]) > 0.95


def test_toxicity_learns_held_out_labels():
    # The insults are invented words.
    rng = random.Random(1)
    insult = lambda: rng.choice(["grobnaxious", "zwickelhead", "plundersnout"])
    texts = [prose(i, 60) + (f" {insult()} {prose(i, 9)} {insult()}" if i % 4 == 0 else "") for i in range(600)]
    model = toxicity.fit_toxicity([t.encode() for t in texts[:400]], [i % 4 == 0 for i in range(400)])
    right = [(model.probability(texts[i].encode()) >= 0.7) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95
    assert toxicity.fit_toxicity([], []).probability(b"") == 0.0


def test_context_tree_is_a_distribution_and_base_counts_are_exact(spark, odd_docs):
    rows = context_tree.score_texts(odd_docs, lambda doc_id: doc_id == 8).collect()
    counts = Counter(w for doc_id, text in ODD if doc_id != 8 for w in context_tree.words_of((text or "").encode()))
    total = sum(counts.values())
    texts = {doc_id: context_tree.words_of((text or "").encode()) for doc_id, text in ODD}
    assert len(rows) == len(ODD)
    for r in rows:
        words = texts[r["doc_id"]]
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(expected) and r["n_tokens"] == len(words)
        assert r["n_known"] == sum(counts[w] > 0 for w in words) and r["score"] < 0
    grams, n = np.unique(context_tree._grams([w.encode() for w in WORDS])[0], return_counts=True)
    context = np.uint64(int.from_bytes(b"riv", "big") << 8)
    following = context | np.arange(256, dtype=np.uint64)
    nodes, at, bits = context_tree._nodes(np.append(grams, following), np.append(n, np.zeros(256, int)))
    costs = context_tree._costs(context_tree.ContextTree(*nodes).chances()[0], at, bits)
    assert (10 ** costs[len(grams):]).sum() == pytest.approx(1)


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    # Made-up text; "vexqzj" is the rare word.
    texts = [prose(i, 10_000) for i in range(12)] + ["vexqzj"] * 5 + ["vexqzj", "jzqxev", "vexqzj amber"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {}
    for lookup in (context_tree.LOOKUP_GRAMS, 50):
        monkeypatch.setattr(context_tree, "LOOKUP_GRAMS", lookup)
        scores[lookup] = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs, lambda i: i >= 17).collect()}
        assert scores[lookup][17] > scores[lookup][18] + 3
    assert scores[50] == pytest.approx(scores[2_000_000])
    # One tree of all contexts gives the same as branches weighed apart.
    coded = [b" ".join(context_tree.words_of(text.encode())) for text in texts]
    seen, n = np.unique(context_tree._grams(coded[:17])[0], return_counts=True)
    asked = context_tree._grams(coded[19:])[0]
    nodes, at, bits = context_tree._nodes(np.append(seen, asked), np.append(n, np.zeros(len(asked), int)))
    costs = context_tree._costs(context_tree.ContextTree(*nodes).chances()[0], at, bits)
    assert scores[50][19] == pytest.approx(costs[len(seen):].sum())


def test_word_order_changes_the_score(spark):
    # Made-up text: the same words in a fixed order.
    rows = [(i, " ".join(WORDS * 20)) for i in range(5)] + [(5, " ".join(WORDS)), (6, " ".join(WORDS[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs, lambda i: i >= 5).collect()}
    assert scores[5] > scores[6] + 5


def test_a_null_id_leaves_the_held_out_context_texts_alone(spark, tmp_path):
    ids = [None, 2 ** 60 + 1, *range(60)]
    docs = spark.createDataFrame([(i, prose(n, n + 1)) for n, i in enumerate(ids)], "doc_id long, text string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = context_tree.document_model_scores(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == set(ids) and any(r["held_out"] for r in rows)
    assert {r["train_tokens"] for r in rows} == {sum(r["n_tokens"] for r in rows if not r["held_out"])}


def test_near_duplicate_classes_match_brute_force(spark, odd_docs):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2 ** 63, 150, dtype=np.uint64)
    for _ in range(3):
        flips = np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
        values = np.unique(np.concatenate([values, values ^ flips]))
    parent = {int(v): int(v) for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, v in enumerate(values):
        for other in values[i + 1:][np.bitwise_count(values[i + 1:] ^ v) <= 3]:
            parent[root(int(other))] = root(int(v))
    expected = Counter(root(int(v)) for v in values)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = components.connected_components(simhash.fingerprint_links(table)).groupBy("component").count().collect()
    assert sorted(r["count"] for r in found) == sorted(n for n in expected.values() if n > 1)
    classes = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_classes(odd_docs).collect()}
    assert classes[2] == classes[1] == classes[3] == 1 and classes[8] == classes[7] == 7


def test_packing_is_gapless_and_whole(odd_docs):
    rows = packing.pack_documents(odd_docs, default_tokenizer()).toPandas()
    sizes = Counter((doc_id, counted_tokens(text) + 1) for doc_id, text in ODD if doc_id not in (None, 4))
    totals = rows.dropna().query("doc_id != 4").groupby("doc_id")["length"].sum()
    assert Counter((int(i), int(n)) for i, n in totals.items()) == sizes
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == list(np.cumsum([0, *sequence["length"]])[:-1])
        assert sequence["length"].sum() <= packing.SEQUENCE_TOKENS


def test_plans_use_every_length_once_and_few_sequences():
    rng = random.Random(4)
    counts = Counter(min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20_000))
    plan = packing.plan_sequences(dict(counts))
    used = Counter()
    for parts, times in plan:
        assert sum(parts) <= 4096
        for part in parts:
            used[part] += times
    assert used == counts
    least = math.ceil(sum(length * n for length, n in counts.items()) / 4096)
    assert sum(times for _, times in plan) <= 1.02 * least + 1


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    vectors = np.round(centres[rng.integers(0, 30, 5000)] + 0.3 * rng.normal(size=(5000, 16)), 3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [None] * 16), (5020, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, lambda i: i % 100 == 0).toPandas()
    hits = total = 0
    everything, ids = np.vstack([vectors, vectors[:1]]), np.append(np.arange(5000), 5020)
    for query, got in found.groupby("query_id"):
        scores = everything @ vectors[query]
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits += len(set(best) & set(got["vec_id"]))
        total += 20
    assert total == 1000 and hits / total >= 0.9


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(5000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, lambda i: i % 50 == 0).toPandas()
    assert not found.duplicated(["query_id", "vec_id"]).any()
    assert found.groupby("query_id").size().tolist() == [20] * 100
    few = neighbours.nearest_neighbours(table.where("vec_id < 8"), lambda i: i < 3).toPandas()
    assert few.groupby("query_id").size().tolist() == [7] * 3


def test_licence_expressions():
    parse = lambda text: licences.evaluate_expression(licences.parse_expression(text))
    assert parse("MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0) */") == ({"mit", "apache", "gpl"}, 0.9)
    assert parse("GPL-3.0+ AND MIT") == ({"gpl", "mit"}, 0.4)
    assert all(licences.parse_expression(bad) is None for bad in ("", "OR MIT", "(MIT", "MIT AND"))
    found = licences.scan_text(b"x The MIT\nLicense, apache license. SPDX-License-Identifier: BSD-3-Clause\nMIT license")
    assert found[:4] == (14, 3, 2, 12) and found[5] == "apache,bsd,mit"


@pytest.mark.parametrize("operator", [
    lambda d: lengths.length_histogram(d, default_tokenizer()), pii.find_personal_data, licences.scan_licences,
    simhash.near_duplicate_classes, context_tree.score_texts,
    lambda d: packing.pack_documents(d, default_tokenizer()),
    lambda d: quality.score_quality(d, d.selectExpr("doc_id", "length as quality")),
    lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity(d, d.selectExpr("doc_id", "length as toxic")))])
def test_empty_and_odd_tables(odd_docs, operator):
    assert operator(odd_docs.where("false")).count() == 0
    assert operator(odd_docs).count() > 0


def test_gram_table_finds_only_its_grams():
    rng = np.random.default_rng(4)
    grams = np.unique(rng.integers(0, 2 ** 56, 5000).astype(np.uint64))
    table = context_tree.GramTable(grams[::2], np.arange(len(grams[::2]), dtype=float) + 1)
    found = table.costs[table.find(grams)]
    assert (found[::2] == np.arange(len(grams[::2])) + 1).all() and not found[1::2].any()
    assert not context_tree.GramTable(grams[:0], np.array([])).find(grams).any()
