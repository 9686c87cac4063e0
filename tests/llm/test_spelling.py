"""Spelling variants against a search through all pairs, on made-up words."""

import random
import re
from collections import Counter
from zlib import crc32

from gridsense.llm import spelling

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, ratio=10):
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    best = {word: min(((-counts[o], o) for o in near[word]), default=(0, None)) for word in counts}
    form = {word: other for word, (minus, other) in best.items() if other and -minus >= ratio * counts[word]}
    result = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        result[word] = (form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word)))
    return result


def found(spark, counts, tmp_path):
    spark.createDataFrame(list(counts.items()), "word string, n long").write.parquet(f"{tmp_path}/words")
    rows = spelling.spelling_variants(spark.read.parquet(f"{tmp_path}/words")).collect()
    assert len(rows) == len(counts)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_random_words_match_all_pairs(spark, tmp_path):
    # A small alphabet gives repeated letters, many neighbours and equal counts.
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([2, 2, 20, 200, 5000])
              for _ in range(400)}
    assert found(spark, counts, tmp_path) == expected(counts)


def test_long_words_and_chains(spark, tmp_path):
    long = "abcdefghij" * 200
    counts = {long: 100, long[:-1]: 3, long[1:]: 2, long[:700] + "z" + long[701:]: 5,
              "m" * 64: 40, "m" * 65: 2, "m" * 63 + "n": 400,
              "letters": 10 ** 6, "lettersx": 10 ** 5, "lettersxy": 10 ** 4, "lettersxyz": 10 ** 3,
              "lettersxyzw": 100, "lettersxyzwv": 10}
    got = found(spark, counts, tmp_path)
    assert got == expected(counts) and got["lettersxyzwv"][1] == "letters"


def test_no_words(spark, tmp_path):
    assert found(spark, {}, tmp_path) == {}


def test_query_matches_plain_counting(spark, tmp_path):
    rng = random.Random(9)
    stock = ["Candlestick", "candlesticks", "GARDENING", "façades×extra", "shortly", "Éclairage", "tiny"]
    docs = [(i, " ".join(rng.choice(stock) for _ in range(80)), "x", 1) for i in range(60)]
    docs += [(100, None, "x", 1), (101, "", "x", 1), (102, "q" * 9000, "x", 1), (103, "q" * 9000, "x", 1)]
    docs += [(104, "Gardening1gardenings", "x", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, word string, n int").write.parquet(
        f"{tmp_path}/documents.parquet")
    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(CAPITALS)
            drawn = crc32(f"{doc_id}:{run}".encode())
            if drawn % 31 == 0:
                at = drawn % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    rows = spelling.document_spelling_variants(spark, str(tmp_path))
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r["word"]: tuple(r)[1:] for r in rows.collect()} == expected(counts)
