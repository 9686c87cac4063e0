"""Licence scan: an Aho-Corasick automaton finds notices and tags, a shunting-yard parser reads expressions.

Texts are reduced to lower-case words joined by single spaces, so a phrase matches across any
punctuation or line break.  One pass of the automaton finds every phrase of every licence.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gridsense.llm.texts import map_texts, read_table

# Phrases whose places are counted, and their labels.
COUNTED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Further notice phrases, and their labels.
NOTICES = {
    "released under mit": "mit", "permission is hereby granted free of charge": "mit",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "gnu gpl": "gpl", "mozilla public license": "mpl", "eclipse public license": "epl",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc", "boost software license": "bsl", "the unlicense": "unlicense",
    "cc by": "cc-by", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0",
    "creative commons attribution": "cc-by", "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# Families of identifiers after a tag: the label of the longest prefix that fits.
FAMILIES = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl",
    "epl": "epl", "bsd": "bsd", "isc": "isc", "bsl": "bsl", "unlicense": "unlicense", "cc0": "cc0",
    "cc-by-nc-sa": "cc-by-nc-sa", "cc-by-nc-nd": "cc-by-nc-nd", "cc-by-nc": "cc-by-nc",
    "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd", "cc-by": "cc-by",
}

# How freely text under a licence may be reused: 1 without conditions, 0 not at all.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "bsl": 0.9, "apache": 0.9,
    "cc-by": 0.8, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5

# Upper-case letters fold to lower case; every other ASCII character that is no letter or digit parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32
              for c in range(256))
_EXPRESSION = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_PIECE = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str) -> list[str] | None:
    """Reads a licence expression into postfix order, or None if it is malformed.

    WITH binds tighter than AND, AND tighter than OR; operators are read in any case.  Text after a
    complete expression (such as a comment's end) is ignored.
    """
    output, waiting, operand_next = [], [], True
    for piece in _PIECE.findall(text):
        word = piece.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word in _BINDING or word == ")":
                return None
            else:
                output.append(piece)
                operand_next = False
        elif word == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def family(identifier: str) -> str:
    """The label of a licence identifier, or the identifier itself in lower case."""
    name = identifier.lower().rstrip("+")
    fits = [prefix for prefix in FAMILIES if name == prefix or name.startswith(prefix + "-")]
    return FAMILIES[max(fits, key=len)] if fits else name.replace(",", "")


def evaluate_expression(postfix: list[str]) -> tuple[set[str], float]:
    """The licences that an expression names and how freely its text may be reused.

    A choice (or) takes the freer side, a combination (and) the stricter; an exception (with)
    keeps the licence it modifies.
    """
    stack: list[tuple[set[str], float]] = []
    for piece in postfix:
        if piece not in _BINDING:
            label = family(piece)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
            continue
        (right, right_free), (left, left_free) = stack.pop(), stack.pop()
        if piece == "with":
            stack.append((left, left_free))
        else:
            stack.append((left | right, (max if piece == "or" else min)(left_free, right_free)))
    return stack[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **COUNTED, TAG: None}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes) -> tuple:
    """(words, counted places, first and last word of them, counted labels, all labels, freedom)."""
    words = text.translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, labels, free, tagged = [], set(), [], False
    at, word = 0, 0
    for end, phrase in _automaton().iter(line):
        if phrase in COUNTED:
            start = end - len(phrase)
            if start >= at:
                word += line.count(" ", at, start)
            else:
                word -= line.count(" ", start, at)
            at = start
            places.append((word - 1, COUNTED[phrase]))
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    base = {label for _, label in places}
    labels |= base
    free += [FREEDOM[label] for label in labels]
    if tagged:
        for match in _EXPRESSION.finditer(text):
            postfix = parse_expression(match[1].decode("utf-8", "replace"))
            if postfix:
                named, freedom = evaluate_expression(postfix)
                labels |= named
                free.append(freedom)
    starts = [start for start, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(free, default=UNKNOWN_FREEDOM))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds licence notices and tags in every whole text; one row per input row.

    n_base counts the places of the main notice phrases, first_word and last_word are the smallest
    and largest word they start at (null without any); labels also holds other notices and tagged
    expressions; score says how freely the text may be reused under the strictest notice found
    (0.5 if it has none).  A null text counts as empty; repeated rows are each scanned.
    """

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(text) for text in batch["text"]], index=batch.index,
                             columns=["n_words", "n_base", "first_word", "last_word",
                                      "base_labels", "labels", "score"])
        found[["first_word", "last_word"]] = found[["first_word", "last_word"]].astype("Int64")
        return pd.concat([batch[["doc_id"]], found], axis=1)

    return map_texts(docs, rows, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double", id_col, text_col)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence findings of every document, to decide what may be trained on."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
