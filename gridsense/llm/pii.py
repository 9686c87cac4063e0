"""Finds personal data, also in disguise, and reports it by position in the original text.

A text is searched as it stands first.  Then transducers rewrite disguises (look-alike characters,
spelled digits, "at" and "dot" for @ and .) while keeping, for every character they write, the
source characters it came from.  The same detectors search the rewritten text, and what they find is
mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsense.llm.texts import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised personal data, leftmost and non-overlapping per kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            spans.append(("email", start, done))
        at = text.find("@", done)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def _look_alikes() -> dict[str, str]:
    """Characters that are read as one ASCII character: compatibility forms, foreign digits, letters."""
    # Cyrillic and Greek letters drawn like Latin ones, and marks drawn like ASCII marks.
    table = dict(zip("аеорсухіјѕАВЕКМНОРСТХІ",
                     "aeopcyxijsABEKMHOPCTXI", strict=True))
    table |= dict(zip("ονΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "ovABEZHIKMNOPTYX", strict=True))
    table |= dict(zip("\u2010\u2011\u2012\u2013\u2014\u2212\u2024\u3002", "------..", strict=True))
    for code in range(128, 0x20000):
        char = chr(code)
        category = unicodedata.category(char)
        if category == "Nd":
            table[char] = str(unicodedata.digit(char))
        elif category[0] in "LNPSZ" and not char.isspace():
            plain = unicodedata.normalize("NFKC", char)
            if len(plain) == 1 and plain.isascii():
                table.setdefault(char, plain)
    table.update(dict.fromkeys("\u00a0\u2007\u202f", " "))
    return table


LOOK_ALIKES = _look_alikes()
_UNSEEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DISGUISE_CHARS = frozenset(LOOK_ALIKES) | frozenset(_UNSEEN)
_TRANSLATE = str.maketrans(LOOK_ALIKES)

# Digit words of English, Spanish, French and German.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
    "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
}
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_DOT_WORD = r"(?:\s*[\[({<]\s*(?:dot|punto|point|punkt|\.)\s*[\])}>]\s*|\s+(?:dot|punto|punkt)\s+)"
_AT_BRACKETS = r"\s*[\[({<]\s*(?:at|arroba|@)\s*[\])}>]\s*"
_SPELLED = re.compile(rf"(?<!\w)(?:{_DIGIT})(?:[ -]{{1,2}}(?:{_DIGIT}|[0-9]))+(?!\w)", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"{_DIGIT}|[0-9]", re.IGNORECASE)
_PLUS = re.compile(r"(?<!\w)plus\s+(?=[0-9(])", re.IGNORECASE)
_DOT = re.compile(rf"(?<=[A-Za-z0-9]){_DOT_WORD}(?=[A-Za-z0-9])", re.IGNORECASE)
_AT = re.compile(rf"(?<=[A-Za-z0-9_])(?:{_AT_BRACKETS}|\s+@\s*|@\s+)(?=[A-Za-z0-9])", re.IGNORECASE)
_AT_WORD = re.compile(r"(?<=[A-Za-z0-9_])\s+(?:at|arroba)\s+(?=([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))", re.IGNORECASE)
_LAST_WORD = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_HINT = re.compile(rf"[\[({{<]\s*(?:at|arroba|@|dot|punto|point|punkt|\.)\s*[\])}}>]|\s@|@\s"
                   rf"|\s(?:dot|punto|punkt)\s|\s(?:at|arroba)\s+[a-z0-9-]+\.[a-z0-9]", re.IGNORECASE)
_DIGIT_HINT = re.compile(rf"(?<!\w)(?:{_DIGIT})[ -]{{1,2}}(?:{_DIGIT}|[0-9])(?!\w)", re.IGNORECASE)


class Rewritten:
    """A text with a record of the source positions behind each rewritten stretch."""

    def __init__(self, text: str):
        self.text = text
        self._layers: list[tuple[list[int], list[tuple[int, int, int]]]] = []

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replaces the given (start, end, new) stretches, in order of position."""
        if not edits:
            return
        parts, pieces, done, size = [], [], 0, 0
        for start, end, new in edits:
            for old_start, old_end, piece, copied in ((done, start, self.text[done:start], 1), (start, end, new, 0)):
                if piece:
                    pieces.append((size, old_start, 0 if copied else old_end))
                    parts.append(piece)
                    size += len(piece)
            done = end
        pieces.append((size, done, 0))
        self.text = "".join(parts) + self.text[done:]
        self._layers.append(([piece[0] for piece in pieces], pieces))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source stretch that a stretch of the rewritten text came from."""
        for starts, pieces in reversed(self._layers):
            at, first, replaced = pieces[bisect_right(starts, start) - 1]
            new_start = first if replaced else first + start - at
            at, first, replaced = pieces[bisect_right(starts, end - 1) - 1]
            end = replaced or first + end - at
            start = new_start
        return start, end


def undisguise(text: str) -> Rewritten | None:
    """Runs the transducers over a text; None if nothing in it looks like a disguise."""
    odd = not text.isascii() and not _DISGUISE_CHARS.isdisjoint(text)
    out = Rewritten(text)
    if odd:
        # One character for one keeps positions; unseen characters are then taken out.
        out.text = text.translate(_TRANSLATE)
        out.rewrite([(m.start(), m.end(), "") for m in re.finditer(f"[{_UNSEEN}]+", out.text)])
    digits, marks = _DIGIT_HINT.search(out.text), _HINT.search(out.text)
    if not (odd or digits or marks):
        return None
    if digits:
        out.rewrite([(m.start(), m.end(), "".join(DIGIT_WORDS.get(p.lower(), p) for p in _SPELLED_PART.findall(m[0])))
                     for m in _SPELLED.finditer(out.text)])
        out.rewrite([(m.start(), m.end(), "+") for m in _PLUS.finditer(out.text)])
    if marks or digits:
        dotted = [(m.start(), m.end(), ".") for m in _DOT.finditer(out.text)]
        out.rewrite(dotted)
        out.rewrite([(m.start(), m.end(), "@") for m in _AT.finditer(out.text)])
        edits = []
        for match in _AT_WORD.finditer(out.text):
            # A bare "at" before a plain host name is ordinary prose unless the name or host is unusual.
            name = _LAST_WORD.search(out.text, max(0, match.start() - 64), match.start())
            start, end = out.source(*match.span(1))
            if name and (text[start:end] != match[1] or re.search(r"[0-9._]", name[0].strip("."))):
                edits.append((match.start(), match.end(), "@"))
        out.rewrite(edits)
    return out


def find_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Personal data that only shows once disguises are undone, as spans of the source text."""
    rewritten = undisguise(text)
    if rewritten is None:
        return []
    known, added = set(plain), []
    for kind, start, end in find_plain(rewritten.text):
        span = (kind, *rewritten.source(start, end))
        inside = any(k == kind and a <= span[1] and span[2] <= b for k, a, b in plain)
        if span not in known and not inside:
            known.add(span)
            added.append(span)
    return added


def by_position(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans by start, then by kind in the order of KINDS."""
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end in by_position(spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lists the personal data of every whole text: (doc_id, plain, added), arrays of (kind, start, end).

    Positions count characters, ends are exclusive.  Null and empty texts have none; repeated rows
    each give a row; other columns are ignored.
    """
    span = "array<struct<kind:string,start:long,end:long>>"

    def rows(batch: pd.DataFrame) -> pd.DataFrame:
        found = []
        for text in batch["text"]:
            text = text.decode("utf-8", "replace")
            plain = find_plain(text)
            found.append((by_position(plain), by_position(find_disguised(text, plain))))
        names = ("kind", "start", "end")
        return pd.DataFrame({"doc_id": batch["doc_id"],
                             "plain": [[dict(zip(names, s)) for s in plain] for plain, _ in found],
                             "added": [[dict(zip(names, s)) for s in added] for _, added in found]})

    return map_texts(docs, rows, f"doc_id long, plain {span}, added {span}", id_col, text_col)


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces all personal data in a text column; every other column and row stays as it is.

    A null text stays null.
    """

    @F.pandas_udf(T.StringType())
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            if text:
                plain = find_plain(text)
                spans = plain + find_disguised(text, plain)
                text = redact(text, spans) if spans else text
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col)))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of undisguised personal data, a digest of its spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    rank = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    keyed = F.array_sort(F.transform(
        F.concat("plain", "added"), lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"),
                                                       s["end"].alias("end"), s["kind"].alias("kind"))))
    counts = [F.size(F.array_remove(F.col("plain.kind"), other)).cast("long") for other in KINDS]
    counts = [(F.size("plain") - count).alias(f"n_{kind}") for kind, count in zip(KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("plain")), 256).alias("base_sha256"),
                        written(keyed).alias("spans"))
