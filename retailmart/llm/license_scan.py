"""License notices in texts, also where they are misspelt or slightly reworded.

A notice may differ from its phrase by a number of edits (characters put in, left out or
replaced). If the phrase is cut into one piece more than that, every such notice holds at
least one piece unchanged. So a plain search for the pieces finds all places worth a look,
and bounded-error matching of the regex library then decides there and tells the span and
its edits.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes that are no ASCII letter or digit and stand for no other character become spaces.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, the license it names and the edits allowed.

    The phrase marks with asterisks the word that tells one license from another; no
    edit may touch it.
    """

    label: str
    marked: str
    edits: int

    @cached_property
    def phrase(self) -> str:
        return self.marked.replace("*", "")

    @cached_property
    def fixed(self) -> bytes:
        return f" {self.marked.split('*')[1]} ".encode()

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """The phrase in ``edits + 1`` pieces, each with its place."""
        raw = self.phrase.encode()
        cuts = [len(raw) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        before, fixed, after = (regex.escape(part) for part in self.marked.split("*"))
        near = lambda part: f"(?:{part}){{e<={self.edits}}}" if part else ""
        return regex.compile(f"(?b)(?<= ){near(before)}(?<= ){fixed}(?= ){near(after)}(?= )".encode())


# Phrases as their words stand in usual notices.
NOTICES = (
    Notice("mit", "under the *mit* license", 2),
    Notice("apache-2", "apache license version *2*", 2),
    Notice("cc-by-nc", "cc by *nc*", 0),
    Notice("cc-by-nc", "creative commons attribution *noncommercial*", 3),
    Notice("cc-by-sa", "cc by *sa*", 0),
    Notice("cc-by-sa", "creative commons attribution *sharealike*", 3),
    Notice("gpl-2", "gnu general public license version *2*", 3),
    Notice("gpl-3", "gnu general public license version *3*", 3),
    Notice("agpl-3", "gnu *affero* general public license", 3),
    Notice("lgpl", "gnu *lesser* general public license", 3),
    Notice("mpl-2", "*mozilla* public license version 2", 3),
    Notice("bsd", "*redistribution* and use in source and binary forms", 4),
)


def plain_words(text: str) -> tuple[bytes, int]:
    """The text's words in lower case (A-Z only) with one space around each, and their number.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    words = text.encode().translate(_PLAIN).split()
    return b" %b " % b" ".join(words), len(words)


def find_notice(words: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """First byte, end and edits of all places of a notice.

    Places with edits are left out where they overlap one that has fewer.
    """
    phrase, margin = notice.phrase.encode(), notice.edits
    exact, other = set(), set()
    for offset, piece in notice.pieces:
        at = words.find(piece)
        while at >= 0:
            start = at - offset
            whole = start > 0 and words.startswith(b" %b " % phrase, start - 1)
            (exact if whole else other).add(start)
            at = words.find(piece, at + 1)
    found = [(start, start + len(phrase), 0) for start in sorted(exact)]
    if not margin:
        return found
    near = set()
    for start in other:
        # An unchanged piece stands at most ``margin`` from where it would stand without edits.
        low, high = max(0, start - margin - 1), start + len(phrase) + margin + 1
        if words.find(notice.fixed, low, high) >= 0:
            match = notice.pattern.search(words, low, high)
            if match and 0 < sum(match.fuzzy_counts) <= margin:
                near.add((sum(match.fuzzy_counts), *match.span()))
    for edits, start, end in sorted(near):
        i = bisect(found, (start,))
        if (i == 0 or found[i - 1][1] <= start) and (i == len(found) or end <= found[i][0]):
            found.insert(i, (start, end, edits))
    return found


def scan_text(text: str, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[dict]]:
    """Number of words of a text, and all places of the notices in order."""
    words, n = plain_words(text)
    places = sorted((start, end, edits, i) for i, notice in enumerate(notices) for start, end, edits in find_notice(words, notice))
    spans, at, first = [], 0, -1
    for start, end, edits, i in places:
        first += words.count(b" ", at, start)
        at = start
        spans.append({
            "phrase": notices[i].phrase, "label": notices[i].label, "first_word": first,
            "end_word": first + words.count(b" ", start, end) + 1, "edits": edits,
        })
    return n, spans


def labels(spans: Column) -> Column:
    """The distinct labels of an array of places, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def scan_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Per document its number of words, all places of the notices, and their labels.

    Needs ``doc_id`` and ``text``. ``spans`` holds each place's phrase, label, first word (from
    0), the word after its last, and edits. ``score`` is the part of the phrase that stands
    unchanged at the best place, 0 without one.

    A null or empty text has no words and no labels; rows without an id are scanned like others,
    repeated rows are kept, and an empty table gives no rows.
    """
    identifier = docs.schema["doc_id"].dataType.simpleString()
    span = {"phrase": pa.string(), "label": pa.string(), "first_word": pa.int64(), "end_word": pa.int64(), "edits": pa.int32()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(text.as_py() or "", notices) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                pa.array([spans for _, spans in found], pa.list_(pa.struct(span))),
            ], ["doc_id", "n_words", "spans"])

    found = docs.select("doc_id", "text").mapInArrow(scan, (
        f"doc_id {identifier}, n_words long, "
        "spans array<struct<phrase: string, label: string, first_word: long, end_word: long, edits: int>>"
    ))
    unchanged = F.array_max(F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["phrase"])))
    return found.select("*", labels(F.col("spans")).alias("labels"), F.coalesce(unchanged, F.lit(0.0)).alias("score"))


def notice_report(docs: DataFrame, phrases: tuple[str, ...], notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Per document, where the given ``phrases`` stand word for word, their labels and all labels found.

    ``n_base`` counts the places; ``first_word`` and ``last_word`` are the smallest and largest
    start among them, null without any.
    """
    base = F.filter("spans", lambda s: (s["edits"] == 0) & s["phrase"].isin(*phrases))
    starts = F.transform(base, lambda s: s["first_word"])
    return scan_notices(docs, notices).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), "labels", "score",
    )
