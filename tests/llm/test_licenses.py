"""License notices in small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from retailmart.llm import license_scan
from retailmart.llm.license_scan import NOTICES, Notice, find_notice, plain_words, scan_text

BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _changed(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_report_matches_word_by_word_search(spark):
    rng = random.Random(3)
    lines = ["Under the MIT License.", "the Apache License, Version 2.0", "CC BY-NC 4.0", "under the", "license", "été,", "mit", "2"]
    texts = [None, "", " ,;", "under the mit licence", "x" * 50_000, "Under the MIT License. " * 3000, "cc by nc cc\nBY\tNC"]
    texts += [" ".join(rng.choice(lines) for _ in range(rng.randrange(30))) for _ in range(200)]
    rows = [*enumerate(texts), (None, texts[5]), (3, texts[3])]
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "doc_id long, text string, labels string, score double")
    got = license_scan.notice_report(docs.repartition(3), tuple(BASE)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[5 if r.doc_id is None else r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, p) for p in BASE for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({BASE[p] for _, p in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert {r.labels for r in got if r.doc_id == 3} == {"mit"}
    assert license_scan.scan_notices(docs.limit(0)).count() == 0


@pytest.mark.parametrize("notice", NOTICES, ids=lambda n: n.marked)
def test_pieces_miss_no_notice_that_a_full_search_finds(notice):
    rng = random.Random(notice.marked)
    for edits in range(notice.edits + 3):
        for _ in range(60):
            text = f"as said {_changed(rng, notice.phrase, edits)} and so on"
            words, _ = plain_words(text)
            match = notice.pattern.search(words)
            expected = bool(match) and sum(match.fuzzy_counts) <= notice.edits
            assert bool(find_notice(words, notice)) == expected, text


def test_spans_and_edits():
    n, spans = scan_text("This is\nreleased undr the MIT-License; see the Apache License, Version 3 or 12")
    assert n == 15 and spans == [{"phrase": "under the mit license", "label": "mit", "first_word": 3, "end_word": 7, "edits": 1}]
    words, _ = plain_words("a b a b a")
    assert find_notice(words, Notice("x", "a *b* a", 0)) == [(1, 6, 0), (5, 10, 0)]
