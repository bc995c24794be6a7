"""Rule-based quality filter with rules ordered by what they reject per cost.

A document is kept if every rule accepts it. Rules are tried one after another
and the first rejection ends the work on a document, so cheap rules that reject
much should come first. Before the filter runs, each rule's cost and selectivity
are measured on a small sample. Their order changes the work, never the verdict.

Everything here is a column expression; no text leaves the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # words
SPACE = r"[\x20\x09-\x0D]+"


def _no_spaces(text: Column) -> Column:
    return F.translate(text, " \t\n\x0b\x0c\r", "")


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though it is used many times."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the array."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours after sorting by hash; places follow.
        def places(ordered: Column) -> Column:
            same = lambda i, j: F.get(ordered, i)["hash"].eqNullSafe(F.get(ordered, j)["hash"])
            twice = F.filter(
                F.transform(ordered, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["at"])),
                lambda at: at.isNotNull(),
            )
            return F.sort_array(twice)

        def total(at: Column) -> Column:
            # A window adds the words up to the next repeated window, at most its own.
            return F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda a, n: a + n,
            )

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return _once(_once(ordered, places), total)

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))),
        )

    # Most texts repeat no window; counting the distinct ones is enough for them.
    repeated = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))
    long_enough = lambda h: F.when(F.size(h) > WINDOW, _once(windows(h), repeated)).otherwise(0)
    return _once(F.transform(words, lambda w: F.xxhash64(w)), long_enough)


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: _no_spaces(line) != "")


# Whole-text measures, each from the text and the array of its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(_no_spaces(text)),
    "n_symbols": lambda text, words: F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
    "n_dup_lines": lambda text, words: _once(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": lambda text, words: _repeated_words(words),
    "n_lines": lambda text, words: F.size(_lines(text)),
    "n_huge_words": lambda text, words: F.size(F.filter(words, lambda w: F.length(w) > 100)),
    "n_shouts": lambda text, words: F.length(text) - F.length(F.replace(text, F.lit("!!"), F.lit(""))),
}
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Measure = Callable[[str], Column]
Rule = Callable[[Measure], Column]


def default_rules() -> dict[str, Rule]:
    """Each rule says, from the measures that it asks for by name, when a document is rejected."""
    return {
        "too_short": lambda q: q("n_words") < 20,
        "repeats_itself": lambda q: 100 * q("n_repeat_words").cast("long") > 30 * q("n_words"),
        "mostly_symbols": lambda q: 10 * q("n_symbols").cast("long") > 3 * q("n_words"),
        "repeated_lines": lambda q: 2 * q("n_dup_lines") > q("n_lines"),
        "shouting": lambda q: 2 * q("n_shouts").cast("long") > q("n_words"),
        "unbroken_strings": lambda q: 10 * q("n_huge_words").cast("long") > q("n_words"),
    }


def _accepted(rules: list[Rule], measure: Measure) -> Column:
    """Whether no rule rejects; the first that does ends the work. A rule that gives null accepts."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(rule(measure), False)
    return verdict.otherwise(True)


def _cascade(rules: list[Rule]) -> Column:
    """``_accepted`` for the column ``text``, where a measure is taken only when a rule asks for it."""
    text = F.coalesce("text", F.lit(""))
    return _once(
        F.struct(text.alias("text"), _words(text).alias("words")),
        lambda d: _accepted(rules, lambda name: MEASURES[name](d["text"], d["words"])),
    )


def order_rules(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = 500, seed: int = 5) -> list[str]:
    """Rule names, most rejections per second first, as timed on about ``sample_rows`` rows.

    A rule that rejects nothing in the sample comes last, cheapest first.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select("text").sample(min(1.0, sample_rows / total), seed).limit(2 * sample_rows)
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    rank = {}
    try:
        sample.count()
        for name, rule in rules.items():
            seconds = []
            for _ in range(2):  # the first run also compiles the plan
                began = time.perf_counter()
                rejected = sample.agg(F.count_if(~_cascade([rule]))).first()[0]
                seconds.append(time.perf_counter() - began)
            rank[name] = (-rejected / min(seconds), min(seconds))
    finally:
        sample.unpersist()
    return sorted(rules, key=rank.__getitem__)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document the measures, whether the base rules reject it, and the verdict of all rules.

    Needs ``doc_id`` and ``text``; a null text measures like an empty one. The measures
    reported are taken of every document, others only where the cascade comes to them.
    """
    rules = default_rules()
    order = order_rules(docs, rules)
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", text.alias("text"), _words(text).alias("words")).select(
        "*", *(MEASURES[name](F.col("text"), F.col("words")).cast("long").alias(name) for name in REPORTED)
    )
    known = lambda name: F.col(name) if name in REPORTED else MEASURES[name](F.col("text"), F.col("words"))
    return measured.select(
        "doc_id", *REPORTED,
        (rules["too_short"](known) | rules["repeats_itself"](known)).alias("base_failed"),
        _accepted([rules[name] for name in order], known).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with the same columns.

    Needs ``text``; a null one is judged like an empty one. Repeated rows are judged alike.
    """
    rules = default_rules() if rules is None else rules
    return docs.where(_cascade([rules[name] for name in order_rules(docs, rules)]))
