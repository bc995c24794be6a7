"""Quality classifier by importance resampling towards a target.

Two generative models are counted over hashed word n-grams: one of texts known to
be good, one of the raw corpus. A document's weight is the ratio of its
probabilities under them. Documents are then drawn without replacement with
chances in proportion to their weights: each gets the logarithm of its weight
plus Gumbel noise, and those with the largest sums are selected.

A weight is a product over all n-grams, so it shrinks or grows with a text's
length. Texts of all lengths are compared by what they weigh beyond the least
that a good text of their length does. That least weight per n-gram comes from
good texts that the target model has not seen. How many documents to select is
given, or is the number of those that weigh about the least or more. The smallest draw of
that many documents is found by counting draws in ever finer ranges, without a sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.ids import materialize
from retailmart.llm.text_hashes import mix, shingles, text_blocks, word_hashes

_SAME = np.uint64(0x5851F42D4C957F2D)  # stands for "the word before, again"


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hash buckets of a text's words and word pairs; a repeated word counts as such."""
    words = hashes.copy()
    words[1:][hashes[1:] == hashes[:-1]] = _SAME
    grams = np.r_[words, shingles(words, 2)] if len(words) > 1 else words
    return (grams >> np.uint64(64 - bits)).astype(np.int64)


def _texts(column: pa.StringArray) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text."""
    for a, _, raw, ends in text_blocks(column):
        hashes, upto = word_hashes(raw, ends, by_kind=True)
        for i, (b, e) in enumerate(zip(np.r_[0, upto[:-1]], upto, strict=True)):
            yield a + i, hashes[b:e]


def _counts(docs: DataFrame, good: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams per bucket over all documents, and over the ``good`` ones.

    A task sends one row per bucket it met; the sums have ``2 ** bits`` rows at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        for batch in batches:
            known = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), good)
            for row, hashes in _texts(batch.column("text")):
                found = np.bincount(_buckets(hashes, bits), minlength=0)
                raw[: len(found)] += found
                if known[row]:
                    target[: len(found)] += found
        met = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), pa.array(raw[met]), pa.array(target[met])], ["bucket", "raw", "target"]
        )

    sums = (
        docs.select("doc_id", "text").mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow().to_pandas()
    )
    raw, target = np.zeros(1 << bits), np.zeros(1 << bits)
    raw[sums["bucket"]], target[sums["bucket"]] = sums["raw"], sums["target"]
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket the logarithm of its target probability over its raw one.

    The target's counts are smoothed towards the raw model, so a bucket that the
    target hardly met says nothing.
    """
    share = (raw + 1e-9) / (raw.sum() + 1e-9 * len(raw))
    return np.log((target + smoothing * np.maximum(share * target.sum() / 100, 1e-3)) / (target.sum() + 1e-3)) - np.log(share)


@dataclass(frozen=True)
class Resampler:
    """Log ratios per n-gram bucket, a good text's least log weight per n-gram, and the smallest draw selected."""

    ratios: np.ndarray
    seed: int
    least_rate: float = 0.0
    least_draw: float = float("-inf")

    def weigh(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Log weights of texts, and their numbers of n-grams."""
        weight, grams = np.zeros(len(texts)), np.zeros(len(texts))
        bits = len(self.ratios).bit_length() - 1
        for row, hashes in _texts(texts):
            found = _buckets(hashes, bits)
            weight[row], grams[row] = self.ratios[found].sum(dtype=np.float64), len(found)
        return weight, grams

    def draw(self, ids: pa.Array, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log weights of texts, what they weigh beyond the least of their length, and that plus noise fixed by the id."""
        weight, grams = self.weigh(texts)
        place = mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(self.seed))
        beyond = weight - grams * self.least_rate
        return weight, beyond, beyond - np.log(-np.log((place.astype(np.float64) + 0.5) / 2.0**64))


def _weighed(docs: DataFrame, model: Resampler) -> DataFrame:
    """Per document ``doc_id``, ``log_weight``, its ``draw``, and ``beyond``, the draw without its noise."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            columns = (pa.array(c) for c in shared.value.draw(ids, batch.column("text")))
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "log_weight", "beyond", "draw"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, log_weight double, beyond double, draw double")


def kth_largest(values: DataFrame, k: int, ranges: int = 1024) -> float:
    """The ``k``-th largest of the one column of ``values``: infinite for no value, minus infinite for more than there are."""
    values = values.toDF("value")
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k <= 0 or k > n:
        return float("inf") if k <= 0 else float("-inf")
    while low < high:
        step = (high - low) / ranges
        place = F.least(F.floor((F.col("value") - low) / step), F.lit(ranges - 1))
        counted = (
            values.where(F.col("value").between(low, high)).groupBy(place.alias("range"))
            .agg(F.count("value").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
            .orderBy(F.desc("range")).collect()
        )
        for found in counted:
            if k <= found["n"]:
                break
            k -= found["n"]
        low, high = found["low"], found["high"]
    return low


def fit(
    docs: DataFrame, labels: DataFrame, k: int | None = None, bits: int = 16, fit_rows: int = 20_000,
    missed: float = 0.001, seed: int = 3,
) -> Resampler:
    """Fit both models and find the smallest draw among the ``k`` documents to select.

    Needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``, and
    documents of quality 1 are the target. At most ``fit_rows`` of them, chosen by
    hash, are used: one half fits the target model, the other stays unseen. The raw
    model counts the whole corpus. The least weight per n-gram is one that all but
    the share ``missed`` of the unseen target exceed. Without ``k``, as many documents
    are selected as lack no more of that weight than noise takes from a draw, but for
    the share ``missed`` of draws. Repeated rows have one draw, and those with the
    smallest one selected are all selected. With fewer than two documents of quality 1
    there is no target: all documents weigh the same, and all are selected without ``k``.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(order, "doc_id").limit(fit_rows)
    good = picked.toArrow().to_pandas()["doc_id"].to_numpy(np.int64)
    seen, unseen = good[::2], good[1::2]
    if len(unseen):
        model = Resampler(log_ratios(*_counts(docs, seen, bits)).astype(np.float32), seed)
        model = replace(model, least_rate=_least_rate(docs, model, unseen, missed))
    else:
        model = Resampler(np.zeros(1 << bits, np.float32), seed)
    drawn = materialize(_weighed(docs, model).select("beyond", "draw"), "draws")
    k = drawn.where(F.col("beyond") >= float(-np.log(-np.log(missed)))).count() if k is None else k
    return replace(model, least_draw=kth_largest(drawn.select("draw"), k))


def _least_rate(docs: DataFrame, model: Resampler, unseen: np.ndarray, missed: float) -> float:
    """The weight per n-gram that all but the share ``missed`` of the good texts ``unseen`` exceed."""
    held = docs.sparkSession.createDataFrame([(int(i),) for i in unseen], "doc_id long")

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, grams = model.weigh(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(weight[grams > 0] / grams[grams > 0])], ["rate"])

    found = docs.join(F.broadcast(held), "doc_id", "left_semi").select("text").mapInArrow(rates, "rate double")
    edges = found.agg(F.percentile("rate", F.array(F.lit(missed), F.lit(0.1), F.lit(0.5)))).first()[0]
    if edges is None:
        return 0.0
    least, tenth, middle = edges
    # Few texts do not show so small a share; it is carried on from the lower half as in a normal distribution.
    reach = NormalDist().inv_cdf(missed) / NormalDist().inv_cdf(0.1)
    return min(least, middle - reach * (middle - tenth))


def score(docs: DataFrame, model: Resampler) -> DataFrame:
    """Per document ``log_weight``, its ``draw`` and whether it is ``selected``.

    The documents at or above the smallest selected draw are exactly those with the
    largest draws, so the selection needs no sort. A text without words, or a null one,
    weighs 0 and is decided by its noise like any other. Repeated rows are decided
    alike. An empty table has an empty result.
    """
    return _weighed(docs, model).select(
        "doc_id", "log_weight", "draw", (F.col("draw") >= model.least_draw).alias("selected")
    )


def select(docs: DataFrame, model: Resampler) -> DataFrame:
    """The selected rows of ``docs``, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, draw = shared.value.draw(batch.column("doc_id"), batch.column("text"))
            yield batch.filter(pa.array(draw >= shared.value.least_draw))

    return docs.mapInArrow(keep, docs.schema)
