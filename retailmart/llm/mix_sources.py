"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random hash. A source's budget becomes a hash
threshold: documents below it are taken once more. Thresholds are nested, so a
larger budget keeps all that a smaller one took. To find them, sizes are summed
by source and hash bucket; the bucket in which the running sum passes the budget
is split into finer buckets, again and again, until it holds a single hash. No
documents are sorted or moved, and the same threshold then filters the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path

HASH_BITS, DIGIT_BITS = 60, 10


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _position(seed: int) -> Column:
    """A document's place on the hash line, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - HASH_BITS)


def cycle_weights(sources: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """``weights`` in turn over the sources in code-point order, null last."""
    ordered = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def targets(
    sizes: dict[str | None, int], weights: dict[str | None, float], share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Split ``share`` of all sizes by weight; no source gets over ``most`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    left, open_, out = share * sum(sizes.values()), set(sizes), {}
    while open_:
        per_weight = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * per_weight > most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else weights[s] * per_weight
        left -= sum(out[s] for s in full)
        open_ -= full or open_
    return out


def _thresholds(spark: SparkSession, sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """Per source, the hash below which its documents add up to about its budget."""
    found = {s: 0 for s in budgets}
    # Per source still open: the bucket's number at the last level and the size before it.
    open_ = {s: (0, 0) for s, budget in budgets.items() if budget > 0}
    for level in range(1, HASH_BITS // DIGIT_BITS + 1):
        if not open_:
            break
        edges = spark.createDataFrame(
            [(s, bucket, int(before), float(budgets[s])) for s, (bucket, before) in open_.items()],
            "_source string, _outer long, before long, budget double",
        )
        digits = HASH_BITS - level * DIGIT_BITS
        outer, inner = F.shiftright("position", digits + DIGIT_BITS), F.shiftright("position", digits)
        sums = (
            sized.join(  # one row per source is broadcast
                F.broadcast(edges), F.col("source").eqNullSafe(F.col("_source")) & (outer == F.col("_outer"))
            )
            .groupBy("source", inner.alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("position").alias("low"), F.max("position").alias("high"),
                 F.first("before").alias("before"), F.first("budget").alias("budget"))
        )
        running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        crossing = (
            sums.withColumn("after", running)
            .where("after > budget")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "after", "size", "low", "high", "budget")).alias("x"))
            .select("source", "x.*")
            .collect()
        )
        crossed = {row["source"] for row in crossing}
        for s in [s for s in open_ if s not in crossed]:  # the whole source fits
            found[s] = 1 << HASH_BITS
            del open_[s]
        for row in crossing:
            s, before = row["source"], row["after"] - row["size"]
            if row["low"] == row["high"]:
                # One document is left at the edge: take it if that comes nearer.
                nearer = row["after"] - row["budget"] < row["budget"] - before
                found[s] = row["low"] + (1 if nearer else 0)
                del open_[s]
            else:
                open_[s] = (row["bucket"], before)
    return found


def plan_mix(
    docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]] = cycle_weights,
    share: float = 1.5, most: float = 2.0, seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """How often to take each document so that sources come near their targets.

    Needs ``doc_id``, ``source`` and ``text``. ``weigh`` gives the weight of each
    source from their names; like the caller's weights, one row per source is kept
    on the driver, never a document. Returns the sizes (``doc_id``, ``source``,
    ``size``, ``position``) and the plan: per source its ``source_size``, ``target``,
    the ``copies`` that all its documents get, and the ``threshold`` below which
    they get one more. Rows that repeat a ``doc_id`` are taken alike. A null source
    is a source of its own; without documents both tables are empty.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "sizes")
    docs.select("doc_id", "source", word_count().alias("size"), _position(seed).alias("position")).write.parquet(stored)
    sized = spark.read.parquet(stored)
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    target = targets(sizes, weigh(list(sizes)), share, most) if sizes else {}
    copies = {s: int(target[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    threshold = _thresholds(spark, sized, {s: target[s] - copies[s] * sizes[s] for s in sizes})
    plan = spark.createDataFrame(
        [(s, sizes[s], float(target[s]), copies[s], threshold[s]) for s in sizes],
        "source string, source_size long, target double, copies int, threshold long",
    )
    return sized, plan


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """Per document: ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
    sized, plan = plan_mix(docs, **settings)
    times = F.col("copies") + (F.col("position") < F.col("threshold")).cast("int")
    return _with_plan(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def mix(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mixed table: each document as often as the plan takes it, with the columns of ``docs``."""
    _, plan = plan_mix(docs, seed=seed, **settings)
    # A document's row is nested under one name, so its columns cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), "source", _position(seed).alias("position"))
    times = F.col("copies") + (F.col("position") < F.col("threshold")).cast("int")
    return _with_plan(rows, plan).select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
