"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and reads it again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailmart.functions.ids import scratch_path
from retailmart.llm import mix_sources, pack_sequences, quality_rules, shingle_join, target_resampling


def _bound_batches(spark: SparkSession) -> None:
    """Send texts to Python workers 8 MB at a time, however long they are; this stays set on the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier selects."""
    _bound_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return target_resampling.select(docs, target_resampling.fit(docs, labels))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that every quality rule accepts."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    _bound_batches(spark)
    return shingle_join.keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mix_sources.mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all tokens into training sequences of at most 2048."""
    _bound_batches(spark)
    return pack_sequences.training_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
