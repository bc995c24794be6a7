"""Ready-made jobs over a corpus folder: ``(spark, folder) -> DataFrame``.

The folder holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and
``embeddings.parquet``. Jobs that tokenize read vocabulary files from the folder that
the environment variable TOKENIZER_DIR names on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path
from retailmart.llm import (
    cluster_vectors,
    count_tokens,
    format_chat,
    license_scan,
    mix_sources,
    nearest_vectors,
    pack_sequences,
    quality_rules,
    shingle_join,
    site_text,
    target_resampling,
    token_files,
    whiten_vectors,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources.mix_report(_table(spark, folder, "documents"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens per document, to find those beyond a model's context."""
    return count_tokens.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and return the digest read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_file_digest(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the rules' verdict per document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document under models of good and of raw text, and whether it is selected."""
    docs = _table(spark, folder, "documents")
    return target_resampling.score(docs, target_resampling.fit(docs, _table(spark, folder, "labels")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return shingle_join.ShingleJoin(size=4, percent=85).components(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return site_text.extract_text(_table(spark, folder, "pages"))


def pack_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 2048."""
    return pack_sequences.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the four leading components, scaled to a variance of 1."""
    white = whiten_vectors.whiten(_table(spark, folder, "embeddings"), components=4)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, and how tight clusters are."""
    return cluster_vectors.cluster(_table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document, with the places of the three most common ones."""
    phrases = ("under the mit license", "apache license version 2", "cc by nc")
    return license_scan.notice_report(_table(spark, folder, "documents"), phrases)


def chat_examples(turns: DataFrame) -> DataFrame:
    """Write conversations, and every reply with its whole context, and return the digest read back from both."""
    spark = turns.sparkSession
    path = scratch_path(spark, "chats")
    format_chat.format_conversations(turns).write.parquet(f"{path}/conversations")
    formatted = spark.read.parquet(f"{path}/conversations")
    # Contexts repeat one another, which this codec folds.
    format_chat.expand_examples(formatted).write.option("compression", "zstd").parquet(f"{path}/examples")
    return format_chat.chat_digest(formatted, spark.read.parquet(f"{path}/examples"))
