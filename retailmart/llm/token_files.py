"""Token-id files: compressed by a grammar, readable one document at a time.

Documents are written in ascending ``doc_id`` order, in blocks of about a million
ids. Each block carries its own Re-Pair grammar: frequent neighbouring ids are
replaced by a new symbol, again and again, and every rule is stored with the
number of ids it expands to. A document is decoded from its own symbols alone;
the stored lengths say how many ids it has, and how many lie before it, without
expanding anything.

The files are Parquet, one row per block (``BLOCKS``). Binary columns hold
little-endian unsigned numbers: 32-bit rule sides and lengths, 64-bit document
ids and symbol offsets, and symbols of 16 bits where all fit, else of 32.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.piece_encoder import piece_encoder

BLOCKS = (
    "partition int, start_in_partition long, n_ids long, width int, vocabulary long, doc_ids binary, "
    "symbol_ends binary, left binary, right binary, lengths binary, symbols binary"
)
_HASH = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = -(1 << 63)  # stands for a null document id in the files


def compress(
    ids: np.ndarray, ends: np.ndarray, vocabulary: int, per_round: int = 3_500, least: int = 24
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over the ids of several documents that end at ``ends``.

    Each round replaces up to ``per_round`` pairs seen at least ``least`` times, until
    none is left; no pair crosses from one document into the next. Returns the symbols,
    the documents' ends in them, and each rule's left side, right side and length.
    """
    symbols, ends = ids.astype(np.uint32), ends.astype(np.int64)
    left, right = np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    recent = 0  # pairs of smaller symbols have been counted and are not frequent
    while len(symbols) > 1:
        new = symbols >= recent
        inside = new[:-1] | new[1:]
        inside[ends[:-1] - 1] = False
        at = np.flatnonzero(inside)
        pairs = (symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1]
        slots = ((pairs * _HASH) >> np.uint64(42)).astype(np.int64)
        frequent = np.flatnonzero((np.bincount(slots, minlength=1 << 22) >= least)[slots])
        maybe, pairs = at[frequent], pairs[frequent]
        codes, distinct = pd.factorize(pairs)
        counts = np.bincount(codes, minlength=len(distinct))
        chosen = np.flatnonzero(counts >= least)
        if not len(chosen):
            break
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")]
        recent = vocabulary + len(left) if len(chosen) <= per_round else 0
        chosen = chosen[:per_round]
        rule_of = np.full(len(distinct), -1)
        rule_of[chosen] = np.arange(len(chosen))
        hit = rule_of[codes] >= 0
        at, rule, chosen = maybe[hit], rule_of[codes[hit]], distinct[chosen]
        # Of overlapping pairs in a row, the first, third, fifth... are replaced.
        follows = np.r_[False, at[1:] == at[:-1] + 1]
        run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
        keep = (np.arange(len(at)) - run) % 2 == 0
        at, rule = at[keep], rule[keep]
        symbols[at] = vocabulary + len(left) + rule
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        ends = ends - np.searchsorted(at, ends)
        symbols = symbols[stay]
        left = np.r_[left, (chosen >> np.uint64(32)).astype(np.uint32)]
        right = np.r_[right, (chosen & np.uint64(0xFFFFFFFF)).astype(np.uint32)]
    return symbols, ends, left, right, _rule_lengths(left, right, vocabulary)


def _rule_lengths(left: np.ndarray, right: np.ndarray, vocabulary: int) -> np.ndarray:
    lengths = np.ones(len(left), np.uint32)
    while True:  # a rule's sides are plain ids or rules of earlier rounds
        known = np.r_[np.uint32(1), lengths]
        side = lambda x: known[np.where(x < vocabulary, 0, x.astype(np.int64) - vocabulary + 1)]
        new = side(left) + side(right)
        if np.array_equal(new, lengths):
            return lengths
        lengths = new


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that a stretch of symbols stands for."""
    symbols = symbols.astype(np.int64)
    while len(symbols) and symbols.max() >= vocabulary:
        rule = symbols >= vocabulary
        wide = np.repeat(symbols, 1 + rule)
        first = (np.cumsum(1 + rule) - 1 - rule)[rule]
        wide[first] = left[symbols[rule] - vocabulary]
        wide[first + 1] = right[symbols[rule] - vocabulary]
        symbols = wide
    return symbols.astype("<u4")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, block_ids: int = 1_000_000,
    partitions: int | None = None, vocabulary: int = 50_257,
) -> None:
    """Encode every whole text, append ``end_id``, and write blocks in ``doc_id`` order to ``path``.

    Needs ``doc_id`` (null ones come first) and ``text`` (null: empty). Documents that share a
    ``doc_id`` are neighbours in an unspecified order. ``vocabulary`` must exceed
    every id of the tokenizer.
    """
    end = np.array([end_id], "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, before = piece_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            ends = np.cumsum([len(t) for t in texts])
            symbols, ends, left, right, lengths = compress(ids, ends, vocabulary)
            width = 2 if vocabulary + len(left) <= 1 << 16 else 4
            row = [
                partition, before, len(ids), width, vocabulary, np.array(doc_ids, "<i8").tobytes(),
                ends.astype("<i8").tobytes(), left.astype("<u4").tobytes(), right.astype("<u4").tobytes(),
                lengths.astype("<u4").tobytes(), symbols.astype(f"<u{width}").tobytes(),
            ]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 6]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            encoded = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                doc_ids.append(_NO_ID if doc_id is None else doc_id)
                texts.append(np.concatenate([ids, end]))
                held += len(texts[-1])
                if held >= block_ids:
                    yield block()
                    before, held = before + held, 0
                    doc_ids.clear()
                    texts.clear()
        if texts:
            yield block()

    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_token_files(
    spark: SparkSession, path: str, columns: str = "doc_id long, start long, ids binary",
    derive: Callable[[int, int, np.ndarray], tuple] | None = None, doc_ids: list[int] | None = None,
) -> DataFrame:
    """One row per document: its id, the number of ids before it in all files, and its ids.

    With ``doc_ids`` only these documents are decoded; their places follow from the stored lengths.
    ``derive(doc_id, start, ids)`` may return other values for ``columns``, computed
    where the document is decoded.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One total per written partition, however many documents there are.
    totals = dict(blocks.groupBy("partition").agg(F.sum("n_ids")).collect())
    starts, before = {}, 0
    for partition in sorted(totals):
        starts[partition] = before
        before += totals[partition]
    derive = derive or (lambda doc_id, start, ids: (doc_id, start, ids.tobytes()))
    schema = pa.schema([
        (name, {"long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, columns.split(", "))
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                view = lambda name, kind: np.frombuffer(block[name], kind)
                symbols, ends = view("symbols", f"<u{block['width']}").astype(np.int64), view("symbol_ends", "<i8")
                left, right, size = view("left", "<u4"), view("right", "<u4"), block["vocabulary"]
                # Plain ids have length 1; every document has a symbol at least.
                length = np.r_[1, view("lengths", "<u4").astype(np.int64)][np.maximum(symbols - size + 1, 0)]
                upto = np.cumsum(np.add.reduceat(length, np.r_[0, ends[:-1]]))
                start, found = starts[block["partition"]] + block["start_in_partition"], view("doc_ids", "<i8")
                if doc_ids is None:
                    wanted, texts = range(len(found)), np.split(expand(symbols, left, right, size), upto[:-1])
                else:
                    wanted = np.flatnonzero(np.isin(found, doc_ids)).tolist()
                    texts = [expand(symbols[ends[i - 1] if i else 0 : ends[i]], left, right, size) for i in wanted]
                rows = [
                    derive(None if found[i] == _NO_ID else int(found[i]), int(start + (upto[i - 1] if i else 0)), ids)
                    for i, ids in zip(wanted, texts, strict=True)
                ]
                if not rows:
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                )

    return blocks.mapInArrow(decode, columns)


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and the checksum ``ids_crc32``."""
    return read_token_files(
        spark, path, "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda doc_id, start, ids: (doc_id, start, len(ids), zlib.crc32(ids.tobytes())),
    )
