"""Packing documents into as few fixed-length training sequences as possible.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open sequence that it fills most tightly. A segment tree over the
remaining capacities finds that sequence in a number of steps that grows with
the logarithm of the sequence length. Only piece lengths are packed, in shards of
random pieces: a shard holds enough of them that its few unfilled sequences do
not matter, and no task ever sees the whole corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path
from retailmart.llm.piece_encoder import piece_encoder

PIECES = "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, with_ids: bool = True,
    max_pieces: int = 500_000,
) -> DataFrame:
    """Each document's ids plus ``end_id``, cut only where longer than ``length``.

    A longer document gives full pieces and one shorter one, which comes first.
    ``ids`` holds a piece's little-endian unsigned 32-bit ids (null unless
    ``with_ids``), ``ids_crc32`` their checksum. A null text is empty and gives one
    piece that holds the end id. Repeated rows give repeated pieces. ``max_pieces`` bounds
    the memory for words met before (see :class:`PieceEncoder`).
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path, max_pieces)
        for batch in batches:
            rows = []
            encoded = encoder.encode(batch.column("text"))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids = found.tobytes() + end
                total = len(ids) // 4
                at, until = 0, total % length or length
                while at < total:
                    part = ids[4 * at : 4 * until]
                    rows.append((
                        doc_id, len(rows), at, len(part) // 4, part if with_ids else None, zlib.crc32(part),
                    ))
                    at, until = until, until + length
            columns = list(zip(*rows, strict=True)) or [()] * 6
            doc, start = np.array(columns[0]), np.array(columns[2], np.int64)
            # A piece's number follows from its place in the document.
            piece = np.ceil(start / length).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()) if len(doc) else pa.array([], pa.int64()),
                    pa.array(piece), pa.array(start), pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.binary()), pa.array(columns[5], pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32"],
            )
        # Workers outlive their tasks; give back what only this one needed.
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and offset of each piece, by best-fit decreasing."""
    size = 1 << capacity.bit_length()
    filled = bytearray(2 * size)  # node: some open sequence has a remaining capacity below it
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        # The smallest remaining capacity of at least ``need``: go up until a right
        # neighbour holds one, then down on the left.
        node = size + need
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < size:
                    node = 2 * node if filled[2 * node] else 2 * node + 1
        if node > 1:
            left = node - size
            number = open_at[left].pop()
            if not open_at[left]:
                while node and not (node < size and (filled[2 * node] or filled[2 * node + 1])):
                    filled[node] = 0
                    node >>= 1
        else:
            left, number, n = capacity, n, n + 1
        sequence[i], offset[i] = number, capacity - left
        left -= need
        if left:
            open_at[left].append(number)
            node = size + left
            while node and not filled[node]:
                filled[node] = 1
                node >>= 1
    return sequence, offset


def _shards(pieces: DataFrame, shard_pieces: int) -> DataFrame:
    """Stored pieces with the shard that each is packed in."""
    spark = pieces.sparkSession
    stored = scratch_path(spark, "pieces")
    pieces.write.parquet(stored)
    pieces = spark.read.parquet(stored)
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    return pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))


def _place(table: pa.Table, capacity: int) -> pa.Table:
    """Give a shard's pieces their sequences; a fixed order, so that a repeated task packs alike."""
    table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
    sequence, offset = best_fit(table["length"].to_numpy(), capacity)
    number = table["_shard"].to_numpy() * (1 << 32) + sequence
    return table.drop(["_shard"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Needs ``doc_id``, ``piece`` and ``length``; all columns but ``ids`` are kept.
    ``shard_pieces`` is the mean number of pieces packed together: more save a
    fraction of a sequence per shard, fewer spread the work.
    """
    pieces = pieces.drop("ids")
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return _shards(pieces, shard_pieces).groupBy("_shard").applyInArrow(lambda table: _place(table, capacity), schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and place every piece: one row per piece with its checksum."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity, end_id, with_ids=False), capacity)


def training_sequences(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, shard_pieces: int = 6_000
) -> DataFrame:
    """Tokenize documents and write them into training sequences: one row per sequence.

    ``ids`` holds its little-endian unsigned 32-bit token ids, at most ``capacity``. ``doc_ids`` and
    ``lengths`` tell which documents' pieces stand there, in order, and how long each is. Every
    token of every row is there once, so a repeated row is trained on again; an empty table gives
    no sequences. A shard's ids pass through one task, so ``shard_pieces`` also bounds its memory.
    """

    def write(table: pa.Table) -> pa.Table:
        placed = _place(table, capacity).sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence, ids = placed["sequence_id"].to_numpy(), placed["ids"].cast(pa.large_binary()).combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        first = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1], True])
        _, ends, data = ids.buffers()
        # Pieces of a sequence lie behind each other already; only its ends are kept.
        ends = np.frombuffer(ends, np.int64)[ids.offset + first].astype(np.int64)
        joined = pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), data])
        lists = lambda name: pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), placed[name].combine_chunks())
        return pa.table({
            "sequence_id": sequence[first[:-1]], "ids": joined.cast(pa.binary()), "doc_ids": lists("doc_id"), "lengths": lists("length"),
        })

    # Few words are remembered, as earlier stages may have left workers that hold memory of their own.
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, max_pieces=100_000).select("doc_id", "piece", "length", "ids")
    return _shards(pieces, shard_pieces).groupBy("_shard").applyInArrow(
        write, "sequence_id long, ids binary, doc_ids array<long>, lengths array<long>"
    )
