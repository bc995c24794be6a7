"""64-bit hashes of the words of many texts at once, straight from Arrow buffers.

A word's hash is a polynomial of random numbers, one per byte value, so it follows
from two entries of a running sum: no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RADIX = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_RADIX, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Each byte's number, after A-Z were lowered; the seed is part of the hash's definition.
_NUMBERS = np.random.default_rng(20_240_229).integers(1, 1 << 64, 256, np.uint64)[_LOWER]
_EXACT_NUMBERS = np.random.default_rng(20_240_301).integers(1, 1 << 64, 256, np.uint64)
# 0: white space (space and 9 to 13), 1: ASCII letters, digits and bytes of other scripts, 2: signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    out = []
    for base in (_RADIX, _INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_blocks(texts: pa.StringArray, most_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Stretches of rows of at most ``most_bytes`` (or one longer text): first row, row after the last, bytes, ends."""
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + most_bytes, "right")) - 1)
        yield a, b, raw[ends[a] : ends[b]], ends[a + 1 : b + 1] - ends[a]
        a = b
    # Workers outlive their tasks; give back what earlier batches needed.
    pa.default_memory_pool().release_unused()


def piece_hashes(
    raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, numbers: np.ndarray = _EXACT_NUMBERS
) -> np.ndarray:
    """Hashes of the stretches of ``raw`` from each start to its stop."""
    power, inverse = _powers(max(21, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(numbers[raw] * power[: len(raw)], out=total[1:])
    return mix((total[stops] - total[starts]) * inverse[starts])


def word_hashes(raw: np.ndarray, ends: np.ndarray, by_kind: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words up to each text's end.

    Words are runs of other bytes than ASCII white space, with A-Z lowered. With
    ``by_kind`` they are also cut between letters or digits and other signs.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    kind = _KIND[raw] if by_kind else (_KIND[raw] > 0).astype(np.uint8)
    new = np.ones(len(raw) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
    new[ends] = True  # also behind the last byte
    edges = np.flatnonzero(new)
    starts, stops = edges[:-1], edges[1:]
    visible = kind[starts] > 0
    starts, stops = starts[visible], stops[visible]
    hashes = piece_hashes(raw, starts, stops, _NUMBERS)
    return hashes, np.searchsorted(starts, ends, "left")


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; of all words, if there are fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_RADIX) + hashes[i : len(hashes) - size + 1 + i]
    return mix(out)
