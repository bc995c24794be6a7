"""Token ids of whole texts, encoding each distinct word once.

A byte-level BPE tokenizer first cuts a text with a fixed pattern and then merges
inside the cuts only. That pattern always cuts in front of a space that is followed
by a visible character, and in front of a line break between two visible ones. Texts
are therefore cut at those places for a whole batch at once, each distinct piece is
encoded by the ``tokenizers`` library, and the ids are put together again. The result
is the library's own for the whole text.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa

from retailmart.llm.text_hashes import piece_hashes, text_blocks

# Pieces of ASCII and Latin letters, digits and signs without an apostrophe: the
# tokenizer cuts them into runs of letters, of digits and of other signs.
_PLAIN = re.compile(r" ?[!-&(-~À-ÖØ-öø-ž]+")
_RUNS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ž]+| ?[0-9]+| ?[^ 0-9A-Za-zÀ-ÖØ-öø-ž]+")
# Bytes that begin a visible character; some white space begins with the four left out.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(33, 127), *(b for b in range(0xC3, 256) if b not in (0xE1, 0xE2, 0xE3))]] = True
_ENDS_VISIBLE = np.zeros(256, bool)
_ENDS_VISIBLE[33:127] = True


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder(dict):
    """Encodes texts; as a dictionary, it holds the packed ids of the pieces met so far.

    ``max_pieces`` bounds how many are remembered (about 250 bytes each). Special
    strings inside texts are handled as the library does by default. A tokenizer whose
    settings do not allow the cuts encodes texts whole.
    """

    def __init__(self, path: str, max_pieces: int = 500_000):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        cut, special = settings.get("pre_tokenizer") or {}, settings.get("added_tokens", [])
        self._cuts = (
            settings.get("normalizer") is None
            and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
            and not any(
                re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in special
            )
        )
        self._special = [t["content"] for t in special]
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._max = max_pieces

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        if _PLAIN.fullmatch(text) and not any(s in text for s in self._special):
            runs = _RUNS.findall(text)
            if len(runs) > 1:
                ids = b"".join([self[r.encode()] for r in runs])
            else:
                found = self._merge(piece.decode("latin-1").translate(self._letters))
                ids = pack(f"<{len(found)}I", *[t.id for t in found])
        else:
            ids = self._whole(text)
        if len(self) < self._max:  # common pieces are met early
            self[piece] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Ids of each whole text as unsigned 32-bit numbers; a null text has none."""
        if not self._cuts:
            return [np.frombuffer(self._whole(t or ""), "<u4") for t in texts.to_pylist()]
        out: list[np.ndarray] = []
        for _, _, raw, ends in text_blocks(texts):
            out += self._block(raw, ends)
        return out

    def _block(self, raw: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        if not len(raw):
            return [np.zeros(0, "<u4")] * len(ends)
        cut = np.zeros(len(raw) + 1, bool)
        seen = _VISIBLE[raw[1:]]
        cut[:-2] = (raw[:-1] == 32) & seen
        cut[1:-2] |= (raw[1:-1] == 10) & seen[1:] & _ENDS_VISIBLE[raw[:-2]]
        cut[0] = cut[ends] = True
        edges = np.flatnonzero(cut)
        starts, stops = edges[:-1], edges[1:]
        codes, distinct = pd.factorize(piece_hashes(raw, starts, stops))
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        data = raw.tobytes()
        found = [self[data[a:b]] for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)]
        ids = np.frombuffer(b"".join(found), "<u4")
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begin, many = (np.cumsum(length) - length)[codes], length[codes]
        upto = np.cumsum(many)
        joined = ids[np.repeat(begin - upto + many, many) + np.arange(upto[-1])]
        return np.split(joined, np.r_[0, upto][np.searchsorted(starts, ends[:-1])])


@lru_cache(maxsize=2)
def piece_encoder(path: str, max_pieces: int = 500_000) -> PieceEncoder:
    """One encoder per Python worker and tokenizer file; it outlives the task."""
    return PieceEncoder(path, max_pieces)
