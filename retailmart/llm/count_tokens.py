"""Token counts of whole texts under a SentencePiece BPE vocabulary.

A merge can only make a string of the vocabulary. Where no vocabulary string
holds a visible character followed by a word mark, no merge crosses the space
in front of a word, so a text's count is the sum over its words. Before any text
is read, every vocabulary string that could be a word is encoded alone; those
that come back as their own single id are proven to cost one token. Words in
that set are counted directly, and only the rest are merged by the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MARK = "▁"  # stands for a space in the vocabulary


class _Counts(dict):
    """Token count by word; a word outside the proven set is merged when first met."""

    def __init__(self, merge):
        super().__init__()
        self._merge = merge

    def __missing__(self, word: str) -> int:
        n = self[word] = self._merge(word)
        return n


class TokenCounter:
    """Counts tokens as the library encodes whole texts, without begin or end tokens.

    ``max_words`` bounds how many merged words are remembered. A model whose
    vocabulary or settings break the proof encodes whole texts.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self._by_word = (
            not any(re.search(f"[^{MARK}]{MARK}", p) for p in names)
            # Texts must reach the merges as they are, with one mark put in front.
            and model.decode(model.encode(" a  ÅÅ b ")) == " a  ÅÅ b "
            and model.encode("a", out_type=str)[0].startswith(MARK)
        )
        words = [(i, p[1:]) for i, p in enumerate(names) if re.fullmatch(f"{MARK}[^{MARK}]+", p)]
        alone = model.encode([w for _, w in words], num_threads=1)
        self._one = {w: 1 for (i, w), ids in zip(words, alone, strict=True) if ids == [i]}
        # A line break is only ever a token of its own, so it also ends a word.
        self._breaks = not any("\n" in p for p in names) and len(model.encode("a\nb")) == 3
        self._max = max_words
        self._counts = _Counts(self._merge)
        self._counts.update(self._one)

    def _merge(self, word: str) -> int:
        if word[:1] == "\n":  # the mark that the library puts in front is not in the text
            return len(self._model.encode(word)) - 1
        return len(self._model.encode(word))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        if not self._by_word or text[0] in " \n" or text[-1] == " " or any(
            x in text for x in ("  ", " \n", MARK)
        ):
            # Runs of spaces join the word behind them, so these texts are merged whole.
            return len(self._model.encode(text))
        if len(self._counts) > self._max:
            self._counts.clear()
            self._counts.update(self._one)
        if self._breaks:
            text = text.replace("\n", " \n")
        return sum(map(self._counts.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per Python worker and model file."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document's whole text, and whether it exceeds ``limit`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null text counts
    as empty. Repeated rows are counted each; an empty table gives an empty one.
    ``model_path`` must be readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model_path)
        for batch in batches:
            text = batch.column("text")
            tokens = pa.array([counter.count(t.as_py()) for t in text], pa.int64())
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
