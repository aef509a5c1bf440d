"""Byte-pair encoding and decoding with a public word-level vocabulary.

The vocabulary file (JSON, with ``</w>`` marking the last symbol of a word) is
a parameter; nothing is trained here. A text is normalised, cut into short
pieces (words, single digits, runs of other signs), and each piece is merged on
its own. Its state is two contiguous arrays: the parts between the remaining
boundaries, and the merge rank of every two adjacent parts. The lowest rank is
found by a scan, its boundary is deleted, and the two neighbouring ranks are
looked up again. Ids travel as packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhall.llm.common import per_text

_NO_MERGE = 1 << 40
#: Pieces with more symbols than this are merged with a heap, whose cost grows
#: as n log n; scanning is faster on short ones.
_SCAN_SYMBOLS = 200
#: Encoded pieces that a task remembers before it lets go of those that it last used longer ago.
_REMEMBERED = 200_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBPE(dict):
    """Encoder and decoder of one vocabulary; as a dict, it remembers encoded pieces."""

    def __init__(self, spec: str):
        """``spec``: the text of the vocabulary file."""
        super().__init__()
        self._older: dict[str, bytes] = {}
        parsed = json.loads(spec)
        vocab, end = parsed["model"]["vocab"], parsed["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self._inner = [vocab[s] for s in symbols]
        self._final = [vocab[s + end] for s in symbols]
        self._width = len(vocab)
        self._ranks, self._merged = {}, []
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[left] * self._width + vocab[right]] = rank
            self._merged.append(vocab[left + right])
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._pieces = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._tokens = {i: s for s, i in (vocab | special).items()}

    def __missing__(self, piece: str) -> bytes:
        if (found := self._older.get(piece)) is not None:
            self[piece] = found
            return found
        data = piece.encode()
        parts = [self._inner[b] for b in data[:-1]] + [self._final[data[-1]]]
        merge = self._scan if len(parts) <= _SCAN_SYMBOLS else self._heap
        ids = merge(parts)
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def _rank(self, left: int, right: int) -> int:
        return self._ranks.get(left * self._width + right, _NO_MERGE)

    def _scan(self, parts: list[int]) -> list[int]:
        rank, merged, width = self._ranks.get, self._merged, self._width
        ranks = [rank(a * width + b, _NO_MERGE) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (lowest := min(ranks)) != _NO_MERGE:
            at = ranks.index(lowest)
            part = parts[at] = merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] * width + part, _NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank(part * width + parts[at + 1], _NO_MERGE)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, for very long pieces."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        queue = [(self._rank(a, b), i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
        heapq.heapify(queue)
        while queue:
            rank, at, left, right = heapq.heappop(queue)
            if rank == _NO_MERGE:
                break
            gone = after[at]
            if gone < 0 or parts[at] != left or parts[gone] != right:
                continue  # a merge has changed this pair since it was queued
            parts[at], parts[gone] = self._merged[rank], -1
            after[at] = after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
                heapq.heappush(queue, (self._rank(parts[at], parts[after[at]]), at, parts[at], parts[after[at]]))
            if before[at] >= 0:
                prior = before[at]
                heapq.heappush(queue, (self._rank(parts[prior], parts[at]), prior, parts[prior], parts[at]))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Packed ids of a text. Special tokens written out in it become their own ids."""
        if len(self) > _REMEMBERED:
            self._older = dict(self)
            self.clear()
        out = []
        for part in self._specials.split(text) if self._specials else [text]:
            if part in self._special:
                out.append(self._special[part])
            elif part:
                # Lower-case letter by letter: a sigma that ends a word stays the ordinary one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self.__getitem__, self._pieces(plain)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, separated by spaces (this vocabulary has no other decoder)."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _read(vocabulary: str) -> str:
    return Path(vocabulary).read_text(encoding="utf-8")


def encode(text: Column, vocabulary: str) -> Column:
    """Packed token ids of every whole text; a NULL or empty text has none.

    ``vocabulary`` is the path of the vocabulary file on the calling machine;
    its content (under 2 MB) travels with the tasks.
    """
    spec = _read(vocabulary)

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBPE(spec)
        return per_text(texts, lambda t: bpe.encode(t or ""), pa.binary())

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Text of packed token ids; NULL becomes empty text."""
    spec = _read(vocabulary)

    @F.arrow_udf("string")
    def text(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBPE(spec)
        return per_text(packed, lambda i: bpe.decode(i or b""), pa.string())

    return text(ids)
