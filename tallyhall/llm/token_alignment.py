"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the text into tokens at byte offsets. Where tokens of both
end at the same offset, a group ends: the smallest stretches that both
vocabularies can spell out, such as ``play|ing`` against ``pla|ying``. Two
tokens are linked if they share a byte; how often an id pair is linked in the
whole corpus tells which tokens correspond.

1. A text is cut into words, each with the white space before it, where no token
   of either vocabulary can lie across the cut. Documents are taken in blocks, and
   each block's distinct words are tokenized once.
2. Groups come from pointer jumping: every token points to the token that
   reaches farthest right among those it overlaps, and all pointers are doubled
   until they stand still. A group's tokens then point to its last token.
3. Every block counts its linked pairs; the counts are summed over all blocks
   and go back to the blocks that have the pair, which score their documents.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.bpe import byte_symbols
from tallyhall.llm.common import materialise, pack, unpack

#: Words in a block, about; a longer document is a block of its own.
BLOCK_WORDS = 1 << 19
#: Distinct words that are tokenized in one call, and as one text.
_ALIGNED, _JOINED = 1 << 15, 64
#: Blocks in one file of an intermediate table, so that a task that reads it holds few of them.
_BLOCKS_A_FILE = 8

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LEAD = " a"
#: How the byte-level vocabulary cuts a text before merging.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def farthest_tokens(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """The last token of its group for every token: first those of ``ends``, then those of ``other_ends``.

    Both are the increasing end offsets of two tokenizations of one text. Of
    two tokens that end together, the other tokenizer's counts as farther.
    """
    reach = np.concatenate([np.searchsorted(other_ends, ends) + len(ends), np.searchsorted(ends, other_ends)])
    tokens = np.arange(len(ends), len(reach))
    together = ends[reach[len(ends) :]] == other_ends
    reach[len(ends) :][together] = tokens[together]
    while True:
        doubled = reach[reach]
        if np.array_equal(doubled, reach):
            return reach
        reach = doubled


class TokenPair:
    """A byte-level vocabulary (JSON) and a piece vocabulary (serialized model), encoding words side by side."""

    def __init__(self, byte_level: str, pieces: bytes):
        code = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        parsed = json.loads(byte_level)
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(map(code.__getitem__, s)): i for s, i in parsed["model"]["vocab"].items() if s not in special}
        self._bytes = tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        spelled = [self._pieces.id_to_piece(i) for i in range(self._pieces.vocab_size())]
        self._spelled = [
            bytes([int(s[3:5], 16)]) if self._pieces.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(spelled)
        ]
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._lengths = lengths, np.array([len(s) for s in self._spelled])
        self.width = len(spelled)
        # Cuts a text where a word ends, unless white space follows that a piece can hold after another sign, such as ";\r".
        held = "".join({found[1] for s in spelled for found in re.findall(f"(?=([^{_SPACES}][{_SPACES}]))", s.replace("▁", " "))})
        on = f"(?:[{re.escape(held)}][{_SPACES}]*[^{_SPACES}]*)*" if held else ""
        self.words = re.compile(f"[{_SPACES}]*[^{_SPACES}]+{on}|[{_SPACES}]+").findall

    def _encoded(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of both vocabularies for texts that begin with a space, and whether the pieces spell out the text."""
        first = [self._bytes.encode_ordinary(t) for t in texts]
        second = self._pieces.encode([t[1:] for t in texts], num_threads=1)  # it puts a space before each text
        same = [b"".join(map(self._spelled.__getitem__, ids)) == t.encode() for ids, t in zip(second, texts, strict=True)]
        return first, second, np.array(same, bool)

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links of distinct words: their number for each word, then the id pair and the marks of each link.

        Marks tell whether a link is the last one of its first token (1), of its
        second token (2) and of its group (4). A word that the two vocabularies
        spell differently has no links.
        """
        inner = [i for i, w in enumerate(words) if not w[-1].isspace()]
        runs = [inner[i : i + _JOINED] for i in range(0, len(inner), _JOINED)] + [[i] for i, w in enumerate(words) if w[-1].isspace()]
        # A fixed word goes before each run, as both vocabularies treat the start of a text specially.
        first, second, same = self._encoded([_LEAD + "".join(map(words.__getitem__, run)) for run in runs])
        if not same.all():
            doubtful = [i for run, fine in zip(runs, same, strict=True) if not fine for i in run]
            runs = [run for run, fine in zip(runs, same, strict=True) if fine]
            kept = np.flatnonzero(same)
            first, second = [first[i] for i in kept], [second[i] for i in kept]
            alone = self._encoded([_LEAD + words[i] for i in doubtful])
            for i, ids, others, fine in zip(doubtful, *alone, strict=True):
                if fine:
                    runs.append([i])
                    first.append(ids)
                    second.append(others)
        if not runs:
            return np.zeros(len(words), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

        order = np.array([i for run in runs for i in (-1, *run)], np.int64)  # -1: the fixed word
        bounds = np.cumsum([len(words[i].encode()) if i >= 0 else len(_LEAD) for i in order])
        ids, others = (np.fromiter((t for run in side for t in run), np.int64) for side in (first, second))
        ends, other_ends = (np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, (ids, others), strict=True))
        cuts = np.union1d(ends, other_ends)  # between two cuts lies exactly one link
        token, other = np.searchsorted(ends, cuts), np.searchsorted(other_ends, cuts)
        group = farthest_tokens(ends, other_ends)[token]
        closing = np.append(group[1:] != group[:-1], True)
        marks = (ends[token] == cuts) + 2 * (other_ends[other] == cuts) + 4 * closing
        linked = order[np.searchsorted(bounds, cuts)]
        by_word = np.argsort(linked, kind="stable")[np.count_nonzero(linked < 0) :]
        pairs = ids[token] * self.width + others[other]
        return np.bincount(linked[linked >= 0], minlength=len(words)), pairs[by_word], marks[by_word]


def _spelled(sizes: np.ndarray, first: np.ndarray, second: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Tokens of both vocabularies, groups and links of each word, and its groups as text, from its links.

    ``sizes`` counts the words' links, of which ``first`` and ``second`` are the ids.
    """
    word, closing = np.repeat(np.arange(len(sizes)), sizes), marks >= 4
    group = np.cumsum(closing) - closing
    one, two = np.flatnonzero(marks & 1), np.flatnonzero(marks & 2)
    # Each group's tokens of the first vocabulary, then those of the second.
    place = np.arange(len(one)) + np.searchsorted(group[two], group[one])
    other_place = np.arange(len(two)) + np.searchsorted(group[one], group[two], side="right")
    token, sign = np.empty(len(one) + len(two), np.int64), np.zeros(len(one) + len(two), np.int64)
    token[place], token[other_place] = first[one], second[two]
    sign[place[closing[one]]], sign[other_place[closing[two]]] = 1, 2
    texts = [b"%d%c" % (t, b",|;"[s]) for t, s in zip(token.tolist(), sign.tolist(), strict=True)]
    counts = np.stack([np.bincount(word[at], minlength=len(sizes)) for at in (one, two, np.flatnonzero(closing))] + [sizes])
    stops = np.cumsum(counts[0] + counts[1]).tolist()
    return counts, [b"".join(texts[a:b]) for a, b in zip([0, *stops], stops, strict=False)]


_BLOCK = (
    "block long, doc_ids array<long>, doc_words binary, words binary, sizes binary, links binary, marks binary, "
    "pairs array<long>, counts array<long>"
)


def _blocks(docs: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """Documents in blocks: their words as numbers, and the links of the block's distinct words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        many, packed = pa.list_(pa.int64()), ("doc_words", "words", "sizes", "links", "marks")
        schema = pa.schema([("block", pa.int64()), ("doc_ids", many), *((name, pa.binary()) for name in packed), ("pairs", many), ("counts", many)])
        both, blocks_before = TokenPair(*vocabularies), TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_in_blocks(batches, both)):
            words, codes = texts
            aligned = [both.align(words[i : i + _ALIGNED]) for i in range(0, max(len(words), 1), _ALIGNED)]
            sizes, pairs, marks = (np.concatenate(parts) for parts in zip(*aligned, strict=True))
            # A text with a word that the vocabularies spell differently has no tokens.
            codes = [c if sizes[c].all() else c[:0] for c in codes]
            joined = np.concatenate(codes)
            times = np.repeat(np.bincount(joined, minlength=len(words)), sizes)
            pairs, links = np.unique(pairs, return_inverse=True)
            row = {
                "block": blocks_before + number, "doc_ids": ids, "doc_words": pack(np.array([len(c) for c in codes])),
                "words": pack(joined), "sizes": pack(sizes), "links": pack(links), "marks": marks.astype(np.uint8).tobytes(),
                "pairs": pairs, "counts": np.bincount(links, times, len(pairs)).astype(np.int64),
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(blocks, _BLOCK)


def _in_blocks(batches: Iterable[pa.RecordBatch], both: TokenPair) -> Iterator[tuple[list, tuple[list[str], list[np.ndarray]]]]:
    """Ids of a block's documents, with its distinct words and each document's words as numbers."""
    ids, codes, taken, known = [], [], 0, defaultdict(count().__next__)
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py()
            words = both.words(" " + text) if text else []
            ids.append(doc_id.as_py())
            codes.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            taken += len(words)
            if taken >= BLOCK_WORDS:
                yield ids, (list(known), codes)
                ids, codes, taken, known = [], [], 0, defaultdict(count().__next__)
    if ids:
        yield ids, (list(known), codes)


def _scored(blocks: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row per document from blocks whose pairs have their scores in the whole corpus."""
    for batch in blocks:
        for row in range(batch.num_rows):
            at = {name: batch.column(name)[row] for name in batch.schema.names}
            numbers = lambda name, at=at: unpack(at[name].as_py()).astype(np.int64)
            sizes, words, links = numbers("sizes"), numbers("words"), numbers("links")
            pairs, found = at["pairs"].values.to_numpy(), at["scores"].values
            scores = np.zeros((2, len(pairs)), np.int64)
            if found is not None:
                place, score = (found.field(i).to_numpy() for i in range(2))
                scores[:, place] = score >> 1, score & 1
            counts, groups = _spelled(sizes, pairs[links] // width, pairs[links] % width, np.frombuffer(at["marks"].as_py(), np.uint8))
            summed, ends = np.pad(np.cumsum(scores[:, links], axis=1), ((0, 0), (1, 0))), np.cumsum(sizes)
            by_word = np.concatenate([counts, summed[:, ends] - summed[:, ends - sizes]])
            stops = np.cumsum(numbers("doc_words"))
            starts = stops - numbers("doc_words")
            for i in range(0, len(stops), 256):
                part = [words[a:b] for a, b in zip(starts[i : i + 256], stops[i : i + 256], strict=True)]
                texts = [b"".join(map(groups.__getitem__, w.tolist()))[:-1].decode() for w in part]
                totals = np.array([by_word[:, w].sum(axis=1) for w in part])
                yield pa.RecordBatch.from_arrays(
                    [at["doc_ids"].values[i : i + 256], *map(pa.array, totals.T), pa.array(texts, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best", "groups"],
                )


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligned tokens of every row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``byte_level`` and ``pieces`` are paths of the vocabularies on the calling
    machine; their content (2 MB) travels with the tasks. The first encodes a
    space and the text, as the second puts a space there itself. Names of
    special tokens in a text are plain text.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of either vocabulary;
    ``n_groups``; ``n_links``; ``count_sum``, the corpus-wide counts of the id
    pairs summed over the links; ``n_best``, the links whose pair is (one of)
    the most frequent of its second id; and ``groups``, such as ``7,9|4;8|5,6``.
    NULL and empty texts, and those that the two vocabularies spell differently,
    have zeros and empty ``groups``, and no part in the counts. Every row counts,
    also repeated ones and those without a doc_id; an empty table gives an empty result.
    """
    model = Path(byte_level).read_text(encoding="utf-8"), Path(pieces).read_bytes()
    blocks = materialise(_blocks(docs, model), "token-alignment", _BLOCKS_A_FILE)
    width = sentencepiece.SentencePieceProcessor(model_proto=model[1]).vocab_size()
    # The remainder of a pair is its second id. All pairs of one id lie together, so both windows need one shuffle.
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
    listed = listed.select("block", "place", "p.pairs", "p.counts", (F.col("p.pairs") % width).alias("second")).repartition("second")
    listed = listed.withColumn("total", F.sum("counts").over(Window.partitionBy("second", "pairs")))
    best = F.col("total") == F.max("total").over(Window.partitionBy("second"))
    score = (2 * F.col("total") + best.cast("long")).alias("score")
    returned = listed.select("block", "place", score).groupBy("block").agg(F.collect_list(F.struct("place", "score")).alias("scores"))
    return (
        blocks.drop("counts").join(returned, "block", "left")
        .mapInArrow(lambda b: _scored(b, width), "doc_id long, n_a long, n_b long, n_groups long, n_links long, count_sum long, n_best long, groups string")
    )
