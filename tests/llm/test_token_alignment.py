"""Aligned tokens against a plain walk over both libraries' tokens."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyhall.llm import token_alignment
from tallyhall.llm.bpe import byte_symbols

VOCABULARIES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: white space of all kinds, special tokens' names, signs beyond the vocabularies, a long word.
TEXTS = [
    "Playing unbelievable games, isn't it?", "playing  with   spaces \n\n and lines\n", "  leading", " ", "\n", "", None, "tabs\tand\r\nreturns", "f(x);\r\n}\r\n\r\n  end\r", "a;\r b\r",
    "<|endoftext|> </s> <0x41> 12345", "naïve Ærø 東京 \U0001f642", "no break and　wide", "unit\x1fsign \x1c x", "odd ▁ mark", "▁",
    "x" * 3000 + " " + "word " * 500, "Playing unbelievable games, isn't it?",
]


def plain(texts):
    """The expected columns, text by text: each side's tokens are walked through together."""
    first, second = Tokenizer.from_file(VOCABULARIES[0]), sentencepiece.SentencePieceProcessor(model_file=VOCABULARIES[1])
    first.encode_special_tokens = True
    code = {s: b for b, s in enumerate(byte_symbols())}
    spell = lambda i: bytes(code[c] for c in first.id_to_token(i))
    spell2 = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    links, shapes = [], []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        if not text or b"".join(map(spell, a)) != (" " + text).encode() or b"".join(map(spell2, b)) != (" " + text).encode():
            links.append([])
            shapes.append((0, 0, 0, ""))
            continue
        found, groups, left, right, i, j, at, to = [], [], [], [], 0, 0, len(spell(a[0])), len(spell2(b[0]))
        left, right = [a[0]], [b[0]]
        while True:
            found.append((a[i], b[j]))
            together, forward, other = at == to, at <= to, to <= at
            if together:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
            i, j = i + forward, j + other
            if i == len(a):
                break
            if forward:
                left.append(a[i])
                at += len(spell(a[i]))
            if other:
                right.append(b[j])
                to += len(spell2(b[j]))
        links.append(found)
        shapes.append((len(a), len(b), len(groups), ";".join(groups)))
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (*shape[:3], len(found), sum(counts[p] for p in found), sum(counts[p] == best[p[1]] for p in found), shape[3])
        for shape, found in zip(shapes, links, strict=True)
    ]


@pytest.mark.parametrize("block_words", [1, 1 << 21])
def test_tokens_align_as_in_a_plain_walk(spark, monkeypatch, block_words):
    monkeypatch.setattr(token_alignment, "BLOCK_WORDS", block_words)
    rows = [(i if i else None, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(2)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align(docs, *VOCABULARIES).collect()}
    assert got == {i if i else None: want for i, want in enumerate(plain(TEXTS))}


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(empty, *VOCABULARIES).count() == 0


def test_pointers_meet_at_a_group_s_last_token():
    # Ends 2 4 7 | 9 and 3 6 7 | 9: both groups end where both sides do.
    last = token_alignment.farthest_tokens(np.array([2, 4, 7, 9]), np.array([3, 6, 7, 9]))
    assert last.tolist() == [6, 6, 6, 7, 6, 6, 6, 7]
