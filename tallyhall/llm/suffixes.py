"""Sorted suffixes of word sequences."""

from __future__ import annotations

import numpy as np


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of non-negative numbers, in lexicographic order.

    The first sort is by as many words as fit into 63 bits. Suffixes that are
    still equal are sorted on, by the ranks of what follows: each time, twice
    as many words count. Sequences that end in a number of their own are told
    apart at their end at the latest.
    """
    n = len(words)
    bits = int(words.max(initial=0) + 1).bit_length()
    depth = max(1, 63 // bits)
    padded = np.concatenate([words + 1, np.zeros(depth, words.dtype)]).astype(np.int64)
    key = padded[:n].copy()
    for i in range(1, depth):
        key = (key << bits) | padded[i : i + n]
    order = np.argsort(key)
    rank = np.zeros(n + 1, np.int64)  # of each suffix, the place of the first one equal to it so far; 0: the end
    slots, key = np.arange(n), key[order]
    while True:
        new = np.append(True, key[1:] != key[:-1]) if len(key) else np.empty(0, bool)
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + depth, n)]
        sorted_by = np.argsort(key)
        order[slots], key = tied[sorted_by], key[sorted_by]
        depth *= 2
