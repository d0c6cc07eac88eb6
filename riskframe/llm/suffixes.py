"""Suffix arrays of one shard of text and the common prefixes of neighbours, in numpy."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that orders like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def suffix_array(heads: np.ndarray) -> np.ndarray:
    """Positions in the order of the text from there on (Larsson-Sadakane refinement).

    ``heads`` is ``eight_bytes`` of the text. Every round doubles the sorted length, and only
    positions that still share their group with others are sorted again.
    """
    n = len(heads)
    order = np.argsort(heads)
    group = heads[order]
    new = np.ones(n, bool)
    new[1:] = group[1:] != group[:-1]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
    length = 8
    while len(open_):
        at = order[open_]
        key = rank[at] * (n + 1) + rank[np.minimum(at + length, n)] + 1
        moved = np.argsort(key)
        key, at = key[moved], at[moved]
        order[open_] = at
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(new, open_, 0))
        open_ = open_[~new | ~np.append(new[1:], True)]
        length *= 2
    return order


def common_prefixes(heads: np.ndarray, order: np.ndarray, most: int, lane: int = 16) -> np.ndarray:
    """Per position, the bytes it shares with its predecessor in ``order``, counted up to ``most`` at least.

    Kasai's rule, that the next position shares at most one byte less, is followed in many lanes of
    ``lane`` positions at once.
    """
    n = len(heads)
    previous = np.empty(n, np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = n
    out = np.zeros(n, np.int64)
    starts = np.arange(0, n, lane)
    shared = np.zeros(len(starts), np.int64)
    for k in range(lane):
        lanes = np.flatnonzero(starts + k < n)
        at = starts[lanes] + k
        other = previous[at]
        length = np.maximum(shared[lanes] - 1, 0)
        length[other == n] = 0
        going = np.flatnonzero((other < n) & (length < most))
        while len(going):
            a, b = at[going] + length[going], other[going] + length[going]
            inside = (a < n) & (b < n)
            going, a, b = going[inside], a[inside], b[inside]
            differ = heads[a] ^ heads[b]
            same = np.full(len(going), 8)
            for byte in range(8):
                same[differ >= np.uint64(1 << (8 * byte))] = 7 - byte
            length[going] += same
            going = going[(same == 8) & (length[going] < most)]
        shared[lanes] = length
        out[at] = length
    return out


def repeated_starts(data: np.ndarray, width: int) -> np.ndarray:
    """For every position, whether its ``width`` bytes also start anywhere else in ``data``."""
    found = np.zeros(len(data), bool)
    if len(data) > width:
        heads = eight_bytes(data)
        order = suffix_array(heads)
        at = np.flatnonzero(common_prefixes(heads, order, width)[order] >= width)
        found[order[at]] = found[order[at - 1]] = True
    return found
