"""Hashed word shingles of many texts at once, computed on their UTF-8 bytes with numpy."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them."""
    held = _powers[base]
    while len(held) < n:
        held = np.concatenate([held, held * _U(pow(base, len(held), 1 << 64))])
    _powers[base] = held
    return held


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every other."""
    x = x + _U((salt * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def prefix_sums(data: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words per text."""
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = offsets[:-1] < offsets[1:]
    at = offsets[:-1][filled]
    first[at] = inside[1:-1][at]
    at = offsets[1:][filled] - 1
    last[at] = inside[1:-1][at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, ASCII letters in lower case, and the number of words per text."""
    starts, ends, counts = word_spans(data, offsets)
    return mixed(span_hashes(prefix_sums(data), starts, ends)), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within each, and their number per text.

    A text with fewer than ``width`` words has its whole sequence as one shingle, one without words none.
    """
    words, counts = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = np.minimum(counts, width)[text]  # words per shingle of the text
    at = np.flatnonzero(place + own <= counts[text])
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = own[at] > k
        value = np.where(inside, value * _U(_BASE) + words[np.minimum(at + k, len(words) - 1)], value)
    value = mixed(value, 1) + own[at].astype(np.uint64)
    text = text[at]
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.bincount(text[new], minlength=len(counts))
