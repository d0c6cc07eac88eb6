"""Token ids of whole texts through a table of words already encoded.

Natural text repeats its words, so each distinct word is encoded once per worker and a text becomes
a table look-up by hash. A word starts at a space or line feed that follows a character other than
white space, and at a full stop or comma after an ASCII letter: the split patterns of byte-level
vocabularies always start a new match there, so words can be encoded apart. Longer runs of white
space lie inside a word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from riskframe.llm.common import spread
from riskframe.llm.shingles import mixed, prefix_sums, span_hashes

# Ids that a worker remembers before it starts afresh (a word has about four).
MAX_IDS = 2_500_000
SLOT_BITS = 21
_SLOT = np.uint64(64 - SLOT_BITS)
_BYTES = mixed(np.arange(256, dtype=np.uint64), 17)
_WHITE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_OPENS = np.isin(np.arange(256), [0x0A, 0x20])
_STOPS = np.isin(np.arange(256), [ord("."), ord(",")])
_LETTERS = np.isin(np.arange(256) | 0x20, np.arange(ord("a"), ord("z") + 1)) & (np.arange(256) < 0x80)
# First bytes of the longer characters among which there is white space.
_MAYBE_WHITE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

# Encodes distinct words: their ids one after another, and the number of ids of each.
Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start, every text's own start included."""
    first = np.zeros(len(data), bool)
    at = np.flatnonzero(_OPENS[data])
    before = data[at - 1]
    plain = ~_WHITE[before]
    longer = np.flatnonzero(before >= 0x80)
    plain[longer] = ~_MAYBE_WHITE[data[at[longer] - 2]] & ~_MAYBE_WHITE[data[at[longer] - 3]]
    first[at[plain]] = True
    at = np.flatnonzero(_STOPS[data])
    first[at[_LETTERS[data[at - 1]]]] = True
    first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(first)


class WordEncoder:
    def __init__(self, encode: Encode, max_ids: int = MAX_IDS):
        self.encode, self.max_ids = encode, max_ids
        self._reset()

    def _reset(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.starts = self.lengths
        # The earliest, so mostly the frequent, word of each slot is found without a search.
        self.slot_hash = np.zeros(1 << SLOT_BITS, np.uint64)
        self.slot_word = np.zeros(1 << SLOT_BITS, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, lengths = self.encode(words)
        place = np.arange(len(self.known), len(self.known) + len(words))
        self.known.update(zip(hashes.tolist(), place.tolist()))
        slots = (hashes >> _SLOT).astype(np.int64)
        free = self.slot_hash[slots] == 0
        # Of several new words for one slot, the same one must give both values.
        slots, first = np.unique(slots[free], return_index=True)
        self.slot_hash[slots], self.slot_word[slots] = hashes[free][first], place[free][first]
        self.ids = np.concatenate([self.ids, ids])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts in ``data`` and the number of ids of each."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.ids) > self.max_ids:
            self._reset()
        starts = word_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = mixed(span_hashes(prefix_sums(data, _BYTES), starts, ends))
        slots = (hashes >> _SLOT).astype(np.int64)
        at = self.slot_word[slots].astype(np.int64)
        rest = np.flatnonzero(self.slot_hash[slots] != hashes)
        at[rest] = self._search(hashes[rest], data, starts[rest], ends[rest])
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
        return self.ids[spread(self.starts[at], lengths)], np.diff(before)

    def _search(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place of each word in the table; new words are encoded first."""
        hashes, which = np.unique(hashes, return_inverse=True)
        at = np.array([self.known.get(h, -1) for h in hashes.tolist()], np.int64)
        if (missing := np.flatnonzero(at < 0)).size:
            one = np.empty(len(hashes), np.int64)
            one[which] = np.arange(len(which))
            one = one[missing]
            text = data.tobytes()
            at[missing] = np.arange(len(self.known), len(self.known) + len(missing))
            self._learn(hashes[missing], [text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())])
        return at[which]
