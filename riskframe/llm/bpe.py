"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary of words.

The distinct words of a slice of the corpus lie in one symbol array. An inverted index leads from
each merge to the positions of its pair; merges are applied in rank order, each at all of its
positions at once in the corpus, and only the pairs beside a merged position enter the index anew.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskframe.llm.common import slices, spread, text_bytes
from riskframe.llm.tokens import WordEncoder

# The split pattern of the byte-level vocabularies with 50,256 ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and their rank, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


class MergeReplay:
    """Applies the merges of a rank table to many strings at once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.table = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = len(self.tokens)
        # Every way to put a token together from two others: key of the pair -> rank of the token.
        self.merges = {
            ranks[t[:i]] * self.width + ranks[t[i:]]: rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self.keys = np.array(sorted(self.merges), np.int64)
        self.values = np.array([self.merges[k] for k in self.keys.tolist()], np.int64)
        self.split = regex.compile(pattern)
        self.words = WordEncoder(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        matches = [self.split.findall(w.decode()) for w in words]
        distinct = dict.fromkeys(m for found in matches for m in found)
        ids, lengths = self.replay([m.encode() for m in distinct])
        starts = np.cumsum(lengths) - lengths
        index = dict(zip(distinct, range(len(distinct))))
        at = np.array([index[m] for found in matches for m in found], np.int64)
        flat = ids[spread(starts[at], lengths[at])]
        before = np.concatenate([[0], np.cumsum(lengths[at])])
        return flat, np.diff(before[np.concatenate([[0], np.cumsum([len(m) for m in matches])])])

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, each encoded by itself, and the number of ids of each."""
        sizes = np.array([len(w) for w in words], np.int64)
        start_of = np.cumsum(sizes) - sizes
        array = self.single[np.frombuffer(b"".join(words), np.uint8)]
        n = len(array)
        if not n:
            return array.astype(np.uint32), sizes
        follows = np.ones(n, bool)  # a position and the one after it belong to one word
        follows[start_of[sizes > 0] - 1] = False
        pairs = array[:-1] * self.width + array[1:]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        at = np.flatnonzero((self.keys[found] == pairs) & follows[:-1])
        rank = self.values[found[at]]
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1))
        index = {r: part.tolist() for r, part in zip(rank[cuts].tolist(), np.split(at, cuts[1:]))} if len(at) else {}

        # Symbols as a linked list: -1 marks merged positions and the ends of words.
        symbols = array.tolist()
        after = np.where(follows, np.arange(1, n + 1), -1).tolist()
        before = np.where(np.concatenate([[False], follows[:-1]]), np.arange(-1, n - 1), -1).tolist()
        get, width, due = self.merges.get, self.width, list(index)
        heapq.heapify(due)
        while due:
            merge = heapq.heappop(due)
            for i in sorted(index.pop(merge)):
                j = after[i]
                if symbols[i] < 0 or j < 0 or get(symbols[i] * width + symbols[j]) != merge:
                    continue  # a neighbour has changed since the pair was indexed
                symbols[i], symbols[j] = merge, -1
                right = after[i] = after[j]
                if right >= 0:
                    before[right] = i
                    if (r := get(merge * width + symbols[right])) is not None:
                        if r in index:
                            index[r].append(i)
                        else:
                            index[r] = [i]
                            heapq.heappush(due, r)
                if (left := before[i]) >= 0 and (r := get(symbols[left] * width + merge)) is not None:
                    if r in index:
                        index[r].append(left)
                    else:
                        index[r] = [left]
                        heapq.heappush(due, r)
        ids = np.array(symbols, np.int64)
        kept = np.concatenate([[0], np.cumsum(ids >= 0)])
        return ids[ids >= 0].astype(np.uint32), kept[start_of + sizes] - kept[start_of]

    def decode(self, ids: np.ndarray) -> bytes:
        return self.table[spread(self.starts[ids], self.lengths[ids])].tobytes()


@lru_cache(maxsize=2)
def _replayer(ranks: str, pattern: str) -> MergeReplay:
    """One per worker, so words stay known between tasks."""
    return MergeReplay(read_ranks(ranks), pattern)


def encode_documents(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids, decoded) per row: the token ids of the whole text and the bytes they decode to.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value. ``ranks`` is the content
    of a rank file. A null text is empty and has no ids; repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replayer(shared.value, pattern)
        for batch in slices(batches):
            ids, counts = replay.words(*text_bytes(batch.column("text")))
            parts = np.split(ids, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                pa.array([replay.decode(p) for p in parts], pa.binary()),
            ], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
