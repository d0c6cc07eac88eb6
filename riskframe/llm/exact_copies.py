"""Exact duplicates found with Patricia tries.

Texts are dealt by byte length and a few bits of a content hash, and every task inserts the full byte
strings into a compressed radix trie whose terminal nodes hold the owner of the text. Copies within a
task's input are combined before the shuffle, so a text that fills a third of the corpus reaches its trie
as one row per batch. Texts arrive in the order of their bytes, so all subtrees but the last are
finished: when a trie grows large they are written out and leave memory. Spark's own sort spills what
doesn't fit before that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log2
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import slices

# Rows of a corpus whose texts of one length share a trie; larger ones have as many more tries.
TRIE_ROWS = 1 << 18
# Bytes of texts that a trie takes before its finished subtrees are written out.
TRIE_BYTES = 32 << 20


class RadixTrie:
    """Byte strings with common prefixes stored once; a terminal node holds [owner, copies]."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]

    def insert(self, key: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while True:
            if at == len(key):
                if node[2] is None:
                    node[2] = [owner, copies]
                else:
                    node[2][0] = max((x for x in (node[2][0], owner) if x is not None), default=None)
                    node[2][1] += copies
                return
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, [owner, copies]]
                return
            label = child[0]
            if not key.startswith(label, at):
                shared = len(commonprefix((label, key[at : at + len(label)])))
                node[1][key[at]] = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                child = node[1][key[at]]
            node, at = child, at + len(child[0])

    def finished(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Texts of all subtrees before the last text's path, which are taken out of the trie.

        Only right while texts come in order.
        """
        prefix, node = b"", self.root
        while node[1]:
            last = max(node[1])
            prefix += node[0]
            for first in [k for k in node[1] if k != last]:
                yield from self.terminals(prefix, node[1].pop(first))
            node = node[1][last]

    def terminals(self, prefix: bytes = b"", node: list | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(prefix, node or self.root)]
        while stack:
            prefix, (label, children, terminal) = stack.pop()
            prefix += label
            if terminal is not None:
                yield prefix, *terminal
            stack.extend((prefix, child) for child in children.values())


PARTS = "n_bytes int, content_hash long, text binary, owner long, copies long"
OWNERS = "text_sha256 string, keep_id long, group_size long"


def _combined(batches: Iterator[pa.RecordBatch], hash_bits: int) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a slice, with its greatest identifier and number of rows."""
    for batch in slices(batches):
        found: dict[bytes, list] = {}
        for text, doc_id in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc_id").to_pylist()):
            held = found.setdefault(text, [None, 0])
            held[0] = max((x for x in (held[0], doc_id) if x is not None), default=None)
            held[1] += 1
        yield pa.RecordBatch.from_arrays([
            pa.array([len(t) for t in found], pa.int32()),
            pa.array([xxhash.xxh64_intdigest(t) >> (65 - hash_bits) if hash_bits else 0 for t in found], pa.int64()),
            pa.array(list(found), pa.binary()),
            pa.array([x[0] for x in found.values()], pa.int64()),
            pa.array([x[1] for x in found.values()], pa.int64()),
        ], names=["n_bytes", "content_hash", "text", "owner", "copies"])


def _owners(batches: Iterator[pa.RecordBatch], trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """Owner and size of each text that several rows carry; rows come sorted by length, hash and text."""
    trie, current, held = RadixTrie(), None, 0

    def copied(texts: Iterator[tuple[bytes, int | None, int]]) -> pa.RecordBatch:
        rows = [(hashlib.sha256(t).hexdigest(), owner, n) for t, owner, n in texts if n > 1]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64()))],
            names=["text_sha256", "keep_id", "group_size"])

    for batch in slices(batches):
        for n_bytes, content_hash, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if (n_bytes, content_hash) != current:
                if (out := copied(trie.terminals())).num_rows:
                    yield out
                trie, current, held = RadixTrie(), (n_bytes, content_hash), 0
            elif held > trie_bytes:
                yield copied(trie.finished())
                held = 0
            trie.insert(text, owner, copies)
            held += n_bytes
    yield copied(trie.terminals())


def exact_groups(docs: DataFrame, hash_bits: int | None = None, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Per document: the identifier that stays of all equal texts, the group's size, and whether it stays.

    Texts are equal when their bytes are; a null text equals the empty one. Of equal texts the row
    with the greatest ``doc_id`` stays, a null ``doc_id`` only among nulls; repeated rows with one
    ``doc_id`` all count in the size and share the verdict. An empty table gives an empty result.
    ``hash_bits`` sets how finely equal lengths are dealt to tries, by default as the number of rows
    asks for; the result doesn't depend on it. Texts of any length are compared whole.
    """
    if hash_bits is None:
        tries = max(docs.count() / TRIE_ROWS, 1)
        hash_bits = ceil(log2(tries)) + 1 if tries > 1 else 0  # the sign takes one bit
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    owners = (
        rows.mapInArrow(lambda b: _combined(b, hash_bits), PARTS)
        .repartition("n_bytes", "content_hash")
        .sortWithinPartitions("n_bytes", "content_hash", "text")
        .mapInArrow(lambda b: _owners(b, trie_bytes), OWNERS)
    )
    named = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return named.join(owners, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
