"""Near-duplicate documents by a chosen-path similarity join on minwise tokens.

Every text becomes a set of word shingles, and equal sets are joined first. Each of several
independent trees then branches the sets: at every node the path so far chooses one of the minwise
tokens, and sets with the same token go down together. Similar sets stay together with a probability
that their similarity sets; repeating the trees brings the recall to its target. Small nodes are
compared exhaustively, on the full shingle sets. Leaves of different trees that overlap are merged as
long as they stay small, so most texts move once. Crowds too large for that are first linked roughly by
branching further; an exact join on their rarest shingles then finds every link that is still missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import groups, saved, slices, text_bytes
from riskframe.llm.components import components
from riskframe.llm.rare_shingles import possible_pairs
from riskframe.llm.shingles import mixed, shingle_sets

TOKENS = 64
# Chance that some tree keeps a pair of just enough similarity together.
RECALL = 0.9999
# Unrelated texts agree on fewer than one in so many tokens.
UNRELATED = 30
# Most sets, and most shingles, that are compared exhaustively in one node.
LEAF_SETS = 800
LEAF_SHINGLES = 1_500_000


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, tokens): size, digest and minwise tokens of each shingle set."""
    multipliers = mixed(np.arange(TOKENS, dtype=np.uint64), 5) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, counts = shingle_sets(*text_bytes(batch.column("text")), width)
            filled = counts > 0
            starts = (np.cumsum(counts) - counts)[filled]
            least = lambda x: np.minimum.reduceat(x, starts) if len(starts) else x[:0]
            total = lambda x: np.add.reduceat(x, starts) if len(starts) else x[:0]
            tokens = np.zeros((len(counts), TOKENS), np.int32)
            for k, m in enumerate(multipliers):
                tokens[filled, k] = least(((values * m) >> np.uint64(32)).astype(np.uint32)).view(np.int32)
            digests = np.zeros((2, len(counts)), np.int64)
            for k in (0, 1):
                digests[k, filled] = total(mixed(values, 2 + k)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(digests[0]), pa.array(digests[1]),
                pa.ListArray.from_arrays(np.arange(0, tokens.size + 1, TOKENS, dtype=np.int32), pa.array(tokens.ravel())),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>")


def tree_size(sets: int, percent: int) -> tuple[int, int]:
    """Depth and number of trees for so many sets.

    The depth follows the corpus, so the unrelated texts that a text meets stay few at every size; the
    trees follow the depth, so the recall stays too.
    """
    depth = max(3, ceil(log(max(sets, 1)) / log(UNRELATED)))
    together = min((percent / 100) ** depth, 1 - 1e-9)
    return depth, ceil(log(1 - RECALL) / log1p(-together))


def _blocks(sets: Column, shingles: Column, leaf_sets: int) -> Column:
    """Parts that a node must be cut into so each can be compared at once; 1 for most."""
    return F.ceil(F.greatest(sets / leaf_sets, shingles / LEAF_SHINGLES, F.lit(1))).cast("int")


def _branch(path: Column, tokens: Column, levels: int) -> Column:
    """The path after ``levels`` more steps; the path itself chooses the token that each step splits on."""
    chosen = lambda p: F.get(tokens, F.pmod(F.xxhash64(p, F.lit(0)), F.lit(TOKENS)).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(levels)), path.cast("long"), lambda p, _: F.xxhash64(p, chosen(p)))


def _nodes(sets: DataFrame, trees: int, depth: int) -> DataFrame:
    """(node, doc_id): where each set stands in every tree after ``depth`` steps, without lone sets."""
    paths = F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda t: _branch(t, F.col("tokens"), depth))
    rows = sets.select("doc_id", F.explode(paths).alias("node"))
    shared = rows.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(shared.select("node", "first"), "node")


def _around_first(large: DataFrame, leaf_sets: int) -> DataFrame:
    """(node, doc_id): the sets of large nodes in blocks that all hold the node's first set.

    Trees whose nodes start with the same set share their blocks.
    """
    blocks = F.pow(F.lit(2), F.ceil(F.log2(_blocks(F.col("n"), F.col("weight"), leaf_sets)))).cast("int")
    block = F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int")))
    return large.select("first", "doc_id", blocks.alias("blocks"), F.explode(block).alias("block")).select(
        F.xxhash64("first", "blocks", "block").alias("node"), "doc_id").distinct()


def _leaves(sets: DataFrame, trees: int, depth: int, leaf_sets: int, rounds: int = 8) -> DataFrame:
    """(node, doc_id) with at most about ``leaf_sets`` sets and ``LEAF_SHINGLES`` shingles a node: larger ones branch further.

    Copies are often close to their original and less so to each other, so the sets of a large node
    are also compared with its first one. So are those that still share a node after ``rounds`` more
    branchings, which agree on almost every token. This links most of a crowd, but not every pair.
    """
    sizes_of = sets.select("doc_id", "n_shingles")
    rows = saved(_nodes(sets, trees, depth).drop("first").join(sizes_of, "doc_id"), "near-nodes")
    out = []
    for k in range(rounds + 1):
        sizes = rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"), F.min("doc_id").alias("first")).where("n > 1")
        rows = rows.join(sizes, "node")
        fits = _blocks(F.col("n"), F.col("weight"), leaf_sets) == 1
        out.append(rows.where(fits).select("node", "doc_id"))
        large = rows.where(~fits)
        if k in (0, rounds):
            out.append(_around_first(large, leaf_sets))
        if k < rounds:
            further = large.join(sets.select("doc_id", "tokens"), "doc_id").select(
                _branch(F.col("node"), F.col("tokens"), 2).alias("node"), "doc_id", "n_shingles")
            rows = saved(further, "near-nodes")
            if rows.isEmpty():
                break
    return reduce(DataFrame.unionByName, out)


def _around_each(pairs: DataFrame, sets: DataFrame, leaf_sets: int) -> DataFrame:
    """(node, doc_id): every set with the ones it is paired with, as many at a time as can be compared."""
    sized = pairs.join(sets.select(F.col("doc_id").alias("b"), "n_shingles"), "b")
    sizes = sized.groupBy("a").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles"), leaf_sets).alias("blocks"))
    node = F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("blocks")))
    return pairs.join(sizes, "a").select(node.alias("node"), F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def linked(values: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Smallest index reachable from each set over pairs whose similarity is at least ``percent``.

    Intersections of all pairs are counted exactly, as products of 0/1 matrices over the shared
    shingles, some columns at a time.
    """
    n = len(counts)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(n), counts)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, n), np.float32)
    step = max(1024, (1 << 21) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [first, first + step])
        matrix = np.zeros((n, min(step, int(column[b - 1]) - first + 1)), np.float32)
        matrix[row[a:b], column[a:b] - first] = 1
        both += matrix @ matrix.T
    either = counts[:, None] + counts[None, :] - both
    near = 100 * both.astype(np.float64) >= percent * either
    np.fill_diagonal(near, True)
    root = np.arange(n)
    while True:
        least = np.where(near, root[None, :], n).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compared(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, "node"):
        ids = group.column("doc_id").to_numpy()
        # Long texts are hashed a slice at a time; only their shingles are held together.
        parts = [shingle_sets(*text_bytes(b.column("text")), width) for b in slices(group.to_batches())]
        root = linked(np.concatenate([v for v, _ in parts]), np.concatenate([c for _, c in parts]), percent)
        found = root != np.arange(len(root))
        if found.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]])], names=["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, leaf_sets: int = LEAF_SETS
) -> DataFrame:
    """Per document: size of its shingle set, its group's smallest ``doc_id``, and whether it is that one.

    Two documents are linked when their sets of ``width``-word shingles (ASCII letters in lower case)
    have a Jaccard similarity of ``percent`` or more; a group is what links reach. Texts without words
    are linked with nothing. Rows with a null ``doc_id`` cannot be named and get a null group of
    their own; repeated rows share their group. An empty table gives an empty result.
    """
    marked = saved(signatures(docs, width), "near-signatures")
    filled = marked.where("n_shingles > 0 and doc_id is not null")
    sets = saved(
        filled.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "tokens")).alias("x"))
        .select("set_a", "set_b", "x.*"),
        "near-sets")

    depth, trees = tree_size(sets.count(), percent)
    nodes = _nodes(sets, trees, depth)
    candidates = components(nodes.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    sized = candidates.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = sized.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"))
    small = _blocks(F.col("n"), F.col("weight"), leaf_sets) == 1
    placed = saved(candidates.join(sizes, "component").select(
        F.col("component").alias("node"), F.col("node").alias("doc_id"), small.alias("small")), "near-candidates")
    # Most texts are like no other. The rest is set apart once, so whole texts are dealt out one time only.
    # Identifiers grow with the corpus, so the plan for a large table is used at every size.
    texts = saved(
        docs.select("doc_id", "text").join(placed.select("doc_id").hint("merge"), "doc_id", "left_semi"), "near-texts")

    def links(compared: DataFrame) -> DataFrame:
        return saved(
            compared.hint("merge").join(texts, "doc_id").repartition("node").sortWithinPartitions("node")
            .mapInArrow(lambda b: _compared(b, width, percent), "a long, b long"),
            "near-links")

    compared = placed.where("small").select("node", "doc_id")
    if (large := placed.where("not small").select("doc_id")).isEmpty():
        found = links(compared)
    else:
        found = links(compared.unionByName(_leaves(sets.join(large, "doc_id", "left_semi"), trees, depth, leaf_sets)))
        pairs = saved(possible_pairs(texts.join(large, "doc_id", "left_semi"), components(found), width, percent), "near-pairs")
        found = found.unionByName(links(_around_each(pairs, sets, leaf_sets)))
    of_set = components(found)
    owner = sets.select("set_a", "set_b", "doc_id").join(
        of_set.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.select("doc_id", "n_shingles", "set_a", "set_b").join(owner, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
