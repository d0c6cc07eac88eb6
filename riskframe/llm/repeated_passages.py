"""Removal of long byte strings that occur more than once, with suffix arrays over shards of the corpus.

A window is ``width`` consecutive bytes of a text. The least hash of the short grams in a window
depends on the window alone, so equal windows carry the same key wherever they are. Neighbouring
windows with one key form a region; long ones, as in a text that repeats one character, are cut, so
their pieces repeat each other. Regions whose key occurs once hold nothing repeated; the others are
dealt to shards by key, each distinct region text once. A shard sorts its suffixes and finds the
repeated windows from common prefixes of neighbours. The regions of a very frequent key fill several
shards; their windows are then merged across shards by binary search in sorted fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved, slices, spread, text_bytes
from riskframe.llm.shingles import mixed, prefix_sums, span_hashes
from riskframe.llm.suffixes import repeated_starts

GRAM = 32
# Bytes of text that are searched at a time; the work arrays are many times as large.
STRETCH_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
# Distinct regions of one key that a single shard takes.
SHARD_REGIONS = 20_000
_BYTES = mixed(np.arange(256, dtype=np.uint64), 11)
RUNS = "key long, digest long, runs array<struct<first:int,last:int>>, pending binary"


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` consecutive values from every position on."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Rows with their bytes and offsets; a long text comes in stretches, each from the byte given before its bytes.

    Stretches overlap by less than a window, so each window starts in one of them.
    """
    for batch in slices(batches, size=STRETCH_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        if batch.num_rows > 1:
            yield batch, 0, data, offsets
            continue
        for begin in range(0, len(data) - width + 1, STRETCH_BYTES):
            part = data[begin : begin + STRETCH_BYTES + width - 1]
            yield batch, begin, part, np.array([0, len(part)])


def _regions(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(doc_key, text_key, at, n, key, digest, n_keys): up to ``width`` windows from byte ``at`` on that share a key."""
    gram = min(GRAM, width)
    for batch, begin, data, offsets in _stretches(batches, width):
        windows = np.maximum(np.diff(offsets) - width + 1, 0)
        if not windows.sum():
            continue
        sums = prefix_sums(data, _BYTES)
        grams = mixed(span_hashes(sums, np.arange(len(data) - gram + 1), np.arange(gram, len(data) + 1)))
        least = _least_of(grams, width - gram + 1)
        at = spread(offsets[:-1], windows)
        keys, text = least[at], np.repeat(np.arange(len(windows)), windows)
        new = np.ones(len(at), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        pieces = -(-np.diff(np.append(first, len(at))) // width)
        first = np.repeat(first, pieces) + width * spread(np.zeros(len(pieces), np.int64), pieces)
        n = np.diff(np.append(first, len(at)))
        start, key, text = at[first], keys[first], text[first]
        # A key that occurs twice within a region may belong to two equal windows of it.
        within = n + width - gram
        equal = grams[spread(start, within)] == np.repeat(key, within)
        times = np.add.reduceat(equal, np.cumsum(within) - within, dtype=np.int64)
        digest = mixed(span_hashes(sums, start, start + n + width - 1) + n.astype(np.uint64))
        take = lambda c: batch.column(c).take(pa.array(text))
        yield pa.RecordBatch.from_arrays([
            take("doc_key"), take("text_key"), pa.array((begin + start - offsets[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
            pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(times.astype(np.int32)),
        ], names=["doc_key", "text_key", "at", "n", "key", "digest", "n_keys"])


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]


def _shards(batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each region text; rows come sorted by key and shard."""

    def finished(rows: list[dict]) -> pa.RecordBatch:
        # The byte 0xFF, which UTF-8 never has, keeps matches within a region.
        data = np.frombuffer(b"".join(r["text"] + b"\xff" for r in rows), np.uint8)
        found = repeated_starts(data, width)
        out, at = [], 0
        for r in rows:
            n = len(r["text"]) - width + 1
            marked = found[at : at + n] if r["copies"] == 1 else np.ones(n, bool)
            pending = None
            if r["spread"]:
                sums = prefix_sums(np.frombuffer(r["text"], np.uint8), _BYTES)
                pending = mixed(span_hashes(sums, np.arange(n), np.arange(width, width + n))).tobytes()
            if marked.any() or pending:
                out.append({"key": r["key"], "digest": r["digest"], "runs": _runs(marked), "pending": pending})
            at += len(r["text"]) + 1
        return pa.RecordBatch.from_pylist(out, schema=_SHARD_SCHEMA)

    held: list[dict] = []
    size = 0
    for batch in slices(batches):
        for row in batch.to_pylist():
            if size > shard_bytes and (row["key"], row["shard"]) != (held[-1]["key"], held[-1]["shard"]):
                yield finished(held)
                held, size = [], 0
            held.append(row)
            size += len(row["text"])
    if held:
        yield finished(held)


_SHARD_SCHEMA = pa.schema([
    ("key", pa.int64()), ("digest", pa.int64()),
    ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("pending", pa.binary())])


def _merged(found: DataFrame) -> DataFrame:
    """Runs of windows that repeat across the shards of one key.

    Fingerprints are sorted in ranges; in each, two binary searches tell how often every one occurs.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "pending"):
            prints = [np.frombuffer(p, np.int64) for p in batch.column("pending").to_pylist()]
            n = np.array([len(p) for p in prints], np.int64)
            owner = pa.array(np.repeat(np.arange(len(n)), n))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(owner), batch.column("digest").take(owner),
                pa.array(spread(np.zeros(len(n), np.int64), n).astype(np.int32)),
                pa.array(np.concatenate(prints) if prints else np.zeros(0, np.int64))],
                names=["key", "digest", "first", "fingerprint"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            prints = table.column("fingerprint").to_numpy()
            if not len(prints):
                continue
            # The last fingerprint may go on in the next batch; two of its rows are enough to tell.
            border = int(np.searchsorted(prints, prints[-1], "left"))
            yield from twice(table.slice(0, border))
            held = table.slice(border)
            if held.num_rows > 2:
                yield from twice(held.slice(0, held.num_rows - 2), True)
                held = held.slice(held.num_rows - 2)
        if held is not None:
            yield from twice(held)

    def twice(table: pa.Table, all_: bool = False) -> Iterator[pa.RecordBatch]:
        prints = table.column("fingerprint").to_numpy()
        times = np.searchsorted(prints, prints, "right") - np.searchsorted(prints, prints, "left")
        yield from table.filter(pa.array((times > 1) | all_)).drop_columns("fingerprint").to_batches()

    rows = found.where("pending is not null").select("key", "digest", "pending").mapInArrow(
        windows, "key long, digest long, first int, fingerprint long")
    return (
        rows.repartition("fingerprint").sortWithinPartitions("fingerprint")
        .mapInArrow(repeated, "key long, digest long, first int")
        .groupBy("key", "digest").agg(F.collect_list(F.struct("first", F.col("first").alias("last"))).alias("runs"))
    )


def _cleaned(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their repeated windows cover, and the removed spans."""
    for batch in slices(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        kept, spans = [], []
        for text, runs in zip(texts, batch.column("runs").to_pylist()):
            gone: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"] + width) for r in runs or ()):
                if gone and first <= gone[-1][1]:
                    gone[-1][1] = max(gone[-1][1], last)
                else:
                    gone.append([first, last])
            edges = [0, *(e for span in gone for e in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if gone else text)
            spans.append([{"first": a, "last": b} for a, b in gone])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(kept, pa.binary()),
            pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ], names=["doc_id", "n_bytes", "kept", "spans"])


def remove_repeated_passages(
    docs: DataFrame, width: int = 200, shard_regions: int = SHARD_REGIONS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) per row: the text's size, its remaining bytes and what was removed.

    A byte goes if any ``width`` bytes around it also start at another place of the input, in the same
    text or another; matches never cross texts. ``kept`` is binary, since a cut may fall inside a
    character; a span runs from byte ``first`` to before ``last``. Null and short texts lose nothing.
    Repeated rows repeat each other's text, so both lose it. Texts may be of any length.
    """
    texts = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc_key"), F.xxhash64("doc_id", "text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"))
    regions = saved(
        texts.mapInArrow(lambda b: _regions(b, width),
                         "doc_key long, text_key long, at int, n int, key long, digest long, n_keys int"),
        "passage-regions")
    often = regions.groupBy("key").agg(F.sum("n_keys").alias("times")).where("times > 1").select("key")
    shared = saved(regions.join(often, "key").drop("n_keys"), "passage-shared")

    distinct = shared.groupBy("key", "digest").agg(
        F.min(F.struct("doc_key", "text_key", "at", "n")).alias("place"), F.count(F.lit(1)).alias("copies"))
    per_key = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("n_regions"))
    of_key = F.ceil(F.col("n_regions") / shard_regions).cast("int")
    places = distinct.join(per_key, "key").select(
        "place.doc_key", "place.text_key",
        F.struct("place.at", "place.n", "key", "digest", "copies", (of_key > 1).alias("spread"),
                 F.pmod("digest", of_key).cast("int").alias("shard")).alias("x"),
    ).groupBy("doc_key", "text_key").agg(F.collect_list("x").alias("xs"))
    cut = F.transform("xs", lambda x: F.struct(
        x["key"].alias("key"), x["shard"].alias("shard"), x["digest"].alias("digest"), x["copies"].alias("copies"),
        x["spread"].alias("spread"),
        F.substring(F.col("text").cast("binary"), x["at"] + 1, x["n"] + (width - 1)).alias("text")))
    found = saved(
        texts.drop("doc_id").join(places, ["doc_key", "text_key"]).select(F.explode(cut).alias("x")).select("x.*")
        .repartition("key", "shard").sortWithinPartitions("key", "shard")
        .mapInArrow(lambda b: _shards(b, width, shard_bytes), RUNS),
        "passage-runs")
    runs = found.where(F.size("runs") > 0).select("key", "digest", "runs")
    if not found.where("pending is not null").isEmpty():
        runs = runs.unionByName(_merged(found))
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("at")).alias("first"), (r["last"] + F.col("at")).alias("last")))
    of_text = shared.join(runs, ["key", "digest"]).groupBy("doc_key", "text_key").agg(
        F.flatten(F.collect_set(moved)).alias("runs"))
    return texts.join(of_text, ["doc_key", "text_key"], "left").select("doc_id", "text", "runs").mapInArrow(
        lambda b: _cleaned(b, width),
        "doc_id long, n_bytes long, kept binary, spans array<struct<first:int,last:int>>")
