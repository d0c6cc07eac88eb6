"""Packing of documents into fixed token windows with a controlled mixture of sources.

Every source has a queue of documents and a deficit counter in tokens. The counters gain the source's
target share for each window; queues take turns, and one in credit gives its next document until it
has used its credit up. A document is cut only where a window ends. What a source has taken too much
or too little stays in its counter for the next window, and the counters of one partition start where
the partitions before it left off, so the mixture holds over the whole output. Documents are dealt to
partitions by hash, so each has a share of every source however the input is ordered.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.common import groups, saved, slices, spread, text_bytes
from riskframe.llm.tokens import WordEncoder

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string")
# Distinct words that the tokenizer gets as one text; their borders are borders of tokens.
JOINED = 500
# About how many tokens are packed together, by one task.
PART_TOKENS = 1 << 20
# Partitions whose sums are added up together.
STRETCH = 1000


def _encode_words(tokenizer: Tokenizer, sizes: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words and their number per word.

    Most words start with white space and end with another character; many of them make one text, as no
    token crosses their borders. ``sizes`` has the bytes of every token, which tell the words apart.
    """
    edge = np.array([w[:1] in (b" ", b"\n") and not w[-1:].isspace() and w[-1] < 0x80 for w in words], bool)
    order = np.concatenate([np.flatnonzero(edge), np.flatnonzero(~edge)])
    joined = np.flatnonzero(edge)
    texts = [b"".join(words[i] for i in joined[k : k + JOINED].tolist()) for k in range(0, len(joined), JOINED)]
    texts += [words[i] for i in np.flatnonzero(~edge).tolist()]
    found = tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
    ids = np.concatenate([np.array(one.ids, np.uint32) for one in found])
    borders = np.cumsum([len(words[i]) for i in order.tolist()])
    lengths = np.diff(np.searchsorted(np.cumsum(sizes[ids]), borders, "right"), prepend=0)
    starts = np.cumsum(lengths) - lengths
    back = np.argsort(order)
    return ids[spread(starts[back], lengths[back])], lengths[back]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One per worker, so words stay known between tasks."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # Tokens of a byte-level vocabulary are written with one character for each byte.
    sizes = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())], np.int64)
    return WordEncoder(lambda words: _encode_words(tokenizer, sizes, words))


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(doc_id, source, n_tokens, ids): ids of the text and ``end_id``, as binary."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in slices(batches):
            ids, counts = encoder(*text_bytes(batch.column("text")))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            kind = "<u2" if len(ids) == 0 or ids.max() < 1 << 16 else "<u4"
            parts = np.split(ids.astype(kind), (ends + np.arange(1, len(ends) + 1))[:-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("source"),
                pa.array(counts + 1, pa.int64()),
                pa.array([p.tobytes() for p in parts], pa.binary()),
            ], names=["doc_id", "source", "n_tokens", "ids"])

    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", source.alias("source"), "text").mapInArrow(
        run, "doc_id long, source string, n_tokens long, ids binary")


def _sum_before(sums: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``n`` of all earlier partitions with the same ``keys``, as ``before``.

    Partitions are added up in stretches first, so the windows hold one stretch, or one row per stretch.
    """
    of = sums.withColumn("stretch", F.floor(F.col("part") / STRETCH))
    earlier = lambda order, *by: F.coalesce(F.sum("n").over(
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = of.groupBy("stretch", *keys).agg(F.sum("n").alias("n")).select(
        "stretch", *keys, earlier("stretch", *keys).alias("before_stretch"))
    inside = of.withColumn("before", earlier("part", "stretch", *keys))
    return inside.join(stretches, ["stretch", *keys]).select(
        "part", *keys, (F.col("before") + F.col("before_stretch")).alias("before"))


def _deficits(tokens: DataFrame, targets: Mapping[str, float] | None) -> DataFrame:
    """(part, source, share, deficit): what each source is owed when a partition starts, in tokens.

    Without ``targets`` the shares are those of the corpus, so all queues run dry together.
    """
    by_part = tokens.groupBy("part", F.coalesce("source", F.lit("")).alias("source")).agg(F.sum("n_tokens").alias("n"))
    by_part = saved(by_part, "packing-sums")
    total = by_part.agg(F.sum("n")).scalar()
    if targets is None:
        shares = by_part.groupBy("source").agg((F.sum("n") / total).alias("share"))
    else:
        whole = sum(targets.values())
        shares = by_part.select("source").distinct().withColumn("share", F.coalesce(F.element_at(F.create_map(
            *[F.lit(x) for k, v in targets.items() for x in (k, v / whole)]), F.col("source")), F.lit(0.0)))
    every = _sum_before(by_part.groupBy("part").agg(F.sum("n").alias("n"))).withColumnRenamed("before", "all_before")
    return _sum_before(by_part, ("source",)).join(every, "part").join(shares, "source").select(
        "part", "source", "share", (F.col("share") * F.col("all_before") - F.col("before")).alias("deficit"))


def pack(queues: dict[str, deque], shares: dict[str, float], deficits: dict[str, float], window: int) -> Iterator[tuple]:
    """Pieces (document, start, length, sequence, offset) by deficit round-robin.

    ``queues`` hold (document, number of tokens). The last window, if not full, is cut into
    sequences whose lengths are powers of two, so nothing is padded.
    """
    left = sum(n for queue in queues.values() for _, n in queue)
    least = min((s for s in shares.values() if s > 0), default=1.0)
    turn = deque(sorted(queues))
    sequence, room, size, at = 0, 0, 0, {name: 0 for name in queues}
    size = room = window if left >= window else 1 << max(left.bit_length() - 1, 0)
    while left:
        source = turn[0]
        turn.rotate(-1)
        queue = queues[source]
        if not queue:
            turn.remove(source)
            # The others share what it no longer uses.
            continue
        deficits[source] += window * max(shares.get(source, 0.0), least / 100)
        while queue and (deficits[source] > 0 or len(turn) == 1):
            document, n = queue[0]
            take = min(n - at[source], room)
            yield document, at[source], take, sequence, size - room
            at[source] += take
            deficits[source] -= take
            room -= take
            left -= take
            if at[source] == n:
                queue.popleft()
                at[source] = 0
            if not room and left:
                sequence += 1
                size = room = window if left >= window else 1 << (left.bit_length() - 1)


def _packed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in groups(batches, "part"):
        queues: dict[str, deque] = {}
        shares, deficits = {}, {}
        ids = part.column("ids")
        for k, (source, n, share, deficit) in enumerate(zip(
                *(part.column(c).to_pylist() for c in ("source", "n_tokens", "share", "deficit")))):
            if share is not None:
                shares[source or ""], deficits[source or ""] = share, deficit
            else:
                queues.setdefault(source or "", deque()).append((k, n))
        for source in queues:
            deficits.setdefault(source, 0.0)
        doc_ids, sources, tokens = (part.column(c).to_pylist() for c in ("doc_id", "source", "n_tokens"))
        base = part.column("part")[0].as_py() << 36
        rows = []
        for k, start, length, sequence, offset in pack(queues, shares, deficits, window):
            data = ids[k].as_buffer()
            kind = "<u2" if data.size == 2 * tokens[k] else "<u4"
            piece = np.frombuffer(data, kind)[start : start + length].astype("<u4")
            rows.append((doc_ids[k], start, length, zlib.crc32(piece), tokens[k], base + sequence, offset, sources[k]))
        if rows:
            kinds = [pa.int64()] * 7 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)],
                names=[c.split()[0] for c in PIECES.split(", ")])


def pack_documents(
    docs: DataFrame, tokenizer_json: str, window: int = 2048, end_id: int = 1, targets: Mapping[str, float] | None = None
) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a sequence.

    All documents are packed whole, a null or empty text as its end id alone. ``window`` must be a
    power of two. ``targets`` gives shares per source; a null source is one of its own, and a source
    without a target comes last. Repeated rows are packed each, and an empty table gives no pieces. The input
    may lack ``source``. The same rows give the same pieces in every run and order; a text of any length
    is one row of ids, cut only here.
    """
    tokens = saved(tokenize(docs, tokenizer_json, end_id), "packing-tokens")
    parts = -(-(tokens.agg(F.sum("n_tokens")).first()[0] or 1) // PART_TOKENS)
    tokens = tokens.withColumn("part", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(parts)).cast("int"))
    deficits = _deficits(tokens, targets)
    rows = tokens.unionByName(deficits, allowMissingColumns=True)
    return (
        rows.repartition("part").sortWithinPartitions("part", "doc_id", F.xxhash64("ids"), "source")
        .mapInArrow(lambda batches: _packed(batches, window), PIECES)
    )
