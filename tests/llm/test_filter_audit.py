"""Steps of all filter orders against a plain replay, on small made-up documents."""

import re
from itertools import permutations

from conftest import ODD_TEXTS

from riskframe.llm.filter_audit import failure_masks, filter_interactions, packed_outcomes, unpack

LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [*ODD_TEXTS, LONG, LONG, LONG.upper(), LONG + " $", "a b " * 200, LONG, LONG + " $", "x" * 2_000_000, ""]


def plain(rows, labels):
    """(part, order, step) to the seven counts, by running every order over every document."""
    first, parts, out = {}, {}, {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id}
        parts.setdefault(part or "", []).append(({f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    for part, documents in parts.items():
        by_filter = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = documents, []
            for step, f in enumerate(order, 1):
                here = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                by_filter[f] += len(here)
                out[part, "".join(order), step] = [
                    len(left), len(here), sum(f in d[0] for d in gone), sum(d[0] == {f} for d in documents),
                    sum(d[1] for d in here), sum(d[2] for d in here), f]
                gone += here
        for key, counts in out.items():
            if key[0] == part:
                counts[-1] = by_filter[counts[-1]]
    return {key: tuple(counts) for key, counts in out.items()}


def test_every_order_matches_a_plain_replay(spark):
    rows = [(i, text, ("web", "books", None)[i % 3]) for i, text in enumerate(TEXTS)]
    marks = {i: (i % 2, i % 5 == 0) for i in range(0, len(TEXTS), 2)}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, mask int, n int")
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()] + [(99, None, None)],
                                   "doc_id long, quality int, toxic int")
    got = filter_interactions(failure_masks(docs.repartition(3), labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain(rows, marks)
    assert len(got) == 3 * 600


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(3, "same", "a"), (3, "same", "a"), (5, "same", "a"), (None, "same", "a"), (None, "own", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = failure_masks(docs, labels)
    assert {(r.mask & 16, r.n) for r in counts.collect()} == {(0, 3), (16, 2)}
    assert filter_interactions(failure_masks(docs.limit(0), labels)).collect() == []


def test_fields_never_reach_their_neighbours():
    removed, _ = packed_outcomes(5)[31]
    many = unpack(removed * (1 << 62), 5)
    assert (many[:, 0] == 1 << 62).all() and not many[:, 1:].any()
