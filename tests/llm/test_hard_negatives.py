"""Hard negatives against all pairs, on small made-up vectors with odd rows among them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.hard_negatives import Summaries, hard_negatives, survivors

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def made_up(n, labels, dims=20):
    rnd = random.Random(n)
    centres = [[rnd.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    rows = [(i, [c + rnd.gauss(0, 0.4) for c in rnd.choice(centres)], rnd.randrange(labels)) for i in range(n)]
    return rows + [(n + i, rows[3][1], i % 2) for i in range(40)]  # one vector many times


def plain(rows, every):
    ids = sorted(r[0] for r in rows)
    of = {r[0]: (r[2], [math.floor(256 * np.float32(x)) for x in r[1]]) for r in rows}
    out = set()
    for a in ids:
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(of[a][1], of[i][1])) for i in ids}
        ranked = sorted(ids, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != a and of[i][0] == of[a][0]][:5]:
            fit = [i for i in ranked if of[i][0] != of[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("size", [4096, 7])
def test_matches_all_pairs(spark, size):
    rows = made_up(300, 3)
    odd = [(1001, None, 1), (1002, [0.5] * 20, None), (1003, [math.nan] * 20, 1), (1004, [math.inf] * 20, 1),
           (1005, [None] * 20, 1), (None, [0.5] * 20, 1)]
    short = [(1010, [], 1), (1011, [9.0], 2)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows + rows[:20] + odd + short], SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives(docs, F.col("vec_id") % 10 == 0, size=size).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain(rows + short, 10)


def test_without_rows_anchors_or_other_labels(spark):
    docs = spark.createDataFrame([(*r, 0, "") for r in made_up(30, 1)[:30]], SCHEMA)
    assert hard_negatives(docs.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives(docs, F.lit(False)).collect() == []
    assert hard_negatives(docs, F.col("vec_id") % 10 == 0).collect() == []


def test_bounds_never_drop_a_score_in_range():
    rnd = np.random.default_rng(3)
    a, b = (rnd.integers(-300, 300, (n, 33)) + 400 * rnd.integers(-1, 2, (n, 1)) for n in (20, 200))
    exact = a @ b.T
    least, most = np.full(20, 1e6), np.full(20, 3e6)
    found = survivors(Summaries(a), Summaries(b), slice(0, 200), np.ones((20, 200), bool), least, most)
    inside = (exact >= 1e6) & (exact <= 3e6)
    assert inside.any() and (found[inside] == exact[inside]).all()
    assert (found[~np.isinf(found)] == exact[~np.isinf(found)]).all()
