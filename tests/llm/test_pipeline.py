"""Every stage of the corpus pipeline on small made-up documents with odd rows, and packing that repeats."""

import os
import random
from pathlib import Path

import pytest

import corpus_pipeline
from riskframe.llm.packing import pack_documents

RND = random.Random(8)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, document string, row int, node string"


def prose(n):
    return " ".join("".join(RND.choice("abcdefghij") for _ in range(RND.randint(2, 9))) for _ in range(n))


ONE, THREE, OWN = prose(90), prose(90), [prose(60) for _ in range(30)]
NEAR = ONE.rsplit(" ", 1)[0] + " changed"


@pytest.fixture
def documents(spark):
    def make(pairs):
        return spark.createDataFrame([
            (i, t, None if k % 5 == 4 else "en", None if k % 7 == 6 else f"s{k % 2}", len(t or ""), None, "x", k, "n") for k, (i, t) in enumerate(pairs)
        ], SCHEMA).repartition(3)

    return make


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_near_duplicates_leave_one_row_of_each_group(spark, documents):
    rows = documents([(1, ONE), (2, NEAR), (3, THREE), (3, OWN[0]), (None, NEAR), (None, OWN[1]), (7, None), (8, "")])
    repeated = rows.union(rows)
    got = corpus_pipeline.near_duplicates(spark, repeated, "")
    assert ids(got) == [1, 3, 3, 7, 8, None]
    assert {r.text for r in got.collect()} == {ONE, THREE, OWN[0], OWN[1], None, ""}
    assert got.columns == rows.columns


def test_stages_take_odd_rows_and_keep_the_columns(spark, documents):
    odd = [(90, None), (91, ""), (92, " \n "), (93, "é 日本 🙂"), (None, OWN[2]), (94, "word " * 40_000), (95, "x" * 300_000)]
    docs = documents([*enumerate(OWN), *odd, (5, OWN[5])])
    assert set(range(30)) <= set(ids(corpus_pipeline.quality(spark, docs, "")))
    assert not {90, 91, 92, 93, 94, 95} & set(ids(corpus_pipeline.quality(spark, docs, "")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns, name
        assert set(range(30)) <= set(ids(got)), name
    pieces = corpus_pipeline.packing(spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == set(ids(docs))


def test_stages_take_empty_tables(spark, documents):
    docs = documents([(1, ONE)]).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == [], name


def test_packing_repeats_whatever_the_order_of_rows(documents):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    docs = documents([*enumerate(OWN * 4), (None, ONE), (3, ONE), (3, THREE)])
    pieces = lambda df: sorted(map(repr, pack_documents(df, vocabulary, window=64).collect()))
    assert pieces(docs) == pieces(docs.orderBy("text").coalesce(1)) == pieces(docs.repartition(5, "source"))
