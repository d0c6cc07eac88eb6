"""License notices against a plain search, on small made-up texts with odd rows among them."""

import re

from conftest import ODD_TEXTS

from riskframe.llm.license_notices import PHRASES, license_labels, notice_spans

GRANT = "permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = [
    *ODD_TEXTS, "CC-BY cc  by, Cc by", "all rights reserved. General PUBLIC license; general public licenses", "rights reserved",
    "cc", "ÀCC BY", "KİNG cc by", "cc by " * 3000, f"Start. {GRANT.upper()} end",
]


def plain(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_match_a_plain_search(table):
    got = {r.doc_id: r for r in license_labels(table(TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    assert got[len(TEXTS) - 1].labels == "mit"


def test_changed_notices_are_found_where_they_stand(table):
    words = GRANT.split()
    added = " ".join([*words[:8], "very", *words[8:]])
    missing = " ".join(words[:9] + words[10:])
    other = " ".join(reversed(words))
    docs = table([f"one two {added}", f"{missing} {GRANT}", other, GRANT.replace("charge", "cost").replace("person", "pet")])
    spans = notice_spans(docs, [("mit", GRANT)], min_share=0.7).collect()
    assert sorted((r.doc_id, r.first_word, r.last_word) for r in spans) == [(0, 2, 18), (1, 0, 14), (1, 15, 30)]
    assert {r.share for r in spans if r.last_word == 30} == {1.0}


def test_repeated_rows_null_ids_and_empty_tables(spark, table):
    rows = [(1, "cc by"), (1, "cc by"), (1, "other"), (None, "cc by"), (None, None)]
    got = license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_base) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    assert license_labels(table([])).collect() == []
