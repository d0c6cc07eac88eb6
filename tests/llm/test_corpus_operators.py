"""Corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from conftest import ODD_TEXTS
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm.bpe import SPLIT_PATTERN, encode_documents, read_ranks
from riskframe.llm.components import components
from riskframe.llm.exact_copies import exact_groups
from riskframe.llm.grades import grade_documents, train_grades
from riskframe.llm.leaked_secrets import candidates, confirmed_secrets, reviewed_candidates
from riskframe.llm.line_windows import remove_repeated_lines
from riskframe.llm.near_duplicates import near_duplicate_groups
from riskframe.llm.packing import pack_documents
from riskframe.llm.pseudonyms import permute, pseudonymize, replace_private
from riskframe.llm.quality_rules import passing_documents, quality_verdicts
from riskframe.llm.rare_shingles import possible_pairs
from riskframe.llm.repeated_passages import remove_repeated_passages
from riskframe.plans.reviews import settled_findings
from riskframe.sources.tables import TableSet

RND = random.Random(5)
WORDS = ["".join(RND.choice("abcdefgh") for _ in range(RND.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RND.choice(WORDS) for _ in range(n))


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_bpe_matches_the_public_encoder_and_decodes_back(table):
    texts = [*ODD_TEXTS, "a  b   c", "it's we'll\t\tgo \n on", "Mr. X, 3.5,a.\nThe", "a  b　 c", prose(300)]
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    for r in encode_documents(table(texts), ranks).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def near_reference(texts, width, percent):
    sets = []
    for t in texts:
        w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root, [len(s) for s in sets]


@pytest.mark.parametrize("leaf_sets", [800, 6])
def test_near_duplicates_match_all_pairs(table, leaf_sets):
    base = [prose(60) for _ in range(4)]
    copies = []
    for text in base * 9:
        w = text.split()
        w[RND.randrange(60)] = "changed"
        copies.append(" ".join(w))
    texts = [*ODD_TEXTS, "Word", *base, *copies, *base[:2], *[prose(30) for _ in range(20)]]
    got = {r.doc_id: r for r in near_duplicate_groups(table(texts), 4, 80, leaf_sets=leaf_sets).collect()}
    root, sizes = near_reference(texts, 4, 80)
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_a_frequent_shingle_is_compared_in_blocks(table):
    """However few texts of a shingle meet in one task, every similar pair is among those found."""
    base = prose(50).split()
    texts = [" ".join(w if k != i % 45 else f"own{i}" for k, w in enumerate(base)) for i in range(40)]
    docs = table(texts).select("doc_id", "text")
    none = docs.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    sets = [{tuple(t.split()[i : i + 4]) for i in range(47)} for t in texts]
    near = {(i, j) for i in range(40) for j in range(i + 1, 40) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    for block in (4000, 7):
        assert near and near <= {tuple(r) for r in possible_pairs(docs, none, 4, 80, block).collect()}


def test_near_duplicates_in_a_crowd_that_shares_boilerplate(table):
    boilerplate = prose(120)
    texts = [f"{boilerplate} {prose(40)}" for _ in range(150)]
    for text in texts[:100]:
        w = text.split()
        w[125:137] = prose(12).split()
        texts.append(" ".join(w))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table(texts), 4, 80, leaf_sets=4).collect()}
    assert [got[i] for i in range(len(texts))] == [*range(150), *range(100)]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


@pytest.mark.parametrize("limits", [{}, {"shard_regions": 5, "shard_bytes": 3000}])
def test_repeated_passages_match_a_search_of_all_windows(table, limits):
    width, passage = 60, prose(20)
    texts = [*ODD_TEXTS[:-2], "ab" * 90, "z" * 900, "y" + "z" * 700, "seven. " * 99, *[prose(8) + passage + prose(9) for _ in range(25)], prose(40), passage, passage]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    for r in remove_repeated_passages(table(texts), width, **limits).collect():
        d = data[r.doc_id]
        gone = {i + k for i in range(len(d) - width + 1) if seen[d[i : i + width]] > 1 for k in range(width)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert sum(s.last - s.first for s in r.spans) == len(gone)


def test_repeated_passages_of_very_long_texts(table):
    """A passage around byte 2 ** 21, where the text is cut for the search, recurs at the end."""
    counted, at = " ".join(map(str, range(10**6, 10**6 + 300_000))), (1 << 21) - 150
    passage = counted[at : at + 400]
    rows = {r.doc_id: r for r in remove_repeated_passages(table([f"{counted}<{passage}>", "x" * 5_000_000])).collect()}
    assert [tuple(s) for s in rows[0].spans] == [(at, at + 400), (len(counted) + 1, len(counted) + 401)]
    assert bytes(rows[0].kept).decode() == counted[:at] + counted[at + 400 :] + "<>"
    assert [tuple(s) for s in rows[1].spans] == [(0, 5_000_000)] and not rows[1].kept


def test_grades_on_held_out_texts(spark, table):
    marks = {0: ["awful", "vile"], 1: ["###", "$$$"], 2: ["calm", "clear"]}
    grades = [i % 3 for i in range(1500)]
    texts = [prose(40) + " " + " ".join(RND.choices(marks[g], k=4)) for g in grades]
    ratings = spark.createDataFrame(list(enumerate(grades[:1300])), "doc_id long, grade int")
    rows = grade_documents(table([*texts, None, ""]), train_grades(table(texts), ratings)).collect()
    assert len(rows) == 1502 and all(r.at_least[0] >= r.at_least[1] for r in rows)
    held = [r for r in rows if 1300 <= r.doc_id < 1500]
    assert np.mean([sum(p >= 0.5 for p in r.at_least) == grades[r.doc_id] for r in held]) > 0.9
    untrained = train_grades(table(texts), ratings.where("false"))
    assert grade_documents(table(["a"]), untrained).count() == 1


def test_packing_holds_every_token_once_without_padding(table):
    texts = [*ODD_TEXTS, *[prose(RND.randint(1, 400)) for _ in range(60)]]
    rows = pack_documents(table(texts), vocabulary("byte_bpe_50k.json"), window=256).collect()
    tokenizer = Tokenizer.from_str(vocabulary("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32 for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        size = sum(n for _, n in own)
        assert [at for at, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and size <= 256 and size & (size - 1) == 0


def test_packing_mixes_sources_of_a_table_sorted_by_source(table):
    docs = table([prose(30) for _ in range(90)]).repartitionByRange(3, "source")
    rows = pack_documents(docs, vocabulary("byte_bpe_50k.json"), window=1024).collect()
    full = {r.sequence_id for r in rows if r.offset + r.length == 1024}
    assert full and all({r.source for r in rows if r.sequence_id == s} == {"s0", "s1", "s2"} for s in full)


def test_repeated_lines_go_and_first_occurrences_stay(table):
    block = "first line\nsecond line\n\nthird line"
    texts = [block, f"own\n{block}\nend", "first line\nsecond line", block + " ", None, "", "\n\n\n", "a\n" * 7]
    got = {r.doc_id: r for r in remove_repeated_lines(table(texts)).select("document.doc_id", "kept_text", "n_removed").collect()}
    assert [got[i].kept_text for i in range(8)] == [block, "own\n\nend", "first line\nsecond line", "", None, "", "\n\n\n", "a\n"]
    assert [got[i].n_removed for i in range(8)] == [0, 3, 0, 3, 0, 0, 0, 6]


def test_pseudonyms_keep_format_and_links(table):
    for size in (1, 2, 97, 1000):
        assert sorted(permute(i, size, b"k", "t") for i in range(size)) == list(range(size))
    # Made-up private values.
    private = "call +1 (988) 555-2485 or ab.42@mail8.example.com, card 4041894974608795, born 1984-02-29, at 42.144.35.254"
    plain = "version 4.0, ratio 3.75, order 123456789012"
    rows = pseudonymize(table([private, "again " + private, plain, None, ""]), b"k").select("document.*", "safe_text", "n_values").collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].n_values == 5 and by_id[1].safe_text == "again " + by_id[0].safe_text
    assert re.sub(r"\d", "0", by_id[0].safe_text).replace(by_id[0].safe_text.split("or ")[1][:2], "ab") == re.sub(r"\d", "0", private)
    assert not set(re.findall(r"\d{4,}", private)) & set(re.findall(r"\d{4,}", by_id[0].safe_text))
    assert (by_id[2].safe_text, by_id[2].n_values, by_id[3].safe_text) == (plain, 0, None)
    assert replace_private(private, b"other")[0] != by_id[0].safe_text


# Made-up phone numbers and dates.
@pytest.mark.parametrize("value", [
    "+14155550123", "+33 6 12 34 56 78", "+34 612 34 56 78", "+49 170 1234567", "+44 (0)20 7946 0958", "06 12 34 56 78",
    "612 34 56 78", "0170 1234567", "25.12.1999", "12/25/1999", "25/12/1999"])
def test_pseudonyms_of_phone_numbers_and_dates_in_other_forms(value):
    text, count = replace_private(f"on {value}, or", b"k")
    assert count == 1 and value not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"on {value}, or")


# Made-up numbers that are nobody's.
@pytest.mark.parametrize("text", [
    "population 100 000 000 in 2020", "years 2019 2020 2021", "pages 350-400 2019", "vol. 12 (2019) 345-3567", "sum 1 234 567 890",
    "600 123 456 euros", "123.456.789", "1999-2004-2010", "isbn 978-3-16-148410-0", "+1 2 3", "call me in 2019 2020 2021"[8:]])
def test_ordinary_numbers_stay(text):
    assert replace_private(text, b"k") == (text, 0)


def test_grouped_digits_are_phone_numbers_where_named_so():
    text, count = replace_private("Phone: 612 345 678. Pages 612 345 678", b"k")
    assert count == 1 and text.endswith("Pages 612 345 678") and "Phone: 612 345 678" not in text
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize(None, b"")


def test_a_phone_number_ends_before_the_next_value():
    text, count = replace_private("+1 (826) 555-4081 190.137.223.204", b"k")  # made up
    assert count == 2 and text.startswith("+1 (") and re.sub(r"\d", "0", text) == "+0 (000) 000-0000 000.000.000.000"


def test_month_first_dates_never_share_a_pseudonym():
    days = [f"{a:02}/{b:02}/1999" for a in range(1, 29) for b in range(1, 29) if min(a, b) <= 12]
    assert len({replace_private(d, b"k")[0] for d in days}) == len(days)


def test_secrets_are_told_from_other_long_values(table):
    # Made-up credentials and look-alikes.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'{prose(5)} token = "{digest(i)}" {prose(5)}' if i % 2 else f"{prose(5)} {10**15 + i} me{i}@mail.example.com {prose(3)}" for i in range(80)]
    rows = confirmed_secrets(table([*texts, None, ""])).collect()
    assert {r.doc_id for r in rows if r.is_secret} == set(range(1, 80, 2))
    assert confirmed_secrets(table(["no finding here"])).count() == 0


def test_secrets_of_reviewed_documents_held_out(spark):
    """Trained on half of the reviewed documents, the forest finds the secrets of the other half."""
    tables = TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    texts = tables.read("review_documents")
    reviewed = settled_findings(tables.read("secret_reviews"), texts)
    docs = texts.select(F.col("DOC_ID").alias("doc_id"), F.col("TEXT").alias("text"))
    labelled = reviewed_candidates(docs, reviewed).cache()
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    got = confirmed_secrets(docs.where(half), labelled.where(~half)).select("doc_id", "position", "value", "is_secret")
    truth = labelled.where(half).select("doc_id", "position", "value", "name", "label").distinct()
    rows = truth.join(got, ["doc_id", "position", "value"]).collect()
    right = sum(r.is_secret and r.label == 1 for r in rows)
    precision, recall = right / sum(r.is_secret for r in rows), right / sum(r.label == 1 for r in rows)
    print(f"{len(rows)} findings, precision {precision:.3f}, recall {recall:.3f}")
    assert precision > 0.85 and recall > 0.9


def test_secrets_inside_words_are_candidates(table):
    # Made-up credentials.
    a, b = "A1b2C3d4E5f6G7h8I9j0K1l2", "Z9y8X7w6V5u4T3s2R1q0P9o8"
    texts = [f'{{"api_key":"{a}","region":"eu","token":"{b}"}}', f"https://h.example/x?token={a}&user=bob", f"<token>{a}</token>",
             f'{{"{a}": 1}}', f'{{"{a}":"{b}"}}', f'token = "{a}"']
    found = {(r.doc_id, r.name, r.value) for r in candidates(table(texts)).collect()}
    assert found == {(0, "api_key", a), (0, "token", b), (1, "token", a), (2, "token", a), (3, "", a), (4, "", a),
                     (4, a.lower(), b), (5, "token", a)}


def quality_reference(text):
    w = words(text)
    windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    repeat = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))


def test_quality_counts_and_limits(table):
    texts = [*ODD_TEXTS, "same line\n" * 3, "a b c d e f g h a b c d e f g h i", *[prose(80) for _ in range(60)], "&&& ".join(WORDS[:50])]
    docs = table(texts)
    for r in quality_verdicts(docs).collect():
        counts = quality_reference(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    kept = passing_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(11, 71))


@pytest.mark.parametrize("hash_bits, trie_bytes", [(64, 1 << 20), (0, 1 << 20), (None, 1 << 20), (0, 5), (0, 0)])
def test_exact_copies(table, hash_bits, trie_bytes):
    texts = [*ODD_TEXTS, "abc", "abd", "abc", "ab", "abcd", "abc", "é", "è", "bbc", "abd", "aac", "bbc", "acc", "aac"]
    owner = {t or "": i for i, t in enumerate(texts)}
    sizes = Counter(t or "" for t in texts)
    for r in exact_groups(table(texts), hash_bits, trie_bytes).collect():
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (owner[text], sizes[text], owner[text] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_tables(table):
    docs = table(["a"]).where(F.lit(False))
    model = train_grades(docs, docs.select("doc_id", F.lit(1).alias("grade")))
    results = [
        encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken")), near_duplicate_groups(docs), remove_repeated_passages(docs),
        grade_documents(docs, model), pack_documents(docs, vocabulary("byte_bpe_50k.json")), remove_repeated_lines(docs),
        pseudonymize(docs, b"k"), confirmed_secrets(docs), quality_verdicts(docs), exact_groups(docs),
    ]
    assert [r.count() for r in results] == [0] * 10
