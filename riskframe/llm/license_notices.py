"""License notices in texts, found by diagonal voting of word runs.

A notice is known by its wording. Every run of three words of a text is looked up among those of the
notices; a match votes for the diagonal (place in the text minus place in the notice), as all words of
one occurrence share it. Words that were added or left out shift the rest of an occurrence to a diagonal
nearby, so neighbouring diagonals are merged. A merged span counts once enough of the notice is in it.
Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words that licenses and rights notices are named by: (label, wording).
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Usual notices: (label, wording).
NOTICES = (
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "released under the MIT License"),
    ("mit", "permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
)
RUN = 3
# All words of the notices together; their runs are sent to every task.
MAX_NOTICE_WORDS = 100_000
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def notice_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case."""
    # Two characters beyond ASCII have an ASCII letter in their lower case; all others can go through lower().
    lowered = F.when(text.rlike("[İK]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.filter(F.split(lowered, _BREAKS), lambda w: w != "")


def _runs(rows: DataFrame, sizes: Column) -> DataFrame:
    """``rows`` (with ``words``) once per place and size of a run: ``at``, ``size`` and the run's hash."""
    # The outer form keeps Spark from splitting every text a second time to see whether it has words.
    placed = rows.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    run = F.slice("words", F.col("at") + 1, F.col("size"))
    return (
        placed.withColumn("size", F.explode(sizes)).where(F.col("at") + F.col("size") <= F.size("words"))
        .withColumn("run", F.xxhash64(run))
    )


def notice_spans(
    docs: DataFrame, notices: Sequence[tuple[str, str]], min_share: float = 0.8, run: int = RUN
) -> DataFrame:
    """(doc_id, text_key, notice, label, first_word, last_word, share) per occurrence of a notice.

    ``notice`` is its number in ``notices``; words count from 0. ``share`` is the part of the notice's
    runs found there, at least ``min_share``; notices of up to ``run`` words, and single diagonals of
    short ones, must match in full order. Null and empty texts give no rows. Rows that repeat a
    ``doc_id`` and its text (equal ``text_key``) are one document. A text is searched whole, however long.
    """
    if (n := sum(len(text.split()) for _, text in notices)) > MAX_NOTICE_WORDS:
        raise ValueError(f"{n} words of notices; at most {MAX_NOTICE_WORDS} are sent to every task")
    known = docs.sparkSession.createDataFrame(
        [(i, label, text) for i, (label, text) in enumerate(notices)], "notice int, label string, text string")
    known = known.select("notice", "label", notice_words(F.col("text")).alias("words"))
    own = _runs(known.where(F.size("words") > 0), F.array(F.least(F.size("words"), F.lit(run)))).select(
        "notice", "label", F.size("words").alias("of_words"), F.col("at").alias("of_at"), F.col("size").alias("of_size"),
        F.slice("words", F.col("at") + 1, F.col("size")).alias("wording"), F.col("run").alias("of_run"))
    # Notices shorter than a run are looked up by runs of their own length.
    lengths = sorted({min(run, r.n) for r in known.select(F.size("words").alias("n")).collect() if r.n})
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), notice_words(F.coalesce("text", F.lit(""))).alias("words"))
    met = _runs(texts, F.array(*map(F.lit, lengths)).cast("array<int>")).join(F.broadcast(own), F.col("run") == F.col("of_run"))

    # The votes of a diagonal are places in the notice, so repeated rows don't vote twice.
    key = ("doc_id", "text_key", "notice", "label", "of_words", "of_size")
    votes = (
        met.select(*key, "of_at", "wording", (F.col("at") - F.col("of_at")).alias("diagonal"),
                   F.slice("words", F.col("at") + 1, F.col("size")).alias("seen"))
        .groupBy(*key, "diagonal").agg(F.collect_set(F.when(F.col("seen") == F.col("wording"), F.col("of_at"))).alias("places"))
    )
    runs = F.col("of_words") - F.col("of_size") + 1
    votes = votes.where((F.size("places") > 0) & (F.size("places") * 10 >= runs))

    # About one word in eight may be added or missing; short notices allow none.
    order = Window.partitionBy("doc_id", "text_key", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.floor(F.col("of_words") / 8)
    merged = (
        votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy(*key, "span")
        .agg(
            F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("places") + F.col("of_size") - 1).alias("last_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
    )
    share = F.col("found") / runs
    return merged.where(share >= min_share).select(
        "doc_id", "text_key", "notice", "label", F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        share.alias("share"))


def license_labels(
    docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Per row of ``docs``: its words, the places of ``phrases``, and the labels of all notices found.

    ``n_base``, ``first_word``, ``last_word`` (start of the first and last place) and ``base_labels``
    come from ``phrases`` alone, ``labels`` from both; ``score`` is the greatest share of a notice found,
    0 without any. A null or empty text has no words, no labels and null places; an empty table gives
    an empty result. Other columns of ``docs`` are not read.
    """
    spans = notice_spans(docs, [*phrases, *notices])
    base = F.col("notice") < len(phrases)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = spans.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key")).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.size(notice_words(F.coalesce("text", F.lit("")))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key"))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
