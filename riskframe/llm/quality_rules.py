"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Each document is measured with built-in SQL functions. A few base rules reject what no corpus
wants (almost no words, mostly repeated windows). Every other limit is adaptive: quantile sketches
of each measure are built per language and source, merged up to the language where a source has few
documents, and a document fails where a measure lies far above the upper quartile of its peers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved

SPACE = r"\x20\x09-\x0D"
MEASURES = ("symbol_share", "capital_share", "dup_line_share", "repeat_share", "word_length")
# How far above the upper quartile a measure may lie when its peers are all alike.
SLACK = {"symbol_share": 0.03, "capital_share": 0.2, "dup_line_share": 0.4, "repeat_share": 0.25, "word_length": 6.0}


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` reads it per array element."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def _covered(hashes: Column, width: int) -> Column:
    """Positions covered by the windows whose hash occurs at least twice.

    Sorting (hash, position) puts equal windows side by side; the cost stays n log n however often
    a long text repeats itself.
    """

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.get(ordered, k)["h"].eqNullSafe(x["h"])
        return F.array_sort(F.transform(
            F.filter(ordered, lambda x, k: ((k > 0) & same(x, k - 1)) | same(x, k + 1)), lambda x: x["i"]))

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = let(let(ordered, repeated), total)
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.lit(0).cast("long"))


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """Number of words that lie in a ``width``-word window found twice or more in the text."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - width + 1), lambda i: F.xxhash64(F.slice(words, i, width)))
    return F.when(F.size(words) > width, let(windows, lambda h: _covered(h, width))).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: ``document`` (all its columns), its counts and its measures.

    A null or empty text has no words and all counts 0. Columns of ``docs`` may have any name,
    since they stay inside ``document``.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    out = docs.select(F.struct("*").alias("document"))
    count = lambda c: c.cast("long")
    has_word = lambda line: line.rlike(f"[^{SPACE}]")
    counted = out.select(
        "document",
        let(words_of(text), lambda w: F.struct(
            count(F.size(w)).alias("n_words"),
            count(F.length(F.array_join(w, ""))).alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        )).alias("of_words"),
        let(F.filter(F.split(text, "\n"), has_word), lambda lines: F.struct(
            count(F.size(lines)).alias("n_lines"),
            count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        )).alias("of_lines"),
        count(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.regexp_count(text, F.lit(r"\p{Lu}"))).alias("n_capitals"),
    ).select("document", "of_words.*", "of_lines.*", "n_symbols", "n_capitals")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    })


def limits(measured: DataFrame, spread: float = 3.0, min_documents: int = 200) -> DataFrame:
    """Upper limit of every measure per (lang, source): upper quartile + ``spread`` x interquartile range.

    Sketches are merged to the language for sources with fewer than ``min_documents`` documents that
    pass the base rules. The result has one row per language and source.
    """
    by_source = (
        measured.where(~F.col("base_failed"))
        .groupBy(F.col("document.lang").alias("lang"), F.col("document.source").alias("source"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    )
    by_source = saved(by_source, "quality-sketches")
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES])
    joined = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(m: str) -> Column:
        sketch = F.when(F.col("n") >= min_documents, F.col(m)).otherwise(F.col(f"lang_{m}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        return (at(0.75) + F.greatest(F.lit(spread) * (at(0.75) - at(0.25)), F.lit(SLACK[m]))).alias(f"max_{m}")

    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[limit(m) for m in MEASURES])


def judge(measured: DataFrame, **options) -> DataFrame:
    """``measured`` with ``kept``: no base rule failed and every measure is within its adaptive limit.

    ``measured`` is read twice, so pass a saved frame. A language or source may be null; nulls are
    peers of each other.
    """
    of = limits(measured, **options)
    peers = F.col("document.lang").eqNullSafe(F.col("of_lang")) & F.col("document.source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.coalesce(F.col(f"max_{m}"), F.lit(float("inf"))))
    return measured.join(of, peers, "left").withColumn("kept", ~F.col("base_failed") & within)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document, without the texts."""
    narrow = docs.select("doc_id", "text", "lang", "source")
    measured = measure(narrow).withColumn("document", F.col("document").dropFields("text"))
    return judge(saved(measured, "quality-measures")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES)


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(saved(measure(docs), "quality-measures")).where("kept").select("document.*")
