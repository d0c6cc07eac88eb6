"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of key characters with a digit in it. The forest sees its length, how often
its characters change class, how much of it dictionary words cover, whether it looks like a path or
an address, and the words around it. It is trained on findings that people reviewed; without any,
``weak_labels`` labels the clear cases among the corpus's own findings by their names, which the forest
is then not shown. Everything runs on built-in functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.llm.quality_rules import let, words_of

MIN_LENGTH = 12
# Most findings of each label that a forest is trained on: those with the smallest hashes.
MAX_LABELLED = 10_000
_NUMBERS = ("length", "transitions", "digits", "capitals", "beyond_hex", "variety", "dictionary", "path_marks")
_WORDS = ("name", "before", "after")
# Names that credentials are assigned to, and the fixed starts of well-known key formats.
_NAMES = r"(?i)(pass(word|wd)?|secret|token|api_?key|access_?key|credential)"
_FORMATS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-|^sk_live_|^AIza[\w-]{35}$"


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, position, name, value, before, after): possible secrets with the words around them.

    ``position`` counts words from 0; ``name`` is what the value is assigned to, if anything. A word
    without spaces, such as minified JSON or an address with parameters, can hold several values.
    """
    runs = F.lit(r"([^A-Za-z0-9+/_@.-]*)([A-Za-z0-9+/_@.-]+)")
    assigns = r"^[\\\"'`]*(=>|[=:>])[\\\"'`]*$"
    clean = lambda w: F.lower(F.regexp_replace(F.coalesce(w, F.lit("")), r"[^\p{L}\p{N}_=]", ""))

    def found(words: Column) -> Column:
        marked = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i")))
        likely = F.filter(marked, lambda x: (F.length(x["word"]) >= MIN_LENGTH) & x["word"].rlike("[0-9]"))
        at = lambda i: clean(F.get(words, i))

        def rows(x: Column) -> Column:
            earlier = F.when(F.get(words, x["i"] - 1).isin("=", ":", "=>"), at(x["i"] - 2)).otherwise(F.lit(""))
            pieces = F.arrays_zip(
                F.regexp_extract_all(x["word"], runs, 1).alias("mark"), F.regexp_extract_all(x["word"], runs, 2).alias("value"))

            def row(piece: Column, k: Column, every: Column) -> Column:
                inline = F.when(piece["mark"].rlike(assigns), F.regexp_extract(F.get(every, k - 1)["value"], r"([\w-]+)$", 1))
                return F.struct(
                    x["i"].alias("position"), F.lower(F.coalesce(F.nullif(inline, F.lit("")), earlier)).alias("name"),
                    piece["value"].alias("value"), at(x["i"] - 1).alias("before"), at(x["i"] + 1).alias("after"))

            long = lambda r: (F.length(r["value"]) >= MIN_LENGTH) & r["value"].rlike("[0-9]")
            return F.filter(let(pieces, lambda every: F.transform(every, lambda p, k: row(p, k, every))), long)

        return F.flatten(F.transform(likely, rows))

    return (
        docs.select("doc_id", F.explode(let(words_of(F.coalesce("text", F.lit(""))), found)).alias("x"))
        .select("doc_id", "x.*")
    )


def described(found: DataFrame) -> DataFrame:
    """Candidates with their features; ``found`` is read several times, so pass a saved frame.

    The dictionary holds the words seen beside several candidates, and runs of letters that several
    different values share, as paths and placeholders do.
    """
    value = F.col("value")
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
    parts = found.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0)).alias("word"))
    beside = found.select(F.explode(F.array("before", "after")).alias("word")).where(F.length("word") > 2)
    shared = parts.where(F.length("word") > 3).distinct().select("word")
    dictionary = beside.unionAll(shared).groupBy("word").count().where("count > 2").select("word")
    covered = parts.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    return found.join(covered, "value", "left").select(
        *found.columns,
        F.length(value).cast("double").alias("length"),
        share(changes).alias("transitions"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("[g-zG-Z]").alias("beyond_hex"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("variety"),
        (F.coalesce("covered", F.lit(0)) / F.length(value)).alias("dictionary"),
        share("[/.@]").alias("path_marks"),
    )


def reviewed_candidates(docs: DataFrame, reviewed: DataFrame) -> DataFrame:
    """The candidates of ``docs`` that people settled, with ``label`` 1.0 for secrets and 0.0 for others.

    ``reviewed`` has ``DOC_ID``, ``FINDING`` (its text) and ``IS_SECRET``; undecided ones are left out.
    """
    settled = reviewed.where("FINDING is not null and IS_SECRET is not null").select(
        F.col("DOC_ID").alias("of_doc"), F.regexp_extract("FINDING", rf"[A-Za-z0-9+/_@.-]{{{MIN_LENGTH},}}", 0).alias("of_value"),
        F.col("IS_SECRET").cast("double").alias("label")).distinct()
    found = candidates(docs)
    return found.join(settled, (found["doc_id"] == F.col("of_doc")) & (F.col("value") == F.col("of_value"))).drop("of_doc", "of_value")


def weak_labels(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1.0 for known key formats and values assigned to a credential's name,
    0.0 for plain numbers, addresses and paths. Unclear findings are left out."""
    value = F.col("value")
    secret = value.rlike(_FORMATS) | F.col("name").rlike(_NAMES)
    other = value.rlike(r"^[0-9.+/_-]+$") | value.rlike(r"@|^[\w.-]*/|\.[a-z]{2,}$")
    return found.withColumn("label", F.when(secret, 1.0).when(other, 0.0)).where("label is not null")


def confirmed_secrets(docs: DataFrame, labelled: DataFrame | None = None, trees: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, position, name, value, probability, is_secret) per candidate.

    ``labelled`` has the columns of ``candidates`` and ``label``. If it has only one label, that label
    holds for all. Texts without candidates, null and empty ones among them, give no rows; repeated rows
    repeat their findings, and an empty table gives none. Texts are searched whole, however long.
    """
    own = candidates(docs).withColumn("label", F.lit(None).cast("double"))
    # Both sets are described together, so a word counts alike in both.
    every = own.withColumn("own", F.lit(True))
    if labelled is not None:
        every = every.unionByName(labelled.select(*own.columns).withColumn("own", F.lit(False)))
    every = saved(described(saved(every, "secret-candidates")), "secret-features")
    found = every.where("own").drop("label")
    known = weak_labels(found) if labelled is None else every.where(~F.col("own"))
    key = (F.xxhash64("value", "before", "after"), "value", "position")
    chosen = [known.where(F.col("label") == k).orderBy(*key).limit(MAX_LABELLED) for k in (0.0, 1.0)]
    sample = saved(chosen[0].unionByName(chosen[1]), "secret-labels")
    labels = [r.label for r in sample.select("label").distinct().collect()]
    columns = ("doc_id", "position", "name", "value")
    if len(labels) < 2:
        scored = found.select(*columns, F.lit(labels[0] if labels else 0.0).alias("probability"))
    else:
        # What set a weak label must not be learned from.
        words = _WORDS if labelled is not None else ("after",)
        hasher = FeatureHasher(inputCols=[*_NUMBERS, *words], outputCol="features", numFeatures=512)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=8, featureSubsetStrategy="0.3", seed=seed)
        model = forest.fit(hasher.transform(sample))
        scored = model.transform(hasher.transform(found)).select(
            *columns, vector_to_array("probability")[1].alias("probability"))
    return scored.withColumn("is_secret", F.col("probability") >= 0.5)
