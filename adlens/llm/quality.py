"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a few counts, and from them four ratios (symbols per word,
share of repeated lines, share of repeated words, characters per word).  A
ladder of levels tightens the four cutoffs together.  Per stratum (a language,
by default) labelled good documents show how many a level would reject
falsely; an exact binomial test certifies a level when the false rejection rate
is shown to be below ``max_false_rejection``.  Levels are tested from lenient to
strict and testing stops at the first one that fails, which needs no further
correction; across strata the error probability is divided by their number.
With probability ``1 - error`` every stratum therefore keeps its promise.  Among
the certified levels the one that catches most labelled bad documents is used,
the most lenient of equals.  A stratum with too few labels certifies nothing
and rejects nothing beyond the base rule.

All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adlens.sources.tables import materialise


WORD_BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Cutoffs by level, lenient to strict: a document is rejected at a level when
#: any of its ratios lies above that level's cutoff.
LADDER = {
    "symbol_ratio": (1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05, 0.03),
    "dup_line_ratio": (0.9, 0.8, 0.7, 0.6, 0.55, 0.5, 0.45, 0.4, 0.35, 0.3),
    "repeat_ratio": (0.5, 0.45, 0.4, 0.35, 0.32, 0.29, 0.26, 0.23, 0.2, 0.17),
    "word_length": (14.0, 12.0, 11.0, 10.0, 9.5, 9.0, 8.5, 8.0, 7.6, 7.3),
}


def measure_texts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the ``stratum`` column and the counts of every whole text; a null text has no words.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters of
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to
    an earlier line, ``n_repeat_words`` the words inside three-word windows that
    occur twice or more in the text.

    Repeated windows are found by sorting one long per window: the window's
    hash with its position in the low bits.  Equal windows become neighbours, in
    n log n time for any text.
    """
    words = docs.select(
        "doc_id", stratum, F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("words", F.array_remove(F.split("text", WORD_BREAKS), "")).withColumn(
        "bits", F.length(F.bin(F.size("words")))
    )
    keyed = words.select(
        "doc_id",
        stratum,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        "bits",
        F.expr(
            """sort_array(if(size(words) < 3, cast(array() as array<bigint>),
                 transform(sequence(0, greatest(size(words) - 3, 0)), i ->
                   shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), bits) | i)))"""
        ).alias("windows"),
    )
    repeats = keyed.withColumn(
        "repeats",
        F.expr(
            """filter(transform(windows, (x, k) ->
                 if(coalesce(shiftright(get(windows, k - 1), bits) = shiftright(x, bits), false)
                    or coalesce(shiftright(get(windows, k + 1), bits) = shiftright(x, bits), false),
                    x & (shiftleft(1L, bits) - 1), -1L)), p -> p >= 0)"""
        ),
    )
    return repeats.select(
        "doc_id",
        stratum,
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(
            F.array_distinct(F.flatten(F.transform("repeats", lambda p: F.array(p, p + 1, p + 2))))
        ).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or more than half of the words inside repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def first_rejecting_level() -> Column:
    """The most lenient ladder level (from 1) that rejects a document; one past the last if none does."""
    ratios = {
        "symbol_ratio": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_ratio": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }
    passed = [sum((ratios[rule] <= cut).cast("int") for cut in cuts) for rule, cuts in LADDER.items()]
    return F.least(*passed) + 1


def _log_factorial(x: Column) -> Column:
    """ln(x!) by Stirling's series at x + 8, stepped back by the eight factors."""
    z = x + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum(F.log(x + float(i)) for i in range(1, 9))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), exact to double precision below the mean, 1 from the mean on.

    The largest term comes from log factorials; the smaller ones follow by their
    exact ratios.  Terms more than 40 standard deviations down are below the
    precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    terms = F.when(
        k >= 1, F.sequence(k.cast("long"), F.greatest(F.lit(1.0), k - 40 * F.sqrt(n * rate) - 40).cast("long"), F.lit(-1).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * i / (n - i + 1) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    return F.when(k >= n * rate, 1.0).otherwise(top * F.aggregate(terms, start, add)["total"])


def certified_levels(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.01, error: float = 0.05
) -> DataFrame:
    """Per stratum the ladder level to use (``stratum``, ``level``); strata that certify none are absent.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    A document counts once per label row.
    """
    strictest = len(next(iter(LADDER.values())))
    seen = (
        measured.where(~base_failed())
        .select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), first_rejecting_level().alias("first"))
        .join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
        .groupBy("stratum", "first")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )

    def rejected_at_level(side: str) -> Column:
        counted = F.filter("counts", lambda c: c["first"] <= F.col("level"))
        return F.aggregate(counted, F.lit(0).cast("long"), lambda total, c: total + c[side])

    levels = seen.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.collect_list(F.struct("first", "good", "bad")).alias("counts")
    ).withColumn("n_strata", F.count("*").over(Window.partitionBy()))
    rejected = levels.select(
        "stratum", "n_good", "n_strata", "counts", F.explode(F.sequence(F.lit(1), F.lit(strictest))).alias("level")
    ).select(
        "stratum", "n_good", "n_strata", "level",
        *(rejected_at_level(side).alias(side) for side in ("good", "bad")),
    )
    tested = rejected.withColumn(
        "passes", binomial_tail(F.col("good"), F.col("n_good"), max_false_rejection) <= error / F.col("n_strata")
    )
    in_order = Window.partitionBy("stratum").orderBy("level")
    certified = tested.withColumn("certified", F.min("passes").over(in_order)).where("certified")
    return certified.groupBy("stratum").agg(F.max_by("level", F.struct("bad", -F.col("level"))).alias("level"))


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.01, error: float = 0.05
) -> DataFrame:
    """Counts and verdict per document: ``base_failed``, and ``kept`` (the certified rules' verdict too).

    ``docs`` needs ``doc_id``, ``text`` and the column that ``stratum`` names; other columns
    are ignored.  Null and empty texts fail the base rule.  Repeated rows are judged
    each by itself, alike.  No labels: the base rule alone decides.
    """
    measured = materialise(measure_texts(docs, stratum), "text-measures")
    levels = materialise(certified_levels(measured, labels, stratum, max_false_rejection, error), "quality-levels")
    verdict = F.coalesce(first_rejecting_level() > F.col("level"), F.lit(True))
    return (
        measured.withColumn("stratum", F.coalesce(stratum, F.lit("")))
        .join(levels, "stratum", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            base_failed().alias("base_failed"), (~base_failed() & verdict).alias("kept"),
        )
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, unchanged."""
    verdicts = judge_quality(docs, labels)
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
