"""What each of several document filters removes, in every order in which they can be applied.

Filters overlap: a document that one of them removes may fail others too, so what a
filter costs depends on what runs before it.  Each document is reduced to the set of
filters that it fails, and the documents of a part (a source) to one count per set.  A
walk in Gray-code order then visits every subset of the filters, switching one on or off
at a time, and stores how many documents each subset leaves.  Every step of every order is
the difference of two such states, so no order is ever run over the documents.

The filters: A too few words, B too few different words, C too many capital letters,
D holds a symbol of markup or code, E repeats a text with a smaller ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.tables import materialise

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
#: One report has 600 rows per part; a task holds those of this many parts at once.
PARTS_AT_ONCE = 500

STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per document its ``part`` (the source), a digest of its text and the filters A to D that it fails, as bits."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    measured = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).select("doc_id", "part", "text", words.alias("words"))
    n_words = F.size("words")
    fails = [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * n_words,
        100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return measured.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask`` of failed filters: ``n``, and of these the ``good`` and ``toxic`` ones.

    A text's first document (the smallest ``doc_id``) is the one that does not fail E.
    Copies are counted per text and mask before they are shuffled, so a text with very many
    copies costs no more than a row per task.
    """
    known = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    marked = failed_filters(docs).join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    what = ["part", "mask", "good", "toxic"]
    texts = materialise(
        marked.groupBy("digest", *what).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")), "text-failures"
    )
    firsts = texts.groupBy("digest").agg(F.min(F.struct("doc_id", *what)).alias("first")).select("first.*", F.lit(1).alias("n"))
    every = texts.select(*what, "n").withColumn("mask", F.col("mask") + REPEATED)
    repeats = firsts.withColumns({"mask": F.col("mask") + REPEATED, "n": -F.col("n")})
    return (
        every.unionByName(firsts.drop("doc_id")).unionByName(repeats.drop("doc_id")).groupBy("part", "mask")
        .agg(*[F.sum(c).cast("long").alias(name) for name, c in (
            ("n", F.col("n")), ("good", F.col("n") * F.col("good")), ("toxic", F.col("n") * F.col("toxic"))
        )])
    )


def surviving(cells: np.ndarray) -> np.ndarray:
    """What every subset of the filters leaves of ``cells``, whose first axis is the mask of failed filters.

    One filter is switched at a time.  Each cell counts how many of the filters that are on
    it fails; only cells whose counter leaves or reaches zero change the running total.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), int)
    left, on = cells.sum(axis=0), 0
    states = np.empty_like(cells)
    states[0] = left
    for turn in range(1, len(cells)):
        switched = turn & -turn
        hit = (masks & switched) > 0
        if on & switched:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(axis=0)
        else:
            left = left - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        on ^= switched
        states[on] = left
    return states


def _order_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k = len(FILTERS)
    orders = np.array(list(permutations(range(k))))
    names = np.array(["".join(FILTERS[i] for i in order) for order in orders])
    bits = 1 << orders
    after = np.cumsum(bits, axis=1)
    before = after - bits
    everything = (1 << k) - 1
    for whole in batches:
        for start in range(0, whole.num_rows, PARTS_AT_ONCE):
            batch = whole.slice(start, PARTS_AT_ONCE)
            counts = np.zeros((1 << k, 3, batch.num_rows), np.int64)
            for i, cells in enumerate(batch["cells"].to_pylist()):
                for c in cells:
                    counts[c["mask"], :, i] = c["n"], c["good"], c["toxic"]
            states = surviving(counts)
            lost = states[before] - states[after]
            removed = lost[:, :, 0]
            per_filter = np.zeros((k, batch.num_rows), np.int64)
            np.add.at(per_filter, orders, removed)
            n = states[:, 0]
            columns = [
                n[after], removed, n[0] - n[bits] - removed, n[everything - bits] - n[everything],
                lost[:, :, 1], lost[:, :, 2], per_filter[orders],
            ]
            rows = batch.num_rows * orders.size
            yield pa.record_batch(
                [
                    batch["part"].take(pa.array(np.tile(np.arange(batch.num_rows), orders.size))),
                    pa.array(np.repeat(names, k * batch.num_rows)),
                    pa.array(np.tile(np.repeat(np.arange(1, k + 1, dtype=np.int32), batch.num_rows), len(orders))),
                    *[pa.array(c.reshape(rows)) for c in columns],
                ],
                [f.split()[0] for f in STEP_SCHEMA.split(", ")],
            )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of all 120 orders, per source.

    One row per ``part`` (the source, null read as empty), ``filter_order`` and ``step``
    (from 1): documents ``kept`` after it and ``removed`` by it, ``redundant`` ones that fail
    its filter but were gone, ``unique_fails`` that fail no other filter, the labelled good
    and toxic documents that it removes, and ``shapley``, what its filter removes summed
    over all orders.

    A null text is empty: it fails A only, and E if another empty text comes before it.  A
    null ``doc_id`` comes before all others; of rows that share a text's smallest
    ``doc_id``, one does not fail E.  Repeated label rows count once.  No documents give no
    rows, and columns that the audit does not name are ignored.
    """
    cells = failure_cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return cells.mapInArrow(_order_steps, STEP_SCHEMA)
