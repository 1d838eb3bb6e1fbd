"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every task sorts the digests of its own texts into a run with one entry per distinct text:
how many rows have it, and which ``doc_id`` is to stay.  Runs are numbered, and in each
round sixteen neighbours exchange their entries and merge into one run; the tree's last run
holds every text once.  A run is spread over tasks by digest, so no task ever holds a whole
one, and a text with very many copies arrives as one entry per run instead of one per copy.

Entries are one text only if their SHA-256 digests and their lengths in bytes both agree;
that is checked at every merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.tables import materialise

FAN_IN = 16
ROUNDS = 2
#: Texts with more than this share of all rows are joined apart from the rest.
LARGE_SHARE = 1000
NO_ID = -(2**63)
RUN_SCHEMA = "run long, digest binary, n_bytes long, keep_id long, group_size long"


def _merge_neighbours(keep: str):
    """Makes one entry of neighbouring entries of the same text; each partition is sorted."""
    choose = {"largest": np.maximum, "smallest": np.minimum}[keep]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            new = np.zeros(table.num_rows, bool)
            for name in ("run", "digest", "n_bytes"):
                column = table[name].combine_chunks()
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[0] = True
            firsts = np.flatnonzero(new)
            kept = table.select(["run", "digest", "n_bytes"]).take(pa.array(firsts))
            merged = pa.RecordBatch.from_arrays(
                [
                    *[c.combine_chunks() for c in kept.columns],
                    pa.array(choose.reduceat(table["keep_id"].to_numpy(), firsts)),
                    pa.array(np.add.reduceat(table["group_size"].to_numpy(), firsts)),
                ],
                schema=batch.schema,
            )
            last = merged.slice(merged.num_rows - 1)
            yield merged.slice(0, merged.num_rows - 1)
        if last:
            yield last

    return merge


def merge_runs(texts: DataFrame, keep: str) -> DataFrame:
    """One entry per distinct text of ``texts`` (``doc_id``, ``digest``, ``n_bytes``)."""
    order = ["run", "digest", "n_bytes"]
    runs = texts.select(
        F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS)).cast("long").alias("run"),
        "digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
    )
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merge_neighbours(keep), RUN_SCHEMA)
    for _ in range(ROUNDS):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .repartition("run", "digest")
            .sortWithinPartitions(*order)
            .mapInArrow(_merge_neighbours(keep), RUN_SCHEMA)
        )
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every document the one that stays of all documents with the same text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, also for
    documents without copies.  ``keep`` says whether the smallest or the largest ``doc_id``
    of a text stays.  Texts are compared as they are; a null text is empty.  A null
    ``doc_id`` is smaller than any other, and rows that share the ``doc_id`` that stays all
    stay.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = materialise(
        docs.select(
            F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        ),
        "text-digests",
    )
    groups = materialise(merge_runs(texts, keep).where("group_size > 1"), "repeated-texts")
    # Fewer than LARGE_SHARE texts can each have more than that share of all rows.
    is_large = F.col("group_size") > texts.count() / LARGE_SHARE
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    key = ["digest", "n_bytes"]
    found = texts.join(large, key).unionByName(texts.join(large, key, "left_anti").join(small, key, "left"), True)
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.nullif(keep_id, F.lit(NO_ID)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def keep_one_copy(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` whose text no other kept row has."""
    gone = exact_duplicates(docs, keep).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")
