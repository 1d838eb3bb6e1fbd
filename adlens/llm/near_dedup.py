"""Near-duplicate documents by weighted Jaccard similarity, with BagMinHash signatures.

A document is the multiset of its five-word shingles.  Each shingle runs a
Poisson process over time and weight: its points carry a time, a weight position
and one of the signature's registers, all drawn from hashes of the shingle.  A
document sees the points below the shingle's count, and each register keeps the
earliest time it sees, so two documents agree in a register with a probability
equal to their weighted Jaccard similarity.  The weight axis is cut into blocks
(0 to 1, 1 to 2, 2 to 4, 4 to 8, ...), each with a process of its own, and a
process stops once its next point is later than every register: most shingles
cost one or two points.

Registers are banded (25 bands of 5: similar pairs at 0.8 meet in a band with a
probability above 0.9999), and documents that meet are compared by the exact
overlap of their multisets.  Exact copies are one document from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.hashing import mix, shingle_hashes, text_bytes, text_slices, word_hashes
from adlens.llm.links import group_similar
from adlens.sources.tables import ScratchTables, materialise

BANDS = 25
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
STEP = np.uint64(0xD1342543DE82EF95)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _weighted(shingles: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row, their rows and counts."""
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    _, at, counts = np.unique(mix(shingles ^ mix(row.astype(np.uint64))), return_index=True, return_counts=True)
    return shingles[at], row[at], counts


def bag_min_hash(shingles: np.ndarray, firsts: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """One signature of ``registers`` times per row of weighted shingles; infinite for a row without any."""
    element, row, weight = _weighted(shingles, firsts)
    n_rows = len(firsts) - 1
    times = np.full(n_rows * registers, np.inf)
    low, size, processes = 0, 1, []
    while len(element):
        processes.append((mix(element + np.uint64(low * int(STEP) % 2**64)), row, weight, np.full(len(row), low), np.full(len(row), size)))
        low, size = low + size, max(1, low + size)
        more = weight > low
        element, row, weight = element[more], row[more], weight[more]
    if not processes:
        return times.reshape(n_rows, registers)
    key, row, weight, low, size = (np.concatenate(x) for x in zip(*processes))
    now = np.zeros(len(key))
    latest = np.full(n_rows, np.inf)
    while len(key):
        key = mix(key + STEP)
        now = now - np.log(_uniform(key)) / (size * registers)
        drawn = mix(key ^ STEP)
        register = (drawn % np.uint64(registers)).astype(np.int64)
        seen = now < latest[row]
        if size.max() > 1:
            inside = low + np.floor(_uniform(mix(drawn)) * size) < weight
        else:
            inside = True
        hit = seen & inside
        np.minimum.at(times, row[hit] * registers + register[hit], now[hit])
        busy = np.flatnonzero(np.bincount(row[hit], minlength=n_rows))
        latest[busy] = times.reshape(n_rows, registers)[busy].max(axis=1)
        on = now < latest[row]
        key, row, weight, low, size, now = (x[on] for x in (key, row, weight, low, size, now))
    return times.reshape(n_rows, registers)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words, _, rows = word_hashes(*text_bytes(batch["text"]))
        times = bag_min_hash(*shingle_hashes(words, rows))
        cells = mix(times.view(np.uint64)).reshape(len(times), BANDS, BAND_REGISTERS)
        keys = np.arange(BANDS, dtype=np.uint64)[None, :] * STEP
        for j in range(BAND_REGISTERS):
            keys = mix(keys + cells[:, :, j])
        ends = np.arange(len(times) + 1, dtype=np.int32) * BANDS
        some = pa.array(np.diff(rows) > 0)
        yield pa.record_batch(
            [batch["doc_id"], batch["text_key"], some, pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))],
            ["doc_id", "text_key", "has_words", "bands"],
        )


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    (u, n), (v, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(u, v, assume_unique=True, return_indices=True)
    common = int(np.minimum(n[i], m[j]).sum())
    return common / max(1, len(a) + len(b) - common)


def _similar_pairs(threshold: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "a_text"):
            sides = []
            for name in ("a_text", "b_text"):
                words, _, rows = word_hashes(*text_bytes(batch[name]))
                sides.append(shingle_hashes(words, rows))
            (x, i), (y, j) = sides
            similar = [
                _overlap(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]]) >= threshold for k in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return check


def _short_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as 32-bit hashes, where a repeated shingle gets another hash each time."""
    for batch in text_slices(batches, "text"):
        shingles, firsts = shingle_hashes(*word_hashes(*text_bytes(batch["text"]))[::2])
        row = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        time = np.arange(len(row)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        short = (mix(shingles + time.astype(np.uint64) * STEP) >> np.uint64(32)).astype(np.uint32)
        yield pa.record_batch(
            [batch["id"], pa.ListArray.from_arrays(firsts.astype(np.int32), short.view(np.int32))], ["id", "shingles"]
        )


def _shingles_allow(threshold: float):
    """Rules out pairs with too few short hashes in common; these can only make two texts look more alike."""

    def prepare(docs: pa.RecordBatch):
        lists = docs["shingles"]
        firsts = np.append(0, np.cumsum(lists.value_lengths().to_numpy())).astype(np.int64)
        sizes = np.diff(firsts)
        values, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        marked = np.zeros(len(values), bool)

        def check(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            alike = np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b]) - 1e-6
            rows = np.flatnonzero(alike)
            for some in np.split(rows, np.flatnonzero(np.diff(a[rows])) + 1) if len(rows) else []:
                own, others = a[some[0]], b[some]
                mine = codes[firsts[own] : firsts[own + 1]]
                marked[mine] = True
                common = np.array([np.count_nonzero(marked[codes[firsts[i] : firsts[i + 1]]]) for i in others])
                marked[mine] = False
                alike[some] = common >= threshold * (sizes[own] + sizes[others] - common) - 1e-6
            return alike

        return check

    return prepare


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``group_id`` (the smallest ``doc_id`` of its group) for every document.

    Groups are connected by pairs with a weighted Jaccard similarity of at least
    ``threshold``, or equal texts.  A null or blank text is alone in its group, a
    text of one to four words matches only the same words.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    keyed = texts.withColumn("text_key", F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))))
    signed = materialise(
        keyed.mapInArrow(_band_keys, "doc_id long, text_key binary, has_words boolean, bands array<long>"), "signatures"
    )
    worded = signed.where("has_words")
    distinct = materialise(worded.groupBy("text_key").agg(F.min("doc_id").alias("first_id")), "distinct-texts")
    first = worded.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    items = materialise(first.select(F.col("doc_id").alias("id"), F.col("bands").alias("keys")), "banded-texts")

    def verify(pairs: DataFrame, scratch: ScratchTables) -> DataFrame:
        wanted = scratch.write(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
        found = scratch.write(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
        for side in ("a", "b"):
            pairs = pairs.join(found.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
        return pairs.select("a", "b", "a_text", "b_text").mapInArrow(_similar_pairs(threshold), "a long, b long")

    def describe(ids: DataFrame, scratch: ScratchTables) -> DataFrame:
        found = texts.join(ids, F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
        return found.select("id", "text").mapInArrow(_short_shingles, "id long, shingles array<int>")

    groups = group_similar(items, verify, describe, _shingles_allow(threshold))
    return (
        signed.select("doc_id", F.when(F.col("has_words"), F.col("text_key")).alias("text_key"))
        .join(distinct, "text_key", "left")
        .join(groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
        .select("doc_id", F.coalesce("component", "first_id", "doc_id").alias("group_id"))
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller ``doc_id`` in their group."""
    groups = near_duplicates(docs, threshold)
    copies = materialise(groups.where("doc_id != group_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti")
