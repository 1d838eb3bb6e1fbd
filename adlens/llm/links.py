"""Groups of similar items from shared keys, with a number of comparisons in proportion to the items.

Every item has a list of keys, and similar items are likely to share some.  Items are
brought together by key in one shuffle.  Where up to five items share a key, all their
pairs are compared.  In a more crowded key, each is compared with the first one and the
one before it.  That puts most of its similar items into one group.  Then every two items
that share a key and are still in different groups are compared as well, so no similar
pair with a common key stays apart.  For this, crowded keys are cut into blocks of items, and
every two blocks are one small piece of work, which rules out most pairs at once by
what little it knows of each item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.sources.tables import ScratchTables, materialise

BEFORE = 3
BLOCK_ITEMS = 2048
CHUNK_PAIRS = 1 << 18
MATES_SCHEMA = "bucket long, id long, place long, mates array<long>"


def _mates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item but a bucket's first: its place there, and the items to compare it with.

    Rows come sorted by bucket.  What a bucket had before a batch is carried over: its
    last items, its first one and how many there were.
    """
    tail = np.zeros((2, 0), np.int64)
    hub, seen = 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = np.concatenate([tail[0], batch["bucket"].to_numpy(zero_copy_only=False)])
        item = np.concatenate([tail[1], batch["id"].to_numpy(zero_copy_only=False)])
        carried = tail.shape[1]
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        run = np.cumsum(np.append(True, bucket[1:] != bucket[:-1])) - 1
        place = np.arange(len(item)) - starts[run]
        first = item[starts][run]
        if carried:
            goes_on = run == 0
            place[goes_on] += seen - carried
            first[goes_on] = hub
        rows = np.arange(carried, len(item))
        rows = rows[place[rows] > 0]
        near = np.stack([item[np.maximum(rows - k, 0)] for k in range(1, BEFORE + 1)] + [first[rows]], axis=1)
        crowded = place[rows] > BEFORE + 1
        wanted = np.stack([(place[rows] >= k) & ~(crowded & (1 < k <= BEFORE)) for k in range(1, BEFORE + 2)], axis=1)
        yield pa.record_batch(
            [
                pa.array(bucket[rows]), pa.array(item[rows]), pa.array(place[rows]),
                pa.ListArray.from_arrays(np.append(0, np.cumsum(wanted.sum(axis=1))).astype(np.int32), near[wanted]),
            ],
            ["bucket", "id", "place", "mates"],
        )
        hub, seen = int(first[-1]), int(place[-1]) + 1
        last = max(int(starts[-1]), len(item) - BEFORE)
        tail = np.stack([bucket[last:], item[last:]])


def _meet(members: DataFrame) -> DataFrame:
    return members.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(_mates, MATES_SCHEMA)


def _pairs(mates: DataFrame) -> DataFrame:
    each = mates.select("id", F.explode("mates").alias("mate")).where("id != mate")
    return each.select(F.least("id", "mate").alias("a"), F.greatest("id", "mate").alias("b")).distinct()


def _groups(pairs: DataFrame) -> DataFrame:
    return connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _joined(groups: DataFrame, pairs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """The groups after ``pairs`` have joined some of them, and items that had none."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).select("id", F.col("id").alias("component"))
    labels = scratch.write(groups.unionByName(ends).groupBy("id").agg(F.min("component").alias("component")), "labels")
    for side in ("a", "b"):
        pairs = pairs.join(labels.select(F.col("id").alias(side), F.col("component").alias(f"{side}_group")), side)
    joined = _groups(pairs.select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    return labels.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component", "left").select(
        "id", F.coalesce("whole", "component").alias("component")
    )


def _kept_apart(mates: DataFrame, groups: DataFrame) -> DataFrame:
    """Buckets with more items than are all compared, and with items of several groups: ``bucket``, ``id`` and ``component``."""
    crowded = mates.groupBy("bucket").agg(F.max("place").alias("last")).where(F.col("last") > BEFORE + 1).select("bucket")
    items = (
        mates.join(crowded, "bucket").select("bucket", F.explode(F.array("id", F.element_at("mates", -1))).alias("id")).distinct()
        .join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    )
    mixed = items.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return items.join(mixed.select("bucket"), "bucket").select("bucket", "id", "component")


def _cells(apart: DataFrame) -> DataFrame:
    """Deals the items of each bucket into blocks, and repeats each item for every two blocks that include its own."""
    blocks = apart.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ITEMS).alias("n_blocks"))
    dealt = apart.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other")
    return dealt.select("*", other).select(
        F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        F.when(F.col("other") != F.col("block"), F.col("block")).otherwise(-1).alias("side"),
        "bucket", "id", "component", "keys",
    )


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, sorted by cell as they come, in batches that end where a cell ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch["cell"].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(cells, cells[-1]))
        if held and (last or held[-1]["cell"][-1].as_py() != cells[0]):
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield batch.slice(0, last)
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def _in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` has a key (not zero) that is also in that row of ``b``."""
    common = np.zeros(len(a), bool)
    for keys in a.T:
        common |= ((keys[:, None] == b) & (keys != 0)[:, None]).any(axis=1)
    return common


def _key_rows(lists: pa.Array) -> np.ndarray:
    """One row of keys per item, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), int(sizes.max())), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _pairs_between_groups(may_match: Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]):
    """All pairs of a cell's items that are in different groups and may be similar.

    ``keys`` are those whose items are compared here; two items that share several are
    compared for the smallest.
    """

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_cells(batches):
            cell, side, item, group = (batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "side", "id", "component"))
            smaller = _key_rows(batch["keys"])
            smaller[smaller >= batch["bucket"].to_numpy()[:, None]] = 0
            has_smaller = smaller.any(axis=1)
            check = may_match(batch)
            after = np.searchsorted(cell, cell, "right") - np.arange(len(cell)) - 1
            ends = np.cumsum(after)
            start = 0
            while start < len(cell):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_PAIRS, "right")))
                n = after[start:stop]
                a = np.repeat(np.arange(start, stop), n)
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
                apart = (group[a] != group[b]) & ((side[a] != side[b]) | (side[a] < 0))
                a, b = a[apart], b[apart]
                several = np.flatnonzero(has_smaller[a] & has_smaller[b])
                elsewhere = several[_in_common(smaller[a[several]], smaller[b[several]])]
                a, b = np.delete(a, elsewhere), np.delete(b, elsewhere)
                similar = check(a, b)
                a, b = item[a[similar]], item[b[similar]]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
                start = stop

    return pair_up


def group_similar(
    items: DataFrame,
    verify: Callable[[DataFrame, ScratchTables], DataFrame],
    describe: Callable[[DataFrame, ScratchTables], DataFrame],
    may_match: Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]],
    is_exact: bool = False,
) -> DataFrame:
    """Connected groups of items that share a key and pass ``verify``: no pair of them is missed.

    ``items`` has ``id`` and ``keys`` (an array of longs).  ``verify`` takes distinct pairs
    (``a``, ``b``) and a place for its own intermediate tables, and returns the pairs that
    are similar.  ``describe`` adds columns to a table of distinct ``id``.  ``may_match`` takes
    a batch of items with these columns and their ``component`` so far, and returns a function
    that says which pairs of its rows may be similar; it may leave out pairs whose groups
    other pairs have joined.  If it ``is_exact``, what it lets through is similar and needs no
    ``verify``.  Returns ``id`` and ``component`` (the group's smallest id) for
    every item with a link.
    """
    with ScratchTables(items.sparkSession, "links") as scratch:
        mates = scratch.write(_meet(items.select("id", F.explode("keys").alias("bucket"))), "mates")
        with ScratchTables(items.sparkSession, "compared") as compared:
            linked = scratch.write(verify(compared.write(_pairs(mates), "pairs"), compared), "linked")
        groups = _groups(linked)
        apart = scratch.write(_kept_apart(mates, groups), "apart")
        if apart.isEmpty():
            return groups
        keys = scratch.write(apart.groupBy("id").agg(F.collect_set("bucket").alias("keys")), "keys-apart")
        described = scratch.write(describe(keys.select("id"), scratch), "described")
        cells = _cells(apart.join(keys, "id")).join(described, "id").repartition("cell").sortWithinPartitions("cell")
        pairs = cells.mapInArrow(_pairs_between_groups(may_match), "a long, b long").distinct()
        more = scratch.write(pairs, "further-pairs")
        if not is_exact:
            more = scratch.write(verify(more, scratch), "further-linked")
        return groups if more.isEmpty() else materialise(_joined(groups, more, scratch), "groups")
