"""Removes passages of 50 bytes or more that an earlier document already has, by sorting suffixes.

Sorting every suffix of a corpus would shuffle a row per byte.  Suffixes are
therefore first narrowed down by anchors: in every 50-byte window the 20-byte
string with the smallest hash.  Equal windows have equal anchors, so a passage
can only repeat around anchors that occur in two documents.  Only the windows with
those are shuffled, each once, by its anchor and as part of a block of neighbours.

There the suffixes that begin these windows are sorted deep-shallow,
truncated to 50 bytes: a multikey sort on eight-byte characters to a shallow depth
of 16 bytes, then a blind trie for each group that still ties and is not one
repeated string.  Equal neighbours are equal windows, and every one that also
starts in a document with a smaller id is removed.

An anchor with very many different surroundings is not sorted in one place: its
50-byte windows are dealt out by their own hash, so equal ones still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.hashing import text_slices
from adlens.sources.tables import materialise

LENGTH = 50
ANCHOR = 20
REACH = LENGTH - ANCHOR
SHALLOW = 16
CHUNK_BLOCKS = 4000
CROWDED_BLOCKS = 40_000


def _sliding(x: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x, span = best(x[:-span], x[span:]), 2 * span
    return best(x[: len(x) - (width - span)], x[width - span :]) if span < width else x


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of neighbouring windows with one anchor: first window, window after the last, and the anchor's hash.

    Every 50-byte window is in one block; texts under 50 bytes have none.
    """
    n = len(data) - ANCHOR + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    hashes = np.zeros(n, np.uint64)
    for at in (0, 8, ANCHOR - 8):
        hashes = (hashes ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    least = _sliding(hashes, REACH + 1, np.minimum)
    passed = hashes[: len(least) - 1] == least[:-1]  # the next window begins after this anchor
    starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | passed]))
    return starts, np.append(starts[1:], len(least)), least[starts]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found = [np.unique(anchors((text or "").encode())[2]) for text in batch["text"].to_pylist()]
        doc = np.repeat(np.arange(len(found)), [len(h) for h in found])
        yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), batch["doc_id"].take(pa.array(doc))], ["anchor", "doc_id"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ordered by anchor and document, those whose anchor occurs in two documents."""
    held: list[np.ndarray] = []  # rows of the last anchor while only one document has it
    key = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in range(2)])
        if key is not None:
            rows = np.concatenate([*held, rows], axis=1)
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        ends = np.append(starts[1:], rows.shape[1])
        firsts = rows[1, starts].copy()
        if key is not None and rows[0, 0] == key:
            firsts[0] = first
        shared = firsts != rows[1, ends - 1]
        last = slice(starts[-1], None)
        key, first = rows[0, -1], firsts[-1]
        held = [rows[:, last] if not shared[-1] else rows[:, :0]]
        picked = rows[:, np.repeat(shared, ends - starts)]
        if picked.shape[1]:
            yield pa.record_batch([pa.array(picked[0]), pa.array(picked[1])], ["anchor", "doc_id"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each block of windows with a shared anchor."""
    for batch in text_slices(batches, "text", 1 << 20):
        rows = []
        for doc, text, shared in zip(*(batch[c].to_pylist() for c in ("doc_id", "text")), batch["anchors"]):
            data = text.encode()
            starts, ends, hashes = anchors(data)
            keys = hashes.view(np.int64)
            picked = np.isin(keys, shared.values.to_numpy())
            for key, start, end in zip(keys[picked].tolist(), starts[picked].tolist(), ends[picked].tolist()):
                rows.append((key, doc, start, data[start : end - 1 + LENGTH]))
        yield pa.record_batch(
            [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
            ["anchor", "doc_id", "start", "block"],
        )


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Order of equally long strings: the trie looks only at the bytes where strings part."""
    root = None  # a leaf is a list of equal strings' numbers, a node is [place, {byte: child}]
    for i, s in enumerate(strings):
        if root is None:
            root = [i]
            continue
        node = root
        while isinstance(node, tuple):
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[0]]
        if other == s:
            node.append(i)
            continue
        place = next(k for k, (a, b) in enumerate(zip(s, other)) if a != b)
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < place:
            parent, node = node, node[1][s[node[0]]]
        if isinstance(node, tuple) and node[0] == place:
            node[1][s[place]] = [i]
            continue
        split = (place, {s[place]: [i], other[place]: node})
        if parent is None:
            root = split
        else:
            parent[1][s[parent[0]]] = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        elif node:
            order += node
    return order


def deep_shallow_order(suffixes: np.ndarray) -> np.ndarray:
    """Order of the rows of a matrix of bytes (50 each)."""
    characters = np.ascontiguousarray(suffixes[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort(characters.T[::-1])
    ranked = characters[order]
    starts = np.flatnonzero(np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)]))
    deep = suffixes[order]
    differs = np.concatenate([[False], (deep[1:] != deep[:-1]).any(axis=1)])
    differs[starts] = False
    mixed = np.add.reduceat(differs, starts) > 0
    ends = np.append(starts[1:], len(order))
    for a, b in zip(starts[mixed], ends[mixed]):
        order[a:b] = order[a:b][blind_trie_order([row.tobytes() for row in deep[a:b]])]
    return order


def _repeats(docs: np.ndarray, starts: np.ndarray, blocks: list[bytes]) -> pa.RecordBatch:
    """Ranges of the blocks' documents covered by windows that a smaller document has."""
    n = np.array([len(b) - LENGTH + 1 for b in blocks])
    sizes = n + LENGTH - 1
    data = np.frombuffer(b"".join(blocks), np.uint8)
    block = np.repeat(np.arange(len(blocks)), n)
    within = np.arange(len(block)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(sizes) - sizes)[block] + within
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]
    order = deep_shallow_order(suffixes)
    ranked = suffixes[order]
    runs = np.flatnonzero(np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)]))
    owner = docs[block][order]
    least = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(order))))
    repeated = np.zeros(len(order), bool)
    repeated[order] = owner > least
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], ["doc_id", "start", "end"])
    first = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(block[hit]) != 0)])
    last = np.append(first[1:], True)
    places = starts[block[hit]] + within[hit]
    return pa.record_batch(
        [pa.array(docs[block[hit[first]]]), pa.array(places[first].astype(np.int32)), pa.array((places[last] + LENGTH).astype(np.int32))],
        ["doc_id", "start", "end"],
    )


def _repeated_ranges(crowded_blocks: int):
    """Repeated ranges of blocks that come ordered by anchor, block and document.

    A block that a smaller document has too is repeated throughout.  Only the
    smallest document's is left for sorting, so a passage with many copies costs
    one block.  Whole anchors are sorted together, some thousand blocks at a time.
    The blocks of an anchor with ``crowded_blocks`` different ones or more are handed
    on as they are, in ``block``, which is null for ranges.
    """
    chunk = min(CHUNK_BLOCKS, crowded_blocks)

    def solve(table: pa.Table) -> pa.RecordBatch:
        return ranges(*_repeats(table["doc_id"].to_numpy(), table["start"].to_numpy().astype(np.int64), table["block"].to_pylist()).columns)

    def ranges(docs: pa.Array, starts: pa.Array, ends: pa.Array, blocks: pa.Array | None = None) -> pa.RecordBatch:
        blocks = pa.nulls(len(docs), pa.binary()) if blocks is None else blocks
        return pa.record_batch([docs, starts, ends, blocks], ["doc_id", "start", "end", "block"])

    def hand_on(part: pa.RecordBatch) -> pa.RecordBatch:
        return ranges(part["doc_id"], part["start"], pc.add(part["start"], pc.binary_length(part["block"])), part["block"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0
        crowded = None  # the anchor whose blocks are handed on
        last = (None, None, 0)  # anchor, block and smallest document of the row before
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                part = batch.slice(at, chunk)
                keys, docs, blocks = part["anchor"].to_numpy(), part["doc_id"].to_numpy(), part["block"]
                new = np.ones(len(keys), bool)
                new[0] = (keys[0], blocks[0].as_py()) != last[:2]
                same = pc.equal(blocks.slice(1), blocks.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
                new[1:] = (keys[1:] != keys[:-1]) | ~same.astype(bool)
                first = np.concatenate([[last[2]], docs[new]])[np.cumsum(new)]
                last = (keys[-1], blocks[-1].as_py(), first[-1])
                copied = pa.array(docs > first)
                whole = part.filter(copied)
                yield ranges(whole["doc_id"], whole["start"], pc.add(whole["start"], pc.binary_length(whole["block"])))
                part = part.filter(pc.invert(copied))
                if crowded is not None:
                    more = int(np.searchsorted(part["anchor"].to_numpy(), crowded, "right"))
                    yield hand_on(part.slice(0, more))
                    part = part.slice(more)
                    if part.num_rows:
                        crowded = None
                held.append(part)
                count += part.num_rows
                if count < chunk:
                    continue
                table = pa.Table.from_batches(held)
                keys = table["anchor"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
                if cut:
                    yield solve(table.slice(0, cut))
                    held, count = table.slice(cut).to_batches(), table.num_rows - cut
                if count >= crowded_blocks:
                    crowded = keys[-1]
                    yield from map(hand_on, held)
                    held, count = [], 0
        if count:
            yield solve(pa.Table.from_batches(held))

    return find


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        rows = []
        for row in batch.to_pylist():
            data, spans = (row["text"] or "").encode(), []
            ranges = [(0, len(data))] if row["is_copy"] and len(data) >= LENGTH else [(r["start"], r["end"]) for r in row["ranges"] or ()]
            for start, end in sorted(ranges):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            kept, at = hashlib.sha256(), 0
            for start, end in spans:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append({
                "doc_id": row["doc_id"], "n_bytes": len(data), "n_removed": sum(e - s for s, e in spans), "n_spans": len(spans),
                "kept_sha256": kept.hexdigest(), "spans": [{"start": s, "end": e} for s, e in spans],
            })
        yield pa.RecordBatch.from_pylist(rows, RESULT_ARROW)


RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: int, end: int>>"
)
RESULT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
    ("kept_sha256", pa.string()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def remove_repeated_passages(docs: DataFrame, crowded_blocks: int = CROWDED_BLOCKS) -> DataFrame:
    """Per document the byte ranges to remove (``spans``) and a digest of what is left.

    A byte goes if some 50-byte string over it also starts in a document with a
    smaller ``doc_id``.  Strings are judged on the whole input texts as UTF-8 and
    never cross documents; a null text is empty.  Texts equal to that of a smaller
    document are removed whole, if they have 50 bytes, without sorting them.
    No task sorts more than about ``crowded_blocks`` places around one anchor.
    """
    texts = docs.select("doc_id", "text")
    keys = materialise(texts.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key")).where("text_key is not null"), "text-keys")
    firsts = materialise(keys.groupBy("text_key").agg(F.min("doc_id").alias("first_id")), "first-texts")
    copies = materialise(
        keys.join(firsts, "text_key").where("doc_id != first_id").select("doc_id", F.lit(True).alias("is_copy")).distinct(), "text-copies"
    )
    found = texts.join(copies, "doc_id", "left_anti").mapInArrow(_anchor_rows, "anchor long, doc_id long")
    shared = materialise(
        found.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_shared_anchors, "anchor long, doc_id long")
        .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")),
        "shared-anchors",
    )

    def repeats(blocks: DataFrame) -> DataFrame:
        return (
            blocks.repartition("anchor").sortWithinPartitions("anchor", "block", "doc_id")
            .mapInArrow(_repeated_ranges(crowded_blocks), "doc_id long, start int, end int, block binary")
        )

    found = materialise(
        repeats(texts.join(shared, "doc_id").where("text is not null")
        .mapInArrow(_blocks, "anchor long, doc_id long, start int, block binary")),
        "found-ranges",
    )
    windows = (
        found.where("block is not null")
        .select("doc_id", "start", "block", F.explode(F.sequence(F.lit(0), F.length("block") - LENGTH)).alias("at"))
        .select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.expr(f"substring(block, at + 1, {LENGTH})").alias("block"))
        .withColumn("anchor", F.xxhash64("block")).select("anchor", "doc_id", "start", "block")
    )
    ranges = materialise(
        found.where("block is null").unionByName(repeats(windows))
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")),
        "repeated-ranges",
    )
    return (
        texts.join(copies, "doc_id", "left").join(ranges, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("is_copy", F.lit(False)).alias("is_copy"), "ranges")
        .mapInArrow(_digest, RESULT_SCHEMA)
    )
