"""Packs tokenised documents into fixed-length training sequences with a grouping genetic algorithm.

A solution is a set of bins (sequences).  Crossover injects well-filled bins of
one parent whole into the other, removes the bins there that hold the same
pieces, and puts the displaced pieces back where they fit best, largest first.
Pieces are dealt into blocks of bounded size; each block is solved on several
islands, separate populations in separate tasks, which pass their best solution
on to the next island between epochs.  Populations start from pieces placed in random
order, and crossover closes the gap to the fewest bins possible.  Where it does not get
there, best-fit decreasing is tried too, so the result is never worse than that.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adlens.llm.hashing import text_slices
from adlens.sources.tables import materialise

CAPACITY = 4096
END_ID = 1
BLOCK_PIECES = 20_000
ISLANDS, EPOCHS, POPULATION, CROSSOVERS = 2, 2, 4, 6
#: Words whose token ids a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 700_000
WORD_THEN_STOP = re.compile(rb"([a-z])([.,])")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids of texts, looked up word by word.

    The tokenizer never joins characters across white space, ignores case and
    separates letters from full stops and commas.  A text's ids are therefore its
    words' ids in order, and most words have been seen before.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids.

        The tokenizer looks for its control strings before it lower-cases a text, so a
        text that may hold one is encoded whole.
        """
        if "<|" in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = WORD_THEN_STOP.sub(rb"\1 \2", text.encode().lower()).replace(b"\n", b" ").split(b" ")
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = list(dict.fromkeys(words))
            texts = [w.decode() for w in new]
            for word, coded in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                known[word] = np.array(coded.ids, "<u4").tobytes()
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_tokens(tokenizer_path: str) -> WordTokens:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokens(tokenizer_path)


def _cut(tokenizer_path: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = tokens.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows))[: len(names)], kinds)], names)

    return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every document's token ids and an end token, cut after each ``capacity`` ids.

    Only longer documents have more than one piece.  A null text is empty: one end
    token.  ``with_ids`` adds ``ids``, the piece's little-endian 32-bit token ids.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_path, capacity, with_ids), PIECE_SCHEMA + ", ids binary" * with_ids
    )


def best_fit(items: list[int], sizes: list[int], bins: list[list[int]], free: list[int], capacity: int) -> None:
    """Puts ``items`` in order each into the fullest bin that has room, opening bins as needed."""
    by_room: dict[int, list[int]] = {}
    for b, room in enumerate(free):
        by_room.setdefault(room, []).append(b)
    rooms = sorted(by_room)
    for item in items:
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at == len(rooms):
            b, room = len(bins), capacity
            bins.append([])
            free.append(capacity)
        else:
            room = rooms[at]
            b = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        bins[b].append(item)
        room -= size
        free[b] = room
        if room in by_room:
            by_room[room].append(b)
        else:
            by_room[room] = [b]
            insort(rooms, room)


def fitness(bins: list[list[int]], free: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then the more uneven filling, which leaves larger gaps to fill."""
    return len(bins), -sum((1 - f / capacity) ** 2 for f in free)


def crossover(
    giver: list[list[int]], taker: list[list[int]], sizes: list[int], capacity: int, rng: np.random.Generator
) -> tuple[list[list[int]], list[int]]:
    """``taker`` with half of ``giver``'s well-filled bins injected whole."""
    room = np.array([capacity - sum(sizes[i] for i in b) for b in giver])
    good = np.flatnonzero(room <= np.median(room))
    injected = [giver[b] for b in good[rng.random(len(good)) < 0.5]]
    taken = {i for b in injected for i in b}
    kept, displaced = list(map(list, injected)), []
    for b in taker:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    free = [capacity - sum(sizes[i] for i in b) for b in kept]
    best_fit(sorted(displaced, key=lambda i: -sizes[i]), sizes, kept, free, capacity)
    return kept, free


def evolve(
    sizes: list[int], capacity: int, seed: int, migrant: list[int] | None = None,
    population: int = POPULATION, crossovers: int = CROSSOVERS,
) -> list[int]:
    """The best solution of one island's epoch, as the bin of each piece."""
    rng, people = np.random.default_rng(seed), []
    fewest = -(-sum(sizes) // capacity)

    def add(order: np.ndarray) -> None:
        bins, free = [], []
        best_fit(order.tolist(), sizes, bins, free, capacity)
        people.append((fitness(bins, free, capacity), bins))

    for _ in range(population if migrant is None else population - 1):
        add(rng.permutation(len(sizes)))
    if migrant is not None:
        bins = [[] for _ in range(max(migrant, default=-1) + 1)]
        for item, b in enumerate(migrant):
            bins[b].append(item)
        people.append((fitness(bins, [capacity - sum(sizes[i] for i in b) for b in bins], capacity), bins))
    for _ in range(crossovers):
        people.sort(key=lambda p: p[0])
        if people[0][0][0] <= fewest:
            break
        one, two = rng.choice(len(people), 2, replace=False)
        bins, free = crossover(people[one][1], people[two][1], sizes, capacity, rng)
        people[-1] = min(people[-1], (fitness(bins, free, capacity), bins), key=lambda p: p[0])
    if min(p[0][0] for p in people) > fewest:
        add(np.argsort(-np.array(sizes), kind="stable"))
    place = [0] * len(sizes)
    for b, items in enumerate(min(people, key=lambda p: p[0])[1]):
        for item in items:
            place[item] = b
    return place


def _island_epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                seed = (row["block"] * ISLANDS + row["island"]) * EPOCHS + epoch
                place = evolve(row["sizes"], capacity, seed, row["migrant"])
                yield pa.record_batch(
                    [pa.array([row["block"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                     pa.array([max(place) + 1], pa.int32()), pa.array([place], pa.list_(pa.int32()))],
                    ["block", "island", "n_bins", "place"],
                )

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (of a stored table) with ``sequence_id`` and ``offset``, in as few sequences as found.

    Pieces lie in their sequence without gaps.  ``length`` is at most ``capacity``.
    """
    n_blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_blocks)))
    blocks = materialise(
        dealt.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("doc_id", "piece", "start", "length", "ids_crc32"))).alias("pieces")),
        "piece-blocks",
    )
    islands = blocks.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("pieces.length").alias("sizes")
    )
    elites = None
    for epoch in range(EPOCHS):
        if elites is None:
            settled = islands.withColumn("migrant", F.lit(None).cast("array<int>"))
        else:
            arriving = elites.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("place").alias("migrant"))
            settled = islands.join(arriving, ["block", "island"])
        elites = materialise(
            settled.repartition(F.col("block"), F.col("island")).mapInArrow(
                _island_epoch(capacity, epoch), "block long, island int, n_bins int, place array<int>"
            ),
            "island-elites",
        )
    best = elites.groupBy("block").agg(F.min_by("place", F.struct("n_bins", "island")).alias("place"))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(best, "block")
        .select("block", F.explode(F.arrays_zip("pieces", "place")).alias("p"))
        .select("p.pieces.*", (F.col("block") * 2**32 + F.col("p.place")).alias("sequence_id"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their place in the packed sequences; no documents, no rows."""
    return pack_pieces(materialise(token_pieces(docs, tokenizer_path, capacity), "token-pieces"), capacity)
