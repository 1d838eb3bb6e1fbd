"""Removes lines that repeat, exactly or nearly, anywhere in the corpus.

Lines that are equal but for case and white space are one line, however short; a
line without any word never counts.  Among distinct lines, those of some length are
also compared with similar ones.  Candidates share a key of either kind:

- Two of the three blocks of a 64-bit SimHash of the words, weighted by their length,
  without ASCII digits and punctuation.  Lines whose hashes differ in one bit have two
  blocks in common, and lines that differ only in digits and punctuation have all.
- One of eight MinHashes of the line's 12-byte windows.  These find changed words and
  scattered typing errors, also in text without spaces.  A window counts together with
  the part of the line that it is in, and a key with the line's rough length, so common
  phrases bring few unrelated lines together.

Most candidates differ in more letters than the allowed edits could change, which counts
of their letters show without reading the lines.  The rest are compared, those within the
allowed edit distance are linked, and each connected group keeps its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.hashing import BASE, _powers, mix, text_bytes, text_slices, word_hashes
from adlens.llm.links import group_similar
from adlens.sources.tables import ScratchTables, materialise, materialise_by

BLOCK_BITS = (21, 21, 22)
HEAVIEST_WORD = 15
LANE_WORDS = 4096
WINDOW = 12
WINDOW_KEYS = 8
LETTER_BINS = 16
LINE_PARTS = 12
BLOCK_CHARS = 5
LENGTH_STEP = 1.6
BAND_WORDS = 8
BAND_PAIRS = 1024
SEEDS = mix(np.arange(1, WINDOW_KEYS + 1, dtype=np.uint64)) | np.uint64(1)
#: For every half byte its four bits, each in a 16-bit lane of its own.
LANES = np.array([sum((x >> i & 1) << (16 * i) for i in range(4)) for x in range(16)], np.uint64)
DROPPED = np.zeros(256, bool)
DROPPED[[b for b in range(33, 127) if not chr(b).isalpha()]] = True


def sim_hashes(words: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit SimHash per line: each bit is the weighted majority of its words' bits.

    ``starts`` holds each line's first word; no line is empty.  The votes of four
    bits are counted in the four 16-bit lanes of one integer, which is exact for
    lines of up to ``LANE_WORDS`` words; longer lines are counted in parts.
    """
    half_bytes = np.empty((len(words), 16), np.uint8)
    whole = words.view(np.uint8).reshape(-1, 8)
    half_bytes[:, 0::2], half_bytes[:, 1::2] = whole & 15, whole >> 4
    lanes = LANES[half_bytes]
    lanes *= weights.astype(np.uint64)[:, None]
    parts = np.concatenate([np.arange(a, b, LANE_WORDS) for a, b in _long_lines(starts, len(words))] + [starts])
    parts = np.unique(parts)
    votes = np.add.reduceat(lanes, parts, axis=0).view(np.uint16).reshape(len(parts), 64)
    if len(parts) > len(starts):
        votes = np.add.reduceat(votes.astype(np.int64), np.searchsorted(parts, starts), axis=0)
    half = np.add.reduceat(weights, starts)[:, None]
    return np.packbits(2 * votes.astype(np.int64) > half, axis=1, bitorder="little").view(np.uint64).ravel()


def _long_lines(starts: np.ndarray, n_words: int) -> list[tuple[int, int]]:
    ends = np.append(starts[1:], n_words)
    return [(int(starts[i]), int(ends[i])) for i in np.flatnonzero(ends - starts > LANE_WORDS)]


def window_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``WINDOW_KEYS`` keys for each line of ``data``; all lines have ``WINDOW`` bytes or more.

    The length classes of each key begin elsewhere, so lines of nearly the same length
    agree in the class of most keys.
    """
    sizes = ends - starts
    counts = sizes - WINDOW + 1
    firsts = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(firsts, counts)
    eights = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    at = within + np.repeat(starts, counts)
    part = (within * np.repeat(LINE_PARTS / sizes, counts)).astype(np.uint64)
    windows = mix((eights[at] * np.uint64(BASE)) ^ mix(eights[at + WINDOW - 8] + part))
    keys = np.empty((len(starts), WINDOW_KEYS), np.uint64)
    for i, seed in enumerate(SEEDS):
        length = np.floor(np.log(sizes) / np.log(LENGTH_STEP) + i / WINDOW_KEYS).astype(np.uint64)
        keys[:, i] = mix(np.minimum.reduceat(windows * seed, firsts) ^ mix(length * np.uint64(WINDOW_KEYS) + np.uint64(i)))
    return keys


def letter_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """How many characters of each line fall into each of ``LETTER_BINS`` bins, a byte per bin (255 at most)."""
    line = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.arange(len(line)) + np.repeat(starts - np.cumsum(ends - starts) + ends - starts, ends - starts)
    first = (data[at] & 0xC0) != 0x80
    bins = line[first] * LETTER_BINS + data[at[first]] % LETTER_BINS
    counts = np.minimum(np.bincount(bins, minlength=len(starts) * LETTER_BINS), 255).astype(np.uint8)
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * LETTER_BINS
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(counts)])


def _line_sketches(min_chars: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 18):
            data, texts = text_bytes(pc.utf8_lower(batch["text"]))
            breaks = np.flatnonzero(data == 10)
            lines = np.sort(np.concatenate([texts[:-1], breaks + 1]), kind="stable")
            first_line = np.searchsorted(breaks, texts[:-1]) + np.arange(len(texts) - 1)
            n_lines = np.diff(np.append(first_line, len(lines)))
            bounds = np.append(lines, len(data))
            words, _, rows = word_hashes(data, bounds)
            counts = np.diff(rows)
            filled = np.flatnonzero(counts)
            if not len(filled):
                continue
            place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
            whole = np.add.reduceat(words * _powers(BASE, int(counts.max()))[place], rows[filled])

            ends = bounds[1:] - np.isin(bounds[1:] - 1, breaks)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long_enough = (chars[ends] - chars[lines] >= min_chars)[filled]
            windows = np.zeros((len(filled), WINDOW_KEYS), np.uint64)
            if long_enough.any():
                picked = filled[long_enough]
                windows[long_enough] = window_keys(data, lines[picked], ends[picked])

            kept = ~DROPPED[data]
            words, lengths, rows = word_hashes(data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds])
            worded = (np.diff(rows) > 0)[filled]
            sims = np.zeros(len(filled), np.uint64)
            if worded.any():
                sims[worded] = sim_hashes(words, np.minimum(lengths, HEAVIEST_WORD), rows[filled[worded]])
            doc = np.repeat(np.arange(len(n_lines)), n_lines)[filled]
            offsets = np.concatenate([[0], np.cumsum(long_enough * WINDOW_KEYS)]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch["doc_id"].take(pa.array(doc)),
                    pa.array((filled - first_line[doc]).astype(np.int32)),
                    pa.array(mix(whole).view(np.int64)),
                    pa.array(sims.view(np.int64), mask=~(worded & long_enough)),
                    pa.ListArray.from_arrays(offsets, windows[long_enough].ravel().view(np.int64)),
                    letter_counts(data, lines[filled], ends[filled]),
                    pa.array((chars[ends] - chars[lines])[filled].astype(np.int32)),
                ],
                ["doc_id", "line_no", "line", "sim_hash", "windows", "letters", "n_chars"],
            )

    return sketch


def _pick_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower-cased texts of the lines that each document is asked for."""
    for batch in text_slices(batches, "text"):
        lines, words = [], []
        for row in batch.to_pylist():
            text = row["text"].lower().split("\n")
            lines += row["lines"]
            words += [text[i] if i < len(text) else "" for i in row["line_nos"]]
        yield pa.record_batch([pa.array(lines, pa.int64()), pa.array(words, pa.string())], ["line", "words"])


def _letters_allow(a: np.ndarray, b: np.ndarray, longer: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the letters of two lines differ in no more places than the allowed edits could change."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    more = np.maximum(np.maximum(a - b, 0).sum(axis=1), np.maximum(b - a, 0).sum(axis=1))
    return more <= (1 - similarity) * longer + 1e-6


def _letter_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, LETTER_BINS)


def _alike_letters(similarity: float):
    """Leaves out pairs whose letters differ in more places than the allowed edits could change."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longer = np.maximum(batch["a_n_chars"].to_numpy(), batch["b_n_chars"].to_numpy())
            alike = _letters_allow(_letter_array(batch["a_letters"]), _letter_array(batch["b_letters"]), longer, similarity)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return check


def edits(a: str, b: str, allowed: int) -> int:
    """The edit distance of two texts, or some number above ``allowed`` if it is more than that.

    A column of the usual table is two bit sets, the rows that are one more and one less
    than the row above, so each letter of ``b`` costs a few operations on whole integers.
    """
    rows: dict[str, int] = {}
    for i, letter in enumerate(a):
        rows[letter] = rows.get(letter, 0) | 1 << i
    every = (1 << len(a)) - 1
    more, less, last, distance = every, 0, len(a) - 1, len(a)
    for left, letter in zip(range(len(b) - 1, -1, -1), b):
        same = rows.get(letter, 0)
        level = (((same & more) + more) ^ more) | same | less
        right_more, right_less = less | (every & ~(level | more)), more & level
        distance += (right_more >> last & 1) - (right_less >> last & 1) if a else 1
        if distance - left > allowed:
            return distance - left
        right_more = right_more << 1 | 1
        more, less = right_less << 1 & every | (every & ~(level | right_more)), right_more & level & every
    return distance


def within_edits(a: str, b: str, similarity: float) -> bool:
    """Whether two texts are at most ``1 - similarity`` of the longer one's length in edits apart.

    An edit changes at most one of the short blocks that ``a`` is cut into, and moves the
    others by one place at most.  So lines with too many blocks that are not found near
    their place are told apart without the full distance.
    """
    allowed = int(round((1 - similarity) * max(len(a), len(b)), 6))
    if a == b or abs(len(a) - len(b)) > allowed:
        return a == b
    missing = 0
    for i in range(0, len(a) - BLOCK_CHARS + 1, BLOCK_CHARS):
        missing += b.find(a[i : i + BLOCK_CHARS], max(i - allowed, 0), i + BLOCK_CHARS + allowed) < 0
        if missing > allowed:
            return False
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    return edits(a[: len(a) - end], b[: len(b) - end], allowed) <= allowed


def _code_points(texts: list[str], width: int, starts: np.ndarray, blank: int) -> np.ndarray:
    """One row per text with its characters from ``starts`` on, and ``blank`` elsewhere."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.full((len(texts), width), blank, np.uint32)
    column = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    whole = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = column >= 0
    rows[np.repeat(np.arange(len(texts)), sizes)[inside], column[inside]] = whole[inside]
    return rows


def _within_band(longer: list[str], shorter: list[str], allowed: np.ndarray, words: int) -> np.ndarray:
    """Whether each two texts are at most ``allowed`` (under ``32 * words``) edits apart, for all pairs at once.

    As in :func:`edits`, but only rows near the diagonal that ends in the last cell are
    kept, as ``words`` 64-bit integers a pair.  Distances never fall along a diagonal, so a pair
    is done once it exceeds what is allowed.
    """
    middle, one, top = 32 * words, np.uint64(1), np.uint64(63)
    n = np.fromiter(map(len, shorter), np.int64, len(shorter))
    distance = np.fromiter(map(len, longer), np.int64, len(longer)) - n
    a = _code_points(longer, int(n.max() + 64 * words + middle), middle - distance, 2**32 - 1)
    b = _code_points(shorter, int(n.max()), np.zeros(len(n), np.int64), 2**32 - 2)
    real = np.arange(64 * words) >= (middle - distance)[:, None]
    more = np.packbits(real, axis=1, bitorder="little").view(np.uint64).T.copy()
    less = np.zeros_like(more)
    result, left = np.zeros(len(n), bool), np.arange(len(n))
    for i in range(int(n.max()) + 1):
        if i % 16 == 0 or i == n.max():
            ended, on = n <= i, distance <= allowed
            result[left[ended & on]] = True
            on &= ~ended
            if not on.any():
                break
            if not on.all():
                a, b, n, distance, allowed, left, more, less = a[on], b[on], n[on], distance[on], allowed[on], left[on], more[:, on], less[:, on]
        same = np.packbits(a[:, i : i + 64 * words] == b[:, i, None], axis=1, bitorder="little").view(np.uint64).T
        level, carry = np.empty_like(more), np.zeros(len(n), np.uint64)
        for w in range(words):
            part = same[w] & more[w]
            total = part + more[w]
            over = total < part
            total += carry
            carry = (over | (total < carry)).astype(np.uint64)
            level[w] = (total ^ more[w]) | same[w] | less[w]
        distance += (i < n) & (level[middle // 64] >> np.uint64(middle % 64) & one == 0)
        right_more, right_less = less | ~(level | more), level & more
        moved = level >> one
        moved[:-1] |= level[1:] << top
        more, less = right_less | ~(moved | right_more), moved & right_more
    return result


def similar_texts(a: list[str], b: list[str], similarity: float) -> np.ndarray:
    """:func:`within_edits` for many pairs at once."""
    sizes = np.array([list(map(len, a)), list(map(len, b))], np.int64).reshape(2, -1)
    allowed = np.round((1 - similarity) * sizes.max(axis=0), 6).astype(np.int64)
    similar = np.zeros(len(a), bool)
    near = sizes.max(axis=0) - sizes.min(axis=0) <= allowed
    words = allowed // 32 + 1
    order = np.flatnonzero(near)
    order = order[np.lexsort((sizes.min(axis=0)[order], words[order]))]
    for n_words in np.unique(words[order]).tolist():
        same = order[words[order] == n_words]
        if n_words > BAND_WORDS:
            similar[same] = [within_edits(a[k], b[k], similarity) for k in same.tolist()]
            continue
        for start in range(0, len(same), BAND_PAIRS):
            some = same[start : start + BAND_PAIRS]
            pairs = [(a[k], b[k]) if len(a[k]) >= len(b[k]) else (b[k], a[k]) for k in some.tolist()]
            similar[some] = _within_band([x for x, _ in pairs], [y for _, y in pairs], allowed[some], n_words)
    return similar


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _similar_texts(similarity: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "a_words"):
            similar = similar_texts(batch["a_words"].to_pylist(), batch["b_words"].to_pylist(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return check


def _links_between_lines(similarity: float):
    """Compares pairs of one batch's lines, and leaves out those whose groups earlier pairs have joined."""

    def prepare(lines: pa.RecordBatch):
        letters, sizes, words = _letter_array(lines["letters"]), lines["n_chars"].to_numpy(), lines["words"].to_pylist()
        group = lines["component"].to_numpy().copy()

        def check(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            longer = np.maximum(sizes[a], sizes[b])
            linked = longer - np.minimum(sizes[a], sizes[b]) <= (1 - similarity) * longer + 1e-6
            linked[linked] = _letters_allow(letters[a[linked]], letters[b[linked]], longer[linked], similarity)
            rows = np.flatnonzero(linked)
            linked[:] = False
            while len(rows):
                rows = rows[group[a[rows]] != group[b[rows]]]
                some, rows = rows[:BAND_PAIRS], rows[BAND_PAIRS:]
                some = some[similar_texts([words[i] for i in a[some]], [words[i] for i in b[some]], similarity)]
                linked[some] = True
                for i, j in zip(a[some].tolist(), b[some].tolist()):
                    if group[i] != group[j]:
                        group[group == group[i]] = group[j]
            return linked

        return check

    return prepare


def block_keys(sim_hash: str):
    """The values of every two of the three blocks."""
    starts = [sum(BLOCK_BITS[:i]) for i in range(len(BLOCK_BITS))]
    masks = [((1 << width) - 1) << start for start, width in zip(starts, BLOCK_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(*[F.xxhash64(F.lit(i), F.col(sim_hash).bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def repeated_lines(docs: DataFrame, min_chars: int = 20, similarity: float = 0.9) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line that repeats an earlier one, exactly or nearly.

    Earlier is by ``doc_id``, then line.  Blank lines never repeat, and lines of fewer
    than ``min_chars`` characters only exactly (but for case and white space).
    ``similarity`` is one minus the edit distance over the longer length, of the
    lower-cased lines.  Distinct lines are told apart by 64-bit hashes.
    """
    with ScratchTables(docs.sparkSession, "distinct-lines") as scratch:
        return _repeated_lines(docs.select("doc_id", "text"), scratch, min_chars, similarity)


def _distinct_lines(texts: DataFrame, scratch: ScratchTables, min_chars: int) -> tuple[DataFrame, DataFrame]:
    """Where each line is, and the sketches of every distinct one.

    The table with a sketch for every occurrence is large, so it goes before lines are compared.
    """
    with ScratchTables(texts.sparkSession, "sketched-lines") as first:
        sketched = first.write(
            texts.mapInArrow(
                _line_sketches(max(min_chars, WINDOW)),
                "doc_id long, line_no int, line long, sim_hash long, windows array<long>, letters binary, n_chars int",
            ),
            "lines",
        )
        earliest = F.min(F.struct("doc_id", "line_no", "sim_hash", "windows", "letters", "n_chars")).alias("first")
        distinct = sketched.groupBy("line").agg(F.count("*").alias("n"), earliest).select(
            "line", "n", F.struct("first.doc_id", "first.line_no").alias("at"), "first.sim_hash", "first.windows", "first.letters", "first.n_chars"
        )
        return materialise(sketched.select("doc_id", "line_no", "line"), "lines"), scratch.write(distinct, "distinct")


def _repeated_lines(texts: DataFrame, tables: ScratchTables, min_chars: int, similarity: float) -> DataFrame:
    seen, distinct = _distinct_lines(texts, tables, min_chars)
    blocks = F.when(F.col("sim_hash").isNotNull(), block_keys("sim_hash")).otherwise(F.array().cast("array<long>"))
    items = distinct.where(F.size("windows") > 0).select(F.col("line").alias("id"), F.concat(blocks, "windows").alias("keys"))

    def line_texts(lines: DataFrame, scratch: ScratchTables) -> DataFrame:
        wanted = scratch.write(
            lines.join(distinct, "line").groupBy("at.doc_id")
            .agg(F.collect_list("at.line_no").alias("line_nos"), F.collect_list("line").alias("lines")),
            "wanted-lines",
        )
        return (
            texts.join(wanted, "doc_id").select("text", "line_nos", "lines").mapInArrow(_pick_lines, "line long, words string")
            .dropDuplicates(["line"])
        )

    def describe(ids: DataFrame, scratch: ScratchTables) -> DataFrame:
        lines = ids.withColumnRenamed("id", "line")
        return line_texts(lines, scratch).join(distinct.select("line", "letters", "n_chars"), "line").withColumnRenamed("line", "id")

    def verify(pairs: DataFrame, scratch: ScratchTables) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(
                distinct.select(*[F.col(c).alias(name) for c, name in (
                    ("line", side), ("letters", f"{side}_letters"), ("n_chars", f"{side}_n_chars")
                )]),
                side,
            )
        pairs = scratch.write(pairs.mapInArrow(_alike_letters(similarity), "a long, b long"), "alike-pairs")
        found = scratch.write(line_texts(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), scratch), "line-texts")
        for side in ("a", "b"):
            pairs = pairs.join(found.select(F.col("line").alias(side), F.col("words").alias(f"{side}_words")), side)
        return pairs.mapInArrow(_similar_texts(similarity), "a long, b long")

    groups = group_similar(items, verify, describe, _links_between_lines(similarity), is_exact=True)
    grouped = (
        distinct.join(groups.withColumnRenamed("id", "line"), "line", "left")
        .where("n > 1 or component is not null")
        .select("line", "at", F.coalesce("component", "line").alias("component"))
    )
    kept = grouped.groupBy("component").agg(F.min("at").alias("keep"))
    repeats = materialise(grouped.join(kept, "component").select("line", "keep"), "repeats")
    return seen.join(repeats, "line").where(F.struct("doc_id", "line_no") != F.col("keep")).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, similarity: float = 0.9) -> DataFrame:
    """``docs`` with its repeated lines taken out of ``text``, and ``n_removed_lines``.

    Documents without repeats keep their text as it is, null included.  Rows are
    never dropped; a document of which every line repeats is left with an empty text.
    A column ``n_removed_lines`` of the input is replaced.
    """
    # Texts are looked up by document several times, so they are dealt out by document once.
    whole = materialise_by(docs.drop("n_removed_lines").select("doc_id", F.struct("*").alias("doc")), "documents", "doc_id")
    texts = whole.select("doc_id", F.col("doc.text").alias("text"))
    gone = materialise(
        repeated_lines(texts, min_chars, similarity).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")), "removed"
    )
    lines = F.split("doc.text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    left = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return whole.join(gone, "doc_id", "left").select(
        F.col("doc").withField("text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(left)).alias("doc"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed_lines"),
    ).select("doc.*", "n_removed_lines")
