"""Scores documents for toxicity by how well two Zstandard dictionaries compress them.

One dictionary holds words that set toxic documents apart, the other the usual
words of ordinary ones.  Each window of a text, a word with its boundaries, is
compressed with both; the bytes that the toxic dictionary saves over the
ordinary one are the window's gain.  Windows are this short because one word
can make a text toxic, and in a longer window chance matches drown it.  Matches
of parts of words count too, so inflected and compound forms are found.

A document's largest gain becomes a probability by a table calibrated on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.hashing import text_slices
from adlens.sources.tables import materialise

#: Labelled documents used per class; the model is fitted on no more.
SAMPLE_DOCUMENTS = 3000
DICTIONARY_BYTES = 16_384
LEVEL = 19
GRAM = 5
#: How many standard errors a character sequence must be more frequent in toxic documents.
DISTINCT = 5.0
MAX_GAIN = 32
REMEMBERED_WORDS = 700_000
#: Ends both dictionaries and surrounds every window.  It compresses to a match, so a
#: match in between pays off at once; a short word alone would be stored as it is.
CARRIER = bytes(range(128, 192))
IGNORED = (string.punctuation + string.digits).encode()


def split_words(text: str) -> set[bytes]:
    """The distinct words of a text, in lower case without ASCII punctuation and digits."""
    return set(text.lower().encode().translate(None, IGNORED).split())


def _grams(word: bytes) -> set[bytes]:
    word = b" " + word + b" "
    return {word[i : i + GRAM] for i in range(max(1, len(word) - GRAM + 1))}


class Windows:
    """Gains of words under two dictionaries; each distinct word is compressed once."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = []
        for content in (ordinary, toxic):
            data = zstandard.ZstdCompressionDict(content + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)
            )
        self.known: dict[bytes, int] = {}

    def largest_gain(self, words: set[bytes]) -> int:
        """Bytes saved in the best window of a text with these words, from 0 (also without words)."""
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in words.difference(known):
            window = CARRIER + b" " + word + b" " + CARRIER
            without, with_toxic = (len(c.compress(window)) for c in self.compressors)
            known[word] = min(max(without - with_toxic, 0), MAX_GAIN)
        return max(map(known.__getitem__, words), default=0)


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    scores: list[float]


def _content(words: Counter) -> bytes:
    """The most frequent words, the most frequent last, where matches are cheapest."""
    kept, size = [], 1
    for word, _ in sorted(words.items(), key=lambda w: (-w[1], w[0])):
        size += len(word) + 1
        if size > DICTIONARY_BYTES:
            break
        kept.append(word)
    return b" " + b" ".join(reversed(kept)) + b" "


def train_dictionaries(documents: list[tuple[set[bytes], int]]) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and ordinary text from the words of labelled documents."""
    words, grams, n = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
    for found, toxic in documents:
        words[toxic].update(found)
        grams[toxic].update(set().union(*map(_grams, found)) if found else ())
        n[toxic] += 1
    if not all(n):
        return b" ", _content(words[0])

    def contrast(gram: bytes) -> float:
        t, o = grams[1][gram], grams[0][gram]
        share = (t + o + 1) / (sum(n) + 2)
        return (t / n[1] - o / n[0]) / (share * (1 - share) * (1 / n[0] + 1 / n[1])) ** 0.5

    apart = {g for g in grams[1] if contrast(g) >= DISTINCT and grams[0][g] * n[1] < 0.1 * grams[1][g] * n[0]}
    return _content(Counter({w: c for w, c in words[1].items() if not apart.isdisjoint(_grams(w))})), _content(words[0])


def calibrate(gains: list[int], labels: list[int], toxic_share: float) -> list[float]:
    """For each gain the probability of the label, never falling as the gain rises."""
    counts = np.full((2, MAX_GAIN + 1), 0.0)
    np.add.at(counts, (np.array(labels, int), np.array(gains, int)), 1)
    share = (counts + 1e-3) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    share = share * np.array([[1 - toxic_share], [toxic_share]])
    blocks: list[list[float]] = []
    for o, t in share.T:  # pool neighbours that are out of order
        blocks.append([o, t, 1])
        while len(blocks) > 1 and blocks[-2][1] * sum(blocks[-1][:2]) >= blocks[-1][1] * sum(blocks[-2][:2]):
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [t / (o + t) for o, t, width in blocks for _ in range(int(width))]


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words = [sorted(split_words(text or "")) for text in batch["text"].to_pylist()]
        yield pa.record_batch(
            [batch["doc_id"], batch["toxic"], pa.array(words, pa.list_(pa.binary()))], ["doc_id", "toxic", "words"]
        )


def train_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits dictionaries and calibration on at most ``SAMPLE_DOCUMENTS`` labelled documents of each class.

    Their texts are read whole; only their distinct words are collected.
    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  The sample is
    the same for the same labels.  Without toxic labels every score is near 0.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for y in (0, 1)]
    ids = materialise(picked[0].unionByName(picked[1]), "labelled-sample")
    sampled = docs.select("doc_id", "text").join(ids, "doc_id").select("doc_id", "toxic", "text")
    found = sampled.mapInArrow(_word_sets, "doc_id long, toxic int, words array<binary>")
    rows = found.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    known = [(set(map(bytes, r["words"])), r["toxic"]) for r in rows]
    unseen = known[3::4]
    toxic, ordinary = train_dictionaries([k for i, k in enumerate(known) if i % 4 != 3])
    windows = Windows(toxic, ordinary)
    gains = [windows.largest_gain(words) for words, _ in unseen]
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return ToxicityModel(toxic, ordinary, calibrate(gains, [y for _, y in unseen], share))


@lru_cache(maxsize=1)
def shared_windows(toxic: bytes, ordinary: bytes) -> Windows:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return Windows(toxic, ordinary)


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared_windows(model.toxic, model.ordinary)
        for batch in text_slices(batches, "text"):
            scores = [model.scores[windows.largest_gain(split_words(text or ""))] for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and blank texts get the lowest score."""
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def cross_checked_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that has not seen the labels of a fifth of them.

    ``held_out`` marks that fifth: the CRC-32 of the ``doc_id`` as text is divisible by 5.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5) == 0
    model = train_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
