"""Finds short benchmark items inside long documents.

Both sides are sets of hashed five-word shingles.  Items are partitioned by
size, and each partition has a MinHash sketch size: the ``k`` smallest hashes of
the item.  A document that contains at least the share ``t`` of an item's ``n``
shingles lacks at most ``(1 - t) n`` of them, so with ``k > (1 - t) n`` it holds at
least one of the sketch: the search misses nothing, however long the document
is.  Documents with too few shingles for an item's partition are passed over.
What the search finds is then checked by exact containment of the shingles.

An item of one to four words is one shorter shingle.  It is looked for among the
documents' word windows of its own length.

All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.sources.tables import materialise


SHINGLE_WORDS = 5


def text_words() -> Column:
    """The lower-cased words of ``text``."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def with_shingles(df: DataFrame) -> DataFrame:
    """Adds ``shingles``, the hashes of all five-word shingles of ``text``, and their number ``n_shingles``.

    Words are lower-cased and lie between white space.  A text of one to four
    words is one shingle; a null or blank text has none.
    """
    window = ", ".join(f"get(_words, i + {j})" for j in range(SHINGLE_WORDS))
    return df.withColumn("_words", text_words()).withColumn(
        "n_shingles", F.least(F.size("_words"), F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(1)))
    ).withColumn(
        "shingles",
        F.expr(
            f"""if(size(_words) = 0, cast(array() as array<bigint>),
                  transform(sequence(0, greatest(size(_words) - {SHINGLE_WORDS}, 0)), i -> xxhash64({window})))"""
        ),
    ).drop("_words")


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """``item_id`` and ``item`` (its distinct shingles), ``need`` (how many a document must hold) and ``sketch``.

    The size partition of an item with n shingles ends at the next power of two;
    its sketch size is taken for that upper end.
    """
    sized = with_shingles(items.select("item_id", "text")).select(
        "item_id", F.sort_array(F.array_distinct("shingles")).alias("item")
    ).where(F.size("item") > 0)
    upper = F.pow(F.lit(2), F.ceil(F.log2(F.size("item"))))
    size = F.floor(F.round((1 - threshold) * upper, 6)) + 1
    return sized.withColumn("need", F.ceil(F.round(threshold * F.size("item"), 6))).withColumn(
        "sketch", F.slice("item", F.lit(1), size.cast("int"))
    )


def find_short_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` and ``item_id`` wherever an item of one to four words stands in a text."""
    short = materialise(
        with_shingles(items.select("item_id", "text", F.size(text_words()).alias("n_words")))
        .where(F.col("n_words").between(1, SHINGLE_WORDS - 1))
        .select("item_id", "n_words", F.col("shingles")[0].alias("shingle"))
        .distinct(),
        "short-items",
    )
    lengths = sorted(r["n_words"] for r in short.select("n_words").distinct().collect())
    found = short.select(F.lit(None).cast(texts.schema["doc_id"].dataType).alias("doc_id"), "item_id").where("false")
    for n in lengths:
        window = ", ".join(f"get(_words, i + {j})" for j in range(n))
        windows = (
            texts.select("doc_id", text_words().alias("_words")).where(F.size("_words") >= n)
            .select("doc_id", F.explode(F.expr(f"transform(sequence(0, size(_words) - {n}), i -> xxhash64({window}))")).alias("shingle"))
        )
        found = found.unionByName(windows.join(short.where(F.col("n_words") == n), "shingle").select("doc_id", "item_id"))
    return found.distinct()


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document and item of which it holds at least ``threshold`` of the shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_item`` and
    ``containment``.  Blank texts match nothing; repeated rows give one result row.
    """
    sketched = materialise(item_sketches(items, threshold).dropDuplicates(["item_id", "item"]), "item-sketches")
    probes = materialise(sketched.select("item_id", "need", F.explode("sketch").alias("shingle")), "item-probes")
    texts = docs.select("doc_id", "text")
    found = materialise(
        with_shingles(texts)
        .select("doc_id", "n_shingles", F.explode_outer("shingles").alias("shingle"))
        .join(probes, "shingle")
        .where(F.col("n_shingles") >= F.col("need"))
        .select("doc_id", "item_id")
        .distinct(),
        "item-candidates",
    )
    shared = F.size(F.array_intersect("item", "shingles"))
    whole = find_short_items(texts, items).select(
        "doc_id", "item_id", F.lit(1).alias("n_shared"), F.lit(1).alias("n_item"), F.lit(1.0).alias("containment")
    )
    return (
        with_shingles(texts.join(found, "doc_id"))
        .join(sketched.select("item_id", "item", "need"), "item_id")
        .select("doc_id", "item_id", shared.alias("n_shared"), F.size("item").alias("n_item"), "need")
        .where(F.col("n_shared") >= F.col("need"))
        .select("doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))
        .unionByName(whole)
        .dropDuplicates(["doc_id", "item_id"])
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no item, unchanged."""
    held = materialise(find_items(docs, items, threshold).select("doc_id").distinct(), "contaminated")
    return docs.join(held, "doc_id", "left_anti")
