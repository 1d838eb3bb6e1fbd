"""How far the sources of each language differ in their words.

Every task counts terms with Arrow's own string and hash kernels and hands on partial
counts.  The sums of the terms that a language uses in enough documents become smoothed
shares, and the distance of two sources is the sum of their differences over all those
terms.  For that, a language's terms are dealt out into shards: each holds its terms'
columns of all sources and gives one partial distance per pair, so no two rows are ever
paired.  All arithmetic is on integers; a share is a billionth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.hashing import text_slices
from adlens.sources.tables import materialise

#: Everything but letters; bytes above 7F belong to letters and signs outside ASCII.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SMOOTHING = 5
PARTIAL_ROWS = 400_000
SHARD_ROWS = 400_000
BLOCK_CELLS = 2_000_000
COUNT_SCHEMA = "lang string, source string, term string, n long, n_docs long"
KEYS = ["lang", "source", "term"]
COLUMNS = [*KEYS, "n", "n_docs"]


def _slice_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), BETWEEN_TERMS)
    terms = parts.flatten().dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(parts), "code": terms.indices})
    found = found.group_by(["row", "code"]).aggregate([([], "count_all")])
    groups = {name: pc.fill_null(batch[name], "").dictionary_encode() for name in ("lang", "source")}
    codes = {name: group.indices.take(found["row"].combine_chunks()) for name, group in groups.items()}
    counts = pa.table({**codes, "code": found["code"], "n": found["count_all"]})
    counts = counts.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
    named = [group.dictionary.take(counts[name].combine_chunks()) for name, group in groups.items()]
    return pa.table([*named, terms.dictionary.take(counts["code"].combine_chunks()), counts["n_sum"], counts["n_count"]], COLUMNS)


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(KEYS).aggregate([("n", "sum"), ("n_docs", "sum")])
    return summed.select([*KEYS, "n_sum", "n_docs_sum"]).rename_columns(COLUMNS)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial term counts of a task, handed on whenever ``PARTIAL_ROWS`` different ones have come together.

    An empty term with no occurrence stands for each group, so that those without terms are known too.
    """
    parts, rows = [], 0
    for batch in text_slices(batches, "text"):
        counts = _slice_counts(batch)
        groups = pa.table({name: pc.fill_null(batch[name], "") for name in ("lang", "source")}).group_by(["lang", "source"]).aggregate([])
        zeros = pa.array(np.zeros(groups.num_rows, np.int64))
        marks = pa.table([groups["lang"], groups["source"], pa.array([""] * groups.num_rows), zeros, zeros], COLUMNS)
        parts += [counts.filter(pc.not_equal(counts["term"], "")), marks]
        rows += counts.num_rows
        if rows > 2 * PARTIAL_ROWS:
            parts = [_sum_counts(parts)]
            rows = parts[0].num_rows
            if rows > PARTIAL_ROWS:
                yield from parts.pop().to_batches(max_chunksize=50_000)
                rows = 0
    if parts:
        yield from _sum_counts(parts).to_batches(max_chunksize=50_000)


def _shard_distances(shard: pa.Table) -> pa.Table:
    """Sums of the share differences of every two sources of a language over the shard's terms.

    Rows without a term give a source's share of terms that it never uses.
    """
    is_source = pc.is_null(shard["term"])
    sources, used = shard.filter(is_source), shard.filter(pc.invert(is_source))
    names = sources["source"].combine_chunks()
    unused = sources["share"].to_numpy()
    column = pc.index_in(used["source"].combine_chunks(), names).to_numpy()
    term = used["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, column, share = term[order], column[order], used["share"].to_numpy()[order]
    n_terms, step = int(term[-1]) + 1 if len(term) else 0, max(1, BLOCK_CELLS // len(names))
    distances = np.zeros((len(names), len(names)), np.int64)
    for start in range(0, n_terms, step):
        stop = min(start + step, n_terms)
        shares = np.tile(unused[:, None], stop - start)
        a, b = np.searchsorted(term, (start, stop))
        shares[column[a:b], term[a:b] - start] = share[a:b]
        for i in range(len(names)):
            distances[i] += np.abs(shares - shares[i]).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = shard["lang"][0].as_py()
    return pa.table(
        {
            "lang": pa.array([lang] * len(one), pa.string()),
            "source": names.take(pa.array(one)),
            "item": names.take(pa.array(other)),
            "value": distances[one, other],
        }
    )


def _share(n: str, total: str, n_terms: str):
    """A smoothed share in billionths, rounded down, plus one; exact for any counts."""
    return F.expr(
        f"1 + (cast(1000000000 as decimal(10, 0)) * ({n} + {SMOOTHING})) div ({total} + {SMOOTHING} * {n_terms})"
    )


def compare_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How each source of a language differs from the language and from its other sources.

    Terms are runs of letters and of characters outside ASCII, of which only A to Z are
    lower-cased; a language keeps those in at least ``min_docs`` of its documents.  A share
    is ``1 + floor(10^9 * (count + 5) / (total + 5 * terms))``.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (by falling value, then item):

    - ``pair``: for each other source its distance, the summed differences of all shares.
    - ``term``: the ``top`` terms that the source uses more than its language does, and by how much.

    Null text, language and source are empty text.  A source without terms still has its
    pairs, a language's only source has none, and no documents give no rows.  Other columns
    are ignored.
    """
    partial = docs.select("lang", "source", "text").mapInArrow(_term_counts, COUNT_SCHEMA)
    counts = materialise(partial.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term-counts")
    kept = materialise(
        counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs).drop("n_docs"),
        "kept-terms",
    )
    used = materialise(counts.drop("n_docs").join(kept, ["lang", "term"]), "used-terms")
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("n_terms"))
    groups = materialise(
        counts.where("term = ''").select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "lang_total", "n_terms"]),
        "source-totals",
    )
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "n_terms").alias("share"),
        _share("lang_n", "lang_total", "n_terms").alias("lang_share"),
    )

    n_shards = 1 + used.count() // SHARD_ROWS
    unused = F.when(F.col("n_terms") == 0, 0).otherwise(_share("0", "total", "nullif(n_terms, 0)"))
    columns = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), unused.alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"),
    )
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(n_shards)).cast("int").alias("shard"))
    pairs = (
        dealt.unionByName(columns).groupBy("lang", "shard")
        .applyInArrow(_shard_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    typical = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    result = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(result)
        .unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(result))
    )
