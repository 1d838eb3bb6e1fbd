"""Filter audit, source audit and exact duplicates against brute force, on small invented texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from adlens.llm import exact_dedup, filter_audit, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, digest string, term string, run int, part string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def random_texts(rng):
    """Made-up texts: short and long, repetitive, in capitals, with symbols, empty and null ones."""
    vocabulary = ["alpha", "Beta", "GAMMA", "été", "漢字", "x", "delta$", "a_b", "e|f", " ", "Ünit"] + [f"w{i}z{i % 7}" for i in range(120)]
    texts = [" ".join(rng.choices(vocabulary[: rng.choice([5, 40, 131])], k=rng.choice([0, 3, 49, 50, 51, 120]))) for _ in range(160)]
    texts += rng.choices(texts, k=120) + [None] * 5 + ["", " \n\t ", "ABC\n" * 60, "$", texts[0] + " "]
    texts += [" ".join(f"q{i}" for i in range(30_000))] * 2
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (7 * i - 300, t, rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 5 + ["a", "b", "", None]), "d", "t", 1, "p")
        for i, t in enumerate(random_texts(rng))
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def fails(text):
    words = WORDS.findall(text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }


def test_filter_audit_matches_running_every_order(spark, rows, docs):
    rng = random.Random(4)
    labels = {r[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows if rng.random() < 0.7}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(docs, table).collect()}

    first = {}
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault(r[1] or "", r[0])
    parts = defaultdict(list)
    for r in rows:
        failed = fails(r[1] or "") | {"E": first[r[1] or ""] != r[0]}
        parts[r[3] or ""].append((r[0], {f for f, bad in failed.items() if bad}))
    assert len(got) == 600 * len(parts)
    for part, members in parts.items():
        shapley = Counter()
        expected = {}
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [m for m in left if f not in m[1]]
                shapley[f] += len(gone)
                failing = sum(f in failed for _, failed in members)
                expected["".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(failed == {f} for _, failed in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                )
        for (order, step), values in expected.items():
            assert tuple(got[part, order, step])[3:] == (*values, shapley[order[step - 1]])


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates(rows, docs, keep):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    expected = set()
    for r in rows:
        ids = groups[r[1] or ""]
        best = max(ids) if keep == "largest" else min(ids)
        expected.add((r[0], best, len(ids), r[0] == best, hashlib.sha256((r[1] or "").encode()).hexdigest()))
    got = exact_dedup.exact_duplicates(docs, keep).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected
    assert exact_dedup.keep_one_copy(docs, keep).count() == len(groups)


def test_a_text_shared_by_most_rows_is_one_group(spark):
    docs = spark.range(0, 40_000, 1, 2).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("same").alias("text"))
    got = exact_dedup.exact_duplicates(docs)
    assert got.where("text_sha256 = sha2('same', 256)").select("keep_id", "group_size").distinct().collect() == [(1, 26_666)]
    assert got.where("kept").count() == 13_335


def expected_divergence(rows, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        lang, source = r[2] or "", r[3] or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(r[1] or "")]
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    result = set()
    for lang, source in counts:
        kept = {t for t, n in in_docs[lang].items() if n >= min_docs}
        whole = Counter()
        for (other_lang, _), c in counts.items():
            if other_lang == lang:
                whole.update(c)

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        own = shares(counts[lang, source])
        pairs = [
            (-sum(abs(own[t] - p) for t, p in shares(counts[lang, other]).items()), other.encode())
            for other_lang, other in counts if other_lang == lang and other != source
        ]
        terms = [(q - own[t], t.encode()) for t, q in shares(whole).items() if own[t] > q and counts[lang, source][t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("min_docs, top, shard_rows", [(30, 50, 400_000), (2, 5, 40), (10_000, 50, 400_000)])
def test_source_divergence(rows, docs, monkeypatch, min_docs, top, shard_rows):
    monkeypatch.setattr(source_audit, "SHARD_ROWS", shard_rows)
    got = [tuple(r) for r in source_audit.compare_sources(docs, min_docs, top).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, min_docs, top)


def test_no_documents(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(none, labels).isEmpty()
    assert exact_dedup.exact_duplicates(none).isEmpty()
    assert source_audit.compare_sources(none).isEmpty()
