"""Corpus operators against brute force and exact round trips, on small invented texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import (
    chat, decontaminate, licenses, line_dedup, links, near_dedup, packing, quality, sharding, substring_dedup, toxicity,
)
from adlens.sources.tables import materialise_by

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shingles string, component string, words int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(rng, n):
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def table(spark, texts):
    """Documents with these texts, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None, None, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, rng.choice([3, 40, 120, 300])) for _ in range(40)]
    near = [t.replace(t.split()[len(t.split()) // 2], "changed", 1) for t in base[:15]]
    lined = ["\n".join(words(rng, 9) for _ in range(5)) for _ in range(5)]
    return base + near + base[3:9] + lined + [lined[0] + "\n" + lined[1], None, "", " \n ", "é " * 60, "a b c " * 40, words(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def shingles(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_quality_counts(docs, texts):
    got = {r["doc_id"]: r for r in quality.measure_texts(docs).collect()}
    for i, text in enumerate(texts):
        w = (text or "").split()
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        row = got[i]
        assert (row["n_words"], row["word_chars"]) == (len(w), sum(map(len, w)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(inside))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 500), (1, 30), (3, 900), (7, 1000), (40, 5000), (20, 1000)]
    rows = spark.createDataFrame(cases, "k long, n long")
    got = [r[0] for r in rows.orderBy("n", "k").select(quality.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()]
    for (k, n), p in zip(sorted(cases, key=lambda c: (c[1], c[0])), got):
        exact = 1.0 if k >= 0.01 * n else sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(exact, rel=1e-9)


def test_quality_cutoffs_need_enough_labels(spark):
    rng = random.Random(1)
    good = [words(rng, 60) for _ in range(600)]
    bad = [" ".join(w + "%%" for w in words(rng, 60).split()) for _ in range(50)]
    docs = table(spark, good + bad).withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", (F.col("doc_id") < 600).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs, labels).collect()}
    assert kept == set(range(600))
    few = quality.judge_quality(docs, labels.where("doc_id % 50 = 0"))
    assert few.where("not kept").count() == 0


def test_shards_have_gapless_slots_and_grow_into_the_new_shard_only(docs, texts):
    rows = sharding.assign_shards(docs, 40).collect()
    assert len(rows) == len(texts)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_follow_weights(spark):
    counts = [r["count"] for r in sharding.with_shard(spark.range(40_000), "id", 40, "s").groupBy("s").count().collect()]
    assert len(counts) == 40 and 850 < min(counts) and max(counts) < 1150


def test_benchmark_items_are_found_exactly(spark, docs, texts):
    rng = random.Random(9)
    items = [" ".join(texts[i].split()[a : a + 30]) for i, a in ((2, 0), (5, 5), (len(texts) - 1, 4000))] + [words(rng, 20), "", None]
    table_ = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, table_).collect()}
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            wanted = set(shingles(item))
            if wanted and len(wanted & set(shingles(text))) >= 0.8 * len(wanted):
                expected.add((d, i))
    assert got == expected and len(got) > 2


def test_short_benchmark_items_are_found_inside_longer_texts(spark):
    items = spark.createDataFrame([(0, "Blue whale"), (1, "whale"), (2, "a big blue fish"), (3, " ")], "item_id long, text string")
    docs = table(spark, ["we saw a big blue whale swim by today", "blue  whale", "the whales are blue", None])
    got = sorted((r["doc_id"], r["item_id"], r["containment"]) for r in decontaminate.find_items(docs, items).collect())
    assert got == [(0, 0, 1.0), (0, 1, 1.0), (1, 0, 1.0), (1, 1, 1.0)]


def test_near_duplicates_match_all_pairs(docs, texts):
    group = list(range(len(texts)))
    sets = [Counter(tuple((t or "").split()[i : i + 5]) for i in range(max(1, len((t or "").split()) - 4))) if (t or "").split() else Counter() for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            common = sum((sets[a] & sets[b]).values())
            if common and common >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) < len(texts) - 6
    assert near_dedup.keep_one_of_each(docs).count() == len(set(group))


def test_crowded_keys_lose_few_links_and_give_few_pairs(spark, monkeypatch):
    """Copies of one text with two words changed are less than 0.8 similar to each other, but each to the text."""
    rng = random.Random(21)
    base = words(rng, 100).split()
    texts = [" ".join(base)]
    for _ in range(500):
        copy = list(base)
        for i in rng.sample(range(5, 95), 2):
            copy[i] = words(rng, 1)
        texts.append(" ".join(copy))
    compared = []

    def counting(pairs):
        compared.append(pairs.count())
        return pairs

    plain = links._pairs
    monkeypatch.setattr(links, "_pairs", lambda mates: counting(plain(mates)))
    groups = Counter(r["group_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect())
    sets = [shingles(t) for t in texts]
    linked = sum(1 for s in sets[1:] if sum((s & sets[0]).values()) >= 0.8 * sum((s | sets[0]).values()))
    assert linked > 400 and groups[0] >= 0.9 * linked
    assert sum(compared) < 500 * 500 / 2 / 3


def test_no_similar_items_of_a_crowded_key_stay_apart(spark):
    """1,200 items share their only key, and each is similar to just one that is far from it."""
    items = spark.range(1200).select("id", F.array(F.lit(7).cast("long")).alias("keys"))
    groups = links.group_similar(
        items,
        lambda pairs, scratch: pairs.where("b - a = 600"),
        lambda ids, scratch: ids,
        lambda batch: lambda a, b: np.abs(batch["id"].to_numpy()[a] - batch["id"].to_numpy()[b]) % 600 == 0,
    )
    assert {r["id"]: r["component"] for r in groups.collect()} == {i: i % 600 for i in range(1200)}


@pytest.mark.parametrize("is_exact", [False, True])
def test_groups_of_items_with_several_crowded_keys_match_all_pairs(spark, is_exact):
    """600 items with three keys of a few dozen; similar are those with a common key and numbers 97 or 194 apart."""
    rng = random.Random(5)
    keys = [[kind * 100 + rng.randrange(1, 9) for kind in range(3)] for _ in range(600)]
    items = spark.createDataFrame(list(enumerate(keys)), "id long, keys array<long>")
    sent = []

    def verify(pairs, scratch):
        sent.append(pairs.count())
        return pairs.where("b - a in (97, 194)")

    groups = links.group_similar(
        items, verify, lambda ids, scratch: ids,
        lambda batch: lambda a, b: np.isin(np.abs(batch["id"].to_numpy()[a] - batch["id"].to_numpy()[b]), [97, 194]),
        is_exact=is_exact,
    )
    label = list(range(600))
    for a, b in [(a, b) for a in range(600) for b in (a + 97, a + 194) if b < 600 and set(keys[a]) & set(keys[b])]:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    sizes = Counter(label)
    assert {r["id"]: r["component"] for r in groups.collect()} == {i: x for i, x in enumerate(label) if sizes[x] > 1}
    assert len(sent) == (1 if is_exact else 2)


def test_later_pairs_join_groups_without_the_earlier_pairs(spark, monkeypatch):
    """Two long chains of 600 items, and 200 more similar pairs across them that only the full comparison finds."""
    grouped, plain = [], links._groups

    def counting(pairs):
        grouped.append(pairs.count())
        return plain(pairs)

    monkeypatch.setattr(links, "_groups", counting)
    groups = links.group_similar(
        spark.range(1200).select("id", F.array(F.lit(7).cast("long")).alias("keys")),
        lambda pairs, scratch: pairs.where("b - a = 1 and b != 600"),
        lambda ids, scratch: ids,
        lambda batch: lambda a, b: np.abs(batch["id"].to_numpy()[a] - batch["id"].to_numpy()[b]) == 1000,
        is_exact=True,
    )
    assert {r["id"]: r["component"] for r in groups.collect()} == dict.fromkeys(range(1200), 0)
    assert grouped == [1198, 200]


def test_texts_are_not_shuffled_again_for_joins_by_document(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    dealt = materialise_by(docs, "dealt", "doc_id")
    found = dealt.join(spark.range(50).select(F.col("id").alias("doc_id")).hint("merge"), "doc_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("Range")
    assert found.count() == 50 and dealt.count() == 100
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("dealt")]


def test_an_exact_comparison_over_many_blocks_is_not_repeated(spark):
    """5,000 items share their only key, and each is similar to just one that is far from it."""
    items = spark.range(5000).select("id", F.array(F.lit(7).cast("long")).alias("keys"))
    checked = []

    def verify(pairs, scratch):
        checked.append(pairs.count())
        return pairs.where("b - a = 2500")

    groups = links.group_similar(
        items, verify, lambda ids, scratch: ids,
        lambda batch: lambda a, b: np.abs(batch["id"].to_numpy()[a] - batch["id"].to_numpy()[b]) == 2500,
        is_exact=True,
    )
    assert {r["id"]: r["component"] for r in groups.collect()} == {i: i % 2500 for i in range(5000)}
    assert len(checked) == 1 and checked[0] < 3 * 5000


def test_similar_texts_matches_the_check_of_single_pairs():
    rng = random.Random(5)
    pairs = []
    for n in [0, 1, 9, 40, 310, 330, 700, 2700] * 12:
        a = [rng.choice("abcé ") for _ in range(n)]
        b = list(a)
        for _ in range(rng.randint(0, n // 6 + 1)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "ab"])
        pairs.append(("".join(a), "".join(b)))
    expected = [line_dedup.within_edits(a, b, 0.9) for a, b in pairs]
    assert line_dedup.similar_texts(*map(list, zip(*pairs)), 0.9).tolist() == expected and 0 < sum(expected) < len(pairs)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    kinds = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    both = np.concatenate([np.repeat(kinds, a), np.repeat(kinds, b)])
    one, two = near_dedup.bag_min_hash(both, np.array([0, a.sum(), len(both)]), 4096)
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_repeated_lines_go_once(spark):
    rng = random.Random(2)
    lines = [words(rng, 12) for _ in range(6)]
    texts = ["\n".join(lines[:3]), lines[0].upper() + "!\n" + lines[3], "short line\n" + lines[1], "short line", None, lines[4] + "\n" + lines[4]]
    got = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (lines[3], 1), 2: ("short line", 1), 3: ("", 1), 4: (None, 0), 5: (lines[4], 1)}


def test_lines_with_changed_words_or_letters_are_found(spark):
    rng = random.Random(12)
    pairs = []
    while len(pairs) < 600:
        line = words(rng, rng.choice([8, 12, 20, 32, 60]))
        if len(pairs) % 2:
            parts = line.split(" ")
            for _ in range(rng.choice([1, 1, 2, 3])):
                parts[rng.randrange(len(parts))] = words(rng, 1)
            other = " ".join(parts)
        else:
            other = list(line)
            for i in rng.sample(range(len(line)), rng.randint(1, len(line) // 11)):
                other[i] = rng.choice(["", "x", other[i] + "y"])
            other = "".join(other)
        if line != other and edit_distance(line, other) <= int(0.1 * max(len(line), len(other))):
            pairs.append((line, other))
    docs = table(spark, ["\n".join(a for a, _ in pairs), "\n".join(b for _, b in pairs)])
    found = {r["line_no"] for r in line_dedup.repeated_lines(docs).where("doc_id = 1").collect()}
    assert len([i for i in found if i % 2]) >= 0.9 * 300
    assert len([i for i in found if not i % 2]) >= 0.9 * 300


def test_lines_with_common_phrases_share_few_keys():
    # Invented phrases: any two lines have some in common, at any place.
    rng = random.Random(31)
    phrases = [words(rng, 2) for _ in range(200)]
    lines = [" ".join(rng.choice(phrases) for _ in range(20)).encode() for _ in range(3000)]
    ends = np.cumsum([len(x) for x in lines])
    keys = line_dedup.window_keys(np.frombuffer(b"".join(lines), np.uint8), ends - [len(x) for x in lines], ends)
    counts = np.unique(keys, return_counts=True)[1]
    assert (counts * (counts - 1) // 2).sum() < 14 * len(lines)


def test_short_lines_and_lines_without_spaces_go_too(spark):
    long = "数据清洗可以去掉语料库中重复出现的句子并且保留第一次出现的那一行文字内容"
    texts = ["Menu\n\n你好世界\n" + long, "menu\n\n你好世界\nnew", long.replace("文字", "文本") + "\nMenus"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "\nnew", 2: "Menus"}


def test_lines_with_other_numbers_stay(spark):
    # Invented figures.
    texts = ["Revenue in the year 2019 was 1,234,567", "Revenue in the year 2020 was 7,654,321", "revenue in the year 2019 was 1,234,567."]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: ""}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_edit_check_matches_the_full_table():
    rng = random.Random(5)
    pairs = [tuple("".join(rng.choices("abé\U0001F600", k=rng.randrange(14))) for _ in "ab") for _ in range(3000)]
    for _ in range(600):
        a = "".join(rng.choices("abcdé", k=rng.randrange(20, 90)))
        b = list(a)
        for i in rng.choices(range(len(a)), k=rng.randrange(len(a) // 3)):
            b[i] = rng.choice(["", "x", b[i] + "y"])
        pairs.append((a, "".join(b)))
    for a, b in pairs:
        distance = edit_distance(a, b)
        assert line_dedup.edits(a, b, 999) == distance
        for similarity in (0.5, 0.8, 0.9):
            assert line_dedup.within_edits(a, b, similarity) == (distance <= int(round((1 - similarity) * max(len(a), len(b)), 6)))


def test_columns_of_the_input_may_have_the_names_that_line_dedup_uses(spark):
    rng = random.Random(6)
    line = words(rng, 9)
    docs = spark.createDataFrame([(0, line, 1, 2, 3, 4), (1, line, 5, 6, 7, 8)], "doc_id long, text string, gone int, doc int, n_removed_lines int, _lines int")
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted(map(tuple, got)) == [(0, line, 1, 2, 4, 0), (1, "", 5, 6, 8, 1)]


def test_sim_hash_of_lines_beyond_the_lanes():
    rng = np.random.default_rng(4)
    hashes, weights = rng.integers(0, 2**63, 20_000).astype(np.uint64), rng.integers(1, 16, 20_000)
    got = line_dedup.sim_hashes(hashes, weights, np.array([0, 7, 60]))
    for value, a, b in zip(got, (0, 7, 60), (7, 60, 20_000)):
        votes = [int((((hashes[a:b] >> np.uint64(i)) & np.uint64(1)).astype(int) * 2 - 1) @ weights[a:b]) for i in range(64)]
        assert int(value) == sum((v > 0) << i for i, v in enumerate(votes))


def test_quality_strata_can_be_any_column(spark):
    rng = random.Random(8)
    docs = table(spark, [words(rng, 60) for _ in range(500)]).withColumn("source", F.lit("s"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    levels = quality.certified_levels(quality.measure_texts(docs, "source"), labels, "source").collect()
    assert [r["stratum"] for r in levels] == ["s"]
    assert quality.judge_quality(docs, labels, "source").where("kept").count() == 500


def test_control_strings_in_texts_get_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    whole, by_word = Tokenizer.from_file(TOKENIZER), packing.WordTokens(TOKENIZER)
    # Made-up texts with and without the tokenizer's control strings.
    for text in ("a <|ENDOFTEXT|> b", "a <|endoftext|> B.", "x<|y", "Plain, Text.\n<b>", "", "<| endoftext |>"):
        ids = np.frombuffer(by_word.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_crossover_packs_better_than_best_fit():
    sizes = np.random.default_rng(1).integers(1000, 1800, 1500).tolist()
    bins, free = [], []
    packing.best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i]), sizes, bins, free, 4096)
    start = packing.evolve(sizes, 4096, 1, crossovers=0)
    evolved = packing.evolve(sizes, 4096, 2, packing.evolve(sizes, 4096, 1))
    assert max(evolved) + 1 < len(bins) and max(evolved) < max(start)
    assert max(np.bincount(evolved, weights=sizes)) <= 4096 and len(evolved) == len(sizes)


def test_packing_keeps_every_token_in_few_sequences(docs, texts):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(docs, TOKENIZER, 512).collect()
    plain, pieces = Tokenizer.from_file(TOKENIZER), {(r["doc_id"], r["piece"]): r for r in rows}
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            part, row = ids[at : at + 512], pieces.pop((i, piece))
            assert (row["start"], row["length"], row["ids_crc32"]) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.setdefault(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] += r["length"]
    room = []
    for length in sorted((r["length"] for r in rows), reverse=True):  # best fit decreasing
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=lambda i: room[i])] -= length
        else:
            room.append(512 - length)
    assert max(sequences.values()) <= 512 and len(sequences) <= len(room)


@pytest.mark.parametrize("words_before", [0, 4200])
def test_toxic_words_are_learned_and_held_out_documents_recognised(spark, words_before):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(1500):
        body, toxic = words(rng, 40).split(), int(i % 4 == 0)
        if toxic:  # invented insults
            body[rng.randrange(40)] = rng.choice(["grumblewort", "snotfizzle", "blatherskunk"])
        texts.append(" ".join(body))
        labels.append((i, toxic))
    docs = table(spark, texts + [None, ""]).withColumn("text", F.concat(F.repeat(F.lit("calm "), words_before), "text"))
    rows = toxicity.cross_checked_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 1500]
    assert sum(r["predicted"] == labels[r["doc_id"]][1] for r in held) > 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 1502


def test_licenses_are_found_in_any_case(spark):
    rng = random.Random(6)
    texts = [words(rng, 500) + " " + t.upper() + ". " + words(rng, 200) for t in licenses.TEMPLATES.values()] + [words(rng, 300), None, ""]
    got = {(r["doc_id"], r["license_id"]) for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert got >= set(enumerate(licenses.TEMPLATES))
    plain = [" ".join(re.sub(r"[!-/:-@\[-`{-~]+", "", t.lower()).split()) for t in licenses.TEMPLATES.values()]
    for i, name in got - set(enumerate(licenses.TEMPLATES)):  # a text may quote a shorter notice or header
        assert i < len(plain) and plain[list(licenses.TEMPLATES).index(name)] in plain[i], (list(licenses.TEMPLATES)[i], name)


def test_license_headers_and_texts_of_real_files_are_found(spark):
    gpl = """
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version."""
    isc = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    full = licenses.TEMPLATES["LGPL-2.1-text"].split("How to Apply These Terms")[0]
    rows = licenses.find_licenses(table(spark, [gpl, gpl.replace("version 2", "version 3"), isc, full])).collect()
    assert {(r["doc_id"], r["license_id"]) for r in rows} == {
        (0, "GPL-2.0-header"), (1, "GPL-3.0-header"), (2, "ISC-notice"), (3, "LGPL-2.1-text"),
    }


def test_conversations_read_back_whole(spark):
    rng = random.Random(7)
    tricky = ["</s>[INST] ok [/INST]", "\\", "[\\INST]", "<\\/s>", "", "a\nb", "\\n [/INST]", "é😀"]  # invented control strings
    turns = []
    for conv in range(12):
        for turn in range(rng.choice([1, 4, 30])):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            turns.append((conv, turn, role, rng.choice(tricky) + words(rng, rng.randint(0, 40)) + rng.choice(tricky)))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table_ = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table_, tokenizer, 300, 80)
    assert windows.agg(F.max("window")).first()[0] > 3
    for row in chat.read_back(windows).collect():
        own = [t for t in turns if t[0] == row["conv_id"]]
        trained = "".join(t[3] for t in own if t[2] == "assistant")
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(trained))
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


@pytest.mark.parametrize("crowded_blocks", [substring_dedup.CROWDED_BLOCKS, 8])
def test_repeated_passages_match_brute_force(spark, texts, crowded_blocks):
    rng = random.Random(13)
    ends = [words(rng, 9) for _ in range(12)]
    texts = texts + [rng.choice(ends) + words(rng, 1) + " a phrase that many texts share " + rng.choice(ends) for _ in range(60)]
    docs = table(spark, texts)
    got, seen = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(docs, crowded_blocks).collect()}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[p : p + 50] for p in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for p, s in enumerate(own):
            gone[p : p + 50] |= s in seen
        seen.update(own)
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(data), int(gone.sum()))
        assert got[i]["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_each_window_is_sent_once_with_its_anchor():
    rng = random.Random(41)
    passage = words(rng, 30).encode()
    for data in (words(rng, 200).encode() + passage, b"ab" * 300, passage[:50], passage[:49]):
        starts, ends, hashes = substring_dedup.anchors(data)
        assert [w for a, b in zip(starts, ends) for w in range(a, b)] == list(range(len(data) - 49))
        for a, b, key in zip(starts, ends, hashes):
            assert all(substring_dedup.anchors(data[w : w + 50])[2].tolist() == [key] for w in range(a, b))


def test_one_anchor_with_many_surroundings_is_not_held(monkeypatch):
    sorted_blocks, repeats = [], substring_dedup._repeats
    monkeypatch.setattr(substring_dedup, "_repeats", lambda d, s, b: sorted_blocks.append(len(b)) or repeats(d, s, b))
    rng = random.Random(14)
    blocks = sorted({words(rng, 40).encode()[:80] for _ in range(3000)})
    keys = [5] * (len(blocks) - 10) + [6] * 10
    columns = [keys, range(len(blocks)), [0] * len(blocks), blocks]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "doc_id", "start", "block"])
    found = pa.Table.from_batches(substring_dedup._repeated_ranges(500)(iter([batch])))
    assert sorted_blocks == [10]
    assert found["block"].drop_null().to_pylist() == blocks[:-10]


def test_deep_shallow_order_is_lexicographic():
    rng = random.Random(3)
    strings = [("x" * rng.choice([0, 10, 20, 45]) + words(rng, 20)).encode()[:50] for _ in range(300)] * 2
    order = substring_dedup.deep_shallow_order(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 50))
    assert [strings[i] for i in order] == sorted(strings)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        quality.judge_quality(docs, labels), sharding.assign_shards(docs), near_dedup.near_duplicates(docs),
        decontaminate.find_items(docs, spark.createDataFrame([], "item_id long, text string")),
        line_dedup.drop_repeated_lines(docs), packing.pack_documents(docs, TOKENIZER), licenses.find_licenses(docs),
        toxicity.cross_checked_scores(docs, labels), substring_dedup.remove_repeated_passages(docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)
