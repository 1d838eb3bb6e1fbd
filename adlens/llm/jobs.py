"""Corpus jobs: each takes ``(spark, base_dir)``, reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    decontaminate, exact_dedup, filter_audit, licenses, line_dedup, near_dedup, packing, quality, sharding, source_audit,
    substring_dedup, toxicity,
)
from adlens.sources.tables import read_table


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and certified quality verdict of every document."""
    return quality.judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def benchmark_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontaminate.find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def shard_assignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard among 41."""
    shards = sharding.assign_shards(read_table(spark, base_dir, "documents"), 40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_duplicate_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, exactly or nearly."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def packing_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a licence notice, with the licence."""
    return licenses.find_licenses(read_table(spark, base_dir, "documents"))


def toxicity_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fifth marked whose labels were not used."""
    return toxicity.cross_checked_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document the passages of 50 bytes or more that earlier documents have, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(read_table(spark, base_dir, "documents"))


def filter_interactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove per source, in every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def source_divergence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.compare_sources(read_table(spark, base_dir, "documents"))


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the latest one with exactly the same text, which is the one to keep."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"), keep="largest")
