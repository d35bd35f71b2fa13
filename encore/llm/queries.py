"""Corpus jobs over a data folder: each applies one operator to a whole table and returns one row per document."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (decontaminate, language_id, near_dedup, ngram_quality, packing, quality_rules, repeated_windows,
                        secret_scan, sharding, substring_dedup, target_sampling, toxicity, vector_codes)
from encore.llm.work_tables import broadcast_if_small
from encore.session import new_work_dir
from encore.sources.tables import read_table, written


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that stand in benchmark passages, and name the items by a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = decontaminate.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, and say whether the base rules and the standard policy keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = quality_rules.ledger(docs)
    base = quality_rules.kept_by(quality_rules.BASE_POLICY)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~base).alias("base_failed"),
                       (base & quality_rules.kept_by(quality_rules.STANDARD_POLICY)).alias("kept"),
                       "failures", F.lit(quality_rules.STANDARD_POLICY.version).alias("policy"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document: counts and a digest of the certain kinds, and all spans with their verdict."""
    rows = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return rows.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                       joined(F.col("secrets")).alias("spans"),
                       F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))


def _held_out() -> Column:
    """A quarter of the documents, by a checksum of the id: their labels are kept for measuring."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learned from those that are not held out."""
    rows = language_id.identify_languages(read_table(spark, data_dir, "documents"), ~_held_out())
    return rows.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, learned from confirmed toxic ones that are not held out."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    rows = toxicity.score_toxicity(docs, labels, ~_held_out())
    return rows.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rate_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the documents that read like those labelled as good, by perplexity within their language."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    good = written(labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct(), "good_documents")
    return ngram_quality.rate_perplexity(docs.join(broadcast_if_small(good), "doc_id", "left"), F.col("good"))


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file from the folder that the environment variable TOKENIZER_DIR names, read on the driver."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 4096 tokens: where each piece went, and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_definition(), capacity=4096, end_id=2, with_ids=False).drop("ids")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what is left of every document without the passages of 200 bytes and more that repeat in the corpus."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def assign_shards(spark: SparkSession, data_dir: str, map_path: str | None = None) -> DataFrame:
    """Deal all documents over eight shards of nearly equal bytes, numbered within each shard.

    `map_path` keeps the versions of the slot map from run to run; by default a new folder is used.
    """
    map_path = map_path or new_work_dir(spark, "slot_map")
    rows, slots = sharding.shard_documents(read_table(spark, data_dir, "documents"), 8, map_path)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(slots.version).alias("map_version"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its group of near-duplicates, and keep the one with the smallest id."""
    groups = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def sample_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, favouring those whose words are like the benchmark's."""
    docs, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    rows = target_sampling.resample(docs, target, percent=25, min_words=20, seed=7)
    return rows.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every embedding in eight bytes, and report what each one and each label loses by it."""
    codes, codebooks = vector_codes.compress(read_table(spark, data_dir, "embeddings"), parts=8, entries=16, rounds=6)
    return codes.select("vec_id", "code", "error", "label_error",
                        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def remove_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what is left of every document without the windows of 20 words that an earlier place has."""
    rows = repeated_windows.remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
