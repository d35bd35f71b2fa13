"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask secrets, pack.

Each stage takes the documents that the one before it kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontaminate, near_dedup, packing, quality_rules, secret_scan
from encore.llm.queries import tokenizer_definition
from encore.sources.tables import read_table, written


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the standard quality policy rejects: also those with a null text or without words.

    Each row is judged by itself, so repeated rows stay or go together.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")  # measurements stay apart from the table's own columns
    return quality_rules.ledger(rows).where(quality_rules.kept_by(quality_rules.STANDARD_POLICY)).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group that shares at least 80 % of its 5-word shingles, that with the smallest doc_id.

    Of repeated rows one stays. Texts without words are in no group and stay.
    """
    return near_dedup.drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark; null texts have none and stay."""
    rows = decontaminate.contamination(docs.select(F.struct("*").alias("row"), "text"), read_table(spark, data_dir, "benchmark"))
    return rows.where(~F.col("contaminated")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in every text, live-looking ones and examples differently; all rows stay, null texts as they are."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens; a null text is an empty document."""
    return packing.pack_documents(docs, tokenizer_definition(), capacity=4096, end_id=2)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
