"""A corpus pipeline: from raw documents to packed training windows.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents. All but the last return
the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.host_rules import keep_good_documents
from wreckon.llm.mixing import mix_sources
from wreckon.llm.near_copies import drop_near_copies
from wreckon.llm.packing import pack_documents
from wreckon.llm.repeated_lines import drop_repeated_lines
from wreckon.llm.store import read_table, stored

NEAR_COPY_PERCENT = 80


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which have 80 % of their shingles in common."""
    return drop_near_copies(docs, NEAR_COPY_PERCENT)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents by source up to each source's target, repeated where it calls for it."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in the training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
