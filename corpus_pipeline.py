"""Raw documents to packed training windows, in stages.

Each stage takes ``(spark, docs, folder)`` and works on what the one before
it kept.  ``run`` applies them to the table ``documents`` of a folder and
writes each result to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm import near_duplicates, packing, quality_rules, repeats
from callmart.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.clean_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return near_duplicates.one_of_each_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of 100 bytes or more that an earlier document has."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in windows of 2048."""
    return packing.pack_documents(docs, "byte_bpe_50k.json", end_id=1)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
