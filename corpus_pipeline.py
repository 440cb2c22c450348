"""Prepare ``documents`` for training: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, documents, tables_dir) and returns the documents that it
keeps; the last adds each document's shard and slot. Documents are dropped by
an anti-join with the ids that a stage rejects, so a row without an id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecount.llm import contamination, mixing, neardup, outliers, sharding
from carecount.llm.shared import read_documents, saved


def _without(documents: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``documents`` without the rejected ids; few enough of them are broadcast by their size."""
    return documents.join(saved(rejected.select("doc_id").distinct(), name).hint("shuffle_hash"), "doc_id", "left_anti").select(
        documents.columns
    )


def keep_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return _without(documents, outliers.quality_verdicts(documents).where("not kept"), "rejected-quality")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return _without(documents, neardup.near_duplicates(documents).where("not kept"), "rejected-copies")


def drop_benchmark_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Short items may stand in any text, so they reject none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.find_items(documents, benchmark, least_chars=contamination.SHORT)
    return _without(documents, found, "rejected-benchmark")


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed(documents)


def place_in_shards(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.shard_rows(documents, ["doc_id", "text"])


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    documents = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
