"""Helpers that the corpus operators share: words, key ranges, written tables."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecount.sources.store import shared_root

#: A word is a run of characters other than ASCII white space.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Random 64-bit keys fall into this many ranges of equal width, whatever the table's size.
KEY_RANGE_BITS = 14


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def key_range(key: Column) -> Column:
    """The range that a 64-bit key lies in; ranges ascend with their keys."""
    return F.shiftright(key, 64 - KEY_RANGE_BITS).cast("int")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The lineage ends there, so a lost executor costs a read of files, and Spark
    knows the table's size when it plans a join with it.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/llm/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
