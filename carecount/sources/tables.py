"""Readers of the stored star and scenario tables.

Tables live as Parquet under one folder, one dataset per table
(``<folder>/<name>.parquet``). Every read uses the declared schema, so column
pruning and predicate pushdown reach the scan and a drifted file fails fast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carecount.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the star by name with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Star:
    """The fact table and its three dimensions."""

    visits: DataFrame
    facilities: DataFrame
    services: DataFrame
    plans: DataFrame


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    return Star(
        visits=read_table(spark, tables_dir, "visits"),
        facilities=read_table(spark, tables_dir, "facilities"),
        services=read_table(spark, tables_dir, "services"),
        plans=read_table(spark, tables_dir, "plans"),
    )
