"""Where jobs keep what they write: models, merged dimensions, loads, streams.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; nothing is kept in
a machine-local temporary folder. Paths are plain Hadoop URIs, so the same code
runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "carecount"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/{ROOT_NAME}"


def dataset_key(tables_dir: str) -> str:
    """A short stable key for the data set a job reads, used to name its outputs."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder of one kind of output for the tables in ``tables_dir``."""
    return "/".join([shared_root(spark), dataset_key(tables_dir), *parts])


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable data set of format ``fmt``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def new_dir(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """A folder that no other run writes to, so that results read from it stay valid."""
    return work_dir(spark, tables_dir, kind, uuid4().hex)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back with its schema."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write one small JSON record (a marker or metadata) as a one-row table."""
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by ``write_json_record``; None when it is absent."""
    try:
        rows = spark.read.text(path).limit(1).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0]["value"]) if rows else None


#: Rows in one partition of a table that models are fitted on, until there are FIT_PARTITIONS of them.
FIT_PARTITION_ROWS = 50_000
FIT_PARTITIONS = 24

#: Rows that one partition may hold before there are more than FIT_PARTITIONS.
MAX_FIT_PARTITION_ROWS = 2_000_000


def fit_partitions(rows: int) -> int:
    """Number of partitions of a table of ``rows`` rows that models are fitted on.

    In every pass a tree learner shuffles the statistics of all tree nodes once for each
    partition, whatever the partition holds, so large tables get larger partitions, not many more.
    """
    dealt = min(FIT_PARTITIONS, -(-rows // FIT_PARTITION_ROWS))
    return max(8, dealt, -(-rows // MAX_FIT_PARTITION_ROWS))


def materialized(df: DataFrame, path: str, key: str = "visit_id") -> DataFrame:
    """Write ``df`` as Parquet under the shared folder ``path`` and read it back in a fixed layout.

    Used before iterative work (model fits): the lineage is cut, a lost
    executor costs a re-read of files instead of a replay of every upstream
    shuffle, and each pass scans only the columns it needs. Tree learners draw
    their samples partition by partition, so rows are dealt by ``key`` into a
    number of partitions that the row count alone decides, and sorted there:
    equal rows give equal models on any cluster.
    """
    df.write.mode("overwrite").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.repartition(fit_partitions(back.count()), key).sortWithinPartitions(key)
