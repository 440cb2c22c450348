"""Shuffle rows reproducibly into shards whose place can be computed.

Rows get global numbers 0 to n-1, and a Feistel network permutes those numbers:
it is a bijection on a power of four, and a number that falls outside the table
walks along its cycle until it is inside. The permuted number modulo the shard
count is the shard, the quotient is the slot. ``place_of`` and ``row_at``
compute both directions for single rows without touching the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecount.llm.shared import key_range, read_documents, saved

ROUNDS = 6
SEED = 20_240_229


def _mixed_bits(half: np.ndarray, number: int, seed: int) -> np.ndarray:
    """Pseudo-random 64-bit words from half blocks, one function for each round."""
    x = half + np.uint64((seed * 0x9E3779B97F4A7C15 + number * 0xD1B54A32D192ED03) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """A fixed pseudo-random bijection of 0 to n-1, applied to each of ``numbers``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(numbers, dtype=np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for number in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_mixed_bits(left, number, seed) & mask), left
            else:
                left, right = right, left ^ (_mixed_bits(right, number, seed) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def place_of(row: int, n: int, shards: int, seed: int = SEED) -> tuple[int, int]:
    """Shard and slot of the row with number ``row`` in a table of ``n`` rows."""
    slot, shard = divmod(int(permute(np.array([row]), n, seed)[0]), shards)
    return shard, slot


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = SEED) -> int:
    """Number of the row that lies at a shard's slot."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def shard_rows(rows: DataFrame, order: list[str], shards: int = 16, seed: int = SEED) -> DataFrame:
    """``rows`` with a ``shard`` and a ``slot`` in place of columns of those names.

    Rows are numbered by the hash of their ``order`` columns, then by the
    columns themselves: hashed keys fill fixed key ranges evenly, so the
    numbering needs one count for each range and no global sort. Shard sizes
    differ by one row at most and slots have no gaps. Nulls hash like values;
    rows equal in all ``order`` columns are interchangeable. An empty table
    stays empty.
    """
    keyed = rows.select(
        F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
        F.xxhash64(*order).alias("key"),
        *[F.col(c).alias(f"by_{i}") for i, c in enumerate(order)],
    ).withColumn("range", key_range(F.col("key")))
    counts = keyed.groupBy("range").count()
    before = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = saved(counts.select(F.col("range").alias("of_range"), before.alias("before"), "count"), "shard-offsets")
    n = offsets.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    within = Window.partitionBy("range").orderBy("key", *[f"by_{i}" for i in range(len(order))])
    # One row for each key range: 2^14 at most.
    numbered = keyed.withColumn("nth", F.row_number().over(within)).join(
        F.broadcast(offsets.drop("count")), F.col("range") == F.col("of_range")
    )
    placed = numbered.select("row", permuted(F.col("before") + F.col("nth") - 1).alias("place"))
    return placed.select(
        "row.*",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 16 shards of equal row counts, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    sized = read_documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shard_rows(saved(sized, "shard-sizes"), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
