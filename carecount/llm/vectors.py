"""Vectors of small integers, and blocks of them in which every query meets every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecount.llm.shared import saved

#: Components are rounded down to this fraction of 1.
STEPS = 256
#: Components must be smaller than this, so that no sum of products leaves the whole numbers of a double.
LIMIT = 1024
#: Rows of one block on average; a task holds one block and its index.
BLOCK_ROWS = 16_384


def whole_vectors(rows: DataFrame, vector_id: str, embedding: str, *others: Column | str) -> DataFrame:
    """``id, vector`` and ``others`` of the rows that have a usable vector; components become whole 256ths.

    Left out are rows whose id or vector is null, and vectors with a component
    that is null, not finite or 1024 and more in size.
    """
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    known = rows.where(F.col(vector_id).isNotNull() & F.col(embedding).isNotNull() & usable)
    return known.select(F.col(vector_id).cast("long").alias("id"), whole.alias("vector"), *others)


def one_for_each_id(queries: DataFrame) -> DataFrame:
    """One row for each id; of rows that repeat an id, the one whose other columns are smallest."""
    others = [c for c in queries.columns if c != "id"]
    return queries.groupBy("id").agg(F.min(F.struct(*others)).alias("row")).select("id", "row.*")


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), max([1, *map(len, vectors)])))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, over the components that both have."""
    width = min(queries.shape[1], rows.shape[1])
    return queries[:, :width] @ rows[:, :width].T


def meet_in_blocks(
    rows: DataFrame, queries: DataFrame, answer: Callable[[pd.DataFrame, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """What ``answer`` yields for each block of ``rows`` and all ``queries``.

    Both tables have the same columns. Rows are dealt into blocks of about equal
    size, whatever their ids; each block is one task, which holds the block in
    ascending order of id while the queries stream past in batches.
    """
    rows = saved(rows, "vectors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = (
        rows.select(dealt.alias("block"), F.lit(False).alias("asks"), "*")
        .unionByName(queries.select(every.alias("block"), F.lit(True).alias("asks"), "*"))
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("asks", "id")
        .drop("block")
    )

    def answered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, asking = [], None
        for batch in batches:
            held.append(batch[~batch["asks"]])
            if batch["asks"].any():
                asking = batch[batch["asks"]]
                break
        if asking is None or not sum(map(len, held)):
            return

        def questions() -> Iterator[pd.DataFrame]:
            yield asking
            yield from batches

        yield from answer(pd.concat(held, ignore_index=True), questions())

    return met.mapInPandas(answered, schema)
