"""Exact nearest vectors from an index of postings in order of impact.

Each component of a block's vectors has posting segments: the rows whose value
lies on the same step of a coarse scale. A query walks all segments by descending
impact, the most that a segment can add to a score, and adds it to the totals of
its rows. What a row has not met yet can only add less than the segment at hand.
The walk stops once this proves that few rows can be among the best, and
those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecount.llm.vectors import matrix, meet_in_blocks, one_for_each_id, whole_vectors

#: Width of a step of the coarse scale, in units of the vectors.
STEP = 8
#: Proofs that are tried during a walk, evenly spaced.
PROOFS = 16
#: The walk stops when at most one row in this many can still be among the best.
FEW = 32


class ImpactIndex:
    """Posting segments of a block of vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors.astype(np.int64)
        steps = self.vectors // STEP
        self.segments, component, low = [], [], []
        for i, values in enumerate(steps.T):
            order = np.argsort(values, kind="stable")
            starts = np.flatnonzero(np.diff(values[order], prepend=values[order[0]] - 1))
            self.segments += np.split(order, starts[1:])
            component += [i] * len(starts)
            low.append(values[order[starts]] * STEP)
        self.component = np.array(component)
        self.low = np.concatenate(low)
        self.first = np.flatnonzero(np.diff(self.component, prepend=-1))

    def _score(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ query

    def possible(self, query: np.ndarray, count: int, barred: np.ndarray) -> np.ndarray:
        """Rows that hold the ``count`` best scores and all ties with them, with few others; ``barred`` rows never count."""
        weight = query[self.component]
        most = np.maximum(weight * self.low, weight * (self.low + STEP - 1))
        least = np.minimum.reduceat(most, self.first)
        impact = most - least[self.component]
        largest = np.maximum.reduceat(impact, self.first)
        order = np.argsort(-impact, kind="stable")
        # The bits above all impacts count the segments that a row has met.
        shift = int(largest.sum()).bit_length()
        totals = np.zeros(len(self.vectors), np.int64)
        tried = -(-len(order) // PROOFS)
        for start in range(0, len(order), tried):
            for segment in order[start : start + tried]:
                totals[self.segments[segment]] += impact[segment] + (1 << shift)
            left = impact[order[start + tried]] if start + tried < len(order) else 0
            met = totals >> shift
            bound = totals - (met << shift) - met * left + np.minimum(largest, left).sum() + least.sum()
            bound[barred] = np.iinfo(np.int64).min
            leaders = np.argpartition(bound, -count)[-count:]
            open_rows = np.flatnonzero(bound >= self._score(leaders, query).min())
            if len(open_rows) * FEW <= len(totals):
                break
        return open_rows

    def best(self, query: np.ndarray, count: int, barred: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` rows with the highest inner products and those scores; ties go to earlier rows."""
        width = self.vectors.shape[1]
        query = np.pad(query[:width], (0, width - len(query[:width]))).astype(np.int64)
        rows = np.setdiff1d(np.arange(len(self.vectors)), barred)
        if len(rows) > count:
            rows = self.possible(query, count, barred)
        scores = self._score(rows, query)
        chosen = np.lexsort((rows, -scores))[:count]
        return rows[chosen], scores[chosen]


def nearest(queries: DataFrame, rows: DataFrame, count: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` rows with the highest inner product for each query.

    Both tables have ``id`` and ``vector``, as ``whole_vectors`` gives them. Rows with a
    query's own id are no answers to it. Ties go to the smaller id. A query
    with fewer other rows gets them all; without rows or queries the result is
    empty. Repeated rows each count; of queries that repeat an id one is asked.
    """

    def answer(block: pd.DataFrame, asked: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = block["id"].to_numpy()
        index = ImpactIndex(matrix(block["vector"]))
        for batch in asked:
            found = []
            for query, vector in zip(batch["id"], batch["vector"]):
                own = np.arange(*np.searchsorted(ids, [query, query + 1]))
                best, scores = index.best(vector, count, own)
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores}))
            yield pd.concat(found)

    found = meet_in_blocks(rows, one_for_each_id(queries), answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth row of ``embeddings``."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(vectors.where("id % 50 = 0"), vectors)
