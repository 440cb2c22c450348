"""Score documents for quality with gradient-boosted trees over their statistics.

The statistics of every text are computed once and written. A bounded sample of
labelled documents trains the trees on binned statistics, with one histogram of
gradients for each tree level. The trees are complete binary trees laid out in
arrays, so a batch of documents walks all of them with a few numpy operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecount.llm.shared import read_documents, saved

#: Labelled documents that the trees learn from at most, chosen by hash.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_LEAF, SHRINK = 60, 4, 64, 0.15, 20.0, 1.0
MARKS = b"!?.,;:#*$%&|<>@=_-/\\\"'()[]{}"


def statistics(text: str | None) -> list[float]:
    """Size, vocabulary, line and character statistics of a whole text; zeros where there is none."""
    raw = (text or "").encode("utf-8", "replace")
    n = max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    found = (text or "").split()
    lines = [line for line in (text or "").split("\n") if line.strip()]
    n_words, n_lines = max(1, len(found)), max(1, len(lines))
    return [
        np.log1p(len(raw)),
        np.log1p(len(found)),
        len(raw) / n_words,
        len(set(found)) / n_words,
        len(set(lines)) / n_lines,
        n_words / n_lines,
        counts[65:91].sum() / n,
        counts[97:123].sum() / n,
        counts[48:58].sum() / n,
        counts[128:].sum() / n,
        *(counts[list(MARKS)] / n),
    ]


class Trees(NamedTuple):
    """Complete trees in heap order: inner nodes hold a feature and a limit, leaves a value."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        node = np.zeros((len(rows), len(self.features)), dtype=np.int64)
        tree, row = np.arange(len(self.features)), np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            right = rows[row, self.features[tree, node]] > self.limits[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.leaves[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on logistic loss. Without rows every score is one half."""
    inner = 2**DEPTH - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    features = np.zeros((TREES, inner), dtype=np.int64)
    limits = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    if not len(rows):
        return Trees(features, limits, leaves, base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    total = np.full(len(rows), base)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            cells = (node - first) * BINS
            best_gain, best_feature, best_bin = np.full(width, 1e-9), np.zeros(width, int), np.full(width, BINS)
            for feature, column in enumerate(binned):
                g, h, n = (np.bincount(cells + column, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, bend, None))
                left, right = g**2 / (h + SHRINK), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + SHRINK)
                gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + SHRINK)
                gain[(n < LEAST_LEAF) | (n[:, -1:] - n < LEAST_LEAF)] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best_gain
                best_gain[better] = gain[np.arange(width), at][better]
                best_feature[better], best_bin[better] = feature, at[better]
            features[tree, first : first + width] = best_feature
            limits[tree, first : first + width] = [
                edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(best_feature, best_bin, strict=True)
            ]
            at = node - first
            node = 2 * node + 1 + (binned[best_feature[at], np.arange(len(rows))] > best_bin[at])
        leaf = node - inner
        step = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + SHRINK)
        leaves[tree] = step
        total += step[leaf]
    return Trees(features, limits, leaves, base)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good texts; rows with a null
    are passed over. Scores depend on the text alone. Null and empty texts are
    scored by their zero statistics, and repeated documents score alike.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts])

    table = saved(documents.select("doc_id", measured("text").alias("statistics")), "quality-statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = (
        table.where(~is_held_out(F.col("doc_id")))
        .join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label", "statistics")
        .limit(TRAINING_DOCUMENTS)
        .toPandas()
    )
    rows = np.array(chosen["statistics"].tolist(), dtype=float).reshape(len(chosen), len(statistics("")))
    trees = train(rows, chosen["label"].to_numpy(dtype=float))

    @F.pandas_udf("double")
    def scored(statistics: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack(statistics.to_numpy())) if len(statistics) else [], dtype=float)

    return table.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), scored("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of ``documents``, learned from ``labels``."""
    return score_quality(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
