"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

Blocks of rows score themselves against all anchors, first to find each anchor's
positives, then to find what can lie in their windows. The pair scores are
keyed by (anchor, descending score, id) and sorted within partitions, so that one pass
over an anchor's pairs opens a window at each positive and fills it with the
negatives that follow. No anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecount.llm.shared import saved
from carecount.llm.vectors import matrix, meet_in_blocks, one_for_each_id, products, whole_vectors

#: Anchors that a block scores at a time.
ANCHORS = 256

PAIRS = "anchor_id long, score long, negative boolean, id long"


def _first(scores: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Those ``count`` of the ascending ``rows`` that score highest; ties go to earlier rows."""
    if len(rows) > count:
        least = np.partition(scores[rows], len(rows) - count)[len(rows) - count]
        rows = rows[scores[rows] >= least]
    return rows[np.argsort(-scores[rows], kind="stable")][:count]


def _scored(pick: Callable[[np.ndarray, np.ndarray, pd.Series], np.ndarray], negative: bool):
    """Pairs of each anchor with the rows of a block that ``pick`` chooses from the scores and the equal labels."""

    def answer(block: pd.DataFrame, asked: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, vectors = block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"])
        for batch in asked:
            for start in range(0, len(batch), ANCHORS):
                anchors = batch.iloc[start : start + ANCHORS]
                found = []
                for scores, anchor in zip(products(matrix(anchors["vector"]), vectors), anchors.itertuples()):
                    rows = pick(scores, labels == anchor.label, ids != anchor.id, anchor.positives)
                    found.append(pd.DataFrame({"anchor_id": anchor.id, "score": scores[rows], "negative": negative, "id": ids[rows]}))
                yield pd.concat(found).astype({"score": np.int64})

    return answer


def _filled_windows(count: int, least: int, most: int):
    """Stream sorted pair scores and yield the first ``count`` negatives in the window below each positive."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for pair in batch.itertuples(index=False):
                if pair.anchor_id != anchor:
                    anchor, windows = pair.anchor_id, []
                if not pair.negative:
                    windows.append([pair.id, pair.score, 0])
                    continue
                # Scores descend: a window that is full or lies above the pair gets no more.
                windows = [w for w in windows if w[2] < count and least * w[1] <= 100 * pair.score]
                for window in windows:
                    if 100 * pair.score <= most * window[1]:
                        window[2] += 1
                        found.append((anchor, window[0], window[2], pair.id, window[1], pair.score))
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return fill


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of every anchor.

    Both tables have ``id``, ``vector`` and ``label``; scores are inner products. An
    anchor's positives are the best ``positives`` rows of its label, and each of
    them gets the best ``negatives`` rows of other labels that score from ``least`` to ``most``
    percent of it. Ties go to the smaller id. Rows with a null label take no part,
    rows with an anchor's own id are none of its pairs. Repeated rows each count;
    of anchors that repeat an id one is used. Fewer rows, or none, give fewer results.
    """
    rows = saved(rows.where("label is not null"), "labelled-vectors").withColumn("positives", F.lit(None).cast("array<long>"))
    anchors = saved(one_for_each_id(anchors.where("label is not null")), "anchors")

    def alike(scores, same, other, _):
        return _first(scores, np.flatnonzero(same & other), positives)

    def in_a_window(scores, same, other, found):
        chosen = []
        for score in set(found):
            within = (100 * scores >= least * score) & (100 * scores <= most * score)
            chosen.append(_first(scores, np.flatnonzero(within & ~same & other), negatives))
        return np.unique(np.concatenate(chosen))

    asked = anchors.withColumn("positives", F.lit(None).cast("array<long>"))
    near = meet_in_blocks(rows, asked, _scored(alike, negative=False), PAIRS)
    nth = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    known = saved(near.withColumn("nth", nth).where(F.col("nth") <= positives).drop("nth"), "positives")
    asked = anchors.join(known.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives")), "id")
    below = meet_in_blocks(rows, asked.select(rows.columns), _scored(in_a_window, negative=True), PAIRS)
    key = ["anchor_id", F.desc("score"), "negative", "id"]
    in_order = known.unionByName(below).repartition("anchor_id").sortWithinPartitions(*key)
    return in_order.mapInPandas(
        _filled_windows(negatives, least, most),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``.

    Rows whose id is divisible by 7 take the next of ten labels, which stands for wrong labels.
    """
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(embeddings, "vec_id", "embedding", label.cast("long").alias("label"))
    return hard_negatives(vectors.where("id % 100 = 0"), vectors)
