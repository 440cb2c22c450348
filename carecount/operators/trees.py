"""Random forests and boosted trees for regression, fitted on tables of any size.

Each feature is cut into at most ``BINS`` ranges, so a partition of the training
rows is one small matrix of bytes that stays cached during the fit. Trees grow level
by level. In each pass every partition sums the targets of its rows by tree node,
feature and range. For a forest the sums are added up in a shuffle, which also finds the
best split of each node, and only the splits reach the driver. Which node a row has reached is
found from the splits made so far, so nothing is kept for each row and tree.

Targets are whole multiples of a small unit, so their sums are exact and the fitted
trees do not depend on the order in which partitions are added up.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Ranges of a feature.
BINS = 32
#: Values with their counts that a partition gives for a feature, to find its ranges.
SUMMARY = 256
#: The cut of a node that is not split.
NO_CUT = 255
#: Rows that go through a tree together, small enough for a processor's cache.
CHUNK = 1 << 15
#: Nodes whose sums are added up together.
NODES = 256
#: Bits of a target as a whole number.
TARGET_BITS = 22
#: Stages of boosting after which residuals are computed from the labels again, which bounds their lineage.
STAGES = 25
#: Rows that one task of boosting takes at least: its many passes are short, so starting a task must not outweigh them.
TASK_ROWS = 200_000


def summary(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and their counts, or evenly spaced quantiles when there are many."""
    found, where = np.unique(values, return_inverse=True)
    counts = np.bincount(where, counts, len(found))
    if len(found) <= SUMMARY:
        return found, counts
    below = counts.cumsum()
    return found[np.searchsorted(below, (np.arange(SUMMARY) + 0.5) / SUMMARY * below[-1])], np.full(SUMMARY, below[-1] / SUMMARY)


def limits(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Limits between at most ``BINS`` ranges that hold about equally many rows."""
    found, where = np.unique(values, return_inverse=True)
    below = np.bincount(where, counts).cumsum()
    last = np.arange(len(found) - 1)
    if len(found) > BINS:
        last = np.unique(np.searchsorted(below, np.arange(1, BINS) / BINS * below[-1]))
        last = last[last < len(found) - 1]
    return (found[last] + found[last + 1]) / 2


def _feature_limits(rows: DataFrame, inputs: list[str]) -> list[np.ndarray]:
    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [[summary(batch[name].to_numpy(), np.ones(len(batch))) for name in inputs] for batch in batches]
        for i, found in enumerate(zip(*parts, strict=True)):
            values, counts = summary(*(np.concatenate(part) for part in zip(*found, strict=True)))
            yield pd.DataFrame({"feature": i, "value": values, "rows": counts})

    found = rows.select(*inputs).mapInPandas(summaries, "feature int, value double, rows double")
    found = found.groupBy("feature", "value").agg(F.sum("rows").alias("rows")).toPandas()
    parts = [found[found["feature"] == i] for i in range(len(inputs))]
    return [limits(part["value"].to_numpy(), part["rows"].to_numpy()) for part in parts]


def binned(columns: list[np.ndarray], edges: list[np.ndarray]) -> np.ndarray:
    """The range of each value, one row of the result for each feature; NaN is in the last one."""
    return np.stack([np.searchsorted(e, column).astype(np.uint8) for e, column in zip(edges, columns, strict=True)])


def reached(bins: np.ndarray, rows: np.ndarray, features: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
    """The node, counted from the left, that each of the ``rows`` reaches on level ``depth`` of a tree."""
    flat, offsets = bins.ravel(), features.astype(np.intp) * bins.shape[1]
    node = np.zeros(len(rows), np.intp)
    for level in range(depth):
        inner = slice(2**level - 1, 2 ** (level + 1) - 1)
        right = flat.take(offsets[inner].take(node) + rows) > cuts[inner].take(node)
        node = 2 * node + right
    return node


def node_sums(
    bins: np.ndarray, target: np.ndarray, weights: np.ndarray, features: np.ndarray, cuts: np.ndarray,
    level: int, slots: np.ndarray, tried: np.ndarray,
) -> np.ndarray:
    """Weights and weighted targets by tried feature, open node and range.

    ``slots`` numbers the open nodes of the level, -1 for the others, and ``tried`` has their features.
    """
    n_open, n_tried = tried.shape
    # Rows in closed nodes are added up behind the last open one. Nodes that try all features take whole columns.
    size, whole = (n_open + 1) * BINS, n_tried == len(bins)
    sums = np.zeros((2, n_tried, size))
    slots = np.where(slots < 0, n_open, slots)
    flat, offsets = bins.ravel(), np.vstack([tried, tried[:1]]).astype(np.intp) * bins.shape[1]
    drawn = np.arange(len(weights)) if whole else np.flatnonzero(weights)
    chunk = max(CHUNK, size)
    for start in range(0, len(drawn), chunk):
        rows = drawn[start : start + chunk]
        slot = np.concatenate([slots.take(reached(bins, rows[i : i + CHUNK], features, cuts, level)) for i in range(0, len(rows), CHUNK)])
        weight = weights.take(rows).astype(float)
        weighted, first = weight * target.take(rows), slot * BINS
        for i in range(n_tried):
            cells = first + (bins[i, start : start + chunk] if whole else flat.take(offsets[:, i].take(slot) + rows))
            sums[0, i] += np.bincount(cells, weight, size)
            sums[1, i] += np.bincount(cells, weighted, size)
    return sums.reshape(2, n_tried, n_open + 1, BINS)[:, :, :n_open]


def shortened(sums: np.ndarray) -> np.ndarray:
    """The same numbers in half the bytes if they fit exactly, as most sums of counts do."""
    short = sums.astype(np.float32)
    return short if np.array_equal(short, sums) else sums


def best_splits(sums: np.ndarray, least: int) -> np.ndarray:
    """For each node: the tried feature and its last range on the left, and weight and target of both sides.

    The split that lowers the squared error most is taken, among those with ``least`` rows on
    both sides. The first value is -1 for a node without one.
    """
    left = sums.cumsum(axis=3)
    total = left[..., -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = total[1] ** 2 / total[0]
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole
        gain[~((left[0] >= least) & (right[0] >= least) & (gain > 1e-12 * whole))] = 0
    n_open = gain.shape[1]
    gain = gain.transpose(1, 0, 2).reshape(n_open, -1)
    at, node = gain.argmax(axis=1), np.arange(n_open)
    feature, cut = at // BINS, at % BINS
    sides = [side[kind, feature, node, cut] for side in (left, right) for kind in (0, 1)]
    return np.stack([np.where(gain[node, at] > 0, feature, -1), cut, *sides], axis=1)


def grown(
    blocks: RDD, trees: range, n_features: int, n_tried: int, depth: int, least: int, seed: int,
    draw: Callable[[np.random.Generator, int], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, cuts and leaf means of regression trees, grown together on the target of ``blocks``.

    A block is the number of a partition, its binned features and its target. ``draw``
    gives the weights with which a number of rows takes part in a tree.
    """
    features, cuts = np.zeros((len(trees), 2**depth - 1), np.uint8), np.full((len(trees), 2**depth - 1), NO_CUT, np.uint8)
    means = np.zeros((len(trees), 1))
    slots = np.zeros((len(trees), 1), np.intp)
    choice = np.random.default_rng([seed, trees.start])
    for level in range(depth):
        n_open = slots.max(axis=1) + 1
        if not n_open.any():
            means = np.repeat(means, 2 ** (depth - level), axis=1)
            break
        tried = [np.sort(choice.random((n, n_features)).argsort(axis=1)[:, :n_tried], axis=1).astype(np.uint8) for n in n_open]

        def summed(found, level=level, slots=slots, tried=tried, features=features, cuts=cuts):
            for part, bins, target in found:
                for i in np.flatnonzero([len(t) for t in tried]):
                    weights = draw(np.random.default_rng([seed, trees[i], part]), len(target))
                    sums = node_sums(bins, target, weights, features[i], cuts[i], level, slots[i], tried[i])
                    for first in range(0, sums.shape[2], NODES):
                        yield (int(i), first), shortened(sums[:, :, first : first + NODES])

        tasks = min(blocks.getNumPartitions(), int(sum(-(-n_open // NODES))))
        added, split_of = lambda one, other: np.add(one, other, dtype=float), lambda sums: best_splits(sums.astype(float), least)
        if len(trees) == 1:  # the sums of one tree are small enough to do without a shuffle
            splits = [(key, split_of(sums)) for key, sums in blocks.mapPartitions(summed).reduceByKeyLocally(added).items()]
        else:
            splits = blocks.mapPartitions(summed).reduceByKey(added, tasks).mapValues(split_of).collect()
        means, following = np.repeat(means, 2, axis=1), np.full((len(trees), 2 ** (level + 1)), -1, np.intp)
        for (i, first), found in splits:
            if level == 0:
                means[i] = (found[0, 3] + found[0, 5]) / max(1, found[0, 2] + found[0, 4])
            node = np.flatnonzero(slots[i] >= 0)[first : first + len(found)]
            split = found[:, 0] >= 0
            node, own, found = node[split], np.arange(first, first + len(found))[split], found[split]
            features[i, 2**level - 1 + node] = tried[i][own, found[:, 0].astype(int)]
            cuts[i, 2**level - 1 + node] = found[:, 1]
            for side in (0, 1):
                weight, target = found[:, 2 + 2 * side], found[:, 3 + 2 * side]
                means[i, 2 * node + side] = target / weight
                following[i, 2 * node + side] = np.where(weight >= 2 * least, 0, -1)
        slots = np.where(following < 0, -1, (following >= 0).cumsum(axis=1) - 1)
    return features, cuts, means


def leaf_values(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """The value of one tree for every row."""
    rows, depth = np.arange(bins.shape[1]), leaves.size.bit_length() - 1
    parts = [leaves.take(reached(bins, rows[i : i + CHUNK], features, cuts, depth)) for i in range(0, len(rows), CHUNK)]
    return np.concatenate([np.empty(0), *parts])


def _blocks(rows: DataFrame, inputs: list[str], label: str, edges: list[np.ndarray], unit: float, mean: int) -> RDD:
    """Number, binned features and target of each partition that has rows; targets are distances from the mean."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins = binned([batch[c].to_numpy() for c in inputs], edges)
            target = np.rint(batch[label].to_numpy() / unit) - mean
            yield pd.DataFrame({"bins": [bins.tobytes()], "target": [target.tobytes()]})

    def joined(part: int, found: Iterator) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        parts = [(np.frombuffer(row["bins"], np.uint8).reshape(len(inputs), -1), np.frombuffer(row["target"])) for row in found]
        if parts:
            yield part, np.concatenate([bins for bins, _ in parts], axis=1), np.concatenate([target for _, target in parts])

    return rows.select(*inputs, label).mapInPandas(packed, "bins binary, target binary").rdd.mapPartitionsWithIndex(joined)


def boosting_tasks(rows: int, partitions: int) -> int:
    """Number of tasks that pass over the partitions of a table while trees are boosted on it."""
    return max(1, min(partitions, -(-rows // TASK_ROWS)))


def _target_scale(rows: DataFrame, label: str) -> tuple[float, int, int]:
    """The unit of the targets, a power of two so that counts below 2^22 stay exact, the mean label in it, and the number of rows."""
    largest, mean, n = rows.agg(F.max(F.abs(label)), F.avg(label), F.count(label)).first()
    if largest is None:
        raise ValueError("there are no rows to fit trees on")
    unit = 2.0 ** (math.frexp(largest)[1] - TARGET_BITS)
    return unit, round(mean / unit), n


def _poisson(random: np.random.Generator, n: int) -> np.ndarray:
    """How often each row is drawn when as many rows are drawn with replacement."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
    times = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    return times.take(random.integers(1 << 16, size=n, dtype=np.uint16))


def fit_forest(
    rows: DataFrame, inputs: list[str], label: str, *, numTrees: int, maxDepth: int, minInstancesPerNode: int, seed: int
) -> "TreesModel":
    """A random forest: each tree on rows drawn with replacement, each split among the root of the number of features."""
    (unit, mean, _), edges = _target_scale(rows, label), _feature_limits(rows, inputs)
    mean = mean >> 14 << 14  # a round number keeps the sums short
    blocks = _blocks(rows, inputs, label, edges, unit, mean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_tried = math.ceil(math.sqrt(len(inputs)))
        features, cuts, leaves = grown(blocks, range(numTrees), len(inputs), n_tried, maxDepth, minInstancesPerNode, seed, _poisson)
    finally:
        blocks.unpersist()
    return TreesModel(inputCols=inputs, trees=_packed(edges, features, cuts, (leaves + mean) * unit), voters=numTrees)


def fit_boosted(
    rows: DataFrame, inputs: list[str], label: str,
    *, maxIter: int, maxDepth: int, stepSize: float, subsamplingRate: float, minInstancesPerNode: int, seed: int,
) -> "TreesModel":
    """Trees boosted on squared loss: each one is fitted to what the ones before it leave, on a random share of the rows."""
    (unit, mean, n), edges = _target_scale(rows, label), _feature_limits(rows, inputs)

    def share(random: np.random.Generator, n: int) -> np.ndarray:
        return (random.random(n, np.float32) < subsamplingRate).astype(np.uint8)

    def without(trees: list) -> Callable:
        def residuals(block: tuple) -> tuple:
            part, bins, target = block
            for features, cuts, leaves in trees:
                target = target - leaf_values(bins, features, cuts, leaves)
            return part, bins, target

        return residuals

    blocks = _blocks(rows, inputs, label, edges, unit, mean)
    first = blocks.coalesce(boosting_tasks(n, blocks.getNumPartitions())).persist(StorageLevel.MEMORY_AND_DISK)
    trees, left = [], first
    try:
        for stage in range(maxIter):
            before = left
            if stage:
                left = first.map(without(list(trees))) if stage % STAGES == 0 else before.map(without(trees[-1:]))
                left.persist(StorageLevel.MEMORY_AND_DISK)
            found = grown(left, range(stage, stage + 1), len(inputs), len(inputs), maxDepth, minInstancesPerNode, seed, share)
            # Whole steps keep the residuals whole, and so their sums exact.
            trees.append((found[0][0], found[1][0], np.rint(stepSize * found[2][0])))
            if before is not first and before is not left:
                before.unpersist()
    finally:
        left.unpersist()
        first.unpersist()
    features, cuts, leaves = (np.stack(part) for part in zip(*trees, strict=True))
    return TreesModel(inputCols=inputs, trees=_packed(edges, features, cuts, leaves * unit), base=mean * unit)


def _packed(edges: list[np.ndarray], features: np.ndarray, cuts: np.ndarray, leaves: np.ndarray) -> str:
    text = lambda array: base64.b64encode(zlib.compress(array.tobytes())).decode()
    state = {"edges": [e.tolist() for e in edges], "features": text(features), "cuts": text(cuts), "leaves": text(leaves)}
    return json.dumps(state | {"trees": len(leaves)})


def _unpacked(state: str) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    state = json.loads(state)
    array = lambda name, kind: np.frombuffer(zlib.decompress(base64.b64decode(state[name])), kind).reshape(state["trees"], -1)
    return [np.array(e, float) for e in state["edges"]], array("features", np.uint8), array("cuts", np.uint8), array("leaves", float)


class TreesModel(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts ``base`` plus the sum of all trees' values divided by ``voters``; a missing feature goes to the right."""

    trees = Param(Params._dummy(), "trees", "JSON of feature limits, splits and leaf values", typeConverter=TypeConverters.toString)
    base = Param(Params._dummy(), "base", "prediction without any tree", typeConverter=TypeConverters.toFloat)
    voters = Param(Params._dummy(), "voters", "number of trees that are averaged, 1 for a sum", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, predictionCol="prediction", trees="{}", base=0.0, voters=1):
        super().__init__()
        self._setDefault(predictionCol="prediction", trees="{}", base=0.0, voters=1)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        state = df.sparkSession.sparkContext.broadcast(_unpacked(self.getOrDefault(self.trees)))
        base, voters = self.getOrDefault(self.base), self.getOrDefault(self.voters)

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            edges, *trees = state.value
            bins = binned([column.to_numpy(float) for column in columns], edges)
            total = np.zeros(bins.shape[1])
            for tree in zip(*trees, strict=True):
                total += leaf_values(bins, *tree)
            return pd.Series(base + total / voters)

        return df.withColumn(self.getPredictionCol(), predicted(*[F.col(c).cast("double") for c in self.getInputCols()]))
