"""Tree models checked against plain NumPy sums, and for what grows with the rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecount.operators import trees


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label depends on ``a`` and, where that is large, on ``b``."""
    draw = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000.0
    made = spark.range(6000, numPartitions=3).select("id", draw(1).alias("a"), draw(2).alias("b"), draw(3).alias("c"), draw(4).alias("d"))
    return made.withColumn("label", F.when(F.col("a") > 0.5, F.when(F.col("b") > 0.25, 40.0).otherwise(10.0)).otherwise(3.0)).cache()


SETTINGS = {"maxDepth": 4, "minInstancesPerNode": 10, "seed": 42}


def test_node_sums_equal_plain_sums():
    random = np.random.default_rng(5)
    bins, target = random.integers(trees.BINS, size=(5, 4000), dtype=np.uint8), random.integers(-50, 50, 4000).astype(float)
    weights = random.integers(3, size=4000).astype(np.uint8)
    features, cuts = np.array([2, 0, 1], np.uint8), np.array([15, 7, trees.NO_CUT], np.uint8)
    node = np.where(bins[2] > 15, 2, np.where(bins[0] > 7, 1, 0))
    slots = np.array([0, 1, -1, -1])
    for tried in (np.array([[1, 4], [0, 3]], np.uint8), np.tile(np.arange(5, dtype=np.uint8), (2, 1))):
        sums = trees.node_sums(bins, target, weights, features, cuts, 2, slots, tried)
        for slot in (0, 1):
            for i, feature in enumerate(tried[slot]):
                here = node == slot
                assert np.array_equal(sums[0, i, slot], np.bincount(bins[feature][here], weights[here], trees.BINS))
                assert np.array_equal(sums[1, i, slot], np.bincount(bins[feature][here], (weights * target)[here], trees.BINS))


def test_best_split_leaves_enough_rows_on_both_sides():
    sums = np.zeros((2, 1, 2, trees.BINS))
    sums[0, 0, :, :3], sums[1, 0, 0, :3] = (5, 20, 20), (500, 0, 200)
    feature, cut, *sides = trees.best_splits(sums, 10)[0]
    assert (feature, cut, sides) == (0, 1, [25, 500, 20, 200])
    assert trees.best_splits(sums, 10)[1][0] == -1  # equal targets need no split


@pytest.mark.parametrize("fit", [
    lambda rows: trees.fit_forest(rows, ["a", "b", "c", "d"], "label", numTrees=20, **SETTINGS),
    lambda rows: trees.fit_boosted(rows, ["a", "b", "c", "d"], "label", maxIter=30, stepSize=0.3, subsamplingRate=0.8, **SETTINGS),
])
def test_trees_learn_the_rule_and_refit_alike(spark, rows, fit, tmp_path):
    model = fit(rows)
    error = model.transform(rows).agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    assert error < 0.3 * rows.agg(F.stddev_pop("label")).first()[0]
    model.write().save(str(tmp_path / "model"))
    again = trees.TreesModel.load(str(tmp_path / "model"))
    assert again.getOrDefault("trees") == model.getOrDefault("trees") == fit(rows).getOrDefault("trees")


def test_a_fit_keeps_a_few_bytes_for_each_row(spark, rows):
    """The forest used to keep the draws and nodes of all its trees for every row, which filled the disk."""
    edges = [np.linspace(0, 1, trees.BINS + 1)[1:-1]] * 4
    blocks = trees._blocks(rows, ["a", "b", "c", "d"], "label", edges, 1.0, 0)
    sizes = blocks.map(lambda block: (len(block[2]), block[1].nbytes + block[2].nbytes)).collect()
    assert sum(n for n, _ in sizes) == 6000 and all(size == 12 * n for n, size in sizes)


def test_no_rows_are_an_error(rows):
    with pytest.raises(ValueError):
        trees.fit_forest(rows.where("label < 0"), ["a"], "label", numTrees=2, **SETTINGS)


def test_small_tables_are_boosted_with_few_tasks():
    """Every pass starts all tasks anew, which took longer than adding up the rows of a small table."""
    assert [trees.boosting_tasks(n, parts) for n, parts in ((1, 8), (48_000, 8), (480_000, 10), (48_000_000, 24))] == [1, 1, 3, 24]
