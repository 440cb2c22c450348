"""Vector search and hard negatives against plain versions, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from carecount.llm import vectors
from carecount.llm.negatives import hard_negatives
from carecount.llm.search import ImpactIndex, nearest
from carecount.llm.vectors import whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, score int"


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random vectors with ties, repeated rows and unusable vectors, all made up for the tests."""
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).round(1).tolist(), int(draw.integers(3)), "x", "y", 1) for i in range(400)]
    rows += [(400 + i, rows[i % 7][1], i % 3, "x", "y", 1) for i in range(60)] + rows[:3]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e9] * 8]
    rows += [(500 + 10 * i, v, 1, "x", "y", 1) for i, v in enumerate(odd)] + [(None, [0.1] * 8, 1, "x", "y", 1), (601, [0.5] * 8, None, "x", "y", 1)]
    rows += [(610, [0.5, 0.5], 1, "x", "y", 1), (620, [], 1, "x", "y", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_rows(rows) -> list[tuple[int, np.ndarray, int | None]]:
    out = []
    for row in rows.collect():
        usable = row.embedding is not None and all(x is not None and abs(x) < 1024 for x in row.embedding)
        if row.vec_id is not None and usable:
            whole = np.floor(256 * np.array(row.embedding, np.float64)).astype(int)
            out.append((row.vec_id, np.pad(whole, (0, 8 - len(whole))), row.label))
    return sorted(out, key=lambda r: r[0])


def ranked(query, rows, count):
    scores = [(-int(query[1] @ v), i) for i, v, _ in rows if i != query[0]]
    return [(i, -s) for s, i in sorted(scores)[:count]]


@pytest.mark.parametrize("block_rows", [50, 16_384])
def test_nearest_finds_what_a_full_comparison_finds(monkeypatch, embeddings, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    rows = whole_vectors(embeddings, "vec_id", "embedding")
    found = {}
    for row in nearest(rows.where("id % 10 = 0"), rows).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    plain = plain_rows(embeddings)
    assert found == {q[0]: ranked(q, plain, 5) for q in plain if q[0] % 10 == 0}


def test_a_walk_stops_early_only_with_the_right_rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 32)) * 60
    block = np.floor(centres[draw.integers(40, size=4000)] + draw.normal(size=(4000, 32)) * 5)
    index = ImpactIndex(block)
    for i in range(0, 4000, 400):
        rows, scores = index.best(block[i], 5, np.array([i]))
        every = block @ block[i]
        every[i] = -np.inf
        assert list(rows) == list(np.lexsort((np.arange(4000), -every))[:5])
        assert list(scores) == list(every[rows])
        assert len(index.possible(block[i].astype(np.int64), 5, np.array([i]))) < 4000 / 30


def plain_negatives(plain, positives=5, negatives=10):
    out = set()
    anchors = {i: (i, v, label) for i, v, label in reversed(plain) if i % 10 == 0 and label is not None}
    known = [r for r in plain if r[2] is not None]
    for anchor in anchors.values():
        same = ranked(anchor, [r for r in known if r[2] == anchor[2]], positives)
        other = ranked(anchor, [r for r in known if r[2] != anchor[2]], len(plain))
        for positive, score in same:
            window = [r for r in other if 30 * score <= 100 * r[1] <= 90 * score][:negatives]
            out |= {(anchor[0], positive, n, i, score, s) for n, (i, s) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("block_rows", [50, 16_384])
def test_hard_negatives_equal_a_full_comparison(monkeypatch, embeddings, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    unique = embeddings.dropDuplicates(["vec_id"])
    rows = whole_vectors(unique, "vec_id", "embedding", "label")
    found = [tuple(r) for r in hard_negatives(rows.where("id % 10 = 0"), rows).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == plain_negatives(plain_rows(unique))


def test_repeated_anchors_and_empty_tables(embeddings):
    rows = whole_vectors(embeddings, "vec_id", "embedding", "label")
    repeated = hard_negatives(rows.where("id = 0"), rows)
    assert {r.anchor_id for r in repeated.collect()} == {0}
    none = rows.where("id < 0")
    assert nearest(none, rows).isEmpty() and nearest(rows, none).isEmpty()
    assert hard_negatives(none, rows).isEmpty() and hard_negatives(rows, none).isEmpty()
