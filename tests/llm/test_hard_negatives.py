"""Hard negatives against a ranking of all products. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, rank string, a string"


def all_products(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """Every result row from all scores. Rows are (vec_id, components, label)."""
    x = [(n, np.floor(np.array(v, np.float64) * 256).astype(np.int64), label) for n, v, label in rows]
    found = set()
    for anchor, a, label in x:
        if anchor in anchors:
            scored = sorted((-int(a @ v), n, other == label) for n, v, other in x if n != anchor)
            for positive, n, _ in [s for s in scored if s[2]][:5]:
                inside = [s for s in scored if not s[2] and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
                found |= {(anchor, n, rank, m, -positive, -score) for rank, (score, m, _) in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("block", [1 << 13, 64])
def test_negatives_equal_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(900, 20)) * 0.3 + np.repeat(rng.normal(size=(9, 20)), 100, axis=0) * 0.2).astype(np.float32)
    x[300:420] = x[300]  # many ties
    x[500:510] = 0
    rows = [(n, v.tolist(), 0 if n % 3 == 0 else n % 7) for n, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [float("nan")] * 20, 1), (1002, [None] * 20, 1), (1003, x[3].tolist(), None), (None, x[3].tolist(), 1)]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows + odd], COLUMNS)
    vectors = hard_negatives.labelled_vectors(table)
    found = hard_negatives.hard_negatives(vectors.filter("vec_id % 10 = 0"), vectors).collect()
    assert {tuple(r) for r in found} == all_products(rows, {*range(0, 900, 10)})
    assert len(found) > 500


def test_repeated_ids_and_missing_sides(spark):
    rows = [(1, [1.0, 0.5], 0), (1, [1.0, 0.5], 0), (2, [1.0, 1.0], 0), (3, [0.9], 1), (4, [0.8, 0.0], 1), (5, [-1.0], 2)]
    vectors = hard_negatives.labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    mined = lambda a, x: {(r.anchor_id, r.positive_id, r.negative_id) for r in hard_negatives.hard_negatives(a, x).collect()}
    assert mined(vectors.filter("vec_id = 1"), vectors) == {(1, 2, 3), (1, 2, 4)}
    assert mined(vectors, vectors.filter("label = 0")) == mined(vectors.limit(0), vectors) == mined(vectors, vectors.limit(0)) == set()
