"""Hard negatives equal those of a search of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import negatives
from tidemark.llm.negatives import Tree, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    rows = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)).astype(int), label) for i, v, label, _ in rows
            if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    size = max(len(v) for _, v, _ in rows)
    vectors = np.array([np.pad(v, (0, size - len(v))) for _, v, _ in rows])
    out = []
    for k, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        scores = (vectors @ vectors[k]).tolist()
        order = sorted((n for n in range(len(rows)) if n != k), key=lambda n: (-scores[n], rows[n][0]))
        for p in [n for n in order if rows[n][2] == label][:5]:
            fits = [n for n in order if rows[n][2] != label and 30 * scores[p] <= 100 * scores[n] <= 90 * scores[p]]
            out += [(anchor, rows[p][0], r, rows[n][0], scores[p], scores[n]) for r, n in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_rows, part_anchors", [(32_768, 32_768), (50, 20)])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, part_rows, part_anchors):
    for name, value in (("LEAF_ROWS", 60), ("PART_ROWS", part_rows), ("PART_ANCHORS", part_anchors)):
        monkeypatch.setattr(negatives, name, value)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(9, 6))
    vectors = centres[draw.integers(0, 9, 900)] + draw.normal(size=(900, 6)) * 0.2
    rows = [(int(i), v.astype(np.float32).tolist(), int(draw.integers(0, 4)), "x") for i, v in zip(draw.permutation(2000), vectors)]
    rows += [(3000 + i, rows[0][1], i % 3, "x") for i in range(150)] + [rows[1], rows[1]]
    rows += [(4000, None, 1, "x"), (4010, [1.0] * 6, None, "x"), (4020, [1.0, None] * 3, 1, "x"), (4030, [float("nan")] * 6, 1, "x"),
             (4040, [float("inf")] * 6, 1, "x"), (None, [1.0] * 6, 1, "x"), (4050, [0.5, -1.0], 1, "x"), (4060, [], 2, "x"), (4070, [0.1] * 6, 77, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, 10)


def test_empty_tables_and_tables_without_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 2, "x")], SCHEMA)
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).collect() == []
    assert mine_hard_negatives(rows, F.lit(None).cast("boolean")).collect() == []


def test_the_tree_leaves_out_far_siblings(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 100)
    draw = np.random.default_rng(3)
    rows = np.floor(256 * (draw.normal(size=(20, 8))[draw.integers(0, 20, 5000)] + draw.normal(size=(5000, 8)) * 0.05))
    tree = Tree(float(np.sqrt((rows * rows).sum(axis=1).max()))).fit(rows, 1.0)
    leaf, tree.least, tree.most = tree.place(rows)
    best = np.sort(rows[:50] @ rows.T, axis=1)[:, -6][:, None]
    at, visited = tree.within(rows[:50], best, np.full((50, 1), 1e18))
    assert len(at) < 0.3 * 50 * tree.leaves
    seen = set(zip(at.tolist(), visited.tolist()))
    scores = rows[:50] @ rows.T
    assert all((i, leaf[n]) in seen for i in range(50) for n in np.flatnonzero(scores[i] >= best[i, 0]))
