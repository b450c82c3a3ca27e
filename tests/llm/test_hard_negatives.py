"""Hard negatives, against a search through all rows."""

import math

import numpy as np

from urbanstat.llm import hard_negatives as module
from urbanstat.llm.hard_negatives import Tree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, pack int, rank int"


def by_full_search(rows, n_positives, n_negatives):
    used = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in used.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (v, other) in used.items() if i != a)
        for minus, positive, _ in [s for s in scores if s[2] == label][:n_positives]:
            inside = [(s, i) for s, i, other in scores if other != label and -30 * minus <= -100 * s <= -90 * minus]
            out |= {(a, positive, rank + 1, i, -minus, -s) for rank, (s, i) in enumerate(inside[:n_negatives])}
    return out


def test_negatives_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.4 * rng.normal(size=8)).round(1).tolist() for i in range(400)]
    vectors += [vectors[0]] * 60  # ties
    rows = [(i, v, i % 4) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1010, [None] * 8, 1), (1020, [math.nan] * 8, 1), (1030, [math.inf] * 8, 2), (1040, vectors[1], None), (1050, vectors[2][:5], 3)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    anchors = table.vec_id % 10 == 0
    expected = by_full_search(rows, 3, 4)
    assert len(expected) > 300
    found = hard_negatives(table.union(table.limit(20)), anchors, 3, 4).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives(table.where("false"), anchors).count() == 0


def test_no_subtree_with_a_wanted_row_is_left_out(monkeypatch):
    monkeypatch.setattr(module, "PACK", 20)
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * (rng.normal(size=(12, 3))[rng.integers(0, 12, 3000)] + 0.05 * rng.normal(size=(3000, 3))))
    tree = Tree(vectors[:1000], len(vectors), int((vectors**2).sum(axis=1).max()))
    leaves, ranges = tree.place(vectors)
    for (name, i, j), (low, high) in ranges.items():
        tree.nodes[name].low[i, j], tree.nodes[name].high[i, j] = low, high
    anchors = vectors[:50]
    scores = anchors @ vectors.T
    best = np.sort(scores, axis=1)
    low, high = best[:, -60], best[:, -20]
    reached = tree.reached(anchors, low, high)
    for i in range(len(anchors)):
        wanted = (scores[i] >= low[i]) & (scores[i] <= high[i])
        assert all(reached[leaf][i] for leaf in set(leaves[wanted].tolist()))
    visited = sum(int(alive.sum()) for alive in reached.values())
    assert visited < 0.7 * len(anchors) * len(set(leaves.tolist()))
