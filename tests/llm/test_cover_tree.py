"""Hard negatives against scores of all pairs. Vectors are invented."""

import math
import random

import numpy as np
import pytest

from contrail.llm import cover_tree
from contrail.llm.cover_tree import even_length, hard_negatives

COLUMNS = "vec_id bigint, embedding array<double>, label int, rank int, block int"


def plain(rows, step):
    """Every anchor against every row."""
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0]))
    for a in (i for i in usable if i % step == 0):
        others = sorted((-score(a, b), b) for b in usable if b != a)
        same = [(-s, b) for s, b in others if usable[b][1] == usable[a][1]][:5]
        for p, positive in same:
            window = [(-s, b) for s, b in others if usable[b][1] != usable[a][1] and 30 * p <= -100 * s <= 90 * p][:10]
            for rank, (n, negative) in enumerate(window, 1):
                yield a, positive, rank, negative, p, n


@pytest.mark.parametrize("block", [8192, 150])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    monkeypatch.setattr(cover_tree, "ANCHORS", block // 4)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)], draw.randrange(4)) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(30)]  # ties
    rows += [(2000, None, 1), (2010, [], 1), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2030, [float("nan")] * 6, 1), (2040, [1.0] * 6, None),
             (2050, [0.0] * 6, 2), (2060, [3.0, 1.0], 3), (2070, [-9.0] * 6, 77), (2080, [float("inf")] * 6, 0)]
    found = hard_negatives(spark.createDataFrame([(*r, 1, 2) for r in rows], COLUMNS).repartition(3), anchor_step=10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == set(plain(rows, 10))


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], COLUMNS)).collect() == []


def test_clustered_vectors_are_searched_in_part():
    """Balls outside the windows stay closed."""
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * (np.repeat(draw.normal(size=(40, 8)) * 4, 500, axis=0) + draw.normal(size=(20_000, 8)) * 0.05))
    points, length = even_length(vectors)
    assert np.allclose(np.linalg.norm(points, axis=1), length)
    tree, seen, best = cover_tree.cover_tree(points), [], cover_tree.Best(10)

    def visit(rows):
        seen.extend(rows)
        best.add(rows, vectors[rows] @ vectors[0])

    cover_tree.descend(tree, np.append(vectors[0], 0.0), length, visit, lambda least, most: best.may_take(most))
    scores = vectors @ vectors[0]
    assert list(best.ids) == list(np.lexsort((np.arange(len(scores)), -scores))[:10])
    assert len(seen) == len(set(seen)) < len(vectors) / 4
