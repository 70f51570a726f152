"""Vector searches against plain Python versions that compare all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gannet.llm import segment_search, vectors
from gannet.llm.hard_negatives import mine_negatives
from gannet.llm.segment_search import nearest

SCHEMA = "vec_id long, label int, vector array<double>, score string, rank int"


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so small that every search needs several."""
    monkeypatch.setattr(vectors, "ROW_BLOCK", 90)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 20)


def made_up_rows(n=400, width=10, seed=3):
    """Whole-number vectors in clusters, with copies, zeros and rows that can't take part."""
    rnd = random.Random(seed)
    centres = [[rnd.randint(-30, 30) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = centres[rnd.randrange(6)]
        vector = [float(c + rnd.randint(-9, 9)) for c in centre]
        if i % 5 == 0:
            vector = [float(c) for c in centres[0]]  # one common vector
        if i % 97 == 0:
            vector = [0.0] * width
        rows.append((i, rnd.randrange(3), vector, "x", 1))
    rows += [(None, 1, [1.0] * width, "x", 1), (n, 1, None, "x", 1), (n + 1, None, [50.0] * width, "x", 1),
             (n + 2, 1, [math.nan] * width, "x", 1), (n + 3, 1, [None] * width, "x", 1),
             (n + 4, 1, [math.inf] * width, "x", 1), (n + 5, 2, [40.0, -40.0], "x", 1), rows[7], rows[7]]
    return rows


def usable(rows, labelled):
    best = {}
    for vec_id, label, vector, *_ in rows:
        whole = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        if vec_id is not None and whole and (label is not None or not labelled):
            best[vec_id] = (label, vector)
    return best


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_nearest_equals_brute_force(spark, small_blocks):
    rows = made_up_rows()
    known = usable(rows, labelled=False)
    expected = set()
    for q in (i for i in known if i % 10 == 0):
        scored = sorted((-product(known[q][1], v), i) for i, (_, v) in known.items() if i != q)[:4]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, 4)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == expected


def test_segment_bounds_never_rule_out_a_true_neighbour():
    import numpy as np
    rng = np.random.default_rng(1)
    a, b = np.cumsum(rng.normal(size=(50, 30)), axis=1), np.cumsum(rng.normal(size=(80, 30)), axis=1)
    exact = a @ b.T
    coarse, fine = (segment_search.segment_statistics(a, n) @ segment_search.segment_statistics(b, n).T for n in (15, 5))
    assert (coarse >= fine - 1e-9).all() and (fine >= exact - 1e-9).all()


def test_negatives_equal_brute_force(spark, small_blocks):
    rows = made_up_rows()
    known = usable(rows, labelled=True)
    expected = set()
    for a in (i for i in known if i % 10 == 0):
        label, vector = known[a]
        scored = sorted((-product(vector, v), i, other) for i, (other, v) in known.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -50 * ps <= -100 * s[0] <= -95 * ps][:3]
            expected |= {(a, p, rank, n, -ps, -ns) for rank, (ns, n, _) in enumerate(inside, 1)}
    got = {tuple(r) for r in mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()}
    assert expected and got == expected


def test_few_or_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest(none, F.lit(True), 3).isEmpty() and mine_negatives(none, F.lit(True)).isEmpty()
    two = spark.createDataFrame([(1, 1, [1.0, 2.0], "", 1), (2, 1, [3.0], "", 1)], SCHEMA)
    assert {tuple(r) for r in nearest(two, F.lit(True), 3).collect()} == {(1, 1, 2, 3.0), (2, 1, 1, 3.0)}
    assert mine_negatives(two, F.lit(True)).isEmpty()
