"""Vantage-point search and hard negatives against all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkwell.llm import hard_negatives, vantage, vectors


def usable(rows):
    return {i: np.array(v) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.fixture
def small_tasks(monkeypatch):
    for module, name, value in ((vantage, "SHARD_ROWS", 60), (vantage, "LEAF_ROWS", 8), (vectors, "QUERIES", 10),
                                (hard_negatives, "PART_ROWS", 60), (hard_negatives, "STEP", 16), (hard_negatives, "CLUSTER_ROWS", 8)):
        monkeypatch.setattr(module, name, value)


def odd_vectors(seed, width=6):
    rng = np.random.default_rng(seed)
    made = rng.normal(size=(260, width)) * rng.exponential(size=(260, 1)) + rng.normal(size=(4, width))[rng.integers(4, size=260)]
    rows = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(made)]
    rows += [(260 + i, rows[20][1], i % 3) for i in range(120)]  # a crowd of equal vectors
    return [*rows, (500, None, 1), (510, [1.0, None], 1), (520, [math.nan] * width, 1), (530, [math.inf] * width, 0),
            (540, [], 0), (None, [1.0] * width, 2), rows[10]]


def test_neighbours_are_exact_without_relaxing(spark, small_tasks):
    rows = [*odd_vectors(2), (550, [0.0] * 6, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, region int").repartition(3)
    got = vantage.nearest_neighbours(df, df.where("vec_id % 10 = 0"), 7, relax=1.0).collect()
    known = {i: v for i, v in usable(rows).items() if v.any()}
    want = set()
    for q in (i for i in known if i % 10 == 0):
        ranked = sorted((-float(np.einsum("i,i->", known[q], v)), i) for i, v in known.items() if i != q)
        want |= {(q, n + 1, i) for n, (_, i) in enumerate(ranked[:7])}
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == want and len(got) == len(want)
    assert all(math.isclose(r.score, known[r.query_id] @ known[r.vec_id], abs_tol=1e-12) for r in got)


def test_relaxed_search_finds_most_neighbours_and_skips_more(spark, small_tasks):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, 24))
    reach = float(np.sqrt((points ** 2).sum(axis=1)).max())
    relax = vantage.choose_relax(points, reach, 10, 0.95)
    assert relax > 1
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in vantage.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, recall=0.95).collect()}
    true = {(q, i) for q in range(0, 2000, 20) for i in sorted(set(range(2000)) - {q}, key=lambda i: -(points[q] @ points[i]))[:10]}
    assert len(got) == len(true) and len(got & true) >= 0.9 * len(true)


def plain_negatives(rows, anchors, scale=256.0):
    vec = {i: np.floor(scale * v) for i, v in usable(rows).items()}
    label = {i: y for i, v, y in rows if i in vec and y is not None}
    out = set()
    for a in (i for i in label if anchors(i)):
        score = {i: int(sum(x * y for x, y in zip(vec[a], vec[i], strict=False))) for i in label if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:5]:
            fits = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits[:3])}
    return out


def test_hard_negatives_match_all_pairs(spark, small_tasks):
    rows = [*odd_vectors(5), (560, [1.0] * 6, None), (570, [0.0] * 6, 1), (580, [2.0, 1.0], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = plain_negatives(stored, lambda i: i % 10 == 0)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vantage.nearest_neighbours(df, df, 3).collect() == []
    assert hard_negatives.mine_hard_negatives(df, F.lit(True)).collect() == []
    two = spark.createDataFrame([(1, [1.0], 1), (2, [3.0], 1)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in vantage.nearest_neighbours(two, two.where("vec_id = 1"), 3).collect()] == [(1, 1, 2, 3.0)]
    assert vantage.nearest_neighbours(two, df, 3).collect() == [] == hard_negatives.mine_hard_negatives(two, F.lit(True)).collect()
