"""Top-k search against all inner products, and the shards' order against the curve's definition."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkwell.llm.hilbert import curve_shards, hilbert_index, string_cuts, write_shards
from inkwell.llm.inner_products import top_products


def slow_top(rows, k, scale):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, v in whole.items():
        if q % 10 == 0:
            ranked = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in whole.items() if i != q)
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked[:k])}
    return out


@pytest.mark.parametrize("stripe", [50, 16_384])
def test_top_products_match_all_products(spark, stripe, monkeypatch):
    monkeypatch.setattr("inkwell.llm.inner_products.STRIPE", stripe)
    monkeypatch.setattr("inkwell.llm.inner_products.QUERY_BLOCK", 8)
    monkeypatch.setattr("inkwell.llm.inner_products._STEP", 16)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(240, 12)) * rng.exponential(size=(240, 1)) * np.linspace(3, 0.1, 12)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(240 + i, rows[20][1]) for i in range(40)]  # a crowd of equal vectors
    rows += [(300, None), (310, [1.0, None]), (320, [math.nan] * 12), (330, [1.0, 2.0]), (340, []), (None, [1.0] * 12), rows[10]]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = top_products(docs, F.col("vec_id") % 10 == 0, 5, scale=256.0).collect()
    assert {tuple(r) for r in got} == slow_top(dict(rows).items(), 5, 256.0) and len(got) == len(set(got))


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_products(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    got = top_products(spark.createDataFrame([(1, [1.0]), (2, [3.0])], schema), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 3)]


@pytest.mark.parametrize(("columns", "bits"), [(2, 4), (3, 3)])
def test_curve_visits_every_cell_by_single_steps(columns, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * columns), -1).reshape(-1, columns)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_shards_are_even_gapless_and_prunable(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, f"s{int(rng.integers(9))}", int(rng.integers(10 ** 6)), "x") for i in range(2000)]
    rows += [(None, None, None, None)] * 3 + [(5000 + i, "s1", 7, "hot") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, slot string").repartition(6)
    sharded = curve_shards(docs, ["source", "size"], 7, ["doc_id"]).cache()
    slots = {}
    for r in sharded.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharded.select("doc_id").distinct().count() == 2901

    write_shards(sharded, str(tmp_path / "out"))
    spans = []
    for file in (tmp_path / "out").rglob("*.parquet"):
        part = pq.read_table(file, partitioning=None).to_pandas()
        spans.append((part["source"].dropna().nunique(), part["size"].max() - part["size"].min()))
    assert np.mean([s for s, _ in spans]) < 7 and np.mean([w for _, w in spans]) < 0.85 * 10 ** 6


def test_strings_with_a_long_common_start_are_told_apart(spark, tmp_path):
    rows = [(i, f"https://news.example/{i * 7 % 40:02}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").repartition(5)
    assert string_cuts(docs, "source", 8) == [(f"https://news.example/{i * 5 - 1:02}", i) for i in range(1, 9)]
    write_shards(curve_shards(docs, ["source"], 10, ["doc_id"]), str(tmp_path / "out"))
    held = [set(pq.read_table(f, partitioning=None)["source"].to_pylist()) for f in (tmp_path / "out").rglob("*.parquet")]
    assert len(held) == 10 and max(map(len, held)) <= 5


def test_shards_of_few_or_no_rows(spark):
    schema = "doc_id long, source string"
    assert curve_shards(spark.createDataFrame([], schema), ["source"], 4, ["doc_id"]).collect() == []
    got = curve_shards(spark.createDataFrame([(2, "b"), (1, "a")], schema), ["source"], 4, ["doc_id"]).collect()
    assert len({r.shard for r in got}) == 2 and {r.slot for r in got} == {0}
