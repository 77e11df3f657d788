"""Approximate nearest neighbours by inner product, with vantage-point trees over shards of the vectors.

All vectors are lifted onto one sphere by an extra coordinate; a query is then
nearest to the vectors with which it has the largest inner products. A
vantage-point tree halves the vectors again and again by their distance from a
chosen one. By the triangle inequality, a query is at least as far from a half
as its own distance from the vantage point differs from the half's border.

1. A tree over a sample of the vectors divides space into regions. Every vector
   is indexed in its region; large regions have several shards, and every shard
   has a tree of its own.
2. Queries search the region nearest to them, which gives them k good scores.
3. They search the other regions, with those scores to beat. Regions and
   branches that are too far away are passed over.

Branches are passed over when ``relax`` times their least distance is too far.
With ``relax`` 1 nothing can be missed. Higher values skip more; unless one is
given, the highest is taken that finds the wanted share of the neighbours in
the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.vectors import Best, lookup, matrix, meet, part_of, region_parts, usable_vectors, vector_sample
from inkwell.session import shared_dir

SHARD_ROWS = 4_096
LEAF_ROWS = 128
MOST_REGIONS = 256

#: Vectors that the division into regions and the choice of ``relax`` are fitted on.
SAMPLE_ROWS = 8_192
RELAX_STEPS = (1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


def lift(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with one more coordinate, which makes all of them ``reach`` long."""
    return np.column_stack([vectors, np.sqrt(np.maximum(reach ** 2 - (vectors ** 2).sum(axis=1), 0))])


@dataclass
class VantageTree:
    """A complete binary tree: node i parts its points into those within ``radii[i]`` of ``points[i]`` and the others.

    The nodes below are 2i + 1 and 2i + 2; below the last nodes are the leaves.
    """

    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int, seed: int = 5) -> tuple[VantageTree, list[np.ndarray]]:
        """The tree over ``points``, and the points in each leaf. Leaves are equally full, whatever the points."""
        rng = np.random.default_rng(seed)
        parts, chosen, radii = [np.arange(len(points))], [], []
        for _ in range(depth):
            halves = []
            for part in parts:
                vantage = points[rng.choice(part)] if len(part) else np.zeros(points.shape[1])
                away = _distances(points[part], vantage[None])[:, 0]
                order, half = np.argsort(away, kind="stable"), len(part) // 2
                chosen.append(vantage)
                radii.append(away[order[half]] if len(part) else 0.0)
                halves += [part[order[:half]], part[order[half:]]]
            parts = halves
        return cls(np.array(chosen).reshape(-1, points.shape[1]), np.array(radii)), parts

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        away, node = _distances(points, self.points), np.zeros(len(points), np.int64)
        while len(self.radii) and node.min(initial=len(self.radii)) < len(self.radii):
            node = 2 * node + 1 + (away[np.arange(len(points)), node] >= self.radii[node])
        return node - len(self.radii)

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """How near each query can at best be to a point of each leaf."""
        beyond = _distances(queries, self.points) - self.radii
        least = np.zeros((len(queries), 1))
        while least.shape[1] <= len(self.radii):
            level = beyond[:, least.shape[1] - 1:2 * least.shape[1] - 1]
            least = np.stack([np.maximum(least, level), np.maximum(least, -level)], axis=2).reshape(len(queries), -1)
        return least


def _depth(rows: int, leaf_rows: int) -> int:
    return max(0, int(np.ceil(np.log2(max(1, rows) / leaf_rows))))


def _within(queries: np.ndarray, least: np.ndarray, reach: float) -> np.ndarray:
    """How near a vector has to be to a query for an inner product of ``least``, with some room for rounding."""
    squares = (queries ** 2).sum(axis=1) + reach ** 2 - 2 * least
    return np.sqrt(np.maximum(squares, 0)) + 1e-7 * (reach + np.sqrt((queries ** 2).sum(axis=1)))


def search_tree(tree: VantageTree, leaves: list[np.ndarray], ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                queries: np.ndarray, least: np.ndarray, k: int, relax: float, reach: float) -> Best:
    """Each query's k best vectors in one tree, of those with an inner product of ``least`` or more."""
    best = Best(k, least)
    away = tree.least_distances(np.column_stack([queries, np.zeros(len(queries))]))
    first = away.argmin(axis=1)

    def scan(rows: np.ndarray, leaf: np.ndarray) -> None:
        rough = queries[rows] @ vectors[leaf].T
        room = 1e-9 * (1 + np.abs(rough))
        r, c = np.nonzero((rough + room >= best.least[rows, None]) & (query_ids[rows, None] != ids[leaf]))
        for i in range(0, len(r), 1 << 17):
            row, at = rows[r[i:i + (1 << 17)]], leaf[c[i:i + (1 << 17)]]
            # Summed pair by pair, so that equal vectors have equal scores.
            best.add(row, ids[at], np.einsum("ij,ij->i", queries[row], vectors[at]))

    for number, leaf in enumerate(leaves):
        rows = np.flatnonzero(first == number)
        if len(rows) and len(leaf):
            scan(rows, leaf)
    for number, leaf in enumerate(leaves):
        near = ~(relax * away[:, number] > _within(queries, best.least, reach))
        rows = np.flatnonzero(near & (first != number))
        if len(rows) and len(leaf):
            scan(rows, leaf)
    return best


def choose_relax(sample: np.ndarray, reach: float, k: int, recall: float, queries: int = 256) -> float:
    """The highest of RELAX_STEPS that finds ``recall`` of the true neighbours within the sample."""
    if len(sample) <= max(k, LEAF_ROWS):
        return 1.0
    tree, leaves = VantageTree.grow(lift(sample, reach), _depth(len(sample), LEAF_ROWS))
    ids = np.arange(len(sample))
    asked = ids[:: max(1, len(ids) // queries)]

    def found(relax: float) -> set[tuple[int, int]]:
        best = search_tree(tree, leaves, ids, sample, asked, sample[asked], np.full(len(asked), -np.inf), k, relax, reach)
        return set(zip(best.row.tolist(), best.id.tolist(), strict=True))

    true, chosen = found(1.0), 1.0
    for relax in RELAX_STEPS:
        if len(found(relax) & true) < recall * len(true):
            break
        chosen = relax
    return chosen


@dataclass
class VectorIndex:
    """Vantage-point trees over all vectors: one row of ``shards`` is one tree with its vectors."""

    regions: VantageTree
    parts: dict[int, int]
    shards: DataFrame
    sample: np.ndarray
    reach: float

    @classmethod
    def build(cls, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> VectorIndex | None:
        """Index every usable vector: not null or zero, all components finite. None if there are none."""
        shared_dir(vectors.sparkSession)
        longest = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
        usable = usable_vectors(vectors, id_col, vector_col).withColumn("square", longest).where("square > 0")
        reach = usable.agg(F.max("square")).first()[0]
        if reach is None:
            return None
        reach = float(np.sqrt(reach))
        sample, total = vector_sample(usable, SAMPLE_ROWS)
        if not len(sample):
            sample = matrix(usable.limit(1).toArrow().column("vector"))
        depth = min(_depth(total, SHARD_ROWS), _depth(MOST_REGIONS, 1))
        regions = VantageTree.grow(lift(sample, reach), depth)[0]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = regions.leaves(lift(matrix(batch.column("vector")), reach))
                yield batch.append_column("region", pa.array(leaf, pa.int32()))

        def plant(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            points = matrix(rows.column("vector"))
            tree, leaves = VantageTree.grow(lift(points, reach), _depth(len(points), LEAF_ROWS))
            order = np.concatenate(leaves)
            packed = {"ids": rows.column("vec_id").to_numpy()[order], "vectors": points[order],
                      "sizes": np.array([len(leaf) for leaf in leaves]), "points": tree.points, "radii": tree.radii}
            return pa.table({"region": rows.column("region")[:1], "part": rows.column("part")[:1],
                             **{name: pa.array([value.tobytes()], pa.binary()) for name, value in packed.items()}})

        element = usable.schema["vector"].dataType.elementType.simpleString()
        placed = usable.select("vec_id", "vector").mapInArrow(place, f"vec_id long, vector array<{element}>, region int")
        parts = region_parts(placed, SHARD_ROWS)
        shards = placed.withColumn("part", part_of(parts)).groupBy("region", "part").applyInArrow(
            plant, "region int, part int, ids binary, vectors binary, sizes binary, points binary, radii binary").checkpoint()
        return cls(regions, parts, shards, sample, reach)

    def search(self, queries: DataFrame, k: int, relax: float | None = None, recall: float = 0.98,
               id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
        """(query_id, rank, vec_id, score): the k vectors found nearest to each usable query, itself left out."""
        if relax is None:
            relax = choose_relax(self.sample, self.reach, k, recall)
        regions, reach, width = self.regions, self.reach, self.sample.shape[1]
        asked = usable_vectors(queries, id_col, vector_col).where(
            F.exists("vector", lambda x: x != 0)).withColumn("least", F.lit(float("-inf")))
        kind = asked.schema["vector"].dataType.elementType.simpleString()

        def fit(points: np.ndarray) -> np.ndarray:
            """Queries may be shorter or longer than the indexed vectors."""
            return np.pad(points, ((0, 0), (0, max(0, width - points.shape[1]))))[:, :width]

        def visits(first: bool):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    points = fit(matrix(batch.column("vector")))
                    away = regions.least_distances(np.column_stack([points, np.zeros(len(points))]))
                    home = away.argmin(axis=1)[:, None] == np.arange(away.shape[1])
                    far = relax * away > _within(points, batch.column("least").to_numpy(), reach)[:, None]
                    row, region = np.nonzero(home if first else ~home & ~far)
                    yield batch.take(pa.array(row)).append_column("region", pa.array(region, pa.int32()))
            return run

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left) or not len(right):
                return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                                 "score": pa.array([], pa.float64())})
            get = lambda name, kind: np.frombuffer(right.column(name)[0].as_py(), kind)
            ids, sizes = get("ids", np.int64), get("sizes", np.int64)
            tree = VantageTree(get("points", np.float64).reshape(-1, width + 1), get("radii", np.float64))
            leaves = np.split(np.arange(len(ids)), np.cumsum(sizes)[:-1])
            query_ids = left.column("vec_id").to_numpy()
            best = search_tree(tree, leaves, ids, get("vectors", np.float64).reshape(-1, width), query_ids,
                               fit(matrix(left.column("vector"))), left.column("least").to_numpy(), k, relax, reach)
            return pa.table({"query_id": query_ids[best.row], "vec_id": best.id, "score": best.score})

        def results(asked: DataFrame, first: bool) -> DataFrame:
            visited = asked.mapInArrow(visits(first), f"vec_id long, vector array<{kind}>, least double, region int").checkpoint()
            found = meet(visited, self.shards, self.parts, search, "query_id long, vec_id long, score double")
            return found

        def ranked(found: DataFrame) -> DataFrame:
            place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            return found.dropDuplicates().withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

        near = ranked(results(asked, True)).checkpoint()
        reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
        again = asked.drop("least").join(reached, "vec_id", "left").select(
            "vec_id", "vector", F.coalesce("reached", F.lit(float("-inf"))).alias("least"))
        return ranked(near.drop("rank").union(results(again, False))).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, relax: float | None = None, recall: float = 0.98,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k vectors found with the largest inner products.

    Nearest first, equal scores by the smaller id; fewer than k if there are
    fewer vectors. A query never finds its own id. Vectors that are null, zero,
    or have null or non-finite components take no part, nor do null ids.
    Shorter vectors count as ending in zeros, repeated rows once. No usable
    vector or query gives an empty result.
    """
    index = VectorIndex.build(vectors, id_col, vector_col)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return index.search(queries, k, relax, recall, id_col, vector_col)
