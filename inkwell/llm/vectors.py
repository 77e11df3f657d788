"""Helpers of the vector searches: usable vectors, the best of many scores, and tasks of bounded size.

A search splits the vectors into regions, and large regions into parts.
Every query visits some regions; ``meet`` brings queries and parts together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries that one task compares with one part of a region.
QUERIES = 2_048


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """(vec_id, vector, more columns): rows with an id and a vector of finite components.

    Shorter vectors are continued with zeros. Repeated rows count once.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), *more)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(df.schema[vector_col].dataType.elementType), F.lit(width) - F.size("vector"))
    return rows.withColumn("vector", F.when(F.size("vector") < width, F.concat("vector", zeros)).otherwise(
        F.col("vector"))).dropDuplicates()


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal size as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 0))


def vector_sample(vectors: DataFrame, rows: int) -> tuple[np.ndarray, int]:
    """About ``rows`` of the vectors, picked by a hash of the id, and the number of all."""
    total = vectors.count()
    share = min(1.0, rows / max(1, total))
    picked = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(17)), F.lit(1 << 30)) < int(share * (1 << 30)))
    return matrix(picked.select("vector").limit(2 * rows).toArrow().column("vector")), total


class Best:
    """The k highest scores of each of many searches; of equal scores the smaller ids."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.row, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        use = score >= self.least[row]
        if not use.any():
            return
        row, ids, score = (np.concatenate(x) for x in (
            (self.row, row[use]), (self.id, ids[use]), (self.score, score[use])))
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.row, self.id, self.score = row[place < self.k], ids[place < self.k], score[place < self.k]
        last = place == self.k - 1
        self.least[row[last]] = score[last]


def part_of(parts: dict[int, int]) -> Column:
    """The part of its region that a row belongs to, by a hash of its id."""
    return F.pmod(F.xxhash64("vec_id"), lookup(parts)).cast("int")


def lookup(numbers: dict[int, int]) -> Column:
    """The number of each row's region, 1 where there is none."""
    table = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]) if numbers else None
    return F.lit(1) if table is None else F.coalesce(F.element_at(table, F.col("region")), F.lit(1))


def region_parts(rows: DataFrame, size: int) -> dict[int, int]:
    """Into how many parts of about ``size`` rows each region is cut. There are few regions."""
    return {r["region"]: -(-r["count"] // size) for r in rows.groupBy("region").count().collect()}


def meet(visits: DataFrame, shards: DataFrame, parts: dict[int, int],
         search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Results of ``search(queries, part)`` for every part of the regions that the queries visit.

    ``visits`` has a row for each query and region (columns region, vec_id and
    more), ``shards`` the rows of each region and part. Queries of a region are
    taken in groups of about QUERIES, so neither a popular region nor a large
    one ends up in a single task.
    """
    groups = region_parts(visits, QUERIES)
    key = ["region", "part", "turn"]
    asked = visits.withColumn("turn", F.pmod(F.xxhash64("vec_id", F.lit(3)), lookup(groups)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), lookup(parts) - 1)))
    held = shards.where(F.col("region").isin(list(groups))).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), lookup(groups) - 1)))
    return asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(search, schema)
