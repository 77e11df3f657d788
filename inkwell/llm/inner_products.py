"""Exact top-k search by inner product over integer vectors, longest vectors first.

Vectors are sorted by length and cut into stripes. A task takes one block of
queries and one stripe and goes through the stripe from the longest vector on.
All vectors are rotated onto the principal axes of the whole set, so the first
few coordinates hold most of an inner product. The rest is at most the product
of the remaining lengths (Cauchy-Schwarz); pairs that can't reach a query's
k-th score even so are dropped, and only the others are multiplied in full, in
integers. No candidate that could rank is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a stripe and queries in a block: what one task multiplies.
STRIPE = 16_384
QUERY_BLOCK = 2_048

_STEP = 1024


def _pack(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Scale and floor the components; leave out vectors that are null or have null or non-finite ones."""
    for batch in batches:
        ids, vectors = batch.columns
        rows, packed, norms = [], [], []
        for i, vector in enumerate(vectors):
            if not vector.is_valid or vector.values.null_count or not ids[i].is_valid:
                continue
            values = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isfinite(values).all():
                rows.append(i)
                packed.append(values.astype(np.int64).tobytes())
                norms.append(float(np.sqrt(values @ values)))
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows, pa.int64())), pa.array(packed, pa.binary()), pa.array(norms, pa.float64())],
            ["vec_id", "vector", "norm"])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Packed vectors as the rows of a matrix; shorter ones end in zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, value in zip(out, column.to_pylist(), strict=True):
        values = np.frombuffer(value, np.int64)
        row[:len(values)] = values
    return out


def principal_axes(packed: DataFrame, width: int) -> np.ndarray:
    """The axes of the vectors, strongest first: the right singular vectors, from a sum over all rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _matrix(batch.column(0), width).astype(np.float64)
            total += matrix.T @ matrix
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(width * width)), "value": pa.array(total.ravel())})

    # width x width numbers come back, whatever the number of vectors.
    cells = packed.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).collect()
    total = np.zeros(width * width)
    for row in cells:
        total[row.cell] = row.value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def search_stripe(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, vector id, score) of each query in one stripe, ties to the smaller id."""
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    ids, vectors, norms = ids[order], vectors[order], norms[order]
    head = max(1, queries.shape[1] // 4)
    turned_q, turned_v = queries @ axes, vectors @ axes
    rest_q, rest_v = (np.sqrt((m[:, head:] ** 2).sum(axis=1)) for m in (turned_q, turned_v))
    norm_q = np.sqrt((turned_q ** 2).sum(axis=1))
    exact_as_float = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2 ** 53

    least = np.full(len(queries), -np.inf)  # each query's k-th score so far
    best = (np.zeros(0, np.int64),) * 3
    for start in range(0, len(ids), _STEP):
        part = slice(start, start + _STEP)
        # Rounding in the rotation is far below half a unit of slack for the integer scores.
        slack = 0.5 + 1e-9 * norm_q * norms[start]
        open_rows = np.flatnonzero(norm_q * norms[start] + slack >= least)
        if not len(open_rows):
            break
        bound = turned_q[open_rows, :head] @ turned_v[part, :head].T + np.outer(rest_q[open_rows], rest_v[part])
        r, c = np.nonzero(bound + slack[open_rows, None] >= least[open_rows, None])
        if exact_as_float and len(r) > bound.size // 8:
            scores = (queries[open_rows].astype(np.float64) @ vectors[part].T.astype(np.float64))[r, c].astype(np.int64)
        else:
            scores = np.concatenate([np.zeros(0, np.int64)] + [
                np.einsum("ij,ij->i", queries[open_rows[r[i:i + 65536]]], vectors[part][c[i:i + 65536]])
                for i in range(0, len(r), 65536)])
        row, vec = open_rows[r], ids[part][c]
        use = (vec != query_ids[row]) & (scores >= least[row])
        row, vec, scores = (np.concatenate([old, new[use]]) for old, new in zip(best, (row, vec, scores), strict=True))
        rank = np.lexsort((vec, -scores, row))
        row, vec, scores = row[rank], vec[rank], scores[rank]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = tuple(x[place < k] for x in (row, vec, scores))
        last = place == k - 1
        least[row[last]] = scores[last]
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for each query.

    Components are first multiplied by ``scale`` and rounded down. Queries are
    the rows for which ``is_query`` is true; candidates are all rows with
    another id. Equal scores rank the smaller id first; a query gets fewer than
    k rows if there are fewer candidates. Vectors that are null or have null
    or non-finite components take no part, nor do null ids; shorter vectors
    count as ending in zeros. Repeated rows count once.
    """
    marked = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("asks"))
    pack = lambda df: df.select("vec_id", "vector").mapInArrow(
        lambda it: _pack(it, scale), "vec_id long, vector binary, norm double").dropDuplicates(["vec_id", "vector"])
    packed, asked = pack(marked), pack(marked.where("asks"))
    size = packed.agg(F.count("*"), F.coalesce(F.max(F.length("vector")), F.lit(0)) / 8).first()
    width, stripes = int(size[1]), max(1, -(-size[0] // STRIPE))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    if width == 0:
        return packed.where("false").select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id",
                                            F.col("vec_id").alias("score"))
    axes = principal_axes(packed, width)

    by_length = packed.repartitionByRange(stripes, F.desc("norm"), "vec_id").select(
        F.spark_partition_id().alias("stripe"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "vec_id", "vector")
    queries = asked.select(F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left.column("vec_id").to_numpy()
        row, vec, score = search_stripe(ids, _matrix(left.column("vector"), width), right.column("vec_id").to_numpy(),
                                        _matrix(right.column("vector"), width), axes, k)
        return pa.table({"query_id": ids[row], "vec_id": vec, "score": score})

    found = queries.groupBy("stripe", "block").cogroup(by_length.groupBy("stripe", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
