"""Hard negatives for contrastive training, from candidate lists that similar anchors share.

An anchor's positives are its nearest vectors of the same label. A hard negative
has another label and scores almost as high as a positive, but not so high that
it may be a positive without a label.

Anchors are clustered by direction. For a cluster, no anchor can score more
with a candidate than the candidate's length times the cosine of its angle to
the cluster's centre, less the cluster's own width. Candidates are sorted by
that bound once, and every anchor of the cluster walks the same list until the
bound falls below what it still needs. Nothing that counts is missed.

Candidates lie in regions around the same centres. Anchors search the region of
their own cluster first and then only regions whose bound is above the scores
they have found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.llm.vectors import Best, matrix, meet, part_of, region_parts, usable_vectors, vector_sample
from inkwell.session import shared_dir

#: Candidates in one part of a region, and how many of a list are scored at a time.
PART_ROWS = 8_192
STEP = 1_024

#: Anchors that the clusters are fitted on, anchors for each cluster, and the most clusters.
SAMPLE_ROWS = 4_096
CLUSTER_ROWS = 256
MOST_CLUSTERS = 128

_SEARCH = "vec_id long, vector array<double>, label int, search long, least double, most double, cluster int"
_FOUND = "anchor_id long, search long, vec_id long, score double"


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors with length one; zero vectors stay."""
    length = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
    return vectors / np.where(length > 0, length, 1)


def cluster_centres(vectors: np.ndarray, clusters: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Directions of cluster centres (spherical k-means)."""
    turned = directions(vectors)
    centres = turned[np.random.default_rng(seed).choice(len(turned), min(clusters, len(turned)), replace=False)]
    for _ in range(rounds):
        nearest = (turned @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, turned)
        centres = np.where((sums ** 2).sum(axis=1, keepdims=True) > 0, directions(sums), centres)
    return centres


def _angles(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions(vectors) @ centres.T, -1, 1))


def walk(anchor_ids: np.ndarray, anchors: np.ndarray, anchor_labels: np.ndarray, least: np.ndarray, most: np.ndarray,
         centre: np.ndarray, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, same_label: bool, k: int) -> Best:
    """The k best candidates from ``least`` to ``most`` for each of a cluster's searches, in one walk down their list.

    Scores are inner products of whole numbers and exact.
    """
    width = _angles(anchors, centre[None])[:, 0].max(initial=0)
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    bound = lengths * np.cos(np.maximum(0, _angles(vectors, centre[None])[:, 0] - width - 1e-7))
    order = np.argsort(-bound, kind="stable")
    ids, vectors, labels, bound = ids[order], vectors[order], labels[order], bound[order]
    if np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * anchors.shape[1] >= 2 ** 53:
        anchors, vectors = anchors.astype(np.int64), vectors.astype(np.int64)
    reach = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
    best = Best(k, least)
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        # All later candidates have lower bounds still.
        open_rows = np.flatnonzero(reach * bound[start] + 0.5 + 1e-6 * reach * lengths.max() >= best.least)
        if not len(open_rows):
            break
        # Searches of one anchor lie together and share its products.
        anchor, search = np.unique(anchor_ids[open_rows], return_index=True)
        scores = (anchors[open_rows[search]] @ vectors[part].T)[np.searchsorted(anchor, anchor_ids[open_rows])]
        fits = (scores >= best.least[open_rows, None]) & (scores <= most[open_rows, None])
        fits &= ((anchor_labels[open_rows, None] == labels[part]) == same_label) & (anchor_ids[open_rows, None] != ids[part])
        r, c = np.nonzero(fits)
        best.add(open_rows[r], ids[part][c], scores[r, c].astype(np.float64))
    return best


class Candidates:
    """All vectors in regions around the centres of the anchors' clusters."""

    def __init__(self, vectors: DataFrame, centres: np.ndarray):
        self.centres = centres

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch.column("vector"))
                angles = _angles(points, centres)
                region = angles.argmin(axis=1)
                yield batch.append_column("region", pa.array(region, pa.int32())).append_column(
                    "angle", pa.array(angles[np.arange(len(region)), region])).append_column(
                    "length", pa.array(np.sqrt((points ** 2).sum(axis=1))))

        placed = vectors.mapInArrow(
            place, "vec_id long, vector array<double>, label int, region int, angle double, length double").checkpoint()
        self.parts = region_parts(placed, PART_ROWS)
        # Each region's width and longest vector: a row for each centre.
        self.spread = np.full((2, len(centres)), -np.inf)
        for r in placed.groupBy("region").agg(F.max("angle").alias("angle"), F.max("length").alias("length")).collect():
            self.spread[:, r.region] = r.angle, r.length
        self.rows = placed.withColumn("part", part_of(self.parts)).select("region", "part", "vec_id", "vector", "label")

    def best(self, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
        """(anchor_id, search, vec_id, score): each search's k best candidates of the same label, or of other ones."""
        centres, (width, length) = self.centres, self.spread

        def visits(first: bool):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    points = matrix(batch.column("vector"))
                    home = batch.column("cluster").to_numpy()[:, None] == np.arange(len(centres))
                    reach = np.sqrt((points ** 2).sum(axis=1))[:, None]
                    bound = reach * np.where(length >= 0, length, 0) * np.maximum(
                        0, np.cos(np.maximum(0, _angles(points, centres) - width - 1e-7)))
                    open_regions = (bound + 0.5 + 1e-6 * bound >= batch.column("least").to_numpy()[:, None]) & (length >= 0)
                    row, region = np.nonzero((home if first else ~home) & open_regions)
                    yield batch.take(pa.array(row)).append_column("region", pa.array(region, pa.int32()))
            return run

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if len(left) and len(right):
                ids, labels, vectors = right.column("vec_id").to_numpy(), right.column("label").to_numpy(), matrix(right.column("vector"))
                clusters = left.column("cluster").to_numpy()
                for cluster in np.unique(clusters):
                    rows = left.filter(pa.array(clusters == cluster))
                    get = lambda name, rows=rows: rows.column(name).to_numpy()
                    best = walk(get("vec_id"), matrix(rows.column("vector")), get("label"), get("least"), get("most"),
                                centres[cluster], ids, vectors, labels, same_label, k)
                    found.append(pa.table({"anchor_id": get("vec_id")[best.row], "search": get("search")[best.row],
                                           "vec_id": best.id, "score": best.score}))
            return pa.concat_tables(found) if found else pa.table(
                {n: pa.array([], t) for n, t in zip(("anchor_id", "search", "vec_id", "score"),
                                                    (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)})

        def ranked(found: DataFrame) -> DataFrame:
            place = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
            return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)

        def results(searches: DataFrame, first: bool) -> DataFrame:
            visited = searches.mapInArrow(visits(first), f"{_SEARCH}, region int").checkpoint()
            return meet(visited, self.rows, self.parts, search, _FOUND)

        near = ranked(results(searches, True)).checkpoint()
        reached = near.where(F.col("rank") == k).select(F.col("anchor_id").alias("vec_id"), "search", F.col("score").alias("reached"))
        again = searches.join(reached, ["vec_id", "search"], "left").withColumn("least", F.coalesce("reached", "least"))
        columns = [f.split()[0] for f in _SEARCH.split(", ")]
        return ranked(near.drop("rank").union(results(again.select(*columns), False)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        from_percent: int = 50, to_percent: int = 95, scale: float = 256.0, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row with ``is_anchor``.

    Scores are inner products of components times ``scale``, rounded down. The
    ``positives`` best other rows of an anchor's label are its positives. For
    each, the ``negatives`` best rows of other labels are returned that score
    from ``from_percent`` to ``to_percent`` of the positive's score. Equal scores
    rank the smaller id first; there are fewer rows where fewer fit.

    Rows with a null id, label or vector, or with null or non-finite
    components, take no part. Shorter vectors count as ending in zeros,
    repeated rows once. No usable anchor gives an empty result.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    marked = vectors.where(F.col(label_col).isNotNull())
    usable = usable_vectors(marked, id_col, vector_col, F.col(label_col).cast("int").alias("label"),
                            F.coalesce(is_anchor, F.lit(False)).alias("asks")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))).checkpoint()
    anchors = usable.where("asks").drop("asks")
    sample, total = vector_sample(anchors, SAMPLE_ROWS)
    if not total:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    if not len(sample):
        sample = matrix(anchors.limit(1).select("vector").toArrow().column("vector"))
    centres = cluster_centres(sample, max(1, min(MOST_CLUSTERS, total // CLUSTER_ROWS)))
    candidates = Candidates(usable.drop("asks"), centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = _angles(matrix(batch.column("vector")), centres).argmin(axis=1)
            yield batch.append_column("cluster", pa.array(cluster, pa.int32()))

    clustered = anchors.withColumns({"search": F.lit(0).cast("long"), "least": F.lit(float("-inf")), "most": F.lit(float("inf"))}).select(
        "vec_id", "vector", "label", "search", "least", "most").mapInArrow(assign, _SEARCH)
    near = candidates.best(clustered, True, positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("search"), F.col("score").cast("long").alias("positive_score")).checkpoint()
    # Whole numbers n with from * p <= 100 * n <= to * p.
    least = -F.expr(f"floor(-({from_percent} * positive_score) / 100)")
    most = F.expr(f"floor({to_percent} * positive_score / 100)")
    ranges = near.withColumns({"least": least.cast("double"), "most": most.cast("double")}).where("least <= most")
    searches = clustered.select("vec_id", "vector", "label", "cluster").join(ranges, "vec_id").select(
        "vec_id", "vector", "label", "search", "least", "most", "cluster")
    found = candidates.best(searches, False, negatives)
    return found.join(near.withColumnsRenamed({"vec_id": "anchor_id"}), ["anchor_id", "search"]).select(
        "anchor_id", F.col("search").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").cast("long").alias("negative_score"))
