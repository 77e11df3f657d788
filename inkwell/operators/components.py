"""Connected components of a large set of links, without gathering them anywhere.

Alternates two steps until nothing changes: every node points its larger
neighbours at its smallest one (large star), then its smaller neighbours and
itself (small star). Each round is one aggregation with map-side combining
and one join, so a node with very many links is spread over tasks; rounds
grow with the logarithm of the longest chain. Every round's links are
checkpointed in the shared checkpoint folder, which cuts the lineage and
survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import shared_dir


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b) with a > b; returns links of the same form."""
    if large:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if large:
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    ``a`` and ``b`` are integer columns; a link with a null end or to itself
    is ignored, repeated links count once. No links give an empty result.
    """
    shared_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    current = pairs.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct().checkpoint()
    before = _summary(current)
    while True:
        current = _star(_star(current, large=True), large=False).checkpoint()
        after = _summary(current)
        if after == before:
            ends = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return ends.union(current.select("b", "b").distinct())
        before = after
