"""Chains of nodes and edges to look for in the property graph."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.operators.graph import PREFIX, PropertyGraph
from inkwell.sources.tables import NewsModel


@dataclass(frozen=True)
class Node:
    """A node of ``label`` that meets ``where``, a condition on the columns of its row. Matches name it ``name``."""

    name: str
    label: str
    where: Column | None = None


@dataclass(frozen=True)
class Edge:
    """An edge of type ``rel`` to the next node, or from it if ``back``."""

    rel: str
    node: Node
    back: bool = False


def nodes(m: NewsModel, node: Node) -> DataFrame:
    """(key, name): the matching rows of the node's table, each as a struct."""
    tables = {"Category": m.categories, "Source": m.sources, "Tag": m.tags, "Author": m.authors, "Article": m.articles}
    rows = tables[node.label]
    return (rows if node.where is None else rows.where(node.where)).select(F.col("id").alias("key"), F.struct("*").alias(node.name))


def match_pattern(m: NewsModel, g: PropertyGraph, start: Node, steps: Sequence[Edge]) -> DataFrame:
    """One row for each match of the chain, with a struct of its row for each node.

    Conditions are applied to the nodes' tables before any join, so it is best
    to start where fewest nodes match.
    """
    found, here = nodes(m, start), start
    for step in steps:
        tail, head = (step.node, here) if step.back else (here, step.node)
        edges = g.edges.where((F.col("rel") == step.rel) & F.col("src").startswith(f"{PREFIX[tail.label]}:")
                              & F.col("dst").startswith(f"{PREFIX[head.label]}:"))
        near, far = ("dst_key", "src_key") if step.back else ("src_key", "dst_key")
        hops = edges.select(F.col(near).alias("key"), F.col(far).alias("next"))
        reached = nodes(m, step.node).withColumnRenamed("key", "next")
        found = found.join(hops, "key").join(reached, "next").drop("key").withColumnRenamed("next", "key")
        here = step.node
    return found.drop("key")


def well_read_articles(m: NewsModel, g: PropertyGraph, tag: str = "ai", min_views: int = 1000, min_reliability: float = 8.0) -> DataFrame:
    """Articles with a tag and over ``min_views`` views in reliable sources."""
    found = match_pattern(m, g, Node("tag", "Tag", F.col("name") == tag), [
        Edge("HAS_TAG", Node("article", "Article", F.col("views_count") > min_views), back=True),
        Edge("PUBLISHED_IN", Node("source", "Source", F.col("reliability") >= min_reliability))])
    return found.select(F.col("tag.id").alias("tag_id"), F.col("article.id").alias("article_id"), F.col("source.id").alias("source_id"),
                        "article.title", F.col("article.views_count").alias("views"), F.col("source.name").alias("source"))


WELL_READ_ARTICLES_SQL = """SELECT DISTINCT t.id AS tag_id, a.id AS article_id, s.id AS source_id, a.title,
       coalesce(a.views_count, 0) AS views, s.name AS source
FROM tags t JOIN article_tags l ON l.tag_id = t.id JOIN articles a ON a.id = l.news_id JOIN sources s ON s.id = a.source_id
WHERE t.name = 'ai' AND coalesce(a.views_count, 0) > 1000 AND s.reliability >= 8"""
