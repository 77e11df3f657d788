"""Jobs over the property graph built from the relational store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import graph, patterns
from inkwell.plans.warehouse import built_once, rebuild
from inkwell.sources.tables import load_tables

#: The tables that the graph is built from.
SOURCES = ("articles", "categories", "sources", "authors", "tags", "article_tags")


def _mg(spark: SparkSession, data_dir: str):
    """The model and its graph, built again only after the store has changed.

    Traversals then read one compact edge table instead of re-deriving every
    edge type from the store for each hop.
    """
    m = load_tables(spark, data_dir)
    g = graph.build_graph(m)
    return m, graph.PropertyGraph(built_once(spark, data_dir, "graph_vertices", SOURCES, lambda: g.vertices),
                                  built_once(spark, data_dir, "graph_edges", SOURCES, lambda: g.edges))


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Re)builds the graph and writes the vertices and edges tables; returns the edges."""
    g = graph.build_graph(load_tables(spark, data_dir))
    rebuild(spark, data_dir, "graph_vertices", SOURCES, lambda: g.vertices)
    return rebuild(spark, data_dir, "graph_edges", SOURCES, lambda: g.edges).select("src", "dst", "rel")


def filter_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.filter_nodes(load_tables(spark, data_dir))


def match_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Much-read articles about AI in reliable sources; ``patterns.match_pattern`` takes any other chain."""
    return patterns.well_read_articles(*_mg(spark, data_dir))


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.neighbors(*_mg(spark, data_dir))


def source_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.source_authors(*_mg(spark, data_dir))


def authors_sharing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.authors_sharing_tags(*_mg(spark, data_dir))


def variable_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.variable_paths(_mg(spark, data_dir)[1])


def degree_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_by_target(*_mg(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_stats(_mg(spark, data_dir)[1])


def source_author_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.source_author_rating(*_mg(spark, data_dir))


def tag_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.tag_articles(*_mg(spark, data_dir))


def popular_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.popular_categories(*_mg(spark, data_dir))


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.common_neighbors(*_mg(spark, data_dir))


def top_sources_by_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_sources_by_chain(*_mg(spark, data_dir))


def author_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.author_output(*_mg(spark, data_dir))


def article_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.article_neighborhood(*_mg(spark, data_dir))
