"""Graph queries against relational reference SQL and simple counts."""

import pytest

from inkwell.operators import graph
from inkwell.plans import graph as jobs
from inkwell.sources.tables import load_tables
from tests.compare import assert_same, duck

CASES = [
    (jobs.filter_nodes, graph.FILTER_NODES_SQL),
    (jobs.neighbors, graph.NEIGHBORS_SQL),
    (jobs.authors_sharing_tags, graph.AUTHORS_SHARING_TAGS_SQL),
    (jobs.common_neighbors, graph.COMMON_NEIGHBORS_SQL),
    (jobs.degree_by_target, graph.DEGREE_BY_TARGET_SQL),
    (jobs.source_author_rating, graph.SOURCE_AUTHOR_RATING_SQL),
    (jobs.popular_categories, graph.POPULAR_CATEGORIES_SQL),
    (jobs.author_output, graph.AUTHOR_OUTPUT_SQL),
    (jobs.build_graph, graph.BUILD_GRAPH_SQL),
    (jobs.graph_stats, graph.GRAPH_STATS_SQL),
    (jobs.tag_articles, graph.TAG_ARTICLES_SQL),
    (jobs.top_sources_by_chain, graph.TOP_SOURCES_BY_CHAIN_SQL),
    (jobs.article_neighborhood, graph.ARTICLE_NEIGHBORHOOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_graph_query_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_paths_are_wrote_then_has_tag(spark, mid_dir):
    con = duck(mid_dir)
    want = con.execute("""SELECT count(*) FROM (SELECT DISTINCT a.author_id, a.id, t.id
        FROM articles a JOIN authors au ON a.author_id = au.id
        JOIN article_tags nt ON nt.news_id = a.id JOIN tags t ON nt.tag_id = t.id)""").fetchone()[0]
    paths = jobs.variable_paths(spark, mid_dir)
    assert paths.count() == want
    assert {r.steps for r in paths.select("steps").distinct().collect()} == {2}


def test_graph_build_is_idempotent_and_counts_add_up(spark, odd_dir):
    edges = jobs.build_graph(spark, odd_dir)
    assert edges.count() == edges.distinct().count()
    stats = {(r.kind, r.label): r["count"] for r in jobs.graph_stats(spark, odd_dir).collect()}
    assert stats[("edge", "all")] == edges.count()
    assert stats[("node", "all")] == sum(v for (k, lab), v in stats.items() if k == "node" and lab != "all")


def test_graph_and_relational_answers_agree(spark, mid_dir):
    from inkwell.plans import relational

    graph_counts = {r.author_id: r.articles_count for r in jobs.author_output(spark, mid_dir).collect()}
    table_counts = {r.author_id: r.articles_count for r in relational.author_article_counts(spark, mid_dir).collect()}
    for author, n in graph_counts.items():
        if author in table_counts:
            assert table_counts[author] == n
    per_category = {r.target: r.articles for r in jobs.degree_by_target(spark, mid_dir).collect()
                    if r.rel == "IN_CATEGORY"}
    assert jobs.neighbors(spark, mid_dir).count() == per_category.get("technology", 0)


def test_common_neighbors_pruning_matches_brute_force(spark):
    from itertools import permutations

    from inkwell.operators.graph import PropertyGraph, common_neighbors
    from inkwell.sources.tables import NewsModel

    # Made-up authorship for the test: a few authors with large shared tag sets, many with small ones.
    tag_sets = {1: {1, 2, 3, 4, 5}, 2: {1, 2, 3, 4, 5}, 3: {1, 2, 3, 4}, 4: {2, 3, 4, 5}}
    tag_sets.update({a: {1, (a % 7) + 6} for a in range(5, 40)})
    wrote, has_tag = [], []
    for author, tags in tag_sets.items():
        for tag in tags:
            article = author * 100 + tag
            wrote.append((author, article))
            has_tag.append((article, tag))
    edges = spark.createDataFrame(
        [(f"author:{a}", f"article:{b}", "WROTE", a, b) for a, b in wrote]
        + [(f"article:{a}", f"tag:{t}", "HAS_TAG", a, t) for a, t in has_tag],
        "src string, dst string, rel string, src_key bigint, dst_key bigint")
    authors = spark.createDataFrame([(a, f"first{a}", f"last{a}") for a in tag_sets],
                                    "id bigint, first_name string, last_name string")
    empty = spark.range(0)
    m = NewsModel(articles=empty, categories=empty, sources=empty, authors=authors, tags=empty,
                  article_tags=empty, comments=empty)
    got = [(r.author1_id, r.author2_id, r.common_tags)
           for r in common_neighbors(m, PropertyGraph(spark.range(0), edges), 10).orderBy("rank").collect()]
    pairs = sorted(((-len(tag_sets[a] & tag_sets[b]), a, b) for a, b in permutations(tag_sets, 2)
                    if tag_sets[a] & tag_sets[b]))[:10]
    assert got == [(a, b, -c) for c, a, b in pairs]


def test_nodes_carry_their_properties(spark, small_dir):
    m = load_tables(spark, small_dir)
    found = graph.build_graph(m).vertices.where("label = 'Source'").selectExpr("key", "get_json_object(properties, '$.country') AS c")
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in m.sources.select("id", "country").collect()}


def test_sets_do_not_meet_under_a_tag_that_all_share(spark):
    """Made-up authors who all use tag 0, each with two tags of a small group besides."""
    rows = [(author, tag) for author in range(200) for tag in (0, 1 + author % 50, 51 + author % 40)]
    sets = graph.tag_sets(spark.createDataFrame(rows, "author_id long, tag_id long"), 11)
    assert {r.tagset[-1] for r in sets.collect()} == {0}
    assert graph.set_heads(sets, 1).where("tag_id = 0").count() == sets.count()
    assert graph.set_heads(sets, 2).where("tag_id = 0").isEmpty()
