"""The author-article-source-category-tag property graph, as two DataFrames.

``build_graph`` turns the relational store into ``vertices(id, label, key,
name, properties)``, the last a JSON object, and ``edges(src, dst, rel, src_key, dst_key)``; node ids are
``'<label>:<row id>'``. Only foreign keys that resolve give edges, and every
edge appears once however often its source row repeats. Traversals are
equi-joins on the numeric keys, so hops are ordinary shuffle (or broadcast)
joins planned by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.numeric import HALF_UP, exact_mean
from inkwell.functions.text import full_name
from inkwell.operators.ranking import top_k
from inkwell.session import shared_dir
from inkwell.sources.tables import NewsModel

# Node id prefix of each label.
PREFIX = {"Category": "category", "Source": "source", "Tag": "tag", "Author": "author", "Article": "article"}

# Columns that the nodes of each label carry as properties.
PROPERTIES = {
    "Category": ["description"],
    "Source": ["website_url", "country", "reliability"],
    "Tag": ["color"],
    "Author": ["email", "country", "rating", "role", "joined_at"],
    "Article": ["url", "publish_date", "views_count", "likes_count", "shares_count", "is_active"],
}


@dataclass(frozen=True)
class PropertyGraph:
    vertices: DataFrame
    edges: DataFrame


def _node(label: str, key) -> F.Column:
    return F.concat(F.lit(PREFIX[label] + ":"), F.col(key).cast("string")) if isinstance(key, str) else \
        F.concat(F.lit(PREFIX[label] + ":"), key.cast("string"))


def _edges(fact: DataFrame, src_key: str, dst_key: str, rel: str, src_label: str, dst_label: str,
           targets: DataFrame) -> DataFrame:
    """Distinct edges from ``fact`` whose destination key resolves in ``targets``."""
    resolving = fact.select(F.col(src_key).alias("src_key"), F.col(dst_key).alias("dst_key")) \
                    .where(F.col("src_key").isNotNull() & F.col("dst_key").isNotNull()) \
                    .join(targets.select(F.col("id").alias("dst_key")).distinct(), "dst_key", "left_semi") \
                    .distinct()
    return resolving.select(_node(src_label, "src_key").alias("src"), _node(dst_label, "dst_key").alias("dst"),
                            F.lit(rel).alias("rel"), "src_key", "dst_key")


def build_graph(m: NewsModel) -> PropertyGraph:
    """Vertices (one per row of each table) and the five edge types, each edge once."""
    def vertices(df: DataFrame, label: str, name: F.Column) -> DataFrame:
        return df.select(_node(label, "id").alias("id"), F.lit(label).alias("label"),
                         F.col("id").alias("key"), name.alias("name"),
                         F.to_json(F.struct(*PROPERTIES[label])).alias("properties"))

    verts = (vertices(m.categories, "Category", F.col("name"))
             .unionByName(vertices(m.sources, "Source", F.col("name")))
             .unionByName(vertices(m.tags, "Tag", F.col("name")))
             .unionByName(vertices(m.authors, "Author", full_name(F.col("first_name"), F.col("last_name"))))
             .unionByName(vertices(m.articles, "Article", F.col("title"))))
    articles = m.articles.select("id", "author_id", "source_id", "category_id")
    authors_resolving = m.authors.select("id")
    # Only edges whose both ends exist: articles are the source rows of three edge types.
    wrote = _edges(articles.withColumnRenamed("id", "article_id"), "author_id", "article_id", "WROTE",
                   "Author", "Article", m.articles.select("id")) \
        .join(authors_resolving.select(F.col("id").alias("src_key")).distinct(), "src_key", "left_semi")
    edges = (_edges(m.authors, "id", "source_id", "WORKS_FOR", "Author", "Source", m.sources)
             .unionByName(wrote)
             .unionByName(_edges(articles, "id", "source_id", "PUBLISHED_IN", "Article", "Source", m.sources))
             .unionByName(_edges(articles, "id", "category_id", "IN_CATEGORY", "Article", "Category",
                                 m.categories))
             .unionByName(_edges(m.article_tags.join(m.articles.select(F.col("id").alias("news_id")),
                                                     "news_id", "left_semi"),
                                 "news_id", "tag_id", "HAS_TAG", "Article", "Tag", m.tags)))
    return PropertyGraph(verts, edges)


def _rel(g: PropertyGraph, rel: str) -> DataFrame:
    return g.edges.where(F.col("rel") == rel).select("src_key", "dst_key")


# --------------------------------------------------------------------------
def filter_nodes(m: NewsModel, country: str = "US", min_rating: float = 8.0) -> DataFrame:
    """Author nodes of ``country`` rated above ``min_rating``."""
    hit = F.coalesce((F.col("country") == country) & (F.col("rating") > min_rating), F.lit(False))
    return m.authors.where(hit).select(F.col("id").alias("author_id"),
                                       full_name(F.col("first_name"), F.col("last_name")).alias("name"),
                                       "rating", "country")


FILTER_NODES_SQL = """SELECT id AS author_id, first_name || ' ' || last_name AS name, rating, country
FROM authors WHERE country = 'US' AND rating > 8.0"""


def neighbors(m: NewsModel, g: PropertyGraph, category: str = "technology") -> DataFrame:
    """Articles one IN_CATEGORY hop from the category named ``category``."""
    cat = m.categories.where(F.col("name") == category).select(F.col("id").alias("dst_key"))
    hop = _rel(g, "IN_CATEGORY").join(cat, "dst_key")
    return hop.join(m.articles.select(F.col("id").alias("src_key"), "title", "views_count", "likes_count"),
                    "src_key").select(F.col("src_key").alias("article_id"), "title",
                                      F.col("views_count").alias("views"), F.col("likes_count").alias("likes"))


NEIGHBORS_SQL = """SELECT a.id AS article_id, a.title, coalesce(a.views_count, 0) AS views,
       coalesce(a.likes_count, 0) AS likes
FROM articles a JOIN categories c ON a.category_id = c.id WHERE c.name = 'technology'"""


def source_authors(m: NewsModel, g: PropertyGraph, country: str = "UK") -> DataFrame:
    """Authors one WORKS_FOR hop from the sources of ``country``."""
    sources = m.sources.where(F.col("country") == country).select(F.col("id").alias("dst_key"), F.col("name").alias("source"))
    authors = m.authors.select(F.col("id").alias("src_key"), "rating",
                               full_name(F.col("first_name"), F.col("last_name")).alias("name"))
    return _rel(g, "WORKS_FOR").join(sources, "dst_key").join(authors, "src_key").select(
        F.col("src_key").alias("author_id"), "name", "rating", "source")


SOURCE_AUTHORS_SQL = """SELECT a.id AS author_id, a.first_name || ' ' || a.last_name AS name, a.rating, s.name AS source
FROM authors a JOIN sources s ON a.source_id = s.id WHERE s.country = 'UK'"""


def _author_tags(g: PropertyGraph) -> DataFrame:
    """Distinct (author, tag) pairs: WROTE joined to HAS_TAG on the article."""
    wrote = _rel(g, "WROTE").select(F.col("src_key").alias("author_id"), F.col("dst_key").alias("article_id"))
    tagged = _rel(g, "HAS_TAG").select(F.col("src_key").alias("article_id"), F.col("dst_key").alias("tag_id"))
    return wrote.join(tagged, "article_id").select("author_id", "tag_id").distinct()


def authors_sharing_tags(m: NewsModel, g: PropertyGraph, k: int = 10) -> DataFrame:
    """The first ``k`` (author1, author2, tag) triples, different authors sharing a tag.

    No tag's author list is paired with itself in full: the first k triples
    use at most the k smallest authors that have a partner, and for each of
    their tags only the k + 1 smallest authors of that tag (k partners plus
    possibly the author itself). Both sets are bounded by k, whatever the
    size of a tag.
    """
    at = _author_tags(g)
    per_tag = at.groupBy("tag_id").agg(F.count("*").alias("_n"))
    shared = at.join(per_tag.where(F.col("_n") >= 2), "tag_id", "left_semi")
    first_authors = shared.select("author_id").distinct().orderBy("author_id").limit(k)
    left = shared.join(F.broadcast(first_authors), "author_id").select(
        F.col("author_id").alias("author1_id"), "tag_id")
    smallest = (shared.withColumn("_r", F.row_number().over(Window.partitionBy("tag_id").orderBy("author_id")))
                .where(F.col("_r") <= k + 1).select(F.col("author_id").alias("author2_id"), "tag_id"))
    triples = left.join(smallest, "tag_id").where(F.col("author1_id") != F.col("author2_id"))
    first = triples.orderBy("author1_id", "author2_id", "tag_id").limit(k)
    names = m.authors.select(F.col("id").alias("_aid"), full_name(F.col("first_name"), F.col("last_name"))
                             .alias("_name"))
    out = (first.join(names.withColumnsRenamed({"_aid": "author1_id", "_name": "author1"}), "author1_id")
           .join(names.withColumnsRenamed({"_aid": "author2_id", "_name": "author2"}), "author2_id")
           .join(m.tags.select(F.col("id").alias("tag_id"), F.col("name").alias("common_tag")), "tag_id"))
    return out.select("author1_id", "author1", "author2_id", "author2", "tag_id", "common_tag")


AUTHORS_SHARING_TAGS_SQL = """WITH author_tag AS (
  SELECT DISTINCT au.id AS author_id, t.id AS tag_id
  FROM authors au JOIN articles a ON a.author_id = au.id
  JOIN article_tags nt ON nt.news_id = a.id JOIN tags t ON nt.tag_id = t.id)
SELECT x.author_id AS author1_id, a1.first_name || ' ' || a1.last_name AS author1,
       y.author_id AS author2_id, a2.first_name || ' ' || a2.last_name AS author2,
       x.tag_id, t.name AS common_tag
FROM author_tag x JOIN author_tag y ON x.tag_id = y.tag_id AND x.author_id <> y.author_id
JOIN authors a1 ON a1.id = x.author_id JOIN authors a2 ON a2.id = y.author_id JOIN tags t ON t.id = x.tag_id
ORDER BY 1, 3, 5 LIMIT 10"""


def tag_sets(author_tags: DataFrame, k: int) -> DataFrame:
    """Distinct tag sets, rarest tag first, each with its ``k`` smallest authors and their number."""
    uses = author_tags.groupBy("tag_id").agg(F.count("*").alias("_n"))
    of_author = (author_tags.join(uses, "tag_id").groupBy("author_id")
                 .agg(F.array_sort(F.collect_set(F.struct("_n", "tag_id"))).alias("_tags"))
                 .select("author_id", F.col("_tags.tag_id").alias("tagset")))
    numbered = of_author.withColumn("_r", F.row_number().over(Window.partitionBy("tagset").orderBy("author_id")))
    return (numbered.where(F.col("_r") <= k).groupBy("tagset").agg(F.collect_list("author_id").alias("authors"))
            .withColumn("size", F.size("tagset")))


def set_heads(sets: DataFrame, at_least: int) -> DataFrame:
    """The tags under which a set meets every other one that shares ``at_least`` tags with it.

    All sets list their tags in one order. If two sets shared no tag among
    the first ``size - at_least + 1`` of both, one of them would have fewer
    than ``at_least`` tags left to share. Common tags come last in the order,
    so few sets meet under them.
    """
    head = F.slice("tagset", F.lit(1), F.col("size") - at_least + 1)
    return sets.where(F.col("size") >= at_least).withColumn("head", head).withColumn("tag_id", F.explode("head"))


def _author_pairs(sets: DataFrame, at_least: int) -> DataFrame:
    """Ordered pairs of different authors that share at least ``at_least`` tags."""
    heads = set_heads(sets, at_least)
    met = heads.alias("x").join(heads.alias("y"), "tag_id")
    # Sets that meet under several tags are compared under the first one only.
    first = F.element_at(F.array_intersect("x.head", "y.head"), 1) == F.col("tag_id")
    pairs = met.where(first).select(F.size(F.array_intersect("x.tagset", "y.tagset")).alias("common_tags"),
                                    F.col("x.authors").alias("_of_x"), F.col("y.authors").alias("_of_y"))
    return (pairs.where(F.col("common_tags") >= at_least)
            .select("common_tags", "_of_y", F.explode("_of_x").alias("author1_id"))
            .select("common_tags", "author1_id", F.explode("_of_y").alias("author2_id"))
            .where(F.col("author1_id") != F.col("author2_id")))


def common_neighbors(m: NewsModel, g: PropertyGraph, k: int = 10) -> DataFrame:
    """Top ``k`` ordered author pairs by the number of distinct tags they share.

    Authors are reduced to their tag sets: within a set only the k + 1
    smallest author ids can reach the top k under the (count, ids) order.
    Sets are then joined for a lower bound of shared tags, which falls until
    k author pairs reach it; the top k all lie among those.
    """
    shared_dir(g.edges.sparkSession)
    sets = tag_sets(_author_tags(g), k + 1).checkpoint()
    order = [F.col("common_tags").desc(), F.col("author1_id").asc(), F.col("author2_id").asc()]
    # One row per set size: bounded by the number of tags.
    sizes = sets.groupBy("size").agg(F.sum(F.size("authors")).alias("authors")).orderBy(F.desc("size")).collect()
    bound, authors = 1, 0
    for row in sizes:
        authors += row["authors"]
        if authors * (authors - 1) >= k:  # before that, k pairs can't share so many tags
            bound = row["size"]
            break
    best = _author_pairs(sets, bound).orderBy(*order).limit(k).checkpoint()
    while bound > 1 and best.count() < k:
        bound -= max(1, bound // 20)
        best = _author_pairs(sets, bound).orderBy(*order).limit(k).checkpoint()
    names = m.authors.select(F.col("id").alias("_aid"), full_name(F.col("first_name"), F.col("last_name"))
                             .alias("_name"))
    out = (top_k(best, order, k).join(names.withColumnsRenamed({"_aid": "author1_id", "_name": "author1"}), "author1_id")
           .join(names.withColumnsRenamed({"_aid": "author2_id", "_name": "author2"}), "author2_id"))
    return out.select("rank", "author1_id", "author1", "author2_id", "author2",
                      F.col("common_tags").cast("bigint"))


COMMON_NEIGHBORS_SQL = """WITH author_tag AS (
  SELECT DISTINCT au.id AS author_id, t.id AS tag_id
  FROM authors au JOIN articles a ON a.author_id = au.id
  JOIN article_tags nt ON nt.news_id = a.id JOIN tags t ON nt.tag_id = t.id),
p AS (SELECT x.author_id AS author1_id, y.author_id AS author2_id, count(*) AS common_tags
      FROM author_tag x JOIN author_tag y ON x.tag_id = y.tag_id AND x.author_id <> y.author_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY common_tags DESC, author1_id, author2_id) AS INTEGER) AS rank,
       author1_id, a1.first_name || ' ' || a1.last_name AS author1,
       author2_id, a2.first_name || ' ' || a2.last_name AS author2, common_tags
FROM p JOIN authors a1 ON a1.id = author1_id JOIN authors a2 ON a2.id = author2_id
ORDER BY common_tags DESC, author1_id, author2_id LIMIT 10"""


def variable_paths(g: PropertyGraph, src_label: str = "Author", dst_label: str = "Tag",
                   min_hops: int = 2, max_hops: int = 4) -> DataFrame:
    """Every directed path of ``min_hops``..``max_hops`` edges from a ``src_label`` to a ``dst_label`` node.

    A bounded loop of equi-joins: the frontier of partial paths (with the
    edges used so far) is extended by one hop per round, so a path never
    reuses an edge. Only nodes from which a ``dst_label`` node is still within
    reach are stepped on, and each hop is checkpointed for the next one.
    """
    shared_dir(g.edges.sparkSession)
    e = g.edges.select("src", "dst", F.concat_ws("|", "src", "rel", "dst").alias("eid"))
    src_prefix, dst_prefix = PREFIX[src_label] + ":", PREFIX[dst_label] + ":"
    ends = e.where(F.col("dst").startswith(dst_prefix)).select("dst").distinct()
    reach = [ends]  # by the number of hops that are left
    for _ in range(1, max_hops):
        before = e.join(reach[-1], "dst", "left_semi").select(F.col("src").alias("dst"))
        reach.append(ends.union(before).distinct().checkpoint())
    frontier = e.where(F.col("src").startswith(src_prefix)).join(reach[max_hops - 1], "dst", "left_semi").select(
        F.col("src").alias("start"), F.col("dst").alias("end"), F.array("src", "dst").alias("path"),
        F.array("eid").alias("used"), F.lit(1).alias("steps"))
    found = []
    for hop in range(2, max_hops + 1):
        steps = e.join(reach[max_hops - hop], "dst", "left_semi")
        frontier = (frontier.join(steps, F.col("end") == F.col("src"))
                    .where(~F.array_contains("used", F.col("eid")))
                    .select("start", F.col("dst").alias("end"), F.array_append("path", F.col("dst")).alias("path"),
                            F.array_append("used", F.col("eid")).alias("used"), (F.col("steps") + 1).alias("steps"))
                    .checkpoint())
        found.append(frontier.where(F.col("end").startswith(dst_prefix) & (F.col("steps") >= min_hops)))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select(F.substring_index("start", ":", -1).cast("bigint").alias("author_id"),
                      F.substring_index("end", ":", -1).cast("bigint").alias("tag_id"),
                      F.col("steps").cast("int"), "path")


def degree_by_target(m: NewsModel, g: PropertyGraph) -> DataFrame:
    """Articles and their summed views per category (IN_CATEGORY) and per source (PUBLISHED_IN)."""
    views = m.articles.select(F.col("id").alias("src_key"), "views_count")
    parts = []
    for rel, dim in (("IN_CATEGORY", m.categories), ("PUBLISHED_IN", m.sources)):
        counted = (_rel(g, rel).join(views, "src_key").groupBy("dst_key")
                   .agg(F.count("*").alias("articles"), F.sum("views_count").cast("bigint").alias("total_views")))
        named = counted.join(dim.select(F.col("id").alias("dst_key"), F.col("name").alias("target")),
                             "dst_key")
        parts.append(named.select(F.lit(rel).alias("rel"), F.col("dst_key").alias("target_id"), "target",
                                  "articles", "total_views"))
    return parts[0].unionByName(parts[1])


DEGREE_BY_TARGET_SQL = """SELECT 'IN_CATEGORY' AS rel, c.id AS target_id, c.name AS target, count(*) AS articles,
       sum(coalesce(a.views_count, 0)) AS total_views
FROM articles a JOIN categories c ON a.category_id = c.id GROUP BY c.id, c.name
UNION ALL
SELECT 'PUBLISHED_IN', s.id, s.name, count(*), sum(coalesce(a.views_count, 0))
FROM articles a JOIN sources s ON a.source_id = s.id GROUP BY s.id, s.name"""


def graph_stats(g: PropertyGraph) -> DataFrame:
    """Node counts per label and edge counts per type, with an 'all' total per kind."""
    nodes = g.vertices.groupBy(F.lit("node").alias("kind"), F.col("label")).agg(F.count("*").alias("count"))
    edges = g.edges.groupBy(F.lit("edge").alias("kind"), F.col("rel").alias("label")).agg(
        F.count("*").alias("count"))
    per = nodes.unionByName(edges)
    totals = per.groupBy("kind").agg(F.sum("count").cast("bigint").alias("count")).select(
        "kind", F.lit("all").alias("label"), "count")
    return per.unionByName(totals)


def source_author_rating(m: NewsModel, g: PropertyGraph, k: int = 5) -> DataFrame:
    """Top ``k`` sources by mean rating of the authors working for them (nulls first)."""
    works = _rel(g, "WORKS_FOR").join(m.authors.select(F.col("id").alias("src_key"), "rating"), "src_key")
    stats = works.groupBy("dst_key").agg(F.count("*").alias("authors"), F.avg("rating").alias("avg_rating"))
    named = stats.join(m.sources.select(F.col("id").alias("dst_key"), F.col("name").alias("source")),
                       "dst_key").select(F.col("dst_key").alias("source_id"), "source", "authors", "avg_rating")
    return top_k(named, [F.col("avg_rating").desc_nulls_first(), F.col("source_id").asc()], k)


SOURCE_AUTHOR_RATING_SQL = """WITH s AS (
  SELECT so.id AS source_id, so.name AS source, count(*) AS authors, avg(au.rating) AS avg_rating
  FROM authors au JOIN sources so ON au.source_id = so.id GROUP BY so.id, so.name)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, source_id) AS INTEGER) AS rank, *
FROM s ORDER BY avg_rating DESC NULLS FIRST, source_id LIMIT 5"""


def tag_articles(m: NewsModel, g: PropertyGraph, k: int = 5) -> DataFrame:
    """Top ``k`` tags by tagged article count, with those articles' titles (collected for k tags only)."""
    has_tag = _rel(g, "HAS_TAG")
    counts = has_tag.groupBy("dst_key").agg(F.count("*").alias("count"))
    best = top_k(counts.select(F.col("dst_key").alias("tag_id"), "count"),
                 [F.col("count").desc(), F.col("tag_id").asc()], k)
    titles = (has_tag.join(F.broadcast(best.select(F.col("tag_id").alias("dst_key"))), "dst_key")
              .join(m.articles.select(F.col("id").alias("src_key"), "title"), "src_key")
              .groupBy(F.col("dst_key").alias("tag_id")).agg(F.array_sort(F.collect_list("title")).alias("titles")))
    return (best.join(titles, "tag_id")
            .join(m.tags.select(F.col("id").alias("tag_id"), F.col("name").alias("tag")), "tag_id")
            .select("rank", "tag_id", "tag", "count", "titles"))


def popular_categories(m: NewsModel, g: PropertyGraph, min_avg: float = 20000) -> DataFrame:
    """Categories whose articles average more than ``min_avg`` views, average rounded half up."""
    stats = (_rel(g, "IN_CATEGORY").join(m.articles.select(F.col("id").alias("src_key"), "views_count"), "src_key")
             .groupBy("dst_key").agg(F.sum("views_count").alias("_v"), F.count("*").alias("_n")))
    hot = stats.where(F.col("_v") > F.lit(min_avg) * F.col("_n"))
    named = hot.join(m.categories.select(F.col("id").alias("dst_key"), F.col("name").alias("category")),
                     "dst_key")
    return named.select("category", exact_mean(F.col("_v"), F.col("_n"), 0, HALF_UP).cast("bigint").alias("avg_views"))


POPULAR_CATEGORIES_SQL = """SELECT c.name AS category,
       CAST(floor((2 * sum(coalesce(a.views_count, 0)) + count(*)) / (2 * count(*))) AS BIGINT) AS avg_views
FROM articles a JOIN categories c ON a.category_id = c.id GROUP BY c.id, c.name
HAVING avg(coalesce(a.views_count, 0)) > 20000"""


def top_sources_by_chain(m: NewsModel, g: PropertyGraph, min_rating: float = 7.0, min_views: int = 15000,
                         k: int = 5) -> DataFrame:
    """Top ``k`` sources by mean views of author -WROTE-> article -PUBLISHED_IN-> source chains."""
    good_authors = m.authors.where(F.col("rating") > min_rating).select(
        F.col("id").alias("author_id"), full_name(F.col("first_name"), F.col("last_name")).alias("author"))
    good_articles = m.articles.where(F.col("views_count") > min_views).select(
        F.col("id").alias("article_id"), "views_count")
    wrote = _rel(g, "WROTE").select(F.col("src_key").alias("author_id"), F.col("dst_key").alias("article_id"))
    published = _rel(g, "PUBLISHED_IN").select(F.col("src_key").alias("article_id"),
                                               F.col("dst_key").alias("source_id"))
    chains = wrote.join(good_authors, "author_id").join(good_articles, "article_id").join(published, "article_id")
    stats = chains.groupBy("source_id").agg(F.count("*").alias("articles"), F.avg("views_count").alias("avg_views"))
    best = top_k(stats, [F.col("avg_views").desc(), F.col("source_id").asc()], k)
    authors = (chains.join(F.broadcast(best.select("source_id")), "source_id").groupBy("source_id")
               .agg(F.array_sort(F.collect_set("author")).alias("authors")))
    return (best.join(authors, "source_id")
            .join(m.sources.select(F.col("id").alias("source_id"), F.col("name").alias("source")),
                  "source_id")
            .select("rank", "source_id", "source", "articles", "avg_views", "authors"))


def author_output(m: NewsModel, g: PropertyGraph, k: int = 10) -> DataFrame:
    """Top ``k`` authors by written articles (inner: only authors with articles), with mean views."""
    stats = (_rel(g, "WROTE").join(m.articles.select(F.col("id").alias("dst_key"), "views_count"), "dst_key")
             .groupBy(F.col("src_key").alias("author_id"))
             .agg(F.count("*").alias("articles_count"), F.avg("views_count").alias("avg_views")))
    named = stats.join(m.authors.select(F.col("id").alias("author_id"),
                                        full_name(F.col("first_name"), F.col("last_name")).alias("author")),
                       "author_id")
    return top_k(named.select("author_id", "author", "articles_count", "avg_views"),
                 [F.col("articles_count").desc(), F.col("author_id").asc()], k)


AUTHOR_OUTPUT_SQL = """WITH s AS (
  SELECT au.id AS author_id, au.first_name || ' ' || au.last_name AS author, count(*) AS articles_count,
         avg(coalesce(a.views_count, 0)) AS avg_views
  FROM authors au JOIN articles a ON a.author_id = au.id GROUP BY au.id, au.first_name, au.last_name)
SELECT CAST(row_number() OVER (ORDER BY articles_count DESC, author_id) AS INTEGER) AS rank, *
FROM s ORDER BY articles_count DESC, author_id LIMIT 10"""


def article_neighborhood(m: NewsModel, g: PropertyGraph, k: int = 15) -> DataFrame:
    """The ``k`` newest articles having a category and a source, with author and tags ([] if none)."""
    in_cat = _rel(g, "IN_CATEGORY").select(F.col("src_key").alias("article_id"), F.col("dst_key").alias("_cat"))
    pub = _rel(g, "PUBLISHED_IN").select(F.col("src_key").alias("article_id"), F.col("dst_key").alias("_src"))
    base = (m.articles.select(F.col("id").alias("article_id"), "title", "publish_date")
            .join(in_cat, "article_id").join(pub, "article_id"))
    best = top_k(base, [F.col("publish_date").desc(), F.col("article_id").desc()], k)
    wrote = _rel(g, "WROTE").select(F.col("dst_key").alias("article_id"), F.col("src_key").alias("_author"))
    authors = m.authors.select(F.col("id").alias("_author"),
                               full_name(F.col("first_name"), F.col("last_name")).alias("author"))
    tags = (_rel(g, "HAS_TAG").join(F.broadcast(best.select(F.col("article_id").alias("src_key"))), "src_key")
            .join(m.tags.select(F.col("id").alias("dst_key"), "name"), "dst_key")
            .groupBy(F.col("src_key").alias("article_id")).agg(F.array_sort(F.collect_set("name")).alias("tags")))
    out = (best.join(m.categories.select(F.col("id").alias("_cat"), F.col("name").alias("category")),
                     "_cat")
           .join(m.sources.select(F.col("id").alias("_src"), F.col("name").alias("source")), "_src")
           .join(wrote, "article_id", "left").join(authors, "_author", "left").join(tags, "article_id", "left"))
    return out.select("rank", "article_id", "title", "category", "source", "author", "publish_date",
                      F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


# Reference queries (DuckDB) over the relational store; graph edges are resolving foreign keys.
BUILD_GRAPH_SQL = """SELECT DISTINCT 'author:' || au.id AS src, 'source:' || s.id AS dst, 'WORKS_FOR' AS rel
  FROM authors au JOIN sources s ON au.source_id = s.id
UNION SELECT 'author:' || au.id, 'article:' || a.id, 'WROTE' FROM articles a JOIN authors au ON a.author_id = au.id
UNION SELECT 'article:' || a.id, 'source:' || s.id, 'PUBLISHED_IN' FROM articles a JOIN sources s ON a.source_id = s.id
UNION SELECT 'article:' || a.id, 'category:' || c.id, 'IN_CATEGORY'
  FROM articles a JOIN categories c ON a.category_id = c.id
UNION SELECT 'article:' || a.id, 'tag:' || t.id, 'HAS_TAG'
  FROM article_tags nt JOIN articles a ON nt.news_id = a.id JOIN tags t ON nt.tag_id = t.id"""

GRAPH_STATS_SQL = f"""WITH e AS ({BUILD_GRAPH_SQL}),
n AS (SELECT 'Category' AS label, count(*) AS c FROM categories UNION ALL SELECT 'Source', count(*) FROM sources
      UNION ALL SELECT 'Tag', count(*) FROM tags UNION ALL SELECT 'Author', count(*) FROM authors
      UNION ALL SELECT 'Article', count(*) FROM articles),
r AS (SELECT rel AS label, count(*) AS c FROM e GROUP BY rel)
SELECT 'node' AS kind, label, c AS count FROM n UNION ALL SELECT 'node', 'all', sum(c) FROM n
UNION ALL SELECT 'edge', label, c FROM r UNION ALL SELECT 'edge', 'all', sum(c) FROM r"""

TAG_ARTICLES_SQL = """WITH e AS (SELECT DISTINCT a.id AS article_id, a.title, t.id AS tag_id, t.name AS tag
           FROM article_tags nt JOIN articles a ON nt.news_id = a.id JOIN tags t ON nt.tag_id = t.id),
g AS (SELECT tag_id, tag, count(*) AS count, list_sort(list(title)) AS titles FROM e GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag_id) AS INTEGER) AS rank, tag_id, tag, count, titles
FROM g ORDER BY count DESC, tag_id LIMIT 5"""

TOP_SOURCES_BY_CHAIN_SQL = """WITH c AS (
  SELECT s.id AS source_id, s.name AS source, coalesce(a.views_count, 0) AS v,
         au.first_name || ' ' || au.last_name AS author
  FROM articles a JOIN authors au ON a.author_id = au.id JOIN sources s ON a.source_id = s.id
  WHERE au.rating > 7.0 AND coalesce(a.views_count, 0) > 15000),
g AS (SELECT source_id, source, count(*) AS articles, avg(v) AS avg_views,
             list_sort(list_distinct(list(author) FILTER (WHERE author IS NOT NULL))) AS authors
      FROM c GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY avg_views DESC, source_id) AS INTEGER) AS rank, *
FROM g ORDER BY avg_views DESC, source_id LIMIT 5"""

ARTICLE_NEIGHBORHOOD_SQL = """WITH b AS (
  SELECT a.id AS article_id, a.title, c.name AS category, s.name AS source, a.publish_date, a.author_id
  FROM articles a JOIN categories c ON a.category_id = c.id JOIN sources s ON a.source_id = s.id
  ORDER BY a.publish_date DESC, a.id DESC LIMIT 15),
t AS (SELECT nt.news_id, list_sort(list_distinct(list(tg.name))) AS tags
      FROM article_tags nt JOIN tags tg ON nt.tag_id = tg.id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY b.publish_date DESC, b.article_id DESC) AS INTEGER) AS rank,
       b.article_id, b.title, b.category, b.source, au.first_name || ' ' || au.last_name AS author, b.publish_date,
       coalesce(t.tags, []::VARCHAR[]) AS tags
FROM b LEFT JOIN authors au ON au.id = b.author_id LEFT JOIN t ON t.news_id = b.article_id"""
