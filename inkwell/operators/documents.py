"""Filters, projections and reports over the nested article documents.

Documents are one nullable nested ``StructType``; fields are addressed by
path (``metrics.views``), so Parquet nested-schema pruning reads only the
leaves a report touches. Array work (tags, embedded comments) uses
``explode``/``filter``/``transform`` inside the JVM. Groupings use partial
aggregation, so a hot author or category costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions import docs as d
from inkwell.functions.numeric import HALF_EVEN, exact_mean, exact_ratio, percent
from inkwell.functions.periods import as_instant, rolling_period, within
from inkwell.operators.ranking import number_rows, top_k

DEFAULT_AS_OF = "2025-01-01"


def recent_active(docs: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Active documents published in ``[as_of - days, as_of)``."""
    return docs.where(d.active() & within(d.publish_date(), rolling_period(as_of, days=days)))


# --------------------------------------------------------------------------
# aggregations
def category_engagement(docs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per category, active documents of the last thirty days: totals and engagement."""
    return (recent_active(docs, as_of).where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                 d.total(d.likes()).alias("total_likes"))
            .withColumns({
                "avg_views": exact_mean(F.col("total_views"), F.col("articles"), 2, HALF_EVEN),
                "engagement_rate": percent(F.col("total_likes"), F.col("total_views"), 2, HALF_EVEN),
            }))


def _tag_uses(docs: DataFrame) -> DataFrame:
    return docs.where(d.active()).select("category", F.explode("metadata.tags").alias("tag"),
                                         d.views().alias("views"))


def category_tag_stats(docs: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` (category, tag) pairs of active documents by tag use, with views."""
    stats = (_tag_uses(docs).groupBy("category", "tag")
             .agg(F.count("*").alias("tag_usage_count"), d.total(F.col("views")).alias("total_views"),
                  F.count("views").alias("_with_views"))
             .withColumn("avg_views", exact_mean(F.col("total_views"), F.col("_with_views"), 2, HALF_EVEN))
             .drop("_with_views"))
    return top_k(stats, [F.col("tag_usage_count").desc(), F.col("category").asc_nulls_last(),
                         F.col("tag").asc_nulls_last()], k)


def doc_tag_popularity(docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used tags across active documents, exactly as written."""
    counts = _tag_uses(docs).groupBy("tag").agg(F.count("*").alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("tag").asc_nulls_last()], k)


def monthly_category_trends(docs: DataFrame, k: int = 30) -> DataFrame:
    """Latest ``k`` (month, category) rows of active documents with totals and engagement."""
    stats = (docs.where(d.active() & d.publish_date().isNotNull())
             .groupBy(F.date_format(d.publish_date(), "yyyy-MM").alias("period"), "category")
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes"), d.total(d.shares()).alias("total_shares"))
             .withColumn("engagement_rate",
                         percent(F.col("total_likes"), F.greatest(F.col("total_views"), F.lit(1)), 2, HALF_EVEN)))
    return top_k(stats, [F.col("period").desc(), F.col("total_views").desc(),
                         F.col("category").asc_nulls_last()], k)


def source_category_stats(docs: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` (source, category) pairs of active documents by views, true per-pair totals."""
    stats = (docs.where(d.active())
             .groupBy(F.col("source.name").alias("source"), "category")
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes"))
             .withColumns({
                 "avg_views": exact_mean(F.col("total_views"), F.col("articles"), 2, HALF_EVEN),
                 "engagement_rate": percent(F.col("total_likes"), F.col("total_views"), 3, HALF_EVEN),
             }))
    return top_k(stats, [F.col("total_views").desc(), F.col("source").asc_nulls_last(),
                         F.col("category").asc_nulls_last()], k)


def facet_report(docs: DataFrame, as_of=DEFAULT_AS_OF, pairs: int = 30) -> DataFrame:
    """One pass over thirty days of active documents, totals by source, category, both and all.

    A ``cube`` over (source, category) computes the four groupings from one
    scan; ``grouping_id`` tells a rolled-up column from a real null group.
    """
    cubed = (recent_active(docs, as_of)
             .select(F.col("source.name").alias("source"), F.col("source.country").alias("_country"),
                     "category", d.views().alias("views"))
             .cube("source", "category")
             .agg(F.grouping_id().alias("_g"), F.count("*").alias("articles"),
                  d.total(F.col("views")).alias("total_views"), F.min("_country").alias("_min_country")))
    facet = (F.when(F.col("_g") == 0, "source_category").when(F.col("_g") == 1, "source")
             .when(F.col("_g") == 2, "category").otherwise("total"))
    shaped = cubed.select(
        facet.alias("facet"), "source",
        F.when(F.col("_g") == 1, F.col("_min_country")).alias("country"), "category", "articles",
        "total_views",
        exact_mean(F.col("total_views"), F.greatest(F.col("articles"), F.lit(1)), 0, HALF_EVEN)
        .cast("bigint").alias("avg_views"))
    both = (shaped.where(F.col("facet") == "source_category")
            .orderBy(F.col("category").asc_nulls_last(), F.col("source").asc_nulls_last()).limit(pairs))
    return shaped.where(F.col("facet") != "source_category").unionByName(both)


# Lower bounds of the views buckets; everything else is '100k+'.
VIEWS_BUCKETS = (0, 5000, 10000, 20000, 30000, 50000, 100000)


def views_histogram(docs: DataFrame, as_of=DEFAULT_AS_OF, bounds=VIEWS_BUCKETS) -> DataFrame:
    """Counts of active recent documents in fixed ``[lo, hi)`` views buckets."""
    v = d.views()
    bucket = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = (v >= lo) & (v < hi)
        bucket = F.when(cond, F.lit(str(lo))) if bucket is None else bucket.when(cond, F.lit(str(lo)))
    bucket = bucket.otherwise(F.lit(f"{bounds[-1] // 1000}k+"))
    return (recent_active(docs, as_of).groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("articles"), d.total(v).alias("total_views")))


def embedded_comment_stats(docs: DataFrame) -> DataFrame:
    """Per category, approved embedded comments of active documents."""
    comments = (docs.where(d.active())
                .select("category", F.explode(F.filter("comments", lambda c: c["is_approved"])).alias("c")))
    return (comments.groupBy("category")
            .agg(F.count("*").alias("comment_count"),
                 F.sum("c.likes").alias("_likes"), F.count("c.likes").alias("_n"),
                 F.count_distinct("c.user_name").alias("unique_users"))
            .select("category", "comment_count",
                    exact_mean(F.col("_likes"), F.col("_n"), 2, HALF_EVEN).alias("avg_likes"),
                    "unique_users"))


# --------------------------------------------------------------------------
# filters and projections
def filter_published(docs: DataFrame, since="2024-01-01", categories=("technology", "science")) -> DataFrame:
    """Published and approved documents of the given categories since ``since``."""
    cond = ((d.publish_date() >= F.lit(as_instant(since))) & F.col("category").isin(*categories)
            & F.col("status.is_published") & F.col("status.is_approved"))
    return docs.where(F.coalesce(cond, F.lit(False))).select(
        "id", "title", "category", d.publish_date().alias("publish_date"))


def filter_membership(docs: DataFrame, categories=("politics", "business"), not_countries=("USA", "UK"),
                      sentiments=("positive", "neutral"), min_rating: float = 4.0) -> DataFrame:
    """``$in`` / ``$nin`` / ``$gte`` membership filter; a missing country passes ``$nin``."""
    country = F.col("source.country")
    cond = (F.col("category").isin(*categories)
            & ~F.coalesce(country.isin(*not_countries), F.lit(False))
            & F.col("metadata.sentiment").isin(*sentiments)
            & (F.col("ratings.average") >= min_rating))
    return docs.where(F.coalesce(cond, F.lit(False))).select(
        "id", "title", "category", country.alias("country"),
        F.col("metadata.sentiment").alias("sentiment"), F.col("ratings.average").alias("rating_average"))


def filter_discussed(docs: DataFrame, category: str = "technology", min_views: int = 1000,
                     min_comments: int = 5) -> DataFrame:
    """Documents with many views and comments and at least one approved embedded comment."""
    cond = ((F.col("category") == category) & (d.views() > min_views)
            & (F.col("metrics.comments_count") > min_comments)
            & F.exists("comments", lambda c: F.coalesce(c["is_approved"], F.lit(False))))
    return docs.where(F.coalesce(cond, F.lit(False))).select(
        "id", "title", d.views().alias("views"), F.col("metrics.comments_count").alias("comments_count"))


def filter_by_tag(docs: DataFrame, tag: str = "ai") -> DataFrame:
    """Active documents carrying ``tag`` exactly, most viewed first."""
    hits = docs.where(d.active() & F.coalesce(F.array_contains("metadata.tags", tag), F.lit(False)))
    shaped = hits.select("id", "title", d.views().alias("views"), d.publish_date().alias("publish_date"))
    return number_rows(shaped, [F.col("views").desc_nulls_last(), F.col("id").asc()])


def filter_by_author(docs: DataFrame, pattern: str = "^[a-e]", min_views: int = 15000) -> DataFrame:
    """Documents whose author email matches ``pattern`` above ``min_views``, newest first."""
    cond = F.col("author.email").rlike(pattern) & (d.views() > min_views)
    hits = docs.where(F.coalesce(cond, F.lit(False)))
    shaped = hits.select("id", "title", d.views().alias("views"), d.author_name().alias("author_name"),
                         d.publish_date().alias("_published"))
    numbered = number_rows(shaped, [F.col("_published").desc_nulls_last(), F.col("id").asc()])
    return numbered.select("rank", "id", "title", "views", "author_name")


def filter_recent(docs: DataFrame, category: str = "technology", since="2023-01-01") -> DataFrame:
    """Active documents of ``category`` published since ``since``, most viewed first."""
    cond = d.active() & (F.col("category") == category) & (d.publish_date() >= F.lit(as_instant(since)))
    shaped = docs.where(F.coalesce(cond, F.lit(False))).select(
        "id", "title", d.views().alias("views"), d.publish_date().alias("publish_date"))
    return number_rows(shaped, [F.col("views").desc_nulls_last(), F.col("id").asc()])


def project_nested(docs: DataFrame, category: str = "sports", k: int = 10) -> DataFrame:
    """Top ``k`` active documents of ``category`` projected to chosen nested fields."""
    hits = docs.where(d.active() & (F.col("category") == category))
    shaped = hits.select(
        "id", "title", d.views().alias("views"), F.col("metrics.comments_count").alias("comments_count"),
        d.publish_date().alias("publish_date"), F.col("media.featured_image").alias("featured_image"),
        F.col("ratings.average").alias("rating_average"),
        F.transform("comments", lambda c: c["content"]).alias("comment_texts"))
    ranked = top_k(shaped, [F.col("views").desc_nulls_last(), F.col("id").asc()], k)
    return ranked.drop("id")


def project_first_comment(docs: DataFrame, user: str = "reader_1") -> DataFrame:
    """Documents where ``user`` has an approved comment, with only the first such comment."""
    first = F.get(F.filter("comments", lambda c: (c["user_name"] == user) & c["is_approved"]), 0)
    picked = docs.select("id", "title", first.alias("c")).where(F.col("c").isNotNull())
    return picked.select("id", "title", "c.comment_id", "c.user_name", "c.content", "c.created_at",
                         "c.likes", "c.is_approved")


# --------------------------------------------------------------------------
# author views
def author_profiles(docs: DataFrame) -> DataFrame:
    """Per author name over all documents: totals, average, engagement, categories."""
    stats = (docs.groupBy(d.author_name().alias("author_name"))
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes"), d.total(d.shares()).alias("total_shares"),
                  F.array_sort(F.collect_set("category")).alias("categories")))
    avg = exact_mean(F.col("total_views"), F.col("articles"), 0).cast("bigint")
    return stats.select("author_name", "articles", "total_views", "total_likes", "total_shares",
                        avg.alias("avg_views"),
                        percent(F.col("total_likes"), F.col("total_views"), 2).alias("engagement_rate"),
                        "categories", avg.alias("performance_score"))


def author_lookup(docs: DataFrame, profiles: DataFrame | None = None, k: int = 15) -> DataFrame:
    """Top ``k`` authors (by email) among active documents; engagement looked up by name."""
    profiles = author_profiles(docs) if profiles is None else profiles
    stats = (docs.where(d.active())
             .groupBy(F.col("author.email").alias("author_email"))
             .agg(F.min(d.author_name()).alias("author_name"), F.count("*").alias("articles"),
                  d.total(d.views()).alias("total_views"),
                  F.count_distinct("category").alias("categories_count")))
    lookup = profiles.select(F.col("author_name").alias("_name"), F.col("engagement_rate").alias("_rate"))
    joined = stats.join(lookup, stats["author_name"] == lookup["_name"], "left")
    shaped = joined.select(
        "author_email", "author_name", "articles", "total_views",
        exact_mean(F.col("total_views"), F.col("articles"), 2, HALF_EVEN).alias("avg_views"),
        "categories_count", F.coalesce(F.col("_rate"), F.lit(0.0)).alias("engagement_rate"))
    return top_k(shaped, [F.col("total_views").desc(), F.col("author_email").asc_nulls_last()], k)


def top_authors(docs: DataFrame, since="2024-01-01", min_articles: int = 2, k: int = 20) -> DataFrame:
    """Top authors since ``since`` by total views, with at least ``min_articles`` active articles."""
    recent = docs.where(d.active() & (d.publish_date() >= F.lit(as_instant(since))))
    stats = (recent.groupBy(d.author_name().alias("author_name"), F.col("author.email").alias("email"))
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes"),
                  F.count_distinct("category").alias("categories_covered"),
                  F.max(d.publish_date()).alias("last_article_date"))
             .where(F.col("articles") >= min_articles))
    shaped = stats.select("author_name", "email", "articles", "total_views", "total_likes",
                          exact_mean(F.col("total_views"), F.col("articles"), 2, HALF_EVEN).alias("avg_views"),
                          "categories_covered", "last_article_date")
    return top_k(shaped, [F.col("total_views").desc(), F.col("email").asc_nulls_last(),
                          F.col("author_name").asc_nulls_last()], k)


def author_profile_report(docs: DataFrame, since="2024-01-01", k: int = 10) -> DataFrame:
    """Top ``k`` authors since ``since`` with average and maximum views and engagement."""
    recent = docs.where(d.active() & (d.publish_date() >= F.lit(as_instant(since))))
    stats = (recent.groupBy(d.author_name().alias("author_name"), F.col("author.email").alias("email"))
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes"), F.count(d.views()).alias("_n"),
                  F.max(d.views()).alias("max_views"),
                  F.count_distinct("category").alias("categories_covered")))
    shaped = stats.select(
        "author_name", "email", "articles", "total_views", "total_likes",
        exact_mean(F.col("total_views"), F.col("_n"), 2, HALF_EVEN).alias("avg_views"),
        "max_views", "categories_covered",
        F.coalesce(percent(F.col("total_likes"), F.col("total_views"), 2, HALF_EVEN), F.lit(0.0))
        .alias("engagement_rate"))
    return top_k(shaped, [F.col("total_views").desc(), F.col("email").asc_nulls_last(),
                          F.col("author_name").asc_nulls_last()], k)


def category_profiles(docs: DataFrame, featured=("politics", "technology", "sports")) -> DataFrame:
    """Per document category: article count, generated description and featured flag."""
    counts = docs.where(F.col("category").isNotNull()).groupBy(F.col("category").alias("name")).agg(
        F.count("*").alias("article_count"))
    description = F.concat(F.upper(F.substring("name", 1, 1)), F.substring("name", 2, 1 << 30),
                           F.lit(" news and updates"))
    return counts.select("name", "article_count", description.alias("description"),
                         F.col("name").isin(*featured).alias("featured"))


def link_author_articles(docs: DataFrame) -> DataFrame:
    """Each author email with the sorted ids of all its documents."""
    return (docs.where(F.col("author.email").isNotNull())
            .groupBy(F.col("author.email").alias("author_email"))
            .agg(F.array_sort(F.collect_list("id")).alias("news_ids")))


def profiles_with_news(docs: DataFrame, linked: DataFrame) -> DataFrame:
    """The authors' profiles with ``newsIds``: the ids linked to any email that documents give for their name (null if none)."""
    emails = docs.select(d.author_name().alias("_name"), F.col("author.email").alias("author_email")).distinct()
    news = emails.join(linked, "author_email").select("_name", F.explode("news_ids").alias("news_id")).groupBy("_name").agg(
        F.array_sort(F.collect_set("news_id")).alias("newsIds"))
    profiles = author_profiles(docs)
    return profiles.join(news, profiles["author_name"].eqNullSafe(news["_name"]), "left").drop("_name")


def link_comment_ids(docs: DataFrame, comments: DataFrame) -> DataFrame:
    """Each document's comment ids rebuilt from the comments collection by exact title."""
    by_title = (comments.where(F.col("article_title").isNotNull())
                .groupBy(F.col("article_title").alias("_title"))
                .agg(F.array_sort(F.collect_set("id")).alias("_ids")))
    joined = docs.select("id", "title", "commentIds").join(
        by_title, F.col("title") == F.col("_title"), "left")
    return joined.select("id", F.coalesce(F.col("_ids"), F.col("commentIds")).alias("comment_ids"))


def comment_engagement(docs: DataFrame, comments: DataFrame, k: int = 15) -> DataFrame:
    """Per document title: comments linked by id, their likes and distinct commenters."""
    links = (docs.where(F.size(F.coalesce("commentIds", F.array())) > 0)
             .select("title", F.explode(F.array_distinct("commentIds")).alias("cid")))
    matched = links.join(comments.select(F.col("id").alias("cid"), "likes", "user_name"), "cid")
    stats = (matched.groupBy("title")
             .agg(F.count("*").alias("total_comments"),
                  F.sum(F.coalesce("likes", F.lit(0))).cast("bigint").alias("total_comment_likes"),
                  F.count_distinct("user_name").alias("unique_commenters")))
    shaped = stats.withColumn(
        "avg_likes", exact_mean(F.col("total_comment_likes"), F.col("total_comments"), 2, HALF_EVEN))
    return top_k(shaped, [F.col("total_comment_likes").desc(), F.col("title").asc_nulls_last()], k)


def backfill_comment_metrics(docs: DataFrame) -> DataFrame:
    """The documents with metrics.comments_count from their comments and
    metrics.engagementRate, ``100 * (likes + comments) / views``."""
    n = F.when(F.col("comments").isNull(), F.lit(0)).otherwise(F.size("comments")).cast("bigint")
    rate = exact_ratio((F.coalesce(d.likes(), F.lit(0)) + n) * 100, d.views(), 2)
    metrics = d.ensure_struct("metrics", docs.schema["metrics"].dataType)
    return docs.withColumn("metrics", metrics.withField("comments_count", n).withField("engagementRate", rate))



# --------------------------------------------------------------------------
# Reference queries (DuckDB over the stored collection).
_ACTIVE = "coalesce(metadata.isActive, false)"
_RECENT = (f"{_ACTIVE} AND metadata.publishDate >= TIMESTAMPTZ '2024-12-02 00:00:00+00' "
           "AND metadata.publishDate < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
_NAME = "coalesce(author.name, author.firstName || ' ' || author.lastName)"


def _ratio_sql(num: str, den: str, scale: int, mode: str) -> str:
    from inkwell.functions.sqltext import ratio

    return ratio(num, den, scale, mode)


def _pct_sql(num: str, den: str, scale: int, mode: str) -> str:
    from inkwell.functions.sqltext import pct

    return pct(num, den, scale, mode)


CATEGORY_ENGAGEMENT_SQL = f"""WITH g AS (
  SELECT category, count(*) AS articles, coalesce(sum(metrics.views), 0) AS total_views,
         coalesce(sum(metrics.likes), 0) AS total_likes
  FROM article_docs WHERE {_RECENT} AND category IS NOT NULL GROUP BY category)
SELECT *, {_ratio_sql('total_views', 'articles', 2, 'half_even')} AS avg_views,
       {_pct_sql('total_likes', 'total_views', 2, 'half_even')} AS engagement_rate FROM g"""

SOURCE_CATEGORY_STATS_SQL = f"""WITH g AS (
  SELECT source.name AS source, category, count(*) AS articles, coalesce(sum(metrics.views), 0) AS total_views,
         coalesce(sum(metrics.likes), 0) AS total_likes
  FROM article_docs WHERE {_ACTIVE} GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, source NULLS LAST, category NULLS LAST) AS INTEGER) AS rank,
       source, category, articles, total_views, total_likes,
       {_ratio_sql('total_views', 'articles', 2, 'half_even')} AS avg_views,
       {_pct_sql('total_likes', 'total_views', 3, 'half_even')} AS engagement_rate
FROM g ORDER BY total_views DESC, source NULLS LAST, category NULLS LAST LIMIT 25"""

EMBEDDED_COMMENT_STATS_SQL = f"""WITH c AS (
  SELECT category, unnest(comments) AS c FROM article_docs WHERE {_ACTIVE}),
g AS (SELECT category, count(*) AS comment_count, sum(c.likes) AS l, count(c.likes) AS n,
             count(DISTINCT c.user_name) AS unique_users FROM c WHERE c.is_approved GROUP BY category)
SELECT category, comment_count, {_ratio_sql('l', 'n', 2, 'half_even')} AS avg_likes, unique_users FROM g"""

AUTHOR_CATEGORY_MART_SQL = f"""WITH g AS (
  SELECT author.email AS author_email, {_NAME} AS author_name, category, count(*) AS articles,
         coalesce(sum(metrics.views), 0) AS total_views, coalesce(sum(metrics.likes), 0) AS total_likes
  FROM article_docs WHERE {_ACTIVE} GROUP BY 1, 2, 3)
SELECT *, {_pct_sql('total_likes', 'total_views', 2, 'half_even')} AS engagement_rate FROM g"""

AUTHOR_PROFILES_SQL = f"""WITH g AS (
  SELECT {_NAME} AS author_name, count(*) AS articles, coalesce(sum(metrics.views), 0) AS total_views,
         coalesce(sum(metrics.likes), 0) AS total_likes, coalesce(sum(metrics.shares), 0) AS total_shares,
         list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories
  FROM article_docs GROUP BY 1)
SELECT author_name, articles, total_views, total_likes, total_shares,
       CAST({_ratio_sql('total_views', 'articles', 0, 'half_up')} AS BIGINT) AS avg_views,
       {_pct_sql('total_likes', 'total_views', 2, 'half_up')} AS engagement_rate, categories,
       CAST({_ratio_sql('total_views', 'articles', 0, 'half_up')} AS BIGINT) AS performance_score FROM g"""

VIEWS_HISTOGRAM_SQL = f"""SELECT CASE WHEN metrics.views >= 0 AND metrics.views < 5000 THEN '0'
            WHEN metrics.views >= 5000 AND metrics.views < 10000 THEN '5000'
            WHEN metrics.views >= 10000 AND metrics.views < 20000 THEN '10000'
            WHEN metrics.views >= 20000 AND metrics.views < 30000 THEN '20000'
            WHEN metrics.views >= 30000 AND metrics.views < 50000 THEN '30000'
            WHEN metrics.views >= 50000 AND metrics.views < 100000 THEN '50000'
            ELSE '100k+' END AS bucket,
       count(*) AS articles, coalesce(sum(metrics.views), 0) AS total_views
FROM article_docs WHERE {_RECENT} GROUP BY 1"""

FILTER_MEMBERSHIP_SQL = """SELECT id, title, category, source.country AS country, metadata.sentiment AS sentiment,
       ratings.average AS rating_average
FROM article_docs
WHERE category IN ('politics', 'business') AND NOT coalesce(source.country IN ('USA', 'UK'), false)
  AND metadata.sentiment IN ('positive', 'neutral') AND ratings.average >= 4.0"""

TOP_AUTHORS_SQL = f"""WITH g AS (
  SELECT {_NAME} AS author_name, author.email AS email, count(*) AS articles,
         coalesce(sum(metrics.views), 0) AS total_views, coalesce(sum(metrics.likes), 0) AS total_likes,
         count(DISTINCT category) AS categories_covered, max(metadata.publishDate) AS last_article_date
  FROM article_docs WHERE {_ACTIVE} AND metadata.publishDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, email NULLS LAST, author_name NULLS LAST) AS INTEGER)
         AS rank, author_name, email, articles, total_views, total_likes,
       {_ratio_sql('total_views', 'articles', 2, 'half_even')} AS avg_views, categories_covered, last_article_date
FROM g ORDER BY total_views DESC, email NULLS LAST, author_name NULLS LAST LIMIT 20"""

DOC_TAG_POPULARITY_SQL = f"""WITH t AS (SELECT unnest(metadata.tags) AS tag FROM article_docs WHERE {_ACTIVE}),
g AS (SELECT tag, count(*) AS count FROM t GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY count DESC, tag NULLS LAST) AS INTEGER) AS rank, tag, count
FROM g ORDER BY count DESC, tag NULLS LAST LIMIT 5"""

MONTHLY_CATEGORY_TRENDS_SQL = f"""WITH g AS (
  SELECT strftime(metadata.publishDate, '%Y-%m') AS period, category, count(*) AS articles,
         coalesce(sum(metrics.views), 0) AS total_views, coalesce(sum(metrics.likes), 0) AS total_likes,
         coalesce(sum(metrics.shares), 0) AS total_shares
  FROM article_docs WHERE {_ACTIVE} AND metadata.publishDate IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY period DESC, total_views DESC, category NULLS LAST) AS INTEGER) AS rank,
       period, category, articles, total_views, total_likes, total_shares,
       {_pct_sql('total_likes', 'greatest(total_views, 1)', 2, 'half_even')} AS engagement_rate
FROM g ORDER BY period DESC, total_views DESC, category NULLS LAST LIMIT 30"""

CATEGORY_TAG_STATS_SQL = f"""WITH u AS (
  SELECT category, unnest(metadata.tags) AS tag, metrics.views AS views FROM article_docs WHERE {_ACTIVE}),
g AS (SELECT category, tag, count(*) AS tag_usage_count, coalesce(sum(views), 0) AS total_views,
             count(views) AS n FROM u GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY tag_usage_count DESC, category NULLS LAST, tag NULLS LAST) AS INTEGER)
         AS rank, category, tag, tag_usage_count, total_views,
       {_ratio_sql('total_views', 'n', 2, 'half_even')} AS avg_views
FROM g ORDER BY tag_usage_count DESC, category NULLS LAST, tag NULLS LAST LIMIT 20"""

COMMENT_ENGAGEMENT_SQL = f"""WITH l AS (
  SELECT title, unnest(list_distinct(commentIds)) AS cid FROM article_docs WHERE len(commentIds) > 0),
g AS (SELECT l.title, count(*) AS total_comments, sum(coalesce(c.likes, 0)) AS total_comment_likes,
             count(DISTINCT c.user_name) AS unique_commenters
      FROM l JOIN doc_comments c ON c.id = l.cid GROUP BY l.title)
SELECT CAST(row_number() OVER (ORDER BY total_comment_likes DESC, title NULLS LAST) AS INTEGER) AS rank,
       title, total_comments, total_comment_likes, unique_commenters,
       {_ratio_sql('total_comment_likes', 'total_comments', 2, 'half_even')} AS avg_likes
FROM g ORDER BY total_comment_likes DESC, title NULLS LAST LIMIT 15"""

AUTHOR_PROFILE_REPORT_SQL = f"""WITH g AS (
  SELECT {_NAME} AS author_name, author.email AS email, count(*) AS articles,
         coalesce(sum(metrics.views), 0) AS total_views, coalesce(sum(metrics.likes), 0) AS total_likes,
         count(metrics.views) AS n, max(metrics.views) AS max_views, count(DISTINCT category) AS categories_covered
  FROM article_docs WHERE {_ACTIVE} AND metadata.publishDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, email NULLS LAST, author_name NULLS LAST) AS INTEGER)
         AS rank, author_name, email, articles, total_views, total_likes,
       {_ratio_sql('total_views', 'n', 2, 'half_even')} AS avg_views, max_views, categories_covered,
       coalesce({_pct_sql('total_likes', 'total_views', 2, 'half_even')}, 0.0) AS engagement_rate
FROM g ORDER BY total_views DESC, email NULLS LAST, author_name NULLS LAST LIMIT 10"""

CATEGORY_PROFILES_SQL = """SELECT category AS name, count(*) AS article_count,
       upper(category[1]) || category[2:] || ' news and updates' AS description,
       category IN ('politics', 'technology', 'sports') AS featured
FROM article_docs WHERE category IS NOT NULL GROUP BY category"""

LINK_AUTHOR_ARTICLES_SQL = """SELECT author.email AS author_email, list_sort(list(id)) AS news_ids
FROM article_docs WHERE author.email IS NOT NULL GROUP BY 1"""

LINK_COMMENT_IDS_SQL = """WITH c AS (SELECT article_title, list_sort(list_distinct(list(id))) AS ids FROM doc_comments
           WHERE article_title IS NOT NULL GROUP BY 1)
SELECT d.id, coalesce(c.ids, d.commentIds) AS comment_ids
FROM article_docs d LEFT JOIN c ON c.article_title = d.title"""

BACKFILL_COMMENT_METRICS_SQL = f"""WITH d AS (SELECT id, CAST(coalesce(len(comments), 0) AS BIGINT) AS n,
                  coalesce(metrics.likes, 0) AS l, metrics.views AS v FROM article_docs)
SELECT id, n AS comments_count, {_pct_sql('l + n', 'v', 2, 'half_up')} AS engagement_rate FROM d"""

DAILY_STATS_MART_SQL = f"""SELECT id, title, category, strftime(metadata.publishDate, '%Y-%m-%d') AS date,
       metrics.views AS total_views
FROM article_docs WHERE {_ACTIVE} AND metadata.publishDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""

FILTER_PUBLISHED_SQL = """SELECT id, title, category, metadata.publishDate AS publish_date FROM article_docs
WHERE metadata.publishDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND category IN ('technology', 'science')
  AND status.is_published AND status.is_approved"""

FILTER_DISCUSSED_SQL = """SELECT id, title, metrics.views AS views, metrics.comments_count AS comments_count
FROM article_docs WHERE category = 'technology' AND metrics.views > 1000 AND metrics.comments_count > 5
  AND len(list_filter(comments, lambda c: coalesce(c.is_approved, false))) > 0"""

FILTER_RECENT_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY metrics.views DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, title, metrics.views AS views, metadata.publishDate AS publish_date
FROM article_docs WHERE {_ACTIVE} AND category = 'technology'
  AND metadata.publishDate >= TIMESTAMPTZ '2023-01-01 00:00:00+00'"""

FILTER_BY_TAG_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY metrics.views DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, title, metrics.views AS views, metadata.publishDate AS publish_date
FROM article_docs WHERE {_ACTIVE} AND list_contains(metadata.tags, 'ai')"""

FILTER_BY_AUTHOR_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY metadata.publishDate DESC NULLS LAST, id) AS INTEGER)
         AS rank, id, title, metrics.views AS views, {_NAME} AS author_name
FROM article_docs WHERE regexp_matches(author.email, '^[a-e]') AND metrics.views > 15000"""

FACET_REPORT_SQL = f"""WITH d AS (SELECT source.name AS source, source.country AS country, category, metrics.views AS v
           FROM article_docs WHERE {_RECENT}),
pairs AS (SELECT source, category, count(*) AS articles, coalesce(sum(v), 0) AS total_views
          FROM d GROUP BY 1, 2 ORDER BY category NULLS LAST, source NULLS LAST LIMIT 30),
f AS (
  SELECT 'source' AS facet, source, min(country) AS country, NULL AS category, count(*) AS articles,
         coalesce(sum(v), 0) AS total_views FROM d GROUP BY source
  UNION ALL SELECT 'category', NULL, NULL, category, count(*), coalesce(sum(v), 0) FROM d GROUP BY category
  UNION ALL SELECT 'source_category', source, NULL, category, articles, total_views FROM pairs
  UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), coalesce(sum(v), 0) FROM d)
SELECT facet, source, country, category, articles, total_views,
       CAST({_ratio_sql('total_views', 'greatest(articles, 1)', 0, 'half_even')} AS BIGINT) AS avg_views FROM f"""

PROJECT_NESTED_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY metrics.views DESC NULLS LAST, id) AS INTEGER) AS rank,
       title, metrics.views AS views, metrics.comments_count AS comments_count,
       metadata.publishDate AS publish_date, media.featured_image AS featured_image,
       ratings.average AS rating_average, list_transform(comments, lambda c: c.content) AS comment_texts
FROM article_docs WHERE {_ACTIVE} AND category = 'sports'
ORDER BY metrics.views DESC NULLS LAST, id LIMIT 10"""

PROJECT_FIRST_COMMENT_SQL = """WITH f AS (SELECT id, title,
         list_filter(comments, lambda c: coalesce(c.user_name = 'reader_1' AND c.is_approved, false))[1] AS c
       FROM article_docs)
SELECT id, title, c.comment_id, c.user_name, c.content, c.created_at, c.likes, c.is_approved
FROM f WHERE c IS NOT NULL"""

AUTHOR_LOOKUP_SQL = f"""WITH p AS (
  SELECT {_NAME} AS author_name,
         {_pct_sql('coalesce(sum(metrics.likes), 0)', 'coalesce(sum(metrics.views), 0)', 2, 'half_up')} AS rate
  FROM article_docs GROUP BY 1),
g AS (SELECT author.email AS author_email, min({_NAME}) AS author_name, count(*) AS articles,
             coalesce(sum(metrics.views), 0) AS total_views, count(DISTINCT category) AS categories_count
      FROM article_docs WHERE {_ACTIVE} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, author_email NULLS LAST) AS INTEGER) AS rank,
       g.author_email, g.author_name, articles, total_views,
       {_ratio_sql('total_views', 'articles', 2, 'half_even')} AS avg_views, categories_count,
       coalesce(p.rate, 0.0) AS engagement_rate
FROM g LEFT JOIN p ON p.author_name = g.author_name
ORDER BY total_views DESC, author_email NULLS LAST LIMIT 15"""

READ_DAILY_STATS_SQL = f"""WITH m AS ({DAILY_STATS_MART_SQL})
SELECT CAST(row_number() OVER (ORDER BY date DESC, total_views DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, title, category, date, total_views
FROM m ORDER BY date DESC, total_views DESC NULLS LAST, id LIMIT 20"""
