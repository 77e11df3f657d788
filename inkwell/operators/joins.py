"""Feeds and cards: top-k reports that join articles to their dimensions.

The top-k is taken *before* anything expensive is attached: tag lists and
comment statistics are built only for the k winning articles (a tiny
semi-join), so the bridge and comment tables are never grouped in full just
to decorate ten rows. Dimension names come from lookups that Spark
broadcasts after checking the dimension's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.numeric import percent
from inkwell.functions.periods import calendar_period, sql_ts, within
from inkwell.functions.sqltext import LOADED_ARTICLES, pct
from inkwell.functions.text import full_name
from inkwell.operators.ranking import top_k, with_dimension
from inkwell.sources.tables import NewsModel

DEFAULT_AS_OF = "2025-01-01"


def _authors(m: NewsModel, columns: dict) -> DataFrame:
    return m.authors.select(F.col("id").alias("author_id"), *[v.alias(k) for k, v in columns.items()])


def _tag_names(m: NewsModel, article_ids: DataFrame, distinct: bool) -> DataFrame:
    """``(id, tags)``: sorted tag names joined by ', ' for the given article ids."""
    links = m.article_tags.join(F.broadcast(article_ids.select(F.col("id").alias("news_id"))), "news_id")
    named = with_dimension(links, m.tags, "tag_id", {"name": "_tag"})
    collect = F.collect_set if distinct else F.collect_list
    return (named.groupBy(F.col("news_id").alias("id"))
            .agg(F.array_join(F.array_sort(collect("_tag")), ", ").alias("tags")))


# --------------------------------------------------------------------------
def recent_with_category(m: NewsModel, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` most viewed articles of the last seven days, with category name."""
    period = calendar_period(as_of, days=7)
    recent = m.articles.where(within(F.col("publish_date"), period))
    named = with_dimension(recent, m.categories, "category_id", {"name": "category"})
    shaped = named.select("id", "title", "publish_date", "views_count", "category")
    return top_k(shaped, [F.col("views_count").desc(), F.col("id").asc()], k)


_D7 = calendar_period(DEFAULT_AS_OF, days=7)
RECENT_WITH_CATEGORY_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(row_number() OVER (ORDER BY a.views_count DESC, a.id) AS INTEGER) AS rank,
       a.id, a.title, a.publish_date, a.views_count, c.name AS category
FROM a JOIN categories c ON a.category_id = c.id
WHERE a.publish_date >= {sql_ts(_D7[0])} AND a.publish_date < {sql_ts(_D7[1])}
ORDER BY a.views_count DESC, a.id LIMIT 20"""


# --------------------------------------------------------------------------
def author_article_counts(m: NewsModel, k: int = 10) -> DataFrame:
    """Authors with the most articles, keeping authors with none; mean views."""
    per_author = (m.articles.groupBy("author_id")
                  .agg(F.count("*").alias("_n"), F.avg("views_count").alias("avg_views")))
    authors = _authors(m, {"first_name": F.col("first_name"), "last_name": F.col("last_name")})
    shaped = authors.join(per_author, "author_id", "left").select(
        "author_id", "first_name", "last_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("articles_count"), "avg_views")
    return top_k(shaped, [F.col("articles_count").desc(), F.col("author_id").asc()], k)


AUTHOR_ARTICLE_COUNTS_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT au.id AS author_id, au.first_name, au.last_name, count(a.id) AS articles_count,
             avg(a.views_count) AS avg_views
      FROM authors au LEFT JOIN a ON a.author_id = au.id GROUP BY au.id, au.first_name, au.last_name)
SELECT CAST(row_number() OVER (ORDER BY articles_count DESC, author_id) AS INTEGER) AS rank, *
FROM g ORDER BY articles_count DESC, author_id LIMIT 10"""


# --------------------------------------------------------------------------
def latest_feed(m: NewsModel, k: int = 15) -> DataFrame:
    """The ``k`` newest active articles whose category and source both resolve."""
    active = m.articles.where(F.col("is_active"))
    named = with_dimension(active, m.categories, "category_id", {"name": "category"})
    named = with_dimension(named, m.sources, "source_id", {"name": "source"})
    shaped = named.select("id", "title", "category", "source", "publish_date")
    return top_k(shaped, [F.col("publish_date").desc(), F.col("id").desc()], k)


LATEST_FEED_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(row_number() OVER (ORDER BY a.publish_date DESC, a.id DESC) AS INTEGER) AS rank,
       a.id, a.title, c.name AS category, s.name AS source, a.publish_date
FROM a JOIN categories c ON a.category_id = c.id JOIN sources s ON a.source_id = s.id
WHERE a.is_active ORDER BY a.publish_date DESC, a.id DESC LIMIT 15"""


# --------------------------------------------------------------------------
def latest_comments(m: NewsModel, k: int = 20) -> DataFrame:
    """The ``k`` newest approved comments with the title of their article."""
    approved = m.comments.where(F.col("is_approved"))
    titles = m.articles.select(F.col("id").alias("news_id"), "title")
    shaped = approved.join(titles, "news_id").select(
        F.col("id").alias("comment_id"), "title", "user_name", "content",
        F.col("created_at").alias("comment_date"))
    return top_k(shaped, [F.col("comment_date").desc(), F.col("comment_id").desc()], k)


LATEST_COMMENTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY cm.created_at DESC, cm.id DESC) AS INTEGER) AS rank,
       cm.id AS comment_id, a.title, cm.user_name, cm.content, cm.created_at AS comment_date
FROM comments cm JOIN articles a ON cm.news_id = a.id
WHERE cm.is_approved ORDER BY cm.created_at DESC, cm.id DESC LIMIT 20"""


# --------------------------------------------------------------------------
def author_feed(m: NewsModel, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` newest articles of the last month with author and category."""
    period = calendar_period(as_of, months=1)
    recent = m.articles.where(within(F.col("publish_date"), period))
    named = with_dimension(recent, m.categories, "category_id", {"name": "category"})
    named = named.join(_authors(m, {"first_name": F.col("first_name"), "last_name": F.col("last_name")}),
                       "author_id")
    shaped = named.select("id", "first_name", "last_name", "title", "category", "publish_date")
    return top_k(shaped, [F.col("publish_date").desc(), F.col("id").desc()], k)


_M1 = calendar_period(DEFAULT_AS_OF, months=1)
AUTHOR_FEED_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(row_number() OVER (ORDER BY a.publish_date DESC, a.id DESC) AS INTEGER) AS rank,
       a.id, au.first_name, au.last_name, a.title, c.name AS category, a.publish_date
FROM a JOIN authors au ON a.author_id = au.id JOIN categories c ON a.category_id = c.id
WHERE a.publish_date >= {sql_ts(_M1[0])} AND a.publish_date < {sql_ts(_M1[1])}
ORDER BY a.publish_date DESC, a.id DESC LIMIT 10"""


# --------------------------------------------------------------------------
def articles_with_tags(m: NewsModel, k: int = 15) -> DataFrame:
    """The ``k`` newest tagged articles with category and their tag uses joined by ', '."""
    resolving = m.article_tags.join(m.tags.select(F.col("id").alias("tag_id")), "tag_id")
    tagged = m.articles.join(resolving.select(F.col("news_id").alias("id")).distinct(), "id", "left_semi")
    named = with_dimension(tagged, m.categories, "category_id", {"name": "category"})
    winners = top_k(named.select("id", "title", "category", "publish_date"),
                    [F.col("publish_date").desc(), F.col("id").desc()], k)
    tags = _tag_names(m, winners, distinct=False)
    return winners.join(tags, "id").select("rank", "id", "title", "category", "tags")


ARTICLES_WITH_TAGS_SQL = """SELECT CAST(row_number() OVER (ORDER BY a.publish_date DESC, a.id DESC) AS INTEGER) AS rank,
       a.id, a.title, c.name AS category, string_agg(t.name, ', ' ORDER BY t.name) AS tags
FROM articles a JOIN categories c ON a.category_id = c.id
JOIN article_tags nt ON nt.news_id = a.id JOIN tags t ON nt.tag_id = t.id
GROUP BY a.id, a.title, c.name, a.publish_date
ORDER BY a.publish_date DESC, a.id DESC LIMIT 15"""


# --------------------------------------------------------------------------
def article_cards(m: NewsModel, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Top ``k`` articles of thirty days by views, with dimensions and distinct tags."""
    period = calendar_period(as_of, days=30)
    recent = m.articles.where(within(F.col("publish_date"), period))
    named = with_dimension(recent, m.categories, "category_id", {"name": "category"})
    named = with_dimension(named, m.sources, "source_id", {"name": "source"})
    named = named.join(_authors(m, {"first_name": F.col("first_name"), "author": F.col("last_name")}),
                       "author_id")
    winners = top_k(named.select("id", "title", "publish_date", "views_count", "category", "source",
                                 "first_name", "author"),
                    [F.col("views_count").desc(), F.col("id").asc()], k)
    tags = _tag_names(m, winners, distinct=True)
    return winners.join(tags, "id", "left").select(
        "rank", "id", "title", "publish_date", "views_count", "category", "source", "first_name",
        "author", "tags")


_D30 = calendar_period(DEFAULT_AS_OF, days=30)
ARTICLE_CARDS_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(row_number() OVER (ORDER BY a.views_count DESC, a.id) AS INTEGER) AS rank,
       a.id, a.title, a.publish_date, a.views_count, c.name AS category, s.name AS source,
       au.first_name, au.last_name AS author, string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS tags
FROM a JOIN categories c ON a.category_id = c.id JOIN sources s ON a.source_id = s.id
JOIN authors au ON a.author_id = au.id
LEFT JOIN article_tags nt ON nt.news_id = a.id LEFT JOIN tags t ON nt.tag_id = t.id
WHERE a.publish_date >= {sql_ts(_D30[0])} AND a.publish_date < {sql_ts(_D30[1])}
GROUP BY a.id, a.title, a.publish_date, a.views_count, c.name, s.name, au.first_name, au.last_name
ORDER BY a.views_count DESC, a.id LIMIT 10"""


# --------------------------------------------------------------------------
def article_discussion(m: NewsModel, since="2023-01-01", as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Top ``k`` commented articles by views with dimensions, tags and comment stats.

    Only ids tell which articles have comments; the comments themselves are read
    for the ``k`` winners.
    """
    from inkwell.functions.periods import as_instant

    lo, hi = as_instant(since), as_instant(as_of)
    window = m.articles.where(F.col("publish_date").between(F.lit(lo), F.lit(hi)))
    named = with_dimension(window, m.categories, "category_id", {"name": "category"})
    named = with_dimension(named, m.sources, "source_id", {"name": "source"})
    named = named.join(_authors(m, {"author": full_name(F.col("first_name"), F.col("last_name"))}),
                       "author_id")
    discussed = named.join(m.comments.select(F.col("news_id").alias("id")).distinct(), "id", "left_semi")
    winners = top_k(discussed.select("id", "title", "publish_date", "views_count", "likes_count", "category", "source", "author"),
                    [F.col("views_count").desc(), F.col("id").asc()], k)
    # k ids
    stats = (m.comments.join(F.broadcast(winners.select(F.col("id").alias("news_id"))), "news_id").groupBy(F.col("news_id").alias("id"))
             .agg(F.count("*").alias("comments_count"), F.avg(F.length("content")).alias("avg_comment_length")))
    tags = _tag_names(m, winners, distinct=True)
    return winners.join(stats, "id").join(tags, "id", "left").select(
        "rank", "id", "title", "publish_date", "views_count", "likes_count", "category", "source",
        "author", "tags", "comments_count", "avg_comment_length")


ARTICLE_DISCUSSION_SQL = f"""WITH {LOADED_ARTICLES},
cm AS (SELECT news_id, count(*) AS comments_count, avg(length(content)) AS avg_comment_length
       FROM comments GROUP BY news_id),
tg AS (SELECT nt.news_id, string_agg(DISTINCT t.name, ', ' ORDER BY t.name) AS tags
       FROM article_tags nt JOIN tags t ON nt.tag_id = t.id GROUP BY nt.news_id)
SELECT CAST(row_number() OVER (ORDER BY a.views_count DESC, a.id) AS INTEGER) AS rank,
       a.id, a.title, a.publish_date, a.views_count, a.likes_count, c.name AS category, s.name AS source,
       au.first_name || ' ' || au.last_name AS author, tg.tags, cm.comments_count, cm.avg_comment_length
FROM a JOIN categories c ON a.category_id = c.id JOIN sources s ON a.source_id = s.id
JOIN authors au ON a.author_id = au.id JOIN cm ON cm.news_id = a.id LEFT JOIN tg ON tg.news_id = a.id
WHERE a.publish_date BETWEEN TIMESTAMPTZ '2023-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
ORDER BY a.views_count DESC, a.id LIMIT 10"""


# --------------------------------------------------------------------------
def top_news(m: NewsModel, category: str | None = None, k: int = 10) -> DataFrame:
    """Most viewed active articles, optionally of one category name."""
    active = m.articles.where(F.col("is_active"))
    named = with_dimension(active, m.categories, "category_id", {"name": "category_name"}, how="left")
    if category is not None:
        named = named.where(F.col("category_name") == category)
    shaped = named.select("id", "title", "views_count", "likes_count", "publish_date", "category_name")
    return top_k(shaped, [F.col("views_count").desc(), F.col("id").asc()], k)


TOP_NEWS_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(row_number() OVER (ORDER BY a.views_count DESC, a.id) AS INTEGER) AS rank,
       a.id, a.title, a.views_count, a.likes_count, a.publish_date, c.name AS category_name
FROM a LEFT JOIN categories c ON a.category_id = c.id
WHERE a.is_active ORDER BY a.views_count DESC, a.id LIMIT 10"""


# --------------------------------------------------------------------------
def top_engaging(m: NewsModel, as_of=DEFAULT_AS_OF, min_views: int = 1000, k: int = 10) -> DataFrame:
    """Top ``k`` articles of the last month above ``min_views``, with engagement rate."""
    period = calendar_period(as_of, months=1)
    recent = m.articles.where(within(F.col("publish_date"), period) & (F.col("views_count") > min_views))
    named = with_dimension(recent, m.categories, "category_id", {"name": "category"})
    named = with_dimension(named, m.sources, "source_id", {"name": "source"})
    shaped = named.select("id", "title", "category", "source", "publish_date", "views_count",
                          "likes_count", "shares_count",
                          percent(F.col("likes_count"), F.col("views_count"), 2).alias("engagement_rate"))
    return top_k(shaped, [F.col("views_count").desc(), F.col("id").asc()], k)


TOP_ENGAGING_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(row_number() OVER (ORDER BY a.views_count DESC, a.id) AS INTEGER) AS rank,
       a.id, a.title, c.name AS category, s.name AS source, a.publish_date, a.views_count,
       a.likes_count, a.shares_count, {pct('a.likes_count', 'a.views_count', 2)} AS engagement_rate
FROM a JOIN categories c ON a.category_id = c.id JOIN sources s ON a.source_id = s.id
WHERE a.publish_date >= {sql_ts(_M1[0])} AND a.publish_date < {sql_ts(_M1[1])} AND a.views_count > 1000
ORDER BY a.views_count DESC, a.id LIMIT 10"""
