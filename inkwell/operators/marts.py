"""Author and daily marts computed from the document collection.

Each function returns the mart rows; ``inkwell.plans.documents`` writes them
(merge on the grouping key, or replace) as versioned tables. Distinct-tag
counts are computed from a separately exploded, de-duplicated
(author, tag) set and joined back, never by collecting an author's tag
arrays into one row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions import docs as d
from inkwell.functions.numeric import HALF_EVEN, exact_mean, percent
from inkwell.functions.periods import as_instant, rolling_period, within
from inkwell.operators.ranking import top_k

DEFAULT_AS_OF = "2025-01-01"
DEFAULT_SINCE = "2024-01-01"


def _dec(col: Column) -> Column:
    return col.cast("decimal(38,6)")


def _w(weight: str) -> Column:
    """An exact decimal weight, so the score is computed without binary rounding."""
    return F.lit(Decimal(weight))


def _distinct_tags(docs: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Number of distinct tag strings per group of ``keys``."""
    exploded = docs.select(*[c.alias(k) for k, c in keys.items()], F.explode("metadata.tags").alias("_tag"))
    return exploded.groupBy(*keys).agg(F.count_distinct("_tag").alias("distinct_tags"))


def _attach(stats: DataFrame, extra: DataFrame, keys: list[str], fill: dict[str, object]) -> DataFrame:
    """Left-join per-group extras on null-safe keys (null keys are groups too), filling gaps."""
    renamed = extra.withColumnsRenamed({k: f"_x_{k}" for k in keys})
    cond = None
    for k in keys:
        c = stats[k].eqNullSafe(renamed[f"_x_{k}"])
        cond = c if cond is None else cond & c
    joined = stats.join(renamed, cond, "left").drop(*[f"_x_{k}" for k in keys])
    return joined.fillna(fill) if fill else joined


def _zero(col: Column) -> Column:
    """A null count counts as 0."""
    return F.coalesce(col, F.lit(0))


# --------------------------------------------------------------------------
def author_daily_mart(docs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per author and publish day over the last 30 days, active or not."""
    recent = docs.where(within(d.publish_date(), rolling_period(as_of, days=30)))
    stats = (recent.groupBy(F.col("author.email").alias("author_email"), d.author_name().alias("author_name"),
                            d.day(d.publish_date()).alias("date"))
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes"), d.total(d.shares()).alias("total_shares"),
                  F.array_sort(F.collect_set("category")).alias("categories")))
    return stats.select("author_email", "author_name", "date", "articles", "total_views", "total_likes",
                        "total_shares", "categories", F.size("categories").cast("int").alias("categories_count"),
                        exact_mean(F.col("total_views"), F.col("articles"), 2, HALF_EVEN).alias("avg_views"))


AUTHOR_DAILY_KEYS = ["author_email", "author_name", "date"]


# --------------------------------------------------------------------------
AUTHOR_SCORE_KEYS = ["author_email", "author_name"]


def author_keys() -> dict[str, Column]:
    """The columns of ``AUTHOR_SCORE_KEYS`` in a document."""
    return {"author_email": F.col("author.email"), "author_name": d.author_name()}


def _scored_since(docs: DataFrame, since) -> DataFrame:
    return docs.where(d.active() & (d.publish_date() >= F.lit(as_instant(since))))


def author_totals(docs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per author: articles, views, likes, shares and comments that count for the score."""
    return (_scored_since(docs, since).groupBy(*[c.alias(k) for k, c in author_keys().items()])
            .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                 d.total(d.likes()).alias("total_likes"), d.total(d.shares()).alias("total_shares"),
                 d.total(F.col("metrics.comments_count")).alias("total_comments")))


def author_tag_uses(docs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per author and tag: how often the documents that count for the score carry it."""
    tagged = _scored_since(docs, since).select(*[c.alias(k) for k, c in author_keys().items()], F.explode("metadata.tags").alias("tag"))
    return tagged.where(F.col("tag").isNotNull()).groupBy(*AUTHOR_SCORE_KEYS, "tag").agg(F.count("*").alias("uses"))


def updated_totals(totals: DataFrame, removed: DataFrame, added: DataFrame, keys: list[str]) -> DataFrame:
    """``totals`` per ``keys`` after some rows left and others came, each given as totals of the same columns."""
    counts = [c for c in totals.columns if c not in keys]
    gone = removed.select(*keys, *[(-F.col(c)).alias(c) for c in counts])
    return totals.unionByName(gone).unionByName(added).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def scores_of_totals(totals: DataFrame, tag_uses: DataFrame) -> DataFrame:
    """``author_scores`` from (updated) author totals and tag uses; authors without articles have no row."""
    tags = tag_uses.where(F.col("uses") > 0).groupBy(*AUTHOR_SCORE_KEYS).agg(F.count("*").alias("distinct_tags"))
    return _with_scores(_attach(totals.where(F.col("articles") > 0), tags, AUTHOR_SCORE_KEYS, {"distinct_tags": 0}))


def author_scores(docs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per author since ``since``: totals, engagement and virality, and a weighted score."""
    tags = _distinct_tags(_scored_since(docs, since), author_keys())
    return _with_scores(_attach(author_totals(docs, since), tags, AUTHOR_SCORE_KEYS, {"distinct_tags": 0}))


def _with_scores(stats: DataFrame) -> DataFrame:
    eng = F.coalesce(percent(F.col("total_likes"), F.col("total_views"), 3, HALF_EVEN), F.lit(0.0))
    vir = F.coalesce(percent(F.col("total_shares"), F.col("total_views"), 3, HALF_EVEN), F.lit(0.0))
    scored = stats.withColumns({"engagement_rate": eng, "virality_rate": vir})
    score = (_dec(F.col("total_views")) * _w("0.4") / 1000 + _dec(F.col("engagement_rate")) * _w("0.3")
             + _dec(F.col("virality_rate")) * _w("0.2") + _dec(F.col("distinct_tags")) * _w("0.1") / 10)
    return scored.select("author_email", "author_name", "articles", "total_views", "total_likes",
                         "total_shares", "total_comments", F.col("distinct_tags").cast("bigint"),
                         "engagement_rate", "virality_rate",
                         F.bround(score, 2).cast("double").alias("score"))


# --------------------------------------------------------------------------
def author_category_daily_mart(docs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Per day, author and category: engagement profile of active, viewed documents."""
    base = docs.where(d.active() & (d.publish_date() >= F.lit(as_instant(since))) & (d.views() > 0))
    keys = {"date": d.day(d.publish_date()), "author_email": F.col("author.email"),
            "author_name": d.author_name(), "category": F.col("category")}
    stats = (base.groupBy(*[c.alias(k) for k, c in keys.items()])
             .agg(F.count("*").alias("articles"), F.sum(d.views()).cast("bigint").alias("total_views"),
                  F.sum(_zero(d.likes())).cast("bigint").alias("total_likes"),
                  F.sum(_zero(d.shares())).cast("bigint").alias("total_shares"),
                  F.sum(_zero(F.col("metrics.comments_count"))).cast("bigint").alias("total_comments"),
                  F.sum(_zero(F.col("metrics.reading_time"))).alias("_reading"),
                  F.sum(_zero(F.col("metadata.wordCount"))).alias("_words"),
                  F.count_distinct("source.name").alias("distinct_sources"),
                  F.count_if(F.col("metadata.sentiment") == "positive").alias("_positive"),
                  F.count_if(F.col("metadata.readingLevel") == "advanced").alias("_advanced")))
    stats = _attach(stats, _distinct_tags(base, keys), list(keys), {"distinct_tags": 0})
    rates = {
        "engagement_rate": percent(F.col("total_likes"), F.col("total_views"), 3, HALF_EVEN),
        "virality_rate": percent(F.col("total_shares"), F.col("total_views"), 3, HALF_EVEN),
        "comment_rate": percent(F.col("total_comments"), F.col("total_views"), 3, HALF_EVEN),
    }
    scored = stats.withColumns(rates)
    score = (_dec(F.col("total_views")) * _w("0.3") / 1000 + _dec(F.col("engagement_rate")) * _w("0.4")
             + _dec(F.col("virality_rate")) * _w("0.2") + _dec(F.col("comment_rate")) * _w("0.1"))
    return scored.select(
        "date", "author_email", "author_name", "category", "articles", "total_views", "total_likes",
        "total_shares", "total_comments",
        exact_mean(F.col("_reading"), F.col("articles"), 2, HALF_EVEN).alias("avg_reading_time"),
        exact_mean(F.col("_words"), F.col("articles"), 2, HALF_EVEN).alias("avg_words"),
        F.col("distinct_tags").cast("bigint"), "distinct_sources",
        percent(F.col("_positive"), F.col("articles"), 1, HALF_EVEN).alias("positive_pct"),
        percent(F.col("_advanced"), F.col("articles"), 1, HALF_EVEN).alias("advanced_pct"),
        "engagement_rate", "virality_rate", "comment_rate",
        F.bround(score, 2).cast("double").alias("score"))


# --------------------------------------------------------------------------
def author_category_mart(docs: DataFrame) -> DataFrame:
    """Per author and category over active documents: count, views, likes, engagement."""
    stats = (docs.where(d.active())
             .groupBy(F.col("author.email").alias("author_email"), d.author_name().alias("author_name"),
                      "category")
             .agg(F.count("*").alias("articles"), d.total(d.views()).alias("total_views"),
                  d.total(d.likes()).alias("total_likes")))
    return stats.withColumn("engagement_rate",
                            percent(F.col("total_likes"), F.col("total_views"), 2, HALF_EVEN))


def daily_stats_mart(docs: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Active documents since ``since`` with a day and a views column."""
    recent = docs.where(d.active() & (d.publish_date() >= F.lit(as_instant(since))))
    return recent.select("id", "title", "category", d.day(d.publish_date()).alias("date"),
                         d.views().alias("total_views"))


def read_daily_stats(mart: DataFrame, date: str | None = None, category: str | None = None,
                     k: int = 20) -> DataFrame:
    """The daily stats mart filtered by day and category; newest day, most viewed first."""
    rows = mart
    if date is not None:
        rows = rows.where(F.col("date") == date)
    if category is not None:
        rows = rows.where(F.col("category") == category)
    return top_k(rows.select("id", "title", "category", "date", "total_views"),
                 [F.col("date").desc(), F.col("total_views").desc_nulls_last(), F.col("id").asc()], k)


# --------------------------------------------------------------------------
# Reference queries (DuckDB). Scores are exact: rates rounded to thousandths
# become integers, so a score is one integer ratio rounded once.
def _sql(kind: str, num: str, den: str, scale: int, mode: str = "half_even") -> str:
    from inkwell.functions.sqltext import pct, ratio

    return (pct if kind == "pct" else ratio)(num, den, scale, mode)


_NAME = "coalesce(author.name, author.firstName || ' ' || author.lastName)"
_SINCE = ("coalesce(metadata.isActive, false) "
          "AND metadata.publishDate >= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

AUTHOR_SCORES_SQL = f"""WITH d AS (
  SELECT author.email AS author_email, {_NAME} AS author_name, * FROM article_docs WHERE {_SINCE}),
g AS (SELECT author_email, author_name, count(*) AS articles, coalesce(sum(metrics.views), 0) AS total_views,
             coalesce(sum(metrics.likes), 0) AS total_likes, coalesce(sum(metrics.shares), 0) AS total_shares,
             coalesce(sum(metrics.comments_count), 0) AS total_comments
      FROM d GROUP BY 1, 2),
t AS (SELECT author_email, author_name, count(DISTINCT tag) AS distinct_tags
      FROM (SELECT author_email, author_name, unnest(metadata.tags) AS tag FROM d) GROUP BY 1, 2),
r AS (SELECT g.*, coalesce(t.distinct_tags, 0) AS distinct_tags,
             coalesce({_sql('pct', 'total_likes', 'total_views', 3)}, 0.0) AS engagement_rate,
             coalesce({_sql('pct', 'total_shares', 'total_views', 3)}, 0.0) AS virality_rate
      FROM g LEFT JOIN t ON g.author_email IS NOT DISTINCT FROM t.author_email
                        AND g.author_name IS NOT DISTINCT FROM t.author_name)
SELECT author_email, author_name, articles, total_views, total_likes, total_shares, total_comments, distinct_tags,
       engagement_rate, virality_rate,
       {_sql('ratio', '4 * total_views + 3 * CAST(round(engagement_rate * 1000) AS BIGINT) '
             '+ 2 * CAST(round(virality_rate * 1000) AS BIGINT) + 100 * distinct_tags', '10000', 2)} AS score
FROM r"""

AUTHOR_CATEGORY_DAILY_MART_SQL = f"""WITH d AS (
  SELECT strftime(metadata.publishDate, '%Y-%m-%d') AS date, author.email AS author_email, {_NAME} AS author_name,
         category, metrics.views AS v, coalesce(metrics.likes, 0) AS l, coalesce(metrics.shares, 0) AS s,
         coalesce(metrics.comments_count, 0) AS c, coalesce(metrics.reading_time, 0) AS rt,
         coalesce(metadata.wordCount, 0) AS wc, source.name AS src, metadata.sentiment AS sentiment,
         metadata.readingLevel AS lvl, metadata.tags AS tags
  FROM article_docs WHERE {_SINCE} AND metrics.views > 0),
g AS (SELECT date, author_email, author_name, category, count(*) AS articles, sum(v) AS total_views,
             sum(l) AS total_likes, sum(s) AS total_shares, sum(c) AS total_comments, sum(rt) AS rt, sum(wc) AS wc,
             count(DISTINCT src) AS distinct_sources, count(*) FILTER (WHERE sentiment = 'positive') AS pos,
             count(*) FILTER (WHERE lvl = 'advanced') AS adv
      FROM d GROUP BY 1, 2, 3, 4),
t AS (SELECT date, author_email, author_name, category, count(DISTINCT tag) AS distinct_tags
      FROM (SELECT date, author_email, author_name, category, unnest(tags) AS tag FROM d) GROUP BY 1, 2, 3, 4),
r AS (SELECT g.*, coalesce(t.distinct_tags, 0) AS distinct_tags,
             {_sql('pct', 'total_likes', 'total_views', 3)} AS engagement_rate,
             {_sql('pct', 'total_shares', 'total_views', 3)} AS virality_rate,
             {_sql('pct', 'total_comments', 'total_views', 3)} AS comment_rate
      FROM g LEFT JOIN t ON g.date = t.date AND g.author_email IS NOT DISTINCT FROM t.author_email
                        AND g.author_name IS NOT DISTINCT FROM t.author_name
                        AND g.category IS NOT DISTINCT FROM t.category)
SELECT date, author_email, author_name, category, articles, total_views, total_likes, total_shares, total_comments,
       {_sql('ratio', 'rt', 'articles', 2)} AS avg_reading_time, {_sql('ratio', 'wc', 'articles', 2)} AS avg_words,
       distinct_tags, distinct_sources, {_sql('pct', 'pos', 'articles', 1)} AS positive_pct,
       {_sql('pct', 'adv', 'articles', 1)} AS advanced_pct, engagement_rate, virality_rate, comment_rate,
       {_sql('ratio', '3 * total_views + 4 * CAST(round(engagement_rate * 1000) AS BIGINT) '
             '+ 2 * CAST(round(virality_rate * 1000) AS BIGINT) + CAST(round(comment_rate * 1000) AS BIGINT)',
             '10000', 2)} AS score
FROM r"""

AUTHOR_DAILY_MART_SQL = f"""WITH d AS (
  SELECT author.email AS author_email, {_NAME} AS author_name,
         strftime(metadata.publishDate, '%Y-%m-%d') AS date, * FROM article_docs
  WHERE metadata.publishDate >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
    AND metadata.publishDate < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
g AS (SELECT author_email, author_name, date, count(*) AS articles, coalesce(sum(metrics.views), 0) AS total_views,
             coalesce(sum(metrics.likes), 0) AS total_likes, coalesce(sum(metrics.shares), 0) AS total_shares,
             list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories
      FROM d GROUP BY 1, 2, 3)
SELECT author_email, author_name, date, articles, total_views, total_likes, total_shares, categories,
       CAST(len(categories) AS INTEGER) AS categories_count,
       {_sql('ratio', 'total_views', 'articles', 2)} AS avg_views FROM g"""
