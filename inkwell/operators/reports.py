"""Engagement reports over the relational store.

Each report takes the loaded model (``inkwell.sources.tables.NewsModel``) and
returns a DataFrame. Facts are aggregated by their foreign key *before* the
dimension lookup (partial + final hash aggregation, so even a key holding a
third of the rows shuffles one partial row per task), then names are looked
up in the small dimension tables, which Spark broadcasts after checking
their size. Period filters are
literal ranges on ``publish_date`` that reach the Parquet scan.

Every report has a reference query beside it (``*_SQL``) over the raw stored
tables, used by the tests to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.numeric import HALF_UP, exact_mean, percent
from inkwell.functions.periods import calendar_period, rolling_period, sql_ts, within
from inkwell.functions.sqltext import LOADED_ARTICLES, pct, ratio
from inkwell.functions.text import full_name
from inkwell.operators.ranking import top_k, with_dimension
from inkwell.sources.tables import NewsModel

DEFAULT_AS_OF = "2025-01-01"


# --------------------------------------------------------------------------
# category_stats
def category_stats(m: NewsModel) -> DataFrame:
    """Per category over active articles: article count, average and maximum views."""
    per_key = (m.articles.where(F.col("is_active"))
               .groupBy("category_id")
               .agg(F.count("*").alias("news_count"),
                    F.avg("views_count").alias("avg_views"),
                    F.max("views_count").alias("max_views")))
    named = with_dimension(per_key, m.categories, "category_id", {"name": "category"})
    return named.select("category", "news_count", "avg_views", F.col("max_views").cast("int"))


CATEGORY_STATS_SQL = f"""WITH {LOADED_ARTICLES}
SELECT c.name AS category, count(*) AS news_count, avg(a.views_count) AS avg_views,
       max(a.views_count) AS max_views
FROM a JOIN categories c ON a.category_id = c.id
WHERE a.is_active
GROUP BY c.id, c.name"""


# --------------------------------------------------------------------------
# author_stats
def author_stats(m: NewsModel, min_articles: int = 10) -> DataFrame:
    """Per author with more than ``min_articles`` articles: count, views, likes."""
    per_key = (m.articles.groupBy("author_id")
               .agg(F.count("*").alias("articles_count"),
                    F.sum("views_count").alias("total_views"),
                    F.avg("views_count").alias("avg_views"),
                    F.sum("likes_count").alias("total_likes"))
               .where(F.col("articles_count") > min_articles))
    authors = m.authors.select(F.col("id").alias("author_id"), "first_name", "last_name")
    return (per_key.join(authors, "author_id")
            .select("author_id", "first_name", "last_name", "articles_count",
                    F.col("total_views").cast("bigint"), "avg_views",
                    F.col("total_likes").cast("bigint")))


AUTHOR_STATS_SQL = f"""WITH {LOADED_ARTICLES}
SELECT au.id AS author_id, au.first_name, au.last_name, count(*) AS articles_count,
       sum(a.views_count) AS total_views, avg(a.views_count) AS avg_views,
       sum(a.likes_count) AS total_likes
FROM a JOIN authors au ON a.author_id = au.id
GROUP BY au.id, au.first_name, au.last_name
HAVING count(*) > 10"""


# --------------------------------------------------------------------------
# monthly_activity
def monthly_activity(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month over the last year: count, total and average views."""
    period = calendar_period(as_of, months=12)
    return (m.articles.where(within(F.col("publish_date"), period))
            .groupBy(F.year("publish_date").alias("year"), F.month("publish_date").alias("month"))
            .agg(F.count("*").alias("articles_count"),
                 F.sum("views_count").cast("bigint").alias("total_views"),
                 F.avg("views_count").alias("avg_views")))


_Y1 = calendar_period(DEFAULT_AS_OF, months=12)
MONTHLY_ACTIVITY_SQL = f"""WITH {LOADED_ARTICLES}
SELECT CAST(year(publish_date) AS INTEGER) AS year, CAST(month(publish_date) AS INTEGER) AS month,
       count(*) AS articles_count, sum(views_count) AS total_views, avg(views_count) AS avg_views
FROM a WHERE publish_date >= {sql_ts(_Y1[0])} AND publish_date < {sql_ts(_Y1[1])}
GROUP BY 1, 2"""


# --------------------------------------------------------------------------
# source_stats
def source_stats(m: NewsModel) -> DataFrame:
    """Per source: article count, total and average views, total likes."""
    per_key = (m.articles.groupBy("source_id")
               .agg(F.count("*").alias("articles_count"),
                    F.sum("views_count").cast("bigint").alias("total_views"),
                    F.avg("views_count").alias("avg_views"),
                    F.sum("likes_count").cast("bigint").alias("total_likes")))
    named = with_dimension(per_key, m.sources, "source_id", {"name": "source"})
    return named.select("source_id", "source", "articles_count", "total_views", "avg_views", "total_likes")


SOURCE_STATS_SQL = f"""WITH {LOADED_ARTICLES}
SELECT s.id AS source_id, s.name AS source, count(*) AS articles_count,
       sum(a.views_count) AS total_views, avg(a.views_count) AS avg_views,
       sum(a.likes_count) AS total_likes
FROM a JOIN sources s ON a.source_id = s.id
GROUP BY s.id, s.name"""


# --------------------------------------------------------------------------
# tag_popularity
def tag_popularity(m: NewsModel) -> DataFrame:
    """Per tag: number of uses and the mean views over the uses."""
    uses = m.article_tags.join(
        m.articles.select(F.col("id").alias("news_id"), "views_count"), "news_id")
    per_tag = (uses.groupBy("tag_id")
               .agg(F.count("*").alias("usage_count"), F.avg("views_count").alias("avg_views")))
    named = with_dimension(per_tag, m.tags, "tag_id", {"name": "tag_name"})
    return named.select("tag_id", "tag_name", "usage_count", "avg_views")


TAG_POPULARITY_SQL = f"""WITH {LOADED_ARTICLES}
SELECT t.id AS tag_id, t.name AS tag_name, count(*) AS usage_count, avg(a.views_count) AS avg_views
FROM article_tags nt JOIN tags t ON nt.tag_id = t.id JOIN a ON nt.news_id = a.id
GROUP BY t.id, t.name"""


# --------------------------------------------------------------------------
# top_authors_by_views
def _author_totals(m: NewsModel, with_categories: bool = False) -> DataFrame:
    aggs = [F.count("*").alias("articles_count"),
            F.sum("views_count").cast("bigint").alias("total_views"),
            F.sum("likes_count").cast("bigint").alias("total_likes"),
            F.max("views_count").alias("max_views")]
    if with_categories:
        aggs.append(F.count_distinct("category_id").alias("categories_covered"))
    return m.articles.groupBy("author_id").agg(*aggs)


def top_authors_by_views(m: NewsModel, k: int = 15) -> DataFrame:
    """The ``k`` authors with the most total views, with counts and rounded mean views."""
    totals = _author_totals(m).join(
        m.authors.select(F.col("id").alias("author_id"),
                         full_name(F.col("first_name"), F.col("last_name")).alias("author_name")),
        "author_id")
    shaped = totals.select(
        "author_id", "author_name", "articles_count", "total_views",
        exact_mean(F.col("total_views"), F.col("articles_count"), 2, HALF_UP).alias("avg_views"),
        "total_likes")
    return top_k(shaped, [F.col("total_views").desc(), F.col("author_id").asc()], k)


TOP_AUTHORS_BY_VIEWS_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT au.id AS author_id, au.first_name || ' ' || au.last_name AS author_name,
             count(*) AS articles_count, sum(a.views_count) AS total_views,
             sum(a.likes_count) AS total_likes
      FROM a JOIN authors au ON a.author_id = au.id GROUP BY au.id, au.first_name, au.last_name)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, author_id) AS INTEGER) AS rank,
       author_id, author_name, articles_count, total_views,
       {ratio('total_views', 'articles_count', 2)} AS avg_views, total_likes
FROM g ORDER BY total_views DESC, author_id LIMIT 15"""


# --------------------------------------------------------------------------
# weekly_activity
def weekly_activity(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per ISO week (ISO week-numbering year) over three months."""
    period = calendar_period(as_of, months=3)
    return (m.articles.where(within(F.col("publish_date"), period))
            .groupBy(F.extract(F.lit("YEAROFWEEK"), F.col("publish_date")).cast("int").alias("year"),
                     F.weekofyear("publish_date").alias("week"))
            .agg(F.count("*").alias("articles_count"),
                 F.sum("views_count").cast("bigint").alias("weekly_views"))
            .withColumn("avg_views", exact_mean(F.col("weekly_views"), F.col("articles_count"), 2)))


_M3 = calendar_period(DEFAULT_AS_OF, months=3)
WEEKLY_ACTIVITY_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT CAST(isoyear(publish_date) AS INTEGER) AS year, CAST(week(publish_date) AS INTEGER) AS week,
             count(*) AS articles_count, sum(views_count) AS weekly_views
      FROM a WHERE publish_date >= {sql_ts(_M3[0])} AND publish_date < {sql_ts(_M3[1])}
      GROUP BY 1, 2)
SELECT year, week, articles_count, weekly_views, {ratio('weekly_views', 'articles_count', 2)} AS avg_views FROM g"""


# --------------------------------------------------------------------------
# source_efficiency
def source_efficiency(m: NewsModel, min_articles: int = 10) -> DataFrame:
    """Per source with more than ``min_articles`` articles: views, mean and engagement."""
    per_key = (m.articles.groupBy("source_id")
               .agg(F.count("*").alias("articles_count"),
                    F.sum("views_count").cast("bigint").alias("total_views"),
                    F.sum("likes_count").cast("bigint").alias("_likes"))
               .where(F.col("articles_count") > min_articles))
    named = with_dimension(per_key, m.sources, "source_id", {"name": "source_name", "country": "country"})
    return named.select(
        "source_id", "source_name", "country", "articles_count", "total_views",
        exact_mean(F.col("total_views"), F.col("articles_count"), 2).alias("avg_views"),
        percent(F.col("_likes"), F.col("total_views"), 2).alias("engagement_rate"))


SOURCE_EFFICIENCY_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT s.id AS source_id, s.name AS source_name, s.country, count(*) AS articles_count,
             sum(a.views_count) AS total_views, sum(a.likes_count) AS likes
      FROM a JOIN sources s ON a.source_id = s.id GROUP BY s.id, s.name, s.country
      HAVING count(*) > 10)
SELECT source_id, source_name, country, articles_count, total_views,
       {ratio('total_views', 'articles_count', 2)} AS avg_views,
       {pct('likes', 'total_views', 2)} AS engagement_rate FROM g"""


# --------------------------------------------------------------------------
# weekly_category_stats
def weekly_category_stats(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per Monday-started week and category over three months."""
    period = calendar_period(as_of, months=3)
    per_key = (m.articles.where(within(F.col("publish_date"), period))
               .groupBy(F.date_trunc("week", "publish_date").alias("week_start"), "category_id")
               .agg(F.count("*").alias("news_count"),
                    F.sum("views_count").cast("bigint").alias("total_views"),
                    F.avg("views_count").alias("avg_views"),
                    F.sum("likes_count").cast("bigint").alias("total_likes"),
                    F.sum("shares_count").cast("bigint").alias("total_shares")))
    named = with_dimension(per_key, m.categories, "category_id", {"name": "category_name"})
    return named.select("week_start", "category_name", "news_count", "total_views", "avg_views",
                        "total_likes", "total_shares")


WEEKLY_CATEGORY_STATS_SQL = f"""WITH {LOADED_ARTICLES}
SELECT date_trunc('week', a.publish_date) AS week_start, c.name AS category_name,
       count(*) AS news_count, sum(a.views_count) AS total_views, avg(a.views_count) AS avg_views,
       sum(a.likes_count) AS total_likes, sum(a.shares_count) AS total_shares
FROM a JOIN categories c ON a.category_id = c.id
WHERE a.publish_date >= {sql_ts(_M3[0])} AND a.publish_date < {sql_ts(_M3[1])}
GROUP BY 1, c.id, c.name"""


# --------------------------------------------------------------------------
# hourly_profile
def hourly_profile(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per UTC hour over six months: count, mean views and share of all articles."""
    period = calendar_period(as_of, months=6)
    per_hour = (m.articles.where(within(F.col("publish_date"), period))
                .groupBy(F.hour("publish_date").alias("hour_of_day"))
                .agg(F.count("*").alias("news_count"), F.sum("views_count").alias("_views")))
    # At most 24 rows remain, so the total is a window over a tiny frame.
    total = F.sum("news_count").over(Window.partitionBy())
    return per_hour.select(
        "hour_of_day", "news_count",
        exact_mean(F.col("_views"), F.col("news_count"), 1).alias("avg_views"),
        percent(F.col("news_count"), total, 2).alias("percent_of_total"))


_M6 = calendar_period(DEFAULT_AS_OF, months=6)
HOURLY_PROFILE_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT CAST(hour(publish_date) AS INTEGER) AS hour_of_day, count(*) AS news_count,
             sum(views_count) AS v
      FROM a WHERE publish_date >= {sql_ts(_M6[0])} AND publish_date < {sql_ts(_M6[1])} GROUP BY 1),
t AS (SELECT sum(news_count) AS total FROM g)
SELECT hour_of_day, news_count, {ratio('v', 'news_count', 1)} AS avg_views,
       {pct('news_count', 'total', 2)} AS percent_of_total FROM g, t"""


# --------------------------------------------------------------------------
# source_engagement_rank
def source_engagement_rank(m: NewsModel, as_of=DEFAULT_AS_OF, min_articles: int = 10,
                           k: int = 15) -> DataFrame:
    """Top sources of the last year by overall engagement rate (nulls first)."""
    period = calendar_period(as_of, months=12)
    per_key = (m.articles.where(within(F.col("publish_date"), period))
               .groupBy("source_id")
               .agg(F.count("*").alias("total_news"),
                    F.sum("views_count").cast("bigint").alias("total_views"),
                    F.sum("likes_count").cast("bigint").alias("total_likes"))
               .where(F.col("total_news") >= min_articles))
    named = with_dimension(per_key, m.sources, "source_id", {"name": "source_name", "country": "country"})
    shaped = named.select(
        "source_id", "source_name", "country", "total_news", "total_views", "total_likes",
        exact_mean(F.col("total_views"), F.col("total_news"), 1).alias("avg_views"),
        percent(F.col("total_likes"), F.col("total_views"), 3).alias("engagement_rate"))
    return top_k(shaped, [F.col("engagement_rate").desc_nulls_first(), F.col("source_id").asc()], k)


SOURCE_ENGAGEMENT_RANK_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT s.id AS source_id, s.name AS source_name, s.country, count(*) AS total_news,
             sum(a.views_count) AS total_views, sum(a.likes_count) AS total_likes
      FROM a JOIN sources s ON a.source_id = s.id
      WHERE a.publish_date >= {sql_ts(_Y1[0])} AND a.publish_date < {sql_ts(_Y1[1])}
      GROUP BY s.id, s.name, s.country HAVING count(*) >= 10),
r AS (SELECT *, {ratio('total_views', 'total_news', 1)} AS avg_views,
             {pct('total_likes', 'total_views', 3)} AS engagement_rate FROM g)
SELECT CAST(row_number() OVER (ORDER BY engagement_rate DESC NULLS FIRST, source_id) AS INTEGER) AS rank,
       source_id, source_name, country, total_news, total_views, total_likes, avg_views, engagement_rate
FROM r ORDER BY engagement_rate DESC NULLS FIRST, source_id LIMIT 15"""


# --------------------------------------------------------------------------
# author_coverage
def author_coverage(m: NewsModel, min_articles: int = 5) -> DataFrame:
    """Per author with at least ``min_articles``: categories covered and views."""
    totals = _author_totals(m, with_categories=True).where(F.col("articles_count") >= min_articles)
    authors = m.authors.select(F.col("id").alias("author_id"),
                               full_name(F.col("first_name"), F.col("last_name")).alias("author_name"))
    return totals.join(authors, "author_id").select(
        "author_id", "author_name", F.col("articles_count").alias("articles_written"),
        "categories_covered", "total_views",
        exact_mean(F.col("total_views"), F.col("articles_count"), 1).alias("avg_views"),
        F.col("max_views").cast("int"))


AUTHOR_COVERAGE_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT au.id AS author_id, au.first_name || ' ' || au.last_name AS author_name,
             count(*) AS articles_written, count(DISTINCT a.category_id) AS categories_covered,
             sum(a.views_count) AS total_views, max(a.views_count) AS max_views
      FROM a JOIN authors au ON a.author_id = au.id GROUP BY au.id, au.first_name, au.last_name
      HAVING count(*) >= 5)
SELECT author_id, author_name, articles_written, categories_covered, total_views,
       {ratio('total_views', 'articles_written', 1)} AS avg_views, max_views FROM g"""


# --------------------------------------------------------------------------
# last_24h_activity
def last_24h_activity(m: NewsModel, as_of="2024-12-31 12:00") -> DataFrame:
    """Per category, active articles of the 24 hours before ``as_of``."""
    period = rolling_period(as_of, hours=24)
    per_key = (m.articles.where(F.col("is_active") & within(F.col("publish_date"), period))
               .groupBy("category_id")
               .agg(F.count("*").alias("news_last_24h"),
                    F.sum("views_count").cast("bigint").alias("total_views"),
                    F.sum("likes_count").cast("bigint").alias("total_likes"),
                    F.max("views_count").alias("max_views")))
    named = with_dimension(per_key, m.categories, "category_id", {"name": "category"})
    return named.select("category", "news_last_24h", "total_views", "total_likes",
                        exact_mean(F.col("total_views"), F.col("news_last_24h"), 1).alias("avg_views"),
                        F.col("max_views").cast("int"))


_H24 = rolling_period("2024-12-31 12:00", hours=24)
LAST_24H_ACTIVITY_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT c.name AS category, count(*) AS news_last_24h, sum(a.views_count) AS total_views,
             sum(a.likes_count) AS total_likes, max(a.views_count) AS max_views
      FROM a JOIN categories c ON a.category_id = c.id
      WHERE a.is_active AND a.publish_date >= {sql_ts(_H24[0])} AND a.publish_date < {sql_ts(_H24[1])}
      GROUP BY c.id, c.name)
SELECT category, news_last_24h, total_views, total_likes,
       {ratio('total_views', 'news_last_24h', 1)} AS avg_views, max_views FROM g"""


# --------------------------------------------------------------------------
# source_market_share
def source_market_share(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per source over seven days, with its share of all articles of the period."""
    period = calendar_period(as_of, days=7)
    recent = m.articles.where(within(F.col("publish_date"), period))
    all_articles = recent.select(F.count("*")).scalar()
    per_key = (recent.groupBy("source_id")
               .agg(F.count("*").alias("weekly_articles"),
                    F.sum("views_count").cast("bigint").alias("weekly_views"),
                    F.sum("likes_count").cast("bigint").alias("_likes")))
    named = with_dimension(per_key, m.sources, "source_id", {"name": "source"})
    return named.select(
        "source_id", "source", "weekly_articles", "weekly_views",
        exact_mean(F.col("weekly_views"), F.col("weekly_articles"), 1).alias("avg_views"),
        percent(F.col("_likes"), F.col("weekly_views"), 3).alias("engagement_rate"),
        percent(F.col("weekly_articles"), all_articles, 2).alias("market_share_percent"))


_D7 = calendar_period(DEFAULT_AS_OF, days=7)
SOURCE_MARKET_SHARE_SQL = f"""WITH {LOADED_ARTICLES},
p AS (SELECT * FROM a WHERE publish_date >= {sql_ts(_D7[0])} AND publish_date < {sql_ts(_D7[1])}),
t AS (SELECT count(*) AS total FROM p),
g AS (SELECT s.id AS source_id, s.name AS source, count(*) AS weekly_articles,
             sum(p.views_count) AS weekly_views, sum(p.likes_count) AS likes
      FROM p JOIN sources s ON p.source_id = s.id GROUP BY s.id, s.name)
SELECT source_id, source, weekly_articles, weekly_views,
       {ratio('weekly_views', 'weekly_articles', 1)} AS avg_views,
       {pct('likes', 'weekly_views', 3)} AS engagement_rate,
       {pct('weekly_articles', 'total', 2)} AS market_share_percent FROM g, t"""


# --------------------------------------------------------------------------
# category_kpis
def category_kpis(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per category over three months, with its share of all views of the period."""
    period = calendar_period(as_of, months=3)
    recent = m.articles.where(within(F.col("publish_date"), period))
    all_views = recent.select(F.sum("views_count")).scalar()
    per_key = (recent.groupBy("category_id")
               .agg(F.count("*").alias("total_articles"),
                    F.sum("views_count").cast("bigint").alias("total_views"),
                    F.sum("likes_count").cast("bigint").alias("total_likes"),
                    F.sum("shares_count").cast("bigint").alias("total_shares")))
    named = with_dimension(per_key, m.categories, "category_id", {"name": "category"})
    return named.select(
        "category_id", "category", "total_articles", "total_views", "total_likes", "total_shares",
        exact_mean(F.col("total_views"), F.col("total_articles"), 1).alias("avg_views"),
        percent(F.col("total_views"), all_views, 1).alias("views_market_share"),
        percent(F.col("total_likes"), F.col("total_views"), 2).alias("engagement_rate"))


CATEGORY_KPIS_SQL = f"""WITH {LOADED_ARTICLES},
p AS (SELECT * FROM a WHERE publish_date >= {sql_ts(_M3[0])} AND publish_date < {sql_ts(_M3[1])}),
t AS (SELECT sum(views_count) AS total FROM p),
g AS (SELECT c.id AS category_id, c.name AS category, count(*) AS total_articles,
             sum(p.views_count) AS total_views, sum(p.likes_count) AS total_likes,
             sum(p.shares_count) AS total_shares
      FROM p JOIN categories c ON p.category_id = c.id GROUP BY c.id, c.name)
SELECT category_id, category, total_articles, total_views, total_likes, total_shares,
       {ratio('total_views', 'total_articles', 1)} AS avg_views,
       {pct('total_views', 'total', 1)} AS views_market_share,
       {pct('total_likes', 'total_views', 2)} AS engagement_rate FROM g, t"""


# --------------------------------------------------------------------------
# dashboard_json and executive_summary
def _last_month_totals(m: NewsModel, as_of) -> DataFrame:
    period = calendar_period(as_of, months=1)
    return (m.articles.where(within(F.col("publish_date"), period))
            .agg(F.count("*").alias("total_articles"),
                 F.sum("views_count").cast("bigint").alias("total_views"),
                 F.sum("likes_count").cast("bigint").alias("total_likes"),
                 F.sum("shares_count").cast("bigint").alias("total_shares"),
                 F.sum(F.hour("publish_date")).alias("_hours"))
            .withColumn("avg_publish_hour", exact_mean(F.col("_hours"), F.col("total_articles"), 1))
            .withColumn("engagement_rate", percent(F.col("total_likes"), F.col("total_views"), 2)))


def dashboard_json(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One JSON object with last month's totals, mean publish hour and engagement."""
    totals = _last_month_totals(m, as_of)
    doc = F.struct(F.lit("last_month").alias("period"), "total_articles", "total_views",
                   "total_likes", "total_shares", "avg_publish_hour", "engagement_rate")
    return totals.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("dashboard_data"))


def executive_summary(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eight labelled text metrics for the last month, one row each."""
    period = calendar_period(as_of, months=1)
    totals = _last_month_totals(m, as_of)
    def metric(label: str, value) -> F.Column:
        return F.struct(F.lit(label).alias("metric"), value.cast("string").alias("value"))

    metrics = totals.select(F.inline(F.array(
        metric("articles", F.col("total_articles")),
        metric("views", F.col("total_views")),
        metric("likes", F.col("total_likes")),
        metric("shares", F.col("total_shares")),
        metric("avg_publish_hour", F.col("avg_publish_hour").cast("decimal(38,1)")),
        metric("engagement_rate", F.col("engagement_rate").cast("decimal(38,2)")),
    )))
    recent = m.articles.where(within(F.col("publish_date"), period))
    by_category = with_dimension(
        recent.groupBy("category_id").agg(F.sum("views_count").alias("_v")),
        m.categories, "category_id", {"name": "_name"})
    by_source = with_dimension(
        recent.groupBy("source_id").agg(F.count("*").alias("_v")),
        m.sources, "source_id", {"name": "_name"})

    def leader(df: DataFrame, label: str) -> DataFrame:
        # Highest value, ties to the lower name: the minimum of (-value, name).
        return df.agg(F.min_by("_name", F.struct(-F.col("_v"), F.col("_name"))).alias("value")) \
                 .select(F.lit(label).alias("metric"), "value")

    return metrics.unionByName(leader(by_category, "top_category")).unionByName(leader(by_source, "top_source"))


_M1 = calendar_period(DEFAULT_AS_OF, months=1)
_LAST_MONTH = f"""p AS (SELECT * FROM a WHERE publish_date >= {sql_ts(_M1[0])} AND publish_date < {sql_ts(_M1[1])}),
t AS (SELECT count(*) AS n, sum(views_count) AS v, sum(likes_count) AS l, sum(shares_count) AS s,
             sum(hour(publish_date)) AS h FROM p)"""

EXECUTIVE_SUMMARY_SQL = f"""WITH {LOADED_ARTICLES}, {_LAST_MONTH},
tc AS (SELECT c.name, sum(p.views_count) AS v FROM p JOIN categories c ON p.category_id = c.id
       GROUP BY c.id, c.name ORDER BY v DESC, c.name LIMIT 1),
ts AS (SELECT s.name, count(*) AS v FROM p JOIN sources s ON p.source_id = s.id
       GROUP BY s.id, s.name ORDER BY v DESC, s.name LIMIT 1)
SELECT 'articles' AS metric, CAST(n AS VARCHAR) AS value FROM t
UNION ALL SELECT 'views', CAST(v AS VARCHAR) FROM t
UNION ALL SELECT 'likes', CAST(l AS VARCHAR) FROM t
UNION ALL SELECT 'shares', CAST(s AS VARCHAR) FROM t
UNION ALL SELECT 'avg_publish_hour', CAST(CAST({ratio('h', 'n', 1)} AS DECIMAL(38,1)) AS VARCHAR) FROM t
UNION ALL SELECT 'engagement_rate', CAST(CAST({pct('l', 'v', 2)} AS DECIMAL(38,2)) AS VARCHAR) FROM t
UNION ALL SELECT 'top_category', (SELECT name FROM tc)
UNION ALL SELECT 'top_source', (SELECT name FROM ts)"""


# --------------------------------------------------------------------------
# table_profile, partition_balance, partition_usage, table_counts
def table_profile(m: NewsModel) -> DataFrame:
    """Row count, publish date range, distinct category and source ids of articles."""
    return m.articles.agg(
        F.count("*").alias("total_news"),
        F.min("publish_date").alias("earliest_date"),
        F.max("publish_date").alias("latest_date"),
        F.count_distinct("category_id").alias("categories_count"),
        F.count_distinct("source_id").alias("sources_count"))


TABLE_PROFILE_SQL = """SELECT count(*) AS total_news, min(publish_date) AS earliest_date,
       max(publish_date) AS latest_date, count(DISTINCT category_id) AS categories_count,
       count(DISTINCT source_id) AS sources_count FROM articles"""


def partition_balance(m: NewsModel) -> DataFrame:
    """Rows and percent per publish month, empty months inside the range included."""
    per_month = (m.articles.groupBy(F.date_trunc("month", "publish_date").alias("_month"))
                 .agg(F.count("*").alias("row_count")))
    # The month spine is bounded by the calendar range of the data, not its size.
    spine = (per_month.agg(F.min("_month").alias("lo"), F.max("_month").alias("hi"))
             .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("_month")))
    total = per_month.select(F.sum("row_count")).scalar()
    return (spine.join(per_month, "_month", "left")
            .select(F.date_format("_month", "yyyy-MM").alias("publish_month"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .withColumn("percent_of_total", percent(F.col("row_count"), total, 2)))


PARTITION_BALANCE_SQL = f"""WITH g AS (SELECT date_trunc('month', publish_date) AS m, count(*) AS n
                 FROM articles GROUP BY 1),
spine AS (SELECT unnest(generate_series((SELECT min(m) FROM g), (SELECT max(m) FROM g),
                                         INTERVAL 1 MONTH)) AS m),
t AS (SELECT sum(n) AS total FROM g)
SELECT strftime(spine.m, '%Y-%m') AS publish_month, coalesce(g.n, 0) AS row_count,
       {pct('coalesce(g.n, 0)', 'total', 2)} AS percent_of_total
FROM spine LEFT JOIN g ON spine.m = g.m, t"""


def partition_usage(m: NewsModel) -> DataFrame:
    """Summary of month partition use over ``partition_balance``."""
    months = partition_balance(m)
    return months.agg(
        F.count("*").alias("total_partitions"),
        F.count_if(F.col("row_count") > 0).alias("used_partitions"),
        F.sum("row_count").alias("_rows"),
        F.min("row_count").alias("min_rows"),
        F.max("row_count").alias("max_rows"),
    ).select(
        "total_partitions", "used_partitions",
        percent(F.col("used_partitions"), F.col("total_partitions"), 1).alias("usage_percent"),
        exact_mean(F.col("_rows"), F.col("total_partitions"), 0).cast("bigint").alias("avg_rows"),
        "min_rows", "max_rows")


PARTITION_USAGE_SQL = f"""WITH g AS (SELECT date_trunc('month', publish_date) AS m, count(*) AS n
                 FROM articles GROUP BY 1),
spine AS (SELECT unnest(generate_series((SELECT min(m) FROM g), (SELECT max(m) FROM g),
                                         INTERVAL 1 MONTH)) AS m),
b AS (SELECT coalesce(g.n, 0) AS n FROM spine LEFT JOIN g ON spine.m = g.m),
s AS (SELECT count(*) AS total, count(*) FILTER (WHERE n > 0) AS used, sum(n) AS rows_,
             min(n) AS mn, max(n) AS mx FROM b)
SELECT total AS total_partitions, used AS used_partitions, {pct('used', 'total', 1)} AS usage_percent,
       CAST({ratio('rows_', 'total', 0)} AS BIGINT) AS avg_rows, mn AS min_rows, mx AS max_rows FROM s"""


STORED_TABLES = ("categories", "sources", "tags", "authors", "articles", "article_tags",
                 "comments", "article_docs", "doc_comments")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row count per stored table, repeated rows included."""
    counted = [df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
               for name, df in tables.items()]
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out


TABLE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STORED_TABLES)


# --------------------------------------------------------------------------
# counts
def count_in_range(news: DataFrame, lo="2023-06-01", hi="2023-06-30") -> DataFrame:
    """Articles with ``lo <= publish_date <= hi``, bounds included (dates mean midnight).

    On a month-partitioned layout the same bounds are also put on
    ``publish_month`` so only the partitions holding the range are read.
    """
    from inkwell.functions.periods import as_instant

    start, end = as_instant(lo), as_instant(hi)
    cond = F.col("publish_date").between(F.lit(start), F.lit(end))
    if "publish_month" in news.columns:
        cond = cond & F.col("publish_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
    return news.where(cond).agg(F.count("*").alias("articles"))


COUNT_IN_RANGE_SQL = """SELECT count(*) AS articles FROM articles
WHERE publish_date BETWEEN TIMESTAMPTZ '2023-06-01 00:00:00+00' AND TIMESTAMPTZ '2023-06-30 00:00:00+00'"""


def count_prefix_or_recent(news: DataFrame, prefix: str = "a", as_of="2024-12-31 18:00") -> DataFrame:
    """Articles whose title starts with ``prefix`` or created in the hour before ``as_of``."""
    start = rolling_period(as_of, hours=1)[0]
    cond = F.col("title").startswith(prefix) | (F.col("created_at") > F.lit(start))
    return news.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("articles"))


COUNT_PREFIX_OR_RECENT_SQL = """SELECT count(*) AS articles FROM articles
WHERE starts_with(title, 'a') OR created_at > TIMESTAMPTZ '2024-12-31 17:00:00+00'"""


def count_duplicate_pairs(news: DataFrame) -> DataFrame:
    """Ordered pairs of different articles with exactly equal titles, as sum of n*(n-1)."""
    per_title = news.where(F.col("title").isNotNull()).groupBy("title").agg(F.count("*").alias("n"))
    return per_title.agg(F.coalesce(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(0))
                         .cast("bigint").alias("pairs"))


COUNT_DUPLICATE_PAIRS_SQL = """SELECT count(*) AS pairs FROM articles x JOIN articles y
ON x.title = y.title AND x.id <> y.id"""


# --------------------------------------------------------------------------
# category_activity
def category_activity(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every category with last month's count, views and mean views (idle ones kept)."""
    period = calendar_period(as_of, months=1)
    per_key = (m.articles.where(within(F.col("publish_date"), period))
               .groupBy("category_id")
               .agg(F.count("*").alias("_n"), F.sum("views_count").cast("bigint").alias("total_views")))
    cats = m.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return cats.join(per_key, "category_id", "left").select(
        "category_id", "category_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("articles_count"),
        "total_views",
        exact_mean(F.col("total_views"), F.col("_n"), 2).alias("avg_views"))


CATEGORY_ACTIVITY_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT c.id AS category_id, c.name AS category_name, count(a.id) AS articles_count,
             sum(a.views_count) AS total_views
      FROM categories c LEFT JOIN a ON a.category_id = c.id
           AND a.publish_date >= {sql_ts(_M1[0])} AND a.publish_date < {sql_ts(_M1[1])}
      GROUP BY c.id, c.name)
SELECT category_id, category_name, articles_count, total_views,
       {ratio('total_views', 'articles_count', 2)} AS avg_views FROM g"""

DASHBOARD_JSON_SQL = f"""WITH {LOADED_ARTICLES}, {_LAST_MONTH}
SELECT json_object('period', 'last_month', 'total_articles', n, 'total_views', v, 'total_likes', l,
                   'total_shares', s, 'avg_publish_hour', {ratio('h', 'n', 1)},
                   'engagement_rate', {pct('l', 'v', 2)})::VARCHAR AS dashboard_data FROM t"""
