"""Ranks, running totals and moving averages without single-partition windows.

A window partitioned by category or author puts a whole category (a seventh
of the table) or a prolific author (one writes 8% of all articles) into one
task, and an unpartitioned window puts everything there. These operators
avoid both:

* ranks are computed from per-value counts inside fixed-width value ranges,
  shifted by prefix sums over the ranges (``ranks_desc``);
* the previous article of an author is found inside (author, month) slices,
  the first row of a slice taking the last row of the slice before;
* the seven-row moving average runs inside hourly slices, and the first six
  rows of each slice are finished over the heads and tails of all slices, a
  set bounded by the period's length, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.numeric import percent
from inkwell.functions.periods import calendar_period, sql_ts, within
from inkwell.functions.sqltext import LOADED_ARTICLES, pct
from inkwell.operators.ranking import RANK_RANGE_WIDTH, with_dimension
from inkwell.sources.tables import NewsModel

DEFAULT_AS_OF = "2025-01-01"


def value_counts(df: DataFrame, value: str, partition: Sequence[str]) -> DataFrame:
    """Rows per distinct (partition, value) of an integer column: the input of the rank helpers."""
    return df.where(F.col(value).isNotNull()).groupBy(*partition, value).agg(F.count("*").alias("_n"))


def ranks_from_counts(counts: DataFrame, value: str, partition: Sequence[str], rank_out: str | None = None,
                      dense_out: str | None = None) -> DataFrame:
    """``(partition, value, ranks)`` from ``value_counts``: competition and/or dense rank, highest first.

    Each window runs over one value range of width ``RANK_RANGE_WIDTH``
    (bounded size); a second window over the ranges of a partition (at most
    2^32 / width rows) supplies the offsets.
    """
    part = list(partition)
    bucketed = counts.withColumn("_bucket", F.floor(F.col(value) / RANK_RANGE_WIDTH))
    in_range = Window.partitionBy(*part, "_bucket").orderBy(F.col(value).desc())
    local = bucketed.withColumns({
        "_dense_local": F.dense_rank().over(in_range),
        "_rows_before": F.coalesce(F.sum("_n").over(in_range.rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)),
    })
    per_range = bucketed.groupBy(*part, "_bucket").agg(F.count("*").alias("_d"), F.sum("_n").alias("_r"))
    higher = Window.partitionBy(*part).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_range.select(*part, "_bucket",
                               F.coalesce(F.sum("_d").over(higher), F.lit(0)).alias("_d_above"),
                               F.coalesce(F.sum("_r").over(higher), F.lit(0)).alias("_r_above"))
    ranked = local.join(offsets, [*part, "_bucket"])
    cols = [*part, value]
    if rank_out:
        cols.append((F.col("_r_above") + F.col("_rows_before") + 1).cast("int").alias(rank_out))
    if dense_out:
        cols.append((F.col("_d_above") + F.col("_dense_local")).cast("int").alias(dense_out))
    return ranked.select(*cols)


def ranks_desc(df: DataFrame, value: str, partition: Sequence[str], rank_out: str | None = None,
               dense_out: str | None = None) -> DataFrame:
    """Add competition and/or dense ranks of integer ``value``, highest first, per ``partition``.

    Only one row per distinct (partition, value) is ranked (see
    ``ranks_from_counts``), then the ranks are joined back.
    """
    part = list(partition)
    ranks = ranks_from_counts(value_counts(df, value, part), value, part, rank_out, dense_out)
    return df.join(ranks, [*part, value], "left")


# --------------------------------------------------------------------------
def rank_in_category(m: NewsModel, k: int | None = None) -> DataFrame:
    """Active articles ranked by views within their category (RANK) and overall (DENSE_RANK)."""
    active = with_dimension(m.articles.where(F.col("is_active")), m.categories, "category_id",
                            {"name": "category"})
    base = active.select("id", "title", "category_id", "category", "views_count")
    # One count per (category, views) feeds both ranks; the global counts are its sums.
    counts = value_counts(base, "views_count", ["category_id"])
    in_category = ranks_from_counts(counts, "views_count", ["category_id"], rank_out="rank_in_category")
    overall = ranks_from_counts(counts.groupBy("views_count").agg(F.sum("_n").alias("_n")), "views_count", [],
                                dense_out="global_rank")
    ranked = base.join(in_category, ["category_id", "views_count"], "left").join(overall, "views_count", "left")
    out = ranked.select("id", "title", "category", "views_count", "rank_in_category", "global_rank")
    if k is not None:
        out = out.orderBy("category", "rank_in_category", "id").limit(k)
    return out


RANK_IN_CATEGORY_SQL = f"""WITH {LOADED_ARTICLES}
SELECT a.id, a.title, c.name AS category, a.views_count,
       CAST(rank() OVER (PARTITION BY a.category_id ORDER BY a.views_count DESC) AS INTEGER) AS rank_in_category,
       CAST(dense_rank() OVER (ORDER BY a.views_count DESC) AS INTEGER) AS global_rank
FROM a JOIN categories c ON a.category_id = c.id WHERE a.is_active"""


# --------------------------------------------------------------------------
def views_vs_previous(m: NewsModel) -> DataFrame:
    """Views of the same author's previous article (by publish_date, id) and the difference."""
    authors = m.authors.select(F.col("id").alias("author_id"), "first_name", "last_name")
    arts = (m.articles.join(authors, "author_id")
            .select("id", "author_id", "first_name", "last_name", "title", "publish_date", "views_count")
            .withColumn("_slice", F.date_trunc("day", "publish_date")))
    in_slice = Window.partitionBy("author_id", "_slice").orderBy("publish_date", "id")
    local = arts.withColumns({"_prev": F.lag("views_count").over(in_slice),
                              "_pos": F.row_number().over(in_slice)})
    last_of_slice = arts.groupBy("author_id", "_slice").agg(
        F.max_by("views_count", F.struct("publish_date", "id")).alias("_last"))
    carry = last_of_slice.select(
        "author_id", "_slice",
        F.lag("_last").over(Window.partitionBy("author_id").orderBy("_slice")).alias("_carry"))
    joined = local.join(carry, ["author_id", "_slice"])
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev")).cast("int")
    return joined.select("id", "author_id", "first_name", "last_name", "title", "publish_date",
                         "views_count", prev.alias("prev_views"),
                         (F.col("views_count") - prev).cast("int").alias("views_diff"))


VIEWS_VS_PREVIOUS_SQL = f"""WITH {LOADED_ARTICLES},
w AS (SELECT a.id, a.author_id, au.first_name, au.last_name, a.title, a.publish_date, a.views_count,
             lag(a.views_count) OVER (PARTITION BY a.author_id ORDER BY a.publish_date, a.id) AS prev_views
      FROM a JOIN authors au ON a.author_id = au.id)
SELECT *, CAST(views_count - prev_views AS INTEGER) AS views_diff FROM w"""


# --------------------------------------------------------------------------
def cumulative_views(m: NewsModel) -> DataFrame:
    """Monthly view totals and their running total (a window over months only)."""
    monthly = (m.articles.groupBy(F.year("publish_date").alias("year"), F.month("publish_date").alias("month"))
               .agg(F.sum("views_count").cast("bigint").alias("monthly_views")))
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_views", F.sum("monthly_views").over(running).cast("bigint"))


CUMULATIVE_VIEWS_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT CAST(year(publish_date) AS INTEGER) AS year, CAST(month(publish_date) AS INTEGER) AS month,
             sum(views_count) AS monthly_views FROM a GROUP BY 1, 2)
SELECT year, month, monthly_views,
       sum(monthly_views) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_views FROM g"""


# --------------------------------------------------------------------------
def share_of_category(m: NewsModel) -> DataFrame:
    """Each viewed article's percent of its category's views."""
    viewed = with_dimension(m.articles.where(F.col("views_count") > 0), m.categories, "category_id",
                            {"name": "category"})
    totals = viewed.groupBy("category_id").agg(F.sum("views_count").alias("_total"))
    # One row per category: adaptive execution broadcasts it once its real size is known.
    return viewed.join(totals, "category_id").select(
        "id", "title", "category", "views_count",
        percent(F.col("views_count"), F.col("_total"), 2).alias("percent_of_category"))


SHARE_OF_CATEGORY_SQL = f"""WITH {LOADED_ARTICLES},
v AS (SELECT a.*, c.name AS category, sum(a.views_count) OVER (PARTITION BY a.category_id) AS total
      FROM a JOIN categories c ON a.category_id = c.id WHERE a.views_count > 0)
SELECT id, title, category, views_count, {pct('views_count', 'total', 2)} AS percent_of_category FROM v"""


# --------------------------------------------------------------------------
def moving_average(m: NewsModel, as_of=DEFAULT_AS_OF, rows: int = 7) -> DataFrame:
    """Mean views of each article and the ``rows - 1`` articles published just before it."""
    period = calendar_period(as_of, days=30)
    span = rows - 1
    base = (m.articles.where(within(F.col("publish_date"), period))
            .select("id", "publish_date", "views_count",
                    F.date_trunc("hour", "publish_date").alias("_slice")))
    order = [F.col("publish_date"), F.col("id")]
    in_slice = Window.partitionBy("_slice").orderBy(*order)
    local = base.withColumns({
        "_pos": F.row_number().over(in_slice),
        "_avg": F.avg("views_count").over(in_slice.rowsBetween(-span, 0)),
    })
    from_end = Window.partitionBy("_slice").orderBy(*[c.desc() for c in order])
    edges = (base.withColumn("_pos_end", F.row_number().over(from_end))
             .withColumn("_pos", F.row_number().over(in_slice))
             .where((F.col("_pos") <= span) | (F.col("_pos_end") <= span))
             .select("id", "publish_date", "views_count", "_pos"))
    # Heads and tails of every slice: at most 2 * span rows per hour of the period.
    heads = (edges.withColumn("_head_avg", F.avg("views_count").over(
                 Window.orderBy(*order).rowsBetween(-span, 0)))
             .where(F.col("_pos") <= span).select("id", "_head_avg"))
    return (local.join(heads, "id", "left")
            .select("id", "publish_date", "views_count",
                    F.when(F.col("_pos") <= span, F.col("_head_avg")).otherwise(F.col("_avg"))
                    .alias("moving_avg_7d")))


_D30 = calendar_period(DEFAULT_AS_OF, days=30)
MOVING_AVERAGE_SQL = f"""WITH {LOADED_ARTICLES}
SELECT id, publish_date, views_count,
       avg(views_count) OVER (ORDER BY publish_date, id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d
FROM a WHERE publish_date >= {sql_ts(_D30[0])} AND publish_date < {sql_ts(_D30[1])}"""


# --------------------------------------------------------------------------
def category_growth(m: NewsModel, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month growth of count and views per category over six months."""
    period = calendar_period(as_of, months=6)
    monthly = (m.articles.where(within(F.col("publish_date"), period))
               .groupBy("category_id", F.date_format("publish_date", "yyyy-MM").alias("month"))
               .agg(F.count("*").alias("news_count"), F.sum("views_count").cast("bigint").alias("total_views")))
    named = with_dimension(monthly, m.categories, "category_id", {"name": "category"})
    # At most (categories x 6) rows remain.
    w = Window.partitionBy("category_id").orderBy("month")
    prev_n, prev_v = F.lag("news_count").over(w), F.lag("total_views").over(w)
    return named.select(
        "category", "month", "news_count", "total_views",
        percent(F.col("news_count") - prev_n, prev_n, 1).alias("news_growth_percent"),
        percent(F.col("total_views") - prev_v, prev_v, 1).alias("views_growth_percent"))


_M6 = calendar_period(DEFAULT_AS_OF, months=6)
CATEGORY_GROWTH_SQL = f"""WITH {LOADED_ARTICLES},
g AS (SELECT c.id AS cid, c.name AS category, strftime(a.publish_date, '%Y-%m') AS month,
             count(*) AS news_count, sum(a.views_count) AS total_views
      FROM a JOIN categories c ON a.category_id = c.id
      WHERE a.publish_date >= {sql_ts(_M6[0])} AND a.publish_date < {sql_ts(_M6[1])}
      GROUP BY c.id, c.name, 3),
l AS (SELECT *, lag(news_count) OVER (PARTITION BY cid ORDER BY month) AS pn,
             lag(total_views) OVER (PARTITION BY cid ORDER BY month) AS pv FROM g)
SELECT category, month, news_count, total_views, {pct('news_count - pn', 'pn', 1)} AS news_growth_percent,
       {pct('total_views - pv', 'pv', 1)} AS views_growth_percent FROM l"""
