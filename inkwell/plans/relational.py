"""Jobs over the relational store: each reads ``data_dir`` and runs one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import joins, reports, windows
from inkwell.sources.tables import load_tables, read_table


def _m(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_stats(_m(spark, data_dir))


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_stats(_m(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_activity(_m(spark, data_dir))


def source_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_stats(_m(spark, data_dir))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_popularity(_m(spark, data_dir))


def top_authors_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_authors_by_views(_m(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_activity(_m(spark, data_dir))


def source_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_efficiency(_m(spark, data_dir))


def weekly_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_category_stats(_m(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_profile(_m(spark, data_dir))


def source_engagement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_engagement_rank(_m(spark, data_dir))


def author_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_coverage(_m(spark, data_dir))


def last_24h_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.last_24h_activity(_m(spark, data_dir))


def source_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_market_share(_m(spark, data_dir))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_kpis(_m(spark, data_dir))


def dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_json(_m(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.executive_summary(_m(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_profile(_m(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_balance(_m(spark, data_dir))


def partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_usage(_m(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_counts({t: read_table(spark, data_dir, t) for t in reports.STORED_TABLES})


def count_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_in_range(_m(spark, data_dir).articles)


def count_prefix_or_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_prefix_or_recent(_m(spark, data_dir).articles)


def count_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_duplicate_pairs(_m(spark, data_dir).articles)


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_activity(_m(spark, data_dir))


def recent_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.recent_with_category(_m(spark, data_dir))


def author_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.author_article_counts(_m(spark, data_dir))


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.latest_feed(_m(spark, data_dir))


def latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.latest_comments(_m(spark, data_dir))


def author_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.author_feed(_m(spark, data_dir))


def articles_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.articles_with_tags(_m(spark, data_dir))


def article_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.article_cards(_m(spark, data_dir))


def article_discussion(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.article_discussion(_m(spark, data_dir))


def top_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.top_news(_m(spark, data_dir))


def top_engaging(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.top_engaging(_m(spark, data_dir))


def rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rank_in_category(_m(spark, data_dir))


def views_vs_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.views_vs_previous(_m(spark, data_dir))


def cumulative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.cumulative_views(_m(spark, data_dir))


def share_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.share_of_category(_m(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.moving_average(_m(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.category_growth(_m(spark, data_dir))
