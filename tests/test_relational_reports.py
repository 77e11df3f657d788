"""Relational reports against their reference SQL, on two scales and on odd rows."""

import pytest

from inkwell.operators import dedup as dedup_reports
from inkwell.operators import edits as edit_ops
from inkwell.operators import documents as doc_reports
from inkwell.operators import joins, reports, windows
from inkwell.operators import marts as mart_reports
from inkwell.plans import documents as doc_jobs
from inkwell.plans import edits as edit_jobs
from inkwell.plans import relational as jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.category_stats, reports.CATEGORY_STATS_SQL),
    (jobs.author_stats, reports.AUTHOR_STATS_SQL),
    (jobs.monthly_activity, reports.MONTHLY_ACTIVITY_SQL),
    (jobs.source_stats, reports.SOURCE_STATS_SQL),
    (jobs.tag_popularity, reports.TAG_POPULARITY_SQL),
    (jobs.top_authors_by_views, reports.TOP_AUTHORS_BY_VIEWS_SQL),
    (jobs.weekly_activity, reports.WEEKLY_ACTIVITY_SQL),
    (jobs.source_efficiency, reports.SOURCE_EFFICIENCY_SQL),
    (jobs.weekly_category_stats, reports.WEEKLY_CATEGORY_STATS_SQL),
    (jobs.hourly_profile, reports.HOURLY_PROFILE_SQL),
    (jobs.source_engagement_rank, reports.SOURCE_ENGAGEMENT_RANK_SQL),
    (jobs.author_coverage, reports.AUTHOR_COVERAGE_SQL),
    (jobs.last_24h_activity, reports.LAST_24H_ACTIVITY_SQL),
    (jobs.source_market_share, reports.SOURCE_MARKET_SHARE_SQL),
    (jobs.category_kpis, reports.CATEGORY_KPIS_SQL),
    (jobs.executive_summary, reports.EXECUTIVE_SUMMARY_SQL),
    (jobs.dashboard_json, reports.DASHBOARD_JSON_SQL),
    (jobs.table_profile, reports.TABLE_PROFILE_SQL),
    (jobs.partition_balance, reports.PARTITION_BALANCE_SQL),
    (jobs.partition_usage, reports.PARTITION_USAGE_SQL),
    (jobs.table_counts, reports.TABLE_COUNTS_SQL),
    (jobs.count_in_range, reports.COUNT_IN_RANGE_SQL),
    (jobs.count_prefix_or_recent, reports.COUNT_PREFIX_OR_RECENT_SQL),
    (jobs.count_duplicate_pairs, reports.COUNT_DUPLICATE_PAIRS_SQL),
    (jobs.category_activity, reports.CATEGORY_ACTIVITY_SQL),
    (jobs.recent_with_category, joins.RECENT_WITH_CATEGORY_SQL),
    (jobs.author_article_counts, joins.AUTHOR_ARTICLE_COUNTS_SQL),
    (jobs.latest_feed, joins.LATEST_FEED_SQL),
    (jobs.latest_comments, joins.LATEST_COMMENTS_SQL),
    (jobs.author_feed, joins.AUTHOR_FEED_SQL),
    (jobs.articles_with_tags, joins.ARTICLES_WITH_TAGS_SQL),
    (jobs.article_cards, joins.ARTICLE_CARDS_SQL),
    (jobs.article_discussion, joins.ARTICLE_DISCUSSION_SQL),
    (jobs.top_news, joins.TOP_NEWS_SQL),
    (jobs.top_engaging, joins.TOP_ENGAGING_SQL),
    (jobs.rank_in_category, windows.RANK_IN_CATEGORY_SQL),
    (jobs.views_vs_previous, windows.VIEWS_VS_PREVIOUS_SQL),
    (jobs.cumulative_views, windows.CUMULATIVE_VIEWS_SQL),
    (jobs.share_of_category, windows.SHARE_OF_CATEGORY_SQL),
    (jobs.moving_average, windows.MOVING_AVERAGE_SQL),
    (jobs.category_growth, windows.CATEGORY_GROWTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)

DOC_CASES = [
    (doc_jobs.category_engagement, doc_reports.CATEGORY_ENGAGEMENT_SQL),
    (doc_jobs.source_category_stats, doc_reports.SOURCE_CATEGORY_STATS_SQL),
    (doc_jobs.embedded_comment_stats, doc_reports.EMBEDDED_COMMENT_STATS_SQL),
    (doc_jobs.author_category_mart, doc_reports.AUTHOR_CATEGORY_MART_SQL),
    (doc_jobs.author_profiles, doc_reports.AUTHOR_PROFILES_SQL),
    (doc_jobs.views_histogram, doc_reports.VIEWS_HISTOGRAM_SQL),
    (doc_jobs.filter_membership, doc_reports.FILTER_MEMBERSHIP_SQL),
    (doc_jobs.top_authors, doc_reports.TOP_AUTHORS_SQL),
    (doc_jobs.doc_tag_popularity, doc_reports.DOC_TAG_POPULARITY_SQL),
    (doc_jobs.monthly_category_trends, doc_reports.MONTHLY_CATEGORY_TRENDS_SQL),
    (doc_jobs.category_tag_stats, doc_reports.CATEGORY_TAG_STATS_SQL),
    (doc_jobs.comment_engagement, doc_reports.COMMENT_ENGAGEMENT_SQL),
    (doc_jobs.author_profile_report, doc_reports.AUTHOR_PROFILE_REPORT_SQL),
    (doc_jobs.category_profiles, doc_reports.CATEGORY_PROFILES_SQL),
    (doc_jobs.link_author_articles, doc_reports.LINK_AUTHOR_ARTICLES_SQL),
    (doc_jobs.link_comment_ids, doc_reports.LINK_COMMENT_IDS_SQL),
    (doc_jobs.backfill_comment_metrics, doc_reports.BACKFILL_COMMENT_METRICS_SQL),
    (doc_jobs.daily_stats_mart, doc_reports.DAILY_STATS_MART_SQL),
    (doc_jobs.filter_published, doc_reports.FILTER_PUBLISHED_SQL),
    (doc_jobs.filter_discussed, doc_reports.FILTER_DISCUSSED_SQL),
    (doc_jobs.filter_recent, doc_reports.FILTER_RECENT_SQL),
    (doc_jobs.filter_by_tag, doc_reports.FILTER_BY_TAG_SQL),
    (doc_jobs.filter_by_author, doc_reports.FILTER_BY_AUTHOR_SQL),
    (doc_jobs.facet_report, doc_reports.FACET_REPORT_SQL),
    (doc_jobs.fingerprint_documents, dedup_reports.FINGERPRINT_DOCUMENTS_SQL),
    (doc_jobs.duplication_rate, dedup_reports.DUPLICATION_RATE_SQL),
    (doc_jobs.duplicate_candidates, dedup_reports.DUPLICATE_CANDIDATES_SQL),
    (doc_jobs.project_nested, doc_reports.PROJECT_NESTED_SQL),
    (doc_jobs.project_first_comment, doc_reports.PROJECT_FIRST_COMMENT_SQL),
    (doc_jobs.author_lookup, doc_reports.AUTHOR_LOOKUP_SQL),
    (doc_jobs.read_daily_stats, doc_reports.READ_DAILY_STATS_SQL),
    (edit_jobs.update_where, edit_ops.UPDATE_WHERE_SQL),
    (edit_jobs.delete_where, edit_ops.DELETE_WHERE_SQL),
    (edit_jobs.append_to_array, edit_ops.APPEND_TO_ARRAY_SQL),
    (edit_jobs.update_array_elements, edit_ops.UPDATE_ARRAY_ELEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", DOC_CASES, ids=[c[0].__name__ for c in DOC_CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_document_report_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)

MART_CASES = [
    (doc_jobs.author_scores, mart_reports.AUTHOR_SCORES_SQL),
    (doc_jobs.author_category_daily_mart, mart_reports.AUTHOR_CATEGORY_DAILY_MART_SQL),
    (doc_jobs.author_daily_mart, mart_reports.AUTHOR_DAILY_MART_SQL),
]


@pytest.mark.parametrize("job,sql", MART_CASES, ids=[c[0].__name__ for c in MART_CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_mart_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
