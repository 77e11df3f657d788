"""Store jobs: typed load, month partitions, constraint checks and incremental extracts."""

import pytest

from inkwell.operators import quality
from inkwell.plans import store as jobs
from inkwell.sources import partitions
from inkwell.sources.tables import LOAD_NEWS_TABLES_SQL, load_tables
from tests.compare import assert_same, duck

CASES = [
    (jobs.load_news_tables, LOAD_NEWS_TABLES_SQL),
    (jobs.write_month_partitions, partitions.WRITE_MONTH_PARTITIONS_SQL),
    (jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    (jobs.incremental_extract, partitions.INCREMENTAL_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_store_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_month_rewrite_replaces_only_present_months(spark, mid_dir, tmp_path):
    path = str(tmp_path / "by_month")
    articles = load_tables(spark, mid_dir).articles
    partitions.write_month_partitions(articles, path)
    before = {r.publish_month: r.rows for r in partitions.month_summary(spark.read.parquet(path)).collect()}
    one_month = sorted(before)[0]
    part = partitions.with_month(articles).where(f"publish_month = '{one_month}'").drop("publish_month").limit(1)
    partitions.write_month_partitions(part, path)
    after = {r.publish_month: r.rows for r in partitions.month_summary(spark.read.parquet(path)).collect()}
    assert after[one_month] == 1
    assert {k: v for k, v in after.items() if k != one_month} == {k: v for k, v in before.items() if k != one_month}


def test_second_extract_from_next_mark_returns_nothing_already_returned(spark, mid_dir):
    articles = load_tables(spark, mid_dir).articles
    first = partitions.incremental_extract(articles).collect()
    assert first
    mark = first[0].next_mark
    second = partitions.incremental_extract(articles, mark).collect()
    assert not ({r.id for r in first} & {r.id for r in second})
    jobs.incremental_extract(spark, mid_dir)
    assert jobs.stored_mark(spark, mid_dir) == mark


def test_count_in_range_prunes_month_partitions(spark, mid_dir, tmp_path):
    from inkwell.operators.reports import count_in_range

    path = str(tmp_path / "by_month")
    articles = load_tables(spark, mid_dir).articles
    partitions.write_month_partitions(articles, path)
    stored = partitions.read_month_partitions(spark, path)
    pruned = count_in_range(stored)
    assert pruned.first().articles == count_in_range(articles).first().articles
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(publish_month" in plan
