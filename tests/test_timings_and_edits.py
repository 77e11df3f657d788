"""Timing reports and document replace/upsert edits on small rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from inkwell.operators import edits, timings
from inkwell.plans import store
from inkwell.sources import partitions, tag_colors
from inkwell.sources.tables import load_documents
from tests.compare import assert_same, duck


REPORTS = {
    "compare_to_baseline": timings.COMPARE_TO_BASELINE_SQL, "pivot_speedup": timings.PIVOT_SPEEDUP_SQL,
    "step_progress": timings.STEP_PROGRESS_SQL, "merge_tag_colors": tag_colors.MERGE_TAG_COLORS_SQL,
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_their_sql(spark, mid_dir, name):
    assert_same(getattr(store, name)(spark, mid_dir), duck(mid_dir), REPORTS[name])


def test_step_progress(spark):
    # Made-up step log for the test.
    log = spark.createDataFrame([
        ("full", "s1", "completed", 100, 10, datetime(2024, 1, 1)),
        ("full", "s2", "failed", 300, None, datetime(2024, 1, 1)),
        ("full", "s3", "started", None, None, datetime(2024, 1, 1)),
    ], "optimization_name string, step_name string, status string, execution_time_ms int, "
       "records_affected bigint, created_at timestamp")
    r = timings.step_progress(log).first()
    assert (r.total_steps, r.completed_steps, r.failed_steps, r.avg_execution_time, r.total_records_affected,
            r.progress_percent) == (3, 1, 1, 200.0, 10, 33.3)


def test_replace_and_upsert_documents(spark):
    docs = spark.createDataFrame([("1", "old one", 5), ("2", "old two", None)], "id string, title string, views int")
    new = spark.createDataFrame([("2", "new two", 7), ("3", "brand new", None)], "id string, title string, views int")
    replaced = {r.id: (r.title, r.views) for r in edits.replace_where(docs, new).collect()}
    assert replaced == {"1": ("old one", 5), "2": ("new two", 7)}
    upserted = {r.id: (r.title, r.views) for r in edits.upsert_documents(docs, new).collect()}
    assert upserted == {"1": ("old one", 5), "2": ("new two", 7), "3": ("brand new", None)}
    inserted = {r.id: (r.title, r.views) for r in edits.upsert_documents(docs, new, insert_only=True).collect()}
    assert inserted == {"1": ("old one", 5), "2": ("old two", None), "3": ("brand new", None)}


def test_replace_and_upsert_take_the_last_of_repeated_documents(spark, small_dir):
    docs = load_documents(spark, small_dir)
    first = docs.orderBy("id").limit(1)
    new = first.withColumns({"title": F.lit("earlier"), "at": F.lit(1)}).unionByName(
        first.withColumns({"title": F.lit("later"), "at": F.lit(2)}))
    for edit in (edits.replace_where, edits.upsert_documents):
        edited = edit(docs, new, order="at")
        assert edited.count() == docs.count()
        assert [r.title for r in edited.where(F.col("title").isin("earlier", "later")).collect()] == ["later"]


def test_month_is_written_by_several_tasks(spark, tmp_path):
    # Made-up articles, all of one month.
    articles = spark.range(5000).select("id", (F.lit("2024-03-01").cast("timestamp") + F.make_dt_interval(
        mins=F.col("id").cast("int"))).alias("publish_date"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partitions.write_month_partitions(articles, str(tmp_path / "months"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(str(tmp_path / "months"))
    assert stored.count() == 5000 and len(stored.inputFiles()) > 1
