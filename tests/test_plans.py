"""Plan checks: pruned scans, pushed period filters, no pair-producing joins, no Python per row."""

import inspect

import pytest

from inkwell.plans import documents, graph, relational

READ_ONLY = [getattr(m, n) for m in (relational, documents, graph) for n in dir(m)
             if not n.startswith("_") and callable(getattr(m, n))
             and getattr(getattr(m, n), "__module__", "") == m.__name__
             and list(inspect.signature(getattr(m, n)).parameters) == ["spark", "data_dir"]
             and not (getattr(m, n).__doc__ or "").lstrip().lower().startswith(("writes", "(re)builds", "merges",
                                                                                "refreshes"))]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_no_pair_joins_or_python_rows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job,columns", [
    (relational.category_stats, "struct<category_id:bigint,views_count:int,is_active:boolean>"),
    (relational.author_stats, "struct<author_id:bigint,views_count:int,likes_count:int>"),
    (relational.source_stats, "struct<source_id:bigint,views_count:int,likes_count:int>"),
    (relational.monthly_activity, "struct<publish_date:timestamp,views_count:int>"),
])
def test_tracked_reports_read_only_their_columns(spark, small_dir, job, columns):
    assert columns in _plan(job(spark, small_dir))


def test_period_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(relational.monthly_activity(spark, small_dir))
    pushed = plan[plan.index("PushedFilters"):]
    assert "(publish_date,2024-01-01 00:00:00" in pushed
