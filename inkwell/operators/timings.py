"""Reports over timed test runs and the progress log of optimisation jobs.

``runs``: ``id, test_name, table_type ('normal' | 'partitioned'), query_condition,
execution_time_ms, rows_returned``. ``log``: ``id, optimization_name, step_name,
status ('started' | 'completed' | 'failed'), execution_time_ms,
records_affected, created_at``. Each report is one aggregation by test or job;
a test's baseline is found in the same pass or joined once per test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.numeric import exact_ratio, percent

COMPARE_TO_BASELINE_SQL = """
WITH base AS (
    SELECT test_name, arg_min(execution_time_ms, id) AS baseline_ms FROM runs
    WHERE table_type = 'normal' AND execution_time_ms IS NOT NULL GROUP BY test_name)
SELECT r.test_name, b.baseline_ms, count(*) AS partitioned_runs,
       count(*) FILTER (r.execution_time_ms < b.baseline_ms) AS faster,
       count(*) FILTER (r.execution_time_ms > b.baseline_ms) AS slower
FROM runs r LEFT JOIN base b USING (test_name)
WHERE r.table_type = 'partitioned' GROUP BY ALL
"""


def compare_to_baseline(runs: DataFrame) -> DataFrame:
    """Per test with partitioned runs, how many of them beat or trail its first timed normal run."""
    timed = F.col("execution_time_ms").isNotNull()
    baseline = runs.where((F.col("table_type") == "normal") & timed).groupBy("test_name").agg(
        F.min_by("execution_time_ms", "id").alias("baseline_ms"))
    # Equal times of a test are counted before the join, so a test with very many runs stays small.
    times = runs.where(F.col("table_type") == "partitioned").groupBy("test_name", "execution_time_ms").agg(
        F.count("*").alias("n"))
    count_of = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return times.join(baseline, "test_name", "left").groupBy("test_name").agg(
        F.first("baseline_ms").alias("baseline_ms"),
        F.sum("n").alias("partitioned_runs"),
        count_of(F.col("execution_time_ms") < F.col("baseline_ms")).alias("faster"),
        count_of(F.col("execution_time_ms") > F.col("baseline_ms")).alias("slower"))


PIVOT_SPEEDUP_SQL = """
WITH wide AS (
    SELECT test_name, avg(execution_time_ms) FILTER (table_type = 'normal') AS normal_ms,
           avg(execution_time_ms) FILTER (table_type = 'partitioned') AS partitioned_ms
    FROM runs GROUP BY test_name)
SELECT test_name, normal_ms, partitioned_ms,
       CASE WHEN coalesce(partitioned_ms, 0) = 0 THEN 0.0 ELSE round(normal_ms / partitioned_ms, 2) END AS speedup,
       CASE WHEN normal_ms > partitioned_ms THEN 'partitioned faster' WHEN normal_ms < partitioned_ms
            THEN 'normal faster' ELSE 'same' END AS verdict
FROM wide
"""


def pivot_speedup(runs: DataFrame) -> DataFrame:
    """Mean time of each test on the normal and the partitioned table, the speed-up ratio and a verdict."""
    def over(kind: str, name: str) -> list:
        time = F.when(F.col("table_type") == kind, F.col("execution_time_ms"))
        return [F.sum(time).alias(f"{name}_sum"), F.count(time).alias(f"{name}_n"), F.avg(time).alias(f"{name}_ms")]
    wide = runs.groupBy("test_name").agg(*over("normal", "normal"), *over("partitioned", "partitioned"))
    # The ratio of the two means, in whole numbers.
    ratio = exact_ratio(F.col("normal_sum") * F.col("partitioned_n"), F.col("partitioned_sum") * F.col("normal_n"), 2)
    speedup = F.when(F.coalesce("partitioned_ms", F.lit(0.0)) == 0, F.lit(0.0)).otherwise(ratio)
    verdict = (F.when(F.col("normal_ms") > F.col("partitioned_ms"), F.lit("partitioned faster"))
               .when(F.col("normal_ms") < F.col("partitioned_ms"), F.lit("normal faster"))
               .otherwise(F.lit("same")))
    return wide.select("test_name", "normal_ms", "partitioned_ms", speedup.alias("speedup"), verdict.alias("verdict"))


STEP_PROGRESS_SQL = """
SELECT optimization_name, count(*) AS total_steps,
       count(*) FILTER (status = 'completed') AS completed_steps, count(*) FILTER (status = 'failed') AS failed_steps,
       avg(execution_time_ms) AS avg_execution_time, sum(records_affected)::BIGINT AS total_records_affected,
       round(100.0 * count(*) FILTER (status = 'completed') / count(*), 1) AS progress_percent
FROM log GROUP BY optimization_name
"""


def step_progress(log: DataFrame) -> DataFrame:
    """Per optimisation job: steps, completed and failed steps, mean time, records, percent complete."""
    return (log.groupBy("optimization_name")
            .agg(F.count("*").alias("total_steps"),
                 F.count_if(F.col("status") == "completed").alias("completed_steps"),
                 F.count_if(F.col("status") == "failed").alias("failed_steps"),
                 F.avg("execution_time_ms").alias("avg_execution_time"),
                 F.sum("records_affected").alias("total_records_affected"))
            .withColumn("progress_percent", percent(F.col("completed_steps"), F.col("total_steps"), 1)))
