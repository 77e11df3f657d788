"""Month-partitioned article storage and incremental extracts.

Articles are written with ``partitionBy("publish_month")`` (``yyyy-MM`` of the
UTC publish date) and dynamic partition overwrite: a month is created the
first time a row needs it, and rewriting replaces only the months present in
the input. Readers that add a ``publish_month`` predicate read only those
folders (partition pruning).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions.periods import as_instant

MONTH = "publish_month"


def with_month(articles: DataFrame) -> DataFrame:
    return articles.withColumn(MONTH, F.date_format("publish_date", "yyyy-MM"))


def write_month_partitions(articles: DataFrame, path: str) -> None:
    """Write (or rewrite) the months present in ``articles`` under ``path``.

    Rows are dealt by date ranges, so a large month is written by several tasks and each month has few files.
    """
    (with_month(articles).repartitionByRange(MONTH, "publish_date", "id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path))


def read_month_partitions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def month_summary(partitioned: DataFrame) -> DataFrame:
    """Rows and publish-date range per stored month."""
    return partitioned.groupBy(MONTH).agg(
        F.count("*").alias("rows"), F.min("publish_date").alias("min_publish_date"),
        F.max("publish_date").alias("max_publish_date"))


def incremental_extract(articles: DataFrame, mark=datetime(2024, 12, 1)) -> DataFrame:
    """Rows changed strictly after ``mark``, each carrying the new mark (their greatest ``updated_at``).

    The filter is a literal range on ``updated_at``, pushed to the scan. With
    no rows the result is empty and the caller keeps its mark.
    """
    changed = articles.where(F.col("updated_at") > F.lit(as_instant(mark))).select(
        "id", "title", "views_count", "likes_count", "updated_at")
    next_mark = changed.select(F.max("updated_at")).scalar()
    return changed.withColumn("next_mark", next_mark)


# Reference queries for the month summary and the extract with its default mark.
WRITE_MONTH_PARTITIONS_SQL = """SELECT strftime(publish_date, '%Y-%m') AS publish_month, count(*) AS rows,
       min(publish_date) AS min_publish_date, max(publish_date) AS max_publish_date
FROM articles GROUP BY 1"""

INCREMENTAL_EXTRACT_SQL = """WITH c AS (
  SELECT id, title, coalesce(views_count, 0) AS views_count, coalesce(likes_count, 0) AS likes_count, updated_at
  FROM articles WHERE updated_at > TIMESTAMPTZ '2024-12-01 00:00:00+00')
SELECT *, (SELECT max(updated_at) FROM c) AS next_mark FROM c"""
