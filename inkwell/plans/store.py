"""Jobs that load, partition, check and extract the relational store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.operators import quality, timings
from inkwell.plans.warehouse import stage, table
from inkwell.session import table_path
from inkwell.sources import partitions, tag_colors
from inkwell.sources.tables import load_tables, read_table

CORE_TABLES = ("articles", "categories", "sources", "authors")


def load_news_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the four core tables with declared schemas, applies the store defaults, writes them typed."""
    m = load_tables(spark, data_dir)
    written = {name: table(spark, data_dir, f"store_{name}").write_and_read(getattr(m, name)) for name in CORE_TABLES}
    return written["articles"]


def write_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes loaded articles into one partition per publish month; reports each stored month.

    A store has one such folder: months that are in the input are replaced, all others stay.
    """
    path = table(spark, data_dir, "articles_by_month").root
    partitions.write_month_partitions(load_tables(spark, data_dir).articles, path)
    return partitions.month_summary(partitions.read_month_partitions(spark, path))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts rule violations and writes the violating rows to a quarantine table."""
    m = load_tables(spark, data_dir)
    found = table(spark, data_dir, "quarantine_constraints").write_and_read(
        quality.violations(m, read_table(spark, data_dir, "articles")))
    return quality.violation_counts(found, spark)


_MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampType())])


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts articles changed since the default mark and stores the new mark for the next poll."""
    result = stage(spark, partitions.incremental_extract(load_tables(spark, data_dir).articles), "extract")
    marks = table(spark, data_dir, "extract_marks")
    new_mark = result.agg(F.max("next_mark").alias("mark"))
    if result.limit(1).count():
        marks.write(new_mark)
    return result


def stored_mark(spark: SparkSession, data_dir: str, marks: str = "extract_marks"):
    """The mark stored by the last extract, or None."""
    current = table(spark, data_dir, marks).read(_MARK_SCHEMA)
    return None if current is None else current.first()["mark"]


def merge_tag_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags after taking over the colours of the landed colour file."""
    colors = spark.read.parquet(table_path(data_dir, "tag_colors"))
    return tag_colors.merge_tag_colors(read_table(spark, data_dir, "tags"), colors)


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.compare_to_baseline(spark.read.parquet(table_path(data_dir, "runs")))


def pivot_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.pivot_speedup(spark.read.parquet(table_path(data_dir, "runs")))


def step_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return timings.step_progress(spark.read.parquet(table_path(data_dir, "log")))
