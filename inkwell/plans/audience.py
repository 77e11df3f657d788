"""Jobs over the landed event log that describe its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.operators import audience
from inkwell.sources.tables import load_tables
from inkwell.streaming import events as ev


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decode(ev.classify(ev.distinct_messages(ev.read_event_log(spark, data_dir))))


def author_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_tables(spark, data_dir)
    return audience.author_daily_audience(_events(spark, data_dir), m.articles, m.authors)


def reader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.reader_sessions(_events(spark, data_dir))


def next_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers open next, for read-next lists."""
    return audience.next_articles(_events(spark, data_dir))


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readers come back, by the week in which they first came."""
    return audience.reader_retention(_events(spark, data_dir))
