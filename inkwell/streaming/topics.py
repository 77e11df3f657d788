"""Keyed JSON messages on output topics, for other systems to read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.streaming.sinks import BatchFolderSink

ENRICHED_VIEWS = "news.enriched.views"
ARTICLE_VIEWS = "news.stats.article-views"
TRAILING_VIEWS = "news.stats.category-trailing"

_MESSAGES = "topic string, key string, value string"


def messages(rows: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Rows as messages (topic, key, value)."""
    return rows.select(F.lit(topic).alias("topic"), key.cast("string").alias("key"), value.alias("value"))


class TopicWriter:
    """Writes the messages of micro-batches to Kafka, or to files where no servers are given.

    In files, a batch that runs again replaces its earlier messages, so each is
    there once. Kafka keeps both, as it does for any producer that retries;
    readers who need each message once can go by their content. ``read`` gives
    back the messages in files, with the batch of each.
    """

    def __init__(self, spark: SparkSession, root: str, servers: str | None = None, options: dict[str, str] | None = None):
        self.files = BatchFolderSink(spark, root, _MESSAGES)
        self.servers, self.options = servers, options or {}

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.servers:
            batch.write.format("kafka").option("kafka.bootstrap.servers", self.servers).options(**self.options).save()
        else:
            self.files.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self.files.read()
