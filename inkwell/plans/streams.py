"""Structured Streaming jobs over the event log.

Each job reads the log as a stream from its earliest row (a file source over
the landed table here; ``stream_event_log(fmt='kafka')`` in production),
keeps its offsets and state in a checkpoint under the shared folder, and
writes through replay-safe ``foreachBatch`` sinks. The ``(spark, data_dir)``
functions run the stream to the end of the available input
(``availableNow``) and return what the sinks hold. The same transformations
run on batch DataFrames (``inkwell.streaming.events``), which the tests use
to check the streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.ranking import top_k
from inkwell.plans.warehouse import store_tag, table
from inkwell.session import shared_dir
from inkwell.sources.store import is_missing
from inkwell.sources.tables import EVENT_LOG_SCHEMA
from inkwell.streaming import events as ev
from inkwell.streaming import topics
from inkwell.streaming.sinks import BatchFolderSink, KeyedCounterTable, KeyedLatestTable
from inkwell.streaming.trailing import STREAM_OUTPUT, trailing_counts, trailing_counts_stream

WATERMARK = "2 minutes"
#: Landed (compressed) bytes of a micro-batch for each state partition; as plain rows they are about ten times as many.
PARTITION_BYTES = 8 << 20
#: Messages of a micro-batch for each state partition: those that are much alike take hardly any landed bytes.
PARTITION_ROWS = 1 << 17
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """The fixed folder of a store's stream job: its checkpoint and sinks.

    The next run of the job goes on where the last one ended, so it reads only
    what has landed since and every message counts once.
    """
    return f"{shared_dir(spark)}/inkwell/streams/{store_tag(data_dir)}/{job}"


def state_partitions(spark: SparkSession, source: str, files_per_batch: int | None = None) -> int:
    """How many partitions a new stream over ``source`` needs: one per core, and more where its micro-batches are large.

    A micro-batch passes through them whole, so their number bounds what one task reads.
    """
    landed = spark.read.schema(EVENT_LOG_SCHEMA)
    try:
        files = landed.parquet(source).groupBy("_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("messages"))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.sparkContext.defaultParallelism  # nothing has landed yet
    share = F.greatest(F.col("file_size") / PARTITION_BYTES, F.col("messages") / PARTITION_ROWS)
    largest = files.select(share.alias("share")).orderBy(F.desc("share")).limit(files_per_batch or ev.FILES_PER_BATCH)
    return max(spark.sparkContext.defaultParallelism, largest.agg(F.ceil(F.sum("share"))).first()[0] or 0)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, partitions: int,
               output_mode: str = "append") -> None:
    """Run ``stream`` through ``handler`` until the available input is consumed.

    Each micro-batch is cached once, so a handler that writes several sinks
    does not recompute the batch's stateful plan, and empty batches (the ones
    Spark runs only to advance the watermark) write nothing. A new checkpoint
    gets ``partitions`` state-store partitions (see ``state_partitions``); a
    restart keeps the number its checkpoint recorded.
    """
    spark = stream.sparkSession
    # Keys of all messages seen outgrow executor memory; this store keeps them on disk.
    provider = "spark.sql.streaming.stateStore.providerClass"
    previous_provider = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    previous = spark.conf.get("spark.sql.shuffle.partitions")

    def guarded(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            if not rows.isEmpty():
                handler(rows, batch_id)
        finally:
            rows.unpersist()

    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(guarded)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set(provider, previous_provider)


def _source(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return ev.distinct_messages(ev.stream_event_log(spark, source, files_per_batch))


# decode + dead letters ---------------------------------------------------------
def decode_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> tuple:
    """Decode the log into ``out/events`` and divert bad messages to ``out/dead_letters``."""
    stream = ev.classify(_source(spark, source, files_per_batch))
    decoded = BatchFolderSink(spark, f"{out}/events", ev.decode(stream).schema)
    dead = BatchFolderSink(spark, f"{out}/dead_letters", ev.dead_letters(stream).schema)

    def handle(classified: DataFrame, batch_id: int) -> None:
        decoded.write(ev.decode(classified), batch_id)
        dead.write(ev.dead_letters(classified), batch_id)

    run_stream(stream, handle, f"{out}/checkpoint", state_partitions(spark, source, files_per_batch))
    return decoded, dead


def _decoded(spark: SparkSession, data_dir: str):
    return decode_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "decode_events"))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded, _ = _decoded(spark, data_dir)
    return decoded.read().drop("batch")


def dead_letter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dead = _decoded(spark, data_dir)
    return dead.read().drop("batch")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema check of every distinct message (a batch report over the landed log)."""
    return ev.validate(ev.distinct_messages(ev.read_event_log(spark, data_dir)))


# enrichment ------------------------------------------------------------------------
def enrich_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> BatchFolderSink:
    """Enrich view messages into ``out/enriched`` and publish them keyed by article to ``out/topic``."""
    views = ev.enrich(ev.topic_objects(_source(spark, source, files_per_batch), ev.VIEWS_TOPIC), with_message=True)
    enriched = BatchFolderSink(spark, f"{out}/enriched", views.drop("message").schema)
    topic = topics.TopicWriter(spark, f"{out}/topic")

    def handle(rows: DataFrame, batch_id: int) -> None:
        enriched.write(rows.drop("message"), batch_id)
        topic.write(topics.messages(rows, topics.ENRICHED_VIEWS, F.col("article_key"), F.col("message")), batch_id)

    run_stream(views, handle, f"{out}/checkpoint", state_partitions(spark, source, files_per_batch))
    return enriched


def enrich_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "enrich_view_events")).read() \
        .drop("batch")


def publish_totals(writer: topics.TopicWriter) -> Callable[[DataFrame, int], None]:
    """A handler that publishes each changed view total as a message keyed by its article."""
    def handle(totals: DataFrame, batch_id: int) -> None:
        value = F.to_json(F.struct(F.col("article_key").alias("articleId"), F.col("total_views").alias("totalViews"), "updatedAt"))
        writer.write(topics.messages(totals, topics.ARTICLE_VIEWS, F.col("article_key"), value), batch_id)
    return handle


def publish_view_topics(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                        source: str | None = None) -> DataFrame:
    """Publishes enriched views and running article totals; reports per key what the two topics hold."""
    out, source = job_folder(spark, data_dir, "publish_view_topics"), source or ev.table_glob(data_dir)
    enrich_stream(spark, source, f"{out}/views", files_per_batch)
    totals = topics.TopicWriter(spark, f"{out}/totals/topic")
    running_count_stream(spark, source, f"{out}/totals", ev.VIEWS_TOPIC, "total_views", files_per_batch, publish_totals(totals))
    sent = topics.TopicWriter(spark, f"{out}/views/topic").read().groupBy("key").agg(F.count("*").alias("enriched_messages"))
    last = totals.read().groupBy("key").agg(F.max_by("value", "batch").alias("last_message"))
    return sent.join(last, "key", "full").select(
        F.col("key").alias("article_key"), F.coalesce("enriched_messages", F.lit(0)).alias("enriched_messages"),
        F.get_json_object("last_message", "$.totalViews").cast("bigint").alias("last_total"), "last_message")


# running counts ------------------------------------------------------------------
def running_count_stream(spark: SparkSession, source: str, out: str, topic: str, total: str,
                         files_per_batch: int | None = None,
                         also: Callable[[DataFrame, int], None] | None = None) -> BatchFolderSink:
    """Running message count per article key of ``topic``; each batch emits the changed totals.

    The counts live in the checkpointed state store (update mode), so a
    restart continues from the committed totals. ``also`` receives each
    batch's emitted totals too (an upsert sink, say).
    """
    counts = (ev.topic_objects(_source(spark, source, files_per_batch), topic)
              .select(ev.article_key().alias("article_key"))
              .groupBy("article_key").agg(F.count("*").alias(total)))
    emitted = BatchFolderSink(spark, f"{out}/totals", counts.withColumns(
        {"updatedAt": F.current_timestamp(), "emitted_batch": F.lit(0)}).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        emitted.write(batch.withColumns({"updatedAt": F.current_timestamp(), "emitted_batch": F.lit(batch_id)}),
                      batch_id)
        if also is not None:
            also(emitted.read().where(F.col("batch") == batch_id).drop("batch"), batch_id)

    run_stream(counts, handle, f"{out}/checkpoint", state_partitions(spark, source, files_per_batch),
               output_mode="update")
    return emitted


def final_totals(emitted: DataFrame, total: str) -> DataFrame:
    """The last emitted total of each key."""
    return emitted.groupBy("article_key").agg(F.max_by(total, "emitted_batch").alias(total))


def _view_totals(spark: SparkSession, data_dir: str):
    """The view-count stream with its upsert sink: (emitted totals, stats table)."""
    def run(out: str):
        stats = KeyedLatestTable(spark, f"{out}/article_stats", ["article_id"],
                                 "article_id bigint, view_count bigint, updated_at timestamp")
        quarantine = BatchFolderSink(spark, f"{out}/quarantine")

        def upsert(totals: DataFrame, batch_id: int) -> None:
            good, bad = upsert_totals(totals)
            stats.upsert(good, batch_id)
            quarantine.write(bad, batch_id)

        emitted = running_count_stream(spark, ev.table_glob(data_dir), out, ev.VIEWS_TOPIC, "total_views",
                                       also=upsert)
        return emitted, stats

    return run(job_folder(spark, data_dir, "view_totals"))


def running_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    emitted, _ = _view_totals(spark, data_dir)
    return final_totals(emitted.read(), "total_views")


def running_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    emitted = running_count_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "running_like_counts"),
                                   ev.REACTIONS_TOPIC, "total_likes")
    return final_totals(emitted.read(), "total_likes")


def upsert_totals(emitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renamed totals with integer keys (last value per key), and the quarantined other keys."""
    renamed = emitted.withColumnsRenamed({"totalViews": "view_count", "total_views": "view_count",
                                          "articleId": "article_id", "updatedAt": "updated_at"})
    key = F.when(F.col("article_key").rlike(r"^[+-]?[0-9]+$"), F.col("article_key").try_cast("bigint"))
    keyed = renamed.withColumn("article_id", key)
    good = (keyed.where(F.col("article_id").isNotNull()).groupBy("article_id")
            .agg(F.max_by(F.struct("view_count", "updated_at"), F.struct("emitted_batch", "updated_at")).alias("_l"))
            .select("article_id", F.col("_l.view_count").cast("bigint").alias("view_count"),
                    F.col("_l.updated_at").alias("updated_at")))
    return good, keyed.where(F.col("article_id").isNull()).drop("article_id")


def upsert_article_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts each micro-batch's view totals into a keyed stats table; non-integer keys are quarantined."""
    _, stats = _view_totals(spark, data_dir)
    return stats.read()


# windows ---------------------------------------------------------------------------
def tumbling_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                    watermark: str = WATERMARK) -> KeyedLatestTable:
    """One-minute event-time windows per category with a watermark; totals upserted per batch."""
    windows = KeyedLatestTable(spark, f"{out}/category_windows", ["category_id", "window_start"],
                               "category_id int, category_name string, window_start timestamp, "
                               "window_end timestamp, window_count bigint, window_type string")
    raw = ev.stream_event_log(spark, source, files_per_batch)
    # One watermark, on event time: copies of a message share it, so it also bounds the dedup state.
    views = (ev.view_times(ev.topic_objects(raw, ev.VIEWS_TOPIC), keep_kafka_key=True)
             .withWatermark("event_time", watermark)
             .dropDuplicates([*ev.MESSAGE_KEY, "event_time"]))
    counted = (views.groupBy(F.window("event_time", "1 minute"), "category_id")
               .agg(F.count("*").alias("window_count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        windows.upsert(batch.select(
            "category_id", ev.category_label(F.col("category_id")).alias("category_name"),
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "window_count", F.lit("tumbling-1min").alias("window_type")), batch_id)

    run_stream(counted, handle, f"{out}/checkpoint", state_partitions(spark, source, files_per_batch),
               output_mode="update")
    return windows


def tumbling_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = tumbling_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "tumbling_category_views")).read()
    return windows.select("category_id", "category_name", "window_start", "window_end", "window_count",
                          "window_type")


def trailing_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view message, the views of its category in the trailing 60 s of event time (exact)."""
    views = ev.view_times(ev.topic_objects(ev.distinct_messages(ev.read_event_log(spark, data_dir)),
                                           ev.VIEWS_TOPIC))
    return trailing_counts(views)


# counters ----------------------------------------------------------------------------
def counter_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                   leaderboard_k: int = 10, compact_every: int = 100) -> tuple[KeyedCounterTable, BatchFolderSink]:
    """Views and likes per article merged additively, once per batch; a leaderboard per batch.

    Every ``compact_every`` batches the counter deltas are folded into a snapshot.
    """
    table = KeyedCounterTable(spark, f"{out}/article_stats", ["article_id"], ["view_count", "like_count"],
                              "article_id bigint, view_count bigint, like_count bigint")
    dead = BatchFolderSink(spark, f"{out}/dead_letters")
    boards = BatchFolderSink(spark, f"{out}/leaderboard", "rank int, article_id bigint, view_count bigint")

    def handle(classified: DataFrame, batch_id: int) -> None:
        dead.write(ev.dead_letters(classified), batch_id)
        counted = (ev.decode(classified)
                   .where(F.col("article_id").isNotNull() & (F.col("article_id") != 0)
                          & F.col("event_type").isin("ArticleViewed", "ArticleLiked"))
                   .groupBy("article_id")
                   .agg(F.count_if(F.col("event_type") == "ArticleViewed").alias("view_count"),
                        F.count_if(F.col("event_type") == "ArticleLiked").alias("like_count")))
        table.add(counted, batch_id)
        if batch_id > 0 and batch_id % compact_every == 0:
            table.compact()
        boards.write(leaderboard(table.read(), leaderboard_k), batch_id)

    run_stream(ev.classify(_source(spark, source, files_per_batch)), handle, f"{out}/checkpoint",
               state_partitions(spark, source, files_per_batch))
    return table, boards


TOTALS = {"views": "ArticleViewed", "likes": "ArticleLiked", "shares": "ArticleShared", "publications": "ArticlePublished",
          "deletions": "ArticleDeleted"}


def article_totals_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> BatchFolderSink:
    """Each micro-batch's event counts by article, and the time of the last event; ``merge_totals`` puts them together."""
    counts = [F.count_if(F.col("event_type") == kind).alias(name) for name, kind in TOTALS.items()]
    sink = BatchFolderSink(spark, f"{out}/totals", f"article_id bigint, {', '.join(f'{n} bigint' for n in TOTALS)}, last_event timestamp")

    def handle(classified: DataFrame, batch_id: int) -> None:
        events = ev.decode(classified).where(F.col("article_id") != 0)
        sink.write(events.groupBy("article_id").agg(*counts, F.max("event_time").alias("last_event")), batch_id)

    run_stream(ev.classify(_source(spark, source, files_per_batch)), handle, f"{out}/checkpoint",
               state_partitions(spark, source, files_per_batch))
    return sink


def merge_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("article_id").agg(*[F.sum(n).alias(n) for n in TOTALS], F.max("last_event").alias("last_event"))


def event_article_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the event totals of all articles up to date with what has landed since the last run, and writes them."""
    parts = article_totals_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "event_article_totals"))
    return table(spark, data_dir, "event_article_totals").write_and_read(merge_totals(parts.read()))


def leaderboard(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` articles with the most views, ties to the lower id."""
    viewed = counts.where(F.col("view_count") > 0).select("article_id", "view_count")
    return top_k(viewed, [F.col("view_count").desc(), F.col("article_id").asc()], k)


def _counters(spark: SparkSession, data_dir: str):
    return counter_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "article_counters"))


def article_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = _counters(spark, data_dir)
    return table.read()


def view_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    _, boards = _counters(spark, data_dir)
    latest = boards.read()
    last = latest.agg(F.max("batch")).scalar()
    return latest.where(F.col("batch") == last).drop("batch")


# notifications ---------------------------------------------------------------------
def notifications(decoded_rows: DataFrame) -> DataFrame:
    """A notification per ArticlePublished message, title and source defaulting to 'Unknown'."""
    published = decoded_rows.where(F.col("_error").isNull()
                                   & (ev.string_at("$.eventType") == "ArticlePublished"))
    return published.select(
        "topic", "kafka_partition", "kafka_offset",
        ev.int_at("$.payload.articleId").alias("article_id"),
        F.coalesce(ev.string_at("$.payload.title"), F.lit("Unknown")).alias("title"),
        F.coalesce(ev.string_at("$.payload.sourceName"), F.lit("Unknown")).alias("source_name"),
        F.timestamp_millis(ev.int_at("$.timestamp")).alias("event_time"),
        F.current_timestamp().alias("notified_at"))


def publish_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    out, source = job_folder(spark, data_dir, "publish_notifications"), ev.table_glob(data_dir)
    stream = notifications(ev.classify(_source(spark, source)))
    sink = BatchFolderSink(spark, f"{out}/notifications", stream.schema)
    run_stream(stream, lambda batch, batch_id: sink.write(batch, batch_id), f"{out}/checkpoint",
               state_partitions(spark, source))
    return sink.read().drop("batch")


# trailing counts as they close -----------------------------------------------------
def trailing_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                    watermark: str = WATERMARK) -> BatchFolderSink:
    """The trailing counts as a stream: one result per message once the watermark passes it.

    Each result also goes to ``out/topic``, as a message keyed by its category.
    """
    sink = BatchFolderSink(spark, f"{out}/trailing", f"{STREAM_OUTPUT}, category_name string")
    writer = topics.TopicWriter(spark, f"{out}/topic")
    raw = ev.stream_event_log(spark, source, files_per_batch)
    views = (ev.view_times(ev.topic_objects(raw, ev.VIEWS_TOPIC), keep_kafka_key=True)
             .withWatermark("event_time", watermark)
             .dropDuplicates([*ev.MESSAGE_KEY, "event_time"]).drop("topic"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("category_name", ev.category_label(F.col("category_id")))
        sink.write(named, batch_id)
        value = F.to_json(F.struct(*named.columns))
        writer.write(topics.messages(named, topics.TRAILING_VIEWS, F.col("category_id"), value), batch_id)

    run_stream(trailing_counts_stream(views), handle, f"{out}/checkpoint", state_partitions(spark, source, files_per_batch))
    return sink


def trailing_category_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per view message that the watermark has passed, the views of its category in the trailing 60 s."""
    sink = trailing_stream(spark, ev.table_glob(data_dir), job_folder(spark, data_dir, "trailing_category_views"))
    return sink.read().select("kafka_partition", "kafka_offset", "category_id", "category_name", "event_time", "trailing_count")
