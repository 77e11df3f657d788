"""Decoding, validation and enrichment of raw event-log messages.

Every function here is a column transformation that works the same on a
batch DataFrame and on a streaming one, so each streaming job has a batch
twin to test it against. Messages are identified by (topic, partition,
offset); bytes landed twice are one message. JSON is parsed once into a
``VARIANT`` (``try_parse_json``: bad bytes give null instead of failing the
task) and types are checked on ``schema_of_variant``, so a string "12" is
never taken for the integer 12.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.session import ensure_utc
from inkwell.sources.tables import EVENT_LOG_SCHEMA, SCHEMAS

# The five event types of the declared event schema.
EVENT_TYPES = ("ArticlePublished", "ArticleViewed", "ArticleLiked", "ArticleShared", "ArticleDeleted")

# Input topics.
VIEWS_TOPIC = "news.views.events"
REACTIONS_TOPIC = "news.reactions.events"
ARTICLES_TOPIC = "news.articles.events"

# Category labels of the enrichment step, by category id.
CATEGORY_LABELS = {1: "politics", 2: "sports", 3: "technology", 4: "entertainment", 5: "business",
                   6: "health", 7: "science"}

# Landed files in one micro-batch, unless a job asks for another number.
FILES_PER_BATCH = 64

MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed event log as a batch DataFrame."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS["event_log"]).parquet(f"{data_dir}/event_log.parquet")


def stream_event_log(spark: SparkSession, source: str, files_per_batch: int | None = None,
                     fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The event log as a stream from its earliest row.

    ``source`` is a folder (or glob) of landed Parquet files; with
    ``fmt='kafka'`` it is the comma-separated topic list and ``options``
    carry the broker settings, the value and key arriving as bytes.
    """
    ensure_utc(spark)
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").options(**(options or {}))
               .option("subscribe", source).option("startingOffsets", "earliest").load())
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"), F.col("timestamp").alias("kafka_ts"))
    reader = spark.readStream.schema(EVENT_LOG_SCHEMA)
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH).parquet(source)


def table_glob(data_dir: str, name: str = "event_log") -> str:
    """A glob naming exactly one stored table file (file stream sources list folders or globs)."""
    return f"{data_dir}/{name}.parque[t]"


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    On a stream the keys seen stay in the state store without a watermark:
    files can land in any order, and a watermark would drop what lands late.
    """
    return raw.dropDuplicates(MESSAGE_KEY)


def with_parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("_v", F.try_parse_json("msg_value"))


def _kind(path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.col("_v"), path, "variant"))


def is_object(path: str = "$") -> Column:
    return F.coalesce(_kind(path).startswith("OBJECT"), F.lit(False))


def is_int(path: str) -> Column:
    """Written as a JSON integer. Only integers too long for 64 bits are kept as decimals; a short decimal was a number like 12.0."""
    return F.coalesce(_kind(path).rlike(f"^({'|'.join(_INT_KINDS)}|DECIMAL\\((19|[23][0-9]),0\\))$"), F.lit(False))


def is_string(path: str) -> Column:
    return F.coalesce(_kind(path) == "STRING", F.lit(False))


def is_absent(path: str) -> Column:
    """Missing, or JSON null."""
    return F.coalesce(_kind(path) == "VOID", F.lit(True))


def int_at(path: str, dtype: str = "bigint") -> Column:
    return F.when(is_int(path), F.try_variant_get(F.col("_v"), path, dtype))


def string_at(path: str) -> Column:
    return F.when(is_string(path), F.try_variant_get(F.col("_v"), path, "string"))


def decode_error() -> Column:
    """Why a message cannot be decoded, or null when it can."""
    event_type = string_at("$.eventType")
    return (F.when(~is_object("$"), F.lit("malformed"))
            .when(~F.coalesce(event_type.isin(*EVENT_TYPES), F.lit(False)), F.lit("unknown_type"))
            .when(~is_int("$.timestamp"), F.lit("bad_timestamp")))


def classify(raw: DataFrame) -> DataFrame:
    """Distinct messages with their parsed body ``_v`` and ``_error`` (null when decodable)."""
    return with_parsed(raw).withColumn("_error", decode_error())


def decoded_columns() -> list[Column]:
    return [
        "topic", "kafka_partition", "kafka_offset", "msg_key",
        string_at("$.eventId").alias("event_id"),
        string_at("$.eventType").alias("event_type"),
        string_at("$.entityId").alias("entity_id"),
        F.timestamp_millis(int_at("$.timestamp")).alias("event_time"),
        int_at("$.payload.articleId").alias("article_id"),
        int_at("$.payload.categoryId", "int").alias("category_id"),
        string_at("$.metadata.userId").alias("user_id"),
        int_at("$.payload.viewsCount", "int").alias("views_count"),
        int_at("$.payload.likesCount", "int").alias("likes_count"),
    ]


def decode(classified: DataFrame) -> DataFrame:
    """Typed event rows of the decodable messages."""
    return classified.where(F.col("_error").isNull()).select(*decoded_columns())


def dead_letters(classified: DataFrame) -> DataFrame:
    """The undecodable messages with their origin and error."""
    return classified.where(F.col("_error").isNotNull()).select(
        F.col("topic").alias("original_topic"), "kafka_partition", "kafka_offset",
        F.col("msg_key").alias("original_key"), F.col("msg_value").alias("message"),
        F.col("_error").alias("error"), F.col("kafka_ts").alias("failed_at"))


# --------------------------------------------------------------------------
# validation against the declared event schema
_REQUIRED = (
    ("eventId", "string"), ("entityId", "string"), ("source", "string"), ("eventType", "type"),
    ("timestamp", "int"), ("payload", "object"), ("payload.articleId", "int"), ("payload.categoryId", "int"),
    ("payload.sourceId", "int"), ("payload.authorId", "int"), ("payload.title", "string"),
    ("payload.categoryName", "string"), ("payload.sourceName", "string"), ("payload.publishDate", "string"),
    ("metadata", "object"), ("metadata.correlationId", "string"),
)
_OPTIONAL = (
    ("version", "string"), ("payload.viewsCount", "int"), ("payload.likesCount", "int"),
    ("metadata.environment", "string"), ("metadata.userId", "string"), ("metadata.ipAddress", "string"),
    ("metadata.userAgent", "string"),
)


def _type_ok(path: str, kind: str) -> Column:
    if kind == "string":
        return is_string(path)
    if kind == "int":
        return is_int(path)
    if kind == "object":
        return is_object(path)
    return F.coalesce(string_at(path).isin(*EVENT_TYPES), F.lit(False))


def violations() -> Column:
    """Sorted dotted paths of the rules a message breaks; ['msg_value'] for a non-object."""
    checks = [F.when(~_type_ok(f"$.{p}", k), F.lit(p)) for p, k in _REQUIRED]
    checks += [F.when(~is_absent(f"$.{p}") & ~_type_ok(f"$.{p}", k), F.lit(p)) for p, k in _OPTIONAL]
    broken = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return F.when(~is_object("$"), F.array(F.lit("msg_value"))).otherwise(broken)


def validate(messages: DataFrame) -> DataFrame:
    """One row per message: valid, violations, and the optional fields with defaults applied."""
    p = with_parsed(messages).withColumn("violations", violations())

    def defaulted(path: str, value: Column, default) -> Column:
        return F.when(is_absent(path), F.lit(default)).otherwise(value)

    return p.select(
        *MESSAGE_KEY, (F.size("violations") == 0).alias("valid"), "violations",
        defaulted("$.version", string_at("$.version"), "1.0").alias("version"),
        defaulted("$.payload.viewsCount", int_at("$.payload.viewsCount"), 0).cast("bigint").alias("views_count"),
        defaulted("$.payload.likesCount", int_at("$.payload.likesCount"), 0).cast("bigint").alias("likes_count"),
        defaulted("$.metadata.environment", string_at("$.metadata.environment"), "production")
        .alias("environment"))


# --------------------------------------------------------------------------
# enrichment and keys
def category_label(category_id: Column) -> Column:
    mapping = F.create_map(*[x for k, v in CATEGORY_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, category_id), F.lit("unknown"))


def article_key() -> Column:
    """``entityId``, or 'unknown' when missing or null."""
    return F.coalesce(F.when(~is_absent("$.entityId"), F.try_variant_get(F.col("_v"), "$.entityId", "string")),
                      F.lit("unknown"))


def topic_objects(messages: DataFrame, topic: str) -> DataFrame:
    """Parsed messages of one topic whose body is a JSON object."""
    return with_parsed(messages.where(F.col("topic") == topic)).where(is_object("$"))


def enrich(view_objects: DataFrame, with_message: bool = False) -> DataFrame:
    """Category label, engagement score and output key of each view message; on request also the ``message`` to publish."""
    views = F.coalesce(F.try_variant_get(F.col("_v"), "$.payload.viewsCount", "bigint"), F.lit(0))
    likes = F.coalesce(F.try_variant_get(F.col("_v"), "$.payload.likesCount", "bigint"), F.lit(0))
    ratio = F.least(likes.cast("decimal(20,0)") / F.greatest(views, F.lit(1)).cast("decimal(20,0)"), F.lit(1))
    score = F.bround(ratio, 4).cast("double")
    return view_objects.select(
        "kafka_offset", "kafka_partition", article_key().alias("article_key"),
        category_label(int_at("$.payload.categoryId", "int")).alias("category_label"),
        score.alias("engagement_score"), F.lit(True).alias("enriched"),
        F.current_timestamp().alias("processed_at"), *([enriched_message(score).alias("message")] if with_message else []))


def enriched_message(score: Column) -> Column:
    """The original JSON object of a view message with its enrichment added, as text."""
    added = {"enriched": F.lit(True), "categoryLabel": category_label(int_at("$.payload.categoryId", "int")),
             "engagementScore": score, "processedAt": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")}
    original = F.map_filter(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"), lambda name, _: ~name.isin(*added))
    return F.to_json(F.map_concat(original, F.create_map(*[
        x for name, value in added.items() for x in (F.lit(name), value.cast("variant"))])))


def view_times(view_objects: DataFrame, keep_kafka_key: bool = False) -> DataFrame:
    """View messages with an integer timestamp: event time and category id (0 when missing)."""
    timed = view_objects.where(is_int("$.timestamp"))
    return timed.select(
        *(["topic"] if keep_kafka_key else []), "kafka_partition", "kafka_offset",
        F.coalesce(int_at("$.payload.categoryId", "int"), F.lit(0)).alias("category_id"),
        F.timestamp_millis(int_at("$.timestamp")).alias("event_time"))
