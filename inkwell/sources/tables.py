"""Typed loads of the relational store and the document collection.

Every relational report reads articles in the *loaded* form: null
``views_count``, ``likes_count`` and ``shares_count`` become 0 and a null
``is_active`` becomes true, the store's column defaults. Nothing else is
touched: dangling or null foreign keys, null content and padded titles stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.session import ensure_utc, table_path

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SOURCES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("website_url", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("reliability", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
])

AUTHORS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("bio", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

ARTICLES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("publish_date", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("views_count", T.IntegerType()),
    T.StructField("likes_count", T.IntegerType()),
    T.StructField("shares_count", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ARTICLE_TAGS_SCHEMA = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
])

COMMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("news_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("is_approved", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

DOC_COMMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("article_title", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("user_location", T.StringType()),
])

DOC_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("document", T.StringType()),
    T.StructField("views_inc", T.LongType()),
    T.StructField("likes_inc", T.LongType()),
])

SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("body", T.StringType()),
])

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
])

_COMMENT = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("is_approved", T.BooleanType()),
])

# The canonical nested article document.
ARTICLE_DOCS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("titleHash", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("excerpt", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("country", T.StringType()),
    ])),
    T.StructField("author", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("email", T.StringType()),
    ])),
    T.StructField("metrics", T.StructType([
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("shares", T.LongType()),
        T.StructField("comments_count", T.LongType()),
        T.StructField("reading_time", T.IntegerType()),
        T.StructField("engagementRate", T.DoubleType()),
    ])),
    T.StructField("metadata", T.StructType([
        T.StructField("publishDate", T.TimestampType()),
        T.StructField("isActive", T.BooleanType()),
        T.StructField("isBreaking", T.BooleanType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("language", T.StringType()),
        T.StructField("wordCount", T.IntegerType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("readingLevel", T.StringType()),
    ])),
    T.StructField("seo", T.StructType([
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("slug", T.StringType()),
    ])),
    T.StructField("media", T.StructType([
        T.StructField("featured_image", T.StringType()),
        T.StructField("gallery", T.ArrayType(T.StringType())),
    ])),
    T.StructField("comments", T.ArrayType(_COMMENT)),
    T.StructField("commentIds", T.ArrayType(T.StringType())),
    T.StructField("ratings", T.StructType([
        T.StructField("average", T.DoubleType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("breakdown", T.MapType(T.StringType(), T.IntegerType())),
    ])),
    T.StructField("status", T.StructType([
        T.StructField("is_published", T.BooleanType()),
        T.StructField("is_approved", T.BooleanType()),
        T.StructField("is_archived", T.BooleanType()),
    ])),
    T.StructField("updatedAt", T.TimestampType()),
])

SCHEMAS = {
    "categories": CATEGORIES_SCHEMA,
    "sources": SOURCES_SCHEMA,
    "tags": TAGS_SCHEMA,
    "authors": AUTHORS_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "article_tags": ARTICLE_TAGS_SCHEMA,
    "comments": COMMENTS_SCHEMA,
    "article_docs": ARTICLE_DOCS_SCHEMA,
    "doc_comments": DOC_COMMENTS_SCHEMA,
    "doc_changes": DOC_CHANGES_SCHEMA,
    "article_submissions": SUBMISSIONS_SCHEMA,
    "event_log": EVENT_LOG_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (and a UTC session clock)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def apply_article_defaults(articles: DataFrame) -> DataFrame:
    """The store's column defaults: counters 0, ``is_active`` true."""
    return articles.withColumns({
        "views_count": F.coalesce("views_count", F.lit(0)),
        "likes_count": F.coalesce("likes_count", F.lit(0)),
        "shares_count": F.coalesce("shares_count", F.lit(0)),
        "is_active": F.coalesce("is_active", F.lit(True)),
    })


@dataclass(frozen=True)
class NewsModel:
    """The relational store, articles in loaded form."""

    articles: DataFrame
    categories: DataFrame
    sources: DataFrame
    authors: DataFrame
    tags: DataFrame
    article_tags: DataFrame
    comments: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> NewsModel:
    """Typed, lazily planned load of the relational store from ``data_dir``."""
    return NewsModel(
        articles=apply_article_defaults(read_table(spark, data_dir, "articles")),
        categories=read_table(spark, data_dir, "categories"),
        sources=read_table(spark, data_dir, "sources"),
        authors=read_table(spark, data_dir, "authors"),
        tags=read_table(spark, data_dir, "tags"),
        article_tags=read_table(spark, data_dir, "article_tags"),
        comments=read_table(spark, data_dir, "comments"),
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested article document collection."""
    return read_table(spark, data_dir, "article_docs")


# Reference query: the loaded articles table.
LOAD_NEWS_TABLES_SQL = """SELECT id, title, content, category_id, source_id, author_id, publish_date, url,
       coalesce(views_count, 0) AS views_count, coalesce(likes_count, 0) AS likes_count,
       coalesce(shares_count, 0) AS shares_count, coalesce(is_active, true) AS is_active,
       created_at, updated_at
FROM articles"""
