"""Relational articles as nested documents of the collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.functions.text import full_name, title_key
from inkwell.operators.ranking import with_dimension
from inkwell.sources.tables import NewsModel


def export_outcomes(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """(title_key, article_id, outcome): for each title, its first article and whether the collection lacks it."""
    first = articles.groupBy(title_key(F.col("title")).alias("title_key")).agg(F.min("id").alias("article_id"))
    stored = docs.select(title_key(F.col("title")).alias("title_key"), F.lit("kept").alias("outcome")).distinct()
    return first.join(stored, "title_key", "left").select(
        "title_key", "article_id", F.coalesce("outcome", F.lit("inserted")).alias("outcome"))


def article_details(m: NewsModel, wanted: DataFrame) -> DataFrame:
    """The articles in ``wanted`` (article_id) with the names of their dimensions, sorted tag names and comments.

    Tags and comments are gathered by article before they meet the articles.
    """
    of = wanted.select("article_id")
    tagged = m.article_tags.withColumnRenamed("news_id", "article_id").join(of, "article_id", "left_semi")
    tags = with_dimension(tagged, m.tags, "tag_id", {"name": "tag"}).groupBy("article_id").agg(
        F.sort_array(F.collect_set("tag")).alias("tags"))
    comments = m.comments.withColumnRenamed("news_id", "article_id").join(of, "article_id", "left_semi").groupBy("article_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("id").alias("comment_id"), "user_name", "content", "created_at", F.lit(None).cast("int").alias("likes"),
            "is_approved"))).alias("comments"))
    found = m.articles.join(of, m.articles["id"] == of["article_id"]).drop("id")
    found = with_dimension(found, m.categories, "category_id", {"name": "category"}, "left")
    found = with_dimension(found, m.sources, "source_id", {
        "name": "source_name", "website_url": "source_website", "country": "source_country"}, "left")
    found = with_dimension(found, m.authors, "author_id", {
        "first_name": "first_name", "last_name": "last_name", "email": "email"}, "left")
    return found.join(tags, "article_id", "left").join(comments, "article_id", "left").withColumns({
        "author_name": full_name(F.col("first_name"), F.col("last_name")),
        "tags": F.coalesce("tags", F.array().cast("array<string>")),
        "comment_count": F.coalesce(F.size("comments"), F.lit(0)).cast("long")})


def _shaped(field: T.StructField, path: str, values: dict[str, Column]) -> Column:
    """A field of the collection with the values given by path; everything else in it is null."""
    if path in values:
        return values[path].cast(field.dataType)
    if isinstance(field.dataType, T.StructType) and any(p.startswith(f"{path}.") for p in values):
        return F.struct(*[_shaped(f, f"{path}.{f.name}", values).alias(f.name) for f in field.dataType.fields])
    return F.lit(None).cast(field.dataType)


def article_documents(details: DataFrame, schema: T.StructType) -> DataFrame:
    """Documents with the fields of ``schema`` for articles as ``article_details`` gives them.

    An article always has the same document id: the first 24 hex digits of a
    digest of its own.
    """
    reactions = F.col("likes_count") + F.col("comment_count")
    values = {
        "id": F.substring(F.sha2(F.concat(F.lit("article "), F.col("article_id").cast("string")), 256), 1, 24),
        "titleHash": F.sha2(title_key(F.col("title")), 256), "excerpt": F.substring("content", 1, 200),
        **{name: F.col(name) for name in ("title", "content", "url", "category")},
        "source.name": F.col("source_name"), "source.website": F.col("source_website"), "source.country": F.col("source_country"),
        "author.name": F.col("author_name"), "author.firstName": F.col("first_name"), "author.lastName": F.col("last_name"),
        "author.email": F.col("email"), "metrics.views": F.col("views_count"), "metrics.likes": F.col("likes_count"),
        "metrics.shares": F.col("shares_count"), "metrics.comments_count": F.col("comment_count"),
        "metrics.engagementRate": F.round(F.try_divide(100 * reactions, F.col("views_count")), 2),
        "metadata.publishDate": F.col("publish_date"), "metadata.isActive": F.col("is_active"), "metadata.tags": F.col("tags"),
        "comments": F.coalesce("comments", F.array()), "updatedAt": F.col("updated_at")}
    return details.select(*[_shaped(f, f.name, values).alias(f.name) for f in schema])
