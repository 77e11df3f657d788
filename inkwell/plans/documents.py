"""Jobs over the document collection: reports, marts, search and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import dedup, documents, marts, search
from inkwell.plans.warehouse import built_once, rebuild, stage, table
from inkwell.sources.store import merge_mart
from inkwell.sources.tables import load_documents, read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir)


# reports --------------------------------------------------------------------
def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.category_engagement(_docs(spark, data_dir))


def category_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.category_tag_stats(_docs(spark, data_dir))


def monthly_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.monthly_category_trends(_docs(spark, data_dir))


def source_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.source_category_stats(_docs(spark, data_dir))


def facet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.facet_report(_docs(spark, data_dir))


def views_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.views_histogram(_docs(spark, data_dir))


def embedded_comment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.embedded_comment_stats(_docs(spark, data_dir))


def doc_tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.doc_tag_popularity(_docs(spark, data_dir))


def filter_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_published(_docs(spark, data_dir))


def filter_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_membership(_docs(spark, data_dir))


def filter_discussed(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_discussed(_docs(spark, data_dir))


def filter_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_by_tag(_docs(spark, data_dir))


def filter_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_by_author(_docs(spark, data_dir))


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_recent(_docs(spark, data_dir))


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.project_nested(_docs(spark, data_dir))


def project_first_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.project_first_comment(_docs(spark, data_dir))


def author_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.author_lookup(_docs(spark, data_dir))


def comment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.comment_engagement(_docs(spark, data_dir), read_table(spark, data_dir, "doc_comments"))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.top_authors(_docs(spark, data_dir))


def author_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.author_profile_report(_docs(spark, data_dir))


# collections written back ---------------------------------------------------
def _replace(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace the stored table ``name`` with ``rows`` (written once) and read it back."""
    return table(spark, data_dir, name).write_and_read(rows)

def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the authors statistics collection."""
    return _replace(spark, data_dir, "authors_stats", documents.author_profiles(_docs(spark, data_dir)))


def category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the categories collection."""
    return _replace(spark, data_dir, "categories_collection", documents.category_profiles(_docs(spark, data_dir)))


def link_author_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``newsIds`` onto the authors statistics collection.

    An author's statistics are by name; they get the ids of all documents under
    the author's emails.
    """
    docs = _docs(spark, data_dir)
    linked = stage(spark, documents.link_author_articles(docs), "link_author_articles")
    _replace(spark, data_dir, "authors_stats", documents.profiles_with_news(docs, linked))
    return linked


def _write_docs_version(spark: SparkSession, data_dir: str, edit: str, edited: DataFrame) -> DataFrame:
    """Write ``edited`` once as the next collection version after ``edit`` and read that version back."""
    return table(spark, data_dir, f"article_docs_{edit}").write_and_read(edited)


def link_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``commentIds`` back onto each document as a new collection version."""
    docs = _docs(spark, data_dir)
    result = stage(spark, documents.link_comment_ids(docs, read_table(spark, data_dir, "doc_comments")),
                   "link_comment_ids")
    edited = docs.join(result, "id", "left").withColumn("commentIds", F.col("comment_ids")).drop("comment_ids")
    _write_docs_version(spark, data_dir, "comment_ids", edited)
    return result


def backfill_comment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes comment count and engagement rate into each document's metrics."""
    edited = documents.backfill_comment_metrics(_docs(spark, data_dir))
    return _write_docs_version(spark, data_dir, "comment_metrics", edited).select(
        "id", F.col("metrics.comments_count").alias("comments_count"),
        F.col("metrics.engagementRate").alias("engagement_rate"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``titleHash`` and ``hash`` onto each document."""
    edited = dedup.fingerprint_documents(_docs(spark, data_dir))
    return _write_docs_version(spark, data_dir, "fingerprints", edited).select(
        "id", F.col("titleHash").alias("title_hash"), F.col("hash").alias("content_hash"))


# marts ------------------------------------------------------------------------
def author_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the result into the daily authors mart on its grouping key."""
    result = stage(spark, marts.author_daily_mart(_docs(spark, data_dir)), "author_daily_mart")
    merge_mart(table(spark, data_dir, "authors_daily_stats"), result, marts.AUTHOR_DAILY_KEYS)
    return result


def author_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the result into the author scores mart on email and name."""
    result = stage(spark, marts.author_scores(_docs(spark, data_dir)), "author_scores")
    merge_mart(table(spark, data_dir, "author_scores"), result, marts.AUTHOR_SCORE_KEYS)
    return result


def author_category_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace(spark, data_dir, "author_category_daily", marts.author_category_daily_mart(_docs(spark, data_dir)))


def author_category_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace(spark, data_dir, "author_category", marts.author_category_mart(_docs(spark, data_dir)))


def daily_stats_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replace(spark, data_dir, "daily_stats", marts.daily_stats_mart(_docs(spark, data_dir)))


def read_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the daily stats mart, then reads it with the default filters."""
    return marts.read_daily_stats(daily_stats_mart(spark, data_dir))


# search and dedup -------------------------------------------------------------
def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(Re)builds and writes the postings table."""
    return rebuild(spark, data_dir, "postings", ("article_docs",), lambda: search.by_term(search.build_postings(_docs(spark, data_dir))))


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings table, built again only after the collection has changed: searches read the index, not every text."""
    return built_once(spark, data_dir, "postings", ("article_docs",), lambda: search.by_term(search.build_postings(_docs(spark, data_dir))))


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.text_search(_docs(spark, data_dir), postings=_postings(spark, data_dir))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.phrase_search(_docs(spark, data_dir))


def search_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_excluding(_docs(spark, data_dir), postings=_postings(spark, data_dir))


def search_in_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_in_tags(_docs(spark, data_dir), postings=_postings(spark, data_dir))


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_page(_docs(spark, data_dir), postings=_postings(spark, data_dir))


def search_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_by_category(_docs(spark, data_dir), postings=_postings(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_groups(_docs(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the deduplicated collection."""
    kept = _write_docs_version(spark, data_dir, "deduplicated", dedup.deduplicate(_docs(spark, data_dir)))
    return kept.select("id", "title")


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_candidates(_docs(spark, data_dir))


def duplication_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplication_rate(_docs(spark, data_dir))
