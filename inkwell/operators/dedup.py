"""Fingerprints and duplicate detection for the document collection.

Titles are fingerprinted with SHA-256 of the normalised title (lower-cased,
outer white space removed), which does not collide at scale. Duplicate
groups are found by aggregation on the hash; only groups that survive the
count filter (or the top-k) are collected into id lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.numeric import HALF_EVEN, percent
from inkwell.functions.sqltext import pct as pct_sql
from inkwell.functions.text import title_key
from inkwell.operators.ranking import top_k


def title_hash(title: F.Column) -> F.Column:
    """Hex SHA-256 of the normalised title; null for a null title."""
    return F.sha2(title_key(title), 256)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The documents with their title and content fingerprints (``titleHash``, ``hash``)."""
    return docs.withColumns({"titleHash": title_hash(F.col("title")),
                             "hash": F.sha2(F.concat(F.col("title"), F.col("content")), 256)})


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Title hashes held by two or more documents, with sorted ids and their titles."""
    hashed = docs.select("id", "title", title_hash(F.col("title")).alias("title_hash")) \
                 .where(F.col("title_hash").isNotNull())
    repeated = hashed.groupBy("title_hash").agg(F.count("*").alias("count")).where(F.col("count") >= 2)
    members = hashed.join(repeated, "title_hash", "left_semi")
    grouped = members.groupBy("title_hash").agg(
        F.count("*").alias("count"), F.array_sort(F.collect_list(F.struct("id", "title"))).alias("_m"))
    return grouped.select("title_hash", "count", F.transform("_m", lambda s: s["id"]).alias("ids"),
                          F.transform("_m", lambda s: s["title"]).alias("titles"))


def deduplicate(docs: DataFrame) -> DataFrame:
    """Keep the lowest id per title hash; documents without a hash are all kept."""
    hashed = docs.withColumn("_hash", title_hash(F.col("title")))
    keep = hashed.where(F.col("_hash").isNotNull()).groupBy("_hash").agg(F.min("id").alias("id"))
    firsts = hashed.join(keep.select("id"), "id", "left_semi")
    return firsts.unionByName(hashed.where(F.col("_hash").isNull())).drop("_hash")


def duplicate_candidates(docs: DataFrame, k: int = 5, min_length: int = 100) -> DataFrame:
    """The ``k`` largest groups sharing content length and word count, with previews."""
    keyed = docs.where(F.length("content") > min_length).select(
        "id", "content", F.length("content").alias("content_length"),
        F.col("metadata.wordCount").alias("word_count"))
    sizes = (keyed.groupBy("content_length", "word_count").agg(F.count("*").alias("count"))
             .where(F.col("count") >= 2))
    winners = top_k(sizes, [F.col("count").desc(), F.col("content_length").asc(),
                            F.col("word_count").asc_nulls_last()], k)
    picked = winners.withColumnsRenamed({"content_length": "_len", "word_count": "_words"})
    on = (keyed["content_length"] == picked["_len"]) & keyed["word_count"].eqNullSafe(picked["_words"])
    # At most k groups: a broadcast side of proven size.
    members = keyed.join(F.broadcast(picked), on).select(
        "rank", "content_length", "word_count", "count", "id",
        F.substring("content", 1, 100).alias("preview"))
    grouped = members.groupBy("rank", "content_length", "word_count", "count").agg(
        F.array_sort(F.collect_list(F.struct("id", "preview"))).alias("_m"))
    return grouped.select("rank", F.col("content_length").cast("int"), "word_count", "count",
                          F.transform("_m", lambda s: s["id"]).alias("ids"),
                          F.transform("_m", lambda s: s["preview"]).alias("previews"))


def duplication_rate(docs: DataFrame) -> DataFrame:
    """Documents with a title hash, distinct hashes, and the percent that repeat."""
    hashed = docs.select(title_hash(F.col("title")).alias("h")).where(F.col("h").isNotNull())
    stats = hashed.agg(F.count("*").alias("total"), F.count_distinct("h").alias("distinct_hashes"))
    rate = F.coalesce(percent(F.col("total") - F.col("distinct_hashes"), F.col("total"), 2, HALF_EVEN),
                      F.lit(0.0))
    return stats.select("total", "distinct_hashes", rate.alias("duplicate_percent"))


# Reference queries (DuckDB); white space here is ASCII, as in the stored titles.
_KEY_SQL = "regexp_replace(lower(title), '^\\s+|\\s+$', '', 'g')"

FINGERPRINT_DOCUMENTS_SQL = f"""SELECT id, sha256({_KEY_SQL}) AS title_hash, sha256(title || content) AS content_hash
FROM article_docs"""

DUPLICATION_RATE_SQL = f"""WITH h AS (SELECT sha256({_KEY_SQL}) AS h FROM article_docs WHERE title IS NOT NULL),
s AS (SELECT count(*) AS total, count(DISTINCT h) AS distinct_hashes FROM h)
SELECT total, distinct_hashes,
       coalesce({pct_sql('total - distinct_hashes', 'total', 2, 'half_even')}, 0.0) AS duplicate_percent FROM s"""

DUPLICATE_CANDIDATES_SQL = """WITH d AS (SELECT id, content, CAST(length(content) AS INTEGER) AS content_length,
                  metadata.wordCount AS word_count FROM article_docs WHERE length(content) > 100),
g AS (SELECT content_length, word_count, count(*) AS count,
             list(struct_pack(id := id, preview := content[1:100]) ORDER BY id) AS m
      FROM d GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, content_length, word_count NULLS LAST) AS INTEGER) AS rank,
       content_length, word_count, count, list_transform(m, lambda x: x.id) AS ids,
       list_transform(m, lambda x: x.preview) AS previews
FROM g ORDER BY count DESC, content_length, word_count NULLS LAST LIMIT 5"""
