"""Weighted term index and searches over the document collection.

The index is a ``(term, id, weight)`` table: every field is tokenised in the
JVM (``regexp_extract_all`` over Unicode letters and digits, lower-cased,
stop words removed), exploded, and summed per (term, document). The key is
(term, document), so a common term never lands in one task. A search is a
filter on the handful of query terms plus a per-document sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import docs as d
from inkwell.functions.numeric import HALF_EVEN, exact_mean, percent
from inkwell.functions.text import tokenize_text, tokens
from inkwell.operators.ranking import top_k

# Field weights of the index: title, content, excerpt, each tag.
DEFAULT_WEIGHTS = {"title": 10, "content": 5, "excerpt": 3, "tags": 2}


def _with_weight(weight: int):
    """``term -> struct(term, w)`` for one field (a one-argument function, as ``transform`` expects)."""
    def pair(term):
        return F.struct(term.alias("term"), F.lit(weight).cast("bigint").alias("w"))
    return pair


def build_postings(docs: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """One posting per (term, document): sum of field weight x term occurrences."""
    weights = dict(DEFAULT_WEIGHTS if weights is None else weights)
    weighted = []
    for field, w in weights.items():
        if field == "tags":
            toks = F.flatten(F.transform(F.coalesce(F.col("metadata.tags"), F.array().cast("array<string>")),
                                         lambda t: tokens(t)))
        else:
            toks = tokens(F.col(field))
        weighted.append(F.transform(toks, _with_weight(w)))
    # One scan: every field's (term, weight) pairs in one array per document.
    uses = docs.select("id", F.explode(F.concat(*weighted)).alias("u")).select("id", "u.term", "u.w")
    return uses.groupBy("term", "id").agg(F.sum("w").cast("bigint").alias("weight"))


def by_term(postings: DataFrame) -> DataFrame:
    """The postings in term order, so that a stored index is read only where a query's terms are."""
    return postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id")


def _scores(postings: DataFrame, query: str) -> DataFrame:
    terms = tokenize_text(query)
    return (postings.where(F.col("term").isin(*terms)).groupBy("id")
            .agg(F.sum("weight").cast("bigint").alias("score")))


def text_search(docs: DataFrame, query: str = "rair kistgrio", k: int = 20,
                postings: DataFrame | None = None) -> DataFrame:
    """Top ``k`` documents matching any query term, by summed posting weight."""
    postings = build_postings(docs) if postings is None else postings
    order = [F.col("score").desc(), F.col("id").asc()]
    # Titles are fetched only for the k best.
    scored = _scores(postings, query).orderBy(*order).limit(k).join(docs.select("id", "title"), "id")
    return top_k(scored.select("id", "title", "score"), order, k)


def phrase_search(docs: DataFrame, phrase: str = "rair and") -> DataFrame:
    """Documents whose lower-cased title or content contains the lower-cased phrase."""
    needle = F.lit(phrase.lower())
    cond = F.coalesce(F.contains(F.lower("title"), needle), F.lit(False)) | F.coalesce(
        F.contains(F.lower("content"), needle), F.lit(False))
    return docs.where(cond).select("id", "title")


def search_excluding(docs: DataFrame, query: str = "rair kistgrio", without: str = "tust",
                     postings: DataFrame | None = None) -> DataFrame:
    """Documents matching a query term and holding none of the negated terms."""
    postings = build_postings(docs) if postings is None else postings
    negated = postings.where(F.col("term").isin(*tokenize_text(without))).select("id").distinct()
    scored = _scores(postings, query).join(negated, "id", "left_anti")
    return scored.join(docs.select("id", "title"), "id").select("id", "title", "score")


def search_in_tags(docs: DataFrame, query: str = "rair kistgrio", tags=("ai", "climate"),
                   postings: DataFrame | None = None) -> DataFrame:
    """Matches of the query that carry at least one of ``tags`` exactly."""
    postings = build_postings(docs) if postings is None else postings
    tagged = docs.where(F.coalesce(F.arrays_overlap("metadata.tags", F.array(*[F.lit(t) for t in tags])),
                                   F.lit(False)))
    return _scores(postings, query).join(tagged.select("id", "title"), "id").select("id", "title", "score")


def search_page(docs: DataFrame, q: str = "rair kistgrio", category: str | None = None,
                source: str | None = None, page: int = 1, limit: int = 10,
                postings: DataFrame | None = None) -> DataFrame:
    """One page of active matches, most viewed first, with snippet and paging totals."""
    postings = build_postings(docs) if postings is None else postings
    pool = docs.where(d.active())
    if category is not None:
        pool = pool.where(F.col("category") == category)
    if source is not None:
        pool = pool.where(F.col("source.name") == source)
    matches = _scores(postings, q).join(
        pool.select("id", "title", d.views().alias("views")), "id")
    total = matches.select(F.count("*")).scalar()
    order = [F.col("views").desc_nulls_last(), F.col("id").asc()]
    first = (page - 1) * limit
    window = matches.orderBy(*order).offset(first).limit(limit) if first else matches.orderBy(*order).limit(limit)
    numbered = window.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + first).cast("int"))
    # Snippets are cut for the rows of the page only.
    contents = docs.join(F.broadcast(numbered.select("id")), "id", "left_semi").select("id", F.substring("content", 1, 200).alias("snippet"))
    return numbered.join(contents, "id").select("position", "id", "title", "snippet", "views", "score",
                           total.alias("total"),
                           F.ceil(total / F.lit(limit)).cast("bigint").alias("pages"))


def search_by_category(docs: DataFrame, query: str = "rair kistgrio", best: int = 3,
                       postings: DataFrame | None = None) -> DataFrame:
    """Per category: hits, mean score, views, likes, engagement and the best titles."""
    postings = build_postings(docs) if postings is None else postings
    matches = _scores(postings, query).join(
        docs.select("id", "title", "category", d.views().alias("views"), d.likes().alias("likes")), "id")
    stats = (matches.groupBy("category")
             .agg(F.count("*").alias("hits"), F.sum("score").alias("_score"),
                  d.total(F.col("views")).alias("total_views"), d.total(F.col("likes")).alias("total_likes")))
    # The per-category limit is applied before the shuffle (window group limit).
    ranked = matches.withColumn("_r", F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("score").desc(), F.col("id").asc())))
    tops = (ranked.where(F.col("_r") <= best).groupBy("category")
            .agg(F.array_sort(F.collect_list(F.struct("_r", "title"))).alias("_t"))
            .select(F.col("category").alias("_cat"), F.transform("_t", lambda s: s["title"]).alias("top_titles")))
    return stats.join(tops, stats["category"].eqNullSafe(tops["_cat"])).select(
        "category", "hits",
        exact_mean(F.col("_score"), F.col("hits"), 3, HALF_EVEN).alias("avg_score"),
        "total_views", "total_likes",
        percent(F.col("total_likes"), F.col("total_views"), 2, HALF_EVEN).alias("engagement_rate"),
        "top_titles")
