"""Key, not-null and foreign-key rules of the relational store as a violations report.

Each rule yields its violating rows (tagged with the rule and the row as
JSON), so the same pass feeds the quarantine table and the counts. All rules
that concern single rows of a table are checked in one scan of it. Spark
broadcasts the small referenced tables after checking their size and shuffles
the rest, with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.sources.tables import NewsModel

# The rules, in report order.
RULES = (
    "articles.id unique", "articles.title not null", "articles.category_id fk", "articles.source_id fk",
    "articles.author_id fk", "authors.email unique", "comments.news_id fk", "article_tags.news_id fk",
    "article_tags.tag_id fk", "article_tags.pair unique", "articles.counters non-negative",
)


def _tag(df: DataFrame, rule: str) -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.to_json(F.struct(*df.columns)).alias("row"))


def _repeated(df: DataFrame, keys: list[str], beyond_first: bool) -> DataFrame:
    """Rows whose key occurs more than once (all of them, or all but one per key)."""
    n = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    dup = df.join(n, keys)
    if beyond_first:
        # n - 1 rows per key: copies are interchangeable, so one per key is kept out.
        ranked = dup.withColumn("_i", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)))
        dup = ranked.where(F.col("_i") > 1).drop("_i")
    return dup.drop("_n")


def _broken(df: DataFrame, keys: dict[str, tuple[DataFrame, str]], rules: dict[str, Column] | None = None) -> DataFrame:
    """``(rule, row)`` for every rule that a row breaks by itself, from one scan of ``df``.

    ``keys`` names the table that each foreign key refers to and the rule, ``rules`` other conditions that are violations.
    """
    found, broken = df, [F.when(condition, F.lit(rule)) for rule, condition in (rules or {}).items()]
    for col, (target, rule) in keys.items():
        ids = target.select(F.col("id").alias(f"_{col}")).distinct()
        found = found.join(ids, found[col] == ids[f"_{col}"], "left")
        broken.append(F.when(F.col(col).isNotNull() & F.col(f"_{col}").isNull(), F.lit(rule)))
    return found.select(F.explode(F.array_compact(F.array(*broken))).alias("rule"), F.to_json(F.struct(*df.columns)).alias("row"))


def violations(m: NewsModel, raw_articles: DataFrame) -> DataFrame:
    """``(rule, row)``: every violating row of every rule."""
    a = raw_articles
    parts = [
        _tag(_repeated(a, ["id"], beyond_first=False), RULES[0]),
        _broken(a, {"category_id": (m.categories, RULES[2]), "source_id": (m.sources, RULES[3]), "author_id": (m.authors, RULES[4])},
                {RULES[1]: F.col("title").isNull(),
                 RULES[10]: (F.col("views_count") < 0) | (F.col("likes_count") < 0) | (F.col("shares_count") < 0)}),
        _tag(_repeated(m.authors.where(F.col("email").isNotNull()), ["email"], beyond_first=False), RULES[5]),
        _broken(m.comments, {"news_id": (a, RULES[6])}),
        _broken(m.article_tags, {"news_id": (a, RULES[7]), "tag_id": (m.tags, RULES[8])}),
        _tag(_repeated(m.article_tags, ["news_id", "tag_id"], beyond_first=True), RULES[9]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_counts(found: DataFrame, spark) -> DataFrame:
    """One row per rule (all rules present), with its number of violating rows."""
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    counts = found.groupBy("rule").agg(F.count("*").alias("violations"))
    return rules.join(F.broadcast(counts), "rule", "left").select(
        "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


# Reference query: the violations per rule.
CHECK_CONSTRAINTS_SQL = """WITH rules(rule) AS (VALUES ('articles.id unique'), ('articles.title not null'),
  ('articles.category_id fk'), ('articles.source_id fk'), ('articles.author_id fk'), ('authors.email unique'),
  ('comments.news_id fk'), ('article_tags.news_id fk'), ('article_tags.tag_id fk'),
  ('article_tags.pair unique'), ('articles.counters non-negative')),
c AS (
  SELECT 'articles.id unique' AS rule, coalesce(sum(n), 0) AS v
    FROM (SELECT count(*) AS n FROM articles GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'articles.title not null', count(*) FROM articles WHERE title IS NULL
  UNION ALL SELECT 'articles.category_id fk', count(*) FROM articles a
    WHERE a.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.id = a.category_id)
  UNION ALL SELECT 'articles.source_id fk', count(*) FROM articles a
    WHERE a.source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sources s WHERE s.id = a.source_id)
  UNION ALL SELECT 'articles.author_id fk', count(*) FROM articles a
    WHERE a.author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors x WHERE x.id = a.author_id)
  UNION ALL SELECT 'authors.email unique', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM authors WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'comments.news_id fk', count(*) FROM comments x
    WHERE x.news_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.id = x.news_id)
  UNION ALL SELECT 'article_tags.news_id fk', count(*) FROM article_tags x
    WHERE x.news_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM articles a WHERE a.id = x.news_id)
  UNION ALL SELECT 'article_tags.tag_id fk', count(*) FROM article_tags x
    WHERE x.tag_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tags t WHERE t.id = x.tag_id)
  UNION ALL SELECT 'article_tags.pair unique', coalesce(sum(n - 1), 0)
    FROM (SELECT count(*) AS n FROM article_tags GROUP BY news_id, tag_id HAVING count(*) > 1)
  UNION ALL SELECT 'articles.counters non-negative', count(*) FROM articles
    WHERE views_count < 0 OR likes_count < 0 OR shares_count < 0)
SELECT rules.rule, CAST(coalesce(c.v, 0) AS BIGINT) AS violations FROM rules LEFT JOIN c ON c.rule = rules.rule"""
