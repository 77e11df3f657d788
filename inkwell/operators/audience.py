"""Who reads: daily audiences of authors and the visits of readers, from decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.text import full_name

READER_EVENTS = ("ArticleViewed", "ArticleLiked", "ArticleShared")


def author_daily_audience(events: DataFrame, articles: DataFrame, authors: DataFrame) -> DataFrame:
    """Views, likes, shares, readers and articles per UTC day and author.

    Events whose article or author is unknown count under a null author.
    They are counted per article and reader before any join, so a much-read
    article doesn't send all its events to one task.
    """
    viewed, liked, shared = READER_EVENTS
    per_reader = (events.where(F.col("event_type").isin(*READER_EVENTS))
                  .groupBy(F.to_date("event_time").alias("day"), "article_id", "user_id")
                  .agg(F.count_if(F.col("event_type") == viewed).alias("views"),
                       F.count_if(F.col("event_type") == liked).alias("likes"),
                       F.count_if(F.col("event_type") == shared).alias("shares")))
    writers = authors.select(F.col("id").alias("author_id"),
                             full_name(F.col("first_name"), F.col("last_name")).alias("author_name"))
    written = articles.select(F.col("id").alias("article_id"), "author_id").join(writers, "author_id")
    return per_reader.join(written, "article_id", "left").groupBy("day", "author_id").agg(
        F.first("author_name").alias("author_name"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("shares").alias("shares"), F.count_distinct("user_id").alias("readers"),
        F.count_distinct("article_id").alias("articles"))


def reader_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each reader's visits: a new one begins after more than ``gap_minutes`` without an event.

    Events are first summed up in cells as long as the gap. A cell never spans
    two visits, so visits are runs of cells, and the window over a reader's
    cells is bounded by time, however many events the reader has.
    """
    gap = gap_minutes * 60_000
    seen = events.where(F.col("event_type").isin(*READER_EVENTS) & F.col("user_id").isNotNull()).withColumn(
        "cell", F.floor(F.unix_millis("event_time") / gap))
    is_view = F.col("event_type") == READER_EVENTS[0]
    cells = seen.groupBy("user_id", "cell").agg(
        F.min(F.struct("event_time", "topic", "kafka_partition", "kafka_offset", "article_id")).alias("entry"),
        F.max("event_time").alias("last"), F.count_if(is_view).alias("views"), F.count_if(~is_view).alias("reactions"))
    in_order = Window.partitionBy("user_id").orderBy("cell")
    pause = F.unix_millis("entry.event_time") - F.unix_millis(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > gap), F.col("entry.event_time"))
    placed = cells.withColumn("begins", begins).withColumn(
        "session_start", F.last("begins", ignorenulls=True).over(in_order))
    visits = placed.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("views").alias("views"), F.sum("reactions").alias("reactions"),
        F.min("entry").alias("entry"))
    read = (seen.select("user_id", "cell", "article_id").distinct()
            .join(placed.select("user_id", "cell", "session_start"), ["user_id", "cell"])
            .groupBy("user_id", "session_start").agg(F.count_distinct("article_id").alias("articles")))
    return visits.join(read, ["user_id", "session_start"]).select(
        "user_id", "session_start", "session_end", "views", "reactions", "articles",
        F.col("entry.article_id").alias("entry_article_id"))


def next_articles(events: DataFrame, k: int = 5, gap_minutes: int = 30) -> DataFrame:
    """Per article, the ``k`` others that most readers open right after it, within ``gap_minutes``.

    A reader's next view in time lies in the same slice of ``gap_minutes`` or in
    the one after it. Each view goes to its own slice and, as what may follow, to
    the one before, so a very active reader is spread over many slices.
    """
    gap = gap_minutes * 60_000_000
    views = events.where((F.col("event_type") == READER_EVENTS[0]) & F.col("user_id").isNotNull() & (F.col("article_id") != 0)).select(
        "user_id", "article_id", F.unix_micros("event_time").alias("t"), "topic", "kafka_partition", "kafka_offset",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("before"))
    sliced = views.withColumn("slice", F.floor(F.col("t") / gap) - F.col("before"))
    follows = Window.partitionBy("user_id", "slice").orderBy("t", "topic", "kafka_partition", "kafka_offset")
    moves = sliced.select("user_id", "article_id", "t", "before", F.lead("article_id").over(follows).alias("next_article_id"),
                          F.lead("t").over(follows).alias("next_t")).where(
        (F.col("before") == 0) & (F.col("next_t") - F.col("t") <= gap) & (F.col("next_article_id") != F.col("article_id")))
    # Counted by reader first: a pair that one reader goes over again and again is one row for each task.
    pairs = moves.groupBy("article_id", "next_article_id", "user_id").agg(F.count("*").alias("n")).groupBy(
        "article_id", "next_article_id").agg(F.count("*").alias("readers"), F.sum("n").alias("moves"))
    place = F.row_number().over(Window.partitionBy("article_id").orderBy(F.desc("readers"), "next_article_id"))
    return pairs.withColumn("rank", place).where(F.col("rank") <= k).select("article_id", "rank", "next_article_id", "readers", "moves")


def reader_retention(events: DataFrame) -> DataFrame:
    """Of the readers who first came in a week, how many are active in that and each later week.

    Weeks begin on Monday, UTC. Weeks in which nobody came back have a row too,
    up to the latest week of any event.
    """
    week = F.date_trunc("week", "event_time").cast("date")
    seen = events.where(F.col("event_type").isin(*READER_EVENTS) & F.col("user_id").isNotNull())
    readers = seen.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = readers.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", "week").agg(F.count("*").alias("readers"))
    sizes = active.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("readers").alias("cohort_size"))
    # There is a row for each week only.
    latest = F.max("cohort_last").over(Window.partitionBy(F.lit(0)))
    spans = active.groupBy("cohort_week").agg(F.max("week").alias("cohort_last")).withColumn("latest", latest)
    grid = spans.join(sizes, "cohort_week").select(
        "cohort_week", "cohort_size", F.explode(F.sequence("cohort_week", "latest", F.expr("interval 7 days"))).alias("week"))
    found = F.coalesce("readers", F.lit(0))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size",
        found.alias("readers"), (100 * found / F.col("cohort_size")).alias("retention"))
