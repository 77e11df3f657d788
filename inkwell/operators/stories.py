"""Stories: articles that are reprints of each other, however their titles or texts changed on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.text import strip_outer, title_key
from inkwell.operators.components import connected_components
from inkwell.session import shared_dir


def story_groups(articles: DataFrame) -> DataFrame:
    """(article_id, story_id, story_size, first_published) for every article.

    Articles with the same normalised title or exactly the same content are
    linked; a story is everything that links connect, and its id is its lowest
    article id. Blank titles and contents link nothing.

    Each title and content is a digest that points to its first article, so a
    text that half of the store repeats gives one link for each copy, not for
    each pair.
    """
    shared_dir(articles.sparkSession)
    title, content = title_key(F.col("title")), F.col("content")
    digests = F.array(F.when(title != "", F.sha2(F.concat(F.lit("title "), title), 256)),
                      F.when(strip_outer(content) != "", F.sha2(F.concat(F.lit("content "), content), 256)))
    # The texts are read once; what follows works on digests.
    said = articles.select("id", F.explode(digests).alias("digest")).where(F.col("digest").isNotNull()).checkpoint()
    first = said.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last"))
    links = said.join(first, "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    stories = articles.select("id", "publish_date").join(
        connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("article_id"), F.coalesce("component", "id").alias("story_id"), "publish_date")
    sizes = stories.groupBy("story_id").agg(F.count("*").alias("story_size"), F.min("publish_date").alias("first_published"))
    return stories.join(sizes, "story_id").select("article_id", "story_id", "story_size", "first_published")
