"""Tag colour files: read a ``name,color`` CSV with a header and upsert tags by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.operators.ranking import number_rows

MERGE_TAG_COLORS_SQL = """
WITH last AS (SELECT name, arg_max(color, line_no) FILTER (color IS NOT NULL) AS color FROM tag_colors
              WHERE name IS NOT NULL GROUP BY name)
SELECT t.id, t.name, coalesce(l.color, t.color) AS color FROM tags t LEFT JOIN last l USING (name)
UNION ALL
SELECT (SELECT max(id) FROM tags) + row_number() OVER (ORDER BY name), name, color
FROM last WHERE name NOT IN (SELECT name FROM tags)
"""

COLOR_FILE_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("color", T.StringType())])


def read_tag_colors(spark: SparkSession, path: str) -> DataFrame:
    """The colour file as ``(line_no, name, color)``; line_no grows in file order."""
    return spark.read.schema(COLOR_FILE_SCHEMA).option("header", True).csv(path).select(
        F.monotonically_increasing_id().alias("line_no"), "name", "color")


def merge_tag_colors(tags: DataFrame, colors: DataFrame) -> DataFrame:
    """Tags after the upsert: a known name gets its colour, a new name becomes a new tag.

    ``colors`` has line_no, name and color. Of a name listed again, the last
    line with a colour counts; without any, a stored tag keeps its own.

    New tags take ids after the largest stored id, numbered in name order
    (a distributed numbering, not a single-task window).
    """
    updates = colors.where(F.col("name").isNotNull()).groupBy("name").agg(F.max_by("color", F.when(F.col("color").isNotNull(), F.col("line_no"))).alias("_color"))
    known = tags.join(updates, "name", "left").select(
        "id", "name", F.when(F.col("_color").isNotNull(), F.col("_color")).otherwise(F.col("color")).alias("color"))
    fresh = updates.join(tags.select("name"), "name", "left_anti")
    top = tags.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = number_rows(fresh.select("name", F.col("_color").alias("color")), [F.col("name").asc()], "_n")
    added = numbered.select((top + F.col("_n")).cast("bigint").alias("id"), "name", "color")
    return known.unionByName(added)
