"""Distributed ranking helpers against plain single-partition windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from inkwell.operators.ranking import number_rows, top_k
from inkwell.operators.windows import ranks_desc


def _values(spark, n=200_000):
    # Many input partitions and many rows, so range partitioning samples rather than reads everything.
    return (spark.range(n, numPartitions=16)
            .select(F.col("id"), (F.hash("id") % 5000).alias("v"), (F.col("id") % 7).alias("g")))


def test_number_rows_matches_a_global_row_number(spark):
    df = _values(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_rows(df, order).select("rank", "id")
    want = df.select(F.row_number().over(Window.orderBy(*order)).alias("want"), "id")
    mismatched = got.join(want, "id").where(F.col("rank") != F.col("want")).count()
    assert mismatched == 0
    assert got.count() == df.count()


def test_ranks_match_window_ranks(spark):
    df = _values(spark, 50_000)
    got = ranks_desc(ranks_desc(df, "v", ["g"], rank_out="r"), "v", [], dense_out="dr")
    want = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())).alias("wr"),
                     F.dense_rank().over(Window.orderBy(F.col("v").desc())).alias("wdr"))
    bad = got.join(want, "id").where((F.col("r") != F.col("wr")) | (F.col("dr") != F.col("wdr"))).count()
    assert bad == 0


def test_top_k_numbers_the_first_rows(spark):
    df = _values(spark, 10_000)
    got = [(r.rank, r.id) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("rank").collect()]
    want = [(i + 1, r.id) for i, r in enumerate(df.orderBy(F.col("v").desc(), F.col("id").asc()).limit(5).collect())]
    assert got == want
