"""Top-k, ranks and dimension lookups that stay distributed.

* ``top_k`` plans as ``TakeOrderedAndProject``: every task keeps its own k
  best rows and only ``k * tasks`` rows meet in the final merge, so the
  numbering window afterwards runs over k rows, never the whole table.
* ``number_rows`` numbers a whole ordered result without a single-partition
  window (range-partitioned sort plus per-partition offsets).
* ``with_dimension`` looks names up in a dimension table (categories,
  sources, tags: tens of rows at any scale). The join carries no hint:
  Spark broadcasts the dimension when its estimated size is under
  ``spark.sql.autoBroadcastJoinThreshold``, adaptive execution re-checks
  with the real size, and a larger table falls back to a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k in ``rank_col``.

    ``k=None`` numbers every row; only use that on a small, already reduced frame.
    """
    order = list(order)
    picked = df.orderBy(*order).limit(k) if k is not None else df
    numbered = picked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in df.columns if c != rank_col])


# Width of the value ranges ranked independently (see ``windows.ranks_desc``);
# a range holds at most this many distinct integers, which bounds the work of
# any one window task.
RANK_RANGE_WIDTH = 1 << 16


def with_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, columns: dict[str, str],
                   how: str = "inner", dim_key: str = "id") -> DataFrame:
    """Look up ``columns`` ({dim column: output name}) of a dimension table (broadcast when small)."""
    picked = dim.select(F.col(dim_key).alias(f"_{fact_key}_dim"),
                        *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = fact.join(picked, F.col(fact_key) == F.col(f"_{fact_key}_dim"), how)
    return joined.drop(f"_{fact_key}_dim")


def number_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` (a total order) without a one-partition window.

    The frame is range-partitioned and sorted by ``order``; each row gets its
    position inside its sorted partition, and each partition the number of
    rows in the partitions before it (one small row per partition). The
    sorted, tagged rows are checkpointed (reliably, in the shared checkpoint
    folder) before both uses: a second sort could sample different range
    bounds and cut the partitions elsewhere.
    """
    from inkwell.session import shared_dir

    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumns({
        "_part": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = sorted_df.withColumn("_pos", F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
    return numbered.select(rank_col, *[c for c in df.columns if c != rank_col])
