"""Shards along a Hilbert curve, so that filters on any of several columns skip most files.

Each column is cut into ranges with equal shares of the rows. The ranges are
the coordinates of a grid, and rows are ordered along a Hilbert curve through
it: neighbours on the curve are neighbours in every column. Equal runs of that
order are the shards, whose smallest and largest values are then close
together in all the columns.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.session import shared_dir

#: Each column has 2**BITS ranges.
BITS = 6


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (rows x columns, each below 2**bits).

    Works down from the top bit: the cell's corner in the current frame gives
    the next digit, and the frame is turned for the next level by swapping or
    mirroring the lower bits. The digits are in Gray code order.
    """
    x = coordinates.astype(np.int64).T.copy()
    columns = len(x)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(columns):
            high = x[i] >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, columns):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(columns):
            index = index << 1 | x[i] >> level & 1
    return index


def string_cuts(df: DataFrame, column: str, ranges: int) -> list[tuple[str, int]]:
    """Where a string column passes from one of ``ranges`` equal shares of the rows to another: (last value, next share).

    A value with many rows passes over several shares at once.
    """
    shared_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    placed = counts.orderBy("value").withColumn("part", F.spark_partition_id()).checkpoint()
    before, starts = 0, []
    for part, n in sorted((r.part, r.n) for r in placed.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        starts.append((part, before))
        before += n
    if not starts:
        return []
    offsets = df.sparkSession.createDataFrame(starts, "part int, before long")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    counted = placed.join(F.broadcast(offsets), "part").withColumn("upto", upto)
    range_of = lambda rows: F.floor(rows * ranges / F.lit(before))
    passed = counted.withColumn("next", range_of(F.col("upto"))).where(F.col("next") > range_of(F.col("upto") - F.col("n")))
    return sorted((r.value, r.next) for r in passed.select("value", "next").collect())


def curve_positions(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row over the given columns. Nulls lie before all values."""
    strings = {c for c in columns if isinstance(df.schema[c].dataType, T.StringType)}
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [c for c in columns if c not in strings]
    found = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000).alias(c) for c in numbers]).first() if numbers else {}
    cuts = {c: string_cuts(df, c, 1 << bits) if c in strings else np.array(found[c] or [], np.float64) for c in columns}

    def cells(values: pd.Series, column: str) -> np.ndarray:
        if column not in strings:
            return np.where(values.isna(), 0, np.searchsorted(cuts[column], values.to_numpy(np.float64), side="right"))
        codes, distinct = pd.factorize(values)
        ends, shares = [v for v, _ in cuts[column]], [0, *(share for _, share in cuts[column])]
        return np.array([*(shares[bisect_left(ends, v)] for v in distinct), 0], np.int64)[codes]

    @F.pandas_udf("long")
    def position(*values: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([cells(v, c) for v, c in zip(values, columns, strict=True)], axis=1), bits))

    return position(*[F.col(c) if c in strings else F.col(c).cast("double") for c in columns])


def curve_shards(df: DataFrame, columns: list[str], shards: int, ties: list[str]) -> DataFrame:
    """All rows and columns of ``df`` with shard (0 to shards - 1) and slot (place in the shard, from 0).

    Shards have equal numbers of rows, at most one apart. Rows in one grid cell
    are ordered by ``ties``, which should tell rows apart; repeated rows may
    take each other's slots. Columns named shard or slot are replaced.
    """
    shared_dir(df.sparkSession)
    kept = df.drop("shard", "slot")
    row = F.struct(*kept.columns).alias("row")
    ordered = kept.select(row, curve_positions(kept, columns).alias("curve"), *[F.col(c).alias(f"tie{i}") for i, c in enumerate(ties)])
    # Sorted ranges are numbered where they lie; only the sizes of the ranges meet in one place. The
    # checkpoint fixes the ranges, which another sort might cut elsewhere.
    placed = ordered.orderBy("curve", *[f"tie{i}" for i in range(len(ties))]).select(
        "row", F.monotonically_increasing_id().alias("at")).checkpoint()
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r.part: r.n for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    total, before, starts = sum(sizes.values()), 0, []
    for p in sorted(sizes):
        starts.append((p, before))
        before += sizes[p]
    offsets = df.sparkSession.createDataFrame(starts, "part long, before long")
    ranked = placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", F.col("before") + within)
    shard = F.expr(f"((rank + 1) * {shards} - 1) div {max(total, 1)}")
    return ranked.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("rank") - F.expr(f"shard * {total}L div {shards}")).select(
        *[F.col("row")[c].alias(c) for c in kept.columns], "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet for each shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

