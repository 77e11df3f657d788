"""Column expressions over the nested article document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven categories the collection accepts.
CATEGORIES = ("politics", "sports", "technology", "entertainment", "business", "health", "science")


def active() -> Column:
    """``metadata.isActive`` is true; null or missing is not active."""
    return F.coalesce(F.col("metadata.isActive"), F.lit(False))


def author_name() -> Column:
    """``author.name``, else ``firstName + ' ' + lastName`` (null if either is null)."""
    return F.coalesce(F.col("author.name"),
                      F.concat(F.col("author.firstName"), F.lit(" "), F.col("author.lastName")))


def publish_date() -> Column:
    return F.col("metadata.publishDate")


def views() -> Column:
    return F.col("metrics.views")


def likes() -> Column:
    return F.col("metrics.likes")


def shares() -> Column:
    return F.col("metrics.shares")


def day(col: Column) -> Column:
    """UTC calendar date as ``yyyy-MM-dd``."""
    return F.date_format(col, "yyyy-MM-dd")


def total(col: Column) -> Column:
    """Sum that skips nulls and gives 0 when every value is null (document semantics)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def ensure_struct(col_name: str, dtype: T.StructType) -> Column:
    """The struct column, or a struct of nulls of the same type when it is null.

    ``withField`` on a null struct gives null, so edits that create fields on
    a missing parent start from this.
    """
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in dtype.fields])
    return F.coalesce(F.col(col_name), empty)
