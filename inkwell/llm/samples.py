"""Bounded samples of labelled rows for fitting models.

Only fitting uses a sample; every row is scored.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30

#: Longest text, in characters, that is fetched for fitting; longer ones are scored like any other.
MAX_CHARS = 20_000


def crc_fold(id_col: str, folds: int) -> Column:
    """The fold of an id: CRC-32 of its digits modulo ``folds`` (null for a null id)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labelled: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
                   text_col: str = "text", more: tuple[str, ...] = (), max_chars: int = MAX_CHARS) -> tuple[pa.Table, dict]:
    """(sample, rows by class): about ``per_class`` texts of each class, and how many labelled rows each class has.

    ``labelled`` has ids and a label column; null labels are left out. Rows
    are picked by a hash of their id, so the same input gives the same sample.
    The sample has columns id, text, label and ``more`` columns of ``docs``.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label).alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return pa.table({c: [] for c in ("id", "text", "label", *more)}), {}
    share = F.lit(0)
    for value, count in sizes.items():
        share = F.when(F.col("label") == F.lit(value), int(_PARTS * min(1.0, per_class / count))).otherwise(share)
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(_PARTS)) < share).dropDuplicates(["id"]).limit(
        2 * per_class * len(sizes))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *more).where(
        F.length("text") <= max_chars)
    # The sample's ids are a bounded table.
    found = texts.join(F.broadcast(picked), "id").toArrow()
    return found.sort_by("id"), sizes
