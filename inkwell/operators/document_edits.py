"""Edits of nested documents: any condition, and changes of any path.

A path names nested fields with dots and all elements of an array with ``[]``:
``metrics.views``, ``comments[].is_approved``. Edits become column expressions,
so a whole script is one projection without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Change = Callable[[Column, T.DataType], Column]


def put(value: object) -> Change:
    """Set the field to a value or column."""
    return lambda old, kind: (value if isinstance(value, Column) else F.lit(value)).cast(kind)


def add(amount: object) -> Change:
    """Add to a number; null counts as 0."""
    return lambda old, kind: (F.coalesce(old, F.lit(0)) + amount).cast(kind)


def append(value: object, unless_there: bool = False) -> Change:
    """Append to an array, which is created if it is null."""
    def change(old: Column, kind: T.DataType) -> Column:
        there, item = F.coalesce(old, F.array().cast(kind)), F.lit(value).cast(kind.elementType)
        longer = F.array_append(there, item)
        return F.when(F.exists(there, lambda x: x.eqNullSafe(item)), there).otherwise(longer) if unless_there else longer
    return change


@dataclass(frozen=True)
class Edit:
    """Changes by path for the documents that meet a condition.

    ``elements`` picks the array elements that ``[]`` stands for; null elements
    stay null. A condition that is null isn't met.
    """

    where: Column
    changes: dict[str, Change]
    elements: Callable[[Column], Column] | None = None


def _changed(value: Column, kind: T.DataType, path: Sequence[str], change: Change,
             elements: Callable[[Column], Column] | None) -> Column:
    if not path:
        return change(value, kind)
    if path[0] == "[]":
        picked = lambda x: F.coalesce(x.isNotNull() & (elements(x) if elements else F.lit(True)), F.lit(False))
        return F.transform(value, lambda x: F.when(
            picked(x), _changed(x, kind.elementType, path[1:], change, elements)).otherwise(x))
    # withField leaves a null struct null, so a missing one is created first.
    there = F.coalesce(value, F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in kind.fields]))
    return there.withField(path[0], _changed(there[path[0]], kind[path[0]].dataType, path[1:], change, elements))


def apply_edit(docs: DataFrame, edit: Edit, matched_col: str | None = None) -> DataFrame:
    """``docs`` after one edit; ``matched_col`` tells which documents it was applied to."""
    met = F.coalesce(edit.where, F.lit(False))
    new: dict[str, Column] = {}
    for path, change in edit.changes.items():
        name, *rest = re.findall(r"\[\]|[^.\[\]]+", path)
        new[name] = _changed(new.get(name, F.col(name)), docs.schema[name].dataType, rest, change, edit.elements)
    edited = {name: F.when(met, value).otherwise(F.col(name)) for name, value in new.items()}
    return docs.withColumns(edited | ({matched_col: met} if matched_col else {}))


def edit_documents(docs: DataFrame, script: Sequence[Edit]) -> DataFrame:
    """``docs`` after all edits in order, with ``matched``: for each edit, whether it was applied to the document."""
    edited = docs
    for i, edit in enumerate(script):
        edited = apply_edit(edited, edit, f"_matched{i}")
    return edited.select(*docs.columns, F.array(*[F.col(f"_matched{i}") for i in range(len(script))]).alias("matched"))


def matched_counts(edited: DataFrame, edits: int) -> DataFrame:
    """(edit, matched): how many documents each edit of the script was applied to."""
    counts = edited.agg(*[F.count_if(F.col("matched")[i]).alias(f"n{i}") for i in range(edits)])
    return counts.select(F.posexplode(F.array(*[F.col(f"n{i}") for i in range(edits)])).alias("edit", "matched"))


def tidy_up_script() -> list[Edit]:
    """The editors' regular script: archive what is offline, lift breaking news, mark the most read, close open comments."""
    return [
        Edit(~F.col("metadata.isActive"), {"status.is_archived": put(True)}),
        Edit(F.array_contains("metadata.tags", "breaking") & ~F.coalesce("status.is_archived", F.lit(False)),
             {"metrics.views": add(50), "metrics.likes": add(10)}),
        Edit(F.col("source.country").isin("UK", "US") & (F.col("metrics.views") >= 10_000),
             {"metadata.topics": append("most-read", unless_there=True)}),
        Edit(F.exists("comments", lambda c: c.isNotNull() & c["is_approved"].isNull()), {"comments[].is_approved": put(False)},
             elements=lambda c: c["is_approved"].isNull()),
    ]
