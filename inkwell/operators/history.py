"""Every version of every document, with the time it was valid.

The state after a change is, field by field, what the last change before it
that set the field gave it, plus the views and likes counted since. Windows
find that inside (document, range of ``seq``) slices; each slice starts from
the state that the earlier ones of its document end with. So a document with
a large share of all changes still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.operators.edits import leaf_column, leaf_fields, seq_slice

# The slice of the stored documents: before that of any change.
_STORED_SLICE = -(1 << 63)
_KEYS = ["doc_id", "_slice"]
_ORDER = ["seq", "change_id"]
# Counts that increments add to, by the column of the change feed that holds the addition.
_COUNTED = {"metrics.views": "views_inc", "metrics.likes": "likes_inc"}
_ALWAYS = "1000-01-01 00:00:00"  # older than any document


def _given_fields(schema: T.StructType) -> dict[str, Column]:
    """Per leaf field, ``struct(value)`` where a change sets it and null where it leaves it as it is.

    An insert, upsert or replacement sets every field, an update those that its body names.
    """
    whole = F.col("op").isin("insert", "upsert", "replace")
    given = {}
    for leaf, path, dtype in leaf_fields(schema):
        parent, _, name = leaf.rpartition(".")
        named = F.map_contains_key(F.try_variant_get("_body", f"$.{parent}" if parent else "$", "map<string,variant>"), name)
        value = F.struct(F.try_variant_get("_body", path, dtype.simpleString()).alias("value"))
        given[leaf_column(leaf)] = F.when(whole | ((F.col("op") == "update") & named), value)
    return given


def _versions(docs: DataFrame, effective: DataFrame) -> DataFrame:
    """One row per version of the changed documents: the stored one and one for each change that took effect."""
    leaves = leaf_fields(docs.schema)
    changes = (effective.withColumns({"_slice": seq_slice(), "_body": F.try_parse_json("document")})
               .withColumns(_given_fields(docs.schema))
               .select(*_KEYS, *_ORDER, "op", "changed_at", *_COUNTED.values(), *[leaf_column(leaf) for leaf, _, _ in leaves]))
    stored = docs.select(F.col("id").alias("doc_id"), F.lit(_STORED_SLICE).alias("_slice"),
                         *[F.struct(F.col(leaf).alias("value")).alias(leaf_column(leaf)) for leaf, _, _ in leaves])
    return changes.unionByName(stored, allowMissingColumns=True)


def _numbered(versions: DataFrame) -> DataFrame:
    """Add the version's number, when later ones begin, and the increments counted up to it."""
    start = F.coalesce("changed_at", F.lit(_ALWAYS).cast("timestamp"))
    counted = F.col("op") == "increment"
    sums = {"version": F.count("op"), "_increments": F.count_if(counted),
            **{f"_{inc}": F.sum(F.when(counted, F.coalesce(inc, F.lit(0))).otherwise(0)) for inc in _COUNTED.values()}}
    in_slice = Window.partitionBy(*_KEYS).orderBy(*_ORDER)
    backwards = Window.partitionBy(*_KEYS).orderBy(*[F.desc(c) for c in _ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    slices = versions.groupBy(*_KEYS).agg(
        *[c.alias(f"_of{name}") for name, c in sums.items()], F.min(start).alias("_first"),
        F.min_by(F.struct("changed_at"), F.struct(*_ORDER)).alias("_opening"))
    of_doc = Window.partitionBy("doc_id").orderBy("_slice")
    earlier = of_doc.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("doc_id").orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    around = slices.select(
        *_KEYS, *[F.coalesce(F.sum(f"_of{name}").over(earlier), F.lit(0)).alias(f"_of{name}") for name in sums],
        F.lead("_opening").over(of_doc).alias("_opening"), F.min("_first").over(later).alias("_first"))
    local = versions.withColumns({
        **{name: c.over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) for name, c in sums.items()},
        "_next": F.lead(F.struct("changed_at")).over(in_slice), "_sooner": F.min(start).over(backwards)})
    return local.join(around, _KEYS).withColumns({
        **{name: F.col(name) + F.col(f"_of{name}") for name in sums},
        "valid_to": F.coalesce("_next", "_opening")["changed_at"],
        "superseded_at": F.least("_sooner", "_first"), "_ends_slice": F.col("_next").isNull()})


def _filled(numbered: DataFrame, columns: list[str]) -> DataFrame:
    """Give each version the last value set for each of ``columns``, from earlier slices where its own has none."""
    so_far = Window.partitionBy(*_KEYS).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    local = numbered.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in columns})
    earlier = Window.partitionBy("doc_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = local.where("_ends_slice").select(
        *_KEYS, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_before{c}") for c in columns])
    return local.join(carried, _KEYS).withColumns({c: F.coalesce(c, f"_before{c}") for c in columns})


def document_history(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """All versions of all documents: ``document`` holds each one whole, null where it was deleted.

    ``flagged`` is the output of ``applied_changes``. Version 0 is the stored
    document. ``valid_to`` is when the next version begins; ``superseded_at``
    is when the first of all later ones does, which differs only where the
    times of a document's changes run backwards. A change without a time
    counts as older than any time asked for.
    """
    effective = flagged.where("applied")
    changed = effective.select(F.col("doc_id").alias("id")).distinct()
    untouched = docs.join(changed, "id", "left_anti").select(
        F.col("id").alias("doc_id"), F.lit(0).alias("version"), F.lit(True).alias("exists"),
        F.struct(*docs.columns).alias("document"))
    names = {leaf: leaf_column(leaf) for leaf, _, _ in leaf_fields(docs.schema)}
    numbered = _numbered(_versions(docs.join(changed, "id", "left_semi"), effective))
    # A count also remembers the increments before it was set: only later ones add to it.
    counts = {names[leaf]: F.when(F.col(names[leaf]).isNotNull(), F.struct(
        F.col(names[leaf])["value"].alias("value"), F.col(f"_{inc}").alias("sum"), F.col("_increments").alias("n")))
        for leaf, inc in _COUNTED.items()}
    filled = _filled(numbered.withColumns(counts), list(names.values()))

    def value(leaf: str) -> Column:
        last = F.col(names[leaf])
        if leaf not in _COUNTED:
            return last["value"]
        added = F.col(f"_{_COUNTED[leaf]}") - last["sum"]
        return F.when(F.col("_increments") > last["n"], F.coalesce(last["value"], F.lit(0)) + added).otherwise(last["value"])

    fields = []
    for f in docs.schema.fields:
        if f.name == "id":
            fields.append(F.col("doc_id").alias("id"))
        elif isinstance(f.dataType, T.StructType):
            fields.append(F.struct(*[value(f"{f.name}.{c.name}").cast(c.dataType).alias(c.name)
                                     for c in f.dataType.fields]).alias(f.name))
        else:
            fields.append(value(f.name).cast(f.dataType).alias(f.name))
    exists = F.coalesce(F.col("op") != "delete", F.lit(True))
    return filled.select(
        "doc_id", F.col("version").cast("int"), "change_id", "op", exists.alias("exists"),
        F.when(exists, F.struct(*fields)).alias("document"), F.col("changed_at").alias("valid_from"), "valid_to",
        "superseded_at").unionByName(untouched, allowMissingColumns=True)


def documents_as_of(history: DataFrame, moment) -> DataFrame:
    """The collection as it stood at ``moment``: a filter of the history, without a shuffle."""
    at = F.lit(moment).cast("timestamp")
    begun = F.coalesce(F.col("valid_from") <= at, F.lit(True))
    current = F.coalesce(F.col("superseded_at") > at, F.lit(True))
    return history.where(F.col("exists") & begun & current).select("document.*")


def history_report(history: DataFrame) -> DataFrame:
    """The versions with the fields that editors follow."""
    doc = F.col("document")
    return history.select(
        "doc_id", "version", "change_id", "op", "exists", doc["title"].alias("title"), doc["category"].alias("category"),
        doc["metrics"]["views"].alias("views"), doc["metrics"]["likes"].alias("likes"),
        doc["metadata"]["isActive"].alias("is_active"), "valid_from", "valid_to")
