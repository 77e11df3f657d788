"""Bulk edits of the document collection, each returning a new DataFrame.

Nested edits use ``withField`` / ``transform`` / ``array_append`` on the row
struct, so an edit is a narrow projection (no shuffle). Missing parents are
first replaced by a struct of nulls, because ``withField`` on a null struct
stays null. Keyed edits (submissions, change feed) join on the key and
aggregate per key with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import docs as d
from inkwell.functions.periods import as_instant
from inkwell.functions.text import title_key
from inkwell.operators.document_edits import Edit, add, append, apply_edit, put
from inkwell.sources.ingest import canonical_fields, parsed, string_at, validation_reason

DEFAULT_AS_OF = "2025-01-01"


def _struct_of(docs: DataFrame, name: str) -> Column:
    return d.ensure_struct(name, docs.schema[name].dataType)


# --------------------------------------------------------------------------
def update_where(docs: DataFrame, as_of=DEFAULT_AS_OF, category: str = "technology",
                 views_inc: int = 10, comments_inc: int = 1, reading_level: str = "advanced") -> DataFrame:
    """``$set``/``$inc`` on active documents of ``category``, stamping ``updatedAt``."""
    return apply_edit(docs, Edit((F.col("category") == category) & d.active(), {
        "metrics.views": add(views_inc), "metrics.comments_count": add(comments_inc),
        "metadata.readingLevel": put(reading_level), "updatedAt": put(as_instant(as_of))}))


def update_where_report(edited: DataFrame) -> DataFrame:
    return edited.select("id", F.col("metrics.views").alias("views"),
                         F.col("metrics.comments_count").alias("comments_count"),
                         F.col("metadata.readingLevel").alias("reading_level"),
                         F.col("updatedAt").alias("updated_at"))


# --------------------------------------------------------------------------
def append_to_array(docs: DataFrame, category: str = "sports", tag: str = "victory",
                    image: str = "https://media.example/g/victory.jpg",
                    topic: str = "victory-celebration") -> DataFrame:
    """``$push`` a tag and an image, ``$addToSet`` a topic, on breaking documents of ``category``."""
    return apply_edit(docs, Edit((F.col("category") == category) & F.col("metadata.isBreaking"), {
        "metadata.tags": append(tag), "metadata.topics": append(topic, unless_there=True), "media.gallery": append(image)}))


def append_to_array_report(edited: DataFrame) -> DataFrame:
    return edited.select("id", F.col("metadata.tags").alias("tags"), F.col("media.gallery").alias("gallery"),
                         F.col("metadata.topics").alias("topics"))


# --------------------------------------------------------------------------
def update_array_elements(docs: DataFrame, comment_id: int = 600000101, likes: int = 25,
                          approved: bool = True) -> DataFrame:
    """``arrayFilters``: edit the embedded comments with ``comment_id`` in place."""
    return apply_edit(docs, Edit(F.lit(True), {"comments[].likes": put(likes), "comments[].is_approved": put(approved)},
                                 elements=lambda c: c["comment_id"] == comment_id))


def update_array_elements_report(edited: DataFrame, comment_id: int = 600000101) -> DataFrame:
    touched = F.exists("comments", lambda c: F.coalesce(c["comment_id"] == comment_id, F.lit(False)))
    return edited.where(touched).select("id", "comments")


# --------------------------------------------------------------------------
def delete_where(docs: DataFrame, gone: Column | None = None, min_views: int = 100) -> DataFrame:
    """Delete the documents that meet a condition (by default inactive, archived or unpopular ones); an unknown one keeps the row."""
    if gone is None:
        gone = ~F.col("metadata.isActive") | F.col("status.is_archived") | (d.views() < min_views)
    return docs.where(~F.coalesce(gone, F.lit(False)))


def delete_where_report(kept: DataFrame) -> DataFrame:
    return kept.select("id", d.views().alias("views"), F.col("metadata.isActive").alias("is_active"),
                       F.col("status.is_archived").alias("is_archived"))


# --------------------------------------------------------------------------
def accepted_submissions(subs: DataFrame) -> DataFrame:
    """Submissions the validator accepts, parsed to canonical fields, with their content and ``title_key``."""
    return parsed(subs).where(validation_reason().isNull()).select(
        "submission_id", *canonical_fields(), string_at("$.content").alias("content"), "received_at").withColumn(
        "title_key", title_key(F.col("title")))


def insert_unique_articles(subs: DataFrame, docs: DataFrame) -> DataFrame:
    """Outcome per accepted submission: stored_duplicate, inserted or batch_duplicate."""
    cand = accepted_submissions(subs)
    stored = docs.select(title_key(F.col("title")).alias("title_key")).where(F.col("title_key").isNotNull()) \
                 .distinct()
    is_stored = cand.join(stored.withColumn("_stored", F.lit(True)), "title_key", "left")
    # The winner per new key is an aggregate (minimum of (received_at, id)), not a window.
    firsts = (is_stored.where(F.col("_stored").isNull())
              .groupBy("title_key").agg(F.min(F.struct("received_at", "submission_id")).alias("_first"))
              .select("title_key", F.col("_first.submission_id").alias("_winner")))
    out = is_stored.join(firsts, "title_key", "left")
    outcome = (F.when(F.col("_stored"), F.lit("stored_duplicate"))
               .when(F.col("submission_id") == F.col("_winner"), F.lit("inserted"))
               .otherwise(F.lit("batch_duplicate")))
    return out.select("submission_id", "title_key", outcome.alias("outcome"))


def upsert_submissions(subs: DataFrame, docs: DataFrame) -> DataFrame:
    """Per title key, the latest accepted submission updates stored documents or is inserted."""
    cand = accepted_submissions(subs)
    latest = (cand.groupBy("title_key")
              .agg(F.max(F.struct("received_at", "submission_id")).alias("_last"))
              .select("title_key", F.col("_last.submission_id").alias("submission_id")))
    stored = (docs.select(title_key(F.col("title")).alias("title_key")).where(F.col("title_key").isNotNull())
              .groupBy("title_key").agg(F.count("*").alias("matched")))
    joined = latest.join(stored, "title_key", "left")
    return joined.select("title_key", "submission_id",
                         F.when(F.col("matched").isNotNull(), F.lit("updated")).otherwise(F.lit("inserted"))
                         .alias("outcome"),
                         F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"))


def apply_upserts(subs: DataFrame, docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The collection after the upsert: matched documents updated, new documents inserted."""
    chosen = outcomes.join(accepted_submissions(subs).drop("title_key"), "submission_id")
    updates = chosen.where(F.col("outcome") == "updated").select(
        "title_key", F.col("category").alias("_cat"), F.col("views").alias("_views"),
        F.col("likes").alias("_likes"))
    keyed = docs.withColumn("_key", title_key(F.col("title")))
    metrics = _struct_of(docs, "metrics")
    updated = (keyed.join(updates, keyed["_key"] == updates["title_key"], "left")
               .withColumns({
                   "category": F.when(F.col("title_key").isNotNull(), F.col("_cat")).otherwise(F.col("category")),
                   "metrics": F.when(F.col("title_key").isNotNull(),
                                     metrics.withField("views", F.col("_views"))
                                     .withField("likes", F.coalesce(F.col("_likes"), metrics["likes"])))
                   .otherwise(F.col("metrics")),
               }).select(*docs.columns))
    inserts = new_documents(chosen.where(F.col("outcome") == "inserted"), docs)
    return updated.unionByName(inserts)


def new_documents(parsed: DataFrame, docs: DataFrame, ids: Column | None = None,
                  is_active: bool | None = True) -> DataFrame:
    """Canonical documents for parsed submissions; their ids are ``ids`` or derived from the submission id."""
    ids = F.format_string("%024x", F.col("submission_id")) if ids is None else ids
    shaped = parsed.select(
        ids.alias("id"), "title", "category", "content",
        F.struct(F.col("author_name").alias("name")).alias("_author"),
        F.struct(F.col("views").alias("views"), F.col("likes").alias("likes")).alias("_metrics"),
        F.struct(F.col("publish_date").alias("publishDate"), F.lit(is_active).alias("isActive"),
                 F.col("tags").alias("tags")).alias("_metadata"))
    cols = []
    for field in docs.schema.fields:
        if field.name in ("id", "title", "category", "content"):
            cols.append(F.col(field.name).cast(field.dataType))
        elif field.name in ("author", "metrics", "metadata"):
            part = F.col(f"_{field.name}")
            cols.append(F.struct(*[
                (part[f.name] if f.name in _present(shaped, f"_{field.name}") else F.lit(None))
                .cast(f.dataType).alias(f.name) for f in field.dataType.fields]).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return shaped.select(*cols)


def _present(df: DataFrame, struct_col: str) -> set[str]:
    return {f.name for f in df.schema[struct_col].dataType.fields}


# --------------------------------------------------------------------------
# change feed
_SLICE = 1 << 16
_EXISTENCE_OPS = ("insert", "upsert", "delete")
_BASE_OPS = ("insert", "upsert", "replace")


def seq_slice() -> Column:
    """The range of ``seq`` that a change falls in; a much edited document is worked on one range at a time."""
    return F.floor(F.col("seq") / _SLICE)


def _state_after(op: Column) -> Column:
    """Existence after an op that sets it: insert/upsert -> present, delete -> absent."""
    return F.when(op == "delete", F.lit(False)).when(op.isin("insert", "upsert"), F.lit(True))


def applied_changes(changes: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct change with ``exists_before`` and ``applied``, in ``seq`` order per document.

    Existence before a change is the state set by the last insert, upsert or
    delete before it, else whether the document is stored. It is found inside
    (document, seq range) slices, each slice starting from the state carried
    over from earlier slices, so a document with a huge share of the changes
    still spreads over many tasks.
    """
    # Rows equal in change_id are exact copies: a full-row distinct is a plain hash aggregate.
    ch = (changes.distinct()
          .withColumns({"_slice": seq_slice(), "_set": _state_after(F.col("op"))}))
    in_slice = Window.partitionBy("doc_id", "_slice").orderBy("seq", "change_id").rowsBetween(Window.unboundedPreceding, -1)
    local = ch.withColumn("_local", F.last("_set", ignorenulls=True).over(in_slice))
    slice_state = (ch.where(F.col("_set").isNotNull()).groupBy("doc_id", "_slice")
                   .agg(F.max_by("_set", F.struct("seq", "change_id")).alias("_end")))
    slices = ch.select("doc_id", "_slice").distinct().join(slice_state, ["doc_id", "_slice"], "left")
    earlier = Window.partitionBy("doc_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("doc_id", "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    stored = docs.select(F.col("id").alias("doc_id"), F.lit(True).alias("_stored"))
    flagged = (local.join(carry, ["doc_id", "_slice"]).join(stored, "doc_id", "left")
               .withColumn("exists_before",
                           F.coalesce("_local", "_carry", "_stored", F.lit(False))))
    op, before = F.col("op"), F.col("exists_before")
    applied = (F.when(op == "insert", ~before).when(op == "upsert", F.lit(True))
               .when(op.isin("delete", "replace", "update", "increment"), before).otherwise(F.lit(False)))
    return flagged.withColumn("applied", applied).drop("_slice", "_set", "_local", "_carry", "_stored")


def leaf_fields(schema) -> list[tuple[str, str, object]]:
    """Leaf fields of the document (top level and one struct level), as (name, JSON path, type)."""
    from pyspark.sql import types as T

    out = []
    for f in schema.fields:
        if f.name == "id":
            continue
        if isinstance(f.dataType, T.StructType):
            out += [(f"{f.name}.{c.name}", f"$.{f.name}.{c.name}", c.dataType) for c in f.dataType.fields]
        else:
            out.append((f.name, f"$.{f.name}", f.dataType))
    return out


def leaf_column(leaf: str) -> str:
    return "_f_" + leaf.replace(".", "__")


def _set_leaves(updates: DataFrame, schema) -> DataFrame:
    """``(doc_id, seq, leaf, val)``: every document field an update names, one row each.

    The update body is exploded as a map of its top-level keys, and struct
    fields once more, so only the fields present are touched, whatever the
    number of fields in the schema.
    """
    from pyspark.sql import types as T

    structs = [f.name for f in schema.fields if isinstance(f.dataType, T.StructType)]
    scalars = [f.name for f in schema.fields if not isinstance(f.dataType, T.StructType) and f.name != "id"]
    top = updates.select("doc_id", "seq", F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
                         .alias("_k", "_val"))
    flat = top.where(F.col("_k").isin(*scalars)).select("doc_id", "seq", F.col("_k").alias("leaf"),
                                                          F.col("_val").alias("val"))
    nested = (top.where(F.col("_k").isin(*structs))
              .select("doc_id", "seq", "_k", F.explode(F.try_variant_get(F.col("_val"), "$", "map<string,variant>"))
                      .alias("_k2", "val"))
              .select("doc_id", "seq", F.concat_ws(".", "_k", "_k2").alias("leaf"), "val"))
    known = [leaf for leaf, _, _ in leaf_fields(schema)]
    return flat.unionByName(nested).where(F.col("leaf").isin(*known))


def resolve_changes(changes: DataFrame, docs: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """Per document named in the change feed: whether it exists after the feed, every leaf field
    then (``_f_<path>`` columns), and how many distinct changes took effect.

    The last applied insert/upsert/replace is the base (else the stored
    document); each leaf then takes the last applied update that sets it
    after the base; views and likes add the increments applied after their
    last setting. Everything is per-document aggregation. ``flagged`` is the
    output of ``applied_changes`` when the caller has it already.
    """
    leaves = leaf_fields(docs.schema)
    flagged = applied_changes(changes, docs) if flagged is None else flagged
    flagged = flagged.withColumn("_v", F.try_parse_json("document"))
    eff = flagged.where("applied")
    # One aggregation per document: applied count, the base change, and the final existence state.
    base_seq = F.when(F.col("applied") & F.col("op").isin(*_BASE_OPS), F.col("seq"))
    sets_existence = F.when(F.col("op").isin(*_EXISTENCE_OPS), F.col("seq"))
    per_doc = flagged.groupBy("doc_id").agg(
        F.count_if("applied").alias("applied"),
        F.max(base_seq).alias("_base_seq"),
        F.max_by(F.col("document"), base_seq).alias("_base_doc"),
        F.max_by(_state_after(F.col("op")), sets_existence).alias("_end"))
    stored = docs.select(F.col("id").alias("doc_id"), F.lit(True).alias("_stored"),
                         *[F.col(leaf).alias(f"_s{leaf_column(leaf)}") for leaf, _, _ in leaves])
    state = per_doc.join(stored, "doc_id", "left")
    base_v = F.try_parse_json("_base_doc")
    later = (eff.join(per_doc.select("doc_id", "_base_seq"), "doc_id")
             .where((F.col("op") == "update") & (F.col("seq") > F.coalesce("_base_seq", F.lit(-1)))))
    setters = (_set_leaves(later, docs.schema).groupBy("doc_id", "leaf")
               .agg(F.max_by(F.struct("seq", "val"), "seq").alias("_last"))
               .withColumn("leaf", F.regexp_replace("leaf", r"\.", "__"))
               .groupBy("doc_id").pivot("leaf", [leaf_column(leaf)[3:] for leaf, _, _ in leaves])
               .agg(F.first("_last")))
    setters = setters.select("doc_id", *[
        c for leaf, _, dtype in leaves for c in (
            F.col(leaf_column(leaf)[3:])["seq"].alias(f"_useq{leaf_column(leaf)}"),
            F.try_variant_get(F.col(leaf_column(leaf)[3:])["val"], "$", dtype.simpleString())
            .alias(f"_u{leaf_column(leaf)}"))])
    state = state.join(setters, "doc_id", "left")
    values = {}
    for leaf, path, dtype in leaves:
        c = leaf_column(leaf)
        base = F.when(F.col("_base_seq").isNotNull(), F.try_variant_get(base_v, path, dtype.simpleString())) \
                .otherwise(F.col(f"_s{c}"))
        values[c] = F.when(F.col(f"_useq{c}").isNotNull(), F.col(f"_u{c}")).otherwise(base)
    state = state.withColumns(values)
    incs = eff.where(F.col("op") == "increment").select("doc_id", "seq", "views_inc", "likes_inc")
    marks = state.select(
        "doc_id", F.coalesce(f"_useq{leaf_column('metrics.views')}", "_base_seq", F.lit(-1)).alias("_mv"),
        F.coalesce(f"_useq{leaf_column('metrics.likes')}", "_base_seq", F.lit(-1)).alias("_ml"))
    inc_sums = (incs.join(marks, "doc_id").groupBy("doc_id")
                .agg(F.sum(F.when(F.col("seq") > F.col("_mv"), F.coalesce("views_inc", F.lit(0)))).alias("_dv"),
                     F.sum(F.when(F.col("seq") > F.col("_ml"), F.coalesce("likes_inc", F.lit(0)))).alias("_dl")))
    cv, cl = leaf_column("metrics.views"), leaf_column("metrics.likes")
    state = state.join(inc_sums, "doc_id", "left").withColumns({
        cv: F.when(F.col("_dv").isNotNull(), F.coalesce(cv, F.lit(0)) + F.col("_dv")).otherwise(F.col(cv)),
        cl: F.when(F.col("_dl").isNotNull(), F.coalesce(cl, F.lit(0)) + F.col("_dl")).otherwise(F.col(cl)),
    })
    exists = F.coalesce("_end", "_stored", F.lit(False))
    return state.select("doc_id", exists.alias("exists"), F.coalesce("applied", F.lit(0)).cast("bigint")
                        .alias("applied"), *[leaf_column(leaf) for leaf, _, _ in leaves])


def assemble_documents(resolved: DataFrame, schema) -> DataFrame:
    """Documents (in ``schema``) of the resolved changes that exist after the feed."""
    from pyspark.sql import types as T

    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.col("doc_id").alias("id"))
        elif isinstance(f.dataType, T.StructType):
            cols.append(F.struct(*[F.col(leaf_column(f"{f.name}.{c.name}")).cast(c.dataType).alias(c.name)
                                   for c in f.dataType.fields]).alias(f.name))
        else:
            cols.append(F.col(leaf_column(f.name)).cast(f.dataType).alias(f.name))
    return resolved.where("exists").select(*cols)


def collection_after_changes(changes: DataFrame, docs: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """The whole collection after the change feed: untouched documents plus the resolved ones."""
    resolved = resolve_changes(changes, docs) if resolved is None else resolved
    untouched = docs.join(resolved.select(F.col("doc_id").alias("id")), "id", "left_anti")
    return untouched.unionByName(assemble_documents(resolved, docs.schema))


def outcome_counts(log: DataFrame) -> DataFrame:
    """How many processed changes of each operation took effect, and how many did not."""
    return log.groupBy("op").agg(F.count_if("applied").alias("applied"), F.count_if(~F.col("applied")).alias("ignored"))


def changed_documents(log: DataFrame, docs: DataFrame) -> DataFrame:
    """State in ``docs`` of every document that the processed changes name, and how many of them took effect."""
    named = log.groupBy("doc_id").agg(F.count_if("applied").alias("applied"))
    state = docs.select(F.col("id").alias("doc_id"), F.lit(True).alias("_stored"), "title", "category",
                        d.views().alias("views"), d.likes().alias("likes"),
                        F.col("metadata.isActive").alias("is_active"))
    return named.join(state, "doc_id", "left").select(
        "doc_id", F.coalesce("_stored", F.lit(False)).alias("exists"), "title", "category",
        F.col("views").cast("bigint").alias("views"), F.col("likes").cast("bigint").alias("likes"), "is_active", "applied")


# --------------------------------------------------------------------------
def _one_per_key(new: DataFrame, columns: list[str], key: str, order: str | None) -> DataFrame:
    """``(key, _new)``: the row of ``new`` with the greatest ``order`` for each key."""
    row = F.struct(*columns)
    if order is None:
        return new.select(key, row.alias("_new"))
    return new.groupBy(key).agg(F.max_by(row, order).alias("_new"))


def replace_where(docs: DataFrame, new: DataFrame, key: str = "id", order: str | None = None) -> DataFrame:
    """Replace whole documents that share ``key`` with a row of ``new``; the key stays as stored.

    ``new`` has the collection's columns. Where it repeats keys, ``order``
    names a column whose greatest value wins; without it keys must be unique.
    """
    cols = [c for c in docs.columns if c != key]
    joined = docs.join(_one_per_key(new, cols, key, order), key, "left")
    return joined.select(key, *[F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
                                for c in cols]).select(*docs.columns)


def upsert_documents(docs: DataFrame, new: DataFrame, key: str = "id", order: str | None = None,
                     insert_only: bool = False) -> DataFrame:
    """``$set`` upsert by ``key``: non-null fields of ``new`` overwrite matches, unmatched rows are inserted.

    With ``insert_only`` (``$setOnInsert``) matched documents are left as they
    are and only unmatched rows are inserted. ``order`` is as in ``replace_where``.
    """
    cols = [c for c in docs.columns if c != key]
    incoming = _one_per_key(new, cols, key, order)
    if insert_only:
        updated = docs
    else:
        joined = docs.join(incoming, key, "left")
        updated = joined.select(key, *[F.coalesce(F.col("_new")[c], F.col(c)).alias(c) for c in cols]) \
                        .select(*docs.columns)
    inserts = incoming.join(docs.select(key), key, "left_anti").select(key, "_new.*").select(*docs.columns)
    return updated.unionByName(inserts)


def replacements(subs: DataFrame, docs: DataFrame) -> DataFrame:
    """Whole documents, under stored ids, from the latest accepted submission of each stored title.

    Of several documents with one title, the one with the lowest id is replaced.
    """
    cand = accepted_submissions(subs)
    latest = cand.groupBy("title_key").agg(F.max(F.struct("received_at", "submission_id")).alias("_last"))
    stored = docs.select("id", title_key(F.col("title")).alias("title_key")).where(F.col("title_key").isNotNull())
    targets = latest.join(stored.groupBy("title_key").agg(F.min("id").alias("id")), "title_key").select(
        "id", F.col("_last.submission_id").alias("submission_id"))
    return new_documents(cand.join(targets, "submission_id"), docs, F.col("id"), is_active=None)


def replace_report(replaced: DataFrame, new: DataFrame) -> DataFrame:
    """Every document of the collection after the replacement, and whether it is one of ``new``."""
    return replaced.join(new.select("id", F.lit(True).alias("_hit")), "id", "left").select(
        "id", F.coalesce("_hit", F.lit(False)).alias("replaced"), "title", "category", "content", "url",
        F.col("author.name").alias("author_name"), d.views().alias("views"), F.col("metrics.shares").alias("shares"),
        F.col("metadata.tags").alias("tags"))


# --------------------------------------------------------------------------
# Reference queries (DuckDB) for the reports of the edits.
UPDATE_WHERE_SQL = """WITH d AS (SELECT *, category = 'technology' AND coalesce(metadata.isActive, false) AS hit
           FROM article_docs)
SELECT id,
       CASE WHEN hit THEN coalesce(metrics.views, 0) + 10 ELSE metrics.views END AS views,
       CASE WHEN hit THEN coalesce(metrics.comments_count, 0) + 1 ELSE metrics.comments_count END AS comments_count,
       CASE WHEN hit THEN 'advanced' ELSE metadata.readingLevel END AS reading_level,
       CASE WHEN hit THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE updatedAt END AS updated_at
FROM d"""

DELETE_WHERE_SQL = """SELECT id, metrics.views AS views, metadata.isActive AS is_active,
       status.is_archived AS is_archived
FROM article_docs
WHERE NOT coalesce(NOT metadata.isActive OR status.is_archived OR metrics.views < 100, false)"""

APPEND_TO_ARRAY_SQL = """WITH d AS (
  SELECT *, coalesce(category = 'sports' AND metadata.isBreaking, false) AS hit FROM article_docs)
SELECT id,
       CASE WHEN hit THEN list_append(coalesce(metadata.tags, []::VARCHAR[]), 'victory') ELSE metadata.tags END AS tags,
       CASE WHEN hit THEN list_append(coalesce(media.gallery, []::VARCHAR[]), 'https://media.example/g/victory.jpg')
            ELSE media.gallery END AS gallery,
       CASE WHEN NOT hit THEN metadata.topics
            WHEN list_contains(coalesce(metadata.topics, []::VARCHAR[]), 'victory-celebration')
              THEN coalesce(metadata.topics, []::VARCHAR[])
            ELSE list_append(coalesce(metadata.topics, []::VARCHAR[]), 'victory-celebration') END AS topics
FROM d"""

UPDATE_ARRAY_ELEMENTS_SQL = """SELECT id, list_transform(comments, lambda c: CASE WHEN c.comment_id = 600000101 THEN
         struct_pack(comment_id := c.comment_id, user_name := c.user_name, content := c.content,
                     created_at := c.created_at, likes := CAST(25 AS INTEGER), is_approved := true) ELSE c END)
         AS comments
FROM article_docs WHERE len(list_filter(comments, lambda c: coalesce(c.comment_id = 600000101, false))) > 0"""
