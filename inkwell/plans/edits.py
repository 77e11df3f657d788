"""Jobs that ingest submissions and edit the document collection.

Every edit starts from the stored collection, writes the edited one as a new
version of its own table in the warehouse and returns its report. The change
feed alone goes on from what its last run wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.functions import docs as d
from inkwell.operators import document_edits, documents, edits, history, marts
from inkwell.plans.warehouse import built_once, rebuild, stage, table
from inkwell.sources import ingest
from inkwell.sources.store import key_match
from inkwell.sources.tables import load_documents, read_table
from inkwell.streaming.sinks import BatchFolderSink


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir)


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_submissions")


def _new_version(spark: SparkSession, data_dir: str, edit: str, edited: DataFrame) -> DataFrame:
    """Write ``edited`` once as the next collection version after ``edit`` and read that version back."""
    return table(spark, data_dir, f"article_docs_{edit}").write_and_read(edited)


# ingest -----------------------------------------------------------------------
def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_documents(_subs(spark, data_dir))


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes accepted submissions and quarantines rejected ones with their reason."""
    subs = _subs(spark, data_dir)
    result = stage(spark, ingest.validate_articles(subs), "validate_articles")
    judged = subs.join(result, "submission_id")
    table(spark, data_dir, "accepted_submissions").write(judged.where("accepted").drop("accepted", "reason"))
    table(spark, data_dir, "rejected_submissions").write(judged.where(~F.col("accepted")).drop("accepted"))
    return result


def insert_unique_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the inserted submissions to the collection under new ids."""
    subs, docs = _subs(spark, data_dir), _docs(spark, data_dir)
    result = stage(spark, edits.insert_unique_articles(subs, docs), "insert_unique_articles")
    inserted = edits.accepted_submissions(subs).join(
        result.where(F.col("outcome") == "inserted").select("submission_id"), "submission_id", "left_semi")
    _new_version(spark, data_dir, "insert_unique", docs.unionByName(edits.new_documents(inserted, docs)))
    return result


def upsert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the upserted collection as a new version."""
    subs, docs = _subs(spark, data_dir), _docs(spark, data_dir)
    result = stage(spark, edits.upsert_submissions(subs, docs), "upsert_submissions")
    _new_version(spark, data_dir, "upsert", edits.apply_upserts(subs, docs, result))
    return result


# change feed ----------------------------------------------------------------------
def apply_doc_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies new changes of the feed to the collection and reports every document the feed has named.

    The log lists each processed change with its outcome and the collection
    version that holds it. It is written last: after a crash the next run
    starts from the version that the log names, so nothing applies twice. A
    run without new changes writes nothing and returns the same report.
    Changes that took effect or not are counted by operation.

    Landed changes are kept. Documents that new ones name are worked out again
    from all their changes, so a change that lands late still takes its place.
    """
    landed = BatchFolderSink(spark, table(spark, data_dir, "doc_changes_landed").root)
    changes = read_table(spark, data_dir, "doc_changes")
    collection = table(spark, data_dir, "article_docs_changes")
    log = table(spark, data_dir, "doc_changes_log")
    done = log.read()
    last = None if done is None else done.first()
    stored = docs = _docs(spark, data_dir)
    run = 0
    if last is not None:
        docs, run = collection.read_version(last["collection"]), last["run"] + 1
        changes = changes.join(done, "change_id", "left_anti")
    if last is None or not changes.isEmpty():
        landed.write(changes, run)
        known = landed.read().where(F.col("batch") <= run).drop("batch")
        touched = changes.select("doc_id").distinct()
        known, stored = known.join(touched, "doc_id", "left_semi"), stored.join(touched, stored["id"] == touched["doc_id"], "left_semi")
        flagged = stage(spark, edits.applied_changes(known, stored), "flagged_changes")
        resolved = stage(spark, edits.resolve_changes(known, stored, flagged), "resolved_changes")
        version = collection.write(edits.collection_after_changes(known, docs, resolved))
        outcomes = flagged.select("change_id", "doc_id", "op", "applied")
        if last is not None:
            outcomes = done.join(resolved, "doc_id", "left_anti").select(*outcomes.columns).unionByName(outcomes)
        done = log.write_and_read(outcomes.withColumns({"collection": F.lit(version), "run": F.lit(run)}))
        table(spark, data_dir, "doc_changes_counts").write(edits.outcome_counts(done))
        docs = collection.read_version(version)
    return edits.changed_documents(done, docs)


_HISTORY = "article_docs_history", ("article_docs", "doc_changes")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    flagged = stage(spark, edits.applied_changes(read_table(spark, data_dir, "doc_changes"), docs), "history_changes")
    return history.document_history(docs, flagged)


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every version of every document, whole, with the time it was valid; reports their main fields."""
    return history.history_report(rebuild(spark, data_dir, *_HISTORY, lambda: _history(spark, data_dir)))


def documents_as_of(spark: SparkSession, data_dir: str, moment=None) -> DataFrame:
    """The whole collection as it stood at ``moment``, by default when the last day of changes began.

    Reads the written history, which is built again only after the collection or the feed has changed.
    """
    versions = built_once(spark, data_dir, *_HISTORY, lambda: _history(spark, data_dir))
    if moment is None:
        moment = versions.agg(F.date_trunc("day", F.max("valid_from")).alias("day")).first()["day"]
    return history.documents_as_of(versions, moment)


def refresh_author_scores_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings ``author_scores`` up to date for the authors the change feed touches, old and new.

    Totals per author and tag uses are kept for the stored collection. What
    the changed documents counted before is taken off and what they count now
    is added, so the authors' other documents aren't read again. The mart
    keeps untouched rows, replaces touched ones and drops touched authors
    left without active documents.
    """
    docs = _docs(spark, data_dir)
    resolved = stage(spark, edits.resolve_changes(read_table(spark, data_dir, "doc_changes"), docs), "refresh_resolved")
    before = stage(spark, docs.join(resolved.select(F.col("doc_id").alias("id")), "id", "left_semi"), "refresh_before")
    after = edits.assemble_documents(resolved, docs.schema)
    keys = marts.AUTHOR_SCORE_KEYS
    authors = [c.alias(k) for k, c in marts.author_keys().items()]
    touched = before.select(*authors).unionByName(after.select(*authors)).distinct()

    def updated(name: str, totals_of: Callable[[DataFrame], DataFrame], by: list[str]) -> DataFrame:
        stored = built_once(spark, data_dir, name, ("article_docs",), lambda: totals_of(docs))
        of_touched = stored.join(touched, key_match(stored, touched, keys), "left_semi")
        return marts.updated_totals(of_touched, totals_of(before), totals_of(after), by)

    result = stage(spark, marts.scores_of_totals(updated("author_totals", marts.author_totals, keys),
                                                 updated("author_tag_uses", marts.author_tag_uses, [*keys, "tag"])), "refresh_scores")
    mart = table(spark, data_dir, "author_scores")
    current = mart.read()
    if current is not None:
        kept = current.join(touched, key_match(current, touched, keys), "left_anti")
        mart.write(kept.unionByName(result.select(*current.columns)))
    else:
        mart.write(result)
    return result


# edits ------------------------------------------------------------------------------
def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the edited collection as a new version; reports from that version."""
    return edits.update_where_report(
        _new_version(spark, data_dir, "update_where", edits.update_where(_docs(spark, data_dir))))


def append_to_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the edited collection as a new version; reports from that version."""
    return edits.append_to_array_report(
        _new_version(spark, data_dir, "append_to_array", edits.append_to_array(_docs(spark, data_dir))))


def update_array_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the edited collection as a new version; reports the edited documents."""
    return edits.update_array_elements_report(
        _new_version(spark, data_dir, "update_array_elements", edits.update_array_elements(_docs(spark, data_dir))))


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the remaining collection as a new version and how many were deleted; reports the kept documents."""
    docs = _docs(spark, data_dir)
    kept = _new_version(spark, data_dir, "delete_where", edits.delete_where(docs))
    table(spark, data_dir, "delete_where_counts").write(
        spark.createDataFrame([(docs.count() - kept.count(), kept.count())], "deleted long, kept long"))
    return edits.delete_where_report(kept)


def edit_documents(spark: SparkSession, data_dir: str, script: list[document_edits.Edit] | None = None) -> DataFrame:
    """Applies a script of edits (by default the editors' regular one); writes the edited collection and the matches of each edit."""
    script = document_edits.tidy_up_script() if script is None else script
    edited = stage(spark, document_edits.edit_documents(_docs(spark, data_dir), script), "edit_documents")
    table(spark, data_dir, "edit_documents_counts").write(document_edits.matched_counts(edited, len(script)))
    written = _new_version(spark, data_dir, "edit_documents", edited.drop("matched"))
    refused = F.filter("comments", lambda c: F.coalesce(~c["is_approved"], F.lit(False)))
    return written.select("id", F.col("status.is_archived").alias("is_archived"), d.views().alias("views"), d.likes().alias("likes"),
                          F.col("metadata.topics").alias("topics"), F.coalesce(F.size(refused), F.lit(0)).alias("refused_comments"))


def replace_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the collection with documents replaced by new submissions of their title; reports every document."""
    docs = _docs(spark, data_dir)
    new = stage(spark, edits.replacements(_subs(spark, data_dir), docs), "replacements")
    return edits.replace_report(_new_version(spark, data_dir, "replace", edits.replace_where(docs, new)), new)


def publish_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds new articles with their comments and raises the authors' running totals.

    One batch over three collections: accepted submissions whose normalised
    title is new become documents (linked to the comments already filed
    under their title), and each author's totals in the authors statistics
    collection grow by the new articles and their real views. The report has
    one row per author who gained articles.
    """
    subs, docs = _subs(spark, data_dir), _docs(spark, data_dir)
    comments = read_table(spark, data_dir, "doc_comments")
    outcomes = edits.insert_unique_articles(subs, docs)
    inserted = edits.accepted_submissions(subs).join(
        outcomes.where(F.col("outcome") == "inserted").select("submission_id"), "submission_id", "left_semi")
    new_docs = stage(spark, edits.new_documents(inserted, docs), "publish_new_docs")
    linked = documents.link_comment_ids(new_docs, comments)
    new_docs = new_docs.drop("commentIds").join(
        linked.withColumnRenamed("comment_ids", "commentIds"), "id").select(*docs.columns)
    gains = (new_docs.groupBy(d.author_name().alias("author_name"))
             .agg(F.count("*").alias("new_articles"), d.total(d.views()).alias("new_views")))
    totals = documents.author_profiles(docs).select("author_name", "articles", "total_views")
    t = totals.withColumnRenamed("author_name", "_n")
    report = (gains.join(t, gains["author_name"].eqNullSafe(t["_n"]), "left").drop("_n")
              .select("author_name", "new_articles", "new_views",
                      (F.coalesce("articles", F.lit(0)) + F.col("new_articles")).alias("total_articles"),
                      (F.coalesce("total_views", F.lit(0)) + F.col("new_views")).alias("total_views")))
    report = stage(spark, report, "publish_report")
    _new_version(spark, data_dir, "publish", docs.unionByName(new_docs))
    table(spark, data_dir, "published_comments").write(
        comments.join(new_docs.select(F.col("title").alias("article_title")), "article_title", "left_semi"))
    table(spark, data_dir, "authors_stats").write(documents.author_profiles(docs.unionByName(new_docs)))
    return report
