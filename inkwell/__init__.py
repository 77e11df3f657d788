"""inkwell: news-platform analytics on Spark.

Engagement reports, rankings and trends, author and source marts, text search,
deduplication, validation and bulk edits of nested article documents, the
author-article-tag graph and streaming event counters, all expressed as
DataFrame functions over one shared data model and planned by Catalyst.

Sub-packages:

* ``inkwell.functions`` -- column expressions shared by every job (rounding,
  rates, reporting periods, tokenising, name building).
* ``inkwell.sources``   -- typed loads of the relational store, the document
  collection and the raw event log; JSON ingest; versioned table writes.
* ``inkwell.operators`` -- the reports, marts, edits, search, dedup and graph
  operators, each ``DataFrame -> DataFrame``.
* ``inkwell.streaming`` -- Structured Streaming jobs over the event log.
* ``inkwell.plans``     -- ready-to-run jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
