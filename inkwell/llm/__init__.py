"""Operators for preparing text corpora: deduplication, filtering, labelling, search and tokenising.

Every operator takes a DataFrame and column names and returns a DataFrame.
Work on text runs in Arrow batches with numpy; Spark partitions, shuffles and
joins the results. Nothing outside this package imports it.
"""
