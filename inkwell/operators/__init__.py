"""DataFrame -> DataFrame operators: reports, joins, windows, documents, marts,
edits, quality checks, search, deduplication and graph analysis."""
