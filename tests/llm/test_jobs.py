"""The ready-made jobs and the pipeline over the stored tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from inkwell.llm import jobs

needs_pieces = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_repeated_passages_digest(spark, small_dir):
    docs = {r.doc_id: r.text or "" for r in jobs.read(spark, small_dir, "documents").collect()}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in docs.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    for r in jobs.repeated_passages(spark, small_dir).collect():
        words = split[r.doc_id]
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_document_shards_digest(spark, odd_dir):
    docs = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()))
                   for r in jobs.read(spark, odd_dir, "documents").collect())
    got = jobs.document_shards(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == docs
    assert {r.law for r in got} == {"rows"} and {r.shard for r in got} == set(range(24))


@pytest.mark.parametrize("job", ["simhash_groups", "toxicity_scores", "benchmark_leaks", "licence_scan", "quality_scores",
                                 "nearest_vectors", "repeated_passages", "languages", "vantage_neighbours", "hard_negative_pairs",
                                 "dataset_manifest", pytest.param("piece_ids", marks=needs_pieces)])
def test_jobs_take_odd_rows(spark, odd_dir, job):
    result = getattr(jobs, job)(spark, odd_dir)
    rows = result.count()
    if job not in ("benchmark_leaks", "nearest_vectors", "vantage_neighbours", "hard_negative_pairs"):
        assert rows == jobs.read(spark, odd_dir, "documents").count()


@needs_pieces
def test_pipeline_keeps_clean_documents(spark, mid_dir):
    docs = jobs.read(spark, mid_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, mid_dir).cache()
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count() and kept.join(docs, "doc_id", "left_anti").count() == 0
    encoded = corpus_pipeline.run(spark, mid_dir)
    assert encoded.where("n_pieces > 0").count() > 300


@needs_pieces
def test_encoded_documents_tell_whether_they_can_be_decoded(spark, mid_dir):
    docs = spark.createDataFrame([(1, "A plain text.", "en", "a"), (2, "It holds the space mark \u2581 itself.", "en", "a")],
                                 "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.round_trip for r in corpus_pipeline.encode(spark, docs, mid_dir).collect()}
    assert got == {1: True, 2: False}
