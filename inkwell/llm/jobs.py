"""Ready-to-run jobs over the stored corpus tables: each takes (spark, data_dir) and returns its full result.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars)
and, where a job needs them, ``labels``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm import (
    contamination,
    hard_negatives,
    hilbert,
    inner_products,
    language,
    licences,
    merkle,
    pieces,
    quality,
    repeats,
    simhash,
    toxicity,
    vantage,
)
from inkwell.llm.samples import crc_fold
from inkwell.session import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_groups(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them are in repeated passages, and a digest of the words that stay."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def _learnable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that a model may learn from: four of five folds; the fifth is held out."""
    return read(spark, data_dir, "labels").where(crc_fold("doc_id", 5) != 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from labels of the documents that aren't held out."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _learnable(spark, data_dir)))
    return scored.select("doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from trusted good documents that aren't held out."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, _learnable(spark, data_dir)))
    return scored.select("doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, from two of three folds of the documents."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_language(docs.where(crc_fold("doc_id", 3) != 1))
    return language.identify_language(docs, model).select(
        "doc_id", (crc_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased: one row for each document and item."""
    return contamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licence it is a copy of, and the licences that its lines give notice of."""
    return licences.scan_licences(read(spark, data_dir, "documents"), licences.known_licences(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one, with components in 256ths."""
    return inner_products.top_products(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5, scale=256.0)


def vantage_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return vantage.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each positive of every fiftieth vector. A seventh of the labels is moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's Merkle proof, and whether it still holds after line breaks were lost in half of the texts."""
    docs = read(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    harmed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    now = F.when(harmed, merkle.row_digest(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    manifest = merkle.merkle_manifest(docs, merkle.row_digest(*fields, "text"), "source", "doc_id", F.col("doc_id"), now.alias("now"))
    siblings = F.array_join(F.flatten(F.transform("proof", lambda s: F.array(s["before"], s["after"]))), "")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("now", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Each document's shard and place in it, along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        "source", "lang")
    placed = hilbert.curve_shards(docs, ["source", "lang", "size"], shards, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> pieces.PieceModel:
    """The SentencePiece model ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they spell its text again."""
    encoded = pieces.encode_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), piece_model(), check_col="round_trip")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "round_trip")
