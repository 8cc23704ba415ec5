"""Jobs over a folder of corpus tables: each takes (spark, data_dir) and reads `<table>.parquet` there."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import (
    chats,
    contexts,
    languages,
    mixing,
    overlaps,
    pages,
    phrases,
    ranking,
    repeats,
    segmentation,
    sketches,
    templates,
    vectors,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed share of the documents each, by a checksum of doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and keep decision of every vector, at a cosine of 0.9."""
    return vectors.link_vectors(_table(spark, data_dir, "embeddings"))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return templates.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.taken_words(_table(spark, data_dir, "documents")).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return pages.extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return sketches.fingerprint_versions(_table(spark, data_dir, "documents"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document, and whether the best decodes to its text."""
    encoded = segmentation.encode_n_best(_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    return encoded.select("doc_id", F.size(F.col("segmentations")[0]["ids"]).alias("n_pieces"), "segmentations", "restored")


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    scored = contexts.score_texts(_table(spark, data_dir, "documents"), _fold(10) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).drop("learned")


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, at a Jaccard similarity of 0.8 of five-word shingles."""
    return overlaps.link_overlapping(_table(spark, data_dir, "documents")).drop("text_key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = languages.train_letter_models(docs.where(_fold(4) != 2))
    return languages.identify_languages(docs.select("doc_id", "text", (_fold(4) == 2).alias("held_out")), models).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages that an earlier one has."""
    return repeats.drop_repeats(_table(spark, data_dir, "documents")).drop("text")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find items that leaked into the corpus."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of every conversation as it is read back from its formatted text."""
    return chats.read_conversations(chats.format_conversations(_table(spark, data_dir, "conversations")))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of each language."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
