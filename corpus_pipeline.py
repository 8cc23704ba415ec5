"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes (spark, docs, data_dir), where docs has the columns of the table
`documents`, and returns them for the next stage; the last adds the ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import languages, mixing, overlaps, segmentation, templates
from turnout.llm.jobs import piece_model
from turnout.llm.storage import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; others and texts without letters go."""
    models = languages.train_letter_models(docs)
    if models is None:
        raise ValueError("no document has a language label, so no language can be told from another")
    return languages.identify_languages(docs, models).where("not rejected").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without recurring lines; documents that had nothing else go."""
    found = templates.drop_recurring_lines(docs).where(r"n_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least doc_id of each group of near copies."""
    kept = (overlaps.link_overlapping(docs).where("component_id is null or doc_id = component_id")
            .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__kept")).distinct())
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    return (keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__kept")), "left_semi")
            .dropDuplicates(["doc_id", "__key"]).select(*docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number.

    Each file holds a random share of the documents in the order of the mix, so
    that the sources stay near their targets throughout.
    """
    taken = (mixing.taken_words(docs).where("size > 0").groupBy("doc_id", "text_hash")
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("__times"),
                  F.min("first_slot").alias("__first"), F.max("last_slot").alias("__last"))
             .where("__times > 0").withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"}))
    return (docs.withColumn("__key", F.xxhash64("text"))
            .join(taken, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__hash")))
            .withColumn("__turn", F.explode(F.sequence(F.lit(1), "__times")))
            .sortWithinPartitions(F.when(F.col("__turn") == 1, F.col("__first")).otherwise(F.col("__last")))
            .select(*docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their best segmentations into token ids."""
    return segmentation.encode_n_best(docs, piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near copies", keep_one_of_each),
    ("mix", mix_to_targets),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
