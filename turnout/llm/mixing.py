"""Mixing sources to target weights along a low-discrepancy schedule.

The words of each source form one stream: its documents in shuffled order, then
the same again for a second pass. Streams are cut into blocks of equal length.
A golden-ratio sequence mapped through the sources' cumulative targets deals
the slots of the mix to the sources, and the k-th slot of a source takes its
k-th block. Any stretch of the mix so holds the sources near their targets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
#: 2^64 divided by the golden ratio: the step of the schedule's points.
GOLDEN_STEP = 0x9E3779B97F4A7C15
#: Documents, and slots, of one source that are put in order together.
GROUP = 1 << 14


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: `share` of all words, split by weight.

    No source gives over `most` times its size; what is above goes to the
    others by weight, again and again until none is above.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and the mix as pieces of them in the order of `slot`.

    Sources in code-point order, null last, have `weights` in turn. The first
    table has a row for each row of `docs` (doc_id, source, text): doc_id,
    text_hash, size, source_size, target and `place`, which tells rows apart.
    The second has place, slot, first_word and n_words; `place` and the words
    are those of the document, repeats counted. A null or empty text has size
    0 and is never taken; repeated rows are separate documents. Only the
    totals of the sources, which are named collections, come to the driver.
    """
    spark = docs.sparkSession
    sized = settle(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    quotas = [min(round(t), math.floor(most * s)) for t, s in zip(targets, sizes)]
    sources = spark.createDataFrame(
        [(i, r[0], r[1], targets[i], quotas[i], r[2] // GROUP + 1) for i, r in enumerate(totals)],
        "number int, name string, source_size long, target double, quota long, groups long")

    # A place in the shuffled stream of the source, first by group, then within it.
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash"), 11) / float(1 << 53)
    dealt = (sized.withColumn("chance", chance).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("group", F.floor(F.col("chance") * F.col("groups"))))
    rows = Window.partitionBy("number", "group").orderBy("chance", "doc_id", "text_hash")
    so_far = rows.rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("number", "group").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(
                  Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("words"))
    placed = settle(
        dealt.withColumn("turn", F.row_number().over(rows))
        .withColumn("inside", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
        .join(before, ["number", "group"])
        .select("doc_id", "text_hash", "size", "source_size", "target", "number", "quota",
                F.struct("number", "group", "turn").alias("place"), (F.col("before") + F.col("inside")).alias("start")))

    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    pieces = (passes.withColumn("from", begin).withColumn("to", F.least(begin + F.col("size"), "quota"))
              .where(F.col("from") < F.col("to"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("from") / block_words),
                                                        F.floor((F.col("to") - 1) / block_words))))
              .withColumn("first", F.greatest("from", F.col("block") * block_words))
              .withColumn("last", F.least("to", (F.col("block") + 1) * block_words)))
    taken = (pieces.join(_schedule(spark, [-(-q // block_words) for q in quotas]), ["number", "block"])
             .select("place", "slot", (F.col("first") - F.col("from")).alias("first_word"),
                     (F.col("last") - F.col("first")).alias("n_words")))
    return placed.drop("number", "quota", "start"), taken


def _schedule(spark, blocks: list[int]) -> DataFrame:
    """number, block, slot: a slot for each of the `blocks` of each source, well spread."""
    edges = np.cumsum(np.array(blocks, np.float64)) / max(1, sum(blocks))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            point = (slot.astype(np.uint64) * np.uint64(GOLDEN_STEP)) / 2.0**64
            number = np.minimum(np.searchsorted(edges, point, side="right"), len(edges) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), pa.array(slot)], ["number", "slot"])

    dealt = spark.range(sum(blocks)).mapInArrow(deal, "number int, slot long").withColumn("group", F.floor(F.col("slot") / GROUP))
    counts = dealt.groupBy("number", "group").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(
        Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    needed = spark.createDataFrame(list(enumerate(blocks)), "number int, blocks long")
    ranked = (dealt.withColumn("turn", F.row_number().over(Window.partitionBy("number", "group").orderBy("slot")))
              .join(before.drop("n"), ["number", "group"])
              .select("number", (F.col("before") + F.col("turn") - 1).alias("block"), "slot")
              .join(F.broadcast(needed), "number").where("block < blocks").drop("blocks"))
    # The points give a source a few slots too few or too many; missing ones follow at the end.
    short = (needed.join(counts.groupBy("number").agg(F.sum("n").alias("n")), "number", "left")
             .withColumn("n", F.coalesce("n", F.lit(0))).where("n < blocks")
             .select("number", F.explode(F.sequence("n", F.col("blocks") - 1)).alias("block")))
    return ranked.unionByName(short.withColumn("slot", F.lit(sum(blocks)) + F.col("block")))


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """doc_id, text_hash, size, source_size, target, taken, first_slot, last_slot: a row for each row of `docs`.

    The slots say where in the mix the first and the last of its words stand;
    they are null for documents that it doesn't take.
    """
    sized, pieces = mix_sources(docs, **options)
    words = pieces.groupBy("place").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
    return (sized.join(words, "place", "left")
            .select("doc_id", "text_hash", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot", "last_slot"))
