"""Dropping lines whose template recurs across documents.

A fixed-depth tree parses each line: first by its number of tokens, then by its
leading tokens. Tokens with digits are variable fields. At a leaf, lines that
agree in all but one stretch of the remaining tokens share a template in which
that stretch is a variable field as well. Each line so belongs to a handful of
templates that depend on its own words only: counts add up in any order, and a
lost task gives the same templates when it runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.components import components
from turnout.llm.storage import settle, written
from turnout.llm.words import SMALL_SLICE, hash_spans, mix, slices, text_bytes, word_spans

#: Levels of leading tokens in the tree.
DEPTH = 3
#: Stretches of the remaining tokens that may vary, one at a time.
STRETCHES = 3
#: Fewer tokens than this after the leading ones must all agree.
LEAST_REST = 6
#: Ranges of hashes in the sketch of a text, and how many of them make a band.
BINS, BAND = 128, 8
#: Share of word pairs that copies have in common at least.
ALIKE = 0.875

_ORDER = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)


def line_templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and line number of each line with words, and its templates (0: none)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, int), np.zeros(0, int), np.zeros((0, STRETCHES + 1), np.uint64)
    hashes = hash_spans(data, starts, ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    hashes[digits[ends] > digits[starts]] = 1
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    line = breaks[starts] - breaks[offsets[text]]
    new = np.ones(len(starts), bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    heads = np.flatnonzero(new)
    count = np.diff(np.append(heads, len(starts)))
    place = np.arange(len(starts)) - np.repeat(heads, count)
    rest = np.repeat(count - DEPTH, count)
    stretch = np.where(place < DEPTH, -1, (place - DEPTH) * STRETCHES // np.maximum(rest, 1))
    placed = mix(hashes + place.astype(np.uint64) * _ORDER)
    out = np.zeros((len(heads), STRETCHES + 1), np.uint64)
    for k in range(STRETCHES + 1):
        fixed = np.where(stretch == k, np.uint64(0), placed)
        out[:, k] = mix(np.add.reduceat(fixed, heads) + (count * 8 + k).astype(np.uint64) * _ORDER) | np.uint64(1)
    out[count < DEPTH + LEAST_REST, :STRETCHES] = 0
    # Without a word of its own a line says nothing but its fields, such as a row of numbers.
    fixed = np.concatenate([[0], np.cumsum(hashes != 1)])
    ends = np.append(heads, len(starts))[1:]
    out[fixed[ends] == fixed[heads]] = 0
    return text[heads], line[heads], out


def text_sketches(texts: pa.Array) -> np.ndarray:
    """The least hash of each text's word pairs in each of `BINS` ranges of hashes (0: none): equal ones tell the share of pairs that two texts have in common."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    out = np.full(len(texts) * BINS, _LAST)
    if len(starts):
        pairs = hash_spans(data, starts, ends)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs[:-1] += np.where(text[1:] == text[:-1], pairs[1:], np.uint64(0)) * _ORDER
        pairs = mix(pairs)
        np.minimum.at(out, text * BINS + (pairs % np.uint64(BINS)).astype(int), pairs // np.uint64(BINS) + np.uint64(1))
    return np.where(out == _LAST, np.uint64(0), out).reshape(-1, BINS)


def copy_groups(sketched: DataFrame) -> DataFrame:
    """node, root: the texts (`key`) that are copies of others, and one text for each group of copies.

    Copies have at least `ALIKE` of their word pairs in common, by their
    sketches. Texts that agree in a whole band of the sketch meet there, and each
    is compared with one of them only, so large groups stay cheap.
    """
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, BINS) for name in ("sketch", "other"))
            close = ((a == b) & (a > 0)).sum(1) >= ALIKE * ((a > 0) | (b > 0)).sum(1)
            yield batch.select(["key", "centre"]).filter(pa.array(close))

    banded = sketched.select("key", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("key").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = banded.join(centres, "band").where("key <> centre").select("key", "centre").distinct()
    each = sketched.select("key", "sketch")
    return components(met.join(each, "key").join(each.toDF("centre", "other"), "centre")
                      .select("key", "centre", "sketch", "other").mapInArrow(alike, "key long, centre long"))


def recurring_templates(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """template: those found in at least `min_docs` documents that are otherwise different.

    Copies of one document count once, also if they differ in a few words.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text"), SMALL_SLICE):
                texts = batch.column("text")[lo:hi]
                text, _, templates = line_templates(texts)
                pairs = np.stack([np.repeat(text, templates.shape[1]).astype(np.uint64), templates.ravel()], 1)
                pairs = np.unique(pairs[pairs[:, 1] > 0], axis=0)
                sketches = text_sketches(texts)
                bands = sketches.reshape(len(texts), -1, BAND)
                filled = bands.any(2)
                bands = mix((bands * _ORDER ** np.arange(1, BAND + 1, dtype=np.uint64)).sum(2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))
                short = np.where(sketches > 0, sketches % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[lo:hi],
                     pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1, dtype=np.uint64)).astype(np.int32), pa.array(pairs[:, 1].copy().view(np.int64))),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(filled.sum(1))]).astype(np.int32), pa.array(bands[filled].view(np.int64))),
                     pa.array([row.tobytes() for row in short], pa.binary())],
                    ["key", "templates", "bands", "sketch"])

    sketched = written(docs.select(F.xxhash64("text").alias("key"), "text")
                       .mapInArrow(find, "key long, templates array<long>, bands array<long>, sketch binary").dropDuplicates(["key"]))
    return (sketched.select("key", "templates").join(copy_groups(sketched), F.col("key") == F.col("node"), "left")
            .select(F.explode("templates").alias("template"), F.coalesce("root", "key").alias("root")).distinct()
            .groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("template"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """`docs` with such lines gone from `text`, and n_lines and n_dropped added.

    Lines end at a line feed. Blank lines stay. A null text stays null, with no
    lines. Repeated rows are documents of their own, alike in all results. The
    columns n_lines and n_dropped replace any of that name.
    """
    docs = docs.drop("n_lines", "n_dropped")
    key = F.xxhash64("text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text"), SMALL_SLICE):
                text, line, templates = line_templates(batch.column("text")[lo:hi])
                row, kind = np.nonzero(templates)
                yield pa.RecordBatch.from_arrays(
                    [pc.take(batch.column("key")[lo:hi], pa.array(text[row])), pa.array(line[row].astype(np.int32)), pa.array(templates[row, kind].view(np.int64))],
                    ["key", "line", "template"])

    lines = docs.select(key.alias("key"), "text").mapInArrow(find, "key long, line int, template long")
    recurring = settle(recurring_templates(docs, min_docs))
    gone = lines.join(recurring, "template").groupBy("key").agg(F.collect_set("line").alias("gone"))
    kept = F.filter(F.col("__each"), lambda x, i: ~F.array_contains("__gone", i))
    return (docs.withColumn("__key", key).join(gone.toDF("__key", "__gone"), "__key", "left")
            .withColumn("__each", F.split("text", "\n"))
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_lines", F.coalesce(F.size("__each"), F.lit(0)))
            .withColumn("n_dropped", F.coalesce(F.size("__gone"), F.lit(0)))
            .select(*docs.columns, "n_lines", "n_dropped"))
