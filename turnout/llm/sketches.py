"""Document fingerprints as invertible Bloom lookup sketches.

A text is a set of short paragraphs: lines, cut further after words that a hash
picks, so that an edit moves no boundary but its own. Each paragraph digest is
added to three of the sketch's cells. Subtracting the sketches of two versions
cancels what they share, and peeling cells that hold one digest recovers the
digests that differ. When that fails, it is done again with larger sketches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.words import hash_spans, mix, slices, text_bytes, word_spans

#: Cells of the sketch that serves as the fingerprint; three parts of equal size.
CELLS = 18
#: One of so many words ends a paragraph within a line.
CUT = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every paragraph; repeats in a text get digests of their own."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = hash_spans(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    new = np.ones(len(words), bool)
    new[1:] = (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1]) | (words[:-1] % np.uint64(CUT) == 0)
    heads = np.flatnonzero(new)
    place = np.arange(len(words)) - np.repeat(heads, np.diff(np.append(heads, len(words))))
    digests, text = mix(np.add.reduceat(mix(words + place.astype(np.uint64) * _ODD), heads)), text[heads]
    order = np.lexsort((digests, text))
    digests, text = digests[order], text[order]
    same = np.zeros(len(text), bool)
    same[1:] = (digests[1:] == digests[:-1]) & (text[1:] == text[:-1])
    runs = np.flatnonzero(~same)
    again = np.arange(len(text)) - np.repeat(runs, np.diff(np.append(runs, len(text))))
    return text, mix(digests + again.astype(np.uint64) * _ODD)


class Sketches:
    """Sketches of many texts: counts, digest sums and check sums, a row for each text."""

    def __init__(self, n_texts: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(n_texts * cells, np.int64)
        self.sums, self.checks = np.zeros((2, n_texts * cells), np.uint64)

    def add(self, text: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> Sketches:
        sign = np.broadcast_to(np.asarray(sign, np.int64), len(text))
        for part in range(3):
            at = text * self.cells + part * (self.cells // 3) + (mix(digests + np.uint64(3 + 2 * part)) % np.uint64(self.cells // 3)).astype(np.int64)
            np.add.at(self.counts, at, sign)
            np.add.at(self.sums, at, digests * sign.view(np.uint64))
            np.add.at(self.checks, at, mix(digests ^ _ODD) * sign.view(np.uint64))
        return self

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(0, self.cells)
        out.counts, out.sums, out.checks = self.counts - other.counts, self.sums - other.sums, self.checks - other.checks
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number and digest of all that was recovered, and which texts were recovered whole."""
        text, digests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while True:
            at = np.flatnonzero(np.abs(self.counts) == 1)
            sign = self.counts[at]
            found = self.sums[at] * sign.view(np.uint64)
            pure = self.checks[at] * sign.view(np.uint64) == mix(found ^ _ODD)
            at, sign, found = at[pure] // self.cells, sign[pure], found[pure]
            order = np.lexsort((found, at))
            at, sign, found = at[order], sign[order], found[order]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1]) | (found[1:] != found[:-1])
            if not new.any():
                break
            self.add(at[new], found[new], -sign[new])
            text.append(at[new])
            digests.append(found[new])
        whole = ~((self.counts != 0) | (self.sums != 0)).reshape(-1, self.cells).any(1)
        return np.concatenate(text), np.concatenate(digests), whole

    def texts(self) -> list[str]:
        """Each sketch as text: base64 of its cells."""
        cells = np.stack([self.counts.view(np.uint64), self.sums, self.checks], 1).reshape(-1, self.cells * 3)
        return [base64.b64encode(row.tobytes()).decode() for row in cells]


def differing(n_texts: int, ours: tuple[np.ndarray, np.ndarray], theirs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every paragraph that only one of two versions has."""
    open_, cells, found = np.ones(n_texts, bool), CELLS, []
    while open_.any():
        number = np.cumsum(open_) - 1
        pair = [Sketches(open_.sum(), cells).add(number[text[own]], digests[own]) for text, digests in (ours, theirs) if (own := open_[text]) is not None]
        text, digests, whole = pair[0].minus(pair[1]).peel()
        rows = np.flatnonzero(open_)
        found.append((rows[text[whole[text]]], digests[whole[text]]))
        open_[rows[whole]] = False
        cells *= 3
    return np.concatenate([f[0] for f in found] or [[]]).astype(int), np.concatenate([f[1] for f in found] or [[]])


def likeness(n_texts: int, ours: tuple[np.ndarray, np.ndarray], theirs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shared paragraphs over all paragraphs of both versions; 1 if neither has any."""
    size = np.bincount(ours[0], minlength=n_texts) + np.bincount(theirs[0], minlength=n_texts)
    apart = np.bincount(differing(n_texts, ours, theirs)[0], minlength=n_texts)
    return np.where(size > 0, (size - apart) / np.maximum(size + apart, 1), 1.0)


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how like they are.

    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next for each row of `docs` (doc_id, text). In the edited text the
    last third is replaced by the beginning of the next document in descending
    order of doc_id; after the last comes the first. Null ids come last, rows
    with equal ids in order of a hash of their text; null text is empty.

    Documents are dealt to ranges of ids, and each range also gets the first
    document of the next. Only the ranges' limits come to the driver, as many
    as there are shuffle partitions.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 100 * n)).first()[0]
    limits = np.unique(np.array(limits or [], np.int64))

    def ranges(doc_id: pd.Series) -> np.ndarray:
        """Ranges in descending order of ids; null ids are in the last."""
        known = doc_id.notna().to_numpy()
        out = np.full(len(doc_id), len(limits))
        out[known] = len(limits) - np.searchsorted(limits, doc_id[known].astype(np.int64))
        return out

    part = F.pandas_udf(lambda x: pd.Series(ranges(x)), "int")
    heads = sorted(docs.select("doc_id").groupBy(part("doc_id").alias("range")).agg(F.max("doc_id")).collect())
    if not heads:
        return spark.createDataFrame([], VERSIONS)
    before = {head: heads[k - 1][0] for k, (_, head) in enumerate(heads)}  # the first's goes to the last range
    tails = F.pandas_udf(lambda x: pd.Series([before.get(None if pd.isna(i) else int(i), -1) for i in x.astype(object)]), "int")
    rows = docs.withColumn("range", part("doc_id")).withColumn("tail", F.lit(False))
    ends = docs.withColumn("range", tails("doc_id")).where("range >= 0").withColumn("tail", F.lit(True))
    ordered = (rows.union(ends).repartition(n, "range")
               .sortWithinPartitions("range", "tail", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "text"))
    return ordered.select("doc_id", "text", "tail").mapInArrow(_compare_neighbours, VERSIONS)


VERSIONS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; rows with `tail` are there to be compared with only."""
    kept = None
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            rows = pa.Table.from_batches([batch.slice(lo, hi - lo)])
            rows = pa.concat_tables([kept, rows]).combine_chunks() if kept else rows
            kept = rows.slice(len(rows) - 1)
            own = np.flatnonzero(~rows["tail"].to_numpy()[:-1])
            if not len(own):
                continue
            texts = rows["text"].to_pylist()
            edited = []
            for i in own:
                third = len(texts[i]) // 3
                edited.append(texts[i][:len(texts[i]) - third] + texts[i + 1][:third])
            text, digests = paragraph_digests(rows["text"].combine_chunks())
            number = np.full(len(rows) + 1, -1)
            number[own] = np.arange(len(own))
            ours, nexts = number[text], number[text - 1]
            ours, nexts = (ours[ours >= 0], digests[ours >= 0]), (nexts[nexts >= 0], digests[nexts >= 0])
            changed = paragraph_digests(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].combine_chunks().take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(Sketches(len(own), CELLS).add(*ours).texts()), pa.array(Sketches(len(own), CELLS).add(*changed).texts()),
                pa.array(likeness(len(own), ours, changed)), pa.array(likeness(len(own), ours, nexts)),
            ], [x.split()[0] for x in VERSIONS.split(", ")])
