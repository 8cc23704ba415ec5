"""Removing word sequences that an earlier document has, found by recompression.

Every word has a global name, the hash of its bytes. Rounds of recompression
then name pairs: a hash splits all names into left and right ones, and each left
name followed by a right one becomes the name of the pair. At last runs of one
name count as that name. All this looks at neighbours only, so equal passages
get equal names, but for up to three words at either end. The most telling name
in the middle of a window of words is its anchor.

Spark groups the anchors of all documents. Windows whose anchor two documents
share are then compared word for word, by the hash of the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.storage import is_member, membership, written
from turnout.llm.words import SMALL_SLICE, hash_spans, hash_windows, mix, slices, text_bytes, word_spans

#: Rounds of pairing, and the words that may be named otherwise at each end of a passage then.
ROUNDS, EDGE = 2, 3

#: Windows that a task holds before it settles what they share.
HELD = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a null doc_id, which comes after all others.
LAST_ID = (1 << 63) - 1


def name_pairs(names: np.ndarray, text: np.ndarray, size: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: the names, texts and sizes (rows for words and for bytes) that follow."""
    right = mix(names + np.uint64(turn + 1)) & np.uint64(1) > 0
    pair = ~right[:-1] & right[1:] & (text[:-1] == text[1:])
    out, size = names.copy(), size.copy()
    out[:-1][pair] = mix(names[:-1][pair] * _ODD + names[1:][pair])
    size[:, :-1][:, pair] += size[:, 1:][:, pair]
    stay = np.ones(len(names), bool)
    stay[1:] = ~pair
    return out[stay], text[stay], size[:, stay]


def anchors(words: np.ndarray, length: np.ndarray, text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window within one text starts, and its anchor."""
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    names, owner, size = words, text, np.stack([np.ones(len(words), np.int64), length])
    for turn in range(ROUNDS):
        names, owner, size = name_pairs(names, owner, size, turn)
    # The name of most letters comes first, as it is the rarest, and then the least hash.
    rank = (63 - np.minimum(size[1], 63)).astype(np.uint64) << np.uint64(58) | names >> np.uint64(6)
    rank = np.repeat(rank, size[0])
    least = rank[EDGE:EDGE + n].copy()
    for k in range(EDGE + 1, window - EDGE):
        np.minimum(least, rank[k:k + n], out=least)
    starts = np.flatnonzero(text[:n] == text[window - 1:])
    return starts, least[starts]


def _text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, length and text number of each word, and the first word of each text."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends) if len(starts) else np.zeros(0, np.uint64), ends - starts, np.repeat(np.arange(len(texts)), np.diff(first)), first


def _shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """anchor: of at least two documents with different ids."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for lo, hi in slices(batch.column("text"), SMALL_SLICE):
                words, length, text, _ = _text_words(batch.column("text")[lo:hi])
                starts, found = anchors(words, length, text, window)
                new = np.ones(len(found), bool)  # neighbours mostly have the same one
                new[1:] = (found[1:] != found[:-1]) | (text[starts[1:]] != text[starts[:-1]])
                found, own = found[new], ids[lo:hi][text[starts[new]]]
                order = np.argsort(found)
                found, own = found[order], own[order]
                heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
                if len(heads):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[heads].view(np.int64)), pa.array(np.minimum.reduceat(own, heads)), pa.array(np.maximum.reduceat(own, heads))],
                        ["anchor", "low", "high"])

    return (docs.select("id", "text").mapInArrow(find, "anchor long, low long, high long")
            .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("anchor"))


def _settled(hashes: np.ndarray, ids: np.ndarray, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Windows in the order of words: those of a smaller id here too as `sure` rows, neighbours in one, and the others one by one."""
    order = np.lexsort((ids, hashes))
    ranked, owners = hashes[order], ids[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    later = np.zeros(len(ids), bool)
    later[order] = owners > owners[np.flatnonzero(new)][np.cumsum(new) - 1]
    del order, ranked, owners, new
    sure, others = np.flatnonzero(later), np.flatnonzero(~later)
    before = sure[:-1]
    heads = np.flatnonzero(np.append(True, (at[sure[1:]] != at[before] + 1) | (ids[sure[1:]] != ids[before]) | (keys[sure[1:]] != keys[before]))) if len(sure) else sure
    rows = np.concatenate([sure[heads], others])
    n = np.concatenate([np.diff(np.append(heads, len(sure))), np.ones(len(others), int)])
    spread = mix(at[sure[heads]].astype(np.uint64) + ids[sure[heads]].view(np.uint64) * _ODD)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([spread, hashes[others]]).view(np.int64)), pa.array(np.arange(len(rows)) < len(heads)),
         pa.array(ids[rows]), pa.array(keys[rows]), pa.array(at[rows]), pa.array(n.astype(np.int32))],
        ["window", "sure", "id", "key", "at", "n"])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """id, key, at, n: windows that start at words at .. at + n - 1 and also in a document of a smaller id.

    `docs` has id, key and text. What two texts of one task share is settled
    there, so a window comes to the shuffle once a task, however common it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(membership(_shared_anchors(docs, window)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_numpy()
            for lo, hi in slices(batch.column("text"), SMALL_SLICE):
                words, length, text, first = _text_words(batch.column("text")[lo:hi])
                starts, found = anchors(words, length, text, window)
                starts = starts[is_member(shared.value, found)]
                of = text[starts]
                held.append((hash_windows(words, window)[starts], ids[lo:hi][of], keys[lo:hi][of], (starts - first[of]).astype(np.int32)))
                n += len(starts)
                if n >= HELD:
                    yield _settled(*map(np.concatenate, zip(*held)))
                    held, n = [], 0
        if n:
            yield _settled(*map(np.concatenate, zip(*held)))

    rows = docs.select("id", "key", "text").mapInArrow(find, "window long, sure boolean, id long, key int, at int, n int")
    least = F.min("id").over(Window.partitionBy("window", "sure"))
    return rows.withColumn("least", least).where("sure or id > least").select("id", "key", "at", "n")


def drop_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and `text` of what is kept, words joined by one space.

    A word goes if a window of `window` consecutive words that covers it also
    starts in a document with a smaller doc_id. Windows are judged on the input.
    Null ids come after all others, and rows with equal ids don't affect each
    other. A null text has no words.
    """
    if window < 2 * EDGE + 1:
        raise ValueError(f"a window needs at least {2 * EDGE + 1} words")
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.hash("text").alias("key"), "text")
    gone = written(repeated_windows(keyed, window).groupBy("id", "key").agg(F.collect_set(F.struct("at", "n")).alias("gone")))
    # Texts that lose nothing stay where they are; only the others meet what they lose.
    losing = docs.sparkSession.sparkContext.broadcast(membership(gone.select(F.xxhash64("id", "key").alias("row"))))

    def pick(batches: Iterator[pa.RecordBatch], loses: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_member(losing.value, batch.column("row").to_numpy().view(np.uint64)) == loses))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo, hi in slices(whole.column("text"), SMALL_SLICE):
                batch, out = whole.slice(lo, hi - lo), []
                lost = batch.column("gone") if "gone" in batch.schema.names else pa.nulls(len(batch))
                for text, gone in zip(batch.column("text").to_pylist(), lost):
                    words = (text or "").encode().split()
                    n = len(words)
                    if gone.is_valid:
                        at, more = (gone.values.field(k).to_numpy() for k in (0, 1))
                        edges = np.bincount(at, minlength=n + 1) - np.bincount(at + more + window - 1, minlength=n + 1)
                        words = list(compress(words, np.cumsum(edges)[:n] == 0))
                    kept = b" ".join(words)
                    out.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out))], ["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    result = "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"
    rows = keyed.withColumn("row", F.xxhash64("id", "key"))
    whole = rows.mapInArrow(lambda batches: keep(pick(batches, False)), result)
    cut = rows.mapInArrow(lambda batches: pick(batches, True), rows.schema).join(gone, ["id", "key"], "left")
    return whole.unionByName(cut.select("doc_id", "text", "gone").mapInArrow(keep, result))
