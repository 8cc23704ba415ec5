"""Phrases that occur more often than their parts would let one expect.

Documents are read in shards. Each shard keeps an index of its words that can be
searched from both ends: a phrase is an interval in the order of what follows it
and one in the order of what precedes it. Putting a word before or after a phrase
narrows both, so all phrases of a length come from those one word shorter, with
their counts. Spark adds the counts of all shards up.

A phrase is as frequent as `least` only if its parts are, so longer phrases are
looked for only where the shorter ones were frequent in the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.storage import is_member, membership, written
from turnout.llm.words import hash_spans, hash_windows, lower, mix, slices, text_bytes, word_spans

#: Words of one language that are indexed together.
SHARD_WORDS = 1 << 20
#: Characters that end a piece of text: no phrase goes across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"

_BEFORE, _AFTER = 0, 1


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Phrases:
    """Phrases of one length: their words, and where they lie in the two orders of an index."""

    def __init__(self, words: np.ndarray, starts: tuple[np.ndarray, np.ndarray], sizes: np.ndarray):
        self.words, self.starts, self.sizes = words, starts, sizes

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words[keep], (self.starts[0][keep], self.starts[1][keep]), self.sizes[keep])


class ShardIndex:
    """A Burrows-Wheeler index, in both directions, of word numbers in which 0 ends a piece.

    Each direction orders the places of the text by the `depth` words from there
    on. That is enough for phrases of one word more, and no longer ones are asked for.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.text, self.depth, self.base = words, depth, int(words.max(initial=0)) + 1
        self.counts = np.bincount(words, minlength=self.base)
        self.beside, self.steps = {}, {}

    def _next(self, side: int) -> np.ndarray:
        """The word beside each place, in the order of that side."""
        if side not in self.beside:
            text = self.text if side == _BEFORE else self.text[::-1]
            columns = [np.roll(text, -k) for k in range(self.depth)]
            if self.base ** self.depth >= 1 << 63:
                order = np.lexsort(columns[::-1])
            else:
                key = columns[0].astype(np.int64)
                for column in columns[1:]:
                    key = key * self.base + column
                order = np.argsort(key)
            self.beside[side] = text[order - 1]
        return self.beside[side]

    def _step(self, side: int) -> np.ndarray:
        """The row of the place one word further out, for each row."""
        if side not in self.steps:
            self.steps[side] = np.empty(len(self.text), np.int32)
            self.steps[side][np.argsort(self._next(side), kind="stable")] = np.arange(len(self.text), dtype=np.int32)
        return self.steps[side]

    def single_words(self) -> Phrases:
        starts = np.cumsum(self.counts) - self.counts
        return Phrases(np.arange(1, self.base, dtype=np.int32)[:, None], (starts[1:], starts[1:]), self.counts[1:])

    def extend(self, phrases: Phrases, side: int, again: bool = True) -> Phrases:
        """All phrases with one more word before (0) or after (1) the given ones.

        `again` says whether words will be put on this side of the result too.
        """
        rows = _ranges(phrases.starts[side], phrases.sizes)
        key = np.repeat(np.arange(len(phrases.sizes)) * self.base, phrases.sizes) + self._next(side)[rows]
        if again:
            order = np.argsort(key)
            key = key[order]
        else:
            key.sort()
        heads = np.flatnonzero(np.diff(key, prepend=-1))
        old, word = np.divmod(key[heads], self.base)
        sizes = np.diff(np.append(heads, len(key)))
        own = self._step(side)[np.minimum.reduceat(rows[order], heads)] if again and len(heads) else heads
        other = phrases.starts[1 - side][old] + heads - (np.cumsum(phrases.sizes) - phrases.sizes)[old]
        parts = [word.astype(np.int32)[:, None], phrases.words[old]]
        found = Phrases(np.hstack(parts if side == _BEFORE else parts[::-1]), (own, other) if side == _BEFORE else (other, own), sizes)
        return found.where(word > 0)


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hashes of the words in order, with 0 before each piece; each different hash, and its word."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    ends_piece = np.isin(data, np.frombuffer(BREAKS, np.uint8))
    starts, ends, first = word_spans(np.where(ends_piece, np.uint8(32), data), offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), pa.array([], pa.string())
    hashes = hash_spans(data, starts, ends)
    piece = np.concatenate([[0], np.cumsum(ends_piece)])[starts] + np.repeat(np.arange(len(texts)), np.diff(first))
    known, at = np.unique(hashes, return_index=True)
    length = ends[at] - starts[at]
    spelled = pa.Array.from_buffers(pa.string(), len(at), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)]).astype(np.int32)), pa.py_buffer(data[_ranges(starts[at], length)])])
    return np.insert(hashes, np.flatnonzero(np.diff(piece, prepend=-1)), 0), known, spelled


def phrase_keys(phrases: np.ndarray) -> np.ndarray:
    """One number for each row of word hashes."""
    return hash_windows(phrases.ravel(), phrases.shape[1])[::phrases.shape[1]]


def _own_hashes(lang: str, hashes: np.ndarray) -> np.ndarray:
    """Hashes of words that differ between languages; 0 stays."""
    seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    return np.where(hashes > 0, mix(hashes ^ seed), np.uint64(0))


def _by_shard(batches: Iterator[pa.RecordBatch], count: Callable[[str, list[tuple]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """`count` for the words of each language in turn, SHARD_WORDS at a time."""
    waiting, sizes = {}, {}
    for batch in batches:
        for lang in batch.column("lang").unique():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            lang = lang.as_py()
            for lo, hi in slices(texts):
                part = read_words(texts[lo:hi])
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part[0])
                if sum(sizes.values()) >= SHARD_WORDS:  # the largest language goes first
                    most = max(sizes, key=sizes.get)
                    sizes.pop(most)
                    yield from count(most, waiting.pop(most))
    for lang in list(waiting):
        yield from count(lang, waiting.pop(lang))


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, w1, n: how often each word occurs in `docs` (lang, text), and its number w1 in phrases."""
    def count(lang: str, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        every, counts = np.unique(np.concatenate([p[0] for p in parts]), return_counts=True)
        hashes, at = np.unique(np.concatenate([p[1] for p in parts]), return_index=True)
        words = pa.concat_arrays([p[2] for p in parts]).take(pa.array(at))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, pa.array(_own_hashes(lang, hashes).view(np.int64)),
                                          pa.array(counts[every > 0])], ["lang", "word", "w1", "n"])

    counted = docs.mapInArrow(lambda batches: _by_shard(batches, count), "lang string, word string, w1 long, n long")
    return counted.groupBy("lang", "word", "w1").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """w1, w2, ..., n: how often each phrase of `length` words occurs in `docs` (lang, text).

    `frequent` is a membership map of `phrase_keys` of shorter phrases; those
    with parts that aren't in it are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    names = [f"w{k}" for k in range(1, length + 1)]

    def count(lang: str, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        known, words = np.unique(np.concatenate([*(p[0] for p in parts), np.zeros(1, np.uint64)]), return_inverse=True)
        parts.clear()
        known, index = _own_hashes(lang, known), ShardIndex(words.astype(np.int32), length - 1)
        found = index.single_words()
        for n in range(1, length + 1):
            if n > 1:
                found = index.extend(found, n % 2, n + 2 <= length)
            size = min(n, length - 1)  # of the longest phrases, both parts must be frequent
            for lo in range(n - size + 1):
                found = found.where(is_member(shared.value, phrase_keys(known[found.words[:, lo:lo + size]])))
        for lo in range(0, len(found.sizes), 1 << 17):
            rows = known[found.words[lo:lo + (1 << 17)]].view(np.int64)
            yield pa.RecordBatch.from_arrays([*(pa.array(column) for column in rows.T), pa.array(found.sizes[lo:lo + (1 << 17)])], [*names, "n"])

    counted = docs.mapInArrow(lambda batches: _by_shard(batches, count), ", ".join(f"{name} long" for name in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n"))


def _frequent_map(phrases: DataFrame) -> np.ndarray:
    """A membership map of the `phrase_keys` of the column `phrase`."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, size = batch.column("phrase"), pc.list_value_length(batch.column("phrase"))
            for own in size.unique():
                rows = words.filter(pc.equal(size, own)).flatten().to_numpy().view(np.uint64).reshape(-1, own.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(phrase_keys(rows).view(np.int64))], ["key"])

    return membership(phrases.select("phrase").mapInArrow(keys, "key long"))


def mine_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to `most_words` words and occur `a` times, `least` or more.
    Cut in two, the parts occur l and r times among n words; the score is a
    million times a * a / (l * r), rounded down, at the cut where it is lowest.
    A phrase goes if a longer one that holds it occurs in `covered` percent of
    its places or more. Equal scores rank by `a`, then by the phrase.

    `docs` has lang (null: und) and text (null: no words); other columns are
    left aside, repeated rows count as often as they occur, and an empty table
    gives no phrases.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = written(count_words(docs))
    single = words.select(F.array("w1").alias("phrase"), "n", "lang")
    frequent, found = single.where(F.col("n") >= least), None
    for length in range(2, most_words + 1):
        counted = count_phrases(docs, length, _frequent_map(frequent)).where(F.col("n") >= least)
        longer = written(counted.select(F.array(*counted.columns[:-1]).alias("phrase"), F.col("n").alias("a")))
        found = longer if found is None else found.union(longer)
        frequent = frequent.select("phrase").union(longer.select("phrase"))

    size = F.size("phrase")
    inner = F.expr("explode(flatten(transform(sequence(2, size(phrase) - 1), k -> transform(sequence(1, size(phrase) - k + 1), at -> slice(phrase, at, k)))))")
    covers = found.where(size > 2).select(inner.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = found.join(covers, "phrase", "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).drop("longer")

    parts = single.unionByName(found.select("phrase", F.col("a").alias("n")), allowMissingColumns=True)
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * a as decimal(38,0)) div (cast(l as decimal(19,0)) * r)")
    best = (kept.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("first", F.slice("phrase", 1, F.col("cut"))).withColumn("rest", F.slice("phrase", F.col("cut") + 1, size))
            .join(parts.toDF("first", "l", "lang"), "first").join(parts.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")
            .groupBy("phrase", "a").agg(F.max("lang").alias("lang"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.score", "best.l", "best.r"))

    # Spelling is looked up for what can be among the first only, ties included.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = best.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
    spelled = (first.select("*", F.posexplode("phrase").alias("at", "w1")).join(words.select("w1", "word"), "w1")
               .groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (spelled.withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
