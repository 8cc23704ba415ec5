"""Linking documents whose word shingles overlap, by prefixes under several orders.

Two sets as alike as asked for must share one of the first few shingles of each,
whatever order all shingles are put in. The first order brings candidates
together: shingles that many documents have come last in it, so the prefixes
hold rare ones. The sets of a candidate pair are intersected for their exact
distance; that they share a prefix shingle under further orders as well is
looked at afterwards, and holds for every pair that is close. The first shingle that two sets
share also bounds what they can share in all: no more than either has from that
place on. Copies with many changes begin with shingles of their own, so they
don't meet each other. Sets are large and most pairs
are not close, so a small bitmap of each set first tells how far apart two sets
are at least; only sets that may still link travel to a comparison.

Groups of near copies would make pairs by the square of their size. Hence each
document is first compared with a few hubs only, documents whose shingles many
others have. Then only documents of different groups are left to compare. Where
many of them share a shingle, they meet by size class: a document looks only at
the sizes that it can still link with after the shingles it has for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.components import components
from turnout.llm.storage import is_member, membership, written
from turnout.llm.words import SLICE_BYTES, hash_spans, hash_windows, lower, mix, slices, text_bytes, word_spans

#: Words in a shingle.
SHINGLE = 5
#: Orders that a pair's prefixes are held against, besides the one that finds it.
MORE_ORDERS = 2
#: A shingle found twice by so many tasks' counts comes after all rarer ones.
COMMON = 16
#: Rounds in which each document is compared with one hub.
ROUNDS = 3
#: Documents compared with one centre by one task.
STAR = 128
#: Sets that share a shingle meet by size class if there are more of them.
CROWD = 64

#: Bits of the maps that are sent to all tasks, of which there are several.
SMALL_MAP = 1 << 24
#: Bytes of a shingle's hash that are compared. Two sets of 1,000 mistake a shingle once in a million pairs.
KEPT_BYTES = 5

#: Whether sets a and b may link if the shingle at hand is the first that both have; `rest` counts from it on.
_MAY_LINK = "100 * {a}.n >= {percent} * {b}.n and 100 * {b}.n >= {percent} * {a}.n and (100 + {percent}) * least({a}.rest, {b}.rest) >= {percent} * ({a}.n + {b}.n)"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, in order.

    Letters A-Z count as lower case. A text of fewer words is one shingle.
    """
    data, offsets = text_bytes(texts)
    data = lower(data)
    starts, ends, first = word_spans(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words, count = hash_spans(data, starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(texts)), count)
    full = np.flatnonzero(text[:max(0, len(words) - SHINGLE + 1)] == text[SHINGLE - 1:])
    owners, hashes = [text[full]], [hash_windows(words, SHINGLE)[full]]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        owners.append(short)
        hashes.append(hash_windows(words, n)[first[short]] + np.uint64(n) if len(short) else np.zeros(0, np.uint64))
    text, shingles = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.append(True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1]))
    return text[new], shingles[new]


def prefix_sizes(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of a set of n of which one must be shared by any set that is alike enough."""
    return n - (n * percent + 99) // 100 + 1


class _Sets:
    """The shingle sets of a slice of documents, with a key for each set and each row."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        self.text, self.shingles = shingle_sets(texts)
        self.n = np.bincount(self.text, minlength=len(texts))
        sums = np.zeros(len(texts), np.uint64)
        np.add.at(sums, self.text, mix(self.shingles))
        self.node = np.where(self.n > 0, mix(sums + self.n.astype(np.uint64)), np.uint64(0))
        self.row = mix(self.node + ids.astype(np.uint64) * _ODD)


def link_overlapping(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and text_key for each row of `docs` (doc_id, text).

    Two documents link when 100 times the number of shared shingles is at least
    `percent` times the number that either has. component_id is the least
    doc_id that links lead to, text_key a hash of the text. Texts without words
    link with nothing; equal sets always link. Rows may repeat; a null id is the
    least of none.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    counted = written(_count(docs))
    rows = counted.where("n is not null")
    common = membership(counted.where("times is not null").groupBy("node").agg(F.sum("times").alias("times")).where(f"times >= {COMMON}").select("node"), SMALL_MAP)
    firsts = rows.where("n > 0").groupBy("node").agg(F.min(F.struct("id", "row"))["row"].alias("row"))
    context = docs.sparkSession.sparkContext
    chosen = context.broadcast(membership(firsts.select("row"), SMALL_MAP))

    # Shingles that at least two sets have in their prefixes.
    lists = _prefixes(docs, percent, chosen, context.broadcast(common))
    least, most, size = (f("node").over(Window.partitionBy("shingle")) for f in (F.min, F.max, F.count))
    shared = written(lists.select("*", least.alias("least"), most.alias("most"), size.alias("size")).where("least <> most").drop("least", "most"))
    nodes = written(shared.select("node").distinct())
    sets = written(_sets(docs, chosen, context.broadcast(membership(nodes, SMALL_MAP))))

    # Every set against a hub: one whose shingles many others have, as the origin of many copies does.
    near = found = None
    weights = written(shared.groupBy("node").agg(F.sum("size").alias("weight")))
    for turn in range(ROUNDS):
        chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4)) == 0  # other hubs in each round
        lists = _rooted(shared.join(weights, "node"), found)
        hubs = (lists.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct(chance if turn else F.lit(True), "weight", "node", "root", "n", "rest")).alias("hub"))
                .where("low <> high").select("shingle", "hub"))
        pairs = (lists.alias("a").join(hubs, "shingle").where("hub.root <> root and " + _MAY_LINK.format(a="hub", b="a", percent=percent))
                 .groupBy("node").agg(F.max(F.struct("hub.weight", "hub.node"))["node"].alias("centre")))
        linked = _compare(pairs, sets, percent)
        near = written(linked if near is None else near.unionByName(linked))
        found = components(near)

    # Then sets of different components.
    more = _compare(candidates(_rooted(shared, found), percent), sets, percent)
    found = components(near.unionByName(more))

    classes = rows.select("doc_id", "node").join(found, "node").groupBy("root").agg(F.min("doc_id").alias("least"))
    sets_found = found.join(classes, "root").select("node", "least")
    own = rows.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("own"))
    return (rows.select("doc_id", "node", "n", "text_key").join(own, "node", "left").join(sets_found, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "own", "doc_id").alias("component_id"), "text_key"))


def _rooted(lists: DataFrame, found: DataFrame | None) -> DataFrame:
    """`lists` with the root of each node's component, so far as links are found."""
    if found is None:
        return lists.withColumn("root", F.col("node"))
    return lists.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))


def candidates(lists: DataFrame, percent: int) -> DataFrame:
    """node, centre: sets of different roots that may link, by `lists` (shingle, node, n, rest, size, root).

    The first of a pair is the smaller one. `size` is the number of sets that
    have the shingle.
    """
    apart = lists.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("shingle")
    lists = lists.join(apart, "shingle")

    def size_class(n: str) -> str:
        return f"if(size > {CROWD}, cast(floor(8 * log2({n})) as int), 0)"

    small = lists.where(f"(100 + {percent}) * rest >= {percent} * 2 * n").withColumn("class", F.expr(size_class("n")))
    large = (lists.withColumn("from", F.expr(f"({percent} * n + 99) div 100")).withColumn("to", F.expr(f"least(n, (100 + {percent}) * rest div {percent} - n)"))
             .where("from <= to").withColumn("class", F.explode(F.expr(f"sequence({size_class('from')}, {size_class('to')})"))))
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") == F.col("b.class"))
    other = F.expr("a.root <> b.root and (a.n < b.n or a.n = b.n and a.node < b.node) and " + _MAY_LINK.format(a="a", b="b", percent=percent))
    return small.alias("a").join(large.alias("b"), same & other).select(F.col("a.node").alias("node"), F.col("b.node").alias("centre")).distinct()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Sets]]:
    for batch in batches:
        for lo, hi in slices(batch.column("text"), SLICE_BYTES // 2):  # sets take more room than words
            part = batch.slice(lo, hi - lo)
            yield part, _Sets(part.column("id").to_numpy(), part.column("text"))


def _count(docs: DataFrame) -> DataFrame:
    """A row for each document, and one for each shingle that a slice of documents has more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "id", "text_key", "node", "row", "n", "times"]
        for part, sets in _slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names[:3]), pa.array(sets.node.view(np.int64)), pa.array(sets.row.view(np.int64)), pa.array(sets.n.astype(np.int64)), pa.nulls(len(part), pa.int64())], names)
            ordered = np.sort(sets.shingles)
            heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, int)
            times = np.diff(np.append(heads, len(ordered)))
            some = ordered[heads[times > 1]]
            none = pa.nulls(len(some), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(some.view(np.int64)), none, none, pa.array(times[times > 1].astype(np.int64))], names)

    return docs.mapInArrow(count, "doc_id long, id long, text_key long, node long, row long, n long, times long")


def _prefixes(docs: DataFrame, percent: int, chosen: Broadcast, common: Broadcast) -> DataFrame:
    """shingle, node, n, rest: the prefix of each different set, rare shingles first, and how many are left from each on."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _slices(batches):
            own = is_member(chosen.value, sets.row)[sets.text]
            text, shingles = sets.text[own], sets.shingles[own]
            order = np.lexsort((mix(shingles), is_member(common.value, shingles), text))
            text, shingles = text[order], shingles[order]
            place = np.arange(len(text)) - np.searchsorted(text, text)
            head = place < prefix_sizes(sets.n, percent)[text]
            yield pa.RecordBatch.from_arrays([pa.array(shingles[head].view(np.int64)), pa.array(sets.node[text[head]].view(np.int64)), pa.array(sets.n[text[head]]), pa.array((sets.n[text] - place)[head])], ["shingle", "node", "n", "rest"])

    return docs.mapInArrow(find, "shingle long, node long, n long, rest long")


def _sets(docs: DataFrame, chosen: Broadcast, nodes: Broadcast) -> DataFrame:
    """node, n, bits, shingles: the different sets that may have links, as bitmaps and as the upper bytes of sorted hashes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _slices(batches):
            rows = np.flatnonzero(is_member(chosen.value, sets.row) & is_member(nodes.value, sets.node) & (sets.n > 0))
            ends = np.searchsorted(sets.text, rows, "right")
            packed = sets.shingles.view(np.uint8).reshape(-1, 8)[:, 8 - KEPT_BYTES:]
            raw = [packed[end - sets.n[row]:end].tobytes() for row, end in zip(rows, ends)]
            bits = [_parities(sets.shingles[end - sets.n[row]:end]) for row, end in zip(rows, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(sets.node[rows].view(np.int64)), pa.array(sets.n[rows].astype(np.int64)), pa.array(bits, pa.binary()), pa.array(raw, pa.binary())], ["node", "n", "bits", "shingles"])

    return docs.mapInArrow(find, "node long, n long, bits binary, shingles binary")


def _parities(shingles: np.ndarray) -> bytes:
    """A bitmap of about one bit for each shingle; a bit tells whether an odd number of them fall on it."""
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(size - 1)).view(np.int64), minlength=size) & 1).tobytes()


def _least_difference(one: bytes, two: bytes) -> int:
    """The least number of shingles that only one of two sets has: each changes one bit."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(two, np.uint8)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def _rate(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs` that may link by their bitmaps."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("total").to_numpy()
            least = np.array([_least_difference(a, b) for a, b in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist())], np.int64)
            yield batch.select(["node", "centre"]).filter(pa.array(100 * (total - least) >= percent * (total + least)))

    one, two = sets.select("node", F.col("n").alias("n_one"), F.col("bits").alias("one")), sets.select(F.col("node").alias("centre"), F.col("n").alias("n_two"), F.col("bits").alias("two"))
    return (pairs.join(one, "node").join(two, "centre").select("node", "centre", (F.col("n_one") + F.col("n_two")).alias("total"), "one", "two")
            .mapInArrow(rate, "node long, centre long"))


def _prefix(shingles: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The shingles of a set's prefix under one of the further orders."""
    ranks = mix(shingles + np.uint64(order))
    return np.sort(np.partition(ranks, (k := int(prefix_sizes(np.int64(len(ranks)), percent))) - 1)[:k])


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (node, centre) that link."""
    pairs = written(_rate(pairs, sets, percent))
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / STAR).cast("int").alias("parts"))
    used = pairs.sparkSession.sparkContext.broadcast(membership(pairs.select(F.explode(F.array("node", "centre")).alias("node")).distinct(), SMALL_MAP))
    sets = sets.select("node", "shingles").where(F.pandas_udf(lambda nodes: pd.Series(is_member(used.value, nodes.to_numpy().view(np.uint64))), "boolean")("node"))
    centres = (parts.join(sets, parts["centre"] == sets["node"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("centre", "part", F.lit(None).cast("long").alias("node"), "shingles"))
    others = (pairs.join(parts, "centre").join(sets, "node")
              .select("centre", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = prefixes = None
        for batch in batches:
            out = []
            for of, node, raw in zip(*(batch.column(c).to_pylist() for c in ("centre", "node", "shingles"))):
                wide = np.zeros((len(raw) // KEPT_BYTES, 8), np.uint8)
                wide[:, 8 - KEPT_BYTES:] = np.frombuffer(raw, np.uint8).reshape(-1, KEPT_BYTES)
                shingles = wide.view(np.uint64).ravel()
                if node is None:
                    centre, prefixes = shingles, [_prefix(shingles, k, percent) for k in range(MORE_ORDERS)]
                    continue
                both = _shared(centre, shingles)
                union = len(centre) + len(shingles) - both
                if 100 * both >= percent * union and all(_shared(p, _prefix(shingles, k, percent)) for k, p in enumerate(prefixes)):
                    out.append((node, of))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 2)], ["node", "centre"])

    return (centres.unionByName(others).repartition("centre", "part").sortWithinPartitions("centre", "part", F.asc_nulls_first("node"))
            .mapInArrow(compare, "node long, centre long"))


def _shared(one: np.ndarray, two: np.ndarray) -> int:
    """The number of values that two sorted arrays of distinct values share."""
    at = np.searchsorted(one, two)
    return int((one[np.minimum(at, len(one) - 1)] == two).sum())
