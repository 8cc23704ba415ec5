"""Code lengths of texts under a context-tree weighting model of their bytes.

A text is read as its words in lower case, each with a space after it, and a line
feed at the end. Every byte is eight binary choices. For each choice, and each
context of up to DEPTH bytes before it, the model has a Krichevsky-Trofimov
estimate; the tree of contexts weighs the estimates of all depths by how well
each would have coded the corpus.

The model grows with the corpus and isn't sent round whole. Documents are dealt
to blocks. A block lists the byte sequences and words that it has; Spark counts
them over all blocks, works out the tree, one group of contexts at a time, and
returns to each block the probabilities of just those that it listed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.storage import written
from turnout.llm.words import SMALL_SLICE, hash_spans, lower, slices, text_bytes, word_spans

#: Bytes of context. A byte with its context is a number of 8 * (DEPTH + 1) bits, nearest byte first, the byte itself last.
DEPTH = 5
#: Depth of the contexts that are worked out together; those above them are few.
TOP = 2
#: Documents in a block.
BLOCK = 8192
#: Added to each token's count in the base score.
SMOOTH = 0.1

_END = 10


def byte_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with its context, where each text begins in them; the same for hashes of its words."""
    data, offsets = text_bytes(texts)
    data = lower(data)
    starts, ends, first = word_spans(data, offsets)
    length = ends - starts
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    begin = np.concatenate([[0], np.cumsum(length + 1)])
    stream = np.full(begin[-1] + len(texts), 32, np.uint8)
    inside = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    stream[inside + np.repeat(begin[:-1] + text - starts, length)] = data[inside]
    heads = begin[first] + np.arange(len(texts) + 1)
    stream[heads[1:] - 1] = _END
    codes = stream.astype(np.int64)
    for k in range(1, DEPTH + 1):
        before = np.concatenate([np.full(k, _END, np.uint8), stream])[:len(stream)]
        for m in range(k):  # a text begins after line feeds, whatever came before it
            at = heads[:-1] + m
            before[at[at < len(stream)]] = _END
        codes |= before.astype(np.int64) << (8 * (DEPTH + 1 - k))
    words = hash_spans(data, starts, ends).view(np.int64) if len(starts) else np.zeros(0, np.int64)
    return codes, heads, words, first


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by 6."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


class Level:
    """Counts of the binary choices in the contexts of one depth."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, bits: np.ndarray):
        self.keys, self.at = np.unique(nodes, return_inverse=True)
        self.ones = np.bincount(self.at, counts * bits, len(self.keys))
        self.zeros = np.bincount(self.at, counts * (1 - bits), len(self.keys))
        self.own_log = _log_kt(self.zeros, self.ones)
        self.log = self.own_log
        self.weight = np.ones(len(self.keys))

    def weigh(self, children: np.ndarray) -> None:
        """Half for this context's own estimate, half for those of the longer ones."""
        self.log = math.log(0.5) + np.logaddexp(self.own_log, children)
        self.weight = np.exp(math.log(0.5) + self.own_log - self.log)

    def blend(self, bits: np.ndarray, longer: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Probability of each bit; a longer context that was never seen has no say."""
        ones, zeros, weight = self.ones[self.at], self.zeros[self.at], self.weight[self.at]
        own = (np.where(bits > 0, ones, zeros) + 0.5) / (ones + zeros + 1)
        return np.where(seen, weight * own + (1 - weight) * longer, own)

    def seen(self) -> np.ndarray:
        return (self.ones + self.zeros > 0)[self.at]


class ContextTree:
    """The contexts of TOP to DEPTH bytes below one or more contexts of TOP bytes, for one of a byte's eight choices.

    The choices share no estimates, so one is worked out at a time, in an eighth of the memory.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, step: int):
        symbol = codes & 255
        self.bits = symbol >> (7 - step) & 1
        choice = 1 << step | symbol >> (8 - step)
        self.levels = {d: Level(codes >> (8 * (DEPTH + 1 - d)) << 8 | choice, counts, self.bits) for d in range(TOP, DEPTH + 1)}
        for d in range(DEPTH - 1, TOP - 1, -1):
            child, parent = self.levels[d + 1], self.levels[d]
            of = np.zeros(len(child.keys), np.int64)
            of[child.at] = parent.at
            parent.weigh(np.bincount(of, child.log, len(parent.keys)))

    def bit_probabilities(self) -> tuple[np.ndarray, np.ndarray]:
        """Of the bit of each code, and whether its context of TOP bytes was seen."""
        p = seen = np.zeros(len(self.bits), bool)
        for d in range(DEPTH, TOP - 1, -1):
            p, seen = self.levels[d].blend(self.bits, p, seen), self.levels[d].seen()
        return p, seen


class TreeTop:
    """The contexts of fewer than TOP bytes, from the sums of those below them."""

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray):
        self.levels = []
        for _ in range(TOP):  # nodes are a context and a choice; drop the farthest byte of the context
            nodes, at = np.unique(nodes >> 16 << 8 | nodes & 255, return_inverse=True)
            zeros, ones, logs = (np.bincount(at, x, len(nodes)) for x in (zeros, ones, logs))
            weight = np.exp(-np.logaddexp(0, logs - _log_kt(zeros, ones)))
            logs = math.log(0.5) + np.logaddexp(_log_kt(zeros, ones), logs)
            self.levels.append((nodes, zeros, ones, weight))

    def blend(self, nodes: np.ndarray, bits: np.ndarray, longer: np.ndarray, seen: np.ndarray) -> np.ndarray:
        for keys, zeros, ones, weight in self.levels:
            nodes = nodes >> 16 << 8 | nodes & 255
            if not len(keys):
                return np.full(len(bits), 0.5)
            at = np.minimum(np.searchsorted(keys, nodes), len(keys) - 1)
            known = keys[at] == nodes
            n0, n1, w = zeros[at] * known, ones[at] * known, weight[at]
            own = (np.where(bits > 0, n1, n0) + 0.5) / (n0 + n1 + 1)
            longer, seen = np.where(seen, w * own + (1 - w) * longer, own), n0 + n1 > 0
        return longer


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of each row of `docs` (doc_id, text) by a model of those where `learn` holds.

    doc_id, learned, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are the words in lower case (A-Z) and one end. base_score is the
    log10 probability by smoothed token counts, score by the context tree, of
    the same tokens. A null text has the end only. Rows may repeat.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learned"))
    sizes = docs.groupBy("learned").count().collect()
    n_learned = sum(r[1] for r in sizes if r[0])
    n_blocks = sum(r[1] for r in sizes) // BLOCK + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int"))
    listed = written(docs.repartition("block").select("block", "learned", "text").mapInArrow(_list_block, "word boolean, key long, n long, block int")
                     .groupBy("word", "key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")))
    known = listed.where("word and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = known[0] + n_learned, known[1] + (n_learned > 0)

    groups = listed.where("not word").withColumn("context", F.shiftright("key", 8 * (DEPTH + 1 - TOP))).groupBy("context")
    tops = (groups.applyInArrow(_top_nodes, "node long, zeros double, ones double, log double")
            .withColumn("node", F.shiftright("node", 16) * 256 + F.pmod("node", F.lit(256)))
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log"))).toArrow())
    # One node for each choice after each byte: 65,536 at most.
    columns = [tops[c].to_numpy() for c in ("node", "zeros", "ones", "log")]
    top = docs.sparkSession.sparkContext.broadcast(TreeTop(columns[0] >> 8 << 16 | columns[0] & 255, *columns[1:]))

    def probabilities(group: pa.Table) -> pa.Table:
        codes, counts = group["key"].to_numpy(), group["n"].to_numpy()
        p = np.empty((len(codes), 8))
        for step in range(8):
            tree = ContextTree(codes, counts, step)
            p[:, step] = top.value.blend(tree.levels[TOP].keys[tree.levels[TOP].at], tree.bits, *tree.bit_probabilities())
        return pa.table({"key": codes, "value": np.log10(p).sum(1), "blocks": group["blocks"]})

    values = (groups.applyInArrow(probabilities, "key long, value double, blocks array<int>").withColumn("kind", F.lit(0))
              .unionByName(listed.where("word").select("key", F.col("n").cast("double").alias("value"), "blocks", F.lit(1).alias("kind")))
              .select(F.explode("blocks").alias("block"), "kind", "key", "value"))
    rows = values.unionByName(docs.withColumn("kind", F.lit(2)), allowMissingColumns=True)
    result = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, tables = None, {0: [], 1: []}, None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy() for c in ("block", "kind")], 1)
            edges = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1), len(batch)]
            for lo, hi in zip(edges[:-1], edges[1:]):
                if hi == lo:
                    continue
                part, kind = batch.slice(lo, hi - lo), places[lo, 1]
                if places[lo, 0] != block:
                    block, parts, tables = places[lo, 0], {0: [], 1: []}, None
                if kind < 2:
                    parts[kind].append((part.column("key").to_numpy(), part.column("value").to_numpy()))
                    continue
                if tables is None:
                    tables = [tuple(map(np.concatenate, zip(*parts[k]))) if parts[k] else (np.zeros(1, np.int64), np.zeros(1)) for k in (0, 1)]
                    parts = {0: [], 1: []}
                for a, b in slices(part.column("text"), SMALL_SLICE):
                    codes, heads, words, first = byte_codes(part.column("text")[a:b])
                    found = tables[0][1][np.searchsorted(tables[0][0], codes)]
                    n = tables[1][1][np.searchsorted(tables[1][0], words)]
                    unit = math.log10(tokens + SMOOTH * (kinds + 1))
                    base = _sums(np.log10(n + SMOOTH), first) + math.log10(n_learned + SMOOTH) - unit * (np.diff(first) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id")[a:b], part.column("learned")[a:b], pa.array(np.diff(first) + 1), pa.array(_sums(n > 0, first).astype(np.int64) + (n_learned > 0)),
                         pa.array(np.full(b - a, tokens, np.int64)), pa.array(base), pa.array(_sums(found, heads))], [x.split()[0] for x in result.split(", ")])

    return rows.repartition("block").sortWithinPartitions("block", "kind", "key").mapInArrow(score, result)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each stretch of values."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[begins[1:]] - sums[begins[:-1]]


def _list_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every byte code and word of each block once, with its count in the texts to learn from."""
    tallies = defaultdict(lambda: ([], []))
    for batch in batches:
        block, learned = batch.column("block").to_numpy(), batch.column("learned").to_numpy(zero_copy_only=False)
        for own in np.unique(block):
            for use in (True, False):
                texts = batch.column("text").take(pa.array(np.flatnonzero((block == own) & (learned == use))))
                for lo, hi in slices(texts, SMALL_SLICE):
                    codes, _, words, _ = byte_codes(texts[lo:hi])
                    for word, found in enumerate((codes, words)):
                        found = np.sort(found)
                        heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
                        tallies[own, word][0].append(found[heads])
                        tallies[own, word][1].append(np.diff(np.append(heads, len(found))) * use)
                        if len(tallies[own, word][0]) > 8:
                            tallies[own, word] = tuple([x] for x in _merged(*tallies[own, word]))
    for (own, word), parts in tallies.items():
        keys, counts = _merged(*parts)
        for at in range(0, len(keys), 1 << 17):
            part = keys[at:at + (1 << 17)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), word > 0)), pa.array(part), pa.array(counts[at:at + len(part)]), pa.array(np.full(len(part), own, np.int32))], ["word", "key", "n", "block"])


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(counts), len(keys)).astype(np.int64)


def _top_nodes(group: pa.Table) -> pa.Table:
    codes, counts = group["key"].to_numpy(), group["n"].to_numpy()
    levels = [ContextTree(codes, counts, step).levels[TOP] for step in range(8)]
    return pa.table({name: np.concatenate([getattr(level, of) for level in levels]) for name, of in (("node", "keys"), ("zeros", "zeros"), ("ones", "ones"), ("log", "log"))})
