"""The documents that match each query best, by the terms they share.

Every task turns its documents into lists, one for each term of a query, in the
order of what the term adds to a document's score. The lists are read from the top
in step. What is read is looked up in all other lists at once, so its whole score
is known, and so is its position in each of them. The best position of a list is
the last one before which nothing is unseen. No unseen document can score more
than the lists hold at their best positions; reading stops once that is below the
score of the last document that still counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.words import hash_spans, lower, slices, text_bytes, word_spans

#: Postings that a task holds at once.
HELD = 1 << 21
#: Characters of queries that are answered in one pass over the documents.
QUERY_CHARS = 1 << 23
#: Entries of each list that are read at first; then twice as many each time.
STEP = 16
#: Tasks whose results are merged before those of all.
MERGED = 256

_LAST = np.iinfo(np.int64).max
_TERM = np.array([c > 127 or chr(c).isalnum() for c in range(256)])


def read_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and the number of the first of each text."""
    data, offsets = text_bytes(texts)
    data = np.where(_TERM[data], lower(data), np.uint8(32))
    starts, ends, first = word_spans(data, offsets)
    return (hash_spans(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)), first


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and number of each of the given `terms` in it, how often it occurs there, and how many terms each text has."""
    hashes, first = read_terms(texts)
    length = np.diff(first)
    at = np.searchsorted(terms, hashes)
    known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes)
    text = np.repeat(np.arange(len(texts)), length)[known]
    pairs, tf = np.unique(text * len(terms) + at[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), tf, length


class ImpactLists:
    """For each term, the documents that hold it, from the highest impact to the lowest."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # For direct access: where the entries of each document lie in the lists.
        self.entries = np.argsort(self.docs, kind="stable")
        self.of = np.searchsorted(self.docs[self.entries], np.arange(n_docs + 1))
        self.terms = terms[order]

    def best(self, query: np.ndarray, k: int, ties: np.ndarray, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the `k` best for the terms of `query`; equal ones by `ties`.

        Those below `floor` may be left out.
        """
        starts, ends = self.starts[query], self.starts[query + 1]
        wanted = np.zeros(len(self.starts), bool)
        wanted[query] = True
        seen, met = np.zeros(len(self.docs) + 1, bool), np.zeros(len(self.of), bool)
        position, depth, step = starts.copy(), 0, STEP
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while (starts + depth < ends).any():
            rows = (starts[:, None] + np.arange(depth, depth + step)).ravel()
            new = np.unique(self.docs[rows[rows < np.repeat(ends, step)]])
            new = new[~met[new]]
            met[new] = True
            size = self.of[new + 1] - self.of[new]
            owner = np.repeat(np.arange(len(new)), size)
            entries = self.entries[np.arange(len(owner)) + np.repeat(self.of[new] - np.cumsum(size) + size, size)]
            own = wanted[self.terms[entries]]
            seen[entries[own]] = True
            sums = np.zeros(len(new), np.int64)
            np.add.at(sums, owner[own], self.impacts[entries[own]])
            docs, scores = np.append(docs, new), np.append(scores, sums)
            if len(docs) > k:
                first = np.lexsort((ties[docs], -scores))[:k]
                docs, scores = docs[first], scores[first]
            depth, step = depth + step, step * 2
            for i, end in enumerate(ends):
                run = seen[position[i]:end]
                position[i] = position[i] + run.argmin() if not run.all() else end
            open_lists = position < ends
            most = self.impacts[np.maximum(position - 1, starts)[open_lists]].sum()
            if most < max(floor, scores[-1] if len(docs) == k else 0):
                break
        order = np.lexsort((ties[docs], -scores))
        return docs[order], scores[order]


def _add_up(docs: DataFrame, terms: Broadcast) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all of them, and how many documents hold each of `terms`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms.value) + 2, np.int64)
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                _, term, _, length = _postings(batch.column("text")[lo:hi], terms.value)
                sums += np.concatenate([np.bincount(term, minlength=len(terms.value)), [(length > 0).sum(), length.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums)), pa.array(sums[sums > 0])], ["term", "n"])

    sums = np.zeros(len(terms.value) + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        sums[term] = n
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _search(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """query, item_id, doc_id, score: the `k` best documents of each task for each row of `queries`."""
    context = docs.sparkSession.sparkContext
    hashes, first = read_terms(queries["text"].combine_chunks())
    terms = np.unique(hashes)
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    asked = [np.unique(np.searchsorted(terms, hashes[a:b])) for a, b in zip(first[:-1], first[1:])]
    terms, items = context.broadcast(terms), context.broadcast((asked, queries["item_id"].combine_chunks()))
    n_docs, n_terms, held = _add_up(docs, terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    def impacts(term: np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        lengths, at = np.unique(length, return_inverse=True)
        m = np.array([50 + 50 * int(n) * n_docs // n_terms for n in lengths], np.int64)[at]
        return weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, item_ids = items.value
        best = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * len(asked)

        def rank(parts: list[tuple]) -> None:
            doc, term, impact, ids, unnamed = map(np.concatenate, zip(*parts))
            lists = ImpactLists(doc, term, impact, len(ids), len(terms.value))
            ties = np.empty(len(ids), np.int64)
            ties[np.lexsort((ids, unnamed))] = np.arange(len(ids))
            for number, query in enumerate(asked):
                old = best[number]
                found, scores = lists.best(query, k, ties, old[2][-1] if len(old[2]) == k else 1)
                every = [np.append(a, b) for a, b in zip(old, (ids[found], unnamed[found], scores))]
                order = np.lexsort((every[0], every[1], -every[2]))[:k]
                best[number] = tuple(x[order[every[2][order] > 0]] for x in every)

        parts, n_rows, held = [], 0, 0
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                doc, term, tf, length = _postings(batch.column("text")[lo:hi], terms.value)
                ids = batch.column("doc_id")[lo:hi]
                parts.append((doc + n_rows, term, impacts(term, tf, length[doc]),
                              ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
                n_rows, held = n_rows + hi - lo, held + len(doc)
                if held >= HELD:
                    rank(parts)
                    parts, n_rows, held = [], 0, 0
        if parts:
            rank(parts)
        for lo in range(0, len(best), 1024):
            ids, unnamed, scores = map(np.concatenate, zip(*best[lo:lo + 1024]))
            number = np.repeat(np.arange(lo, lo + len(best[lo:lo + 1024])), [len(b[0]) for b in best[lo:lo + 1024]])
            yield pa.RecordBatch.from_arrays([pa.array(number), item_ids.take(pa.array(number)), pa.array(ids, mask=unnamed), pa.array(scores)],
                                             ["query", "item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "query long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id, score: the `k` documents of `docs` that score highest for each query.

    `docs` has doc_id and text, `queries` item_id and text; other columns are
    left aside. Terms are runs of letters and digits and of all characters
    beyond ASCII, A-Z in lower case. Rare terms weigh more, and repeats of a term
    in a long document less. Equal scores rank by doc_id, null last. Only
    scores above 0 count, so a null or empty text is never found and finds
    nothing. Repeated documents are ranked each; equal rows of `queries` are one
    query. Queries are answered in blocks of about QUERY_CHARS characters, each
    in two passes over `docs`.
    """
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_blocks = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    found = None
    for number in range(n_blocks):
        part = _search(docs, queries.where(block == number).toArrow(), k).withColumn("block", F.lit(number))
        found = part if found is None else found.unionByName(part)

    def first(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy("block", "query", *group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    merged = first(found.withColumn("tasks", F.floor(F.spark_partition_id() / MERGED)), "tasks")
    return first(merged).select("item_id", "rank", "doc_id", "score")
