"""Ranked documents against scores of all documents."""

import math
import re
from collections import Counter

import numpy as np

from turnout.llm import ranking

LAST = 1 << 63


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranks(docs, queries, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(c.total() > 0 for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in set(queries):
        found = []
        for doc, count in counts:
            m = 100 - 50 + (50 * count.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 20 * m))
                        for t in set(terms(text)) if count[t])
            if score > 0:
                found.append((-score, LAST if doc is None else doc))
        out += [(item, n, doc, -score) for n, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def test_ranks_match_the_scores_of_all_documents(spark, data_root, documents, empty, monkeypatch):
    queries = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").union(spark.createDataFrame(
        [(900, "one two ONE"), (901, None), (902, ""), (903, "token"), (903, "token"), (904, "nosuchterm"), (905, "é \U0001f600")], "item_id long, text string"))
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    want = plain_ranks(docs, [(r.item_id, r.text) for r in queries.collect()], 50)
    for held, chars in ((1 << 21, 1 << 23), (5000, 2000)):  # then in many small parts
        monkeypatch.setattr(ranking, "HELD", held)
        monkeypatch.setattr(ranking, "QUERY_CHARS", chars)
        got = ranking.rank_documents(documents.repartition(3), queries).collect()
        assert sorted(((r.item_id, r["rank"], LAST if r.doc_id is None else r.doc_id, r.score) for r in got), key=str) == want
    assert ranking.rank_documents(empty, queries).count() == 0
    assert ranking.rank_documents(documents, queries.limit(0)).count() == 0


def test_reading_stops_early_and_keeps_ties():
    chance = np.random.default_rng(1)
    n_docs, n_terms = 20_000, 6
    doc, term = np.nonzero(chance.random((n_docs, n_terms)) < 0.3)
    for most in (3, 10**6):  # few different impacts give many equal scores
        impact = chance.integers(1, most + 1, len(doc))
        lists = ranking.ImpactLists(doc, term, impact, n_docs, n_terms)
        for query in ([0], [1, 4], [0, 1, 2, 3, 4, 5]):
            scores = np.zeros(n_docs, np.int64)
            own = np.isin(term, query)
            np.add.at(scores, doc[own], impact[own])
            want = sorted((-s, d) for d, s in enumerate(scores.tolist()) if s)[:20]
            docs, got = lists.best(np.array(query), 20, np.arange(n_docs))
            assert list(zip((-got).tolist(), docs.tolist())) == want
