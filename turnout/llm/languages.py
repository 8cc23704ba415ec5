"""Language identification with Kneser-Ney letter models.

Each language has an interpolated Kneser-Ney model of letter sequences of up to
four letters, where any stretch of other characters counts as one blank. The
models of all languages share one sorted array of n-gram hashes per order. A
text gets the language under whose model it needs the fewest bits a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.words import SMALL_SLICE, mix, slices

ORDER = 4
_CHAR = np.uint64(16)


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter in 16 bits, or 0 for no letter."""
    return np.array([(ord(c.lower()[0]) & 0xFFFF or 1) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint16)


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ORDER-gram that ends at each symbol, where each text's begin, and its number of letters.

    Symbols are letters and single blanks. A text begins after blanks.
    """
    pad = "\0" * (ORDER - 1)
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pad + pad.join(t or "" for t in texts.to_pylist())
    symbols = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    begins = np.concatenate([[0], np.cumsum(sizes + len(pad))]) + len(pad)
    keep = symbols > 0
    n_letters = np.concatenate([[0], np.cumsum(keep)])
    n_letters = n_letters[begins[:-1] + sizes] - n_letters[begins[:-1]]
    keep[1:] |= symbols[:-1] > 0
    own = np.ones(len(symbols), bool)
    for k in range(len(pad)):
        at = begins[:-1] - 1 - k
        keep[at], own[at] = True, False
    kept = np.concatenate([[0], np.cumsum(keep & own)])
    symbols, own = symbols[keep].astype(np.uint64), own[keep]
    grams = symbols.copy()
    for k in range(1, ORDER):
        grams[k:] |= symbols[:-k] << (_CHAR * np.uint64(k))
    return grams[own], kept[np.minimum(begins, len(kept) - 1)], n_letters


@dataclass
class LetterModels:
    """Log-probabilities of n-grams, and back-off weights of contexts, by order and language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    limits: np.ndarray

    def log_probs(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """ln P(last symbol | those before it) for each gram, a column for each language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.floor, np.float32)
        out, found = _look_up(self.grams[order], grams & _mask(order))
        if len(missing := np.flatnonzero(~found)):
            weights, _ = _look_up(self.contexts[order], (grams[missing] & _mask(order)) >> _CHAR)
            out[missing] = weights + self.log_probs(grams[missing], order - 1)
        return out

    def text_log_probs(self, grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(grams) + 1, len(self.languages)))
        np.cumsum(self.log_probs(grams), axis=0, dtype=np.float64, out=sums[1:])
        return sums[begins[1:]] - sums[begins[:-1]]


def _mask(order: int) -> np.uint64:
    return np.uint64((1 << (16 * order)) - 1)


def _look_up(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the table for the codes, 0 where there is none, and which were found."""
    keys, values = table
    hashes = mix(codes)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    found = keys[at] == hashes
    out = values[at]
    out[~found] = 0
    return out, found


def _by_hash(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(codes)
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)


def _sum_by(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, the sums of their rows, and where each row went."""
    keys, at = np.unique(codes, return_inverse=True)
    return keys, np.stack([np.bincount(at, v, len(keys)) for v in values.T], 1), at


def kneser_ney(languages: list[str], codes: np.ndarray, counts: np.ndarray) -> LetterModels:
    """Models from the counts of ORDER-grams (a row each, a column for each language)."""
    levels = {ORDER: (codes, counts)}
    for order in range(ORDER - 1, 0, -1):  # a shorter gram counts the different symbols seen before it
        codes, counts = levels[order + 1]
        levels[order] = _sum_by(codes & _mask(order), (counts > 0).astype(float))[:2]
    floor = 1 / (len(levels[1][0]) + 1)
    grams, contexts = [None] * (ORDER + 1), [None] * (ORDER + 1)
    shorter, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), floor)
    for order in range(1, ORDER + 1):
        codes, counts = levels[order]
        once, twice = (counts == 1).sum(0), (counts == 2).sum(0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        discount = np.clip(discount, 0.1, 0.9)
        heads, totals, at = _sum_by(codes >> _CHAR, counts)
        kinds = _sum_by(codes >> _CHAR, (counts > 0).astype(float))[1]
        weights = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1)
        below = lower[np.searchsorted(shorter, codes & _mask(order - 1))]
        probs = np.maximum(counts - discount, 0) / np.maximum(totals, 1)[at] + weights[at] * below
        grams[order], contexts[order] = _by_hash(codes, np.log(probs)), _by_hash(heads, np.log(weights))
        shorter, lower = codes, probs
    return LetterModels(languages, grams, contexts, float(np.log(floor)), np.full(len(languages), np.inf))


def train_letter_models(labelled: DataFrame, docs_per_language: int = 2000, slack: float = 1.6) -> LetterModels | None:
    """Models of every language in `labelled` (doc_id, text, lang), None if it has no usable row.

    Learns from about `docs_per_language` documents of each language, chosen by
    a hash of doc_id; this bounds the model. A tenth of them are held back: what
    19 in 20 of these need a letter at most under their own model, times `slack`,
    is the limit above which a text of that language is rejected. So a few odd
    or mislabelled documents don't raise it.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    sample = labelled.withColumn("chance", chance / share[F.col("lang")]).where("chance < 1")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lo, hi in slices(batch.column("text"), SMALL_SLICE):
                grams, begins, _ = letter_grams(batch.column("text")[lo:hi])
                of = np.repeat(langs[lo:hi], np.diff(begins))
                for lang in set(langs[lo:hi]):
                    codes, n = np.unique(grams[of == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = (sample.where("chance < 0.9 or chance is null").select("text", "lang")
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not counted.num_rows:
        return None
    codes, at = np.unique(counted["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(codes), len(languages)))
    column = pc.index_in(counted["lang"], pa.array(languages)).to_numpy()
    np.add.at(counts, (at, column), counted["n"].to_numpy())
    models = kneser_ney(languages, codes, counts)
    held = identify_languages(sample.where("chance >= 0.9"), models)
    for r in held.where("n_letters >= 20 and lang_pred = lang").groupBy("lang").agg(F.percentile("nats", F.lit(0.95)).alias("most")).collect():
        models.limits[languages.index(r["lang"])] = slack * r["most"]
    return models


def identify_languages(docs: DataFrame, models: LetterModels | None) -> DataFrame:
    """`docs` with lang_pred, score, n_letters, nats (a letter) and rejected added.

    A text that is null or has no letter is `und` with score 0 and rejected, as
    is every text without models. Whole texts count. The score is the share of
    the chosen language when each is weighed by its likelihood of a typical
    stretch of up to 40 letters, so long texts aren't all certain.
    """
    spark = docs.sparkSession
    added = "lang_pred string, score double, n_letters long, nats double, rejected boolean"
    names = [c for c in docs.columns if c not in {x.split()[0] for x in added.split(", ")}]
    docs = docs.select(*names)
    shared = spark.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for lo, hi in slices(batch.column("text"), SMALL_SLICE):
                part = batch.slice(lo, hi - lo)
                grams, begins, n_letters = letter_grams(part.column("text"))
                known = (n_letters > 0) & (models is not None)
                best, score, nats, reject = np.zeros(hi - lo, int), np.zeros(hi - lo), np.zeros(hi - lo), ~known
                if models is not None:
                    each = models.text_log_probs(grams, begins) / np.maximum(np.diff(begins), 1)[:, None]
                    best, top = each.argmax(1), each.max(1)
                    odds = np.exp((each - top[:, None]) * np.minimum(n_letters, 40)[:, None]).sum(1)
                    score, nats = np.where(known, 1 / odds, 0), np.where(known, -top, 0)
                    reject = ~known | (nats > models.limits[best])
                langs = [models.languages[b] if k else "und" for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(langs, pa.string()), pa.array(score), pa.array(n_letters.astype(np.int64)), pa.array(nats), pa.array(reject)],
                    [*part.schema.names, "lang_pred", "score", "n_letters", "nats", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, {added}")
