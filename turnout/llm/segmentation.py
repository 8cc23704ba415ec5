"""N-best SentencePiece segmentation, and decoding back to the exact text.

The pieces that match a text form a lattice. A forward Viterbi pass gives the
best score from the start to every place. Taken as the heuristic of an A* search
that runs backward from the end, these scores are exact, so complete
segmentations leave the queue from best to worst.

No piece has a space after another character, so the lattice of a text falls
apart at its spaces. Words are searched once and remembered, thousands of them
in the same array steps; the best segmentations of the text combine those of
its words.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from heapq import nsmallest
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from turnout.llm.words import slices

SPACE = "▁"
#: Words that a worker looks up before it drops those that it hasn't met lately.
REMEMBERED = 100_000
#: Words that are searched in the same steps.
TOGETHER = 10_000
#: Texts are segmented in slices of about this many bytes, to bound memory.
SLICE_BYTES = 2 << 20

_CHAR_BITS = 21
#: Stands behind the last character of a word; no character has this number.
_END = (1 << _CHAR_BITS) - 1

_FIRST_SPACE = re.compile("(?<! ) ")

#: Score and ids of the best segmentation, the least loss of another, and all others as (loss, ids).
Word = tuple[float, bytes, float, tuple[tuple[float, bytes], ...]]


class PieceLattice:
    """The pieces of a model, and the best segmentations of texts."""

    def __init__(self, model: bytes, n_best: int):
        pieces = SentencePieceProcessor(model_proto=model)
        self.n_best, self.bytes_of = n_best, []
        known, byte_ids = {}, {}
        for i in range(pieces.vocab_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.bytes_of.append(b"")
            else:
                known[piece] = (i, pieces.get_score(i))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        if len(byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes, so it can't encode every text")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self.byte_score = min(score for _, score in known.values()) - 10
        # A tree of the pieces, with plain spaces, so that a text's own space sign is no piece.
        steps, self.piece, self.score = {}, [-1], [0.0]
        for piece, (i, score) in known.items():
            node = 0
            for char in piece.replace(SPACE, " "):
                node = steps.setdefault(node << _CHAR_BITS | ord(char), len(self.piece))
                if node == len(self.piece):
                    self.piece.append(-1)
                    self.score.append(0.0)
            self.piece[node], self.score[node] = i, score
        self.piece, self.score = np.array(self.piece), np.array(self.score)
        self.steps = np.array(sorted(steps))
        self.child = np.array([steps[key] for key in self.steps.tolist()])
        self.words = re.compile(_word_pattern(known))
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece in known)
        self.young: dict[str, Word]
        self.old: dict[str, Word]
        self.tails: dict[str, Word]  # words without a space before them
        self.forget()

    def _edges(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, stop, score and piece of each edge of the lattice, by stop and then by start.

        A character that is no piece by itself has an edge for its bytes; its
        piece is the character's complement.
        """
        at = np.flatnonzero(chars != _END)
        node, length, found, alone = np.zeros(len(at), np.int64), 0, [], chars != _END
        while len(at):
            key = node << _CHAR_BITS | chars[at + length]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[step] == key
            at, node, length = at[hit], self.child[step[hit]], length + 1
            whole = self.piece[node] >= 0
            found.append((at[whole], at[whole] + length, self.score[node[whole]], self.piece[node[whole]]))
            if length == 1:
                alone[at[whole]] = False
        at = np.flatnonzero(alone)
        found.append((at, at + 1, self.byte_score * _utf8_length(chars[at]), ~chars[at]))
        start, stop, score, piece = map(np.concatenate, zip(*found))
        order = np.argsort(stop * (length + 1) - (stop - start), kind="stable")
        return start[order], stop[order], score[order], piece[order]

    def search(self, words: list[str]) -> list[Word]:
        """The n_best segmentations of each word, whose spaces stand before it. All words take each step together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        last = np.cumsum(sizes + 1) - 1
        begin = last - sizes
        chars[last] = _END
        start, stop, score, piece = self._edges(chars)
        first = np.concatenate([[0], np.cumsum(np.bincount(stop, minlength=len(chars)))])

        # Forward: the best score from the start of the word to each place.
        best, rows = np.zeros(len(chars)), np.arange(len(words))
        for depth in range(1, sizes.max() + 1):
            rows = rows[sizes[rows] >= depth]
            at = begin[rows] + depth
            edges, _, heads = _ranges(first[at], first[at + 1])
            best[at] = np.maximum.reduceat(best[start[edges]] + score[edges], heads)

        # Backward: a queue for each word, of what is lost against the best, the score behind, the edge and the entry it came from.
        # Each entry leads to a segmentation of just its score, so a queue needs no more than n_best.
        rows, left = np.arange(len(words)), np.full(len(words), self.n_best)
        loss, behind = -best[last][:, None], np.zeros((len(words), 1))
        edge, came = np.full((len(words), 1), -1), np.full((len(words), 1), -1)
        taken, complete, n_taken = [], [], 0
        while len(rows):
            top, score_behind = edge[:, 0], behind[:, 0]
            taken.append((top, came[:, 0]))
            numbers = n_taken + np.arange(len(rows))
            n_taken += len(rows)
            place = np.where(top < 0, last[rows], start[top])
            done = place == begin[rows]
            complete.append((rows[done], score_behind[done], numbers[done]))
            left[rows[done]] -= 1
            open_rows = np.flatnonzero(~done)
            edges, who, heads = _ranges(first[place[open_rows]], first[place[open_rows] + 1])
            column = loss.shape[1] - 1 + np.arange(len(edges)) - heads[who]
            who = open_rows[who]
            shape = len(rows), max(loss.shape[1] - 1, column.max(initial=-1) + 1)
            reached = score[edges] + score_behind[who]
            loss = _widened(loss, shape, np.inf, who, column, -best[start[edges]] - reached)
            keep = np.argsort(loss, axis=1, kind="stable")[:, :self.n_best]
            behind = np.take_along_axis(_widened(behind, shape, 0.0, who, column, reached), keep, 1)
            edge = np.take_along_axis(_widened(edge, shape, -1, who, column, edges), keep, 1)
            came = np.take_along_axis(_widened(came, shape, -1, who, column, numbers[who]), keep, 1)
            loss = np.take_along_axis(loss, keep, 1)
            more = np.flatnonzero((left[rows] > 0) & (loss[:, :1] < np.inf).any(1))
            rows, loss, behind, edge, came = rows[more], loss[more], behind[more], edge[more], came[more]

        owner, scores, entry = map(np.concatenate, zip(*complete))
        order = np.argsort(owner, kind="stable")
        top, came = map(np.concatenate, zip(*taken))
        found: list[list[tuple[float, bytes]]] = [[] for _ in words]
        for word, total, ids in zip(owner[order].tolist(), scores[order].tolist(), self._ids(entry[order], top, came, piece)):
            found[word].append((total, ids))
        return list(map(_word, found))

    def _ids(self, entry: np.ndarray, edge: np.ndarray, came: np.ndarray, piece: np.ndarray) -> list[bytes]:
        """The 32-bit ids along the edges from each entry back to where the search began, which is the word's end."""
        n, paths, which = len(entry), [], np.arange(len(entry))
        while len(which):
            some = edge[entry] >= 0
            which, entry = which[some], entry[some]
            paths.append((which, piece[edge[entry]]))
            entry = came[entry]
        which, pieces = map(np.concatenate, zip(*paths))
        order = np.argsort(which, kind="stable")
        which, pieces = which[order], pieces[order]
        raw = pieces < 0
        times = np.where(raw, _utf8_length(~pieces), 1)
        ids = np.repeat(pieces, times).astype(np.int32)
        ids[ids < 0] = self.byte_ids[np.frombuffer("".join(map(chr, (~pieces[raw]).tolist())).encode(), np.uint8)]
        ends = (4 * np.cumsum(np.bincount(which, times, n))).astype(int).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, parts: set[str]) -> None:
        """Search what follows a space in the texts at hand, where it isn't remembered."""
        for part in parts & self.old.keys():
            self.young[part] = self.old[part]
        new = [(part, self.words.findall(" " + part)) for part in parts - self.young.keys()]
        heads = list({words[0] for _, words in new if words[0][1:] not in self.young})
        tails = list({word for _, words in new for word in words[1:]} - self.tails.keys())
        for known, cut, missing in ((self.young, 1, heads), (self.tails, 0, tails)):
            for at in range(0, len(missing), TOGETHER):
                some = missing[at:at + TOGETHER]
                known.update(zip([word[cut:] for word in some], self.search(some)))
        for part, (head, *others) in new:
            if others:
                self.young[part] = _word(self._combine([self.young[head[1:]], *map(self.tails.__getitem__, others)]))

    def _combine(self, found: list[Word]) -> list[tuple[float, bytes]]:
        """The best segmentations of words in a row."""
        scores, ids, losses, _ = zip(*found)
        score = sum(scores)
        out = [(score, b"".join(ids))]
        if self.n_best > 1:
            # Only the n_best - 1 words that lose least can differ in the best ones.
            sets = [(0.0, ())]
            for _, at in nsmallest(self.n_best - 1, zip(losses, range(len(losses)))):
                sets = nsmallest(self.n_best, sets + [(had + loss, (*changes, (at, other))) for had, changes in sets for loss, other in found[at][3]])
            for loss, changes in sets[1:]:
                other = list(ids)
                for at, word in changes:
                    other[at] = word
                out.append((score - loss, b"".join(other)))
        return out

    def _parts(self, text: str) -> list[str]:
        """What follows each space of a text that has one put before it."""
        if not self.apart:
            return [text]
        if "  " in text or text[:1] == " ":  # pieces may hold several spaces
            return _FIRST_SPACE.split(" " + text)[1:]
        return text.split(" ")

    def forget(self) -> None:
        """Drop all words met so far."""
        self.young, self.old, self.tails = {}, {}, {}

    def segment(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """Up to n_best segmentations of each text."""
        if len(self.young) > REMEMBERED:
            self.young, self.old, self.tails = {}, self.young, {}
        parts = [self._parts(text) for text in texts]
        self._learn(set(chain.from_iterable(parts)))
        return [self._combine(list(map(self.young.__getitem__, own))) if text else [(0.0, b"")] for text, own in zip(texts, parts)]


def _utf8_length(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers of each range one after another, the range that each is from, and where each range begins."""
    n = high - low
    heads = np.cumsum(n) - n
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) + (low - heads)[which], which, heads


def _widened(queue: np.ndarray, shape: tuple[int, int], fill: float, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The queues without their first entries, and with new ones behind."""
    out = np.full(shape, fill, queue.dtype)
    out[:, :queue.shape[1] - 1] = queue[:, 1:]
    out[rows, columns] = values
    return out


def _word(found: list[tuple[float, bytes]]) -> Word:
    top, ids = found[0]
    others = tuple((top - score, other) for score, other in found[1:])
    return top, ids, others[0][0] if others else math.inf, others


def _word_pattern(pieces: Iterable[str]) -> str:
    """Matches the parts of a text that no piece reaches across.

    A part begins at spaces, and at a mark that follows a character which it
    never follows within a piece.
    """
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return r"(?s).+"
    before = {mark: set() for mark in string.punctuation + "\n"}
    for piece in pieces:
        for one, two in zip(piece, piece[1:]):
            before.get(two, set()).add(one)
    marks = re.escape("".join(before))
    inside = "|".join(f"(?<=[{re.escape(''.join(sorted(had)).replace(SPACE, ' '))}]){re.escape(mark)}" for mark, had in before.items() if had)
    rest = rf"[^ {marks}]*"
    alone = "" if any("\n" in piece for piece in pieces) else r"\n"
    return (rf"\n|" if alone else "") + rf" *[^ {alone}]{rest}(?:(?:{inside}){rest})*| +"


def encode_n_best(docs: DataFrame, model_file: str, n_best: int = 2) -> DataFrame:
    """`docs` with `segmentations` added: up to n_best of (score, ids), best first, and `restored`.

    `restored` tells whether the best ids decode to the very text.

    The file is a SentencePiece model with pieces for single bytes; its scores
    add up. A null or empty text has one segmentation without ids. A column
    named segmentations or restored is replaced. Equal scores keep a fixed order.
    """
    docs = docs.drop("segmentations", "restored")
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value, n_best)
        for whole in batches:
            for start, stop in slices(whole.column("text"), SLICE_BYTES):
                batch = whole.slice(start, stop - start)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                each = lattice.segment(texts)
                same = [_decode(lattice.bytes_of, x[0][1]) == t for x, t in zip(each, texts)]
                flat = [x for segmentations in each for x in segmentations]
                ids = np.frombuffer(b"".join(x[1] for x in flat), np.int32)
                ends = np.cumsum([0, *(len(x[1]) // 4 for x in flat)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array([x[0] for x in flat], pa.float64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], ["score", "ids"])
                groups = pa.array(np.cumsum([0, *map(len, each)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(groups, pairs), pa.array(same)], [*batch.schema.names, "segmentations", "restored"])
        lattice.forget()  # workers live on, and other jobs need the memory

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(encode, fields + "segmentations array<struct<score: double, ids: array<int>>>, restored boolean")


def decode_ids(encoded: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """`encoded` with the text of its column `ids` added as `into` (null ids: null)."""
    encoded = encoded.drop(into)
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _lattice(model.value, 1).bytes_of
        for batch in batches:
            lists = batch.column(ids)
            texts = [None if not x.is_valid else _decode(pieces, x.values.to_numpy().astype(np.int32).tobytes()) for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, into])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}`{into}` string")


def _decode(pieces: list[bytes], ids: bytes) -> str:
    """The text of 32-bit ids, without the space that every text begins with."""
    return b"".join(map(pieces.__getitem__, memoryview(ids).cast("i"))).decode("utf-8", "replace")[1:]


_LATTICES: dict[tuple[int, int], PieceLattice] = {}


def _lattice(model: bytes, n_best: int) -> PieceLattice:
    """One lattice for each model in a worker process."""
    key = (hash(model), n_best)
    if key not in _LATTICES:
        _LATTICES.clear()
        _LATTICES[key] = PieceLattice(model, n_best)
    return _LATTICES[key]
