"""Near-duplicate vectors through learned binary codes.

Iterative quantisation turns centred vectors so that their signs make balanced
codes that keep neighbours together. Multi-index tables hold substrings of the
codes: vectors that agree in any substring are compared by the cosine of their
original values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.components import components
from turnout.llm.storage import settle

#: Vectors that the rotations are learned from, at most.
SAMPLE = 20_000
#: Vectors of one table entry that are compared in one block.
BLOCK = 1024


def learn_rotations(sample: np.ndarray, n: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and n rotations side by side whose signs are close to the turned vectors."""
    mean = sample.mean(0)
    data, random = sample - mean, np.random.default_rng(0)
    spread = np.linalg.eigh(data.T @ data)[1][:, ::-1]  # as many directions as components, however few vectors
    data, out = data @ spread, []
    for _ in range(n):
        turn = np.linalg.qr(random.normal(size=(data.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(data @ turn >= 0, 1.0, -1.0).T @ data)
            turn = (left @ right).T
        out.append(spread @ turn)
    return mean, np.hstack(out)


def table_layout(n_vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a substring, so that an entry holds some 256 vectors, and the number of tables.

    A bit differs between two vectors with the chance of their angle over pi.
    """
    bits = min(30, max(4, math.ceil(math.log2(max(1, n_vectors) / 256))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def link_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of `vectors` (vec_id, embedding).

    Rows link when the cosine of their embeddings is at least `cosine`;
    n_links counts the other rows linked, component_id is the least vec_id that
    links lead to, and the row that has it is kept. Tables are made so that a
    pair right at the limit is found with the chance `recall`, closer pairs
    nearly always. Embeddings that are null, empty or zero, or hold null, NaN or
    infinity, link with nothing, and so do those of another length than the
    most common one. Equal embeddings are compared once and linked all the same.
    """
    spark = vectors.sparkSession
    sound = (F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
             & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64("embedding")).alias("node"))
    lengths = rows.where("node is not null").groupBy(F.size("embedding")).count().collect()
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    size = max(lengths, key=lambda r: (r[1], r[0]))[0]
    different = settle(rows.where(f"node is not null and size(embedding) = {size}").groupBy("node")
                       .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    n = different.count()
    bits, n_tables = table_layout(n, cosine, recall)
    sample = different.where(F.pmod("node", F.lit(1 << 20)) < SAMPLE / n * (1 << 20)).select("embedding").toArrow()["embedding"]
    per_turn = max(1, size // bits)
    bits = min(bits, size)
    sample = sample.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    sample = sample if len(sample) else np.zeros((1, size))
    mean, turns = learn_rotations(_unit(sample), math.ceil(n_tables / per_turn))
    columns = [(t // per_turn) * size + (t % per_turn) * bits + b for t in range(n_tables) for b in range(bits)]
    model = spark.sparkContext.broadcast((mean, turns[:, columns]))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, turns = model.value
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                signs = (_unit(_matrix(batch.column("embedding"), size)) - mean) @ turns >= 0
                codes = (signs.reshape(len(batch), n_tables, bits) @ (1 << np.arange(bits))).astype(np.int32)
                raw = pa.array([row.tobytes() for row in codes], pa.binary())
                for t in range(n_tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(batch), t, np.int32)), pa.array(np.ascontiguousarray(codes[:, t])), raw, *(batch.column(c) for c in ("node", "copies", "embedding"))],
                        ["table", "code", "codes", "node", "copies", "embedding"])

    entries = different.select("node", "copies", "embedding").mapInArrow(
        tables, "table int, code int, codes binary, node long, copies long, embedding array<float>")
    # Large entries fall into parts, and each pair of parts is a block of its own.
    parts = (entries.groupBy("table", "code").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (entries.join(parts, ["table", "code"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
              .drop("parts", "other"))

    def compare(block: pa.Table) -> pa.Table:
        """Links of each vector within the block, and its links' least vector, without writing out pairs."""
        block = block.sort_by([("part", "ascending"), ("node", "ascending")])
        table, part, nodes = block["table"][0].as_py(), block["part"].to_numpy(), block["node"].to_numpy()
        copies, unit = block["copies"].to_numpy(), _unit(_matrix(block["embedding"].combine_chunks(), size))
        codes = np.frombuffer(b"".join(block["codes"].to_pylist()), np.int32).reshape(len(nodes), -1)[:, :table]
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        split = np.searchsorted(part, part[0], "right") if part[0] != part[-1] else 0
        if block["low"][0].as_py() == block["high"][0].as_py():
            one, two = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        elif split:
            one, two = np.nonzero(unit[:split] @ unit[split:].T >= cosine)
            two = two + split
        else:
            one = two = np.zeros(0, int)
        first = np.ones(len(one), bool)  # a pair counts in the first table that brings it together
        for t in range(table):
            first &= codes[one, t] != codes[two, t]
        one, two = one[first], two[first]
        np.add.at(links, one, copies[two])
        np.add.at(links, two, copies[one])
        while len(one) and (root[one] != root[two]).any():
            least = np.minimum(root[one], root[two])
            np.minimum.at(root, root[one], least)
            np.minimum.at(root, root[two], least)
            root = root[root]
        some = links > 0
        return pa.table({"node": nodes[some], "links": links[some], "root": nodes[root[some]]})

    found = settle(blocks.groupBy("table", "code", "low", "high").applyInArrow(compare, "node long, links long, root long")
                   .groupBy("node", "root").agg(F.sum("links").alias("links")))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (different.select("node", "least", "copies").join(groups, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "root").join(links, "node", "left").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.select("vec_id", "node").join(classes, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny)
