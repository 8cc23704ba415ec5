"""Cutting long plans at a shared folder, so that lost executors cost little."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    It is the one in `spark.checkpoint.dir`. Where that is unset, a folder in
    the SQL warehouse is used, which a cluster shares as well.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(shared or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """`df` written to the session's checkpoint folder and read from there."""
    _folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """`df` as a Parquet table in the session's checkpoint folder.

    Unlike `settle` it computes `df` once, and Spark knows the table's size when
    it plans a join. The table stays until the folder is cleared, since later
    plans may read it.
    """
    path = f"{_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a membership map, if not told otherwise: 16 MB, whatever it is made from.
MAP_BITS = 1 << 27
#: Bits of one row of Spark's bitmap aggregate.
_ROW_BITS = 1 << 15


def membership(values: DataFrame, size: int = MAP_BITS) -> np.ndarray:
    """A map of `size` bits (a power of 2) of the only column (long) of `values`, to test others with `is_member`.

    Its size is fixed. Members always pass the test; others may, the more the
    fuller the map is. So it serves where a stray pass costs work, not results.
    """
    bit = F.pmod(values.columns[0], F.lit(size)) + 1  # Spark counts bits from 1
    rows = (values.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).collect())
    out = np.zeros((size // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for bucket, bits in rows:
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def is_member(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
