"""Comparing each row with the one before it, however many rows share a key.

A window over a key sorts all its rows in one task, so one hot key holds up the
job. Here the rows are dealt out by ranges of key and order together, which
splits a large key over as many tasks as it needs. Each task compares its rows
in order and hands on its last row, and the first row of each task is compared
with what the task before it handed on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from turnout.streaming.sinks import new_run_dir

_INSIDE, _FIRST, _LAST = 0, 1, 2


def _same(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether values are equal, nulls being equal to each other."""
    return pc.or_(pc.fill_null(pc.equal(left, right), False), pc.and_(left.is_null(), right.is_null()))


def with_previous(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str],
                  keep: Column | None = None) -> DataFrame:
    """`rows` with `previous`, a struct of `columns` of the row before, and `place`.

    The row before is the one that precedes in `order` among those with equal
    `keys` (null equals null); the first one's `previous` is null. `place` is
    a number that rises in that order. `keep` may test `previous` and the
    row's own columns; other rows are then left out before anything is written.
    `order` should tell rows apart; those that it doesn't stay in one task.

    The result is read from a table written once to the shared checkpoint folder,
    as ranges drawn anew after a lost executor could fall elsewhere.
    """
    names = list(rows.columns)
    schema = StructType([*rows.schema.fields, StructField("previous", StructType([rows.schema[c] for c in columns])),
                         StructField("place", LongType()), StructField("edge", IntegerType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done, last = TaskContext.get().partitionId(), 0, None

        def result(batch: pa.RecordBatch, before: pa.RecordBatch, edges: list[int]) -> pa.RecordBatch:
            same = pa.array([True] * len(batch))
            for key in keys:
                same = pc.and_(same, _same(batch.column(key), before.column(key)))
            previous = pa.StructArray.from_arrays([before.column(c) for c in columns], list(columns), mask=pc.invert(same))
            place = pa.array(range((task << 40) + done, (task << 40) + done + len(batch)), pa.int64())
            return pa.RecordBatch.from_arrays([*batch.columns, previous, place, pa.array(edges, pa.int32())],
                                              [*names, "previous", "place", "edge"])

        for batch in batches:
            if len(batch):
                first = batch.slice(0, 1) if last is None else last
                before = pa.Table.from_batches([first, batch.slice(0, len(batch) - 1)]).combine_chunks().to_batches()[0]
                yield result(batch, before, [_FIRST if last is None else _INSIDE] + [_INSIDE] * (len(batch) - 1))
                done, last = done + len(batch), batch.slice(len(batch) - 1)
        if last is not None:
            yield result(last, last, [_LAST])

    wanted = F.lit(True) if keep is None else keep
    compared = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).mapInArrow(compare, schema)
    path = new_run_dir(rows.sparkSession, "neighbours")
    compared.where((F.col("edge") != _INSIDE) | wanted).write.parquet(path)
    table = rows.sparkSession.read.schema(schema).parquet(path)

    # One row for each task that had any, so this window is small.
    task = F.shiftright("place", 40)
    handed = (table.where(F.col("edge") == _LAST)
              .select(F.lead(task).over(Window.orderBy("place")).alias("__to"),
                      F.struct(*keys).alias("__key"), F.struct(*columns).alias("__handed")))
    met = F.struct(*keys).eqNullSafe(F.col("__key"))
    first = (table.where(F.col("edge") == _FIRST).join(handed, task == F.col("__to"), "left")
             .withColumn("previous", F.when(met, F.col("__handed"))))
    return table.where(F.col("edge") == _INSIDE).drop("edge").unionByName(first.where(wanted).select(*names, "previous", "place"))
