"""Keyed change logs tolerate replayed batches; spreading only touches few-split inputs."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from turnout.sources.tables import spread
from turnout.streaming import sinks


def test_replayed_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="turnout-changelog-")
    write = sinks.changelog_writer(path + "/t")
    schema = "k string, v bigint"
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    write(spark.createDataFrame([("a", 5)], schema), 1)
    write(spark.createDataFrame([("a", 5)], schema), 1)  # the same batch written again after a restart
    got = sorted(tuple(r) for r in sinks.read_latest(spark, path + "/t", ["k"], schema).collect())
    assert got == [("a", 5), ("b", 2)]
    one = tempfile.mkdtemp(prefix="turnout-changelog-")
    w = sinks.changelog_writer(one + "/r")
    w(spark.createDataFrame([(1,)], "n bigint"), 0)
    w(spark.createDataFrame([(3,)], "n bigint"), 1)
    assert [tuple(r) for r in sinks.read_latest(spark, one + "/r", [], "n bigint").collect()] == [(3,)]


def test_snapshots_replace_the_batches_that_they_cover(spark):
    path, schema = tempfile.mkdtemp(prefix="turnout-changelog-") + "/t", "k string, v bigint"
    write = sinks.changelog_writer(path)
    now = {}

    def batches(first, last):
        for n in range(first, last):
            rows = [(f"k{n % 3}", n), (f"only{n}", n)]
            now.update(rows)
            write(spark.createDataFrame(rows, schema), n)

    def table():
        return dict(map(tuple, sinks.read_latest(spark, path, ["k"], schema).collect()))

    batches(0, 1)
    assert sinks.compact(spark, path, ["k"], schema) is None  # the only batch may still be written
    batches(1, 5)
    assert sinks.compact(spark, path, ["k"], schema) == 3
    assert sinks.compact(spark, path, ["k"], schema) is None
    assert table() == now
    batches(5, 8)
    write(spark.createDataFrame([("k2", 2), ("only2", 2)], schema), 2)  # a late replay of a covered batch
    assert table() == now
    assert sinks.compact(spark, path, ["k"], schema) == 6
    # A later snapshot that was never finished has files but no mark.
    made = os.path.join(path, sinks.SNAPSHOTS)
    whole = os.path.join(made, "through=6", os.listdir(os.path.join(made, "through=6"))[0])
    shutil.copytree(whole, os.path.join(made, "through=7", "attempt=halfway"), ignore=shutil.ignore_patterns("*_SUCCESS*"))
    assert table() == now
    read = sinks.read_latest(spark, path, ["k"], schema).inputFiles()
    assert all("through=6" in f or "batch_id=7" in f for f in read)


def test_snapshots_of_a_table_of_one_row(spark):
    path = tempfile.mkdtemp(prefix="turnout-changelog-") + "/r"
    for n in range(3):
        sinks.changelog_writer(path)(spark.createDataFrame([(n,)], "n bigint"), n)
    assert sinks.compact(spark, path, [], "n bigint") == 1
    assert [tuple(r) for r in sinks.read_latest(spark, path, [], "n bigint").collect()] == [(2,)]


def test_spread_only_when_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread(few, "id").rdd.getNumPartitions() == cores
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(many, "id").rdd.getNumPartitions() == cores * 2


def test_totals_grow_by_each_batch_once(spark):
    path, schema = tempfile.mkdtemp(prefix="turnout-totals-") + "/t", "k string, n bigint, twice bigint"
    add = sinks.totals_writer(path, ["k"], schema, twice=F.col("n") * 2)

    def batch(number, *rows):
        add(spark.createDataFrame(rows, "k string, n bigint"), number)

    batch(0, ("a", 1), ("a", 2), ("b", 5))
    batch(1, ("a", -1))
    batch(1, ("a", -1))  # the same batch again after a restart
    assert sinks.compact(spark, path, ["k"], schema) == 0
    batch(2, ("b", 1), ("c", 4))
    assert sinks.compact(spark, path, ["k"], schema) == 1
    batch(3, ("c", 1))
    got = sorted(tuple(r) for r in sinks.read_latest(spark, path, ["k"], schema).collect())
    assert got == [("a", 2, 4), ("b", 6, 12), ("c", 5, 10)]
