"""Rows next to the ones before them, against a plain sort."""

import random

import pytest
from pyspark.sql import functions as F

from turnout.operators.neighbours import with_previous


@pytest.fixture(scope="module")
def rows():
    # Made-up keys: one holds most rows, some are null, and many dates are missing.
    chance = random.Random(5)
    return [(chance.choice(["hot"] * 8 + [None, "a", "b", "c"]), chance.choice([None, *range(50)]), n, chance.choice("xyz"))
            for n in range(5000)]


def plain(rows):
    out, last = {}, {}
    for key, day, n, value in sorted(rows, key=lambda r: (r[0] or "", r[1] is None, r[1] or 0, r[2])):
        out[n] = (key, last.get(key))
        last[key] = (day, value)
    return out


def test_each_row_meets_the_one_before_it_across_tasks(spark, rows):
    df = spark.createDataFrame(rows, "key string, day int, n int, value string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        order = [F.asc_nulls_last("day"), "n"]
        got = with_previous(df, ["key"], order, ["day", "value"]).cache()
        changed = with_previous(df, ["key"], order, ["value"], keep=F.col("previous.value") != F.col("value"))
        tasks = got.where("key = 'hot'").select(F.shiftright("place", 40)).distinct().count()
        want = plain(rows)
        assert {r.n: (r.key, r.previous and tuple(r.previous)) for r in got.collect()} == want
        assert got.count() == len(rows) and tasks >= 4
        assert {r.n for r in changed.collect()} == {n for _, _, n, v in rows if want[n][1] and want[n][1][1] != v}
        assert with_previous(df.limit(0), ["key"], order, ["value"]).count() == 0
        placed = [r.n for r in got.where("key = 'hot'").orderBy("place").collect()]
        assert placed == [r[2] for r in sorted((r for r in rows if r[0] == "hot"), key=lambda r: (r[1] is None, r[1] or 0, r[2]))]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
