"""The KPI record load by load, against full rebuilds."""

import calendar
import os

import pytest
from compare import normalized
from pyspark.sql import functions as F

from turnout.operators import audience, loads, overview
from turnout.operators.prepare import prepare_events, prepare_volunteers
from turnout.plans import loads as jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    tables = tuple(spark.read.parquet(f"{folder}/{name}.parquet").cache() for name in ("signups", "ticket_orders"))
    yield tables
    for table in tables:
        table.unpersist()  # plans of other tests would read the cached rows


def rebuilt(raw, month):
    """The record over all rows loaded up to the end of a month."""
    last = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    signups, orders = (t.where(F.to_date("loaded_at") <= F.lit(last)) for t in raw)
    return overview.overview_kpis(prepare_volunteers(signups), prepare_events(orders), audience.cutoff_timestamp(last)).first()


def test_each_load_equals_a_full_rebuild(spark, raw, tmp_path):
    store = str(tmp_path / "store")
    months = sorted({r[0] for t in raw for r in t.select(F.trunc(F.to_date("loaded_at"), "month")).distinct().collect()})
    cut = [months[0], months[len(months) // 3], months[2 * len(months) // 3], None]
    for low, high in zip(cut, cut[1:]):  # three runs, the second of them twice
        part = [t.where((F.to_date("loaded_at") >= F.lit(low)) & (F.lit(high is None) | (F.to_date("loaded_at") < F.lit(high or low)))) for t in raw]
        for _ in range(2 if low == cut[1] else 1):
            jobs.take_in(*part, store)
    got = {r.load_month: r for r in loads.kpis_by_load(jobs.stored_facts(spark, store)).collect()}
    assert sorted(got) == months
    assert [sum(r[name] for r in got.values()) for name in ("new_signups", "new_order_lines")] == [t.count() for t in raw]
    for month in {months[0], months[5], months[len(months) // 2], months[-20], months[-1]}:
        assert normalized([got[month][3:]]) == normalized([rebuilt(raw, month)]), month


def test_only_new_loads_are_taken_in(spark, raw, tmp_path, data_root):
    store, folder = str(tmp_path / "store"), os.path.join(data_root, "sf0.001")
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("signups", "ticket_orders")]
    jobs.take_in(*[t.where("loaded_at < '2023-04-01'") for t in tables], store)
    whole = normalized(jobs.incremental_refresh(spark, folder).collect())
    assert normalized(jobs.incremental_refresh(spark, folder, store).collect()) == whole
    added = spark.read.parquet(store).groupBy("attempt").agg(F.min("load_month").alias("first")).orderBy("attempt").collect()
    assert len(added) == 2 and str(added[1]["first"]) >= "2023-04-01"
    assert normalized(jobs.incremental_refresh(spark, folder, store).collect()) == whole
