"""The one-run refresh writes every table; broken sources are reported, not read."""

import datetime as dt
import os
import tempfile

from compare import normalized
from hypothesis import given, settings
from hypothesis import strategies as st
from test_source_tables import py_date

from pyspark.sql import functions as F

from turnout.functions.dates import parse_mixed_datetime
from turnout.plans import events, refresh, sources
from turnout.sources import conform, grids


def test_dashboard_refresh_writes_every_table(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="turnout-refresh-test-")
    manifest = {r.table: (r.path, r.rows) for r in refresh.dashboard_refresh(spark, d, out).collect()}
    for name in ("volunteers", "orders", "quarantine_dates", "people", "overview_kpis", "executive_report",
                 "background_views", "monthly_first_vs_repeat"):
        assert name in manifest
        assert os.path.isdir(manifest[name][0])
    assert manifest["overview_kpis"][1] == 1
    written = spark.read.parquet(manifest["overview_kpis"][0])
    direct = events.overview_kpis(spark, d)
    assert normalized(written.select(*direct.columns).collect()) == normalized(direct.collect())
    assert manifest["executive_report"][1] == 15


def test_sources_missing_required_columns_are_reported(spark):
    # Made-up exports: one volunteer grid without an email column, one without any row, one with an
    # empty header row, one order file without a quantity column and one without text.
    g = spark.createDataFrame(
        [(1, "Volunteer Form", dt.datetime(2025, 1, 1), [["Timestamp", "Name"], ["45689", "A"]]),
         (2, "Volunteer Form (2)", dt.datetime(2025, 1, 1), []),
         (3, "Volunteer Form", dt.datetime(2025, 1, 1), [["Timestamp", "Email"], ["45689", "a@x.org"]]),
         (4, "Volunteer Form", dt.datetime(2025, 1, 1), [[], ["45689", "a@x.org"]])],
        "grid_id bigint, tab_name string, fetched_at timestamp_ntz, cell_rows array<array<string>>",
    )
    f = spark.createDataFrame(
        [(9, "ticket_orders_2025.csv", dt.datetime(2025, 1, 1), "Event name,Event date\nA,2025-01-01\n"),
         (10, "volunteer_form_2025.csv", dt.datetime(2025, 1, 1), "")],
        "file_id bigint, file_name string, exported_at timestamp_ntz, body string",
    )
    a = spark.createDataFrame(
        [("volunteers", "registration_date", 1, "Timestamp", True, None),
         ("volunteers", "volunteer_email", 1, "Email", True, None),
         ("orders", "event_name", 1, "Event name", True, None),
         ("orders", "event_date", 1, "Event date", True, None),
         ("orders", "participant_count", 1, "Ticket quantity", True, None)],
        "target_table string, target_column string, priority int, alias string, required boolean, default_value string",
    )
    bindings = conform.conform_schema(conform.source_headers(g, f), a)
    listed = conform.source_list(g, f)
    missing = {(r.source, r.source_id, r.target_column) for r in conform.missing_required(listed, bindings, a).collect()}
    assert missing == {("sheet_grids", 1, "volunteer_email"), ("csv_exports", 9, "participant_count"),
                       *((source, n, c) for source, n in (("sheet_grids", 2), ("sheet_grids", 4), ("csv_exports", 10))
                         for c in ("registration_date", "volunteer_email"))}
    assert {r.source_id for r in conform.usable_sources(listed, bindings, a, "volunteers").collect()} == {3}
    assert [r.grid_id for r in grids.grid_errors(g).collect()] == [2]


def test_source_issues_job_runs(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = sources.source_issues(spark, d).collect()
    assert all(r.issue for r in rows)


@st.composite
def date_texts(draw):
    y = draw(st.integers(1890, 2100))
    mo = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    h = draw(st.integers(0, 25))
    mi = draw(st.integers(0, 61))
    s = draw(st.integers(0, 61))
    kind = draw(st.sampled_from(["iso", "iso_hm", "iso_hms", "us", "us_hm", "us_hms", "serial", "junk"]))
    pad = draw(st.sampled_from(["", " ", "\t", "\xa0"]))
    if kind.startswith("iso"):
        text = f"{y:04d}-{mo:02d}-{d:02d}"
        text += {"iso": "", "iso_hm": f" {h:02d}:{mi:02d}", "iso_hms": f" {h:02d}:{mi:02d}:{s:02d}"}[kind]
    elif kind.startswith("us"):
        text = f"{mo}/{d}/{y:04d}"
        text += {"us": "", "us_hm": f" {h}:{mi:02d}", "us_hms": f" {h}:{mi:02d}:{s:02d}"}[kind]
    elif kind == "serial":
        text = str(draw(st.decimals(min_value=19990, max_value=70010, places=draw(st.integers(0, 12)),
                                    allow_nan=False, allow_infinity=False)))
    else:
        text = draw(st.text(max_size=12))
    return pad + text + pad


@settings(max_examples=20, deadline=None)
@given(st.lists(date_texts(), max_size=60))
def test_date_parsing_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_mixed_datetime(F.col("t"))).collect()]
    assert got == [py_date(t) for t in texts]
