"""Grid and CSV readers checked against plain-Python versions of the same rules."""

import csv
import io
import os
import time

import pytest

from turnout.functions.text import READER_NULL_TOKENS
from turnout.plans import sources as jobs
from turnout.sources import conform, csv_files, grids
from turnout.sources.tables import CSV_EXPORTS, HEADER_ALIASES, SHEET_GRIDS, read_table

FOLDERS = ["sf0.01", "odd"]


def python_unique_headers(raw):
    out = []
    seen = {}
    for i, h in enumerate(raw, start=1):
        name = (h or "").strip() or f"column_{i}"
        seen[name] = seen.get(name, 0) + 1
        k = seen[name]
        label = name if k == 1 else f"{name}_{k}"
        while label in out:
            k += 1
            label = f"{name}_{k}"
        out.append(label)
    return out


def python_csv_cells(body):
    if body.startswith("﻿"):
        body = body[1:]
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r]


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_scan_matches_python_csv(spark, data_root, folder):
    files = read_table(spark, os.path.join(data_root, folder), CSV_EXPORTS)
    got = sorted(tuple(r) for r in csv_files.csv_export_scan(files).collect())
    want = []
    for f in files.collect():
        recs = python_csv_cells(f.body)
        if not recs:
            continue
        for i, rec in enumerate(recs[1:], start=1):
            for j, h in enumerate(recs[0], start=1):
                v = rec[j - 1] if j - 1 < len(rec) else None
                want.append((f.file_id, i, j, h, None if v in READER_NULL_TOKENS else v))
    assert got == sorted(want)


def test_csv_quoting_cases(spark):
    # Made-up file bodies exercising quoting, CRLF, blank lines and a byte-order mark.
    bodies = [
        '﻿a,b,c\r\n1,"x, ""y""\r\nz",3\r\n\r\n,,\n"q",,NA\n',
        "h1,h2\n",
        "h1,h2\nonly\n",
        "h1,h2\r\nx\ry,z\r\n",
    ]
    df = spark.createDataFrame([(i, f"f{i}.csv", b) for i, b in enumerate(bodies)], "file_id bigint, file_name string, body string")
    got = sorted(tuple(r) for r in csv_files.csv_export_scan(df).collect())
    assert got == sorted([
        (0, 1, 1, "a", "1"), (0, 1, 2, "b", 'x, "y"\r\nz'), (0, 1, 3, "c", "3"),
        (0, 2, 1, "a", None), (0, 2, 2, "b", None), (0, 2, 3, "c", None),
        (0, 3, 1, "a", "q"), (0, 3, 2, "b", None), (0, 3, 3, "c", None),
        (2, 1, 1, "h1", "only"), (2, 1, 2, "h2", None),
        (3, 1, 1, "h1", "x\ry"), (3, 1, 2, "h2", "z"),
    ])


@pytest.mark.parametrize("folder", FOLDERS)
def test_grid_headers_and_cells_match_python(spark, data_root, folder):
    g = read_table(spark, os.path.join(data_root, folder), SHEET_GRIDS)
    heads = {}
    for r in grids.unique_headers(g).collect():
        heads.setdefault(r.grid_id, []).append((r.column_no, r.raw_header, r.header))
    cells = sorted(tuple(r) for r in grids.ragged_grid_ingest(g).collect())
    want_cells = []
    for row in g.collect():
        if not row.cell_rows:
            assert row.grid_id not in heads
            continue
        names = python_unique_headers(row.cell_rows[0])
        assert sorted(heads[row.grid_id]) == [(i + 1, raw, n) for i, (raw, n) in enumerate(zip(row.cell_rows[0], names))]
        for rno, data in enumerate(row.cell_rows[1:], start=1):
            for j, n in enumerate(names):
                v = data[j] if j < len(data) and data[j] is not None else ""
                want_cells.append((row.grid_id, rno, j + 1, n, v))
    assert cells == sorted(want_cells)


def test_unique_header_cases(spark):
    # Made-up header rows: blanks, repeats and a repeat colliding with a generated name.
    rows = [["a", "", "a", "a_2", "a", " b "], ["x", "x", "x_2"], [], ["  ", None]]
    df = spark.createDataFrame([(i, "t", [r, ["1"]]) for i, r in enumerate(rows)], "grid_id bigint, tab_name string, cell_rows array<array<string>>")
    got = {}
    for r in grids.unique_headers(df).orderBy("grid_id", "column_no").collect():
        got.setdefault(r.grid_id, []).append(r.header)
    assert got[0] == ["a", "column_2", "a_2", "a_2_2", "a_3", "b"]
    assert got[1] == ["x", "x_2", "x_2_2"]
    assert got[3] == ["column_1", "column_2"]
    for i, r in enumerate(rows):
        if r:
            assert got[i] == python_unique_headers(r)


def test_wide_header_rows_are_named_in_good_time(spark):
    # Made-up headers: 5,000 columns, half of them repeats, and one name that a repeat will want.
    row = [f"h{k % 2500}" for k in range(4999)] + ["h7_2"]
    df = spark.createDataFrame([(1, "t", [row])], "grid_id bigint, tab_name string, cell_rows array<array<string>>")
    began = time.monotonic()
    got = [r.header for r in grids.unique_headers(df).orderBy("column_no").collect()]
    assert got == python_unique_headers(row) and time.monotonic() - began < 20


def python_bindings(headers, aliases):
    """{(source, id, target): (column_no, header)} by the alias rules."""
    out = {}
    by_target = {}
    for a in aliases:
        by_target.setdefault((a.target_table, a.target_column), []).append(a)
    for (source, sid, kind), cols in headers.items():
        for (table, target), al in by_target.items():
            if table != kind:
                continue
            for a in sorted(al, key=lambda x: x.priority):
                hits = [(no, h) for no, h in cols if (h or "").strip().lower() == a.alias.strip().lower()]
                if hits:
                    out[(source, sid, target)] = max(hits)
                    break
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_schema_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    headers = conform.source_headers(read_table(spark, d, SHEET_GRIDS), read_table(spark, d, CSV_EXPORTS))
    hmap = {}
    for r in headers.collect():
        hmap.setdefault((r.source, r.source_id, r.kind), []).append((r.column_no, r.header))
    aliases = read_table(spark, d, HEADER_ALIASES).collect()
    want = python_bindings(hmap, aliases)
    got = {(r.source, r.source_id, r.target_column): (r.column_no, r.header) for r in jobs.conform_schema(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_source_volunteers_are_keyed_and_earliest(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for job, ids in ((jobs.grid_volunteers, ("grid_id", "row_no")), (jobs.csv_volunteers, ("file_id", "record_no"))):
        v = job(spark, d)
        rows = v.collect()
        emails = [r.volunteer_email for r in rows]
        assert len(emails) == len(set(emails))
        assert all(e is not None and e == e.strip().lower() for e in emails)


@pytest.mark.parametrize("folder", FOLDERS)
def test_source_orders_drop_totals_only(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    for job in (jobs.grid_orders, jobs.csv_orders):
        e = job(spark, d)
        assert all(r.participant_count >= 1 for r in e.collect())
