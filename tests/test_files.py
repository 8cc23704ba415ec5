"""Export files on storage round-trip into the same cells as the bundled tables."""

import json
import os
import tempfile

import pytest

from turnout.sources import csv_files, files, grids
from turnout.sources.tables import CSV_EXPORTS, SHEET_GRIDS, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_files_match_csv_table(spark, data_root, folder):
    table = read_table(spark, os.path.join(data_root, folder), CSV_EXPORTS)
    out = tempfile.mkdtemp(prefix="turnout-csv-files-")
    names = {}
    for r in table.collect():
        path = os.path.join(out, r.file_name)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r.body)
        names[r.file_name] = r.file_id
    from_files = files.csv_export_files(spark, out)
    assert sorted(r.file_name for r in from_files.collect()) == sorted(names)
    id_of = {r.file_id: names[r.file_name] for r in from_files.select("file_id", "file_name").collect()}
    got = sorted((id_of[r[0]],) + tuple(r[1:]) for r in csv_files.csv_export_scan(from_files).collect())
    want = sorted(tuple(r) for r in csv_files.csv_export_scan(table).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_grid_files_match_grid_table(spark, data_root, folder):
    table = read_table(spark, os.path.join(data_root, folder), SHEET_GRIDS)
    out = tempfile.mkdtemp(prefix="turnout-grid-files-")
    names = {}
    for r in table.collect():
        name = f"{r.tab_name}-{r.grid_id}"
        with open(os.path.join(out, name + ".json"), "w", encoding="utf-8") as fh:
            json.dump({"range": "A1:Z", "values": r.cell_rows}, fh)
        names[name] = r.grid_id
    from_files = files.sheet_grid_files(spark, out)
    id_of = {r.grid_id: names[r.tab_name] for r in from_files.select("grid_id", "tab_name").collect()}
    got = sorted((id_of[r[0]],) + tuple(r[1:]) for r in grids.ragged_grid_ingest(from_files).collect())
    want = sorted(tuple(r) for r in grids.ragged_grid_ingest(table).collect())
    assert got == want


def test_empty_response_is_an_empty_grid(spark):
    out = tempfile.mkdtemp(prefix="turnout-grid-files-")
    with open(os.path.join(out, "Volunteer Form.json"), "w", encoding="utf-8") as fh:
        json.dump({"range": "A1:Z"}, fh)
    g = files.sheet_grid_files(spark, out)
    assert [r.tab_name for r in grids.grid_errors(g).collect()] == ["Volunteer Form"]


def test_canonical_tables_from_files(spark, data_root):
    from turnout.plans import sources as jobs
    from turnout.sources.tables import HEADER_ALIASES

    d = os.path.join(data_root, "sf0.1")
    table = read_table(spark, d, CSV_EXPORTS)
    out = tempfile.mkdtemp(prefix="turnout-csv-files-")
    for r in table.collect():
        with open(os.path.join(out, r.file_name), "w", encoding="utf-8", newline="") as fh:
            fh.write(r.body)
    aliases = read_table(spark, d, HEADER_ALIASES)
    from_files = jobs.csv_orders_from(files.csv_export_files(spark, out), aliases).drop("file_id")
    from_table = jobs.csv_orders(spark, d).drop("file_id")
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_table.collect()), key=str)
