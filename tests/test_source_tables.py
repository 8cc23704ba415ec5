"""Canonical volunteers and orders built from grids and CSV files, checked against plain Python.

The Python versions below restate the cleaning rules directly (str.strip,
Decimal arithmetic, datetime construction) and read CSV bodies with the
standard csv module, so they share no code with the Spark jobs.
"""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from compare import normalized
from test_sources import python_bindings, python_csv_cells, python_unique_headers

from turnout.functions.text import READER_NULL_TOKENS
from turnout.plans import sources as jobs
from turnout.sources.tables import CSV_EXPORTS, HEADER_ALIASES, SHEET_GRIDS, read_table

FOLDERS = ["sf0.1", "odd"]
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?")
US = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?")


def py_date(s):
    if s is None or s in READER_NULL_TOKENS:
        return None
    t = s.strip()
    if NUMBER.fullmatch(t):
        d = Decimal(t)
        if 20000 <= d <= 70000:
            ms = int((d * 86400000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            return dt.datetime(1899, 12, 30) + dt.timedelta(milliseconds=ms)
        return None
    for pat, order in ((ISO, (0, 1, 2)), (US, (2, 0, 1))):
        m = pat.fullmatch(t)
        if m:
            g = [int(x) if x else 0 for x in m.groups()]
            try:
                return dt.datetime(g[order[0]], g[order[1]], g[order[2]], g[3], g[4], g[5])
            except ValueError:
                return None
    return None


def py_grid_date(s):
    """A date cell of a grid, whose numbers may be wrapped."""
    wrapped = re.fullmatch(r"np\.float64\((.*)\)", (s or "").strip())
    return py_date(wrapped[1]) if wrapped and NUMBER.fullmatch(wrapped[1]) else py_date(s)


def py_email(s):
    if s is None:
        return None
    e = s.strip().lower()
    return None if e in ("", "nan", "none") else e


def py_text(s, default="Unknown"):
    return (default if s is None else s).strip()


def py_quantity(s):
    t = None if s is None or s in READER_NULL_TOKENS else s.strip()
    v = Decimal(t) if t is not None and NUMBER.fullmatch(t) else Decimal(1)
    return int(max(v, Decimal(1)).to_integral_value(rounding="ROUND_FLOOR"))


def py_event(name, start, email, qty):
    n = py_text(name, "Unknown Event")
    d = py_date(start)
    return (
        n, d, py_email(email), py_quantity(qty),
        "hackathon" if "hackathon" in n.lower() else "meetup",
        dt.date(d.year, d.month, 1) if d else None,
        n + " | " + (d.strftime("%Y-%m-%d") if d else "Unknown Date"),
    )


def sources(spark, d):
    grids = read_table(spark, d, SHEET_GRIDS).collect()
    files = read_table(spark, d, CSV_EXPORTS).collect()
    aliases = read_table(spark, d, HEADER_ALIASES).collect()
    required = {(a.target_table, a.target_column) for a in aliases if a.required}
    out = []
    for g in grids:
        if not g.cell_rows:
            continue
        kind = "volunteers" if g.tab_name.lower().startswith("volunteer") else "orders"
        names = python_unique_headers(g.cell_rows[0])
        rows = [[(r[j] if j < len(r) and r[j] is not None else "") for j in range(len(names))]
                for r in g.cell_rows[1:]]
        out.append(("sheet_grids", g.grid_id, kind, list(enumerate(names, 1)), rows))
    for f in files:
        recs = python_csv_cells(f.body)
        if not recs:
            continue
        kind = "volunteers" if f.file_name.lower().startswith("volunteer") else "orders"
        rows = [[(r[j] if j < len(r) and r[j] not in READER_NULL_TOKENS else None) for j in range(len(recs[0]))]
                for r in recs[1:]]
        out.append(("csv_exports", f.file_id, kind, list(enumerate(recs[0], 1)), rows))
    headers = {(s, i, k): h for s, i, k, h, _ in out}
    binds = python_bindings(headers, aliases)
    usable = []
    for s, i, k, h, rows in out:
        cols = {t: no for (ss, ii, t), (no, _) in binds.items() if (ss, ii) == (s, i)}
        if all(t in cols for (kk, t) in required if kk == k):
            usable.append((s, i, k, cols, rows))
    return usable


def py_volunteers(usable, source):
    best = {}
    for s, sid, kind, cols, rows in usable:
        if s != source or kind != "volunteers":
            continue
        for rno, r in enumerate(rows, 1):
            def cell(t):
                return r[cols[t] - 1] if t in cols else None
            email = py_email(cell("volunteer_email"))
            if email is None:
                continue
            date = (py_grid_date if source == "sheet_grids" else py_date)(cell("registration_date"))
            domain = py_text(cell("domain"))
            rec = (email, date, domain, py_text(cell("nonprofit_interest")), py_text(cell("years_experience")),
                   py_text(cell("current_role")), py_text(cell("associate_board_interest")),
                   py_text(cell("employer")), py_text(cell("industry")),
                   py_text(cell("tools")) if "tools" in cols else domain, sid, rno)
            key = (date is None, date or dt.datetime.min, sid, rno)
            if email not in best or key < best[email][0]:
                best[email] = (key, rec)
    return [rec for _, rec in best.values()]


def py_orders(usable, source):
    out = []
    for s, sid, kind, cols, rows in usable:
        if s != source or kind != "orders":
            continue
        for rno, r in enumerate(rows, 1):
            def cell(t):
                return r[cols[t] - 1] if t in cols else None
            oid = cell("order_id")
            if oid is not None and oid.upper() == "TOTALS":
                continue
            out.append((sid, rno) + py_event(cell("event_name"), cell("event_date"),
                                             cell("participant_email"), cell("participant_count")))
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def usable(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return d, sources(spark, d)


@pytest.mark.parametrize("source,job", [("sheet_grids", jobs.grid_volunteers), ("csv_exports", jobs.csv_volunteers)])
def test_volunteers_from_sources(spark, usable, source, job):
    d, u = usable
    assert normalized(job(spark, d).collect()) == normalized(py_volunteers(u, source))


@pytest.mark.parametrize("source,job", [("sheet_grids", jobs.grid_orders), ("csv_exports", jobs.csv_orders)])
def test_orders_from_sources(spark, usable, source, job):
    d, u = usable
    assert normalized(job(spark, d).collect()) == normalized(py_orders(u, source))
