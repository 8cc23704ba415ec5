"""Tables combined from live exports, grids and CSV files, against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from compare import normalized
from test_source_tables import NUMBER, py_event, py_volunteers, sources

from turnout.operators import audience, overview
from turnout.plans import canonical, combined
from turnout.sources import conform


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def usable(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, sources(spark, folder)


def unwrapped(cell):
    text = (cell or "").strip()
    inner = text[len("np.float64("):-1] if text.startswith("np.float64(") and text.endswith(")") else ""
    return inner if NUMBER.fullmatch(inner) else cell


def source_orders(usable, source, only=None):
    """(order_id, event row) of every order row of the usable sources."""
    for table, source_id, kind, columns, rows in usable:
        if (table, kind) == (source, "orders") and only in (None, source_id):
            for row in rows:
                cell = {t: row[at - 1] for t, at in columns.items()}
                if (cell.get("order_id") or "").upper() != "TOTALS":
                    date = unwrapped(cell["event_date"]) if source == "sheet_grids" else cell["event_date"]
                    yield cell.get("order_id"), py_event(cell["event_name"], date, cell.get("participant_email"), cell["participant_count"])


def test_people_are_combined_by_first_registration(spark, usable):
    folder, found = usable
    tables = [[tuple(r) for r in canonical.prepare_volunteers(spark, folder).collect()], py_volunteers(found, "sheet_grids"), py_volunteers(found, "csv_exports")]
    by_email = defaultdict(list)
    for place, rows in enumerate(tables):
        for row in rows:
            by_email[row[0]].append((row[1] is None, row[1] or dt.datetime.min, place, row[1:10]))
    want = [(email, *min(rows)[3], *(any(r[2] == place for r in rows) for place in range(3))) for email, rows in by_email.items()]
    got = combined.consolidated_volunteers(spark, folder).collect()
    assert normalized(got) == normalized(want)
    assert [sum(r[f"in_{name}"] for r in got) for name in ("signups", "grids", "csv")] == [len(t) for t in tables]


def test_orders_are_combined_by_id_and_content(spark, usable):
    folder, found = usable
    live = [(r.order_id, tuple(r)[1:]) for r in canonical.prepare_events(spark, folder).collect()]
    copies, places, alone = Counter(), defaultdict(set), []
    for place, rows in enumerate((live, source_orders(found, "sheet_grids"), source_orders(found, "csv_exports"))):
        for order_id, event in rows:
            key = ((order_id or "").strip() or None, *event)
            if key[0] is None:
                alone.append((*key, 1, *(p == place for p in range(3))))
            else:
                copies[key] += 1
                places[key].add(place)
    want = [(*key, n, *(p in places[key] for p in range(3))) for key, n in copies.items()] + alone
    assert normalized(combined.consolidated_orders(spark, folder).collect()) == normalized(want)


def test_kpis_come_from_the_newest_usable_pair(spark, usable):
    folder, found = usable
    taken = {(t, r[0]): r[1] for t, columns in (("sheet_grids", ("grid_id", "fetched_at")), ("csv_exports", ("file_id", "exported_at")))
             for r in spark.read.parquet(f"{folder}/{t}.parquet").select(*columns).collect()}
    for source in ("sheet_grids", "csv_exports"):
        newest = {kind: max(((taken[s, i], i) for s, i, k, _, _ in found if (s, k) == (source, kind)), default=None) for kind in ("volunteers", "orders")}
        if all(newest.values()):
            break
    ids = {kind: best[1] for kind, best in newest.items()}
    people = [r[:2] for r in py_volunteers([u for u in found if u[1] == ids["volunteers"]], source)]
    orders = [event for _, event in source_orders(found, source, ids["orders"])]
    v = spark.createDataFrame(people, "volunteer_email string, registration_date timestamp_ntz")
    e = spark.createDataFrame(orders, "event_name string, event_date timestamp_ntz, participant_email string, participant_count long, "
                                      "event_type string, event_month date, event_key string")
    want = overview.overview_kpis(v, e, audience.cutoff_timestamp("2026-06-30")).first()
    got = combined.source_failover_kpis(spark, folder).collect()
    assert normalized(got) == normalized([(source, ids["volunteers"], ids["orders"], *want)])


def listed(spark, rows):
    return spark.createDataFrame([(s, i, k, dt.datetime(2025, 1, day), {"x": 1}) for s, i, k, day, _ in rows],
                                 "source string, source_id long, kind string, taken_at timestamp_ntz, columns map<string,int>")


G, C = "sheet_grids", "csv_exports"
# Made-up sources: table, id, kind, day, missing column.
PAIRED = [(G, 1, "volunteers", 1, None), (G, 2, "volunteers", 9, "volunteer_email"), (G, 3, "volunteers", 1, None), (G, 4, "orders", 2, None), (C, 1, "orders", 9, None)]
UNPAIRED = [(G, 1, "volunteers", 5, None), (C, 7, "volunteers", 1, None), (C, 8, "orders", 1, None), (C, 9, "orders", 3, "event_date")]


@pytest.mark.parametrize("rows,used,outcomes", [
    (PAIRED, {(G, 3), (G, 4)}, {(G, 1): "usable, but older than the one used", (G, 2): "lacks volunteer_email", (C, 1): "usable, but its table has no usable source of the other kind"}),
    (UNPAIRED, {(C, 7), (C, 8)}, {(G, 1): "usable, but its table has no usable source of the other kind", (C, 9): "lacks event_date"}),
    (UNPAIRED[:2], set(), {(G, 1): "error, nothing to use: usable, but its table has no usable source of the other kind"}),
])
def test_sources_are_chosen_in_pairs(spark, rows, used, outcomes):
    every = listed(spark, rows)
    usable = listed(spark, [r for r in rows if r[4] is None])
    missing = spark.createDataFrame([(s, i, k, column) for s, i, k, _, column in rows if column], "source string, source_id long, kind string, target_column string")
    chosen = conform.choose_sources(usable)
    assert {(r.source, r.source_id) for r in chosen.collect()} == used
    got = {(r.source, r.source_id): r.outcome for r in conform.explain_choice(every, missing, chosen).collect()}
    assert len(got) == len(rows) and {k for k, v in got.items() if v == "used"} == used
    assert all(got[k] == v for k, v in outcomes.items())


def test_columns_behind_industry_and_tools(spark):
    # Made-up headers of three sources.
    bindings = spark.createDataFrame(
        [(G, 1, "industry", " Employer "), (G, 2, "industry", "EMPLOYER"), (G, 2, "tools", "Tech Stack "), (C, 1, "domain", "Domain")],
        "source string, source_id long, target_column string, header string")
    usable = bindings.select("source", "source_id").distinct()
    got = {(r[0], r[1]): tuple(r)[2:] for r in conform.profile_column_sources(usable, bindings).collect()}
    assert got == {(G, 1): ("Employer", True, "Domain of Expertise (fallback)", True), (G, 2): ("EMPLOYER", False, "Tech Stack", False),
                   (C, 1): ("Unavailable", False, "Domain of Expertise (fallback)", True)}
