"""Streaming jobs: stop, add late and earlier lines, restart, and match the batch jobs."""

import os
import tempfile

import pytest
from compare import normalized
from fixtures import ORDERS, SIGNUPS, orders_frame, signups_frame

from turnout.operators import audience, events, prepare, trends
from turnout.streaming import jobs, sinks

# Made-up extra order lines arriving late: an earlier first attendance for
# an existing buyer, a repeat, and a new dated hackathon.
LATE_ORDERS = [
    ("20", "Winter Meetup", "2024-12-01 00:00:00", "bo@example.org", "1"),
    ("21", "Data Meetup", "2025-02-20 00:00:00", "ADA@example.org", "3"),
    ("22", "Fall Hackathon", "10/4/2025 9:00", "zed@example.org", "2"),
    ("Totals", "", "", "", "9"),
]


def land(df, folder, part):
    df.coalesce(1).write.parquet(os.path.join(folder, f"part-{part}"))


def run_twice(spark, folder, schema_df, start):
    q = start(spark.readStream.schema(schema_df.schema).option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(folder, "*")))
    q.awaitTermination()
    return q


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="turnout-stream-test-")


def _orders_run(spark, run_dir, start, keys, schema):
    landing = os.path.join(run_dir, "landing")
    first, second = orders_frame(spark, ORDERS), orders_frame(spark, LATE_ORDERS)
    land(first, landing, 0)
    out, chk = os.path.join(run_dir, "out"), os.path.join(run_dir, "chk")
    run_twice(spark, landing, first, lambda s: start(s, out, chk))
    land(second, landing, 1)
    run_twice(spark, landing, first, lambda s: start(s, out, chk))
    batch = prepare.prepare_events(first.unionByName(second))
    return sinks.read_latest(spark, out, keys, schema), batch


def test_stream_first_vs_repeat_matches_batch(spark, run_dir):
    got, e = _orders_run(spark, run_dir, jobs.start_first_vs_repeat, ["event_month"], jobs.FIRST_VS_REPEAT_SCHEMA)
    want = trends.monthly_first_vs_repeat(trends.attendance_rank(e))
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_stream_event_participants_matches_batch(spark, run_dir):
    keys = ["event_key", "event_name", "event_date", "event_type"]
    got, e = _orders_run(spark, run_dir, jobs.start_event_participants, keys, jobs.EVENT_PARTICIPANTS_SCHEMA)
    want = events.event_participants(e)
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_stream_prepare_events_appends_exactly_once(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    first, second = orders_frame(spark, ORDERS), orders_frame(spark, LATE_ORDERS)
    table, chk = os.path.join(run_dir, "orders"), os.path.join(run_dir, "chk")
    land(first, landing, 0)
    run_twice(spark, landing, first, lambda s: jobs.start_prepare_events(s, table, chk))
    run_twice(spark, landing, first, lambda s: jobs.start_prepare_events(s, table, chk))
    land(second, landing, 1)
    run_twice(spark, landing, first, lambda s: jobs.start_prepare_events(s, table, chk))
    want = prepare.prepare_events(first.unionByName(second))
    got = spark.read.parquet(table).select(*want.columns)
    assert normalized(got.collect()) == normalized(want.collect())


def test_stream_volunteer_upsert_and_activation(spark, run_dir):
    s_land, o_land = os.path.join(run_dir, "s"), os.path.join(run_dir, "o")
    s1, s2 = signups_frame(spark, SIGNUPS[:4]), signups_frame(spark, SIGNUPS[4:])
    o1, o2 = orders_frame(spark, ORDERS), orders_frame(spark, LATE_ORDERS)
    vt, vchk = os.path.join(run_dir, "v"), os.path.join(run_dir, "vchk")
    at, achk = os.path.join(run_dir, "a"), os.path.join(run_dir, "achk")
    for i, (sd, od) in enumerate(((s1, o1), (s2, o2))):
        land(sd, s_land, i)
        land(od, o_land, i)
        run_twice(spark, s_land, s1, lambda s: jobs.start_volunteer_upsert(s, vt, vchk))
        ss = spark.readStream.schema(s1.schema).parquet(os.path.join(s_land, "*"))
        os_ = spark.readStream.schema(o1.schema).parquet(os.path.join(o_land, "*"))
        jobs.start_activation_kpis(ss, os_, at, achk, as_of="2026-02-01").awaitTermination()
    v_all = prepare.prepare_volunteers(s1.unionByName(s2))
    got_v = sinks.read_latest(spark, vt, ["volunteer_email"], jobs.VOLUNTEERS_SCHEMA)
    assert normalized(got_v.select(*v_all.columns).collect()) == normalized(v_all.collect())
    e_all = prepare.prepare_events(o1.unionByName(o2))
    want = audience.activation_metrics(audience.person_table(v_all, e_all), audience.cutoff_timestamp("2026-02-01"))
    got = sinks.read_latest(spark, at, [], jobs.ACTIVATION_SCHEMA)
    assert normalized(got.collect()) == normalized(want.collect())


def test_counts_of_people_stay_in_the_jvm(spark, run_dir):
    """Python called for each person takes far longer than all other steps."""
    raw = orders_frame(spark, ORDERS)
    raw.write.parquet(os.path.join(run_dir, "landing"))
    stream = spark.readStream.schema(raw.schema).parquet(os.path.join(run_dir, "landing"))
    query = jobs.start_first_vs_repeat(stream, os.path.join(run_dir, "out"), os.path.join(run_dir, "chk"))
    query.awaitTermination()
    assert "InPandas" not in query._jsq.explainInternal(True)
    assert {o["operatorName"] for o in query.lastProgress["stateOperators"]} == {"dedupe", "stateStoreSave"}
