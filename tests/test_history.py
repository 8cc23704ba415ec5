"""Activation by month and changed answers, on rows made up for these tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from turnout.operators import history
from turnout.operators.prepare import prepare_volunteers, volunteer_rows
from turnout.sources.tables import read_signups


def day(text):
    return dt.datetime.fromisoformat(text)


def test_activity_counts_to_the_day(spark):
    v = spark.createDataFrame(
        [("late", day("2024-01-31 23:59")), ("gap", day("2024-01-05")), ("never", day("2024-02-01")), ("undated", None),
         ("before", day("2024-03-10"))], "volunteer_email string, registration_date timestamp_ntz")
    e = spark.createDataFrame(
        [("late", day("2023-02-28 00:00")), ("late", day("2023-02-01")), ("gap", day("2024-02-29 20:00")), ("gap", day("2025-04-30")),
         ("before", day("2023-04-01")), ("undated", day("2024-01-01")), ("stranger", day("2024-01-01")), (None, day("2024-01-01")), ("gap", None)],
        "participant_email string, event_date timestamp_ntz")
    got = {r.month_end.isoformat()[:7]: (r.registered_volunteers, r.active_volunteers) for r in history.activation_history(v, e, "2025-05-20").collect()}
    # `late` has an event 337 days before the end of January and 366 before that of February; `gap` pauses from March to April 2025.
    want = {"2024-01": (2, 1), "2024-02": (3, 1), "2024-03": (4, 2), **{f"2024-{m:02d}": (4, 1) for m in range(4, 13)},
            "2025-01": (4, 1), "2025-02": (4, 1), "2025-03": (4, 0), "2025-04": (4, 1), "2025-05": (4, 1)}
    assert got == want
    assert history.activation_history(v, e, "2023-12-31").count() == 0
    assert history.activation_history(v.limit(0), e, "2025-05-20").count() == 0


def test_changes_lead_from_the_first_submission_to_the_last(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    # A third of all submissions share one address.
    signups = read_signups(spark, folder).withColumn("primary_email", F.expr("if(row_id % 3 = 0, 'all@x.org', primary_email)"))
    rows = [r for r in volunteer_rows(signups).collect() if r.volunteer_email is not None]
    last = {}
    for r in sorted(rows, key=lambda r: (r.registration_date is None, r.registration_date or dt.datetime.min, r.row_id)):
        last[r.volunteer_email] = r
    now = {r.volunteer_email: r.asDict() for r in prepare_volunteers(signups).collect()}
    changes = history.profile_changes(volunteer_rows(signups)).collect()
    for c in sorted(changes, key=lambda r: (r.changed_at is None, r.changed_at or dt.datetime.min, r.row_id)):
        assert now[c.volunteer_email][c.field] == c.old_value != c.new_value
        now[c.volunteer_email][c.field] = c.new_value
    assert len(changes) > 100
    assert all(now[email][f] == r[f] for email, r in last.items() for f in history.FOLLOWED)
