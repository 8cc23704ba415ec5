"""Hand-worked expected results over the small made-up exports in fixtures.py."""

import datetime as dt

import pytest
from fixtures import FIXTURE_AS_OF, orders_frame, signups_frame

from turnout.functions.profile import load_role_rules
from turnout.operators import audience, events, overview, prepare, profile, trends


@pytest.fixture(scope="module")
def ve(spark):
    v = prepare.prepare_volunteers(signups_frame(spark)).cache()
    e = prepare.prepare_events(orders_frame(spark)).cache()
    return v, e


def test_volunteers_keep_earliest_submission(ve):
    v, _ = ve
    rows = {r.volunteer_email: r.row_id for r in v.collect()}
    assert sorted(rows.values()) == [2, 4, 5, 6, 7, 8]
    assert rows["ada@example.org"] == 2
    assert rows["ed@example.org"] == 8


def test_events_keep_every_non_summary_line(ve):
    _, e = ve
    assert e.count() == 11


def test_overview_record(ve):
    v, e = ve
    row = overview.overview_kpis(v, e, audience.cutoff_timestamp(FIXTURE_AS_OF)).collect()[0].asDict()
    expected = {
        "total_registered_volunteers": 6, "active_volunteers": 2, "activation_rate": 2 / 6,
        "unique_event_attendees": 6, "total_unique_emails": 8, "registered_to_attendee_overlap": 4,
        "total_events": 6, "total_event_registrations": 20, "total_hackathons": 2,
        "repeat_attendees": 2, "repeat_attendee_rate": 2 / 6, "top_2_concentration_pct": 10 / 15,
        "top_2_registrations": 10, "hackathon_hours": 108, "dollar_impact": 4320,
        "meetup_share": 8 / 20, "hackathon_share": 12 / 20,
    }
    assert list(row) == list(expected)
    for k, want in expected.items():
        assert row[k] == pytest.approx(want), k


def test_overlap_context(ve):
    v, e = ve
    r = audience.overlap_context(audience.person_table(v, e)).collect()[0]
    assert (r.unique_event_attendees, r.matched_registered_attendees, r.external_attendees) == (6, 4, 2)


def test_event_series(ve):
    _, e = ve
    ep = sorted((r.event_date, r.participants) for r in events.event_participants(e).collect())
    assert [p for _, p in ep] == [3, 7, 2, 1, 1, 1]
    types = {r.event_type: r.participants for r in events.type_breakdown(e).collect()}
    assert types == {"hackathon": 12, "meetup": 8}
    impact = events.hackathon_impact(events.event_participants(e)).collect()
    assert [(r.participants, r.hackathon_hours, r.dollar_impact) for r in impact] == [(7, 63, 2520)]
    assert events.avg_hours_per_hackathon(events.event_totals(e)).collect()[0][0] == 54


def test_monthly_series(ve):
    v, e = ve
    m = {r.event_month: (r.meetup, r.hackathon, r.total_participants)
         for r in trends.monthly_participant_trends(e).collect()}
    assert m == {dt.date(2025, 1, 1): (3, 0, 3), dt.date(2025, 2, 1): (3, 7, 10), dt.date(2026, 4, 1): (2, 0, 2)}
    fr = {r.event_month: (r.first_time_attendees, r.repeat_attendees)
          for r in trends.monthly_first_vs_repeat(trends.attendance_rank(e)).collect()}
    assert fr == {dt.date(2025, 1, 1): (2, 0), dt.date(2025, 2, 1): (2, 2), dt.date(2026, 4, 1): (1, 1)}
    g = trends.monthly_registration_trends(v)
    rows = {r.registration_month: (r.new_registrations, r.cumulative_volunteers, r.mom_growth_pct)
            for r in g.collect()}
    assert rows == {dt.date(2025, 1, 1): (2, 2, None), dt.date(2025, 2, 1): (1, 3, -50.0),
                    dt.date(2025, 4, 1): (2, 5, 100.0)}
    assert trends.registered_base_snapshot(g).collect()[0].delta_text == "+66.7% MoM"


def test_quality_and_composition(ve, spark, data_root):
    v, e = ve
    q = profile.data_quality_metrics(v, e).collect()[0]
    assert (q[0], q[1], q[2]) == pytest.approx((1 / 6, 2 / 6, 1 / 11))
    exp = [(r.category, r["count"]) for r in profile.experience_distribution(v).orderBy("position").collect()]
    assert exp == [("0-1 year", 2), ("2-5 years", 1), ("8+ years", 1), ("Unknown", 1), (None, 1)]
    dom = [(r.category, r["count"]) for r in profile.multiselect_counts(v, "domain", 12).collect()]
    assert dom == [("Analytics", 4), ("Database", 3), ("DevOps", 1), ("Unknown", 1)]
    causes = [(r.category, r["count"]) for r in profile.multiselect_counts(v, "nonprofit_interest", 10).collect()]
    assert causes == [("Education", 3), ("Environment", 2), ("Government", 1), ("Unknown", 1)]
    emp = [(r.category, r["count"]) for r in profile.single_value_counts(v, "employer", 10).collect()]
    assert emp == [("Acme", 2), ("Unknown", 2), ("Globex", 1), ("acme", 1)]
    roles = profile.classify_role(v, load_role_rules(spark.read.parquet(f"{data_root}/sf0.001/role_rules.parquet")))
    counts = sorted((r.role_category, r["count"]) for r in roles.groupBy("role_category").count().collect())
    assert counts == [("Data Science", 1), ("Design", 1), ("Founder", 1), ("Other", 1),
                      ("Software", 1), ("Unknown", 1)]


def test_empty_exports_give_zero_rows_and_fixed_schemas(spark):
    v = prepare.prepare_volunteers(signups_frame(spark, []))
    e = prepare.prepare_events(orders_frame(spark, []))
    row = overview.overview_kpis(v, e, audience.cutoff_timestamp(FIXTURE_AS_OF)).collect()
    assert len(row) == 1 and all(x == 0 for x in row[0])
    assert trends.monthly_participant_trends(e).columns == [
        "event_month", "meetup", "hackathon", "total_participants"]
    assert trends.monthly_participant_trends(e).count() == 0
    assert trends.registered_base_snapshot(trends.monthly_registration_trends(v)).collect()[0][0] is None


def test_orders_without_email_column_values(spark):
    rows = [(r[0], r[1], r[2], None, r[4]) for r in __import__("fixtures").ORDERS]
    e = prepare.prepare_events(orders_frame(spark, rows))
    q = profile.data_quality_metrics(prepare.prepare_volunteers(signups_frame(spark)), e).collect()[0]
    assert q.missing_participant_email_pct == 1.0
    assert audience.overlap_context(audience.person_table(
        prepare.prepare_volunteers(signups_frame(spark)), e)).collect()[0][0] == 0
    assert sum(r.participants for r in events.type_breakdown(e).collect()) == 20


def test_executive_report_text(ve):
    from turnout.operators import report

    v, e = ve
    kpis = overview.overview_kpis(v, e, audience.cutoff_timestamp(FIXTURE_AS_OF))
    snap = trends.registered_base_snapshot(trends.monthly_registration_trends(v))
    rows = {(r.section, r.label): (r.value, r.delta) for r in report.executive_report(kpis, snap, 365).collect()}
    assert rows[("kpi", "People signed up")] == ("6", "+66.7% MoM")
    assert rows[("kpi", "Seen in 365 days")] == ("2", "33.3% of sign-ups")
    assert rows[("kpi", "Value of hours given")][0] == "$4,320"
    assert rows[("kpi", "Hours per hackathon")][0] == "54"
    assert rows[("kpi", "Tickets for the two largest events")][1] == "66.7% of dated tickets"
    assert rows[("insight", "active")][0] == (
        "2 of 6 (33.3%) people on the sign-up list ordered a ticket for an event in the last 365 days.")
    assert rows[("insight", "formats")][0] == "Out of all tickets, 60.0% were for hackathons and 40.0% for meetups."
    assert len(rows) == 15


def test_tickets_split_by_status(spark):
    # Made-up order lines: statuses in any case, padded, missing and unlisted, one repeated line and a summary line. A quantity that is no number is one ticket.
    lines = [("1", "Meet", "2", "Attending"), ("1", "Meet", "2", "Attending"), ("2", "Meet", "3", " checked IN "), ("3", "Meet", "1", None),
             ("4", "Meet", "4", "Waitlisted"), ("5", "Hack", "5", "Refunded"), ("6", "Hack", "abc", "Transferred"), ("Totals", "Hack", "17", None)]
    orders = spark.createDataFrame([(i, e, "2025-03-01", "a@x.org", q, s) for i, e, q, s in lines],
                                   "order_id string, event_name string, event_start string, buyer_email string, ticket_quantity string, attendee_status string")
    mix = events.ticket_status_mix(prepare.prepare_events(orders, "attendee_status")).drop("event_key").collect()
    assert sorted(map(tuple, mix)) == [(6, 0, 0, 0, 5, 1, 0), (12, 4, 3, 0, 0, 0, 5)]
