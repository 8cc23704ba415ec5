"""Sketch-based estimates stay within their stated error bounds."""

import os

import pytest

from pyspark.sql import functions as F

from turnout.operators import approx, events, profile
from turnout.plans import canonical


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return canonical.volunteers(spark, d, "employer").cache(), canonical.events(spark, d).cache()


def test_distinct_estimates_within_three_percent(tables):
    v, e = tables
    exact = e.select("participant_email").dropna().distinct().count()
    est = approx.approx_unique_attendees(e).collect()[0][0]
    assert abs(est - exact) <= 0.03 * exact
    union = v.select(F.col("volunteer_email").alias("m")).union(
        e.select(F.col("participant_email").alias("m"))).dropna().distinct().count()
    est = approx.approx_total_unique_emails(v, e).collect()[0][0]
    assert abs(est - union) <= 0.03 * union
    exact_m = {r[0]: r[1] for r in e.where("event_month is not null and participant_email is not null")
               .groupBy("event_month").agg(F.countDistinct("participant_email")).collect()}
    est_m = {r[0]: r[1] for r in approx.approx_monthly_unique_attendees(e).collect()}
    assert set(est_m) == set(exact_m)
    for m, n in exact_m.items():
        assert abs(est_m[m] - n) <= 0.03 * n


def test_top_employers_within_bounds(tables):
    v, _ = tables
    n = v.count()
    exact = {r.category: r["count"] for r in profile.single_value_counts(v, "employer").collect()}
    tenth = sorted(exact.values(), reverse=True)[:10][-1]
    got = {r.category: r.count_est for r in approx.approx_top_employers(v).collect()}
    assert len(got) <= 10
    for cat, est in got.items():
        assert abs(est - exact[cat]) <= 0.1 * n / 10
        assert exact[cat] >= tenth - 0.02 * n
    for cat, cnt in exact.items():
        if cnt > tenth + 0.02 * n:
            assert cat in got


def test_top_employers_with_tiny_counter_budget(tables):
    v, _ = tables
    n = v.count()
    exact = {r.category: r["count"] for r in profile.single_value_counts(v, "employer").collect()}
    got = {r.category: r.count_est for r in approx.approx_top_employers(v, counters=20).collect()}
    for cat, est in got.items():
        assert exact[cat] - n / 21 <= est <= exact[cat]


def test_quantiles_within_rank_bound(tables):
    _, e = tables
    ep = events.event_participants(e)
    values = sorted(r[0] for r in ep.select("participants").collect())
    m = len(values)
    q = approx.approx_event_size_quantiles(ep).collect()[0]
    for frac, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i + 1 for i, x in enumerate(values) if x == got]
        assert ranks, got
        slack = max(1, 0.01 * m)
        assert min(abs(r - frac * m) for r in ranks) <= slack


def test_yearly_reach_from_monthly_summaries(tables):
    v, e = tables
    months = {}
    for r in e.where("event_month is not null and participant_email is not null").select("event_month", "participant_email").distinct().collect():
        months.setdefault(r.event_month.year * 12 + r.event_month.month, set()).add(r.participant_email)
    known = {r[0] for r in v.select("volunteer_email").collect()}

    def people(first, last):
        return set().union(*(months.get(m, ()) for m in range(first, last + 1)))

    got = approx.rolling_reach(approx.monthly_reach(v, e)).collect()
    assert len(got) == len(months)
    for r in got:
        month = r.event_month.year * 12 + r.event_month.month
        now, before = people(month - 11, month), people(month - 23, month - 12)
        for estimate, exact, base in ((r.audience_est, now, now), (r.previous_audience_est, before, before),
                                      (r.returning_est, now & before, now | before), (r.registered_est, now & known, now)):
            assert abs(estimate - len(exact)) <= 0.03 * len(base)


def test_sketches_past_their_size_stay_within_three_percent(spark):
    # Made-up buyers: 200,000 a month, half of them new each month.
    rows = spark.range(3).selectExpr("explode(sequence(id * 100000, id * 100000 + 199999)) AS n", "id AS m").selectExpr(
        "add_months(date'2024-12-01', int(m)) AS event_month", "concat('p', n) AS participant_email")
    known = spark.range(0, 400000, 4).selectExpr("concat('p', id) AS volunteer_email")
    last = approx.rolling_reach(approx.monthly_reach(known, rows), months=1).orderBy("event_month").collect()[-1]
    for estimate, exact, base in ((last.audience_est, 2e5, 2e5), (last.returning_est, 1e5, 3e5), (last.registered_est, 5e4, 2e5)):
        assert abs(estimate - exact) <= 0.03 * base
