"""Laws that must hold between results, on the bundled tables."""

import os

import pytest

from pyspark.sql import functions as F

from turnout.operators import audience, events, prepare, profile, trends
from turnout.plans import canonical
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.plans.profile import role_rules


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return d, canonical.prepare_volunteers(spark, d).cache(), canonical.events(spark, d).cache()


def test_funnel_laws(tables):
    _, v, e = tables
    r = audience.activation_metrics(audience.person_table(v, e), audience.cutoff_timestamp(SNAPSHOT_AS_OF)).collect()[0]
    assert r.total_unique_emails == (
        r.total_registered_volunteers + r.unique_event_attendees - r.registered_to_attendee_overlap)
    assert r.active_volunteers <= r.registered_to_attendee_overlap <= r.total_registered_volunteers


def test_shares_sum_to_one(tables):
    _, _, e = tables
    t = events.event_totals(e).collect()[0]
    assert t.meetup_share + t.hackathon_share == pytest.approx(1.0)


def test_first_timers_sum_to_dated_attendees(tables):
    _, _, e = tables
    m = trends.monthly_first_vs_repeat(trends.attendance_rank(e))
    firsts = m.agg(F.sum("first_time_attendees")).collect()[0][0]
    dated = e.where(F.col("event_date").isNotNull()).select("participant_email").dropna().distinct().count()
    assert firsts == dated


def test_dedup_is_idempotent(tables):
    _, v, _ = tables
    again = prepare.earliest_per_email(v, ("row_id",)).select(*v.columns)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, v.collect()), key=str)


def test_results_do_not_depend_on_partitioning(tables, spark):
    d, v, e = tables
    cutoff = audience.cutoff_timestamp(SNAPSHOT_AS_OF)
    a = audience.activation_metrics(audience.person_table(v, e), cutoff).collect()
    b = audience.activation_metrics(
        audience.person_table(v.repartition(3), e.repartition(17)), cutoff).collect()
    assert a == b


def test_count_laws(tables, spark):
    d, v, _ = tables
    n = v.count()
    tokens = profile.multiselect_counts(v, "domain").agg(F.sum("count")).collect()[0][0]
    assert tokens >= n
    assert profile.single_value_counts(v, "current_role").agg(F.sum("count")).collect()[0][0] == n
    rules = role_rules(spark, d)
    classified = profile.classified_volunteers(v, rules)
    by_role = {r.role_category: r["count"] for r in classified.groupBy("role_category").count().collect()}
    cross = profile.role_by_experience(classified).groupBy("role_category").agg(F.sum("volunteers")).collect()
    assert {r[0]: r[1] for r in cross} == by_role


def test_background_views_shape(tables, spark):
    d, v, _ = tables
    views = profile.background_views(v, role_rules(spark, d))
    sizes = {r.view: r["count"] for r in views.groupBy("view").count().collect()}
    limits = dict(profile.BACKGROUND_VIEWS)
    for view, n in sizes.items():
        assert n <= limits[view]
    top = [(r.category, r["count"]) for r in views.where("view = 'employer'").orderBy("position").collect()]
    assert top == [(r.category, r["count"]) for r in profile.single_value_counts(v, "employer", 10).collect()]
    years = views.where("view = 'years'").orderBy("position").collect()
    dist = profile.experience_distribution(v).orderBy("position").collect()
    assert [(r.category, r["count"]) for r in years] == [(r.category, r["count"]) for r in dist]
