"""Physical plan checks: the jobs stay in the JVM and read only what they need."""

import os

import pytest

from turnout.operators.prepare import prepare_events
from turnout.plans import audience, canonical, events, profile, quality, trends
from turnout.sources.tables import read_ticket_orders


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    canonical.prepare_volunteers, canonical.prepare_events, audience.activation_metrics,
    audience.person_summary, events.overview_kpis, events.event_audience_mix, trends.monthly_first_vs_repeat,
    trends.monthly_registration_trends, profile.background_views, profile.top_roles,
    quality.order_validation_summary, quality.date_parse_failures,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_batch_jobs(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scans_prune_columns(spark, data_root):
    df = events.overview_kpis(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "comments" not in text and "github_handle" not in text and "attendee_status" not in text


def test_filters_reach_the_scan(spark, data_root):
    raw = read_ticket_orders(spark, os.path.join(data_root, "sf0.001"))
    df = prepare_events(raw.where("loaded_at >= timestamp_ntz'2025-01-01 00:00:00'"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at," in text


def test_unpartitioned_windows_only_over_aggregates(spark, data_root):
    df = trends.monthly_registration_trends(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    window_at = text.find("Window [")
    assert window_at >= 0
    assert "HashAggregate" in text[window_at:]


def _stages_before_first_exchange(text: str) -> str:
    return text[text.find("Exchange hashpartitioning"):]


def test_hot_keys_are_combined_before_the_shuffle(spark, data_root):
    """Deduplication and per-person facts aggregate map-side, so a hot email never lands whole in one task."""
    d = os.path.join(data_root, "sf0.001")
    v = canonical.volunteers(spark, d)
    text = v._jdf.queryExecution().executedPlan().toString()
    below = _stages_before_first_exchange(text)
    assert "SortAggregate" in below or "HashAggregate" in below
    assert "Window" not in text
    people = audience.people(spark, d)
    text = people._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in text
    assert text.count("partial_") >= 2


def test_no_cartesian_products(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (events.overview_kpis, profile.data_quality_metrics, quality.order_validation_summary,
                quality.signup_validation_summary, events.participation_concentration):
        text = plan_text(job(spark, d))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_the_deduplication_carries_only_what_a_job_needs(spark, data_root):
    text = plan_text(profile.top_employers(spark, os.path.join(data_root, "sf0.001")))
    schemas = {part.split(">")[0] for part in text.split("ReadSchema: struct<")[1:]}
    assert schemas == {"row_id:bigint,submitted_at:string,primary_email:string,employer:string"}
