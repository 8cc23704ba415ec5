"""The whole dashboard in one run: reload, rebuild, recompute and write everything.

The canonical tables are written first and every result is computed from
the written copies, which cuts the lineage (a lost executor recomputes from
the written tables, not from the raw exports) and lets each result reuse
the cleaned rows instead of re-parsing dates and emails. Results go to
`<output_dir>/<name>` as Parquet; the returned manifest lists them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.profile import load_role_rules
from turnout.operators import approx, audience, events, overview, profile, quality, report, trends
from turnout.operators.prepare import prepare_events, prepare_volunteers
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.sources.tables import ROLE_RULES, read_signups, read_table, read_ticket_orders
from turnout.streaming.sinks import new_run_dir


def result_tables(v: DataFrame, e: DataFrame, people: DataFrame, ep: DataFrame, rules,
                  as_of: str | None, active_days: int) -> dict[str, Callable[[], DataFrame]]:
    """Every dashboard result, built lazily over canonical V and E.

    `people` is `person_table(v, e)` and `ep` is `event_participants(e)`,
    passed in so a caller can write them once and share the written copies.
    """
    cutoff = audience.cutoff_timestamp(as_of, active_days)
    reg_trends = trends.monthly_registration_trends(v)
    return {
        "overview_kpis": lambda: overview.overview_kpis(v, e, cutoff),
        "activation_metrics": lambda: audience.activation_metrics(people, cutoff),
        "active_volunteers": lambda: audience.active_volunteers(people, cutoff),
        "overlap_context": lambda: audience.overlap_context(people),
        "repeat_attendance": lambda: audience.repeat_attendance(people),
        "person_summary": lambda: audience.person_summary(people),
        "labelled_event_report": lambda: report.labelled_event_report(ep),
        "type_breakdown": lambda: events.type_breakdown(e),
        "hackathon_impact": lambda: events.hackathon_impact(ep),
        "event_totals": lambda: events.event_totals(e),
        "participation_concentration": lambda: events.participation_concentration(events.event_table(e)),
        "event_audience_mix": lambda: events.event_audience_mix(v, e),
        "monthly_participant_trends": lambda: trends.monthly_participant_trends(e),
        "monthly_first_vs_repeat": lambda: trends.monthly_first_vs_repeat(trends.attendance_rank(e)),
        "monthly_registration_trends": lambda: reg_trends,
        "registered_base_snapshot": lambda: trends.registered_base_snapshot(reg_trends),
        "registration_cohort_conversion": lambda: trends.registration_cohort_conversion(people),
        "monthly_unique_attendees": lambda: trends.monthly_unique_attendees(v, e),
        "background_views": lambda: profile.background_views(v, rules),
        "industry_breakdown": lambda: profile.single_value_counts(v, "industry"),
        "top_tools": lambda: profile.multiselect_counts(v, "tools", profile.TOP_TOOLS),
        "board_interest_counts": lambda: profile.single_value_counts(v, "associate_board_interest"),
        "role_by_experience": lambda: profile.role_by_experience(profile.classified_volunteers(v, rules)),
        "data_quality_metrics": lambda: profile.data_quality_metrics(v, e),
        "approx_event_size_quantiles": lambda: approx.approx_event_size_quantiles(ep),
        "executive_report": lambda: report.executive_report(
            overview.overview_kpis(v, e, cutoff), trends.registered_base_snapshot(reg_trends), active_days
        ),
    }


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = SNAPSHOT_AS_OF,
    active_days: int = audience.ACTIVE_DAYS,
) -> DataFrame:
    """Rebuild canonical tables and write every dashboard result; returns the manifest.

    `output_dir` defaults to a fresh folder under the session's shared
    checkpoint folder; existing tables there are never replaced (the run
    fails instead). Date texts that fail to parse are written with their
    source rows to `quarantine_dates`.
    """
    out = output_dir or new_run_dir(spark, "dashboard")
    signups = read_signups(spark, data_dir)
    orders = read_ticket_orders(spark, data_dir)

    written: list[str] = []

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(os.path.join(out, name))
        written.append(name)

    write("volunteers", prepare_volunteers(signups))
    write("orders", prepare_events(orders))
    write("quarantine_dates", quality.date_failure_rows(signups, orders))
    write("order_validation_summary", quality.order_validation_summary(orders))
    write("signup_validation_summary", quality.signup_validation_summary(signups))

    v = spark.read.parquet(os.path.join(out, "volunteers"))
    e = spark.read.parquet(os.path.join(out, "orders"))
    write("people", audience.person_table(v, e))
    write("event_participants", events.event_participants(e))
    people = spark.read.parquet(os.path.join(out, "people"))
    ep = spark.read.parquet(os.path.join(out, "event_participants"))
    rules = load_role_rules(read_table(spark, data_dir, ROLE_RULES))
    for name, build in result_tables(v, e, people, ep, rules, as_of, active_days).items():
        write(name, build())

    manifest = None
    for name in written:
        path = os.path.join(out, name)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest
