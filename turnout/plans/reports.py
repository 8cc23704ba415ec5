"""End-to-end presentation jobs: the executive summary and the per-event chart table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import events as event_ops
from turnout.operators import report as ops
from turnout.operators.audience import ACTIVE_DAYS, cutoff_timestamp
from turnout.operators.overview import overview_kpis
from turnout.operators.trends import monthly_registration_trends, registered_base_snapshot
from turnout.plans import sqltext
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.plans.canonical import events, volunteers


def labelled_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event totals with the labels used by the per-event chart."""
    return ops.labelled_event_report(event_ops.event_participants(events(spark, data_dir)))


def executive_report(
    spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """From raw exports to KPI cards and insight sentences, as (section, label, value, delta)."""
    v = volunteers(spark, data_dir)
    e = events(spark, data_dir)
    kpis = overview_kpis(v, e, cutoff_timestamp(as_of, active_days))
    snapshot = registered_base_snapshot(monthly_registration_trends(v))
    return ops.executive_report(kpis, snapshot, active_days)


LABELLED_EVENT_REPORT_SQL = sqltext.with_canonical(
    """, ep AS (SELECT event_key, event_name, event_date, event_type,
   CAST(sum(participant_count) AS BIGINT) AS participants FROM E WHERE event_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *,
  CASE WHEN event_type = 'hackathon' THEN 'Hackathon' ELSE 'Meetup' END || ' ('
    || strftime(event_date, '%Y-%m-%d') || ')' AS event_label,
  CASE WHEN event_type = 'hackathon' THEN event_name ELSE 'Meetup' END AS event_display_name,
  CASE WHEN event_type = 'hackathon' THEN event_name ELSE '' END AS bar_text
FROM ep"""
)
