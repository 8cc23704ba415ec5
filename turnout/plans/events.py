"""Jobs over per-event participation, plus the flagship overview record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import events as ops
from turnout.operators.audience import ACTIVE_DAYS, cutoff_timestamp
from turnout.operators.overview import overview_kpis as overview_record
from turnout.operators.prepare import prepare_events
from turnout.plans import sqltext
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.plans.canonical import events, volunteers
from turnout.sources.tables import read_ticket_orders


def event_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket totals per dated event instance."""
    return ops.event_participants(events(spark, data_dir))


def type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per event type over all orders."""
    return ops.type_breakdown(events(spark, data_dir))


def hackathon_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated volunteer hours and dollar value per dated hackathon."""
    return ops.hackathon_impact(ops.event_participants(events(spark, data_dir)))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row event totals: events, hackathons, tickets, impact and type shares."""
    return ops.event_totals(events(spark, data_dir))


def avg_hours_per_hackathon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average estimated volunteer hours per hackathon, as an integer."""
    return ops.avg_hours_per_hackathon(ops.event_totals(events(spark, data_dir)))


def participation_concentration(spark: SparkSession, data_dir: str, top_n: int = 2) -> DataFrame:
    """Share of dated tickets taken by the largest `top_n` events."""
    return ops.participation_concentration(ops.event_table(events(spark, data_dir)), top_n)


def event_audience_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event key: orders, tickets, email-less orders, attendees and registered attendees."""
    return ops.event_audience_mix(volunteers(spark, data_dir), events(spark, data_dir))


def ticket_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per event by attendee status, to tell sign-ups from turnout."""
    return ops.ticket_status_mix(prepare_events(read_ticket_orders(spark, data_dir), "attendee_status"))


def overview_kpis(
    spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Flagship one-row KPI record: activation, reach, repeat, concentration, impact, mix."""
    return overview_record(
        volunteers(spark, data_dir), events(spark, data_dir), cutoff_timestamp(as_of, active_days)
    )


_EP = """
SELECT event_key, event_name, event_date, event_type, CAST(sum(participant_count) AS BIGINT) AS participants
FROM E WHERE event_date IS NOT NULL GROUP BY 1, 2, 3, 4"""

EVENT_PARTICIPANTS_SQL = sqltext.with_canonical(_EP)

TYPE_BREAKDOWN_SQL = sqltext.with_canonical(
    "SELECT event_type, CAST(sum(participant_count) AS BIGINT) AS participants FROM E GROUP BY 1"
)

HACKATHON_IMPACT_SQL = sqltext.with_canonical(
    f""", ep AS ({_EP})
SELECT *, CAST(participants * 9 AS BIGINT) AS hackathon_hours, CAST(participants * 9 * 40 AS BIGINT) AS dollar_impact
FROM ep WHERE event_type = 'hackathon'"""
)

_TOTALS = """, t AS (
SELECT CAST(count(DISTINCT event_key) AS BIGINT) AS total_events,
  CAST(count(DISTINCT event_key) FILTER (WHERE event_type = 'hackathon') AS BIGINT) AS total_hackathons,
  CAST(coalesce(sum(participant_count), 0) AS BIGINT) AS total_event_registrations,
  CAST(coalesce(sum(participant_count) FILTER (WHERE event_type = 'hackathon'), 0) AS BIGINT) AS hack,
  CAST(coalesce(sum(participant_count) FILTER (WHERE event_type = 'meetup'), 0) AS BIGINT) AS meet
FROM E)"""

EVENT_TOTALS_SQL = sqltext.with_canonical(
    _TOTALS
    + """
SELECT total_events, total_hackathons, total_event_registrations,
  CAST(hack * 9 AS BIGINT) AS hackathon_hours, CAST(hack * 9 * 40 AS BIGINT) AS dollar_impact,
  coalesce(meet / nullif(total_event_registrations, 0)::DOUBLE, 0.0) AS meetup_share,
  coalesce(hack / nullif(total_event_registrations, 0)::DOUBLE, 0.0) AS hackathon_share
FROM t"""
)

AVG_HOURS_PER_HACKATHON_SQL = sqltext.with_canonical(
    _TOTALS
    + """
SELECT CAST(CASE WHEN total_hackathons = 0 THEN 0 ELSE floor(hack * 9 / total_hackathons) END AS BIGINT)
  AS avg_hours_per_hackathon FROM t"""
)

_CONC = f""", ep AS ({_EP}),
ranked AS (SELECT participants, row_number() OVER (ORDER BY participants DESC) AS rn FROM ep),
c AS (SELECT CAST(coalesce(sum(participants) FILTER (WHERE rn <= 2), 0) AS BIGINT) AS top2,
        coalesce(sum(participants), 0) AS total FROM ranked)"""

PARTICIPATION_CONCENTRATION_SQL = sqltext.with_canonical(
    _CONC
    + """
SELECT CAST(2 AS INTEGER) AS top_n_events, top2 AS top_n_registrations,
  coalesce(top2 / nullif(total, 0)::DOUBLE, 0.0) AS concentration_pct FROM c"""
)

EVENT_AUDIENCE_MIX_SQL = sqltext.with_canonical(
    """
SELECT event_key, CAST(count(*) AS BIGINT) AS orders, CAST(sum(participant_count) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE participant_email IS NULL) AS BIGINT) AS email_less_orders,
  CAST(count(DISTINCT participant_email) AS BIGINT) AS distinct_attendees,
  CAST(count(DISTINCT participant_email) FILTER (
    WHERE participant_email IN (SELECT volunteer_email FROM V)) AS BIGINT) AS registered_attendees
FROM E GROUP BY 1"""
)

_CUTOFF = f"CAST(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 365 DAY AS TIMESTAMP)"

OVERVIEW_KPIS_SQL = sqltext.with_canonical(
    _TOTALS
    + _CONC
    + f""",
reg AS (SELECT volunteer_email AS email FROM V),
att AS (SELECT participant_email AS email, count(DISTINCT event_key) AS n, max(event_date) AS last_date
        FROM E WHERE participant_email IS NOT NULL GROUP BY 1),
p AS (SELECT reg.email IS NOT NULL AS r, att.email IS NOT NULL AS a, att.n, att.last_date
      FROM reg FULL OUTER JOIN att ON reg.email = att.email),
f AS (SELECT count(*) FILTER (WHERE r) AS reg_n,
        count(*) FILTER (WHERE r AND last_date >= {_CUTOFF}) AS active_n,
        count(*) FILTER (WHERE a) AS att_n, count(*) AS union_n,
        count(*) FILTER (WHERE r AND a) AS overlap_n, count(*) FILTER (WHERE n >= 2) AS repeat_n FROM p)
SELECT CAST(reg_n AS BIGINT) AS total_registered_volunteers, CAST(active_n AS BIGINT) AS active_volunteers,
  coalesce(active_n / nullif(reg_n, 0)::DOUBLE, 0.0) AS activation_rate,
  CAST(att_n AS BIGINT) AS unique_event_attendees, CAST(union_n AS BIGINT) AS total_unique_emails,
  CAST(overlap_n AS BIGINT) AS registered_to_attendee_overlap,
  total_events, total_event_registrations, total_hackathons,
  CAST(repeat_n AS BIGINT) AS repeat_attendees,
  coalesce(repeat_n / nullif(att_n, 0)::DOUBLE, 0.0) AS repeat_attendee_rate,
  coalesce(top2 / nullif(total, 0)::DOUBLE, 0.0) AS top_2_concentration_pct,
  top2 AS top_2_registrations,
  CAST(hack * 9 AS BIGINT) AS hackathon_hours, CAST(hack * 9 * 40 AS BIGINT) AS dollar_impact,
  coalesce(meet / nullif(total_event_registrations, 0)::DOUBLE, 0.0) AS meetup_share,
  coalesce(hack / nullif(total_event_registrations, 0)::DOUBLE, 0.0) AS hackathon_share
FROM f, t, c"""
)
