"""Jobs producing the monthly growth and participation series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import trends as ops
from turnout.operators.audience import person_table
from turnout.plans import sqltext
from turnout.plans.canonical import events, volunteers


def monthly_participant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tickets by event type, zero-filled."""
    return ops.monthly_participant_trends(events(spark, data_dir))


def attendance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's dated attendances ranked in time order, first-time or repeat."""
    return ops.attendance_rank(events(spark, data_dir))


def monthly_first_vs_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct first-time and returning attendees."""
    return ops.monthly_first_vs_repeat(ops.attendance_rank(events(spark, data_dir)))


def monthly_registration_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new volunteers, running total and month-over-month growth."""
    return ops.monthly_registration_trends(volunteers(spark, data_dir))


def registered_base_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of the cumulative base, as display text."""
    return ops.registered_base_snapshot(ops.monthly_registration_trends(volunteers(spark, data_dir)))


def registration_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up month: volunteers and how many ever placed an order."""
    return ops.registration_cohort_conversion(
        person_table(volunteers(spark, data_dir), events(spark, data_dir))
    )


def monthly_unique_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attendees per event month and how many are registered."""
    return ops.monthly_unique_attendees(volunteers(spark, data_dir), events(spark, data_dir))


MONTHLY_PARTICIPANT_TRENDS_SQL = sqltext.with_canonical(
    """
SELECT event_month,
  CAST(coalesce(sum(participant_count) FILTER (WHERE event_type = 'meetup'), 0) AS BIGINT) AS meetup,
  CAST(coalesce(sum(participant_count) FILTER (WHERE event_type = 'hackathon'), 0) AS BIGINT) AS hackathon,
  CAST(sum(participant_count) AS BIGINT) AS total_participants
FROM E WHERE event_month IS NOT NULL GROUP BY 1"""
)

_RANK = """, d AS (SELECT DISTINCT participant_email, event_date, event_key FROM E
        WHERE participant_email IS NOT NULL AND event_date IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY participant_email ORDER BY event_date, event_key) - 1 AS INTEGER)
        AS attendance_rank FROM d)"""

ATTENDANCE_RANK_SQL = sqltext.with_canonical(
    _RANK
    + """
SELECT participant_email, event_date, event_key, attendance_rank,
  CASE WHEN attendance_rank = 0 THEN 'first_time_attendees' ELSE 'repeat_attendees' END AS attendance_type
FROM r"""
)

MONTHLY_FIRST_VS_REPEAT_SQL = sqltext.with_canonical(
    _RANK
    + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS event_month,
  CAST(count(DISTINCT participant_email) FILTER (WHERE attendance_rank = 0) AS BIGINT) AS first_time_attendees,
  CAST(count(DISTINCT participant_email) FILTER (WHERE attendance_rank > 0) AS BIGINT) AS repeat_attendees
FROM r GROUP BY 1"""
)

_MONTHLY_REG = """, m AS (
  SELECT CAST(date_trunc('month', registration_date) AS DATE) AS registration_month,
    CAST(count(DISTINCT volunteer_email) AS BIGINT) AS new_registrations
  FROM V WHERE registration_date IS NOT NULL GROUP BY 1),
c AS (
  SELECT registration_month, new_registrations,
    CAST(sum(new_registrations) OVER (ORDER BY registration_month) AS BIGINT) AS cumulative_volunteers,
    lag(new_registrations) OVER (ORDER BY registration_month) AS prev
  FROM m),
g AS (SELECT *, lag(cumulative_volunteers) OVER (ORDER BY registration_month) AS prev_cum FROM c)"""

MONTHLY_REGISTRATION_TRENDS_SQL = sqltext.with_canonical(
    _MONTHLY_REG
    + """
SELECT registration_month, new_registrations, cumulative_volunteers,
  CASE WHEN prev > 0 THEN (new_registrations - prev) / prev::DOUBLE * 100 END AS mom_growth_pct
FROM g"""
)

REGISTERED_BASE_SNAPSHOT_SQL = sqltext.with_canonical(
    _MONTHLY_REG
    + """, last AS (SELECT * FROM g ORDER BY registration_month DESC LIMIT 1)
SELECT (SELECT CASE WHEN prev_cum > 0 THEN
   (CASE WHEN cumulative_volunteers >= prev_cum THEN '+' ELSE '-' END)
   || printf('%.1f', abs((cumulative_volunteers - prev_cum) / prev_cum::DOUBLE * 100)) || '% MoM' END
 FROM last) AS delta_text"""
)

REGISTRATION_COHORT_CONVERSION_SQL = sqltext.with_canonical(
    """, buyers AS (SELECT DISTINCT participant_email FROM E WHERE participant_email IS NOT NULL)
SELECT CAST(date_trunc('month', registration_date) AS DATE) AS registration_month,
  CAST(count(*) AS BIGINT) AS registered,
  CAST(count(b.participant_email) AS BIGINT) AS attended,
  count(b.participant_email) / count(*)::DOUBLE AS conversion_rate
FROM V LEFT JOIN buyers b ON b.participant_email = V.volunteer_email
WHERE registration_date IS NOT NULL GROUP BY 1"""
)

MONTHLY_UNIQUE_ATTENDEES_SQL = sqltext.with_canonical(
    """
SELECT event_month, CAST(count(DISTINCT participant_email) AS BIGINT) AS unique_attendees,
  CAST(count(DISTINCT participant_email) FILTER (
    WHERE participant_email IN (SELECT volunteer_email FROM V)) AS BIGINT) AS registered_attendees
FROM E WHERE event_month IS NOT NULL AND participant_email IS NOT NULL GROUP BY 1"""
)
