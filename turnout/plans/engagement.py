"""Jobs on engagement over time: conversion speed, type crossover and returning attendees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import engagement as ops
from turnout.operators.audience import ACTIVE_DAYS, cutoff_timestamp, person_table
from turnout.plans import sqltext
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.plans.canonical import events, volunteers


def time_to_first_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up month: how many later attended, and the median and p90 days until then."""
    return ops.time_to_first_event(volunteers(spark, data_dir), events(spark, data_dir))


def event_type_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: people at meetups only, hackathons only, both, and which came first."""
    return ops.event_type_crossover(events(spark, data_dir))


def retention_by_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first attendance: people returning within 90, 180 and 365 days."""
    return ops.retention_by_first_month(events(spark, data_dir))


def lapsed_volunteers(
    spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Registered volunteers whose last dated order is before the trailing window, by month of it."""
    people = person_table(volunteers(spark, data_dir), events(spark, data_dir))
    return ops.lapsed_volunteers(people, cutoff_timestamp(as_of, active_days))


LAPSED_VOLUNTEERS_SQL = sqltext.with_canonical(
    f""", p AS (SELECT v.volunteer_email, max(e.event_date) AS last_date, count(DISTINCT e.event_key) AS n
      FROM V v JOIN E e ON e.participant_email = v.volunteer_email GROUP BY 1)
SELECT CAST(date_trunc('month', last_date) AS DATE) AS last_event_month,
  CAST(count(*) AS BIGINT) AS lapsed_volunteers, CAST(sum(n) AS BIGINT) AS past_events
FROM p WHERE last_date < CAST(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 365 DAY AS TIMESTAMP) GROUP BY 1"""
)

TIME_TO_FIRST_EVENT_SQL = sqltext.with_canonical(
    """, s AS (SELECT volunteer_email AS email, registration_date FROM V WHERE registration_date IS NOT NULL),
f AS (SELECT s.email, min(e.event_date) AS first_event_date FROM s JOIN E e
        ON e.participant_email = s.email AND e.event_date >= s.registration_date GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', s.registration_date) AS DATE) AS registration_month,
        datediff('day', CAST(s.registration_date AS DATE), CAST(f.first_event_date AS DATE)) AS days
      FROM s LEFT JOIN f ON f.email = s.email)
SELECT registration_month, CAST(count(*) AS BIGINT) AS registered,
  CAST(count(days) AS BIGINT) AS attended_after_signup,
  quantile_cont(days, 0.5)::DOUBLE AS median_days, quantile_cont(days, 0.9)::DOUBLE AS p90_days
FROM p GROUP BY 1"""
)

EVENT_TYPE_CROSSOVER_SQL = sqltext.with_canonical(
    """, p AS (SELECT participant_email,
        min(event_date) FILTER (WHERE event_type = 'meetup') AS m,
        min(event_date) FILTER (WHERE event_type = 'hackathon') AS h
      FROM E WHERE participant_email IS NOT NULL AND event_date IS NOT NULL GROUP BY 1)
SELECT CAST(count(*) FILTER (WHERE m IS NOT NULL AND h IS NULL) AS BIGINT) AS meetup_only,
  CAST(count(*) FILTER (WHERE h IS NOT NULL AND m IS NULL) AS BIGINT) AS hackathon_only,
  CAST(count(*) FILTER (WHERE h IS NOT NULL AND m IS NOT NULL) AS BIGINT) AS both_types,
  CAST(count(*) FILTER (WHERE m < h) AS BIGINT) AS meetup_first,
  CAST(count(*) FILTER (WHERE h < m) AS BIGINT) AS hackathon_first,
  CAST(count(*) FILTER (WHERE h = m) AS BIGINT) AS same_start
FROM p"""
)

RETENTION_BY_FIRST_MONTH_SQL = sqltext.with_canonical(
    """, d AS (SELECT DISTINCT participant_email, event_date, event_key FROM E
        WHERE participant_email IS NOT NULL AND event_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY participant_email ORDER BY event_date, event_key) - 1 AS rk FROM d),
p AS (SELECT participant_email, min(event_date) FILTER (WHERE rk = 0) AS first_date,
        min(event_date) FILTER (WHERE rk = 1) AS next_date FROM r WHERE rk <= 1 GROUP BY 1),
g AS (SELECT CAST(date_trunc('month', first_date) AS DATE) AS first_month, count(*) AS people,
        count(*) FILTER (WHERE datediff('day', CAST(first_date AS DATE), CAST(next_date AS DATE)) <= 90) AS r90,
        count(*) FILTER (WHERE datediff('day', CAST(first_date AS DATE), CAST(next_date AS DATE)) <= 180) AS r180,
        count(*) FILTER (WHERE datediff('day', CAST(first_date AS DATE), CAST(next_date AS DATE)) <= 365) AS r365
      FROM p GROUP BY 1)
SELECT first_month, CAST(people AS BIGINT) AS people,
  CAST(r90 AS BIGINT) AS returned_90d, r90 / people::DOUBLE AS return_rate_90d,
  CAST(r180 AS BIGINT) AS returned_180d, r180 / people::DOUBLE AS return_rate_180d,
  CAST(r365 AS BIGINT) AS returned_365d, r365 / people::DOUBLE AS return_rate_365d
FROM g"""
)
