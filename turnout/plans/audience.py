"""Jobs matching volunteers and ticket buyers by email.

`as_of` is the reporting date of the trailing activity window. It defaults to
the date of the bundled snapshot so results are reproducible; pass `None` for
today's date in a live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import audience as ops
from turnout.plans import sqltext
from turnout.plans.canonical import events, volunteers

SNAPSHOT_AS_OF = "2026-06-30"


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table: one row per email known from sign-ups or orders."""
    return ops.person_table(volunteers(spark, data_dir), events(spark, data_dir))


def registered_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered volunteers who appear as buyers on at least one order."""
    return ops.registered_attendees(people(spark, data_dir))


def all_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct known email, flagged by whether it registered and whether it bought."""
    return ops.all_contacts(people(spark, data_dir))


def external_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who never registered, with their order and ticket totals."""
    return ops.external_attendees(people(spark, data_dir))


def active_volunteers(
    spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF,
    active_days: int = ops.ACTIVE_DAYS,
) -> DataFrame:
    """Registered volunteers with a dated order in the trailing window (no upper bound)."""
    return ops.active_volunteers(people(spark, data_dir), ops.cutoff_timestamp(as_of, active_days))


def distinct_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (email, event key) pairs with their ticket sums."""
    return ops.distinct_attendance(events(spark, data_dir))


def activation_metrics(
    spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF,
    active_days: int = ops.ACTIVE_DAYS,
) -> DataFrame:
    """One-row activation funnel: registered, attendees, union, overlap, active, rate."""
    return ops.activation_metrics(people(spark, data_dir), ops.cutoff_timestamp(as_of, active_days))


def overlap_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row reach: unique attendees, how many registered, how many external."""
    return ops.overlap_context(people(spark, data_dir))


def repeat_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row retention proxy: attendees at two or more distinct events and their share."""
    return ops.repeat_attendance(people(spark, data_dir))


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known email: registration, events, tickets, first and last event."""
    return ops.person_summary(people(spark, data_dir))


# Reference SQL: the person-level facts, written as a plain full outer join.
_PEOPLE = """,
reg AS (SELECT DISTINCT volunteer_email AS email FROM V),
att AS (SELECT participant_email AS email, count(DISTINCT event_key) AS n_events,
          count(*) AS orders, sum(participant_count) AS tickets,
          min(event_date) AS first_event_date, max(event_date) AS last_event_date
        FROM E WHERE participant_email IS NOT NULL GROUP BY 1),
P AS (
  SELECT coalesce(reg.email, att.email) AS email,
         reg.email IS NOT NULL AS is_registered,
         att.email IS NOT NULL AS is_attendee,
         att.n_events, att.orders, att.tickets, att.first_event_date, att.last_event_date
  FROM reg FULL OUTER JOIN att ON reg.email = att.email
)"""

_CUTOFF = f"CAST(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 365 DAY AS TIMESTAMP)"

REGISTERED_ATTENDEES_SQL = sqltext.with_canonical(
    _PEOPLE + "\nSELECT email FROM P WHERE is_registered AND is_attendee"
)

ALL_CONTACTS_SQL = sqltext.with_canonical(
    _PEOPLE + "\nSELECT email, is_registered, is_attendee FROM P"
)

EXTERNAL_ATTENDEES_SQL = sqltext.with_canonical(
    _PEOPLE + "\nSELECT email, CAST(orders AS BIGINT) AS orders, CAST(tickets AS BIGINT) AS tickets "
    "FROM P WHERE is_attendee AND NOT is_registered"
)

ACTIVE_VOLUNTEERS_QUERY = f"""
SELECT v.volunteer_email, max(e.event_date) AS latest_event_date
FROM V v JOIN E e ON e.participant_email = v.volunteer_email
GROUP BY 1
HAVING max(e.event_date) >= {_CUTOFF}"""

ACTIVE_VOLUNTEERS_SQL = sqltext.with_canonical(ACTIVE_VOLUNTEERS_QUERY)

DISTINCT_ATTENDANCE_SQL = sqltext.with_canonical(
    """
SELECT participant_email, event_key, CAST(sum(participant_count) AS BIGINT) AS tickets
FROM E WHERE participant_email IS NOT NULL GROUP BY 1, 2"""
)

ACTIVATION_METRICS_SQL = sqltext.with_canonical(
    _PEOPLE
    + f"""
SELECT CAST(count(*) FILTER (WHERE is_registered) AS BIGINT) AS total_registered_volunteers,
  CAST(count(*) FILTER (WHERE is_attendee) AS BIGINT) AS unique_event_attendees,
  CAST(count(*) AS BIGINT) AS total_unique_emails,
  CAST(count(*) FILTER (WHERE is_registered AND is_attendee) AS BIGINT) AS registered_to_attendee_overlap,
  CAST(count(*) FILTER (WHERE is_registered AND last_event_date >= {_CUTOFF}) AS BIGINT) AS active_volunteers,
  coalesce(count(*) FILTER (WHERE is_registered AND last_event_date >= {_CUTOFF})
     / nullif(count(*) FILTER (WHERE is_registered), 0)::DOUBLE, 0.0) AS activation_rate
FROM P"""
)

OVERLAP_CONTEXT_SQL = sqltext.with_canonical(
    _PEOPLE
    + """
SELECT CAST(count(*) FILTER (WHERE is_attendee) AS BIGINT) AS unique_event_attendees,
  CAST(count(*) FILTER (WHERE is_attendee AND is_registered) AS BIGINT) AS matched_registered_attendees,
  CAST(count(*) FILTER (WHERE is_attendee AND NOT is_registered) AS BIGINT) AS external_attendees
FROM P"""
)

REPEAT_ATTENDANCE_SQL = sqltext.with_canonical(
    """,
pairs AS (SELECT participant_email, count(DISTINCT event_key) AS n FROM E
          WHERE participant_email IS NOT NULL GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS unique_attendees,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_attendees,
  coalesce(count(*) FILTER (WHERE n >= 2) / nullif(count(*), 0)::DOUBLE, 0.0) AS repeat_attendee_rate
FROM pairs"""
)

PERSON_SUMMARY_SQL = sqltext.with_canonical(
    """,
reg AS (SELECT volunteer_email AS email, registration_date FROM V),
att AS (SELECT participant_email AS email, count(DISTINCT event_key) AS n_events,
          sum(participant_count) AS tickets,
          min(event_date) AS first_event_date, max(event_date) AS last_event_date
        FROM E WHERE participant_email IS NOT NULL GROUP BY 1)
SELECT coalesce(reg.email, att.email) AS email, reg.email IS NOT NULL AS is_registered,
  reg.registration_date, CAST(coalesce(att.n_events, 0) AS BIGINT) AS n_events,
  CAST(coalesce(att.tickets, 0) AS BIGINT) AS tickets, att.first_event_date, att.last_event_date
FROM reg FULL OUTER JOIN att ON reg.email = att.email"""
)
