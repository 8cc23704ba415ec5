"""Jobs reporting load quality: dropped, defaulted, repeated and unparseable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import quality as ops
from turnout.plans import sqltext
from turnout.sources.tables import read_signups, read_ticket_orders


def order_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation counts for the raw order export."""
    return ops.order_validation_summary(read_ticket_orders(spark, data_dir))


def signup_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation counts for the raw sign-up export."""
    return ops.signup_validation_summary(read_signups(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines that occur more than once, with their copy counts."""
    return ops.duplicate_orders(read_ticket_orders(spark, data_dir))


def date_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows: each unparseable date with its whole source row as JSON."""
    return ops.date_failure_rows(read_signups(spark, data_dir), read_ticket_orders(spark, data_dir))


def date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable date texts per source with how many rows hold each."""
    return ops.date_parse_failures(date_failure_rows(spark, data_dir))


_ALL = ("order_id, event_name, event_start, buyer_email, attendee_email, ticket_quantity, "
        "attendee_status, ticket_type, loaded_at")
_KEPT = f"NOT coalesce(upper({sqltext.no_token('order_id')}) = 'TOTALS', false)"

ORDER_VALIDATION_SUMMARY_SQL = f"""
WITH k AS (SELECT *, {_KEPT} AS kept FROM ticket_orders),
rep AS (SELECT coalesce(sum(c - 1), 0) AS repeated FROM (
  SELECT count(*) AS c FROM k WHERE kept GROUP BY ALL_COLUMNS_PLACEHOLDER))
SELECT CAST(count(*) AS BIGINT) AS raw_lines,
  CAST(count(*) FILTER (WHERE NOT kept) AS BIGINT) AS totals_lines,
  CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_lines,
  CAST(count(*) FILTER (WHERE kept AND ({sqltext.parse_date('event_start')}) IS NULL) AS BIGINT) AS undated_lines,
  CAST(count(*) FILTER (WHERE kept AND NOT {sqltext.quantity_plain('ticket_quantity')}) AS BIGINT)
    AS defaulted_quantity_lines,
  CAST(count(*) FILTER (WHERE kept AND ({sqltext.email(sqltext.no_token('buyer_email'))}) IS NULL) AS BIGINT)
    AS email_less_lines,
  CAST((SELECT repeated FROM rep) AS BIGINT) AS repeated_lines
FROM k""".replace("ALL_COLUMNS_PLACEHOLDER", _ALL)

_EMAIL = sqltext.email(sqltext.no_token("primary_email"))

SIGNUP_VALIDATION_SUMMARY_SQL = f"""
WITH s AS (SELECT {_EMAIL} AS email, ({sqltext.parse_date('submitted_at')}) IS NULL AS undated FROM signups)
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_email_rows,
  CAST(count(*) FILTER (WHERE undated) AS BIGINT) AS undated_rows,
  CAST(count(email) - count(DISTINCT email) AS BIGINT) AS resubmission_rows,
  CAST(count(DISTINCT email) AS BIGINT) AS volunteers
FROM s"""

DUPLICATE_ORDERS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM ticket_orders
GROUP BY ALL HAVING count(*) >= 2"""

DATE_PARSE_FAILURES_SQL = f"""
WITH f AS (
  SELECT 'signups' AS source, submitted_at AS raw_text FROM signups
  WHERE {sqltext.no_token('submitted_at')} IS NOT NULL AND ({sqltext.parse_date('submitted_at')}) IS NULL
  UNION ALL
  SELECT 'ticket_orders', event_start FROM ticket_orders
  WHERE {_KEPT} AND {sqltext.no_token('event_start')} IS NOT NULL AND ({sqltext.parse_date('event_start')}) IS NULL)
SELECT source, raw_text, CAST(count(*) AS BIGINT) AS rows FROM f GROUP BY 1, 2"""
