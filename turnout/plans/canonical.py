"""Jobs that build the canonical tables from the raw exports in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.dates import with_parsed_dates
from turnout.operators import prepare
from turnout.plans import sqltext
from turnout.sources.tables import read_signups, read_ticket_orders


def volunteers(spark: SparkSession, data_dir: str, *answers: str) -> DataFrame:
    """Canonical volunteers V: one row per normalised email, earliest submission.

    `answers` names the profile columns to carry besides email, date and row_id.
    """
    return prepare.prepare_volunteers(read_signups(spark, data_dir), answers)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical orders E: one row per kept order line."""
    return prepare.prepare_events(read_ticket_orders(spark, data_dir))


def prepare_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical volunteers table built from the sign-up export."""
    return volunteers(spark, data_dir, *prepare.VOLUNTEER_COLUMNS)


def prepare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical orders table built from the ticket-order export."""
    return events(spark, data_dir)


def parse_mixed_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sign-up's raw submission text next to its parsed timestamp."""
    s = read_signups(spark, data_dir).select("row_id", "submitted_at")
    return with_parsed_dates(s, {"parsed": F.col("submitted_at")}).select(
        F.col("row_id").cast("bigint").alias("row_id"), "submitted_at", "parsed"
    )


PREPARE_VOLUNTEERS_SQL = sqltext.with_canonical(
    "SELECT volunteer_email, registration_date, domain, nonprofit_interest, years_experience, "
    "current_role, associate_board_interest, employer, industry, tools, row_id FROM V"
)

PREPARE_EVENTS_SQL = sqltext.with_canonical(
    "SELECT order_id, event_name, event_date, participant_email, participant_count, event_type, "
    "event_month, event_key FROM E"
)

PARSE_MIXED_DATETIME_SQL = (
    f"SELECT CAST(row_id AS BIGINT) AS row_id, submitted_at, {sqltext.parse_date('submitted_at')} AS parsed "
    "FROM signups"
)
