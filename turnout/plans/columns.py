"""Jobs exposing single cleaning rules over whole tables, for auditing each rule.

Each returns the raw value next to the cleaned one, so a data team can see
exactly what a rule did to every row (or every distinct value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.orders import coerce_quantity as quantity_rule
from turnout.functions.text import canonical_category, normalize_email as email_rule
from turnout.functions.text import null_reader_tokens, text_or_default
from turnout.plans import sqltext
from turnout.plans.canonical import events, volunteers
from turnout.sources.tables import read_signups, read_ticket_orders


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sign-up's raw email and its normalised identity (null when unusable)."""
    s = read_signups(spark, data_dir)
    return s.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        "primary_email",
        email_rule(null_reader_tokens(F.col("primary_email"))).alias("volunteer_email"),
    )


def coerce_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw ticket quantity, the ticket count it becomes, and how many lines hold it."""
    o = read_ticket_orders(spark, data_dir)
    return o.groupBy("ticket_quantity").agg(F.count(F.lit(1)).alias("lines")).select(
        "ticket_quantity", quantity_rule(F.col("ticket_quantity")).alias("participant_count"), "lines"
    )


def classify_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct cleaned event name with its type and order count."""
    return events(spark, data_dir).groupBy("event_name", "event_type").agg(
        F.count(F.lit(1)).alias("orders")
    )


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event instance: name, start, month bucket and key, with its order count."""
    return events(spark, data_dir).groupBy("event_name", "event_date", "event_month", "event_key").agg(
        F.count(F.lit(1)).alias("orders")
    )


def canonicalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each volunteer's employer answer next to its category (placeholders as `Unknown`)."""
    v = volunteers(spark, data_dir, "employer")
    return v.select("volunteer_email", "employer", canonical_category(F.col("employer")).alias("category"))


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sign-up's raw profile answers next to their defaulted, stripped values."""
    s = read_signups(spark, data_dir)
    cols = ["current_role", "employer", "domain_of_expertise", "years_experience", "nonprofit_interest",
            "board_interest"]
    return s.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *[c for pair in ((F.col(c), text_or_default(null_reader_tokens(F.col(c))).alias(f"{c}_filled"))
                         for c in cols) for c in pair],
    )


NORMALIZE_EMAIL_SQL = (
    f"SELECT CAST(row_id AS BIGINT) AS row_id, primary_email, "
    f"{sqltext.email(sqltext.no_token('primary_email'))} AS volunteer_email FROM signups"
)

COERCE_QUANTITY_SQL = (
    f"SELECT ticket_quantity, {sqltext.quantity('ticket_quantity')} AS participant_count, "
    "CAST(count(*) AS BIGINT) AS lines FROM ticket_orders GROUP BY ticket_quantity"
)

CLASSIFY_EVENT_TYPE_SQL = sqltext.with_canonical(
    "SELECT event_name, event_type, CAST(count(*) AS BIGINT) AS orders FROM E GROUP BY 1, 2"
)

EVENT_KEY_SQL = sqltext.with_canonical(
    "SELECT event_name, event_date, event_month, event_key, CAST(count(*) AS BIGINT) AS orders "
    "FROM E GROUP BY 1, 2, 3, 4"
)

CANONICALIZE_MISSING_SQL = sqltext.with_canonical(
    f"SELECT volunteer_email, employer, {sqltext.category('employer')} AS category FROM V"
)

_FILL = ["current_role", "employer", "domain_of_expertise", "years_experience", "nonprofit_interest",
         "board_interest"]
FILL_TEXT_DEFAULTS_SQL = (
    "SELECT CAST(row_id AS BIGINT) AS row_id, "
    + ", ".join(f"{c}, {sqltext.text_default(sqltext.no_token(c))} AS {c}_filled" for c in _FILL)
    + " FROM signups"
)
