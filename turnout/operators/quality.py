"""Load validation: what the cleaning rules dropped, defaulted or could not parse.

All of these are single-pass aggregates over the raw tables, so they can run
on every load next to the canonical build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import date_text, with_parsed_dates
from turnout.functions.orders import is_totals_line, quantity_is_plain
from turnout.functions.text import normalize_email, null_reader_tokens
from turnout.operators.frames import count_if, side_by_side
from turnout.sources.tables import ORDER_COLUMNS

SIGNUPS_SOURCE = "signups"
ORDERS_SOURCE = "ticket_orders"


def order_validation_summary(ticket_orders: DataFrame) -> DataFrame:
    """One row of counts for a load of raw order lines.

    repeated_lines compares all raw columns with nulls equal; it is the kept
    line count minus the number of distinct kept lines, computed as a sum of
    (copies - 1) over a grouped count rather than a distinct aggregate.
    """
    order_id = null_reader_tokens(F.col("order_id"))
    flagged = with_parsed_dates(
        ticket_orders.select(*ORDER_COLUMNS, is_totals_line(order_id).alias("_totals")),
        {"_event_date": F.col("event_start")},
    )
    kept = F.col("_totals") == F.lit(False)
    lines = flagged.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        count_if(F.col("_totals")).alias("totals_lines"),
        count_if(kept).alias("kept_lines"),
        count_if(kept & F.col("_event_date").isNull()).alias("undated_lines"),
        count_if(kept & ~quantity_is_plain(F.col("ticket_quantity"))).alias(
            "defaulted_quantity_lines"
        ),
        count_if(kept & normalize_email(null_reader_tokens(F.col("buyer_email"))).isNull()).alias(
            "email_less_lines"
        ),
    )
    repeats = (
        flagged.select(*ORDER_COLUMNS, "_totals").where(kept)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("repeated_lines"))
    )
    return side_by_side(lines, repeats)


def signup_validation_summary(signups: DataFrame) -> DataFrame:
    """One row: raw rows, unusable emails, undated rows, resubmissions, volunteers."""
    email = normalize_email(null_reader_tokens(F.col("primary_email")))
    rows = with_parsed_dates(signups, {"_date": F.col("submitted_at")}).select(
        email.alias("email"),
        F.col("_date").isNull().alias("_undated"),
    )
    totals = rows.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(F.col("email").isNull()).alias("null_email_rows"),
        count_if(F.col("_undated")).alias("undated_rows"),
        count_if(F.col("email").isNotNull()).alias("_with_email"),
    )
    people = (
        rows.where(F.col("email").isNotNull())
        .select("email")
        .distinct()
        .agg(F.count(F.lit(1)).alias("volunteers"))
    )
    both = side_by_side(totals, people)
    return both.select(
        "raw_rows",
        "null_email_rows",
        "undated_rows",
        (F.col("_with_email") - F.col("volunteers")).cast("bigint").alias("resubmission_rows"),
        "volunteers",
    )


def duplicate_orders(ticket_orders: DataFrame) -> DataFrame:
    """Raw order lines occurring two or more times exactly, with their copy count."""
    return (
        ticket_orders.groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def date_failure_rows(signups: DataFrame, ticket_orders: DataFrame) -> DataFrame:
    """Every raw row whose date text is present but unparseable, with its source row.

    Orders are taken after the summary-line rule, as the canonical build sees
    them. `source_row` keeps the whole raw row as a struct for the quarantine.
    """
    def failing(df: DataFrame, column: str) -> DataFrame:
        parsed = with_parsed_dates(df.withColumn("_text", date_text(F.col(column))), {"_parsed": F.col(column)})
        return parsed.where(F.col("_text").isNotNull() & F.col("_parsed").isNull())

    s = failing(signups, "submitted_at").select(
        F.lit(SIGNUPS_SOURCE).alias("source"),
        F.col("submitted_at").alias("raw_text"),
        F.to_json(F.struct(*[F.col(c) for c in signups.columns])).alias("source_row"),
    )
    kept = ticket_orders.where(~is_totals_line(null_reader_tokens(F.col("order_id"))))
    o = failing(kept, "event_start").select(
        F.lit(ORDERS_SOURCE).alias("source"),
        F.col("event_start").alias("raw_text"),
        F.to_json(F.struct(*[F.col(c) for c in ticket_orders.columns])).alias("source_row"),
    )
    return s.unionByName(o)


def date_parse_failures(failures: DataFrame) -> DataFrame:
    """Failing date texts per source with how many rows hold each."""
    return failures.groupBy("source", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
