"""Monthly series: tickets by type, first-time versus repeat, sign-up growth.

Windows over months run on already aggregated rows (one per month), so the
unpartitioned windows here see a calendar's worth of rows, never raw data.
The attendance rank window is partitioned by email over distinct
(email, date, key) triples, whose size per person is bounded by the number
of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.orders import HACKATHON, MEETUP, month_start
from turnout.operators.frames import count_if, ratio, sum_long

FIRST_TIME = "first_time_attendees"
REPEAT = "repeat_attendees"


def monthly_participant_trends(events: DataFrame) -> DataFrame:
    """Tickets per event month by type, zero-filled; months without rows are absent.

    The pivot is written as conditional sums over the two known types, so no
    extra job discovers pivot values.
    """
    t = F.col("event_type")
    n = F.col("participant_count")
    agg = (
        events.where(F.col("event_month").isNotNull())
        .groupBy("event_month")
        .agg(
            sum_long(F.when(t == MEETUP, n)).alias("meetup"),
            sum_long(F.when(t == HACKATHON, n)).alias("hackathon"),
        )
    )
    return agg.withColumn("total_participants", (F.col("meetup") + F.col("hackathon")).cast("bigint"))


def attendance_rank(events: DataFrame) -> DataFrame:
    """Zero-based rank of each person's distinct dated attendances, by date then key."""
    triples = (
        events.where(F.col("participant_email").isNotNull() & F.col("event_date").isNotNull())
        .select("participant_email", "event_date", "event_key")
        .distinct()
    )
    w = Window.partitionBy("participant_email").orderBy("event_date", "event_key")
    rank = (F.row_number().over(w) - 1).cast("int")
    return triples.withColumn("attendance_rank", rank).withColumn(
        "attendance_type",
        F.when(F.col("attendance_rank") == 0, F.lit(FIRST_TIME)).otherwise(F.lit(REPEAT)),
    )


def monthly_first_vs_repeat(ranked: DataFrame) -> DataFrame:
    """Per month, distinct first-time and distinct returning attendees.

    The (month, email) grouping reuses the email partitioning of the rank
    window, so it adds no shuffle; only the small per-month count does.
    """
    per_person = (
        ranked.withColumn("event_month", month_start(F.col("event_date")))
        .groupBy("participant_email", "event_month")
        .agg(
            F.max(F.col("attendance_rank") == 0).alias("_first"),
            F.max(F.col("attendance_rank") > 0).alias("_repeat"),
        )
    )
    return per_person.groupBy("event_month").agg(
        count_if(F.col("_first")).alias(FIRST_TIME),
        count_if(F.col("_repeat")).alias(REPEAT),
    )


def monthly_registration_trends(volunteers: DataFrame) -> DataFrame:
    """New dated volunteers per month, running total and month-over-month growth (%).

    V holds one row per email, so counting rows counts distinct emails.

    Growth compares with the previous month present, even across a gap, and is
    null on the first month or when the previous count is 0.
    """
    monthly = (
        volunteers.where(F.col("registration_date").isNotNull())
        .withColumn("registration_month", month_start(F.col("registration_date")))
        .groupBy("registration_month")
        .agg(F.count(F.lit(1)).alias("new_registrations"))
    )
    ordered = Window.orderBy("registration_month")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("new_registrations").over(ordered)
    growth = F.when(
        prev > 0, (F.col("new_registrations") - prev).cast("double") / prev.cast("double") * 100.0
    )
    return monthly.select(
        "registration_month",
        F.col("new_registrations").cast("bigint").alias("new_registrations"),
        F.sum("new_registrations").over(running).cast("bigint").alias("cumulative_volunteers"),
        growth.alias("mom_growth_pct"),
    )


def format_signed_percent(pct: Column) -> Column:
    """`+66.7% MoM`: explicit sign, one correctly rounded decimal (6.25 gives 6.2)."""
    sign = F.when(pct < 0, F.lit("-")).otherwise(F.lit("+"))
    digits = F.call_function("format_number", F.abs(pct), F.lit("0.0"))
    return F.concat(sign, digits, F.lit("% MoM"))


def registered_base_snapshot(trends: DataFrame) -> DataFrame:
    """Growth of the cumulative base over the last two months present, as text.

    Always one row (a global aggregate); null with fewer than two months or a
    non-positive previous base.
    """
    ordered = Window.orderBy("registration_month")
    with_prev = trends.select(
        "registration_month",
        "cumulative_volunteers",
        F.lag("cumulative_volunteers").over(ordered).alias("_prev"),
    )
    last = with_prev.agg(
        F.max_by(F.struct("cumulative_volunteers", "_prev"), F.col("registration_month")).alias("_last")
    )
    cur = F.col("_last.cumulative_volunteers")
    prev = F.col("_last._prev")
    pct = (cur - prev).cast("double") / prev.cast("double") * 100.0
    return last.select(F.when(prev > 0, format_signed_percent(pct)).alias("delta_text"))


def registration_cohort_conversion(people: DataFrame) -> DataFrame:
    """Per sign-up month: registered volunteers and how many ever placed an order."""
    return (
        people.where(F.col("is_registered") & F.col("registration_date").isNotNull())
        .withColumn("registration_month", month_start(F.col("registration_date")))
        .groupBy("registration_month")
        .agg(
            F.count(F.lit(1)).alias("registered"),
            count_if(F.col("is_attendee")).alias("attended"),
        )
        .withColumn("conversion_rate", ratio(F.col("attended"), F.col("registered")))
    )


def monthly_unique_attendees(volunteers: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct attendees per event month and how many of them are registered."""
    pairs = (
        events.where(F.col("event_month").isNotNull() & F.col("participant_email").isNotNull())
        .select("event_month", "participant_email")
        .distinct()
    )
    registered = volunteers.select(
        F.col("volunteer_email").alias("participant_email"), F.lit(True).alias("_registered")
    )
    return (
        pairs.join(registered, "participant_email", "left")
        .groupBy("event_month")
        .agg(
            F.count(F.lit(1)).alias("unique_attendees"),
            count_if(F.coalesce(F.col("_registered"), F.lit(False))).alias("registered_attendees"),
        )
    )
