"""Engagement over time: how fast sign-ups turn into attendance, and who comes back.

Orders are first reduced to distinct (email, date) or (email, date, key)
rows with a grouped aggregate, so a group buyer on many lines reaches the
joins and windows as one row per event, not one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.orders import HACKATHON, MEETUP, month_start
from turnout.operators.frames import count_if, ratio
from turnout.operators.trends import attendance_rank

RETURN_WINDOWS = (90, 180, 365)


def time_to_first_event(volunteers: DataFrame, events: DataFrame) -> DataFrame:
    """Per sign-up month: dated volunteers, how many later placed a dated order, and
    the exact median and 90th percentile of whole days from sign-up to that first order.

    Percentiles use Spark's exact `percentile`, whose buffer holds one count
    per distinct day value (a few thousand at most), not one entry per person.
    """
    signed = volunteers.where(F.col("registration_date").isNotNull()).select(
        F.col("volunteer_email").alias("email"), "registration_date"
    )
    dates = (
        events.where(F.col("participant_email").isNotNull() & F.col("event_date").isNotNull())
        .select(F.col("participant_email").alias("email"), "event_date")
        .distinct()
    )
    first = (
        signed.join(dates, "email")
        .where(F.col("event_date") >= F.col("registration_date"))
        .groupBy("email")
        .agg(F.min("event_date").alias("first_event_date"))
    )
    days = F.datediff(F.to_date("first_event_date"), F.to_date("registration_date"))
    per_person = signed.join(first, "email", "left").select(
        month_start(F.col("registration_date")).alias("registration_month"),
        F.when(F.col("first_event_date").isNotNull(), days).alias("days"),
    )
    return per_person.groupBy("registration_month").agg(
        F.count(F.lit(1)).alias("registered"),
        count_if(F.col("days").isNotNull()).alias("attended_after_signup"),
        F.percentile(F.col("days"), F.lit(0.5)).alias("median_days"),
        F.percentile(F.col("days"), F.lit(0.9)).alias("p90_days"),
    )


def event_type_crossover(events: DataFrame) -> DataFrame:
    """One row: people at meetups only, hackathons only, both, and which type came first.

    Uses dated orders with an email; "first" compares each person's earliest
    start of each type.
    """
    per_person = (
        events.where(F.col("participant_email").isNotNull() & F.col("event_date").isNotNull())
        .groupBy("participant_email")
        .agg(
            F.min(F.when(F.col("event_type") == MEETUP, F.col("event_date"))).alias("m"),
            F.min(F.when(F.col("event_type") == HACKATHON, F.col("event_date"))).alias("h"),
        )
    )
    m, h = F.col("m"), F.col("h")
    both = m.isNotNull() & h.isNotNull()
    return per_person.agg(
        count_if(m.isNotNull() & h.isNull()).alias("meetup_only"),
        count_if(h.isNotNull() & m.isNull()).alias("hackathon_only"),
        count_if(both).alias("both_types"),
        count_if(both & (m < h)).alias("meetup_first"),
        count_if(both & (h < m)).alias("hackathon_first"),
        count_if(both & (h == m)).alias("same_start"),
    )


def retention_by_first_month(events: DataFrame, windows: tuple[int, ...] = RETURN_WINDOWS) -> DataFrame:
    """Per month of first dated attendance: people, and how many attended again within N days.

    "Again" is the person's second distinct dated attendance (by date, then
    key, as in `attendance_rank`); the gap is counted in whole days.
    """
    ranked = attendance_rank(events).where(F.col("attendance_rank") <= 1)
    per_person = ranked.groupBy("participant_email").agg(
        F.min(F.when(F.col("attendance_rank") == 0, F.col("event_date"))).alias("first_date"),
        F.min(F.when(F.col("attendance_rank") == 1, F.col("event_date"))).alias("next_date"),
    )
    gap = F.datediff(F.to_date("next_date"), F.to_date("first_date"))
    grouped = per_person.groupBy(month_start(F.col("first_date")).alias("first_month")).agg(
        F.count(F.lit(1)).alias("people"),
        *[count_if(gap <= n).alias(f"returned_{n}d") for n in windows],
    )
    return grouped.select(
        "first_month", "people",
        *[c for n in windows for c in (F.col(f"returned_{n}d"),
                                       ratio(F.col(f"returned_{n}d"), F.col("people")).alias(f"return_rate_{n}d"))],
    )


def lapsed_volunteers(people: DataFrame, cutoff: Column) -> DataFrame:
    """Per month of last dated order: registered volunteers whose last order is before the window.

    These attended once but not within the trailing window, the natural list
    for re-engagement. `people` is `person_table(V, E)`; `cutoff` the window start.
    """
    lapsed = people.where(
        F.col("is_registered") & F.col("last_event_date").isNotNull() & (F.col("last_event_date") < cutoff)
    )
    return lapsed.groupBy(month_start(F.col("last_event_date")).alias("last_event_month")).agg(
        F.count(F.lit(1)).alias("lapsed_volunteers"),
        F.sum("n_events").cast("bigint").alias("past_events"),
    )
