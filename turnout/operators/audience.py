"""Matching people across sign-ups (V) and ticket orders (E) by email.

Everything here starts from two keyed intermediates:

* `attendance_pairs(E)`: one row per (participant_email, event_key), the
  distinct person-event pairs. It is a grouped aggregate, so a hot buyer
  address is combined map-side before the shuffle.
* `person_table(V, E)`: one row per known email with registration and
  attendance facts. It is built as a union of V's emails and the pairs
  followed by one grouped aggregate on email, which is a hash aggregate
  rather than a sort-merge full outer join.

All one-row funnel metrics are then a single global aggregate over the
person table. Null emails never become a key, so they cannot form a hot
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.frames import count_if, ratio, sum_long

ACTIVE_DAYS = 365


def cutoff_timestamp(as_of: str | dt.date | None, active_days: int = ACTIVE_DAYS) -> Column:
    """Midnight `active_days` before `as_of` (today when None), as timestamp_ntz."""
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.date_sub(day, active_days).cast("timestamp_ntz")


def attendance_pairs(events: DataFrame) -> DataFrame:
    """Distinct (participant_email, event_key) pairs with their order facts.

    Undated rows take part with their `Unknown Date` key. Columns: tickets,
    orders, first_event_date and last_event_date (over dated rows only).
    """
    return (
        events.where(F.col("participant_email").isNotNull())
        .groupBy("participant_email", "event_key")
        .agg(
            sum_long(F.col("participant_count")).alias("tickets"),
            F.count(F.lit(1)).alias("orders"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )


def distinct_attendance(events: DataFrame) -> DataFrame:
    """Distinct person-event pairs with the ticket sum of each pair."""
    return attendance_pairs(events).select("participant_email", "event_key", "tickets")


def person_table(volunteers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per email in V or among E's non-null emails.

    Columns: email, is_registered, registration_date, is_attendee, n_events,
    orders, tickets, first_event_date, last_event_date.
    """
    return person_table_from_pairs(volunteers, attendance_pairs(events))


def pairs_from_facts(facts: DataFrame) -> DataFrame:
    """`attendance_pairs` computed from `order_facts` rows instead of raw orders."""
    return (
        facts.where(F.col("participant_email").isNotNull())
        .groupBy("participant_email", "event_key")
        .agg(
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
    )


def person_table_from_pairs(volunteers: DataFrame, pairs: DataFrame) -> DataFrame:
    """`person_table` from volunteer rows and `attendance_pairs` rows."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    registered = volunteers.select(
        F.col("volunteer_email").alias("email"),
        F.lit(True).alias("is_registered"),
        F.col("registration_date"),
        F.lit(0).cast("bigint").alias("n_events"),
        F.lit(0).cast("bigint").alias("orders"),
        F.lit(0).cast("bigint").alias("tickets"),
        null_ts.alias("first_event_date"),
        null_ts.alias("last_event_date"),
    )
    attended = pairs.select(
        F.col("participant_email").alias("email"),
        F.lit(False).alias("is_registered"),
        null_ts.alias("registration_date"),
        F.lit(1).cast("bigint").alias("n_events"),
        "orders",
        "tickets",
        "first_event_date",
        "last_event_date",
    )
    return (
        registered.unionByName(attended)
        .groupBy("email")
        .agg(
            F.max("is_registered").alias("is_registered"),
            F.max("registration_date").alias("registration_date"),
            F.sum("n_events").cast("bigint").alias("n_events"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.min("first_event_date").alias("first_event_date"),
            F.max("last_event_date").alias("last_event_date"),
        )
        .withColumn("is_attendee", F.col("n_events") > 0)
    )


def registered_attendees(people: DataFrame) -> DataFrame:
    """Emails that registered and also appear on at least one order."""
    return people.where(F.col("is_registered") & F.col("is_attendee")).select("email")


def all_contacts(people: DataFrame) -> DataFrame:
    """Every known email with where it appears."""
    return people.select("email", "is_registered", "is_attendee")


def external_attendees(people: DataFrame) -> DataFrame:
    """Order buyers who never registered, with their order and ticket totals."""
    return people.where(~F.col("is_registered") & F.col("is_attendee")).select(
        "email", "orders", "tickets"
    )


def active_volunteers(people: DataFrame, cutoff: Column) -> DataFrame:
    """Registered emails with a dated order at or after the cutoff (no upper bound).

    Testing the latest event date is enough because the window is open-ended.
    """
    return people.where(F.col("is_registered") & (F.col("last_event_date") >= cutoff)).select(
        F.col("email").alias("volunteer_email"),
        F.col("last_event_date").alias("latest_event_date"),
    )


def person_summary(people: DataFrame) -> DataFrame:
    """The person table's summary columns."""
    return people.select(
        "email", "is_registered", "registration_date", "n_events", "tickets",
        "first_event_date", "last_event_date",
    )


def activation_metrics(people: DataFrame, cutoff: Column) -> DataFrame:
    """One-row funnel: registered, attendees, union, overlap, active, activation rate."""
    reg = F.col("is_registered")
    att = F.col("is_attendee")
    active = reg & F.coalesce(F.col("last_event_date") >= cutoff, F.lit(False))
    agg = people.agg(
        count_if(reg).alias("total_registered_volunteers"),
        count_if(att).alias("unique_event_attendees"),
        F.count(F.lit(1)).alias("total_unique_emails"),
        count_if(reg & att).alias("registered_to_attendee_overlap"),
        count_if(active).alias("active_volunteers"),
    )
    return agg.select(
        "total_registered_volunteers",
        "unique_event_attendees",
        "total_unique_emails",
        "registered_to_attendee_overlap",
        "active_volunteers",
        ratio(F.col("active_volunteers"), F.col("total_registered_volunteers")).alias("activation_rate"),
    )


def overlap_context(people: DataFrame) -> DataFrame:
    """One-row reach: attendees, how many registered, how many external."""
    att = F.col("is_attendee")
    agg = people.agg(
        count_if(att).alias("unique_event_attendees"),
        count_if(att & F.col("is_registered")).alias("matched_registered_attendees"),
    )
    return agg.select(
        "unique_event_attendees",
        "matched_registered_attendees",
        F.greatest(
            F.col("unique_event_attendees") - F.col("matched_registered_attendees"), F.lit(0)
        ).cast("bigint").alias("external_attendees"),
    )


def repeat_attendance(people: DataFrame) -> DataFrame:
    """One-row retention proxy: attendees with two or more distinct event keys."""
    agg = people.agg(
        count_if(F.col("is_attendee")).alias("unique_attendees"),
        count_if(F.col("n_events") >= 2).alias("repeat_attendees"),
    )
    return agg.select(
        "unique_attendees",
        "repeat_attendees",
        ratio(F.col("repeat_attendees"), F.col("unique_attendees")).alias("repeat_attendee_rate"),
    )
