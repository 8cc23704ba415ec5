"""Per-event participation: totals, type mix, impact estimates and concentration.

Each metric keeps its own row rules (undated and email-less orders count in
some results and not in others), so totals deliberately do not reconcile.
Every grouping here is a partial-then-final hash aggregate; the flagship
event that holds a large share of all lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.orders import HACKATHON, MEETUP
from turnout.functions.text import strip
from turnout.operators.frames import count_if, ratio, side_by_side, sum_long

# Impact assumptions: each hackathon participant gives this many hours,
# valued at this many dollars per hour.
HOURS_PER_PARTICIPANT = 9
HOURLY_RATE = 40

# Attendee statuses as exported, in lower case, and the column that each is counted in.
STATUS_COLUMNS = {
    "attending": "attending", "checked in": "checked_in", "not attending": "not_attending",
    "refunded": "refunded", "transferred": "transferred",
}

EVENT_GROUP = ("event_key", "event_name", "event_date", "event_type")


def event_table(events: DataFrame) -> DataFrame:
    """Ticket totals per (event_key, event_name, event_date, event_type), undated rows kept.

    Several one-row metrics derive from this table; used inside one plan,
    its shuffle runs once and is reused by every branch.
    """
    return events.groupBy(*EVENT_GROUP).agg(
        sum_long(F.col("participant_count")).alias("participants")
    )


def order_facts(events: DataFrame) -> DataFrame:
    """Orders summed at (participant_email, event key, name, start, type), email-less rows kept.

    The finest grain that both per-person and per-event metrics need: a job
    computing both derives them from this one aggregate, so the order
    cleaning and the large shuffle run once.
    """
    return events.groupBy("participant_email", *EVENT_GROUP).agg(
        sum_long(F.col("participant_count")).alias("tickets"),
        F.count(F.lit(1)).alias("orders"),
    )


def event_table_from_facts(facts: DataFrame) -> DataFrame:
    """`event_table` computed from `order_facts` rows."""
    return facts.groupBy(*EVENT_GROUP).agg(F.sum("tickets").cast("bigint").alias("participants"))


def event_participants(events: DataFrame) -> DataFrame:
    """Ticket totals per dated event, grouped on the full start timestamp.

    One key with two start times on one day gives two rows.
    """
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(*EVENT_GROUP)
        .agg(sum_long(F.col("participant_count")).alias("participants"))
    )


def type_breakdown(events: DataFrame) -> DataFrame:
    """Tickets per event type over all rows; an absent type has no row."""
    return events.groupBy("event_type").agg(
        sum_long(F.col("participant_count")).alias("participants")
    )


def with_impact(
    participants: DataFrame,
    hours_per_participant: int = HOURS_PER_PARTICIPANT,
    hourly_rate: int = HOURLY_RATE,
) -> DataFrame:
    """Add hackathon hours and dollar impact to per-event participant rows."""
    hours = (F.col("participants") * F.lit(hours_per_participant)).cast("bigint")
    return participants.withColumn("hackathon_hours", hours).withColumn(
        "dollar_impact", (F.col("hackathon_hours") * F.lit(hourly_rate)).cast("bigint")
    )


def hackathon_impact(
    participants: DataFrame,
    hours_per_participant: int = HOURS_PER_PARTICIPANT,
    hourly_rate: int = HOURLY_RATE,
) -> DataFrame:
    """Hours and dollar value per dated hackathon, from `event_participants`."""
    return with_impact(
        participants.where(F.col("event_type") == HACKATHON), hours_per_participant, hourly_rate
    )


def event_totals(
    events: DataFrame,
    hours_per_participant: int = HOURS_PER_PARTICIPANT,
    hourly_rate: int = HOURLY_RATE,
) -> DataFrame:
    """One row over all orders: events, hackathons, tickets, impact and type shares."""
    return totals_from_event_table(event_table(events), hours_per_participant, hourly_rate)


def totals_from_event_table(
    table: DataFrame,
    hours_per_participant: int = HOURS_PER_PARTICIPANT,
    hourly_rate: int = HOURLY_RATE,
) -> DataFrame:
    """`event_totals` computed from `event_table` rows.

    Distinct event keys are counted by grouping the (small) event table on
    the key and counting groups, not with a distinct aggregate over orders.
    """
    per_key = table.groupBy("event_key", "event_type").agg(
        sum_long(F.col("participants")).alias("tickets")
    )
    is_hack = F.col("event_type") == HACKATHON
    agg = per_key.agg(
        F.count(F.lit(1)).alias("total_events"),
        count_if(is_hack).alias("total_hackathons"),
        sum_long(F.col("tickets")).alias("total_event_registrations"),
        sum_long(F.when(is_hack, F.col("tickets"))).alias("hackathon_tickets"),
        sum_long(F.when(F.col("event_type") == MEETUP, F.col("tickets"))).alias("meetup_tickets"),
    )
    hours = (F.col("hackathon_tickets") * F.lit(hours_per_participant)).cast("bigint")
    return agg.select(
        "total_events",
        "total_hackathons",
        "total_event_registrations",
        hours.alias("hackathon_hours"),
        (hours * F.lit(hourly_rate)).cast("bigint").alias("dollar_impact"),
        ratio(F.col("meetup_tickets"), F.col("total_event_registrations")).alias("meetup_share"),
        ratio(F.col("hackathon_tickets"), F.col("total_event_registrations")).alias("hackathon_share"),
    )


def avg_hours_column() -> Column:
    """hackathon_hours / total_hackathons, truncated to an integer; 0 without hackathons."""
    avg = F.try_divide(F.col("hackathon_hours"), F.col("total_hackathons"))
    return F.coalesce(F.floor(avg), F.lit(0)).cast("bigint")


def avg_hours_per_hackathon(totals: DataFrame) -> DataFrame:
    """Hackathon hours per hackathon, truncated to an integer; 0 without hackathons.

    `totals` is any one-row frame with hackathon_hours and total_hackathons,
    such as `event_totals` or the overview record.
    """
    return totals.select(avg_hours_column().alias("avg_hours_per_hackathon"))


def participation_concentration(participants: DataFrame, top_n: int = 2) -> DataFrame:
    """Share of dated tickets taken by the `top_n` largest events, as a fraction.

    `participants` holds one row per event; rows with a null event_date (as
    in `event_table`) are ignored. The top rows come from a distributed top-k
    (each task keeps `top_n` rows) and are combined with the grand total in
    one global aggregate.
    """
    dated = F.when(F.col("event_date").isNotNull(), F.col("participants"))
    sizes = participants.select(dated.alias("participants"))
    top = (
        sizes.orderBy(F.col("participants").desc_nulls_last())
        .limit(top_n)
        .agg(sum_long(F.col("participants")).alias("top_n_registrations"))
    )
    total = sizes.agg(sum_long(F.col("participants")).alias("_total"))
    both = side_by_side(top, total)
    return both.select(
        F.lit(top_n).cast("int").alias("top_n_events"),
        F.col("top_n_registrations"),
        ratio(F.col("top_n_registrations"), F.col("_total")).alias("concentration_pct"),
    )


def event_audience_mix(volunteers: DataFrame, events: DataFrame) -> DataFrame:
    """Per event key: orders, tickets, email-less orders, distinct and registered attendees.

    Orders are first reduced to (event_key, email) pairs, then matched to the
    volunteer emails with an equi-join on email, then summed per key.
    """
    pairs = events.groupBy("event_key", "participant_email").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_long(F.col("participant_count")).alias("tickets"),
    )
    registered = volunteers.select(
        F.col("volunteer_email").alias("participant_email"), F.lit(True).alias("_registered")
    )
    matched = pairs.join(registered, "participant_email", "left")
    has_email = F.col("participant_email").isNotNull()
    return matched.groupBy("event_key").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("tickets").cast("bigint").alias("tickets"),
        sum_long(F.when(~has_email, F.col("orders"))).alias("email_less_orders"),
        count_if(has_email).alias("distinct_attendees"),
        count_if(has_email & F.coalesce(F.col("_registered"), F.lit(False))).alias(
            "registered_attendees"
        ),
    )


def ticket_status_mix(events: DataFrame) -> DataFrame:
    """Tickets per event key, split by attendee status: who only signed up, and who came.

    `events` also carries the raw attendee_status. Missing and unlisted
    statuses count as other_status.
    """
    status = F.lower(strip(F.coalesce(F.col("attendee_status"), F.lit(""))))

    def tickets(condition: Column) -> Column:
        return sum_long(F.when(condition, F.col("participant_count")).otherwise(0))

    return events.groupBy("event_key").agg(
        sum_long(F.col("participant_count")).alias("tickets"),
        *[tickets(status == text).alias(name) for text, name in STATUS_COLUMNS.items()],
        tickets(~status.isin(*STATUS_COLUMNS)).alias("other_status"),
    )
