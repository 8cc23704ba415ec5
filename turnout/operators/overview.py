"""The flagship one-row KPI record.

Orders are cleaned and shuffled once, into `order_facts` (per email and
event instance). Two branches derive from it and are joined column-wise
without a join:

* people: (email, event_key) pairs, unioned with volunteer emails and
  grouped by email, give the funnel and repeat participation;
* events: the per-event table gives event totals, hackathon impact and the
  top-n concentration; its exchange is reused by all three event metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.audience import pairs_from_facts, person_table_from_pairs
from turnout.operators.events import (
    HOURLY_RATE,
    HOURS_PER_PARTICIPANT,
    event_table_from_facts,
    order_facts,
    participation_concentration,
    totals_from_event_table,
)
from turnout.operators.frames import count_if, ratio, side_by_side


def overview_kpis(
    volunteers: DataFrame,
    events: DataFrame,
    cutoff: Column,
    top_n: int = 2,
    hours_per_participant: int = HOURS_PER_PARTICIPANT,
    hourly_rate: int = HOURLY_RATE,
) -> DataFrame:
    """The one-row executive KPI record, in display order."""
    facts = order_facts(events)
    people = person_table_from_pairs(volunteers, pairs_from_facts(facts))
    reg = F.col("is_registered")
    att = F.col("is_attendee")
    funnel = people.agg(
        count_if(reg).alias("total_registered_volunteers"),
        count_if(reg & F.coalesce(F.col("last_event_date") >= cutoff, F.lit(False))).alias(
            "active_volunteers"
        ),
        count_if(att).alias("unique_event_attendees"),
        F.count(F.lit(1)).alias("total_unique_emails"),
        count_if(reg & att).alias("registered_to_attendee_overlap"),
        count_if(F.col("n_events") >= 2).alias("repeat_attendees"),
    )
    table = event_table_from_facts(facts)
    totals = totals_from_event_table(table, hours_per_participant, hourly_rate)
    conc = participation_concentration(table, top_n).select(
        F.col("concentration_pct").alias(f"top_{top_n}_concentration_pct"),
        F.col("top_n_registrations").alias(f"top_{top_n}_registrations"),
    )
    row = side_by_side(funnel, totals, conc)
    return row.select(
        "total_registered_volunteers",
        "active_volunteers",
        ratio(F.col("active_volunteers"), F.col("total_registered_volunteers")).alias("activation_rate"),
        "unique_event_attendees",
        "total_unique_emails",
        "registered_to_attendee_overlap",
        "total_events",
        "total_event_registrations",
        "total_hackathons",
        "repeat_attendees",
        ratio(F.col("repeat_attendees"), F.col("unique_event_attendees")).alias("repeat_attendee_rate"),
        f"top_{top_n}_concentration_pct",
        f"top_{top_n}_registrations",
        "hackathon_hours",
        "dollar_impact",
        "meetup_share",
        "hackathon_share",
    )
