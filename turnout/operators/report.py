"""Presentation tables: labelled per-event totals and the executive summary.

Formatting is done with Spark string functions on one-row aggregates, so the
whole report is still a single lazy plan that ends in a tiny result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.orders import HACKATHON
from turnout.operators.events import avg_hours_column
from turnout.operators.frames import side_by_side


def labelled_event_report(participants: DataFrame) -> DataFrame:
    """Per-event totals with chart labels: `Hackathon (yyyy-MM-dd)` or `Meetup (...)`."""
    is_hack = F.col("event_type") == HACKATHON
    day = F.coalesce(F.date_format(F.col("event_date"), "yyyy-MM-dd"), F.lit("Unknown date"))
    return participants.select(
        "event_key", "event_name", "event_date", "event_type", "participants",
        F.concat(F.when(is_hack, F.lit("Hackathon")).otherwise(F.lit("Meetup")), F.lit(" ("), day, F.lit(")")).alias(
            "event_label"
        ),
        F.when(is_hack, F.col("event_name")).otherwise(F.lit("Meetup")).alias("event_display_name"),
        F.when(is_hack, F.col("event_name")).otherwise(F.lit("")).alias("bar_text"),
    )


def format_int(c: Column) -> Column:
    """Truncated toward zero and comma-grouped: 12345.9 gives `12,345`."""
    return F.format_number(c.cast("double").cast("bigint").cast("double"), 0)


def format_percent(fraction: Column) -> Column:
    """A fraction as a percentage with one decimal: 0.3333 gives `33.3%`."""
    return F.concat(F.call_function("format_number", fraction * 100.0, F.lit("0.0")), F.lit("%"))


def format_currency(c: Column) -> Column:
    """Whole dollars, comma-grouped: 4320.7 gives `$4,320`."""
    return F.concat(F.lit("$"), format_int(c))


def executive_report(kpis: DataFrame, snapshot: DataFrame, active_days: int) -> DataFrame:
    """KPI cards and insight sentences as one long table (section, label, value, delta).

    `kpis` is the one-row overview record and `snapshot` the one-row
    registered-base growth text. Average hours per hackathon is derived from
    the overview's hours and hackathon count.
    """
    row = side_by_side(kpis, snapshot).withColumn("avg_hours_per_hackathon", avg_hours_column())
    k = F.col
    null = F.lit(None).cast("string")

    def card(label: str, value: Column, delta: Column = null) -> Column:
        return F.struct(F.lit("kpi").alias("section"), F.lit(label).alias("label"), value.alias("value"), delta.alias("delta"))

    def insight(label: str, text: Column) -> Column:
        return F.struct(F.lit("insight").alias("section"), F.lit(label).alias("label"), text.alias("value"), null.alias("delta"))

    def share(part: str, whole: str, fraction: str) -> list[Column]:
        return [format_int(k(part)), F.lit(" of "), format_int(k(whole)), F.lit(" ("), format_percent(k(fraction)), F.lit(")")]

    active = F.concat(*share("active_volunteers", "total_registered_volunteers", "activation_rate"),
                      F.lit(f" people on the sign-up list ordered a ticket for an event in the last {active_days} days."))
    returning = F.concat(*share("repeat_attendees", "unique_event_attendees", "repeat_attendee_rate"),
                         F.lit(" ticket buyers came back for another event."))
    formats = F.concat(F.lit("Out of all tickets, "), format_percent(k("hackathon_share")), F.lit(" were for hackathons and "),
                       format_percent(k("meetup_share")), F.lit(" for meetups."))
    items = F.array(
        insight("active", active),
        insight("returning", returning),
        insight("formats", formats),
        card("People signed up", format_int(k("total_registered_volunteers")), k("delta_text")),
        card(f"Seen in {active_days} days", format_int(k("active_volunteers")),
             F.concat(format_percent(k("activation_rate")), F.lit(" of sign-ups"))),
        card("People reached", format_int(k("total_unique_emails"))),
        card("Tickets", format_int(k("total_event_registrations"))),
        card("Ticket buyers", format_int(k("unique_event_attendees"))),
        card("Buyers who returned", format_percent(k("repeat_attendee_rate"))),
        card("Events held", format_int(k("total_events"))),
        card("Hackathons held", format_int(k("total_hackathons"))),
        card("Tickets for the two largest events", format_int(k("top_2_registrations")),
             F.concat(format_percent(k("top_2_concentration_pct")), F.lit(" of dated tickets"))),
        card("Hours given at hackathons", format_int(k("hackathon_hours"))),
        card("Hours per hackathon", format_int(k("avg_hours_per_hackathon"))),
        card("Value of hours given", format_currency(k("dollar_impact"))),
    )
    return row.select(F.inline(items))

