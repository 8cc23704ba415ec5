"""The KPI record load by load, from facts that each load adds.

A load is a calendar month of `loaded_at`. Its raw rows are read once and kept as
facts: who signed up, and the tickets of each buyer at each event. All results come
from the facts. Nearly every KPI only changes when something is seen for the first
time, so each fact adds or takes off one in some month, and running sums over the
months give the record as it stood after every load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.orders import HACKATHON, is_totals_line, month_start
from turnout.functions.text import null_reader_tokens
from turnout.operators.audience import ACTIVE_DAYS
from turnout.operators.events import HOURLY_RATE, HOURS_PER_PARTICIPANT
from turnout.operators.frames import ratio
from turnout.operators.prepare import prepare_events, volunteer_rows

SIGNUP, ORDER = "signup", "order"
TOP_N = 2


def load_facts(signups: DataFrame, ticket_orders: DataFrame) -> DataFrame:
    """What the raw rows of one or more loads add, with the number of raw rows behind it.

    load_month, kind (`signup` or `order`), email, event_key, event_name,
    event_date, event_type, tickets and lines. Summary lines of the order export
    only count as lines.
    """
    month = month_start(F.col("loaded_at")).alias("load_month")
    people = volunteer_rows(signups, "loaded_at").groupBy(month, F.col("volunteer_email").alias("email")).agg(F.count(F.lit(1)).alias("lines"))
    event = ("event_key", "event_name", "event_date", "event_type")
    orders = prepare_events(ticket_orders, "loaded_at").groupBy(month, F.col("participant_email").alias("email"), *event).agg(
        F.sum("participant_count").alias("tickets"), F.count(F.lit(1)).alias("lines"))
    summary = ticket_orders.where(is_totals_line(null_reader_tokens(F.col("order_id")))).groupBy(month).agg(F.count(F.lit(1)).alias("lines"))
    return (
        orders.withColumn("kind", F.lit(ORDER))
        .unionByName(summary.withColumn("kind", F.lit(ORDER)), allowMissingColumns=True)
        .unionByName(people.withColumn("kind", F.lit(SIGNUP)), allowMissingColumns=True)
        .select("load_month", "kind", "email", *event, "tickets", "lines")
    )


def _changes(rows: DataFrame, **values: Column) -> DataFrame:
    """rows with `month` as changes of the named totals."""
    return rows.groupBy("month").agg(*[F.sum(v).cast("bigint").alias(name) for name, v in values.items()])


def _people_changes(facts: DataFrame, active_days: int) -> list[DataFrame]:
    """Changes of the totals that count people."""
    named = facts.where(F.col("email").isNotNull())
    registered = named.where(F.col("kind") == SIGNUP).groupBy("email").agg(F.min("load_month").alias("registered"))
    orders = named.where(F.col("kind") == ORDER)
    new_keys = orders.groupBy("email", "event_key").agg(F.min("load_month").alias("load_month")).select(
        "email", "load_month", F.lit(1).alias("keys"), F.lit(None).cast("date").alias("last_day"))
    days = orders.groupBy("email", "load_month").agg(F.max(F.to_date("event_date")).alias("last_day")).select(
        "email", "load_month", F.lit(0).alias("keys"), "last_day")
    # From here on a person has one row for each load, however many orders it had.
    loads = new_keys.unionByName(days).groupBy("email", "load_month").agg(F.sum("keys").alias("keys"), F.max("last_day").alias("last_day"))
    by_load = Window.partitionBy("email").orderBy("load_month")
    before = by_load.rowsBetween(Window.unboundedPreceding, -1)
    loads = (
        loads.withColumn("end", month_start(F.date_add("last_day", active_days + 1)))
        .withColumn("had", F.coalesce(F.sum("keys").over(before), F.lit(0)))
        .withColumn("earlier", F.max("end").over(before))
        .join(registered, "email", "left")
    )
    has = F.col("had") + F.col("keys")
    first, second = (F.col("had") == 0) & (has > 0), (F.col("had") < 2) & (has >= 2)
    both = loads.where(first & F.col("registered").isNotNull()).withColumn("month", F.greatest("load_month", "registered"))
    start = F.greatest("load_month", "registered", "earlier")
    spans = loads.where(F.col("registered").isNotNull()).select(start.alias("start"), "end").where("start < end")
    one = F.lit(1)
    return [
        _changes(registered.withColumn("month", F.col("registered")), registered=one),
        _changes(loads.withColumn("month", F.col("load_month")), attendees=first.cast("int"), repeat=second.cast("int")),
        _changes(both, overlap=one),
        _changes(spans.withColumn("month", F.col("start")), active=one),
        _changes(spans.withColumn("month", F.col("end")), active=-one),
    ]


def _event_changes(facts: DataFrame) -> list[DataFrame]:
    """Changes of the totals that count events, tickets and raw rows."""
    month, orders = F.col("load_month"), facts.where((F.col("kind") == ORDER) & F.col("event_key").isNotNull())
    hackathon = (F.col("event_type") == HACKATHON).cast("int")
    new = orders.groupBy("event_key", "event_type").agg(F.min("load_month").alias("month"))
    dated = F.when(F.col("event_date").isNotNull(), F.col("tickets"))
    is_signup = F.col("kind") == SIGNUP
    return [
        _changes(new, events=F.lit(1), hackathons=hackathon),
        _changes(orders.withColumn("month", month), tickets=F.col("tickets"), hackathon_tickets=hackathon * F.col("tickets"), dated_tickets=dated),
    ] + [_changes(facts.withColumn("month", month), new_signups=F.when(is_signup, F.col("lines")), new_order_lines=F.when(~is_signup, F.col("lines")))]


def _largest_events(facts: DataFrame, top_n: int) -> DataFrame:
    """For each load with dated orders: its `top_n` events of most tickets so far, as an array `largest`.

    An event that isn't among the largest of those that a load changed can't come
    to the top by that load.
    """
    event = ("event_key", "event_name", "event_date", "event_type")
    monthly = facts.where(F.col("event_date").isNotNull()).groupBy(*event, "load_month").agg(F.sum("tickets").alias("tickets"))
    so_far = F.sum("tickets").over(Window.partitionBy(*event).orderBy("load_month"))
    rank = F.row_number().over(Window.partitionBy("load_month").orderBy(F.desc("so_far")))
    first = monthly.withColumn("so_far", so_far).withColumn("rank", rank).where(F.col("rank") <= top_n)
    return first.groupBy(F.col("load_month").alias("month")).agg(
        F.collect_list(F.struct(F.col("so_far").alias("tickets"), F.struct("event_name", "event_date").alias("event"))).alias("largest"))


def _top_tickets(largest: Column, top_n: int) -> Column:
    """Tickets of the `top_n` different events among states of events, the latest of which are the greatest."""
    ranked = F.reverse(F.array_sort(F.flatten(largest)))

    def take(acc: Column, x: Column) -> Column:
        new = (F.size(acc) < top_n) & ~F.exists(acc, lambda had: had["event"] == x["event"])
        return F.when(new, F.array_append(acc, x)).otherwise(acc)

    start = F.slice(ranked, 1, 0)
    return F.aggregate(F.aggregate(ranked, start, take), F.lit(0).cast("bigint"), lambda n, x: n + x["tickets"])


def kpis_by_load(facts: DataFrame, active_days: int = ACTIVE_DAYS, top_n: int = TOP_N,
                 hours_per_participant: int = HOURS_PER_PARTICIPANT, hourly_rate: int = HOURLY_RATE) -> DataFrame:
    """The executive KPI record as it stood after each load, and the raw rows that the load brought."""
    changes = None
    for part in [*_people_changes(facts, active_days), *_event_changes(facts)]:
        changes = part if changes is None else changes.unionByName(part, allowMissingColumns=True)
    totals = [c for c in changes.columns if c not in ("month", "new_signups", "new_order_lines")]
    monthly = changes.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in changes.columns if c != "month"])
    monthly = monthly.join(_largest_events(facts, top_n), "month", "left")
    # One row for each month. Activity may end after the last load; such months have no raw rows.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = monthly.select("month", "new_signups", "new_order_lines", *[F.sum(c).over(so_far).alias(c) for c in totals],
                           _top_tickets(F.collect_list("largest").over(so_far), top_n).alias("top"))
    c = {name: F.col(name) for name in [*totals, "top"]}
    hours = c["hackathon_tickets"] * hours_per_participant
    return state.where("new_signups + new_order_lines > 0").select(
        F.col("month").alias("load_month"), "new_signups", "new_order_lines",
        c["registered"].alias("total_registered_volunteers"),
        c["active"].alias("active_volunteers"),
        ratio(c["active"], c["registered"]).alias("activation_rate"),
        c["attendees"].alias("unique_event_attendees"),
        (c["registered"] + c["attendees"] - c["overlap"]).alias("total_unique_emails"),
        c["overlap"].alias("registered_to_attendee_overlap"),
        c["events"].alias("total_events"),
        c["tickets"].alias("total_event_registrations"),
        c["hackathons"].alias("total_hackathons"),
        c["repeat"].alias("repeat_attendees"),
        ratio(c["repeat"], c["attendees"]).alias("repeat_attendee_rate"),
        ratio(c["top"], c["dated_tickets"]).alias(f"top_{top_n}_concentration_pct"),
        c["top"].alias(f"top_{top_n}_registrations"),
        hours.alias("hackathon_hours"),
        (hours * hourly_rate).alias("dollar_impact"),
        ratio(c["tickets"] - c["hackathon_tickets"], c["tickets"]).alias("meetup_share"),
        ratio(c["hackathon_tickets"], c["tickets"]).alias("hackathon_share"),
    )
