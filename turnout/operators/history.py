"""How things stood earlier: activation month by month, and answers that people changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.orders import month_start
from turnout.operators.audience import ACTIVE_DAYS
from turnout.operators.frames import ratio, sum_long
from turnout.operators.neighbours import with_previous

#: Answers whose changes are followed; industry and tools are copies of others.
FOLLOWED = ("domain", "nonprofit_interest", "years_experience", "current_role", "associate_board_interest", "employer")


def _active_spans(volunteers: DataFrame, events: DataFrame, active_days: int) -> DataFrame:
    """(begin, end): months at whose ends a dated volunteer was active, from `begin` on and before `end`.

    One person's spans don't overlap. Orders of one month begin to count at the
    same month end, so the last day among them says how long they do; a person
    has as many rows as months with orders, however many orders those hold.
    """
    day = F.to_date("event_date")
    months = (
        events.where(F.col("participant_email").isNotNull() & F.col("event_date").isNotNull())
        .groupBy(F.col("participant_email").alias("volunteer_email"), month_start(F.col("event_date")).alias("begin"))
        .agg(month_start(F.date_add(F.max(day), active_days + 1)).alias("end"))
    )
    registered = volunteers.where(F.col("registration_date").isNotNull()).select(
        "volunteer_email", month_start(F.col("registration_date")).alias("registered"))
    earlier = F.lag("end").over(Window.partitionBy("volunteer_email").orderBy("begin"))
    return (
        months.join(registered, "volunteer_email")
        .withColumn("earlier", earlier)
        .select(F.greatest("begin", "registered", "earlier").alias("begin"), "end")
        .where(F.col("begin") < F.col("end"))
    )


def activation_history(volunteers: DataFrame, events: DataFrame, until: str | dt.date, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Per month end up to the month of `until`: volunteers so far, active ones and their share.

    A volunteer is active at a month end with an order for an event on that day
    or at most `active_days` before it. People aren't joined to months: each
    adds one where a span of activity begins and takes one off where it ends,
    and running sums over the months give the numbers.
    """
    dated = volunteers.where(F.col("registration_date").isNotNull())
    none = F.lit(0).cast("bigint")

    def changes(rows: DataFrame, month: Column, registered: Column, active: Column) -> DataFrame:
        return rows.select(month.alias("month"), registered.alias("registered"), active.alias("active"))

    spans = _active_spans(volunteers, events, active_days)
    ends = F.explode(F.array(F.struct(F.col("begin").alias("month"), F.lit(1).alias("active")),
                             F.struct(F.col("end").alias("month"), F.lit(-1).alias("active"))))
    last = F.trunc(F.lit(str(until)).cast("date"), "month")
    first = dated.agg(F.min(month_start(F.col("registration_date"))).alias("first")).where(F.col("first") <= last)
    calendar = first.select(F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    monthly = (
        changes(calendar, F.col("month"), none, none)
        .unionByName(changes(dated, month_start(F.col("registration_date")), none + 1, none))
        .unionByName(changes(spans.select(ends.alias("edge")), F.col("edge.month"), none, F.col("edge.active").cast("bigint")))
        .where(F.col("month") <= last)
        .groupBy("month").agg(sum_long(F.col("registered")).alias("registered"), sum_long(F.col("active")).alias("active"))
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select(
        F.last_day("month").alias("month_end"),
        F.sum("registered").over(so_far).alias("registered_volunteers"),
        F.sum("active").over(so_far).alias("active_volunteers"),
    )
    return totals.withColumn("activation_rate", ratio(F.col("active_volunteers"), F.col("registered_volunteers")))


def profile_changes(submissions: DataFrame, fields: tuple[str, ...] = FOLLOWED) -> DataFrame:
    """One row per answer that differs from the same person's submission before.

    `submissions` are cleaned sign-up rows, all of them. They are compared in
    order of date, undated ones last, then row_id. An address that very many
    submissions share is compared by several tasks.
    """
    rows = submissions.where(F.col("volunteer_email").isNotNull()).select("volunteer_email", "registration_date", "row_id", *fields)
    differs = F.lit(False)
    for field in fields:
        differs = differs | ~F.col(field).eqNullSafe(F.col(f"previous.{field}"))
    compared = with_previous(rows, ["volunteer_email"], [F.asc_nulls_last("registration_date"), "row_id"], fields,
                             keep=F.col("previous").isNotNull() & differs)
    each = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"previous.{f}").alias("old_value"), F.col(f).alias("new_value")) for f in fields]))
    return (
        compared.select("row_id", "volunteer_email", F.col("registration_date").alias("changed_at"), each.alias("change"))
        .select("row_id", "change.field", "volunteer_email", "changed_at", "change.old_value", "change.new_value")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
