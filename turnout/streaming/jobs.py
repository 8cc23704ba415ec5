"""Incremental versions of the dashboard jobs as Structured Streaming queries.

Each `start_*` function takes streaming DataFrames of raw rows (for example
`spark.readStream.schema(...).parquet(landing_folder)`), a result path and a
checkpoint path, and starts a query. Progress and operator state live in the
checkpoint, so a stopped query restarted with the same paths resumes where
it left off: the file source replays nothing already committed and the sinks
are idempotent per batch, so nothing is lost or doubled.

No watermark is set on purpose: late lines may update any past event or
month, so state is kept per key (events, months, types or people), which is
bounded by the number of keys rather than by the number of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.functions.text import normalize_email, null_reader_tokens
from turnout.operators import events as event_ops
from turnout.operators import trends as trend_ops
from turnout.operators.audience import ACTIVE_DAYS, cutoff_timestamp
from turnout.operators.frames import ratio
from turnout.operators.prepare import earliest_per_email, prepare_events, volunteer_rows
from turnout.streaming.sinks import changelog_writer, totals_writer

EVENT_PARTICIPANTS_SCHEMA = (
    "event_key string, event_name string, event_date timestamp_ntz, event_type string, participants bigint"
)
TYPE_BREAKDOWN_SCHEMA = "event_type string, participants bigint"
MONTHLY_TRENDS_SCHEMA = "event_month date, meetup bigint, hackathon bigint, total_participants bigint"
FIRST_VS_REPEAT_SCHEMA = "event_month date, first_time_attendees bigint, repeat_attendees bigint"
VOLUNTEERS_SCHEMA = (
    "volunteer_email string, registration_date timestamp_ntz, domain string, nonprofit_interest string, "
    "years_experience string, current_role string, associate_board_interest string, employer string, "
    "industry string, tools string, row_id bigint"
)
ACTIVATION_SCHEMA = (
    "total_registered_volunteers bigint, unique_event_attendees bigint, total_unique_emails bigint, "
    "registered_to_attendee_overlap bigint, active_volunteers bigint, activation_rate double"
)


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_prepare_events(raw_orders: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving order line, cleaned, to the canonical orders table.

    Stateless; the Parquet file sink commits each batch through its own log,
    so readers of `table_path` only see whole batches, exactly once.
    """
    return (
        prepare_events(raw_orders)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_volunteer_upsert(raw_signups: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the canonical volunteers table keyed by email as sign-ups arrive.

    The state store keeps each email's earliest row (undated last, then the
    smaller row_id); every batch writes the emails whose row changed. A late
    submission that is earlier replaces the stored row.
    """
    v = earliest_per_email(volunteer_rows(raw_signups), ("row_id",))
    return _start(v, changelog_writer(table_path), checkpoint, trigger or {"availableNow": True})


def start_event_participants(raw_orders: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep ticket totals per dated event current; late lines update past events."""
    agg = event_ops.event_participants(prepare_events(raw_orders))
    return _start(agg, changelog_writer(table_path), checkpoint, trigger or {"availableNow": True})


def start_type_breakdown(raw_orders: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep hackathon versus meetup ticket totals current."""
    agg = event_ops.type_breakdown(prepare_events(raw_orders))
    return _start(agg, changelog_writer(table_path), checkpoint, trigger or {"availableNow": True})


def start_monthly_participant_trends(raw_orders: DataFrame, table_path: str, checkpoint: str,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Keep monthly tickets by type current; a late line may update any month."""
    agg = trend_ops.monthly_participant_trends(prepare_events(raw_orders))
    return _start(agg, changelog_writer(table_path), checkpoint, trigger or {"availableNow": True})


def _batch_time() -> Column:
    """When the running batch began: the same in all its rows, also if the batch is run again after a stop."""
    return F.current_timestamp()


def first_vs_repeat_changes(orders: DataFrame) -> DataFrame:
    """Changes to the monthly first-time and repeat attendee counts, from canonical order rows.

    Each person's distinct dated attendances live in keyed state, with the time
    of the batch that brought them. So when new ones arrive, the person's
    first-time month and repeat months are known with and without them, and
    the differences flow on (+1/-1 per month). A late line dated before the
    known first attendance moves the first-time month, which shows up as -1 in
    the old month and +1 in the new one.
    """
    def counted(pairs: Column, sign: int) -> Column:
        """The months that a person's attendances count in: the first one's, and those of all others."""
        first = F.array_min(pairs)
        months = F.array_distinct(F.transform(F.filter(pairs, lambda p: p != first), lambda p: p["event_month"]))
        one, none = F.lit(sign).cast("bigint"), F.lit(0).cast("bigint")

        def change(month: Column, is_first: Column, is_repeat: Column) -> Column:
            return F.struct(month.alias("event_month"), is_first.alias("first_time_attendees"), is_repeat.alias("repeat_attendees"))

        return F.concat(F.transform(F.filter(F.array(first), lambda p: p.isNotNull()), lambda p: change(p["event_month"], one, none)),
                        F.transform(months, lambda m: change(m, none, one)))

    attended = ["event_date", "event_key", "event_month"]
    people = (
        orders.where(F.col("participant_email").isNotNull() & F.col("event_date").isNotNull())
        .select("participant_email", *attended)
        .dropDuplicates(["participant_email", "event_date", "event_key"])
        .withColumn("arrived", _batch_time())
        .groupBy("participant_email")
        .agg(F.collect_list(F.struct(*attended, "arrived")).alias("pairs"))
        .select("pairs", _batch_time().alias("now"))
    )
    known = F.filter("pairs", lambda p: p["arrived"] != F.col("now"))
    return people.select(F.explode(F.concat(counted(F.col("pairs"), 1), counted(known, -1))).alias("change")).select("change.*")


def start_first_vs_repeat(raw_orders: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep monthly first-time and repeat attendee counts current."""
    changes = first_vs_repeat_changes(prepare_events(raw_orders))
    write = totals_writer(table_path, ["event_month"], FIRST_VS_REPEAT_SCHEMA)
    return _start(changes, write, checkpoint, trigger or {"availableNow": True})


FUNNEL_COUNTS = (
    "total_registered_volunteers", "unique_event_attendees", "total_unique_emails",
    "registered_to_attendee_overlap", "active_volunteers",
)


def activation_changes(raw_signups: DataFrame, raw_orders: DataFrame, cutoff: Column) -> DataFrame:
    """Changes to the funnel's counts of people, over both streams.

    State holds one row per email: for a sign-up, an attendance and a recent
    attendance, the times of the first and the last batch that brought one. A
    fact is new if both are the running batch's. So each person counts with and
    without the batch, and the difference flows on.
    """
    reg_email = normalize_email(null_reader_tokens(F.col("primary_email")))
    no, yes = F.lit(False), F.lit(True)
    signed_up = raw_signups.select(reg_email.alias("email"), yes.alias("registered"), no.alias("attended"), no.alias("recent"))
    attended = prepare_events(raw_orders).select(
        F.col("participant_email").alias("email"), no.alias("registered"), yes.alias("attended"),
        F.coalesce(F.col("event_date") >= cutoff, no).alias("recent"),
    )
    facts = ("registered", "attended", "recent")
    people = (
        signed_up.unionByName(attended).where(F.col("email").isNotNull())
        .withColumn("arrived", _batch_time())
        .groupBy("email")
        .agg(*[f(F.when(F.col(c), F.col("arrived"))).alias(f"{c}_{name}") for c in facts for name, f in (("from", F.min), ("to", F.max))])
        .withColumn("now", _batch_time())
    )

    def counts(registered: Column, attended: Column, recent: Column) -> list[Column]:
        """Whether a person counts, for each of FUNNEL_COUNTS."""
        return [c.cast("bigint") for c in (registered, attended, registered | attended, registered & attended, registered & recent)]

    after = [F.col(f"{c}_from").isNotNull() for c in facts]
    new = [F.coalesce((F.col(f"{c}_from") == F.col("now")) & (F.col(f"{c}_to") == F.col("now")), no) for c in facts]
    before = [a & ~n for a, n in zip(after, new)]
    return people.select(*[(a - b).alias(name) for name, a, b in zip(FUNNEL_COUNTS, counts(*after), counts(*before))])


def start_activation_kpis(raw_signups: DataFrame, raw_orders: DataFrame, table_path: str,
                          checkpoint: str, as_of: str | None, active_days: int = ACTIVE_DAYS,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the activation funnel current over two streams, each at its own pace.

    Each batch writes the resulting single funnel row.
    """
    changes = activation_changes(raw_signups, raw_orders, cutoff_timestamp(as_of, active_days))
    rate = ratio(F.col("active_volunteers"), F.col("total_registered_volunteers"))
    write = totals_writer(table_path, [], ACTIVATION_SCHEMA, activation_rate=rate)
    return _start(changes, write, checkpoint, trigger or {"availableNow": True})
