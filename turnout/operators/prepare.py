"""Canonical tables: one row per volunteer (V) and one row per ticket order (E).

`prepare_volunteers` is the only shuffle here: a per-email minimum over a
struct ordered (undated last, date, row id). Being an aggregate, it combines
map-side first, so a single hot email (a shared test address can hold a large
share of all rows) reaches the reducer as one row per map task, unlike a
window over email which would sort every copy in one task.
`prepare_events` is a narrow projection with no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.dates import with_parsed_dates
from turnout.functions.orders import (
    coerce_quantity,
    event_key,
    event_name,
    event_type,
    is_totals_line,
    month_start,
)
from turnout.functions.text import normalize_email, null_reader_tokens, strip, text_or_default

VOLUNTEER_PROFILE_COLUMNS = (
    "domain", "nonprofit_interest", "years_experience", "current_role",
    "associate_board_interest", "employer", "industry", "tools",
)
VOLUNTEER_COLUMNS = ("volunteer_email", "registration_date") + VOLUNTEER_PROFILE_COLUMNS

# Where the derived profile columns come from, recorded as column metadata.
INDUSTRY_SOURCE = "employer"
TOOLS_SOURCE = "domain"


def volunteer_columns(
    email: Column,
    date: Column,
    domain: Column,
    nonprofit_interest: Column,
    years_experience: Column,
    current_role: Column,
    board_interest: Column,
    employer: Column,
    industry: Column,
    tools: Column | None,
) -> list[Column]:
    """Canonical volunteer columns from raw cells (reader tokens already applied).

    `date` is the already parsed registration timestamp. Profile answers
    default to `Unknown` when null and are stripped, so blank text stays as
    the empty string. `tools=None` copies the cleaned domain.
    """
    clean_domain = text_or_default(domain)
    return [
        normalize_email(email).alias("volunteer_email"),
        date.alias("registration_date"),
        clean_domain.alias("domain"),
        text_or_default(nonprofit_interest).alias("nonprofit_interest"),
        text_or_default(years_experience).alias("years_experience"),
        text_or_default(current_role).alias("current_role"),
        text_or_default(board_interest).alias("associate_board_interest"),
        text_or_default(employer).alias("employer"),
        text_or_default(industry).alias("industry"),
        (clean_domain if tools is None else tools).alias("tools"),
    ]


def volunteer_rows(signups: DataFrame, *raw: str) -> DataFrame:
    """Clean every sign-up row (no deduplication): canonical columns plus row_id and those named in `raw`.

    The sign-up export has no industry or tools question: industry copies
    the employer answer and tools the domain answer (recorded as metadata).
    """
    def cell(name: str) -> Column:
        return null_reader_tokens(F.col(name))

    dated = with_parsed_dates(signups, {"_registration_date": F.col("submitted_at")})
    cols = volunteer_columns(
        cell("primary_email"), F.col("_registration_date"), cell("domain_of_expertise"),
        cell("nonprofit_interest"), cell("years_experience"), cell("current_role"),
        cell("board_interest"), cell("employer"), cell("employer"), None,
    )
    industry_meta = {"source_column": INDUSTRY_SOURCE, "fallback": True}
    tools_meta = {"source_column": TOOLS_SOURCE, "fallback": True}
    rows = dated.select(*cols, F.col("row_id").cast("bigint").alias("row_id"), *raw)
    return rows.select(
        *[F.col(c) for c in VOLUNTEER_COLUMNS if c not in ("industry", "tools")],
        F.col("industry").alias("industry", metadata=industry_meta),
        F.col("tools").alias("tools", metadata=tools_meta),
        "row_id", *raw,
    )


def earliest_per_email(rows: DataFrame, tie_columns: tuple[str, ...]) -> DataFrame:
    """Keep each email's earliest row: dated before undated, then by tie columns.

    Implemented as a grouped minimum of a struct whose leading fields are the
    ordering key, so Spark aggregates partially before the shuffle.
    """
    payload = [c for c in rows.columns if c not in ("volunteer_email",) + tie_columns
               and c != "registration_date"]
    order_key = [
        F.col("registration_date").isNull().alias("_undated"),
        F.col("registration_date").alias("registration_date"),
        *[F.col(c).alias(c) for c in tie_columns],
    ]
    best = (
        rows.where(F.col("volunteer_email").isNotNull())
        .groupBy("volunteer_email")
        .agg(F.min(F.struct(*order_key, *[F.col(c) for c in payload])).alias("_best"))
    )
    out = best.select(
        "volunteer_email",
        *[F.col(f"_best.{c}").alias(c) for c in ("registration_date",) + tuple(payload) + tie_columns],
    )
    return out.select(*[F.col(c).alias(c, metadata=rows.schema[c].metadata) for c in out.columns])


# Answers that the sign-up form doesn't ask for, and the ones that stand in for them.
STAND_INS = {"industry": "employer", "tools": "domain"}


def prepare_volunteers(signups: DataFrame, columns: Sequence[str] = VOLUNTEER_COLUMNS) -> DataFrame:
    """Canonical volunteers: one row per normalised email, its earliest submission.

    Rows without a usable email are dropped. Ties on registration_date go to
    the smaller row_id, whose values are returned. Only the answers that
    `columns` needs are read and shuffled; email, date and row_id always are.
    """
    rows = volunteer_rows(signups)
    columns = [c for c in VOLUNTEER_COLUMNS if c in columns or c in ("volunteer_email", "registration_date")]
    carried = dict.fromkeys(STAND_INS.get(c, c) for c in columns)
    v = earliest_per_email(rows.select(*carried, "row_id"), ("row_id",))
    return v.select(*[F.col(STAND_INS.get(c, c)).alias(c, metadata=rows.schema[c].metadata) for c in columns], "row_id")


def event_columns(
    name: Column, date: Column, email: Column, quantity: Column
) -> list[Column]:
    """The canonical order columns from raw cells (reader tokens already applied).

    `date` is the already parsed event start.
    """
    clean_name = event_name(name)
    return [
        clean_name.alias("event_name"),
        date.alias("event_date"),
        normalize_email(email).alias("participant_email"),
        coerce_quantity(quantity).alias("participant_count"),
        event_type(clean_name).alias("event_type"),
        month_start(date).alias("event_month"),
        event_key(clean_name, date).alias("event_key"),
    ]


def prepare_events(ticket_orders: DataFrame, *raw: str) -> DataFrame:
    """Canonical orders: one row per kept order line; summary (TOTALS) lines dropped.

    Repeated, undated and email-less lines are all kept; each metric decides
    which of them it counts. attendee_email is deliberately ignored. Columns
    named in `raw` are carried as they are.
    """
    order_id = null_reader_tokens(F.col("order_id"))
    kept = ticket_orders.where(~is_totals_line(order_id))
    dated = with_parsed_dates(kept, {"_event_date": F.col("event_start")})
    return dated.select(
        order_id.alias("order_id"),
        *event_columns(
            null_reader_tokens(F.col("event_name")),
            F.col("_event_date"),
            null_reader_tokens(F.col("buyer_email")),
            F.col("ticket_quantity"),
        ),
        *raw,
    )


def bound_cell(cells: Column, columns: Column, target: str, pad_blank: bool) -> Column:
    """The cell bound to `target` by a source's binding map, or null when unbound.

    Grid rows omit trailing blanks, so a short grid row pads with "" when
    `pad_blank` is set; a CSV record with no cell there gives null.
    """
    pos = F.try_element_at(columns, F.lit(target))
    cell = F.get(cells, pos - 1)
    if pad_blank:
        cell = F.coalesce(cell, F.lit(""))
    return F.when(pos.isNotNull(), cell)


def unwrapped_number(cell: Column) -> Column:
    """The number N of a cell that reads `np.float64(N)`, as some sheet exports write numbers; other cells as they are."""
    number = F.regexp_extract(strip(cell), r"^np\.float64\(([+-]?\d+(?:\.\d+)?)\)$", 1)
    return F.when(number != "", number).otherwise(cell)


def volunteers_from_cells(rows: DataFrame, pad_blank: bool, tie_columns: tuple[str, str]) -> DataFrame:
    """Canonical volunteers from bound source rows, one row per email across sources.

    `rows` holds `cells` (array of cell text), `columns` (target column to
    1-based position) and the two tie columns identifying the row. An unbound
    optional column gives `Unknown`; an unbound tools column copies domain.
    Dates of grids (`pad_blank`) may be wrapped numbers.
    """
    return earliest_per_email(volunteer_rows_from_cells(rows, pad_blank, tie_columns), tie_columns).select(*VOLUNTEER_COLUMNS, *tie_columns)


def volunteer_rows_from_cells(rows: DataFrame, pad_blank: bool, tie_columns: tuple[str, str]) -> DataFrame:
    """Canonical volunteer columns of every bound source row, without deduplication."""
    def cell(target: str) -> Column:
        return bound_cell(F.col("cells"), F.col("columns"), target, pad_blank)

    tools_bound = F.try_element_at(F.col("columns"), F.lit("tools")).isNotNull()
    domain = text_or_default(cell("domain"))
    date = cell("registration_date")
    rows = with_parsed_dates(rows, {"_registration_date": unwrapped_number(date) if pad_blank else date})
    cols = volunteer_columns(
        cell("volunteer_email"), F.col("_registration_date"), cell("domain"),
        cell("nonprofit_interest"), cell("years_experience"), cell("current_role"),
        cell("associate_board_interest"), cell("employer"), cell("industry"),
        F.when(tools_bound, text_or_default(cell("tools"))).otherwise(domain),
    )
    return rows.select(*cols, *tie_columns)


def orders_from_cells(rows: DataFrame, pad_blank: bool, id_columns: tuple[str, str], unwrap: bool = False, *carried: str) -> DataFrame:
    """Canonical order rows from bound source rows; the TOTALS rule applies where order_id is bound.

    `unwrap` also reads dates that are wrapped numbers. The cells of the target
    columns named in `carried` are added as they are.
    """
    def cell(target: str) -> Column:
        return bound_cell(F.col("cells"), F.col("columns"), target, pad_blank)

    kept = rows.where(~is_totals_line(cell("order_id")))
    date = cell("event_date")
    dated = with_parsed_dates(kept, {"_event_date": unwrapped_number(date) if unwrap else date})
    return dated.select(
        *id_columns,
        *event_columns(
            cell("event_name"), F.col("_event_date"), cell("participant_email"), cell("participant_count")
        ),
        *[cell(c).alias(c) for c in carried],
    )
