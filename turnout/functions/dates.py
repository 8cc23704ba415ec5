"""Mixed date text to `timestamp_ntz`.

Exports carry dates as ISO text, US `M/d/yyyy` text with optional times, or
spreadsheet serial day numbers. Each value is parsed on its own (never by a
format guessed from other rows) with regex captures and
`try_make_timestamp_ntz`, so impossible dates such as `2/30/2025` become null
instead of rolling over, and nothing depends on formatter leniency.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import null_reader_tokens, strip

# Spreadsheet serial days count from this day; [20000, 70000] is accepted.
SERIAL_EPOCH = "1899-12-30 00:00:00"
SERIAL_MIN = 20000
SERIAL_MAX = 70000
MILLIS_PER_DAY = 86_400_000

PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"
# Seconds end at 59: Spark would roll a second 60 over into the next minute.
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::([0-5]\d))?)?$"
US_DATETIME = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::([0-5]\d))?)?$"
DATE_SEPARATORS = "[-/: ]"


def date_text(raw: Column) -> Column:
    """Date text ready for parsing: reader tokens null, surrounding white space stripped."""
    return strip(null_reader_tokens(raw))


def date_parts(text: Column) -> Column:
    """The numeric fields of a date text, split on `-`, `/`, `:` and space."""
    return F.split(text, DATE_SEPARATORS)


def serial_days_to_timestamp(number: Column) -> Column:
    """Serial days after 1899-12-30, fraction as time of day, rounded to the ms.

    Uses exact decimal arithmetic so the millisecond rounding is not disturbed
    by binary floating point.
    """
    millis = F.round(number.try_cast("decimal(38,18)") * F.lit(MILLIS_PER_DAY), 0).cast("bigint")
    return F.timestamp_add("MILLISECOND", millis, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def parse_date_text(text: Column, parts: Column) -> Column:
    """Parse stripped date text (see `parse_mixed_datetime`) given its split parts.

    The format checks are anchored regexes; the fields come from one split,
    and `try_make_timestamp_ntz` rejects impossible dates such as 2/30.
    """
    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("int")

    def clock(i: int) -> Column:
        return F.coalesce(part(i), F.lit(0))

    seconds = clock(5).cast("decimal(16,6)")
    iso = F.try_make_timestamp_ntz(part(0), part(1), part(2), clock(3), clock(4), seconds)
    us = F.try_make_timestamp_ntz(part(2), part(0), part(1), clock(3), clock(4), seconds)
    serial = F.when(
        text.try_cast("decimal(38,18)").between(SERIAL_MIN, SERIAL_MAX), serial_days_to_timestamp(text)
    )
    return (
        F.when(text.rlike(PLAIN_NUMBER), serial)
        .when(text.rlike(ISO_DATETIME), iso)
        .when(text.rlike(US_DATETIME), us)
    )


def parse_mixed_datetime(raw: Column) -> Column:
    """Parse one date text to `timestamp_ntz`, or null when it is not a date.

    Rules, after reader tokens become null and white space is stripped:
    a plain decimal number is a serial day count when in [20000, 70000] and
    null otherwise; else the text must be `yyyy-MM-dd[ HH:mm[:ss]]` or
    `M/d/yyyy[ H:mm[:ss]]` (one- or two-digit M, d, H) and a real calendar
    date. For whole tables prefer `with_parsed_dates`, which computes the
    stripped text once per row.
    """
    text = date_text(raw)
    return parse_date_text(text, date_parts(text))


def with_parsed_dates(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add parsed timestamp columns `{name: raw text column}` in staged projections.

    The stripped text and its parts are materialised in one projection and
    parsed in the next, so the string work runs once per row and value.

    The result is observed (a per-run count of parsed rows, reported with
    the job's metrics). The observation also stops Catalyst from pushing a
    later filter on the parsed value (say `event_month IS NOT NULL`) below
    this projection, which would inline the whole parse into the filter and
    evaluate it twice per row. Column pruning still passes through.
    """
    staged = df
    for name, raw in columns.items():
        staged = staged.withColumn(f"_{name}_text", date_text(raw))
        staged = staged.withColumn(f"_{name}_parts", date_parts(F.col(f"_{name}_text")))
    out = staged
    for name in columns:
        out = out.withColumn(name, parse_date_text(F.col(f"_{name}_text"), F.col(f"_{name}_parts")))
    out = out.drop(*[f"_{n}_{k}" for n in columns for k in ("text", "parts")])
    label = "parsed_dates_" + "_".join(c.strip("_") for c in columns) + "_" + uuid.uuid4().hex[:8]
    return out.observe(label, F.count(F.lit(1)).alias("rows"))
