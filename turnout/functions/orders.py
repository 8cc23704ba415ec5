"""Column rules for ticket-order lines: quantity, event type, month and key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.text import null_reader_tokens, strip

# Order-id text (upper-cased, not trimmed) that marks a summary line of an export.
TOTALS_MARKER = "TOTALS"
UNKNOWN_EVENT = "Unknown Event"
UNKNOWN_DATE = "Unknown Date"
KEY_SEPARATOR = " | "
HACKATHON = "hackathon"
MEETUP = "meetup"

PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"


def is_totals_line(order_id: Column) -> Column:
    """True for export summary lines; a null order id is never one."""
    return F.coalesce(F.upper(order_id) == F.lit(TOTALS_MARKER), F.lit(False))


def _whole_part(raw: Column) -> Column:
    """The digits before the decimal point of a plain decimal as bigint, else null.

    Text is cut, not rounded, so `2.99999999999` gives 2. What no bigint can
    hold is null.
    """
    text = strip(null_reader_tokens(raw))
    return F.when(text.rlike(PLAIN_DECIMAL), F.regexp_extract(text, r"^([+-]?\d+)", 1)).try_cast("bigint")


def quantity_is_plain(raw: Column) -> Column:
    """True when the stripped quantity is a plain decimal of at least 1."""
    return F.coalesce(_whole_part(raw) >= 1, F.lit(False))


def coerce_quantity(raw: Column) -> Column:
    """Ticket count: a plain decimal truncated to an integer, otherwise 1; never below 1.

    `2.9` gives 2; `abc`, `0`, `-1`, `1,000`, `NaN`, blanks and numbers too
    large for a bigint give 1.
    """
    return F.greatest(F.coalesce(_whole_part(raw), F.lit(1)), F.lit(1)).cast("bigint")


def event_name(raw: Column) -> Column:
    """Event name with null as `Unknown Event`, then stripped."""
    return strip(F.coalesce(raw, F.lit(UNKNOWN_EVENT)))


def event_type(name: Column) -> Column:
    """`hackathon` when the name contains it in any case, else `meetup`."""
    return F.when(F.lower(name).contains(HACKATHON), F.lit(HACKATHON)).otherwise(F.lit(MEETUP))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month as a date; null stays null."""
    return F.trunc(F.to_date(ts), "month")


def event_key(name: Column, ts: Column) -> Column:
    """`<name> | <yyyy-MM-dd>`, or `<name> | Unknown Date` when undated."""
    day = F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit(UNKNOWN_DATE))
    return F.concat(name, F.lit(KEY_SEPARATOR), day)
