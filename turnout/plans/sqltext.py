"""SQL text builders for the DuckDB queries that test each job independently.

They spell the cleaning rules independently of the Spark expressions (regex
captures plus `try(make_timestamp(...))`, decimal arithmetic for serial days),
so a test comparing the two catches a mistake in either.
"""

from __future__ import annotations

from turnout.functions.dates import ISO_DATETIME, PLAIN_NUMBER, US_DATETIME
from turnout.functions.orders import PLAIN_DECIMAL
from turnout.functions.text import (
    EMAIL_NULL_TOKENS,
    PLACEHOLDER_TOKENS,
    READER_NULL_TOKENS,
    WHITESPACE_CLASS,
)


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def no_token(x: str) -> str:
    return f"CASE WHEN {x} IN {in_list(READER_NULL_TOKENS)} THEN NULL ELSE {x} END"


def email(x: str) -> str:
    e = f"lower({strip(x)})"
    return f"CASE WHEN {e} IN {in_list(EMAIL_NULL_TOKENS)} THEN NULL ELSE {e} END"


def text_default(x: str, default: str = "Unknown") -> str:
    return strip(f"coalesce({x}, {quote(default)})")


def placeholder(x: str) -> str:
    t = strip(f"coalesce({x}, '')")
    return f"(lower({t}) IN {in_list(PLACEHOLDER_TOKENS)})"


def category(x: str) -> str:
    t = strip(f"coalesce({x}, '')")
    return f"CASE WHEN lower({t}) IN {in_list(PLACEHOLDER_TOKENS)} THEN 'Unknown' ELSE {t} END"


def _captures(t: str, pattern: str, y: int, mo: int, d: int) -> str:
    def g(i: int) -> str:
        return f"TRY_CAST(nullif(regexp_extract({t}, '{pattern}', {i}), '') AS INTEGER)"

    return (
        f"CASE WHEN regexp_matches({t}, '{pattern}') THEN try(make_timestamp({g(y)}, {g(mo)}, {g(d)}, "
        f"coalesce({g(4)}, 0), coalesce({g(5)}, 0), CAST(coalesce({g(6)}, 0) AS DOUBLE))) END"
    )


def parse_date(x: str) -> str:
    t = strip(no_token(x))
    n = f"TRY_CAST({t} AS DECIMAL(38,18))"
    serial = (
        f"CASE WHEN {n} BETWEEN 20000 AND 70000 THEN TIMESTAMP '1899-12-30 00:00:00' + "
        f"to_milliseconds(CAST(round({n} * 86400000) AS BIGINT)) END"
    )
    return (
        f"CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER}') THEN {serial} "
        f"ELSE coalesce({_captures(t, ISO_DATETIME, 1, 2, 3)}, {_captures(t, US_DATETIME, 3, 1, 2)}) END"
    )


def quantity(x: str) -> str:
    t = strip(no_token(x))
    v = f"CASE WHEN regexp_matches({t}, '{PLAIN_DECIMAL}') THEN TRY_CAST({t} AS DECIMAL(38,10)) END"
    return f"CAST(floor(greatest(coalesce({v}, 1), 1)) AS BIGINT)"


def quantity_plain(x: str) -> str:
    t = strip(no_token(x))
    return (
        f"coalesce(regexp_matches({t}, '{PLAIN_DECIMAL}') AND TRY_CAST({t} AS DECIMAL(38,10)) >= 1, false)"
    )


# Canonical volunteers (one row per email, earliest submission) over `signups`.
VOLUNTEERS_CTE = f"""
v_rows AS (
  SELECT
    {email(no_token('primary_email'))} AS volunteer_email,
    {parse_date('submitted_at')} AS registration_date,
    {text_default(no_token('domain_of_expertise'))} AS domain,
    {text_default(no_token('nonprofit_interest'))} AS nonprofit_interest,
    {text_default(no_token('years_experience'))} AS years_experience,
    {text_default(no_token('current_role'))} AS current_role,
    {text_default(no_token('board_interest'))} AS associate_board_interest,
    {text_default(no_token('employer'))} AS employer,
    {text_default(no_token('employer'))} AS industry,
    {text_default(no_token('domain_of_expertise'))} AS tools,
    CAST(row_id AS BIGINT) AS row_id
  FROM signups
),
V AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY volunteer_email
      ORDER BY registration_date ASC NULLS LAST, row_id ASC) AS rn
    FROM v_rows WHERE volunteer_email IS NOT NULL)
  WHERE rn = 1
)"""

_EVENT_NAME = text_default(no_token("event_name"), "Unknown Event")
_EVENT_DATE = parse_date("event_start")

# Canonical orders (one row per kept order line) over `ticket_orders`.
EVENTS_CTE = f"""
e_rows AS (
  SELECT
    {no_token('order_id')} AS order_id,
    {_EVENT_NAME} AS event_name,
    {_EVENT_DATE} AS event_date,
    {email(no_token('buyer_email'))} AS participant_email,
    {quantity('ticket_quantity')} AS participant_count
  FROM ticket_orders
  WHERE NOT coalesce(upper({no_token('order_id')}) = 'TOTALS', false)
),
E AS (
  SELECT order_id, event_name, event_date, participant_email, participant_count,
    CASE WHEN contains(lower(event_name), 'hackathon') THEN 'hackathon' ELSE 'meetup' END AS event_type,
    CAST(date_trunc('month', event_date) AS DATE) AS event_month,
    event_name || ' | ' || coalesce(strftime(event_date, '%Y-%m-%d'), 'Unknown Date') AS event_key
  FROM e_rows
)"""

CANONICAL_CTES = f"WITH {VOLUNTEERS_CTE},\n{EVENTS_CTE}"


def with_canonical(body: str) -> str:
    """A full reference query: the canonical V and E definitions, then `body`'s CTEs/select."""
    return f"{CANONICAL_CTES}\n{body}"
