"""One table of people, and one of orders, from everything that is on file.

Live tables, sheet grids and CSV files overlap: the same person signs up in
several, and the same order is exported again and again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.orders import event_key, event_type, month_start
from turnout.functions.text import strip
from turnout.operators.prepare import VOLUNTEER_COLUMNS, VOLUNTEER_PROFILE_COLUMNS

ORDER_IDENTITY = ("order_id", "event_name", "event_date", "participant_email", "participant_count")


def _found_in(tables: dict[str, DataFrame], columns: tuple[str, ...]) -> DataFrame:
    """The rows of all tables, with the place of their table in `tables`."""
    out = None
    for place, rows in enumerate(tables.values()):
        part = rows.select(*columns, F.lit(place).alias("place"))
        out = part if out is None else out.unionByName(part)
    return out


def _flags(tables: dict[str, DataFrame]) -> list[Column]:
    return [F.max(F.col("place") == place).alias(f"in_{name}") for place, name in enumerate(tables)]


def consolidated_volunteers(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per email found in any of `tables`, with `in_<name>` for each.

    The whole profile comes from the table with the earliest dated registration,
    undated ones last, ties going to the table named first. Each table has one
    row per email, so no group is larger than the number of tables.
    """
    first = F.min(F.struct(F.col("registration_date").isNull().alias("undated"), "registration_date", "place", *VOLUNTEER_PROFILE_COLUMNS))
    best = _found_in(tables, VOLUNTEER_COLUMNS).groupBy("volunteer_email").agg(first.alias("best"), *_flags(tables))
    return best.select("volunteer_email", *[F.col(f"best.{c}").alias(c) for c in VOLUNTEER_COLUMNS[1:]], *[f"in_{name}" for name in tables])


def consolidated_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders with the number of rows that report each (`copies`), and `in_<name>` for each of `tables`.

    Rows with an order id that agree in it, event, start, buyer and tickets are
    one order. A row without an order id is an order of its own.
    """
    rows = _found_in(tables, ORDER_IDENTITY).withColumn("order_id", F.nullif(strip(F.col("order_id")), F.lit("")))
    own = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id())
    orders = rows.groupBy(*ORDER_IDENTITY, own.alias("own")).agg(F.count(F.lit(1)).alias("copies"), *_flags(tables))
    name, date = F.col("event_name"), F.col("event_date")
    return orders.select(
        *ORDER_IDENTITY, event_type(name).alias("event_type"), month_start(date).alias("event_month"),
        event_key(name, date).alias("event_key"), "copies", *[f"in_{name}" for name in tables],
    )
