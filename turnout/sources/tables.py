"""Reading the raw exports and rule tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SIGNUPS = "signups"
TICKET_ORDERS = "ticket_orders"
SHEET_GRIDS = "sheet_grids"
CSV_EXPORTS = "csv_exports"
HEADER_ALIASES = "header_aliases"
ROLE_RULES = "role_rules"

SIGNUP_COLUMNS = (
    "row_id", "submitted_at", "full_name", "primary_email", "current_role", "employer",
    "domain_of_expertise", "years_experience", "nonprofit_interest", "board_interest",
    "comments", "github_handle", "loaded_at",
)
ORDER_COLUMNS = (
    "order_id", "event_name", "event_start", "buyer_email", "attendee_email",
    "ticket_quantity", "attendee_status", "ticket_type", "loaded_at",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# Narrow columns per raw export that together tell most rows apart, used to spread them.
# A bulk load may stamp all its order lines alike, so the load time isn't enough.
SPREAD_KEYS = {
    SIGNUPS: ("row_id",),
    TICKET_ORDERS: ("order_id", "loaded_at"),
    SHEET_GRIDS: ("grid_id",),
    CSV_EXPORTS: ("file_id",),
}


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-distribute a table that reads as fewer partitions than the cluster has cores.

    Cleaning raw exports is CPU-bound string work. A large export arrives as
    many files and splits and needs nothing; a table stored as a handful of
    row groups would otherwise be cleaned by a handful of tasks. Hashing on
    narrow, near-unique columns spreads rows evenly without the sort a
    round-robin exchange does for deterministic retries, and filters on
    other columns are still pushed into the scan.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw export, spread over the cluster's cores when it arrives in few splits."""
    return spread(read_table(spark, data_dir, name), *SPREAD_KEYS[name])


def read_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sign-up export of a data folder."""
    return read_raw(spark, data_dir, SIGNUPS)


def read_ticket_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ticket-order export of a data folder."""
    return read_raw(spark, data_dir, TICKET_ORDERS)
