"""Jobs over all sources of sign-ups and orders: live tables, sheet grids and CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import audience, consolidate
from turnout.operators.frames import side_by_side
from turnout.operators.overview import overview_kpis
from turnout.operators.prepare import orders_from_cells, volunteers_from_cells
from turnout.plans import canonical, sources
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.sources import conform
from turnout.sources.tables import CSV_EXPORTS, HEADER_ALIASES, SHEET_GRIDS, read_raw, read_table
from turnout.streaming.sinks import new_run_dir

GRID_ROW, CSV_ROW = ("grid_id", "row_no"), ("file_id", "record_no")


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_raw(spark, data_dir, SHEET_GRIDS), read_raw(spark, data_dir, CSV_EXPORTS), read_table(spark, data_dir, HEADER_ALIASES)


def consolidated_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who signed up anywhere, and where each person is on file."""
    return consolidate.consolidated_volunteers({
        "signups": canonical.prepare_volunteers(spark, data_dir),
        "grids": sources.grid_volunteers(spark, data_dir),
        "csv": sources.csv_volunteers(spark, data_dir),
    })


def consolidated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order once, however often it was exported."""
    grids, files, aliases = _sources(spark, data_dir)
    grid_rows = sources.grid_data(grids, sources.usable(grids, None, aliases, conform.ORDERS))
    csv_rows = sources.csv_data(files, sources.usable(None, files, aliases, conform.ORDERS))
    return consolidate.consolidated_orders({
        "orders": canonical.events(spark, data_dir),
        "grids": orders_from_cells(grid_rows, True, GRID_ROW, True, "order_id"),
        "csv": orders_from_cells(csv_rows, False, CSV_ROW, False, "order_id"),
    })


def write_combined(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the combined volunteers and orders, and the sources left out with the reason; returns table, path and rows.

    `output_dir` defaults to a fresh folder under the shared checkpoint folder.
    Existing tables are never replaced.
    """
    out = output_dir or new_run_dir(spark, "combined")
    manifest = None
    for name, job in (("volunteers", consolidated_volunteers), ("orders", consolidated_orders), ("source_issues", sources.source_issues)):
        path = os.path.join(out, name)
        job(spark, data_dir).write.mode("errorifexists").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def source_failover_kpis(spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF) -> DataFrame:
    """The executive KPI record from the newest usable pair of sheet tabs, or else of CSV files; no row without either."""
    grids, files, aliases = _sources(spark, data_dir)
    chosen = conform.choose_sources(sources.usable(grids, files, aliases, conform.VOLUNTEERS, conform.ORDERS))

    def rows(source: str, kind: str) -> DataFrame:
        own = chosen.where((F.col("source") == source) & (F.col("kind") == kind))
        return sources.grid_data(grids, own) if source == conform.GRID_SOURCE else sources.csv_data(files, own)

    # Only one of the two tables was chosen; the other gives no rows.
    volunteers = volunteers_from_cells(rows(conform.GRID_SOURCE, conform.VOLUNTEERS), True, GRID_ROW).drop(*GRID_ROW).unionByName(
        volunteers_from_cells(rows(conform.CSV_SOURCE, conform.VOLUNTEERS), False, CSV_ROW).drop(*CSV_ROW))
    orders = orders_from_cells(rows(conform.GRID_SOURCE, conform.ORDERS), True, GRID_ROW, True).drop(*GRID_ROW).unionByName(
        orders_from_cells(rows(conform.CSV_SOURCE, conform.ORDERS), False, CSV_ROW).drop(*CSV_ROW))
    kpis = overview_kpis(volunteers, orders, audience.cutoff_timestamp(as_of))

    def own_id(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("source_id")))

    used = chosen.agg(F.max("source").alias("source"), own_id(conform.VOLUNTEERS).alias("volunteers_source_id"),
                      own_id(conform.ORDERS).alias("orders_source_id"))
    return side_by_side(used, kpis).where(F.col("source").isNotNull())


def source_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid and CSV file that the executive KPI record could come from, and why it was or wasn't used."""
    grids, files, aliases = _sources(spark, data_dir)
    listed = conform.source_list(grids, files)
    bindings = conform.conform_schema(conform.source_headers(grids, files), aliases)
    usable = conform.usable_sources(listed, bindings, aliases, conform.VOLUNTEERS, conform.ORDERS)
    return conform.explain_choice(listed, conform.missing_required(listed, bindings, aliases), conform.choose_sources(usable))


def profile_column_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which header fed industry and tools in each sign-up grid and CSV file."""
    grids, files, aliases = _sources(spark, data_dir)
    bindings = conform.conform_schema(conform.source_headers(grids, files), aliases)
    usable = conform.usable_sources(conform.source_list(grids, files), bindings, aliases, conform.VOLUNTEERS)
    return conform.profile_column_sources(usable, bindings)
