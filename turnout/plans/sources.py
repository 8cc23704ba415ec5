"""Jobs reading the raw exports as they arrive: sheet grids and CSV file bodies.

Both source kinds are bound to canonical columns through the alias table,
then built into canonical volunteers and orders with the same cleaning rules
as the flat exports. Sources missing a required column are skipped and
reported by `source_issues`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.prepare import orders_from_cells, volunteers_from_cells
from turnout.sources import conform, csv_files, grids, large_csv
from turnout.sources.tables import CSV_EXPORTS, HEADER_ALIASES, SHEET_GRIDS, read_raw, read_table


def _grids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, SHEET_GRIDS)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, CSV_EXPORTS)


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HEADER_ALIASES)


def csv_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every CSV export body, one row per record and header position."""
    return csv_files.csv_export_scan(_files(spark, data_dir))


def unique_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique header names of every fetched grid."""
    return grids.unique_headers(_grids(spark, data_dir))


def ragged_grid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangular cells of every fetched grid (short rows padded, long rows cut)."""
    return grids.ragged_grid_ingest(_grids(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-to-canonical-column bindings of every grid and CSV export."""
    headers = conform.source_headers(_grids(spark, data_dir), _files(spark, data_dir))
    return conform.conform_schema(headers, _aliases(spark, data_dir))


def source_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source that was skipped or could not be read, with the reason."""
    g, f = _grids(spark, data_dir), _files(spark, data_dir)
    aliases = _aliases(spark, data_dir)
    bindings = conform.conform_schema(conform.source_headers(g, f), aliases)
    missing = conform.missing_required(conform.source_list(g, f), bindings, aliases).select(
        "source", "source_id",
        F.concat(F.lit("missing required column "), F.col("target_column")).alias("issue"),
    )
    empty = grids.grid_errors(g).select(
        F.lit(conform.GRID_SOURCE).alias("source"), F.col("grid_id").alias("source_id"),
        F.col("error").alias("issue"),
    )
    return missing.unionByName(empty)


def usable(sheet_grids: DataFrame | None, csv_exports: DataFrame | None, aliases: DataFrame, *kinds: str) -> DataFrame:
    """source, source_id, kind, taken_at and columns (the binding map) of the sources that can be used."""
    bindings = conform.conform_schema(conform.source_headers(sheet_grids, csv_exports), aliases)
    return conform.usable_sources(conform.source_list(sheet_grids, csv_exports), bindings, aliases, *kinds)


def grid_data(sheet_grids: DataFrame, chosen: DataFrame) -> DataFrame:
    """Data rows of the grids in `chosen` (source_id, columns), with their binding map."""
    own = chosen.select(F.col("source_id").alias("grid_id"), "columns")
    return grids.grid_rows(sheet_grids.join(own, "grid_id"), extra=("columns",))


def csv_data(csv_exports: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records of the CSV files in `chosen` (source_id, columns), with their binding map."""
    own = chosen.select(F.col("source_id").alias("file_id"), "columns")
    return csv_files.file_rows(csv_exports.join(own, "file_id"), extra=("columns",))


def grid_volunteers_from(sheet_grids: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical volunteers from any frame of grids (the table or `files.sheet_grid_files`)."""
    rows = grid_data(sheet_grids, usable(sheet_grids, None, aliases, conform.VOLUNTEERS))
    return volunteers_from_cells(rows, pad_blank=True, tie_columns=("grid_id", "row_no"))


def grid_orders_from(sheet_grids: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical order rows from any frame of grids."""
    rows = grid_data(sheet_grids, usable(sheet_grids, None, aliases, conform.ORDERS))
    return orders_from_cells(rows, pad_blank=True, id_columns=("grid_id", "row_no"))


def csv_volunteers_from(csv_exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical volunteers from any frame of CSV bodies (the table or `files.csv_export_files`)."""
    rows = csv_data(csv_exports, usable(None, csv_exports, aliases, conform.VOLUNTEERS))
    return volunteers_from_cells(rows, pad_blank=False, tie_columns=("file_id", "record_no"))


def csv_orders_from(csv_exports: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical order rows from any frame of CSV bodies, summary lines dropped."""
    rows = csv_data(csv_exports, usable(None, csv_exports, aliases, conform.ORDERS))
    return orders_from_cells(rows, pad_blank=False, id_columns=("file_id", "record_no"))


def _large_csv_rows(spark: SparkSession, path: str, aliases: DataFrame, kind: str) -> DataFrame:
    """Records of the usable CSV files of one kind under `path`, each file read by many tasks."""
    headers, rows = large_csv.csv_rows(spark, path)
    named = headers.select(F.lit(conform.CSV_SOURCE).alias("source"), F.col("file_id").alias("source_id"),
                           conform.source_kind(F.col("file_name")).alias("kind"), F.col("exported_at").alias("taken_at"), "header_cells")
    cells = named.select("source", "source_id", "kind", F.posexplode("header_cells").alias("_pos", "header")).withColumn(
        "column_no", (F.col("_pos") + 1).cast("int"))
    chosen = conform.usable_sources(named.drop("header_cells"), conform.conform_schema(cells, aliases), aliases, kind)
    return rows.join(chosen.select(F.col("source_id").alias("file_id"), "columns"), "file_id")


def large_csv_volunteers(spark: SparkSession, path: str, aliases: DataFrame) -> DataFrame:
    """Canonical volunteers from the sign-up CSV files under `path`, however large each is."""
    return volunteers_from_cells(_large_csv_rows(spark, path, aliases, conform.VOLUNTEERS), pad_blank=False, tie_columns=("file_id", "record_no"))


def large_csv_orders(spark: SparkSession, path: str, aliases: DataFrame) -> DataFrame:
    """Canonical order rows from the ticket-order CSV files under `path`, however large each is."""
    return orders_from_cells(_large_csv_rows(spark, path, aliases, conform.ORDERS), pad_blank=False, id_columns=("file_id", "record_no"))


def grid_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical volunteers from every usable sign-up grid, one row per email across grids."""
    return grid_volunteers_from(_grids(spark, data_dir), _aliases(spark, data_dir))


def grid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical order rows from every usable ticket-order grid."""
    return grid_orders_from(_grids(spark, data_dir), _aliases(spark, data_dir))


def csv_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical volunteers from every usable sign-up CSV file, one row per email across files."""
    return csv_volunteers_from(_files(spark, data_dir), _aliases(spark, data_dir))


def csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical order rows from every usable ticket-order CSV file."""
    return csv_orders_from(_files(spark, data_dir), _aliases(spark, data_dir))
