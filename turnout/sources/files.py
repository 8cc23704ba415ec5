"""Export files on storage, read into the same row shapes as the bundled tables.

* CSV exports: each file becomes one `(file_id, file_name, exported_at, body)`
  row, read whole so quoted line breaks stay intact; `csv_files` then parses
  the bodies exactly as it parses the `csv_exports` table.
* Sheet grids: each JSON file holding a spreadsheet API response
  (`{"values": [[...], ...]}`) becomes one `(grid_id, tab_name, fetched_at,
  cell_rows)` row; `grids` then reads it as it reads the `sheet_grids` table.

Ids are a 64-bit hash of the file path, so they are stable across runs, and
the modification time stands in for the export or fetch time. Many files
read in parallel, each by one task; `large_csv` splits single large CSV files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = "values array<array<string>>"


def _file_id(path: Column) -> Column:
    return F.xxhash64(path)


def _file_name() -> Column:
    """The file's own name; Spark reports it URL-encoded (a space as %20)."""
    return F.url_decode(F.col("_metadata.file_name"))


def file_columns() -> list[Column]:
    """file_id, file_name and exported_at of the file that a row was read from."""
    return [
        _file_id(F.col("_metadata.file_path")).alias("file_id"),
        _file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
    ]


def csv_export_files(spark: SparkSession, path: str) -> DataFrame:
    """CSV export files under `path` as one row per file with its whole text."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(*file_columns(), F.col("value").alias("body"))


def sheet_grid_files(spark: SparkSession, path: str) -> DataFrame:
    """Spreadsheet API responses under `path` as one grid row per file.

    The tab name is the file name without its extension. A response with no
    `values` is an empty grid, reported downstream as having no header row.
    """
    raw = spark.read.schema(GRID_SCHEMA).option("multiLine", True).json(path)
    name = _file_name()
    return raw.select(
        _file_id(F.col("_metadata.file_path")).alias("grid_id"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("tab_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.coalesce(F.col("values"), F.array().cast("array<array<string>>")).alias("cell_rows"),
    )
