"""Fetched spreadsheet tabs (`sheet_grids`): header naming and rectangular cells.

A grid is one row holding `cell_rows: array<array<string>>`; the first inner
list is the header row. All work happens per grid row with Spark's array
functions, so nothing is shuffled and no cell passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import strip


def base_header_names(raw: Column) -> Column:
    """Stripped header names; a blank one becomes `column_<1-based position>`."""
    return F.transform(
        raw,
        lambda h, i: F.when(
            strip(F.coalesce(h, F.lit(""))) == "", F.concat(F.lit("column_"), (i + 1).cast("string"))
        ).otherwise(strip(h)),
    )


def _occurrences(names: Column) -> Column:
    """For each name, how many of the names up to it are equal to it, by one sort of the row."""
    placed = F.array_sort(F.transform(names, lambda x, i: F.struct(x.alias("name"), i.alias("at"))))

    def step(acc: Column, x: Column) -> Column:
        n = F.when(acc["name"] == x["name"], acc["n"] + 1).otherwise(F.lit(1))
        return F.struct(x["name"].alias("name"), n.alias("n"), F.array_append(acc["all"], F.struct(x["at"].alias("at"), n.alias("n"))).alias("all"))

    start = F.struct(F.lit(None).cast("string").alias("name"), F.lit(0).alias("n"), F.array().cast("array<struct<at:int,n:int>>").alias("all"))
    return F.transform(F.array_sort(F.aggregate(placed, start, step, lambda acc: acc["all"])), lambda x: x["n"])


def _label(name: Column, k: Column) -> Column:
    return F.when(k == 1, name).otherwise(F.concat(name, F.lit("_"), k.cast("string")))


def unique_header_names(names: Column, occurrences: Column, labels: Column) -> Column:
    """Make a header row unique, in position order.

    The k-th occurrence (k >= 2) of a name becomes `<name>_k`; when that
    still equals an earlier header, k grows until it does not (a first
    occurrence that collides with an earlier generated name is suffixed the
    same way). Few rows have such collisions: where the `labels` made from name
    and occurrence all differ, they are the result, and only other rows are gone
    through name by name.
    """
    n = F.size(names)

    def step(acc: Column, i: Column) -> Column:
        name, seen = F.get(names, i), F.get(occurrences, i)
        free = F.filter(F.sequence(seen, seen + n), lambda k: ~F.array_contains(acc, _label(name, k)))
        found = F.when(F.array_contains(acc, F.get(labels, i)), _label(name, F.get(free, F.lit(0)))).otherwise(F.get(labels, i))
        return F.array_append(acc, found)

    one_by_one = F.aggregate(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1), F.array().cast("array<string>"), step)
    return F.when(F.size(F.array_distinct(labels)) == n, labels).otherwise(one_by_one)


def with_headers(grids: DataFrame) -> DataFrame:
    """Non-empty grids with `raw_headers` (the first row) and unique `headers`."""
    g = grids.where(F.size("cell_rows") > 0)
    raw = F.coalesce(F.try_element_at(F.col("cell_rows"), F.lit(1)), F.array().cast("array<string>"))
    named = g.withColumn("raw_headers", raw).withColumn("_names", base_header_names(F.col("raw_headers")))
    # Each step is a column of its own, so that going through the names doesn't repeat it.
    counted = named.withColumn("_occurrences", _occurrences(F.col("_names")))
    labelled = counted.withColumn("_labels", F.zip_with("_names", "_occurrences", _label))
    unique = unique_header_names(F.col("_names"), F.col("_occurrences"), F.col("_labels"))
    return labelled.withColumn("headers", unique).drop("_names", "_occurrences", "_labels")


def header_cells(grids: DataFrame) -> DataFrame:
    """(grid_id, tab_name, column_no, raw_header, header) for each non-empty grid."""
    h = with_headers(grids)
    return h.select(
        "grid_id",
        "tab_name",
        F.posexplode(F.arrays_zip(F.col("raw_headers").alias("raw"), F.col("headers").alias("name"))).alias(
            "_pos", "_h"
        ),
    ).select(
        "grid_id",
        "tab_name",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        F.col("_h.raw").alias("raw_header"),
        F.col("_h.name").alias("header"),
    )


def unique_headers(grids: DataFrame) -> DataFrame:
    """One row per header position of each non-empty grid: raw and unique names."""
    return header_cells(grids).select("grid_id", "column_no", "raw_header", "header")


def grid_rows(grids: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Data rows of each non-empty grid: grid_id, row_no (from 1), cells, headers.

    Empty data rows are kept. `extra` grid-level columns are carried along.
    """
    h = with_headers(grids)
    data = F.slice("cell_rows", 2, F.greatest(F.size("cell_rows") - 1, F.lit(0)))
    return h.select(
        "grid_id", "tab_name", "headers", *extra, F.posexplode(data).alias("_pos", "cells")
    ).select(
        "grid_id", "tab_name", "headers", *extra,
        (F.col("_pos") + 1).cast("bigint").alias("row_no"),
        F.coalesce(F.col("cells"), F.array().cast("array<string>")).alias("cells"),
    )


def ragged_grid_ingest(grids: DataFrame) -> DataFrame:
    """Rectangular cells: short rows padded with "", long rows cut to the header width."""
    rows = grid_rows(grids)
    return rows.select(
        "grid_id", "row_no", "cells", F.posexplode("headers").alias("_pos", "header")
    ).select(
        "grid_id",
        "row_no",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "header",
        F.coalesce(F.get(F.col("cells"), F.col("_pos")), F.lit("")).alias("value"),
    )


def grid_errors(grids: DataFrame) -> DataFrame:
    """Grids with no inner lists at all: no header row, reported as an error."""
    return grids.where(F.size("cell_rows") <= 0).select(
        "grid_id", "tab_name", F.lit("grid has no header row").alias("error")
    )
