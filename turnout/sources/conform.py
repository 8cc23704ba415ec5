"""Binding drifting source headers to canonical columns through the alias table.

A source is one fetched grid or one CSV file. Its kind (`volunteers` or
`orders`) comes from its tab or file name. For each canonical column the
aliases are tried by ascending priority; the first alias that matches any
header (both stripped and lower-cased) binds the column, to the last
matching position when several headers match. The first alias wins for the
whole source: binding is per source, not a per-row coalesce.

The work is an equi-join of header cells with aliases on (kind, normalised
name) and one grouped maximum per (source, column); Spark's adaptive
execution broadcasts the alias table at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import strip
from turnout.sources import csv_files, grids

GRID_SOURCE = "sheet_grids"
CSV_SOURCE = "csv_exports"
VOLUNTEERS = "volunteers"
ORDERS = "orders"


def normalized_header(c: Column) -> Column:
    """A header compared for alias matching: stripped and lower-cased."""
    return F.lower(strip(F.coalesce(c, F.lit(""))))


def source_kind(name: Column) -> Column:
    """`volunteers` when the tab or file name starts with `volunteer` in any case."""
    return F.when(F.lower(name).startswith("volunteer"), F.lit(VOLUNTEERS)).otherwise(F.lit(ORDERS))


def _stacked(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_list(sheet_grids: DataFrame | None, csv_exports: DataFrame | None) -> DataFrame:
    """(source, source_id, kind, taken_at) of every grid and CSV file, with or without headers."""
    parts = []
    if sheet_grids is not None:
        parts.append(sheet_grids.select(
            F.lit(GRID_SOURCE).alias("source"), F.col("grid_id").alias("source_id"),
            source_kind(F.col("tab_name")).alias("kind"), F.col("fetched_at").cast("timestamp_ntz").alias("taken_at"),
        ))
    if csv_exports is not None:
        parts.append(csv_exports.select(
            F.lit(CSV_SOURCE).alias("source"), F.col("file_id").alias("source_id"),
            source_kind(F.col("file_name")).alias("kind"), F.col("exported_at").cast("timestamp_ntz").alias("taken_at"),
        ))
    return _stacked(parts)


def source_headers(sheet_grids: DataFrame | None, csv_exports: DataFrame | None) -> DataFrame:
    """(source, source_id, kind, column_no, header) for every grid and CSV header cell."""
    parts = []
    if sheet_grids is not None:
        parts.append(grids.header_cells(sheet_grids).select(
            F.lit(GRID_SOURCE).alias("source"), F.col("grid_id").alias("source_id"),
            source_kind(F.col("tab_name")).alias("kind"), "column_no", "header",
        ))
    if csv_exports is not None:
        parts.append(csv_files.file_headers(csv_exports).select(
            F.lit(CSV_SOURCE).alias("source"), F.col("file_id").alias("source_id"),
            source_kind(F.col("file_name")).alias("kind"), "column_no", "header",
        ))
    return _stacked(parts)


def conform_schema(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per bound (source, source_id, target_column): column_no and header."""
    a = aliases.select(
        F.col("target_table").alias("kind"),
        "target_column",
        F.col("priority").cast("int").alias("priority"),
        normalized_header(F.col("alias")).alias("_norm"),
    ).distinct()
    h = headers.withColumn("_norm", normalized_header(F.col("header")))
    matches = h.join(a, ["kind", "_norm"])
    best = matches.groupBy("source", "source_id", "target_column").agg(
        F.max(F.struct((-F.col("priority")).alias("p"), F.col("column_no"), F.col("header"))).alias("_b")
    )
    return best.select(
        "source", "source_id", "target_column",
        F.col("_b.column_no").cast("int").alias("column_no"),
        F.col("_b.header").alias("header"),
    )


def required_columns(aliases: DataFrame) -> DataFrame:
    """(kind, target_column) pairs whose aliases are marked required."""
    return (
        aliases.where(F.col("required"))
        .select(F.col("target_table").alias("kind"), "target_column")
        .distinct()
    )


def missing_required(sources: DataFrame, bindings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sources lacking a required column: (source, source_id, kind, target_column).

    `sources` is a `source_list`, so one without any header is reported too.
    """
    needed = sources.select("source", "source_id", "kind").join(required_columns(aliases), "kind")
    return needed.join(
        bindings.select("source", "source_id", "target_column"),
        ["source", "source_id", "target_column"],
        "left_anti",
    ).select("source", "source_id", "kind", "target_column")


def binding_maps(bindings: DataFrame) -> DataFrame:
    """One row per source: a map from target_column to its 1-based column_no."""
    return bindings.groupBy("source", "source_id").agg(
        F.map_from_entries(F.collect_list(F.struct("target_column", "column_no"))).alias("columns")
    )


def usable_sources(sources: DataFrame, bindings: DataFrame, aliases: DataFrame, *kinds: str) -> DataFrame:
    """Sources of `kinds` that bind every required column, with their binding map."""
    own = sources.where(F.col("kind").isin(*kinds))
    missing = missing_required(own, bindings, aliases).select("source", "source_id").distinct()
    return own.join(missing, ["source", "source_id"], "left_anti").join(binding_maps(bindings), ["source", "source_id"])


def choose_sources(usable: DataFrame, kinds: tuple[str, ...] = (VOLUNTEERS, ORDERS), preferred: tuple[str, ...] = (GRID_SOURCE, CSV_SOURCE)) -> DataFrame:
    """One source for each of `kinds`, all of the first table in `preferred` that has them all.

    `usable` is the result of `usable_sources`. The newest source of a kind wins,
    ties going to the greater id. The result has one row for each kind, or none
    where no table has a usable source of every kind.
    """
    newest = usable.groupBy("source", "kind").agg(F.max_by(F.struct("source_id", "columns"), F.struct("taken_at", "source_id")).alias("best"))
    tables = newest.groupBy("source").agg(F.collect_list(F.struct("kind", "best.source_id", "best.columns")).alias("picks"))
    order = F.array_position(F.array(*[F.lit(t) for t in preferred]), F.col("source"))
    first = tables.where(F.size("picks") == len(kinds)).agg(F.min_by(F.struct("source", "picks"), order).alias("chosen"))
    return first.select("chosen.source", F.explode("chosen.picks").alias("pick")).select("source", "pick.*")


def explain_choice(sources: DataFrame, missing: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every source that could have been chosen, and why it was or wasn't.

    kind, source, source_id, taken_at, outcome. Where no choice was possible, the
    outcome of each begins with `error`, so the rows name all that was tried.
    """
    lacks = missing.groupBy("source", "source_id").agg(F.array_join(F.array_sort(F.collect_set("target_column")), ", ").alias("lacks"))
    picked = chosen.select("source", "source_id", F.lit(True).alias("used"))
    table = chosen.select(F.col("source").alias("table"), F.explode(F.array(F.lit(GRID_SOURCE), F.lit(CSV_SOURCE))).alias("source")).distinct()
    known = (sources.join(lacks, ["source", "source_id"], "left").join(picked, ["source", "source_id"], "left")
             .join(table, "source", "left"))
    usable = known.where(F.col("lacks").isNull()).groupBy("source").agg(F.collect_set("kind").alias("kinds"))
    reason = (
        F.when(F.col("used"), F.lit("used"))
        .when(F.col("lacks").isNotNull(), F.concat(F.lit("lacks "), F.col("lacks")))
        .when(F.size("kinds") < 2, F.lit("usable, but its table has no usable source of the other kind"))
        .when(F.col("source") == F.col("table"), F.lit("usable, but older than the one used"))
        .otherwise(F.lit("usable, but not needed"))
    )
    return known.join(usable, "source", "left").select(
        "kind", "source", "source_id", "taken_at",
        F.when(F.col("table").isNull(), F.concat(F.lit("error, nothing to use: "), reason)).otherwise(reason).alias("outcome"),
    )


def profile_column_sources(usable: DataFrame, bindings: DataFrame) -> DataFrame:
    """For each usable sign-up source, the header behind industry and tools, and where another answer stands in."""
    def header(target: str) -> Column:
        return F.max(F.when(F.col("target_column") == target, strip(F.col("header"))))

    found = bindings.groupBy("source", "source_id").agg(header("industry").alias("industry"), header("tools").alias("tools"))
    return usable.select("source", "source_id").join(found, ["source", "source_id"]).select(
        "source", "source_id",
        F.coalesce("industry", F.lit("Unavailable")).alias("industry_source"),
        F.coalesce(F.col("industry") == "Employer", F.lit(False)).alias("industry_fallback_used"),
        F.coalesce("tools", F.lit("Domain of Expertise (fallback)")).alias("tools_source"),
        F.col("tools").isNull().alias("tools_fallback_used"),
    )
