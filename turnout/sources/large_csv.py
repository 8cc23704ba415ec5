"""CSV files too large for one task, read as byte ranges in parallel.

A line break may stand inside quotes, so a range doesn't tell where its first
record begins. But each line tells how it ends if it begins outside quotes, and
how if it begins inside. Following that from line to line within each range, and
then from range to range, gives the state at every line. A record begins at each
line that begins outside; only records of several lines are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from turnout.functions.text import null_reader_tokens
from turnout.sources.csv_files import BYTE_ORDER_MARK, QUOTED, split_cells
from turnout.sources.files import file_columns

# All of a line up to a quoted part that doesn't end in it. Quotes within a cell are text.
CLOSED = rf'^(?:(?<![^,]){QUOTED}|[^"]++|(?<=[^,])")*+'
# The rest of a quoted part that began on an earlier line.
QUOTE_END = r'^[^"]*+(?:""[^"]*+)*+"'


def _left_open(line: Column) -> Column:
    """Whether a line that begins outside quotes ends inside."""
    return F.length(F.regexp_replace(line, CLOSED, "")) > 0


def _stays_open(line: Column) -> Column:
    """Whether a line that begins inside quotes ends inside."""
    after = F.regexp_replace(line, QUOTE_END, "x")  # what follows in the cell is plain text
    return F.when(line.rlike(QUOTE_END), _left_open(after)).otherwise(F.lit(True))


def _open_before(order: WindowSpec, start: Column) -> Column:
    """Whether each row begins inside quotes, where the first one does so if `start` holds.

    Rows have `outside` and `inside`: whether they end inside quotes when they
    begin outside or inside. A row where both agree settles the state; since the
    last of those, each row where they are the wrong way round turns it over.
    """
    settles, turns = F.col("outside") == F.col("inside"), (F.col("outside") & ~F.col("inside")).cast("int")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.last(F.when(settles, F.struct(F.col("outside").alias("state"), F.col("turned").alias("turned"))), ignorenulls=True).over(before)
    turned = F.coalesce(F.sum(turns).over(before), F.lit(0))
    odd = F.pmod(turned - F.coalesce(known["turned"], F.lit(0)), F.lit(2)) == 1
    return F.coalesce(known["state"], start) != odd


def _with_turns(rows: DataFrame, order: WindowSpec) -> DataFrame:
    turns = (F.col("outside") & ~F.col("inside")).cast("int")
    return rows.withColumn("turned", F.sum(turns).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def records(spark: SparkSession, path: str) -> DataFrame:
    """file_id, file_name, exported_at, record_no (0: the header) and record of the CSV files under `path`.

    Gives the records that reading each file whole gives. A quote that is never
    closed holds the rest of its file, and a carriage return at the very end goes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        *file_columns(), F.col("_metadata.file_block_start").alias("range"), F.monotonically_increasing_id().alias("at"), "value")
    lines = lines.withColumns({"outside": _left_open(F.col("value")), "inside": _stays_open(F.col("value"))})

    # Within each range, for both states that it may begin in.
    inside_range = Window.partitionBy("file_id", "range").orderBy("at")
    lines = _with_turns(lines, inside_range)
    lines = lines.withColumns({"if_out": _open_before(inside_range, F.lit(False)), "if_in": _open_before(inside_range, F.lit(True))})

    def ends(begins: str) -> Column:
        return F.max_by(F.when(F.col(begins), F.col("inside")).otherwise(F.col("outside")), "at")

    def starts(begins: str) -> Column:
        return ~F.col(begins) & ~F.col("value").isin("", "\r", BYTE_ORDER_MARK)

    # One row for each range: how it ends, and how many records begin in it.
    ranges = lines.groupBy("file_id", "range").agg(
        ends("if_out").alias("outside"), ends("if_in").alias("inside"),
        F.count_if(starts("if_out")).alias("n_out"), F.count_if(starts("if_in")).alias("n_in"))
    by_file = Window.partitionBy("file_id").orderBy("range")
    ranges = _with_turns(ranges, by_file).withColumn("open", _open_before(by_file, F.lit(False)))
    earlier = F.sum(F.when(F.col("open"), F.col("n_in")).otherwise(F.col("n_out"))).over(by_file.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("file_id", "range", "open", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    known = lines.join(ranges, ["file_id", "range"]).withColumn("begins_in", F.when(F.col("open"), F.col("if_in")).otherwise(F.col("if_out")))
    begun = F.count_if(starts("begins_in")).over(inside_range.rowsBetween(Window.unboundedPreceding, 0))
    placed = known.withColumn("record_no", F.col("earlier") + begun - 1).where(F.col("begins_in") | starts("begins_in"))
    whole = ~F.col("begins_in") & ~F.col("outside")
    files = ["file_id", "file_name", "exported_at", "record_no"]
    parts = placed.where(~whole).groupBy(*files).agg(F.array_sort(F.collect_list(F.struct("range", "at", "value"))).alias("parts"))
    joined = parts.select(*files, F.array_join("parts.value", "\n").alias("record"))
    every = placed.where(whole).select(*files, F.col("value").alias("record")).unionByName(joined)
    return every.withColumn("record", F.regexp_replace("record", rf"^{BYTE_ORDER_MARK}|\r$", ""))


def csv_rows(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The header cells of each file, and its data records as cells with reader tokens as null.

    The first has file_id, file_name, exported_at and header_cells, the second
    file_id, record_no (from 1) and cells.
    """
    every = records(spark, path)
    headers = every.where("record_no = 0").select("file_id", "file_name", "exported_at", split_cells(F.col("record")).alias("header_cells"))
    rows = every.where("record_no > 0").select("file_id", "record_no", F.transform(split_cells(F.col("record")), null_reader_tokens).alias("cells"))
    return headers, rows


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per data record and header position, with the cell or null."""
    headers, rows = csv_rows(spark, path)
    return rows.join(headers.select("file_id", "header_cells"), "file_id").select(
        "file_id", "record_no", "cells", F.posexplode("header_cells").alias("_pos", "header")
    ).select("file_id", "record_no", (F.col("_pos") + 1).cast("int").alias("column_no"), "header", F.get("cells", F.col("_pos")).alias("value"))
