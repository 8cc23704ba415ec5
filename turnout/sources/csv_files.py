"""Exported CSV files stored as text bodies (`csv_exports`).

Each body is split into records and cells with Java regular expressions that
honour RFC 4180 quoting: a quoted cell may hold commas, line breaks (kept as
written) and doubled quotes. Records end at LF or CR LF outside quotes and
blank lines are skipped. Everything runs as built-in expressions per file
row: no Python, no shuffle.

Patterns use possessive quantifiers so the regex engine never backtracks
and never recurses per character, even on very long quoted cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import null_reader_tokens

BYTE_ORDER_MARK = "\ufeff"
# A quoted part, in which a doubled quote stands for one. It can only begin where
# a cell does; a quote within a cell is text like any other.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A record: quoted parts, unquoted text without line breaks, stray quotes, or a
# carriage return not followed by a line feed (records end only at LF or CR LF).
RECORD_PATTERN = rf'(?:(?<![^,\n]){QUOTED}|[^"\r\n]++|"|\r(?!\n))++'
# A cell: a comma, then a quoted part and any plain text. Records are given a
# leading comma so every match consumes its separator (an empty first cell would
# otherwise be an empty match, after which the scan skips a comma).
CELL_PATTERN = rf',((?:(?<=,){QUOTED}|[^",]++|")*+)'


def unquote(cell: Column) -> Column:
    """`"a ""b"", c"` gives `a "b", c`; unquoted cells are returned as they are."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Cells of one record, unquoted."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    return F.transform(cells, unquote)


def records(body: Column) -> Column:
    """All non-blank records of a file body, as raw record text."""
    text = F.regexp_replace(body, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def with_records(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Files with `header_cells` (the first record) and `data` (the remaining records)."""
    recs = records(F.col("body"))
    return files.select(
        "file_id",
        "file_name",
        *extra,
        F.coalesce(split_cells(F.try_element_at(recs, F.lit(1))), F.array().cast("array<string>")).alias(
            "header_cells"
        ),
        F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0))).alias("data"),
    )


def file_headers(files: DataFrame) -> DataFrame:
    """One row per header cell of each file, including files without records."""
    return with_records(files).select(
        "file_id", "file_name", F.posexplode("header_cells").alias("_pos", "header")
    ).select("file_id", "file_name", (F.col("_pos") + 1).cast("int").alias("column_no"), "header")


def file_rows(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Data records: file_id, record_no (from 1), cells with reader tokens as null.

    `extra` file-level columns are carried along.
    """
    r = with_records(files, extra)
    return r.select(
        "file_id", "file_name", "header_cells", *extra, F.posexplode("data").alias("_pos", "_rec")
    ).select(
        "file_id",
        "file_name",
        "header_cells",
        *extra,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        F.transform(split_cells(F.col("_rec")), null_reader_tokens).alias("cells"),
    )


def csv_export_scan(files: DataFrame) -> DataFrame:
    """One row per data record and header position, with the cell or null."""
    rows = file_rows(files)
    return rows.select(
        "file_id", "record_no", "cells", F.posexplode("header_cells").alias("_pos", "header")
    ).select(
        "file_id",
        "record_no",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "header",
        F.get(F.col("cells"), F.col("_pos")).alias("value"),
    )
