"""Hand-worked answers for values that once lost records, shifted times or stopped a load."""

import datetime

from pyspark.sql import functions as F

from turnout.functions.dates import parse_mixed_datetime
from turnout.functions.orders import coerce_quantity, quantity_is_plain
from turnout.sources.csv_files import file_rows


def column(spark, values, rule):
    # Values made up for this test.
    rows = spark.createDataFrame(list(enumerate(values)), "at int, raw string")
    return [r[0] for r in rows.orderBy("at").select(rule(F.col("raw"))).collect()]


def test_seconds_end_at_59(spark):
    got = column(spark, ["2025-01-01 10:00:60", "1/2/2025 9:05:60", "2025-01-01 10:00:59"], parse_mixed_datetime)
    assert got == [None, None, datetime.datetime(2025, 1, 1, 10, 0, 59)]


def test_quantities_are_cut_and_never_overflow(spark):
    values = ["2.99999999999", "2.9", "99999999999999999999", "12345678901234567890123456789", "0.99", "+3", "-4", None, "9223372036854775807"]
    assert column(spark, values, coerce_quantity) == [2, 2, 1, 1, 1, 3, 1, 1, 9223372036854775807]
    assert column(spark, values, quantity_is_plain) == [True, True, False, False, False, True, False, False, True]


def test_a_quote_within_a_cell_is_text(spark):
    body = 'name,note,town\r\nAda,5" board,NY\r\nBo,x,LA\r\nCy,6" rod,SF\r\n"D, E","two\nlines ""so""",""\r\n'
    files = spark.createDataFrame([(1, "f", body)], "file_id long, file_name string, body string")
    got = [r.cells for r in file_rows(files).orderBy("record_no").collect()]
    assert got[:3] == [["Ada", '5" board', "NY"], ["Bo", "x", "LA"], ["Cy", '6" rod', "SF"]]
    assert got[3][:2] == ["D, E", 'two\nlines "so"'] and len(got) == 4
