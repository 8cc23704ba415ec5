"""Column rules on single values, including odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from turnout.functions.dates import parse_mixed_datetime
from turnout.functions.orders import coerce_quantity, event_key, is_totals_line
from turnout.functions.profile import load_role_rules, multiselect_tokens, normalized_title, role_category
from turnout.functions.text import canonical_category, normalize_email, strip

DATES = [
    ("3/9/2025 7:05:00", dt.datetime(2025, 3, 9, 7, 5)),
    ("2025-02-01", dt.datetime(2025, 2, 1)),
    ("45689.5", dt.datetime(2025, 2, 1, 12)),
    ("20000", dt.datetime(1954, 10, 3)),
    ("70000", dt.datetime(2091, 8, 25)),
    ("19999", None),
    ("70001", None),
    ("inf", None),
    ("2/30/2025", None),
    ("13/45/2024 10:00", None),
    ("2025-02-01 7:05", None),
    ("12/31/2024 23:59", dt.datetime(2024, 12, 31, 23, 59)),
    ("2024-02-29 10:11:12", dt.datetime(2024, 2, 29, 10, 11, 12)),
    ("  1/2/2025  ", dt.datetime(2025, 1, 2)),
    ("45689.54", dt.datetime(2025, 2, 1, 12, 57, 36)),
    ("N/A", None),
    ("", None),
    (None, None),
    ("soon", None),
    ("np.float64(45000.5)", None),
]


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_mixed_datetime(spark):
    got = one_column(spark, [d for d, _ in DATES], parse_mixed_datetime)
    assert got == [want for _, want in DATES]


def test_coerce_quantity(spark):
    values = ["2.9", "0", "-3", "abc", "1,000", "NaN", "", None, " 2 ", "2.0", "10", "inf", "+4"]
    assert one_column(spark, values, coerce_quantity) == [2, 1, 1, 1, 1, 1, 1, 1, 2, 2, 10, 1, 4]


def test_normalize_email_and_strip(spark):
    # Made-up addresses for the test.
    values = [" Ada@Example.org\t", " bo@x.org　", "NONE", "nan", "  ", None, "no-at-sign"]
    assert one_column(spark, values, normalize_email) == [
        "ada@example.org", "bo@x.org", None, None, None, None, "no-at-sign"]
    assert one_column(spark, ["\t a b \n"], strip) == ["a b"]


def test_totals_rule(spark):
    values = ["Totals", "TOTALS", "totals", " Totals", "Totals ", None, "123"]
    assert one_column(spark, values, is_totals_line) == [True, True, True, False, False, False, False]


def test_event_key(spark):
    df = spark.createDataFrame([("A", dt.datetime(2025, 1, 2, 3, 4)), ("A", None)], "n string, d timestamp_ntz")
    assert [r[0] for r in df.select(event_key(F.col("n"), F.col("d"))).collect()] == [
        "A | 2025-01-02", "A | Unknown Date"]


def test_multiselect_tokens(spark):
    got = one_column(spark, ["Analytics,", "a , b,a", "nan", None, ""], multiselect_tokens)
    assert got == [["Analytics", "Unknown"], ["a", "b", "a"], ["Unknown"], ["Unknown"], ["Unknown"]]


def test_canonical_category(spark):
    got = one_column(spark, [" Acme ", "acme", "N/A", "unknown", "", None, "-"], canonical_category)
    assert got == ["Acme", "acme", "Unknown", "Unknown", "Unknown", "Unknown", "-"]


ROLES = [
    ("Recent graduate", "Student"), ("Co-founder, Analyst", "Founder"), ("Lead Data_Engineer", "Data Engineer"),
    ("Biostatistician", "Data Science"), ("Data Analytics Manager", "Analyst"), ("Database Admin", "Data Science"),
    ("Head of AI", "Machine Learning"), ("IT support", "Software"), ("Research Fellow", "Early Career / Job Seeking"),
    ("PM intern", "Product"), ("Soil Scientist", "Research"), ("Recruiter", "Design"),
    ("Assistant Professor", "Education"), ("Tax Consultant", "Consultant"), ("Product Lead", "Leadership / Management"),
    ("Office Admin", "Operations / Administration"), ("Rail Engineer", "Engineering (Other)"), ("PM", "Other"),
    ("???", "Other"), ("n/a", "Unknown"), (None, "Unknown"), ("  UNKNOWN ", "Unknown"),
]


def test_role_rules(spark, data_root):
    rules = load_role_rules(spark.read.parquet(f"{data_root}/sf0.001/role_rules.parquet"))
    df = spark.createDataFrame([(t,) for t, _ in ROLES], "t string")
    staged = df.withColumn("n", normalized_title(F.col("t")))
    got = [r[0] for r in staged.select(role_category(F.col("t"), F.col("n"), rules)).collect()]
    assert got == [want for _, want in ROLES]
