"""Small hand-made exports used by several tests.

All names, emails, employers and events below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.sources.tables import ORDER_COLUMNS, SIGNUP_COLUMNS

# Sign-up rows: (row_id, submitted_at, primary_email, current_role, employer,
# domain_of_expertise, years_experience, nonprofit_interest).
SIGNUPS = [
    (1, "3/1/2025 10:00:00", "ada@example.org", "Founder", "Initech", "Web Design", "0-1 year", "Government"),
    (2, "1/5/2025 9:00:00", " Ada@Example.org ", "Data Scientist", "Acme", "Analytics, Database", "8+ years", "Education, Environment"),
    (3, "soon", "bo@example.org", "Teacher", "Initech", "Web Design", "5-8 years", "Government"),
    (4, "1/20/2025 14:30:00", "bo@example.org", "Co-founder, Analyst", "Acme ", "Analytics", "2-5 years", "Education"),
    (5, "45689.5", "cy@example.org", "Recruiter", "Na", "Database, Database", "10 years", ""),
    (6, "4/2/2025 8:00:00", "di@example.org", "N/A", "", "Analytics,", "", "Environment"),
    (7, "4/9/2025 8:00:00", "not-an-address", "IT support", "acme", "DevOps", "0-1 year", "Education"),
    (8, "soon", "ed@example.org", "PM", "Globex", "Analytics", "0-1 year", "Government"),
    (9, "4/10/2025 8:00:00", "NONE", "Student", "Globex", "DevOps", "0-1 year", "Education"),
]

# Order rows: (order_id, event_name, event_start, buyer_email, ticket_quantity).
ORDERS = [
    ("1", "Winter Meetup", "2025-01-15 00:00:00", "ada@example.org", "1"),
    ("2", "Winter Meetup", "2025-01-15 00:00:00", "bo@example.org", "2"),
    ("3", "Civic HACKATHON", "45689", "ADA@example.org", "2.9"),
    ("4", "Civic HACKATHON", "2025-02-01 00:00:00", "xi@example.org", "0"),
    ("5", "Civic HACKATHON", "2025-02-01 00:00:00", "", "4"),
    ("6", "Data Meetup", "2025-02-20 00:00:00", "xi@example.org", "abc"),
    ("7", "Data Meetup", "2025-02-20 00:00:00", "xi@example.org", "1"),
    ("8", "Spring Meetup", "2026-04-10 10:00:00", "cy@example.org", "-3"),
    ("9", "Spring Meetup", "2026-04-10 18:00:00", "cy@example.org", "1"),
    ("10", "Mini Hackathon", "TBD", "di@example.org", "5"),
    ("", "", "2025-02-25 00:00:00", "yu@example.org", ""),
    ("Totals", "", "", "", "20"),
]

FIXTURE_AS_OF = "2026-02-01"


def signups_frame(spark: SparkSession, rows=SIGNUPS) -> DataFrame:
    full = [
        (r[0], r[1], "Made Up Name", r[2], r[3], r[4], r[5], r[6], r[7], None, None, None, None)
        for r in rows
    ]
    schema = ", ".join(
        f"{c} {'bigint' if c == 'row_id' else 'timestamp_ntz' if c == 'loaded_at' else 'string'}"
        for c in SIGNUP_COLUMNS
    )
    return spark.createDataFrame(full, schema)


def orders_frame(spark: SparkSession, rows=ORDERS) -> DataFrame:
    full = [(r[0], r[1], r[2], r[3], None, r[4], "Attending", "General", None) for r in rows]
    schema = ", ".join(
        f"{c} {'timestamp_ntz' if c == 'loaded_at' else 'string'}" for c in ORDER_COLUMNS
    )
    return spark.createDataFrame(full, schema)
