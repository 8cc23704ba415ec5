"""Jobs on how the community developed: activation by month, and changed profile answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import history as ops
from turnout.operators.audience import ACTIVE_DAYS
from turnout.operators.prepare import volunteer_rows
from turnout.plans import sqltext
from turnout.plans.audience import SNAPSHOT_AS_OF
from turnout.plans.canonical import events, volunteers
from turnout.sources.tables import read_signups


def activation_history(spark: SparkSession, data_dir: str, until: str = SNAPSHOT_AS_OF, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Volunteers so far, active ones and the activation rate at each month end."""
    return ops.activation_history(volunteers(spark, data_dir), events(spark, data_dir), until, active_days)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that people changed when they signed up again."""
    return ops.profile_changes(volunteer_rows(read_signups(spark, data_dir)))


ACTIVATION_HISTORY_SQL = sqltext.with_canonical(f""",
months AS (
  SELECT last_day(CAST(unnest(generate_series(
    date_trunc('month', (SELECT min(registration_date) FROM V)), TIMESTAMP '{SNAPSHOT_AS_OF}', INTERVAL 1 MONTH)) AS DATE)) AS month_end
),
so_far AS (
  SELECT month_end, volunteer_email FROM months JOIN V ON CAST(registration_date AS DATE) <= month_end
),
active AS (
  SELECT month_end, count(DISTINCT volunteer_email) AS n
  FROM so_far JOIN E ON participant_email = volunteer_email
    AND CAST(event_date AS DATE) BETWEEN month_end - {ACTIVE_DAYS} AND month_end
  GROUP BY month_end
)
SELECT month_end, count(*) AS registered_volunteers, coalesce(any_value(n), 0) AS active_volunteers,
  coalesce(any_value(n), 0) / count(*) AS activation_rate
FROM so_far LEFT JOIN active USING (month_end) GROUP BY month_end""")

PROFILE_CHANGES_SQL = sqltext.with_canonical("," + """
compared AS (
  SELECT row_id, field, volunteer_email, registration_date AS changed_at, value AS new_value,
    row_number() OVER w AS n, lag(value) OVER w AS old_value
  FROM (SELECT row_id, volunteer_email, registration_date, unnest([{}]) AS field, unnest([{}]) AS value
        FROM v_rows WHERE volunteer_email IS NOT NULL)
  WINDOW w AS (PARTITION BY volunteer_email, field ORDER BY registration_date ASC NULLS LAST, row_id)
)
SELECT row_id, field, volunteer_email, changed_at, old_value, new_value FROM compared
WHERE n > 1 AND old_value IS DISTINCT FROM new_value""".format(", ".join(f"'{f}'" for f in ops.FOLLOWED), ", ".join(ops.FOLLOWED)))
