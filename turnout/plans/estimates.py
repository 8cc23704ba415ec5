"""Jobs returning sketch-based estimates; their results carry stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import approx as ops
from turnout.operators.events import event_participants
from turnout.plans.canonical import events, volunteers
from turnout.streaming.sinks import new_run_dir


def approx_unique_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers (HyperLogLog)."""
    return ops.approx_unique_attendees(events(spark, data_dir))


def approx_total_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct emails across sign-ups and orders (HyperLogLog)."""
    return ops.approx_total_unique_emails(volunteers(spark, data_dir), events(spark, data_dir))


def approx_monthly_unique_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per event month (HyperLogLog per month)."""
    return ops.approx_monthly_unique_attendees(events(spark, data_dir))


def approx_top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten most common employers in bounded memory (Misra-Gries)."""
    return ops.approx_top_employers(volunteers(spark, data_dir, "employer"))


def approx_event_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tickets per dated event."""
    return ops.approx_event_size_quantiles(event_participants(events(spark, data_dir)))


def write_monthly_reach(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the monthly summaries that `ops.rolling_reach` reads, by default to a fresh folder under the shared checkpoint folder."""
    path = path or new_run_dir(spark, "monthly-reach")
    ops.monthly_reach(volunteers(spark, data_dir), events(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly reach and returning attendees month by month, from written monthly summaries."""
    return ops.rolling_reach(write_monthly_reach(spark, data_dir))
