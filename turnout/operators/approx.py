"""Sketch-based estimates for cheap refreshes at scale.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), whose buffer is a
fixed register array per group however many rows arrive. Quantiles use
Spark's Greenwald-Khanna summary (`percentile_approx`), which returns actual
input values. Top employers use mergeable Misra-Gries summaries whose size is
fixed by a counter budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.text import canonical_category

# Relative standard deviation of the HLL++ estimates. At 0.005 the register
# array of each group is 64 KiB and the 3% error budget is six standard deviations.
RSD = 0.005
# Rank accuracy of percentile_approx: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_unique_attendees(events: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct non-null buyer emails."""
    return events.agg(
        F.approx_count_distinct("participant_email", rsd).cast("double").alias(
            "unique_event_attendees_est"
        )
    )


def approx_total_unique_emails(
    volunteers: DataFrame, events: DataFrame, rsd: float = RSD
) -> DataFrame:
    """Estimated distinct emails over volunteers and buyers together."""
    emails = volunteers.select(F.col("volunteer_email").alias("email")).unionByName(
        events.select(F.col("participant_email").alias("email"))
    )
    return emails.agg(
        F.approx_count_distinct("email", rsd).cast("double").alias("total_unique_emails_est")
    )


def approx_monthly_unique_attendees(events: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct buyers per event month."""
    return (
        events.where(F.col("event_month").isNotNull() & F.col("participant_email").isNotNull())
        .groupBy("event_month")
        .agg(
            F.approx_count_distinct("participant_email", rsd).cast("double").alias(
                "unique_attendees_est"
            )
        )
    )


def approx_event_size_quantiles(
    participants: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of tickets per dated event; null without events."""
    q = F.percentile_approx(F.col("participants"), list(QUANTILES), accuracy)
    return participants.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


# Counters kept per Misra-Gries summary. Each estimate undercounts by at
# most n / (MG_COUNTERS + 1), whatever the number of distinct categories.
MG_COUNTERS = 1000


def approx_top_employers(
    volunteers: DataFrame, k: int = 10, counters: int = MG_COUNTERS
) -> DataFrame:
    """Estimated k most common employers (placeholders as `Unknown`) in bounded memory.

    Each task folds its rows into a Misra-Gries summary of at most `counters`
    entries; the summaries are merged by summing per category, which keeps
    the same error bound (mergeable summaries). Memory per task is fixed by
    `counters`, not by the number of distinct employers.
    """
    def misra_gries(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for pdf in batches:
            merged = summary.add(pdf["category"].value_counts(dropna=False), fill_value=0)
            if len(merged) > counters:
                cut = merged.nlargest(counters + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary = merged.astype("int64")
        yield pd.DataFrame({"category": summary.index.astype(object), "count_est": summary.values})

    cats = volunteers.select(canonical_category(F.col("employer")).alias("category"))
    summaries = cats.mapInPandas(misra_gries, schema="category string, count_est bigint")
    merged = summaries.groupBy("category").agg(F.sum("count_est").cast("bigint").alias("count_est"))
    return merged.orderBy(F.col("count_est").desc(), F.col("category").asc()).limit(k)


# Base-2 logarithm of the entries that a theta sketch keeps. Its standard error is
# 1 / sqrt(2^15), about 0.6%, and it takes at most 256 KiB.
THETA_LG_ENTRIES = 15


def monthly_reach(volunteers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per event month with two sketches of its buyers: all (`audience`) and those who are `registered`.

    The sketches of any months combine into one of the whole period, so these
    rows are all that later estimates need.
    """
    seen = events.where(F.col("event_month").isNotNull() & F.col("participant_email").isNotNull()).select(
        "event_month", F.col("participant_email").alias("email")).distinct()
    known = volunteers.select(F.col("volunteer_email").alias("email"), F.lit(True).alias("known"))
    own = F.when(F.col("known"), F.col("email"))
    return seen.join(known, "email", "left").groupBy("event_month").agg(
        F.theta_sketch_agg("email", THETA_LG_ENTRIES).alias("audience"),
        F.theta_sketch_agg(own, THETA_LG_ENTRIES).alias("registered"))


def rolling_reach(monthly: DataFrame, months: int = 12) -> DataFrame:
    """For each month of `monthly_reach`, estimates over the `months` that end with it and those before them.

    audience_est, previous_audience_est, returning_est (buyers in both periods)
    and registered_est. Months without events are empty. The windows here see one
    row per month.
    """
    number = F.year("event_month") * 12 + F.month("event_month")

    def period(sketch: str, first: int, last: int) -> Column:
        return F.theta_union_agg(sketch, THETA_LG_ENTRIES).over(Window.orderBy("number").rangeBetween(first, last))

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    periods = monthly.withColumn("number", number).select(
        "event_month", period("audience", 1 - months, 0).alias("now"), period("audience", 1 - 2 * months, -months).alias("before"),
        period("registered", 1 - months, 0).alias("registered"))
    return periods.select(
        "event_month", size(F.col("now")).alias("audience_est"), size(F.col("before")).alias("previous_audience_est"),
        size(F.theta_intersection("now", "before")).alias("returning_est"), size(F.col("registered")).alias("registered_est"))
