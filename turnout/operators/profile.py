"""Audience composition: role classification, category counts and top-k views.

Counts are grouped aggregates (combined map-side). Top-k results use
`orderBy(...).limit(k)`, which Spark runs as a distributed top-k where each
task keeps only k rows, so no single task ever sees every category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.profile import (
    EXPERIENCE_BANDS,
    RoleRule,
    experience_band,
    experience_position,
    multiselect_tokens,
    normalized_title,
    role_category,
)
from turnout.functions.text import canonical_category, is_placeholder
from turnout.operators.frames import ratio, side_by_side

TOP_DOMAINS = 12
TOP_INTERESTS = 10
TOP_EMPLOYERS = 10
TOP_ROLES = 10
TOP_TOOLS = 10


def classify_role(volunteers: DataFrame, rules: Sequence[RoleRule]) -> DataFrame:
    """Each volunteer's job title mapped to one standard role label."""
    staged = volunteers.select(
        "volunteer_email", "current_role", normalized_title(F.col("current_role")).alias("_norm")
    )
    return staged.select(
        "volunteer_email",
        "current_role",
        role_category(F.col("current_role"), F.col("_norm"), rules).alias("role_category"),
    )


def category_counts(values: DataFrame, category: Column) -> DataFrame:
    """(category, count) over one value per row."""
    return values.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int | None) -> DataFrame:
    """Largest counts first, ties by category ascending; all rows when k is None."""
    ordered = counts.orderBy(F.col("count").desc(), F.col("category").asc_nulls_last())
    return ordered if k is None else ordered.limit(k)


def single_value_counts(volunteers: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Volunteers per stripped answer, placeholders as `Unknown`, case kept."""
    counts = category_counts(volunteers, canonical_category(F.col(column)))
    return counts if k is None else top_k(counts, k)


def explode_multiselect(volunteers: DataFrame, column: str = "domain") -> DataFrame:
    """One row per listed token per volunteer, with its 1-based position."""
    return volunteers.select(
        "volunteer_email", F.posexplode(multiselect_tokens(F.col(column))).alias("_pos", "token")
    ).select("volunteer_email", (F.col("_pos") + 1).cast("int").alias("position"), "token")


def multiselect_counts(volunteers: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Mentions per token of a comma-list answer (each listed token counts)."""
    tokens = volunteers.select(F.explode(multiselect_tokens(F.col(column))).alias("category"))
    counts = tokens.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    return counts if k is None else top_k(counts, k)


def experience_distribution(volunteers: DataFrame) -> DataFrame:
    """Volunteers per experience band in band order; off-list answers form a final null band.

    At most six rows exist after the aggregate, so the ordering window is tiny.
    """
    band = experience_band(F.col("years_experience"))
    counts = volunteers.groupBy(band.alias("category")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(experience_position(F.col("category")))
    return counts.select(
        F.row_number().over(order).cast("int").alias("position"), "category", "count"
    )


def role_by_experience(classified: DataFrame) -> DataFrame:
    """Volunteers per (role_category, experience band) pair present.

    Takes `classified_volunteers` output, so no join is needed.
    """
    return classified.groupBy(
        "role_category", experience_band(F.col("years_experience")).alias("experience")
    ).agg(F.count(F.lit(1)).alias("volunteers"))


def classified_volunteers(volunteers: DataFrame, rules: Sequence[RoleRule]) -> DataFrame:
    """Volunteers with their role_category added in the same narrow projection."""
    staged = volunteers.withColumn("_norm", normalized_title(F.col("current_role")))
    return staged.withColumn(
        "role_category", role_category(F.col("current_role"), F.col("_norm"), rules)
    ).drop("_norm")


# (view name, number of rows kept) for the five background views, in display order.
BACKGROUND_VIEWS = (
    ("domain", TOP_DOMAINS),
    ("years", len(EXPERIENCE_BANDS) + 1),
    ("employer", TOP_EMPLOYERS),
    ("current_role", TOP_ROLES),
    ("nonprofit_interest", TOP_INTERESTS),
)


def background_views(volunteers: DataFrame, rules: Sequence[RoleRule]) -> DataFrame:
    """The five composition views as one long table (view, position, category, count).

    One pass: each volunteer emits (view, category) items, one aggregate
    counts them all, and a per-view `row_number() <= k` keeps the top rows.
    Spark plans that filter as a group limit applied before the window's
    shuffle, so the employer view with many categories stays distributed.
    """
    v = classified_volunteers(volunteers, rules)
    item = F.struct
    items = F.concat(
        F.transform(multiselect_tokens(F.col("domain")), lambda t: item(F.lit("domain").alias("view"), t.alias("category"))),
        F.array(item(F.lit("years").alias("view"), experience_band(F.col("years_experience")).alias("category"))),
        F.array(item(F.lit("employer").alias("view"), canonical_category(F.col("employer")).alias("category"))),
        F.array(item(F.lit("current_role").alias("view"), F.col("role_category").alias("category"))),
        F.transform(multiselect_tokens(F.col("nonprofit_interest")), lambda t: item(F.lit("nonprofit_interest").alias("view"), t.alias("category"))),
    )
    counts = (
        v.select(F.explode(items).alias("_i"))
        .select("_i.view", "_i.category")
        .groupBy("view", "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    band_pos = experience_position(F.col("category"))
    sort_key = F.when(F.col("view") == "years", band_pos.cast("bigint")).otherwise(-F.col("count"))
    w = Window.partitionBy("view").orderBy(sort_key, F.col("category").asc_nulls_last())
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    limit = F.lit(None).cast("int")
    for name, k in BACKGROUND_VIEWS:
        limit = F.when(F.col("view") == name, F.lit(k)).otherwise(limit)
    max_k = max(k for _, k in BACKGROUND_VIEWS)
    return ranked.where(F.col("position") <= max_k).where(F.col("position") <= limit).select(
        "view", "position", "category", "count"
    )


def data_quality_metrics(volunteers: DataFrame, events: DataFrame) -> DataFrame:
    """Fractions of volunteers missing a role or employer and of orders missing an email."""
    v = volunteers.agg(
        ratio(F.sum(is_placeholder(F.col("current_role")).cast("int")), F.count(F.lit(1))).alias(
            "missing_current_role_pct"
        ),
        ratio(F.sum(is_placeholder(F.col("employer")).cast("int")), F.count(F.lit(1))).alias(
            "missing_employer_pct"
        ),
    )
    e = events.agg(
        ratio(
            F.sum(F.col("participant_email").isNull().cast("int")), F.count(F.lit(1))
        ).alias("missing_participant_email_pct")
    )
    return side_by_side(v, e)


def skill_supply_by_cause(volunteers: DataFrame, active: DataFrame, rules: Sequence[RoleRule]) -> DataFrame:
    """Volunteers, and active ones, per cause, skill area and role.

    Each person counts once for each pair of a cause and a skill that they list,
    however often an answer repeats them. `active` has the active volunteers'
    emails. The pairs are made within a person's own row, and counted before they
    are shuffled.
    """
    answers = classified_volunteers(volunteers, rules).select(
        "volunteer_email", F.col("role_category").alias("role"),
        F.array_distinct(multiselect_tokens(F.col("nonprofit_interest"))).alias("causes"),
        F.array_distinct(multiselect_tokens(F.col("domain"))).alias("skills"),
    )
    flagged = answers.join(active.select("volunteer_email", F.lit(1).alias("active")), "volunteer_email", "left")
    pairs = flagged.select("role", "active", "skills", F.explode("causes").alias("cause")).select(
        "cause", F.explode("skills").alias("skill"), "role", "active")
    return pairs.groupBy("cause", "skill", "role").agg(
        F.count(F.lit(1)).alias("volunteers"), F.count("active").alias("active_volunteers"))
