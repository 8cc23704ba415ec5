"""Profile answer rules: multi-select tokens, experience bands and job-title roles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import PLACEHOLDER_TOKENS, UNKNOWN, strip

# Experience answers in display order; anything else is an off-list answer.
EXPERIENCE_BANDS = ("0-1 year", "2-5 years", "5-8 years", "8+ years", UNKNOWN)

OTHER_ROLE = "Other"


def multiselect_tokens(c: Column) -> Column:
    """Split a comma list into stripped tokens; empty and `nan` tokens become `Unknown`.

    A trailing comma yields one extra `Unknown`; repeats are kept in place.
    """
    parts = F.split(F.coalesce(c, F.lit(UNKNOWN)), ",", -1)
    return F.transform(
        parts,
        lambda t: F.when(strip(t).isin("", "nan"), F.lit(UNKNOWN)).otherwise(strip(t)),
    )


def experience_band(c: Column) -> Column:
    """The answer when it is exactly one of the bands, else null."""
    return F.when(c.isin(*EXPERIENCE_BANDS), c)


def experience_position(band: Column) -> Column:
    """1-based band order, with the null (off-list) band last."""
    pos = F.array_position(F.array(*[F.lit(b) for b in EXPERIENCE_BANDS]), band)
    return F.when(band.isNull(), F.lit(len(EXPERIENCE_BANDS) + 1)).otherwise(pos).cast("int")


@dataclass(frozen=True)
class RoleRule:
    rule_order: int
    label: str
    token: str
    is_pattern: bool


def load_role_rules(rules: DataFrame) -> list[RoleRule]:
    """The rules, which people write by hand, as part of the query that applies them."""
    rows = rules.select("rule_order", "label", "token", "is_pattern").distinct().collect()
    return sorted(
        (RoleRule(int(r.rule_order), r.label, r.token, bool(r.is_pattern)) for r in rows),
        key=lambda r: (r.rule_order, r.token),
    )


def normalized_title(c: Column) -> Column:
    """Lower-case, keep only a-z, 0-9, `/`, `&`, `+`, `-`; other runs become one space."""
    return strip(F.regexp_replace(F.lower(c), r"[^a-z0-9/&+\-]+", " "))


def role_category(title: Column, normalized: Column, rules: Sequence[RoleRule]) -> Column:
    """Label of the first rule (by rule_order) with a token found in the normalised title.

    `title` is the raw answer, used for the placeholder test; `normalized` is
    `normalized_title(title)`, computed once in its own projection so the
    regex work is not repeated in every branch.
    """
    placeholder = F.lower(strip(F.coalesce(title, F.lit("")))).isin(*PLACEHOLDER_TOKENS)
    by_order: dict[int, list[RoleRule]] = {}
    for r in rules:
        by_order.setdefault(r.rule_order, []).append(r)
    chain = F.when(placeholder, F.lit(UNKNOWN))
    for order in sorted(by_order):
        group = by_order[order]
        cond = None
        for r in group:
            hit = normalized.rlike(r.token) if r.is_pattern else normalized.contains(r.token)
            cond = hit if cond is None else (cond | hit)
        chain = chain.when(cond, F.lit(group[0].label))
    return chain.otherwise(F.lit(OTHER_ROLE))
