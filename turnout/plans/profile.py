"""Jobs describing who the volunteers are: roles, skills, employers, experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.functions.profile import load_role_rules
from turnout.operators import profile as ops
from turnout.operators.prepare import VOLUNTEER_COLUMNS
from turnout.plans import sqltext
from turnout.plans.audience import ACTIVE_VOLUNTEERS_QUERY, SNAPSHOT_AS_OF, active_volunteers
from turnout.plans.canonical import events, volunteers
from turnout.sources.tables import ROLE_RULES, read_table


def role_rules(spark: SparkSession, data_dir: str):
    """The ordered role rules of a data folder, fetched with a size limit."""
    return load_role_rules(read_table(spark, data_dir, ROLE_RULES))


def classify_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each volunteer's job title mapped to a standard role label."""
    return ops.classify_role(volunteers(spark, data_dir, "current_role"), role_rules(spark, data_dir))


def skill_supply_by_cause(spark: SparkSession, data_dir: str, as_of: str | None = SNAPSHOT_AS_OF) -> DataFrame:
    """Volunteers and active volunteers per cause, skill area and role, to match supply with need."""
    v = volunteers(spark, data_dir, "domain", "nonprofit_interest", "current_role")
    return ops.skill_supply_by_cause(v, active_volunteers(spark, data_dir, as_of), role_rules(spark, data_dir))


def top_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common standardised roles."""
    roles = ops.classify_role(volunteers(spark, data_dir, "current_role"), role_rules(spark, data_dir))
    counts = ops.category_counts(roles, roles["role_category"])
    return ops.top_k(counts, ops.TOP_ROLES)


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve most mentioned skill areas."""
    return ops.multiselect_counts(volunteers(spark, data_dir, "domain"), "domain", ops.TOP_DOMAINS)


def top_nonprofit_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most mentioned cause areas."""
    return ops.multiselect_counts(volunteers(spark, data_dir, "nonprofit_interest"), "nonprofit_interest", ops.TOP_INTERESTS)


def top_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most mentioned tools (skill areas when no tools question exists)."""
    return ops.multiselect_counts(volunteers(spark, data_dir, "tools"), "tools", ops.TOP_TOOLS)


def multiselect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of every skill-area token, without a limit."""
    return ops.multiselect_counts(volunteers(spark, data_dir, "domain"), "domain")


def explode_multiselect(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed skill area per volunteer, with its position."""
    return ops.explode_multiselect(volunteers(spark, data_dir, "domain"), "domain")


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common employers, placeholders grouped as Unknown."""
    return ops.single_value_counts(volunteers(spark, data_dir, "employer"), "employer", ops.TOP_EMPLOYERS)


def industry_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers per industry (the employer answer when no industry question exists)."""
    return ops.single_value_counts(volunteers(spark, data_dir, "industry"), "industry")


def single_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers per raw job-title answer, placeholders grouped as Unknown."""
    return ops.single_value_counts(volunteers(spark, data_dir, "current_role"), "current_role")


def board_interest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers per answer to the associate board question."""
    return ops.single_value_counts(volunteers(spark, data_dir, "associate_board_interest"), "associate_board_interest")


def experience_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers per experience band in band order, off-list answers last."""
    return ops.experience_distribution(volunteers(spark, data_dir, "years_experience"))


def role_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volunteers per (standardised role, experience band) pair."""
    v = volunteers(spark, data_dir, "current_role", "years_experience")
    classified = ops.classified_volunteers(v, role_rules(spark, data_dir))
    return ops.role_by_experience(classified)


def background_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five composition views as one long ranked table."""
    return ops.background_views(volunteers(spark, data_dir, *VOLUNTEER_COLUMNS), role_rules(spark, data_dir))


def data_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row missing-value fractions for roles, employers and buyer emails."""
    return ops.data_quality_metrics(volunteers(spark, data_dir, "current_role", "employer"), events(spark, data_dir))


_NORM = f"""regexp_replace(regexp_replace(lower(current_role), '[^a-z0-9/&+\\-]+', ' ', 'g'),
  '^ +| +$', '', 'g')"""

_ROLES = f""", n AS (SELECT volunteer_email, current_role, {_NORM} AS norm,
              {sqltext.placeholder('current_role')} AS ph FROM V),
hits AS (SELECT n.volunteer_email, min(r.rule_order) AS rule_order FROM n JOIN role_rules r
         ON (NOT r.is_pattern AND contains(n.norm, r.token)) OR (r.is_pattern AND regexp_matches(n.norm, r.token))
         WHERE NOT n.ph GROUP BY 1),
labels AS (SELECT DISTINCT rule_order, label FROM role_rules),
roles AS (SELECT n.volunteer_email, n.current_role,
   CASE WHEN n.ph THEN 'Unknown' ELSE coalesce(l.label, 'Other') END AS role_category
   FROM n LEFT JOIN hits h ON h.volunteer_email = n.volunteer_email
   LEFT JOIN labels l ON l.rule_order = h.rule_order)"""

CLASSIFY_ROLE_SQL = sqltext.with_canonical(_ROLES + "\nSELECT * FROM roles")

TOP_ROLES_SQL = sqltext.with_canonical(
    _ROLES
    + """
SELECT role_category AS category, CAST(count(*) AS BIGINT) AS count FROM roles
GROUP BY 1 ORDER BY count DESC, category LIMIT 10"""
)

_TOKENS_OF = """
SELECT CASE WHEN {t} IN ('', 'nan') THEN 'Unknown' ELSE {t} END AS category
FROM (SELECT unnest(string_split({col}, ',')) AS tok FROM V)"""


def _token_counts(col: str, limit: int | None) -> str:
    t = sqltext.strip("tok")
    tail = f" ORDER BY count DESC, category LIMIT {limit}" if limit else ""
    return sqltext.with_canonical(
        ", toks AS (" + _TOKENS_OF.format(t=t, col=col) + ")\n"
        "SELECT category, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY 1" + tail
    )


def _value_counts(col: str, limit: int | None) -> str:
    tail = f" ORDER BY count DESC, category LIMIT {limit}" if limit else ""
    return sqltext.with_canonical(
        f"SELECT {sqltext.category(col)} AS category, CAST(count(*) AS BIGINT) AS count FROM V GROUP BY 1" + tail
    )


TOP_DOMAINS_SQL = _token_counts("domain", 12)
TOP_NONPROFIT_INTERESTS_SQL = _token_counts("nonprofit_interest", 10)
TOP_TOOLS_SQL = _token_counts("tools", 10)
MULTISELECT_COUNTS_SQL = _token_counts("domain", None)
TOP_EMPLOYERS_SQL = _value_counts("employer", 10)
INDUSTRY_BREAKDOWN_SQL = _value_counts("industry", None)
SINGLE_VALUE_COUNTS_SQL = _value_counts("current_role", None)
BOARD_INTEREST_COUNTS_SQL = _value_counts("associate_board_interest", None)

_BANDS = "['0-1 year', '2-5 years', '5-8 years', '8+ years', 'Unknown']"

EXPERIENCE_DISTRIBUTION_SQL = sqltext.with_canonical(
    f""", b AS (SELECT CASE WHEN list_contains({_BANDS}, years_experience) THEN years_experience END AS category,
              count(*) AS n FROM V GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY coalesce(list_position({_BANDS}, category), 99)) AS INTEGER) AS position,
  category, CAST(n AS BIGINT) AS count FROM b"""
)

ROLE_BY_EXPERIENCE_SQL = sqltext.with_canonical(
    _ROLES
    + f"""
SELECT r.role_category,
  CASE WHEN list_contains({_BANDS}, V.years_experience) THEN V.years_experience END AS experience,
  CAST(count(*) AS BIGINT) AS volunteers
FROM roles r JOIN V ON V.volunteer_email = r.volunteer_email GROUP BY 1, 2"""
)

EXPLODE_MULTISELECT_SQL = sqltext.with_canonical(
    f"""
SELECT volunteer_email, CAST(pos AS INTEGER) AS position,
  CASE WHEN {sqltext.strip('tok')} IN ('', 'nan') THEN 'Unknown' ELSE {sqltext.strip('tok')} END AS token
FROM (SELECT volunteer_email, unnest(string_split(domain, ',')) AS tok,
             unnest(range(1, len(string_split(domain, ',')) + 1)) AS pos FROM V)"""
)

DATA_QUALITY_METRICS_SQL = sqltext.with_canonical(
    f"""
SELECT coalesce((SELECT avg(CASE WHEN {sqltext.placeholder('current_role')} THEN 1.0 ELSE 0.0 END) FROM V), 0.0)::DOUBLE
         AS missing_current_role_pct,
       coalesce((SELECT avg(CASE WHEN {sqltext.placeholder('employer')} THEN 1.0 ELSE 0.0 END) FROM V), 0.0)::DOUBLE
         AS missing_employer_pct,
       coalesce((SELECT avg(CASE WHEN participant_email IS NULL THEN 1.0 ELSE 0.0 END) FROM E), 0.0)::DOUBLE
         AS missing_participant_email_pct"""
)


def _token_list(x: str) -> str:
    token = sqltext.strip("t")
    return (f"list_distinct(list_transform(string_split(coalesce({x}, 'Unknown'), ','), "
            f"lambda t: CASE WHEN {token} IN ('', 'nan') THEN 'Unknown' ELSE {token} END))")


SKILL_SUPPLY_BY_CAUSE_SQL = sqltext.with_canonical(_ROLES + f""",
active AS ({ACTIVE_VOLUNTEERS_QUERY}),
causes AS (SELECT volunteer_email, unnest({_token_list("nonprofit_interest")}) AS cause FROM V),
skills AS (SELECT volunteer_email, unnest({_token_list("domain")}) AS skill FROM V)
SELECT cause, skill, role_category AS role, count(*) AS volunteers, count(active.volunteer_email) AS active_volunteers
FROM causes JOIN skills USING (volunteer_email) JOIN roles USING (volunteer_email)
LEFT JOIN active ON active.volunteer_email = causes.volunteer_email
GROUP BY ALL""")
