"""Every job with reference SQL must equal DuckDB's answer over the same tables.

A job `<name>` in a plans module is paired with that module's `<NAME>_SQL`
constant. Runs on the smallest bundled tables and on the odd-row copy.
"""

import os

import pytest
from compare import assert_same

from turnout.plans import audience, canonical, columns, engagement, events, history, profile, quality, reports, trends

MODULES = (canonical, columns, audience, events, trends, profile, quality, reports, engagement, history)

PAIRS = [
    (name[: -len("_SQL")].lower(), module)
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,module", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, module):
    data_dir = os.path.join(data_root, folder)
    df = getattr(module, job)(spark, data_dir)
    assert_same(df, data_dir, getattr(module, f"{job.upper()}_SQL"))


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 45
    for job, module in PAIRS:
        assert callable(getattr(module, job))
