"""Every job with reference SQL returns the same multiset of rows and the same columns."""

import pytest

from radarwatch.plans import jobs
from radarwatch.plans.reference_sql import reference_queries
from tests.compare import diff, duck, rows_of

REFERENCE = reference_queries()
# The rerun-after-stop scenario needs a stopped run set up first; it is checked elsewhere.
NAMES = sorted(n for n in REFERENCE if n != "refresh_restart_after_stop")


def job_for(name: str):
    return getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    expected = con.execute(REFERENCE[name]).fetchall()
    columns = [c[0].lower() for c in con.description]
    df = job_for(name)(spark, root)
    got = df.collect()
    assert [c.lower() for c in df.columns] == columns
    extra, missing = diff(got, expected)
    assert rows_of(got) == rows_of(expected), (extra, missing)
