"""Every job with a SQL statement of its result, checked against that statement on clean and dirty data."""

import pytest

from table_checks import assert_same, data_dir, duck
from voxtally.plans import access, changes, community, documents, listing, polls, scoring, tallies, votelog


def _cases(module):
    out = []
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
            out.append((getattr(module, name[:-4].lower()), getattr(module, name)))
    return out


CASES = [c for m in (tallies, polls, access, scoring, listing, documents, votelog, changes, community) for c in _cases(m)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same(job(spark, d), duck(d), sql)
