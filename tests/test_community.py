"""Approximate dashboards against exact answers computed by SQL."""

import math

import pytest

from table_checks import data_dir, duck
from voxtally.plans import community


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_voter_estimates_within_bounds(spark, dataset):
    d = data_dir(dataset)
    exact = dict(duck(d).execute(community.EXACT_DISTINCT_VOTERS_SQL).fetchall())
    got = {r.group_id: r.voters_estimate for r in community.approx_distinct_voters(spark, d).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.08 * n, (g, got[g], n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_delay_quantiles_rank_error(spark, dataset):
    d = data_dir(dataset)
    rows = duck(d).execute(community.ACTION_DELAYS_SQL).fetchall()
    by_client = {}
    for client, delay in rows:
        by_client.setdefault(client, []).append(float(delay))
    got = {r.client: r for r in community.action_delay_quantiles(spark, d).collect()}
    assert set(got) == set(by_client)
    for client, delays in by_client.items():
        delays.sort()
        n = len(delays)
        r = got[client]
        assert r.actions == n
        assert r.max_delay == pytest.approx(delays[-1])
        for q, value in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            lo = sum(1 for x in delays if x < value)
            hi = sum(1 for x in delays if x <= value)
            target = q * n
            assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1, (client, q, value)
