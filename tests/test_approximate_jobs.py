"""Approximate jobs against exact answers within their stated error."""

import math

import numpy as np
import pytest

from macropanel.plans import indicators as ind
from macropanel.plans import releases as rel
from tests.conftest import duck_for

EXACT_KEYS_SQL = """
SELECT dataset, release, count(DISTINCT (subject, location, frequency, measure, "time")) AS n
FROM release_rows GROUP BY dataset, release"""


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_distinct_keys_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.dataset, r.release): r.approx_keys for r in rel.approx_distinct_keys(spark, data_dir).collect()}
    exact = {(d, r): n for d, r, n in duck_for(data_dir).execute(EXACT_KEYS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approx_quantiles_within_rank_tolerance(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cur = rel.release_current_values(spark, data_dir).toPandas()
    got = ind.approx_country_quantiles(spark, data_dir).toPandas()
    keys = ["dataset", "subject", "frequency", "measure", "time"]
    groups = {tuple(None if v != v else v for v in k): g["value"].to_numpy() for k, g in cur.groupby(keys, dropna=False)}
    assert len(got) == len(groups)
    for rec in got.itertuples(index=False):
        vals = np.sort(groups[tuple(None if v != v else v for v in (rec.dataset, rec.subject, rec.frequency, rec.measure, rec.time))])
        n = len(vals)
        assert rec.n_countries == n
        for q, v in [(0.5, rec.p50), (0.9, rec.p90)]:
            exact_rank = int(np.searchsorted(vals, vals[max(0, math.ceil(q * n) - 1)], side="left")) + 1
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= 0.01 * n + 1
