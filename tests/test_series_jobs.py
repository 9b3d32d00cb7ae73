"""Series API jobs against their reference SQL."""

import pytest

from macropanel.plans import series as ser
from tests.conftest import assert_same_rows

CASES = [
    (ser.series_observations_refresh, ser.SERIES_OBSERVATIONS_REFRESH_SQL),
    (ser.series_load_report, ser.SERIES_LOAD_REPORT_SQL),
    (ser.series_meta_refresh, ser.SERIES_META_REFRESH_SQL),
    (ser.series_panel_long, ser.SERIES_PANEL_LONG_SQL),
    (ser.series_revision_report, ser.SERIES_REVISION_REPORT_SQL),
    (ser.series_coverage_stats, ser.SERIES_COVERAGE_STATS_SQL),
    (ser.series_monthly_average, ser.SERIES_MONTHLY_AVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_meta_refresh_is_idempotent(spark, sf_small):
    first = sorted(map(tuple, ser.series_meta_refresh(spark, sf_small).collect()))
    second = sorted(map(tuple, ser.series_meta_refresh(spark, sf_small).collect()))
    assert first == second


def test_series_panel_has_one_column_per_indicator(spark, sf_small):
    wide = ser.series_panel(spark, sf_small)
    long = ser.series_panel_long(spark, sf_small)
    names = {r[0] for r in long.select("indicator_name").distinct().collect()}
    assert set(wide.columns[6:]) == names


def test_previous_fetches_cross_days_and_ties(spark):
    import datetime as dt

    # Made-up fetch log: several fetches a day, empty days, and a tie on time.
    t = dt.datetime
    rows = [
        ("A", t(2025, 1, 1, 9), 5),
        ("A", t(2025, 1, 1, 9), 3),
        ("A", t(2025, 1, 1, 18), 9),
        ("A", t(2025, 1, 4, 7), 2),
        ("A", t(2025, 1, 4, 8), 7),
        ("B", t(2025, 1, 2, 0), 1),
        ("B", t(2025, 2, 2, 0), 4),
    ]
    df = spark.createDataFrame(rows, "series_id string, requested_at timestamp_ntz, response_id bigint")
    got = sorted(tuple(r) for r in ser.previous_fetches(df).collect())
    expected = []
    for s in ["A", "B"]:
        ordered = sorted((r for r in rows if r[0] == s), key=lambda r: (r[1], r[2]))
        expected += [(b[2], a[2]) for a, b in zip(ordered, ordered[1:])]
    assert got == sorted(expected)
