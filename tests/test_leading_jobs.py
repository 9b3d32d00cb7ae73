"""Turning points, lead times and forecasts of leading indicators, on the tables and on series made up here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from macropanel.plans import cubes, leading, releases, series
from tests.conftest import assert_same_rows

CASES = [
    (leading.leading_turning_points, leading.LEADING_TURNING_POINTS_SQL),
    (leading.leading_indicator_lead_time, leading.LEADING_INDICATOR_LEAD_TIME_SQL),
    (leading.leading_forecast_backtest, leading.LEADING_FORECAST_BACKTEST_SQL),
    (cubes.short_term_reconcile, cubes.SHORT_TERM_RECONCILE_SQL),
    (series.series_meta_history, series.SERIES_META_HISTORY_SQL),
]
LINES = """dataset string, release string, file_name string, line_no long, subject string, location string,
           time string, frequency string, measure string, value double"""


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-6)


def month(k: int) -> str:
    return f"{2000 + k // 12}-{k % 12 + 1:02d}"


def land(spark, folder, rows) -> str:
    """Writes release lines ``(dataset, release, subject, location, month number, measure, value)``."""
    lines = [(d, r, "f", i, s, c, month(m), "M", x, float(v)) for i, (d, r, s, c, m, x, v) in enumerate(rows)]
    spark.createDataFrame(lines, LINES).write.parquet(str(folder / "release_rows.parquet"))
    return str(folder)


def test_turning_points_of_a_series_with_ties_and_gaps(spark, tmp_path):
    # Peaks at 6 and 12, with only equal lows between: the earlier stays.  Months 21 to 25 are missing.
    values = {k: float(min(abs(k - 6), abs(k - 12), 2) * -1) for k in range(18)} | {18: -9.0, 19: -4.0, 20: -3.5, 26: -3.0}
    values |= {27: 5.0, 28: 4.0}
    rows = [("leading", "2025-01", None, "AAA", k, None, v) for k, v in values.items()]
    got = leading.leading_turning_points(spark, land(spark, tmp_path, rows)).collect()
    found = [(r.time, r.kind, r.months_since) for r in sorted(got, key=lambda r: r.time)]
    assert found == [(month(6), "peak", None), (month(18), "trough", 12), (month(27), "peak", 9)]


def test_lead_time_of_a_shifted_series(spark, tmp_path):
    draw = np.random.default_rng(5).normal(size=70)
    rows = [("leading", "2025-01", "lead", "AAA", k, None, 1e6 + draw[k]) for k in range(60)]
    rows += [("short_term", "2025-01", "act", "AAA", k + 4, m, -3 * draw[k]) for k in range(60) for m in ("ST", None)]
    rows += [("short_term", "2025-01", "flat", "AAA", k, "ST", 7.1) for k in range(60)]
    rows += [("short_term", "2025-01", "act", "BBB", k, "ST", draw[k]) for k in range(60)]
    got = leading.leading_indicator_lead_time(spark, land(spark, tmp_path, rows)).collect()
    assert {(r.location, r.activity_subject, r.activity_measure, r.lead_months, r.n_pairs) for r in got} == {
        ("AAA", "act", m, 4, 60) for m in ("ST", None)
    }
    assert all(r.corr == pytest.approx(-1) for r in got)


def test_correlations_match_numpy():
    draw = np.random.default_rng(6)
    x, y = draw.normal(size=(50, 4)), draw.normal(size=(50, 3))
    x[draw.random(x.shape) < 0.2], y[draw.random(y.shape) < 0.2], x[:, 3] = np.nan, np.nan, 0.1
    corr, n = leading.pair_correlations(x, y, 10)
    for i in range(4):
        for j in range(3):
            common = ~np.isnan(x[:, i] + y[:, j])
            assert n[i, j] == common.sum()
            if i < 3:
                assert corr[i, j] == pytest.approx(np.corrcoef(x[common, i], y[common, j])[0, 1])
    assert np.isnan(corr[3]).all()


def test_later_releases_never_change_a_forecast(spark, tmp_path):
    draw = np.random.default_rng(7).normal(size=(3, 40)).cumsum(axis=1)
    rows = [
        ("leading", f"2025-0{r + 1}", "a", "AAA", k, m, draw[r, k])
        for r in range(3)
        for k in range(20 + r)
        for m in (None, "x")
        if r == 0 or k % 3 == r
    ]
    early = [r for r in rows if r[1] < "2025-03"]
    (tmp_path / "all").mkdir(), (tmp_path / "early").mkdir()
    full, part = (
        {r.as_of: r for r in leading.leading_forecast_backtest(spark, land(spark, tmp_path / name, lines)).collect()}
        for name, lines in (("all", rows), ("early", early))
    )
    assert set(part) <= set(full)
    assert all((full[r].last_value, full[r].forecast) == (part[r].last_value, part[r].forecast) for r in part)
    known = pd.Series(draw[0, :20])
    slope, intercept = np.polyfit(known[:-1], known[1:], 1)
    assert full["2025-01"].forecast == pytest.approx(intercept + slope * known.iloc[-1])


def test_reconcile_keeps_keys_of_either_side_once(spark, tmp_path):
    rows = [("short_term", "2025-01", s, c, 2, m, v) for s, c, m, v in [("a", "AAA", None, 1.0), (None, None, "ST", 2.0), ("r", "AAA", "ST", 3.0)]]
    data_dir = land(spark, tmp_path, rows)
    at = dt.datetime(2000, 3, 1)
    cells = [("short_term", c, s, m, "M", at, v) for s, c, m, v in [("a", "AAA", None, 2.0), ("a", "AAA", None, 4.0), (None, None, "ST", 2.5), ("c", "AAA", "ST", 9.0), ("n", "AAA", "ST", None)]]
    schema = "cube string, country string, subject string, measure string, frequency string, period_date timestamp_ntz, value double"
    spark.createDataFrame(cells, schema).write.parquet(f"{data_dir}/cube_cells.parquet")
    got = {(r.subject, r.release_value, r.cube_value, r.difference) for r in cubes.short_term_reconcile(spark, data_dir).collect()}
    assert got == {("a", 1.0, 3.0, 2.0), (None, 2.0, 2.5, 0.5), ("r", 3.0, None, None), ("c", None, 9.0, None)}


def test_attributes_that_return_start_a_new_version(spark, tmp_path):
    titles = ["x", "x", None, None, "x", "y", "y", "y", "x"]
    first = dt.datetime(2025, 1, 1)
    # Two fetches a day; the table holds them in reverse, as if landed late.
    rows = [
        (k, "series", " s" if k < 0 else "s", first + dt.timedelta(hours=12 * k), 200, '{"seriess": [{"id": "s"%s}]}' % (f', "title": "{t}"' if t else ""))
        for k, t in enumerate(titles)
    ][::-1]
    schema = "response_id long, endpoint string, series_id string, requested_at timestamp_ntz, status int, body string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "api_responses.parquet"))
    spark.createDataFrame([("s ",)], "series_id string").write.parquet(str(tmp_path / "series_master.parquet"))
    got = sorted(series.series_meta_history(spark, str(tmp_path)).collect(), key=lambda r: r.version)
    assert [(r.version, r.title, r.n_records) for r in got] == [(1, "x", 2), (2, None, 2), (3, "x", 1), (4, "y", 3), (5, "x", 1)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]
    assert got[1].valid_from == first + dt.timedelta(days=1)


def test_each_release_file_is_read_by_its_own_header(spark, tmp_path):
    # Made-up release files: other orders, a further column, quoted line breaks and empty texts.
    head = "SUBJECT,Subject,LOCATION,Country,TIME,Frequency,Measure,Unit,Value,line_no"
    text = "S1,\" a, \"\"b\"\"\n c \",NA,Land,2020-01,M,\"\",Index,1.5,2"
    (tmp_path / "2025-01").mkdir()
    (tmp_path / "2025-01" / "a.csv").write_text(f"{head}\n{text}\n", encoding="utf-8")
    back = ",".join(["Flag", *head.split(",")[::-1]])
    (tmp_path / "b.csv").write_text(f'{back}\nf,3,NaN,Index,,M,2020-02,Land,NA," é ",S2\n', encoding="utf-8")
    got = sorted(releases.read_release_files(spark, str(tmp_path)).collect(), key=lambda r: r.line_no)
    assert [tuple(r)[1:] for r in got] == [
        (2, "S1", ' a, "b"\n c ', "NA", "Land", "2020-01", "M", None, "Index", 1.5),
        (3, "S2", " é ", "NA", "Land", "2020-02", "M", None, "Index", None),
    ]
    assert got[0].file_name.endswith("2025-01/a.csv")


def test_release_file_without_a_column_is_named(spark, tmp_path):
    (tmp_path / "short.csv").write_text("SUBJECT,Subject\na,b\n")
    with pytest.raises(Exception, match="short.csv.*LOCATION|short.csv.*line_no"):
        releases.read_release_files(spark, str(tmp_path)).collect()
