"""What leading indicators are published for: turning points, lead times and forecasts.

All jobs work on monthly values, one per series and month, so a series or a
country is bounded by the calendar and the list of indicators, however many
lines landed for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.functions.numbers import usable
from macropanel.functions.periods import MONTH_LABEL_RE, month_index, period_start
from macropanel.plans.releases import current_values_cte, key_lines, per_release_means
from macropanel.plans.timeseries import month_label_of, monthly_current
from macropanel.sources.tables import read_table

# Months on each side that a peak or trough must stand out from.
NEIGHBOUR_MONTHS = 5


def monthly_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subject, location, midx, value``: current monthly leading values, averaged over measures."""
    current = monthly_current(spark, data_dir, "leading")
    return current.groupBy("subject", "location", "midx").agg(F.avg("value").alias("value"))


def leading_turning_points(spark: SparkSession, data_dir: str, reach: int = NEIGHBOUR_MONTHS) -> DataFrame:
    """Peaks and troughs of every monthly leading indicator.

    A peak lies above, a trough below, all values at most ``reach`` months away,
    of which there must be one on each side.  Of several peaks without a trough
    between them the highest stays, of such troughs the lowest, and the
    earliest of equal ones; so the two alternate.
    """
    series = Window.partitionBy("subject", "location").orderBy("midx")
    sides = series.rangeBetween(-reach, -1), series.rangeBetween(1, reach)
    value = F.col("value")
    # A side without values compares as null, which makes no turning point.
    above, below = ([value > F.max("value").over(s) for s in sides], [value < F.min("value").over(s) for s in sides])
    kind = F.when(above[0] & above[1], "peak").when(below[0] & below[1], "trough")
    found = monthly_leading(spark, data_dir).withColumn("kind", kind).where("kind IS NOT NULL")
    changes = (F.col("kind") != F.lag("kind").over(series)).cast("int")
    found = found.withColumn("changed", changes).withColumn("run", F.coalesce(F.sum("changed").over(series), F.lit(0)))
    height = F.when(F.col("kind") == "peak", value).otherwise(-value)
    best = F.max_by(F.struct("midx", "value"), F.struct(height, -F.col("midx"))).alias("best")
    kept = found.groupBy("subject", "location", "run", "kind").agg(best).select("subject", "location", "kind", "best.*")
    return kept.select(
        "subject",
        "location",
        month_label_of("midx").alias("time"),
        "kind",
        "value",
        (F.col("midx") - F.lag("midx").over(series)).cast("bigint").alias("months_since"),
    )


# ---------------------------------------------------------------------------
# Lead times


def pair_correlations(x: np.ndarray, y: np.ndarray, min_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation, and number of common rows, of each column of ``x`` with each of ``y``.

    Missing values are NaN, and so are the correlations of pairs with fewer than
    ``min_pairs`` common rows or with a constant side.
    """
    in_x, in_y = (~np.isnan(m) for m in (x, y))
    x0, y0 = np.where(in_x, x, 0), np.where(in_y, y, 0)
    n = in_x.T.astype(float) @ in_y
    squares_x, squares_y = (x0**2).T @ in_y, in_x.T @ y0**2
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_x, sum_y = x0.T @ in_y, in_x.T @ y0
        spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        corr = (x0.T @ y0 - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
    # Where next to nothing is left of the squares, rounding decides: look at the values themselves.
    for i, j in np.argwhere((n >= min_pairs) & ((spread_x <= 1e-9 * squares_x) | (spread_y <= 1e-9 * squares_y))):
        common = in_x[:, i] & in_y[:, j]
        a, b = x[common, i], y[common, j]
        corr[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) and np.ptp(b) else np.nan
    return np.where(n >= min_pairs, corr, np.nan), n.astype(int)


def lead_times(values: pd.DataFrame, max_lag: int, min_pairs: int) -> pd.DataFrame:
    """The strongest lag between every leading and every activity series of one country."""
    months = values["midx"] - values["midx"].min()
    names, grids = [], []
    for dataset in ("leading", "short_term"):
        own = values[values["dataset"] == dataset]
        column = own.groupby(["subject", "measure"], dropna=False, sort=False).ngroup()
        names.append(own[["subject", "measure"]].drop_duplicates())
        grid = np.full((months.max() + 1, len(names[-1])), np.nan)
        grid[months[own.index], column] = own["value"]
        # Without its mean, a series at a high level loses no precision.
        grids.append(grid - np.nansum(grid, axis=0) / np.maximum((~np.isnan(grid)).sum(axis=0), 1))
    (leading, activity), (x, y) = names, grids
    lags = range(min(max_lag, len(x) - 1) + 1)
    corr, n = (np.stack(m) for m in zip(*[pair_correlations(x[: len(x) - lag], y[lag:], min_pairs) for lag in lags]))
    strength = np.nan_to_num(np.abs(corr).round(12), nan=-1)
    best = strength.argmax(axis=0)  # the first, so the smallest, of equal lags
    i, j = np.nonzero(strength.max(axis=0) >= 0)
    lag = best[i, j]
    return pd.DataFrame(
        {
            "location": values["location"].iloc[0],
            "leading_subject": leading["subject"].to_numpy()[i],
            "activity_subject": activity["subject"].to_numpy()[j],
            "activity_measure": activity["measure"].to_numpy()[j],
            "lead_months": lag,
            "corr": corr[lag, i, j],
            "n_pairs": n[lag, i, j],
        }
    )


def leading_indicator_lead_time(
    spark: SparkSession, data_dir: str, max_lag: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Months by which each leading indicator runs ahead of each short-term indicator of its country.

    That is the lag, up to ``max_lag``, at which their correlation is strongest,
    over at least ``min_pairs`` months.  A country's values form two matrices of
    months by series, so no month is joined to another.
    """
    current = monthly_current(spark, data_dir).where(F.col("dataset").isin("leading", "short_term"))
    measure = F.when(F.col("dataset") == "short_term", F.col("measure"))
    values = current.groupBy("location", "dataset", "subject", measure.alias("measure"), "midx").agg(
        F.avg("value").alias("value")
    )
    schema = """location string, leading_subject string, activity_subject string, activity_measure string,
                lead_months int, corr double, n_pairs bigint"""
    return values.groupBy("location").applyInPandas(lambda part: lead_times(part, max_lag, min_pairs), schema)


# ---------------------------------------------------------------------------
# Forecasts as each release would have made them


BACKTEST_COLUMNS = [
    "as_of", "subject", "location", "time", "last_value", "forecast", "actual", "error", "naive_error"
]


def known_by_release(values: pd.DataFrame, releases: list[str], n_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Subjects, and the value of each (subject, release, month) as known at that release, averaged over measures."""
    subjects, names = pd.factorize(values["subject"], use_na_sentinel=False)
    column = values.groupby(["subject", "measure"], dropna=False, sort=False).ngroup().to_numpy()
    grid = np.full((column.max() + 1, len(releases), n_months), np.nan)
    place = pd.Index(releases).get_indexer(values["release"])
    grid[column, place, values["midx"] - values["midx"].min()] = values["value"]
    # A value holds until the next release that has one.
    newest = np.where(np.isnan(grid), 0, np.arange(len(releases))[:, None])
    grid = np.take_along_axis(grid, np.maximum.accumulate(newest, axis=1), axis=1)

    subject_of = np.zeros(len(grid), int)
    subject_of[column] = subjects
    order = np.argsort(subject_of, kind="stable")
    first_of = np.searchsorted(subject_of[order], np.arange(len(names)))
    total, n = (np.add.reduceat(m[order], first_of, axis=0) for m in (np.nan_to_num(grid), ~np.isnan(grid) * 1))
    return np.array(names, dtype=object), np.where(n > 0, total / np.maximum(n, 1), np.nan)


def replay_forecasts(values: pd.DataFrame, releases: list[str], min_pairs: int) -> pd.DataFrame:
    """Next-month forecasts of one country's series from what each release knew, beside the actual values."""
    # That many pairs take one month more, which saves most short series the work.
    values = values[values.groupby("subject", dropna=False)["midx"].transform("nunique") > min_pairs]
    if values.empty:
        return pd.DataFrame(columns=BACKTEST_COLUMNS)
    first = int(values["midx"].min())
    subjects, known = known_by_release(values, releases, int(values["midx"].max()) - first + 2)
    before, after = known[..., :-1], known[..., 1:]
    paired = ~np.isnan(before + after)
    n = np.maximum(paired.sum(axis=-1), 1)
    mean_x, mean_y = (np.where(paired, m, 0).sum(axis=-1) / n for m in (before, after))
    x, y = (np.where(paired, m - mean[..., None], 0) for m, mean in ((before, mean_x), (after, mean_y)))
    varies = np.where(paired, before, -np.inf).max(axis=-1) > np.where(paired, before, np.inf).min(axis=-1)
    slope = (x * y).sum(axis=-1) / np.where(varies, (x**2).sum(axis=-1), 1)

    end = known.shape[-1] - 1
    last = end - (~np.isnan(known))[..., ::-1].argmax(axis=-1)
    following = np.minimum(last + 1, end)  # a release that knew nothing has too few pairs
    last_value = np.take_along_axis(known, last[..., None], axis=-1)[..., 0]
    actual = np.take_along_axis(known[:, -1], following, axis=-1)
    forecast = mean_y + slope * (last_value - mean_x)
    at = np.nonzero((paired.sum(axis=-1) >= min_pairs) & varies & ~np.isnan(actual))
    return pd.DataFrame(
        {
            "as_of": np.array(releases, dtype=object)[at[1]],
            "subject": subjects[at[0]],
            "location": values["location"].iloc[0],
            "time": np.array([f"{m // 12:04d}-{m % 12 + 1:02d}" for m in first + following[at]], dtype=object),
            "last_value": last_value[at],
            "forecast": forecast[at],
            "actual": actual[at],
            "error": (forecast - actual)[at],
            "naive_error": (last_value - actual)[at],
        }
    )


def leading_forecast_backtest(spark: SparkSession, data_dir: str, min_pairs: int = 12) -> DataFrame:
    """How well next-month forecasts of leading indicators would have done in real time.

    For every release, a first-order autoregression is fitted to the values known
    then and compared with the value that later releases settled on, and with
    the forecast that nothing changes.  One pass replays all releases: a value
    holds from its release to the next that revises it.
    """
    rows = read_table(spark, data_dir, "release_rows").where(F.col("dataset") == "leading")
    releases = sorted(r.release for r in rows.select("release").distinct().collect())
    monthly = (F.col("frequency") == "M") & F.col("time").rlike(MONTH_LABEL_RE)
    means = per_release_means(key_lines(rows.where(usable("value") & monthly)))
    values = means.select(
        "subject", "location", "measure", "release", month_index(period_start("time")).alias("midx"), "value"
    )
    schema = """as_of string, subject string, location string, time string, last_value double, forecast double,
                actual double, error double, naive_error double"""
    # A country's series are independent, so one with many lines is spread over several groups.
    part_of_country = F.pmod(F.xxhash64("subject"), F.lit(8))
    return values.groupBy("location", part_of_country).applyInPandas(
        lambda part: replay_forecasts(part, releases, min_pairs), schema
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_IS_MONTH = """frequency = 'M' AND regexp_full_match("time", '[0-9]{4}-(0[1-9]|1[0-2])')"""
_MONTH = """CAST(left("time", 4) AS INT) * 12 + CAST(right("time", 2) AS INT) - 1"""
_LABEL = "lpad(CAST({m} // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} % 12 + 1 AS VARCHAR), 2, '0')"

_LEADING_CTE = current_values_cte() + f""",
monthly AS (
    SELECT subject, location, {_MONTH} AS m, avg(value) AS value
    FROM current WHERE dataset = 'leading' AND {_IS_MONTH} GROUP BY ALL
)"""

# Peaks and troughs that stand out from five months on each side, alternating.
LEADING_TURNING_POINTS_SQL = _LEADING_CTE + f""",
sides AS (
    SELECT *, max(value) OVER before AS max_0, min(value) OVER before AS min_0,
           max(value) OVER after AS max_1, min(value) OVER after AS min_1
    FROM monthly
    WINDOW before AS (PARTITION BY subject, location ORDER BY m RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING),
           after AS (PARTITION BY subject, location ORDER BY m RANGE BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
),
candidates AS (
    SELECT subject, location, m, value, CASE WHEN value > max_0 THEN 'peak' ELSE 'trough' END AS kind
    FROM sides WHERE (value > max_0 AND value > max_1) OR (value < min_0 AND value < min_1)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY subject, location ORDER BY m)
            - row_number() OVER (PARTITION BY subject, location, kind ORDER BY m) AS run
    FROM candidates
),
kept AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY subject, location, kind, run
                               ORDER BY CASE kind WHEN 'peak' THEN -value ELSE value END, m) = 1
)
SELECT subject, location, {_LABEL.format(m="m")} AS "time", kind, value,
       CAST(m - lag(m) OVER (PARTITION BY subject, location ORDER BY m) AS BIGINT) AS months_since
FROM kept"""

# The lag of strongest correlation between leading and short-term indicators of a country.
LEADING_INDICATOR_LEAD_TIME_SQL = _LEADING_CTE + f""",
activity AS (
    SELECT subject, location, measure, {_MONTH} AS m, value FROM current WHERE dataset = 'short_term' AND {_IS_MONTH}
),
lags AS (
    SELECT l.location, l.subject AS leading_subject, a.subject AS activity_subject, a.measure AS activity_measure,
           CAST(a.m - l.m AS INT) AS lead_months, round(corr(l.value, a.value), 12) AS corr, count(*) AS n_pairs
    FROM monthly l JOIN activity a ON l.location IS NOT DISTINCT FROM a.location AND a.m - l.m BETWEEN 0 AND 12
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(l.value) < max(l.value) AND min(a.value) < max(a.value)
)
SELECT location, leading_subject, activity_subject, activity_measure, lead_months, corr, n_pairs FROM lags
QUALIFY row_number() OVER (PARTITION BY location, leading_subject, activity_subject, activity_measure
                           ORDER BY abs(corr) DESC, lead_months) = 1"""

# Next-month forecasts from the values known at each release, beside the current values.
LEADING_FORECAST_BACKTEST_SQL = _LEADING_CTE + f""",
releases AS (SELECT DISTINCT release AS as_of FROM release_rows WHERE dataset = 'leading'),
vintages AS (
    SELECT as_of, subject, location, measure, {_MONTH} AS m, arg_max(value, release) AS value
    FROM per_release JOIN releases ON release <= as_of
    WHERE dataset = 'leading' AND {_IS_MONTH} GROUP BY ALL
),
known AS (SELECT as_of, subject, location, m, avg(value) AS value FROM vintages GROUP BY ALL),
paired AS (
    SELECT *, first(value) OVER (PARTITION BY as_of, subject, location ORDER BY m
                                 RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous
    FROM known
),
fits AS (
    SELECT as_of, subject, location, max(m) + 1 AS m, arg_max(value, m) AS last_value,
           regr_intercept(value, previous) + regr_slope(value, previous) * arg_max(value, m) AS forecast
    FROM paired GROUP BY as_of, subject, location
    HAVING count(previous) >= 12 AND min(previous) < max(previous)
)
SELECT as_of, f.subject, f.location, {_LABEL.format(m="f.m")} AS "time", last_value, forecast, l.value AS actual,
       forecast - l.value AS error, last_value - l.value AS naive_error
FROM fits f JOIN monthly l
  ON f.subject IS NOT DISTINCT FROM l.subject AND f.location IS NOT DISTINCT FROM l.location AND f.m = l.m"""


ship_by_value(__name__)
