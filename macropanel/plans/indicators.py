"""Analytics over current indicator values: growth, ranks, gaps, outliers.

Every job here starts from :func:`macropanel.plans.releases.load_current_values`,
one row per indicator key.  Windows keyed by the series shuffle those rows,
not the landed lines, so a series holds at most one row per period however
many lines landed for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.periods import (
    MONTH_LABEL_RE,
    frequency_step_months,
    month_index,
    period_label,
    period_start,
)
from macropanel.operators.lookup import bounded_broadcast
from macropanel.plans.releases import KEY, SERIES, current_values_cte, load_current_values
from macropanel.sources.tables import read_table

INDICATOR = ["dataset", "subject", "frequency", "measure", "time"]


def with_period_start(df: DataFrame) -> DataFrame:
    """Adds ``period_start`` from the release label in ``time``."""
    return df.withColumn("period_start", period_start("time"))


def current_with_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values with typed period start and month index."""
    cur = with_period_start(load_current_values(spark, data_dir))
    return cur.withColumn("midx", month_index("period_start"))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each current value against the same period
    one year earlier; a range frame on the month index finds the base row
    without a self-join."""
    cur = current_with_periods(spark, data_dir).where(F.col("midx").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("midx").rangeBetween(-12, -12)
    return (
        cur.withColumn("base_value", F.first("value").over(w))
        .where(F.col("base_value").isNotNull() & (F.col("base_value") != 0))
        .select(
            *KEY,
            "value",
            "base_value",
            ((F.col("value") / F.col("base_value") - 1) * 100).alias("yoy_pct"),
        )
    )


def monthly_to_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly means of monthly current values with the months present."""
    cur = load_current_values(spark, data_dir)
    m = cur.where((F.col("frequency") == "M") & F.col("time").rlike(MONTH_LABEL_RE))
    q = ((F.substring("time", 6, 2).cast("int") + 2) / 3).cast("int")
    quarter = F.concat(F.substring("time", 1, 4), F.lit("-Q"), q.cast("string"))
    return (
        m.withColumn("quarter", quarter)
        .groupBy(*SERIES, "quarter")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_months"))
        .select("dataset", "subject", "location", "measure", "quarter", "value", "n_months")
    )


def rolling_mean_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month mean of monthly current values; missing months
    do not count."""
    cur = current_with_periods(spark, data_dir)
    m = cur.where((F.col("frequency") == "M") & F.col("midx").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("midx").rangeBetween(-11, 0)
    return m.select(
        *KEY,
        F.avg("value").over(w).alias("mean_12m"),
        F.count(F.lit(1)).over(w).alias("n_months"),
    )


def cross_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of countries by current value within indicator and period."""
    cur = load_current_values(spark, data_dir)
    w = Window.partitionBy(*INDICATOR)
    return cur.select(
        *KEY,
        "value",
        F.dense_rank().over(w.orderBy(F.col("value").desc())).cast("bigint").alias("rank"),
        F.count(F.lit(1)).over(w).alias("n_countries"),
    )


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent period, value and source release of every series."""
    cur = with_period_start(load_current_values(spark, data_dir))
    order = F.when(F.col("period_start").isNotNull(), F.struct("period_start", "time"))
    latest = F.max_by(F.struct("time", "value", "release"), order)
    return (
        cur.groupBy(*SERIES)
        .agg(latest.alias("_l"))
        .select(*SERIES, "_l.time", "_l.value", "_l.release")
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing periods strictly inside each series' first-to-last span.

    Each present period is compared with the previous present one; the
    periods between them are generated from that pair alone, so no series is
    ever collected into one row.
    """
    cur = current_with_periods(spark, data_dir)
    step = frequency_step_months("frequency")
    w = Window.partitionBy(*SERIES).orderBy("period_start")
    pairs = (
        cur.where(F.col("period_start").isNotNull() & step.isNotNull())
        .withColumn("prev_start", F.lag("period_start").over(w))
        .where(F.col("prev_start").isNotNull())
        .withColumn("step", step)
        .withColumn("n_missing", F.expr("int(months_between(period_start, prev_start)) DIV step - 1"))
        .where(F.col("n_missing") > 0)
    )
    missing = pairs.select(
        *SERIES,
        "step",
        F.explode(F.sequence(F.lit(1), F.col("n_missing"))).alias("k"),
        "prev_start",
    ).withColumn("gap_start", F.expr("add_months(prev_start, k * step)"))
    return missing.select(*SERIES, period_label("gap_start", "frequency").alias("time"))


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations more than three sample standard deviations from their
    series mean, for series with at least three values."""
    cur = load_current_values(spark, data_dir)
    w = Window.partitionBy(*SERIES)
    stats = cur.select(
        *KEY,
        "value",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("value").over(w).alias("_mean"),
        F.stddev_samp("value").over(w).alias("_sd"),
    )
    return (
        stats.where((F.col("_n") >= 3) & (F.col("_sd") != 0))
        .withColumn("z", (F.col("value") - F.col("_mean")) / F.col("_sd"))
        .where(F.abs("z") > 3)
        .select(*KEY, "value", "z")
    )


def index_rebase(spark: SparkSession, data_dir: str, base_year: int = 2020) -> DataFrame:
    """Each series as an index averaging 100 over ``base_year``."""
    cur = with_period_start(load_current_values(spark, data_dir))
    w = Window.partitionBy(*SERIES)
    in_base = F.year("period_start") == F.lit(base_year)
    base = F.avg(F.when(in_base, F.col("value"))).over(w)
    return (
        cur.withColumn("_base", base)
        .where(F.col("_base").isNotNull() & (F.col("_base") != 0))
        .select(*KEY, "value", (F.col("value") / F.col("_base") * 100).alias("index_value"))
    )


def income_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each indicator over the countries of each income group."""
    cur = load_current_values(spark, data_dir)
    groups = (
        read_table(spark, data_dir, "country_master")
        .where(F.col("income_group").isNotNull())
        .select(F.col("iso3").alias("location"), "income_group")
        .distinct()
    )
    joined = cur.join(bounded_broadcast(groups), "location", "inner")
    return joined.groupBy(*INDICATOR, "income_group").agg(
        F.count_distinct("location").alias("n_countries"),
        F.avg("value").alias("mean_value"),
    )


def approx_country_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile across countries, per indicator
    and period, from mergeable quantile sketches."""
    cur = load_current_values(spark, data_dir)
    return cur.groupBy(*INDICATOR).agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.9, accuracy).alias("p90"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PERIOD_START_SQL = """CASE
    WHEN regexp_full_match("time", '[0-9]{4}-(0[1-9]|1[0-2])')
        THEN make_date(CAST(left("time", 4) AS INT), CAST(substr("time", 6, 2) AS INT), 1)
    WHEN regexp_full_match("time", '[0-9]{4}-Q[1-4]')
        THEN make_date(CAST(left("time", 4) AS INT), CAST(substr("time", 7, 1) AS INT) * 3 - 2, 1)
    WHEN regexp_full_match("time", '[0-9]{4}')
        THEN make_date(CAST(left("time", 4) AS INT), 1, 1) END"""

CURRENT_WITH_PERIODS_CTE = current_values_cte() + f""",
cp AS (
    SELECT *, {_PERIOD_START_SQL} AS period_start FROM current
)"""

_SERIES_EQ = """a.dataset IS NOT DISTINCT FROM b.dataset AND a.subject IS NOT DISTINCT FROM b.subject
    AND a.location IS NOT DISTINCT FROM b.location AND a.frequency IS NOT DISTINCT FROM b.frequency
    AND a.measure IS NOT DISTINCT FROM b.measure"""

# Year-over-year growth of current values.
YOY_GROWTH_SQL = CURRENT_WITH_PERIODS_CTE + f"""
SELECT a.dataset, a.subject, a.location, a.frequency, a.measure, a."time", a.value,
       b.value AS base_value, (a.value / b.value - 1) * 100 AS yoy_pct
FROM cp a JOIN cp b ON {_SERIES_EQ} AND b.period_start = a.period_start - INTERVAL 12 MONTH
WHERE b.value <> 0"""

# Quarterly means of monthly current values.
MONTHLY_TO_QUARTERLY_SQL = current_values_cte() + """
SELECT dataset, subject, location, measure,
       left("time", 4) || '-Q' || CAST((CAST(substr("time", 6, 2) AS INT) + 2) // 3 AS VARCHAR) AS quarter,
       avg(value) AS value, count(*) AS n_months
FROM current
WHERE frequency = 'M' AND regexp_full_match("time", '[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY ALL"""

# Trailing twelve-month mean of monthly current values.
ROLLING_MEAN_12M_SQL = CURRENT_WITH_PERIODS_CTE + """,
m AS (
    SELECT *, year(period_start) * 12 + month(period_start) - 1 AS midx FROM cp
    WHERE frequency = 'M' AND period_start IS NOT NULL
)
SELECT dataset, subject, location, frequency, measure, "time",
       avg(value) OVER w AS mean_12m, count(*) OVER w AS n_months
FROM m
WINDOW w AS (PARTITION BY dataset, subject, location, frequency, measure ORDER BY midx
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"""

# Dense rank of countries per indicator and period.
CROSS_COUNTRY_RANK_SQL = current_values_cte() + """
SELECT dataset, subject, location, frequency, measure, "time", value,
       dense_rank() OVER (PARTITION BY dataset, subject, frequency, measure, "time" ORDER BY value DESC) AS rank,
       count(*) OVER (PARTITION BY dataset, subject, frequency, measure, "time") AS n_countries
FROM current"""

# Latest period and value of every series.
LATEST_VALUE_PER_SERIES_SQL = CURRENT_WITH_PERIODS_CTE + """
SELECT dataset, subject, location, frequency, measure,
       arg_max("time", (period_start, "time")) AS "time", arg_max(value, (period_start, "time")) AS value,
       arg_max(release, (period_start, "time")) AS release
FROM cp WHERE period_start IS NOT NULL GROUP BY dataset, subject, location, frequency, measure
UNION ALL
SELECT dataset, subject, location, frequency, measure, NULL, NULL, NULL
FROM cp GROUP BY dataset, subject, location, frequency, measure HAVING count(period_start) = 0"""

# Missing periods strictly inside each series' span.
GAP_REPORT_SQL = CURRENT_WITH_PERIODS_CTE + """,
s AS (
    SELECT *, CASE frequency WHEN 'M' THEN 1 WHEN 'Q' THEN 3 WHEN 'A' THEN 12 END AS step
    FROM cp WHERE period_start IS NOT NULL AND frequency IN ('M', 'Q', 'A')
),
spans AS (
    SELECT dataset, subject, location, frequency, measure, step,
           min(period_start) AS first_start, max(period_start) AS last_start
    FROM s GROUP BY ALL
),
grid AS (
    SELECT dataset, subject, location, frequency, measure,
           CAST(unnest(generate_series(first_start, last_start, to_months(step))) AS DATE) AS g
    FROM spans
)
SELECT dataset, subject, location, frequency, measure,
       CASE frequency WHEN 'M' THEN strftime(g, '%Y-%m')
                      WHEN 'Q' THEN strftime(g, '%Y') || '-Q' || CAST(quarter(g) AS VARCHAR)
                      ELSE strftime(g, '%Y') END AS "time"
FROM grid
WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.period_start = grid.g
      AND s.dataset IS NOT DISTINCT FROM grid.dataset AND s.subject IS NOT DISTINCT FROM grid.subject
      AND s.location IS NOT DISTINCT FROM grid.location AND s.frequency IS NOT DISTINCT FROM grid.frequency
      AND s.measure IS NOT DISTINCT FROM grid.measure)"""

# Values more than three standard deviations from their series mean.
ANOMALY_ZSCORE_SQL = current_values_cte() + """,
st AS (
    SELECT *, count(*) OVER w AS n, avg(value) OVER w AS mu, stddev_samp(value) OVER w AS sd
    FROM current
    WINDOW w AS (PARTITION BY dataset, subject, location, frequency, measure)
)
SELECT dataset, subject, location, frequency, measure, "time", value, (value - mu) / sd AS z
FROM st WHERE n >= 3 AND sd <> 0 AND abs((value - mu) / sd) > 3"""

# Each series rebased to 100 on average in 2020.
INDEX_REBASE_SQL = CURRENT_WITH_PERIODS_CTE + """,
b AS (
    SELECT *, avg(CASE WHEN year(period_start) = 2020 THEN value END)
        OVER (PARTITION BY dataset, subject, location, frequency, measure) AS base
    FROM cp
)
SELECT dataset, subject, location, frequency, measure, "time", value, value / base * 100 AS index_value
FROM b WHERE base IS NOT NULL AND base <> 0"""

# Mean of each indicator over each income group's countries.
INCOME_GROUP_AGGREGATE_SQL = current_values_cte() + """,
groups AS (SELECT DISTINCT iso3, income_group FROM country_master WHERE income_group IS NOT NULL)
SELECT c.dataset, c.subject, c.frequency, c.measure, c."time", g.income_group,
       count(DISTINCT c.location) AS n_countries, avg(c.value) AS mean_value
FROM current c JOIN groups g ON c.location = g.iso3
GROUP BY ALL"""
