"""Landed data cubes: short-term indicators and purchasing-managers indices.

A cube cell is one value for a tuple of dimension members and a period.
Cells can land twice with different values; flattening averages them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.periods import MONTH_LABEL_RE, QUARTER_LABEL_RE, period_start
from macropanel.operators.reshape import cube_to_long
from macropanel.plans.releases import current_values_cte, load_current_values
from macropanel.sources.store import replace_snapshot, write_csv_export
from macropanel.sources.tables import read_table

# Months covered by the purchasing-managers export.
PMI_FIRST_MONTH = "2002-01-01"
PMI_LAST_MONTH = "2020-12-01"
# Index level that separates expansion from contraction.
PMI_EXPANSION_LEVEL = 50.0


def cube_slice(
    cells: DataFrame,
    cube: str,
    frequencies: list[str],
    members: dict[str, list[str] | None] | None = None,
    period_range: tuple[str, str] | None = None,
    measure: str | None = None,
) -> DataFrame:
    """Cells of one cube by dimension members, frequency and period range.

    A member list of None keeps every member.  All conditions are plain
    column predicates, so they reach the Parquet scan.
    """
    out = cells.where((F.col("cube") == cube) & F.col("frequency").isin(frequencies))
    if measure is not None:
        out = out.where(F.col("measure") == measure)
    for col, values in (members or {}).items():
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    if period_range is not None:
        lo, hi = period_range
        out = out.where(F.col("period_date").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))
    return out


def short_term_cube(
    spark: SparkSession,
    data_dir: str,
    subjects: list[str] | None = None,
    countries: list[str] | None = None,
) -> DataFrame:
    """Flattens the short-term cube for measure ``ST`` to one row per
    country, subject, frequency and period; stores the cube snapshot."""
    flat = short_term_frame(spark, data_dir, subjects, countries).drop("measure")
    return replace_snapshot(flat, "short_term_cube", data_dir)


def short_term_frame(
    spark: SparkSession,
    data_dir: str,
    subjects: list[str] | None = None,
    countries: list[str] | None = None,
    measure: str | None = "ST",
) -> DataFrame:
    """Short-term cube cells of one measure, or with None of all, averaged per tuple (not stored)."""
    cells = read_table(spark, data_dir, "cube_cells")
    sl = cube_slice(cells, "short_term", ["M", "Q"], {"subject": subjects, "country": countries}, measure=measure)
    sl = sl.withColumn("period", F.to_date("period_date"))
    return cube_to_long(sl, ["period", "country", "subject", "frequency", "measure"])


RECONCILE_KEY = ["subject", "country", "measure", "frequency", "period"]


def short_term_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-term indicators as delivered in release files beside the same from the cube.

    One row per key found on either side, with the difference where both have a
    value.  Both sides are stacked and grouped, which treats null keys as equal
    and needs no join.  Quarters are dated by their last month, as in the cube.
    """
    current = load_current_values(spark, data_dir).where(F.col("dataset") == "short_term")
    start, time, frequency = period_start("time"), F.col("time"), F.col("frequency")
    month = F.when((frequency == "M") & time.rlike(MONTH_LABEL_RE), start).when(
        (frequency == "Q") & time.rlike(QUARTER_LABEL_RE), F.add_months(start, 2)
    )
    nothing = F.lit(None).cast("double")
    released = current.withColumn("period", month).where("period IS NOT NULL").withColumnRenamed("location", "country")
    released = released.select(*RECONCILE_KEY, F.col("value").alias("release_value"), nothing.alias("cube_value"))

    flat = short_term_frame(spark, data_dir, measure=None).select(
        *RECONCILE_KEY, nothing.alias("release_value"), F.col("value").alias("cube_value")
    )

    both = released.unionByName(flat).groupBy(*RECONCILE_KEY).agg(
        F.max("release_value").alias("release_value"), F.max("cube_value").alias("cube_value")
    )
    return both.withColumn("difference", F.col("cube_value") - F.col("release_value"))


PMI_SCHEMA = "period date, country string, indicator string, frequency string, value double"


def pmi_frame(
    spark: SparkSession,
    data_dir: str,
    indicators: list[str] | None = None,
    countries: list[str] | None = None,
    period_range: tuple[str, str] | None = (PMI_FIRST_MONTH, PMI_LAST_MONTH),
) -> DataFrame:
    """Monthly purchasing-managers cells, averaged per tuple (not stored).

    ``period_range`` is the export's 2002-2020 unless given; None takes all months.
    """
    cells = read_table(spark, data_dir, "cube_cells")
    sl = cube_slice(
        cells,
        "pmi",
        ["M"],
        {"subject": indicators, "country": countries},
        period_range=period_range,
    )
    sl = sl.withColumn("period", F.to_date("period_date")).withColumnRenamed("subject", "indicator")
    return cube_to_long(sl, ["period", "country", "indicator", "frequency"])


def pmi_cube(
    spark: SparkSession,
    data_dir: str,
    indicators: list[str] | None = None,
    countries: list[str] | None = None,
    vintage: str | None = None,
) -> DataFrame:
    """Flattens the purchasing-managers cube to monthly rows for 2002-2020
    and exports it as a CSV with a header, named with the ``YYYYMM`` vintage
    label (default: the current month).  Returns the exported table, read
    back with its types."""
    vintage = vintage or dt.date.today().strftime("%Y%m")
    path = write_csv_export(pmi_frame(spark, data_dir, indicators, countries), "pmi_cube", vintage, data_dir)
    return spark.read.schema(PMI_SCHEMA).option("header", True).option("escape", '"').csv(path)


def pmi_expansion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of countries whose purchasing-managers index is above 50, per
    month and indicator, over all periods."""
    cells = read_table(spark, data_dir, "cube_cells")
    sl = cube_slice(cells, "pmi", ["M"]).withColumn("period", F.to_date("period_date"))
    means = cube_to_long(sl, ["period", "country", "subject"])
    return (
        means.groupBy("period", F.col("subject").alias("indicator"))
        .agg(
            F.count(F.lit(1)).alias("n_countries"),
            F.count(F.when(F.col("value") > PMI_EXPANSION_LEVEL, True)).alias("n_expanding"),
        )
        .withColumn("share", F.col("n_expanding") / F.col("n_countries"))
    )


def cube_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube cells landed more than once for the same dimensions and period."""
    cells = read_table(spark, data_dir, "cube_cells")
    dims = ["cube", "country", "subject", "measure", "frequency", "period_date"]
    return (
        cells.groupBy(*dims)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.count(F.when(F.col("value").isNull(), True)).alias("n_null"),
        )
        .where(F.col("n_rows") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# Short-term cube cells of measure ST, averaged per tuple.
SHORT_TERM_CUBE_SQL = """
SELECT CAST(period_date AS DATE) AS period, country, subject, frequency, avg(value) AS value
FROM cube_cells
WHERE cube = 'short_term' AND measure = 'ST' AND frequency IN ('M', 'Q') AND value IS NOT NULL
GROUP BY ALL"""

# Short-term indicators from releases and from the cube, side by side.
SHORT_TERM_RECONCILE_SQL = current_values_cte() + """,
released AS (
    SELECT subject, location AS country, measure, frequency, value AS release_value,
        CASE WHEN frequency = 'M' AND regexp_full_match("time", '[0-9]{4}-(0[1-9]|1[0-2])')
                THEN CAST("time" || '-01' AS DATE)
             WHEN frequency = 'Q' AND regexp_full_match("time", '[0-9]{4}-Q[1-4]')
                THEN make_date(CAST(left("time", 4) AS INT), 3 * CAST(right("time", 1) AS INT), 1) END AS period
    FROM current WHERE dataset = 'short_term'
),
cells AS (
    SELECT subject, country, measure, frequency, CAST(period_date AS DATE) AS period, avg(value) AS cube_value
    FROM cube_cells
    WHERE cube = 'short_term' AND frequency IN ('M', 'Q') AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
)
SELECT coalesce(r.subject, c.subject) AS subject, coalesce(r.country, c.country) AS country,
       coalesce(r.measure, c.measure) AS measure, coalesce(r.frequency, c.frequency) AS frequency,
       coalesce(r.period, c.period) AS period, release_value, cube_value, cube_value - release_value AS difference
FROM (SELECT * FROM released WHERE period IS NOT NULL) r FULL JOIN cells c
  ON r.subject IS NOT DISTINCT FROM c.subject AND r.country IS NOT DISTINCT FROM c.country
 AND r.measure IS NOT DISTINCT FROM c.measure AND r.frequency IS NOT DISTINCT FROM c.frequency
 AND r.period = c.period"""

# Monthly purchasing-managers cells for 2002 to 2020, averaged per tuple.
PMI_CUBE_SQL = """
SELECT CAST(period_date AS DATE) AS period, country, subject AS indicator, frequency, avg(value) AS value
FROM cube_cells
WHERE cube = 'pmi' AND frequency = 'M' AND value IS NOT NULL
  AND period_date BETWEEN TIMESTAMP '2002-01-01' AND TIMESTAMP '2020-12-01'
GROUP BY ALL"""

# Share of countries above 50 per month and indicator.
PMI_EXPANSION_SHARE_SQL = """
WITH m AS (
    SELECT CAST(period_date AS DATE) AS period, country, subject, avg(value) AS value
    FROM cube_cells WHERE cube = 'pmi' AND frequency = 'M' AND value IS NOT NULL
    GROUP BY ALL
)
SELECT period, subject AS indicator, count(*) AS n_countries, count(*) FILTER (WHERE value > 50) AS n_expanding,
       count(*) FILTER (WHERE value > 50) / count(*) AS share
FROM m GROUP BY period, subject"""

# Cube tuples landed more than once.
CUBE_CONFLICT_REPORT_SQL = """
SELECT cube, country, subject, measure, frequency, period_date, count(*) AS n_rows,
       count(DISTINCT value) AS n_values, count(*) FILTER (WHERE value IS NULL) AS n_null
FROM cube_cells GROUP BY ALL HAVING count(*) >= 2"""
