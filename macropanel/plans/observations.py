"""One canonical long observation table over every provider.

Each provider's output keeps its own shape for publishing; this table puts
them side by side as ``(provider, dataset, series_id, period, period_start,
value)``, so a user can filter, join or chart any series the same way.  The
period label stays as the provider writes it; ``period_start`` is the first
day of the period it names.  The table is written partitioned by provider,
so readers of one provider skip the others' files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.periods import period_start
from macropanel.operators.history import union_aligned
from macropanel.plans import cubes, quotes, releases, series, workbooks
from macropanel.sources.store import replace_snapshot

STORE_COLUMNS = ["provider", "dataset", "series_id", "period", "period_start", "value"]


def _series_key(*cols: str) -> Column:
    """Dot-joined series key; a missing part is left empty, so keys stay distinct."""
    return F.concat_ws(".", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def _month_start(label: Column) -> Column:
    """First day of ``YYYY-M`` or ``YYYY-MM`` labels; null for other text."""
    m = F.regexp_extract(label, r"^([0-9]{4})-([0-9]{1,2})$", 2)
    y = F.regexp_extract(label, r"^([0-9]{4})-([0-9]{1,2})$", 1)
    ok = (m != "") & m.try_cast("int").between(1, 12)
    return F.when(ok, F.make_date(y.try_cast("int"), m.try_cast("int"), F.lit(1)))


def release_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current release values as canonical rows (provider OECD)."""
    cur = releases.load_current_values(spark, data_dir)
    return cur.select(
        F.lit("OECD").alias("provider"),
        "dataset",
        _series_key("subject", "location", "frequency", "measure").alias("series_id"),
        F.col("time").alias("period"),
        period_start("time").alias("period_start"),
        "value",
    )


def api_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshed API observations as canonical rows (provider FRED)."""
    obs = series.observation_frame(spark, data_dir)
    return obs.select(
        F.lit("FRED").alias("provider"),
        F.lit("series").alias("dataset"),
        "series_id",
        F.date_format("period", "yyyy-MM-dd").alias("period"),
        F.col("period").alias("period_start"),
        "value",
    )


def monitor_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated monitor rows with period starts by sheet frequency."""
    mon = workbooks.monitor_long_frame(spark, data_dir)
    start = (
        F.when(F.col("frequency") == "monthly", _month_start(F.col("period")))
        .when(F.col("frequency") == "quarterly", F.trunc(F.try_to_timestamp("period", F.lit("yyyy-MM-dd")), "quarter"))
        .otherwise(F.trunc(F.try_to_timestamp("period", F.lit("yyyy-MM-dd")), "year"))
    )
    return mon.select(
        F.lit("World Bank").alias("provider"),
        "dataset",
        _series_key("indicator", "country", "frequency", "seasonal_adjustment", "category").alias("series_id"),
        "period",
        start.alias("period_start"),
        "value",
    )


def commodity_workbook_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prices of the price workbook as canonical rows."""
    prices = workbooks.commodity_long_frame(spark, data_dir)
    return prices.select(
        F.lit("World Bank").alias("provider"),
        F.lit("commodity_prices").alias("dataset"),
        F.col("item").alias("series_id"),
        "period",
        _month_start(F.col("period")).alias("period_start"),
        "value",
    )


def commodity_wide_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values of the wide commodity file in all units as canonical rows; repeats are averaged."""
    long = workbooks.commodity_months(spark, data_dir)
    return long.groupBy(_series_key("commodity_name", "unit_name").alias("series_id"), "period").agg(
        F.avg("value").alias("value")
    ).select(
        F.lit("IMF").alias("provider"),
        F.lit("commodity_prices").alias("dataset"),
        "series_id",
        "period",
        _month_start(F.col("period")).alias("period_start"),
        "value",
    )


def cube_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened short-term and purchasing-managers cube cells as canonical rows."""
    st = cubes.short_term_frame(spark, data_dir, measure=None).select(
        F.lit("short_term").alias("dataset"),
        _series_key("subject", "country", "measure", "frequency").alias("series_id"),
        "period",
        "value",
    )
    pmi = cubes.pmi_frame(spark, data_dir, period_range=None).select(
        F.lit("pmi").alias("dataset"),
        _series_key("indicator", "country", "frequency").alias("series_id"),
        "period",
        "value",
    )
    both = st.unionByName(pmi)
    return both.select(
        F.lit("Knoema").alias("provider"),
        "dataset",
        "series_id",
        F.date_format("period", "yyyy-MM-dd").alias("period"),
        F.col("period").alias("period_start"),
        "value",
    )


def quote_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of the quote history as canonical rows."""
    closes = quotes.close_long_frame(quotes.history_frame(spark, data_dir))
    return closes.select(
        F.lit("Investing").alias("provider"),
        F.lit("daily_close").alias("dataset"),
        F.col("instrument").alias("series_id"),
        F.col("date").alias("period"),
        F.try_to_timestamp("date", F.lit("yyyy-MM-dd")).cast("date").alias("period_start"),
        F.col("close").alias("value"),
    )


def observation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """All providers' observations in the canonical long shape."""
    parts = [
        release_observations(spark, data_dir),
        api_observations(spark, data_dir),
        monitor_observations(spark, data_dir),
        commodity_workbook_observations(spark, data_dir),
        commodity_wide_observations(spark, data_dir),
        cube_observations(spark, data_dir),
        quote_observations(spark, data_dir),
    ]
    return union_aligned([p.select(*STORE_COLUMNS) for p in parts])


def observation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the canonical observation table, partitioned by provider, and
    returns it."""
    stored = replace_snapshot(
        observation_frame(spark, data_dir), "observation_store", data_dir, partition_by=["provider"]
    )
    return stored.select(*STORE_COLUMNS)
