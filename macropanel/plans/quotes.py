"""Daily quote history from landed quote pages.

Each landed page holds a table of daily quotes for one instrument, newest day
first.  Pages of one instrument overlap in days and closes get revised, so
the history keeps, for each instrument and day, the row of the newest page.
Numbers are text with thousands commas until a job needs them as doubles.

The newest-page rule is a ``max_by`` aggregate keyed by (instrument, day):
it combines map-side, so an instrument with a large share of pages spreads
over its days instead of forming one hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import parse_number
from macropanel.functions.text import strip_space
from macropanel.operators.reshape import pivot_mean
from macropanel.sources.html_tables import html_table_rows
from macropanel.plans.workbooks import commodity_long_frame
from macropanel.sources.store import (
    list_versions,
    read_history,
    replace_snapshot,
    table_dir,
    version_path,
    write_version,
)
from macropanel.sources.tables import read_table

# Header labels of a quote table and the column each becomes: date, close,
# open, high, low, volume and change.
QUOTE_HEADERS = {
    "날짜": "date",
    "종가": "close",
    "시가": "open",
    "고가": "high",
    "저가": "low",
    "거래량": "volume",
    "변동 %": "change",
}
QUOTE_COLUMNS = list(QUOTE_HEADERS.values())
# Instrument whose close converts dollars to won.
USD_KRW = "USD/KRW"
VOLATILITY_WINDOW = 20


def decoded_pages(pages: DataFrame) -> DataFrame:
    """Decoded tables of landed pages with the page's instrument and fetch time."""
    return html_table_rows(pages.select("page_id", "instrument", "fetched_at", "html"))


def table_rows_frame(pages: DataFrame) -> DataFrame:
    """Body rows whose cell count matches the header count, by header name."""
    dec = decoded_pages(pages).where(
        F.col("row_no").isNotNull() & (F.size("cells") == F.size("headers"))
    )
    def under(header: str) -> F.Column:
        # array_position gives 0 for an absent header; index 0 is not valid.
        pos = F.array_position("headers", F.lit(header)).cast("int")
        return F.when(pos > 0, F.try_element_at("cells", pos))

    cols = [under(h).alias(name) for h, name in QUOTE_HEADERS.items()]
    return dec.select("page_id", "instrument", "fetched_at", "row_no", *cols)


def quote_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of text cells from the quote table of every landed page; rows with
    the wrong number of cells and pages without the table give nothing."""
    return table_rows_frame(read_table(spark, data_dir, "quote_pages"))


def quote_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without a quote table, or losing rows to a wrong cell count;
    writes the quarantine table and returns it."""
    pages = read_table(spark, data_dir, "quote_pages")
    dec = decoded_pages(pages)
    per_page = dec.groupBy("page_id", "instrument").agg(
        F.max(F.col("has_table").cast("int")).alias("_has"),
        F.count(F.when(F.col("row_no").isNotNull() & (F.size("cells") != F.size("headers")), True)).alias("_bad"),
    )
    report = per_page.where((F.col("_has") == 0) | (F.col("_bad") > 0)).select(
        "page_id",
        "instrument",
        F.when(F.col("_has") == 0, "no_table").otherwise("short_rows").alias("reason"),
        F.when(F.col("_has") == 0, 0).otherwise(F.col("_bad")).cast("bigint").alias("n_dropped"),
    )
    return replace_snapshot(report, "quote_quarantine", data_dir)


HISTORY_ORDER_COLUMNS = ["fetched_at", "page_id", "row_no"]


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per instrument and trimmed date, the row of the newest page (greatest
    fetched_at, then page_id), smallest row_no within it, with its order."""
    rows = rows.withColumn("date", strip_space("date"))
    order = F.struct("fetched_at", "page_id", (-F.col("row_no")).alias("neg_row"))
    best = F.max_by(F.struct(*QUOTE_COLUMNS[1:], *HISTORY_ORDER_COLUMNS), order)
    return rows.groupBy("instrument", "date").agg(best.alias("_b")).select(
        "instrument", "date", *[F.col(f"_b.{c}").alias(c) for c in [*QUOTE_COLUMNS[1:], *HISTORY_ORDER_COLUMNS]]
    )


def history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history per instrument from all landed pages (not stored)."""
    rows = table_rows_frame(read_table(spark, data_dir, "quote_pages"))
    return newest_rows(rows).select("instrument", *QUOTE_COLUMNS)


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the rows of newly landed pages to the stored daily history and
    returns it newest date first; the newest page's row of a day wins whole.

    A run decodes and writes only pages that no earlier run has taken in.
    Stored rows carry their page's order, so readers find the newest row of
    each day whatever the order of runs.  A run first notes its pages and then
    writes their rows under the same number; pages without rows, after a
    failure, count as new again.
    """
    folder = table_dir(spark, "quote_history", data_dir)
    taken_in = table_dir(spark, "quote_history_pages", data_dir)
    pages = read_table(spark, data_dir, "quote_pages")
    done = set(list_versions(spark, folder))
    known = [version_path(taken_in, v) for v in list_versions(spark, taken_in) if v in done]
    fresh = pages.join(spark.read.parquet(*known), "page_id", "left_anti") if known else pages

    version = max([*done, *list_versions(spark, taken_in)], default=-1) + 1
    noted = write_version(fresh.select("page_id"), taken_in, version)
    write_version(newest_rows(table_rows_frame(pages.join(noted, "page_id", "left_semi"))), folder, version)
    history = newest_rows(read_history(spark, folder))
    return history.select("instrument", *QUOTE_COLUMNS).orderBy(F.col("date").desc(), "instrument")


def close_long_frame(history: DataFrame) -> DataFrame:
    """Instrument, date and close as a number; unreadable closes fail the job."""
    return history.select(
        "instrument", "date", parse_number("close", strict=True, what="close").alias("close")
    )


def quote_close_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of all instruments as numbers (commas removed); text that
    is not a number fails the job."""
    return close_long_frame(history_frame(spark, data_dir))


def quote_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily closes: a row per date, a column per instrument, newest
    date first; every date of any instrument appears."""
    long = close_long_frame(history_frame(spark, data_dir))
    wide = pivot_mean(long, ["date"], "instrument", "close")
    return wide.orderBy(F.col("date").desc())


def quote_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day percentage change of each instrument's close."""
    closes = close_long_frame(history_frame(spark, data_dir))
    w = Window.partitionBy("instrument").orderBy("date")
    return (
        closes.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_close", F.lag("close").over(w))
        .where(F.col("prev_date").isNotNull())
        .select(
            "instrument",
            "date",
            "prev_date",
            "prev_close",
            "close",
            ((F.col("close") / F.col("prev_close") - 1) * 100).alias("pct_change"),
        )
    )


def quote_rolling_volatility(spark: SparkSession, data_dir: str, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Sample standard deviation of the last ``window`` daily log returns of
    each instrument, from the first date that has that many."""
    closes = close_long_frame(history_frame(spark, data_dir))
    w = Window.partitionBy("instrument").orderBy("date")
    rets = closes.withColumn("r", F.ln(F.col("close") / F.lag("close").over(w)))
    frame = w.rowsBetween(-(window - 1), 0)
    return (
        rets.withColumn("_n", F.count("r").over(frame))
        .withColumn("volatility", F.stddev_samp("r").over(frame))
        .where(F.col("_n") == window)
        .select("instrument", "date", "volatility")
    )


def quote_weekly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open, high, low and close bars per instrument, weeks starting
    on Monday; unreadable numbers fail the job."""
    hist = history_frame(spark, data_dir)
    nums = hist.select(
        "instrument",
        F.try_to_date("date", "yyyy-MM-dd").alias("d"),
        *[parse_number(c, strict=True, what=c).alias(c) for c in ["open", "high", "low", "close"]],
    )
    weekly = nums.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("d"))))
    return weekly.groupBy("instrument", "week_start").agg(
        F.min_by("open", "d").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "d").alias("close"),
        F.count(F.lit(1)).alias("n_days"),
    )


def quote_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument days whose close differs between fetched pages."""
    rows = table_rows_frame(read_table(spark, data_dir, "quote_pages"))
    keyed = rows.select(
        "instrument",
        strip_space("date").alias("date"),
        "page_id",
        parse_number("close", strict=True, what="close").alias("close"),
    )
    return (
        keyed.groupBy("instrument", "date")
        .agg(
            F.count_distinct("page_id").alias("n_pages"),
            F.count_distinct("close").alias("n_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("n_closes") >= 2)
    )


def usd_krw_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean close of USD/KRW, keyed by ``YYYY-MM``."""
    closes = close_long_frame(history_frame(spark, data_dir)).where(F.col("instrument") == USD_KRW)
    return closes.groupBy(F.substring("date", 1, 7).alias("period")).agg(F.avg("close").alias("usd_krw"))


def commodity_prices_in_krw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dollar commodity prices converted to won with the month's mean
    USD/KRW close; months without a rate give no row."""
    prices = commodity_long_frame(spark, data_dir).where(
        F.col("item").contains("$") & F.col("period").rlike(r"^[0-9]{4}-[0-9]{2}$")
    )
    rates = usd_krw_monthly(spark, data_dir)
    return prices.join(rates, "period", "inner").select(
        "period", "item", "value", "usd_krw", (F.col("value") * F.col("usd_krw")).alias("value_krw")
    )
