"""Statistical-office release lines: dedupe, current values, vintages, checks.

A landed release line is one data line of a provider CSV release.  Lines can
land twice (whole-row copies share ``file_name`` and ``line_no``), later
releases revise earlier values, and some lines land late.

Skew: any one key, series, country or group of landed copies may hold a
large share of the lines, so no exchange here carries raw lines keyed by
anything hot.  Every step aggregates map-side before it shuffles:

1. landed copies collapse in the dedupe's partial aggregate (a group of
   copies becomes at most one row per task before the exchange);
2. per-release sums and counts of each key combine map-side, so the
   exchange carries one partial row per key, release and task;
3. the newest release per key works on those per-release means.

Series windows (lags, rolling frames, year-ago values) run on current values,
one row per key, so a series holds at most one row per period however many
lines, releases or copies landed for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import nan_to_null, usable
from macropanel.functions.periods import (
    MONTH_LABEL_RE,
    QUARTER_LABEL_RE,
    YEAR_LABEL_RE,
    period_end,
    period_start,
)
from macropanel.functions.text import strip_space
from macropanel.operators.lookup import bounded_broadcast, drop_listed
from macropanel.sources.csv_files import csv_scan
from macropanel.sources.store import replace_snapshot
from macropanel.sources.tables import read_table

SERIES = ["dataset", "subject", "location", "frequency", "measure"]
KEY = [*SERIES, "time"]
LINE_ID = ["file_name", "line_no"]
# Parts in which the lines of each piece of a table are read, one task each.
LINE_PARTS = 4


# ---------------------------------------------------------------------------
# Building blocks


def in_parts(rows: DataFrame) -> DataFrame:
    """The same lines, with those of each partition spread over ``LINE_PARTS`` tasks.

    Copies are few, so a task that groups the lines it reads ends up holding
    most of them.  Reading them in parts bounds that without a shuffle.  All
    copies of a line are in the same part.
    """
    part = F.pmod(F.xxhash64(*LINE_ID), F.lit(LINE_PARTS))
    return reduce(DataFrame.union, [rows.where(part == k) for k in range(LINE_PARTS)])


def key_lines(rows: DataFrame) -> DataFrame:
    """Key, release, line id and value of release lines, each counted once.

    Copies share every column, so grouping by all the text columns keeps each
    line once.  With the number alone left to aggregate, Spark groups by hash
    and sorts nothing.
    """
    return in_parts(rows).groupBy(*KEY, "release", *LINE_ID).agg(F.max("value").alias("value"))


def release_lines(rows: DataFrame) -> DataFrame:
    """Release lines with landed copies removed (one row per file and line)."""
    return rows.dropDuplicates(LINE_ID)


def per_release_means(lines: DataFrame) -> DataFrame:
    """Mean of the usable values of each key in each release.

    Releases where a key has only null or NaN values give no row.
    """
    return (
        lines.where(usable("value"))
        .groupBy(*KEY, "release")
        .agg(F.avg("value").alias("value"))
    )


def current_values(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Value of every key in the newest release that has a usable value.

    With ``as_of``, only releases labelled at most ``as_of`` count, which
    gives the table as it was known then.
    """
    means = per_release_means(lines if as_of is None else lines.where(F.col("release") <= F.lit(as_of)))
    return means.groupBy(*KEY).agg(
        F.max("release").alias("release"),
        F.max_by("value", "release").alias("value"),
    )


def load_current_values(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Current values of every key (one row per key).

    Lines without a usable value and, with ``as_of``, later releases are
    filtered in the scan, before any shuffle.
    """
    rows = read_table(spark, data_dir, "release_rows").where(usable("value"))
    if as_of is not None:
        rows = rows.where(F.col("release") <= F.lit(as_of))
    return current_values(key_lines(rows))


def latest_release_of(rows: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rows of the greatest release label of each dataset.

    The per-dataset maximum is a tiny partial aggregate; it is joined back
    as a semi-join, so the row scan is never shuffled for it.
    """
    if dataset is not None:
        rows = rows.where(F.col("dataset") == F.lit(dataset))
    latest = rows.groupBy("dataset").agg(F.max("release").alias("release"))
    return rows.join(bounded_broadcast(latest), ["dataset", "release"], "left_semi")


# Release columns and the header names providers give them.
RELEASE_HEADERS = {
    "line_no": "line_no",
    "subject": "SUBJECT",
    "subject_name": "Subject",
    "location": "LOCATION",
    "country": "Country",
    "time": "TIME",
    "frequency": "Frequency",
    "measure": "Measure",
    "unit": "Unit",
    "value": "Value",
}


def read_release_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of all CSV releases under ``folder``, with its file's path in ``file_name``.

    Columns are matched by each file's own header.  Text stays as it is, and
    values that are missing, ``NaN`` or no numbers are null.
    """
    lines = csv_scan(spark, folder, RELEASE_HEADERS, file_column="file_name")
    texts = [c for c in RELEASE_HEADERS if c not in ("line_no", "value")]
    return lines.select(
        "file_name",
        F.col("line_no").try_cast("bigint").alias("line_no"),
        *texts,
        nan_to_null(F.col("value").try_cast("double")).alias("value"),
    )


# ---------------------------------------------------------------------------
# Jobs


def release_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every indicator key: the mean in its newest release
    that has a usable (non-null, non-NaN) value."""
    return load_current_values(spark, data_dir).select(*KEY, "release", "value")


def vintage_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-12") -> DataFrame:
    """Point-in-time view: each key as known in release month ``as_of``."""
    return load_current_values(spark, data_dir, as_of).select(*KEY, "release", "value")


def latest_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the latest release of each dataset, each line once."""
    rows = read_table(spark, data_dir, "release_rows")
    return release_lines(latest_release_of(rows)).select(*rows.columns)


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of each key between consecutive releases that carry it."""
    lines = key_lines(read_table(spark, data_dir, "release_rows").where(usable("value")))
    means = per_release_means(lines)
    w = Window.partitionBy(*KEY).orderBy("release")
    return (
        means.withColumn("prev_release", F.lag("release").over(w))
        .withColumn("prev_value", F.lag("value").over(w))
        .where(F.col("prev_release").isNotNull() & (F.col("value") != F.col("prev_value")))
        .select(
            *KEY,
            "prev_release",
            "release",
            "prev_value",
            "value",
            (F.col("value") - F.col("prev_value")).alias("change"),
        )
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with two or more distinct usable values inside one release."""
    lines = key_lines(read_table(spark, data_dir, "release_rows"))
    v = F.when(usable("value"), F.col("value"))
    return (
        lines.groupBy(*KEY, "release")
        .agg(
            F.count_distinct(v).alias("n_values"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_values") >= 2)
        .select(*KEY, "release", "n_values", "min_value", "max_value", "n_rows")
    )


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines landed after the first day of their release month."""
    rows = read_table(spark, data_dir, "release_rows")
    lines = rows.select("dataset", "release", *LINE_ID, "landed_at").dropDuplicates(LINE_ID)
    start = F.try_to_date(F.concat(F.col("release"), F.lit("-01")), "yyyy-MM-dd")
    lag = F.datediff(F.to_date("landed_at"), start).cast("bigint")
    return (
        lines.withColumn("lag_days", lag)
        .groupBy("dataset", "release")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("lag_days") > 45, True)).alias("n_late"),
            F.max("lag_days").alias("max_lag_days"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed start and end date of every period label in release lines."""
    rows = read_table(spark, data_dir, "release_rows").select("frequency", "time").distinct()
    start = period_start("time", "frequency")
    return (
        rows.withColumn("period_start", start)
        .where(F.col("period_start").isNotNull())
        .withColumn("period_end", period_end("time", "frequency"))
    )


def unmatched_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose country or subject code is missing from the master sheets."""
    rows = read_table(spark, data_dir, "release_rows").select("location", "subject", "release", *LINE_ID)
    countries = read_table(spark, data_dir, "country_master").select(F.col("iso3").alias("location")).distinct()
    subjects = read_table(spark, data_dir, "subject_labels").select("subject").distinct()

    def report(kind: str, code: str, master: DataFrame) -> DataFrame:
        missing = drop_listed(rows.select(code, "release", *LINE_ID), master, code)
        return (
            missing.dropDuplicates(LINE_ID)
            .groupBy(code)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("release").alias("n_releases"))
            .select(F.lit(kind).alias("kind"), F.col(code).alias("code"), "n_rows", "n_releases")
        )

    return report("location", "location", countries).unionByName(report("subject", "subject", subjects))


def validation_reason() -> F.Column:
    """First failing check of a release line, or null for a good line."""

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (strip_space(c) == "")

    t, f = F.col("time"), F.col("frequency")
    period_ok = (
        ((f == "M") & t.rlike(MONTH_LABEL_RE))
        | ((f == "Q") & t.rlike(QUARTER_LABEL_RE))
        | ((f == "A") & t.rlike(YEAR_LABEL_RE))
    )
    return (
        F.when(blank("subject") | blank("location") | blank("time") | blank("frequency"), "missing_field")
        .when(~f.isin("M", "Q", "A"), "bad_frequency")
        .when(~period_ok, "bad_period")
        .when(F.isnan("value"), "bad_value")
    )


def validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every release line once, with the reason it is bad or null."""
    rows = read_table(spark, data_dir, "release_rows")
    return release_lines(rows).withColumn("reason", validation_reason())


def release_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines bad release lines with a reason; stores the good ones.

    Writes the quarantine table and the valid lines, and returns the stored
    quarantine table.
    """
    checked = validated_lines(spark, data_dir)
    replace_snapshot(
        checked.where(F.col("reason").isNull()).drop("reason"),
        "release_valid_lines",
        data_dir,
        partition_by=["dataset", "release"],
    )
    bad = checked.where(F.col("reason").isNotNull()).select(*LINE_ID, "reason")
    return replace_snapshot(bad, "release_quarantine", data_dir)


def approx_distinct_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct indicator keys per dataset release.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one
    sketch per release and task, whatever the number of lines.
    """
    rows = read_table(spark, data_dir, "release_rows")
    key = F.struct(*[F.col(c) for c in ["subject", "location", "frequency", "measure", "time"]])
    return rows.groupBy("dataset", "release").agg(F.approx_count_distinct(key, rsd).alias("approx_keys"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over tables registered as views
# under their own names.

RELEASE_LINES_CTE = """
lines AS (
    SELECT * FROM release_rows
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) = 1
)"""

PER_RELEASE_CTE = """
per_release AS (
    SELECT dataset, subject, location, frequency, measure, "time", release, avg(value) AS value
    FROM lines WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY dataset, subject, location, frequency, measure, "time", release
)"""


def current_values_cte(as_of: str | None = None) -> str:
    """DuckDB CTEs ending in ``current`` (the current value of each key)."""
    only = f"AND release <= '{as_of}'" if as_of else ""
    return f"""WITH {RELEASE_LINES_CTE},
per_release AS (
    SELECT dataset, subject, location, frequency, measure, "time", release, avg(value) AS value
    FROM lines WHERE value IS NOT NULL AND NOT isnan(value) {only}
    GROUP BY dataset, subject, location, frequency, measure, "time", release
),
current AS (
    SELECT dataset, subject, location, frequency, measure, "time",
           max(release) AS release, arg_max(value, release) AS value
    FROM per_release
    GROUP BY dataset, subject, location, frequency, measure, "time"
)"""


# Current value per key from the newest release holding a usable value.
CURRENT_VALUES_SQL = current_values_cte() + """
SELECT dataset, subject, location, frequency, measure, "time", release, value FROM current"""

# The same, counting only releases up to 2025-12.
VINTAGE_AS_OF_SQL = current_values_cte("2025-12") + """
SELECT dataset, subject, location, frequency, measure, "time", release, value FROM current"""

# Lines of the latest release of each dataset.
LATEST_RELEASE_ROWS_SQL = f"""WITH {RELEASE_LINES_CTE}
SELECT dataset, release, file_name, line_no, subject, subject_name, location, country, "time",
       frequency, measure, unit, value, landed_at
FROM lines
WHERE release = (SELECT max(release) FROM release_rows r WHERE r.dataset = lines.dataset)"""

# Consecutive-release revisions of each key.
RELEASE_REVISIONS_SQL = f"""WITH {RELEASE_LINES_CTE}, {PER_RELEASE_CTE},
ordered AS (
    SELECT *, lag(release) OVER w AS prev_release, lag(value) OVER w AS prev_value
    FROM per_release
    WINDOW w AS (PARTITION BY dataset, subject, location, frequency, measure, "time" ORDER BY release)
)
SELECT dataset, subject, location, frequency, measure, "time", prev_release, release,
       prev_value, value, value - prev_value AS change
FROM ordered WHERE prev_release IS NOT NULL AND value <> prev_value"""

# Keys with several distinct usable values inside one release.
CONFLICTING_DUPLICATES_SQL = f"""WITH {RELEASE_LINES_CTE}
SELECT dataset, subject, location, frequency, measure, "time", release,
       count(DISTINCT CASE WHEN NOT isnan(value) THEN value END) AS n_values,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value,
       count(*) AS n_rows
FROM lines
GROUP BY dataset, subject, location, frequency, measure, "time", release
HAVING count(DISTINCT CASE WHEN NOT isnan(value) THEN value END) >= 2"""

# Landing delay of lines after their release month starts.
LANDING_LAG_REPORT_SQL = f"""WITH {RELEASE_LINES_CTE},
lagged AS (
    SELECT dataset, release, landed_at,
           date_diff('day', TRY_CAST(release || '-01' AS DATE), CAST(landed_at AS DATE)) AS lag_days
    FROM lines
)
SELECT dataset, release, count(*) AS n_rows, count(*) FILTER (WHERE lag_days > 45) AS n_late,
       max(lag_days) AS max_lag_days, max(landed_at) AS last_landed_at
FROM lagged GROUP BY dataset, release"""

# Typed start and end of each period label matching its frequency.
PERIOD_INDEX_SQL = """
WITH labels AS (
    SELECT DISTINCT frequency, "time" FROM release_rows
    WHERE (frequency = 'M' AND regexp_full_match("time", '[0-9]{4}-(0[1-9]|1[0-2])'))
       OR (frequency = 'Q' AND regexp_full_match("time", '[0-9]{4}-Q[1-4]'))
       OR (frequency = 'A' AND regexp_full_match("time", '[0-9]{4}'))
),
starts AS (
    SELECT frequency, "time",
        CASE frequency
            WHEN 'M' THEN make_date(CAST(left("time", 4) AS INT), CAST(substr("time", 6, 2) AS INT), 1)
            WHEN 'Q' THEN make_date(CAST(left("time", 4) AS INT), CAST(substr("time", 7, 1) AS INT) * 3 - 2, 1)
            ELSE make_date(CAST(left("time", 4) AS INT), 1, 1) END AS period_start
    FROM labels
)
SELECT frequency, "time", period_start,
    CAST(CASE frequency
        WHEN 'M' THEN period_start + INTERVAL 1 MONTH - INTERVAL 1 DAY
        WHEN 'Q' THEN period_start + INTERVAL 3 MONTH - INTERVAL 1 DAY
        ELSE period_start + INTERVAL 12 MONTH - INTERVAL 1 DAY END AS DATE) AS period_end
FROM starts"""

# Lines whose location or subject code has no master entry.
UNMATCHED_CODES_REPORT_SQL = f"""WITH {RELEASE_LINES_CTE}
SELECT 'location' AS kind, location AS code, count(*) AS n_rows, count(DISTINCT release) AS n_releases
FROM lines WHERE NOT EXISTS (SELECT 1 FROM country_master c WHERE c.iso3 = lines.location)
GROUP BY location
UNION ALL
SELECT 'subject' AS kind, subject AS code, count(*) AS n_rows, count(DISTINCT release) AS n_releases
FROM lines WHERE NOT EXISTS (SELECT 1 FROM subject_labels s WHERE s.subject = lines.subject)
GROUP BY subject"""

# First failing check of each bad release line.
RELEASE_ROW_VALIDATION_SQL = f"""WITH {RELEASE_LINES_CTE},
checked AS (
    SELECT file_name, line_no,
        CASE
            WHEN subject IS NULL OR trim(subject) = '' OR location IS NULL OR trim(location) = ''
              OR "time" IS NULL OR trim("time") = '' OR frequency IS NULL OR trim(frequency) = ''
                THEN 'missing_field'
            WHEN frequency NOT IN ('M', 'Q', 'A') THEN 'bad_frequency'
            WHEN NOT ((frequency = 'M' AND regexp_full_match("time", '[0-9]{{4}}-(0[1-9]|1[0-2])'))
                   OR (frequency = 'Q' AND regexp_full_match("time", '[0-9]{{4}}-Q[1-4]'))
                   OR (frequency = 'A' AND regexp_full_match("time", '[0-9]{{4}}'))) THEN 'bad_period'
            WHEN isnan(value) THEN 'bad_value'
        END AS reason
    FROM lines
)
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"""
