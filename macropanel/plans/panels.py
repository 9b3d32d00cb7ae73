"""Labelled indicator panels from the latest provider release.

Leading indicators and short-term indicators arrive as release lines with
English names and 3-letter country codes.  These jobs keep the latest
release, attach Korean country and indicator names from the master sheets,
average each panel cell and publish a long table, a wide panel and the
subject master lists.

The pivot rules of a spreadsheet pivot are kept on purpose: a row missing any
label (country name, income group, region or indicator name) is dropped
before the pivot, so a left join followed by the pivot acts as an inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.numbers import nan_to_null
from macropanel.operators.clean import drop_missing, filter_excluding, sort_rows, tag_constants
from macropanel.operators.lookup import enrich_country, translate_codes
from macropanel.operators.reshape import distinct_members, pivot_mean
from macropanel.plans.releases import RELEASE_LINES_CTE, latest_release_of, release_lines
from macropanel.sources.store import replace_snapshot
from macropanel.sources.tables import read_table

# Labels written on every row of the published panels: frequency "monthly"
# in Korean, and the provider name.
MONTHLY_KO = "월간"
PROVIDER = "OECD"

PANEL_INDEX = ["period", "country_ko", "country_en", "income_group", "region"]


def labelled_lines(
    spark: SparkSession, data_dir: str, dataset: str, exclude_unit: str | None, all_releases: bool = False
) -> DataFrame:
    """Lines of ``dataset`` with country and indicator labels: the latest
    release, or every release with ``all_releases``."""
    rows = read_table(spark, data_dir, "release_rows")
    if all_releases:
        rows = rows.where(F.col("dataset") == F.lit(dataset))
    else:
        rows = latest_release_of(rows, dataset)
    lines = release_lines(rows)
    if exclude_unit is not None:
        lines = filter_excluding(lines, "unit", exclude_unit)
    countries = read_table(spark, data_dir, "country_master")
    labels = read_table(spark, data_dir, "subject_labels")
    out = enrich_country(lines, countries, "location", "iso3", keep=["name_ko", "income_group", "region"])
    out = translate_codes(out, labels, "subject", keep=["label_ko"])
    return out.withColumn("value", nan_to_null("value"))


def panel_long(lines: DataFrame, by_frequency: bool, by_release: bool = False) -> DataFrame:
    """Mean per panel cell after dropping rows missing any label."""
    named = lines.select(
        *([F.col("release")] if by_release else []),
        F.col("time").alias("period"),
        *([F.col("frequency")] if by_frequency else []),
        F.col("name_ko").alias("country_ko"),
        F.col("country").alias("country_en"),
        "income_group",
        "region",
        F.col("label_ko").alias("indicator"),
        "value",
    )
    named = drop_missing(named)
    keys = [
        *(["release"] if by_release else []),
        *PANEL_INDEX[:1],
        *(["frequency"] if by_frequency else []),
        *PANEL_INDEX[1:],
        "indicator",
    ]
    return named.groupBy(*keys).agg(F.avg("value").alias("value"))


def leading_long_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled leading-indicator cells of the latest release (not stored)."""
    lines = labelled_lines(spark, data_dir, "leading", exclude_unit="Percentage")
    out = tag_constants(panel_long(lines, by_frequency=False), frequency=MONTHLY_KO, provider=PROVIDER)
    return out.select(*PANEL_INDEX, "frequency", "provider", "indicator", "value")


def short_term_long_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled short-term cells of the latest release (not stored)."""
    lines = labelled_lines(spark, data_dir, "short_term", exclude_unit=None)
    out = tag_constants(panel_long(lines, by_frequency=True), provider=PROVIDER)
    return out.select("period", "frequency", *PANEL_INDEX[1:], "provider", "indicator", "value")


def leading_indicator_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled leading-indicator panel as each release published it:
    the long panel of every release, keyed by release, for comparing how
    published cells changed from one release to the next."""
    lines = labelled_lines(spark, data_dir, "leading", exclude_unit="Percentage", all_releases=True)
    out = tag_constants(panel_long(lines, by_frequency=False, by_release=True), frequency=MONTHLY_KO, provider=PROVIDER)
    return out.select("release", *PANEL_INDEX, "frequency", "provider", "indicator", "value")


def short_term_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled short-term panel as each release published it, keyed by
    release, all units, averaged over measures and duplicates."""
    lines = labelled_lines(spark, data_dir, "short_term", exclude_unit=None, all_releases=True)
    out = tag_constants(panel_long(lines, by_frequency=True, by_release=True), provider=PROVIDER)
    return out.select("release", "period", "frequency", *PANEL_INDEX[1:], "provider", "indicator", "value")


def leading_indicator_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest leading-indicator release without percentage units, labelled and
    averaged per panel cell; stored as the panel snapshot."""
    return replace_snapshot(leading_long_frame(spark, data_dir), "leading_indicator_long", data_dir)


def leading_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide leading-indicator panel: a row per period and labelled country, a
    column per Korean indicator label."""
    long = leading_long_frame(spark, data_dir)
    wide = pivot_mean(long, [*PANEL_INDEX, "frequency", "provider"], "indicator", "value")
    return replace_snapshot(wide, "leading_indicator_panel", data_dir)


def short_term_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest short-term release, labelled, averaged per panel cell over
    measures and duplicates, with no unit filter; stored as a snapshot."""
    return replace_snapshot(short_term_long_frame(spark, data_dir), "short_term_long", data_dir)


def short_term_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide short-term panel: a row per period, labelled country and
    frequency, a column per Korean indicator label."""
    long = short_term_long_frame(spark, data_dir)
    index = ["period", "frequency", *PANEL_INDEX[1:], "provider"]
    wide = pivot_mean(long, index, "indicator", "value")
    return replace_snapshot(wide, "short_term_panel", data_dir)


def leading_indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject, name and unit of the latest leading release, before
    any unit filter; replaces the stored subject master."""
    rows = read_table(spark, data_dir, "release_rows")
    cat = distinct_members(latest_release_of(rows, "leading"), ["subject", "subject_name", "unit"])
    return replace_snapshot(cat, "leading_subject_master", data_dir)


def short_term_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject, name, measure and unit of all short-term releases,
    sorted ascending with nulls last; replaces the stored master list."""
    cols = ["subject", "subject_name", "measure", "unit"]
    rows = read_table(spark, data_dir, "release_rows").where(F.col("dataset") == "short_term")
    stored = replace_snapshot(sort_rows(distinct_members(rows, cols), cols), "short_term_subject_master", data_dir)
    return sort_rows(stored, cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _labelled_sql(dataset: str, unit_filter: str) -> str:
    return f"""WITH {RELEASE_LINES_CTE},
latest AS (
    SELECT * FROM lines WHERE dataset = '{dataset}'
      AND release = (SELECT max(release) FROM release_rows WHERE dataset = '{dataset}') {unit_filter}
),
j AS (
    SELECT l."time", l.frequency, c.name_ko, l.country, c.income_group, c.region, s.label_ko,
           CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value
    FROM latest l
    LEFT JOIN country_master c ON l.location IS NOT DISTINCT FROM c.iso3
    LEFT JOIN (SELECT DISTINCT * FROM subject_labels) s ON l.subject = s.subject
)"""


# Labelled leading-indicator cells of the latest release, without percentages.
LEADING_INDICATOR_LONG_SQL = _labelled_sql("leading", "AND unit IS DISTINCT FROM 'Percentage'") + f"""
SELECT "time" AS period, name_ko AS country_ko, country AS country_en, income_group, region,
       '{MONTHLY_KO}' AS frequency, '{PROVIDER}' AS provider, label_ko AS indicator, avg(value) AS value
FROM j
WHERE "time" IS NOT NULL AND name_ko IS NOT NULL AND country IS NOT NULL AND income_group IS NOT NULL
  AND region IS NOT NULL AND label_ko IS NOT NULL AND value IS NOT NULL
GROUP BY "time", name_ko, country, income_group, region, label_ko"""

# Labelled short-term cells of the latest release, all units.
SHORT_TERM_LONG_SQL = _labelled_sql("short_term", "") + f"""
SELECT "time" AS period, frequency, name_ko AS country_ko, country AS country_en, income_group, region,
       '{PROVIDER}' AS provider, label_ko AS indicator, avg(value) AS value
FROM j
WHERE "time" IS NOT NULL AND frequency IS NOT NULL AND name_ko IS NOT NULL AND country IS NOT NULL
  AND income_group IS NOT NULL AND region IS NOT NULL AND label_ko IS NOT NULL AND value IS NOT NULL
GROUP BY "time", frequency, name_ko, country, income_group, region, label_ko"""

# Subject master list of the latest leading release.
LEADING_INDICATOR_CATALOG_SQL = """
SELECT DISTINCT subject, subject_name, unit FROM release_rows
WHERE dataset = 'leading' AND release = (SELECT max(release) FROM release_rows WHERE dataset = 'leading')"""

# Subject master list of all short-term releases, sorted.
SHORT_TERM_CATALOG_SQL = """
SELECT DISTINCT subject, subject_name, measure, unit FROM release_rows WHERE dataset = 'short_term'
ORDER BY subject NULLS LAST, subject_name NULLS LAST, measure NULLS LAST, unit NULLS LAST"""

# Labelled leading-indicator cells of every release, without percentages.
LEADING_INDICATOR_VINTAGES_SQL = f"""WITH {RELEASE_LINES_CTE},
rel AS (SELECT * FROM lines WHERE dataset = 'leading' AND unit IS DISTINCT FROM 'Percentage'),
j AS (
    SELECT l.release, l."time", c.name_ko, l.country, c.income_group, c.region, s.label_ko,
           CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value
    FROM rel l
    LEFT JOIN country_master c ON l.location IS NOT DISTINCT FROM c.iso3
    LEFT JOIN (SELECT DISTINCT * FROM subject_labels) s ON l.subject = s.subject
)
SELECT release, "time" AS period, name_ko AS country_ko, country AS country_en, income_group, region,
       '{MONTHLY_KO}' AS frequency, '{PROVIDER}' AS provider, label_ko AS indicator, avg(value) AS value
FROM j
WHERE "time" IS NOT NULL AND name_ko IS NOT NULL AND country IS NOT NULL AND income_group IS NOT NULL
  AND region IS NOT NULL AND label_ko IS NOT NULL AND value IS NOT NULL
GROUP BY release, "time", name_ko, country, income_group, region, label_ko"""

# Labelled short-term cells of every release, all units.
SHORT_TERM_VINTAGES_SQL = f"""WITH {RELEASE_LINES_CTE},
rel AS (SELECT * FROM lines WHERE dataset = 'short_term'),
j AS (
    SELECT l.release, l."time", l.frequency, c.name_ko, l.country, c.income_group, c.region, s.label_ko,
           CASE WHEN isnan(l.value) THEN NULL ELSE l.value END AS value
    FROM rel l
    LEFT JOIN country_master c ON l.location IS NOT DISTINCT FROM c.iso3
    LEFT JOIN (SELECT DISTINCT * FROM subject_labels) s ON l.subject = s.subject
)
SELECT release, "time" AS period, frequency, name_ko AS country_ko, country AS country_en, income_group, region,
       '{PROVIDER}' AS provider, label_ko AS indicator, avg(value) AS value
FROM j
WHERE "time" IS NOT NULL AND frequency IS NOT NULL AND name_ko IS NOT NULL AND country IS NOT NULL
  AND income_group IS NOT NULL AND region IS NOT NULL AND label_ko IS NOT NULL AND value IS NOT NULL
GROUP BY release, "time", frequency, name_ko, country, income_group, region, label_ko"""
