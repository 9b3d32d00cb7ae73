"""Master sheets: country list, indicator catalogue, subject dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.text import split_parts
from macropanel.sources.store import replace_snapshot
from macropanel.sources.tables import read_table

COUNTRY_IMPORT_COLUMNS = ["iso3", "name_en", "long_name", "alpha2", "region", "income_group", "wb2_code"]


def country_import_frame(countries: DataFrame) -> DataFrame:
    """Country list columns unchanged; only an empty field becomes null.

    The two-letter code ``NA`` stays text.
    """
    return countries.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in COUNTRY_IMPORT_COLUMNS])


def country_master_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports the country list into the country master sheet, repeated rows
    kept; replaces the stored import sheet."""
    frame = country_import_frame(read_table(spark, data_dir, "country_master"))
    return replace_snapshot(frame, "country_import", data_dir)


def indicator_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the indicator list with its topic split once at the first
    ``:`` into area and (untrimmed) detail; replaces the stored sheet."""
    cat = read_table(spark, data_dir, "indicator_catalog")
    area, detail = split_parts("topic", ":", 2, limit=2)
    keep = [c for c in cat.columns if c != "topic"]
    frame = cat.select(*keep, area.alias("topic_area"), detail.alias("topic_detail"))
    return replace_snapshot(frame, "indicator_topics", data_dir)


def subject_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject codes that the dictionary maps to two or more Korean labels."""
    labels = read_table(spark, data_dir, "subject_labels")
    return (
        labels.groupBy("subject")
        .agg(
            F.array_sort(F.collect_set("label_ko")).alias("labels"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("labels") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# The country list with empty fields as null.
COUNTRY_MASTER_IMPORT_SQL = """
SELECT nullif(iso3, '') AS iso3, nullif(name_en, '') AS name_en, nullif(long_name, '') AS long_name,
       nullif(alpha2, '') AS alpha2, nullif(region, '') AS region, nullif(income_group, '') AS income_group,
       nullif(wb2_code, '') AS wb2_code
FROM country_master"""

# The indicator list with the topic split at its first colon.
INDICATOR_TOPICS_SQL = """
SELECT series_code, indicator_name, unit_of_measure, periodicity, base_period, aggregation_method, source,
       CASE WHEN topic IS NULL THEN NULL WHEN strpos(topic, ':') = 0 THEN topic
            ELSE substr(topic, 1, strpos(topic, ':') - 1) END AS topic_area,
       CASE WHEN strpos(topic, ':') = 0 THEN NULL ELSE substr(topic, strpos(topic, ':') + 1) END AS topic_detail
FROM indicator_catalog"""

# Subjects with more than one distinct Korean label.
SUBJECT_LABEL_CONFLICTS_SQL = """
SELECT subject, list_sort(list(DISTINCT label_ko) FILTER (WHERE label_ko IS NOT NULL)) AS labels, count(*) AS n_rows
FROM subject_labels GROUP BY subject
HAVING count(DISTINCT label_ko) >= 2"""
