"""Single-series statistics API: landed responses to observations and metadata.

Each stored API response is one row with its JSON body.  A series can be
fetched many times (one series far more often than others), fetches fail,
and later fetches revise values.  Bodies are large, so the jobs first decide
which responses they need from the small columns (series, time, id, status)
with map-side partial aggregates, and only then parse the chosen bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel.functions.text import coverage_label, strip_space
from macropanel.operators.clean import drop_missing
from macropanel.operators.history import value_versions
from macropanel.operators.lookup import bounded_broadcast, keep_listed
from macropanel.operators.reshape import pivot_mean
from macropanel.sources.store import read_latest, replace_snapshot, table_dir, write_version
from macropanel.sources.tables import read_table

OBSERVATIONS_BODY = T.StructType(
    [
        T.StructField(
            "observations",
            T.ArrayType(T.StructType([T.StructField("date", T.StringType()), T.StructField("value", T.StringType())])),
        )
    ]
)

# Attributes kept from a series record, in output order.
KEPT_ATTRIBUTES = [
    "title",
    "observation_start",
    "observation_end",
    "frequency_short",
    "seasonal_adjustment",
    "units",
    "last_updated",
]
# Attributes a series record carries that the metadata table does not keep.
DROPPED_ATTRIBUTES = [
    "realtime_start",
    "realtime_end",
    "frequency",
    "seasonal_adjustment_short",
    "popularity",
    "notes",
    "units_short",
]

SERIES_BODY = T.StructType(
    [
        T.StructField(
            "seriess",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.StringType())]
                    + [T.StructField(a, T.StringType()) for a in KEPT_ATTRIBUTES + DROPPED_ATTRIBUTES]
                )
            ),
        )
    ]
)

# Observation value text meaning "no value".
MISSING_MARK = "."


def requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested series ids, surrounding white space removed."""
    master = read_table(spark, data_dir, "series_master")
    return master.select(strip_space("series_id").alias("series_id")).distinct()


def successful(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of one endpoint that returned HTTP 200."""
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def newest_response_ids(responses: DataFrame) -> DataFrame:
    """Id of the newest response per series (greatest requested_at, then id).

    A ``max(struct)`` aggregate combines map-side, so a series fetched far
    more often than others costs one partial row per task, not a hot group.
    """
    newest = F.max(F.struct("requested_at", "response_id")).alias("_n")
    return responses.groupBy("series_id").agg(newest).select(F.col("_n.response_id").alias("response_id"))


def newest_successful(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Newest successful ``endpoint`` response of every requested series."""
    responses = read_table(spark, data_dir, "api_responses")
    ok = keep_listed(successful(responses, endpoint), requested_series(spark, data_dir), "series_id")
    ids = newest_response_ids(ok.select("series_id", "requested_at", "response_id"))
    return ok.join(bounded_broadcast(ids), "response_id", "left_semi")


def observation_rows(responses: DataFrame, keep: list[str], empty: bool = False) -> DataFrame:
    """One row per observation of each response: ``date`` and ``value`` text.

    With ``empty``, a response without observations gives one row of nulls.
    """
    parsed = responses.select(*keep, F.from_json("body", OBSERVATIONS_BODY).alias("_b"))
    rows = F.inline_outer if empty else F.inline
    return parsed.select(*keep, rows(F.col("_b.observations")))


def is_usable_text(c: str = "value") -> F.Column:
    """True for observation text that holds a value (not null, empty or the missing mark)."""
    return F.col(c).isNotNull() & (F.col(c) != MISSING_MARK) & (F.col(c) != "")


def observation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of the newest successful response of each requested series."""
    obs = observation_rows(newest_successful(spark, data_dir, "observations"), ["series_id"])
    return obs.where(is_usable_text()).select(
        "series_id",
        F.try_to_date("date", "yyyy-MM-dd").alias("period"),
        F.col("value").try_cast("double").alias("value"),
    )


def series_observations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the observation table of every requested series from its
    newest successful response; the result replaces the stored table."""
    return replace_snapshot(observation_frame(spark, data_dir), "series_observations", data_dir)


def series_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested series without a successful observation response, with the
    number of attempts and the status of the newest attempt."""
    responses = read_table(spark, data_dir, "api_responses")
    obs = responses.where(F.col("endpoint") == "observations").select(
        "series_id", "requested_at", "response_id", "status"
    )
    per_series = obs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("requested_at", "response_id", "status")).alias("_last"),
        F.max((F.col("status") == 200).cast("int")).alias("_ok"),
    )
    req = requested_series(spark, data_dir)
    joined = req.join(per_series, "series_id", "left")
    return joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0).select(
        "series_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_last.status").alias("last_status"),
    )


def series_records(responses: DataFrame) -> DataFrame:
    """Attribute record of each response with its fetch order; a response without one gives no row."""
    parsed = responses.select(
        "series_id", "requested_at", "response_id", F.from_json("body", SERIES_BODY).alias("_b")
    )
    rec = parsed.select("series_id", "requested_at", "response_id", F.get(F.col("_b.seriess"), 0).alias("_r"))
    return rec.where(F.col("_r").isNotNull()).select(
        "series_id", *[F.col(f"_r.{a}").alias(a) for a in KEPT_ATTRIBUTES], "requested_at", "response_id"
    )


def metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest series record of each requested series with its fetch order."""
    return series_records(newest_successful(spark, data_dir, "series"))


# Attributes whose change redefines a series.
DEFINING_ATTRIBUTES = ["title", "frequency_short", "units", "seasonal_adjustment"]


def series_meta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the attributes that define a requested series, with its validity.

    A provider may redefine a series without notice, for instance change its
    units.  All successful fetches count, by time of request, whatever order
    they landed in.
    """
    fetched = successful(read_table(spark, data_dir, "api_responses"), "series")
    fetched = keep_listed(fetched, requested_series(spark, data_dir), "series_id")
    day = F.to_date("requested_at")
    return value_versions(
        series_records(fetched), "series_id", DEFINING_ATTRIBUTES, ["requested_at", "response_id"], day
    )


def series_meta_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the newest attribute record of each requested series into the
    stored metadata; the newest fetch wins whole, whatever order batches
    arrive in, because the fetch time travels with each stored row."""
    folder = table_dir(spark, "series_metadata", data_dir)
    fresh = metadata_records(spark, data_dir)
    old = read_latest(spark, folder)
    merged = fresh if old is None else fresh.unionByName(old.select(*fresh.columns))
    w = Window.partitionBy("series_id").orderBy(F.col("requested_at").desc(), F.col("response_id").desc())
    newest = merged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    stored = write_version(newest, folder)
    return stored.select("series_id", *KEPT_ATTRIBUTES)


def panel_long_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations joined to every curated master row of their series."""
    master = read_table(spark, data_dir, "series_master").select(
        "seq",
        strip_space("series_id").alias("series_id"),
        "indicator_name",
        coverage_label("observation_start", "observation_end").alias("coverage"),
        "frequency_short",
        "seasonal_adjustment",
    )
    obs = observation_frame(spark, data_dir)
    joined = obs.join(bounded_broadcast(master), "series_id", "inner")
    keys = ["seq", "series_id", "indicator_name", "coverage", "frequency_short", "seasonal_adjustment", "period"]
    return drop_missing(joined, [*keys, "value"]).groupBy(*keys).agg(F.avg("value").alias("value"))


def series_panel_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the curated series panel: one row per master row and
    period, with the coverage label ``start~end``."""
    return panel_long_frame(spark, data_dir)


def series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide series panel: metadata and period as key, one column per
    indicator name.  The series id stays in the key, so each row fills one
    indicator column; the long form is the compact alternative."""
    long = panel_long_frame(spark, data_dir)
    index = ["seq", "series_id", "coverage", "frequency_short", "seasonal_adjustment", "period"]
    return replace_snapshot(pivot_mean(long, index, "indicator_name", "value"), "series_panel", data_dir)


def previous_fetches(responses: DataFrame) -> DataFrame:
    """``(response_id, prev_response_id)``: each fetch and the fetch just
    before it in its series, ordered by ``requested_at`` then id.

    Fetches are ordered within (series, day) buckets, and the first fetch of
    a day takes the last fetch of the series' previous day from one summary
    row per series and day.  A series fetched far more often than others is
    thus spread over its days instead of sorted in one task.
    """
    resp = responses.select("series_id", "requested_at", "response_id").withColumn(
        "_day", F.to_date("requested_at")
    )
    in_day = Window.partitionBy("series_id", "_day").orderBy("requested_at", "response_id")
    resp = resp.withColumn("_prev_in_day", F.lag("response_id").over(in_day))
    days = resp.groupBy("series_id", "_day").agg(F.max(F.struct("requested_at", "response_id")).alias("_last"))
    by_day = Window.partitionBy("series_id").orderBy("_day")
    days = days.select("series_id", "_day", F.lag(F.col("_last.response_id")).over(by_day).alias("_prev_day"))
    linked = resp.join(days, ["series_id", "_day"], "inner")
    return linked.select(
        "response_id", F.coalesce("_prev_in_day", "_prev_day").alias("prev_response_id")
    ).where(F.col("prev_response_id").isNotNull())


def series_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that changed between consecutive successful fetches of a series.

    Each fetch is paired with the one before it (:func:`previous_fetches`);
    observations are then matched on (series, period, response), which
    spreads a heavily fetched series over its periods and fetches.
    """
    responses = successful(read_table(spark, data_dir, "api_responses"), "observations")
    obs = observation_rows(responses, ["series_id", "response_id"]).where(is_usable_text())
    obs = obs.select(
        "series_id",
        "response_id",
        F.try_to_date("date", "yyyy-MM-dd").alias("period"),
        F.col("value").try_cast("double").alias("value"),
    ).where(F.col("value").isNotNull())
    cur = obs.join(previous_fetches(responses), "response_id", "inner")
    prev = obs.select(
        "series_id",
        "period",
        F.col("response_id").alias("prev_response_id"),
        F.col("value").alias("prev_value"),
    )
    pairs = cur.join(prev, ["series_id", "period", "prev_response_id"], "inner")
    return pairs.where(F.col("value") != F.col("prev_value")).select(
        "series_id",
        "period",
        "prev_response_id",
        "response_id",
        "prev_value",
        "value",
        (F.col("value") - F.col("prev_value")).alias("change"),
    )


def series_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last period, usable and missing counts of each requested
    series in its newest successful observation response."""
    obs = observation_rows(newest_successful(spark, data_dir, "observations"), ["series_id"], empty=True)
    missing = F.col("value").isin(MISSING_MARK, "")
    return obs.groupBy("series_id").agg(
        F.min(F.try_to_date("date", "yyyy-MM-dd")).alias("first_period"),
        F.max(F.try_to_date("date", "yyyy-MM-dd")).alias("last_period"),
        F.count(F.when(is_usable_text(), True)).alias("n_obs"),
        F.count(F.when(missing, True)).alias("n_missing"),
    )


def series_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean and count of each refreshed series' observations, so daily
    and weekly series line up with monthly ones."""
    obs = observation_frame(spark, data_dir)
    return obs.groupBy("series_id", F.trunc("period", "month").alias("month")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_obs")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_REQUESTED_CTE = """
requested AS (
    SELECT DISTINCT regexp_replace(series_id, '^\\s+|\\s+$', '', 'g') AS series_id FROM series_master
),
ok_obs AS (
    SELECT * FROM api_responses WHERE endpoint = 'observations' AND status = 200
),
newest_obs AS (
    SELECT * FROM ok_obs WHERE series_id IN (SELECT series_id FROM requested)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY requested_at DESC, response_id DESC) = 1
),
newest_items AS (
    SELECT series_id, unnest(from_json(body, '{"observations": [{"date": "VARCHAR", "value": "VARCHAR"}]}').observations) AS o
    FROM newest_obs
)"""

_OBS_CTE = "WITH " + _REQUESTED_CTE + """,
obs AS (
    SELECT series_id, TRY_CAST(o.date AS DATE) AS period, TRY_CAST(o.value AS DOUBLE) AS value
    FROM newest_items WHERE o.value IS NOT NULL AND o.value <> '.' AND o.value <> ''
)"""

# Observations of each requested series' newest successful response.
SERIES_OBSERVATIONS_REFRESH_SQL = _OBS_CTE + """
SELECT series_id, period, value FROM obs"""

# Requested series with no successful observation response.
SERIES_LOAD_REPORT_SQL = "WITH " + _REQUESTED_CTE + """,
att AS (
    SELECT series_id, count(*) AS attempts,
           arg_max(status, (requested_at, response_id)) AS last_status,
           max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok
    FROM api_responses WHERE endpoint = 'observations' GROUP BY series_id
)
SELECT r.series_id, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM requested r LEFT JOIN att a ON r.series_id = a.series_id
WHERE coalesce(a.ok, 0) = 0"""

# Newest series record of each requested series, seven attributes dropped.
SERIES_META_REFRESH_SQL = "WITH " + _REQUESTED_CTE + """,
newest AS (
    SELECT * FROM api_responses
    WHERE endpoint = 'series' AND status = 200 AND series_id IN (SELECT series_id FROM requested)
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT series_id,
    json_extract_string(body, '$.seriess[0].title') AS title,
    json_extract_string(body, '$.seriess[0].observation_start') AS observation_start,
    json_extract_string(body, '$.seriess[0].observation_end') AS observation_end,
    json_extract_string(body, '$.seriess[0].frequency_short') AS frequency_short,
    json_extract_string(body, '$.seriess[0].seasonal_adjustment') AS seasonal_adjustment,
    json_extract_string(body, '$.seriess[0].units') AS units,
    json_extract_string(body, '$.seriess[0].last_updated') AS last_updated
FROM newest WHERE json_extract(body, '$.seriess[0]') IS NOT NULL"""

# Runs of equal title, frequency, units and adjustment over all fetches of each requested series.
SERIES_META_HISTORY_SQL = "WITH " + _REQUESTED_CTE + """,
records AS (
    SELECT series_id, requested_at, response_id,
        json_extract_string(body, '$.seriess[0].title') AS title,
        json_extract_string(body, '$.seriess[0].frequency_short') AS frequency_short,
        json_extract_string(body, '$.seriess[0].units') AS units,
        json_extract_string(body, '$.seriess[0].seasonal_adjustment') AS seasonal_adjustment
    FROM api_responses
    WHERE endpoint = 'series' AND status = 200 AND series_id IN (SELECT series_id FROM requested)
      AND json_extract(body, '$.seriess[0]') IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(response_id) OVER w IS NULL
        OR (title, frequency_short, units, seasonal_adjustment) IS DISTINCT FROM
           (lag(title) OVER w, lag(frequency_short) OVER w, lag(units) OVER w, lag(seasonal_adjustment) OVER w)
        THEN 1 ELSE 0 END AS starts
    FROM records WINDOW w AS (PARTITION BY series_id ORDER BY requested_at, response_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY series_id ORDER BY requested_at, response_id) AS version FROM marked
),
versions AS (
    SELECT series_id, CAST(version AS BIGINT) AS version, title, frequency_short, units, seasonal_adjustment,
           min(requested_at) AS valid_from, count(*) AS n_records
    FROM numbered GROUP BY ALL
)
SELECT series_id, version, title, frequency_short, units, seasonal_adjustment, valid_from,
       lead(valid_from) OVER (PARTITION BY series_id ORDER BY version) AS valid_to, n_records
FROM versions"""

# Observations joined to curated master rows, averaged per row and period.
SERIES_PANEL_LONG_SQL = _OBS_CTE + """,
m AS (
    SELECT seq, regexp_replace(series_id, '^\\s+|\\s+$', '', 'g') AS series_id, indicator_name,
           observation_start || '~' || observation_end AS coverage, frequency_short, seasonal_adjustment
    FROM series_master
)
SELECT m.seq, m.series_id, m.indicator_name, m.coverage, m.frequency_short, m.seasonal_adjustment,
       o.period, avg(o.value) AS value
FROM obs o JOIN m ON o.series_id = m.series_id
WHERE m.seq IS NOT NULL AND m.indicator_name IS NOT NULL AND m.coverage IS NOT NULL
  AND m.frequency_short IS NOT NULL AND m.seasonal_adjustment IS NOT NULL
  AND o.period IS NOT NULL AND o.value IS NOT NULL
GROUP BY ALL"""

# Value changes between consecutive successful fetches of every series.
SERIES_REVISION_REPORT_SQL = """
WITH ok AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY requested_at, response_id) AS fetch_no
    FROM api_responses WHERE endpoint = 'observations' AND status = 200
),
items AS (
    SELECT series_id, response_id, fetch_no,
           unnest(from_json(body, '{"observations": [{"date": "VARCHAR", "value": "VARCHAR"}]}').observations) AS o
    FROM ok
),
vals AS (
    SELECT series_id, response_id, fetch_no, TRY_CAST(o.date AS DATE) AS period, TRY_CAST(o.value AS DOUBLE) AS value
    FROM items WHERE o.value <> '.' AND o.value <> '' AND TRY_CAST(o.value AS DOUBLE) IS NOT NULL
)
SELECT b.series_id, b.period, a.response_id AS prev_response_id, b.response_id,
       a.value AS prev_value, b.value, b.value - a.value AS change
FROM vals b JOIN vals a ON a.series_id = b.series_id AND a.period = b.period AND a.fetch_no = b.fetch_no - 1
WHERE a.value <> b.value"""

# Span and counts of each requested series' newest successful response.
SERIES_COVERAGE_STATS_SQL = "WITH " + _REQUESTED_CTE + """
SELECT series_id, min(TRY_CAST(o.date AS DATE)) AS first_period, max(TRY_CAST(o.date AS DATE)) AS last_period,
       count(*) FILTER (WHERE o.value IS NOT NULL AND o.value <> '.' AND o.value <> '') AS n_obs,
       count(*) FILTER (WHERE o.value IN ('.', '')) AS n_missing
FROM newest_items GROUP BY series_id"""

# Monthly means of refreshed observations.
SERIES_MONTHLY_AVERAGE_SQL = _OBS_CTE + """
SELECT series_id, CAST(date_trunc('month', period) AS DATE) AS month, avg(value) AS value, count(*) AS n_obs
FROM obs GROUP BY ALL"""
