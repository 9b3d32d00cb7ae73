"""Incremental refresh: fold newly landed files into stored history.

Each job reads a landed table as a file stream and runs once over whatever
has landed (``trigger(availableNow=True)``), then stops; a scheduler re-runs
it when files land.  Each micro-batch is reduced to its newest rows and
written as one more version of a stored table; nothing stored is read or
rewritten.  Readers apply the same reduction over all versions:

* its ordering columns are stored with each row, so the result does not
  depend on batch boundaries or the order in which files land;
* rows that are written twice, after a failure or a lost checkpoint, change
  nothing;
* the stream checkpoint sits next to the table in the shared store, so a
  restarted job resumes after the last committed batch;
* :func:`macropanel.sources.store.compact_history`, run now and then, keeps
  the number of versions to read small.

No watermark is used: a revision can be of any age, and state lives in the
stored table rather than in streaming state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.lookup import bounded_broadcast
from macropanel.plans.quotes import QUOTE_COLUMNS, newest_rows, table_rows_frame
from macropanel.plans.releases import KEY
from macropanel.plans.series import (
    MISSING_MARK,
    observation_rows,
    requested_series,
    successful,
)
from macropanel.sources.store import read_history, scope_name, store_root, table_dir, write_version
from macropanel.sources.tables import table_path


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed Parquet table: a folder of files, or one file.

    The schema comes from the files already landed; one file is read through
    its folder with a name filter, since file streams watch folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getFileStatus(p).isDirectory()


def checkpoint_dir(spark: SparkSession, name: str, source: str) -> str:
    """Stream checkpoint folder of a stored table in the shared store."""
    return f"{store_root(spark)}/streams/{scope_name(source)}/{name}/checkpoint"


def fold(
    spark: SparkSession,
    name: str,
    source_path: str,
    scope: str,
    newest: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Folds files landed since the last run into the stored table ``name`` and returns it.

    ``prepare`` turns landed rows into rows of the table and ``newest``
    reduces those to one per key; ``scope`` names the store folder.
    """
    folder = table_dir(spark, name, scope)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(newest(prepare(batch)), folder)

    query = (
        stream_source(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir(spark, name, scope))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = read_history(spark, folder)
    return newest(prepare(spark.read.parquet(source_path).limit(0)) if rows is None else rows)


# ---------------------------------------------------------------------------
# Release lines


RELEASE_STORE_COLUMNS = [*KEY, "release", "file_name", "line_no", "unit", "value"]


def newest_release_rows(rows: DataFrame) -> DataFrame:
    """Per key, the whole row of the greatest release, then the smallest
    (file_name, line_no); NaN values become null.

    Two aggregates, each combining map-side: the first line of each key and
    release, then the newest release of each key.  Landed copies and keys
    with many lines never meet in one task as raw rows.
    """
    row = F.struct("file_name", "line_no", "unit", "value")
    per_release = rows.groupBy(*KEY, "release").agg(F.min_by(row, F.struct("file_name", "line_no")).alias("_r"))
    newest = per_release.groupBy(*KEY).agg(F.max_by(F.struct("release", "_r"), "release").alias("_n"))
    return newest.select(
        *KEY,
        F.col("_n.release").alias("release"),
        *[F.col(f"_n._r.{c}").alias(c) for c in ["file_name", "line_no", "unit"]],
        F.nanvl(F.col("_n._r.value"), F.lit(None).cast("double")).alias("value"),
    )


def release_stream_upsert_from(
    spark: SparkSession, source_path: str, scope: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Folds the release lines landed at ``source_path``; ``scope`` names the store folder."""
    return fold(
        spark,
        "release_stream_table",
        source_path,
        scope,
        newest_release_rows,
        max_files_per_trigger=max_files_per_trigger,
    ).select(*RELEASE_STORE_COLUMNS)


def release_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds landed release lines, read as a stream, into the stored table
    where the newest release's row of each key wins whole."""
    return release_stream_upsert_from(spark, table_path(data_dir, "release_rows"), data_dir)


# ---------------------------------------------------------------------------
# Quote pages


def quote_incremental_refresh_from(
    spark: SparkSession, source_path: str, scope: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Folds the quote pages landed at ``source_path``; ``scope`` names the store folder."""
    return fold(
        spark,
        "quote_stream_history",
        source_path,
        scope,
        newest_rows,
        prepare=table_rows_frame,
        max_files_per_trigger=max_files_per_trigger,
    ).select("instrument", *QUOTE_COLUMNS)


def quote_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds landed quote pages, read as a stream, into stored daily history;
    the final table equals a full rebuild."""
    return quote_incremental_refresh_from(spark, table_path(data_dir, "quote_pages"), data_dir)


# ---------------------------------------------------------------------------
# Series observations


def usable_observations(responses: DataFrame) -> DataFrame:
    """Observations with a value of successful responses, with the response's order."""
    obs = observation_rows(successful(responses, "observations"), ["series_id", "requested_at", "response_id"])
    return obs.where(F.col("value").isNotNull() & (F.col("value") != MISSING_MARK) & (F.col("value") != "")).select(
        "series_id",
        F.try_to_date("date", "yyyy-MM-dd").alias("period"),
        F.col("value").try_cast("double").alias("value"),
        "requested_at",
        "response_id",
    )


def newest_observations(rows: DataFrame) -> DataFrame:
    """Per series and period, the value of the newest response."""
    best = F.max_by(F.struct("value", "requested_at", "response_id"), F.struct("requested_at", "response_id"))
    return rows.groupBy("series_id", "period").agg(best.alias("_b")).select("series_id", "period", "_b.*")


def series_incremental_refresh_from(
    spark: SparkSession,
    source_path: str,
    requested: DataFrame,
    scope: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Folds the responses landed at ``source_path``; ``scope`` names the store folder.

    All series are stored and the ``requested`` ones returned, so a series
    requested later comes with its whole history.
    """
    history = fold(
        spark,
        "series_stream_history",
        source_path,
        scope,
        newest_observations,
        prepare=usable_observations,
        max_files_per_trigger=max_files_per_trigger,
    )
    return history.join(bounded_broadcast(requested), "series_id", "left_semi").select("series_id", "period", "value")


def series_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds successful observation responses, read as a stream, into stored
    series history where the newest fetch holding each period wins."""
    return series_incremental_refresh_from(
        spark, table_path(data_dir, "api_responses"), requested_series(spark, data_dir), data_dir
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final tables.

# Newest-release row of every key, NaN shown as null.
RELEASE_STREAM_UPSERT_SQL = """
WITH lines AS (
    SELECT * FROM release_rows
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) = 1
)
SELECT dataset, subject, location, frequency, measure, "time", release, file_name, line_no, unit,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM lines
QUALIFY row_number() OVER (PARTITION BY dataset, subject, location, frequency, measure, "time"
                           ORDER BY release DESC, file_name, line_no) = 1"""

# Newest usable value of every requested series and period over all fetches.
SERIES_INCREMENTAL_REFRESH_SQL = """
WITH requested AS (
    SELECT DISTINCT regexp_replace(series_id, '^\\s+|\\s+$', '', 'g') AS series_id FROM series_master
),
items AS (
    SELECT series_id, requested_at, response_id,
           unnest(from_json(body, '{"observations": [{"date": "VARCHAR", "value": "VARCHAR"}]}').observations) AS o
    FROM api_responses
    WHERE endpoint = 'observations' AND status = 200 AND series_id IN (SELECT series_id FROM requested)
)
SELECT series_id, TRY_CAST(o.date AS DATE) AS period, TRY_CAST(o.value AS DOUBLE) AS value
FROM items WHERE o.value IS NOT NULL AND o.value <> '.' AND o.value <> ''
QUALIFY row_number() OVER (PARTITION BY series_id, TRY_CAST(o.date AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1"""
