"""Incremental refresh laws: batch boundaries, landing order, restarts."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from macropanel.plans import quotes as q
from macropanel.sources.store import compact_history, list_versions, read_history
from macropanel.sources.tables import read_table, table_path
from macropanel.streaming import refresh as rf
from tests.conftest import assert_same_rows


def _land_in_parts(df, order_col, n_parts, reverse=False):
    """Writes ``df`` as ``n_parts`` files, one per range of ``order_col``."""
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    order = range(n_parts, 0, -1) if reverse else range(1, n_parts + 1)
    for i, p in enumerate(order):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_release_stream_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rf.release_stream_upsert(spark, data_dir), rf.RELEASE_STREAM_UPSERT_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_series_stream_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rf.series_incremental_refresh(spark, data_dir), rf.SERIES_INCREMENTAL_REFRESH_SQL, data_dir)


def test_quote_stream_equals_full_rebuild(spark, odd_dir):
    full = _rows(q.history_frame(spark, odd_dir))
    assert _rows(rf.quote_incremental_refresh(spark, odd_dir)) == full


@pytest.mark.parametrize("reverse", [False, True])
def test_batches_and_order_do_not_matter(spark, odd_dir, reverse):
    pages = read_table(spark, odd_dir, "quote_pages")
    landing = _land_in_parts(pages, "fetched_at", 4, reverse=reverse)
    scope = tempfile.mkdtemp(prefix="scope-")
    got = rf.quote_incremental_refresh_from(spark, landing, scope, max_files_per_trigger=1)
    assert _rows(got) == _rows(q.history_frame(spark, odd_dir))

    rows = read_table(spark, odd_dir, "release_rows")
    landing = _land_in_parts(rows, "landed_at", 3, reverse=reverse)
    got = rf.release_stream_upsert_from(spark, landing, scope, max_files_per_trigger=1)
    expected = rf.newest_release_rows(rows.dropDuplicates(["file_name", "line_no"]))
    assert _rows(got) == _rows(expected)


def test_restart_and_replay_change_nothing(spark, sf_small):
    scope = tempfile.mkdtemp(prefix="scope-")
    path = table_path(sf_small, "api_responses")
    req = rf.requested_series(spark, sf_small)
    first = _rows(rf.series_incremental_refresh_from(spark, path, req, scope))
    # A second run finds no new files and resumes from the checkpoint.
    again = _rows(rf.series_incremental_refresh_from(spark, path, req, scope))
    assert first == again
    # After a lost checkpoint all files are folded again into the table that is kept.
    fresh = tempfile.mkdtemp(prefix="checkpoint-")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rf, "checkpoint_dir", lambda *_: fresh)
        assert _rows(rf.series_incremental_refresh_from(spark, path, req, scope)) == first
    folder = rf.table_dir(spark, "series_stream_history", scope)
    assert len(list_versions(spark, folder)) == 2
    compact_history(spark, folder, rf.newest_observations)
    rows = read_history(spark, folder)
    assert rows.count() == rows.select("series_id", "period").distinct().count()
    assert _rows(rf.series_incremental_refresh_from(spark, path, req, scope)) == first


def test_series_requested_later_has_its_whole_history(spark, sf_small):
    scope = tempfile.mkdtemp(prefix="scope-")
    path = table_path(sf_small, "api_responses")
    req = rf.requested_series(spark, sf_small)
    few = spark.createDataFrame(req.orderBy("series_id").limit(3).collect(), req.schema)
    part = _rows(rf.series_incremental_refresh_from(spark, path, few, scope))
    whole = _rows(rf.series_incremental_refresh_from(spark, path, req, scope))
    assert whole == _rows(rf.series_incremental_refresh(spark, sf_small))
    assert set(part) < set(whole)
