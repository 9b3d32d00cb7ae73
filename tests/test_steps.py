"""Side effects jobs promise: stored tables, exports, skips and failures."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from macropanel.plans import cubes, masters, quotes, releases, workbooks
from macropanel.sources import store
from macropanel.sources.tables import read_table


def _land(spark, base: str, **tables) -> str:
    """Copies ``base`` tables into a fresh folder, replacing the given ones."""
    folder = tempfile.mkdtemp(prefix="landed-")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        df = tables.get(name) or spark.read.parquet(path)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_country_import_replaces_stored_sheet(spark, sf_small):
    folder = store.table_dir(spark, "country_import", sf_small)
    before = store.list_versions(spark, folder)
    out = masters.country_master_import(spark, sf_small)
    after = store.list_versions(spark, folder)
    assert len(after) == len(before) + 1
    assert out.count() == read_table(spark, sf_small, "country_master").count()
    assert out.where(F.col("alpha2") == "NA").count() >= 1


def test_pmi_export_is_a_labelled_csv_with_header(spark, sf_small):
    out = cubes.pmi_cube(spark, sf_small, vintage="202012")
    path = os.path.join(store.store_root(spark), "exports", store.scope_name(sf_small), "pmi_cube", "vintage=202012")
    files = glob.glob(os.path.join(path.replace("file:", ""), "*.csv"))
    assert files
    with open(files[0], encoding="utf-8") as f:
        assert f.readline().strip() == "period,country,indicator,frequency,value"
    assert out.count() == cubes.pmi_frame(spark, sf_small).count()


def test_validation_writes_quarantine_and_valid_lines(spark, odd_dir):
    bad = releases.release_row_validation(spark, odd_dir)
    valid = store.read_latest(spark, store.table_dir(spark, "release_valid_lines", odd_dir))
    n_lines = read_table(spark, odd_dir, "release_rows").dropDuplicates(["file_name", "line_no"]).count()
    assert bad.count() + valid.count() == n_lines
    assert valid.join(bad, ["file_name", "line_no"]).count() == 0


def test_unreadable_price_fails(spark, sf_small):
    cells = read_table(spark, sf_small, "workbook_cells")
    # Made-up corrupted price cell for this test.
    broken = cells.withColumn(
        "cell",
        F.when(
            (F.col("file_name") == workbooks.COMMODITY_FILE) & (F.col("row_idx") == 200) & (F.col("col_idx") == 2),
            F.lit("12,3x"),
        ).otherwise(F.col("cell")),
    )
    folder = _land(spark, sf_small, workbook_cells=broken)
    with pytest.raises(Exception, match="not a price"):
        workbooks.commodity_price_long(spark, folder).collect()


def test_disabled_and_uncatalogued_workbooks_add_nothing(spark, sf_small):
    cat = read_table(spark, sf_small, "monitor_catalog")
    long = workbooks.monitor_long(spark, sf_small)
    enabled = {r.dataset for r in cat.where(F.col("status") == workbooks.IN_USE).collect()}
    assert {r.dataset for r in long.select("dataset").distinct().collect()} <= enabled
    # Disabling every entry leaves nothing to consolidate.
    folder = _land(spark, sf_small, monitor_catalog=cat.withColumn("status", F.lit("off")))
    assert workbooks.monitor_long(spark, folder).count() == 0


def test_quote_history_writes_a_new_version_each_run(spark, sf_small):
    folder = store.table_dir(spark, "quote_history", sf_small)
    first = sorted(map(tuple, quotes.quote_history(spark, sf_small).collect()))
    n = len(store.list_versions(spark, folder))
    second = sorted(map(tuple, quotes.quote_history(spark, sf_small).collect()))
    assert len(store.list_versions(spark, folder)) == n + 1
    assert first == second
