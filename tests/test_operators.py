"""Operator and column-function rules on small rows built here (odd rows included)."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from macropanel.functions import numbers, periods, text
from macropanel.operators import clean, history, lookup, reshape
from macropanel.sources import csv_files, store


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_pivot_drops_null_keys_labels_and_values(spark):
    df = spark.createDataFrame(
        [("d1", "a", 1.0), ("d1", "a", 3.0), ("d1", None, 5.0), (None, "a", 7.0), ("d2", "b", None), ("d3", "c", float("nan"))],
        "key string, label string, value double",
    )
    out = reshape.pivot_mean(df, ["key"], "label", "value")
    assert out.columns == ["key", "a"]
    assert [tuple(r) for r in out.collect()] == [("d1", 2.0)]


def test_pivot_with_explicit_labels_keeps_empty_columns(spark):
    df = spark.createDataFrame([("d1", "a", 1.0)], "key string, label string, value double")
    out = reshape.pivot_mean(df, ["key"], "label", "value", labels=["b", "a"])
    assert out.columns == ["key", "a", "b"]
    assert tuple(out.first()) == ("d1", 1.0, None)


def test_labels_that_differ_in_case_get_columns_of_their_own(spark):
    long = spark.createDataFrame([(1, "Oil", 2.0), (1, "oil", 4.0), (1, "oil", 6.0)], "key int, label string, value double")
    wide = reshape.pivot_mean(long, ["key"], "label", "value")
    assert wide.columns == ["key", "Oil", "oil_2"]
    assert tuple(wide.first()) == (1, 2.0, 5.0)


def test_group_mean_skips_nan_and_keeps_all_null_rows(spark):
    df = spark.createDataFrame(
        [("d1", 1.0, None), ("d1", None, 2.0), ("d2", None, None), ("d1", float("nan"), None), (None, 9.0, 9.0)],
        "k string, x double, y double",
    )
    got = sorted(tuple(r) for r in reshape.group_mean(df, ["k"]).collect())
    assert got == [("d1", 1.0, 2.0), ("d2", None, None)]


def test_not_equal_keeps_missing(spark):
    df = spark.createDataFrame([("Index",), ("Percentage",), (None,)], "unit string")
    got = sorted((r[0] or "") for r in clean.filter_excluding(df, "unit", "Percentage").collect())
    assert got == ["", "Index"]


def test_dictionary_join_is_distinct_on_rows_and_null_safe(spark):
    obs = spark.createDataFrame([("S", 1.0), (None, 2.0)], "subject string, value double")
    dic = spark.createDataFrame([("S", "one"), ("S", "one"), ("S", "two"), (None, "nul")], "subject string, label string")
    out = lookup.translate_codes(obs, dic, "subject")
    got = sorted((r.subject or "", r.label) for r in out.collect())
    assert got == [("", "nul"), ("S", "one"), ("S", "two")]


def test_upsert_takes_whole_new_row(spark):
    new = spark.createDataFrame([("k1", None, 1), ("k1", 9, 2), ("k3", 3, 3)], "k string, v int, pos int")
    old = spark.createDataFrame([("k1", 1, 0), ("k2", 2, 0)], "k string, v int, pos int")
    out = history.upsert_new_wins(new, old, ["k"], [F.col("pos")])
    assert sorted((r.k, r.v) for r in out.collect()) == [("k1", None), ("k2", 2), ("k3", 3)]


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([("x", 1, None)], "id string, a int, b int")
    got = sorted(tuple(r) for r in reshape.melt(df, ["id"], "name", "value").collect())
    assert got == [("x", "a", 1.0), ("x", "b", None)]


def test_cube_to_long_averages_and_drops_all_null(spark):
    df = spark.createDataFrame([("p1", "c", 1.0), ("p1", "c", 3.0), ("p2", "c", None)], "p string, c string, value double")
    got = sorted(tuple(r) for r in reshape.cube_to_long(df, ["p", "c"]).collect())
    assert got == [("p1", "c", 2.0)]


def test_period_labels(spark):
    assert _one(spark, periods.month_label, "2020M01") == "2020-01"
    assert _one(spark, periods.month_label, "2020M1") == "2020-1"
    assert _one(spark, periods.quarter_end, "2020Q2") == "2020-06-30"
    assert _one(spark, periods.quarter_end, "2020Q5") is None
    assert _one(spark, periods.year_start, "2020.0") == "2020-01-01"
    df = spark.createDataFrame([("2020-Q3", "Q"), ("2021-13", "M"), ("2021-02", "M"), ("2019", "A"), ("2019", "M")], "t string, f string")
    got = [
        (r.s and r.s.isoformat(), r.e and r.e.isoformat())
        for r in df.select(periods.period_start("t", "f").alias("s"), periods.period_end("t", "f").alias("e")).collect()
    ]
    assert got == [("2020-07-01", "2020-09-30"), (None, None), ("2021-02-01", "2021-02-28"), ("2019-01-01", "2019-12-31"), (None, None)]


def test_label_cleanup_single_pass(spark):
    raw = "Tea,  avg ($/kg)-TEA"
    assert _one(spark, text.clean_item_label, raw) == "Tea, avg ($/kg)"
    assert _one(spark, text.clean_item_label, "\tA   B - x") == "A  B"
    assert _one(spark, lambda c: text.clean_item_label(c, cut_at_hyphen=False), " Oil-A ") == "Oil-A"


def test_split_parts_and_coverage(spark):
    df = spark.createDataFrame([("A: B: C",), ("A",), (None,)], "v string")
    got = [tuple(r) for r in df.select(*text.split_parts("v", ":", 2, limit=2)).collect()]
    assert got == [("A", " B: C"), ("A", None), (None, None)]
    cov = spark.createDataFrame([("2000-01-01", None), ("a", "b")], "s string, e string")
    assert [r[0] for r in cov.select(text.coverage_label("s", "e")).collect()] == [None, "a~b"]


def test_parse_number_strict_and_markers(spark):
    df = spark.createDataFrame([("1,234.5",), ("..",), (None,), (" 7 ",)], "v string")
    got = [r[0] for r in df.select(numbers.parse_number("v", markers=("..",))).collect()]
    assert got == [1234.5, None, None, 7.0]
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        bad.select(numbers.parse_number("v")).collect()
    assert bad.select(numbers.parse_number("v", strict=False)).first()[0] is None
    assert spark.createDataFrame([("1d",)], "v string").select(numbers.parse_number("v", strict=False)).first()[0] is None


def test_nan_mean(spark):
    df = spark.createDataFrame([("k", 1.0), ("k", float("nan"))], "k string, v double")
    assert reshape.group_mean(df, ["k"]).first()["v"] == 1.0


def test_drop_columns_matching_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a EXCL_1` int, `b excl_2` int, c int")
    assert clean.drop_columns_matching(df, ["EXCL_"]).columns == ["b excl_2", "c"]


def test_csv_scan_keeps_case_distinct_headers_and_na(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "release.csv")
    # Made-up release file with a doubled quote and the code NA.
    with open(path, "w", encoding="utf-8") as f:
        f.write('SUBJECT,Subject,LOCATION\nNA,"say ""hi"", ok",\n')
    df = csv_files.csv_scan(spark, path)
    assert df.columns == ["SUBJECT", "Subject__2", "LOCATION"]
    assert tuple(df.first()) == ("NA", 'say "hi", ok', None)


def test_latest_file_is_greatest_name(spark):
    folder = tempfile.mkdtemp(prefix="releases-")
    for name in ["2020-02.csv", "2020-01.csv"]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(f"TIME\n{name[:7]}\n")
    assert csv_files.latest_file_scan(spark, folder).first()["TIME"] == "2020-02"


def test_file_catalog_splits_stems(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    # Made-up workbook files; only their names matter here.
    for name in ["GDP,constant,SA.xlsx", "CPI.xlsx"]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"PK")
    got = sorted(tuple(r) for r in csv_files.file_catalog(spark, folder).collect())
    assert got == [("CPI", "CPI", None, None), ("GDP,constant,SA", "GDP", "constant", "SA")]


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([("a,b", "x"), (None, 'q"q')], "c1 string, c2 string")
    csv_files.csv_sink(df, folder + "/out")
    back = csv_files.csv_scan(spark, folder + "/out")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_store_versions_and_replay(spark):
    folder = tempfile.mkdtemp(prefix="store-") + "/t"
    assert store.read_latest(spark, folder) is None
    store.write_version(spark.range(3), folder)
    store.write_version(spark.range(5), folder)
    assert store.list_versions(spark, folder) == [0, 1]
    store.write_version(spark.range(7), folder, 1)
    assert store.read_latest(spark, folder).count() == 5


def test_bounded_broadcast_falls_back(spark):
    df = spark.range(10)
    assert lookup.bounded_broadcast(df, max_rows=100) is not df
    assert lookup.bounded_broadcast(df, max_rows=5) is df
    assert lookup.bounded_broadcast(df, max_bytes=50) is df
    n, size = lookup.lookup_size(spark.createDataFrame([("abc", None)], "a string, b string"))
    assert (n, size) == (1, 3 + 16)
    assert math.isclose(1.0, 1.0)


def test_observation_store_covers_every_provider(spark, sf_small):
    from macropanel.plans import observations as obs

    out = obs.observation_store(spark, sf_small)
    assert out.columns == obs.STORE_COLUMNS
    counts = {r.provider: r.n for r in out.groupBy("provider").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(counts) == {"OECD", "FRED", "World Bank", "IMF", "Knoema", "Investing"}
    assert out.count() == out.select("provider", "dataset", "series_id", "period").distinct().count()
    # Every commodity and unit with a price, counted in the landed file itself.
    wide = spark.read.parquet(f"{sf_small}/commodity_wide.parquet").toPandas()
    months = wide.set_index(["commodity_name", "unit_name"]).filter(regex=r"^y\d{4}m\d+$")
    assert counts["IMF"] == int(months.groupby(level=[0, 1]).mean().notna().sum().sum())
    assert out.where(F.col("period_start").isNull()).count() == 0


def test_replaced_versions_are_removed_but_for_the_last_two(spark, tmp_path):
    source = str(tmp_path)
    for n in range(4):
        stored = store.replace_snapshot(spark.range(n), "counts", source)
    folder = store.table_dir(spark, "counts", source)
    assert store.list_versions(spark, folder) == [2, 3] and stored.count() == 3
    # A version from another process stays.
    spark.range(9).write.parquet(store.version_path(folder, 0))
    store.replace_snapshot(spark.range(5), "counts", source)
    assert store.list_versions(spark, folder) == [0, 3, 4]


def test_compaction_leaves_what_readers_need(spark, tmp_path):
    folder = str(tmp_path / "history")
    for n in range(3):
        store.write_version(spark.range(n, n + 2), folder)
        store.compact_history(spark, folder, lambda rows: rows.distinct())
        assert store.read_history(spark, folder).distinct().count() == n + 2
    assert store.list_versions(spark, folder) == [2]
