"""Inputs at the edge of what the sources promise, with results written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from macropanel.functions.numbers import parse_number
from macropanel.functions.periods import MONTH_LABEL_RE
from macropanel.plans.series import observation_rows
from macropanel.sources.csv_files import csv_sink
from macropanel.sources.html_tables import parse_table


def test_table_after_a_container_with_an_unclosed_tag_is_not_taken():
    html = "<div id='results_box'><p>none today</div><table><tbody><tr><td>1</td></tr></tbody></table>"
    assert parse_table(html) == (False, [], [])


def test_table_beside_an_unclosed_tag_is_found():
    html = "<div id='results_box'><p>today<table><tbody><tr><td>1</td></tr></tbody></table></div>"
    assert parse_table(html) == (True, [], [["1"]])


def test_decimal_comma_is_an_error_where_no_thousands_commas_occur(spark):
    cells = spark.createDataFrame([("12,3",)], "cell string")
    assert cells.select(parse_number("cell")).first()[0] == 123.0
    with pytest.raises(Exception, match="not a number"):
        cells.select(parse_number("cell", thousands=False)).collect()


def test_period_with_a_line_break_is_no_month(spark):
    labels = spark.createDataFrame([("2020-01",), ("2020-01\n",)], "time string")
    assert [r[0] for r in labels.select(F.col("time").rlike(MONTH_LABEL_RE)).collect()] == [True, False]


def test_response_without_observations_keeps_its_series(spark):
    responses = spark.createDataFrame([("a", '{"observations": []}')], "series_id string, body string")
    assert [tuple(r) for r in observation_rows(responses, ["series_id"], empty=True).collect()] == [("a", None, None)]
    assert observation_rows(responses, ["series_id"]).count() == 0


def test_csv_export_keeps_white_space(spark, tmp_path):
    csv_sink(spark.createDataFrame([(" a ",), ("a",)], "key string"), str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert sorted(r[0] for r in back.collect()) == [" a ", "a"]
