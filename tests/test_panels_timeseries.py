"""Labelled panels and time-series analytics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from macropanel.plans import panels as pan


def test_short_term_catalog_is_sorted(spark, sf_small):
    rows = [tuple(r) for r in pan.short_term_catalog(spark, sf_small).collect()]
    key = [tuple((v is None, v or "") for v in r) for r in rows]
    assert key == sorted(key)


def test_panel_is_wide_form_of_long(spark, sf_small):
    long = pan.leading_long_frame(spark, sf_small)
    wide = pan.leading_indicator_panel(spark, sf_small)
    labels = sorted(r[0] for r in long.select("indicator").distinct().collect())
    assert wide.columns[7:] == labels
    n_cells = wide.select(sum(F.col(f"`{c}`").isNotNull().cast("int") for c in labels).alias("n")).agg(F.sum("n")).first()[0]
    assert n_cells == long.count()


def test_latest_vintage_equals_latest_panel(spark, sf_small):
    vint = pan.leading_indicator_vintages(spark, sf_small)
    latest = vint.agg(F.max("release")).first()[0]
    a = sorted(map(tuple, vint.where(F.col("release") == latest).drop("release").collect()))
    b = sorted(map(tuple, pan.leading_long_frame(spark, sf_small).collect()))
    assert a == b


def test_latest_short_term_vintage_equals_latest_panel(spark, sf_small):
    vint = pan.short_term_vintages(spark, sf_small)
    latest = vint.agg(F.max("release")).first()[0]
    a = sorted(map(tuple, vint.where(F.col("release") == latest).drop("release").collect()))
    b = sorted(map(tuple, pan.short_term_long_frame(spark, sf_small).collect()))
    assert a == b
