"""Quote page decoding and quote history jobs, checked by brute force."""

import html as htmllib
import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macropanel.plans import quotes as q
from macropanel.sources import html_tables, store
from macropanel.sources.html_tables import parse_table
from macropanel.sources.tables import read_table

# Made-up page fragments for the decoder tests.
PAGE = (
    "<html><body><div id='other'><table><tr><td>x</td></tr></table></div>"
    "<div id='results_box'><p>intro<br></p><table><thead><tr><th>날짜</th><th>종가</th></tr></thead>"
    "<tbody><tr><td> 2024-01-02 </td><td><span class='b'>1,234.5</span></td></tr>"
    "<tr><td>2024-01-01</td></tr>"
    "<tr><td>2023-12-29</td><td>1&amp;2</td></tr></tbody></table></div></body></html>"
)


def test_parse_table_keeps_nested_text_and_short_rows():
    found, headers, rows = parse_table(PAGE)
    assert found
    assert headers == ["날짜", "종가"]
    assert rows == [[" 2024-01-02 ", "1,234.5"], ["2024-01-01"], ["2023-12-29", "1&2"]]


def test_parse_table_without_container_or_table():
    assert parse_table("<div id='results_box'><p>none</p></div>")[0] is False
    assert parse_table("<table><tr><td>1</td></tr></table>")[0] is False
    assert parse_table("") == (False, [], [])


def _brute_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Regex decoder used as an independent check on well-formed pages."""
    out = []
    for rec in pdf.itertuples(index=False):
        m = re.search(r"id=['\"]results_box['\"][^>]*>(.*)", rec.html, re.S)
        if not m:
            continue
        t = re.search(r"<table[^>]*>(.*?)</table>", m.group(1), re.S)
        if not t:
            continue
        head = re.search(r"<thead>(.*?)</thead>", t.group(1), re.S)
        body = re.search(r"<tbody>(.*?)</tbody>", t.group(1), re.S)
        headers = [htmllib.unescape(re.sub(r"<[^>]+>", "", h)) for h in re.findall(r"<th[^>]*>(.*?)</th>", head.group(1), re.S)]
        trs = re.findall(r"<tr[^>]*>(.*?)</tr>", body.group(1), re.S)
        for i, tr in enumerate(trs, start=1):
            cells = [htmllib.unescape(re.sub(r"<[^>]+>", "", c)) for c in re.findall(r"<td[^>]*>(.*?)</td>", tr, re.S)]
            if len(cells) != len(headers):
                continue
            d = dict(zip(headers, cells))
            out.append((rec.page_id, i, d.get("날짜"), d.get("종가"), d.get("변동 %")))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_table_rows_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    pages = read_table(spark, data_dir, "quote_pages").toPandas()
    got = q.quote_table_rows(spark, data_dir).select("page_id", "row_no", "date", "close", "change").collect()
    assert sorted(tuple(r) for r in got) == _brute_rows(pages)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_and_derived_series_match_pandas(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = q.quote_table_rows(spark, data_dir).toPandas()
    rows["date"] = rows["date"].str.strip()
    rows = rows.sort_values(["fetched_at", "page_id", "row_no"], ascending=[False, False, True])
    expected = rows.drop_duplicates(["instrument", "date"], keep="first")
    hist = q.quote_history(spark, data_dir).toPandas()
    cols = ["instrument", "date", "close", "open", "high", "low", "volume", "change"]
    a = sorted(map(tuple, hist[cols].itertuples(index=False)))
    b = sorted(map(tuple, expected[cols].itertuples(index=False)))
    assert a == b
    assert list(hist["date"]) == sorted(hist["date"], reverse=True)

    closes = expected.assign(close=expected["close"].str.replace(",", "").astype(float))
    got_ret = q.quote_daily_returns(spark, data_dir).toPandas()
    exp_ret = []
    for inst, g in closes.sort_values("date").groupby("instrument"):
        c, d = g["close"].to_numpy(), g["date"].to_numpy()
        for i in range(1, len(g)):
            exp_ret.append((inst, d[i], d[i - 1], c[i - 1], c[i], (c[i] / c[i - 1] - 1) * 100))
    assert len(got_ret) == len(exp_ret)
    got_sorted = sorted(map(tuple, got_ret.itertuples(index=False)))
    for g, e in zip(got_sorted, sorted(exp_ret)):
        assert g[:3] == e[:3] and math.isclose(g[5], e[5], rel_tol=1e-9, abs_tol=1e-12)

    vol = q.quote_rolling_volatility(spark, data_dir).toPandas()
    exp_vol = {}
    for inst, g in closes.sort_values("date").groupby("instrument"):
        r = np.log(g["close"].to_numpy()[1:] / g["close"].to_numpy()[:-1])
        d = g["date"].to_numpy()[1:]
        for i in range(19, len(r)):
            exp_vol[(inst, d[i])] = np.std(r[i - 19 : i + 1], ddof=1)
    assert len(vol) == len(exp_vol)
    for rec in vol.itertuples(index=False):
        assert math.isclose(rec.volatility, exp_vol[(rec.instrument, rec.date)], rel_tol=1e-9)


def test_weekly_bars_match_pandas(spark, sf_small):
    hist = q.history_frame(spark, sf_small).toPandas()
    for c in ["open", "high", "low", "close"]:
        hist[c] = hist[c].str.replace(",", "").astype(float)
    hist["d"] = pd.to_datetime(hist["date"])
    hist["week_start"] = (hist["d"] - pd.to_timedelta(hist["d"].dt.weekday, unit="D")).dt.date
    got = q.quote_weekly_ohlc(spark, sf_small).toPandas().set_index(["instrument", "week_start"]).sort_index()
    for (inst, wk), g in hist.sort_values("d").groupby(["instrument", "week_start"]):
        row = got.loc[(inst, wk)]
        assert row["open"] == g["open"].iloc[0] and row["close"] == g["close"].iloc[-1]
        assert row["high"] == g["high"].max() and row["low"] == g["low"].min() and row["n_days"] == len(g)


def test_quarantine_counts(spark, odd_dir):
    pages = read_table(spark, odd_dir, "quote_pages").toPandas()
    expected = {}
    for rec in pages.itertuples(index=False):
        found, headers, rows = parse_table(rec.html)
        if not found:
            expected[rec.page_id] = ("no_table", 0)
        else:
            bad = sum(len(r) != len(headers) for r in rows)
            if bad:
                expected[rec.page_id] = ("short_rows", bad)
    got = {r.page_id: (r.reason, r.n_dropped) for r in q.quote_page_quarantine(spark, odd_dir).collect()}
    assert got == expected


def test_prices_in_krw(spark, sf_small):
    out = q.commodity_prices_in_krw(spark, sf_small).toPandas()
    assert (out["item"].str.contains("$", regex=False)).all()
    assert np.allclose(out["value_krw"], out["value"] * out["usd_krw"])


cell_text = st.text(alphabet=st.characters(codec="utf-8", exclude_characters="<>&\r"), max_size=8)


@settings(max_examples=60, deadline=None)
@given(
    headers=st.lists(cell_text, min_size=1, max_size=4),
    rows=st.lists(st.lists(cell_text, max_size=5), max_size=6),
    wrap=st.booleans(),
)
def test_parse_table_on_generated_tables(headers, rows, wrap):
    def cell(tag, text):
        inner = f"<b>{htmllib.escape(text)}</b>" if wrap else htmllib.escape(text)
        return f"<{tag}>{inner}</{tag}>"

    # Made-up page around a generated table.
    page = (
        "<div id='results_box'><table><thead><tr>"
        + "".join(cell("th", h) for h in headers)
        + "</tr></thead><tbody>"
        + "".join("<tr>" + "".join(cell("td", c) for c in r) + "</tr>" for r in rows)
        + "</tbody></table></div>"
    )
    found, got_headers, got_rows = parse_table(page)
    assert found
    assert got_headers == headers
    assert got_rows == rows


def test_absent_header_gives_null(spark):
    # Made-up page whose table has no volume or change column.
    html = (
        "<div id='results_box'><table><thead><tr><th>날짜</th><th>종가</th></tr></thead>"
        "<tbody><tr><td>2024-01-02</td><td>1,000.5</td></tr></tbody></table></div>"
    )
    import datetime as dt

    pages = spark.createDataFrame([(1, "X", dt.datetime(2024, 1, 3), html)], "page_id bigint, instrument string, fetched_at timestamp_ntz, html string")
    rows = q.table_rows_frame(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date, r.close, r.open, r.volume, r.change) == ("2024-01-02", "1,000.5", None, None, None)


def test_stray_end_tags_close_nothing_outside_their_cell():
    page = """<div id="results_box"><table><thead><tr><th>a</th></tr></thead>
        <tbody><tr><td>1</div></p></td></tr></span><tr><td><table><tr><td>x</table>2</td></tr></tbody></table></div>"""
    assert parse_table(page) == (True, ["a"], [["1"], ["x2"]])


def test_history_run_adds_only_new_pages(spark, odd_dir, tmp_path):
    pages = spark.read.parquet(f"{odd_dir}/quote_pages.parquet")
    late = F.pmod(F.xxhash64("page_id"), F.lit(3)) == 0
    path = str(tmp_path / "quote_pages.parquet")
    pages.where(~late).write.parquet(path)
    first = store.read_latest(spark, store.table_dir(spark, "quote_history", str(tmp_path)))
    q.quote_history(spark, str(tmp_path)).count()
    pages.where(late).write.mode("append").parquet(path)
    got = q.quote_history(spark, str(tmp_path)).collect()
    added = store.read_latest(spark, store.table_dir(spark, "quote_history", str(tmp_path)))
    assert first is None and added.join(pages.where(late), "page_id", "left_anti").count() == 0
    assert sorted(map(tuple, got)) == sorted(map(tuple, q.history_frame(spark, odd_dir).collect()))


def test_rows_leave_after_a_few_pages():
    # Made-up pages, one without a table and one that is null.
    html = ["<div id='results_box'><table><thead><tr><th>a</th></tr></thead><tbody><tr><td>1</td></tr><tr><td>2</td></tr></tbody></table></div>"] * 1_000
    html[3], html[500] = "<p>none</p>", None
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1_000)), "html": pa.array(html, pa.string())})
    parts = list(html_tables._decode_batches(iter([pages]), "html", ["page_id"], "results_box"))
    assert max(len(set(p.column("page_id").to_pylist())) for p in parts) <= html_tables.PAGES_AT_ONCE
    rows = [r for p in parts for r in p.to_pylist()]
    assert [(r["page_id"], r["row_no"], r["cells"]) for r in rows] == [
        (k, *row) for k in range(1_000) for row in ([(None, None)] if k in (3, 500) else [(1, ["1"]), (2, ["2"])])
    ]
