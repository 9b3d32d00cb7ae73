"""Decoded workbook cells: the commodity price workbook and monitor workbooks.

Workbooks land decoded as one row per non-empty cell ``(file_name, sheet,
row_idx, col_idx, cell)``.  Header rows and the period column are attached to
body cells by joins on ``(file, sheet, column)`` and ``(file, sheet, row)``.
Those label tables hold one row per sheet column or row, far fewer than the
cells, so they are broadcast after a size check and the cells stay where
they were read; past the bound the joins shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import NUMBER_RE, parse_number
from macropanel.functions.periods import month_label, normalize_period
from macropanel.functions.text import clean_item_label, file_stem, split_parts, squeeze_double_spaces, strip_space
from macropanel.operators.clean import drop_missing
from macropanel.operators.lookup import bounded_broadcast
from macropanel.operators.reshape import pivot_mean
from macropanel.sources.store import replace_snapshot
from macropanel.sources.tables import read_table

COMMODITY_FILE = "commodity/monthly_prices.xlsx"
COMMODITY_SHEET = "Monthly Prices"
# Rows of the commodity sheet holding item names, units and codes; body rows
# start below them.
NAME_ROW, UNIT_ROW, CODE_ROW, FIRST_BODY_ROW = 5, 6, 7, 8
# Column labels containing these tokens are excluded from the price table.
DEFAULT_DROP_TOKENS = ["EXCL_"]
# Cell text meaning "no value" in price sheets.
NO_VALUE = ".."

MONITOR_FOLDER = "monitor/"
MONITOR_SUFFIX = ".xlsx"
# Catalogue status meaning "in use".
IN_USE = "사용"

SHEET_KEY = ["file_name", "sheet"]


def sheet_cells(spark: SparkSession, data_dir: str, file_name: str, sheet: str) -> DataFrame:
    """Decoded cells of one sheet of one workbook."""
    cells = read_table(spark, data_dir, "workbook_cells")
    return cells.where((F.col("file_name") == file_name) & (F.col("sheet") == sheet))


def flatten_header(cells: DataFrame, header_rows: dict[str, int], first_body_row: int) -> DataFrame:
    """Body cells with their row's column-1 label and their column's header texts.

    ``header_rows`` maps an output name to a header row number; an absent
    header cell is empty text.  Body rows are those from ``first_body_row``
    whose column-1 cell exists; column 1 itself is not a body cell.

    Row labels (one per sheet row) and column headers (one per sheet column)
    are small next to the cells, so they are attached by size-checked
    broadcast joins and the cells are never shuffled.
    """
    row_labels = cells.where(F.col("col_idx") == 1).select(*SHEET_KEY, "row_idx", F.col("cell").alias("row_label"))
    headers = (
        cells.where(F.col("row_idx").isin(list(header_rows.values())) & (F.col("col_idx") >= 2))
        .groupBy(*SHEET_KEY, "col_idx")
        .agg(*[F.max(F.when(F.col("row_idx") == r, F.col("cell"))).alias(n) for n, r in header_rows.items()])
    )
    body = cells.where((F.col("row_idx") >= first_body_row) & (F.col("col_idx") >= 2))
    body = body.join(bounded_broadcast(row_labels), [*SHEET_KEY, "row_idx"], "inner")
    body = body.join(bounded_broadcast(headers), [*SHEET_KEY, "col_idx"], "left")
    return body.withColumns({n: F.coalesce(F.col(n), F.lit("")) for n in header_rows})


def commodity_columns(cells: DataFrame) -> DataFrame:
    """One row per column of the price sheet from column 2: name, unit, code and label."""
    cols = cells.where(F.col("col_idx") >= 2).groupBy("col_idx").agg(
        *[
            F.coalesce(F.max(F.when(F.col("row_idx") == r, F.col("cell"))), F.lit("")).alias(n)
            for n, r in [("name", NAME_ROW), ("unit", UNIT_ROW), ("code", CODE_ROW)]
        ]
    )
    return cols.withColumn("raw_label", F.concat_ws("", "name", F.lit(" "), "unit", F.lit("-"), "code"))


def commodity_long_frame(
    spark: SparkSession, data_dir: str, drop_tokens: list[str] | None = None
) -> DataFrame:
    """Long monthly prices of the price workbook (not stored)."""
    tokens = DEFAULT_DROP_TOKENS if drop_tokens is None else drop_tokens
    cells = sheet_cells(spark, data_dir, COMMODITY_FILE, COMMODITY_SHEET)
    body = flatten_header(cells, {"name": NAME_ROW, "unit": UNIT_ROW, "code": CODE_ROW}, FIRST_BODY_ROW)
    label = F.concat(F.col("name"), F.lit(" "), F.col("unit"), F.lit("-"), F.col("code"))
    for t in tokens:
        body = body.where(~label.contains(t))
    body = body.where(F.col("cell") != NO_VALUE)
    item = strip_space(squeeze_double_spaces(F.concat(F.col("name"), F.lit(" "), F.col("unit"))))
    prices = body.select(
        month_label("row_label").alias("period"),
        item.alias("item"),
        parse_number("cell", markers=(NO_VALUE,), strict=True, what="price", thousands=False).alias("value"),
    )
    return prices.groupBy("period", "item").agg(F.avg("value").alias("value"))


def commodity_price_long(
    spark: SparkSession, data_dir: str, drop_tokens: list[str] | None = None
) -> DataFrame:
    """Monthly prices from the price workbook in long form: period, cleaned
    item label and mean price.  Excluded columns are dropped, ``..`` cells
    give no row, and unreadable price text fails the job.  Stores the price
    snapshot."""
    return replace_snapshot(commodity_long_frame(spark, data_dir, drop_tokens), "commodity_prices", data_dir)


def commodity_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide price table: one row per month, one column per item label."""
    long = commodity_long_frame(spark, data_dir)
    return replace_snapshot(pivot_mean(long, ["period"], "item", "value"), "commodity_price_panel", data_dir)


def clean_item_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the short item-label rule maps each column label, with the number
    of distinct labels that share each short label (above 1 = a collision)."""
    cells = sheet_cells(spark, data_dir, COMMODITY_FILE, COMMODITY_SHEET)
    labels = commodity_columns(cells).select("raw_label").distinct()
    labels = labels.withColumn("clean_label", clean_item_label("raw_label"))
    w = Window.partitionBy("clean_label")
    return labels.withColumn("n_sources", F.count(F.lit(1)).over(w))


def commodity_definition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities of the wide price file with no definition, or more than
    one distinct definition, in the metadata file."""
    codes = read_table(spark, data_dir, "commodity_wide").select("commodity_code").distinct()
    meta = read_table(spark, data_dir, "commodity_metadata")
    defs = (
        meta.where(F.col("attribute") == "Commodity Definition")
        .groupBy("commodity_code")
        .agg(F.count_distinct("value").alias("n_definitions"))
    )
    out = codes.join(defs, "commodity_code", "left").select(
        "commodity_code", F.coalesce(F.col("n_definitions"), F.lit(0)).cast("bigint").alias("n_definitions")
    )
    return out.where(F.col("n_definitions") != 1)


# ---------------------------------------------------------------------------
# Wide commodity file (one column per month)

COMMODITY_ID_COLUMNS = [
    "country_name",
    "country_code",
    "commodity_name",
    "commodity_code",
    "unit_name",
    "unit_code",
    "attribute",
]
# Units published in the commodity unit panel.
PANEL_UNITS = ["Index", "US Dollars"]


def commodity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly value of the wide commodity file: ``commodity_name, unit_name, period, value``.

    Month columns ``yYYYYmM`` are unpivoted and gaps are dropped.
    """
    wide = read_table(spark, data_dir, "commodity_wide")
    months = [c for c in wide.columns if c not in COMMODITY_ID_COLUMNS]
    long = wide.unpivot(["commodity_name", "unit_name"], months, "month_col", "value")
    year, month = (F.regexp_extract("month_col", r"^y([0-9]{4})m([0-9]{1,2})$", part) for part in (1, 2))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "commodity_name", "unit_name", F.concat(year, F.lit("-"), F.lpad(month, 2, "0")).alias("period"), "value"
    )


def commodity_unit_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commodity prices from the wide file in long form, by unit.

    Only the ``Index`` and ``US Dollars`` units are kept; the commodity
    definition is attached (a commodity without one is dropped, one with two
    appears twice), and duplicates are averaged.
    """
    long = commodity_months(spark, data_dir).where(F.col("unit_name").isin(PANEL_UNITS))
    meta = read_table(spark, data_dir, "commodity_metadata")
    defs = (
        meta.where(F.col("attribute") == "Commodity Definition")
        .select("commodity_name", F.col("value").alias("definition"))
        .distinct()
    )
    joined = long.join(bounded_broadcast(defs), "commodity_name", "inner")
    return joined.groupBy(
        "period", F.col("commodity_name").alias("commodity"), "definition", F.col("unit_name").alias("unit")
    ).agg(F.avg("value").alias("value"))


def commodity_unit_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity prices by month with one column per unit (``Index`` and
    ``US Dollars``), as published for the commodity price panel."""
    long = commodity_unit_long(spark, data_dir)
    wide = pivot_mean(long, ["period", "commodity", "definition"], "unit", "value", labels=PANEL_UNITS)
    return replace_snapshot(wide, "commodity_unit_panel", data_dir)


# ---------------------------------------------------------------------------
# Monitor workbooks


def monitor_files(cells: DataFrame) -> DataFrame:
    """Cells of landed monitor workbooks with the file stem as ``dataset``."""
    m = cells.where(F.col("file_name").startswith(MONITOR_FOLDER) & F.col("file_name").endswith(MONITOR_SUFFIX))
    return m.withColumn("dataset", file_stem("file_name", MONITOR_FOLDER, MONITOR_SUFFIX))


def monitor_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monitor workbooks by file stem, split at every ``,`` into its
    first three parts; replaces the stored catalogue import sheet."""
    files = monitor_files(read_table(spark, data_dir, "workbook_cells").select("file_name")).select("dataset").distinct()
    p0, p1, p2 = split_parts("dataset", ",", 3)
    frame = files.select("dataset", p0.alias("part_0"), p1.alias("part_1"), p2.alias("part_2"))
    return replace_snapshot(frame, "monitor_catalog_import", data_dir)


def monitor_long_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated long table of enabled monitor workbooks (not stored)."""
    catalog = (
        read_table(spark, data_dir, "monitor_catalog")
        .where(F.col("status") == IN_USE)
        .select("dataset", "seasonal_adjustment", "category", "indicator")
        .distinct()
    )
    catalog = bounded_broadcast(catalog)
    cells = monitor_files(read_table(spark, data_dir, "workbook_cells"))
    cells = cells.join(catalog.select("dataset").distinct(), "dataset", "left_semi")
    # Period labels (column 1) and country names (row 1) are small next to
    # the cells; size-checked broadcast joins attach them without shuffling
    # the cells.
    periods = cells.where((F.col("col_idx") == 1) & (F.col("row_idx") >= 2)).select(
        *SHEET_KEY, "row_idx", F.col("cell").alias("_period")
    )
    periods = periods.where(F.col("_period").isNotNull() & (F.trim("_period") != ""))
    names = cells.where((F.col("row_idx") == 1) & (F.col("col_idx") >= 2)).select(
        *SHEET_KEY, "col_idx", F.col("cell").alias("country")
    )
    body = cells.where((F.col("row_idx") >= 2) & (F.col("col_idx") >= 2))
    body = body.join(bounded_broadcast(periods), [*SHEET_KEY, "row_idx"], "inner")
    body = body.join(bounded_broadcast(names), [*SHEET_KEY, "col_idx"], "left")
    rows = body.select(
        normalize_period("_period", "sheet").alias("period"),
        F.col("sheet").alias("frequency"),
        "dataset",
        "country",
        F.col("cell").try_cast("double").alias("value"),
    )
    joined = rows.join(catalog, "dataset", "inner")
    out = joined.select(
        "period", "frequency", "indicator", "dataset", "seasonal_adjustment", "category", "country", "value"
    )
    return drop_missing(out)


def monitor_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of each enabled monitor workbook as one long table with
    catalogue attributes and normalised period labels; disabled and
    uncatalogued files add nothing.  Stores the consolidated export."""
    return replace_snapshot(monitor_long_frame(spark, data_dir), "monitor_long", data_dir)


def monitor_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country names of the consolidated monitor table; replaces the
    stored country import sheet of the monitor."""
    names = monitor_long_frame(spark, data_dir).select("country").distinct()
    return replace_snapshot(names, "monitor_countries", data_dir)


def reconcile_frame(spark: SparkSession, data_dir: str, names: DataFrame) -> DataFrame:
    """Country master code of each name, matched ignoring case and surrounding space."""
    master = read_table(spark, data_dir, "country_master").select(
        F.lower(strip_space("name_en")).alias("_k"), "iso3"
    ).where(F.col("_k").isNotNull())
    keyed = names.withColumn("_k", F.lower(strip_space("country")))
    joined = keyed.join(bounded_broadcast(master.distinct()), "_k", "left")
    out = joined.groupBy("country").agg(
        F.count_distinct("iso3").alias("n_matches"), F.min("iso3").alias("_one")
    )
    return out.select(
        "country", F.when(F.col("n_matches") == 1, F.col("_one")).alias("iso3"), "n_matches"
    )


def monitor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monitor table keyed by period, frequency and indicator attributes,
    one column per 3-letter country code.  Names that match no code, or more
    than one, are left out; two names of one code are averaged."""
    # The consolidated table feeds both the name matching and the pivot; it
    # is stored once (it is the consolidated export) and read back.
    long = replace_snapshot(monitor_long_frame(spark, data_dir), "monitor_long", data_dir)
    codes = reconcile_frame(spark, data_dir, long.select("country").distinct()).where(F.col("iso3").isNotNull())
    coded = long.join(bounded_broadcast(codes.select("country", "iso3")), "country", "inner")
    index = ["period", "frequency", "indicator", "dataset", "seasonal_adjustment", "category"]
    return replace_snapshot(pivot_mean(coded, index, "iso3", "value"), "monitor_panel", data_dir)


def monitor_country_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches monitor country names to country master codes, ignoring case
    and surrounding white space; a name with exactly one code gets it."""
    names = monitor_long_frame(spark, data_dir).select("country").distinct()
    return reconcile_frame(spark, data_dir, names)


def workbook_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout profile of every decoded sheet: cells, rows, width, body rows
    with no period cell and body cells that are not numbers."""
    cells = read_table(spark, data_dir, "workbook_cells")
    numeric = F.trim(F.col("cell")).rlike(NUMBER_RE)
    per_row = cells.groupBy(*SHEET_KEY, "row_idx").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("col_idx").alias("max_col"),
        F.max((F.col("col_idx") == 1).cast("int")).alias("has_period"),
        F.count(F.when((F.col("col_idx") >= 2) & ~numeric, True)).alias("non_numeric"),
    )
    return per_row.groupBy(*SHEET_KEY).agg(
        F.sum("n").alias("n_cells"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("max_col").alias("max_col"),
        F.count(F.when((F.col("row_idx") >= 2) & (F.col("has_period") == 0), True)).alias("n_blank_period_rows"),
        F.sum(F.when(F.col("row_idx") >= 2, F.col("non_numeric")).otherwise(0)).cast("bigint").alias("n_non_numeric"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_COMMODITY_CTE = f"""
WITH c AS (
    SELECT * FROM workbook_cells WHERE file_name = '{COMMODITY_FILE}' AND sheet = '{COMMODITY_SHEET}'
),
cols AS (
    SELECT col_idx,
        coalesce(max(CASE WHEN row_idx = {NAME_ROW} THEN cell END), '') AS name,
        coalesce(max(CASE WHEN row_idx = {UNIT_ROW} THEN cell END), '') AS unit,
        coalesce(max(CASE WHEN row_idx = {CODE_ROW} THEN cell END), '') AS code
    FROM c WHERE col_idx >= 2 GROUP BY col_idx
),
periods AS (
    SELECT row_idx, cell AS period FROM c WHERE col_idx = 1 AND row_idx >= {FIRST_BODY_ROW}
)"""

# Long monthly prices of the price workbook, excluded columns dropped.
COMMODITY_PRICE_LONG_SQL = _COMMODITY_CTE + """
SELECT replace(p.period, 'M', '-') AS period,
       regexp_replace(replace(cols.name || ' ' || cols.unit, '  ', ' '), '^\\s+|\\s+$', '', 'g') AS item,
       avg(CAST(c.cell AS DOUBLE)) AS value
FROM c JOIN periods p ON c.row_idx = p.row_idx JOIN cols ON c.col_idx = cols.col_idx
WHERE c.row_idx >= 8 AND c.col_idx >= 2 AND c.cell <> '..'
  AND strpos(cols.name || ' ' || cols.unit || '-' || cols.code, 'EXCL_') = 0
GROUP BY 1, 2"""

# Short label of every column label, with collision counts.
CLEAN_ITEM_LABEL_SQL = _COMMODITY_CTE + """,
labels AS (SELECT DISTINCT name || ' ' || unit || '-' || code AS raw_label FROM cols),
cleaned AS (
    SELECT raw_label,
        regexp_replace(replace(CASE WHEN strpos(raw_label, '-') > 0
                                    THEN substr(raw_label, 1, strpos(raw_label, '-') - 1)
                                    ELSE raw_label END, '  ', ' '),
                       '^\\s+|\\s+$', '', 'g') AS clean_label
    FROM labels
)
SELECT raw_label, clean_label, count(*) OVER (PARTITION BY clean_label) AS n_sources FROM cleaned"""

# Commodity codes without exactly one definition.
COMMODITY_DEFINITION_REPORT_SQL = """
WITH codes AS (SELECT DISTINCT commodity_code FROM commodity_wide),
defs AS (
    SELECT commodity_code, count(DISTINCT value) AS n FROM commodity_metadata
    WHERE attribute = 'Commodity Definition' GROUP BY commodity_code
)
SELECT c.commodity_code, coalesce(d.n, 0) AS n_definitions
FROM codes c LEFT JOIN defs d ON c.commodity_code = d.commodity_code
WHERE coalesce(d.n, 0) <> 1"""

_MONITOR_FILES_CTE = """
files AS (
    SELECT *, substr(file_name, 9, length(file_name) - 13) AS dataset FROM workbook_cells
    WHERE starts_with(file_name, 'monitor/') AND ends_with(file_name, '.xlsx')
)"""

# Landed monitor workbooks and the first three parts of their stems.
MONITOR_FILE_CATALOG_SQL = "WITH " + _MONITOR_FILES_CTE + """
SELECT DISTINCT dataset, string_split(dataset, ',')[1] AS part_0, string_split(dataset, ',')[2] AS part_1,
       string_split(dataset, ',')[3] AS part_2
FROM files"""

MONITOR_LONG_SQL_BODY = "WITH " + _MONITOR_FILES_CTE + """,
cat AS (
    SELECT DISTINCT dataset, seasonal_adjustment, category, indicator FROM monitor_catalog WHERE status = '사용'
),
m AS (SELECT * FROM files WHERE dataset IN (SELECT dataset FROM cat)),
periods AS (SELECT file_name, sheet, row_idx, cell AS p FROM m WHERE col_idx = 1),
names AS (SELECT file_name, sheet, col_idx, cell AS country FROM m WHERE row_idx = 1),
body AS (
    SELECT m.dataset, m.sheet, p.p, n.country, TRY_CAST(m.cell AS DOUBLE) AS value
    FROM m JOIN periods p USING (file_name, sheet, row_idx) JOIN names n USING (file_name, sheet, col_idx)
    WHERE m.row_idx >= 2 AND m.col_idx >= 2 AND p.p IS NOT NULL AND trim(p.p) <> ''
),
shaped AS (
    SELECT CASE sheet WHEN 'monthly' THEN replace(p, 'M', '-')
                      WHEN 'quarterly' THEN left(p, 4) || CASE right(p, 2) WHEN 'Q1' THEN '-03-31' WHEN 'Q2' THEN '-06-30'
                                                                      WHEN 'Q3' THEN '-09-30' WHEN 'Q4' THEN '-12-31' END
                      ELSE left(p, 4) || '-01-01' END AS period,
           sheet AS frequency, cat.indicator, body.dataset, cat.seasonal_adjustment, cat.category, country, value
    FROM body JOIN cat ON body.dataset = cat.dataset
),
monitor_long AS (
    SELECT * FROM shaped
    WHERE period IS NOT NULL AND frequency IS NOT NULL AND indicator IS NOT NULL AND dataset IS NOT NULL
      AND seasonal_adjustment IS NOT NULL AND category IS NOT NULL AND country IS NOT NULL AND value IS NOT NULL
)"""

# Enabled monitor workbooks consolidated into one long table.
MONITOR_LONG_SQL = MONITOR_LONG_SQL_BODY + """
SELECT * FROM monitor_long"""

# Distinct countries of the consolidated monitor table.
MONITOR_COUNTRIES_SQL = MONITOR_LONG_SQL_BODY + """
SELECT DISTINCT country FROM monitor_long"""

# Monitor country names matched to country master codes.
MONITOR_COUNTRY_RECONCILE_SQL = MONITOR_LONG_SQL_BODY + """,
mc AS (SELECT DISTINCT country FROM monitor_long),
cm AS (SELECT DISTINCT lower(regexp_replace(name_en, '^\\s+|\\s+$', '', 'g')) AS k, iso3 FROM country_master)
SELECT n.country, CASE WHEN count(DISTINCT cm.iso3) = 1 THEN min(cm.iso3) END AS iso3,
       count(DISTINCT cm.iso3) AS n_matches
FROM mc n LEFT JOIN cm ON lower(regexp_replace(n.country, '^\\s+|\\s+$', '', 'g')) = cm.k
GROUP BY n.country"""

# Layout profile of each decoded sheet.
WORKBOOK_SHEET_PROFILE_SQL = """
WITH per_row AS (
    SELECT file_name, sheet, row_idx, count(*) AS n, max(col_idx) AS max_col,
           max(CASE WHEN col_idx = 1 THEN 1 ELSE 0 END) AS has_period,
           count(*) FILTER (WHERE col_idx >= 2 AND NOT regexp_full_match(trim(cell),
               '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS non_numeric
    FROM workbook_cells GROUP BY file_name, sheet, row_idx
)
SELECT file_name, sheet, sum(n)::BIGINT AS n_cells, count(*) AS n_rows, max(max_col) AS max_col,
       count(*) FILTER (WHERE row_idx >= 2 AND has_period = 0) AS n_blank_period_rows,
       sum(CASE WHEN row_idx >= 2 THEN non_numeric ELSE 0 END)::BIGINT AS n_non_numeric
FROM per_row GROUP BY file_name, sheet"""

# Monthly commodity prices by unit from the wide file, with definitions.
COMMODITY_UNIT_LONG_SQL = """
WITH w AS (SELECT * FROM commodity_wide WHERE unit_name IN ('Index', 'US Dollars')),
l AS (UNPIVOT w ON COLUMNS('^y[0-9]{4}m[0-9]{1,2}$') INTO NAME month_col VALUE value),
p AS (
    SELECT commodity_name, unit_name,
           regexp_extract(month_col, '^y([0-9]{4})m', 1) || '-' || lpad(regexp_extract(month_col, 'm([0-9]{1,2})$', 1), 2, '0') AS period,
           value
    FROM l WHERE value IS NOT NULL AND NOT isnan(value)
),
d AS (SELECT DISTINCT commodity_name, value AS definition FROM commodity_metadata WHERE attribute = 'Commodity Definition')
SELECT p.period, p.commodity_name AS commodity, d.definition, p.unit_name AS unit, avg(p.value) AS value
FROM p JOIN d ON p.commodity_name = d.commodity_name
GROUP BY ALL"""
