"""Master sheet, cube and workbook jobs against their reference SQL."""

import pytest

from macropanel.plans import cubes as cub
from macropanel.plans import masters as mas
from macropanel.plans import workbooks as wb
from tests.conftest import assert_same_rows

CASES = [
    (mas.country_master_import, mas.COUNTRY_MASTER_IMPORT_SQL),
    (mas.indicator_topics, mas.INDICATOR_TOPICS_SQL),
    (mas.subject_label_conflicts, mas.SUBJECT_LABEL_CONFLICTS_SQL),
    (cub.short_term_cube, cub.SHORT_TERM_CUBE_SQL),
    (cub.pmi_cube, cub.PMI_CUBE_SQL),
    (cub.pmi_expansion_share, cub.PMI_EXPANSION_SHARE_SQL),
    (cub.cube_conflict_report, cub.CUBE_CONFLICT_REPORT_SQL),
    (wb.commodity_price_long, wb.COMMODITY_PRICE_LONG_SQL),
    (wb.clean_item_label_report, wb.CLEAN_ITEM_LABEL_SQL),
    (wb.commodity_definition_report, wb.COMMODITY_DEFINITION_REPORT_SQL),
    (wb.monitor_file_catalog, wb.MONITOR_FILE_CATALOG_SQL),
    (wb.monitor_long, wb.MONITOR_LONG_SQL),
    (wb.monitor_countries, wb.MONITOR_COUNTRIES_SQL),
    (wb.monitor_country_reconcile, wb.MONITOR_COUNTRY_RECONCILE_SQL),
    (wb.workbook_sheet_profile, wb.WORKBOOK_SHEET_PROFILE_SQL),
    (wb.commodity_unit_long, wb.COMMODITY_UNIT_LONG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_commodity_panel_matches_long(spark, sf_small):
    long = wb.commodity_long_frame(spark, sf_small)
    wide = wb.commodity_price_panel(spark, sf_small)
    items = sorted(r[0] for r in long.select("item").distinct().collect())
    assert wide.columns == ["period", *items]
    assert wide.count() == long.select("period").distinct().count()


def test_commodity_unit_panel_units(spark, sf_small):
    wide = wb.commodity_unit_panel(spark, sf_small)
    assert wide.columns == ["period", "commodity", "definition", "Index", "US Dollars"]
    assert wide.count() > 0
