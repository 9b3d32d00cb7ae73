"""Release-line jobs against their reference SQL, on clean and odd tables."""

import pytest
from pyspark.sql import functions as F

from macropanel.plans import indicators as ind
from macropanel.plans import releases as rel
from tests.conftest import assert_same_rows

CASES = [
    (rel.release_current_values, rel.CURRENT_VALUES_SQL),
    (rel.vintage_as_of, rel.VINTAGE_AS_OF_SQL),
    (rel.latest_release_rows, rel.LATEST_RELEASE_ROWS_SQL),
    (rel.release_revisions, rel.RELEASE_REVISIONS_SQL),
    (rel.conflicting_duplicates, rel.CONFLICTING_DUPLICATES_SQL),
    (rel.landing_lag_report, rel.LANDING_LAG_REPORT_SQL),
    (rel.period_index, rel.PERIOD_INDEX_SQL),
    (rel.unmatched_codes_report, rel.UNMATCHED_CODES_REPORT_SQL),
    (rel.release_row_validation, rel.RELEASE_ROW_VALIDATION_SQL),
    (ind.yoy_growth, ind.YOY_GROWTH_SQL),
    (ind.monthly_to_quarterly, ind.MONTHLY_TO_QUARTERLY_SQL),
    (ind.rolling_mean_12m, ind.ROLLING_MEAN_12M_SQL),
    (ind.cross_country_rank, ind.CROSS_COUNTRY_RANK_SQL),
    (ind.latest_value_per_series, ind.LATEST_VALUE_PER_SERIES_SQL),
    (ind.gap_report, ind.GAP_REPORT_SQL),
    (ind.anomaly_zscore, ind.ANOMALY_ZSCORE_SQL),
    (ind.index_rebase, ind.INDEX_REBASE_SQL),
    (ind.income_group_aggregate, ind.INCOME_GROUP_AGGREGATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_tasks_that_group_lines_hold_a_part_of_them(spark, tmp_path):
    lines = spark.range(8_000).selectExpr("'a.csv' AS file_name", "id % 4000 AS line_no")
    lines.coalesce(1).write.parquet(f"{tmp_path}/lines")
    tasks = rel.in_parts(spark.read.parquet(f"{tmp_path}/lines")).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in tasks.groupBy("task").count().collect()]
    assert sum(sizes) == 8_000 and max(sizes) < 8_000 / rel.LINE_PARTS * 1.2
    assert tasks.groupBy("line_no").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
