"""Property tests: round trips, idempotence and partition independence."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macropanel.operators import history, reshape
from macropanel.plans import releases

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
wide_rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), values, values, values), min_size=1, max_size=12, unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=wide_rows)
def test_melt_then_pivot_restores_non_null_cells(spark, rows):
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    long = reshape.melt(df, ["id"], "name", "value")
    wide = reshape.pivot_mean(long, ["id"], "name", "value", labels=["a", "b", "c"])
    got = {r.id: (r.a, r.b, r.c) for r in wide.collect()}
    expected = {r[0]: r[1:] for r in rows if any(v is not None for v in r[1:])}
    assert got == expected


keyed = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 9), st.integers(0, 100)), max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(new=keyed, old=keyed)
def test_upsert_is_idempotent(spark, new, old):
    schema = "k string, v int, pos int"
    n = spark.createDataFrame(new, schema)
    o = spark.createDataFrame(old, schema).dropDuplicates(["k"])
    once = history.upsert_new_wins(n, o, ["k"], [F.col("pos"), F.col("v")])
    twice = history.upsert_new_wins(n, once, ["k"], [F.col("pos"), F.col("v")])
    def rows(df):
        return sorted(tuple(r) for r in df.select("k", "v").collect())

    assert rows(once) == rows(twice)
    assert {r[0] for r in rows(once)} == {r[0] for r in new} | {r[0] for r in rows(o)}


def test_current_values_do_not_depend_on_partitioning(spark, odd_dir):
    rows = releases.read_table(spark, odd_dir, "release_rows")
    folder = tempfile.mkdtemp(prefix="reparted-")
    rows.repartition(13).write.parquet(f"{folder}/release_rows.parquet")
    base = sorted(map(tuple, releases.release_current_values(spark, odd_dir).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, releases.release_current_values(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(base) == len(again)
    for a, b in zip(base, again):
        assert a[:7] == b[:7] and abs(a[7] - b[7]) <= 1e-9 * max(1.0, abs(a[7]))
