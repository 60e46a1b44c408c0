"""Global numbering and running totals without a single-task window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.ranking import consecutive_ids, rank_within_groups, running_totals


@pytest.fixture
def many_partitions(spark):
    """Shuffles into 300 partitions that are not merged."""
    changed = {"spark.sql.shuffle.partitions": "300", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    earlier = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in earlier.items():
        spark.conf.set(k, v)


def test_running_totals_over_many_partitions(spark, many_partitions):
    df = spark.range(3000).select("id", (F.col("id") % 7).alias("v")).repartition(5)
    totals = running_totals(df, ["id"], ["v"])
    assert totals.select(F.spark_partition_id()).distinct().count() > 100
    acc = 0
    for r in totals.orderBy("id").collect():
        acc += r.v
        assert r.cum_v == acc


def test_consecutive_ids_follow_the_order_even_with_a_heavy_repeated_key(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(600)]
    rows += [(25, "hot")] * 400  # one key holding 40% of the rows
    df = spark.createDataFrame(rows, "k int, s string").repartition(5)
    got = consecutive_ids(df, ["k", "s"], "rid").collect()
    assert sorted(r.rid for r in got) == list(range(1, len(rows) + 1))
    in_id_order = [(r.k, r.s) for r in sorted(got, key=lambda r: r.rid)]
    expected = sorted(rows, key=lambda t: (t[0], (t[1] is not None, t[1] or "")))
    assert in_id_order == expected


def test_running_totals_equal_python_cumulative_sums(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(-5, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(4)
    got = sorted((r.k, r.cum_v) for r in running_totals(df, ["k"], ["v"]).collect())
    acc, want = 0, []
    for k, v in rows:
        acc += v
        want.append((k, acc))
    assert got == want


def test_running_totals_descending(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 2), (0.9, 3)], "s double, n int")
    got = {r.s: r.cum_n for r in running_totals(df, [-F.col("s")], ["n"]).collect()}
    assert got == {0.9: 3, 0.4: 5, 0.1: 6}


def test_rank_within_groups_with_a_dominant_group(spark):
    rows = [(0, i) for i in range(900)] + [(1, i) for i in range(100)]
    df = spark.createDataFrame(rows, "g int, x int").repartition(3)
    got = rank_within_groups(df, ["g"], [-F.col("x")], "r").collect()
    for r in got:
        size = 900 if r.g == 0 else 100
        assert r.r == size - r.x


def test_consecutive_ids_are_the_same_when_the_input_comes_out_of_a_shuffle(spark):
    # Row order inside shuffled partitions varies between reads; ids must not.
    base = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), (F.col("id") % 5).alias("v"))
    shuffled = base.repartition(7, "v").groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    got = consecutive_ids(shuffled, ["k", "v"], "rid").collect()
    assert sorted(r.rid for r in got) == list(range(1, len(got) + 1))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.rid)] == sorted((r.k, r.v) for r in got)


def test_a_row_repeated_many_times_gets_consecutive_ids(spark):
    rows = [(1, "x")] * 2500 + [(0, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "k int, s string")
    got = sorted((r.rid, r.k) for r in consecutive_ids(df, ["k"], "rid").collect())
    assert [rid for rid, _ in got] == list(range(1, 2503))
    assert got[0][1] == 0 and got[-1][1] == 2 and all(k == 1 for _, k in got[1:-1])


def test_a_hot_repeated_row_is_expanded_in_spread_chunks(spark):
    rows = [(7, "hot")] * 3000 + [(i, "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(3)
    got = consecutive_ids(df, ["k", "s"], "rid", chunk=100)
    assert "REPARTITION_BY_COL" in got._jdf.queryExecution().executedPlan().toString()
    ids = sorted((r.rid, r.k, r.s) for r in got.collect())
    assert [i for i, _, _ in ids] == list(range(1, 6001))
    assert [(k, s) for _, k, s in ids] == sorted(rows, key=lambda t: (t[0], t[1]))


def test_flight_numbering_in_many_partitions_equals_a_global_row_number(spark, many_partitions):
    from contrail import jobs
    from contrail.plans import reference_sql as R

    from .conftest import as_multiset, data_dir, duck

    src = data_dir("odd")
    flights = jobs.cleaned_flights(spark, src)
    order = ["flight_date", "scheduled_dep_time"] + [c for c in flights.columns
                                                     if c not in ("flight_date", "scheduled_dep_time")]
    got = consecutive_ids(flights, order, "flight_id")
    assert as_multiset(got.collect()) == as_multiset(duck(src).execute(R.NUMBER_FLIGHTS_SQL).fetchall())
