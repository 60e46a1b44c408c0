"""Exact stratified quotas, repeatable samples and Bernoulli sampling."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail.operators import sampling as S


def test_largest_remainder_reproduces_the_published_split():
    # A holdout of 4,172 on-time and 1,122 delayed flights.
    holdout = {0: 4172, 1: 1122}
    validation = S.share_by_largest_remainder(math.ceil(0.2 * 5294), holdout)
    assert validation == {0: 835, 1: 224}
    assert {k: holdout[k] - validation[k] for k in holdout} == {0: 3337, 1: 898}


def test_split_sizes_follow_the_rule():
    sizes = S.split_sizes({0: 21000, 1: 5468})
    assert sum(sizes["holdout"].values()) == math.ceil(0.2 * 26468)
    assert sum(sizes["validation"].values()) == math.ceil(0.2 * sum(sizes["holdout"].values()))


def _labelled(spark, zeros, ones):
    rows = [(i, 0) for i in range(zeros)] + [(zeros + i, 1) for i in range(ones)]
    return spark.createDataFrame(rows, "flight_id long, delay_flag int").repartition(4)


def test_stratified_split_is_disjoint_complete_and_exact(spark):
    df = _labelled(spark, 800, 213)
    split = S.stratified_split(df, "flight_id", "delay_flag").collect()
    assert sorted(r.flight_id for r in split) == list(range(1013))
    counts = {}
    for r in split:
        counts[(r.split, r.delay_flag)] = counts.get((r.split, r.delay_flag), 0) + 1
    sizes = S.split_sizes({0: 800, 1: 213})
    for label in (0, 1):
        assert counts[("validation", label)] == sizes["validation"][label]
        assert counts[("test", label)] == sizes["holdout"][label] - sizes["validation"][label]
    again = {r.flight_id: r.split for r in S.stratified_split(df.repartition(2), "flight_id", "delay_flag").collect()}
    assert again == {r.flight_id: r.split for r in split}


def test_stratified_sample_is_exact(spark):
    df = _labelled(spark, 700, 300)
    got = S.stratified_sample(df, "flight_id", "delay_flag", n=101).groupBy("delay_flag").count().collect()
    assert {r.delay_flag: r["count"] for r in got} == {0: 71, 1: 30}
    assert S.stratified_sample(df, "flight_id", "delay_flag", n=5000).count() == 1000


def test_sample_rows_is_exact_and_repeatable(spark):
    df = _labelled(spark, 50, 10)
    a = [r.flight_id for r in S.sample_rows(df, "flight_id", 5, 42).collect()]
    b = [r.flight_id for r in S.sample_rows(df.repartition(3), "flight_id", 5, 42).collect()]
    assert len(set(a)) == 5 and a == b
    assert S.sample_rows(df, "flight_id", 500).count() == 60


def test_bernoulli_by_class_within_tolerance(spark):
    df = _labelled(spark, 20000, 5000)
    kept = S.bernoulli_by_class(df, "flight_id", "delay_flag", {0: 0.2, 1: 0.2}, 42)
    for label, n in ((0, 20000), (1, 5000)):
        k = kept.where(F.col("delay_flag") == label).count()
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_folds_are_balanced_per_class(spark):
    df = _labelled(spark, 103, 27)
    folds = S.fold_assignment(df, "flight_id", "delay_flag", 5).groupBy("fold", "delay_flag").count().collect()
    per_class = {}
    for r in folds:
        per_class.setdefault(r.delay_flag, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per_class.values())
