"""Profiles on the worked column 1, 2, 4, 100, NULL and on the feature table."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.operators import profiling as P
from contrail.plans import reference_sql as R

from .conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def column(spark):
    return spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 4.0, 5.0), (4, 100.0, 5.0), (5, None, None)],
                                 "id int, x double, c double")


def test_null_profile_and_stats(column):
    nulls = {r.column_name: (r.null_count, r.null_percent) for r in P.null_profile(column).collect()}
    assert nulls == {"x": (1, 20.0), "c": (1, 20.0)}
    stats = {r.column_name: r for r in P.basic_stats(column, ["x"]).collect()}["x"]
    assert (stats.mean, stats.median, stats.mode, stats.min, stats.max) == (26.75, 3.0, 1.0, 1.0, 100.0)
    d = P.describe(column, ["x"]).first()
    assert (d["count"], d.p25, d.p50, d.p75) == (4, 1.75, 3.0, 28.0)


def test_box_stats_and_outliers(column):
    b = P.box_stats(column, ["x"]).first()
    assert (b.lower_fence, b.upper_fence, b.outliers, b.lower_whisker, b.upper_whisker) == (-37.625, 67.375, 1, 1.0, 28.0)
    out = P.iqr_outliers(column, "id", ["x", "c"]).collect()
    assert [(r.id, r.x, r.c) for r in out] == [(4, 100.0, None)]


def test_histogram_bins(column):
    bins = {(r.column_name, r.bin): r for r in P.histogram(column, ["x", "c"]).collect()}
    assert bins[("x", 0)]["count"] == 3 and bins[("x", 9)]["count"] == 1
    assert bins[("x", 0)].upper - bins[("x", 0)].lower == pytest.approx(9.9)
    assert sum(bins[("x", i)]["count"] for i in range(10)) == 4
    assert bins[("c", 0)].lower == 4.5 and bins[("c", 5)]["count"] == 4


def test_correlations_are_symmetric_and_null_for_constants(column):
    r = {(x.column_a, x.column_b): x.correlation for x in P.correlation_matrix(column, ["x", "id", "c"]).collect()}
    assert r[("x", "x")] == 1.0 and r[("c", "c")] is None and r[("x", "c")] is None
    assert r[("x", "id")] == r[("id", "x")] and -1.0 <= r[("x", "id")] <= 1.0


EXACT_PROFILES = {
    "feature_table_info": R.FEATURE_TABLE_INFO_SQL,
    "feature_null_profile": R.FEATURE_NULL_PROFILE_SQL,
    "destination_value_counts": R.DESTINATION_VALUE_COUNTS_SQL,
    "label_mix_where_null": R.LABEL_MIX_WHERE_NULL_SQL,
    "features_with_missing_values": R.FEATURES_WITH_MISSING_VALUES_SQL,
    "feature_basic_stats": R.FEATURE_BASIC_STATS_SQL,
    "feature_describe": R.FEATURE_DESCRIBE_SQL,
    "feature_box_stats": R.FEATURE_BOX_STATS_SQL,
    "feature_outlier_rows": R.FEATURE_OUTLIER_ROWS_SQL,
    "feature_histograms": R.FEATURE_HISTOGRAMS_SQL,
    "feature_correlations": R.FEATURE_CORRELATIONS_SQL,
    "feature_distinct_counts": R.FEATURE_DISTINCT_COUNTS_SQL,
    "carrier_delay_crosstab": R.CARRIER_DELAY_CROSSTAB_SQL,
    "dep_hour_delay_crosstab": R.DEP_HOUR_DELAY_CROSSTAB_SQL,
    "first_feature_rows": R.FIRST_FEATURE_ROWS_SQL,
    "largest_arrival_delays": R.LARGEST_ARRIVAL_DELAYS_SQL,
    "delay_rate_by_departure_hour": R.DELAY_RATE_BY_DEPARTURE_HOUR_SQL,
}


@pytest.mark.parametrize("name", sorted(EXACT_PROFILES))
def test_feature_profiles_match_reference_sql(spark, name):
    src = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, src), duck(src).execute(EXACT_PROFILES[name]).fetchall())
