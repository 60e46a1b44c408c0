"""Plan shapes that matter at scale: no Python in the hot path, no Cartesian products,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from contrail import jobs

from .conftest import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_flight_weather_features", "build_flight_weather_features_all",
                                  "weather_match_counts", "prediction_roc_auc", "auc_by_model_version",
                                  "feature_describe", "flight_key_violations"])
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_origin_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(jobs.cleaned_flights(spark, data_dir("sf0.001")).select("carrier_code"))
    assert "PushedFilters: [IsNotNull(origin), EqualTo(origin,ATL)]" in plan
    assert "ReadSchema: struct<op_unique_carrier:string,origin:string>" in plan


def test_departures_meet_weather_and_rates_by_broadcast(spark):
    df = jobs.build_flight_weather_features(spark, data_dir("sf0.01"))
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert "SortMergeJoin" not in final
    assert final.count("BroadcastHashJoin") >= 3


@pytest.mark.parametrize("name", ["distinct_flight_reports", "flight_key_violations"])
def test_whole_rows_are_grouped_only_after_their_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert "FileScan" in before_first_shuffle and "HashAggregate" not in before_first_shuffle
