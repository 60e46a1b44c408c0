"""Each exact job against its reference SQL, on the small folder and on the odd rows
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans import reference_sql as R

from .conftest import assert_same_rows, data_dir, duck

EXACT_JOBS = {
    "clean_flight_reports": R.FLIGHTS_RAW_ATL_SQL,
    "clean_weather_reports": R.WEATHER_RAW_MARCH_SQL,
    "conform_flight_schema": R.CONFORMED_FLIGHTS_SQL,
    "distinct_flight_reports": R.DISTINCT_FLIGHT_REPORTS_SQL,
    "flight_key_violations": R.FLIGHT_KEY_VIOLATIONS_SQL,
    "weather_decode_failures": R.WEATHER_DECODE_FAILURES_SQL,
    "diversion_rate_by_origin": R.DIVERSION_RATE_BY_ORIGIN_SQL,
    "diversion_rate_by_carrier": R.DIVERSION_RATE_BY_CARRIER_SQL,
    "number_flights": R.NUMBER_FLIGHTS_SQL,
    "feature_key_violations": R.FEATURE_KEY_VIOLATIONS_SQL,
    "earliest_report_per_station_hour": R.EARLIEST_REPORT_PER_STATION_HOUR_SQL,
    "weather_match_counts": R.WEATHER_MATCH_COUNTS_SQL,
    "flights_without_weather": R.FLIGHTS_WITHOUT_WEATHER_SQL,
    "latest_prediction_per_flight": R.LATEST_PREDICTION_PER_FLIGHT_SQL,
    "prediction_confusion_matrix": R.PREDICTION_CONFUSION_MATRIX_SQL,
    "prediction_classification_report": R.PREDICTION_CLASSIFICATION_REPORT_SQL,
    "prediction_roc_auc": R.PREDICTION_ROC_AUC_SQL,
    "prediction_roc_curve": R.PREDICTION_ROC_CURVE_SQL,
    "auc_by_model_version": R.AUC_BY_MODEL_VERSION_SQL,
    "materialize_flight_weather_features": R.FLIGHT_WEATHER_FEATURES_SQL,
    "export_features_csv": R.FLIGHT_WEATHER_FEATURES_SQL,
    "delay_cause_minutes_by_carrier": R.DELAY_CAUSE_MINUTES_BY_CARRIER_SQL,
    "weather_report_coverage": R.WEATHER_REPORT_COVERAGE_SQL,
}


@pytest.mark.parametrize("name", sorted(EXACT_JOBS))
def test_job_matches_reference_sql(spark, name):
    src = data_dir("sf0.001")
    assert_same_rows(getattr(jobs, name)(spark, src), duck(src).execute(EXACT_JOBS[name]).fetchall())


ODD_JOBS = ["clean_flight_reports", "clean_weather_reports", "distinct_flight_reports", "flight_key_violations",
            "weather_decode_failures", "number_flights", "weather_match_counts", "latest_prediction_per_flight",
            "prediction_roc_auc", "auc_by_model_version", "delay_cause_minutes_by_carrier", "weather_report_coverage"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    src = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, src), duck(src).execute(EXACT_JOBS[name]).fetchall())


def test_load_raw_tables_counts_and_rerun_replaces(spark):
    src = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in jobs.load_raw_tables(spark, src).collect()}
    second = {r.table_name: r.row_count for r in jobs.load_raw_tables(spark, src).collect()}
    con = duck(src)
    assert first == second == {
        "flights_raw": con.execute(f"SELECT count(*) FROM ({R.FLIGHTS_RAW_ATL_SQL})").fetchone()[0],
        "weather_raw": con.execute(f"SELECT count(*) FROM ({R.WEATHER_RAW_MARCH_SQL})").fetchone()[0],
    }


def test_approximate_statistics_stay_within_their_bounds(spark):
    src = data_dir("sf0.01")
    con = duck(src)
    exact = dict(con.execute(
        "SELECT origin, count(DISTINCT (op_unique_carrier, op_carrier_fl_num)) FILTER "
        "(WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL) FROM ontime_reports GROUP BY origin"
    ).fetchall())
    for r in jobs.approx_distinct_flight_numbers(spark, src).collect():
        assert abs(r.distinct_flights - exact[r.origin]) <= 0.05 * exact[r.origin]
    values = {}
    for origin, v in con.execute("SELECT origin, arr_delay FROM ontime_reports WHERE arr_delay IS NOT NULL "
                                 "AND NOT isnan(arr_delay) ORDER BY origin, arr_delay").fetchall():
        values.setdefault(origin, []).append(v)
    for r in jobs.approx_arrival_delay_quantiles(spark, src).collect():
        xs = values[r.origin]
        assert r.flights == len(xs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert any(abs(rank - q * len(xs)) <= 0.01 * len(xs) + 1 for rank in ranks)
