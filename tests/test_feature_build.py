"""The nearest-hour feature build on a hand-made example and against brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail import jobs
from contrail.plans import features as FP
from contrail.plans import reference_sql as R
from contrail.schemas import FLIGHTS_RAW, WEATHER_RAW

from .conftest import assert_same_rows, data_dir, duck


def _flight(origin, date, hhmm, carrier, arr_delay, diverted):
    row = {f: None for f in FLIGHTS_RAW.fieldNames()}
    row.update(origin=origin, flight_date=date, scheduled_dep_time=hhmm, carrier_code=carrier,
               arr_delay=arr_delay, diverted=diverted, destination="MIA", day_of_week=6)
    return tuple(row[f] for f in FLIGHTS_RAW.fieldNames())


@pytest.fixture(scope="module")
def example(spark):
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    flights = spark.createDataFrame([
        _flight("ATL", d1, 855, "DL", 15.0, False),
        _flight("ATL", d1, 930, "DL", 16.0, False),
        _flight("ATL", d1, 1100, "WN", None, True),
        _flight("ATL", d1, 1500, "WN", 40.0, False),
        _flight("ATL", d1, 2400, "DL", -3.0, False),
        _flight("ATL", d2, 5, "DL", 0.0, False),
        _flight("ATL", d2, 600, "WN", 90.0, False),
        _flight("ORD", d1, 800, "DL", None, True),
    ], FLIGHTS_RAW)

    def report(ts, temp):
        return ("KATL", ts, temp, 10.0, 16.1, "Clear")

    weather = spark.createDataFrame([
        report(dt.datetime(2025, 3, 1, 8, 10), 10.0),
        report(dt.datetime(2025, 3, 1, 8, 52), 11.0),
        report(dt.datetime(2025, 3, 1, 10, 52), 13.0),
        report(dt.datetime(2025, 3, 1, 23, 52), 7.0),
        report(dt.datetime(2025, 3, 2, 5, 10), 5.0),
        report(dt.datetime(2025, 3, 2, 5, 52), 5.0),
    ], WEATHER_RAW)
    return flights, weather


def test_first_fallback_picks_one_report_per_flight(example):
    flights, weather = example
    rows = FP.build_features(flights, weather, "ATL", "first").orderBy("flight_id").collect()
    assert [(r.flight_id, r.temp_c, r.delay_flag) for r in rows] == [
        (1, 10.0, 0), (2, 10.0, 1), (3, 13.0, 0), (5, 7.0, 0), (7, 5.0, 1)]
    assert all(r.diversion_rate_origin == pytest.approx(1 / 7) for r in rows)
    by_carrier = {r.carrier_code: r.diversion_rate_carrier for r in rows}
    assert by_carrier["DL"] == pytest.approx(1 / 5) and by_carrier["WN"] == pytest.approx(1 / 3)
    assert {r.dep_hour for r in rows if r.flight_id == 5} == {24}


def test_all_fallback_fans_out_and_merges_equal_reports(example):
    flights, weather = example
    rows = FP.build_features(flights, weather, "ATL", "all").collect()
    assert len(rows) == 7
    assert sorted(r.temp_c for r in rows if r.flight_id == 2) == [10.0, 11.0, 13.0]
    violations = FP.feature_key_violations(FP.build_features(flights, weather, "ATL", "all")).collect()
    assert [(r.flight_id, r.row_count) for r in violations] == [(2, 3)]


def test_match_counts_and_unmatched(example):
    flights, weather = example
    counts = {r.flight_date: (r.flights, r.same_hour, r.adjacent_hour, r.unmatched)
              for r in FP.weather_match_counts(flights, weather).collect()}
    assert counts == {dt.date(2025, 3, 1): (5, 1, 3, 1), dt.date(2025, 3, 2): (2, 0, 1, 1)}
    unmatched = sorted(r.flight_id for r in FP.flights_without_weather(flights, weather).collect())
    assert unmatched == [4, 6]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_table_equals_brute_force_band_join(spark, folder):
    src = data_dir(folder)
    assert_same_rows(jobs.build_flight_weather_features(spark, src), duck(src).execute(R.FLIGHT_WEATHER_FEATURES_SQL).fetchall())
    assert_same_rows(jobs.build_flight_weather_features_all(spark, src),
                     duck(src).execute(R.FLIGHT_WEATHER_FEATURES_ALL_SQL).fetchall())


def test_feature_table_survives_repartitioning(spark):
    src = data_dir("sf0.001")
    flights = jobs.cleaned_flights(spark, src)
    weather = jobs.cleaned_weather(spark, src).rows
    a = FP.build_features(flights, weather).collect()
    b = FP.build_features(flights.repartition(7), weather.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_one_pass_lookup_equals_the_two_step_lookup(spark):
    from contrail.operators import joins as J

    weather = jobs.cleaned_weather(spark, data_dir("odd")).rows
    values = ["temp_c", "wind_speed_kph", "visibility_km", "weather_code"]
    one = J.nearest_report_lookup(weather, "station", "date", values)
    two = J.nearest_hour_lookup(J.earliest_per_hour(weather, "station", "date", values, None), "date", values)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, two.collect()), key=repr)
