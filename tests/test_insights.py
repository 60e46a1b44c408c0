"""Rotations, calibration, drift and weather risk against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from contrail import jobs
from contrail.plans.rotations import trace_delays
from contrail.schemas import AIRCRAFT_LEGS, NUMERIC_FEATURES

from .conftest import as_multiset, data_dir


def plain_trace(legs):
    days = defaultdict(list)
    for leg in legs:
        if leg.tail_number is not None:
            days[leg.tail_number, leg.fl_date].append(leg)
    out = []
    for day in days.values():
        before = None  # (leg, its root, root's delay, legs since) of a late leg just before
        for leg in sorted(day, key=lambda x: (x.departed_at, x.leg_id)):
            delay = leg.arrived_at and leg.scheduled_arrival and (leg.arrived_at - leg.scheduled_arrival).total_seconds() / 60
            if delay is None or delay <= 15:
                before = None
                continue
            root = (before[1], before[2], before[3] + 1) if before and before[0].dest == leg.origin else (leg.leg_id, delay, 0)
            before = (leg, *root)
            out.append((leg.leg_id, leg.tail_number, leg.fl_date, leg.origin, leg.dest, delay, root[0], root[2], root[1]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_delays_are_traced_to_their_first_leg(spark, folder):
    legs = jobs.read_source(spark, data_dir(folder), "aircraft_legs").collect()
    assert as_multiset(jobs.trace_delays_along_rotations(spark, data_dir(folder)).collect()) == as_multiset(plain_trace(legs))


def test_a_run_of_delays_ends_at_a_punctual_leg_or_another_airport(spark):
    start = datetime(2025, 3, 1, 6)

    def leg(i, origin, dest, late):  # made-up legs, one every two hours
        at = start + timedelta(hours=2 * i)
        return i, "N1", start.date(), "XX", i, origin, dest, at, at + timedelta(hours=1), late and at + timedelta(minutes=60 + late)

    legs = [leg(1, "A", "B", 20), leg(2, "B", "C", 16), leg(3, "D", "A", 40), leg(4, "A", "B", 15), leg(5, "B", "A", 30), leg(6, "A", "B", None)]
    found = {r.leg_id: (r.root_leg_id, r.legs_from_root, r.root_delay) for r in trace_delays(spark.createDataFrame(legs, AIRCRAFT_LEGS)).collect()}
    assert found == {1: (1, 0, 20.0), 2: (1, 1, 20.0), 3: (3, 0, 40.0), 5: (5, 0, 30.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calibration_counts_each_scored_flight_once(spark, folder):
    src = data_dir(folder)
    scored = jobs.predictions.scored_flights(*jobs._log_and_reports(spark, src), groups=["model_version"]).collect()
    bands = defaultdict(list)
    for r in scored:
        if 0 <= r.prediction <= 1:
            bands[r.model_version, max(i for i in range(10) if r.prediction >= i / 10)].append(r)
    rows = jobs.prediction_calibration(spark, src).collect()
    assert len(rows) == 10 * len({v for v, _ in bands})
    for r in rows:
        found = bands[r.model_version, r.bin]
        assert r.flights == len(found)
        assert r.mean_prediction == (pytest.approx(np.mean([f.prediction for f in found])) if found else None)
        assert r.delayed_share == (pytest.approx(np.mean([f.actual for f in found])) if found else None)


def test_drift_and_weather_risk_of_a_source_folder(spark):
    src = data_dir("sf0.001")
    weather = jobs.cleaned_weather(spark, src, None).rows
    rows = jobs.features.build_features(jobs.cleaned_flights(spark, src), weather).collect()
    drift = {(r.month_start, r.column_name): r for r in jobs.feature_drift_by_month(spark, src).collect()}
    assert set(drift) == {(r.flight_date.replace(day=1), c) for r in rows for c in NUMERIC_FEATURES}
    for (month, name), r in drift.items():
        values = [x[name] for x in rows if x.flight_date.replace(day=1) == month and x[name] is not None]
        assert r["count"] == len(values)
        if values:
            assert [r.mean, r.p25, r.p50, r.p75] == pytest.approx([np.mean(values), *np.percentile(values, [25, 50, 75])])

    march = jobs.feature_rows(spark, src).collect()
    risk = defaultdict(list)
    for r in march:
        risk[r.carrier_code, r.dep_hour].append(r.delay_flag)
    want = defaultdict(lambda: [0, 0, 0.0])
    for name in ("temp_c", "wind_speed_kph", "visibility_km"):
        quartiles = np.percentile([r[name] for r in march if r[name] is not None], [25, 50, 75])
        for r in march:
            cell = want[name, None if r[name] is None else int(sum(r[name] >= q for q in quartiles))]
            cell[0] += 1
            cell[1] += r.delay_flag
            cell[2] += float(np.mean(risk[r.carrier_code, r.dep_hour]))
    found = {(r.measure, r.band): r for r in jobs.weather_delay_risk(spark, src).collect()}
    assert set(found) == set(want)
    for key, (flights, delayed, expected) in want.items():
        r = found[key]
        assert (r.flights, r.delayed, r.expected) == (flights, delayed, pytest.approx(expected))
        assert r.ratio == (pytest.approx(delayed / expected) if expected else None)
