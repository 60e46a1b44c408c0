"""Property tests: the nearest-hour match equals a brute-force matcher on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.plans import features as FP
from contrail.schemas import FLIGHTS_RAW, WEATHER_RAW

DAY = dt.date(2025, 3, 1)

flight_st = st.tuples(
    st.sampled_from(["ATL", "ORD"]),
    st.integers(0, 1),                                  # day offset
    st.one_of(st.none(), st.integers(0, 2400)),         # scheduled hhmm (2400 included)
    st.sampled_from(["DL", "WN"]),
    st.one_of(st.none(), st.integers(-30, 90).map(float)),
    st.sampled_from([True, False, None]),
)
report_st = st.tuples(
    st.sampled_from(["KATL", "KORD", None]),
    st.integers(0, 1),
    st.integers(0, 23),
    st.integers(0, 59),
    st.one_of(st.none(), st.integers(-50, 50).map(lambda x: x / 10)),
)


def brute_force(flights, reports, origin="ATL"):
    ordered = sorted([f for f in flights if f[0] == origin],
                     key=lambda f: ((f[1] is not None, f[1]), (f[2] is not None, f[2] or 0)))
    out = {}
    for fid, (org, day, hhmm, carrier, arr, div) in enumerate(ordered, start=1):
        if hhmm is None:
            continue
        h = hhmm // 100
        cands = []
        for station, rday, hour, minute, temp in reports:
            if station != "K" + org or rday != day:
                continue
            gap = abs(hour - h)
            if gap <= 1:
                cands.append((gap, (hour, minute), (temp is not None, temp if temp is not None else 0.0), temp))
        if cands:
            best = min(cands)
            out[(day, hhmm, carrier, arr, div)] = out.get((day, hhmm, carrier, arr, div), []) + [best[3]]
    return out


def _frames(spark, flights, reports):
    frows = []
    for org, day, hhmm, carrier, arr, div in flights:
        row = {f: None for f in FLIGHTS_RAW.fieldNames()}
        row.update(origin=org, flight_date=DAY + dt.timedelta(days=day), scheduled_dep_time=hhmm,
                   carrier_code=carrier, arr_delay=arr, diverted=div)
        frows.append(tuple(row[f] for f in FLIGHTS_RAW.fieldNames()))
    wrows = [(s, dt.datetime.combine(DAY + dt.timedelta(days=d), dt.time(h, m)), t, 1.0, 2.0, "Clear")
             for s, d, h, m, t in reports]
    return spark.createDataFrame(frows, FLIGHTS_RAW), spark.createDataFrame(wrows, WEATHER_RAW)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(flight_st, min_size=1, max_size=12), st.lists(report_st, max_size=12))
def test_nearest_hour_match_equals_brute_force(spark, flights, reports):
    fdf, wdf = _frames(spark, flights, reports)
    got = {}
    for r in FP.build_features(fdf, wdf, "ATL").collect():
        key = ((r.flight_date - DAY).days, None, r.carrier_code, r.arr_delay, None)
        got.setdefault(key[0], []).append(r.temp_c)
    want = {}
    for (day, _, _, _, _), temps in brute_force(flights, reports).items():
        want.setdefault(day, []).extend(temps)
    norm = {k: sorted(v, key=lambda x: (x is not None, x or 0.0)) for k, v in got.items()}
    assert norm == {k: sorted(v, key=lambda x: (x is not None, x or 0.0)) for k, v in want.items()}
