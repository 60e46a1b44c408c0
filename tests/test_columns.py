"""Decoders and parsers of the raw report fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.functions import columns as C


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_packed_field_decoders(spark):
    df = spark.createDataFrame(
        [
            ("+0128,1", "270,1,N,0041,1", "016093,1,9,9"),
            ("-0050,1", "999,9,9,9999,9", "000050,1,9,9"),
            ("+9999,9", "270,1", "000150,1,9,9"),
            ("12.5,1", None, "000250,1,9,9"),
            ("", "", "000350,1,9,9"),
            (None, "270,1,N,,1", "999999,9,9,9"),
        ],
        "tmp string, wnd string, vis string",
    )
    rows = df.select(
        C.decode_temperature("tmp").alias("t"), C.decode_wind_speed("wnd").alias("w"), C.decode_visibility("vis").alias("v")
    ).collect()
    assert [r.t for r in rows] == [12.8, -5.0, 999.9, None, None, None]
    assert [r.w for r in rows] == [147.6, 35996.4, None, None, None, None]
    assert [r.v for r in rows] == [16.1, 0.1, 0.1, 0.2, 0.3, 1000.0]


def test_visibility_rounding_matches_exact_binary_rounding(spark):
    # Every whole number of metres up to 160 km, against Python's correctly rounded round().
    got = spark.range(0, 160001).select(
        C.round_one_decimal(F.col("id").cast("double") / 1000.0).alias("v")).orderBy(F.monotonically_increasing_id())
    values = [r.v for r in got.collect()]
    assert values == [round(m / 1000.0, 1) for m in range(160001)]


def test_wind_rounding_matches_exact_binary_rounding(spark):
    got = spark.range(0, 10000).select(C.round_one_decimal(F.col("id").cast("double") * 3.6).alias("w")).collect()
    assert [r.w for r in got] == [round(k * 3.6, 1) for k in range(10000)]


def test_us_date_reads_only_the_twelve_hour_form(spark):
    rows = _one_col(spark, ["3/7/2025 12:00:00 AM", "03/07/2025 1:05:00 PM", "2025-03-07", "", None]) \
        .select(C.parse_us_date("x").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 3, 7), dt.date(2025, 3, 7), None, None, None]


def test_iso_timestamp_is_strict(spark):
    values = ["2025-03-07T08:52:00", "2025-02-30T00:00:00", "2025-03-07", "03/07/2025 08:52",
              " 2025-03-07T08:52:00", "2025-03-07T24:00:00", ""]
    rows = _one_col(spark, values).select(C.parse_iso_timestamp("x").alias("t")).collect()
    assert rows[0].t == dt.datetime(2025, 3, 7, 8, 52)
    assert all(r.t is None for r in rows[1:])


def test_flags_hours_and_thresholds(spark):
    df = spark.createDataFrame([(855, 15.0), (930, 16.0), (2400, None), (5, float("nan"))], "hhmm int, delay double")
    rows = df.select(C.hhmm_to_hour("hhmm").alias("h"), C.threshold_flag("delay").alias("f")).collect()
    assert [r.h for r in rows] == [8, 9, 24, 0]
    assert [r.f for r in rows] == [0, 1, 0, 0]
    flags = spark.createDataFrame([(1.0,), (0.0,), (None,), (float("nan"),)], "x double") \
        .select(C.flag_to_bool("x").alias("b")).collect()
    assert [r.b for r in flags] == [True, False, None, None]
    capped = spark.createDataFrame([(400.0,), (None,), (10.0,)], "x double").select(C.clip_upper("x", 350.0).alias("c"))
    assert [r.c for r in capped.collect()] == [350.0, None, 10.0]
