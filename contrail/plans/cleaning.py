"""Raw reports to the typed ``flights_raw`` and ``weather_raw`` tables.

Both cleaners are a filter and a projection over one scan: no shuffle, so they scale with
the number of input splits. The weather cleaner adds one join to the station table,
which Spark broadcasts when the measured table is small.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions import columns as C
from ..schemas import FLIGHT_COLUMNS, FLIGHTS_RAW, ONTIME_REPORTS


def _source_lookup(df: DataFrame) -> dict[str, str]:
    return {name.lower(): name for name in df.columns}


def conform_flights(raw: DataFrame) -> DataFrame:
    """Every raw on-time row in the 24-column ``flights_raw`` layout.

    Source names match case-insensitively; a missing source column yields a NULL column
    and extra source columns are dropped. ``fl_date`` becomes a date only when it reads
    as ``M/d/yyyy h:mm:ss AM``; NaN becomes NULL in floating columns; the 1.0/0.0
    indicators become booleans.
    """
    present = _source_lookup(raw)
    raw_types = {f.name.lower(): f.dataType for f in ONTIME_REPORTS.fields}
    out = []
    for (src, dst), field in zip(FLIGHT_COLUMNS, FLIGHTS_RAW.fields):
        if src not in present:
            out.append(F.lit(None).cast(field.dataType).alias(dst))
            continue
        c = F.col(present[src]).cast(raw_types[src])
        if dst == "flight_date":
            c = C.parse_us_date(c)
        elif dst in ("cancelled", "diverted"):
            c = C.flag_to_bool(c)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = C.nan_to_null(c)
        out.append(c.cast(field.dataType).alias(dst))
    return raw.select(*out)


def clean_flights(raw: DataFrame, origin: str | None = "ATL") -> DataFrame:
    """``flights_raw`` for one origin airport (exact text match), repeats kept.

    The origin filter is on a source column, so it is pushed into the Parquet scan.
    """
    if origin is not None:
        origin_col = _source_lookup(raw).get("origin", "origin")
        raw = raw.where(F.col(origin_col) == F.lit(origin))
    return conform_flights(raw)


class CleanedWeather(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def decode_weather_columns(obs: DataFrame, wind_factor: float = 3.6) -> DataFrame:
    """Adds decoded ``report_time``, ``temp_c``, ``wind_speed_kph`` and ``visibility_km``."""
    return obs.withColumns({
        "report_time": C.parse_iso_timestamp("date"),
        "temp_c": C.decode_temperature("tmp"),
        "wind_speed_kph": C.decode_wind_speed("wnd", wind_factor),
        "visibility_km": C.decode_visibility("vis"),
    })


def clean_weather(obs: DataFrame, stations: DataFrame, month: int | None = 3,
                  weather_code: str = "Clear", wind_factor: float = 3.6) -> CleanedWeather:
    """Decode packed reports into ``weather_raw`` rows for one calendar month of any year.

    Rows whose time text does not read strictly as ``yyyy-MM-ddTHH:mm:ss`` go to the
    quarantine output unchanged. ``station`` is the ICAO code of the report's station
    (NULL when the station is unknown). Repeated reports stay repeated.
    """
    decoded = decode_weather_columns(obs, wind_factor)
    good = decoded.where(F.col("report_time").isNotNull())
    if month is not None:
        good = good.where(F.month("report_time") == F.lit(month))
    codes = stations.select(F.col("station").alias("__station_id"), F.col("icao_code"))
    joined = good.join(codes, good["station"] == codes["__station_id"], "left")
    rows = joined.select(
        F.col("icao_code").alias("station"),
        F.col("report_time").alias("date"),
        "temp_c",
        "wind_speed_kph",
        "visibility_km",
        F.lit(weather_code).alias("weather_code"),
    )
    quarantine = obs.where(C.parse_iso_timestamp("date").isNull())
    return CleanedWeather(rows, quarantine)


def weather_decode_failures(obs: DataFrame, wind_factor: float = 3.6) -> DataFrame:
    """Per station: reports, unreadable dates, undecodable packed fields, missing-value codes.

    One aggregation pass; the counts are partial aggregates, so a busy station is combined
    map-side.
    """
    d = decode_weather_columns(obs, wind_factor)
    tmp0 = C.packed_part("tmp", 0)
    wnd3 = C.packed_part("wnd", 3)
    vis0 = C.packed_part("vis", 0)
    missing = (tmp0 == "+9999") | (wnd3 == "9999") | (vis0 == "999999")
    return d.groupBy("station").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("report_time").isNull()).alias("bad_date"),
        F.count_if(F.col("temp_c").isNull()).alias("tmp_undecoded"),
        F.count_if(F.col("wind_speed_kph").isNull()).alias("wnd_undecoded"),
        F.count_if(F.col("visibility_km").isNull()).alias("vis_undecoded"),
        F.count_if(F.coalesce(missing, F.lit(False))).alias("missing_code"),
    )


def _repeats_together(df: DataFrame) -> DataFrame:
    """``df`` dealt out by all its columns, for grouping whole rows.

    Few rows repeat within an input split, so a map-side combine would hold nearly all rows of
    the split in memory and shuffle them anyway.
    """
    return df.repartition(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULL equals NULL and NaN equals NaN.

    Spark's grouping already normalises NaN and treats NULLs as equal. Rows are shuffled once,
    and a task holds the rows of one shuffle partition.
    """
    return _repeats_together(df).dropDuplicates()


def flight_key_violations(raw: DataFrame) -> DataFrame:
    """Natural flight keys that repeat or hold a NULL part, with repeat statistics.

    Key: date from (year, month, day_of_month), carrier, flight number, origin. Rows are
    first collapsed to distinct full rows with their multiplicity, then grouped by key, so
    exact repeats never travel twice.
    """
    keyed = _repeats_together(raw).withColumn("flight_date", C.make_date_safe("year", "month", "day_of_month"))
    key = ["flight_date", "op_unique_carrier", "op_carrier_fl_num", "origin"]
    per_row = keyed.groupBy("flight_date", *raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    any_null = F.col("flight_date").isNull() | F.col("op_unique_carrier").isNull() \
        | F.col("op_carrier_fl_num").isNull() | F.col("origin").isNull()
    return per_key.where((F.col("row_count") > 1) | any_null).select(*key, "row_count", "distinct_rows")
