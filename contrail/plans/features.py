"""The flight-weather feature table and the diagnostics around its weather match.

``build_features`` attaches to each departure of one origin the weather report nearest
its scheduled hour:

1. number the origin's departures 1..n in (date, scheduled time, other columns) order,
   with a range-partitioned numbering instead of a single-task window;
2. reduce cleaned weather of the origin's station to the earliest report per hour and
   expand it to a lookup keyed by (station, date, target hour);
3. join the numbered departures to that lookup once (no fan-out), and attach the
   per-origin and per-carrier diversion rates, which are aggregated before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import joins as J
from ..operators.profiling import group_rate
from ..operators.ranking import consecutive_ids
from ..schemas import FLIGHTS_RAW

WEATHER_VALUES = ["temp_c", "wind_speed_kph", "visibility_km"]
LOOKUP_VALUES = [*WEATHER_VALUES, "weather_code"]


def number_flights(flights: DataFrame, origin: str | None = "ATL", id_col: str = "flight_id") -> DataFrame:
    """Departures of ``origin`` numbered 1..n by flight_date, scheduled_dep_time (NULLs
    first), then every other column in table order; equal rows get distinct ids."""
    if origin is not None:
        flights = flights.where(F.col("origin") == F.lit(origin))
    order = ["flight_date", "scheduled_dep_time"] + [
        c for c in flights.columns if c not in ("flight_date", "scheduled_dep_time")
    ]
    return consecutive_ids(flights, order, id_col=id_col)


def _departure_keys(flights: DataFrame, origin_col: str = "origin") -> DataFrame:
    return flights.withColumns({
        "dep_hour": C.hhmm_to_hour("scheduled_dep_time"),
        "__station": C.station_key(origin_col),
    })


def weather_lookup(weather: DataFrame, station: str | None = None, tolerance: int = 1) -> DataFrame:
    """Best report per (station, date, target hour) of cleaned weather rows."""
    if station is not None:
        weather = weather.where(F.col("station") == F.lit(station))
    return J.nearest_report_lookup(weather, "station", "date", LOOKUP_VALUES, tolerance)


def _with_rates(rows: DataFrame, flights: DataFrame) -> DataFrame:
    # One row per origin / carrier: aggregated before the join, so the join never meets
    # the skew of a hub origin or a dominant carrier; Spark broadcasts the small side.
    by_origin = group_rate(flights, "origin", F.col("diverted"), "diversion_rate_origin")
    by_carrier = group_rate(flights, "carrier_code", F.col("diverted"), "diversion_rate_carrier")
    rows = J.lookup_join(rows, by_origin, ["origin"])
    return J.lookup_join(rows, by_carrier, ["carrier_code"])


def _feature_projection(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("flight_id").cast("long"),
        "flight_date", "carrier_code", "origin", "destination",
        F.col("dep_hour").cast("int"), "day_of_week",
        "temp_c", "wind_speed_kph", "visibility_km", "weather_code",
        "dep_delay", "arr_delay",
        C.threshold_flag("arr_delay", 15.0).alias("delay_flag"),
        F.col("diversion_rate_origin").cast("double"),
        F.col("diversion_rate_carrier").cast("double"),
    )


def build_features(flights: DataFrame, weather: DataFrame, origin: str = "ATL",
                   fallback: str = "first", station_prefix: str = "K") -> DataFrame:
    """The ``flight_weather_features`` table (16 columns, key ``flight_id``).

    ``fallback='first'``: one row per matched departure, from the earliest report in its
    scheduled hour, else the earliest in the hour before or after (same date).
    ``fallback='all'``: a departure without a same-hour report gets one row per distinct
    weather combination among the reports of the adjacent hours.
    Departures with no report within an hour are dropped; their ids leave gaps.
    """
    numbered = number_flights(flights, origin)
    station = station_prefix + origin
    if fallback == "first":
        matched = match_weather(numbered, weather, station)
    elif fallback == "all":
        matched = _fan_out_matches(_departure_keys(numbered), weather.where(F.col("station") == F.lit(station)))
    else:
        raise ValueError(f"fallback must be 'first' or 'all', not {fallback!r}")
    return _feature_projection(_with_rates(matched, flights))


def match_weather(departures: DataFrame, weather: DataFrame, station: str) -> DataFrame:
    """Departures with the report nearest their scheduled hour on the same date; others are dropped."""
    return _join_weather(_departure_keys(departures), weather_lookup(weather, station), "report_date", "target_hour")


# The feature table kept by date: a change on one date leaves the rows of all others as they are.

def daily_features(flights: DataFrame, weather: DataFrame, origin: str = "ATL",
                   station_prefix: str = "K") -> tuple[DataFrame, DataFrame]:
    """(matched departures numbered within their date, departures and diversions per date and carrier).

    Both inputs hold all rows of some dates. ``join_days`` makes the feature table of them.
    """
    numbered = number_flights(flights, origin)
    first = numbered.groupBy(F.col("flight_date").alias("__date")).agg(F.min("flight_id").alias("__first"))
    numbered = numbered.join(first, F.col("flight_date").eqNullSafe(F.col("__date"))).withColumn(
        "flight_id", F.col("flight_id") - F.col("__first")).drop("__date", "__first")
    totals = flights.groupBy("flight_date", "origin", "carrier_code").agg(
        F.count(F.lit(1)).alias("departures"), F.count_if("diverted").alias("diverted"))
    return match_weather(numbered, weather, station_prefix + origin), totals


def join_days(matched: DataFrame, totals: DataFrame, origin: str = "ATL") -> DataFrame:
    """The ``flight_weather_features`` table from all dates of ``daily_features``.

    Ids go on from date to date: departures of earlier dates are added to the number within the
    date, from a table of one row per date.
    """
    per_date = totals.where(F.col("origin") == origin).groupBy(F.col("flight_date").alias("__date")).agg(
        F.sum("departures").alias("__n"))
    earlier = Window.orderBy(F.asc_nulls_first("__date")).rowsBetween(Window.unboundedPreceding, -1)
    shift = per_date.select("__date", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) + 1).alias("__shift"))
    rows = matched.join(F.broadcast(shift), F.col("flight_date").eqNullSafe(F.col("__date"))).withColumn(
        "flight_id", F.col("flight_id") + F.col("__shift"))
    for key, rate in (("origin", "diversion_rate_origin"), ("carrier_code", "diversion_rate_carrier")):
        shares = totals.groupBy(key).agg((F.sum("diverted") / F.sum("departures")).alias(rate))
        rows = J.lookup_join(rows, shares, [key])
    return _feature_projection(rows)


def _join_weather(departures: DataFrame, lookup: DataFrame, date_col: str, hour_col: str,
                  how: str = "inner", extra: tuple[str, ...] = ()) -> DataFrame:
    """Join departures (``__station``, ``flight_date``, ``dep_hour``) to a weather lookup.

    The lookup's key columns are renamed first, so both sides resolve by unique names even
    when several lookups derive from the same weather scan.
    """
    keyed = lookup.select(
        F.col("station").alias("__w_station"), F.col(date_col).alias("__w_date"),
        F.col(hour_col).alias("__w_hour"), *extra, *LOOKUP_VALUES,
    )
    cond = (
        (F.col("__station") == F.col("__w_station"))
        & (F.col("flight_date") == F.col("__w_date"))
        & (F.col("dep_hour") == F.col("__w_hour"))
    )
    return departures.join(keyed, cond, how).drop("__w_station", "__w_date", "__w_hour")


def _fan_out_matches(numbered: DataFrame, weather: DataFrame) -> DataFrame:
    hourly = J.earliest_per_hour(weather, "station", "date", LOOKUP_VALUES, count_col=None)
    exact = _join_weather(numbered, hourly, "report_date", "report_hour")
    unmatched = numbered.join(exact.select("flight_id"), "flight_id", "left_anti")
    nearby = J.adjacent_reports(weather, "station", "date", LOOKUP_VALUES)
    fallback = _join_weather(unmatched, nearby, "report_date", "target_hour")
    # Departure ids are unique and each side's weather combinations are already distinct,
    # so the union holds no identical rows and needs no further de-duplication.
    return exact.unionByName(fallback)


def match_classes(flights: DataFrame, weather: DataFrame, origin: str = "ATL", station_prefix: str = "K") -> DataFrame:
    """Numbered departures with ``match_gap``: 0 same hour, 1 adjacent hour, NULL none."""
    numbered = _departure_keys(number_flights(flights, origin))
    lookup = weather_lookup(weather, station_prefix + origin)
    joined = _join_weather(numbered, lookup, "report_date", "target_hour", "left", extra=("gap",))
    return joined.select("flight_id", *FLIGHTS_RAW.fieldNames(), "dep_hour", F.col("gap").alias("match_gap"))


def weather_match_counts(flights: DataFrame, weather: DataFrame, origin: str = "ATL") -> DataFrame:
    """Per flight date: departures, same-hour matches, adjacent-only matches, unmatched."""
    classes = match_classes(flights, weather, origin)
    gap = F.col("match_gap")
    return classes.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(gap == 0).alias("same_hour"),
        F.count_if(gap == 1).alias("adjacent_hour"),
        F.count_if(gap.isNull()).alias("unmatched"),
    )


def flights_without_weather(flights: DataFrame, weather: DataFrame, origin: str = "ATL") -> DataFrame:
    """Numbered departures that the feature build drops for want of a report within an hour."""
    classes = match_classes(flights, weather, origin)
    return classes.where(F.col("match_gap").isNull()).select(
        "flight_id", "flight_date", "scheduled_dep_time", "carrier_code", "flight_number", "destination"
    )


def earliest_report_per_station_hour(weather: DataFrame) -> DataFrame:
    """Earliest cleaned report per (station, date, hour) with the group's report count."""
    return J.earliest_per_hour(weather, "station", "date", WEATHER_VALUES, count_col="report_count")


def delay_rate_by_hour(features: DataFrame) -> DataFrame:
    """Departures, delayed arrivals and their share per scheduled departure hour."""
    return features.groupBy("dep_hour").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("delay_flag") == 1).alias("delayed"),
    ).withColumn("delay_rate", F.col("delayed") / F.col("flights"))


def feature_key_violations(features: DataFrame, key: str = "flight_id") -> DataFrame:
    """Key values held by more than one row, and NULL if any row lacks a key."""
    counts = features.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull())

