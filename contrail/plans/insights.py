"""Summaries of the raw reports that explain the feature table: where delay minutes come
from, and how densely each station reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators.profiling import fences

# Delay-cause columns of the on-time report and the output name of their minute totals.
DELAY_CAUSES = [
    ("carrier_delay", "carrier_minutes"),
    ("weather_delay", "weather_minutes"),
    ("nas_delay", "nas_minutes"),
    ("security_delay", "security_minutes"),
    ("late_aircraft_delay", "late_aircraft_minutes"),
]


def delay_cause_minutes(flights: DataFrame, key: str = "carrier_code") -> DataFrame:
    """Per ``key`` of cleaned flights: rows, arrivals delayed by at least 15 minutes, total
    minutes per delay cause, and the weather share of all cause minutes (NULL when none).

    One grouped aggregation; a dominant carrier is combined map-side.
    """
    sums = [F.sum(src).alias(dst) for src, dst in DELAY_CAUSES]
    out = flights.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("arr_delay") >= 15).alias("delayed_arrivals"),
        *sums,
    )
    total = sum((F.coalesce(F.col(dst), F.lit(0.0)) for _, dst in DELAY_CAUSES), F.lit(0.0))
    return out.withColumn("weather_share", F.when(total > 0, F.coalesce(F.col("weather_minutes"), F.lit(0.0)) / total))


def report_coverage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station (ICAO code, NULL when unknown) and report date: readable reports,
    distinct hours with a report, hours of the day without one, first and last report."""
    timed = observations.select("station", C.parse_iso_timestamp("date").alias("ts")).where(F.col("ts").isNotNull())
    codes = stations.select(F.col("station").alias("__id"), "icao_code")
    named = timed.join(codes, timed["station"] == codes["__id"], "left")
    out = named.groupBy(F.col("icao_code").alias("station"), F.to_date("ts").alias("report_date")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.hour("ts")).alias("hours_with_report"),
        F.min("ts").alias("first_report"),
        F.max("ts").alias("last_report"),
    )
    return out.select("station", "report_date", "reports", "hours_with_report",
                      (F.lit(24) - F.col("hours_with_report")).alias("hours_without_report"),
                      "first_report", "last_report")


def drift_by_month(rows: DataFrame, date: str, columns: Sequence[str]) -> DataFrame:
    """Count, mean and interpolated quartiles of each column per calendar month, to spot shifts.

    Every month with a row lists every column; a column without a value there has count 0.
    """
    month = F.trunc(date, "month").cast("date").alias("month_start")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns])
    long = rows.select(month, F.explode(cells).alias("cell")).select("month_start", "cell.*")
    stats = long.groupBy("month_start", "column_name").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.percentile("x", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    return stats.select("month_start", "column_name", "count", "mean", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def weather_risk(rows: DataFrame, measures: Sequence[str] = ("temp_c", "wind_speed_kph", "visibility_km")) -> DataFrame:
    """Delayed flights per quarter of each weather measure, against what carrier and hour let one expect.

    A flight's expected risk is the delayed share of its carrier and departure hour. ``ratio`` above
    1 means more delays than expected. A missing value is a band of its own. ``rows`` is read
    several times and should be materialised.
    """
    shares = rows.groupBy("carrier_code", "dep_hour").agg(F.avg(F.col("delay_flag").cast("double")).alias("risk"))
    shares = shares.select(F.col("carrier_code").alias("__carrier"), F.col("dep_hour").alias("__hour"), "risk")
    flights = rows.join(shares, F.col("carrier_code").eqNullSafe(F.col("__carrier")) & F.col("dep_hour").eqNullSafe(F.col("__hour")))
    quartiles, out = fences(rows, measures), []
    for name in measures:
        x = F.col(name).cast("double")
        band = sum((F.when(x >= q, 1).otherwise(0) for q in quartiles[name] or ()), F.lit(0))
        out.append(flights.groupBy(F.lit(name).alias("measure"), F.when(x.isNotNull(), band).alias("band")).agg(
            F.count(F.lit(1)).alias("flights"), F.count_if(F.col("delay_flag") == 1).alias("delayed"), F.sum("risk").alias("expected")))
    return reduce(DataFrame.unionByName, out).withColumn("ratio", F.col("delayed") / F.nullif(F.col("expected"), F.lit(0.0)))
