"""Nearest-hour matching of events to hourly reports, and small join helpers.

The match is a band join on (station, date, hour +- 1). Catalyst would run it as an
equi-join on (station, date) with a residual range predicate, which fans every event out
to the whole day of reports. Instead the report side is reduced first to one row per
(station, date, hour) and then expanded to the three target hours each report can serve
(its own hour at gap 0 and the neighbours at gap 1). Reducing per target hour once more
leaves a lookup with one row per (station, date, target hour), so the large event side
is joined exactly once, never fans out, and is never shuffled when the lookup is small
enough for Spark to broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_hour(reports: DataFrame, station: str, ts: str, values: Sequence[str],
                      count_col: str | None = "report_count") -> DataFrame:
    """One row per (station, report_date, report_hour): the group's earliest report.

    Equal times are ordered by ``values`` (NULLs first). The chosen report is taken whole as
    a struct, so values of different reports are never mixed. ``min`` of a struct is a
    partial aggregate, so a busy station is combined map-side before any shuffle.
    """
    picked = F.min(F.struct(F.col(ts).alias("ts"), *[F.col(v) for v in values])).alias("__first")
    aggs = [picked]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = reports.groupBy(
        F.col(station).alias("station"),
        F.to_date(F.col(ts)).alias("report_date"),
        F.hour(F.col(ts)).alias("report_hour"),
    ).agg(*aggs)
    out = ["station", "report_date", "report_hour"]
    if count_col:
        out.append(count_col)
    return grouped.select(*out, F.col("__first.ts").alias(ts), *[F.col(f"__first.{v}").alias(v) for v in values])


def nearest_hour_lookup(hourly: DataFrame, ts: str, values: Sequence[str], tolerance: int = 1) -> DataFrame:
    """From ``earliest_per_hour`` output, the best report for every reachable target hour.

    Each row serves its own hour with gap 0 and the hours within ``tolerance`` with their
    distance as gap; the date never changes, so matches never cross midnight. Per
    (station, report_date, target_hour) the smallest (gap, time, values) wins.
    Columns: station, report_date, target_hour, gap, ts, values.
    """
    offsets = F.array(*[F.lit(o) for o in range(-tolerance, tolerance + 1)])
    expanded = hourly.select(
        "station", "report_date", F.explode(offsets).alias("__offset"), "report_hour", ts, *values
    ).select(
        "station",
        "report_date",
        (F.col("report_hour") + F.col("__offset")).alias("target_hour"),
        F.abs(F.col("__offset")).alias("gap"),
        ts,
        *values,
    )
    best = F.min(F.struct("gap", ts, *values)).alias("__best")
    reduced = expanded.groupBy("station", "report_date", "target_hour").agg(best)
    return reduced.select(
        "station", "report_date", "target_hour",
        F.col("__best.gap").alias("gap"), F.col(f"__best.{ts}").alias(ts),
        *[F.col(f"__best.{v}").alias(v) for v in values],
    )


def nearest_report_lookup(reports: DataFrame, station: str, ts: str, values: Sequence[str],
                          tolerance: int = 1) -> DataFrame:
    """The best report for every reachable (station, date, target hour), in one aggregation.

    Each report is expanded to the target hours it can serve (its own at gap 0, the
    neighbours at their distance) and the smallest (gap, time, values) wins per target
    hour. Equivalent to ``nearest_hour_lookup(earliest_per_hour(...))`` with one shuffle
    instead of two; the minimum is a partial aggregate, so a busy station is reduced
    map-side. Columns: station, report_date, target_hour, gap, ts, values.
    """
    offsets = F.array(*[F.lit(o) for o in range(-tolerance, tolerance + 1)])
    expanded = reports.select(
        F.col(station).alias("station"), F.to_date(F.col(ts)).alias("report_date"),
        F.hour(F.col(ts)).alias("__hour"), F.explode(offsets).alias("__offset"), F.col(ts).alias(ts), *values,
    ).select(
        "station", "report_date", (F.col("__hour") + F.col("__offset")).alias("target_hour"),
        F.abs(F.col("__offset")).alias("gap"), ts, *values,
    )
    best = F.min(F.struct("gap", ts, *values)).alias("__best")
    reduced = expanded.groupBy("station", "report_date", "target_hour").agg(best)
    return reduced.select(
        "station", "report_date", "target_hour",
        F.col("__best.gap").alias("gap"), F.col(f"__best.{ts}").alias(ts),
        *[F.col(f"__best.{v}").alias(v) for v in values],
    )


def adjacent_reports(reports: DataFrame, station: str, ts: str, values: Sequence[str], tolerance: int = 1) -> DataFrame:
    """Every distinct value combination of the reports within ``tolerance`` hours (gap >= 1).

    Used where every nearby report is wanted rather than the best one. Identical value
    combinations per target hour are collapsed before any join, so the fan-out is bounded
    by distinct weather, not by report volume.
    """
    offsets = [o for o in range(-tolerance, tolerance + 1) if o != 0]
    expanded = reports.select(
        F.col(station).alias("station"),
        F.to_date(F.col(ts)).alias("report_date"),
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("__offset"),
        F.hour(F.col(ts)).alias("__hour"),
        *values,
    ).select(
        "station", "report_date", (F.col("__hour") + F.col("__offset")).alias("target_hour"), *values
    )
    return expanded.dropDuplicates(["station", "report_date", "target_hour", *values])


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-key values (rates, labels) onto facts; the lookup is one row per key.

    No hint: adaptive execution broadcasts the lookup when its measured size is small and
    falls back to a shuffle join (with skew splitting) when it is not.
    """
    return facts.join(lookup, list(keys), "left")


def exclude_matched(left: DataFrame, matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``matched`` (``NOT EXISTS``)."""
    return left.join(matched.select(*keys), list(keys), "left_anti")


def keep_matched(left: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has a row in ``candidates`` (``EXISTS``)."""
    return left.join(candidates.select(*keys), list(keys), "left_semi")
