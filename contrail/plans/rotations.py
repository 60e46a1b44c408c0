"""Delays that an aircraft carries from leg to leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trace_delays(legs: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Every late arrival with the leg where its run of delays began.

    An aircraft's legs of one flight date follow each other by departure, then ``leg_id``. A leg is
    late if it arrives more than ``threshold`` minutes after schedule. It continues a delay if the
    leg before is late too and ended where it starts; else it begins one. Legs without a tail
    number can't be followed and are left out. A window holds one aircraft's day, a few legs.
    """
    delay = F.timestamp_diff("MICROSECOND", "scheduled_arrival", "arrived_at") / 60e6
    day = Window.partitionBy("tail_number", "fl_date").orderBy("departed_at", "leg_id")
    late = F.coalesce(F.col("arr_delay") > threshold, F.lit(False))
    placed = legs.where(F.col("tail_number").isNotNull()).withColumn("arr_delay", delay).withColumns({
        "place": F.row_number().over(day), "late": late})
    continues = F.lag("late", 1, False).over(day) & F.coalesce(F.lag("dest").over(day) == F.col("origin"), F.lit(False))
    begins = F.when(F.col("late") & ~F.col("continues"), F.struct("leg_id", "place", "arr_delay"))
    rooted = placed.withColumn("continues", continues).withColumn("root", F.last(begins, ignorenulls=True).over(day))
    return rooted.where("late").select(
        "leg_id", "tail_number", "fl_date", "origin", "dest", "arr_delay", F.col("root.leg_id").alias("root_leg_id"),
        (F.col("place") - F.col("root.place")).alias("legs_from_root"), F.col("root.arr_delay").alias("root_delay"))
