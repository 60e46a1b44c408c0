"""Logged delay predictions paired with what actually happened.

Both sides are reduced to one row per natural flight key before they meet, so the join
is key-to-key on two aggregated, identically hash-partitioned inputs, and a flight that
was scored or reported many times never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..ml import metrics as M

FLIGHT_KEY = ["fl_date", "op_unique_carrier", "op_carrier_fl_num", "origin"]
_PREDICTION_FIELDS = ["prediction_id", "prediction", "predicted_label", "predicted_on", "model_version"]


def latest_predictions(log: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Latest non-NULL prediction per flight key (and per ``groups``).

    Latest means the greatest ``predicted_on``, ties by the greater ``prediction_id``;
    ``max`` of a struct is a partial aggregate, so re-scored flights collapse map-side.
    """
    latest = F.max(F.struct("predicted_on", "prediction_id", *[f for f in _PREDICTION_FIELDS
                                                               if f not in ("predicted_on", "prediction_id")]))
    grouped = log.where(F.col("prediction").isNotNull()).groupBy(*groups, *FLIGHT_KEY).agg(latest.alias("__p"))
    fields = [f for f in _PREDICTION_FIELDS if f not in groups]
    return grouped.select(*groups, *FLIGHT_KEY, *[F.col(f"__p.{f}").alias(f) for f in fields])


def actual_outcomes(ontime: DataFrame, threshold: float = 15.0) -> DataFrame:
    """One row per flight key whose reports agree on the outcome: ``actual`` 1 when the
    arrival delay exceeds ``threshold`` (NULL and NaN count as 0)."""
    keyed = ontime.select(
        C.make_date_safe("year", "month", "day_of_month").alias("fl_date"),
        "op_unique_carrier", "op_carrier_fl_num", "origin",
        C.threshold_flag("arr_delay", threshold).alias("actual"),
    )
    per_key = keyed.groupBy(*FLIGHT_KEY).agg(F.min("actual").alias("__lo"), F.max("actual").alias("__hi"))
    return per_key.where(F.col("__lo") == F.col("__hi")).select(*FLIGHT_KEY, F.col("__lo").alias("actual"))


def scored_flights(log: DataFrame, ontime: DataFrame, groups: Sequence[str] = (), cutoff: float = 0.5) -> DataFrame:
    """Latest predictions joined to agreed outcomes: key, prediction, actual, predicted."""
    latest = latest_predictions(log, groups)
    outcomes = actual_outcomes(ontime)
    paired = latest.join(outcomes, FLIGHT_KEY)
    return paired.withColumn("predicted", F.when(F.col("prediction") > cutoff, 1).otherwise(0))


def confusion(log: DataFrame, ontime: DataFrame) -> DataFrame:
    return M.confusion_matrix(scored_flights(log, ontime), "actual", "predicted")


def report(log: DataFrame, ontime: DataFrame) -> DataFrame:
    return M.classification_report(scored_flights(log, ontime), "actual", "predicted")


def auc(log: DataFrame, ontime: DataFrame) -> DataFrame:
    return M.roc_auc(scored_flights(log, ontime), "actual", "prediction")


def roc(log: DataFrame, ontime: DataFrame) -> DataFrame:
    return M.roc_curve(scored_flights(log, ontime), "actual", "prediction")


def auc_by_version(log: DataFrame, ontime: DataFrame) -> DataFrame:
    """Exact AUC of each model version on the flights it scored (latest score per flight)."""
    scored = scored_flights(log, ontime, groups=["model_version"])
    per_version = M.roc_auc(scored, "actual", "prediction", groups=["model_version"])
    return per_version.select(
        "model_version",
        (F.col("positives") + F.col("negatives")).alias("flights"),
        "positives",
        "auc",
    )


def calibration(log: DataFrame, ontime: DataFrame, bins: int = 10) -> DataFrame:
    """Per model version and band of predicted probability: flights, mean prediction and delayed share.

    Each version's latest prediction per flight counts, unless it is no probability. All bands of
    a version are listed; an empty one has no mean and no share.
    """
    p = F.col("prediction")
    scored = scored_flights(log, ontime, groups=["model_version"]).where(~F.isnan(p) & p.between(0, 1))
    band = sum((F.when(p >= i / bins, 1).otherwise(0) for i in range(1, bins)), F.lit(0))
    found = scored.groupBy("model_version", band.alias("bin")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(p).alias("mean_prediction"), F.avg(F.col("actual").cast("double")).alias("delayed_share"))
    # One row per version, with what was found in its bands.
    versions = found.groupBy("model_version").agg(F.map_from_entries(F.collect_list(
        F.struct("bin", F.struct("flights", "mean_prediction", "delayed_share")))).alias("found"))
    every = versions.select("model_version", "found", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    row = F.try_element_at("found", F.col("bin"))
    return every.select("model_version", "bin", F.coalesce(row["flights"], F.lit(0).cast("long")).alias("flights"),
                        row["mean_prediction"].alias("mean_prediction"), row["delayed_share"].alias("delayed_share"))
