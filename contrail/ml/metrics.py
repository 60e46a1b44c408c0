"""Classification metrics computed as Spark aggregations.

Rows are first reduced to one row per distinct score (positives and negatives at that
score), a partial aggregate. Exact AUC and the ROC curve then need running counts along
the score order; those come from ``running_totals``, which range-partitions the distinct
scores instead of sorting them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import running_totals


def _counts_row(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    a, p = F.col(label), F.col(predicted)
    return scored.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, label: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Four rows (actual, predicted, flights) for labels {0, 1}, zero where none."""
    row = _counts_row(scored, label, predicted)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    structs = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("flights"))
               for a, p, n in cells]
    return row.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per class '0' and '1': precision, recall, F1, support; then accuracy, macro and
    weighted averages (0/0 counts as 0)."""
    row = _counts_row(scored, label, predicted)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * p1 * r1, p1 + r1)
    f1_0 = _ratio(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, fn + tp
    null = F.lit(None).cast("double")

    def weighted(m0: Column, m1: Column) -> Column:
        return _ratio(m0 * s0 + m1 * s1, total)

    rows = [
        ("0", p0, r0, f1_0, s0),
        ("1", p1, r1, f1_1, s1),
        ("accuracy", null, null, _ratio(tn + tp, total), total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        ("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    ]
    structs = [
        F.struct(F.lit(n).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 s.cast("long").alias("support"))
        for n, p, r, f, s in rows
    ]
    return row.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def score_counts(scored: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """One row per (groups, distinct score): positives ``pos`` and negatives ``neg``."""
    return scored.where(F.col(score).isNotNull()).groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )


def roc_auc(scored: DataFrame, label: str = "actual", score: str = "score", groups: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half, per group.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P * N);
    NULL when either class is empty. Columns: groups..., positives, negatives, auc.
    """
    counts = score_counts(scored, label, score, groups)
    cum = running_totals(counts, [*[F.col(g) for g in groups], F.col(score)], ["neg"])
    if groups:
        # running_totals runs across groups; subtract what earlier groups contributed.
        start = cum.groupBy(*groups).agg(F.min(F.col("cum_neg") - F.col("neg")).alias("__neg_start"))
        cum = cum.join(start, [*groups]).withColumn("cum_neg", F.col("cum_neg") - F.col("__neg_start"))
    below = F.col("cum_neg") - F.col("neg")
    contrib = F.col("pos") * (below.cast("double") + F.col("neg") / 2.0)
    agg = cum.groupBy(*groups).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(contrib).alias("__area"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*groups, "positives", "negatives",
                      F.when(pairs > 0, F.col("__area") / pairs).alias("auc"))


def roc_curve(scored: DataFrame, label: str = "actual", score: str = "score") -> DataFrame:
    """False and true positive rates at every distinct score threshold, highest first,
    plus the starting point (NULL, 0, 0). Rates are NULL when their class is empty."""
    counts = score_counts(scored, label, score)
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    p = int(totals["p"] or 0)
    n = int(totals["n"] or 0)
    # Highest threshold first: run the totals along the negated score.
    cum = running_totals(counts, [-F.col(score)], ["pos", "neg"])

    def rate(c: str, t: int) -> Column:
        return (F.col(c) / float(t)) if t else F.lit(None).cast("double")

    points = cum.select(F.col(score).cast("double").alias("threshold"),
                        rate("cum_neg", n).alias("fpr"), rate("cum_pos", p).alias("tpr"))
    spark = scored.sparkSession
    start = spark.createDataFrame(
        [(None, 0.0 if n else None, 0.0 if p else None)], "threshold double, fpr double, tpr double"
    )
    return start.unionByName(points)


def accuracy(scored: DataFrame, label: str, predicted: str) -> Column:
    return F.avg((F.col(label) == F.col(predicted)).cast("double"))
