"""Fitting, tuning, scoring and explaining the delay classifiers with MLlib.

Models are MLlib's, fitted over the prepared rows where they are. The logistic fits of a
search share their passes over the rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.feature import PCA, ElementwiseProduct, MinMaxScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import fold_assignment
from ..session import freeze
from . import metrics as M
from .logistic import Fit, fit_all, packed

LABEL = "delay_flag"
WEIGHT = "__weight"


# --- class weights ----------------------------------------------------------------------

def class_weights(train: DataFrame, label: str = LABEL, spec: str | Mapping[int, float] = "balanced") -> DataFrame:
    """``label``, rows and weight per class present.

    ``balanced``: n / (classes x class rows); a mapping gives explicit weights.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    if spec == "balanced":
        rows = {r[label]: int(r["rows"]) for r in counts.collect()}
        n, k = sum(rows.values()), len(rows)
        weights = {c: n / (k * m) for c, m in rows.items()}
    else:
        weights = dict(spec)
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(w))).otherwise(expr)
    return counts.withColumn("weight", expr)


def with_weights(df: DataFrame, weights: Mapping[int, float], label: str = LABEL) -> DataFrame:
    expr = F.lit(1.0)
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(w))).otherwise(expr)
    return df.withColumn(WEIGHT, expr)


def balanced_weights(train: DataFrame, label: str = LABEL) -> dict[int, float]:
    return {r[label]: float(r["weight"]) for r in class_weights(train, label).collect()}


# --- vectors, fits and scores ---------------------------------------------------------------

def as_vectors(df: DataFrame) -> DataFrame:
    """Adds the MLlib ``vector`` column and a double ``label`` column."""
    return df.withColumns({"vector": array_to_vector("features"), "label": F.col(LABEL).cast("double")})


@dataclass
class SparseInputs:
    """Moves each feature by its smallest training value, which makes most entries of a row 0.

    A standardised dummy has but two values, so a row keeps one entry per category column however
    many categories there are. The move changes nothing but the intercept of a logistic model.
    """

    stages: list
    origin: DenseVector

    @classmethod
    def fit(cls, train: DataFrame) -> SparseInputs:
        scaler = MinMaxScaler(inputCol="dense", outputCol="unit").fit(cls._dense(train))
        low, high = scaler.originalMin.toArray(), scaler.originalMax.toArray()
        # The assembler stores a vector of many zeros as a sparse one.
        return cls([scaler, ElementwiseProduct(scalingVec=Vectors.dense(high - low), inputCol="unit", outputCol="moved"),
                    VectorAssembler(inputCols=["moved"], outputCol="vector")], Vectors.dense(low))

    @staticmethod
    def _dense(rows: DataFrame) -> DataFrame:
        return rows.withColumn("dense", array_to_vector("features"))

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the sparse ``vector`` in place of ``features``."""
        out = self._dense(rows)
        for stage in self.stages:
            out = stage.transform(out)
        return out.drop("features", "dense", "unit", "moved")

    def unmoved(self, fitted: np.ndarray) -> LogisticRegressionModel:
        """Coefficients fitted on the sparse vectors, the intercept last, as a model of ``features``."""
        sc = SparkSession.active().sparkContext
        coefficients = Vectors.dense(fitted[:-1])
        java = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
            f"logistic_{uuid.uuid4().hex[:12]}", _py2java(sc, coefficients), float(fitted[-1] - coefficients.dot(self.origin)))
        return LogisticRegressionModel(java).setFeaturesCol("vector")


def fit_logistic(train: DataFrame, c: float = 1.0, weights: Mapping[int, float] | None = None,
                 max_iter: int = 2000, tol: float = 1e-6) -> LogisticRegressionModel:
    """L2 logistic regression with an intercept minimising C * sum(w l) + ||b||^2 / 2."""
    inputs = SparseInputs.fit(train)
    rows = packed(inputs.apply(train.select(LABEL, "features")).withColumn("fold", F.lit(0)), LABEL)
    fitted = fit_all(rows, [Fit(c, weights or {})], max_iter, tol)[0]
    rows.unpersist()
    return inputs.unmoved(fitted)


def fit_forest(train: DataFrame, trees: int = 200, depth: int = 10, min_leaf: int = 5,
               weights: Mapping[int, float] | None = None, seed: int = 42,
               feature_subset: str = "sqrt") -> RandomForestClassificationModel:
    """Random forest; a minimum of ``min_leaf`` rows per child implies at least twice that
    per split. Rows remember their nodes, so that deep trees aren't sent out at every level."""
    weighted = with_weights(as_vectors(train), weights or {})
    rf = RandomForestClassifier(featuresCol="vector", labelCol="label", weightCol=WEIGHT, numTrees=trees,
                                maxDepth=min(depth, 30), minInstancesPerNode=min_leaf,
                                featureSubsetStrategy=feature_subset, seed=seed, cacheNodeIds=True)
    return rf.fit(weighted)


def score(model, df: DataFrame, cutoff: float = 0.5, keep: Sequence[str] = ("flight_id", "split", LABEL)) -> DataFrame:
    """``keep`` columns plus ``score`` (probability of class 1) and ``predicted``.

    Rows with a ``vector`` are scored by it, others by their ``features``.
    """
    scored = model.transform(df if "vector" in df.columns else as_vectors(df))
    p1 = vector_to_array("probability")[1]
    return scored.select(*keep, p1.alias("score"), F.when(p1 > cutoff, 1).otherwise(0).alias("predicted"))


def split_metrics(scored: DataFrame) -> DataFrame:
    """Per split: rows, exact AUC and accuracy. Each row is scored once."""
    scored = freeze(scored)
    auc = M.roc_auc(scored, LABEL, "score", groups=["split"]).select("split", "auc")
    acc = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(LABEL) == F.col("predicted")).cast("double")).alias("accuracy"),
    )
    return acc.join(auc, "split", "left").select("split", "rows", "auc", "accuracy")


# --- searches ---------------------------------------------------------------------------------

ROWS_PER_PARTITION = 50_000


def aucs_of(fitted: np.ndarray, rows: DataFrame) -> list[float | None]:
    """AUC of each of many fits on the same sparse vectors."""
    sc = rows.sparkSession.sparkContext
    # A model with one class per fit gives the log-odds of all fits at once.
    java = sc._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        "fits", _py2java(sc, Matrices.dense(len(fitted), fitted.shape[1] - 1, fitted[:, :-1].ravel(order="F"))),
        _py2java(sc, Vectors.dense(fitted[:, -1])), len(fitted), True)
    model = LogisticRegressionModel(java).setFeaturesCol("vector").setProbabilityCol("").setPredictionCol("")
    scores = model.transform(rows).select(LABEL, F.posexplode(vector_to_array("rawPrediction")).alias("fit", "score"))
    found = {r["fit"]: r["auc"] for r in M.roc_auc(scores, LABEL, "score", groups=["fit"]).collect()}
    return [found.get(i) for i in range(len(fitted))]


def first_strict_best(values: Sequence[float | None]) -> int:
    """Index of the first value strictly greater than all before it and not beaten later."""
    best, best_i = -math.inf, 0
    for i, v in enumerate(values):
        if v is not None and v > best:
            best, best_i = v, i
    return best_i


@dataclass
class SearchResult:
    table: DataFrame
    best_index: int
    best_params: dict
    model: object


def logistic_holdout_search(spark: SparkSession, train: DataFrame, validation: DataFrame,
                            cs: Sequence[float] = (0.01, 0.1, 1, 10, 100), ws: Sequence[int] = (1, 2, 3, 4)) -> SearchResult:
    """Fit each (C, positive weight) on training rows; pick by validation AUC."""
    inputs = SparseInputs.fit(train)
    train, validation = (inputs.apply(rows.select(LABEL, "features")) for rows in (train, validation))
    grid = [(c, w) for c in cs for w in ws]
    blocks = packed(train.withColumn("fold", F.lit(0)), LABEL)
    fitted = fit_all(blocks, [Fit(c, {1: float(w)}) for c, w in grid])
    blocks.unpersist()
    aucs = aucs_of(fitted, validation)
    best = first_strict_best(aucs)
    table = spark.createDataFrame(
        [(float(c), int(w), a, i == best) for i, ((c, w), a) in enumerate(zip(grid, aucs))],
        "c double, positive_weight int, val_auc double, is_best boolean",
    )
    return SearchResult(table, best, {"c": grid[best][0], "positive_weight": grid[best][1]}, inputs.unmoved(fitted[best]))


def logistic_cv_search(spark: SparkSession, train: DataFrame, cs: Sequence[float] = (0.01, 0.1, 1, 10, 100),
                       ws: Sequence[int] = (1, 2, 3, 4), folds: int = 5, seed: int = 42) -> SearchResult:
    """Mean AUC over stratified folds for each (C, positive weight); refit the best on all rows.

    The best is the highest mean AUC, the first in grid order on ties.
    """
    inputs = SparseInputs.fit(train)
    rows = fold_assignment(inputs.apply(train.select("flight_id", LABEL, "features")), "flight_id", LABEL, folds, seed)
    folded = freeze(rows.repartition(-(-train.count() // ROWS_PER_PARTITION) or 1))
    grid = [(c, w) for c in cs for w in ws]
    blocks = packed(folded, LABEL)
    fitted = fit_all(blocks, [Fit(c, {1: float(w)}, k) for k in range(folds) for c, w in grid])
    by_fold = [aucs_of(fitted[k * len(grid):(k + 1) * len(grid)], folded.where(F.col("fold") == k)) for k in range(folds)]
    means = []
    for aucs in zip(*by_fold):
        known = [a for a in aucs if a is not None]
        means.append(sum(known) / len(known) if known else None)
    best = first_strict_best(means)
    c, w = grid[best]
    model = inputs.unmoved(fit_all(blocks, [Fit(c, {1: float(w)})])[0])
    blocks.unpersist()
    table = spark.createDataFrame(
        [(float(cc), int(ww), m, i == best) for i, ((cc, ww), m) in enumerate(zip(grid, means))],
        "c double, positive_weight int, mean_auc double, is_best boolean",
    )
    return SearchResult(table, best, {"c": c, "positive_weight": w}, model)


def coefficient_importance(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str],
                           top: int = 20) -> DataFrame:
    """The ``top`` features by absolute coefficient (ties by name), ranked from 1.

    Coefficients that agree to six digits tie, as a fit is no more exact than that. The coefficient vector has one entry per feature, so it is ranked on the driver.
    """
    coefs = list(model.coefficients.toArray())
    rows = sorted(zip(names, coefs), key=lambda t: (-float(f"{abs(t[1]):.6g}"), t[0]))[:top]
    return spark.createDataFrame(
        [(i + 1, n, float(c), float(abs(c))) for i, (n, c) in enumerate(rows)],
        "rank int, feature string, coefficient double, importance double",
    )


# --- principal components and class overlap ---------------------------------------------------

def pca_projection(rows: DataFrame, k: int = 3) -> DataFrame:
    """Rows projected on the first ``k`` principal components of the training features.

    MLlib's PCA does not centre, so features are centred by the training mean first; each
    component is oriented so that its largest-magnitude entry is positive.
    """
    train = rows.where(F.col("split") == "train")
    width = len(train.select("features").first()["features"])
    mean_row = train.select(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(width)]).first()
    means = [float(mean_row[f"m{i}"] or 0.0) for i in range(width)]
    centred = rows.withColumn(
        "vector", array_to_vector(F.array(*[F.col("features")[i] - F.lit(means[i]) for i in range(width)]))
    )
    model = PCA(k=k, inputCol="vector", outputCol="pcs").fit(centred.where(F.col("split") == "train"))
    components = model.pc.toArray()
    signs = []
    for j in range(k):
        col = components[:, j]
        idx = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[idx] >= 0 else -1.0)
    projected = model.transform(centred).withColumn("__pcs", vector_to_array("pcs"))
    return projected.select("flight_id", "split", LABEL,
                            *[(F.col("__pcs")[j] * signs[j]).alias(f"pc{j + 1}") for j in range(k)])


def class_overlap_cells(projected: DataFrame, bins: int = 10, coords: Sequence[str] = ("pc1", "pc2", "pc3"),
                        label: str = LABEL) -> DataFrame:
    """Rows, delayed share and purity per non-empty cell of an equal-width grid."""
    ranges = projected.agg(*[F.min(c).alias(f"lo_{c}") for c in coords], *[F.max(c).alias(f"hi_{c}") for c in coords]).first()
    cells = []
    for i, c in enumerate(coords):
        lo, hi = ranges[f"lo_{c}"], ranges[f"hi_{c}"]
        if lo is None or hi == lo:
            cells.append(F.lit(0).alias(f"b{i + 1}"))
        else:
            w = (hi - lo) / bins
            cells.append(F.least(F.lit(bins - 1), F.floor((F.col(c) - F.lit(lo)) / F.lit(w))).cast("int").alias(f"b{i + 1}"))
    binned = projected.select(*cells, F.col(label))
    keys = [f"b{i + 1}" for i in range(len(coords))]
    out = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("delayed_share"))
    return out.withColumn("purity", F.greatest(F.col("delayed_share"), 1 - F.col("delayed_share")))
