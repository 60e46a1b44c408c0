"""Model inputs: rare-value grouping, one-hot dummies and standardisation.

Each transform is fitted on the training rows only and then applied to any rows as one
projection of built-in expressions (no Python on the executors). Fitting collects only
small statistics: the category lists (bounded by the columns' cardinality) and one mean
and deviation per output position. The fitted state is a plain dictionary, stored as
JSON next to the prepared rows and reloadable by another job.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clip_upper
from ..operators.sampling import stratified_split
from ..schemas import CATEGORICAL_MODEL_FEATURES, NUMERIC_MODEL_FEATURES
from ..session import freeze

OTHER = "Other"
NULL_NAME = "nan"
ROWS_PER_PARTITION = 50_000
SPLITS = ("train", "test", "validation")


# --- rare values -----------------------------------------------------------------------

def rare_values(train: DataFrame, col: str, min_count: int = 100) -> list:
    """Non-NULL values of ``col`` seen 1 to ``min_count - 1`` times in ``train`` (collected:
    one row per rare value)."""
    counts = train.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return sorted(r[col] for r in counts.where(F.col("n") < min_count).collect())


def group_rare(df: DataFrame, col: str, rare: Sequence, out_col: str | None = None, other: str = OTHER) -> DataFrame:
    """Replace values in ``rare`` by ``other``; unseen values and NULL are unchanged."""
    target = out_col or col
    if not rare:
        return df.withColumn(target, F.col(col))
    return df.withColumn(target, F.when(F.col(col).isin(list(rare)), F.lit(other)).otherwise(F.col(col)))


# --- one-hot ------------------------------------------------------------------------------

def _sort_key(v):
    return (v is None, v if v is not None else 0)


def category_counts(train: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Rows per distinct value and column, values ascending and NULL last.

    Collects one row per category; each column is counted by an aggregate of its own, so no row
    is expanded.
    """
    counts = [train.groupBy(c).count().collect() for c in columns]
    return {c: dict(sorted(map(tuple, rows), key=lambda r: _sort_key(r[0]))) for c, rows in zip(columns, counts)}


def category_lists(train: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Distinct values per column, sorted ascending, NULL last if present."""
    return {c: list(counts) for c, counts in category_counts(train, columns).items()}


def dummy_name(col: str, value) -> str:
    return f"{col}_{NULL_NAME if value is None else value}"


def dummy_columns(categories: Mapping[str, Sequence]) -> list[tuple[str, Column]]:
    """(name, 0/1 expression) per category, in column order then category order."""
    out = []
    for c, values in categories.items():
        for v in values:
            cond = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
            out.append((dummy_name(c, v), F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))))
    return out


def one_hot(df: DataFrame, categories: Mapping[str, Sequence], key: str = "flight_id") -> DataFrame:
    """``key``, ``features`` (array of 0/1 doubles) and ``feature_names``."""
    dummies = dummy_columns(categories)
    names = [n for n, _ in dummies]
    return df.select(key, F.array(*[e for _, e in dummies]).alias("features"),
                     F.array(*[F.lit(n) for n in names]).alias("feature_names"))


# --- standardisation -------------------------------------------------------------------

def moments(train: DataFrame, exprs: Sequence[Column]) -> tuple[list[float | None], list[float | None]]:
    """Mean and population deviation of each expression over non-NULL values, in one aggregate."""
    cells = []
    for i, e in enumerate(exprs):
        x = e.cast("double")
        # Merged partial sums leave a constant's mean and deviation near, but not at, their values.
        constant = F.min(x) == F.max(x)
        cells += [F.when(constant, F.min(x)).otherwise(F.avg(x)).alias(f"m{i}"),
                  F.when(constant, 0.0).otherwise(F.stddev_pop(x)).alias(f"s{i}")]
    row = train.agg(*cells).first()
    return [row[f"m{i}"] for i in range(len(exprs))], [row[f"s{i}"] for i in range(len(exprs))]


def dummy_moments(counts: Mapping[str, Mapping]) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each 0/1 dummy, from the rows per category."""
    shares = [n / sum(column.values()) for column in counts.values() for n in column.values()]
    return shares, [math.sqrt(p * (1 - p)) for p in shares]


def standardized(e: Column, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, dividing by 1 when the deviation is 0; NULL stays NULL."""
    scale = std if std else 1.0
    return (e - F.lit(mean if mean is not None else 0.0)) / F.lit(scale)


def standardize(df: DataFrame, train: DataFrame, columns: Sequence[str], key: str = "flight_id") -> DataFrame:
    """``key`` and each column standardised by the training mean and population deviation."""
    exprs = [F.col(c).cast("double") for c in columns]
    means, stds = moments(train, exprs)
    return df.select(key, *[standardized(e, m, s).alias(c) for e, m, s, c in zip(exprs, means, stds, columns)])


# --- the full preparation -------------------------------------------------------------------

@dataclass
class PreparedState:
    """Everything needed to turn raw feature rows into model vectors."""

    numeric: list[str]
    categorical: list[str]
    rare: dict[str, list]
    categories: dict[str, list]
    means: list[float]
    stds: list[float]
    feature_names: list[str]
    wind_cap: float = 350.0
    min_count: int = 100
    extra: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> PreparedState:
        return cls(**json.loads(text))


def _grouped(df: DataFrame, state: PreparedState) -> DataFrame:
    for c, rare in state.rare.items():
        df = group_rare(df, c, rare)
    return df


def _raw_positions(state: PreparedState, cap_wind: Column | None) -> list[Column]:
    cols = []
    for c in state.numeric:
        e = F.col(c).cast("double")
        if c == "wind_speed_kph" and cap_wind is not None:
            e = F.when(cap_wind, clip_upper(e, state.wind_cap)).otherwise(e)
        cols.append(e)
    return cols + [e for _, e in dummy_columns(state.categories)]


def apply_state(df: DataFrame, state: PreparedState, keep: Sequence[str] = ("flight_id", "split", "delay_flag"),
                train_flag: Column | None = None) -> DataFrame:
    """Rows of ``df`` as ``keep`` columns plus the ``features`` array.

    ``train_flag`` marks rows whose wind speed is capped (the training rows).
    """
    grouped = _grouped(df, state)
    positions = _raw_positions(state, train_flag)
    vector = F.array(*[standardized(e, m, s) for e, m, s in zip(positions, state.means, state.stds)])
    return grouped.select(*keep, vector.alias("features"))


def missing_feature_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL model feature, with the names of the missing columns."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return df.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0)


@dataclass
class Prepared:
    rows: DataFrame
    rejected: DataFrame
    state: PreparedState
    raw: DataFrame


def split_feature_rows(features: DataFrame, seed: int = 42, numeric: Sequence[str] = NUMERIC_MODEL_FEATURES,
                       categorical: Sequence[str] = CATEGORICAL_MODEL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Rows with all model features, split 80/16/4 and materialised, and the rejected others."""
    model_cols = [*numeric, *categorical]
    complete = F.lit(True)
    for c in model_cols:
        complete = complete & F.col(c).isNotNull()
    features = freeze(features)
    split = stratified_split(features.where(complete), "flight_id", "delay_flag", seed=seed)
    rows = split.select("flight_id", "split", "delay_flag", *model_cols)
    # These rows are short, but each becomes a vector with an entry per category, so they are spread by number.
    spread = rows.repartition(-(-features.count() // ROWS_PER_PARTITION) or 1, "flight_id")
    return freeze(spread), missing_feature_rows(features, model_cols)


def prepare_model_inputs(features: DataFrame, seed: int = 42, wind_cap: float = 350.0, min_count: int = 100,
                         numeric: Sequence[str] = NUMERIC_MODEL_FEATURES,
                         categorical: Sequence[str] = CATEGORICAL_MODEL_FEATURES) -> Prepared:
    """Split, cap, group, encode and standardise feature rows, fitted on training rows.

    Rows with a NULL among the model features go to ``rejected`` with the missing column
    names. The kept rows are split 80/16/4 by ``stratified_split`` and materialised once,
    since the fit reads the training rows several times.
    """
    raw, rejected = split_feature_rows(features, seed, numeric, categorical)
    train = raw.where(F.col("split") == "train").withColumn(
        "wind_speed_kph", clip_upper(F.col("wind_speed_kph").cast("double"), wind_cap)
    )
    rare = {"destination": rare_values(train, "destination", min_count)} if "destination" in categorical else {}
    train_grouped = train
    for c, values in rare.items():
        train_grouped = group_rare(train_grouped, c, values)
    counts = category_counts(train_grouped, list(categorical))
    categories = {c: list(values) for c, values in counts.items()}
    state = PreparedState(list(numeric), list(categorical), rare, categories, [], [], [], wind_cap, min_count)
    means, stds = moments(train, [F.col(c) for c in numeric])
    dummy_means, dummy_stds = dummy_moments(counts)
    state.means = [float(m or 0.0) for m in means] + dummy_means
    state.stds = [float(s or 0.0) for s in stds] + dummy_stds
    state.feature_names = [*numeric, *[n for n, _ in dummy_columns(categories)]]
    rows = apply_state(raw, state, train_flag=F.col("split") == "train")
    return Prepared(rows, rejected, state, raw)


def save_prepared(spark: SparkSession, prepared: Prepared, path: str) -> None:
    """Prepared rows partitioned by split, the raw feature rows, and the fitted state, in
    a new folder ``path`` (an existing folder is an error, never overwritten)."""
    # One write per split: a single one would sort the long rows by split.
    for name, rows in (("rows", prepared.rows), ("raw", prepared.raw)):
        for split in SPLITS:
            rows.where(F.col("split") == split).drop("split").write.mode("errorifexists").parquet(f"{path}/{name}/split={split}")
    spark.createDataFrame([(prepared.state.to_json(),)], "state string").coalesce(1) \
        .write.mode("errorifexists").json(f"{path}/state")


def load_prepared(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, PreparedState]:
    """(prepared rows, raw rows, state) as written by ``save_prepared``."""
    rows = spark.read.parquet(f"{path}/rows").select("flight_id", "split", "delay_flag", "features")
    raw = spark.read.parquet(f"{path}/raw")
    state = PreparedState.from_json(spark.read.json(f"{path}/state").first()["state"])
    return rows, raw, state
