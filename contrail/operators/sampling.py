"""Exact and approximate sampling: stratified splits and samples, n random rows.

Randomness comes from a seeded 64-bit hash of each row's key, not from ``rand()``, so a
row's fate does not depend on how the input happens to be partitioned and a recomputed
task makes the same choice. Exact per-class quotas are computed on the driver from the
class counts (one row per class) and applied with per-class ranks that are computed
without a task per class (see ``operators.ranking``).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import rank_within_groups

SAMPLE_SALT = 1_000_003


def seeded_hash(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k)


def uniform(key: str | Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) per key, stable for a given seed."""
    bits = F.shiftright(seeded_hash(key, seed), 11).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def share_by_largest_remainder(total: int, counts: Mapping[object, int]) -> dict[object, int]:
    """Split ``total`` places among classes in proportion to ``counts``.

    Each class gets the floor of its exact share; leftover places go to the largest
    fractional remainders (ties broken by class value).
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: total * c // n for k, c in counts.items()}
    remainder = {k: total * c % n for k, c in counts.items()}
    left = total - sum(base.values())
    for k in sorted(counts, key=lambda k: (-remainder[k], str(k)))[:left]:
        base[k] += 1
    return base


def _ceil_fraction(n: int, fraction: float) -> int:
    return math.ceil(Fraction(str(fraction)) * n)


def class_counts(df: DataFrame, label: str) -> dict[object, int]:
    """Rows per class, collected: one row per class."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def split_sizes(counts: Mapping[object, int], holdout: float = 0.2, validation: float = 0.2) -> dict[str, dict]:
    """Per-class sizes of the holdout and of the validation part of the holdout."""
    n = sum(counts.values())
    h = _ceil_fraction(n, holdout)
    per_class_holdout = share_by_largest_remainder(h, counts)
    v = _ceil_fraction(h, validation)
    per_class_validation = share_by_largest_remainder(v, per_class_holdout)
    return {"holdout": per_class_holdout, "validation": per_class_validation}


def _quota_column(label: str, quotas: Mapping[object, int]) -> Column:
    expr = F.lit(0)
    for value, q in quotas.items():
        expr = F.when(F.col(label) == F.lit(value), F.lit(q)).otherwise(expr)
    return expr


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 42, holdout: float = 0.2,
                     validation: float = 0.2, split_col: str = "split") -> DataFrame:
    """Label each row 'train', 'test' or 'validation', stratified by ``label``.

    The holdout is ceil(holdout * n) rows, the validation part ceil(validation * holdout)
    of it; both are shared among classes by largest remainder. Within a class the rows with
    the smallest seeded hash of ``key`` are held out, the smallest of those validate.
    """
    sizes = split_sizes(class_counts(df, label), holdout, validation)
    ranked = rank_within_groups(df, [label], [seeded_hash(key, seed), F.col(key)], rank_col="__rank")
    r = F.col("__rank")
    split = (
        F.when(r <= _quota_column(label, sizes["validation"]), F.lit("validation"))
        .when(r <= _quota_column(label, sizes["holdout"]), F.lit("test"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn(split_col, split).drop("__rank")


def stratified_sample(df: DataFrame, key: str, label: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows with class shares by largest remainder."""
    counts = class_counts(df, label)
    if sum(counts.values()) <= n:
        return df
    quotas = share_by_largest_remainder(n, counts)
    # Another hash than the split's, or a sample of split rows would come from one split.
    ranked = rank_within_groups(df, [label], [seeded_hash(key, seed + SAMPLE_SALT), F.col(key)], rank_col="__rank")
    return ranked.where(F.col("__rank") <= _quota_column(label, quotas)).drop("__rank")


def sample_rows(df: DataFrame, key: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same seed.

    The seeded hash orders rows as a random permutation; a per-partition top-n then keeps
    only n rows per task before the final merge.
    """
    return df.orderBy(seeded_hash(key, seed), F.col(key)).limit(n)


def bernoulli_by_class(df: DataFrame, key: str, label: str, fractions: Mapping[object, float] | float,
                       seed: int = 42) -> DataFrame:
    """Keep each row independently with its class's probability (no shuffle at all)."""
    if isinstance(fractions, (int, float)):
        threshold = F.lit(float(fractions))
    else:
        threshold = F.lit(0.0)
        for value, f in fractions.items():
            threshold = F.when(F.col(label) == F.lit(value), F.lit(float(f))).otherwise(threshold)
    return df.where(uniform(key, seed) < threshold)


def fold_assignment(df: DataFrame, key: str, label: str, folds: int = 5, seed: int = 42,
                    fold_col: str = "fold") -> DataFrame:
    """Stratified folds 0..folds-1 with per-class counts as equal as possible.

    Rows are ranked within their class by seeded hash and dealt round-robin.
    """
    ranked = rank_within_groups(df, [label], [seeded_hash(key, seed), F.col(key)], rank_col="__rank")
    return ranked.withColumn(fold_col, ((F.col("__rank") - 1) % folds).cast("int")).drop("__rank")

