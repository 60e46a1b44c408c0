"""Profiles of a table: shape, nulls, value counts, statistics, box plots and histograms.

Every profile over many columns is one aggregation pass (one scan, a global partial
aggregate) followed by an unpivot of the single result row, so the number of scans does
not grow with the number of columns. Profiles that need a first statistic (fences, bin
edges) collect only that statistic, one value per column, before the second pass.

Exact quantiles and modes use Spark's ``percentile`` and ``mode``, whose buffers hold
one entry per distinct value: fine for the delay, clock and weather columns here, whose
distinct values are bounded (whole minutes, tenths of a degree), whatever the row count.
For unbounded high-cardinality columns use the ``approx_*`` variants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_rate(df: DataFrame, key: str, flag: Column, name: str) -> DataFrame:
    """Per ``key``: rows with ``flag`` true divided by all rows (NULL flags count as rows)."""
    return df.groupBy(key).agg(
        (F.count_if(F.coalesce(flag, F.lit(False))) / F.count(F.lit(1))).cast("double").alias(name)
    )


def _unpivot_rows(row_df: DataFrame, names: Sequence[str], fields: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Turn one row holding ``{field}__{name}`` columns into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"`{f}__{n}`").alias(f) for f in fields]) for n in names
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def table_info(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-NULL count, row count and column count."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"non_null__{c}") for c in df.columns]
    one = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
            F.col(f"`non_null__{c}`").alias("non_null"), F.col("__rows").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for c in df.columns
    ]
    return one.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Columns holding a NULL: null count and percent of rows. No rows for an empty table."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"null_count__{c}") for c in df.columns]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"`null_count__{c}`").alias("null_count"),
            (F.col(f"`null_count__{c}`") * 100.0 / F.col("__rows")).alias("null_percent"),
        )
        for c in df.columns
    ]
    return one.select(F.explode(F.array(*structs)).alias("__r")).select("__r.*").where(F.col("null_count") > 0)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def filter_any_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a NULL in at least one of ``columns`` (all columns by default)."""
    return df.where(any_null(columns or df.columns))


def value_counts(df: DataFrame, col: str, count_col: str = "count", share_col: str | None = "share") -> DataFrame:
    """Count (and share of non-NULL rows) per non-NULL value of ``col``, largest first.

    The share's denominator is a window over the aggregated table, which has one row per
    distinct value, never over the input rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    if share_col:
        counts = counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))
    return counts.orderBy(F.desc(count_col), col)


def label_mix_where_null(df: DataFrame, label: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Label counts and percent among rows that have a NULL in any of ``columns``."""
    rows = filter_any_null(df, columns)
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("flights"))
    return counts.withColumn("percent", F.col("flights") * 100.0 / F.sum("flights").over(Window.partitionBy()))


def melt(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One (column name, value as double) row per non-NULL cell of ``columns``.

    Profiles group this long form by column name: one scan of the input, and per-column
    aggregates whose generated code stays small however many columns are profiled.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("n"), F.col(f"`{c}`").cast("double").alias("v")) for c in columns])
    return df.select(F.explode(cells).alias("__c")).where(F.col("__c.v").isNotNull()) \
        .select(F.col("__c.n").alias(name_col), F.col("__c.v").alias(value_col))


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A table of the profiled column names (one row per column, so always small)."""
    return F.broadcast(df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string"))


def basic_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean, median, mode (smallest on ties), min and max per column, as doubles."""
    x = F.col("value")
    stats = melt(df, columns).groupBy("column_name").agg(
        F.avg(x).alias("mean"), F.percentile(x, F.lit(0.5)).alias("median"),
        F.mode(x, deterministic=True).alias("mode"), F.min(x).alias("min"), F.max(x).alias("max"),
    )
    return _names(df, columns).join(stats, "column_name", "left")


def _quartiles(x: Column) -> Column:
    return F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    x = F.col("value")
    stats = melt(df, columns).groupBy("column_name").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        _quartiles(x).alias("q"), F.max(x).alias("max"),
    )
    out = _names(df, columns).join(stats, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float, float] | None]:
    """Quartiles per column as ``(q1, median, q3)``, collected: one row per column."""
    rows = melt(df, columns).groupBy("column_name").agg(_quartiles(F.col("value")).alias("q")).collect()
    found = {r.column_name: (float(r.q[0]), float(r.q[1]), float(r.q[2])) for r in rows}
    return {c: found.get(c) for c in columns}


def _fence_table(df: DataFrame, quart: dict, k: float) -> DataFrame:
    rows = []
    for c, q in quart.items():
        if q is None:
            continue
        q1, med, q3 = q
        iqr = q3 - q1
        rows.append((c, q1, med, q3, iqr, q1 - k * iqr, q3 + k * iqr))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, median double, q3 double, iqr double, lower_fence double, upper_fence double")


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, fences, outlier count and whiskers per column with a value."""
    limits = _fence_table(df, fences(df, columns, k), k)
    x, lo, hi = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    counted = melt(df, columns).join(F.broadcast(limits), "column_name").groupBy("column_name").agg(
        F.count_if((x < lo) | (x > hi)).alias("outliers"),
        F.min(F.when(x >= lo, x)).alias("__inner_min"),
        F.max(F.when(x <= hi, x)).alias("__inner_max"),
    )
    out = limits.join(counted, "column_name")
    return out.select(
        "column_name", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "outliers",
        F.least(F.col("q1"), F.col("__inner_min")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("__inner_max")).alias("upper_whisker"),
    )


def iqr_outliers(df: DataFrame, key: str, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows with a value strictly outside its column's fences; other cells become NULL."""
    quart = fences(df, columns, k)
    cells = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        if quart[c] is None:
            cells.append(F.lit(None).cast("double").alias(c))
            continue
        q1, _, q3 = quart[c]
        iqr = q3 - q1
        lo, hi = q1 - k * iqr, q3 + k * iqr
        cells.append(F.when((x < lo) | (x > hi), x).alias(c))
    marked = df.select(key, *cells)
    return marked.dropna(how="all", subset=list(columns))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts per column, empty bins included.

    Bin i spans [a + i w, a + (i + 1) w) with w = (b - a) / bins; the last bin also holds
    b. A constant column spans a - 0.5 to a + 0.5. One min/max pass fixes the edges (one
    row per column); one more pass counts values per (column, bin).
    """
    long = melt(df, columns)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("a"), F.max("value").alias("b")).collect()
    grid = []
    for r in ranges:
        a, b = r.a, r.b
        if a == b:
            a, b = a - 0.5, b + 0.5
        w = (b - a) / bins
        grid += [(r.column_name, i, a + i * w, a + (i + 1) * w) for i in range(bins)]
    schema = "column_name string, bin int, lower double, upper double"
    edges = df.sparkSession.createDataFrame(grid, schema)
    bounds = edges.groupBy("column_name").agg(F.array_sort(F.collect_list("lower")).alias("__lower"))
    x, lower = F.col("value"), F.col("__lower")
    guess = F.least(F.greatest(F.floor((x - lower[0]) / (lower[1] - lower[0])), F.lit(0)), F.lit(bins - 1)).cast("int") \
        if bins > 1 else F.lit(0)
    # Rounding can put a value next to an edge one bin off; the exact edges decide.
    exact = F.when(x < F.get(lower, F.col("__guess")), F.col("__guess") - 1).when(
        x >= F.get(lower, F.col("__guess") + 1), F.col("__guess") + 1).otherwise(F.col("__guess"))
    counts = long.join(F.broadcast(bounds), "column_name").select("column_name", x, lower, guess.alias("__guess")).groupBy(
        "column_name", exact.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = edges.join(counts, ["column_name", "bin"], "left")
    return out.select("column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    NULL when fewer than two such rows exist or either column is constant over them
    (tested exactly, as min = max, since a streaming variance of a constant column can be a
    rounding residue instead of 0); clamped to [-1, 1]; exactly 1 on a non-NULL diagonal.
    Each row is expanded into its column pairs and the pairs are aggregated in one pass.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(f"`{a}`").cast("double").alias("x"), F.col(f"`{b}`").cast("double").alias("y"))
        for a, b in pairs
    ])
    long = df.select(F.explode(cells).alias("__p")).select("__p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    x, y = F.col("x"), F.col("y")
    agg = long.groupBy("a", "b").agg(
        (F.min(x) < F.max(x)).alias("__vx"), (F.min(y) < F.max(y)).alias("__vy"),
        F.regr_sxy(y, x).alias("__sxy"), F.regr_sxx(y, x).alias("__sxx"), F.regr_syy(y, x).alias("__syy"),
    )
    varies = F.col("__vx") & F.col("__vy")
    r = F.col("__sxy") / F.sqrt(F.col("__sxx") * F.col("__syy"))
    value = F.when(varies & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    upper = agg.select("a", "b", value.alias("correlation"))
    both = upper.unionByName(upper.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("a"), F.col("a").alias("b"), "correlation"))
    grid = df.sparkSession.createDataFrame([(a, b) for a in columns for b in columns], "column_a string, column_b string")
    return grid.join(both.withColumnsRenamed({"a": "column_a", "b": "column_b"}), ["column_a", "column_b"], "left")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values per column, in one aggregation.

    Spark expands the rows once per column and de-duplicates (column, value) pairs
    map-side, so the shuffle carries distinct values per partition, not rows.
    """
    columns = list(columns or df.columns)
    row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"distinct_values__{c}") for c in columns])
    return _unpivot_rows(row, columns, ["distinct_values"])


def crosstab(df: DataFrame, row: str, label: str, values: Sequence[tuple[object, str]]) -> DataFrame:
    """Counts per non-NULL ``row`` value and label value, zero where none.

    ``values`` lists (label value, output column). Conditional counts in one group-by
    instead of a pivot, so no second pass is needed to find the label values.
    """
    return df.where(F.col(row).isNotNull()).groupBy(row).agg(
        *[F.count_if(F.col(label) == F.lit(v)).alias(name) for v, name in values]
    )


def head(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order`` (a per-partition top-n, merged)."""
    return df.orderBy(*order).limit(n)


def top_k_by_magnitude(df: DataFrame, col: str, key: str, k: int = 20) -> DataFrame:
    """``k`` rows with the largest |col| (ties by ``key``), ranked 1..k."""
    top = df.where(F.col(col).isNotNull()).select(key, col, F.abs(F.col(col)).alias("magnitude")) \
        .orderBy(F.col("magnitude").desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("magnitude").desc(), F.col(key).asc())))
    return ranked.select(F.col("rank").cast("int"), key, col, "magnitude")


def approx_quantiles(df: DataFrame, key: str, col: str, quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per ``key``: exact row count and approximate quantiles (values present in the data).

    ``percentile_approx`` keeps a mergeable sketch per group, so a group holding most of
    the rows is summarised map-side; rank error is at most 1/accuracy of the group size.
    """
    x = F.col(col)
    valid = df.where(x.isNotNull() & ~F.isnan(x))
    q = F.percentile_approx(x, list(quantiles), accuracy)
    out = valid.groupBy(key).agg(F.count(F.lit(1)).alias("flights"), q.alias("__q"))
    return out.select(key, "flights", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
