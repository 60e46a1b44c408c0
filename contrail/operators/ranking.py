"""Global order without a single task: consecutive ids, ranks and running totals.

An unpartitioned window (``row_number() over (order by ...)``) moves every row into one
task. These operators let Spark range-partition the rows by their key instead, number the
rows within each partition, and add the total of all earlier partitions, a table of one row
per partition. The partitioned rows are materialised first, so that a row can't move to
another partition between the two steps. The plan is the same at every size.

Exact duplicate rows are collapsed into one row with a multiplicity before any shuffle (a
partial aggregate), so a repeated row holding a third of the input costs one row; its ids
are generated afterwards, in chunks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import freeze

_PART = "__part"
_MULT = "__mult"
_CHUNK = 1_000_000  # ids generated at once for one heavily repeated row


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(df: DataFrame, order: Sequence[Column | str], columns: Sequence[str],
                   prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of ``columns`` along ``order`` (ascending,
    NULLs first). The order must be unique per row."""
    keys = [_as_column(c).asc_nulls_first() for c in order]
    placed = freeze(df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in columns]).select(
        _PART, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__before_{c}") for c in columns])
    within = Window.partitionBy(_PART).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(F.broadcast(before), _PART).select(
        *df.columns, *[(F.col(f"__before_{c}") + F.sum(c).over(within)).alias(prefix + c) for c in columns])


def consecutive_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "row_id",
                    chunk: int = _CHUNK) -> DataFrame:
    """Add ``id_col`` numbering all rows 1..n without gaps in ``order`` (NULLs first).

    Columns not in ``order`` are appended to it, so rows that tie are identical and
    which of them gets which id does not matter.
    """
    names = [c for c in order if isinstance(c, str)]
    keys = [*order, *[c for c in df.columns if c not in names]]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_MULT))
    ends = running_totals(distinct, keys, [_MULT], prefix="__end")
    end = F.col(f"__end{_MULT}")
    # Each distinct row becomes chunks of at most ``chunk`` ids, spread over tasks by their first id.
    chunks = ends.select(*df.columns, end.alias("__end"), F.explode(
        F.sequence(end - F.col(_MULT) + 1, end, F.lit(chunk).cast("long"))).alias("__from")).repartition("__from")
    ids = F.sequence(F.col("__from"), F.least(F.col("__from") + chunk - 1, F.col("__end")))
    return chunks.select(F.explode(ids).alias(id_col), *df.columns)


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                       rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n_g within each group along ``order``, which must be unique
    within a group, without one task per group.

    A group may hold most of the rows (a class label, a hub airport), so instead of a
    window partitioned by the group, rows are numbered over (group, order) and the number of
    rows in earlier groups is subtracted.
    """
    numbered = running_totals(df.withColumn("__one", F.lit(1)), [*groups, *order], ["__one"], prefix="__cum")
    starts = numbered.groupBy(*groups).agg(F.min("__cum__one").alias("__start"))
    starts = starts.select(*[F.col(g).alias(f"__g_{g}") for g in groups], "__start")
    cond = F.lit(True)
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g_{g}"))
    return numbered.join(starts, cond).select(*df.columns, (F.col("__cum__one") - F.col("__start") + 1).alias(rank_col))
