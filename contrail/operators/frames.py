"""Row filters, projections and schema conformance.

All of these are narrow transformations: they fuse into the scan's code-generated stage
and let Catalyst push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ..functions.columns import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when a frame lacks required columns; names every missing one."""

    def __init__(self, missing: Sequence[str], source: str | None = None):
        self.missing = list(missing)
        super().__init__("missing required columns" + (f" in {source}" if source else "") + ": " + ", ".join(self.missing))


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows where ``col`` equals ``value`` exactly (pushed into the scan)."""
    return df.where(F.col(col) == F.lit(value))


def filter_month(df: DataFrame, ts: str, month: int) -> DataFrame:
    """Rows whose ``ts`` falls in calendar ``month`` of any year."""
    return df.where(F.month(F.col(ts)) == F.lit(month))


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}`` in output order."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in items])


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add (or replace) columns holding constant values."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly ``schema``'s columns, in order and type; names match case-insensitively.

    Absent columns are added as NULL; columns outside the schema are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*out)


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` (matched case-insensitively) or raise naming every missing one."""
    present = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*[F.col(f"`{present[n.lower()]}`").alias(n) for n in names])


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating column."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(*[nan_to_null(c).alias(c) if c in floating else F.col(f"`{c}`") for c in df.columns])


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep ``'numeric'`` columns or ``'categorical'`` (string, boolean, date) columns."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    elif kind == "categorical":
        kinds = (StringType, BooleanType, DateType, TimestampType, TimestampNTZType)
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]
    else:
        raise ValueError("kind must be 'numeric' or 'categorical'")
    return df.select(*keep)


def as_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Treat numeric codes (hour, weekday) as category labels."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def select_features(df: DataFrame, keep: Sequence[str], key: str, label: str) -> DataFrame:
    """The key, the label and the model features, in that order."""
    return df.select(key, label, *keep)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both inputs, identical rows once (SQL ``UNION``)."""
    return a.unionByName(b).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or with a NULL part, with their row counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    null_part: Column = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    return counts.where((F.col("row_count") > 1) | null_part)
