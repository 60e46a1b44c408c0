"""Edge cases of standardising, loading, merging and counting."""

from __future__ import annotations

import pytest

from contrail.functions.columns import decode_temperature
from contrail.ml.features import standardize
from contrail.operators.profiling import value_counts
from contrail.sources.files import checked_source

from .conftest import data_dir


def test_a_constant_over_several_partitions_becomes_zero(spark):
    rows = spark.range(0, 88, 1, 4).selectExpr("id AS flight_id", "0.1D AS x")
    assert {r["x"] for r in standardize(rows, rows, ["x"]).collect()} == {0.0}


def test_a_missing_source_column_is_named(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/ontime_reports.parquet").drop("arr_delay").write.parquet(f"{tmp_path}/ontime_reports.parquet")
    with pytest.raises(ValueError, match="arr_delay"):
        checked_source(spark, str(tmp_path), "ontime_reports")


def test_value_counts_come_largest_first(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "x string")
    assert [r["x"] for r in value_counts(rows, "x").collect()] == ["b", "a", "c"]


def test_a_number_with_a_line_break_does_not_decode(spark):
    rows = spark.createDataFrame([("+0128\n,1",), ("+0128,1",)], "tmp string")
    assert [r[0] for r in rows.select(decode_temperature("tmp")).collect()] == [None, 12.8]
