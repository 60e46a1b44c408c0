"""Row filters, projections, schema conformance, set and key operators, CSV round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from contrail.operators import frames as FR
from contrail.operators import joins as J
from contrail.operators import profiling as P
from contrail.sources.files import csv_scan, csv_sink


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(1, "ATL", dt.datetime(2025, 3, 1, 8, 0), 1.5), (2, "ORD", dt.datetime(2025, 4, 1, 9, 0), float("nan")),
         (3, "ATL", dt.datetime(2024, 3, 9, 10, 0), None), (3, "ATL", dt.datetime(2024, 3, 9, 10, 0), None)],
        "id int, origin string, ts timestamp_ntz, x double")


def test_filters_projection_and_constants(rows):
    assert FR.filter_equals(rows, "origin", "ATL").count() == 3
    assert sorted(r.id for r in FR.filter_month(rows, "ts", 3).collect()) == [1, 3, 3]
    renamed = FR.project_rename(rows, {"origin": "airport", "id": "key"})
    assert renamed.columns == ["airport", "key"]
    const = FR.add_constants(rows, {"station": "KATL", "weather_code": "Clear"}).select("station", "weather_code").first()
    assert tuple(const) == ("KATL", "Clear")


def test_conform_schema_and_required_columns(spark):
    df = spark.createDataFrame([(1, "a", 9.0)], "ID int, Name string, extra double")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("missing", DoubleType())])
    out = FR.conform_schema(df, schema)
    assert out.columns == ["id", "name", "missing"] and tuple(out.first()) == (1, "a", None)
    assert FR.require_columns(df, ["name", "id"]).columns == ["name", "id"]
    with pytest.raises(FR.MissingColumnsError) as err:
        FR.require_columns(df, ["id", "speed", "origin"])
    assert err.value.missing == ["speed", "origin"]


def test_nan_types_and_categories(rows):
    cleaned = FR.nan_to_null_all(rows)
    assert cleaned.where(F.col("x").isNull()).count() == 3
    assert FR.select_by_type(rows, "numeric").columns == ["id", "x"]
    assert FR.select_by_type(rows, "categorical").columns == ["origin", "ts"]
    assert dict(FR.as_categorical(rows, ["id"]).dtypes)["id"] == "string"
    assert FR.select_features(rows, ["x"], "id", "origin").columns == ["id", "origin", "x"]


def test_union_distinct_and_key_checks(rows):
    assert FR.union_distinct(rows.select("id", "origin"), rows.select("id", "origin")).count() == 3
    dup = {r.id: r.row_count for r in FR.duplicate_keys(rows, ["id"]).collect()}
    assert dup == {3: 2}
    matched = rows.sparkSession.createDataFrame([(1,), (3,)], "id int")
    assert sorted(r.id for r in J.keep_matched(rows, matched, ["id"]).collect()) == [1, 3, 3]
    assert [r.id for r in J.exclude_matched(rows, matched, ["id"]).collect()] == [2]


def test_value_counts_crosstab_head_and_top_k(rows):
    counts = {r.origin: (r["count"], r.share) for r in P.value_counts(rows, "origin").collect()}
    assert counts == {"ATL": (3, 0.75), "ORD": (1, 0.25)}
    labelled = rows.withColumn("flag", (F.col("id") > 1).cast("int"))
    tab = {r.origin: (r.zero, r.one) for r in P.crosstab(labelled, "origin", "flag", [(0, "zero"), (1, "one")]).collect()}
    assert tab == {"ATL": (1, 2), "ORD": (0, 1)}
    assert [r.id for r in P.head(rows, ["id"], 2).collect()] == [1, 2]
    top = P.top_k_by_magnitude(rows.withColumn("d", F.col("id") * -1.0), "d", "id", 2).collect()
    assert [(r.rank, r.id, r.magnitude) for r in top] == [(1, 3, 3.0), (2, 3, 3.0)]


def test_csv_round_trip_quotes_text_and_keeps_nulls(spark, tmp_path):
    # Made-up names holding the separator and quotes.
    df = spark.createDataFrame([(1, 'OAKVALE, "NORTH" FIELD', None), (2, None, 3.5)], "id int, name string, x double")
    path = str(tmp_path / "export")
    csv_sink(df, path)
    with pytest.raises(Exception):
        csv_sink(df, path)  # an existing folder is never overwritten
    back = csv_scan(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == [(1, 'OAKVALE, "NORTH" FIELD', None), (2, None, 3.5)]


def test_csv_keeps_spaces_empty_text_and_line_breaks(spark, tmp_path):
    rows = [(1, " MIA "), (2, ""), (3, None), (4, 'a "b", c'), (5, "two\nlines"), (6, "\\")]
    csv_sink(spark.createDataFrame(rows, "n int, s string"), str(tmp_path / "texts"))
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path / "texts"), "n int, s string").collect())) == rows
