"""Atomic publication, idempotent run ids and table creation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.schemas import FLIGHT_WEATHER_FEATURES, PROJECT_TABLES
from contrail.sources.tables import TableStore

from .conftest import data_dir


def test_publish_read_and_replace(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "x")
    store.publish({"one": a, "two": b})
    assert store.read("one").count() == 3 and store.read("two").count() == 5
    store.publish({"one": b})
    assert store.read("one").count() == 5
    store.publish({"one": a}, mode="append")
    assert store.read("one").count() == 8


def test_failed_check_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.publish({"one": spark.range(3)})

    def reject(_tables):
        raise RuntimeError("check failed")

    with pytest.raises(RuntimeError):
        store.publish({"one": spark.range(10), "two": spark.range(1)}, checks=reject)
    assert store.read("one").count() == 3 and not store.exists("two")


def test_replayed_run_id_is_written_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    for _ in range(3):
        store.publish({"log": spark.range(4)}, mode="append", run_id="batch-1")
    assert store.read("log").count() == 4


def test_ensure_creates_missing_tables_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    assert store.ensure(PROJECT_TABLES) == {name: True for name in PROJECT_TABLES}
    assert store.ensure(PROJECT_TABLES) == {name: False for name in PROJECT_TABLES}
    assert store.read("flight_weather_features").schema == FLIGHT_WEATHER_FEATURES


def test_csv_tables_replace_through_the_manifest(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    store.publish({"export": spark.range(3)}, fmt="csv")
    store.publish({"export": spark.range(5)}, fmt="csv")
    assert store.read("export").count() == 5
    assert sorted(r.id for r in store.read("export").collect()) == list(range(5))


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    store, part = TableStore(spark, str(tmp_path / "t")), F.col("day")
    schema = "day string, x int"

    def rows(*found):
        return spark.createDataFrame(list(found), schema), part

    def files():
        return {f for f in store.read("log").inputFiles()}

    store.publish({"log": rows(("a", 1), ("b", 2), (None, 3), ("c d", 4))[0]})
    store.publish_parts({"log": rows(("b", 5), ("b", 6))}, ["b"], run_id="one")
    store.publish_parts({"log": rows(("b", 5), ("b", 6))}, ["b"], run_id="one")  # published before
    assert sorted(store.read("log").collect(), key=str) == sorted([("a", 1), ("b", 5), ("b", 6), (None, 3), ("c d", 4)], key=str)
    before = files()
    store.publish_parts({"log": rows((None, 7))}, [None, "a"])
    store.publish_parts({"log": rows(("c d", 8))})
    assert sorted(store.read("log").collect(), key=str) == sorted([("b", 5), ("b", 6), (None, 7), ("c d", 4), ("c d", 8)], key=str)
    assert len(files() & before) == len(before) - 2
    assert sorted(r.x for r in store.read_parts("log", part, ["c d", None]).collect()) == [4, 7, 8]
    store.publish({"log": rows(("a", 9))[0]}, mode="append")
    assert sorted(r.x for r in store.read("log").collect()) == [4, 5, 6, 7, 8, 9]


def test_a_one_day_change_leaves_the_files_of_other_days(spark):
    src = data_dir("sf0.001")
    whole = jobs.upsert_flight_reports(spark, src)
    rows, before = whole.count(), set(whole.inputFiles())
    day = whole.where("flight_date is not null").first().flight_date
    changed = whole.where(F.col("flight_date") == F.lit(day)).withColumn("dep_delay", F.lit(-1.0))
    n = changed.count()
    after = jobs.upsert_flight_reports(spark, src, changed)
    assert after.count() == rows and after.where("dep_delay = -1.0").count() >= n
    gone = before - set(after.inputFiles())
    assert gone and all(f"__part={day}" in f for f in gone)
