"""Streams give the batch result, and a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import reference_sql as R
from contrail.streaming import jobs as SJ

from .conftest import assert_same_rows, data_dir, duck


@pytest.fixture()
def arriving(tmp_path):
    """A folder that receives the on-time and weather files in two steps."""
    src = data_dir("sf0.001")
    folder = tmp_path / "incoming"
    folder.mkdir()
    shutil.copy(f"{src}/weather_stations.parquet", folder / "weather_stations.parquet")
    return src, folder


def test_stream_clean_flights_restart_is_exactly_once(spark, arriving, tmp_path):
    src, folder = arriving
    root = str(tmp_path / "stream")
    shutil.copy(f"{src}/ontime_reports.parquet", folder / "ontime_reports_1.parquet")
    first = SJ.stream_clean_flights(spark, str(folder), root).count()
    # restart with nothing new: same rows
    assert SJ.stream_clean_flights(spark, str(folder), root).count() == first
    # a second file arrives: its rows are added once
    shutil.copy(f"{src}/ontime_reports.parquet", folder / "ontime_reports_2.parquet")
    assert SJ.stream_clean_flights(spark, str(folder), root).count() == 2 * first
    assert first == jobs.cleaned_flights(spark, src).count()


def test_replayed_batch_after_a_crash_is_not_written_twice(spark, arriving, tmp_path):
    src, folder = arriving
    root = str(tmp_path / "stream")
    shutil.copy(f"{src}/ontime_reports.parquet", folder / "ontime_reports.parquet")
    store = SJ.TableStore(spark, root)
    calls = {"n": 0}

    def crashing(df, batch_id):
        SJ._append_once(store, "clean_flights", {"flights_raw": SJ.cleaning.clean_flights(df)}, batch_id)
        calls["n"] += 1
        raise RuntimeError("stopped after writing, before the batch was committed")

    stream = SJ.file_stream(spark, str(folder), "ontime_reports", SJ.ONTIME_REPORTS)
    with pytest.raises(Exception):
        SJ.run_to_completion(stream, "crashing", f"{root}/_checkpoint", crashing)
    assert calls["n"] == 1
    rows = SJ.stream_clean_flights(spark, str(folder), root)
    assert rows.count() == jobs.cleaned_flights(spark, src).count()


def test_stream_weather_and_features_equal_batch(spark, tmp_path):
    src = data_dir("sf0.001")
    con = duck(src)
    assert_same_rows(SJ.stream_clean_weather(spark, src, str(tmp_path / "w")), con.execute(R.WEATHER_RAW_MARCH_SQL).fetchall())
    assert_same_rows(SJ.stream_features(spark, src, str(tmp_path / "f")), con.execute(R.FLIGHT_WEATHER_FEATURES_SQL).fetchall())


def test_stream_scoring_writes_each_row_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from contrail.ml import models as MM

    rows = jobs.prepared_inputs(spark, data_dir("sf0.001")).rows
    folder = str(tmp_path / "rows")
    rows.where(F.col("split") != "validation").write.parquet(folder + "/part=1")
    train = rows.where(F.col("split") == "train")
    model = MM.fit_logistic(train, 1.0, MM.balanced_weights(train))
    root = str(tmp_path / "score")
    first = SJ.stream_score(spark, folder, model, root, rows.schema).count()
    assert SJ.stream_score(spark, folder, model, root, rows.schema).count() == first
    rows.where(F.col("split") == "validation").write.parquet(folder + "/part=2")
    scored = SJ.stream_score(spark, folder, model, root, rows.schema)
    assert scored.count() == rows.count() and scored.select("flight_id").distinct().count() == rows.count()
    batch = {r.flight_id: r.prediction for r in MM.score(model, rows).select("flight_id", F.col("score").alias("prediction")).collect()}
    assert all(abs(batch[r.flight_id] - r.prediction) < 1e-12 for r in scored.collect())


def test_a_stream_reads_tables_stored_as_folders(spark, tmp_path):
    src = data_dir("sf0.001")
    spark.read.parquet(f"{src}/ontime_reports.parquet").repartition(3).write.parquet(str(tmp_path / "in/ontime_reports.parquet"))
    streamed = SJ.stream_clean_flights(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(streamed, jobs.cleaned_flights(spark, src).collect())


def test_late_rows_rewrite_only_their_dates(spark, tmp_path):
    src, folder, root = data_dir("sf0.001"), tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    shutil.copy(f"{src}/weather_stations.parquet", folder)
    late_day = "3/7/2025 12:00:00 AM"
    for table, late in (("ontime_reports", F.col("fl_date") == late_day), ("weather_observations", F.col("date").startswith("2025-03-09"))):
        rows = spark.read.parquet(f"{src}/{table}.parquet")
        rows.where(~F.coalesce(late, F.lit(False))).write.parquet(str(folder / f"{table}_1.parquet"))
        rows.where(late).write.parquet(str(tmp_path / f"{table}_2.parquet"))
    SJ.stream_features(spark, str(folder), root).count()

    def files(table):
        store = SJ.TableStore(spark, root)
        return {f.split("__part=")[1].split("/")[0]: f for f in store.read(table).inputFiles() if "__part=" in f}

    before = files("matched_flights")
    for table in ("ontime_reports", "weather_observations"):
        shutil.copytree(tmp_path / f"{table}_2.parquet", folder / f"{table}_2.parquet")
    found = SJ.stream_features(spark, str(folder), root)
    assert_same_rows(found, duck(src).execute(R.FLIGHT_WEATHER_FEATURES_SQL).fetchall())
    after = files("matched_flights")
    assert {d for d in after if after[d] != before.get(d)} <= {"2025-03-07", "2025-03-09"} and len(after) > 2


def test_small_files_share_a_batch(spark, tmp_path):
    src, root = data_dir("sf0.001"), str(tmp_path / "out")
    spark.read.parquet(f"{src}/ontime_reports.parquet").repartition(5).write.parquet(str(tmp_path / "in/ontime_reports.parquet"))
    SJ.stream_clean_flights(spark, str(tmp_path / "in"), root)
    assert len(SJ.TableStore(spark, root).manifest("flights_raw")) == 1
