"""Models and prepared inputs are found again by later jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail import jobs
from contrail.ml import features as MF
from contrail.ml import models as MM

from .conftest import as_multiset, data_dir


def test_scoring_uses_the_saved_model(spark):
    src = data_dir("sf0.001")
    jobs.train_logistic_delay_model(spark, src).collect()
    models = jobs.store(spark).read("delay_models").count()
    scored = jobs.score_flights(spark, src)
    model, _ = jobs.saved_logistic_model(spark, src)
    want = MM.score(model, jobs.prepared_inputs(spark, src).rows).select("flight_id", "score", "predicted")
    assert as_multiset(scored.select("flight_id", "prediction", "predicted_label").collect()) == as_multiset(want.collect())
    assert jobs.store(spark).read("delay_models").count() == models
    assert jobs.saved_logistic_model(spark, src, "unknown") is None


def test_stored_inputs_and_transforms_are_found_again(spark):
    src = data_dir("sf0.001")
    stored = jobs.store_prepared_inputs(spark, src)
    rows, raw, state = jobs.stored_inputs(spark, src)
    again = MF.apply_state(raw, state, train_flag=raw["split"] == "train")
    assert as_multiset(rows.collect(), 9) == as_multiset(stored.collect(), 9) == as_multiset(again.collect(), 9)


def test_flights_that_arrive_later_are_scored_once(spark, tmp_path):
    src, new = data_dir("sf0.001"), str(tmp_path)
    for table in ("weather_observations", "weather_stations"):
        spark.read.parquet(f"{src}/{table}.parquet").write.parquet(f"{new}/{table}.parquet")
    flights = spark.read.parquet(f"{src}/ontime_reports.parquet")
    late = F.coalesce(F.crc32(F.col("op_carrier_fl_num").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    flights.where(~late).write.parquet(f"{new}/ontime_reports.parquet")
    first = jobs.stream_score_flights(spark, new).count()
    assert as_multiset(jobs.stream_score_flights(spark, new).collect()) == as_multiset(jobs.stream_score_flights(spark, new).collect())
    flights.where(late).write.mode("append").parquet(f"{new}/ontime_reports.parquet")
    columns = ["flight_id", "prediction", "predicted_label"]
    scored = jobs.stream_score_flights(spark, new).select(columns).collect()
    assert len(scored) > first
    assert as_multiset(scored) == as_multiset(jobs.score_flights(spark, new).select(columns).collect())
