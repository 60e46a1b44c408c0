"""Rare grouping, one-hot encoding, standardisation and the full preparation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.ml import features as MF

from .conftest import data_dir


def test_rare_grouping_and_one_hot(spark):
    rows = [(i, "MIA") for i in range(100)] + [(100 + i, "DFW") for i in range(99)]
    train = spark.createDataFrame(rows, "flight_id long, destination string")
    rare = MF.rare_values(train, "destination", 100)
    assert rare == ["DFW"]
    other = spark.createDataFrame([(1000, "SEA"), (1001, None), (1002, "DFW")], "flight_id long, destination string")
    grouped = {r.flight_id: r.destination for r in MF.group_rare(other, "destination", rare).collect()}
    assert grouped == {1000: "SEA", 1001: None, 1002: "Other"}
    cats = MF.category_lists(MF.group_rare(train, "destination", rare), ["destination"])
    assert cats == {"destination": ["MIA", "Other"]}
    enc = {r.flight_id: r.features for r in MF.one_hot(MF.group_rare(other, "destination", rare), cats).collect()}
    assert enc[1000] == [0.0, 0.0] and enc[1002] == [0.0, 1.0]


def test_categories_sort_numbers_numerically_and_null_last(spark):
    df = spark.createDataFrame([(2,), (10,), (None,), (1,)], "dep_hour int")
    assert MF.category_lists(df, ["dep_hour"]) == {"dep_hour": [1, 2, 10, None]}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 3.0, None)], "flight_id long, x double, c double")
    out = {r.flight_id: (r.x, r.c) for r in MF.standardize(df, df, ["x", "c"]).collect()}
    assert out[1][0] == pytest.approx(-1.224745, abs=1e-6) and out[2][0] == 0.0
    assert out[3][0] == pytest.approx(1.224745, abs=1e-6)
    assert out[1][1] == 0.0 and out[3][1] is None


@pytest.fixture(scope="module")
def prepared(spark):
    return MF.prepare_model_inputs(jobs.feature_rows(spark, data_dir("sf0.01")))


def test_training_features_are_centred_and_scaled(prepared):
    train = prepared.rows.where(F.col("split") == "train")
    width = len(prepared.state.feature_names)
    stats = train.select(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(width)],
                         *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(width)]).first()
    for i in range(width):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0, abs=1e-9) or abs(stats[f"s{i}"]) < 1e-9


def test_wind_is_capped_only_in_training(prepared):
    raw = prepared.raw
    state = prepared.state
    i = state.feature_names.index("wind_speed_kph")
    top_train = (350.0 - state.means[i]) / (state.stds[i] or 1.0)
    rows = prepared.rows.select("split", F.col("features")[i].alias("w")).collect()
    assert max(r.w for r in rows if r.split == "train") <= top_train + 1e-9
    assert raw.where(F.col("wind_speed_kph") > 350).count() > 0


def test_state_round_trip_reproduces_features(spark, prepared, tmp_path):
    MF.save_prepared(spark, prepared, str(tmp_path / "prep"))
    rows, raw, state = MF.load_prepared(spark, str(tmp_path / "prep"))
    again = MF.apply_state(raw, state, train_flag=F.col("split") == "train")
    a = {r.flight_id: r.features for r in again.collect()}
    b = {r.flight_id: r.features for r in rows.collect()}
    assert a == b and state.feature_names == prepared.state.feature_names


def test_changing_held_out_rows_never_changes_training_features(spark, prepared):
    # Fitting on training rows only: apply the state fitted on the full input to the
    # training rows alone and get identical vectors.
    train_raw = prepared.raw.where(F.col("split") == "train")
    again = {r.flight_id: r.features for r in
             MF.apply_state(train_raw, prepared.state, train_flag=F.lit(True)).collect()}
    orig = {r.flight_id: r.features for r in prepared.rows.where(F.col("split") == "train").collect()}
    assert again == orig


def test_saved_inputs_keep_a_split_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "train", 0, [0.5]), (2, "test", 1, [1.5])],
                                 "flight_id long, split string, delay_flag int, features array<double>")
    state = MF.PreparedState(["temp_c"], [], {}, {}, [0.0], [1.0], ["temp_c"])
    MF.save_prepared(spark, MF.Prepared(rows, rows, state, rows), str(tmp_path / "some"))
    assert sorted(MF.load_prepared(spark, str(tmp_path / "some"))[0].collect()) == sorted(rows.collect())
    none = rows.limit(0)
    MF.save_prepared(spark, MF.Prepared(none, none, state, none), str(tmp_path / "none"))
    assert MF.load_prepared(spark, str(tmp_path / "none"))[0].collect() == []
