"""Job entry points: each takes a session and the folder holding the source tables
(``ontime_reports``, ``weather_observations``, ``weather_stations``, ``prediction_log``
as Parquet) and returns the job's result as a DataFrame.

Jobs that publish tables write them to the table store under ``tables_root(spark)`` and
return what they published, read back from the store.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from . import streaming
from .ml import features as MF
from .ml import forests as FO
from .ml import metrics as M
from .ml import models as MM
from .operators import profiling as P
from .operators import sampling as S
from .plans import cleaning, features, insights, predictions, publishing, rotations
from .schemas import (
    CATEGORICAL_MODEL_FEATURES,
    FEATURE_COLUMNS,
    FLIGHTS_RAW,
    NUMERIC_FEATURES,
    NUMERIC_MODEL_FEATURES,
    PROJECT_TABLES,
)
from .session import freeze, scratch_path, tables_root
from .sources.files import checked_source, read_source
from .sources.tables import TableStore

# Natural key of a flight in flights_raw.
FLIGHT_KEY_COLUMNS = ["flight_date", "carrier_code", "flight_number", "origin"]

DEFAULT_ORIGIN = "ATL"
DEFAULT_MONTH = 3


def store(spark: SparkSession) -> TableStore:
    return TableStore(spark, tables_root(spark))


# --- cleaned inputs -------------------------------------------------------------------

def cleaned_flights(spark: SparkSession, source_dir: str, origin: str | None = DEFAULT_ORIGIN) -> DataFrame:
    return cleaning.clean_flights(read_source(spark, source_dir, "ontime_reports"), origin)


def cleaned_weather(spark: SparkSession, source_dir: str, month: int | None = DEFAULT_MONTH) -> cleaning.CleanedWeather:
    return cleaning.clean_weather(
        read_source(spark, source_dir, "weather_observations"),
        read_source(spark, source_dir, "weather_stations"),
        month,
    )


def feature_rows(spark: SparkSession, source_dir: str, origin: str = DEFAULT_ORIGIN, fallback: str = "first") -> DataFrame:
    """The feature table built from the sources at the job defaults (not published)."""
    return features.build_features(
        cleaned_flights(spark, source_dir), cleaned_weather(spark, source_dir).rows, origin, fallback
    )


def frozen_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table materialised once, for jobs that read it more than once (first a
    statistic, then rows that depend on it), so the build is not repeated per pass."""
    return freeze(feature_rows(spark, source_dir))


def clean_flight_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ``flights_raw`` rows of the origin airport, published as table flights_raw."""
    st = store(spark)
    run = st.publish({"flights_raw": cleaned_flights(spark, source_dir)})
    return st.read_run("flights_raw", run)


def clean_weather_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded reports of the month, published as weather_raw with a quarantine table."""
    cleaned = cleaned_weather(spark, source_dir)
    st = store(spark)
    run = st.publish({"weather_raw": cleaned.rows, "weather_quarantine": cleaned.quarantine})
    return st.read_run("weather_raw", run)


def conform_flight_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw on-time row, of any origin, in the flights_raw layout."""
    return cleaning.conform_flights(read_source(spark, source_dir, "ontime_reports"))


def distinct_flight_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw on-time rows with exact repeats removed."""
    return cleaning.distinct_rows(read_source(spark, source_dir, "ontime_reports"))


def flight_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural flight keys that repeat or hold a NULL part."""
    return cleaning.flight_key_violations(read_source(spark, source_dir, "ontime_reports"))


def weather_decode_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station counts of undecodable dates and packed fields, and missing-value codes."""
    return cleaning.weather_decode_failures(read_source(spark, source_dir, "weather_observations"))


def diversion_rate_by_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return _diversion_rate(spark, source_dir, "origin")


def diversion_rate_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return _diversion_rate(spark, source_dir, "op_unique_carrier")


def _diversion_rate(spark: SparkSession, source_dir: str, key: str) -> DataFrame:
    raw = read_source(spark, source_dir, "ontime_reports")
    return raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("diverted") == 1.0).alias("diverted_flights"),
    ).withColumn("diversion_rate", F.col("diverted_flights") / F.col("flights"))


def delay_cause_minutes_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes of delay per cause and carrier over every cleaned on-time row."""
    return insights.delay_cause_minutes(cleaning.conform_flights(read_source(spark, source_dir, "ontime_reports")))


def weather_report_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports and reported hours per station and day, all months."""
    return insights.report_coverage(read_source(spark, source_dir, "weather_observations"),
                                    read_source(spark, source_dir, "weather_stations"))


def trace_delays_along_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late arrivals of each aircraft traced back to the leg where the delay began."""
    return rotations.trace_delays(read_source(spark, source_dir, "aircraft_legs"))


# --- the feature table ----------------------------------------------------------------

def number_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every departure of the origin with its consecutive id."""
    return features.number_flights(cleaned_flights(spark, source_dir), DEFAULT_ORIGIN)


def build_flight_weather_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each departure with the weather nearest its scheduled hour, delay flag and rates."""
    return feature_rows(spark, source_dir)


def build_flight_weather_features_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table where the adjacent-hour fallback keeps every nearby report."""
    return feature_rows(spark, source_dir, fallback="all")


def feature_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """flight_ids that the keep-every-report fallback repeats."""
    return features.feature_key_violations(feature_rows(spark, source_dir, fallback="all"))


def earliest_report_per_station_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.earliest_report_per_station_hour(cleaned_weather(spark, source_dir).rows)


def weather_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.weather_match_counts(cleaned_flights(spark, source_dir), cleaned_weather(spark, source_dir).rows)


def flights_without_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.flights_without_weather(cleaned_flights(spark, source_dir), cleaned_weather(spark, source_dir).rows)


def delay_rate_by_departure_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.delay_rate_by_hour(feature_rows(spark, source_dir))


# --- prediction log ----------------------------------------------------------------------

def _log_and_reports(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "prediction_log"), read_source(spark, source_dir, "ontime_reports")


def latest_prediction_per_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.latest_predictions(read_source(spark, source_dir, "prediction_log"))


def prediction_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.confusion(*_log_and_reports(spark, source_dir))


def prediction_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.report(*_log_and_reports(spark, source_dir))


def prediction_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.auc(*_log_and_reports(spark, source_dir))


def prediction_roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.roc(*_log_and_reports(spark, source_dir))


def auc_by_model_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictions.auc_by_version(*_log_and_reports(spark, source_dir))


def prediction_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted delay probabilities against the delays that followed, per model version and band."""
    return predictions.calibration(*_log_and_reports(spark, source_dir))


# --- approximate statistics over the raw reports ------------------------------------------

def approx_arrival_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_source(spark, source_dir, "ontime_reports")
    return P.approx_quantiles(raw, "origin", "arr_delay", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_departure_delay_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_source(spark, source_dir, "ontime_reports")
    q = P.approx_quantiles(raw, "op_unique_carrier", "dep_delay", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_fence": F.col("q1") - 1.5 * iqr, "upper_fence": F.col("q3") + 1.5 * iqr})


def approx_distinct_flight_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_source(spark, source_dir, "ontime_reports")
    pair = F.when(F.col("op_unique_carrier").isNotNull() & F.col("op_carrier_fl_num").isNotNull(),
                  F.struct("op_unique_carrier", "op_carrier_fl_num"))
    return raw.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(pair, 0.01).alias("distinct_flights"),
    )


# --- profiles of the feature table ----------------------------------------------------------

def feature_table_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.table_info(feature_rows(spark, source_dir))


def feature_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.null_profile(feature_rows(spark, source_dir))


def destination_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.value_counts(feature_rows(spark, source_dir), "destination", "flights", "share")


def label_mix_where_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.label_mix_where_null(feature_rows(spark, source_dir), "delay_flag", FEATURE_COLUMNS)


def features_with_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.filter_any_null(feature_rows(spark, source_dir), FEATURE_COLUMNS)


def feature_basic_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.basic_stats(feature_rows(spark, source_dir), NUMERIC_FEATURES)


def feature_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.describe(feature_rows(spark, source_dir), NUMERIC_FEATURES)


def feature_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.box_stats(frozen_feature_rows(spark, source_dir), NUMERIC_FEATURES)


def feature_outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.iqr_outliers(frozen_feature_rows(spark, source_dir), "flight_id", NUMERIC_FEATURES)


def feature_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.histogram(frozen_feature_rows(spark, source_dir), NUMERIC_FEATURES, bins=10)


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.correlation_matrix(feature_rows(spark, source_dir), NUMERIC_FEATURES)


def feature_drift_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and quartiles of each numeric feature per month, with the weather of all months."""
    weather = cleaned_weather(spark, source_dir, None).rows
    rows = features.build_features(cleaned_flights(spark, source_dir), weather, DEFAULT_ORIGIN, "first")
    return insights.drift_by_month(rows, "flight_date", NUMERIC_FEATURES)


def weather_delay_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far cold, wind and poor visibility raise the delayed share above carrier and hour alone."""
    return insights.weather_risk(frozen_feature_rows(spark, source_dir))


def feature_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.distinct_counts(feature_rows(spark, source_dir), FEATURE_COLUMNS)


def carrier_delay_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.crosstab(feature_rows(spark, source_dir), "carrier_code", "delay_flag", [(0, "on_time"), (1, "delayed")])


def dep_hour_delay_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.crosstab(feature_rows(spark, source_dir), "dep_hour", "delay_flag", [(0, "on_time"), (1, "delayed")])


def first_feature_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return P.head(feature_rows(spark, source_dir), ["flight_id"], n)


def largest_arrival_delays(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return P.top_k_by_magnitude(feature_rows(spark, source_dir), "arr_delay", "flight_id", k)


def sample_feature_rows(spark: SparkSession, source_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    return S.sample_rows(feature_rows(spark, source_dir), "flight_id", n, seed)


def approx_stratified_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = feature_rows(spark, source_dir).select("flight_id", "delay_flag")
    return S.bernoulli_by_class(rows, "flight_id", "delay_flag", {0: 0.2, 1: 0.2}, seed=42)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = frozen_feature_rows(spark, source_dir).select("flight_id", "delay_flag")
    return S.stratified_split(rows, "flight_id", "delay_flag", seed=42)


def stratified_sample(spark: SparkSession, source_dir: str, n: int = 5000) -> DataFrame:
    rows = frozen_feature_rows(spark, source_dir).select("flight_id", "delay_flag")
    return S.stratified_sample(rows, "flight_id", "delay_flag", n=n, seed=42)


# --- publishing ---------------------------------------------------------------------------------

def load_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish flights_raw and weather_raw together; (table_name, row_count) after publishing."""
    return publishing.load_raw_tables(
        store(spark),
        checked_source(spark, source_dir, "ontime_reports"),
        checked_source(spark, source_dir, "weather_observations"),
        checked_source(spark, source_dir, "weather_stations"),
    )


def materialize_flight_weather_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, validate and atomically publish flight_weather_features."""
    return publishing.materialize_features(store(spark), feature_rows(spark, source_dir))


def ensure_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the four project tables that are missing; (table_name, created).

    The raw tables' schemas are those of the cleaning plans over the source tables (only
    schemas are resolved, no rows are read); the feature and prediction tables use their
    declared schemas.
    """
    schemas = dict(PROJECT_TABLES)
    schemas["flights_raw"] = cleaned_flights(spark, source_dir).schema
    schemas["weather_raw"] = cleaned_weather(spark, source_dir).rows.schema
    created = store(spark).ensure(schemas)
    return spark.createDataFrame(list(created.items()), "table_name string, created boolean")


def export_features_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the feature table as a headed CSV folder that replaces the earlier export
    (readers of the store see only the newest), and read it back."""
    st = store(spark)
    run = st.publish({"flight_weather_features_csv": feature_rows(spark, source_dir)}, fmt="csv")
    return st.read_run("flight_weather_features_csv", run)


def upsert_flight_reports(spark: SparkSession, source_dir: str, incoming: DataFrame | None = None) -> DataFrame:
    """Merge on-time rows into flights_raw by natural flight key and publish the result.

    ``incoming`` defaults to the cleaned rows of the source folder; rows already present
    under the same (flight_date, carrier_code, flight_number, origin) are replaced. The table is
    kept by date, so only the dates of the incoming rows are read and written.
    """
    st = store(spark)
    new_rows = freeze(incoming if incoming is not None else cleaned_flights(spark, source_dir))
    date = F.col("flight_date")
    dates = [r[0] for r in new_rows.select(date.cast("string")).distinct().collect()]
    current = st.read_parts("flights_raw", date, dates) if st.exists("flights_raw") else spark.createDataFrame([], FLIGHTS_RAW)
    merged = publishing.upsert_by_key(current, new_rows, FLIGHT_KEY_COLUMNS)
    return st.read_run("flights_raw", st.publish_parts({"flights_raw": (merged, date)}, dates))


# --- model inputs -------------------------------------------------------------------------------

def group_rare_destinations(spark: SparkSession, source_dir: str, min_count: int = 100) -> DataFrame:
    rows = frozen_feature_rows(spark, source_dir)
    rare = MF.rare_values(rows, "destination", min_count)
    return MF.group_rare(rows, "destination", rare, "destination_grouped").select(
        "flight_id", "destination", "destination_grouped")


def one_hot_encode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = frozen_feature_rows(spark, source_dir)
    grouped = MF.group_rare(rows, "destination", MF.rare_values(rows, "destination"))
    categories = MF.category_lists(grouped, CATEGORICAL_MODEL_FEATURES)
    return MF.one_hot(grouped, categories)


def standardize_numeric_features(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = frozen_feature_rows(spark, source_dir)
    return MF.standardize(rows, rows, NUMERIC_MODEL_FEATURES)


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    train = stratified_split(spark, source_dir).where(F.col("split") == "train")
    return MM.class_weights(train, "delay_flag")


def prepared_inputs(spark: SparkSession, source_dir: str) -> MF.Prepared:
    """Model-ready rows: a projection over split rows that are materialised once, so
    later passes (fits, scores, metrics) recompute only the projection."""
    return MF.prepare_model_inputs(feature_rows(spark, source_dir))


def prepare_model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model-ready rows; rows with a missing feature are published as model_inputs_rejected."""
    prepared = prepared_inputs(spark, source_dir)
    store(spark).publish({"model_inputs_rejected": prepared.rejected})
    return prepared.rows


def store_prepared_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save prepared rows, raw rows and fitted state, then reload the rows as a later job would."""
    prepared = prepared_inputs(spark, source_dir)
    path = scratch_path(spark, "prepared")
    MF.save_prepared(spark, prepared, path)
    _record(spark, "stored_inputs", source_dir, "prepared", path)
    return stored_inputs(spark, source_dir)[0]


def stored_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, MF.PreparedState]:
    """(prepared rows, raw rows, state) that ``store_prepared_inputs`` last saved for a source folder."""
    found = _recorded(spark, "stored_inputs", source_dir, "prepared")
    if found is None:
        raise KeyError(f"no inputs have been stored for {source_dir}")
    return MF.load_prepared(spark, found["path"])


def has_stored_inputs(spark: SparkSession, source_dir: str) -> bool:
    return _recorded(spark, "stored_inputs", source_dir, "prepared") is not None


def _record(spark: SparkSession, table: str, source_dir: str, name: str, path: str, state: str | None = None) -> None:
    row = spark.createDataFrame([(source_dir.rstrip("/"), name, path, state, datetime.now())],
                                "source string, name string, path string, state string, saved_on timestamp")
    store(spark).publish({table: row}, mode="append")


def _recorded(spark: SparkSession, table: str, source_dir: str, name: str) -> Row | None:
    """The latest record of that name for a source folder."""
    st = store(spark)
    if not st.exists(table):
        return None
    same = (F.col("source") == source_dir.rstrip("/")) & (F.col("name") == name)
    return st.read(table).where(same).orderBy(F.desc("saved_on")).first()


def save_model(spark: SparkSession, source_dir: str, name: str, model, state: MF.PreparedState) -> None:
    """Keep a fitted model with its transforms under a name, as the newest of its source folder."""
    path = scratch_path(spark, "model")
    model.write().save(path)
    record_model(spark, source_dir, name, path, state)


def record_model(spark: SparkSession, source_dir: str, name: str, path: str, state: MF.PreparedState) -> None:
    """Make ``name`` stand for the model saved under ``path``, with its transforms."""
    _record(spark, "delay_models", source_dir, name, path, state.to_json())


def saved_model(spark: SparkSession, source_dir: str, name: str) -> Row | None:
    """``path`` and ``state`` of the newest model saved under ``name``."""
    return _recorded(spark, "delay_models", source_dir, name)


def saved_logistic_model(spark: SparkSession, source_dir: str,
                         name: str = "logistic") -> tuple[LogisticRegressionModel, MF.PreparedState] | None:
    """The newest model saved under ``name`` (``logistic`` or ``logistic_search``) and its transforms."""
    found = saved_model(spark, source_dir, name)
    return found and (LogisticRegressionModel.load(found["path"]), MF.PreparedState.from_json(found["state"]))


def _splits(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")


def _fit_and_report(spark: SparkSession, source_dir: str, name: str, fit) -> DataFrame:
    prepared = prepared_inputs(spark, source_dir)
    train, _ = _splits(prepared.rows)
    model = fit(train, MM.balanced_weights(train))
    save_model(spark, source_dir, name, model, prepared.state)
    return MM.split_metrics(MM.score(model, prepared.rows))


def train_logistic_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced, L2 (C = 1) logistic regression, saved as ``logistic``; rows, AUC and accuracy per split."""
    return _fit_and_report(spark, source_dir, "logistic", lambda t, w: MM.fit_logistic(t, 1.0, w, 2000))


def train_forest_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced random forest (200 trees, depth 10, 5 rows per leaf), saved as ``forest``; metrics per split."""
    return _fit_and_report(spark, source_dir, "forest", lambda t, w: MM.fit_forest(t, 200, 10, 5, w, 42))


def score_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every complete feature row with the saved logistic model and append to flight_predictions.

    Rows are encoded by the transforms saved with the model, which is trained first if there is none.
    """
    started = datetime.now()
    if saved_logistic_model(spark, source_dir) is None:
        train_logistic_delay_model(spark, source_dir)
    model, state = saved_logistic_model(spark, source_dir)
    raw, _ = MF.split_feature_rows(feature_rows(spark, source_dir))
    rows = MF.apply_state(raw, state, train_flag=F.col("split") == "train")
    scored = MM.score(model, rows).select(
        "flight_id", F.col("score").alias("prediction"), F.col("predicted").cast("int").alias("predicted_label"),
        F.lit(started).cast("timestamp_ntz").alias("predicted_on"),
    )
    st = store(spark)
    run = st.publish({"flight_predictions": scored}, mode="append")
    return st.read_run("flight_predictions", run)


def evaluate_delay_model(spark: SparkSession, source_dir: str, split: str = "validation") -> DataFrame:
    """Confusion matrix, per-class report, AUC and ROC points of one split, as one long table.

    The saved logistic model is used; it is trained first if there is none.
    """
    if saved_model(spark, source_dir, "logistic") is None:
        train_logistic_delay_model(spark, source_dir)
    model, state = saved_logistic_model(spark, source_dir)
    raw, _ = MF.split_feature_rows(feature_rows(spark, source_dir))
    rows = MF.apply_state(raw, state, train_flag=F.col("split") == "train")
    scored = freeze(MM.score(model, rows.where(F.col("split") == split)))
    cm = M.confusion_matrix(scored, "delay_flag", "predicted").select(
        F.lit("confusion").alias("section"), F.format_string("actual=%d,predicted=%d", "actual", "predicted").alias("item"),
        F.lit(None).cast("double").alias("threshold"), F.col("flights").cast("double").alias("value"))
    rep = M.classification_report(scored, "delay_flag", "predicted")
    rep_long = rep.select(F.explode(F.array(*[
        F.struct(F.concat_ws(":", F.col("label"), F.lit(m)).alias("item"), F.col(m).cast("double").alias("value"))
        for m in ("precision", "recall", "f1", "support")])).alias("r")).select(
        F.lit("report").alias("section"), "r.item", F.lit(None).cast("double").alias("threshold"), "r.value")
    auc = M.roc_auc(scored, "delay_flag", "score").select(
        F.lit("auc").alias("section"), F.lit("auc").alias("item"), F.lit(None).cast("double").alias("threshold"),
        F.col("auc").alias("value"))
    roc = M.roc_curve(scored, "delay_flag", "score").select(F.explode(F.array(
        F.struct(F.lit("fpr").alias("item"), F.col("threshold"), F.col("fpr").alias("value")),
        F.struct(F.lit("tpr").alias("item"), F.col("threshold"), F.col("tpr").alias("value")))).alias("r")).select(
        F.lit("roc").alias("section"), "r.item", "r.threshold", "r.value")
    return cm.unionByName(rep_long).unionByName(auc).unionByName(roc)


def logistic_holdout_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation AUC per combination; the best model is saved as ``logistic_search``."""
    prepared = prepared_inputs(spark, source_dir)
    search = MM.logistic_holdout_search(spark, *_splits(prepared.rows))
    save_model(spark, source_dir, "logistic_search", search.model, prepared.state)
    return search.table


def logistic_cv_search(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = prepared_inputs(spark, source_dir).rows
    train, _ = _splits(rows)
    return MM.logistic_cv_search(spark, train).table


def forest_holdout_search(spark: SparkSession, source_dir: str, grid: FO.ForestGrid = FO.ForestGrid()) -> DataFrame:
    """Validation AUC per combination of forest settings; the best forest is kept as ``forest_search``.

    It is saved as the large fit that holds it and the settings that cut it out; see
    ``score_with_forest_search``.
    """
    prepared = prepared_inputs(spark, source_dir)
    search = FO.forest_holdout_search(spark, *_splits(prepared.rows), scratch_path(spark, "forests"), grid)
    prepared.state.extra |= {"cut": list(search.best[:3]), "open_nodes": search.open_nodes}
    record_model(spark, source_dir, "forest_search", search.path, prepared.state)
    return search.table


def score_with_forest_search(spark: SparkSession, source_dir: str, rows: DataFrame) -> DataFrame:
    """``flight_id`` and probability of delay by the forest that the last search chose, for prepared rows."""
    found = saved_model(spark, source_dir, "forest_search")
    trees, depth, split = MF.PreparedState.from_json(found["state"]).extra["cut"]
    scored = FO.score_cuts(rows, FO.read_nodes(spark, found["path"]), [trees], [depth], [split])
    return scored.select("flight_id", F.get("scores", F.lit(0)).alias("score"))


def logistic_coefficient_importance(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    prepared = prepared_inputs(spark, source_dir)
    train, validation = _splits(prepared.rows)
    result = MM.logistic_holdout_search(spark, train, validation)
    return MM.coefficient_importance(spark, result.model, prepared.state.feature_names, top)


def pca_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = prepared_inputs(spark, source_dir).rows
    return MM.pca_projection(rows, 3)


def class_overlap_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return MM.class_overlap_cells(freeze(pca_projection(spark, source_dir)))


# --- streaming ------------------------------------------------------------------------------------

def stream_clean_flight_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """flights_raw kept by a stream over the on-time files (exactly-once appends)."""
    return streaming.stream_clean_flights(spark, source_dir)


def stream_clean_weather_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """weather_raw kept by a stream over the weather files (exactly-once appends)."""
    return streaming.stream_clean_weather(spark, source_dir)


def stream_flight_weather_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table kept current by streams of flights and weather reports."""
    return streaming.stream_features(spark, source_dir)


def stream_score_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights scored as they arrive by one fixed logistic model; the newest prediction per flight_id.

    The first run keeps the saved logistic model (trained if there is none) with its transforms
    for all later ones. Each run hands the stream only rows that are new, or whose flight_id has
    come to name another flight because one with an earlier place arrived late.
    """
    root = streaming.stream_root(spark, "score", source_dir)
    kept = TableStore(spark, root)
    if not kept.exists("scoring_model"):
        if saved_logistic_model(spark, source_dir) is None:
            train_logistic_delay_model(spark, source_dir)
        found = _recorded(spark, "delay_models", source_dir, "logistic")
        kept.publish({"scoring_model": spark.createDataFrame([(found["path"], found["state"])], "path string, state string")})
    saved = kept.read("scoring_model").first()
    model = LogisticRegressionModel.load(saved["path"])
    raw, _ = MF.split_feature_rows(feature_rows(spark, source_dir))
    rows = MF.apply_state(raw, MF.PreparedState.from_json(saved["state"]), train_flag=F.col("split") == "train").select(
        "flight_id", "delay_flag", "features").withColumn("arrived_ns", F.lit(time.time_ns()))

    arrived = f"{root}/arrived"
    rows.limit(0).write.mode("ignore").parquet(f"{arrived}/start")
    # What an interrupted run has left is scored first, so that the newest prediction is that of the newest row.
    streaming.stream_score(spark, arrived, model, root, rows.schema)
    before = spark.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(arrived).groupBy("flight_id").agg(
        F.max_by("features", "arrived_ns").alias("known"))
    new = rows.join(before, "flight_id", "left").where(~F.col("features").eqNullSafe(F.col("known"))).drop("known")
    new.write.parquet(f"{arrived}/{uuid.uuid4().hex}")
    scored = streaming.stream_score(spark, arrived, model, root, rows.schema)
    newest = F.max_by(F.struct("prediction", "predicted_label", "predicted_on"), "predicted_on").alias("p")
    # A number that now names a flight with a missing feature has no prediction any more.
    return scored.groupBy("flight_id").agg(newest).join(rows, "flight_id", "left_semi").select("flight_id", "p.*")


# --- the whole workflow ---------------------------------------------------------------------------

def end_to_end_delay_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw files to published raw tables, the published feature table, a tuned logistic
    model and stored predictions. Returns one row per step: step, table, rows, detail."""
    st = store(spark)
    steps = []
    loaded = load_raw_tables(spark, source_dir).collect()
    steps += [("load_raw_tables", r["table_name"], int(r["row_count"]), "") for r in loaded]
    flights = st.read("flights_raw")
    weather = st.read("weather_raw")
    table = publishing.materialize_features(st, features.build_features(flights, weather, DEFAULT_ORIGIN))
    steps.append(("materialize_features", "flight_weather_features", table.count(), ""))
    prepared = MF.prepare_model_inputs(table)
    rows = prepared.rows
    train, validation = _splits(rows)
    search = MM.logistic_holdout_search(spark, train, validation)
    steps.append(("logistic_holdout_search", "", search.table.count(), str(search.best_params)))
    started = datetime.now()
    scored = MM.score(search.model, rows).select(
        "flight_id", F.col("score").alias("prediction"), F.col("predicted").cast("int").alias("predicted_label"),
        F.lit(started).cast("timestamp_ntz").alias("predicted_on"),
    )
    run = st.publish({"flight_predictions": scored}, mode="append")
    steps.append(("score_flights", "flight_predictions", st.read_run("flight_predictions", run).count(), ""))
    return spark.createDataFrame(steps, "step string, table string, rows bigint, detail string")


def profile_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, nulls, value counts, statistics, box statistics, outliers, histograms and
    correlations of the feature table, from one materialised copy, as one long table
    (section, column_name, item, value)."""
    rows = frozen_feature_rows(spark, source_dir)
    num = NUMERIC_FEATURES

    def long(df: DataFrame, section: str, name_col: str | None, items: list[str], key_col: str | None = None) -> DataFrame:
        structs = [F.struct(F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for i in items]
        name = F.col(name_col).cast("string") if name_col else F.lit(None).cast("string")
        key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
        return df.select(F.lit(section).alias("section"), name.alias("column_name"), key.alias("key"),
                         F.explode(F.array(*structs)).alias("r")).select("section", "column_name", "key", "r.item", "r.value")

    parts = [
        long(P.table_info(rows), "info", "column_name", ["non_null", "row_count", "column_count"]),
        long(P.null_profile(rows), "nulls", "column_name", ["null_count", "null_percent"]),
        long(P.value_counts(rows, "destination", "flights", "share"), "destination_counts", None, ["flights", "share"], "destination"),
        long(P.basic_stats(rows, num), "basic_stats", "column_name", ["mean", "median", "mode", "min", "max"]),
        long(P.describe(rows, num), "describe", "column_name", ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long(P.box_stats(rows, num), "box_stats", "column_name",
             ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "outliers", "lower_whisker", "upper_whisker"]),
        long(P.iqr_outliers(rows, "flight_id", num).groupBy().agg(F.count(F.lit(1)).alias("rows")), "outlier_rows", None, ["rows"]),
        long(P.histogram(rows, num), "histogram", "column_name", ["lower", "upper", "count"], "bin"),
        long(P.correlation_matrix(rows, num), "correlation", "column_a", ["correlation"], "column_b"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
