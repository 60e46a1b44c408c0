"""Structured Streaming versions of the loading, feature and scoring jobs.

Every stream reads a table's Parquet files as they arrive in a folder, keeps its progress in a checkpoint folder, and hands each micro-batch to
``foreachBatch``. The batch function runs the same DataFrame code as the batch jobs and
appends its output to the table store under the run id ``<stream>-<batch id>``. A batch
that is replayed after a stop therefore finds its run id already published and writes
nothing: every row is appended exactly once. No watermark is set, so late rows are never
dropped.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..ml import models as MM
from ..plans import cleaning
from ..plans import features as FP
from ..schemas import FLIGHTS_RAW, ONTIME_REPORTS, WEATHER_OBSERVATIONS, WEATHER_RAW
from ..session import freeze, tables_root
from ..sources.files import read_source
from ..sources.tables import TableStore


def stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """Folder holding one stream's tables and checkpoints, distinct per source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{tables_root(spark)}/streams/{name}-{digest}"


# Compressed size of the files in a micro-batch. Each batch rewrites the dates it touches, so a table of
# many small files must not become as many batches.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, folder: str, table: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """New Parquet files of ``table`` as a stream: ``<table>*.parquet`` in ``folder``, each a
    file or a folder of part files."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    )


def run_to_completion(stream: DataFrame, name: str, checkpoint: str, batch_fn) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _append_once(store: TableStore, name: str, tables: dict[str, DataFrame], batch_id: int) -> None:
    store.publish(tables, mode="append", run_id=f"{name}-{batch_id:012d}")


def stream_clean_flights(spark: SparkSession, source_dir: str, root: str | None = None,
                         origin: str = "ATL") -> DataFrame:
    """Clean on-time rows as they arrive into flights_raw; returns the table's rows."""
    root = root or stream_root(spark, "clean_flights", source_dir)
    store = TableStore(spark, root)

    def batch(df: DataFrame, batch_id: int) -> None:
        _append_once(store, "clean_flights", {"flights_raw": cleaning.clean_flights(df, origin)}, batch_id)

    run_to_completion(file_stream(spark, source_dir, "ontime_reports", ONTIME_REPORTS), "clean_flights",
                      f"{root}/_checkpoint", batch)
    return store.read("flights_raw")


def stream_clean_weather(spark: SparkSession, source_dir: str, root: str | None = None,
                         month: int = 3) -> DataFrame:
    """Clean weather reports as they arrive into weather_raw (and quarantine); returns
    weather_raw. The station table is read as a static side of each batch."""
    root = root or stream_root(spark, "clean_weather", source_dir)
    store = TableStore(spark, root)
    stations = read_source(spark, source_dir, "weather_stations")

    def batch(df: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_weather(df, stations, month)
        _append_once(store, "clean_weather",
                     {"weather_raw": cleaned.rows, "weather_quarantine": cleaned.quarantine}, batch_id)

    run_to_completion(file_stream(spark, source_dir, "weather_observations", WEATHER_OBSERVATIONS),
                      "clean_weather", f"{root}/_checkpoint", batch)
    return store.read("weather_raw")


def stream_features(spark: SparkSession, source_dir: str, root: str | None = None, origin: str = "ATL",
                    month: int = 3) -> DataFrame:
    """Keep the flight-weather features current while flights and weather arrive as streams.

    A late report can change the matches of its date, and a late flight the numbers of all later
    ones. So everything is kept by date: a micro-batch adds its cleaned rows to the raw tables and
    then matches and numbers only the dates it touched, publishing these parts. The feature table
    is put together from all dates when it is read; see ``daily_features`` and ``join_days``.
    A batch that is replayed after a stop adds no rows again, but matches its dates again.
    """
    root = root or stream_root(spark, "features", source_dir)
    store = TableStore(spark, root)
    stations = read_source(spark, source_dir, "weather_stations")
    flight_date, report_date = F.col("flight_date"), F.to_date("date")
    for name, schema, date in (("flights_raw", FLIGHTS_RAW, flight_date), ("weather_raw", WEATHER_RAW, report_date)):
        if not store.exists(name):
            store.publish_parts({name: (spark.createDataFrame([], schema), date)})

    def arrived(table: str, rows: DataFrame, date: Column, run: str) -> None:
        rows = freeze(rows)
        dates = [r[0] for r in rows.select(date.cast("string")).distinct().collect()]
        store.publish_parts({table: (rows, date)}, run_id=run)
        matched, totals = FP.daily_features(store.read_parts("flights_raw", flight_date, dates),
                                            store.read_parts("weather_raw", report_date, dates), origin)
        store.publish_parts({"matched_flights": (matched, flight_date), "departures": (totals, flight_date)}, dates)

    def flights_batch(df: DataFrame, batch_id: int) -> None:
        arrived("flights_raw", cleaning.clean_flights(df, origin), flight_date, f"flights-{batch_id:012d}")

    def weather_batch(df: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_weather(df, stations, month)
        _append_once(store, "quarantine", {"weather_quarantine": cleaned.quarantine}, batch_id)
        arrived("weather_raw", cleaned.rows, report_date, f"weather-{batch_id:012d}")

    run_to_completion(file_stream(spark, source_dir, "weather_observations", WEATHER_OBSERVATIONS),
                      "features_weather", f"{root}/_checkpoint_weather", weather_batch)
    run_to_completion(file_stream(spark, source_dir, "ontime_reports", ONTIME_REPORTS),
                      "features_flights", f"{root}/_checkpoint_flights", flights_batch)
    return FP.join_days(store.read("matched_flights"), store.read("departures"), origin)


def stream_score(spark: SparkSession, rows_folder: str, model, root: str, rows_schema: StructType,
                 table_prefix: str = "part") -> DataFrame:
    """Score prepared rows as they arrive with one fixed model; each row written once.

    ``predicted_on`` is the time its micro-batch was scored.
    """
    store = TableStore(spark, root)

    def batch(df: DataFrame, batch_id: int) -> None:
        scored = MM.score(model, df, keep=("flight_id",)).select(
            "flight_id", F.col("score").alias("prediction"), F.col("predicted").cast("int").alias("predicted_label"),
            F.lit(datetime.now()).cast("timestamp_ntz").alias("predicted_on"),
        )
        _append_once(store, "score", {"flight_predictions": scored}, batch_id)

    stream = (spark.readStream.schema(rows_schema).option("maxBytesPerTrigger", BATCH_BYTES)
              .option("recursiveFileLookup", "true").parquet(rows_folder))
    run_to_completion(stream, "score", f"{root}/_checkpoint", batch)
    return store.read("flight_predictions")
