"""Shared fixtures: one local Spark session, DuckDB views over a test folder, and a
multiset comparison of result rows."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from contrail.session import local_session

SOURCE_TABLES = ["ontime_reports", "weather_observations", "weather_stations", "prediction_log"]


def data_dir(name: str) -> str:
    """A folder of source tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = local_session(
        "contrail-tests",
        cores=4,
        shuffle_partitions=8,
        extra={
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
        },
    )
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 6) -> None:
    got = as_multiset(spark_df.collect(), digits)
    want = as_multiset(duck_rows, digits)
    if got != want:
        only_spark = [r for r in got if r not in want][:3]
        only_duck = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark {only_spark}; only duck {only_duck}")
