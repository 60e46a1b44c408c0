"""Readers and writers for the project's file inputs and exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..operators.frames import MissingColumnsError
from ..schemas import AIRCRAFT_LEGS, ONTIME_REPORTS, PREDICTION_LOG, WEATHER_OBSERVATIONS, WEATHER_STATIONS

# Declared schemas of the source tables, by table name.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "ontime_reports": ONTIME_REPORTS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "weather_stations": WEATHER_STATIONS,
    "prediction_log": PREDICTION_LOG,
    "aircraft_legs": AIRCRAFT_LEGS,
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table read with its declared schema (no inference, no full-file scan)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))


def checked_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table as ``read_source`` gives it; fails when its files lack a declared column,
    which would otherwise read as NULL."""
    found = set(spark.read.parquet(source_path(source_dir, name)).columns)
    missing = [c for c in SOURCE_SCHEMAS[name].names if c not in found]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return read_source(spark, source_dir, name)


# How CSV is written and read back: text keeps its spaces, quotes and line breaks.
_CSV = {"header": True, "escape": '"', "nullValue": "", "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\u0001empty"  # stands for quoted empty text while reading, which Spark would take for NULL


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under a path, by the column names in their first line; files without one are empty.

    Reading a header is a job of one task, so several run at a time.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        first = spark.read.options(**_CSV, multiLine=True).option("header", False).csv(file).first()
        return tuple((name or "").strip("\ufeff ") for name in first or ())

    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(header, files))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, names in zip(files, headers):
        if names:
            found.setdefault(names, []).append(file)
    return found


def csv_scan(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             empty_text: str | None = "") -> DataFrame:
    """Headed CSV files; quoted fields may hold commas and line breaks.

    With a schema, its columns are found by the names in each file's own header, in any order and
    case, and others are left out; a file that lacks one fails, naming it and the file. A value
    that isn't of the column's type fails the job. Without a schema types are inferred. Empty
    fields are NULL, quoted empty ones are ``empty_text``. A file is read by one task, as a line
    break doesn't tell where a row ends.
    """
    reader = spark.read.options(**_CSV, emptyValue=_EMPTY, multiLine=True)
    if schema is None:
        rows = reader.option("inferSchema", True).csv(path)
        return rows.select(*[_text(F.col(f"`{f.name}`"), empty_text).alias(f.name) if f.dataType == StringType()
                             else F.col(f"`{f.name}`") for f in rows.schema.fields])
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    parts = []
    for header, files in _files_by_header(spark, path).items():
        places = {name.lower(): i for i, name in reversed(list(enumerate(header)))}
        missing = [f.name for f in fields if f.name.lower() not in places]
        if missing:
            raise MissingColumnsError(missing, files[0])
        rows = reader.schema(", ".join(f"c{i} string" for i in range(len(header)))).option("enforceSchema", True).csv(files)
        columns = [(f, _text(F.col(f"c{places[f.name.lower()]}"), empty_text if f.dataType == StringType() else None)) for f in fields]
        parts.append(rows.select(*[value.cast(f.dataType).alias(f.name) for f, value in columns]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], StructType(fields))


def _text(value: Column, empty_text: str | None) -> Column:
    return F.when(value == _EMPTY, F.lit(empty_text)).otherwise(value)


FILE_ROWS = 500_000


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV to the new folder ``path``, in files of at most FILE_ROWS rows, as
    ``csv_scan`` reads a file in one task.

    An existing folder is an error: replacing an export is done by publishing, see
    ``TableStore``. NULL is an empty field, empty text is ``""``.
    """
    df.write.mode("errorifexists").options(**_CSV, emptyValue='""', maxRecordsPerFile=FILE_ROWS).csv(path)
