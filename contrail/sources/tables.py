"""Publishing tables atomically as versioned Parquet folders.

A table is a set of Parquet folders under ``root/<table>/<run id>-<attempt>/``. Which
folders make up the current table is recorded in a manifest: one small JSON folder per
publish under ``root/manifest/<run id>/``, written by a one-task Spark job *after* all data
folders are complete, so checking whether a run was published reads only its own folder. A publish that fails or is stopped before that point leaves no
manifest file, so readers keep seeing the previous version; several tables published
together share one manifest file and so become visible together or not at all.

A table can also be kept in parts, such as one per date. Its version is then a small list of the
folders that make up each part. Publishing some parts writes only their rows and a new list; the
files of all other parts stay as they are. A list is complete, so readers need no earlier one.

Each manifest entry is either ``replace`` (the folder is the whole table from then on) or
``append`` (the folder adds rows to the latest replace). Entries carry the table schema,
so empty tables read back typed. A run id that is already in the manifest is never
published twice, which makes retried micro-batches exactly-once.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .files import csv_scan, csv_sink

MANIFEST = "manifest"

_MANIFEST_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("table", StringType()),
    StructField("mode", StringType()),
    StructField("path", StringType()),
    StructField("schema", StringType()),
    StructField("published_ns", LongType()),
    StructField("format", StringType()),
])

_PART = "__part"
_PARTS_SCHEMA = StructType([StructField("part", StringType()), StructField("path", StringType())])


def new_run_id(prefix: str = "run") -> str:
    return f"{prefix}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}"


class TableStore:
    """Versioned tables under one root folder (local path or any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/{MANIFEST}"

    def _read_manifest(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).json(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _entries(self) -> DataFrame | None:
        return self._read_manifest(f"{self.manifest_path}/*")

    def manifest(self, table: str | None = None) -> list[dict]:
        """Manifest entries (oldest first), optionally of one table; a few rows per publish."""
        entries = self._entries()
        if entries is None:
            return []
        if table is not None:
            entries = entries.where(F.col("table") == table)
        rows = entries.orderBy("published_ns", "run_id").collect()
        return [r.asDict() for r in rows]

    def has_run(self, run_id: str) -> bool:
        """Whether ``run_id`` was published (reads only that run's manifest folder)."""
        entries = self._read_manifest(f"{self.manifest_path}/{run_id}")
        return entries is not None and entries.where(F.col("run_id") == run_id).limit(1).count() > 0

    def exists(self, table: str) -> bool:
        return bool(self.manifest(table))

    def tables(self) -> list[str]:
        return sorted({e["table"] for e in self.manifest()})

    def publish(self, tables: Mapping[str, DataFrame], mode: str = "replace", run_id: str | None = None,
                checks: Callable[[dict[str, DataFrame]], None] | None = None, fmt: str = "parquet") -> str:
        """Write every frame, then record them all in one manifest file.

        Each attempt writes to fresh folders (``<table>/<run id>-<attempt>``), so nothing is
        ever overwritten or deleted; a stopped attempt leaves an unreferenced folder.
        ``checks`` receives the written tables (read back from their new folders) and may
        raise to abort; nothing becomes visible then. ``fmt`` is ``parquet`` or ``csv``
        (headed). Returns the run id. If ``run_id`` was already published, nothing is written.
        """
        if mode not in ("replace", "append"):
            raise ValueError("mode must be 'replace' or 'append'")
        if MANIFEST in tables:
            raise ValueError(f"'{MANIFEST}' is reserved")
        run_id = run_id or new_run_id()
        if self.has_run(run_id):
            return run_id
        entries = []
        attempt = uuid.uuid4().hex[:8]
        for name, df in tables.items():
            path = f"{self.root}/{name}/{run_id}-{attempt}"
            if fmt == "csv":
                csv_sink(df, path)
            else:
                df.write.mode("errorifexists").parquet(path)
            entries.append((run_id, name, mode, path, df.schema.json(), time.time_ns(), fmt))
        if checks is not None:
            checks({name: self._load([e[3]], tables[name].schema, fmt) for name, e in zip(tables, entries)})
        record = self.spark.createDataFrame(entries, _MANIFEST_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.manifest_path}/{run_id}")
        return run_id

    def publish_parts(self, tables: Mapping[str, tuple[DataFrame, Column]], parts: Sequence[str | None] | None = None,
                      run_id: str | None = None) -> str:
        """Publish the rows of some parts of tables together; all other parts stay as they are.

        ``tables`` has for each name its rows and the column that tells their part, as text. With
        ``parts`` these parts are replaced, and end where there are no rows for them; without, the
        rows are added to their parts. A table that wasn't kept in parts so far is rewritten once.
        Returns the run id; a run that was published before writes nothing.
        """
        run_id = run_id or new_run_id()
        if self.has_run(run_id):
            return run_id
        entries = []
        for name, (rows, part) in tables.items():
            kept = self._part_list(name, part)
            if kept is not None and parts is not None:
                kept = [(p, folder) for p, folder in kept if p not in parts]
            path = f"{self.root}/{name}/{run_id}-{uuid.uuid4().hex[:8]}"
            kept = [*(kept or []), *self._write_parts(rows, part, path)]
            self.spark.createDataFrame(kept, _PARTS_SCHEMA).coalesce(1).write.json(f"{path}-parts")
            entries.append((run_id, name, "replace", f"{path}-parts", rows.schema.json(), time.time_ns(), "parts"))
        self.spark.createDataFrame(entries, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{self.manifest_path}/{run_id}")
        return run_id

    def _write_parts(self, rows: DataFrame, part: Column, path: str) -> list[tuple[str | None, str]]:
        """Write rows in one folder per part; the parts and their folders."""
        rows.withColumn(_PART, part.cast("string")).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        names = self.spark.read.schema(StructType([StructField(_PART, StringType())])).parquet(path).distinct().collect()
        return [(p, f"{path}/{_PART}={'__HIVE_DEFAULT_PARTITION__' if p is None else p}") for (p,) in names]

    def _part_list(self, table: str, part: Column) -> list[tuple[str | None, str]] | None:
        """The parts of the current version and their folders; None if there is no version."""
        entries = self.manifest(table)
        if not entries:
            return None
        if entries[-1]["format"] == "parts":
            return [tuple(r) for r in self.spark.read.schema(_PARTS_SCHEMA).json(entries[-1]["path"]).collect()]
        return self._write_parts(self.read(table), part, f"{self.root}/{table}/{new_run_id('parts')}")

    def read_parts(self, table: str, part: Column, parts: Sequence[str | None]) -> DataFrame:
        """The rows of some parts; only their files are read where the table is kept in parts."""
        entries = self.manifest(table)
        if entries and entries[-1]["format"] == "parts":
            return self._load([entries[-1]["path"]], StructType.fromJson(json.loads(entries[-1]["schema"])), "parts", parts)
        wanted = [p for p in parts if p is not None]
        return self.read(table).where(part.cast("string").isin(wanted) | (part.isNull() & F.lit(None in parts)))

    def _load(self, paths: list[str], schema: StructType, fmt: str | None,
              parts: Sequence[str | None] | None = None) -> DataFrame:
        if fmt == "parts":
            listed = self.spark.read.schema(_PARTS_SCHEMA).json(paths).collect()
            paths = [r["path"] for r in listed if parts is None or r["part"] in parts]
            if not paths:
                return self.spark.createDataFrame([], schema)
        if fmt == "csv":
            return csv_scan(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read(self, table: str) -> DataFrame:
        """The current version of ``table``; raises ``KeyError`` if it was never published."""
        entries = self.manifest(table)
        if not entries:
            raise KeyError(f"table {table!r} has not been published under {self.root}")
        live = entries[max((i for i, e in enumerate(entries) if e["mode"] == "replace"), default=0):]
        schema = StructType.fromJson(json.loads(live[-1]["schema"]))
        paths: dict[str | None, list[str]] = {}
        for e in live:  # rows may have been added in another format than the table's
            paths.setdefault(e.get("format"), []).append(e["path"])
        return reduce(DataFrame.unionByName, [self._load(found, schema, fmt) for fmt, found in paths.items()])

    def read_run(self, table: str, run_id: str) -> DataFrame:
        """The rows written for ``table`` by one run (what that run published)."""
        for e in self.manifest(table):
            if e["run_id"] == run_id:
                schema = StructType.fromJson(json.loads(e["schema"]))
                return self._load([e["path"]], schema, e.get("format"))
        raise KeyError(f"run {run_id!r} did not publish {table!r}")

    def ensure(self, schemas: Mapping[str, StructType]) -> dict[str, bool]:
        """Create each missing table empty with its schema; existing tables are untouched.

        Returns ``{table: created}``. All missing tables are created in one publish.
        """
        present = set(self.tables())
        missing = {name: s for name, s in schemas.items() if name not in present}
        if missing:
            self.publish({name: self.spark.createDataFrame([], s) for name, s in missing.items()},
                         run_id=new_run_id("create"))
        return {name: name in missing for name in schemas}
