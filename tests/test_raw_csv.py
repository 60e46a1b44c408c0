"""Loading raw CSV files by the names in their headers."""

from __future__ import annotations

import pytest

from contrail.operators.frames import MissingColumnsError
from contrail.plans.cleaning import clean_flights, clean_weather
from contrail.sources import files
from contrail.sources.files import csv_scan, csv_sink, read_source
from contrail.sources.tables import TableStore

from .conftest import as_multiset


def write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def test_every_file_is_read_by_its_own_header(spark, tmp_path):
    write(tmp_path / "in", "a.csv", 'id,Name,x\n1,"a, ""b""",0.5\n2,"two\nlines",\n')
    write(tmp_path / "in", "b c.csv", '﻿X, NAME ,more,ID\n1.5,"",zz,3\n,,,4\n')
    schema = "name string, id int, x double"
    want = [('a, "b"', 1, 0.5), ("two\nlines", 2, None), (None, 4, None)]
    assert as_multiset(csv_scan(spark, str(tmp_path / "in"), schema).collect()) == as_multiset([*want, ("", 3, 1.5)])
    assert as_multiset(csv_scan(spark, str(tmp_path / "in"), schema, empty_text=None).collect()) == as_multiset([*want, (None, 3, 1.5)])
    with pytest.raises(MissingColumnsError, match=r"a\.csv: more"):
        csv_scan(spark, str(tmp_path / "in"), "id int, more string")


def test_a_value_of_another_type_fails(spark, tmp_path):
    write(tmp_path / "in", "a.csv", "id\nseven\n")
    with pytest.raises(Exception, match="seven"):
        csv_scan(spark, str(tmp_path / "in"), "id int").collect()


def test_long_tables_are_written_as_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "FILE_ROWS", 10)
    files.csv_sink(spark.range(25).coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert sorted(r.id for r in files.csv_scan(spark, str(tmp_path / "out"), "id long").collect()) == list(range(25))
