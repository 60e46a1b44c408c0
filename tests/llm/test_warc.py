"""Archives by other writers, made up for the tests."""

from __future__ import annotations

import gzip

from contrail.llm.warc import archive_folder, read_archives, write_archives


def record(version: str, name: str, payload: bytes, length: str = "content-length:") -> bytes:
    return f"WARC/{version}\r\nWARC-Type: resource\r\nwarc-record-id: {name}\r\n{length} {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_versions_and_names_of_fields_in_any_case(spark, tmp_path):
    # A payload with headers of impossible records: a length of 5,000 digits, and an unknown version.
    odd = b"x WARC/1.1\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\nWARC/1.7\r\nContent-Length: 1\r\n\r\n WARC/1."
    payloads = {"a": b"first", "b": odd, "c": b"", "d": b"last \xff"}
    with gzip.open(tmp_path / "crawl.warc.gz", "wb") as file:
        for (name, payload), version in zip(payloads.items(), ("1.0", "1.1", "1.0", "1.1")):
            file.write(record(version, name, payload, "Content-Length:" if name == "d" else "content-length:"))
    found = {r["id"]: bytes(r["payload"]) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == payloads


def test_no_pages_give_no_records(spark):
    folder = archive_folder(spark)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string, id string, digest string"), folder)
    assert read_archives(spark, folder).count() == 0
