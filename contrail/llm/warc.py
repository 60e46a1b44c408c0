"""Web archives: written with repeated payloads stored once, and read by their chain of records.

The text that starts a record can also stand inside a page. So each task that streams an archive
reports every place where a record could start and where its successor would; only the records
that the chain reaches from the start of the file are real.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir, freeze

MAGIC, END = "WARC/1.", "\r\n\r\n"
VERSIONS = (b"0\r\n", b"1\r\n")  # what follows MAGIC in a record of version 1.0 or 1.1
MAX_DIGITS = 18  # of a length; more would not fit a 64-bit place in the file
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
RECORDS_PER_FILE = 1000
RECORD = "file string, start long, next long, type string, id string, refers_to string, uri string, digest string, payload_bytes long"


def base32(sha1_hex: Column) -> Column:
    """Hexadecimal SHA-1 in the base 32 that archives use."""
    def converted(digests: pd.Series) -> pd.Series:
        return digests.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())

    return F.pandas_udf(converted, "string")(sha1_hex)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per page to gzip archives in the new folder ``path``.

    Of pages with equal payloads the one with the largest key is a response; the others are
    revisits that name it and hold no payload. A NULL payload is empty. Pages without a key are
    left out; exact repeats of a page are written again. ``date`` is the time of the crawl.
    """
    rows = pages.select(F.col(key).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html"))
    digests = rows.select("id", F.sha1(F.col("html").cast("binary")).alias("sha1")).where(F.col("id").isNotNull()).distinct()
    responses = digests.groupBy("sha1").agg(F.max("id").alias("response"))
    known = digests.join(responses, "sha1").withColumn("digest", base32(F.col("sha1")))
    records = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary"))).join(known, ["id", "sha1"])
    revisit = F.col("id") != F.col("response")
    payload = F.when(revisit, "").otherwise(F.col("html"))

    def name(c: str) -> Column:
        return F.concat(F.lit("<urn:record:"), F.col(c).cast("string"), F.lit(">"))

    lines = F.concat_ws(
        "\r\n", F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name("id")), F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("response"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(payload) + len(HTTP)).cast("string")))
    record = F.concat(F.lit(f"{MAGIC}1\r\n"), lines, F.lit(END + HTTP), payload)
    # A record ends in two line breaks, which is what this writer puts after each row.
    records.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _candidate(file: str, start: int, content: bytes) -> dict | None:
    """What a record that starts here would be, if its header can be read; names of fields may have any case."""
    header, found, _ = content.partition(END.encode())
    if not found or not header.startswith(VERSIONS):
        return None
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n"))
    fields = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit() or len(length) > MAX_DIGITS:
        return None
    block = len(header) + len(END)
    return {"file": file, "start": start, "next": start + len(MAGIC) + block + int(length) + len(END), "type": fields.get("warc-type"),
            "id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"),
            "parts": [content[block:]], "missing": int(length) - len(content) + block}


def _finished(record: dict) -> dict:
    block = b"".join(record.pop("parts"))[: record["next"] - record["start"]]
    missing = record.pop("missing")
    block = block[: len(block) + missing] if missing < 0 else block
    payload = block.partition(END.encode())[2] if block.startswith(b"HTTP/") else block
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return record | {"digest": digest, "payload_bytes": len(payload), "payload": payload}


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidates of archives that arrive cut at every MAGIC; each is held until its length is read."""
    file, start, open_records, magic = None, 0, [], MAGIC.encode()
    for batch in batches:
        done = []
        for name, content in zip(batch["file"], batch["content"]):
            content = bytes(content)
            if name != file:
                file, start, open_records = name, len(content), []
                continue
            for record in open_records:
                record["parts"] += [magic, content]
                record["missing"] -= len(magic) + len(content)
            record = _candidate(file, start, content)
            open_records += [record] if record else []
            done += [_finished(r) for r in open_records if r["missing"] <= 0]
            open_records = [r for r in open_records if "missing" in r]
            start += len(magic) + len(content)
        if done:
            yield pd.DataFrame(done)


def reachable(candidates: DataFrame) -> DataFrame:
    """The (``file``, ``start``) of all candidates that the chain from the start of their file reaches.

    Each round follows jumps from all records reached so far and doubles the length of the jumps,
    so a file of n records takes about log2(n) rounds.
    """
    jumps = freeze(candidates.select("file", "start", "next"))
    reached, count = jumps.where(F.col("start") == 0).select("file", "start"), 0
    while True:
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        starts = jumps.select("file", "start")
        reached = freeze(reached.unionByName(ahead.join(starts, ["file", "start"], "left_semi")).distinct())
        now = reached.count()
        if now == count:
            return reached
        count = now
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = freeze(jumps.join(further, ["file", "next"], "left").select(
            "file", "start", F.coalesce("further", "next").alias("next")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All whole records of the archives of version 1.0 or 1.1 under ``path``, plain or gzip.

    Columns: file, start (its place in the unpacked file), type, id, refers_to, uri, digest and
    payload_bytes of the stored payload, and the payload. A record cut off by the end of its file
    is left out, and so is all that follows a break in the chain. One task streams a file and
    holds one record at a time; an empty folder gives no rows.
    """
    cut = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("content"))
    candidates = cut.mapInPandas(_scan, RECORD + ", payload binary")
    return candidates.join(reachable(candidates), ["file", "start"]).drop("next")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives next to the shared checkpoints."""
    return f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
