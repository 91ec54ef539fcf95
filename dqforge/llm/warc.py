"""A content-addressed web archive.

Payloads are stored once, under their SHA-256 digest. Record headers are kept
apart, byte for byte, in a table of their own, so a page that was fetched a
thousand times costs a thousand headers and one payload. Joining the two on the
digest gives back the original records, and payloads are checked against their
digest whenever they are read.

``write_files`` and ``read_files`` exchange records with ordinary WARC files.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.shared import staged, table
from dqforge.session import scratch_path

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_END = "\r\n"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _DIGITS, BASE32)


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(_END))


def page_records(pages: DataFrame, captured_at: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Headers (header, digest) and payloads (digest, payload) of one record per page.

    ``pages`` has page_id, url and html. A null html is an empty payload, a
    null url an empty target. Of pages with equal payloads, the one with the
    largest id becomes the response and the others revisit it.
    """
    captured_at = captured_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page"), F.coalesce(F.col("url"), F.lit("")).alias("url"), payload.alias("payload"))
    digests = staged(
        rows.select("page", "url", F.sha2("payload", 256).alias("digest"), sha1_base32(F.col("payload")).alias("sha1"), F.length("payload").alias("size")),
        "page-digests",
    )
    responses = staged(digests.groupBy("digest").agg(F.max("page").alias("response")), "responses")
    first = F.col("page") == F.col("response")
    header = F.concat(
        F.lit("WARC/1.1" + _END),
        _line("WARC-Type", F.when(first, "response").otherwise("revisit")),
        _line("WARC-Record-ID", _record_id(F.col("page"))),
        _line("WARC-Date", captured_at),
        _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(first, F.lit("")).otherwise(
            F.concat(
                _line("WARC-Refers-To", _record_id(F.col("response"))),
                _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            )
        ),
        _line("Content-Type", "text/html; charset=utf-8"),
        _line("Content-Length", F.when(first, F.col("size")).otherwise(0).cast("string")),
        F.lit(_END),
    )
    headers = digests.join(responses, "digest").select(F.encode(F.coalesce(header, F.lit("")), "UTF-8").alias("header"), "digest")
    named = rows.select("page", F.sha2("payload", 256).alias("digest"), "payload")
    stored = named.join(responses.withColumnRenamed("response", "page"), ["page", "digest"]).dropDuplicates(["page", "digest"])
    return headers, stored.select("digest", "payload")


def store(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Write an archive; each payload digest must occur once."""
    headers.write.parquet(f"{folder}/headers")
    payloads.write.parquet(f"{folder}/payloads")


def payloads_of(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads; reading one that doesn't match its digest fails."""
    rows = spark.read.parquet(f"{folder}/payloads")
    wrong = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest"))).cast("binary")
    return rows.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong).alias("payload"))


def records_of(spark: SparkSession, folder: str) -> DataFrame:
    """The original records (header, payload), put together again; a revisit's payload is that of its response."""
    return spark.read.parquet(f"{folder}/headers").join(payloads_of(spark, folder), "digest").select("header", "payload")


def field(header: Column, name: str) -> Column:
    """One named field of a header, or null."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), rf"(?i)\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def write_files(records: DataFrame, folder: str) -> None:
    """Write records as gzip-compressed WARC files, revisits without their payload."""
    revisit = field(F.col("header"), "WARC-Type") == "revisit"
    body = F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    record = F.concat(F.col("header"), body).cast("string")
    records.select(record.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records (header, payload) of WARC files, plain or gzip-compressed; a task holds one file at a time."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                file = io.BytesIO(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data)
                while line := file.readline():
                    if line == b"\r\n":
                        continue
                    header = [line]
                    while (line := file.readline()) not in (b"\r\n", b""):
                        header.append(line)
                    size = next(int(x.split(b":")[1]) for x in header if x.lower().startswith(b"content-length:"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b"".join(header) + b"\r\n"], pa.binary()), pa.array([file.read(size)], pa.binary())], names=["header", "payload"]
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{gz,warc,txt}").load(folder)
    return files.select("content").mapInArrow(parse, "header binary, payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages and report what the archive holds for each.

    Gives page_id, payload_bytes, payload_digest, record_type, refers_to. Size
    and digest are taken from the stored payload, the rest from the stored
    header. Rows that repeat an id and its html give a record each. A row without
    an id can't be named by a record and is left out.
    """
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archive")
    store(*page_records(pages.where("page_id IS NOT NULL")), folder)
    held = payloads_of(spark, folder).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest")
    )
    page = lambda name: F.regexp_extract(field(F.col("header"), name), r"urn:page:(-?\d+)", 1).cast("long")
    headers = spark.read.parquet(f"{folder}/headers").select(
        "digest", page("WARC-Record-ID").alias("page_id"), field(F.col("header"), "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to")
    )
    return headers.join(staged(held, "held-payloads"), "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages`` and read the archive back."""
    return archive_pages(table(spark, folder, "pages"))
