"""A content-addressed web archive: payload bytes once, record headers apart, records rebuilt by a join.

``write_archive`` turns pages into WARC records and stores two tables:

* ``payloads``: ``digest`` (SHA-256) and ``payload``, one row for each distinct payload;
* ``records``: ``header``, the exact header block of each record, and ``digest``.

``read_records`` joins them again and checks each stored payload against its
digest. The page with the largest id of those with equal payloads is written as
``response``, all others as ``revisit`` records that refer to it.

Joins of records with payloads never gather a group: a payload that a third of
all pages share is one row on one side.

Defined results for unusual rows: null html is an empty payload; a null url is
written as an empty target; of fully repeated rows one is the response (or all
are revisits), each with its own record; a page without id ranks below all
others, and revisits to it have no reference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.session import fresh_folder
from weblens.sources.tables import read_table

CRLF = "\r\n"
#: Payloads of fewer bytes are always written in full, as ``response``.
LEAST_REVISIT_BYTES = 0


def base32(hex_digits: Column, digits: int = 40) -> Column:
    """Upper-case base32 of a hexadecimal string whose length is a multiple of ten (40 bits, 8 characters)."""
    parts = [
        F.lpad(F.conv(F.substring(hex_digits, at, 10), 16, 32), 8, "0") for at in range(1, digits + 1, 10)
    ]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


#: Why a revisit has no block: its payload has the digest of the record that it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(page_id: Column, url: Column, kind: Column, refers_to: Column, sha1: Column, n_bytes: Column) -> Column:
    written = F.lit(f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.coalesce(value.cast("string"), F.lit("")), F.lit(CRLF))

    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))),
        line("WARC-Date", written),
        # A line break in a URL would start a new header line.
        line("WARC-Target-URI", F.regexp_replace(url, r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(sha1))),
        F.when(
            kind == "revisit",
            F.concat(
                line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), refers_to, F.lit(">"))),
                line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ),
        ).otherwise(F.lit("")),
        # A revisit has no block of its own.
        line("Content-Length", F.when(kind == "revisit", 0).otherwise(n_bytes)),
    )


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) under ``path``."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.sha1(payload).alias("sha1"),
        F.octet_length(payload).cast("long").alias("n_bytes"),
    )
    captured.groupBy("digest").agg(F.max("payload").alias("payload")).write.parquet(f"{path}/payloads")
    # Repeated rows are counted, then written as so many records again.
    pages_once = captured.groupBy("page_id", "url", "digest", "sha1", "n_bytes").agg(F.count("*").alias("copies"))
    latest = pages_once.groupBy("digest").agg(
        F.max_by(F.struct("page_id", "url"), F.struct("page_id", "url")).alias("latest")
    )
    records = (
        pages_once.join(latest, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .withColumn(
            "kind",
            F.when(
                (F.col("n_bytes") < least_revisit_bytes)
                | (F.struct("page_id", "url").eqNullSafe(F.col("latest")) & (F.col("copy") == 1)),
                "response",
            ).otherwise("revisit"),
        )
    )
    header = _header(
        F.col("page_id"), F.col("url"), F.col("kind"), F.col("latest.page_id"), F.col("sha1"), F.col("n_bytes")
    )
    records.select(header.alias("header"), "digest").write.parquet(f"{path}/records")


def _header_value(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?md)^{name}: (.*)\r$", 1), F.lit(""))


def _record_id(name: str) -> Column:
    return F.regexp_extract(_header_value(name), "^<urn:page:(.*)>$", 1).try_cast("long")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``header`` and ``payload`` of every record stored under ``path``.

    A stored payload that does not match its digest raises an error.
    """
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest"))
    )
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", checked.alias("payload"))
    return spark.read.parquet(f"{path}/records").join(payloads, "digest").select("header", "payload")


def record_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; a revisit has no block of its own."""
    revisit = F.startswith(header, F.lit(f"WARC/1.1{CRLF}WARC-Type: revisit{CRLF}"))
    block = F.when(revisit, F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(F.concat(header, F.lit(CRLF)), "UTF-8"), block, F.lit(b"\r\n\r\n"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, rebuild every record from the archive, and tell for each page what its record holds.

    A revisit has the size of the payload that it refers to.
    """
    path = fresh_folder(spark, "web-archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    rebuilt = read_records(spark, path).select(
        record_bytes(F.col("header"), F.col("payload")).alias("record"),
        F.octet_length("payload").cast("long").alias("n_bytes"),
    )
    head = F.substring_index(F.col("record").cast("string"), CRLF * 2, 1)
    parts = rebuilt.select("record", "n_bytes", F.concat(head, F.lit(CRLF)).alias("header"))
    length = _header_value("Content-Length").cast("int")
    start = F.octet_length("header") + 3
    block = F.substring("record", start, length)
    is_revisit = _header_value("WARC-Type") == "revisit"
    own_digest = F.concat(F.lit("sha1:"), base32(F.sha1(block)))
    stated_digest = _header_value("WARC-Payload-Digest")
    whole = (F.octet_length("record") == start - 1 + length + 4) & (is_revisit | (own_digest == stated_digest))
    digest = F.when(whole, F.substring_index(stated_digest, ":", -1)).otherwise(
        F.raise_error(F.concat_ws(" ", F.lit("damaged record"), _header_value("WARC-Record-ID")))
    )
    return parts.select(
        _record_id("WARC-Record-ID").alias("page_id"),
        F.when(is_revisit, F.col("n_bytes")).otherwise(F.octet_length(block).cast("long")).alias("payload_bytes"),
        digest.alias("payload_digest"),
        _header_value("WARC-Type").alias("record_type"),
        _record_id("WARC-Refers-To").alias("refers_to"),
        _header_value("WARC-Target-URI").alias("target_uri"),
    )
