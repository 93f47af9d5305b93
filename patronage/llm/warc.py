"""A content-addressed web archive.

Every page becomes a WARC record. The archive is two tables: ``payloads`` holds the
bytes of each different page once, under their SHA-256 digest, and ``headers``
holds the exact header of each record with the digest of its payload. A join on the digest
gives the original records back. A page that repeats another one is a
``revisit`` record, whose header refers to the ``response`` record with the same payload.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.steps import joined

END = "\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of a header that count as one short row when headers are broadcast.
_ROW_BYTES = 50


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _header(date: str) -> Column:
    """Header of a record, that of its HTTP response included, from ``id``, ``url``, ``digest``, ``size`` and ``first``."""
    revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), _field("Content-Length", F.col("size").cast("string")), F.lit(END)
    )
    length = F.length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("size"))
    # A line break in an address would start a header line of its own.
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.lower(F.hex("digest")))),
        _field("WARC-Profile", F.when(revisit, _IDENTICAL)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first")))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", length.cast("string")),
        F.lit(END),
        http,
    )


def store_pages(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 100, date: str | None = None
) -> None:
    """Write one record per row of ``pages`` to a new archive in ``folder``.

    Of records with equal payloads of at least ``revisit_bytes``, the one with the smallest
    ``key`` is the response and the others revisit it; all smaller ones are responses. Rows that share the
    smallest key are all responses; a null key is never the smallest, unless there are only null keys. A null
    ``html`` is an empty payload, a null ``url`` leaves its header line out, and other columns
    are left out. ``date`` is the time of capture, now if not given.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    hashed = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload")
    ).withColumns({"digest": F.unhex(F.sha2("payload", 256)), "size": F.octet_length("payload").cast("long")})
    check = F.xxhash64("payload")
    stored = hashed.groupBy("digest").agg(
        F.any_value("payload").alias("payload"),
        F.min("id").alias("first"),
        F.count("*").alias("records"),
        (F.min(check) == F.max(check)).alias("equal"),
    )
    sound = F.when(F.col("equal"), F.col("payload")).otherwise(F.raise_error(F.lit("different payloads share a digest")))
    stored.select("digest", sound.alias("payload"), "first", "records").write.option("compression", "zstd").parquet(f"{folder}/payloads")

    repeated = pages.sparkSession.read.parquet(f"{folder}/payloads").where("records > 1 AND first IS NOT NULL").select("digest", "first")
    records = joined(hashed.select("id", "url", "digest", "size"), repeated, "digest", "left")
    revisits = (F.col("size") >= revisit_bytes) & ~F.col("id").eqNullSafe(F.col("first"))
    headers = records.withColumn("first", F.when(revisits, F.col("first")))
    headers.select(
        _header(date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("header"), "digest"
    ).write.parquet(f"{folder}/headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``header`` and ``payload``, which a revisit has from the record it refers to.

    The digest of each stored payload is worked out again; a damaged one fails the job.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    sound = F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest")))
    )
    whole = payloads.select("digest", sound.alias("payload"))
    return joined(whole, headers, "digest", entries=F.octet_length("header") / _ROW_BYTES).select("header", "payload")


def header_fields(header: str = "header") -> dict[str, Column]:
    """``record_type``, ``key`` and ``refers_to`` (null but for revisits), as a record's header states them."""

    def page(name: str) -> Column:
        found = F.regexp_extract(header, rf"(?dm)^{name}: <urn:page:([^>]*)>\r\n", 1)
        return F.when(found != "", F.url_decode(found))

    return {
        "record_type": F.regexp_extract(header, r"(?dm)^WARC-Type: (\w+)\r\n", 1),
        "key": page("WARC-Record-ID"),
        "refers_to": page("WARC-Refers-To"),
    }


def write_warc_files(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write ``records``, as ``read_records`` returns them, as WARC 1.1 files that other tools read."""
    revisit = F.col("header").startswith(f"WARC/1.1{END}WARC-Type: revisit{END}")
    block = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    text = records.select(F.concat("header", block).alias("value"))
    text.write.option("lineSep", END + END).option("compression", compression).text(folder)
