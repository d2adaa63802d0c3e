"""Content-addressed WARC archive.

An archive is two tables.  ``payloads`` stores the bytes of every distinct
payload once, under its SHA-256 digest.  ``headers`` stores the exact header
block of every record and the digest of its payload.  ``read_archive`` joins
them back into records and checks each payload against its digests.

Of the records with equal payloads of at least ``min_revisit_bytes``, the one
with the largest id is a ``response``; the others are ``revisit`` records that
refer to it.  All other records are responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import read_table, shared_path

CRLF = "\r\n"
RECORD_ID = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header_lines(*lines: tuple[str, Column]) -> Column:
    """A WARC header block; lines with a null value are left out."""
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *[
        F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in lines])


def _field(name: str) -> Column:
    found = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", fetched_at: str | None = None, min_revisit_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` under ``path``.

    Records are dated by the column ``fetched_at``, or by the time of writing where that is
    null or not given.

    A null payload is stored as an empty one and a null url is left out of the
    header; line breaks in a url are percent-encoded.  Rows that repeat the id of
    a response with the same payload are responses too, and so are rows without
    id whose payload no row with an id has.  Equal payloads are reduced to one
    per task before the shuffle, so a payload that most rows share costs no more
    than a rare one.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    date = F.coalesce(F.col(fetched_at) if fetched_at else F.lit(None).cast("timestamp"), F.current_timestamp())
    records = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).cast("string").alias("url"), date.alias("date"),
                           body.alias("payload")).withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    (records.groupBy("sha256").agg(F.max("id").alias("newest"), F.first("payload").alias("payload"))
     .withColumn("sha1", F.sha1("payload"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))

    stored = pages.sparkSession.read.parquet(f"{path}/payloads").select(
        "sha256", "newest", "sha1", F.octet_length("payload").alias("bytes"))
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("newest"))
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = _header_lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("id").cast("string"), F.uuid()), F.lit(">"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp("date", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        ("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("newest").cast("string"),
                                                    F.lit(">")))),
        ("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        ("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")))
    (records.select("id", "url", "date", "sha256").join(stored, "sha256")
     .select(header.alias("header"), "sha256")
     .write.option("compression", "zstd").parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest``, ``header`` and
    ``payload``.

    A revisit record gets the payload that it refers to.  Reading fails if a
    stored payload doesn't match its digest.
    """
    digest = F.sha2("payload", 256)
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(digest == F.lower(F.hex("sha256")), F.sha1("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.hex("sha256")))).alias("payload_digest"))
    number = f"<{RECORD_ID}(-?[0-9]+)>"         # a record without an id has letters and hyphens here
    return spark.read.parquet(f"{path}/headers").join(payloads, "sha256").select(
        F.regexp_extract(_field("WARC-Record-ID"), number, 1).try_cast("bigint").alias("page_id"),
        _field("WARC-Target-URI").alias("url"), _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), number, 1).try_cast("bigint").alias("refers_to"),
        "payload_bytes", "payload_digest", "header", "payload")


def export_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files that other tools read.

    The payloads must be UTF-8 text.
    """
    block = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("header", F.lit(CRLF), block).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    path = shared_path(spark, "warc")
    write_archive(read_table(spark, root, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
