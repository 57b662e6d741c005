"""A web archive that stores every payload once.

An archive is a folder with two tables.  ``payloads`` holds each distinct payload
under its SHA-256.  ``records`` holds the exact header of every WARC record and the
digest of its payload.  The first record of
a payload is a response; later ones revisit it and have no body of their own.  Joins
of the two give back the original records, whole or as standard WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.marking import one_of_each
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize, write_table

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_END = "\r\n\r\n"


def base32_sha1(data: str) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC headers have it."""
    digits = "".join(map(str, range(10))) + "ABCDEFGHIJKLMNOPQRSTUV"
    groups = [f"lpad(conv(substring(sha1({data}), {i}, 5), 16, 32), 4, '0')" for i in range(1, 41, 5)]
    return F.expr(f"translate(concat({', '.join(groups)}), '{digits}', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')")


def _record_name(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def _header() -> Column:
    """The WARC and HTTP header of a record; line breaks in its address are escaped."""
    revisit, http = F.col("first").isNotNull(), len(HTTP_HEAD)
    target = F.replace(F.replace("target", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name("first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(http)).otherwise(F.col("bytes") + http).cast("string")),
        F.lit(""), F.lit(HTTP_HEAD),
    ]
    return F.concat_ws("\r\n", *fields)


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  least_bytes: int = 0) -> str:
    """Store ``page_id, url, html`` as an archive in a new folder.

    Of the records that share a payload of ``least_bytes`` or more, that with the
    smallest id is the response and the others revisit it; smaller payloads always come
    as responses.  Null html is an empty payload; a null address is left out of the
    header.  Rows that repeat an id and a payload are of the same type, and so are rows
    without an id when no other row has their payload; otherwise those revisit.  A
    payload moves between machines only if several rows with the smallest id hold it, or
    if it shares a bit of a map with one that is not stored.  Long pages are handled whole.
    """
    rows = pages.select("page_id", F.col("url").alias("target"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    facts = materialize(spark, rows.select("page_id", "target", "sha256", base32_sha1("payload").alias("sha1"),
                                           F.octet_length("payload").cast("long").alias("bytes")), scratch_path(spark, "page-facts"))
    firsts = materialize(spark, facts.groupBy("sha256").agg(F.min("page_id").alias("first")), scratch_path(spark, "first-pages"))
    placed = facts.join(firsts, "sha256").withColumn("stays", F.expr("page_id <=> first")).withColumn(
        "first", F.when(~F.col("stays") & (F.col("bytes") >= least_bytes), F.col("first"))).withColumn("date", F.lit(date))
    placed = materialize(spark, placed, scratch_path(spark, "placed-pages"))
    write_table(placed.select("page_id", "sha256", _header().alias("header")), f"{folder}/records")
    counted = placed.groupBy("page_id", "sha256").agg(F.count("*").alias("copies"), F.bool_or("stays").alias("stays"))
    counted = materialize(spark, counted, scratch_path(spark, "stored-pages"))
    write_table(one_of_each(spark, rows, ["page_id", "sha256"], counted).select("sha256", "payload"), f"{folder}/payloads")
    return folder


def read_archive(spark: SparkSession, folder: str, **facts: Column) -> DataFrame:
    """Every record of an archive, its header's fields and what is asked of its payload.

    Returns ``page_id, record_type, target, payload_digest, refers_to, header`` and
    ``payload``, or instead of it the named ``facts``, expressions over ``payload`` that
    are computed where it is stored.  Reading fails if a payload no longer has the digest
    that it is stored under.
    """
    stored = spark.read.parquet(f"{folder}/payloads").withColumn("payload", F.expr(
        "if(unhex(sha2(payload, 256)) = sha256, payload, raise_error(concat('damaged payload ', hex(sha256))))"))
    stored = stored.select("sha256", *(fact.alias(name) for name, fact in (facts or {"payload": F.col("payload")}).items()))

    def field(name: str) -> Column:
        found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
        return F.when(found != "", found)

    records = spark.read.parquet(f"{folder}/records").select(
        "sha256", F.regexp_extract(field("WARC-Record-ID"), "([0-9-]*)>", 1).try_cast("long").alias("page_id"),
        field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("target"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.regexp_extract(field("WARC-Refers-To"), "([0-9-]*)>", 1).try_cast("long").alias("refers_to"), "header")
    return records.join(stored, "sha256").drop("sha256")


def export_warc(spark: SparkSession, folder: str, target: str) -> str:
    """Write an archive's records as gzipped WARC files into a new folder."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    whole = read_archive(spark, folder).select(F.concat(F.encode("header", "UTF-8"), body).cast("string").alias("value"))
    whole.write.option("lineSep", BLOCK_END).option("compression", "gzip").text(target)
    return target


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Store pages as an archive and read back what each record says and holds.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``; the length and
    the digest are those of the stored payload, also for revisits.
    """
    folder = write_archive(spark, pages, scratch_path(spark, "archive"))
    read = read_archive(spark, folder, payload_bytes=F.octet_length("payload").cast("long"), stored_digest=base32_sha1("payload"))
    return read.select("page_id", "payload_bytes", F.col("stored_digest").alias("payload_digest"), "record_type", "refers_to")
