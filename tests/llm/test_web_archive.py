import base64
import glob
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from parcelflow.llm.web_archive import archive_round_trip, export_warc, read_archive, write_archive

#: Pages made up for the test: copies, empty and missing payloads, line breaks that look like a record's end, a long page.
PAGES = [(5, "http://a/5", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"), (9, None, "<p>same</p>"), (4, "http://b/", None), (2, "", ""),
         (7, "http://c/\r\nWARC-Type: odd", "x\r\n\r\n\r\nWARC/1.1\r\nnot a record"), (8, "http://d/é", "é🎉" * 300_000), (-1, "http://e", "alone")]
SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages):
    first = {}
    for page, _, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    return sorted((page, len((html or "").encode()), digest(html), *(("response", None) if first[html or ""] == page else ("revisit", first[html or ""])))
                  for page, _, html in pages)


def test_round_trip(spark):
    many = [(100 + i, "u", "hot") for i in range(500)] + [(1000 + i, "u", f"page {i}") for i in range(500)]
    df = spark.createDataFrame([(*p, 1, "clash") for p in PAGES + many], SCHEMA + ", first int, header string").repartition(7)
    assert sorted(map(tuple, archive_round_trip(spark, df).collect())) == expected(PAGES + many)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    pages = [(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "b", "y"), (None, "b", "y"), (None, "b", "x")]
    got = archive_round_trip(spark, spark.createDataFrame(pages, SCHEMA)).select("page_id", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, "response", None)] * 2 + [(2, "revisit", 1)] + [(None, "response", None)] * 2
                                                      + [(None, "revisit", 1)], key=str)
    assert archive_round_trip(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_payloads_are_stored_once_and_checked(spark, scratch):
    folder = write_archive(spark, spark.createDataFrame(PAGES * 2, SCHEMA), f"{scratch}/archive")
    stored = spark.read.parquet(f"{folder}/payloads")
    assert stored.count() == len({html or "" for _, _, html in PAGES})
    assert {(r.page_id, bytes(r.payload).decode()) for r in read_archive(spark, folder).collect()} == {(p, h or "") for p, _, h in PAGES}
    spark.read.parquet(f"{folder}/records").write.parquet(f"{scratch}/damaged/records")
    stored.withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(f"{scratch}/damaged/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch}/damaged").collect()


def test_small_payloads_never_revisit(spark, scratch):
    folder = write_archive(spark, spark.createDataFrame(PAGES, SCHEMA), f"{scratch}/archive", least_bytes=12)
    assert {r.record_type for r in read_archive(spark, folder).collect()} == {"response"}


def test_exported_files_follow_the_format(spark, scratch):
    export_warc(spark, write_archive(spark, spark.createDataFrame(PAGES, SCHEMA), f"{scratch}/archive"), f"{scratch}/warc")
    data, seen = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{scratch}/warc/*.gz"))), []
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        block, end, data = data[:size], data[size:size + 4], data[size + 4:]
        assert head.startswith(b"WARC/1.1\r\n") and end == b"\r\n\r\n"
        http, payload = block.split(b"\r\n\r\n", 1)
        page = int(re.search("page:(-?[0-9]+)>", fields["WARC-Record-ID"])[1])
        html = {p: h or "" for p, _, h in PAGES}[page]
        assert fields["WARC-Payload-Digest"] == "sha1:" + digest(html)
        assert payload.decode() == ("" if fields["WARC-Type"] == "revisit" else html)
        seen.append(page)
    assert sorted(seen) == sorted(p for p, *_ in PAGES)
