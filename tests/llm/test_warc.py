"""Pages written to an archive and read back; the pages are made up."""

import glob
import hashlib

import pytest

from patronage.llm.warc import header_fields, read_records, store_pages, write_warc_files

LONG = "<p>é</p>" * 20
PAGES = [
    (5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, None, LONG), (None, "http://a/null", LONG),
    (1, "http://a/1\r\nWARC-Type: revisit", "short"), (2, "http://a/2", "short"), (4, "http://a/4", None), (6, "http://a/6", ""),
    (7, "http://a/7", "one page " * 50_000), (8, "http://a/8", "\r\n\r\nWARC/1.1\r\n" * 20),
]


def stored(spark, folder, pages=PAGES, schema="page_id long, url string, html string"):
    store_pages(spark.createDataFrame(pages, schema).repartition(3), folder, date="2024-01-01T00:00:00Z")
    return read_records(spark, folder)


def test_round_trip(spark, scratch):
    got = {}
    for r in stored(spark, f"{scratch}/archive").select("payload", *[c.alias(n) for n, c in header_fields().items()]).collect():
        got[r.key and int(r.key)] = (bytes(r.payload).decode(), r.record_type, r.refers_to)
    for key, _, html in PAGES:
        repeats = html == LONG and key != 3
        assert got[key] == (html or "", "revisit" if repeats else "response", "3" if repeats else None)
    payloads = spark.read.parquet(f"{scratch}/archive/payloads")
    assert payloads.count() == payloads.select("digest").distinct().count() == len({html or "" for *_, html in PAGES})


def test_files_follow_the_format(spark, scratch):
    write_warc_files(stored(spark, f"{scratch}/archive"), f"{scratch}/files", "none")
    seen = 0
    for name in glob.glob(f"{scratch}/files/part-*"):
        data = open(name, "rb").read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines[1:])
            block, data = rest[: int(fields["Content-Length"])], rest[int(fields["Content-Length"]) :]
            assert lines[0] == "WARC/1.1" and data.startswith(b"\r\n\r\n")
            payload = block.partition(b"\r\n\r\n")[2]
            if fields["WARC-Type"] == "response":
                assert fields["WARC-Payload-Digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
            else:
                assert payload == b"" and fields["WARC-Refers-To"] == "<urn:page:3>"
            data, seen = data[4:], seen + 1
    assert seen == len(PAGES)


def test_damaged_payload_is_noticed(spark, scratch):
    stored(spark, f"{scratch}/archive")
    payloads = spark.read.parquet(f"{scratch}/archive/payloads").selectExpr("digest", "cast('other' AS binary) AS payload")
    payloads.write.parquet(f"{scratch}/damaged/payloads")
    spark.read.parquet(f"{scratch}/archive/headers").write.parquet(f"{scratch}/damaged/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_records(spark, f"{scratch}/damaged").collect()


def test_text_keys_and_no_pages(spark, scratch):
    schema = "page_id string, url string, html string"
    got = stored(spark, f"{scratch}/text", [("b >", "u", LONG), ("a >\n", "u", LONG)], schema)
    assert [r[0] for r in got.select(header_fields()["refers_to"]).collect() if r[0]] == ["a >\n"]
    assert stored(spark, f"{scratch}/none", []).count() == 0
