import base64
import gzip
import hashlib
import re

from careops.llm import web_archive


def test_round_trip_with_revisits(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 900)
    html = {1: "<p>é one</p>", 2: "x\r\n\r\nWARC/1.1", 3: "<p>é one</p>", 4: None, 5: "", 6: "long " * 20_000, 7: "<p>é one</p>", None: "x\r\n\r\nWARC/1.1"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a b.example/{i}", h, "z") for i, h in html.items()], "page_id long, url string, html string, offset string")
    index = web_archive.write_archives(pages, scratch_dir + "/warc")
    rows = {r.page_id: r for r in web_archive.read_records(index).collect()}
    first = {3: 1, 7: 1, 5: 4, None: 2}
    for i, text in html.items():
        data = (text or "").encode()
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", first[i]) if i in first else ("response", None))
        assert rows[i].payload == (None if i in first else data)
    chosen = web_archive.read_records(index.where("page_id in (2, 6)")).collect()
    assert {r.page_id for r in chosen} == {2, 6}
    place = index.where("page_id = 6").first()
    with open(place.file, "rb") as archive:
        archive.seek(place.offset)
        assert gzip.decompress(archive.read(place.length)).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_short_payloads_and_empty_tables(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    kinds = web_archive.read_records(web_archive.write_archives(pages, scratch_dir + "/a", revisit_bytes=3)).collect()
    assert [r.record_type for r in kinds] == ["response"] * 3
    assert web_archive.read_records(web_archive.write_archives(pages.limit(0), scratch_dir + "/b")).count() == 0


def test_archive_alone_leads_from_revisits_to_responses(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "v", "ab"), (3, "w", "c"), (None, "x", "c"), (None, "y", "d")], "page_id long, url string, html string")
    heads = {}
    for row in web_archive.write_archives(pages, scratch_dir + "/c").collect():
        with open(row.file, "rb") as archive:
            archive.seek(row.offset)
            head = gzip.decompress(archive.read(row.length)).split(b"\r\n\r\n")[0].decode()
        heads[row.url] = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert len({h["WARC-Record-ID"] for h in heads.values()}) == 5
    assert heads["v"]["WARC-Refers-To"] == heads["u"]["WARC-Record-ID"] and heads["x"]["WARC-Refers-To"] == heads["w"]["WARC-Record-ID"]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["WARC-Date"]) for h in heads.values())
