"""Web archives: what is written comes back, in the order of address and time."""

import hashlib
import random

import pytest

from wattline.llm import web_archive

LONG = "<p>é" * 400


def test_round_trip_with_repeated_payloads(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = {1: LONG, 2: LONG, 3: LONG + "x", 4: "short", 5: "short", 6: None, 7: "", 8: inner * 30, 9: LONG, None: "no id"}
    rows = [(i, f"http://a.example/{(i or 0) % 3}", t, f"2024-01-0{1 + (i or 0) % 7} 00:00:00", "x", 1) for i, t in texts.items()]
    rows += [rows[8], (10, None, "nowhere", "2024-01-01 00:00:00", "x", 1), (11, "http://[bad\r\nurl", "x", "2024-01-01 00:00:00", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, at string, content string, original int").selectExpr("*", "cast(at as timestamp) seen")
    for size in (100, 16_000_000):
        folder = str(tmp_path / str(size))
        web_archive.write_archives(pages.repartition(4), folder, time_col="seen", archive_bytes=size)
        found = web_archive.capture_histories(spark, folder, merge_rows=4).collect()
        got = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found))
        want = []
        for i, _, text, *_ in rows:
            payload, copy = (text or "").encode(), text == LONG and i != 9
            want.append((i or 0, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if copy else "response", 9 if copy else None))
        assert got == sorted(want)
        assert [(r.url_key, r.captured_at) for r in found] == sorted((r.url_key, r.captured_at) for r in found)
        r = next(x for x in found if x.page_id == 8)
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.offset)
            assert archive.read(r.length).endswith((inner * 30).encode() + b"\r\n\r\n")


def test_no_pages_give_no_captures(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_archives(pages, str(tmp_path / "none"))
    assert web_archive.capture_histories(spark, str(tmp_path / "none")).count() == 0


def test_damaged_records_are_noticed(spark, tmp_path):
    folder = tmp_path / "archive"
    web_archive.write_archives(spark.createDataFrame([(1, "http://a.example/", "text")], "page_id long, url string, html string"), str(folder))
    # Tasks without pages may leave empty files.
    part = next(x for x in folder.glob("part-*") if x.stat().st_size)
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0").write_bytes(part.read_bytes().replace(b"text\r\n\r\n", b"test\r\n\r\n"))
    with pytest.raises(Exception, match="damaged"):
        web_archive.capture_histories(spark, str(tmp_path / "damaged")).count()


def test_merged_runs_equal_a_sort():
    draw = random.Random(4)
    for count in (1, 2, 3, 7, 12):
        runs = [sorted(draw.randrange(20) for _ in range(draw.randrange(15))) for _ in range(count)]
        merged = list(web_archive.merge_runs(runs))
        assert merged == sorted(((r, i) for r, run in enumerate(runs) for i in range(len(run))), key=lambda x: (runs[x[0]][x[1]], x))


def test_addresses_of_a_site_sort_together():
    assert web_archive.url_key("HTTPS://www.Example.com:443/a?b=1#c") == "com,example,www)/a?b=1"
    assert web_archive.url_key("http://example.com:8080") == "com,example:8080)/" and web_archive.url_key(None) == ""
