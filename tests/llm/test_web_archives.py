"""Web pages through archives and back, on pages made up for the test."""

import hashlib

from mixlens.llm import warc


def test_pages_come_back_with_revisits_of_equal_payloads(spark):
    long, short = "é" + "x" * 98, "é" + "x" * 97  # 100 and 99 bytes in UTF-8
    html = {5: long, 3: long, 9: long, 4: short, 2: short, 7: None, 8: "", 6: "<p>WARC/1.1\r\n\r\n</p>" * 50, 1: "\x1f\x8b\x08" * 40}
    rows = [(page, f"http://example.org/a b/{page}" if page % 2 else None, text, "extra", 0) for page, text in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, size int")
    found = warc.read_archives(warc.write_archives(pages.repartition(3)), payloads=True).collect()
    assert sorted(r["page_id"] for r in found) == sorted(html) and {r["kind"] for r in found} == {"response", "revisit"}
    for r in found:
        payload = (html[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["kind"], r["refers_to"]) == (("revisit", 3) if r["page_id"] in (5, 9) else ("response", None))


def test_no_pages_make_no_records(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).isEmpty()
