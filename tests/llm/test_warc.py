"""Derived records keep their links, digests and text."""

import base64
import hashlib
import json

from shoppulse.llm.warc import derive, page_responses, plain_text, write_archive

PAGE = ("<html><head><title>A &amp; B</title><style>p{}</style><script>var t='<p>';</script></head>"
        "<body><!-- no --><p>Caf&eacute; <b>au</b> lait<br>1 < 2</p><a class=x href='/next'>go</a>")


def test_plain_text():
    assert plain_text(PAGE) == "A & B\nCafé au lait\n1 < 2\ngo"
    assert plain_text("<script>never closed <p>") == plain_text("") == ""
    assert plain_text("<!--" * 20000) == ""


def test_records_refer_to_their_response(spark, tmp_path):
    table = spark.createDataFrame([(1, "http://a/", PAGE, "x"), (2, None, None, "x")],
                                  "page_id long, url string, html string, block string")
    records = derive(page_responses(table, "2025-01-01T00:00:00Z"), "page_id")
    rows = {(row.page_id, row.warc_type): row for row in records.collect()}
    assert len(rows) == 4 and len({row.record_id for row in rows.values()}) == 4
    meta, text = rows[1, "metadata"], rows[1, "conversion"]
    assert meta.refers_to == text.refers_to != rows[2, "metadata"].refers_to
    payload = base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    assert meta.source_digest == text.source_digest == "sha1:" + payload
    facts = json.loads(meta.block)
    assert facts["links"] == ["/next"] and facts["title"] == "A & B"
    assert facts["http-headers"]["Content-Length"] == str(len(PAGE.encode()))
    assert text.block == plain_text(PAGE) and text.content_length == len(text.block.encode())
    assert rows[2, "conversion"].block == ""

    write_archive(records.coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*")
    data, found = file.read_bytes(), []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        assert head.startswith(b"WARC/1.0\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        found.append((fields["WARC-Record-ID"], rest[:length].decode()))
        data = rest[length + 4:]
    assert sorted(found) == sorted((row.record_id, row.block) for row in rows.values())


def test_given_record_ids_are_kept(spark):
    rows = spark.createDataFrame([(1, "u", "d", "HTTP/1.1 404 Gone", "p", "<urn:x>")],
                                 "id int, target_uri string, warc_date string, "
                                 "http_headers string, payload string, record_id string")
    assert {row.refers_to for row in derive(rows, "id").collect()} == {"<urn:x>"}
    assert derive(rows.where("false"), "id").count() == 0
