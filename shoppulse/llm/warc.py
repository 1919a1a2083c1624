"""Derived WARC records: metadata and plain text of web responses.

Every response gives one ``metadata`` record (its HTTP headers, title and links as
JSON) and one ``conversion`` record (its visible text).  Both name the response in
``WARC-Refers-To`` and carry its URI, date and payload digest along.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = ("p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|pre|blockquote|"
          "title|main|aside|form|hr|dd|dt")
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?(?:{_BLOCK})\b)[^>]*(?:>|\Z)|</?[a-z!?][^>]*(?:>|\Z)",
                     re.DOTALL | re.IGNORECASE)
_TITLE = re.compile(r"<title\b[^>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(r"<a\s[^>]*?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
RECORD = ("warc_type string, record_id string, refers_to string, target_uri string, "
          "warc_date string, content_type string, source_digest string, block_digest string, "
          "content_length long, block string")


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: object) -> str:
    """A record id that the same parts always give, so repeated runs agree."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def plain_text(page: str) -> str:
    """The visible text of a page: one line per block, entities decoded, blanks joined."""
    text = _MARKUP.sub(lambda tag: "\n" if tag[2] else " " if tag[0][1:2] == "!" or tag[1] else "",
                       page)
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_responses(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Stored pages as response rows: id, ``target_uri, warc_date, http_headers, payload``.

    Pages carry no HTTP headers of their own, so those of a plain HTML answer are given.
    """
    headers = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                             "Content-Length: "),
                       F.octet_length(F.coalesce(F.col(html_col), F.lit(""))).cast("string"))
    return pages.select(F.col(id_col), F.col(url_col).alias("target_uri"),
                        F.lit(date).alias("warc_date"), headers.alias("http_headers"),
                        F.col(html_col).alias("payload"))


def derive(responses: DataFrame, id_col: str) -> DataFrame:
    """The metadata and conversion record of each response, in two rows.

    ``responses`` has ``id_col, target_uri, warc_date, http_headers, payload``; other
    columns are ignored.  A ``record_id`` column names the responses in their archive;
    without one, ids are made from URI, date and ``id_col``.  A null payload gives records of
    an empty page; a null URI stays null and is left out of the written record.
    """
    kind = responses.schema[id_col].dataType.simpleString()
    own = "record_id" in responses.columns

    def records(row: tuple) -> Iterator[tuple]:
        key, uri, date, headers, payload, given = row
        page = payload or ""
        source = given or record_id("response", uri, date, key)
        source_digest = digest(page.encode("utf-8", "surrogatepass"))
        fields = dict(line.split(": ", 1) for line in (headers or "").split("\r\n")
                      if ": " in line)
        title = _TITLE.search(page)
        facts = {"http-headers": fields, "status": (headers or "").split("\r\n")[0],
                 "title": html.unescape(title[1]).strip() if title else None,
                 "links": [html.unescape(a or b or c) for a, b, c in _LINK.findall(page)]}
        for name, mime, block in (
                ("metadata", "application/json", json.dumps(facts, ensure_ascii=False)),
                ("conversion", "text/plain", plain_text(page))):
            data = block.encode("utf-8", "surrogatepass")
            yield (key, name, record_id(name, source), source, uri, date, mime, source_digest,
                   digest(data), len(data), block)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([record for row in zip(*(batch[c] for c in batch.columns))
                                for record in records(row)], columns=names, dtype=object)

    names = ["key", *(field.split()[0] for field in RECORD.split(", "))]
    return (responses.select(F.col(id_col).alias("key"), "target_uri", "warc_date", "http_headers",
                             "payload", (F.col("record_id") if own else F.lit(None).cast("string"))
                             .alias("given"))
            .mapInPandas(run, f"key {kind}, {RECORD}").withColumnRenamed("key", id_col))


def write_archive(records: DataFrame, folder: str) -> None:
    """Write derived records as uncompressed WARC 1.0 files, one per task."""
    def header(name: str, column: str):
        return F.concat(F.lit(f"{name}: "), F.col(column).cast("string"))

    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), header("WARC-Type", "warc_type"),
                       header("WARC-Record-ID", "record_id"), header("WARC-Refers-To", "refers_to"),
                       header("WARC-Target-URI", "target_uri"), header("WARC-Date", "warc_date"),
                       header("WARC-Source-Payload-Digest", "source_digest"),
                       header("WARC-Block-Digest", "block_digest"),
                       header("Content-Type", "content_type"),
                       header("Content-Length", "content_length"))
    (records.select(F.concat(head, F.lit("\r\n\r\n"), "block"))
     .write.option("lineSep", "\r\n\r\n").text(folder))
