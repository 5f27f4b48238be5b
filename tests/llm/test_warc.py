"""Tests for WARC processing. All pages and records, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.rows import collect_by_key
from tillscope.llm import warc
from tillscope.llm.derivatives import derive_records, select_plain_texts
from tillscope.llm.markup import HtmlPageParser

SAMPLE_HTML = """<!DOCTYPE html><html lang=fr><title>Caf&eacute;</title><meta name="robots" content="all">
<script>var end = "</p>";</script><style>p {}</style><!-- <p>hidden --><h1>Menu</h1>
<p>Th<b>é</b> &amp;\n <A title="a > b" HREF='/tea?a=1&amp;b=2'>more</a><br>1 < 2"""


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(name, payload, http="Content-Type: text/html", **fields):
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "https://example.org/é",
        "WARC-Payload-Digest": digest(payload),
    }
    http_header = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode()
    return warc.format_record(default_fields | fields, http_header + payload)


def records(spark, raw_records):
    return table(spark, [(raw,) for raw in raw_records], "record binary")


def test_derived_records_reference_response_and_preserve_headers_and_digest(spark):
    raw = response(
        "<urn:a>", SAMPLE_HTML.encode(), "Set-Cookie: a\r\nSet-Cookie: b,\r\n c"
    )
    rows = derive_records(
        with_conflicting_columns(records(spark, [raw, raw]))
    ).collect()
    assert rows[:2] == rows[2:]
    metadata, conversion = (warc.Message.parse(bytes(row.record)) for row in rows[:2])
    for record in (metadata, conversion):
        assert record.by_name["warc-refers-to"] == "<urn:a>"
        assert record.by_name["warc-target-uri"] == "https://example.org/é"
        assert record.by_name["warc-source-payload-digest"] == digest(
            SAMPLE_HTML.encode()
        )
        assert record.by_name["warc-block-digest"] == digest(record.body)
        assert record.by_name["content-length"] == str(len(record.body))
    assert (
        metadata.by_name["warc-concurrent-to"] == conversion.by_name["warc-record-id"]
    )
    assert conversion.body.decode() == "Café\nMenu\nThé & more\n1 < 2"

    page_metadata = json.loads(metadata.body)
    assert list(map(tuple, page_metadata["warc"])) == warc.Message.parse(raw).fields
    assert page_metadata["http"] == [["Set-Cookie", "a"], ["Set-Cookie", "b, c"]]
    assert (page_metadata["title"], page_metadata["language"]) == ("Café", "fr")
    assert (page_metadata["meta"], page_metadata["links"]) == (
        {"robots": "all"},
        ["/tea?a=1&b=2"],
    )


def test_decodes_http_encodings_and_charsets_for_any_text_length(spark):
    compressed = gzip.compress(b"<p>zipped")
    long_text = generate_text("long", 300_000)
    chunked = b"3\r\n%s\r\n%x;ext\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    raw_records = [
        response(
            "coded", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        response("server", b"<p>\xe9", "Content-Type: text/plain; charset=latin-1"),
        response("page", b"<meta charset=cp1252>\x80"),
        response("unknown", b"<meta charset=rot13>\xff"),
        response("empty", b""),
        response("long", long_text.encode()),
    ]
    assert collect_by_key(
        select_plain_texts(derive_records(records(spark, raw_records))), "text"
    ) == {
        "coded": "zipped",
        "server": "<p>é",
        "page": "€",
        "unknown": "\ufffd",
        "empty": "",
        "long": long_text,
    }


def test_corrupt_and_unsupported_records_are_reported_and_not_converted(spark):
    raw_records = [
        response("wrong_length", b"cut short")[:-2],
        response("wrong_digest", b"text", **{"WARC-Block-Digest": digest(b"other")}),
        response("not_text", b"GIF89a", "Content-Type: image/gif"),
        response("undecodable", b"not zipped", "Content-Encoding: gzip"),
        warc.format_record(
            {"WARC-Type": "response", "WARC-Record-ID": "not_http"}, b"dns"
        ),
        warc.format_record({"WARC-Type": "request"}, b"GET / HTTP/1.1"),
    ]
    rows = derive_records(
        records(spark, [*raw_records, None, b"", b"\xff\x00"])
    ).collect()
    assert [row.warc_type for row in rows] == ["metadata"] * 5 + [None] * 3
    assert all(row.problem == (row.refers_to or "not_warc") for row in rows)
    assert derive_records(records(spark, [])).collect() == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_binary_and_nested_records_round_trip_through_files(
    spark, tmp_path, compression
):
    nested = response("outer", b"\r\n\r\n" + response("inner", b"x") + b"\r\n\r\n")
    raw_records = [
        nested,
        response("bytes", bytes(range(256)) * 5000),
        response("empty", b""),
    ]
    output_dir = str(tmp_path / "a crawl")
    warc.write_records(records(spark, [*raw_records, None]), output_dir, compression)
    assert sorted(
        row.record for row in warc.read_records(spark, output_dir).collect()
    ) == sorted(raw_records)


def test_reads_all_records_from_multi_member_gzip_file(spark, tmp_path):
    raw_records = [response(str(i), b"x" * i) for i in range(50)]
    members = (gzip.compress(raw + warc.HEADER_TERMINATOR) for raw in raw_records)
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    assert [
        row.record for row in warc.read_records(spark, str(tmp_path)).collect()
    ] == raw_records


@pytest.mark.parametrize("unclosed", ["<!--", "<script>", "<a b='", "<a ", "<title "])
def test_parses_unclosed_markup_in_linear_time(unclosed):
    parser = HtmlPageParser()
    assert (
        "".join(parser.read(["text" + unclosed * 200_000])) == "text"
        and parser.unclosed
    )
