"""Tests for corrupt WARC files and HTML edge cases. All inputs are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import re
import zlib
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tests.llm.test_warc import SAMPLE_HTML, digest, records, response
from tests.rows import collect_by_key
from tillscope.llm import derivatives, inflation, warc
from tillscope.llm.derivatives import derive_records, select_plain_texts
from tillscope.llm.framing import split_records
from tillscope.llm.markup import BLOCK_LEVEL_ELEMENTS, HtmlPageParser
from tillscope.sources.dataset import Dataset

VALID_RECORDS = [response(str(i), generate_text(i, 300).encode()) for i in range(5)]
GZIP_MEMBERS = [
    gzip.compress(raw + warc.HEADER_TERMINATOR, mtime=0) for raw in VALID_RECORDS
]
MARKUP_FRAGMENTS = """< > </ /> <!-- --> <p> <pre> </pre> <script> </script> <title> </title> <svg> <a href=
    ' & amp; # 65 ; word é""".split()


def split(tmp_path, content, suffix=""):
    path = tmp_path / f"crawl.warc{suffix}"
    path.write_bytes(content)
    return list(split_records(lambda: warc._read_file_content(str(path))))


def with_content_length(raw, length):
    return re.sub(rb"Content-Length: \d+", b"Content-Length: " + length, raw)


@pytest.mark.parametrize("length", [b"10", b"3000", b"9" * 15, b"9" * 5000, b"-1", b""])
def test_wrong_content_length_affects_only_one_record(tmp_path, monkeypatch, length):
    monkeypatch.setattr(inflation, "PIECE_BYTES", 7)
    raw_records = [
        *VALID_RECORDS[:2],
        with_content_length(VALID_RECORDS[2], length),
        *VALID_RECORDS[3:],
    ]
    actual = split(
        tmp_path, b"".join(raw + warc.HEADER_TERMINATOR for raw in raw_records)
    )
    assert actual.pop(2) == (raw_records[2] + warc.HEADER_TERMINATOR, "wrong_length")
    assert actual == [(raw, None) for raw in VALID_RECORDS[:2] + VALID_RECORDS[3:]]


def test_reports_stray_bytes_and_truncated_records(tmp_path):
    content = (
        b"junk\n"
        + VALID_RECORDS[0]
        + b"\r\n\r\nmore"
        + VALID_RECORDS[1][:900]
        + VALID_RECORDS[2]
    )
    assert split(tmp_path, content) == [
        (b"junk\n", "stray_bytes"),
        (VALID_RECORDS[0], None),
        (b"\r\n\r\nmore", "stray_bytes"),
        (VALID_RECORDS[1][:900], "wrong_length"),
        (VALID_RECORDS[2], None),
    ]


@pytest.mark.parametrize("hit", [0, 2, 4])
def test_reports_truncated_or_corrupt_gzip_member_and_keeps_other_records(
    tmp_path, hit
):
    member = GZIP_MEMBERS[hit]
    other_records = VALID_RECORDS[:hit] + VALID_RECORDS[hit + 1 :]
    for offset in [1, *range(10, len(member), 37), len(member) - 6]:
        for corrupted in (
            member[:offset],
            member[:offset] + b"\xff\x00\xff" + member[offset + 3 :],
        ):
            actual = split(
                tmp_path,
                b"".join([*GZIP_MEMBERS[:hit], corrupted, *GZIP_MEMBERS[hit + 1 :]]),
                ".gz",
            )
            assert [raw for raw, error in actual if not error] == other_records
            assert "broken_gzip" in {error for _, error in actual}


def test_derivation_tolerates_random_byte_mutations(tmp_path):
    rng = random.Random(0)
    gzip_record = response(
        "z", gzip.compress(SAMPLE_HTML.encode()), "Content-Encoding: gzip"
    )
    warc_bytes = gzip_record + b"\n\n" + response("p", SAMPLE_HTML.encode())
    without_digests = re.sub(rb"WARC-Payload-Digest.*\n", b"", warc_bytes)
    for _ in range(500):
        content = bytearray(without_digests)
        for offset in rng.sample(range(len(content)), 3):
            content[offset : offset + rng.choice([1, 1, 1, 9])] = rng.randbytes(1)
        for raw, error in split(tmp_path, content):
            assert list(derivatives._derive_rows(raw, error, 50)) or not error


def test_corrupt_files_yield_error_rows_and_valid_records(spark, tmp_path):
    compressed = gzip.compress(
        b"".join(raw + warc.HEADER_TERMINATOR for raw in VALID_RECORDS[:3])
    )
    (tmp_path / "cut.warc.gz").write_bytes(compressed[:-300])
    (tmp_path / "huge.warc").write_bytes(
        with_content_length(VALID_RECORDS[3], b"9" * 14)
        + b"\r\n\r\n"
        + VALID_RECORDS[4]
    )
    (tmp_path / "other.warc.gz").write_bytes(b"not zipped at all")
    rows = derive_records(warc.read_records(spark, str(tmp_path))).collect()
    assert sorted(row.refers_to for row in rows if row.warc_type == "conversion") == [
        "0",
        "1",
        "4",
    ]
    problems = {row.refers_to: row.problem for row in rows if row.problem}
    assert problems == {"2": "broken_gzip", "3": "wrong_length", None: "broken_gzip"}


def test_edge_case_pages_yield_full_text_or_report_error(spark):
    two_members = gzip.compress(b"one ") + gzip.compress(b"two")
    cases = [
        (
            b"a&#" + b"9" * 5000 + b";&#" + b"0" * 5000 + b"98;",
            "identity",
            "a\ufffdb",
            None,
        ),
        (b'<script src="a.js"/>text', "identity", "text", None),
        (b"<svg><title/></svg>text", "identity", "text", None),
        (
            b"a<pre>\nif x:\n    <b>y</b>\n\nz\n</pre>b",
            "identity",
            "a\nif x:\n    y\n\nz\nb",
            None,
        ),
        (
            b"<!--" + b" " * 2_000_000 + b"--><meta charset=koi8-r>\xc4\xc1",
            "identity",
            "да",
            None,
        ),
        (two_members, "gzip", "one two", None),
        (zlib.compress(b"wrapped"), "deflate", "wrapped", None),
        (zlib.compress(b"bare", wbits=-15), "deflate", "bare", None),
        ("wide".encode("utf-16"), "identity", "wide", None),
        (b"caf\xe9", "identity", "caf\ufffd", "bad_characters"),
        (b"seen<script>never closed", "identity", "seen", "unclosed_markup"),
    ]
    raw_records = [
        response(str(i), payload, f"Content-Encoding: {encoding}")
        for i, (payload, encoding, *_) in enumerate(cases)
    ]
    derived_df = derive_records(records(spark, raw_records))
    problems = dict(derived_df.select("refers_to", "problem").collect())
    texts = collect_by_key(select_plain_texts(derived_df), "text")
    actual = {int(key): (text, problems[key]) for key, text in texts.items()}
    assert actual == {i: case[2:] for i, case in enumerate(cases)}


def test_large_payload_is_decompressed_into_numbered_segments(spark):
    line = "é" * 5000
    raw = response(
        "big", gzip.compress(f"<p>{line}".encode() * 600), "Content-Encoding: gzip"
    )
    rows = (
        derive_records(records(spark, [raw]), segment_bytes=2**20)
        .filter("segment > 0")
        .collect()
    )
    first, *continuations = segments = [
        warc.Message.parse(bytes(row.record)) for row in rows
    ]
    text = "\n".join([line] * 600)
    assert (
        "".join(segment.body.decode() for segment in segments) == text
        and len(continuations) > 1
    )
    segment_numbers = [
        int(segment.by_name["warc-segment-number"]) for segment in segments
    ]
    assert segment_numbers == [*range(1, len(segments) + 1)]
    assert {segment.by_name["warc-segment-origin-id"] for segment in continuations} == {
        rows[0].record_id
    }
    assert first.by_name["warc-type"] == "conversion"
    assert {segment.by_name["warc-type"] for segment in continuations} == {
        "continuation"
    }
    assert continuations[-1].by_name["warc-segment-total-length"] == str(
        len(text.encode())
    )


@settings(max_examples=1000)
@given(
    st.lists(st.sampled_from([*MARKUP_FRAGMENTS, " ", "\n", "\r\n"])).map("".join),
    st.integers(1, 9),
)
def test_html_parsing_is_independent_of_chunk_size(html, chunk_size):
    unchunked = HtmlPageParser()
    chunked = HtmlPageParser()
    chunks = (html[i : i + chunk_size] for i in range(0, len(html), chunk_size))
    assert "".join(chunked.read(chunks)) == "".join(unchunked.read([html]))
    assert (chunked.title, chunked.links, chunked.unclosed) == (
        unchunked.title,
        unchunked.links,
        unchunked.unclosed,
    )


class ReferenceHtmlParser(HTMLParser):
    """Extract a page's text and links using the standard library HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.lines, self.links = [""], []
        self.feed(html)
        self.close()
        self.text = "\n".join(
            " ".join(line.split()) for line in self.lines if line.split()
        )

    def handle_starttag(self, tag, attributes):
        self.handle_endtag(tag)
        self.links += [
            value for name, value in attributes if (tag, name) == ("a", "href")
        ]

    def handle_endtag(self, tag):
        self.lines += [""] * (tag in BLOCK_LEVEL_ELEMENTS)

    def handle_data(self, data):
        self.lines[-1] += data * (self.cdata_elem not in ("script", "style"))


def reference_split_records(content):
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        yield fields, rest[:size]
        content = rest[size + 4 :]


def test_written_derived_records_match_reference_parsers(spark, small_dir, tmp_path):
    pages = collect_by_key(Dataset(spark, small_dir).read("pages").dropna(), "html") | {
        "odd": SAMPLE_HTML
    }
    crawl_df = records(
        spark, [response(f"<{key}>", html.encode()) for key, html in pages.items()]
    )
    warc.write_records(derive_records(crawl_df), str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part*.gz")
    )
    actual = {}
    for fields, block in reference_split_records(content):
        assert fields["WARC-Block-Digest"] == digest(block)
        actual[fields["WARC-Refers-To"], fields["WARC-Type"]] = block.decode()
    assert len(actual) == 2 * len(pages)
    for key, expected in zip(pages, map(ReferenceHtmlParser, pages.values())):
        assert actual[f"<{key}>", "conversion"] == expected.text
        assert json.loads(actual[f"<{key}>", "metadata"])["links"] == expected.links
