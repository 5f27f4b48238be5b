"""Derive metadata and plain-text records from WARC responses."""

from __future__ import annotations

import base64
import codecs
import hashlib
import json
import re
import uuid
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, substr

from tillscope.llm.batches import SLICE_SIZE, Columns, map_batches, slice_batches
from tillscope.llm.markup import HtmlPageParser
from tillscope.llm.warc import Message, format_record

DERIVED_SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string, date string,
    source_payload_digest string, block_digest string, content_length long, segment int,
    problem string, record binary"""

HTML_TYPES = ("text/html", "application/xhtml+xml")
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BYTE_ORDER_MARKS = {
    b"\xef\xbb": "utf-8-sig",
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
}
SEGMENT_BYTES = 2**25

_CHARSET = rb"""charset\s*+=\s*+["']?([\w-]+)(?=[^\w-])"""
_HEADER_CHARSET = re.compile(_CHARSET, re.IGNORECASE)
_PAGE_CHARSET = re.compile(rb"<meta\s[^<>]*?" + _CHARSET, re.IGNORECASE)


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _derived_id(source_id: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"


def _is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return whether a hex or base32 digest uses a supported algorithm and mismatches `content`."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    if value == actual.hex():
        return False
    return value.rstrip("=") != base64.b32encode(actual).decode().lower().rstrip("=")


def _get_skip_reason(source: Message, http: Message, content_type: str) -> str | None:
    """Return the reason a response cannot be converted, or None if it can."""
    headers = source.by_name
    if headers.get("content-length", "").lstrip("0") != str(len(source.body)).lstrip(
        "0"
    ):
        return "wrong_length"
    digest_inputs = {"warc-block-digest": source.body, "warc-payload-digest": http.body}
    if any(
        _is_digest_mismatch(headers.get(name), content)
        for name, content in digest_inputs.items()
    ):
        return "wrong_digest"
    if not http.first_line.startswith("HTTP/"):
        return "not_http"
    if not content_type.startswith((*HTML_TYPES, "text/plain")):
        return "not_text"
    try:
        deque(http.payload(), maxlen=0)
    except (ValueError, OverflowError, zlib.error):
        return "undecodable"
    return None


def _detect_charset(http: Message, content_type: str) -> str:
    """Detect the charset from the byte order mark, Content-Type header or any HTML meta tag."""
    match = _HEADER_CHARSET.search(f"{content_type};".encode())
    open_tag = b""
    for index, chunk in enumerate(http.payload()):
        if not index and chunk[:2] in BYTE_ORDER_MARKS:
            return BYTE_ORDER_MARKS[chunk[:2]]
        if match or not content_type.startswith(HTML_TYPES):
            break
        match = _PAGE_CHARSET.search(open_tag + chunk)
        _, bracket, rest = (open_tag + chunk).rpartition(b"<")
        open_tag = bracket + rest if bracket and b">" not in rest else b""
    return match[1].decode() if match else "utf-8"


def _decode_payload(http: Message, content_type: str) -> tuple[Iterator[str], bool]:
    """Return the decoded payload (UTF-8 by default) and whether bytes were replaced with U+FFFD."""
    for charset in (_detect_charset(http, content_type), "utf-8"):
        for errors in ("strict", "replace"):
            with suppress(LookupError, ValueError):
                b" ".decode(charset, "replace")
                deque(codecs.iterdecode(http.payload(), charset, errors), maxlen=0)
                return (
                    codecs.iterdecode(http.payload(), charset, errors),
                    errors == "replace",
                )
    raise AssertionError("UTF-8 with replacement decodes anything")


class _ResponseConverter:
    """Convert one WARC response into rows of derived records."""

    def __init__(self, raw: bytes, source: Message, read_error: str | None) -> None:
        self._source = source
        self._http = Message.parse(source.body)
        self._origin = source.by_name.get("warc-record-id") or f"<urn:{_digest(raw)}>"
        self._digest = source.by_name.get("warc-payload-digest") or _digest(
            self._http.body
        )
        self._content_type = self._http.by_name.get(
            "content-type", HTML_TYPES[0]
        ).lower()
        self._problem = read_error or _get_skip_reason(
            source, self._http, self._content_type
        )

    def _row(
        self,
        warc_type: str,
        block: bytes,
        extra_headers: dict[str, object],
        segment: int | None,
    ) -> tuple:
        source_headers = self._source.by_name
        digest = _digest(block)
        uri = source_headers.get("warc-target-uri")
        date = source_headers.get("warc-date")
        record_id = _derived_id(
            self._origin,
            f"{warc_type}-{segment}" if warc_type == "continuation" else warc_type,
        )
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Refers-To": self._origin,
            **extra_headers,
            "WARC-Source-Payload-Digest": self._digest,
            "WARC-Block-Digest": digest,
            "Content-Type": CONTENT_TYPES.get(warc_type),
        }
        provenance = record_id, self._origin, uri, date, self._digest
        record = format_record(headers, block)
        return (
            warc_type,
            *provenance,
            digest,
            len(block),
            segment,
            self._problem,
            record,
        )

    def _metadata(self, page: HtmlPageParser | None) -> tuple:
        http = self._http
        metadata = {
            "warc": self._source.fields,
            "status": http.first_line,
            "http": http.fields,
        }
        metadata |= {"payload_digest": self._digest, "payload_length": len(http.body)}
        if page:
            metadata |= {
                name: getattr(page, name)
                for name in ("title", "language", "meta", "links")
            }
        block = json.dumps(metadata | {"problem": self._problem}).encode()
        extra_headers = {
            "WARC-Concurrent-To": page and _derived_id(self._origin, "conversion")
        }
        return self._row("metadata", block, extra_headers, None)

    def _text(
        self, block: bytes, segment: int, total_length: int | None = None
    ) -> tuple:
        if segment == 1:
            return self._row(
                "conversion",
                block,
                {"WARC-Segment-Number": int(total_length is None)},
                1,
            )
        segment_headers = {
            "WARC-Segment-Origin-ID": _derived_id(self._origin, "conversion"),
            "WARC-Segment-Number": segment,
            "WARC-Segment-Total-Length": total_length,
        }
        return self._row("continuation", block, segment_headers, segment)

    def rows(self, segment_bytes: int) -> Iterator[tuple]:
        if self._problem:
            yield self._metadata(None)
            return
        (decoded, has_replacements), page = (
            _decode_payload(self._http, self._content_type),
            HtmlPageParser(),
        )
        self._problem = "bad_characters" if has_replacements else None
        text_chunks = (
            page.read(decoded) if self._content_type.startswith(HTML_TYPES) else decoded
        )
        block, segment, emitted_bytes = bytearray(), 1, 0
        for text in filter(None, text_chunks):
            if len(block) >= segment_bytes:
                yield self._text(block, segment)
                block, segment, emitted_bytes = (
                    bytearray(),
                    segment + 1,
                    emitted_bytes + len(block),
                )
            block += text.encode(errors="replace")
        self._problem = self._problem or ("unclosed_markup" if page.unclosed else None)
        yield self._metadata(page)
        yield self._text(block, segment, emitted_bytes + len(block))


def _derive_rows(
    raw: bytes | None, read_error: str | None, segment_bytes: int
) -> Iterator[tuple]:
    source = Message.parse(raw or b"")
    warc_type = source.first_line.startswith("WARC/") and source.by_name.get(
        "warc-type"
    )
    if warc_type and warc_type.lower() == "response":
        yield from _ResponseConverter(raw, source, read_error).rows(segment_bytes)
    elif read_error or not warc_type:
        yield *[None] * 9, read_error or "not_warc", None


def _derive_batches(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[Columns]:
    rows, buffered_size = [], 0
    for batch in slice_batches(batches, "record"):
        for raw, read_error in zip(*batch.to_pydict().values(), strict=True):
            for row in _derive_rows(raw, read_error, segment_bytes):
                rows.append(row)
                buffered_size += len(row) + len(row[-1] or b"")
                if buffered_size >= SLICE_SIZE:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_size = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def derive_records(records: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Derive a `metadata` and a `conversion` record from each WARC response in the `record` column.

    Both reference the response by id, or by digest if it has no id, and carry its URI, date and
    payload digest. The metadata record is JSON with all WARC and HTTP headers in order, plus the
    page's title, language, meta tags and links; its `WARC-Concurrent-To` points to the conversion.
    The conversion holds the untruncated plain text, spilling into `continuation` records beyond
    `segment_bytes`. Ids are derived deterministically from the response's id, so task retries and
    duplicate rows produce identical bytes.

    Corrupt or non-text responses produce only metadata, with the reason in `problem`. Responses
    with `bad_characters` or `unclosed_markup` get a best-effort conversion and are flagged. A null
    or unparseable record produces one row with a null `record` and a `problem` of `not_warc`, or
    the `damage` reported by `read_records`. Other record types and empty input produce no rows.
    Other columns are ignored, and no shuffle is required.
    """
    read_error = col("damage") if ("damage", "string") in records.dtypes else lit("")
    kernel = partial(_derive_batches, segment_bytes=segment_bytes)
    return map_batches(
        records.select("record", read_error.alias("damage")), kernel, DERIVED_SCHEMA
    )


def select_plain_texts(derived: DataFrame) -> DataFrame:
    """Select `refers_to`, `target_uri`, `date`, `segment` and `text` from `derive_records` output."""
    start = octet_length("record") - col("content_length") + 1
    text = substr("record", start.cast("int")).cast("string").alias("text")
    return derived.filter("segment > 0").select(
        "refers_to", "target_uri", "date", "segment", text
    )
