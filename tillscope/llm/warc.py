"""Read and write WARC files (ISO 28500) as DataFrames with one binary `record` per row.

A row holds a record's header and content block, without the two trailing CRLFs it has in a file.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.llm import inflation
from tillscope.llm.batches import SLICE_SIZE, Columns, map_batches
from tillscope.llm.framing import ContentChunks, split_records

CRLF = b"\r\n"
HEADER_TERMINATOR = 2 * CRLF


@dataclass(frozen=True, slots=True)
class Message:
    """A WARC record or HTTP response: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> Message:
        """Parse a raw message.

        `fields` preserves header order, case and duplicates; `by_name` has lowercase keys.
        """
        line_ending = CRLF if raw[: raw.find(b"\n") + 1].endswith(CRLF) else b"\n"
        header, _, body = raw.partition(2 * line_ending)
        header_text = header.decode(errors="replace").replace("\r\n", "\n")
        first_line, *lines = (
            header_text.replace("\n ", " ").replace("\n\t", " ").split("\n")
        )
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(
            first_line, fields, {name.lower(): value for name, value in fields}, body
        )

    def payload(self) -> Iterator[bytes]:
        """Stream the HTTP body, decoding chunked, gzip and deflate encodings with no size limit.

        Raises `ValueError`, `OverflowError` or `zlib.error` on corrupt data or an unknown encoding.
        """
        body = self.body
        encoding = self.by_name.get("content-encoding", "identity").lower()
        if body and "chunked" in self.by_name.get("transfer-encoding", "").lower():
            body = b"".join(_read_http_chunks(io.BytesIO(body)))
        stream = io.BytesIO(body)
        if encoding in ("", "identity") or not body:
            yield from inflation.read_chunks(stream)
        elif encoding == "deflate" and not body.startswith(inflation.GZIP_MAGIC):
            is_zlib = body[0] % 16 == 8 and int.from_bytes(body[:2]) % 31 == 0
            yield from inflation.decompress_member(
                stream, inflation.ZLIB if is_zlib else inflation.BARE
            )
        while body.startswith(inflation.GZIP_MAGIC, stream.tell()):
            yield from inflation.decompress_member(stream, inflation.GZIP)
        if stream.read().strip(b"\0\r\n"):
            raise ValueError(f"the body is not in the coding {encoding}")


def _read_http_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while chunk_size := int(stream.readline().partition(b";")[0], 16):
        yield stream.read(chunk_size)
        stream.readline()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting empty `fields` and adding `Content-Length`."""
    headers = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _read_file_content(name: str) -> ContentChunks:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(quote(name, safe="/:@"))
    is_gzip = name.endswith(".gz")
    file = (
        filesystem.open_input_file(path)
        if is_gzip
        else filesystem.open_input_stream(path)
    )
    with io.BufferedReader(file, SLICE_SIZE) as stream:
        yield from (
            inflation.read_gzip_members(stream)
            if is_gzip
            else inflation.read_chunks(stream)
        )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["path"].to_pylist()):
        for record, damage in split_records(partial(_read_file_content, name)):
            rows.append((name, record, damage))
            buffered_bytes += len(name) + len(record or b"")
            if buffered_bytes >= SLICE_SIZE:
                yield list(zip(*rows, strict=True))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under `path` as `file, record, damage` rows, decompressing `.gz` files.

    `damage` is null for a valid record, and a corrupt record does not affect adjacent ones. Its
    values are `wrong_length` or `broken_gzip`, with any recoverable bytes; `stray_bytes`, for data
    between records; and `too_large`, with only the header of a record over the 2 GB row limit. If
    a file is a single gzip member, nothing after the corruption can be decompressed.

    Spark distributes the files across tasks, and each task streams its files twice, so there is no
    file size limit. The files must be on a file system that Arrow supports.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    return map_batches(files, _read_files, "file string, record binary, damage string")


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null `record` values to a new directory, one WARC file per partition."""
    # Spark's text writer passes bytes through unchanged, and commits a task's file only once.
    lines = records.filter(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    lines.write.text(path, compression=compression, lineSep=HEADER_TERMINATOR.decode())
