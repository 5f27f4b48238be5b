"""Streaming gzip and deflate decompression in bounded chunks, with corrupt member recovery."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

PIECE_BYTES = 2**20
READ_BYTES = 2**14

GZIP_MAGIC = b"\x1f\x8b\x08"
# zlib `wbits` values for the gzip, zlib and raw deflate formats.
GZIP = 16 + zlib.MAX_WBITS
ZLIB = zlib.MAX_WBITS
BARE = -zlib.MAX_WBITS


class Gap(NamedTuple):
    """Marker for lost data. The preceding `suspect` bytes came from the corrupt member."""

    suspect: int


def read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of the stream in chunks of up to `PIECE_BYTES`."""
    return iter(partial(stream.read, PIECE_BYTES), b"")


def decompress_member(stream: BinaryIO, wbits: int) -> Iterator[bytes]:
    """Yield one member's decompressed chunks and leave the stream positioned after it.

    If the member is corrupt, all data before the error is yielded before raising.
    """
    decompressor = zlib.decompressobj(wbits)
    while not decompressor.eof:
        data, checkpoint = (
            decompressor.unconsumed_tail or stream.read(READ_BYTES),
            decompressor.copy(),
        )
        try:
            chunk = decompressor.decompress(data, PIECE_BYTES)
        except zlib.error:
            yield from filter(
                None, (checkpoint.decompress(bytes([byte])) for byte in data)
            )
            raise
        if not (data or chunk or decompressor.eof):
            raise zlib.error("the member is cut short")
        yield chunk
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_next_member(stream: BinaryIO, offset: int) -> None:
    stream.seek(offset)
    overlap = b""
    for chunk in read_chunks(stream):
        _, magic, remainder = (overlap + chunk).partition(GZIP_MAGIC)
        if magic:
            stream.seek(-len(magic + remainder), io.SEEK_CUR)
            return
        overlap = chunk[1 - len(GZIP_MAGIC) :]


def read_gzip_members(stream: io.BufferedReader) -> Iterator[bytes | Gap]:
    """Decompress all gzip members. On a corrupt member, yield a `Gap` and resume at the next."""
    while stream.peek(1):
        start, bytes_yielded = stream.tell(), 0
        try:
            for chunk in decompress_member(stream, GZIP):
                bytes_yielded += len(chunk)
                yield chunk
        except zlib.error:
            yield Gap(bytes_yielded)
            _seek_next_member(stream, start + 1)
