"""Serialization of WARC 1.1 records and Zstandard archives with an embedded dictionary."""

import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Magic number and header of the skippable frame that Zstandard WARC reserves for the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record fails length or digest validation."""


class Record(NamedTuple):
    """A response record, or a revisit record that ``refers_to`` the response with its payload."""

    page_id: int
    record_id: str
    url: str
    payload_digest: str
    payload_bytes: int
    payload: bytes | None
    refers_to: str | None
    refers_to_url: str | None


def encode_record(record: Record, warc_date: str) -> bytes:
    """Serialize a record with its HTTP response, percent-encoding invalid URI characters."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers = {
        "WARC-Type": "revisit" if record.refers_to else "response",
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(record.url, _URI_PUNCTUATION),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
    }
    if record.refers_to:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = f"<{record.refers_to}>"
        warc_headers["WARC-Refers-To-Target-URI"] = quote(
            record.refers_to_url, _URI_PUNCTUATION
        )
        warc_headers["WARC-Refers-To-Date"] = warc_date
    warc_headers["Content-Type"] = "application/http; msgtype=response"
    warc_headers["Content-Length"] = len(block)
    return _encode_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def decode_record(data: bytes) -> Record:
    """Parse the output of ``encode_record``, validating its length and payload digest."""
    warc_headers, body = _parse_headers(data)
    if body[int(warc_headers["Content-Length"]) :] != _BLANK_LINE:
        raise CorruptArchiveError(
            f"{warc_headers['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, payload = _parse_headers(body.removesuffix(_BLANK_LINE))
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if (
        is_response
        and hashlib.sha1(payload, usedforsecurity=False).hexdigest() != digest
    ):
        raise CorruptArchiveError(
            f"{warc_headers['WARC-Record-ID']} does not have its stated digest"
        )
    return Record(
        page_id=int(warc_headers["WARC-Page-ID"]),
        record_id=warc_headers["WARC-Record-ID"].strip("<>"),
        url=warc_headers["WARC-Target-URI"],
        payload_digest=digest,
        payload_bytes=int(http_headers["Content-Length"]),
        payload=payload if is_response else None,
        refers_to=None if is_response else warc_headers["WARC-Refers-To"].strip("<>"),
        refers_to_url=warc_headers.get("WARC-Refers-To-Target-URI"),
    )


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


def read_frames(archive: BinaryIO) -> Iterator[bytes]:
    """Yield each decompressed frame after the dictionary, keeping one in memory at a time."""
    magic, size = _FRAME_HEADER.unpack(
        archive.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    if magic != DICTIONARY_MAGIC:
        raise CorruptArchiveError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(archive.read(size)))
    decompressor = zstandard.ZstdDecompressor(dictionary)
    buffer = b""
    while buffer := buffer or archive.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := archive.read(_READ_BYTES)):
                raise CorruptArchiveError("the archive ends within a record")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )
