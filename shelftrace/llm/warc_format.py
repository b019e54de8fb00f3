"""The ``.warc.zst`` file format: a dictionary frame followed by one Zstandard frame per WARC 1.1 record."""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# The WARC Zstandard format reserves a skippable frame for the dictionary. Its header is a magic number and a size.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_MIN_SAMPLES, _MIN_DICTIONARY_BYTES = 16, 1024
_BLANK_LINE = b"\r\n\r\n"


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP response header for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP response into its header fields, keyed by lowercase name, and its payload."""
    header, _, payload = block.partition(_BLANK_LINE)
    return dict(map(_parse_header_field, header.split(b"\r\n")[1:])), payload


def train_dictionary(
    samples: list[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer."""
    size = max(_MIN_DICTIONARY_BYTES, min(max_bytes, sum(map(len, samples)) // 16))
    return zstandard.train_dictionary(
        size, samples * -(-_MIN_SAMPLES // len(samples)), k=256, d=8, split_point=1.0
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    content = dictionary.as_bytes()
    return _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(content)) + content


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise on corrupt input."""
    magic, size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(file.read(size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True), 1 << 16
    )
    while version := stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, value = _parse_header_field(line)
            fields[name] = value
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError("a record of the archive is malformed or cut off")
        yield fields, block


def _parse_header_field(line: bytes) -> tuple[str, str]:
    name, _, value = line.decode().partition(":")
    return name.lower(), value.strip(" \t")
