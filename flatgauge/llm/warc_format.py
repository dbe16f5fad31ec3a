"""Encode and decode WARC 1.1 records and the IIPC Zstandard container format.

An archive may start with a skippable frame containing an optionally compressed dictionary. Each record is then
a single frame compressed with that dictionary. Other skippable frames are extensions, which readers ignore.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
FIRST_SKIPPABLE_MAGIC = 0x184D2A50
EMPTY_EXTENSION_FRAME = struct.pack("<II", FIRST_SKIPPABLE_MAGIC, 0)
REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
# Size limits that prevent a corrupt or malicious archive from exhausting the reader's memory.
MAX_DICTIONARY_BYTES = 16 << 20
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.^-`|~\w-]+):[ \t]*(.*)", re.ASCII)
_FOLD = re.compile(r"\r\n[ \t]+")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_RUN_LENGTH_BLOCK = 1


class WarcError(ValueError):
    """Error for a malformed archive or record."""


class Record(NamedTuple):
    headers: dict[str, str]  # keyed by lowercase header name
    http_headers: dict[str, str]
    payload: bytes


def format_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, validating its version, headers, length and digests."""
    head, _, body = data.partition(_BLANK_LINE)
    version, fields = _parse_header_lines(head)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("no WARC version line")
    if not all(fields):
        raise WarcError("malformed header line")
    headers = _headers_to_dict(fields)
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {missing[0]}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcError("malformed date")
    if headers["warc-type"] == "revisit" and "warc-profile" not in headers:
        raise WarcError("missing header warc-profile")
    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE) or declared_length(headers) != len(block):
        raise WarcError("the block does not have the declared length")

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _headers_to_dict(_parse_header_lines(http_head)[1])
    _check_digest(headers, "warc-block-digest", block)
    is_complete = headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if is_complete and "transfer-encoding" not in http_headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def declared_length(headers: Mapping[str, str]) -> int | None:
    length = headers.get("content-length", "")
    return (
        int(length)
        if length.isascii() and length.isdigit() and len(length) < 19
        else None
    )


def _parse_header_lines(head: bytes) -> tuple[str, list[re.Match | None]]:
    start_line, *lines = _FOLD.sub(" ", head.decode(errors="replace")).split("\r\n")
    return start_line, list(map(_FIELD.fullmatch, lines))


def _headers_to_dict(fields: list[re.Match | None]) -> dict[str, str]:
    return {field[1].lower(): field[2].rstrip(" \t") for field in fields if field}


def _check_digest(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise WarcError(f"wrong {header_name}")


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int = 32 << 10, level: int = 3
) -> bytes:
    """Compress records into an archive, training a dictionary on up to 512 of them if there are enough samples."""
    samples = [record[:4096] for record in records[:: len(records) // 512 + 1]]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, samples, k=512, d=8, f=16, level=level
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, Record | WarcError]]:
    """Yield (offset, record or error) for each record frame. Only framing errors stop the read early."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            magic_number = int.from_bytes(magic, "little")
            if magic == zstandard.FRAME_HEADER:
                yield offset, _decode_record(_read_frame(stream), decompressor)
            elif magic_number & ~0xF == FIRST_SKIPPABLE_MAGIC:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                if size > MAX_DICTIONARY_BYTES:
                    raise WarcError("oversized skippable frame")
                data = _read_exactly(stream, size)
                if magic_number == DICTIONARY_MAGIC:
                    if data.startswith(zstandard.FRAME_HEADER):
                        data = _decompress(
                            data, zstandard.ZstdDecompressor(), MAX_DICTIONARY_BYTES
                        )
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(data)
                    )
            else:
                raise WarcError("not a Zstandard frame")
            offset = stream.tell()
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(str(error))


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcError("the archive is cut off")
    return data


def _read_frame(stream: BinaryIO) -> bytes:
    """Return a complete frame whose magic number has already been consumed.

    Block headers determine the frame boundary, even if the content cannot be decompressed.
    """
    header = zstandard.FRAME_HEADER + _read_exactly(stream, 1)
    chunks = [
        header,
        _read_exactly(stream, zstandard.frame_header_size(header) - len(header)),
    ]
    is_last_block = False
    while not is_last_block:
        chunks.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(chunks[-1], "little")
        is_last_block = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        chunks.append(
            _read_exactly(stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size)
        )
    has_checksum = header[-1] & 0b100
    return b"".join([*chunks, _read_exactly(stream, 4 if has_checksum else 0)])


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise WarcError("oversized frame")
    return decompressor.decompress(frame, max_output_size=limit)


def _decode_record(
    frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> Record | WarcError:
    try:
        return parse_record(_decompress(frame, decompressor, MAX_RECORD_BYTES))
    except (WarcError, zstandard.ZstdError) as error:
        return WarcError(str(error))
