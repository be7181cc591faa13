"""Zstandard-compressed WARC 1.1 format: a dictionary frame followed by one frame per record."""

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for regular Zstandard frames, the dictionary frame and skippable frames.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}

_MAX_DICTIONARY_BYTES = 8 * 2**20
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = {
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
}
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HEADER_LINE = re.compile(r"([!-9;-~]+):(.*)")
_HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a record or the remainder of an archive is corrupt."""


class Record(NamedTuple):
    """A parsed record with its frame's byte offset and lowercase header names.

    For a corrupt record, `problem` holds the error message and there are no headers or payload.
    """

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None = None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC header format, `sha1:<base32>`."""
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its length and block digest. Headers set to None are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        ]
    )


def start_archive(
    samples: list[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `samples` and return its frame and a compressor that uses it."""
    dictionary_size = min(sum(map(len, samples)) // 16, 2**16)
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_size, samples, k=200, d=8, level=level
        )
    except zstandard.ZstdError:
        # Too few samples to train on. An archive this small would not benefit from a dictionary.
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary_frame = (
        _DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        level, dictionary, write_checksum=True
    )


def _read_exact(stream: BinaryIO, n_bytes: int) -> bytes:
    if len(content := stream.read(n_bytes)) < n_bytes:
        raise CorruptArchiveError("the archive ends inside a frame")
    return content


def _iter_frame_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a frame's raw chunks, using block headers to find its end without decompressing."""
    header = _FRAME_MAGIC + _read_exact(stream, 1)
    header += _read_exact(stream, zstandard.frame_header_size(header) - len(header))
    yield header
    is_last = False
    while not is_last:
        yield (block_header := _read_exact(stream, 3))
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        is_rle = header_bits >> 1 & 3 == 1
        yield _read_exact(stream, 1 if is_rle else header_bits >> 3)
    yield _read_exact(stream, 4 * zstandard.get_frame_parameters(header).has_checksum)


def _decompress_frame(
    chunks: Iterator[bytes], decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    for chunk in filter(None, chunks):
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"the frame holds more than {max_bytes} bytes")
    return bytes(content)


def _load_dictionary(stream: BinaryIO, n_bytes: int) -> zstandard.ZstdDecompressor:
    content = _read_exact(stream, min(n_bytes, _MAX_DICTIONARY_BYTES + 1))
    if content.startswith(_FRAME_MAGIC) and len(content) == n_bytes:
        reader = zstandard.ZstdDecompressor().stream_reader(content)
        content = reader.read(_MAX_DICTIONARY_BYTES + 1)
    if len(content) > _MAX_DICTIONARY_BYTES:
        raise CorruptArchiveError("the dictionary is larger than the format allows")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _check_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            b32encode(actual).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{header_name} does not match")


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate a record. Return its WARC headers and its payload without HTTP headers."""
    warc_header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_header.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the frame does not start with a WARC version")
    if not all(matches := [_HEADER_LINE.fullmatch(line) for line in lines]):
        raise CorruptArchiveError("a header line is malformed")
    headers = {match[1].lower(): match[2].strip(" \t") for match in matches}
    requires_target_uri = headers.get("warc-type") in _TYPES_WITH_TARGET
    for name in (*_REQUIRED_HEADERS, *["warc-target-uri"] * requires_target_uri):
        if name not in headers:
            raise CorruptArchiveError(f"{name} is missing")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("warc-date is no UTC time")
    block = body.removesuffix(_HEADER_TERMINATOR)
    if not body.endswith(_HEADER_TERMINATOR) or not re.fullmatch(
        f"0*{len(block)}", headers["content-length"]
    ):
        raise CorruptArchiveError("content-length does not match the frame")
    _check_digest(headers, "warc-block-digest", block)
    http_header, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    is_complete = not headers.keys() & {"warc-truncated", "warc-segment-number"}
    if (
        headers["warc-type"] != "revisit"
        and is_complete
        and b"chunked" not in http_header.lower()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream the records of an archive, keeping one in memory at a time.

    A corrupt record is yielded with `problem` set, and reading resumes at the next frame. If the
    next frame boundary cannot be found, a final error record is yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if magic in _SKIPPABLE_MAGICS:
                (n_bytes,) = struct.unpack("<I", _read_exact(stream, 4))
                if magic == _DICTIONARY_MAGIC and offset == 0:
                    decompressor = _load_dictionary(stream, n_bytes)
                else:
                    for remaining in range(n_bytes, 0, -(2**20)):
                        _read_exact(stream, min(remaining, 2**20))
            elif magic == _FRAME_MAGIC:
                chunks = _iter_frame_chunks(stream)
                try:
                    yield Record(
                        offset,
                        *parse_record(
                            _decompress_frame(chunks, decompressor, max_record_bytes)
                        ),
                    )
                except (CorruptArchiveError, zstandard.ZstdError) as error:
                    yield Record(offset, {}, None, str(error))
                    for _ in chunks:
                        pass
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
            offset = stream.tell()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield Record(offset, {}, None, str(error))
