"""Encode WARC 1.1 records (ISO 28500) and recover valid records from possibly corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import BinaryIO

# Start markers for gzip members and records, and the terminator of a record's header and block.
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"

MAX_HEADER_BYTES = 1 << 20
READ_BYTES = 16 << 10

_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_TRUNCATED_ERROR = "the gzip member is cut off"
_CHECKSUM_ERROR = "the gzip member does not match its checksum"
_CHECKSUM_BYTES = 4

# The decompressor reads at most one symbol ahead of its output, and all symbols are shorter
# than this.
_READ_AHEAD_BYTES = 8


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


@dataclass(frozen=True)
class Segment:
    """A byte range of a file: a record with lowercase header names, or a gap with a ``problem``."""

    start: int
    end: int
    headers: dict[str, str] | None = None
    block: bytes | None = None
    problem: str | None = None


def encode_record(headers: dict[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a record as one gzip member, adding length and digest and omitting null headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    headers = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip_member(
        VERSION_LINES[-1] + lines.encode() + BLANK_LINE + block + BLANK_LINE, level
    )


def gzip_member(content: bytes, level: int = 4) -> bytes:
    compressor = zlib.compressobj(level, wbits=31)
    return compressor.compress(content) + compressor.flush()


def recover_records(file: BinaryIO, size: int) -> Iterator[Segment]:
    """Yield segments that cover the whole file, each a valid record or a gap of corrupt bytes.

    After a validation failure, scanning resumes at the next byte and looks for the next valid gzip
    member or version line, so an incorrect length cannot cause later records to be skipped.

    Records may be uncompressed or gzipped. A member's decompressed content is scanned the same
    way, and its records and gaps all share the member's byte range. In a corrupt member, the bytes
    after the last valid record form a gap. Only one member or record is held in memory at a time.
    """
    return _scan_segments(file, size, _read_segments)


def _scan_segments(file: BinaryIO, size: int, read_fn: Callable) -> Iterator[Segment]:
    """Scan a file for records and gaps.

    ``read_fn`` returns the segments at an offset, their end offset, and the error for any gap that
    starts at that end offset.
    """
    offset, gap = 0, None
    while offset < size:
        try:
            segments, end, error = read_fn(file, offset, size)
        except CorruptRecordError as exc:
            gap, offset = gap or (offset, str(exc)), _find_next_start(
                file, offset + 1, size
            )
            continue
        if gap:
            yield Segment(gap[0], offset, problem=gap[1])
        yield from segments
        offset, gap = end, (end, error) if error else None
    if gap:
        yield Segment(gap[0], size, problem=gap[1])


def _find_next_start(file: BinaryIO, at: int, size: int) -> int:
    for offset in range(at, size, READ_BYTES):
        file.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            file.read(READ_BYTES + len(VERSION_LINES[0]))
        ):
            return offset + match.start()
    return size


def _read_segments(
    file: BinaryIO, at: int, size: int
) -> tuple[list[Segment], int, str | None]:
    file.seek(at)
    is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    return _read_member(file, at) if is_gzip else _read_plain(file, at, size)


def _read_member(file: BinaryIO, at: int) -> tuple[list[Segment], int, str | None]:
    content, end, error = _inflate(file, at)
    segments = list(_scan_segments(content, content.tell(), _read_plain))
    if error == _CHECKSUM_ERROR:
        # Unless an invalid record explains the mismatch, the corruption could be in any header.
        if not any(segment.problem for segment in segments):
            raise CorruptRecordError(error)
        segments = [
            s if _is_gap_or_verified(s) else Segment(s.start, s.end, problem=error)
            for s in segments
        ]
    valid_end = max(
        (segment.end for segment in segments if not segment.problem), default=0
    )
    if not valid_end and (error or segments):
        raise CorruptRecordError(error or segments[0].problem)
    if error:
        segments = [segment for segment in segments if segment.end <= valid_end]
        end = _compressed_end(file, at, valid_end)
    return [replace(segment, start=at, end=end) for segment in segments], end, error


def _inflate(file: BinaryIO, at: int) -> tuple[io.BytesIO, int, str | None]:
    """Decompress a gzip member and return the recovered content, the stop offset and any error."""
    file.seek(at)
    decompressor = zlib.decompressobj(wbits=31)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (compressed := file.read(READ_BYTES)):
            return content, file.tell(), _TRUNCATED_ERROR
        snapshot = decompressor.copy()
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error as exc:
            # A failed call returns no output, so retry byte by byte up to the corruption.
            stop = file.tell() - len(compressed)
            with suppress(zlib.error):
                for byte in compressed:
                    stop += 1
                    content.write(snapshot.decompress(bytes([byte])))
            if "data check" not in str(exc):
                return content, stop, "the gzip member is corrupt"
            # If a member is truncated near its end, the bytes that follow are read as its checksum.
            is_truncated = (
                _find_next_start(file, stop - _CHECKSUM_BYTES - len(BLANK_LINE), stop)
                < stop
            )
            return content, stop, _TRUNCATED_ERROR if is_truncated else _CHECKSUM_ERROR
    return content, file.tell() - len(decompressor.unused_data), None


def _compressed_end(file: BinaryIO, at: int, decompressed_size: int) -> int:
    """Return a file offset just before a member's output reaches ``decompressed_size`` bytes.
    Resuming the scan there neither rereads records that the member stores uncompressed nor skips
    a member that follows a truncation.
    """
    file.seek(at)
    decompressor = zlib.decompressobj(wbits=31)
    remaining = decompressed_size - 1
    while remaining:
        remaining -= len(decompressor.decompress(file.read(READ_BYTES), remaining))
    return file.tell() - len(decompressor.unconsumed_tail) - _READ_AHEAD_BYTES


def _is_gap_or_verified(segment: Segment) -> bool:
    """Return whether the segment is a gap or a record whose block digest was verified."""
    digest_header = (segment.headers or {}).get("warc-block-digest", "")
    return (
        bool(segment.problem)
        or digest_header.lower().partition(":")[0] in _DIGEST_ALGORITHMS
    )


def _read_plain(file: BinaryIO, at: int, size: int) -> tuple[list[Segment], int, None]:
    file.seek(at)
    raw_header = file.read(READ_BYTES)
    if not raw_header.startswith(VERSION_LINES):
        raise CorruptRecordError("there is no version line")
    if BLANK_LINE not in raw_header:
        raw_header += file.read(MAX_HEADER_BYTES)
    raw_header, terminator, _ = raw_header.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = [line.partition(":") for line in lines]
    names = [name.strip().lower() for name, _, _ in fields]
    headers = {name: value.strip(" \t") for name, (_, _, value) in zip(names, fields)}
    # A truncated header merges with the next record's header, which produces duplicate fields.
    has_required_once = all(
        names.count(name) == 1 for name in ("warc-type", "content-length")
    )
    if not (terminator and has_required_once and all(colon for _, colon, _ in fields)):
        raise CorruptRecordError("the header is malformed")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("the length is not a number")

    start = at + len(raw_header) + len(BLANK_LINE)
    length = int(headers["content-length"])
    file.seek(min(start + length, size))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the record does not end where its length says")
    file.seek(start)
    block = file.read(length)
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise CorruptRecordError("the block does not match its digest")
    end = start + length + len(BLANK_LINE)
    return [Segment(at, end, headers, block)], end, None


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against a hex or Base32 digest. Unknown algorithms pass unchecked."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected.rstrip("=") in (digest.hex(), base32_digest)
