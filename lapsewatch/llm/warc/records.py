"""Serialize and parse WARC records, filtering on headers before reading the content."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import Any, BinaryIO

# Header fields that have a dedicated column. All others go in the ``headers`` map.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

Record = dict[str, Any]

_COLUMN_BY_FIELD = {field.lower(): column for column, field in HEADER_FIELDS.items()}
_BLANK_LINE = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_MAX_HEADER_BYTES = 1 << 24
_HEADER_STEP, _STEP = 1 << 10, 1 << 16

# A gzip header with the "sl" (skip length) extra field suggested by the WARC standard. It stores
# the member's compressed and uncompressed sizes so that readers can seek past the member.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0"
_SKIP_LENGTH_TAG = b"sl\x08\0"
_GZIP_HEADER_BYTES, _GZIP_TRAILER_BYTES = 24, 8


class CorruptArchiveError(ValueError):
    """Raised when the input is not a valid, complete sequence of WARC records."""


def encode_record(record: Mapping[str, Any]) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding header control characters."""
    block = (record.get("http_head") or b"") + (record.get("payload") or b"")
    fields = {field: record.get(column) for column, field in HEADER_FIELDS.items()}
    fields["Content-Length"] = len(block)
    for column in ("record_type", "record_id", "date"):
        if record.get(column) is None:
            raise ValueError(f"Every WARC record needs a {column}.")
    extra_headers = dict(record.get("headers") or ())
    fields |= {
        name: value
        for name, value in extra_headers.items()
        if name.lower() not in _COLUMN_BY_FIELD
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (
        _CONTROL_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *escaped]).encode(), block, b""])


def gzip_member(content: bytes, level: int) -> bytes:
    compressed = zlib.compress(content, level, wbits=-zlib.MAX_WBITS)
    member_size = _GZIP_HEADER_BYTES + len(compressed) + _GZIP_TRAILER_BYTES
    header = (
        _GZIP_HEADER_PREFIX
        + _SKIP_LENGTH_TAG
        + struct.pack("<II", member_size, len(content))
    )
    return header + compressed + struct.pack("<II", zlib.crc32(content), len(content))


def read_records(
    file: BinaryIO, predicate: Callable[[Record], bool], payloads: bool = True
) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive whose headers match ``predicate``.

    Unneeded blocks are skipped with a seek where the format allows it. Otherwise they are
    decompressed and discarded in chunks.
    """
    is_gzip = file.read(2) == _GZIP_HEADER_PREFIX[:2]
    reader = _GzipReader(file) if is_gzip else _PlainReader(file)
    try:
        while header := reader.read_header():
            record = _parse_header(header)
            is_match = predicate(record)
            if is_match and payloads:
                record |= _split_block(reader.read(record["content_length"]), record)
            else:
                reader.skip(record["content_length"])
            if is_match:
                yield record
    except zlib.error as error:
        raise CorruptArchiveError(f"The compression is damaged: {error}") from error


def _parse_header(header: bytes) -> Record:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    version, *lines = unfolded.split("\n")
    if not version.startswith("WARC/"):
        raise CorruptArchiveError(f"A record starts with {version[:40]!r}.")
    record = dict.fromkeys(HEADER_FIELDS)
    extra_headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        value = value.strip(" \t\r")
        if column := _COLUMN_BY_FIELD.get(name.lower()):
            record[column] = value
        else:
            extra_headers[name] = (
                f"{extra_headers[name]}, {value}" if name in extra_headers else value
            )
    if not (record["content_length"] or "").isdecimal():
        raise CorruptArchiveError(
            f"Record {record['record_id']} has no valid Content-Length."
        )
    return record | {
        "content_length": int(record["content_length"]),
        "headers": extra_headers,
    }


def _split_block(block: bytes, record: Record) -> Record:
    if not (record["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    separator = _HEADER_END_PATTERN.search(block)
    header_end = separator.end() if separator else len(block)
    return {"http_head": block[:header_end], "payload": block[header_end:]}


class _PlainReader:
    """Sequential reader for an uncompressed archive."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._ahead = b""
        file.seek(0)

    def read_header(self) -> bytes:
        """Read up to the next blank line. Return empty bytes at the end of the archive."""
        buffer = self._ahead.lstrip(b"\r\n")
        while not (separator := _HEADER_END_PATTERN.search(buffer)):
            chunk = self._more(max(_HEADER_STEP, len(buffer)))
            if not chunk and not buffer:
                return b""
            if not chunk or len(buffer) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("A header does not end.")
            buffer = (buffer + chunk).lstrip(b"\r\n")
        self._ahead = buffer[separator.end() :]
        return buffer[: separator.start()]

    def read(self, size: int) -> bytes:
        buffered, self._ahead = self._ahead[:size], self._ahead[size:]
        return b"".join([buffered, *self._exactly(size - len(buffered))])

    def skip(self, size: int) -> None:
        remaining, self._ahead = size - len(self._ahead), self._ahead[size:]
        if remaining > 0:
            self._step_over(remaining)

    def _exactly(self, size: int) -> Iterator[bytes]:
        while size:
            chunk = self._more(min(size, _STEP))
            if not chunk:
                raise CorruptArchiveError("The last record is cut off.")
            size -= len(chunk)
            yield chunk

    def _more(self, max_bytes: int) -> bytes:
        return self._file.read(max_bytes)

    def _step_over(self, size: int) -> None:
        self._seek(self._file.tell() + size)

    def _seek(self, position: int) -> None:
        if position > self._size:
            raise CorruptArchiveError("The last record is cut off.")
        self._file.seek(position)


class _GzipReader(_PlainReader):
    """Sequential reader for a gzipped archive. Members need not align with record boundaries."""

    def __init__(self, file: BinaryIO) -> None:
        super().__init__(file)
        self._inflater = None
        self._member_end: int | None = None
        self._content_left = 0

    def _more(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(max_bytes, _HEADER_STEP)
            )
            chunk = self._inflater.decompress(compressed, max_bytes)
            self._content_left -= len(chunk)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not compressed and not chunk:
                raise CorruptArchiveError("The last record is cut off.")
            if chunk:
                return chunk
        return b""

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_GZIP_HEADER_BYTES)
        if not header:
            return False
        self._file.seek(start)
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        extra_field = header[len(_GZIP_HEADER_PREFIX) :]
        if (
            len(header) == _GZIP_HEADER_BYTES
            and header[3] & 4
            and extra_field.startswith(_SKIP_LENGTH_TAG)
        ):
            member_size, self._content_left = struct.unpack(
                "<II", extra_field[len(_SKIP_LENGTH_TAG) :]
            )
            self._member_end = start + member_size
        return True

    def _step_over(self, size: int) -> None:
        if self._member_end and self._content_left == size + len(_BLANK_LINE):
            self._seek(self._member_end)
            self._inflater = None
        else:
            for _ in self._exactly(size):
                pass
