"""Parse and serialise WARC (ISO 28500) records, uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Limits the work spent on false positives: bytes that only look like the start of a record.
MAX_HEADER_BYTES = 1 << 20

_VERSION_LINE_RE = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_LINE_RE = re.compile(
    rb"([!#-'*+\-.0-9A-Z^-z|~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n"
)
_PARTIAL_HEADER_RE = re.compile(
    rb"%b(?:%b)*[^\n]*" % (_VERSION_LINE_RE.pattern, _FIELD_LINE_RE.pattern)
)
_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 13
_WINDOW_BYTES = 1 << 22


class WarcRecord(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block and exclusive end offset."""

    fields: dict[str, str]
    block: bytes
    end: int


class ArchiveReader:
    """Random-access reader for an open WARC file, buffered to avoid most small reads."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file = file
        self._start, self._window = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        """Read `length` bytes at `offset`, returning fewer only at the end of the file."""
        end = min(offset + length, self.size)
        if end <= offset:
            return b""
        if offset < self._start or end > self._start + len(self._window):
            if length <= len(BLANK_LINE):
                # Tiny reads, such as checking a record terminator, do not justify a buffer refill.
                return self._file.read_at(end - offset, offset)
            read_size = min(max(length, _WINDOW_BYTES), self.size - offset)
            self._start, self._window = offset, self._file.read_at(read_size, offset)
        return self._window[offset - self._start : end - self._start]

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets of WARC or gzip magic bytes in `[start, end)`, in ascending order."""
        for window_start in range(start, end, _WINDOW_BYTES):
            length = min(_WINDOW_BYTES, end - window_start)
            data = self.read(window_start, length + len(PLAIN_MAGIC))
            positions = [
                match.start()
                for magic in (PLAIN_MAGIC, GZIP_MAGIC)
                for match in re.finditer(re.escape(magic), data)
            ]
            yield from (window_start + pos for pos in sorted(positions) if pos < length)

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Parse the record at `offset`, or return None if it is missing, truncated or malformed."""
        is_gzipped = self.read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC
        return (self._zipped_record if is_gzipped else self._plain_record)(
            offset, with_block
        )

    def _plain_record(self, offset: int, with_block: bool) -> WarcRecord | None:
        header_bytes = self.read(offset, _CHUNK_BYTES)
        if BLANK_LINE not in header_bytes and _PARTIAL_HEADER_RE.fullmatch(
            header_bytes
        ):
            header_bytes = self.read(offset, MAX_HEADER_BYTES)
        if (header := _parse_header(header_bytes)) is None:
            return None
        fields, start, end = header
        if self.read(offset + end, len(BLANK_LINE)) != BLANK_LINE:
            return None
        block = self.read(offset + start, end - start) if with_block else b""
        return WarcRecord(fields, block, offset + end + len(BLANK_LINE))

    def _zipped_record(self, offset: int, with_block: bool) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        size = 0
        while not decompressor.eof:
            if not (chunk := self.read(offset, _CHUNK_BYTES)):
                return None
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            offset = offset + len(chunk) - len(decompressor.unused_data)
            size = size + len(decompressed)
            if with_block or len(content) < MAX_HEADER_BYTES:
                content += decompressed
        if (header := _parse_header(content)) is None:
            return None
        fields, start, end = header
        if size != end + len(BLANK_LINE):
            return None
        return WarcRecord(
            fields, bytes(content[start:end]) if with_block else b"", offset
        )


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise a record, omitting None fields, as a gzip member unless `gzip_level` is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = header + BLANK_LINE + block + BLANK_LINE
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _parse_header(data: bytes | bytearray) -> tuple[dict[str, str], int, int] | None:
    """Parse the leading header of `data` into (fields, block start, block end); None if invalid."""
    if not (match := _VERSION_LINE_RE.match(data)):
        return None
    fields, pos = {}, match.end()
    while match := _FIELD_LINE_RE.match(data, pos):
        value = match[2].replace(b"\r\n", b"").strip()
        fields[match[1].decode().lower()], pos = (
            value.decode(errors="replace"),
            match.end(),
        )
    content_length = fields.get("content-length", "")
    if data[pos : pos + 2] != b"\r\n" or not re.fullmatch(
        "[0-9]{1,18}", content_length
    ):
        return None
    return fields, pos + 2, pos + 2 + int(content_length)
