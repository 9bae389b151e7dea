"""Parse and serialize WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import os
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

BLANK_LINE = b"\r\n\r\n"
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31

READ_BYTES = 2**14

HEADER = re.compile(
    rb"WARC/1\.\d\r\n((?:[!-9;-~]+:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)++)\r\n"
)
CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")


class Record(NamedTuple):
    """A parsed WARC record. Header names in `fields` are lowercased."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw, undecoded content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def serialize(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding line breaks in the rest."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return header + BLANK_LINE + block + BLANK_LINE


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", uri))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def open_range(uri: str, start: int, end: int) -> Iterator["Archive"]:
    """Open an archive for reading the records that begin in [start, end)."""
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(path) as file:
        yield (GzipArchive if uri.endswith(".gz") else Archive)(file, start, end)


class Archive:
    """Uncompressed archive reader that buffers one byte range and reads past it on demand."""

    magic = PLAIN_MAGIC

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self.size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(end - start + READ_BYTES, start)

    def magic_offsets(self) -> Iterator[int]:
        """Yield candidate record offsets: every match of the magic bytes in the range."""
        stop = self._end - self._start + len(self.magic) - 1
        pos = -1
        while (pos := self._held.find(self.magic, pos + 1, stop)) >= 0:
            yield self._start + pos

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at `offset`, or None if it is not well-formed."""
        size = _read_record_size(self._pieces(offset))
        if (
            size
            and self._read(offset + size - len(BLANK_LINE), len(BLANK_LINE))
            == BLANK_LINE
        ):
            return offset + size
        return None

    def record(self, offset: int) -> tuple[Record, int]:
        """Return the record at a validated offset and the offset of the next record."""
        next_offset = self.successor(offset)
        return _parse_record(self._read(offset, next_offset - offset)), next_offset

    def _pieces(self, offset: int) -> Iterator[bytes]:
        return (
            self._read(pos, READ_BYTES) for pos in range(offset, self.size, READ_BYTES)
        )

    def _read(self, offset: int, size: int) -> bytes:
        pos = offset - self._start
        size = min(size, self.size - offset)
        if size <= 0 or pos + size <= len(self._held):
            return self._held[pos : pos + max(size, 0)]
        return self._file.read_at(size, offset)


class GzipArchive(Archive):
    magic = GZIP_MAGIC

    def successor(self, offset: int) -> int | None:
        with suppress(zlib.error, ValueError):
            content, next_offset = self._member(offset)
            if _read_record_size(iter([content])) == len(content):
                return next_offset
        return None

    def record(self, offset: int) -> tuple[Record, int]:
        content, next_offset = self._member(offset)
        return _parse_record(content), next_offset

    def _member(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        parts = []
        for chunk in self._pieces(offset):
            parts.append(decompressor.decompress(chunk))
            if not PLAIN_MAGIC.startswith(parts[0][: len(PLAIN_MAGIC)]):
                break
            offset += len(chunk)
            if decompressor.eof:
                return b"".join(parts), offset - len(decompressor.unused_data)
        raise ValueError("The gzip member is cut off or holds no record")


def _read_record_size(chunks: Iterator[bytes]) -> int | None:
    """Return the declared record size or None, reading until the header is complete or invalid."""
    prefix = b""
    for chunk in chunks:
        prefix += chunk
        candidate_header = prefix.rstrip(b"\r\n") + b":" + BLANK_LINE
        if BLANK_LINE in prefix or not HEADER.match(candidate_header):
            break
    header = HEADER.match(prefix)
    length_match = header and CONTENT_LENGTH.search(header[1])
    return (
        header.end() + int(length_match[1]) + len(BLANK_LINE) if length_match else None
    )


def _parse_record(content: bytes) -> Record:
    header = HEADER.match(content)
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    return Record(fields, content[header.end() : -len(BLANK_LINE)])
