"""Web archive formats: parse ARC versions 1 and 2, and parse and serialize WARC 1.1."""

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

# Header line patterns by ARC version. Legacy crawlers left unescaped spaces in URLs and content
# types, so the patterns anchor on the surrounding fields.
ARC_COMMON_PATTERN = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.+?)"
)
ARC_HEADER_PATTERNS = {
    1: re.compile(rf"{ARC_COMMON_PATTERN} (?P<length>\d{{1,10}})"),
    2: re.compile(
        rf"{ARC_COMMON_PATTERN} (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-)"
        r" (?P<file_name>\S+) (?P<length>\d{1,10})"
    ),
}
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
GZIP_MAGIC = b"\x1f\x8b"
READ_CHUNK_BYTES = 1 << 24
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated and parsing cannot continue."""


@dataclass(frozen=True)
class RevisitTarget:
    """A reference to the original record that holds a revisit record's payload."""

    record_id: str
    url: str
    date: str


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record; ``offset`` is its byte offset in the uncompressed file."""

    archive: str
    offset: int
    version: int
    url: str
    ip: str
    date: str
    content_type: str
    http_headers: bytes
    payload: bytes

    @property
    def record_type(self) -> str:
        """The WARC record type, unless the record is written as a revisit."""
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return (
            "response"
            if self.http_headers or self.url.startswith("dns:")
            else "resource"
        )

    @property
    def record_id(self) -> str:
        """A deterministic record id, stable across conversions of the same archive."""
        name = f"{self.archive} {self.offset} {self.date} {self.url}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    def as_warc(self, original: RevisitTarget | None = None) -> bytes:
        """Serialize to WARC, as a revisit record with no payload if ``original`` is given."""
        block = self.http_headers if original else self.http_headers + self.payload
        fields = {
            "WARC-Type": "revisit" if original else self.record_type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
        }
        if self.record_type == "warcinfo":
            fields["WARC-Filename"] = self.url.removeprefix("filedesc://")
        else:
            fields["WARC-Target-URI"] = self.url
            fields["WARC-Payload-Digest"] = f"sha1:{digest(self.payload)}"
        if self.ip not in ("-", "0.0.0.0"):
            fields["WARC-IP-Address"] = self.ip
        if original:
            fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = original.record_id
            fields["WARC-Refers-To-Target-URI"] = original.url
            fields["WARC-Refers-To-Date"] = original.date
        fields["WARC-Block-Digest"] = f"sha1:{digest(block)}"
        fields["Content-Type"] = self._block_type()
        fields["Content-Length"] = len(block)
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])

    def _block_type(self) -> str:
        if self.http_headers:
            return "application/http;msgtype=response"
        return (
            self.content_type
            if "/" in self.content_type
            else "application/octet-stream"
        )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return b32encode(sha1(content, usedforsecurity=False).digest()).decode()


def parse_arc(archive_name: str, content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file, or of several concatenated files.

    Records are delimited by their declared lengths, so payloads may contain arbitrary bytes. Each
    version block determines the format of the header lines that follow it.
    """
    stream = _open_archive(content)
    version = None
    offset = 0
    try:
        while line := stream.readline():
            if not line.strip():
                offset += len(line)
                continue
            header = line.decode(errors="replace").strip()
            length = header.rpartition(" ")[2]
            if not (length.isascii() and length.isdigit()):
                raise ValueError("a header line does not end with a length")
            block = _read_exactly(stream, int(length))
            if header.startswith("filedesc:"):
                version = int(block.partition(b" ")[0])
            if version not in ARC_HEADER_PATTERNS:
                raise ValueError("no version block of version 1 or 2 came first")
            if not (fields := ARC_HEADER_PATTERNS[version].fullmatch(header)):
                raise ValueError(f"a header line is not of version {version}")
            url = re.sub(
                r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", fields["url"]
            )
            metadata = (
                url,
                fields["ip"],
                _format_warc_date(fields["date"]),
                fields["content_type"],
            )
            yield ArcRecord(
                archive_name, offset, version, *metadata, *split_http(block)
            )
            offset += len(line) + len(block)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(f"{archive_name}, byte {offset}: {error}") from error


def parse_warc(
    archive_name: str, content: bytes
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped WARC, lowercasing field names."""
    stream = _open_archive(content)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not start with a version")
            fields = {}
            while field := stream.readline().strip():
                name, _, value = field.partition(b":")
                fields[name.decode().lower()] = value.strip().decode(errors="replace")
            yield fields, _read_exactly(stream, int(fields["content-length"]))
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(f"{archive_name}: {error!r}") from error


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (including the status line), if any, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _open_archive(content: bytes) -> BinaryIO:
    stream = BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(GZIP_MAGIC) else stream


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    chunks, remaining = [], length
    while remaining > 0 and (chunk := stream.read(min(remaining, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ValueError(f"a record lacks {remaining} of its declared {length} bytes")
    return b"".join(chunks)


def _format_warc_date(timestamp: str) -> str:
    digits = timestamp.ljust(14, "0")[:14]
    return f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]}').isoformat()}Z"
