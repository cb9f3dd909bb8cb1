"""Read and write WARC 1.1 records (ISO 28500), one per gzip member, and build URL sort keys."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 32 * 1024
_URL = re.compile(
    r"(?:(?P<scheme>\w+)://(?:[^/?#]*@)?(?P<host>[^/?#]*))?(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block, which here is an HTTP response."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP response body."""
        return self.block.partition(_BLANK_LINE)[2]

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a single gzip member to allow random access by offset."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
        )
        return zlib.compress(
            header.encode() + _BLANK_LINE + self.block + _BLANK_LINE, level, _GZIP_WBITS
        )

    @classmethod
    def parsed(cls, data: bytes) -> "Record":
        """Parse exactly one uncompressed record."""
        header, _, rest = data.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.get("Content-Length", len(rest)))
        if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
            raise ValueError("This is not a whole WARC record.")
        return cls(fields, rest[:length])


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples. Raise an error on a truncated record."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, Record.parsed(b"".join(chunks))
        offset += length


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest as uppercase Base32."""
    return encode_base32(hashlib.sha1(data).digest())


def escape_url(url: str) -> str:
    """Percent-encode unsafe and non-ASCII characters so the URL is valid in a header line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=")


def url_key(url: str) -> str:
    """The sort key of an escaped URL, such as ``com,example)/a?x=1&y=2``.

    Scheme, user, ``www``, default port, fragment, case and the order of parameters are ignored.
    """
    scheme, authority, path, query = _URL.match(url.lower()).groups("")
    authority = authority.removesuffix(_DEFAULT_PORTS.get(scheme, "")).removeprefix(
        "www."
    )
    host, port = re.fullmatch(r"(.*?)(:\d+|)", authority).groups()
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"
