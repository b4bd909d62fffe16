"""Serialisation and parsing of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from piptide.errors import InputError

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Standard profile URI for a revisit record whose payload is stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 31


def _format_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id[:16], version=5).urn}>"


def _encode_target_uri(url: bytes | None) -> str:
    """Percent-encode a URL as a single line of ASCII to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_gzip_member(
    record_type: str,
    record_id: bytes,
    date: str,
    extra_headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _format_urn(record_id),
        "WARC-Date": date,
        **extra_headers,
    }
    headers |= {
        "WARC-Block-Digest": _format_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def build_warcinfo_member(first_record_id: bytes, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    block = b"software: piptide\r\nformat: WARC File Format 1.1\r\n"
    record_id = hashlib.sha256(first_record_id).digest()
    return _build_gzip_member(
        "warcinfo", record_id, date, {"Content-Type": "application/warc-fields"}, block
    )


def build_page_member(page: Mapping, date: str, content_type: str) -> bytes:
    """Build a response record with the page's `payload`, or a headers-only revisit record if `original` is set."""
    warc_headers = {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest'].hex()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {page['bytes']}".encode()
        + _BLANK_LINE
    )
    if page["original"] is None:
        return _build_gzip_member(
            "response",
            page["record_id"],
            date,
            warc_headers,
            http_headers + page["payload"],
        )
    warc_headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _format_urn(page["original"]["record_id"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(
        "revisit", page["record_id"], date, warc_headers, http_headers
    )


def read_pages(file: BinaryIO, file_name: str) -> Iterator[dict]:
    """Stream the response and revisit records of a file, validating each record's framing and digests."""
    with gzip.GzipFile(fileobj=file, mode="rb") as stream:
        while version := stream.readline():
            header_lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
            headers = dict(line.split(": ", 1) for line in header_lines)
            block, record_type = (
                stream.read(int(headers["Content-Length"])),
                headers["WARC-Type"],
            )
            payload = (
                block.partition(_BLANK_LINE)[2] if record_type == "response" else None
            )
            is_framing_valid = (
                version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            )
            is_payload_valid = (
                payload is None
                or _format_digest(payload) == headers["WARC-Payload-Digest"]
            )
            if not (
                is_framing_valid
                and is_payload_valid
                and _format_digest(block) == headers["WARC-Block-Digest"]
            ):
                raise InputError(
                    f"Record {headers['WARC-Record-ID']} of {file_name} is damaged"
                )
            if record_type != "warcinfo":
                yield {
                    "page_id": (
                        int(headers["WARC-Page-ID"])
                        if "WARC-Page-ID" in headers
                        else None
                    ),
                    "url": headers["WARC-Target-URI"],
                    "record_type": record_type,
                    "record_id": headers["WARC-Record-ID"],
                    "refers_to_id": headers.get("WARC-Refers-To"),
                    "payload": payload,
                }
