"""Decode one encoding layer at a time while mapping decoded bytes back to their source offsets."""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import zstandard

# Escapes whose escape character is itself escaped, to any depth, are decoded in a single pass.
_PERCENT_ESCAPE_RE = re.compile(rb"%(?:25)*([0-9A-Fa-f]{2})")
_UNICODE_ESCAPE_RE = re.compile(
    rb"""(?<!\\)\\++(?: [xu]\{(?P<braced>[0-9A-Fa-f]{1,6})\} | (?P<hex>x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})
                      | (?P<short>["'/nr]) )
      | &(?:amp;)*(?P<reference>\#[0-9]{1,7};|\#[xX][0-9A-Fa-f]{1,6};|(?:quot|apos|equals|colon|plus|sol|nbsp);)
      # In UTF-8: the no-break space and the full-width forms of ASCII.
      | (?P<lookalike>\xC2\xA0|\xEF\xBC[\x81-\xBF]|\xEF\xBD[\x80-\x9E])
      # Invisible: the soft hyphen, zero-width characters, and the zero bytes of ASCII text in UTF-16.
      | \xC2\xAD | \xE2\x80[\x8B-\x8D] | \xE2\x81\xA0 | \xEF\xBB\xBF | \x00+""",
    re.VERBOSE,
)
# Form encoding writes spaces as plus signs. Only decode those next to a separator, as others may be part of a value.
_FORM_SPACES_RE = re.compile(rb"\+(?:(?<=[:=]\+)\+*|(?<![+ ]\+)\+*+(?=[:=]))")
# Standard or URL-safe alphabet, on a single line or wrapped as in MIME and PEM.
_BASE64_RE = re.compile(rb"(?:[\w+/-]{60,}+\r?\n)+[\w+/-]*={0,2}|[\w+/-]{15,}={0,2}")
_URLSAFE_TO_STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")
# Magic bytes for each format. For ZIP, match the header of a deflated member; stored members are already readable.
_COMPRESSION_MAGIC_RE = re.compile(
    rb"(?P<gzip>\x1F\x8B\x08)|(?P<zlib>\x78[\x01\x5E\x9C\xDA])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xFD7zXZ\x00)"
    rb"|(?P<zstd>\x28\xB5\x2F\xFD)|(?P<zip>PK\x03\x04.{4}\x08\x00.{20})",
    re.DOTALL,
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    "zip": partial(zlib.decompressobj, -zlib.MAX_WBITS),
}
# Decompress in small chunks so that corruption late in a stream doesn't discard earlier output.
_DECOMPRESS_CHUNK_BYTES = 64
# Input that isn't a deflate stream fails to decode long before producing this many bytes.
_MIN_CONFIDENT_STREAM_BYTES = 1 << 16

# RE2 prefilter that matches every valid text containing a decodable layer.
ENCODING_HINT_PATTERN = (
    r"%[0-9A-Fa-f]{2}|\\[xuU\"'/nr]|&[#a-z]|[\w+/-]{15}|x[\x01^]|BZh"
    r"|[\x00\x{A0}\x{AD}\x{200B}-\x{200D}\x{2060}\x{FEFF}\x{FF01}-\x{FF5E}]"
)

Span = tuple[int, int]


@dataclass(frozen=True)
class Layer:
    """Bytes decoded from `parent` using `encoding`. `source` maps a decoded span to its span in the parent."""

    content: bytes
    encoding: str = ""
    parent: Self | None = None
    source: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return the corresponding span in the outermost layer and the chain of encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.source(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (int(start), int(end)), encodings[::-1]


def _decode_escape(escape: re.Match) -> bytes:
    if not escape.lastgroup:
        return b""
    text = escape[escape.lastgroup].decode()
    if escape.lastgroup in ("braced", "hex"):
        text = chr(min(int(text.lstrip("xuU"), 16), 0x10FFFF))
    elif escape.lastgroup == "short":
        text = {"n": "\n", "r": "\r"}.get(text, text)
    elif escape.lastgroup == "reference":
        text = html.unescape(f"&{text}")
    return unicodedata.normalize("NFKC", text).encode(errors="replace")


def _map_escaped_span(
    written: np.ndarray, read: np.ndarray, start: int, end: int
) -> Span:
    """Map a decoded span back to its source span.

    `written` (encoded) and `read` (decoded) hold the alternating start and end offsets of each replacement.
    """
    first, last = read.searchsorted([start, end - 1], "right") - 1
    start = written[first] + (start - read[first] if first % 2 else 0)
    return start, written[last] + end - read[last] if last % 2 else written[last + 1]


def unescaped(layer: Layer) -> Iterator[Layer]:
    """Decode the first kind of escape found: percent escapes, Unicode escapes and obfuscation, or form-encoded spaces."""
    decoders = [
        ("url", _PERCENT_ESCAPE_RE, lambda escape: binascii.unhexlify(escape[1])),
        ("unicode", _UNICODE_ESCAPE_RE, _decode_escape),
    ]
    if layer.encoding in ("url", "unicode"):
        decoders.append(("form", _FORM_SPACES_RE, lambda _: b" "))
    for encoding, pattern, decode in decoders:
        content = bytearray()
        encoded_offsets = [0, 0]
        decoded_offsets = [0, 0]
        for escape in pattern.finditer(layer.content):
            content += layer.content[encoded_offsets[-1] : escape.start()]
            decoded_offsets.append(len(content))
            content += decode(escape)
            decoded_offsets.append(len(content))
            encoded_offsets += escape.span()
        if encoded_offsets[-1]:
            source = partial(
                _map_escaped_span, np.array(encoded_offsets), np.array(decoded_offsets)
            )
            yield Layer(
                bytes(content + layer.content[encoded_offsets[-1] :]),
                encoding,
                layer,
                source,
            )
            return


def _map_base64_span(
    first: int, skipped: int, breaks: np.ndarray, start: int, end: int
) -> Span:
    """Map a decoded span back to the Base64 run at offset `first`. `breaks` counts the digits before each line break."""
    digit_offsets = np.array([start * 4 // 3, -(-end * 4 // 3) - 1]) + skipped
    start, last = first + digit_offsets + breaks.searchsorted(digit_offsets, "right")
    return start, last + 1


def decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode every candidate Base64 run at all four alignments, since a match may include adjacent text."""
    for match in _BASE64_RE.finditer(layer.content):
        digits = match[0].translate(_URLSAFE_TO_STANDARD_BASE64, b"\r\n=")
        breaks = np.flatnonzero(np.frombuffer(match[0], np.uint8) < ord(" "))
        breaks -= np.arange(len(breaks))
        for skipped in range(4):
            # Drop a single trailing digit, which can't encode a full byte.
            aligned_digits = digits[
                skipped : len(digits) - ((len(digits) - skipped) % 4 == 1)
            ]
            source = partial(_map_base64_span, match.start(), skipped, breaks)
            yield Layer(
                binascii.a2b_base64(aligned_digits + b"=="), "base64", layer, source
            )


def _inflate_raw_deflate(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Inflate a headerless deflate stream, as used in single sign-on URLs.

    With no magic bytes to identify it, the stream must end exactly where the layer does or reach the output limit.
    """
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    output_limit = max(max_bytes + 1, _MIN_CONFIDENT_STREAM_BYTES)
    try:
        content = decompressor.decompress(layer.content, output_limit)
    except zlib.error:
        return
    if len(content) == output_limit or (
        decompressor.eof and not decompressor.unused_data
    ):
        yield Layer(
            content[: max_bytes + 1],
            "deflate",
            layer,
            lambda *_: (0, len(layer.content)),
        )


def decompress_layers(
    layer: Layer, get_byte_budget: Callable[[], int]
) -> Iterator[Layer]:
    """Decompress each embedded stream up to any corruption. Every decoded span maps back to the entire stream.

    Output that exceeds the current `get_byte_budget()` is truncated to one byte over the budget. The end of the stream
    is then unknown, so its source span extends to the end of the layer.
    """
    for header in _COMPRESSION_MAGIC_RE.finditer(layer.content):
        decompressor = _DECOMPRESSORS[header.lastgroup]()
        content = bytearray()
        end = header.start()
        max_bytes = get_byte_budget()
        if header.lastgroup == "zip":
            # The header ends with the lengths of the member's name and extra field, which precede its data.
            end = header.end() + sum(struct.unpack("<HH", header[0][-4:]))
        try:
            while (
                end < len(layer.content)
                and len(content) <= max_bytes
                and not decompressor.eof
            ):
                chunk = layer.content[end : end + _DECOMPRESS_CHUNK_BYTES]
                # Zstandard accepts no output limit, but one chunk expands to at most a few megabytes.
                limit_args = (
                    ()
                    if header.lastgroup == "zstd"
                    else (max_bytes + 1 - len(content),)
                )
                content += decompressor.decompress(chunk, *limit_args)
                end += len(chunk) - len(decompressor.unused_data)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            end += len(chunk)
        stream_span = header.start(), (
            min(end, len(layer.content))
            if len(content) <= max_bytes
            else len(layer.content)
        )
        yield Layer(
            bytes(content[: max_bytes + 1]),
            header.lastgroup,
            layer,
            lambda *_, stream_span=stream_span: stream_span,
        )
        if len(content) > max_bytes:
            return
    if layer.encoding == "base64":
        yield from _inflate_raw_deflate(layer, get_byte_budget())
