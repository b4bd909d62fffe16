"""All credentials in these tests are fake."""

import base64
import bz2
import gzip
import hashlib
import io
import json
import lzma
import random
import re
import zipfile
import zlib
from urllib.parse import quote, quote_plus

import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from piptide.llm import queries, secrets
from piptide.llm.decoding import Layer
from piptide.llm.secrets import Rule, find_secrets, find_secret_spans
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

FAKE_AWS_KEY = "AKIA" + "MADEUPFORTESTS"
PASSWORD_ASSIGNMENT = 'Password = "not-a-real-one"'
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def zipped(content: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in ("readme.txt", b"nothing here"), ("settings.env", content):
            archive.writestr(zipfile.ZipInfo(name), data, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


COMPRESSORS = {
    **{
        module.__name__: module.compress
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
    "zip": zipped,
    "bare deflate": lambda content: zlib.compress(content, wbits=-15),
}
ENCODERS = {
    "percent": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "quoted": lambda text: quote(f"<{text}>", safe=""),
    "form": lambda text: quote_plus(f"<{text}>"),
    "backslash": lambda text: "".join(f"\\u{ord(char):04X}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: "".join(
        chr(ord(char) + 0xFEE0) if "!" <= char <= "~" else char for char in text
    ),
    "zero width": "\u200b".join,
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe, glued": lambda text: "v1/"
    + base64.urlsafe_b64encode(f"~~~{text}".encode()).decode().rstrip("="),
    "wrapped": lambda text: base64.encodebytes(f"{'.' * 50} {text}".encode())
    .decode()
    .strip(),
    "wrapped in JSON": lambda text: json.dumps(
        base64.encodebytes(f"{'.' * 50} {text}".encode()).decode()
    ),
    "utf-16": lambda text: (
        base64.b64encode(text.encode("utf-16-le")).decode() if text.isascii() else text
    ),
    **{
        name: lambda text, compress=compress: base64.b64encode(
            compress(text.encode())
        ).decode()
        for name, compress in COMPRESSORS.items()
    },
}


def reference_plaintext_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_secret_summary_matches_reference_regexes(spark, data_dir):
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = reference_plaintext_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted(queries.secret_summary(spark, data_dir)) == sorted(
        expected
    ) and any(row[1] for row in expected)


# The long s and the Kelvin sign equal ASCII letters only under Unicode case folding.
FUZZ_FRAGMENTS = [
    "token",
    "API_KEY",
    "\u017fecret",
    "to\u212aen",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "é🙂",
    "%41",
]
FUZZ_FRAGMENTS += ["AKIA", "0123abcd", "ABCD567"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_plaintext_secrets_are_leftmost_matches_meeting_min_length(text):
    assert [
        span[:3] for span in find_secret_spans(text) if not span[3]
    ] == reference_plaintext_spans(text)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4),
    st.sampled_from([FAKE_AWS_KEY, PASSWORD_ASSIGNMENT]),
)
def test_detects_secret_under_nested_encodings(encoder_names, secret):
    encoded = secret
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    spans = find_secret_spans(f"é🙂 {encoded} ü")
    assert reference_plaintext_spans(secret)[0][0] in {span[0] for span in spans}
    assert all(3 <= start < end <= 3 + len(encoded) for _, start, end, _ in spans)


def test_spans_cover_only_the_encoded_secret():
    escaped = f"%41{FAKE_AWS_KEY[1:-1]}\\u0053"
    assert find_secret_spans(f"é%20{escaped}%20x") == [
        ("access", 4, 4 + len(escaped), ["url", "unicode"])
    ]
    # In base64, the 6-byte prefix takes 8 characters and the 18-byte key takes 24.
    blob = base64.b64encode(f"see:  {FAKE_AWS_KEY} and more".encode()).decode()
    assert find_secret_spans(f"🙂 {blob} {blob}") == [
        ("access", offset, offset + 24, ["base64"]) for offset in (10, 11 + len(blob))
    ]
    wrapped = base64.encodebytes(f"{'.' * 108}{FAKE_AWS_KEY}".encode()).decode()
    assert find_secret_spans(wrapped) == [("access", 144 + 1, 168 + 2, ["base64"])]
    compressed = base64.b64encode(
        b"abc"
        + zlib.compress(f"{FAKE_AWS_KEY} {'filler ' * 50}".encode())
        + b"\xff" * 30
    ).decode()
    [(_, start, end, encodings)] = find_secret_spans(compressed)
    assert (start, encodings) == (4, ["base64", "zlib"]) and end <= len(compressed) - 39


def test_detects_secret_at_start_of_truncated_stream():
    stream = gzip.compress(f"{FAKE_AWS_KEY} {generate_text(1, 500)}".encode())[:-100]
    assert [
        span[0] for span in find_secret_spans(base64.b64encode(stream).decode())
    ] == ["access"]


def test_search_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer: Layer) -> list[Layer]:
        size = len(layer.content)
        return [
            Layer(
                layer.content[::-1],
                "mirror",
                layer,
                lambda start, end: (size - end, size - start),
            )
        ]

    monkeypatch.setattr(secrets, "unescaped", reverse_layer)
    assert find_secret_spans(f"{FAKE_AWS_KEY[::-1]} .") == [
        ("access", 0, 18, ["mirror"])
    ]


@pytest.mark.parametrize("name", COMPRESSORS)
def test_reports_decompression_bomb_as_unread(name):
    bomb = ENCODERS[name](f"{FAKE_AWS_KEY} {generate_text(1, 500)}" + " " * 5_000_000)
    # The archive's first member takes 54 bytes, or 72 base64 characters.
    stream_span = 72 if name == "zip" else 0, len(bomb.rstrip("="))
    limited_spans = find_secret_spans(bomb, most_inflated_bytes=1000)
    assert [span[:3] for span in limited_spans] == [
        ("access", *stream_span),
        ("unread", *stream_span),
    ]
    assert [span[0] for span in find_secret_spans(bomb)] == ["access"]


def test_form_decoding_restores_spaces_around_separator_and_preserves_plus_signs_in_value():
    form_encoded = quote_plus("token = made+up+for+tests")
    for encoded in form_encoded, quote_plus(form_encoded):
        assert find_secret_spans(f"é {encoded} ü") == [
            ("assign", 2, 2 + len(encoded), ["url", "form"])
        ]
    assert find_secret_spans("a%20b; token += another_variable") == []


def test_decodes_nested_escapes_and_reports_excessive_nesting_as_unread():
    assert [
        span[:3] for span in find_secret_spans(f"%4{'%3' * 200}1{FAKE_AWS_KEY[1:]}")
    ] == [("access", 0, 420)]
    bomb = f"{FAKE_AWS_KEY} {'%3' * 50_000}0"
    assert [span[:3] for span in find_secret_spans(bomb)] == [
        ("access", 0, 18),
        ("unread", 0, len(bomb)),
    ]


def test_no_false_positives_on_random_bytes_or_corrupt_streams():
    rng = random.Random(0)
    prefixes = [
        compress(b"nothing here")[:size]
        for compress in COMPRESSORS.values()
        for size in (0, 4, 10, 30)
    ]
    blobs = (
        prefix + rng.randbytes(rng.randrange(60))
        for prefix in prefixes
        for _ in range(100)
    )
    assert find_secret_spans(b" ".join(map(base64.b64encode, blobs)).decode()) == []


def test_handles_edge_case_rows_long_texts_and_all_encodings_in_spark(tables):
    deeply_escaped = "%" + "25" * 50_000 + "41" + FAKE_AWS_KEY[1:]
    texts_with_key = [
        *(encode(FAKE_AWS_KEY) for encode in ENCODERS.values()),
        f"{generate_text(1, 200_000)} {FAKE_AWS_KEY}",
        deeply_escaped,
        "\\" * 100_000 + FAKE_AWS_KEY,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts_with_key]),
        (None, FAKE_AWS_KEY),
        (99, FAKE_AWS_KEY),
        (99, FAKE_AWS_KEY),
    ]
    result_df = find_secrets(with_conflicting_columns(tables.frame(TEXTS_SCHEMA, rows)))
    access_key_df = result_df.filter("array_contains(spans.kind, 'access')")
    assert access_key_df.count() == len(texts_with_key) + 3 and result_df.filter(
        "spans = array()"
    ).count() == len(EDGE_CASE_TEXTS)
    assert find_secrets(tables.frame(TEXTS_SCHEMA, [])).isEmpty()


def test_detects_secrets_in_later_slices_of_large_batch(tables):
    rows = [
        (n, f"{'é ' * (200_000 + n)}{FAKE_AWS_KEY if n % 3 else ''}") for n in range(20)
    ]
    expected = [
        (n, [("access", len(text) - 18, len(text), [])] if n % 3 else [])
        for n, text in rows
    ]
    assert collect_sorted(find_secrets(tables.frame(TEXTS_SCHEMA, rows))) == expected


def test_supports_custom_rules(tables):
    result_df = find_secrets(
        tables.frame(TEXTS_SCHEMA, [(1, "pin%201234, pin 12")]),
        [Rule("pin", r"pin (\d+)", 4)],
    )
    assert collect_sorted(result_df) == [(1, [("pin", 0, 10, ["url"])])]
