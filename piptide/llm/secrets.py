"""Detect credentials in text, including under nested URL, Unicode, Base64 and compression encodings.

The scan is a breadth-first search starting from the raw text. Each layer is matched against the rules, and anything
decodable in it is queued, until no new layers remain. Matches are mapped back through their layers to offsets in the
original text. Texts are independent, so there is no shuffle, and a vectorised regex prefilter skips those with no sign
of a secret or an encoding.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from piptide.llm.batches import map_texts
from piptide.llm.decoding import (
    ENCODING_HINT_PATTERN,
    Layer,
    Span,
    decompress_layers,
    decode_base64_layers,
    unescaped,
)


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    A match counts if its last group, or the whole match if there are no groups, has at least `least_length` characters.
    The pattern must be ASCII and behave the same in Python and RE2.
    """

    kind: str
    pattern: str
    least_length: int


SECRET_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
# Reported for spans that exceed the decoding budget. They aren't fully scanned, so they may still contain secrets.
UNSCANNED_KIND = "unread"
MAX_INFLATED_BYTES = 64 << 20
# Deeper layers count against the budget, because chained escapes such as '%3%3%30' copy the text once per escape.
_UNMETERED_DEPTH = 32

_SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, encodings: ARRAY<STRING>>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


def _match_rules(content: bytes, rules: Sequence[Rule]) -> Iterator[tuple[int, Span]]:
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rule.pattern.encode(), content):
            if len(match[match.lastindex or 0]) >= rule.least_length:
                yield rule_index, match.span()


def _scan_layers(
    text: bytes, rules: Sequence[Rule], byte_budget: int
) -> Iterator[tuple[int, Span, list[str]]]:
    """Yield the rule index, source span and encodings of every match in every layer, outermost layers first."""
    queue, seen = deque([Layer(text)]), set()
    while queue:
        layer = queue.popleft()
        if not layer.content:
            continue
        source_span, encodings = layer.origin(0, len(layer.content))
        # Skip content already scanned for this source span, reached through another decoding order or a cycle.
        dedup_key = hashlib.blake2b(layer.content).digest(), source_span
        if dedup_key in seen:
            continue
        seen.add(dedup_key)
        yield from (
            (rule_index, *layer.origin(*span))
            for rule_index, span in _match_rules(layer.content, rules)
        )
        if len(encodings) > _UNMETERED_DEPTH:
            byte_budget = max(byte_budget - len(encodings) * len(layer.content), 0)
            if not byte_budget:
                yield len(rules), source_span, encodings
                continue
        queue += [*unescaped(layer), *decode_base64_layers(layer)]
        for decompressed in decompress_layers(layer, lambda: byte_budget):
            if len(decompressed.content) > byte_budget:
                yield len(rules), *decompressed.origin(0, 1)
            byte_budget = max(byte_budget - len(decompressed.content), 0)
            queue.append(decompressed)


def find_secret_spans(
    text: str,
    rules: Sequence[Rule] = SECRET_RULES,
    most_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> list:
    """Return the kind, start, end and encodings of each secret in a single text, ordered as in `find_secrets`."""
    content = text.encode()
    matches = {}
    kinds = [*(rule.kind for rule in rules), UNSCANNED_KIND]
    for rule_index, (start, end), encodings in _scan_layers(
        content, rules, most_inflated_bytes
    ):
        matches.setdefault((start, rule_index, end), encodings)
    if not matches:
        return []
    unscanned_end = 0
    for start, rule_index, end in sorted(
        span for span in matches if span[1] == len(rules)
    ):
        if end <= unscanned_end:
            del matches[start, rule_index, end]
        unscanned_end = max(unscanned_end, end)
    char_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
    return [
        (
            kinds[rule_index],
            *char_offsets.searchsorted([start, end]).tolist(),
            encodings,
        )
        for (start, rule_index, end), encodings in sorted(matches.items())
    ]


def _scan(
    texts: pa.Array, rules: Sequence[Rule], most_inflated_bytes: int
) -> pa.ListArray:
    prefilter_pattern = "|".join(
        [*(f"(?:{rule.pattern})" for rule in rules), ENCODING_HINT_PATTERN]
    )
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter_pattern)
    )
    spans = [[]] * len(texts)
    for index in candidate_indices.to_pylist():
        spans[index] = find_secret_spans(
            texts[index].as_py(), rules, most_inflated_bytes
        )
    return pa.array(spans, _SPANS_ARROW_TYPE)


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[Rule] = SECRET_RULES,
    most_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> DataFrame:
    """Return doc_id and the secret `spans` of each (doc_id, text) row. Spans are ordered by start, rule and end.

    Each span has its rule's `kind`, a `start` and an exclusive `end` in code points, and the `encodings` wrapping the
    secret, outermost first (empty for plaintext). In each layer, a rule takes its leftmost non-overlapping matches and
    then drops those that are too short. A span found in several layers is listed once.

    Texts are scanned in full; the only limit guards against decompression bombs. Decompressed bytes count towards
    `most_inflated_bytes`, as do layers nested in more than 32 encodings, once per encoding. When a text exhausts this
    budget, the current stream or deeply nested layer, and any later ones outside it, are reported as 'unread' spans.

    Null and empty texts have no spans. Rows are independent, so null and duplicate ids pass through, and empty input
    gives empty output. Other columns are ignored, regardless of name.
    """
    scan = partial(_scan, rules=rules, most_inflated_bytes=most_inflated_bytes)
    return docs_df.select(
        "doc_id", map_texts(scan, _SPANS_TYPE, make_valid_utf8("text")).alias("spans")
    )
