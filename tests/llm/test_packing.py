import json
import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from piptide.errors import InputError
from piptide.llm import tokens
from piptide.llm.packing import PackingSettings, pack_best_fit, pack, sequences
from piptide.llm.queries import WORD_VOCABULARY, resolve_vocabulary_path
from piptide.llm.tokens import tokenize_into_pieces
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def validate_sequence_lengths(packed_df, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(tables, monkeypatch, vocabulary):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 3000)
    texts = [
        *(generate_text(n, 90, lang) for n in range(9) for lang in SYLLABLES),
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "a " * 63,
    ]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    expected = []
    for n, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(64, len(ids), 64))
        expected += [
            (n, piece, 64 * piece, len(chunk), chunk.tobytes())
            for piece, chunk in enumerate(chunks)
        ]
    docs = with_conflicting_columns(tables.frame(TEXTS_SCHEMA, list(enumerate(texts))))
    assert (
        collect_sorted(
            tokenize_into_pieces(docs, resolve_vocabulary_path(vocabulary), limit=64)
        )
        == expected
    )


@pytest.mark.parametrize(
    "change", [{}, {"normalizer": None}, {"pre_tokenizer": {"type": "WhitespaceSplit"}}]
)
def test_cached_word_and_stem_ids_match_tokenizer(monkeypatch, change):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    tokenizer_json = json.dumps(
        json.loads(Path(resolve_vocabulary_path(WORD_VOCABULARY)).read_bytes()) | change
    )
    # Build synthetic text from fragments that are sensitive to case, Unicode normalization or adjacent characters.
    fragments = [
        *"aAJsSÉéßÿİΣ中7'.,;:!?-     \n\x01\u00a0\u030c\u0958",
        "The",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens._Encoder(tokenizer_json)
    rng = random.Random(0)
    assert encoder.by_stem == (not change)
    for max_fragments in (0, 3, 40, 40, 40, 0):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(400)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_best_fit_selects_tightest_bin():
    bins, offsets = pack_best_fit([6, 7, 3, 5, 4, 5, 10], 10)
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 1, 1, 2, 0, 2, 3],
        [0, 0, 7, 0, 6, 5, 0],
    )


def reference_best_fit(
    items: list[list[tuple[int, int]]], capacity: int
) -> list[list[tuple[int, int]]]:
    """Run best-fit packing by linear scan. Items and bins are lists of (doc_id, length); ties go to the most recently used bin."""
    bins, last_used = [], []
    for step, item in enumerate(items):
        candidates = [
            (size_of(bin_pieces), last_used[n], n)
            for n, bin_pieces in enumerate(bins)
            if size_of(bin_pieces + item) <= capacity
        ]
        if not candidates:
            bins, last_used = [*bins, []], [*last_used, step]
        best_index = max(candidates)[2] if candidates else -1
        bins[best_index], last_used[best_index] = bins[best_index] + item, step
    return bins


def size_of(item: list[tuple[int, int]]) -> int:
    return sum(length for _, length in item)


def test_placements_match_reference_hierarchical_best_fit(tables):
    lengths = (
        np.random.default_rng(1)
        .lognormal(3, 0.9, 400)
        .astype(int)
        .clip(1, 100)
        .tolist()
    )
    pieces_df = tables.frame(
        PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    bucketed_rows = collect_sorted(
        pieces_df.selectExpr("doc_id", "length", "pmod(xxhash64(doc_id, piece), 8)")
    )
    groups, expected = [
        [[row[:2]] for row in bucketed_rows if row[2] == group] for group in range(8)
    ], []
    while groups:
        packed_groups = [
            reference_best_fit(sorted(items, key=size_of, reverse=True), 100)
            for items in groups
        ]
        carryover = [
            [
                bin_pieces
                for bin_pieces in bins
                if size_of(bin_pieces) < 97 and len(groups) > 1
            ]
            for bins in packed_groups
        ]
        expected += [
            bin_pieces
            for bins, carryover_bins in zip(packed_groups, carryover)
            for bin_pieces in bins
            if bin_pieces not in carryover_bins
        ]
        groups = [left + right for left, right in zip(carryover[::2], carryover[1::2])]

    packed_df = pack(pieces_df, PackingSettings(100, 0.97, 50, 2))
    actual = defaultdict(list)
    for sequence_id, _, *piece in collect_sorted(
        packed_df, "sequence_id", "offset", "doc_id", "length"
    ):
        actual[sequence_id].append(tuple(piece))
    assert sorted(actual.values()) == sorted(expected) and len(
        validate_sequence_lengths(packed_df, 100)
    ) == len(expected)


def test_hierarchical_packing_is_near_optimal_and_order_independent(tables, as_if_huge):
    lengths = sorted(
        np.random.default_rng(0)
        .lognormal(3, 0.8, 3000)
        .astype(int)
        .clip(1, 100)
        .tolist()
    )
    rows = [(n, 0, length) for n, length in enumerate(lengths)]
    settings = PackingSettings(100, 0.99, 200, 4)
    packed_df = pack(
        with_conflicting_columns(tables.frame(PIECES_SCHEMA, rows)), settings
    )
    assert collect_sorted(packed_df, "doc_id", "piece", "length") == rows
    assert len(validate_sequence_lengths(packed_df, 100)) <= 1.01 * math.ceil(
        sum(lengths) / 100
    )
    placement_columns = ("doc_id", "sequence_id", "offset")
    shuffled_df = pack(tables.frame(PIECES_SCHEMA, rows[::-1]).repartition(3), settings)
    assert collect_sorted(shuffled_df, *placement_columns) == collect_sorted(
        packed_df, *placement_columns
    )


def test_underfull_bins_are_merged_on_every_level(tables):
    pieces_df = tables.frame(PIECES_SCHEMA, [(n, 0, 1) for n in range(64)])
    assert validate_sequence_lengths(
        pack(pieces_df, PackingSettings(64, 1.0, 8, 2)), 64
    ) == [64]


def test_packs_duplicate_and_null_id_rows_into_sequences(tables):
    docs = tables.frame(TEXTS_SCHEMA, [(1, "a b"), (1, "a b"), (None, "a"), (2, None)])
    packed_df = pack(
        tokenize_into_pieces(docs, resolve_vocabulary_path(WORD_VOCABULARY)).selectExpr(
            "*", "'old' AS offset"
        )
    )
    a, b = (
        Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY)).encode("a b").ids
    )
    [row] = sequences(packed_df).collect()
    assert (row.doc_ids, row.lengths) == ([1, 1, None, 2], [3, 3, 2, 1])
    assert np.frombuffer(row.ids, "<u4").tolist() == [a, b, 0, a, b, 0, a, 0, 0]


def test_rejects_invalid_piece_lengths(tables):
    with pytest.raises(InputError, match="3 pieces"):
        pack(
            tables.frame(
                PIECES_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 2049), (4, 0, 2048)]
            )
        )
