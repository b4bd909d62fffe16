from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from piptide.errors import ModelError
from piptide.llm.queries import PIECE_VOCABULARY, resolve_vocabulary_path
from piptide.llm.trie import DoubleArrayTrie
from piptide.llm.unigram import (
    UnigramModel,
    decode_documents,
    encode_documents,
    load_unigram_model,
)
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)

SMALL_VOCAB = {
    "a": -3.0,
    "b": -3.0,
    "▁": -2.0,
    "ab": -4.0,
    "ba": -3.5,
    "▁a": -2.5,
    "aba": -7.5,
    "▁▁": -3.0,
    "bé": -1.0,
}


@pytest.fixture(scope="module")
def model(spark):
    return load_unigram_model(spark, resolve_vocabulary_path(PIECE_VOCABULARY))


def brute_force_best_score(text):
    """Return the best score over all segmentations. An unknown character scores 10 below the lowest-scoring piece."""
    if not text:
        return 0.0
    candidates = [
        (piece, score) for piece, score in SMALL_VOCAB.items() if text.startswith(piece)
    ] + [(text[0], -17.5)]
    return max(
        score + brute_force_best_score(text[len(piece) :])
        for piece, score in candidates
    )


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(st.binary(min_size=1, max_size=4), min_size=1, max_size=60, unique=True)
)
def test_trie_finds_all_matching_keys_at_each_offset(keys):
    data = b"".join(keys)
    trie = DoubleArrayTrie.of({key: n for n, key in enumerate(keys)})
    starts = np.arange(len(data))
    actual = np.hstack(
        list(
            trie.prefixes(
                np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
            )
        )
    )
    expected = [
        [start, start + len(key), n]
        for start in starts
        for n, key in enumerate(keys)
        if data.startswith(key, start)
    ]
    assert sorted(actual.T.tolist()) == sorted(expected)


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.text("ab éx", min_size=1, max_size=8), min_size=1, max_size=6))
def test_viterbi_finds_optimal_segmentation(texts):
    small_model = UnigramModel.of(
        [None, *range(256), *SMALL_VOCAB], [0.0] * 257 + list(SMALL_VOCAB.values())
    )
    ids = small_model.encode(pa.array(texts))
    expected = [brute_force_best_score(f" {text}".replace(" ", "▁")) for text in texts]
    assert [
        small_model.scores[token_ids].sum() for token_ids in ids.to_pylist()
    ] == expected
    assert small_model.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_token_ids_match_sentencepiece_given_same_scores(spark, model, tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(
        Path(resolve_vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    )
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece, score in zip(model_proto.pieces, model.scores):
        # Multiples of 1/8 sum exactly in SentencePiece's float32 arithmetic and produce many ties.
        piece.score = round(score * 8) / 8 if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    texts = [text for text in EDGE_CASE_TEXTS[1:] if "▁" not in text]
    texts += [generate_text(n, 80, lang) for n in range(10) for lang in SYLLABLES] + [
        "The  quick brown\tfox" + " " * 40
    ]
    actual = load_unigram_model(spark, str(tmp_path / "unigram.model")).encode(
        pa.array(texts)
    )
    assert actual.to_pylist() == sentencepiece.SentencePieceProcessor(
        str(tmp_path / "unigram.model")
    ).encode(texts)


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(tables, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000), "a" * 70_000]),
        (None, "no id"),
        (4, "one"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(tables.frame(TEXTS_SCHEMA, rows)), model
    )
    assert collect_sorted(decode_documents(encoded_df, model)) == collect_sorted(
        tables.frame(TEXTS_SCHEMA, rows)
    )
    by_id = {row.doc_id: row for row in encoded_df.collect()}
    assert all(row.round_trip for row in by_id.values())
    assert (
        by_id[0].ids,
        by_id[1].ids,
        by_id[4].fallback_bytes,
        by_id[9].fallback_bytes,
    ) == (None, [], 0, 6)


def test_round_trip_preserves_batch_of_only_null_and_empty_texts(model):
    assert model.decode(model.encode(pa.array([None, ""]))).to_pylist() == [None, b""]


def test_decode_skips_control_and_unknown_ids_and_replaces_invalid_utf8(tables, model):
    [word_ids] = model.encode(pa.array(["word"])).to_pylist()
    encoded_df = tables.frame(
        "doc_id BIGINT, ids ARRAY<INT>",
        [(1, [1, *word_ids, None, -7, 10**6, 3 + 0xE4, 2])],
    )
    assert collect_sorted(decode_documents(encoded_df, model)) == [(1, "word�")]


def test_rejects_vocabulary_without_byte_fallback():
    with pytest.raises(ModelError):
        UnigramModel.of(list(SMALL_VOCAB), list(SMALL_VOCAB.values()))
