"""Tests for text models, using synthetic texts and a tiny synthetic network."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from piptide.models.trees import softmax
from piptide.queries.articles_sql import CLEANED_ARTICLES
from piptide.queries.sentiment import transformer_sentiment
from piptide.sources.schemas import ARTICLE_LOGITS
from tests.comparison import run_sql

_FLOAT, _INT64 = 1, 7


def _encode_protobuf(*fields: tuple) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    return b"".join(
        (
            encode_varint(tag << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(tag << 3 | 2) + encode_varint(len(value)) + value
        )
        for tag, value in fields
    )


def _build_sum_onnx_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model whose logits are the sum of the unmasked token embeddings."""

    def encode_value_info(name: bytes, elem_type: int) -> bytes:
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, elem_type)))))
        )

    cast_attr = _encode_protobuf((1, b"to"), (3, _FLOAT), (20, 2))
    equation_attr = _encode_protobuf((1, b"equation"), (4, b"btc,bt->bc"), (20, 3))
    graph = _encode_protobuf(
        (
            1,
            _encode_protobuf(
                (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
            ),
        ),
        (
            1,
            _encode_protobuf(
                (1, b"attention_mask"), (2, b"mask"), (4, b"Cast"), (5, cast_attr)
            ),
        ),
        (
            1,
            _encode_protobuf(
                (1, b"vectors"),
                (1, b"mask"),
                (2, b"logits"),
                (4, b"Einsum"),
                (5, equation_attr),
            ),
        ),
        (
            5,
            _encode_protobuf(
                (1, len(embeddings)),
                (1, 3),
                (2, _FLOAT),
                (8, b"table"),
                (9, embeddings.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", _INT64)),
        (11, encode_value_info(b"attention_mask", _INT64)),
        (12, encode_value_info(b"logits", _FLOAT)),
    )
    return _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 17))))


def test_stored_transformer_scores_match_unbatched_unpadded_inference(spark, data_dir):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    latest_model = max(
        pq.read_table(f"{data_dir}/language_model.parquet").to_pylist(),
        key=lambda row: row["model_id"],
    )
    tokenizer = tokenizers.Tokenizer.from_str(latest_model["tokenizer_json"])
    onnx_session = onnxruntime.InferenceSession(latest_model["model_onnx"])
    texts_pdf = (
        run_sql(CLEANED_ARTICLES, data_dir)
        .to_pandas()
        .query("text != ''")[["article_id", "piece", "text"]]
    )
    scores_pdf = (
        transformer_sentiment(spark, data_dir).toArrow().to_pandas().merge(texts_pdf)
    )
    assert (
        len(scores_pdf) == len(texts_pdf)
        and scores_pdf.tokens.max() == 512
        and scores_pdf.sentiment_score.std() > 0.05
    )
    for row in scores_pdf.sort_values("tokens", ascending=False)[::25].itertuples():
        *body_ids, end_token_id = tokenizer.encode(row.text).ids
        input_ids = np.array([[*body_ids[:511], end_token_id]])
        [logits] = onnx_session.run(
            None,
            {
                "input_ids": input_ids,
                "attention_mask": 0 * input_ids + 1,
                "token_type_ids": 0 * input_ids,
            },
        )
        [[positive, negative, _]] = softmax(logits)
        assert (row.tokens, row.sentiment_score) == (
            input_ids.size,
            pytest.approx(positive - negative, abs=1e-5),
        )
