import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from piptide.llm.gru import PAD_ID, ByteTagger
from piptide.llm.language import (
    LanguageIdentifier,
    LanguageSettings,
    drop_unidentified,
    identify_languages,
)
from piptide.llm.spelling import novelty
from tests.builders import TableFactory, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def identifier(spark, tmp_path_factory):
    rows = [
        (n, generate_text(n, 30, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [
        rows[0],
        (100, None, "ka"),
        (101, "123", "digits"),
        (102, generate_text(1), None),
        (None, "text", "nameless"),
    ]
    docs = with_conflicting_columns(
        TableFactory(spark, tmp_path_factory.mktemp("language")).frame(
            DOCUMENTS_SCHEMA, rows
        )
    )
    return LanguageIdentifier.fit(
        docs, LanguageSettings(rows_per_language=25, steps_per_language=20)
    )


def make_float64_network():
    network = ByteTagger.initial(3, 2, np.random.default_rng(0))
    return ByteTagger(
        *(weights.astype(np.float64) for weights in vars(network).values())
    )


def test_gradients_match_finite_differences():
    network = make_float64_network()
    rng = np.random.default_rng(1)
    batch = np.array(
        [[1, 2, 3], [2, 2, 1], [3, 1, PAD_ID], [1, PAD_ID, PAD_ID], [2, PAD_ID, PAD_ID]]
    ), np.array([0, 1, 1])
    for weights, gradient in zip(
        vars(network).values(), network.loss_and_gradients(*batch)[1]
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = network.loss_and_gradients(*batch)[0]
        weights -= 2 * step
        loss_minus = network.loss_and_gradients(*batch)[0]
        weights += step
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding():
    windows = np.array([[1, 2, 3, PAD_ID], [9, 2, 3, PAD_ID], [1, 2, 9, PAD_ID]]).T
    probs = make_float64_network().probabilities(windows)
    assert len(set(probs[1, 0])) == 3 and not probs[3].any()
    assert probs[:3] == pytest.approx(make_float64_network().probabilities(windows[:3]))


def test_identifies_unseen_texts_using_all_bytes(tables, identifier):
    texts = [
        (generate_text(500 + n, 12, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    texts.append(
        (generate_text(1, 20_000, "ka") + generate_text(2, 60_000, "el"), "el")
    )
    predictions_df = identify_languages(
        tables.frame(TEXTS_SCHEMA, [(n, text) for n, (text, _) in enumerate(texts)]),
        identifier,
    )
    _, languages, scores = zip(*collect_sorted(predictions_df))
    assert identifier.languages == ("el", "ka", "zh") and list(languages) == [
        lang for _, lang in texts
    ]
    assert min(scores[:-1]) > 0.9 and 0.7 < scores[-1] < 0.85


def reference_language_probs(
    network: ByteTagger, text: str, window_bytes: int
) -> np.ndarray:
    """Apply the standard bidirectional GRU equations to each window and return the mean per-byte probabilities."""
    content, probs = text.encode(), []
    for start in range(0, len(content), window_bytes):
        window = content[start : start + window_bytes]
        logits = np.tile(network.bias.T.astype(float), (len(window), 1))
        for direction, positions in enumerate(
            [range(len(window)), reversed(range(len(window)))]
        ):
            state = np.zeros(network.outputs.shape[-1])
            for position in positions:
                input_proj = network.inputs[direction, :, window[position]]
                hidden_proj = state @ network.recurrent[direction]
                reset, update = 1 / (
                    1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
                )
                state = (1 - update) * state + update * np.tanh(
                    input_proj[2] + reset * hidden_proj[2]
                )
                logits[position] += network.outputs[direction] @ state
        probs += [
            np.exp(byte_logits) / np.exp(byte_logits).sum() for byte_logits in logits
        ]
    return np.mean(probs, axis=0)


def test_predictions_match_reference_gru_with_mean_pooling(tables, identifier):
    texts = [
        *EDGE_CASE_TEXTS[4:],
        *(
            generate_text(n, n, "ka") + generate_text(n, 30 - n, "zh")
            for n in range(1, 30, 4)
        ),
        "a" * 64,
        "a" * 65,
    ]
    predictions = collect_sorted(
        identify_languages(
            tables.frame(TEXTS_SCHEMA, list(enumerate(texts))), identifier
        )
    )
    for (_, lang, score), text in zip(predictions, texts, strict=True):
        probs = reference_language_probs(
            identifier.network, text, identifier.window_bytes
        )
        assert (lang, score) == (
            identifier.languages[probs.argmax()],
            pytest.approx(probs.max(), abs=1e-5),
        )


def test_novelty_is_fraction_of_unknown_trigrams(identifier):
    texts = ["", "Kaki, ROMU x", "12", "жук-qq…ta", generate_text(1) + " zzz"]
    known_trigrams = set(identifier.familiar.tolist())
    for actual, text in zip(
        novelty(pa.array(texts), identifier.familiar), texts, strict=True
    ):
        words = [f" {word} ".encode() for word in re.findall(r"[^\W\d]+", text.lower())]
        is_unknown = [
            int.from_bytes(word[n : n + 3]) not in known_trigrams
            for word in words
            for n in range(len(word) - 2)
        ]
        assert actual == sum(is_unknown) / max(len(is_unknown), 1)


def test_drops_unknown_scripts_and_languages_and_keeps_unseen_texts_in_known_languages(
    tables, identifier
):
    rng = random.Random(0)
    unknown_lang_texts = [
        "中央银行提高了利率",
        "رفع البنك المركزي الفائدة",
        "Η τράπεζα αύξησε τα επιτόκια",
        "Банк повысил ставку",
    ]
    unknown_lang_texts += [
        "Keskuspankki nosti korkoa",
        "".join(rng.choices(string.ascii_lowercase + "    ", k=40)),
    ]
    known_lang_texts = [
        generate_text(500 + n, 1 + n, lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    known_lang_texts += [
        generate_text(1).upper(),
        f"{generate_text(2)} Copyright 2024 🙂🙂",
        generate_text(3, 40, "ka") + " " + generate_text(3, 20, "el"),
    ]
    filtered_df = drop_unidentified(
        tables.frame(
            TEXTS_SCHEMA, list(enumerate(known_lang_texts + unknown_lang_texts))
        ),
        identifier,
    )
    assert collect_sorted(filtered_df) == list(enumerate(known_lang_texts))


def test_training_samples_every_segment_of_long_text(tables):
    # Each language has one text made of ten single-letter segments. A single excerpt would cover at most two of them.
    alphabets = {"low": "abcdefghij", "high": "qrstuvwxyz"}
    rows = [
        (n, "".join(letter * 5000 for letter in alphabet), lang)
        for n, (lang, alphabet) in enumerate(alphabets.items())
    ]
    model = LanguageIdentifier.fit(
        tables.frame(DOCUMENTS_SCHEMA, rows), LanguageSettings(steps_per_language=15)
    )
    probs = model.shares(
        pa.array([letter * 50 for letter in alphabets["high"] + alphabets["low"]])
    )
    assert probs[:10, 0].min() > 0.9 and probs[10:, 1].min() > 0.9


def test_handles_edge_case_rows(tables, identifier):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 🙂"]),
        (None, generate_text(1)),
        (50, generate_text(2)),
        (50, generate_text(2)),
    ]
    docs = with_conflicting_columns(tables.frame(TEXTS_SCHEMA, rows))
    predictions = collect_sorted(identify_languages(docs, identifier))
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [(n, score) for n, lang, score in predictions if lang == "und"] == [
        (n, 0) for n in (0, 1, 2, 3, len(EDGE_CASE_TEXTS))
    ]
    filtered_df = drop_unidentified(docs, identifier, least_score=0.8, most_novelty=1)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (n,) for n, _, score in predictions if score >= 0.8
    ]


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(tables):
    docs = tables.frame(DOCUMENTS_SCHEMA, [(1, "word"), (2, "42")])
    untrained_model = LanguageIdentifier.fit(docs)
    assert collect_sorted(identify_languages(docs, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted(drop_unidentified(docs, untrained_model), "doc_id") == [(1,)]
