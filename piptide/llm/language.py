"""Language identification with a byte-level recurrent network, averaging per-byte probabilities over each text.

As in training, texts are split into consecutive windows and each window is processed bidirectionally. All windows
in a batch are processed together, so the cost per byte is independent of text length. The network can only predict
languages it was trained on, so other languages are detected by their fraction of unfamiliar trigrams.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, exists, make_valid_utf8, when

from piptide.functions.sql import aggregate, extend, literal, project
from piptide.llm.batches import to_byte_buffer, map_texts, segment_ids, places
from piptide.llm.gru import PAD_ID, ByteTagger
from piptide.llm.joins import salted_join_groups
from piptide.llm.spelling import find_common_trigrams, novelty
from piptide.llm.training_samples import (
    SAMPLING_HASH_EXPR,
    aggregate_by_doc_id,
    with_texts,
)
from piptide.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
LEAST_SCORE, MOST_NOVELTY = 0.4, 1 / 3
_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageSettings:
    """Network size, training sample limits and training hyperparameters."""

    hidden_size: int = 16
    window_bytes: int = 64
    # Sample limits, in whole documents: a hard overall cap and an approximate cap per language.
    training_rows: int = 50_000
    rows_per_language: int = 1000
    steps_per_language: int = 60
    batch_size: int = 64
    learning_rate: float = 0.03
    seed: int = 42


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    indices = np.arange(window_size)[:, None] + starts
    return np.where(indices < ends, data.take(indices, mode="clip"), np.intp(PAD_ID))


def _build_training_sample(docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Materialize a training sample stratified by language. The overall cap trims languages to similar row counts.

    A hash modulo the language's row count approximates each row's rank, which avoids sorting a language in one task.
    """
    doc_langs = aggregate_by_doc_id(docs.filter("lang IS NOT NULL"), lang="min(lang)")
    counts = materialize(aggregate(doc_langs, "lang", size="count(*)"), "languages")
    ranked = extend(
        salted_join_groups(doc_langs, counts, "lang", "doc_id"),
        place=f"pmod({SAMPLING_HASH_EXPR}, size)",
    )
    sampled = ranked.filter(f"place < {settings.rows_per_language}").orderBy(
        "place", "doc_id"
    )
    texts = with_texts(sampled.limit(settings.training_rows), docs).filter(
        col("text").rlike(_LETTER_PATTERN)
    )
    return materialize(
        project(texts, "doc_id", "lang", text="make_valid_utf8(text)"),
        "language-sample",
    )


def _sample_training_windows(
    sample: DataFrame, rows: pa.Table, window_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample a window at a random offset for each of `rows` (doc_id, bytes), collecting only the windows to the driver.

    About a quarter of the windows are shortened to mimic short texts and the final window of longer ones.
    """
    text_lengths = rows["bytes"].to_numpy()
    lengths = np.minimum(
        rng.integers(1, 4 * window_size, len(rows)).clip(max=window_size), text_lengths
    )
    starts = rng.integers(text_lengths - lengths, endpoint=True)
    spans = pa.table(
        {
            "doc_id": rows["doc_id"],
            "draw": np.arange(len(rows)),
            "start": starts,
            "length": lengths,
        }
    )
    joined = sample.join(
        broadcast(sample.sparkSession.createDataFrame(spans)), "doc_id"
    )
    windows = project(
        joined, "draw", window="substring(binary(text), int(start) + 1, int(length))"
    ).toArrow()
    data, offsets = to_byte_buffer(windows.sort_by("draw")["window"].combine_chunks())
    return _extract_windows(data, offsets[:-1], offsets[1:], window_size)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network, its class labels (languages in alphabetical order) and their common trigrams."""

    languages: tuple[str, ...]
    network: ByteTagger
    window_bytes: int
    familiar: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> Self:
        """Train on a bounded sample of the rows (doc_id, text, lang) with an id, a language and at least one letter."""
        sample = _build_training_sample(docs, settings)
        rng = np.random.default_rng(settings.seed)
        rows = (
            project(sample, "doc_id", "lang", bytes="octet_length(text)")
            .toArrow()
            .sort_by("doc_id")
        )
        languages, labels, counts = np.unique(
            rows["lang"].to_numpy(), return_inverse=True, return_counts=True
        )
        network = ByteTagger.initial(settings.hidden_size, len(languages), rng)
        if not len(languages):
            return cls((), network, settings.window_bytes, np.zeros(0, np.int32))

        lr_schedule = np.linspace(
            settings.learning_rate,
            0,
            settings.steps_per_language * len(languages),
            endpoint=False,
        )
        batch_indices = rng.integers(
            len(rows), size=(len(lr_schedule), settings.batch_size)
        )
        windows = _sample_training_windows(
            sample, rows.take(batch_indices.ravel()), settings.window_bytes, rng
        )
        network = network.trained(
            zip(np.split(windows, len(lr_schedule), axis=1), labels[batch_indices]),
            lr_schedule,
        )
        index_expr = f"array_position({literal(languages.tolist())}, lang) - 1"
        weighted = project(
            sample,
            "text",
            language=index_expr,
            share=f"1 / {literal(counts.tolist())}[int(language)]",
        )
        return cls(
            tuple(languages),
            network,
            settings.window_bytes,
            find_common_trigrams(weighted),
        )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probabilities as a (texts, languages) matrix. Empty texts get all zeros."""
        (data, offsets), window_size = to_byte_buffer(texts), self.window_bytes
        window_counts = -(-np.diff(offsets) // window_size)
        text_ids = segment_ids(window_counts)
        totals = np.zeros((len(texts), len(self.languages)))
        starts = offsets[text_ids] + places(window_counts) * window_size
        for batch_start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            probs = self.network.probabilities(
                _extract_windows(
                    data, starts[batch], offsets[text_ids[batch] + 1], window_size
                )
            )
            np.add.at(totals, text_ids[batch], probs.sum(axis=0).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            probs[:, 1:] = self.shares(texts)
        predicted = pa.array([UNDETERMINED_LANGUAGE, *self.languages]).take(
            probs.argmax(axis=1)
        )
        fields = [
            predicted,
            probs.max(axis=1).clip(max=1),
            novelty(texts, self.familiar),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "novelty"])

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted language (`lang_pred`), its mean probability (`score`) and trigram `novelty`.

        Texts are never truncated, and ties resolve to the first language alphabetically. Null texts and texts without
        letters get 'und' with score 0, as does every text if the training sample was empty.
        """
        valid_text = when(text.rlike(_LETTER_PATTERN), make_valid_utf8(text))
        return map_texts(
            self._verdicts, "lang_pred STRING, score DOUBLE, novelty DOUBLE", valid_text
        )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return doc_id, lang_pred and score for each row (doc_id, text). See `LanguageIdentifier.identify`.

    Null ids and duplicates pass through, and empty input gives empty output. Other columns are ignored, regardless of
    their names.
    """
    predictions = docs.select("doc_id", identifier.identify(col("text")).alias("found"))
    return predictions.select("doc_id", "found.lang_pred", "found.score")


def drop_unidentified(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    least_score: float = LEAST_SCORE,
    most_novelty: float = MOST_NOVELTY,
) -> DataFrame:
    """Filter to rows whose `text` contains a letter and is in a known language, leaving all columns unchanged.

    A row needs a score of at least `least_score` and a fraction of unfamiliar trigrams of at most `most_novelty`,
    which rejects other scripts, other languages and random letters. If the identifier was trained on no languages,
    every text that contains a letter is kept.
    """
    with_letters = docs.filter(col("text").rlike(_LETTER_PATTERN))
    if not identifier.languages:
        return with_letters
    prediction = array(identifier.identify(col("text")))
    return with_letters.filter(
        exists(
            prediction,
            lambda x: (x["score"] >= least_score) & (x["novelty"] <= most_novelty),
        )
    )
