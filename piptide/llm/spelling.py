"""Measure how much of a text's spelling is out of vocabulary relative to a reference sample.

A classifier always predicts one of its training languages. To detect text in none of them, this module computes the
fraction of its byte trigrams that are unknown. Trigrams are taken from lower-cased words, including word boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from piptide.functions.sql import aggregate
from piptide.llm.batches import SMALL_SLICE_BYTES, segment_ids, split_text_batches
from piptide.llm.lexicon import normalise_letters

# A trigram is known if it occurs in at least this fraction of any one language's texts.
_MIN_TRIGRAM_SHARE = 0.002
_SPACE = ord(" ")


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter byte, and each text's start offset followed by the final end offset."""
    data, offsets = normalise_letters(texts)
    padded = np.insert(data, offsets, _SPACE).astype(np.int32)
    letter_positions = np.flatnonzero(padded[1:-1] != _SPACE)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[letter_positions]
    return trigrams, letter_positions.searchsorted(offsets + np.arange(len(offsets)))


def _compute_trigram_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SMALL_SLICE_BYTES):
        trigrams, offsets = _extract_trigrams(batch["text"])
        pairs = np.sort(segment_ids(np.diff(offsets)) << 24 | trigrams)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        occurrences = pa.table(
            batch.drop_columns("text").take(pairs >> 24)
        ).append_column("triple", [pairs & 0xFFFFFF])
        yield from occurrences.group_by(
            ["language", "triple"], use_threads=False
        ).aggregate([("share", "sum")]).to_batches()


def find_common_trigrams(sample_df: DataFrame) -> np.ndarray:
    """Return the sorted trigrams that are common in at least one language. There are at most 2^24.

    Each input row needs a valid `text`, a numeric `language` id, and the text's `share` of that language's rows.
    """
    weights_df = sample_df.mapInArrow(
        _compute_trigram_weights, "language BIGINT, triple BIGINT, share_sum DOUBLE"
    )
    shares_df = aggregate(
        weights_df, "language", "triple", share="round(sum(share_sum), 9)"
    )
    common_df = (
        shares_df.filter(f"share >= {_MIN_TRIGRAM_SHARE}").select("triple").distinct()
    )
    return np.sort(common_df.toArrow()["triple"].to_numpy()).astype(np.int32)


def novelty(texts: pa.Array, known_trigrams: np.ndarray) -> np.ndarray:
    """Return the fraction of each valid text's trigrams that are unknown, or 0 for a text without letters."""
    is_known, (trigrams, offsets) = np.zeros(1 << 24, bool), _extract_trigrams(texts)
    is_known[known_trigrams] = True
    return np.diff(
        np.flatnonzero(~is_known[trigrams]).searchsorted(offsets)
    ) / np.maximum(np.diff(offsets), 1)
