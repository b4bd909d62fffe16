"""Tokenize documents and split them into pieces of token ids, using a `tokenizers` vocabulary file."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from piptide.errors import SettingError
from piptide.functions.sql import project
from piptide.llm.batches import (
    to_byte_buffer,
    from_bytes,
    sizes_to_offsets,
    segment_ids,
    places,
    spans,
    split_text_batches,
)
from piptide.sources import files
from piptide.sources.checks import require_path

SEQUENCE_TOKENS, END_ID = 2048, 0
_TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_CALL = 4096
_SLICE_BYTES = 4 << 20
# Sentinel inserted between words so that word boundaries can be recovered from the token ids.
_SEPARATOR = "\x01"
# Used to detect whether a tokenizer preserves whitespace or depends on context across it.
_PROBE_TEXT = " It's  12 o'clock ,\tÉté\r\ńx \x0b- -\x0c中 文 New York. "
# Plain words contain only letters that Unicode normalisation and case conversion never turn into marks.
# `_CLOSING` is the trailing punctuation that may follow them.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_CLOSING = ".,;:!?"
# Used to detect whether a tokenizer is case-sensitive or merges words with their trailing punctuation.
_PUNCTUATED_PROBE_WORDS = "The THE, Mr. etc., Été! What?! Straße; Note: so... A. QUICKbrownFOXjumpsOVERlazyDOG?".split()


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word: (ASCII-lowercased stem, punctuation) for plain words, otherwise (word, '')."""
    stems = pc.ascii_rtrim(words, _CLOSING)
    stems = pc.if_else(pc.match_substring_regex(stems, _PLAIN_WORD), stems, None)
    data, offsets = to_byte_buffer(
        pc.if_else(stems.is_valid(), pc.ascii_lower(words), words)
    )
    split_offsets = offsets.repeat(2)[:-1]
    split_offsets[1::2] += pc.binary_length(pc.coalesce(stems, words)).to_numpy()
    return from_bytes(data, split_offsets).view(pa.string())


def _build_word_end_mask(tokenizer: tokenizers.Tokenizer) -> np.ndarray | None:
    """Return a mask of the token ids that end a word, or None unless every byte has an end-of-word token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab() if suffix else {}
    if not all(
        f"{byte}{suffix}" in vocabulary
        for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
    ):
        return None
    return (
        np.bincount(
            list(vocabulary.values()), [token.endswith(suffix) for token in vocabulary]
        )
        > 0
    )


class _Encoder:
    """Per-task tokenizer wrapper with a word-level cache.

    If the tokenizer drops whitespace and uses no context across it, a text's ids are the concatenated ids of its words.
    Each distinct word is then encoded only once, which is several times faster and gives the same ids. If it is also
    case-insensitive and splits off punctuation, 'Word', 'word' and 'word,' share a cache entry.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.divider = self._ids(_SEPARATOR)
        self.by_word = (
            self._ids(_PROBE_TEXT) == self._each(_PROBE_TEXT.split()).values.to_pylist()
        )
        parts = _split_trailing_punctuation(
            pa.array(_PUNCTUATED_PROBE_WORDS)
        ).to_pylist()
        self.by_stem = (
            self._each(_PUNCTUATED_PROBE_WORDS).values == self._each(parts).values
        )
        self.word_ends = _build_word_end_mask(self.tokenizer)
        self.words, self.word_ids = pa.array([], pa.string()), self._each([])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._ids(text) for text in texts], pa.list_(pa.uint32()))

    def _together(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one tokenizer call, falling back to `_each` if a word contains the separator's id."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join(words)), np.uint32)
        separator_positions = np.flatnonzero(np.isin(ids, self.divider))
        if len(self.divider) != 1 or len(separator_positions) != len(words) - 1:
            return self._each(words)
        sizes = np.diff(separator_positions, prepend=-1, append=len(ids)) - 1
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.delete(ids, separator_positions)
        )

    def _plain_together(self, words: list[str]) -> pa.ListArray:
        """Encode plain words in one call, splitting on end-of-word tokens and falling back to `_together`.

        This avoids separators, which would cost as much to encode as the words themselves.
        """
        if self.word_ends is not None:
            ids = np.array(self._ids(" ".join(words)), np.uint32)
            end_offsets = np.flatnonzero(self.word_ends[ids]) + 1
            if len(end_offsets) == len(words):
                return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)
        return self._together(words)

    def _learn(
        self, words: pa.Array, encode: Callable[[list[str]], pa.ListArray]
    ) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        word_batches = (
            word_list[span]
            for span in spans(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        )
        self.word_ids = pa.concat_arrays(
            chain([self.word_ids], map(encode, word_batches))
        )
        self.words = pa.concat_arrays([self.words, words])
        return np.arange(len(self.words) - len(words), len(self.words))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        # Evict the newest entries, since frequent words tend to be cached early.
        while (
            len(self.words) > _REMEMBERED_WORDS or self.words.nbytes > _REMEMBERED_BYTES
        ):
            self.words, self.word_ids = (
                array[: len(array) // 2] for array in (self.words, self.word_ids)
            )
        # Look up the cached words in the input, rather than the reverse, to build the smaller hash table.
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        cache_indices[misses[is_plain]] = self._learn(
            words.take(misses[is_plain]), self._plain_together
        )
        cache_indices[misses[~is_plain]] = self._learn(
            words.take(misses[~is_plain]), self._together
        )
        return self.word_ids.take(cache_indices)

    def _recall_by_stem(self, words: pa.Array) -> pa.ListArray:
        parts = _split_trailing_punctuation(words).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return self._each(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = (self._recall_by_stem if self.by_stem else self._recall)(
            words.dictionary
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, limit: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype(_TOKEN_ID_DTYPE, copy=False)
    doc_lengths = encoded.value_lengths().to_numpy() + 1
    piece_counts = -(-doc_lengths // limit)
    row_indices = segment_ids(piece_counts)
    piece_indices = places(piece_counts)
    piece_lengths = np.minimum(doc_lengths[row_indices] - piece_indices * limit, limit)
    columns = {
        "doc_id": doc_ids.take(row_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * limit,
        "length": piece_lengths,
    }
    return pa.record_batch(
        columns
        | {
            "ids": from_bytes(
                ids.view(np.uint8),
                sizes_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize,
            )
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row (doc_id, text), append `end_id`, and split the result into pieces of at most `limit` tokens.

    Returns doc_id, `piece` (zero-based index), `start` (token offset in the document), `length`, and `ids` packed as
    little-endian uint32. A null or empty text yields one piece containing only `end_id`. Rows are processed
    independently, so null and duplicate doc_ids pass through, and empty input gives empty output.
    """
    if limit < 1:
        raise SettingError(f"A piece needs room for at least 1 token, not {limit}")
    require_path(docs.sparkSession, tokenizer_path)
    tokenizer_json = files.read_bytes(docs.sparkSession, tokenizer_path).decode()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches, _SLICE_BYTES):
            encoder = encoder or _Encoder(tokenizer_json)
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), limit, end_id
            )

    texts = project(
        docs, doc_id="bigint(doc_id)", text="make_valid_utf8(coalesce(text, ''))"
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
