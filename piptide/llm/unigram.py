"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A text is encoded as the piece sequence with the highest total log score. If two adjacent bytes never occur together in
a piece, every segmentation has a boundary between them. Texts are split at these boundaries, and Viterbi runs once per
distinct segment in a batch, vectorised across segments.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from piptide.errors import ModelError
from piptide.functions.sql import project
from piptide.llm.batches import (
    to_byte_buffer,
    from_bytes,
    sizes_to_offsets,
    places,
    runs,
    spans,
    split_text_batches,
)
from piptide.llm.trie import DoubleArrayTrie
from piptide.sources import files
from piptide.sources.checks import require_path

SPACE_MARKER = "▁"
# A character encoded with byte fallback scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 16
_DECODE_BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary: each id's surface bytes, log score and byte-fallback flag, plus a trie for piece lookup.

    `joined[a, b]` is true if byte b directly follows byte a in some piece. With `leading_space`, a space is prepended
    to every non-empty text, so that its first word is tokenized like any other.
    """

    surfaces: pa.BinaryArray
    scores: np.ndarray
    is_byte: np.ndarray
    trie: DoubleArrayTrie
    joined: np.ndarray
    leading_space: bool

    @classmethod
    def of(
        cls,
        pieces: Sequence[str | int | None],
        scores: Sequence[float],
        leading_space: bool = True,
    ) -> Self:
        """Build a model from one entry per id: a piece's text, a fallback byte value, or None for a control token."""
        fallback_ids = {
            bytes([piece]): piece_id
            for piece_id, piece in enumerate(pieces)
            if isinstance(piece, int)
        }
        if len(fallback_ids) != 256:
            raise ModelError(
                f"The vocabulary needs a fallback piece for each of the 256 bytes; it has {len(fallback_ids)}"
            )
        text_pieces = {
            piece_id: piece
            for piece_id, piece in enumerate(pieces)
            if isinstance(piece, str)
        }
        text_piece_ids = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece_id, piece in text_pieces.items()
        }

        # Round to float32 so that sums are exact in float64 and equal scores are true ties.
        scores = np.array(scores, np.float32).astype(np.float64)
        fallback_score = scores[list(text_pieces)].min(initial=0.0) - FALLBACK_PENALTY
        surfaces = [b""] * len(pieces)
        joined = np.zeros((256, 256), bool)
        for surface, piece_id in fallback_ids.items():
            is_continuation_byte = surface[0] & 0xC0 == 0x80
            surfaces[piece_id], scores[piece_id] = surface, (
                0.0 if is_continuation_byte else fallback_score
            )
        for surface, piece_id in text_piece_ids.items():
            surfaces[piece_id], joined[list(surface[:-1]), list(surface[1:])] = (
                surface,
                True,
            )
        is_byte = np.array([isinstance(piece, int) for piece in pieces])
        trie = DoubleArrayTrie.of(fallback_ids | text_piece_ids)
        return cls(
            pa.array(surfaces, pa.binary()),
            scores,
            is_byte,
            trie,
            joined,
            leading_space,
        )

    def _last_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return Viterbi backpointers: the last piece on the best path from the segment start to each position.

        Ties go to the longest piece.
        """
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int32)
        depths = places(np.diff(offsets)).astype(np.int32)
        positions_by_depth = np.argsort(depths, kind="stable")
        for chunk_start in range(0, len(data), _LATTICE_BYTES):
            starts = positions_by_depth[chunk_start : chunk_start + _LATTICE_BYTES]
            edges = np.hstack(
                list(
                    self.trie.prefixes(
                        data, starts, offsets[offsets.searchsorted(starts, "right")]
                    )
                )
            )
            start_indices, edge_ends, piece_ids = edges.take(
                np.argsort(edges[0], kind="stable"), axis=1
            )
            edge_starts = starts[start_indices]
            edge_scores = self.scores[piece_ids]
            # Edges starting at the same depth in their segments have distinct ends, so they can be relaxed together.
            for level in runs(depths[edge_starts]):
                ends = edge_ends[level]
                path_scores = (
                    edge_scores[level] + best_scores[edge_starts[level]]
                    if depths[edge_starts[level.start]]
                    else edge_scores[level]
                )
                is_better = path_scores > best_scores[ends]
                ends = ends[is_better]
                best_scores[ends], backpointers[ends] = (
                    path_scores[is_better],
                    piece_ids[level][is_better],
                )
        return backpointers

    def _best_paths(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(segments)
        backpointers = self._last_pieces(data, offsets)
        piece_lengths = pc.binary_length(self.surfaces).to_numpy()
        on_path = np.zeros(len(backpointers), bool)
        positions = offsets[1:]
        on_path[0] = True
        while len(positions):
            on_path[positions] = True
            positions = positions - piece_lengths[backpointers[positions]]
            positions = positions[~on_path[positions]]
        boundaries = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            boundaries.searchsorted(offsets), backpointers[boundaries[1:]]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(texts)
        if self.leading_space:
            is_non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(is_non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_bytes(data, boundaries).dictionary_encode()
        ids = self._best_paths(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)),
            ids.values,
            mask=texts.is_null(),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = to_byte_buffer(
            self.surfaces.take(
                pa.array(
                    flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces))
                )
            )
        )
        texts = from_bytes(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        if self.leading_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(ids.is_valid(), texts, None)


def load_unigram_model(spark: SparkSession, path: str) -> UnigramModel:
    """Load a SentencePiece model file. The model must have byte fallback and must not normalise text.

    BPE models store merge ranks instead of log scores, so their ranks are converted to log probabilities by Zipf's law.
    """
    require_path(spark, path)
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=files.read_bytes(spark, path)
    )
    probe = "Ａ  a "
    normalised = processor.normalize(probe).replace(SPACE_MARKER, " ")
    if normalised.removeprefix(" ") != probe:
        raise ModelError(f"{path} normalises text, which decoding couldn't undo")

    def parse_piece(piece_id: int) -> str | int | None:
        if (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            return None
        return (
            int(processor.id_to_piece(piece_id)[1:-1], 16)
            if processor.is_byte(piece_id)
            else processor.id_to_piece(piece_id)
        )

    pieces = [parse_piece(piece_id) for piece_id in range(len(processor))]
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(processor))]
    )
    if (scores == scores.round()).all():
        ranked_ids = [
            piece_id
            for piece_id in np.argsort(-scores, kind="stable")
            if isinstance(pieces[piece_id], str)
        ]
        ranks = np.arange(1, len(ranked_ids) + 1)
        scores[ranked_ids] = -np.log(ranks * (1 / ranks).sum())
    return UnigramModel.of(pieces, scores, leading_space=normalised != probe)


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each row (doc_id, text) into piece `ids`, with `log_score`, a `fallback_bytes` count and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text byte for byte. This should always hold, since a literal
    space marker in the text is encoded with byte fallback. Null text gives null ids, empty text gives an empty array,
    and both score 0. Texts are never truncated. Ties go to the path with the longest final piece. Rows are processed
    independently, so null and duplicate doc_ids pass through, and empty input gives empty output. Other columns are
    ignored, regardless of name.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids = model.encode(batch["text"])
            flat_ids = ids.flatten().to_numpy()
            row_indices = ids.value_parent_indices().to_numpy()
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "log_score": np.bincount(
                    row_indices, model.scores[flat_ids], len(ids)
                ).astype(np.float64),
                "fallback_bytes": np.bincount(
                    row_indices[model.is_byte[flat_ids]], minlength=len(ids)
                ),
                "round_trip": pc.equal(model.decode(ids), batch["text"]).fill_null(
                    True
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, ids ARRAY<INT>, log_score DOUBLE, fallback_bytes BIGINT, round_trip BOOLEAN"
    return project(docs, doc_id="bigint(doc_id)", text="binary(text)").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row (doc_id, ids) into `text`, converting space markers to spaces and removing the prepended one.

    A null `ids` array gives null text. Control, null and unknown ids are skipped. Invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in spans(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_IDS
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][span],
                        "text": model.decode(batch["ids"][span]),
                    }
                )

    typed = project(encoded, doc_id="bigint(doc_id)", ids="CAST(ids AS ARRAY<INT>)")
    return project(
        typed.mapInArrow(decode_batches, "doc_id BIGINT, text BINARY"),
        "doc_id",
        text="make_valid_utf8(string(text))",
    )
