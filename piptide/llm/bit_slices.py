"""Bit-sliced Hamming distance search that compares 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from piptide.llm.batches import segment_ids, places, spans

WORD_BITS = 64
_ALL_ONES = ~np.uint64(0)
# Number of probe-to-block comparisons processed per batch.
_COMPARISONS_PER_BATCH = 1 << 15
# Number of bit planes between checks that prune blocks with no remaining candidates.
_PLANES_PER_CHECK = 8


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, WORD_BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[p, block]` is bit p of fingerprint 64 * block + lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % WORD_BITS))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < WORD_BITS,
        _ALL_ONES << first_lane.clip(0, WORD_BITS - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block. Return the matching comparisons' indices and lane masks.

    Row d of `counters` holds bit d of 64 distances. The counters are initialized to overflow at radius + 1, which
    clears the lane. Each step adds two planes using a carry-save adder.
    """
    num_bits = max(radius.bit_length(), 1)
    initial_count = 2**num_bits - 1 - radius
    counters = np.array(
        [
            np.full(
                len(probes), _ALL_ONES if initial_count >> bit & 1 else 0, np.uint64
            )
            for bit in range(num_bits)
        ]
    )
    indices = np.arange(len(probes))
    for plane in range(0, WORD_BITS, 2):
        diff_a, diff_b = (
            planes[p, blocks] ^ -(probes >> p & 1) for p in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for bit in range(1, num_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
    return indices, lane_masks


def find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of fingerprints within Hamming distance `radius`, within each contiguous bucket."""
    planes = to_bit_planes(fingerprints)
    next_indices = np.arange(1, len(fingerprints) + 1)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(
        next_indices < bucket_ends,
        (bucket_ends - 1) // WORD_BITS - next_indices // WORD_BITS + 1,
        0,
    )
    for span in spans(block_counts, _COMPARISONS_PER_BATCH):
        probe = span.start + segment_ids(block_counts[span])
        block = next_indices[probe] // WORD_BITS + places(block_counts[span])
        lane_masks = _lane_mask_from(
            next_indices[probe] - block * WORD_BITS
        ) & ~_lane_mask_from(bucket_ends[probe] - block * WORD_BITS)
        matched, lane_masks = _match_within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        match_index, lane = np.nonzero(_unpack_bits(lane_masks))
        yield probe[matched[match_index]], block[
            matched[match_index]
        ] * WORD_BITS + lane


def find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, using union-find on close pairs per bucket."""
    roots = np.arange(len(fingerprints))
    for a, b in find_close_pairs(fingerprints, bucket_sizes, radius):
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
