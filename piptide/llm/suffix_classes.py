"""Find maximal periodic runs in sequences of word ids, using union-find over the suffix array.

Adjacent suffixes in the suffix array are merged in descending order of their longest common prefix (LCP), as in
Kruskal's algorithm. Each equivalence class keeps its positions sorted. When a union makes two positions adjacent and
their distance is at most the current LCP, the text repeats from the first position with that distance as its period.
That period is minimal, since a smaller one would already have placed a position between the two.
"""

from bisect import bisect
from collections.abc import Iterator

import numpy as np

from piptide.llm.batches import segment_ids, places

_CHUNK_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _refine_classes(classes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.unique(
        classes * (int(keys.max(initial=0)) + 1) + keys, return_inverse=True
    )[1]


def _find_repeated_ngrams(
    word_ids: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of n-grams that may repeat within their text, and an id per (text, n-gram) pair.

    Hashing is only a prefilter. The ids come from the words themselves, so hash collisions don't affect them.
    """
    text_ids = segment_ids(word_counts)
    starts = np.flatnonzero(
        np.repeat(word_counts, word_counts) - places(word_counts) >= ngram_size
    )
    hashes = text_ids.astype(np.uint64)
    for offset in range(min(ngram_size, len(word_ids))):
        hashes *= _HASH_MULTIPLIER
        hashes[: len(word_ids) - offset] += word_ids[offset:].astype(np.uint64)
    order = hashes[starts].argsort()
    ties = np.flatnonzero(np.diff(hashes[starts[order]]) == 0)
    starts = starts[np.union1d(order[ties], order[ties + 1])]
    ngram_ids = text_ids[starts]
    for offset in range(ngram_size):
        ngram_ids = _refine_classes(ngram_ids, word_ids[starts + offset])
    return starts, ngram_ids


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute each suffix's rank in sorted order by prefix doubling (Manber and Myers, 1993)."""
    ranks = np.unique(symbols, return_inverse=True)[1]
    prefix_length = 1
    while ranks.max(initial=0) < len(ranks) - 1:
        ranks = _refine_classes(
            ranks, np.pad(ranks[prefix_length:] + 1, (0, prefix_length))
        )
        prefix_length = 2 * prefix_length
    return ranks


def _compute_lcp_lengths(symbols: list[int], predecessors: list[int]) -> Iterator[int]:
    """Yield each suffix's LCP with its predecessor, or 0 (Kasai et al., 2001). The last symbol must be unique."""
    lcp = 0
    for position, predecessor in enumerate(predecessors):
        lcp = lcp - 1 if lcp and predecessor >= 0 else 0
        while (
            predecessor >= 0 and symbols[position + lcp] == symbols[predecessor + lcp]
        ):
            lcp += 1
        yield lcp


def lcp_edges(
    word_ids: np.ndarray, word_counts: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Return the LCP and positions of a text's adjacent suffixes that share at least `min_lcp` words, longest first.

    Suffixes are sorted as sequences of overlapping n-grams of that length. An n-gram that occurs once ends any common
    prefix, so consecutive unique n-grams collapse into one sentinel symbol. Ordinary prose leaves very little to sort.
    """
    starts, ngram_ids = _find_repeated_ngrams(word_ids, word_counts, min_lcp)
    breaks = np.flatnonzero(np.diff(starts, append=-1) != 1) + 1
    symbols = np.insert(ngram_ids, breaks, len(ngram_ids) + breaks)
    positions = np.insert(starts, breaks, -1)
    ranks = _compute_suffix_ranks(symbols)
    predecessors = np.append(-1, ranks.argsort())[ranks]
    lcps = np.fromiter(
        _compute_lcp_lengths(symbols.tolist(), predecessors.tolist()),
        np.int64,
        len(symbols),
    )
    edges = np.argsort(-lcps, kind="stable")[: np.count_nonzero(lcps)]
    columns = (
        lcps[edges] + min_lcp - 1,
        positions[edges],
        positions[predecessors[edges]],
    )
    return zip(*(column.tolist() for column in columns))


class SortedPositionSet:
    """A sorted set of positions, stored in chunks so that an insertion shifts few elements even in a large set."""

    __slots__ = ("chunks", "dividers", "size")

    def __init__(self, position: int):
        self.chunks = [[position]]
        self.dividers = []
        self.size = 1

    def add(self, position: int) -> list[int]:
        """Insert a new position and return [predecessor, position, successor], omitting any missing neighbour."""
        chunk_index = bisect(self.dividers, position)
        chunk = self.chunks[chunk_index]
        insert_index = bisect(chunk, position)
        chunk.insert(insert_index, position)
        window = chunk[max(insert_index - 1, 0) : insert_index + 2]
        if insert_index + 1 == len(chunk):
            window += self.dividers[chunk_index : chunk_index + 1]
        if len(chunk) >= 2 * _CHUNK_SIZE:
            self.chunks[chunk_index : chunk_index + 1] = (
                chunk[:_CHUNK_SIZE],
                chunk[_CHUNK_SIZE:],
            )
            self.dividers.insert(chunk_index, chunk[_CHUNK_SIZE])
        self.size += 1
        return window


def _find_run_seeds(
    edges: Iterator[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of each right-maximal repetition found while merging classes."""
    parents, classes = {}, {}

    def find_root(position: int) -> int:
        while position in parents:
            position = parents[position]
        return position

    for lcp, *endpoints in edges:
        small_root, large_root = map(find_root, endpoints)
        small_set, large_set = (
            classes.pop(root, None) or SortedPositionSet(root)
            for root in (small_root, large_root)
        )
        if small_set.size > large_set.size:
            small_root, large_root, small_set, large_set = (
                large_root,
                small_root,
                large_set,
                small_set,
            )
        parents[small_root], classes[large_root] = large_root, large_set
        new_positions = [position for chunk in small_set.chunks for position in chunk]
        for prev_position, position, next_position in zip(
            [-1, *new_positions], new_positions, [*new_positions[1:], np.inf]
        ):
            window = large_set.add(position)
            # A pair is newly adjacent only if it spans both classes and no later insertion will fall between them.
            if prev_position < window[0] < position <= window[0] + lcp:
                yield window[0], position - window[0] + lcp, position - window[0]
            if position < window[-1] < next_position and window[-1] <= position + lcp:
                yield position, window[-1] - position + lcp, window[-1] - position


def find_maximal_runs(
    word_ids: np.ndarray, word_counts: np.ndarray, least_length: int
) -> np.ndarray:
    """Return a (start, length, smallest period) row for each run of at least two periods and `least_length` words.

    `word_ids` holds the concatenated texts and `word_counts` their lengths. Starts are offsets into `word_ids`. Runs
    are sorted by start, then period.
    """
    # The suffixes starting at a run's first two periods share a prefix of at least half the run's length.
    seeds = np.fromiter(
        _find_run_seeds(lcp_edges(word_ids, word_counts, -(-least_length // 2))),
        (np.int64, 3),
    )
    start, length, period = seeds.T
    extends_left = (places(word_counts)[start] > 0) & (
        word_ids[start - 1] == word_ids[start + period - 1]
    )
    runs = seeds[~extends_left & (length >= least_length)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
