"""Near-duplicate detection with SimHash (Charikar, 2002), linking every fingerprint pair within a Hamming radius.

If the 64 bits are split into radius + 1 bands, two fingerprints within the radius match on at least one band (Manku et
al., 2007), so only fingerprints in the same bucket of a band are compared. Buckets too large for one task are split
recursively on their remaining bits in the same way, which also preserves every matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from piptide.errors import SettingError
from piptide.functions.sql import aggregate, array, extend, project
from piptide.llm.batches import map_texts
from piptide.llm.bit_slices import WORD_BITS, find_component_roots
from piptide.llm.components import connected_components
from piptide.llm.joins import (
    broadcast_if_small,
    select_texts_with_id,
    salted_join_groups,
    filter_kept_documents,
)
from piptide.sources.workspace import materialize

SHINGLE_WORDS, RADIUS, SEED = 3, 2, 42
MAX_BUCKET_ROWS = 32_768
_HASH_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ("mask", "bucket")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(WORD_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, WORD_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def fingerprint(text_col: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a BIGINT: the bits set in more than half of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
    is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(hash_batch, "BIGINT", text_col.cast("binary"))


def _refine_masks(mask: int, radius: int) -> str:
    """Return a SQL array of masks, each extending `mask` with one of the radius + 1 bands of its unset bits."""
    unset_bits = [bit for bit in range(WORD_BITS) if not mask >> bit & 1]
    refined_masks = {
        mask % 2**WORD_BITS | sum(1 << bit for bit in unset_bits[band :: radius + 1])
        for band in range(radius + 1)
    }
    return array(
        f"{np.uint64(refined_mask).view(np.int64)}L"
        for refined_mask in sorted(refined_masks)
    )


def _assign_buckets(
    distinct_df: DataFrame, radius: int, max_bucket_rows: int
) -> DataFrame:
    """Replicate rows per `mask` and assign a `bucket`, so that any two fingerprints within `radius` share a bucket."""
    pending_df, masks, completed_dfs = extend(distinct_df, mask="0L"), [0], []
    while True:
        when_clauses = " ".join(
            f"WHEN {mask}L THEN {_refine_masks(mask, radius)}" for mask in masks
        )
        bucketed_df = project(
            pending_df,
            "fingerprint",
            "node",
            mask=f"explode(CASE mask {when_clauses} END)",
        )
        # Deduplicate at deeper levels, where different masks can refine to the same mask.
        bucketed_df = extend(
            bucketed_df.distinct() if completed_dfs else bucketed_df,
            bucket="fingerprint & mask",
        )
        oversized_df = (
            aggregate(bucketed_df, *_BUCKET_KEYS, size="count(*)")
            .filter(f"size > {max_bucket_rows}")
            .drop("size")
        )
        oversized_df = materialize(oversized_df, "crowded-buckets")
        # Safe to collect: there are at most (radius + 1) ** depth masks, regardless of corpus size.
        masks = [
            row["mask"] for row in oversized_df.select("mask").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        oversized_df = broadcast_if_small(oversized_df)
        completed_dfs.append(
            bucketed_df.join(oversized_df, list(_BUCKET_KEYS), "left_anti")
        )
        pending_df = materialize(
            bucketed_df.join(oversized_df, list(_BUCKET_KEYS), "left_semi"),
            "crowded-fingerprints",
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted (mask, bucket, fingerprint, node) rows at bucket boundaries, yielding columns and bucket sizes."""
    buffer = np.zeros((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        bucket_ends = (
            np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        )
        if len(bucket_ends):
            yield buffer[:, : bucket_ends[-1]], np.diff(bucket_ends, prepend=0)
            buffer = buffer[:, bucket_ends[-1] :]
    yield buffer, np.array([buffer.shape[1]])


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row, forming a spanning forest of each bucket's near-duplicate graph."""
    for columns, sizes in _iter_complete_buckets(batches):
        fingerprints, nodes = columns[2:, np.repeat(sizes > 1, sizes)]
        if len(nodes):
            roots = nodes[
                find_component_roots(
                    fingerprints.astype(np.uint64), sizes[sizes > 1], radius
                )
            ]
            yield pa.record_batch(
                {"a": nodes[roots != nodes], "b": roots[roots != nodes]}
            )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = RADIUS,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add `component_id`, the smallest doc_id in each row's connected component.

    The input must be materialized and have a unique doc_id and a fingerprint. Fingerprints are deduplicated first, so
    any number of copies costs one row in the search.
    """
    if radius < 0 or max_bucket_rows < 2**radius:
        raise SettingError(
            f"Need a radius from 0 and buckets of at least 2 ** radius rows: {radius}, {max_bucket_rows}"
        )
    distinct_df = materialize(
        aggregate(
            fingerprints_df, "fingerprint", node="bigint(min(doc_id))", size="count(*)"
        ),
        "distinct",
    )
    bucketed_df = _assign_buckets(distinct_df, radius, max_bucket_rows).select(
        *_BUCKET_KEYS, "fingerprint", "node"
    )
    sorted_df = bucketed_df.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "node"
    )
    edges_df = materialize(
        sorted_df.mapInArrow(
            partial(_find_spanning_edges, radius=radius), "a BIGINT, b BIGINT"
        ),
        "links",
    )

    labelled_df = distinct_df.join(
        connected_components(edges_df), "node", "left"
    ).filter("size > 1 OR component IS NOT NULL")
    components_df = materialize(
        project(
            labelled_df, "fingerprint", "size", least_id="coalesce(component, node)"
        ),
        "components",
    )
    joined_df = salted_join_groups(
        fingerprints_df, components_df, "fingerprint", "doc_id", "left"
    )
    return project(
        joined_df, *fingerprints_df.columns, component_id="coalesce(least_id, doc_id)"
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the fingerprint, row count (`repeats`) and component_id of each document (doc_id, text).

    Texts are never truncated. Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null
    id are omitted. Rows that share an id count as one document; if their texts differ, the smallest fingerprint is
    used. Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    hashed_df = select_texts_with_id(docs_df).select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints_df = aggregate(
        hashed_df, "doc_id", fingerprint="min(fingerprint)", repeats="count(*)"
    )
    return cluster_fingerprints(materialize(fingerprints_df, "fingerprints"), radius)


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Remove near duplicates, keeping one row for the smallest id in each component and all rows with a null id.

    All columns are returned unchanged, regardless of name.
    """
    flagged_df = extend(
        find_near_duplicates(docs_df, shingle_words, radius),
        kept="doc_id = component_id",
    )
    duplicates_df = materialize(
        flagged_df.filter("NOT kept OR repeats > 1"), "near-copies"
    )
    return filter_kept_documents(
        docs_df, duplicates_df, fingerprint(col("text"), shingle_words)
    )
