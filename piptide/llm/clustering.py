"""Exact k-means over quantised vectors, using stored bounds to skip most distance computations as centroids converge.

Vectors are never shuffled. They stay cached with their bounds (six bytes per centroid), and each round sends the
centroids to the executors and sums the components by cluster. The driver holds only the centroid history. All
arithmetic is on integers, so results are independent of partitioning and reproducible after an executor is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from piptide.errors import SettingError
from piptide.functions.sql import aggregate, literal, project
from piptide.llm.batches import to_byte_buffer, from_bytes
from piptide.llm.distance_bounds import (
    DistanceBounds,
    CentroidState,
    to_python_ints,
    assigned_centroid_distances,
    reassign_clusters,
)
from piptide.sources.tables import create_empty_df
from piptide.sources.workspace import materialize

QUANTISATION_SCALE = 256
_ASSIGNMENTS_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"
_BOUNDS_SCHEMA = "cluster INT, distances BINARY, rounds BINARY, effort INT"
# Partial sums are split into digits of this many bits so Spark can add them without overflow at any magnitude.
_DIGIT_BITS = 31
# Checkpoint interval for the bounds, which limits how many rounds are recomputed after a failure.
_ROUNDS_PER_TABLE = 8


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments (vec_id, `cluster`, squared `distance`) and per-round diagnostics.

    `history` holds the centroids (one per row) at initialisation and after each round. `measured` holds the number of
    distances computed in each round.
    """

    assignments: DataFrame
    history: list[np.ndarray]
    measured: list[int]


def _quantise_embeddings(batch: pa.RecordBatch, scale: float) -> np.ndarray:
    values = batch["embedding"].flatten().to_numpy().astype(np.float64)
    return np.floor(values * scale).reshape(len(batch), -1)


def _matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return from_bytes(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
    )


def _deserialise_bounds(batch: pa.RecordBatch, num_centroids: int) -> DistanceBounds:
    if "cluster" not in batch.schema.names:
        return DistanceBounds.unknown(len(batch), num_centroids)
    dtypes = {"distances": np.float32, "rounds": np.uint16}
    matrices = (
        to_byte_buffer(batch[name])[0].view(dtype).reshape(-1, num_centroids)
        for name, dtype in dtypes.items()
    )
    return DistanceBounds(batch["cluster"].to_numpy(), *matrices)


def _assign_clusters(
    batches: Iterator[pa.RecordBatch],
    positions: CentroidState,
    scale: float,
    last: bool,
) -> Iterator:
    """Assign vectors to clusters and yield their updated bounds, or their squared distances if `last` is set."""
    for batch in filter(len, batches):
        points = _quantise_embeddings(batch, scale)
        bounds, distance_counts = reassign_clusters(
            points, _deserialise_bounds(batch, len(positions.centroids)), positions
        )
        if last:
            sq_distances = assigned_centroid_distances(
                points, bounds.cluster, positions
            )
            fits_int64 = sq_distances < 2**63
            distance = pa.array(
                np.where(fits_int64, sq_distances, 0).astype(np.int64), mask=~fits_int64
            )
            yield pa.record_batch(
                [batch["vec_id"], bounds.cluster, distance],
                ["vec_id", "cluster", "distance"],
            )
        else:
            columns = [
                batch["vec_id"],
                batch["embedding"],
                bounds.cluster,
                *map(_matrix_to_binary, bounds[1:]),
                distance_counts,
            ]
            yield pa.record_batch(
                columns,
                ["vec_id", "embedding", "cluster", "distances", "rounds", "effort"],
            )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int], scale: float
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-cluster component sums, vector counts and distance counts as signed digits by `cell`."""
    totals = np.zeros(shape, object)
    for batch in filter(len, batches):
        terms = np.column_stack(
            [
                _quantise_embeddings(batch, scale),
                np.ones(len(batch)),
                batch["effort"].to_numpy(),
            ]
        )
        terms = (
            terms.astype(np.int64)
            if np.abs(terms).max() < 2**62 / len(batch)
            else to_python_ints(terms)
        )
        cluster = batch["cluster"].to_numpy()
        cluster_ids, sizes = np.unique(cluster, return_counts=True)
        totals[cluster_ids] += np.add.reduceat(
            terms[cluster.argsort()], sizes.cumsum() - sizes
        ).astype(object)
    signs = np.sign(totals.ravel())
    remaining = np.abs(totals.ravel())
    for digit_index in count():
        if not len(cells := np.flatnonzero(remaining)):
            return
        digits = (signs * (remaining % 2**_DIGIT_BITS))[cells].astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), digit_index), "digit": digits}
        )
        remaining >>= _DIGIT_BITS


def _update_centroids(
    assignments: DataFrame, centroids: np.ndarray, scale: float
) -> tuple[np.ndarray, int]:
    """Return the updated centroids and the number of distances computed during assignment."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    sum_partition = partial(_compute_partial_sums, shape=totals.shape, scale=scale)
    digits = assignments.mapInArrow(
        sum_partition, "cell BIGINT, place BIGINT, digit BIGINT"
    )
    for cell, digit_index, digit in aggregate(
        digits, "cell", "place", digit="sum(digit)"
    ).collect():
        totals.flat[cell] += digit << _DIGIT_BITS * digit_index
    sums, sizes = totals[:, :-2], totals[:, -2:-1]
    return (
        np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids),
        totals[:, -1].sum(),
    )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    scale: float = QUANTISATION_SCALE,
) -> ClusteringResult:
    """Run k-means on rows (vec_id, embedding), quantising each component x to floor(scale * x).

    Centroids 0, 1, ... are initialised to the vectors with the smallest SHA-256 of '<seed>:<vec_id>'. Each round
    assigns every vector to its nearest centroid, breaking ties by lowest index, and moves each centroid to the floor
    of its vectors' mean. Empty clusters keep their centroid. A final assignment pass follows the last round.

    A vector is excluded if it is null, does not have `dimensions` components, or has a component that is null or not
    finite after scaling. Duplicate rows are all counted, and rows with a null id are picked last as initial centroids.
    The number of clusters is capped at the number of vectors, and empty input gives empty output. A distance that
    overflows 64 bits is returned as null. Other columns are ignored, regardless of their names.
    """
    if min(dimensions, clusters) < 1 or not 0 <= rounds < 2**16:
        raise SettingError(
            f"Need a dimension, a cluster and 0 to 65535 rounds, not {dimensions, clusters, rounds}"
        )
    is_finite = (
        f"forall(embedding, x -> abs(x * {literal(float(scale))}) < double('inf'))"
    )
    state = project(vectors, vec_id="bigint(vec_id)", embedding="embedding")
    state = state.filter(f"size(embedding) = {dimensions} AND {is_finite}")
    sample_order = expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    initial_centroids = (
        state.orderBy(sample_order, "embedding")
        .limit(clusters)
        .toArrow()
        .combine_chunks()
    )
    if not len(initial_centroids):
        return ClusteringResult(
            create_empty_df(vectors.sparkSession, _ASSIGNMENTS_SCHEMA),
            [np.zeros((0, dimensions), object)],
            [],
        )

    history = [
        to_python_ints(_quantise_embeddings(initial_centroids.to_batches()[0], scale))
    ]
    distance_counts = []
    state_schema = f"{state.schema.toDDL()}, {_BOUNDS_SCHEMA}"
    cached_dfs = []

    def run_assignment(df: DataFrame, last: bool) -> DataFrame:
        assign = partial(
            _assign_clusters,
            positions=CentroidState.after(history),
            scale=scale,
            last=last,
        )
        return df.mapInArrow(assign, _ASSIGNMENTS_SCHEMA if last else state_schema)

    try:
        for round_number in range(1, rounds + 1):
            state = run_assignment(state, last=False)
            state = (
                state.persist()
                if round_number % _ROUNDS_PER_TABLE
                else materialize(state, "bounds")
            )
            cached_dfs.append(state)
            centroids, distance_count = _update_centroids(
                state.select("embedding", "cluster", "effort"), history[-1], scale
            )
            history.append(centroids)
            distance_counts.append(distance_count)
            if len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
        return ClusteringResult(
            materialize(run_assignment(state, last=True), "clusters"),
            history,
            distance_counts,
        )
    finally:
        for df in cached_dfs:
            df.unpersist()


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add the sum of squared distances per cluster (`cluster_inertia`) and overall (`inertia`).

    A sum is null if it or any of its distances overflows 64 bits.
    """
    inertia_expr = "if(count(distance) = count(*), try_sum(distance), NULL)"
    # Small enough to broadcast: one row per cluster.
    per_cluster = broadcast(
        aggregate(assignments, "cluster", cluster_inertia=inertia_expr)
    )
    inertia = lit(aggregate(assignments, inertia=inertia_expr).first().inertia).cast(
        "bigint"
    )
    return assignments.join(per_cluster, "cluster").withColumn("inertia", inertia)
