"""Exact top-k maximum inner product search over quantised vectors.

Candidates are partitioned into a bounded number of cells by nearest centre. Large cells are split into shards of
bounded size, and each shard's ball tree is built once and materialized. The search runs in rounds: a query first probes
its most promising shard, and each later round raises its total number of probes sixteenfold. Results are merged between
rounds, and the query's kth best score becomes its pruning threshold: the query is routed only to cells whose bounding
ball can beat that score, and their trees prune against it from the start.

Only the cells' bounding balls are broadcast, so the query set can be as large as the candidate set. If the vectors
are not clustered, nothing is pruned and every query still probes every shard.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from piptide.errors import InputError, SettingError
from piptide.functions.sql import (
    aggregate,
    with_columns_no_pushdown,
    extend,
    literal,
    project,
)
from piptide.llm.ball_tree import MAX_SCORE, BallTreeNode, TopKSearch, pad_radius
from piptide.llm.batches import sizes_to_offsets, segment_ids, places
from piptide.llm.cells import CellIndex, farthest_first_centres, nearest_cells
from piptide.llm.joins import salted_join_groups
from piptide.operators.partitioning import repartition_by_keys
from piptide.sources.tables import create_empty_df
from piptide.sources.workspace import materialize

QUANTISATION_SCALE = 256
# Target number of vector components per shard (16 MB) and of queries per block.
SHARD_VALUES, BLOCK_ROWS = 1 << 21, 4096
# Bounds on the cell count (otherwise about one per shard), and the sample size, in components, for choosing centres.
LEAST_CELLS = 16
MOST_CELLS = 1024
SAMPLE_VALUES = 1 << 19
_WAVE_GROWTH, _ROUTED_AT_ONCE = 16, 1024
_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_TREE_SCHEMA = (
    "node BIGINT, vec_id BIGINT, radius DOUBLE, vector ARRAY<DOUBLE>, shard BIGINT"
)


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and the quantised `vector` of valid rows. Integers are stored as doubles to avoid overflow."""
    scaled_df = with_columns_no_pushdown(
        df.select("vec_id", "embedding"),
        v=f"transform(embedding, x -> x * {literal(scale)})",
    )
    valid_df = scaled_df.filter(
        "vec_id IS NOT NULL AND forall(v, x -> abs(x) < double('inf'))"
    )
    floor_expr = f"transform(v, x -> if(abs(x) < {2**52}D, double(floor(x)), x))"
    return aggregate(
        project(valid_df, vec_id="bigint(vec_id)", vector=floor_expr),
        "vec_id",
        vector="max(vector)",
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[segment_ids(sizes), places(sizes)] = vectors.flatten().to_numpy()
    return matrix


def _apply_vector_udf(
    func: Callable[..., pa.Array], result_type: str, dim: int, *extra_columns: str
) -> Column:
    """Apply `func` as an Arrow UDF to batches of `vector`, passed as a matrix, and any extra columns."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        offsets = range(0, len(columns[0]), _ROUTED_AT_ONCE)
        batches = (
            [column.slice(offset, _ROUTED_AT_ONCE) for column in columns]
            for offset in offsets
        )
        return pa.concat_arrays(
            [
                func(_to_matrix(vectors, dim), *map(np.asarray, rest))
                for vectors, *rest in batches
            ]
        )

    return arrow_udf(apply_in_batches, result_type).asNondeterministic()(
        "vector", *extra_columns
    )


def _build_index(
    candidates_df: DataFrame, num_candidates: int, dim: int
) -> tuple[CellIndex, DataFrame]:
    """Partition the candidates into cells, and return the cell index and each shard's materialized ball tree."""
    sample = (
        candidates_df.orderBy(xxhash64("vec_id"))
        .limit(max(SAMPLE_VALUES // dim, LEAST_CELLS))
        .toArrow()
    )
    num_cells = min(
        max(math.ceil(num_candidates * dim / SHARD_VALUES), LEAST_CELLS), MOST_CELLS
    )
    centres = farthest_first_centres(
        _to_matrix(sample["vector"].combine_chunks(), dim), num_cells
    )
    nearest_cell = _apply_vector_udf(
        partial(nearest_cells, centres=centres), "cell BIGINT, distance DOUBLE", dim
    )
    assigned_df = materialize(
        candidates_df.withColumn("home", nearest_cell).select(
            "vec_id", "vector", "home.*"
        ),
        "cells",
    )

    cell_stats_df = aggregate(
        assigned_df,
        "cell",
        size="count(*)",
        reach="max(distance)",
        least_id="min(vec_id)",
    )
    cell_ids, sizes, radii, min_ids = (
        column.to_numpy() for column in cell_stats_df.toArrow().sort_by("cell").columns
    )
    shard_counts = np.bincount(
        cell_ids, np.ceil(sizes * dim / SHARD_VALUES), len(centres)
    ).astype(np.int64)
    offset_expr, count_expr = (
        f"{literal(values.tolist())}[int(cell)]"
        for values in (sizes_to_offsets(shard_counts), shard_counts)
    )
    sharded_df = project(
        assigned_df,
        "vec_id",
        "vector",
        shard=f"{offset_expr} + pmod(xxhash64(vec_id), {count_expr})",
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        rows = BallTreeNode.of(
            shard["vec_id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks(), dim),
        ).as_rows()
        return rows.append_column(
            "shard", pa.repeat(shard["shard"][0], len(rows))
        ).combine_chunks()

    trees_df = materialize(
        repartition_by_keys(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(build_tree, _TREE_SCHEMA),
        "trees",
    )
    return (
        CellIndex(
            centres[cell_ids],
            pad_radius(radii, centres[cell_ids]),
            min_ids,
            shard_counts[cell_ids],
        ),
        trees_df,
    )


def _route_queries(
    queries_df: DataFrame, kth_best_df: DataFrame, cell_index: CellIndex, turns: range
) -> DataFrame:
    """Return a row per query and `shard` to probe in `turns`, with the kth best match so far as the threshold."""
    threshold_exprs = {
        "floor": f"coalesce(score, {-MAX_SCORE - 1}L)",
        "floor_id": "coalesce(vec_id, 0)",
    }
    bounded_df = project(
        queries_df.join(kth_best_df, "query_id", "left"),
        "query_id",
        "vector",
        **threshold_exprs,
    )
    visits_type = (
        "ARRAY<STRUCT<base: BIGINT, count: BIGINT, first: BIGINT, last: BIGINT>>"
    )
    visits = _apply_vector_udf(
        partial(cell_index.visits, turns=turns),
        visits_type,
        cell_index.centres.shape[1],
        *threshold_exprs,
    )
    cell_visits_df = materialize(
        bounded_df.withColumn("visits", visits), "visits"
    ).selectExpr(*bounded_df.columns, "inline(visits)")
    # Queries start at different shards of a cell, so the first round is balanced across all of them.
    shard_expr = "base + (pmod(xxhash64(query_id), count) + step) % count"
    return project(
        extend(cell_visits_df, step="explode(sequence(first, last))"),
        *bounded_df.columns,
        shard=shard_expr,
    )


def _search_shards(
    routed_df: DataFrame, trees_df: DataFrame, dim: int, k: int
) -> DataFrame:
    """Search each query's assigned shards. A shard's queries are split into blocks, each with a copy of the tree."""

    def search_block(block: pa.Table, tree: pa.Table) -> pa.Table:
        if not (len(block) and len(tree)):
            return pa.table({})
        query_ids, thresholds, threshold_ids = (
            block[name].to_numpy() for name in ("query_id", "floor", "floor_id")
        )
        search = TopKSearch(
            query_ids,
            _to_matrix(block["vector"].combine_chunks(), dim),
            thresholds,
            threshold_ids,
            k,
        )
        return pa.table(
            list(search.run(BallTreeNode.from_rows(tree))),
            names=["query_id", "vec_id", "score"],
        )

    blocks_df = aggregate(
        routed_df, "shard", size="count(*)", blocks=f"ceil(count(*) / {BLOCK_ROWS})"
    )
    blocks_df = materialize(blocks_df, "blocks")
    queries_df = extend(
        salted_join_groups(routed_df, blocks_df, "shard", "query_id"),
        block="pmod(xxhash64(query_id, shard), blocks)",
    )
    replicas_df = extend(
        trees_df.join(blocks_df, "shard"), block="explode(sequence(0L, blocks - 1))"
    )
    queries_df, replicas_df = (
        repartition_by_keys(df.drop("size", "blocks"), "shard", "block")
        for df in (queries_df, replicas_df)
    )
    return (
        queries_df.groupBy("shard", "block")
        .cogroup(replicas_df.groupBy("shard", "block"))
        .applyInArrow(search_block, _MATCHES_SCHEMA)
    )


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 5,
    scale: float = QUANTISATION_SCALE,
) -> DataFrame:
    """Return each query's top k candidates as query_id, rank (from 1), vec_id and score.

    Both inputs need vec_id and embedding columns. Each component x is quantised to floor(scale * x), and the score is
    the exact integer inner product. Ties go to the smaller id. The candidate with the query's own id is skipped; if
    fewer than k others exist, all are returned.

    Rows are dropped if their id or vector is null, or if a component is null or not finite after scaling. Components
    may be of any magnitude; an error is raised only if a returned score would overflow 64 bits. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the greatest vector. The result is
    empty if either input is empty. Other columns are ignored, regardless of name.
    """
    if k < 1:
        raise SettingError(f"Need at least 1 result per query, not {k}")
    queries_df = materialize(
        _quantise_vectors(queries_df, float(scale)).withColumnRenamed(
            "vec_id", "query_id"
        ),
        "queries",
    )
    # Only the first k copies of a vector can rank, plus one in case the query is among them. Each task drops the rest.
    row_number_expr = (
        "row_number() OVER (PARTITION BY xxhash64(vector), vector ORDER BY vec_id)"
    )
    candidates_df = (
        extend(_quantise_vectors(candidates_df, float(scale)), turn=row_number_expr)
        .filter(f"turn <= {k + 1}")
        .drop("turn")
    )
    candidates_df = materialize(candidates_df, "candidates")
    (num_queries, query_dim), (num_candidates, dim) = (
        aggregate(df, n="count(*)", width="coalesce(max(size(vector)), 0)").first()
        for df in (queries_df, candidates_df)
    )

    top_k_df = create_empty_df(queries_df.sparkSession, f"{_MATCHES_SCHEMA}, rank INT")
    probes = range(1)
    dim = max(dim, query_dim, 1)
    if num_queries and num_candidates:
        cell_index, trees_df = _build_index(candidates_df, num_candidates, dim)
        while probes.start < cell_index.shards.sum():
            routed_df = _route_queries(
                queries_df, top_k_df.filter(f"rank = {k}"), cell_index, probes
            )
            matches_df = top_k_df.drop("rank").unionByName(
                _search_shards(routed_df, trees_df, dim, k)
            )
            ranked_df = extend(
                matches_df,
                rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
            )
            top_k_df = materialize(ranked_df.filter(f"rank <= {k}"), "best")
            probes = range(probes.stop, probes.stop * _WAVE_GROWTH)
        if overflow_row := top_k_df.filter(f"abs(score) = {MAX_SCORE}").first():
            raise InputError(
                f"A score of query {overflow_row.query_id} doesn't fit 64 bits; choose a smaller scale"
            )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
