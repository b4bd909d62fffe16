"""Exact maximum inner-product search within a shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from piptide.llm.batches import runs
from piptide.llm.distance_bounds import to_python_ints

LEAF_SIZE = 256
# Scores are clipped to [-MAX_SCORE, MAX_SCORE].
MAX_SCORE = 2**63 - 1
# Radii are padded by this fraction of (radius + centre norm), so rounding error can never make a bound too low.
_ROUNDING_MARGIN = 1e-9
# Integer sums below this limit are exact in double precision.
_EXACT_DOUBLE_LIMIT = 2.0**52


def lengths(vectors: np.ndarray, origin: np.ndarray | float = 0.0) -> np.ndarray:
    """Return the Euclidean distance of each vector from `origin`, or infinity on overflow."""
    with np.errstate(all="ignore"):
        return np.nan_to_num(
            np.linalg.norm(vectors - origin, axis=-1), nan=np.inf, posinf=np.inf
        )


def pad_radius(radius: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return radius + _ROUNDING_MARGIN * (radius + lengths(centre))


def _bounds(products: np.ndarray, slack: np.ndarray) -> np.ndarray:
    """Compute upper bounds that never fall below a clipped score. Overflow gives infinity, which disables pruning."""
    bounds = np.floor(products + slack)
    return np.where(np.isfinite(bounds), bounds.clip(min=-MAX_SCORE / 2), np.inf)


def score_upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a matrix of score upper bounds, with one row per query and one column per ball."""
    with np.errstate(all="ignore"):
        return _bounds(queries @ centres.T, lengths(queries)[:, None] * radii)


def outranks(
    score: np.ndarray, vec_id: np.ndarray, other_score: np.ndarray, other_id: np.ndarray
) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (vec_id < other_id))


@dataclass(frozen=True)
class BallTreeNode:
    """A ball of vectors within `radius` of `centre`.

    An internal node has two `children`; a leaf holds the `ids` and the integer-valued `vectors`.
    """

    centre: np.ndarray
    radius: float
    least_id: int
    children: tuple[Self, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> Self:
        """Build a tree by median splits along the axis between two distant vectors, breaking ties by id."""
        with np.errstate(all="ignore"):
            points = vectors.astype(np.float64)
            centre = points.mean(axis=0)
            distances = lengths(points, centre)
            radius = pad_radius(distances.max(), centre)
            if len(ids) <= leaf_size:
                return cls(centre, radius, ids.min(), ids=ids, vectors=points)
            points -= points[distances.argmax()]
            order = np.lexsort((ids, points @ points[lengths(points).argmax()]))
        children = tuple(
            cls.of(ids[half], vectors[half], leaf_size)
            for half in np.array_split(order, 2)
        )
        return cls(centre, radius, ids.min(), children)

    def as_rows(self, node_id: int = 1) -> pa.Table:
        """Serialize the tree as one row per node, plus one row with a null radius per leaf vector.

        The children of node n are nodes 2n and 2n + 1.
        """
        ids = np.array([self.least_id])
        vectors = self.centre[None]
        if not self.children:
            ids = np.concatenate([ids, self.ids])
            vectors = np.vstack([vectors, self.vectors])
        columns = {
            "node": np.full(len(ids), node_id),
            "vec_id": ids,
            "radius": pa.array(
                np.full(len(ids), self.radius), mask=np.arange(len(ids)) > 0
            ),
            "vector": pa.ListArray.from_arrays(
                np.arange(len(ids) + 1) * len(self.centre), vectors.ravel()
            ),
        }
        child_tables = (
            child.as_rows(2 * node_id + side)
            for side, child in enumerate(self.children)
        )
        return pa.concat_tables([pa.table(columns), *child_tables])

    @classmethod
    def from_rows(cls, table: pa.Table) -> Self:
        """Deserialize a tree from the output of `as_rows`. The rows may be in any order."""
        table = table.sort_by([("node", "ascending"), ("radius", "ascending")])
        node_ids, ids, radii = (
            table[name].to_numpy() for name in ("node", "vec_id", "radius")
        )
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        nodes = {}
        for span in reversed(list(runs(node_ids))):
            node_id, node_row, members = (
                node_ids[span.start],
                span.start,
                slice(span.start + 1, span.stop),
            )
            children = tuple(
                nodes[child_id]
                for child_id in (2 * node_id, 2 * node_id + 1)
                if child_id in nodes
            )
            nodes[node_id] = cls(
                vectors[node_row],
                radii[node_row],
                ids[node_row],
                children,
                ids[members],
                vectors[members],
            )
        return nodes[1]


class TopKSearch:
    """Batched top-k search over a ball tree. `scored` counts the inner products computed.

    Each query has a threshold, stored in `floors`: the score and id of its kth best candidate so far, which a new
    candidate must outrank.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ):
        self.query_ids = ids
        self.points = vectors.astype(np.float64)
        self.norms = lengths(self.points)
        self.floors = (thresholds, threshold_ids)
        self.scored = 0
        self.scores, self.ids = (
            np.repeat(values[:, None], k, axis=1) for values in self.floors
        )

    def run(self, tree: BallTreeNode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of up to k matches per query, excluding self-matches."""
        query_indices = np.arange(len(self.query_ids))
        with np.errstate(all="ignore"):
            self._visit(tree, query_indices, self._bounds(tree, query_indices))
        row, rank = np.nonzero(
            outranks(
                self.scores, self.ids, *(values[:, None] for values in self.floors)
            )
        )
        return self.query_ids[row], self.ids[row, rank], self.scores[row, rank]

    def _bounds(self, node: BallTreeNode, query_indices: np.ndarray) -> np.ndarray:
        return _bounds(
            self.points[query_indices] @ node.centre,
            self.norms[query_indices] * node.radius,
        )

    def _visit(
        self, node: BallTreeNode, query_indices: np.ndarray, bounds: np.ndarray
    ) -> None:
        query_indices = query_indices[
            outranks(
                bounds,
                node.least_id,
                self.scores[query_indices, -1],
                self.ids[query_indices, -1],
            )
        ]
        if len(query_indices) and not node.children:
            self._scan(node, query_indices)
        elif len(query_indices):
            left, right = node.children
            left_bounds = self._bounds(left, query_indices)
            right_bounds = self._bounds(right, query_indices)
            # Each query visits the child with the higher upper bound first.
            left_first = left_bounds >= right_bounds
            self._visit(left, query_indices[left_first], left_bounds[left_first])
            self._visit(right, query_indices, right_bounds)
            self._visit(left, query_indices[~left_first], left_bounds[~left_first])

    def _products(self, leaf: BallTreeNode, query_indices: np.ndarray) -> np.ndarray:
        """Compute inner products in doubles, recomputing with Python ints where large norms could lose precision."""
        self.scored += len(query_indices) * len(leaf.ids)
        products = (self.points[query_indices] @ leaf.vectors.T).astype(np.int64)
        query_norms = self.norms[query_indices]
        leaf_norms = lengths(leaf.vectors)
        for row in np.flatnonzero(
            query_norms * leaf_norms.max() >= _EXACT_DOUBLE_LIMIT
        ):
            exceeds_limit = query_norms[row] * leaf_norms >= _EXACT_DOUBLE_LIMIT
            exact_products = to_python_ints(
                leaf.vectors[exceeds_limit]
            ) @ to_python_ints(self.points[query_indices[row]])
            products[row, exceeds_limit] = exact_products.clip(-MAX_SCORE, MAX_SCORE)
        return products

    def _scan(self, leaf: BallTreeNode, query_indices: np.ndarray) -> None:
        products = self._products(leaf, query_indices)
        k = self.scores.shape[1]
        row, column = np.nonzero(products >= self.scores[query_indices, -1:])
        not_self_match = self.query_ids[query_indices[row]] != leaf.ids[column]
        row = row[not_self_match]
        column = column[not_self_match]
        updated_queries = query_indices[np.unique(row)]
        candidate_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[row]]
        )
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), products[row, column]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), leaf.ids[column]])
        order = np.lexsort((ids, ~scores, candidate_queries))
        top_k = order[
            candidate_queries[order].searchsorted(updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
