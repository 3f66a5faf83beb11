"""KD-tree for best-first maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
import itertools
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128


@dataclass(frozen=True)
class Node:
    """A KD-tree node with its minimum bounding box. Leaves store vectors; internal nodes have two children."""

    lows: np.ndarray
    highs: np.ndarray
    smallest_id: int
    halves: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> Node:
        """Build a tree by recursively splitting at the median of the widest dimension.

        Splitting by rank keeps the tree balanced even when vectors are identical.
        """
        lows = vectors.min(axis=0)
        highs = vectors.max(axis=0)
        if len(ids) <= leaf_size:
            return cls(lows, highs, ids.min(), ids=ids, vectors=vectors)
        middle = len(ids) // 2
        order = np.argpartition(vectors[:, np.argmax(highs - lows)], middle)
        children = tuple(
            cls.of(ids[indices], vectors[indices], leaf_size)
            for indices in (order[:middle], order[middle:])
        )
        return cls(lows, highs, ids.min(), children)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the bounding box."""
        return (
            np.maximum(queries * self.lows, queries * self.highs)
            .sum(axis=1)
            .astype(np.int64)
        )


def search_top_k(
    root: Node,
    query_ids: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> int:
    """Update each query's top-k `scores` and `ids` in place, and return the number of inner products computed.

    Queries traverse the tree as a batch. Nodes are visited in descending order of mean upper bound, and each query
    prunes nodes that cannot beat its k-th best result. Ties go to the smaller ID, and self-matches are excluded.
    """
    tie_breaker = itertools.count()
    query_indices = np.arange(len(queries))
    frontier = [(0.0, next(tie_breaker), root, query_indices, root.bounds(queries))]
    n_products = 0
    while frontier:
        *_, node, active, bounds = heapq.heappop(frontier)
        kth_scores = scores[active, -1]
        active = active[
            (bounds > kth_scores)
            | (bounds == kth_scores) & (node.smallest_id < ids[active, -1])
        ]
        if not len(active):
            continue
        for child in node.halves:
            bounds = child.bounds(queries[active])
            heapq.heappush(
                frontier, (-bounds.mean(), next(tie_breaker), child, active, bounds)
            )
        if not node.halves:
            leaf_scores = (queries[active] @ node.vectors.T).astype(np.int64)
            leaf_scores[query_ids[active, None] == node.ids] = np.iinfo(np.int64).min
            n_products += leaf_scores.size
            can_improve = leaf_scores.max(axis=1) >= scores[active, -1]
            active = active[can_improve]
            leaf_scores = leaf_scores[can_improve]
            all_scores = np.hstack([scores[active], leaf_scores])
            all_ids = np.hstack(
                [ids[active], np.broadcast_to(node.ids, leaf_scores.shape)]
            )
            top_k = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
            scores[active], ids[active] = np.take_along_axis(
                all_scores, top_k, 1
            ), np.take_along_axis(all_ids, top_k, 1)
    return n_products
