"""Reduce large sets of values to a few range predicates that support Parquet data skipping."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import TypeVar

from bankstrata.functions.sql import literal

MAX_RANGES = 64

# Number of leading bytes used to measure the gaps between string bounds.
_COMPARED_BYTES = 64

Bound = TypeVar("Bound", int, str)


def merge_ranges(
    ranges: Iterable[tuple[Bound, Bound]], limit: int = MAX_RANGES
) -> list[tuple[Bound, Bound]]:
    """Merge `ranges` into at most `limit` sorted, disjoint ranges that cover them, preserving the widest gaps."""
    disjoint: list[tuple[Bound, Bound]] = []
    for low, high in sorted(ranges):
        if disjoint and low <= disjoint[-1][1]:
            disjoint[-1] = disjoint[-1][0], max(high, disjoint[-1][1])
        else:
            disjoint.append((low, high))
    gaps = {
        i: _bound_to_int(disjoint[i][0]) - _bound_to_int(disjoint[i - 1][1])
        for i in range(1, len(disjoint))
    }
    split_indices = sorted(
        i for i in heapq.nlargest(limit - 1, gaps, gaps.get) if gaps[i] > 1
    )
    return [
        (disjoint[start][0], disjoint[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(disjoint)])
        if disjoint
    ]


def in_ranges(
    column: str, ranges: Sequence[tuple[Bound, Bound]], bound_template: str = "{}"
) -> str:
    """Test whether the column is in one of the ascending `ranges`. Predicates are nested to form a binary search."""
    if not ranges:
        return "false"
    low, high = (
        bound_template.format(literal(bound)) for bound in (ranges[0][0], ranges[-1][1])
    )
    within_bounds = f"{column} >= {low} AND {column} <= {high}"
    if len(ranges) == 1:
        return f"({within_bounds})"
    middle = len(ranges) // 2
    in_lower_half, in_upper_half = (
        in_ranges(column, half, bound_template)
        for half in (ranges[:middle], ranges[middle:])
    )
    return f"({within_bounds} AND ({in_lower_half} OR {in_upper_half}))"


def _bound_to_int(bound: Bound) -> int:
    if isinstance(bound, int):
        return bound
    return int.from_bytes(
        bound.encode()[:_COMPARED_BYTES].ljust(_COMPARED_BYTES, b"\0"), "big"
    )
