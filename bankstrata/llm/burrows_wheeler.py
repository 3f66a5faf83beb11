"""Find duplicate fixed-length substrings in a task's byte buffer using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built breadth-first (Beller, Gog, Ohlebusch and Schnattinger, 2013).
Suffixes that share a prefix form an interval of the suffix array. Extending all intervals for prefixes of length n
backwards by one byte yields those for length n + 1, and each new interval end marks adjacent suffixes with an LCP of
exactly n. The search stops at the target length: any remaining adjacent suffixes have an LCP of at least that length.
"""

from __future__ import annotations

import numpy as np

from bankstrata.llm.arrays import expand_ranges


def compute_substring_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class ID per position. Two positions share an ID if and only if their `length`-byte substrings match."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffix_array] = np.cumsum(lcp < length)
    return class_ids[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` symbols.

    `symbols` must end with a unique 0 sentinel. Each pass packs as many ranks from the previous pass as fit into a
    64-bit sort key.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    # Packing the position into the sort key is much faster than argsort, but must leave room for two ranks.
    reserved_bits = position_bits if 3 * position_bits <= 64 else 0
    ranks, sorted_depth = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - reserved_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            next_ranks = ranks[step * sorted_depth :]
            keys <<= np.uint64(rank_bits)
            keys[: len(next_ranks)] |= next_ranks
        if reserved_bits:
            keys = np.sort(
                keys << np.uint64(reserved_bits) | np.arange(size, dtype=np.uint64)
            )
            order = (keys & np.uint64(2**reserved_bits - 1)).view(np.int64)
            keys >>= np.uint64(reserved_bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's LCP length with its predecessor, capped at `max_lcp`. The first entry is -1."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(size, np.int32)
    last_to_first[symbol_order] = np.arange(size, dtype=np.int32)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[symbol_order[1:]] = np.where(is_same_symbol, symbol_order[:-1], -1)
    next_occurrence[symbol_order[:-1]] = np.where(
        is_same_symbol, symbol_order[1:], size
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = -1
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for prefix_length in range(max_lcp):
        # LF-mapping a symbol's first and last occurrence in an interval gives the bounds of its backward extension.
        widths = ends - starts
        positions = expand_ranges(starts, widths)
        first_positions = positions[
            np.flatnonzero(prev_occurrence[positions] < np.repeat(starts, widths))
        ]
        last_positions = positions[
            np.flatnonzero(next_occurrence[positions] >= np.repeat(ends, widths))
        ]
        starts = np.sort(last_to_first[first_positions])
        ends = np.sort(last_to_first[last_positions]) + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = prefix_length
        if not len(unvisited):
            break
    return lcp[:-1]
