"""Assign identical text windows to the same bucket without shuffling the text itself.

A window's anchor (minimizer) is the minimum hash of its shorter substrings, so identical windows have the same anchor
and adjacent windows usually share one. Each block emits its anchor counts, the `tally` reducer aggregates them, and
each block gets back a bucket (the `homes` column) for every repeated anchor. Buckets are derived from the anchor's
first occurrence, so a duplicated passage stays in one piece when it is later shuffled. Hash collisions only cause
extra comparisons; they never cause a missed match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bankstrata.llm.arrays import binary_array, flatten_bytes, splitmix64, find_runs

REPORT_SCHEMA = "tally int, block int, prints binary, stretches binary, loads binary"
REPLY_SCHEMA = "block int, tally int, prints binary, homes binary"

# Positions hashed per chunk, sized to fit in the CPU cache. Runs never cross a chunk boundary.
HASH_CHUNK_SIZE = 1 << 15
# A bucket receives all duplicates of a range of text spans; the more duplicates, the fewer spans it covers. Anchors
# whose total count reaches `HOT_KEY_THRESHOLD`, or whose per-block counter saturates, get no bucket. Together, these
# limits bound the bucket size.
SPAN_BYTES = 64
MAX_SPANS = 64
HOT_KEY_THRESHOLD = 4096
NO_BUCKET = 0

_MAX_REPORTED_LOAD = np.iinfo(np.uint8).max
_NO_ID = np.iinfo(np.int64).max
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents concatenated in a deterministic order, independent of input row order."""

    number: int
    table: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> DocumentBlock:
        table = rows.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        doc_ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        return cls(
            table["block"][0].as_py(), table, *flatten_bytes(table["content"]), doc_ids
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class AnchorPartitioner:
    """Computes anchors for windows of `window` bytes and hash-partitions them across `tallies` reducers."""

    window: int
    tallies: int

    @property
    def _anchor_bytes(self) -> int:
        """Anchor length: long enough to avoid chance matches, short enough for many windows to share an anchor."""
        return 1 << max(1, 2 * self.window // 3).bit_length() - 1

    @property
    def _choices(self) -> int:
        return self.window - self._anchor_bytes + 1

    def report(self, block: DocumentBlock) -> pa.Table:
        """Return one row per reducer with the fingerprint, one span and length-weighted count of each distinct anchor."""
        starts, lengths, keys = self._runs(block)
        order = np.argsort(keys)
        group_starts, _ = find_runs(keys[order])
        counts = np.add.reduceat(-(-lengths[order] // self._choices), group_starts)
        keys = keys[order[group_starts]]
        starts = starts[order[group_starts]]
        offsets = np.append(find_runs(keys >> _HALF_WORD_BITS)[0], len(keys))
        return pa.table(
            {
                "tally": (keys[offsets[:-1]] >> _HALF_WORD_BITS).astype(np.int32),
                "block": np.full(len(offsets) - 1, block.number, np.int32),
                "prints": binary_array(keys.astype(np.uint32), offsets),
                "stretches": binary_array(
                    (starts // SPAN_BYTES).astype(np.uint16), offsets
                ),
                "loads": binary_array(
                    np.minimum(counts, _MAX_REPORTED_LOAD).astype(np.uint8), offsets
                ),
            }
        )

    def recurring(
        self, block: DocumentBlock, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and bucket of each candidate duplicate passage."""
        replies = replies.sort_by("tally")
        fingerprints, offsets = _decode_binary_column(replies["prints"], np.uint32)
        buckets, _ = _decode_binary_column(replies["homes"], np.uint32)
        repeated_keys = (
            np.repeat(replies["tally"].to_numpy(), np.diff(offsets)).astype(np.uint64)
            << _HALF_WORD_BITS
            | fingerprints
        )

        starts, lengths, keys = self._runs(block)
        key_indices = np.minimum(
            np.searchsorted(repeated_keys, keys), len(repeated_keys) - 1
        )
        matched = np.flatnonzero(repeated_keys[key_indices] == keys)
        starts = starts[matched]
        lengths = lengths[matched]
        buckets = buckets[key_indices[matched]]
        cumulative_gaps = starts + lengths - np.cumsum(lengths)
        group_starts, _ = find_runs(
            buckets, cumulative_gaps, block.row_at(starts), starts // HASH_CHUNK_SIZE
        )
        return (
            starts[group_starts],
            np.add.reduceat(lengths, group_starts),
            buckets[group_starts],
        )

    def _runs(self, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and key of each run of windows that share an anchor.

        A key packs the reducer ID into its high 32 bits and the anchor fingerprint into its low 32 bits.
        """
        n_windows = max(0, len(block.data) - self.window + 1)
        is_start = np.zeros(len(block.data) + 1, bool)
        is_start[::HASH_CHUNK_SIZE] = True
        is_start[block.offsets] = True
        is_start[
            np.maximum(block.offsets[:-1], block.offsets[1:] - self.window + 1)
        ] = True
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, n_windows, HASH_CHUNK_SIZE):
            min_hashes = self._lowest_hashes(
                block.data[offset : offset + HASH_CHUNK_SIZE + self.window - 1]
            )
            chunk_is_start = is_start[offset : offset + len(min_hashes)]
            chunk_is_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(splitmix64(min_hashes[np.flatnonzero(chunk_is_start)]))
        starts = np.flatnonzero(is_start[:n_windows])
        hashes = np.concatenate(anchors)
        keys = (hashes >> _HALF_WORD_BITS) % np.uint64(
            self.tallies
        ) << _HALF_WORD_BITS | hashes.astype(np.uint32)
        is_within_doc = starts + self.window <= block.offsets[block.row_at(starts) + 1]
        return (
            starts[is_within_doc],
            np.diff(starts, append=n_windows)[is_within_doc],
            keys[is_within_doc],
        )

    def _lowest_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor, computing both the substring hashes and their sliding minimum by doubling."""
        hashes, width = data.astype(np.uint64), 1
        while width < self._anchor_bytes:
            factor = splitmix64(np.array([width], np.uint64)) | np.uint64(1)
            hashes = hashes[:-width] * factor + hashes[width:]
            width = 2 * width
        hashes, width = splitmix64(hashes), 1
        while width < self._choices:
            step = min(width, self._choices - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def tally(reports: pa.Table) -> pa.Table:
    """Aggregate one reducer's anchor counts and return, per block, the buckets of anchors that occur more than once."""
    reports = reports.sort_by("block")
    block_ids = reports["block"].to_numpy()
    fingerprints, offsets = _decode_binary_column(reports["prints"], np.uint32)
    spans, _ = _decode_binary_column(reports["stretches"], np.uint16)
    counts, _ = _decode_binary_column(reports["loads"], np.uint8)

    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << _HALF_WORD_BITS
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    group_starts, group_sizes = find_runs(sorted_keys >> _HALF_WORD_BITS)
    totals = np.add.reduceat(
        np.where(counts < _MAX_REPORTED_LOAD, counts, np.int64(HOT_KEY_THRESHOLD))[
            order
        ],
        group_starts,
    )
    is_repeated = totals > 1
    first_indices = order[group_starts[is_repeated]]
    buckets = _assign_buckets(
        block_ids[np.searchsorted(offsets, first_indices, "right") - 1],
        spans[first_indices],
        totals[is_repeated],
    )

    assignments = np.sort(
        order[np.repeat(is_repeated, group_sizes)].astype(np.uint64) << _HALF_WORD_BITS
        | np.repeat(buckets, group_sizes[is_repeated])
    )
    anchor_indices = (assignments >> _HALF_WORD_BITS).astype(np.int64)
    reply_offsets = np.searchsorted(anchor_indices, offsets)
    replies = {
        "block": block_ids,
        "tally": reports["tally"],
        "prints": binary_array(fingerprints[anchor_indices], reply_offsets),
        "homes": binary_array(assignments.astype(np.uint32), reply_offsets),
    }
    return pa.table(replies).filter(np.diff(reply_offsets) > 0)


def _assign_buckets(
    block_ids: np.ndarray, spans: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Assign each anchor a bucket based on its total count and the block and span of its first occurrence."""
    spans_per_bucket = 1 << np.log2(
        np.clip(HOT_KEY_THRESHOLD // counts, 1, MAX_SPANS)
    ).astype(np.int64)
    bucket_keys = (
        block_ids.astype(np.int64) << 32
        | spans_per_bucket << 16
        | spans // spans_per_bucket
    )
    buckets = np.maximum(
        splitmix64(bucket_keys.view(np.uint64)).astype(np.uint32), NO_BUCKET + 1
    )
    return np.where(counts < HOT_KEY_THRESHOLD, buckets, NO_BUCKET)


def _decode_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
