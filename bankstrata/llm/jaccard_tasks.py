"""Executor-side functions for the Jaccard join: profile shingle sets, build segments, and verify candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bankstrata.llm.arrays import (
    distinct,
    list_array,
    lengths_to_offsets,
    expand_ranges,
)
from bankstrata.llm.shingles import Segments, Shingles, SizeBands, set_digest

PROFILE_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, digest string, "
    "cuts array<struct<slack: bigint, signatures: array<bigint>>>"
)
SEGMENTS_SCHEMA = (
    "node bigint, band bigint, is_indexed boolean, slack bigint, "
    "segments array<struct<signature: bigint, deletions: array<bigint>>>"
)
LINKS_SCHEMA = "node bigint, leader bigint, n_links bigint"


def compute_shingle_profiles(
    batches: Iterator[pa.RecordBatch], width: int, bands: SizeBands
) -> Iterator[pa.RecordBatch]:
    """Compute the size, digest and per-band segment signatures of each document's shingle set."""
    for batch in batches:
        shingle_sets = list(map(distinct, Shingles(batch["text"], width).hashes()))
        band_counts, segmentations = _segment_sets(shingle_sets, bands)
        fields = {
            "slack": pa.array(
                [segments.slack for segments in segmentations], pa.int64()
            ),
            "signatures": pa.array(
                [segments.signatures for segments in segmentations],
                pa.list_(pa.int64()),
            ),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(map(set_digest, shingle_sets), pa.string()),
                "cuts": list_array(
                    pa.record_batch(fields).to_struct_array(),
                    lengths_to_offsets(band_counts),
                ),
            }
        )


def build_segment_rows(
    batches: Iterator[pa.RecordBatch], width: int, bands: SizeBands
) -> Iterator[pa.RecordBatch]:
    """Build one row per set and band, with each segment's signature and one-deletion neighbourhood."""
    for batch in batches:
        band_counts, segmentations = _segment_sets(
            list(map(distinct, Shingles(batch["text"], width).hashes())), bands
        )
        segment_sizes = np.concatenate(
            [np.diff(segments.bounds) for segments in segmentations]
        )
        fields = {
            "signature": np.concatenate(
                [segments.signatures for segments in segmentations]
            ),
            "deletions": list_array(
                np.concatenate([segments.deletions for segments in segmentations]),
                lengths_to_offsets(segment_sizes),
            ),
        }
        n_segments = np.array([len(segments.signatures) for segments in segmentations])
        yield pa.record_batch(
            {
                "node": np.repeat(batch["node"].to_numpy(), band_counts),
                "band": [segments.band for segments in segmentations],
                "is_indexed": [segments.is_own_band for segments in segmentations],
                "slack": [segments.slack for segments in segmentations],
                "segments": list_array(
                    pa.record_batch(fields).to_struct_array(),
                    lengths_to_offsets(n_segments),
                ),
            }
        )


def verify_candidate_pairs(shard: pa.Table, width: int, bands: SizeBands) -> pa.Table:
    """Look up each probe's `lists` in the shard's index and verify the candidates by exact Jaccard similarity.

    Rows with null `lists` are indexed; the rest are probes. A probe only links to smaller indexed sets, with ties
    broken by node ID, so each link is found once. Instead of listing pairs, the output has one row per linked set with
    its number of linked documents in this shard and a `leader` that represents its local connected component.
    """
    nodes = shard["node"].to_numpy()
    doc_counts = shard["copies"].to_numpy()
    probe_keys = shard["lists"].combine_chunks()
    is_indexed = probe_keys.is_null().to_numpy(zero_copy_only=False)
    shingles = Shingles(shard["text"].combine_chunks(), width)
    index = _InvertedIndex(shingles.hashes(), np.flatnonzero(is_indexed), bands)
    shingle_sets = list(map(distinct, shingles.numbers()))
    sizes = np.array(list(map(len, shingle_sets)))
    shingle_ids = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes)

    n_links = np.zeros(len(nodes), np.int64)
    representatives = np.arange(len(nodes))
    is_in_probe = np.zeros(shingle_ids.max() + 1, bool)
    for probe in np.flatnonzero(~is_indexed):
        probe_size = sizes[probe]
        candidates = index.holders(probe_keys[probe].values.to_numpy())
        is_smaller = (sizes[candidates] < probe_size) | (
            sizes[candidates] == probe_size
        ) & (nodes[candidates] < nodes[probe])
        candidates = candidates[
            is_smaller & (100 * sizes[candidates] >= bands.percent * probe_size)
        ]
        if not len(candidates):
            continue
        is_in_probe[shingle_sets[probe]] = True
        is_shared = is_in_probe[
            shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        is_in_probe[shingle_sets[probe]] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlaps
            >= bands.percent * (probe_size + sizes[candidates] - overlaps)
        ]
        if len(matches):
            n_links[matches] += doc_counts[probe]
            n_links[probe] = doc_counts[matches].sum()
            root, *other_roots = distinct(representatives[matches])
            representatives[probe] = root
            if other_roots:
                representatives[np.isin(representatives, other_roots)] = root
    return pa.table(
        {"node": nodes, "leader": nodes[representatives], "n_links": n_links}
    ).filter(n_links > 0)


class _InvertedIndex:
    """Inverted index of shingle sets, keyed by segment signatures and bitwise complements of deletion signatures."""

    def __init__(self, hashes: list[np.ndarray], rows: np.ndarray, bands: SizeBands):
        segmentations = [
            list(bands.segments(distinct(hashes[row])))[-1] for row in rows
        ]
        keys_per_row = [
            np.concatenate((segments.signatures, ~segments.deletions))
            for segments in segmentations
        ]
        keys = np.concatenate(keys_per_row)
        order = np.argsort(keys)
        self._lists = keys[order]
        self._rows = np.repeat(rows, list(map(len, keys_per_row)))[order]

    def holders(self, keys: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._lists, keys)
        return distinct(
            self._rows[
                expand_ranges(
                    starts, np.searchsorted(self._lists, keys, "right") - starts
                )
            ]
        )


def _segment_sets(
    shingle_sets: list[np.ndarray], bands: SizeBands
) -> tuple[np.ndarray, list[Segments]]:
    """Return the number of bands for each set and a flat list of all per-band segmentations."""
    segmentations = [list(bands.segments(shingle_set)) for shingle_set in shingle_sets]
    return np.array(list(map(len, segmentations)), np.int64), [
        segments for per_set in segmentations for segments in per_set
    ]
