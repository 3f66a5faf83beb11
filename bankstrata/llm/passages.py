"""Executor-side steps of substring deduplication: emit passages, compare them, and remove duplicate spans.

A passage is a run of consecutive windows from one document. It records its source `block` and its byte offsets in that
block (`places`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bankstrata.llm.anchors import NO_BUCKET, DocumentBlock
from bankstrata.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    chunk_by_size,
    expand_ranges,
    find_runs,
)
from bankstrata.llm.burrows_wheeler import compute_substring_classes

# `home` is the shuffle bucket. A null `content` marks a known duplicate, and a null `home` marks a single window.
PASSAGE_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "content": pa.binary(),
        "doc_id": pa.int64(),
        "block": pa.int32(),
        "places": pa.list_(pa.int64()),
        "length": pa.int64(),
    }
)
REPEAT_SCHEMA = pa.schema(
    [PASSAGE_SCHEMA.field(name) for name in ("block", "places", "length")]
)

# Bytes per Burrows-Wheeler transform: small batches fit in the CPU cache, while larger ones deduplicate more copies of
# a hot passage.
BWT_BATCH_BYTES = 56_000
LOCAL_DEDUP_BYTES = 1 << 18

_MAX_UTF8_CHAR_BYTES = 4


@dataclass(frozen=True)
class _Windows:
    """The sliding windows of a batch of passages.

    Holds each window's location, its equivalence class (`kind`), and whether it also occurs in an earlier document.
    """

    passage: np.ndarray
    offset: np.ndarray
    kind: np.ndarray
    is_repeat: np.ndarray

    @classmethod
    def of(cls, contents: pa.Array, doc_ids: np.ndarray, window_size: int) -> _Windows:
        data, offsets = flatten_bytes(contents)
        counts = np.diff(offsets) - window_size + 1
        positions = expand_ranges(offsets[:-1], counts)
        passage_idx = np.repeat(np.arange(len(counts)), counts)
        class_ids = compute_substring_classes(data, window_size)[positions]
        window_doc_ids = doc_ids[passage_idx]
        min_doc_ids = np.full(class_ids.max() + 1, doc_ids.max())
        np.minimum.at(min_doc_ids, class_ids, window_doc_ids)
        return cls(
            passage_idx,
            positions - offsets[passage_idx],
            class_ids,
            window_doc_ids > min_doc_ids[class_ids],
        )

    def repeated_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, offset and window count of each run of duplicate windows."""
        run_starts, counts = find_runs(self.passage, self.is_repeat)
        is_duplicate = self.is_repeat[run_starts]
        return (
            self.passage[run_starts[is_duplicate]],
            self.offset[run_starts[is_duplicate]],
            counts[is_duplicate],
        )


def emit_passages(
    block: DocumentBlock,
    starts: np.ndarray,
    counts: np.ndarray,
    homes: np.ndarray,
    window_size: int,
) -> pa.Table:
    """Build a block's passage rows for the shuffle, given each passage's start, window count and bucket (`homes`).

    Passages without a bucket are too frequent to shuffle to a single task. They are deduplicated within the block
    first, and each distinct window is emitted as its own row, only for the earliest document that contains it.
    """
    lengths = counts + window_size - 1
    doc_ids = block.doc_ids[block.row_at(starts)]
    has_bucket = homes != NO_BUCKET
    tables = [
        _build_passage_table(
            block, starts[has_bucket], lengths[has_bucket], homes=homes[has_bucket]
        )
    ]
    starts = starts[~has_bucket]
    lengths = lengths[~has_bucket]
    doc_ids = doc_ids[~has_bucket]
    for chunk in chunk_by_size(lengths, LOCAL_DEDUP_BYTES):
        windows = _Windows.of(
            _extract_spans(block, starts[chunk], lengths[chunk]),
            doc_ids[chunk],
            window_size,
        )
        passage_idx, offset, count = windows.repeated_runs()
        tables.append(
            _build_passage_table(
                block,
                starts[chunk][passage_idx] + offset,
                count + window_size - 1,
                is_settled=True,
            )
        )
        unresolved = np.flatnonzero(~windows.is_repeat)
        unresolved = unresolved[np.argsort(windows.kind[unresolved], kind="stable")]
        positions = (
            starts[chunk][windows.passage[unresolved]] + windows.offset[unresolved]
        )
        _, copies = find_runs(windows.kind[unresolved])
        tables.append(
            _build_passage_table(
                block, positions, np.full(len(copies), window_size), copies=copies
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the passage spans that also occur in an earlier document. The input must be sorted by `home`."""
    pending = None
    for batch in batches:
        yield batch.filter(batch["content"].is_null()).select(REPEAT_SCHEMA.names).cast(
            REPEAT_SCHEMA
        )
        unresolved = batch.filter(batch["content"].is_valid())
        if unresolved.num_rows:
            combined = (
                unresolved
                if pending is None
                else pa.concat_batches([pending, unresolved])
            )
            # Buffer the last bucket, since it may continue in the next batch.
            last_bucket_start = find_runs(combined["home"].to_numpy())[0][-1]
            yield from _compare_passages(combined[:last_bucket_start], window_size)
            pending = combined[last_bucket_start:]
    if pending is not None:
        yield from _compare_passages(pending, window_size)


def remove_spans(
    block: DocumentBlock, spans: pa.Table, align_to_chars: bool
) -> pa.Table:
    """Return each document's `row`, the bytes `kept`, and the `starts` and `lengths` of the merged spans removed."""
    positions = spans["places"].combine_chunks()
    starts = positions.flatten().to_numpy()
    ends = starts + np.repeat(
        spans["length"].to_numpy(), positions.value_lengths().to_numpy()
    )
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    rows = block.row_at(starts)
    if align_to_chars and len(starts):
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        is_continuation_byte[block.offsets] = False
        for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    ends = np.maximum.accumulate(ends)
    run_starts, run_lengths = find_runs(rows, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    rows = rows[run_starts]
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    is_kept = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
    return pa.table(
        {
            "row": block.table["row"],
            "kept": binary_array(
                block.data[is_kept],
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
            "starts": list_array(starts - block.offsets[rows], span_offsets),
            "lengths": list_array(ends - starts, span_offsets),
        }
    )


def _compare_passages(
    passages: pa.RecordBatch, window_size: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans by running the Burrows-Wheeler transform on a few complete buckets at a time."""
    bucket_starts, _ = find_runs(passages["home"].to_numpy())
    bounds = np.append(bucket_starts, passages.num_rows)
    for buckets in chunk_by_size(
        np.add.reduceat(passages["length"].to_numpy(), bucket_starts), BWT_BATCH_BYTES
    ):
        chunk = passages[bounds[buckets.start] : bounds[buckets.stop]]
        passage_idx, offset, count = _Windows.of(
            chunk["content"], chunk["doc_id"].to_numpy(), window_size
        ).repeated_runs()
        positions = chunk["places"].take(passage_idx)
        copies = positions.value_lengths().to_numpy()
        span_starts = list_array(
            positions.flatten().to_numpy() + np.repeat(offset, copies),
            lengths_to_offsets(copies),
        )
        yield pa.record_batch(
            [chunk["block"].take(passage_idx), span_starts, count + window_size - 1],
            schema=REPEAT_SCHEMA,
        )


def _extract_spans(
    block: DocumentBlock, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    # Copy to bytes: Arrow never releases a memoryview passed to it, which would keep every block in memory.
    data = block.data.data
    return pa.array(
        [
            bytes(data[pos : pos + size])
            for pos, size in zip(starts.tolist(), lengths.tolist())
        ],
        pa.binary(),
    )


def _build_passage_table(
    block: DocumentBlock,
    positions: np.ndarray,
    lengths: np.ndarray,
    homes: np.ndarray | None = None,
    copies: np.ndarray | None = None,
    is_settled: bool = False,
) -> pa.Table:
    """Build one passage row per entry in `lengths`. `copies` is the number of `positions` per row, one by default."""
    n_rows = len(lengths)
    offsets = np.arange(n_rows + 1) if copies is None else lengths_to_offsets(copies)
    starts = positions[offsets[:-1]]
    columns = [
        pa.nulls(n_rows, pa.int64()) if homes is None else homes.astype(np.int64),
        (
            pa.nulls(n_rows, pa.binary())
            if is_settled
            else _extract_spans(block, starts, lengths)
        ),
        block.doc_ids[block.row_at(starts)],
        np.full(n_rows, block.number, np.int32),
        list_array(positions, offsets),
        lengths,
    ]
    return pa.table(columns, schema=PASSAGE_SCHEMA)
