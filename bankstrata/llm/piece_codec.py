"""Byte-pair encoding (BPE) with a SentencePiece vocabulary and BPE-dropout (Provilkov et al., 2020).

Encoding processes a priority queue of candidate merges, highest score first, with ties going to the leftmost. A
candidate is dropped if a hash of the text's key, the position and the piece falls below the dropout rate. SentencePiece
itself uses a random number generator, so a retried task would produce different tokens; hashing is deterministic
regardless of row order or batching.

Text is split wherever two adjacent characters never appear side by side in a piece. The resulting segments, mostly
words, are independent, so the queues of all short segments are processed together with vectorised array operations.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from bankstrata.llm.arrays import (
    flatten_bytes,
    list_array,
    splitmix64,
    lengths_to_offsets,
)

_SPACE_MARK = "▁"
# Used to validate that the model is a BPE model that does not normalise text.
_PROBE_TEXT = "  Unbelievably, the ﬁnal Ａ of 2024\tcost  é́ \U0001f9ff\n"

# Inclusive upper bounds for bucketing segments by length. Longer segments are merged individually with a heap.
_STRETCH_LENGTHS = (1, 3, 5, 7, 9, 12, 16, 24, 64)
_COLUMN_BITS = 6
_REMOVED_SYMBOL = -1


@dataclass
class _Symbols:
    """Array-backed doubly linked list of the symbols being merged.

    Each array has one slot per character, and a symbol is stored at the index of its first character.
    """

    piece: np.ndarray
    following: np.ndarray
    preceding: np.ndarray
    candidate: np.ndarray
    salt: np.ndarray
    drop_below: np.uint64

    def is_taken(self, at: np.ndarray) -> np.ndarray:
        return (
            splitmix64(self.salt[at] + self.candidate[at].astype(np.uint64))
            >> np.uint64(1)
            >= self.drop_below
        )

    def merge(self, at: np.ndarray | int) -> None:
        right_pos = self.following[at]
        next_pos = self.following[right_pos]
        self.piece[at], self.piece[right_pos] = self.candidate[at], _REMOVED_SYMBOL
        self.following[at], self.preceding[next_pos] = next_pos, at


class PieceCodec:
    """Encodes and decodes with a BPE model that has byte fallback and does not normalise its input."""

    def __init__(self, processor: SentencePieceProcessor):
        ids = range(processor.get_piece_size())
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_token_checks)
        }
        # The first id past the vocabulary is a sentinel for both an out-of-vocabulary character and "no merge".
        self._nothing = len(ids)
        self._unknown_id = processor.unk_id()
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._character_ids = np.full(0x110000, self._nothing, np.int32)
        piece_bytes = [b""] * len(ids)
        for piece, piece_id in vocab.items():
            piece_bytes[piece_id] = piece.encode()
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[self._unknown_id] = "�".encode()
        self._surfaces = pa.array(piece_bytes, pa.binary())

        merges = {}
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[split - 1] in vocab and piece[split] in vocab:
                    merges.setdefault(
                        self._pair(vocab[piece[split - 1]], vocab[piece[split]]),
                        self._nothing,
                    )
                if piece[:split] in vocab and piece[split:] in vocab:
                    merges[self._pair(vocab[piece[:split]], vocab[piece[split:]])] = (
                        piece_id
                    )
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), self._nothing])
        costs = [-processor.get_score(piece_id) for piece_id in ids]
        self._priority = (
            np.unique([*costs, np.inf], return_inverse=True)[1] << _COLUMN_BITS
        ).astype(np.int32)

        encoded = self.encode([_PROBE_TEXT], np.zeros(1, np.int64), 0)
        if encoded.to_pylist() != [processor.encode(_PROBE_TEXT)] or self.decode(
            encoded
        ) != [_PROBE_TEXT]:
            raise ValueError(
                "This needs a byte-pair model with byte fallback that does not normalise text."
            )

    def encode(
        self, texts: Sequence[str], keys: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode each text as token ids, using its 64-bit key to seed the merge dropout.

        Without dropout the ids match SentencePiece's, except that U+2581 is encoded as bytes instead of being
        converted to a space.
        """
        delimited_texts = [
            self._prefix + text + "\0" if text else "\0" for text in texts
        ]
        lengths = np.array(list(map(len, delimited_texts)), np.int64)
        offsets = lengths_to_offsets(lengths)
        ends = offsets[1:] - 1
        code_points = np.frombuffer(
            "".join(delimited_texts).encode("utf-32-le"), np.uint32
        )
        piece_ids = self._character_ids[code_points].astype(np.int64)
        piece_ids[ends] = self._nothing

        positions = np.arange(len(piece_ids))
        pair_idx = self._pairs.get_indexer(
            self._pair(piece_ids, np.roll(piece_ids, -1))
        )
        # Add the position to the high 32 bits of the salt, leaving the low 32 bits for the piece id.
        salt = np.repeat(
            splitmix64(keys.view(np.uint64)).view(np.int64) - (offsets[:-1] << 32),
            lengths,
        ) + (positions << 32)
        drop_threshold = np.uint64(int(dropout * 2**63))
        symbols = _Symbols(
            piece_ids,
            positions + 1,
            positions - 1,
            self._merged[pair_idx],
            salt.view(np.uint64),
            drop_threshold,
        )
        bounds = np.append(0, np.flatnonzero(pair_idx < 0) + 1)
        starts, sizes = bounds[:-1], np.diff(bounds)
        for lower, upper in pairwise(_STRETCH_LENGTHS):
            bucket = np.flatnonzero((sizes > lower) & (sizes <= upper))
            if len(bucket):
                self._merge_in_step(symbols, starts[bucket], sizes[bucket])
        for segment_idx in np.flatnonzero(sizes > _STRETCH_LENGTHS[-1]):
            self._merge_alone(
                symbols, int(bounds[segment_idx]), int(bounds[segment_idx + 1])
            )

        piece_ids[ends] = _REMOVED_SYMBOL
        return self._spelled_out(piece_ids, code_points, offsets)

    def decode(self, ids: pa.Array) -> list[str | None]:
        """Decode each list of token ids to text. Null or unknown ids and invalid UTF-8 are replaced with U+FFFD."""
        flat_ids = ids.flatten().fill_null(self._unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._nothing), flat_ids, self._unknown_id
        )
        data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        bounds = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            str(data[start:end], "utf-8", "replace").removeprefix(self._prefix)
            for start, end in pairwise(bounds)
        )
        return [
            text if is_valid else None
            for text, is_valid in zip(texts, ids.is_valid().to_pylist())
        ]

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._nothing + 1) + right

    def _propose(self, symbols: _Symbols, at: np.ndarray) -> np.ndarray:
        """Update each given symbol's candidate merge with its successor, and return the merge priorities."""
        pairs = self._pair(symbols.piece[at], symbols.piece[symbols.following[at]])
        symbols.candidate[at] = merged_ids = self._merged[
            self._pairs.get_indexer(pairs)
        ]
        return self._priority[merged_ids]

    def _merge_in_step(
        self, symbols: _Symbols, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges to many segments at once. Each queue is a matrix column, and each pass pops its minimum."""
        no_merge = self._priority[self._nothing]
        n_segments = len(starts)
        offsets = np.arange(sizes.max(), dtype=np.int32)[:, None]
        queues = (
            self._priority[symbols.candidate[starts + np.minimum(offsets, sizes - 1)]]
            | offsets
        )
        flat_queues = queues.reshape(-1)
        while True:
            best = queues.min(axis=0)
            active = np.flatnonzero(best < no_merge)
            if not len(active):
                return
            offset = (best[active] & 2**_COLUMN_BITS - 1).astype(np.int64)
            flat_idx = offset * n_segments + active
            pos = starts[active] + offset
            flat_queues[flat_idx] = no_merge
            accepted = np.flatnonzero(symbols.is_taken(pos))
            flat_idx = flat_idx[accepted]
            pos = pos[accepted]
            offset = offset[accepted]
            flat_queues[flat_idx + (symbols.following[pos] - pos) * n_segments] = (
                no_merge
            )
            symbols.merge(pos)
            flat_queues[flat_idx] = self._propose(symbols, pos) | offset

            with_prev = np.flatnonzero(offset)
            prev_pos = symbols.preceding[pos[with_prev]]
            gap = pos[with_prev] - prev_pos
            flat_queues[flat_idx[with_prev] - gap * n_segments] = (
                self._propose(symbols, prev_pos) | offset[with_prev] - gap
            )

    def _merge_alone(self, symbols: _Symbols, start: int, end: int) -> None:
        """Apply merges to one long segment using a heap with lazy deletion: stale entries are skipped when popped."""

        def build_heap_entries(positions: Sequence[int]) -> list[tuple[int, int, int]]:
            piece_ids = symbols.candidate[positions]
            entries = zip(
                self._priority[piece_ids].tolist(), positions, piece_ids.tolist()
            )
            return [entry for entry in entries if entry[-1] != self._nothing]

        heap = sorted(build_heap_entries(range(start, end)))
        while heap:
            _, pos, piece_id = heapq.heappop(heap)
            if (
                symbols.piece[pos] != _REMOVED_SYMBOL
                and symbols.candidate[pos] == piece_id
                and symbols.is_taken(np.array([pos]))[0]
            ):
                symbols.merge(pos)
                changed = [pos, int(symbols.preceding[pos])] if pos > start else [pos]
                self._propose(symbols, np.array(changed))
                for entry in build_heap_entries(changed):
                    heapq.heappush(heap, entry)

    def _spelled_out(
        self, piece: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return each text's final token ids, falling back to UTF-8 bytes for out-of-vocabulary (OOV) characters."""
        positions = np.flatnonzero(piece != _REMOVED_SYMBOL)
        oov_idx = np.flatnonzero(piece[positions] == self._nothing)
        oov_code_points = code_points[positions[oov_idx]]
        token_counts = np.ones(len(positions), np.int64)
        token_counts[oov_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(piece[positions].astype(np.int32), token_counts)
        ids[ids == self._nothing] = self._byte_ids[
            np.frombuffer(str(oov_code_points, "utf-32-le").encode(), np.uint8)
        ]
        return list_array(
            ids, lengths_to_offsets(token_counts)[np.searchsorted(positions, offsets)]
        )
