"""Build word shingle sets and partition them into segments for the similarity join."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bankstrata.llm.arrays import (
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    expand_ranges,
)

# Ratio between the upper bounds of consecutive size bands. A larger one is used if a similar set could skip a band.
BAND_GROWTH = 1.4
FIRST_BAND_SIZE = 8
# Fraction of extra segments beyond the pigeonhole minimum, so that a set can skip its few high-frequency segments.
SPARE_SEGMENT_SHARE = 0.125

_HALF_WORD_BITS = np.uint64(32)


class Shingles:
    """Shingles of `width` consecutive words for a batch of texts, with ASCII letters lowercased.

    A text with fewer than `width` words yields one shingle. Null or blank text yields none.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        words = tokens.flatten().dictionary_encode()
        self._vocabulary = words.dictionary.cast(pa.binary())
        codes = words.indices.to_numpy()
        is_word = codes != self._vocabulary.index(b"").as_py()
        n_words = np.diff(
            lengths_to_offsets(is_word)[
                lengths_to_offsets(tokens.value_lengths().to_numpy())
            ]
        )

        # Pad texts shorter than `width` with code 0.
        padded_offsets = lengths_to_offsets(
            np.where(n_words > 0, np.maximum(n_words, width), 0)
        )
        padded_codes = np.zeros(padded_offsets[-1], np.int64)
        padded_codes[expand_ranges(padded_offsets[:-1], n_words)] = codes[is_word] + 1
        n_shingles = np.maximum(np.diff(padded_offsets) - width + 1, 0)
        starts = expand_ranges(padded_offsets[:-1], n_shingles)
        self._columns = [padded_codes[starts + position] for position in range(width)]
        self._offsets = lengths_to_offsets(n_shingles)

    def hashes(self) -> list[np.ndarray]:
        """Return each text's shingles in order, as 64-bit hashes that are stable across tasks."""
        # A word's hash is the sum of the hashes of its (position, byte) pairs.
        data, offsets = flatten_bytes(self._vocabulary)
        positions = expand_ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets))
        word_hashes = np.diff(
            _prefix_sums(splitmix64((positions << 8 | data).view(np.uint64)))[offsets],
            prepend=np.uint64(0),
        )
        hashes = np.zeros(self._offsets[-1], np.uint64)
        for column in self._columns:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[column]
        return self._by_text(splitmix64(hashes))

    def numbers(self) -> list[np.ndarray]:
        """Return each text's shingles in order, as dictionary-encoded ids that are collision-free within the batch."""
        shingle_ids, *remaining_columns = self._columns
        for column in remaining_columns:
            pairs = shingle_ids.astype(np.int64) * (len(self._vocabulary) + 1) + column
            shingle_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        return self._by_text(shingle_ids.astype(np.int64))

    def _by_text(self, values: np.ndarray) -> list[np.ndarray]:
        return [values[start:end] for start, end in pairwise(self._offsets.tolist())]


def set_digest(members: np.ndarray) -> str | None:
    """Return the hex digest of a sorted set of hashes, or None if the set is empty."""
    return (
        hashlib.blake2b(members, digest_size=16).hexdigest() if len(members) else None
    )


@dataclass(frozen=True)
class Segments:
    """A set's segments for one size band. A similar set compared in this band differs by at most `slack` shingles."""

    band: int
    is_own_band: bool
    slack: int
    members: np.ndarray
    bounds: np.ndarray
    signatures: np.ndarray

    @property
    def deletions(self) -> np.ndarray:
        """For each member, the signature of its segment with that member removed."""
        return np.repeat(self.signatures, np.diff(self.bounds)) - self.members.view(
            np.int64
        )


class SizeBands:
    """Partitions sets into segments for a join on Jaccard similarity of at least `percent`.

    Two sets are compared in the smaller set's band, which has more segments than similar sets can have differences.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self._largest = [FIRST_BAND_SIZE]
        while self._largest[-1] < 2**31:
            self._largest.append(
                int(self._largest[-1] * max(BAND_GROWTH, 100 / percent)) + 1
            )
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def segments(self, members: np.ndarray) -> Iterator[Segments]:
        """Yield a sorted set's segments for its own band and each lower band that may contain a similar set."""
        size = len(members)
        if not size:
            return
        prefix_sums = _prefix_sums(members)
        own_band = bisect_left(self._largest, size)
        for band in range(
            bisect_left(self._largest, -(-size * self.percent // 100)), own_band + 1
        ):
            range_starts, salts = self._layout(band)
            bounds = np.append(np.searchsorted(members, range_starts), size)
            signatures = (np.diff(prefix_sums[bounds]) + salts).view(np.int64)
            max_differences = self._slack(min(size, self._largest[band]))
            yield Segments(
                band, band == own_band, max_differences, members, bounds, signatures
            )

    def _slack(self, smaller_size: int) -> int:
        return (100 - self.percent) * smaller_size // self.percent

    def _layout(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's lower hash bound and a salt that distinguishes its signatures from all others."""
        if band not in self._layouts:
            n_segments = (
                int(self._slack(self._largest[band]) * (1 + SPARE_SEGMENT_SHARE)) + 2
            )
            indices = np.arange(n_segments, dtype=np.uint64)
            self._layouts[band] = indices * np.uint64(
                2**64 // n_segments
            ), splitmix64(np.uint64(band + 1) << _HALF_WORD_BITS | indices)
        return self._layouts[band]


def _prefix_sums(hashes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `hashes` modulo 2**64, with a leading zero."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))
