"""Q-gram seed index for filtering approximate pattern match candidates.

The cost of counting all shared q-grams is dominated by the most frequent ones in the text and patterns.
Instead, each pattern is split into adjacent seeds, at the offset that minimises their frequency, so that a
match spans more seeds than its edit budget. By the pigeonhole principle, some seed then matches exactly, and
either an adjacent seed has at most one edit or the seed after next also matches exactly. Otherwise, the edits
around the exact seeds would outnumber the seeds.
Both conditions are checked with a few operations on 64-bit words. This requires hashing each character to one
byte; collisions can cause false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from parcelspec.llm.characters import offsets, offsets_to_segment_ids, concat_ranges

MAX_SEED_LENGTH = 8
# Small enough for the hit arrays to fit in the CPU cache.
_HIT_BATCH_SIZE = 1 << 15
_MARGIN = 4 * MAX_SEED_LENGTH
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _PackedText:
    """Text hashed to bytes, readable at any position as a 64-bit word with the nearest character in the low byte."""

    def __init__(self, codes: np.ndarray, size: int) -> None:
        hashed_bytes = np.pad((codes + (codes >> 8) * 101).astype(np.uint8), _MARGIN)
        self._ahead = np.ndarray(
            len(hashed_bytes) - 7, "<u8", hashed_bytes, strides=(1,)
        ) << np.uint64(64 - 8 * size)
        self._size = size
        self._spare = np.uint64(64 - 8 * size)

    def after(self, positions: np.ndarray) -> np.ndarray:
        return self._ahead.take(positions + _MARGIN) >> self._spare

    def before(self, positions: np.ndarray) -> np.ndarray:
        return self._ahead.take(positions + (_MARGIN - self._size)).byteswap()

    def all(self) -> np.ndarray:
        """Return every complete q-gram as a packed word, in position order."""
        return self._ahead[_MARGIN : 8 - _MARGIN - self._size] >> self._spare


class SeedIndex:
    """Hash index of the `size`-character seeds of the patterns in `codes`, delimited by `bounds`.

    `max_offsets` gives the maximum offset of each pattern's first seed.
    """

    def __init__(
        self, codes: np.ndarray, bounds: np.ndarray, size: int, max_offsets: np.ndarray
    ) -> None:
        self._size = size
        packed = _PackedText(codes, size)
        lengths = np.diff(bounds)
        self._shift = np.uint64(64 - min((len(codes) // size).bit_length() + 4, 22))
        first_offsets = self._rarest_offsets(
            self._slots(packed.all()), bounds, max_offsets
        )
        counts = (lengths - first_offsets) // size
        pattern_ids = offsets_to_segment_ids(offsets(counts))
        starts = first_offsets[pattern_ids] + size * concat_ranges(
            np.zeros_like(counts), counts
        )
        slots = self._slots(packed.after(bounds[pattern_ids] + starts))
        order = np.argsort(slots, kind="stable")
        self._slot_bounds = offsets(
            np.bincount(slots, minlength=1 << 64 - int(self._shift))
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_bounds) > 0
        self._patterns = pattern_ids[order]
        self._starts = starts[order]
        positions = bounds[self._patterns] + self._starts
        self._own, self._next, self._second = (
            packed.after(positions + step * size) for step in range(3)
        )
        self._previous, self._alone = (
            packed.before(positions),
            counts[self._patterns] == 1,
        )

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of pattern ids and diagonals for the seed hits in `text` that pass the context filter."""
        packed = _PackedText(text, self._size)
        slots = self._slots(packed.all())
        positions = np.flatnonzero(self._occupied.take(slots))
        slot_starts = self._slot_bounds.take(slots := slots.take(positions))
        counts = self._slot_bounds.take(slots + 1) - slot_starts
        hit_offsets = offsets(counts)
        batch_starts = np.searchsorted(
            hit_offsets, np.arange(0, hit_offsets[-1], _HIT_BATCH_SIZE)
        )
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(positions)])
        ):
            seeds = concat_ranges(slot_starts[batch], counts[batch])
            hit_positions = np.repeat(positions[batch], counts[batch])
            candidates = np.flatnonzero(self._plausible(packed, seeds, hit_positions))
            candidates = candidates[
                self._own[seeds[candidates]] == packed.after(hit_positions[candidates])
            ]
            yield self._patterns[seeds[candidates]], hit_positions[
                candidates
            ] - self._starts[seeds[candidates]]

    def _slots(self, qgrams: np.ndarray) -> np.ndarray:
        return (qgrams * _HASH_MULTIPLIER >> self._shift).view(np.int64)

    def _rarest_offsets(
        self, slots: np.ndarray, bounds: np.ndarray, max_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the start offset for each pattern that minimises its seeds' frequency across all patterns."""
        qgram_counts = np.diff(bounds) - self._size + 1
        pattern_ids = offsets_to_segment_ids(offsets(qgram_counts))
        positions = concat_ranges(bounds[:-1], qgram_counts)
        offset_keys = (
            pattern_ids * self._size + (positions - bounds[pattern_ids]) % self._size
        )
        costs = np.bincount(
            offset_keys,
            np.bincount(slots).take(slots[positions]),
            len(qgram_counts) * self._size,
        )
        return np.where(
            np.arange(self._size) <= max_offsets[:, None],
            costs.reshape(-1, self._size),
            np.inf,
        ).argmin(1)

    def _plausible(
        self, packed: _PackedText, seeds: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        is_candidate = self._alone.take(seeds) | self._within_one_edit(
            self._previous.take(seeds), packed.before(positions)
        )
        is_candidate |= self._within_one_edit(
            self._next.take(seeds), packed.after(positions + self._size)
        )
        seed_after_next = self._second.take(seeds)
        for shift in range(-2, 3):
            is_candidate |= seed_after_next == packed.after(
                positions + (2 * self._size + shift)
            )
        return is_candidate

    def _within_one_edit(self, expected: np.ndarray, actual: np.ndarray) -> np.ndarray:
        """Check whether packed q-grams match, allowing a substitution, deletion or insertion at the first mismatch."""
        prefix_mask = np.uint64((1 << 8 * self._size - 8) - 1)
        differences = expected ^ actual
        indel_differences = np.minimum(
            (expected >> 8 ^ actual) & prefix_mask,
            (expected ^ actual >> 8) & prefix_mask,
        )
        return np.minimum(differences >> 8, indel_differences) <= _low_bit_mask(
            differences
        )


def _low_bit_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask up to and including each value's lowest set bit, or all ones for zero."""
    return values ^ values - np.uint64(1)
