"""Approximate matching of short patterns, or their substrings, against long text, with no false negatives.

Uses the filter from Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All
epsilon-Matches over a Given Length" (2006). An edit changes at most q of a pattern's q-grams, so a match
of n characters with k edits shares at least n + 1 - q(k + 1) of them, all on k + 1 adjacent diagonals.
Diagonal bands overlap by k, so any such group fits in a single band. Q-grams are counted only in bands that
contain one of a pattern's rare `seeds`, since no other band can contain a match. Within those bands, a sliding
count covers every start position in the pattern, using q-grams half the seed length for a tighter bound.
Only start positions that reach the bound are aligned, and only within that band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from parcelspec.llm.characters import offsets
from parcelspec.llm.seeds import MAX_SEED_LENGTH, SeedIndex

_SEED_BATCH_SIZE = 1 << 18
_BAND_BATCH_SIZE = 1 << 9
_START_BATCH_SIZE = 1 << 11
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions can cause false positives but never false negatives."""
    count = max(len(codes) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(q):
        hashes += codes[shift : shift + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _gather_windows(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a matrix with one column of `length` consecutive values per start position."""
    return sliding_window_view(values, length)[starts].T.copy()


class PatternIndex:
    """A q-gram index over patterns of at least q characters each.

    Any substring of `least` or more characters of a pattern can match. Shorter patterns must match in full,
    as must all patterns when `least` is not set. A substring of n characters may match with up to
    floor(`error_rate` * n) edits, capped so that at least one q-gram stays intact.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        q: int,
        error_rate: float,
        least: int | None = None,
    ) -> None:
        self._q, self._short_q = q, (q + 1) // 2
        self._lengths = np.fromiter(map(len, patterns), np.int64, len(patterns))
        self._bounds = offsets(self._lengths)
        self._codes = np.frombuffer("".join(patterns).encode("utf-32-le"), np.uint32)
        self._longest = int(self._lengths.max())
        least = least or self._longest
        # Any longer match has a half that also matches, so longer substrings need not be checked.
        sizes = np.arange(2 * least)
        self._allowed = np.minimum(
            (sizes * error_rate + 1e-9).astype(np.int64), sizes // q - 1
        )
        self._least = np.minimum(self._lengths, least)
        self._budgets = self._allowed.take(self._lengths, mode="clip")
        # Find the shortest substring length that allows each edit count.
        match_lengths = sizes[min(least, self._longest) : self._longest + 1]
        self._steps = match_lengths[
            np.unique(self._allowed[match_lengths], return_index=True)[1]
        ]
        self.most_edits = int(self._budgets.max())
        self._band_step = 2 * (self.most_edits + 1)
        self._width = self._band_step + self.most_edits
        self._short_grams = self._short_hashes(np.pad(self._codes, (0, self._longest)))
        self._seeds = self._index_seeds(least, match_lengths)

    def search(self, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (pattern id, start, end, edit count) for each match in an array of code points.

        Overlapping matches in the same band are merged, keeping the lowest edit count.
        """
        padding = 2 * self._longest + self._width + self._q
        padded = np.pad(text, padding)
        for pattern_ids, diagonals in self._seeded_bands(text):
            for bands, starts in self._promising_starts(
                padded, pattern_ids, diagonals + padding
            ):
                matches = self._align(
                    padded,
                    pattern_ids[bands],
                    starts,
                    diagonals[bands] + padding + starts,
                )
                for band, start, end, edits in _merge_overlapping_matches(
                    bands[matches[0]], *matches[1:]
                ):
                    yield int(pattern_ids[band]), max(start - padding, 0), min(
                        end - padding, len(text)
                    ), edits

    def _index_seeds(self, least: int, match_lengths: np.ndarray) -> SeedIndex:
        """Index the longest seeds such that any matchable substring has at least two, and more than its edit budget."""
        seed_length = min(self._q, MAX_SEED_LENGTH)
        min_seeds = np.maximum(self._allowed[match_lengths] + 1, 2)
        while (
            least < self._longest
            and ((match_lengths + 1) // seed_length - 1 < min_seeds).any()
        ):
            seed_length -= 1
        return SeedIndex(
            self._codes,
            self._bounds,
            seed_length,
            np.where(self._lengths > least, seed_length, self._lengths % seed_length),
        )

    def _short_hashes(self, codes: np.ndarray) -> np.ndarray:
        hashes = _hash_qgrams(codes, self._short_q)
        hashes >>= 16
        return hashes.astype(np.uint16)

    def _seeded_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the pattern id and lowest diagonal of each band that contains a seed hit."""
        num_patterns, band_keys = len(self._lengths), []

        def flush_batch() -> tuple[np.ndarray, np.ndarray]:
            bands, pattern_ids = np.divmod(
                np.unique(np.concatenate(band_keys)), num_patterns
            )
            band_keys.clear()
            return pattern_ids, bands * self._band_step

        for pattern_ids, diagonals in self._seeds.hits(text):
            bands, band_offsets = np.divmod(diagonals, self._band_step)
            band_keys += [
                hit_keys := bands * num_patterns + pattern_ids,
                hit_keys[band_offsets < self.most_edits] - num_patterns,
            ]
            if sum(map(len, band_keys)) >= _SEED_BATCH_SIZE:
                yield flush_batch()
        if band_keys:
            yield flush_batch()

    def _promising_starts(
        self, text: np.ndarray, pattern_ids: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (band, pattern start position) candidates that pass the q-gram count filter."""
        q = self._short_q
        text_hashes = self._short_hashes(text)
        pending = np.zeros((2, 0), np.int64)
        rows = np.arange(self._longest - q + 1)[:, None]
        for batch_start in range(0, len(pattern_ids), _BAND_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
            lengths = self._lengths[pattern_ids[batch]]
            budgets = self._budgets[pattern_ids[batch]]
            pattern_windows = _gather_windows(
                self._short_grams, self._bounds[pattern_ids[batch]], len(rows)
            )
            text_windows = _gather_windows(
                text_hashes, diagonals[batch], len(rows) + self._width
            )
            is_missing = rows <= lengths - q
            for band_offset in range(self._width):
                is_missing &= (
                    text_windows[band_offset : band_offset + len(rows)]
                    != pattern_windows
                )
            missing_cumsum = np.pad(is_missing, ((1, 0), (0, 0))).cumsum(0, np.int32)
            is_candidate = np.zeros_like(is_missing)
            for size in self._steps:
                num_missing = (
                    missing_cumsum[size - q + 1 :] - missing_cumsum[: q - size - 1]
                )
                is_candidate[: len(num_missing)] |= num_missing <= (
                    q * np.minimum(self._allowed[size], budgets)
                ).astype(np.int32)
            starts, bands = np.divmod(np.flatnonzero(is_candidate), len(lengths))
            in_bounds = starts <= (lengths - self._least[pattern_ids[batch]])[bands]
            pending = np.hstack(
                [pending, [bands[in_bounds] + batch_start, starts[in_bounds]]]
            )
            while pending.shape[1] > _START_BATCH_SIZE:
                yield pending[:, :_START_BATCH_SIZE]
                pending = pending[:, _START_BATCH_SIZE:]
        if pending.size:
            yield pending

    def _align(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        pattern_starts: np.ndarray,
        text_starts: np.ndarray,
    ) -> np.ndarray:
        """Compute vectorized banded edit distances between patterns at `pattern_starts` and the text at `text_starts`.

        Each candidate stops at the first length within its edit budget and produces a column of (candidate index,
        start, end, edit count). Costs are encoded as edit count * band width + the match's starting diagonal.
        """
        width = self._width
        matches = [np.zeros((4, 0), np.int64)]
        candidates = np.arange(len(pattern_ids))
        code_offsets = self._bounds[pattern_ids] + pattern_starts
        min_lengths = self._least[pattern_ids]
        max_lengths = self._lengths[pattern_ids] - pattern_starts
        budgets = self._budgets[pattern_ids]
        text_windows = _gather_windows(text, text_starts, width)
        costs = np.repeat(
            np.arange(width, dtype=np.int32)[:, None], len(pattern_ids), 1
        )
        for size in range(1, len(self._allowed)):
            prev_costs = costs
            costs = costs + np.int32(width) * (
                text_windows != self._codes.take(code_offsets[candidates] + size - 1)
            )
            np.minimum(costs[:-1], prev_costs[1:] + width, out=costs[:-1])
            # Any run of insertions within the edit budget is a sum of these powers of two.
            for gap in (1 << bit for bit in range(self.most_edits.bit_length())):
                np.minimum(costs[gap:], costs[:-gap] + gap * width, out=costs[gap:])
            edits, start_diagonals = np.divmod(costs.min(0), width)
            if (
                matched := (size >= min_lengths[candidates])
                & (edits <= self._allowed[size])
            ).any():
                positions = text_starts[candidates[matched]]
                end_diagonals = costs[:, matched].argmin(0)
                matches.append(
                    np.stack(
                        [
                            candidates[matched],
                            positions + start_diagonals[matched],
                            positions + end_diagonals + size,
                            edits[matched],
                        ]
                    )
                )
            if not (
                active := ~matched
                & (edits <= budgets[candidates])
                & (size < max_lengths[candidates])
            ).any():
                break
            if not active.all():
                candidates = candidates[active]
                costs = costs.compress(active, 1)
                text_windows = text_windows.compress(active, 1)
            text_windows = np.vstack(
                [
                    text_windows[1:],
                    text.take(text_starts[candidates] + width + size - 1),
                ]
            )
        return np.hstack(matches)


def _merge_overlapping_matches(
    bands: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: np.ndarray
) -> list[list[int]]:
    """Merge overlapping matches within each band into [band, start, end, minimum edit count] entries."""
    if not len(bands):
        return []
    bands, starts, ends, edits = np.stack([bands, starts, ends, edits])[
        :, np.lexsort((starts, bands))
    ]
    band_shifts = bands * (ends.max() + 1)
    group_starts = np.flatnonzero(
        np.append(
            True,
            (starts + band_shifts)[1:] > np.maximum.accumulate(ends + band_shifts)[:-1],
        )
    )
    merged = (
        bands[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        np.minimum.reduceat(edits, group_starts),
    )
    return np.column_stack(merged).tolist()
