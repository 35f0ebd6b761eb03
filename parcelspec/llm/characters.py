"""Represent a batch of texts as a flat code point array for vectorised character and word operations."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LINE_FEED = ord("\n")


def strings(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Expand the boundaries returned by `offsets` into a segment index for each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


class CodePointBatch:
    """The concatenated code points of a batch of texts, with `gap` line feeds after each text.

    `bounds` holds the text offsets. `alphabet` holds every character up to the highest code point in use,
    so any element-wise operation on it yields a lookup table for `codes`.
    """

    def __init__(self, texts: pa.Array, gap: int = 1) -> None:
        values = strings(texts)
        self.codes = np.frombuffer(
            ("\n" * gap).join([*values, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = offsets(
            np.fromiter(map(len, values), np.int64, len(values)) + gap
        )
        self.alphabet = np.arange(
            self.codes.max(initial=127) + 1, dtype=np.uint32
        ).view("U1")

    def lower_case(self, fold: Callable[[str], str] = str.lower) -> np.ndarray:
        """Build a lookup table mapping each code point to the first code point of its `fold` result."""
        table = self.alphabet.view(np.uint32).copy()
        cased = np.flatnonzero(
            np.strings.istitle(self.alphabet) | np.strings.islower(self.alphabet)
        )
        table[cased] = [ord(fold(chr(code))[0]) for code in cased]
        return table


class Runs(NamedTuple):
    """Dictionary-encoded character runs, such as words or lines. Identical runs have the same `ids`."""

    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    distinct_codes: np.ndarray
    distinct_bounds: np.ndarray


def find_runs(codes: np.ndarray, char_classes: np.ndarray) -> Runs:
    """Find the maximal runs of characters that share a non-zero character class."""
    padded = np.concatenate(
        [np.zeros(1, char_classes.dtype), char_classes, np.zeros(1, char_classes.dtype)]
    )
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    nonzero_runs = np.flatnonzero(char_classes.take(edges[:-1]))
    starts = edges.take(nonzero_runs)
    lengths = np.diff(edges).take(nonzero_runs)
    buffers = [
        None,
        pa.py_buffer(offsets(lengths) * codes.itemsize),
        pa.py_buffer(codes.compress(char_classes != 0)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, offsets_buffer, data_buffer = encoded.dictionary.buffers()
    bounds = (
        np.frombuffer(offsets_buffer, np.int64, len(encoded.dictionary) + 1)
        // codes.itemsize
    )
    ids = encoded.indices.to_numpy().astype(np.int64)
    return Runs(
        starts,
        lengths,
        ids,
        np.frombuffer(data_buffer, codes.dtype, bounds[-1]),
        bounds,
    )
