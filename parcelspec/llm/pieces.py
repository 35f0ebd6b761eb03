"""Shared tokenizer utilities: split texts at boundaries no token can cross, and encode each distinct piece once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from parcelspec.llm.batches import iter_chunks

# Larger chunks deduplicate better, but a chunk needs about five times its size in memory.
CHUNK_BYTES = 16 << 20
# The standard pre-tokenization regex for byte-level BPE.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps concatenated text bytes and their offsets to a split mask, with one entry before each byte and one at the end.
SplitFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def resolve_vocabulary_file(path: str | Path | None, default_filename: str) -> Path:
    """Return `path` if given, otherwise `default_filename` under `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_filename))


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the data and offsets buffers of a string or binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offset_dtype = np.dtype(
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(
        offsets_buffer,
        offset_dtype,
        len(values) + 1,
        offset_dtype.itemsize * values.offset,
    )
    return np.frombuffer(data_buffer or b"", np.uint8), bounds


def decode_ids(
    vocabulary: pa.Array, ids: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.Array:
    """Decode each segment of `ids`, delimited by `bounds`, by concatenating its `vocabulary` entries."""
    content, token_offsets = get_byte_buffers(vocabulary.take(ids))
    buffers = [None, pa.py_buffer(token_offsets[bounds]), pa.py_buffer(content)]
    return pa.Array.from_buffers(vocabulary.type, len(bounds) - 1, buffers)


def deduplicate_pieces(
    texts: pa.Array, split_fn: SplitFn | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into pieces and dictionary-encode them. Without `split_fn`, each text is a single piece.

    Returns the distinct pieces, the sequence of dictionary indices, and each text's offset into that sequence.
    """
    content, bounds = get_byte_buffers(strings := texts.cast(pa.string()))

    def find_piece_starts(chunk_bounds: np.ndarray) -> np.ndarray:
        data = content[chunk_bounds[0] : chunk_bounds[-1]]
        split_mask = (
            split_fn(data, chunk_bounds - chunk_bounds[0])
            if split_fn
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[chunk_bounds - chunk_bounds[0]] = True
        return np.flatnonzero(split_mask[:-1]).astype(np.int32) + chunk_bounds[0]

    offsets = np.concatenate(
        [
            *(
                find_piece_starts(bounds[rows.start : rows.stop + 1])
                for rows in iter_chunks(strings)
            ),
            bounds[-1:],
        ]
    )
    pieces = pa.Array.from_buffers(
        pa.string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    dict_encoded = pieces.dictionary_encode()
    return (
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        np.searchsorted(offsets, bounds),
    )


def assemble_token_ids(
    texts: pa.Array,
    encoded_pieces: pa.ListArray,
    piece_indices: np.ndarray,
    text_offsets: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's row slice, token ids and per-text offsets from the encoded output of `deduplicate_pieces`."""
    for rows in iter_chunks(texts):
        chunk_bounds = text_offsets[rows.start : rows.stop + 1]
        token_lists = encoded_pieces.take(
            piece_indices[chunk_bounds[0] : chunk_bounds[-1]]
        )
        yield rows, token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[
            chunk_bounds - chunk_bounds[0]
        ].astype(np.int64)


def word_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where `WORD_PATTERN` is guaranteed to split.

    These lie between an ASCII letter and a following ASCII non-letter, and between a visible one- or
    two-byte character and a following space or line feed.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    after_visible = (data[1:-1] - ord("!") <= ord("~") - ord("!")) | (
        data[:-2] - 0xC3 <= 0xDF - 0xC3
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    split_mask[2:-1] |= after_visible & (
        (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
    )
    return split_mask
