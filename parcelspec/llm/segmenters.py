"""A common interface across tokenizer libraries for encoding texts and looking up each token's bytes.

Both implementations expect texts with a leading space, because SentencePiece always prepends one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import count
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from parcelspec.llm.batches import iter_chunks
from parcelspec.llm.characters import strings
from parcelspec.llm.pieces import (
    deduplicate_pieces,
    assemble_token_ids,
    resolve_vocabulary_file,
)
from parcelspec.llm.tokenizing import Encoder

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))


class Segmenter(Protocol):
    spellings: pa.Array

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text offsets for each chunk from `iter_chunks`."""


class ByteLevelSegmenter:
    """Segmenter backed by a byte-level tokenizer file from the `tokenizers` library; see `Encoder`."""

    def __init__(self, path: str | Path | None = None) -> None:
        self._encoder = Encoder(path)
        extra_code_points = count(256)
        byte_decoder = {
            (
                byte
                if any(byte in span for span in _PRINTABLE_BYTES)
                else next(extra_code_points)
            ): byte
            for byte in range(256)
        }
        token_bytes = (
            entry.translate(byte_decoder).encode("latin-1", "replace")
            for entry in self._encoder.entries()
        )
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        return self._encoder.encode(texts, np.int32)


class PieceSegmenter:
    """SentencePiece segmenter, loaded from `TOKENIZER_DIR` by default. Treats control token names as plain text."""

    def __init__(self, path: str | Path | None = None) -> None:
        self._model = resolve_vocabulary_file(path, DEFAULT_PIECE_MODEL).read_bytes()
        token_bytes = list(map(self._bytes_of, range(self._processor.get_piece_size())))
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._by_words = not any(re.search(b"[^ ] ", piece) for piece in token_bytes)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_processor"
        }

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        unique_pieces, piece_indices, text_offsets = deduplicate_pieces(
            texts, _find_space_splits if self._by_words else None
        )
        words = pc.utf8_slice_codeunits(unique_pieces, 1)
        ids_type = pa.list_(pa.int32())
        ids = [
            pa.array(
                self._processor.encode(strings(words[chunk]), num_threads=1), ids_type
            )
            for chunk in iter_chunks(words)
        ]
        return assemble_token_ids(
            texts,
            pa.chunked_array(ids, ids_type).combine_chunks(),
            piece_indices,
            text_offsets,
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._processor.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )


def _find_space_splits(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark a split before each run of spaces, except at a text's last byte: SentencePiece can't encode a lone space."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == ord(" "))
        & (data[:-1] != ord(" "))
        & (data[:-1] != SPACE_MARK.encode()[-1])
    )
    is_split[bounds[1:] - 1] = False
    return is_split
