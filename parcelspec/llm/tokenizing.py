"""Encode text with a `tokenizers` vocabulary, tokenizing each distinct word only once per chunk.

Byte-level BPE pre-tokenizes text into words and never merges across word boundaries. Most words repeat, so
encoding the deduplicated words and reassembling their ids gives the same result several times faster.
All other tokenizer types encode the full texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from parcelspec.llm.batches import map_text_batches, release_memory
from parcelspec.llm.characters import offsets, strings
from parcelspec.llm.pieces import (
    CHUNK_BYTES,
    deduplicate_pieces,
    assemble_token_ids,
    resolve_vocabulary_file,
    word_cuts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_WORDS_PER_TEXT = 128
_TEXTS_PER_CALL = 64


class Encoder:
    """Wraps a tokenizer file, by default the one in `TOKENIZER_DIR`. It is read once and serialized with the tasks.

    No special tokens are added, and padding and truncation are disabled. Special token strings in
    the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        self._definition = resolve_vocabulary_file(path, DEFAULT_VOCABULARY).read_text(
            "utf-8"
        )
        config = json.loads(self._definition)
        self.by_words = _is_standard_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        token_ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        self.largest_id = max(
            chain(token_ids, (token["id"] for token in config["added_tokens"]))
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_token_bytes")
        }

    def count(self, text_col: Column | str) -> Column:
        """Return the token count of each text, or 0 for null or empty text."""
        return map_text_batches(
            text_col, lambda texts: [self.lengths(texts)], "tokens long", CHUNK_BYTES
        )["tokens"]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        encoded_pieces, piece_indices, text_offsets = self._encode_distinct(
            texts, np.uint32
        )
        token_counts = encoded_pieces.value_lengths().to_numpy()
        return np.array(
            [
                token_counts[piece_indices[start:end]].sum()
                for start, end in pairwise(text_offsets.tolist())
            ],
            np.int64,
        )

    def encode(
        self, texts: pa.Array, dtype: type = np.uint32
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flat token ids and text boundary offsets for each small batch of rows."""
        return assemble_token_ids(texts, *self._encode_distinct(texts, dtype))

    def entries(self) -> list[str]:
        """Return the vocabulary token for each id, or an empty string for unused ids."""
        return [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self.largest_id + 1)
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark gives each task one core, so the library's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # Disable the word cache: it outlives its tokenizer, so a worker would leak one per task.
        # This is a private API; releases without it still produce the same ids.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary represents each byte as one character."""
        return np.fromiter(map(len, self.entries()), np.int32)

    def _ids(self, texts: Iterable[str], dtype: type) -> list[np.ndarray]:
        return [
            np.array(encoding.ids, dtype)
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def _encode_distinct(
        self, texts: pa.Array, dtype: type
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct piece, the piece indices forming the texts, and each text's offset into them."""
        if not self.by_words:
            indices = np.arange(len(texts) + 1)
            return (
                pa.array(
                    self._ids(strings(texts), dtype),
                    pa.list_(pa.from_numpy_dtype(dtype)),
                ),
                indices[:-1],
                indices,
            )
        pieces, piece_indices, text_offsets = deduplicate_pieces(texts, word_cuts)
        release_memory()
        # A space after a visible character is a word boundary, so these words can be concatenated to save calls.
        can_concat = pc.match_substring_regex(pieces, r"(?s)^ .*[!-~\x{C0}-\x{7FF}]$")
        sort_indices = pc.array_sort_indices(can_concat, order="descending").to_numpy()
        pieces = pieces.take(sort_indices)
        words = pieces[: can_concat.true_count]
        other_pieces = pieces[can_concat.true_count :]
        joined_words = (
            "".join(strings(words[i : i + _WORDS_PER_TEXT]))
            for i in range(0, len(words), _WORDS_PER_TEXT)
        )
        token_ids = np.concatenate(
            [
                np.zeros(0, dtype),
                *self._ids(chain(joined_words, strings(other_pieces)), dtype),
            ]
        )
        token_offsets = np.searchsorted(
            offsets(self._token_bytes[token_ids]),
            offsets(pc.binary_length(pieces).to_numpy()),
        )
        return (
            pa.ListArray.from_arrays(token_offsets, token_ids).take(
                np.argsort(sort_indices)
            ),
            piece_indices,
            text_offsets,
        )


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with the standard pre-tokenization regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
        and sum(len(token) == 1 for token in config["model"]["vocab"]) == 256
    )
