"""Linear-time byte-level BPE, using longest-match backtracking instead of iterative merging.

BPE repeatedly merges the adjacent pair whose concatenation has the lowest rank. Two tokens are compatible
if running BPE on their concatenated bytes yields the same two tokens. A token sequence is the encoding of
its bytes if and only if every adjacent pair is compatible, since the first merge across any boundary would
also happen with only those two tokens present (van Antwerpen and Neubeck, 2024).

The encoder therefore takes the longest Aho-Corasick match, tries shorter tokens until one is compatible
with the previous token, and backtracks if none is. Every prefix of a text has a unique encoding, so no
position is visited twice. Bytes are stored as Latin-1 characters because the automaton requires strings.
"""

from __future__ import annotations

import sys
from array import array
from base64 import b64decode
from collections.abc import Mapping
from functools import cache, cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from parcelspec.llm.batches import iter_chunks, map_text_batches, release_memory
from parcelspec.llm.characters import offsets, strings
from parcelspec.llm.pieces import (
    CHUNK_BYTES,
    WORD_PATTERN,
    deduplicate_pieces,
    assemble_token_ids,
    decode_ids,
    resolve_vocabulary_file,
    word_cuts,
)

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
_PAIR_CACHE_SIZE = 1 << 18
_DECODE_BATCH_SIZE = 256
# Sentinel for "no previous token" at the start of a word and "no shorter token" for a single byte.
_NO_TOKEN = -1
# A code point that Unicode will never assign.
_UNASSIGNED = "\uffff"


class BytePairCodec:
    """Byte-level BPE codec that matches `tiktoken` output, using `ranks` as the token ids.

    Each match of `pattern` is encoded independently. Special tokens are not supported and encode as plain text.
    As in `tiktoken`, the pattern treats the characters from `_find_new_unicode_characters` as unassigned.
    The ranks are serialised with each task, which builds its own automaton. No shuffle is required.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = WORD_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("ranks must be distinct and not negative")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = pattern
        self._newest = _find_new_unicode_characters()

    @classmethod
    def from_file(
        cls, path: str | Path | None = None, pattern: str = WORD_PATTERN
    ) -> BytePairCodec:
        """Load a file with one Base64 token and rank per line. Defaults to `DEFAULT_RANKS` in `TOKENIZER_DIR`."""
        lines = filter(
            None, resolve_vocabulary_file(path, DEFAULT_RANKS).read_bytes().splitlines()
        )
        return cls(
            {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)},
            pattern,
        )

    def __getstate__(self) -> dict:
        return {
            "_ranks": self._ranks,
            "_pattern": self._pattern,
            "_newest": self._newest,
        }

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no limit on text or word length. Null or empty text gives an empty array."""
        return map_text_batches(
            text,
            lambda texts: [self.encode_array(texts)],
            "ids array<int>",
            CHUNK_BYTES,
        )["ids"]

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes. A partial sequence may not be valid UTF-8.

        An empty array decodes to empty bytes. Returns null if the array is null or contains a null or unknown id.
        """

        @F.arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            batch_starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
            chunks = [
                self.decode_array(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in batch_starts
            ]
            release_memory()
            return pa.chunked_array(chunks, pa.binary()).combine_chunks()

        return decode_udf(ids)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of non-null texts. See `encode`."""
        unique_pieces, piece_indices, text_offsets = deduplicate_pieces(
            texts, word_cuts if self._pattern == WORD_PATTERN else None
        )
        find_words = regex.compile(self._pattern).finditer
        encode_word = self._search.encode
        ids = array("i")
        id_offsets = array("i", [0])
        mask_table = dict.fromkeys(map(ord, self._newest), _UNASSIGNED)
        for rows in iter_chunks(unique_pieces):
            for piece in strings(unique_pieces[rows]):
                for word in find_words(
                    piece if piece.isascii() else piece.translate(mask_table)
                ):
                    ids.extend(
                        encode_word(
                            piece[word.start() : word.end()].encode().decode("latin-1")
                        )
                    )
                id_offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(np.asarray(id_offsets), np.asarray(ids))
        chunks = [
            pa.ListArray.from_arrays(bounds, chunk_ids)
            for _, chunk_ids, bounds in assemble_token_ids(
                texts, encoded, piece_indices, text_offsets
            )
        ]
        return pa.chunked_array(chunks, encoded.type).combine_chunks()

    def decode_array(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of token id lists. See `decode`."""
        token_bytes, is_known = self._spellings
        ids, bounds = _flatten_ids(id_lists)
        ids = np.where((ids >= 0) & (ids < len(is_known)), ids, len(is_known) - 1)
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            np.searchsorted(bounds, np.flatnonzero(~is_known.take(ids)), "right") - 1
        ] = True
        return decode_ids(token_bytes, ids, bounds).take(
            pa.array(np.arange(len(id_lists)), mask=is_invalid)
        )

    @cached_property
    def _search(self) -> _BacktrackingEncoder:
        return _BacktrackingEncoder(self._ranks)

    @cached_property
    def _spellings(self) -> tuple[pa.Array, np.ndarray]:
        """Token bytes and a validity mask, both indexed by id, with an unused sentinel id at the end."""
        tokens = [b""] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            tokens[rank] = token.encode("latin-1")
        return pa.array(tokens, pa.binary()), np.fromiter(map(bool, tokens), bool)


def pack_little_endian(ids: Column | str) -> Column:
    """Pack each id array as little-endian uint32. Null arrays count as empty, and null ids as the maximum value."""

    @F.arrow_udf("binary")
    def pack_udf(id_lists: pa.Array) -> pa.Array:
        values, bounds = _flatten_ids(id_lists)
        buffers = [
            None,
            pa.py_buffer(4 * bounds),
            pa.py_buffer(values.astype("<i4", copy=False)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
            pa.binary()
        )

    return pack_udf(ids)


@cache
def _find_new_unicode_characters() -> str:
    """Return the letters and digits known to `regex` but missing from the compiled tokenizers' Unicode tables."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    unknown_runs = Split(Regex(alnum_pattern), "removed").pre_tokenize_str(
        "".join(regex.findall(alnum_pattern, all_chars))
    )
    return "".join(run for run, _ in unknown_runs)


def _flatten_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().fill_null(-1).to_numpy(), offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )


class _BacktrackingEncoder:
    """BPE encoder for individual words, represented as Latin-1 strings."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._longest = max(self._lengths.values())
        # Map every token prefix to the longest token it starts with. This ensures that the automaton's first
        # longest match is always anchored at the start of the search.
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for token, rank in sorted(ranks.items()):
            prefix_length = (
                self._automaton.longest_prefix(token) if len(token) > 1 else 0
            )
            self._shorter[rank] = self._automaton.get(token[:prefix_length], _NO_TOKEN)
            for end in range(prefix_length + 1, len(token)):
                self._automaton.add_word(token[:end], self._shorter[rank])
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._history = cache(self._merge)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Encode a word. A word in the vocabulary becomes a single token, even if no merges lead to it."""
        if word in self._ranks:
            return [self._ranks[word]]
        iter_matches = self._automaton.iter_long
        is_compatible = self._compatible
        lengths = self._lengths
        ids, position = [_NO_TOKEN], 0
        while position < len(word):
            _, token = next(iter_matches(word[position : position + self._longest]))
            while not is_compatible(ids[-1], token):
                while (token := self._shorter[token]) == _NO_TOKEN:
                    token = ids.pop()
                    position -= lengths[token]
            ids.append(token)
            position += lengths[token]
        return ids[1:]

    def _merge(self, token: int) -> list[tuple[float, str, str]]:
        """Run BPE on a token's bytes and return (next merge rank, first part, last part) for each step."""
        parts, states = list(self._tokens[token]), []
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            states.append((rank := min(ranks, default=inf), parts[0], parts[-1]))
            if rank == inf:
                return states
            position = ranks.index(rank)
            parts[position : position + 2] = [self._tokens[rank]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check compatibility by replaying both tokens' merges and verifying that none crosses their boundary."""
        if self._history(right)[-1][1] != self._tokens[right]:
            return False
        if left == _NO_TOKEN:
            return True
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_rank, _, tail), (right_rank, head, _) = next(left_states), next(
            right_states
        )
        while True:
            # On a rank tie, the leftmost pair merges first.
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_states)
            elif left_rank < inf:
                left_rank, _, tail = next(left_states)
            else:
                return True
