"""Detect documents that contain benchmark passages, even if reformatted or lightly edited.

Both sides are normalised by lowercasing and collapsing each run of non-alphanumeric characters to a
single space. A document is contaminated if it matches any sufficiently long substring of a benchmark
item, at any offset, within the edit budget. Items are broadcast one block at a time, and only the
matches are staged between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.llm.batches import broadcast_cached, map_text_batches
from parcelspec.llm.characters import CodePointBatch, concat_ranges, strings
from parcelspec.llm.qgrams import PatternIndex
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import number_rows
from parcelspec.storage.scratch import stage

_MATCHES_SCHEMA = "array<struct<item_id: long, start: int, end: int, edits: int>>"
_SPACE = ord(" ")
# Matches a separator, or a character from a script without spaces, where any character may end a word.
_WORD_BOUNDARY_PATTERN = regex.compile(
    r"[\0 \p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Long items are split into pieces with 50% overlap, so any substring of up to two windows fits in one piece.
_WINDOWS_PER_PIECE = 4


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages. Lengths are in characters after normalisation.

    Any substring of an item that is at least `window` long is matched, with up to `error_rate` edits per
    character; the default window is about 13 words. Items shorter than a window must match in full. Items shorter
    than `exact_below` must match exactly and on word boundaries, since a few edits would change their meaning.
    Tasks hold `windows_per_block` windows' worth of text at a time; each additional block rescans the documents.
    """

    window: int = 72
    error_rate: float = 0.1
    q: int = 8
    exact_below: int = 32
    windows_per_block: int = 50_000

    def __post_init__(self) -> None:
        if not 2 <= self.q <= self.exact_below <= self.window:
            raise ValueError("2 <= q <= exact_below <= window must hold")


def detect_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and `matches` against `benchmark_df` (`item_id`, `text`).

    A match has `item_id`, `start` and `end` as code point offsets in the original text, and the `edits` of its
    best-matching substring. Null and empty texts are never flagged, and an empty benchmark flags nothing. Every
    item with a letter or digit is searched, and duplicate items are harmless. Duplicate rows and null ids are kept.
    """
    matched_df = _with_matches(docs_df.select("doc_id", "text"), benchmark_df, matching)
    return matched_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    return (
        _with_matches(docs_df, benchmark_df, matching)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return each `row` with its `matches`. Matches from all but the last block are staged, keyed by text digest."""
    rows_df = docs_df.select(
        F.struct("*").alias("row"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    block_matches = empty_matches = F.array().cast(_MATCHES_SCHEMA)
    staged_dfs = []
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark_df, matching)):
        if block_idx:
            hits_df = rows_df.select("digest", block_matches.alias("earlier")).filter(
                F.size("earlier") > 0
            )
            staged_dfs.append(stage(hits_df.distinct(), "block-matches"))
        block_matches = _search_block(
            "row.text", broadcast_cached(docs_df.sparkSession, block)
        )
    matched_df = rows_df.withColumn("matches", block_matches)
    if staged_dfs:
        by_digest = reduce(DataFrame.union, staged_dfs).groupBy("digest")
        prior_matches_df = stage(
            by_digest.agg(F.flatten(F.collect_list("earlier")).alias("earlier")),
            "matches",
        )
        matched_df = skew_join(matched_df, prior_matches_df, ["digest"], "left")
        matched_df = matched_df.withColumn(
            "matches",
            _merge_overlapping_matches(
                F.concat("matches", F.coalesce("earlier", empty_matches))
            ),
        )
    return matched_df.select("row", F.sort_array("matches").alias("matches"))


def _search_block(text_col: str, block: Broadcast) -> Column:
    return map_text_batches(
        text_col, lambda texts: block.value.search(texts), f"matches {_MATCHES_SCHEMA}"
    )["matches"]


def _merge_overlapping_matches(matches: Column) -> Column:
    """Merge overlapping matches of the same item, which can occur when its pieces span multiple blocks."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField("end", F.greatest(last.end, match.end))
        merged = merged.withField("edits", F.least(last.edits, match.edits))
        updated_acc = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        overlaps = last.item_id.eqNullSafe(match.item_id) & (match.start <= last.end)
        return F.when(overlaps, updated_acc).otherwise(F.array_append(acc, match))

    return F.aggregate(
        F.sort_array(matches), F.array().cast(_MATCHES_SCHEMA), merge_match
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, matching: MatchConfig
) -> Iterator[_BenchmarkBlock]:
    """Split benchmark items into pieces and yield them in blocks of bounded size."""
    pieces_col = map_text_batches(
        "text", partial(_pieces, matching=matching), "pieces array<string>"
    )["pieces"]
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), pieces_col.alias("pieces")
    )
    pieces_df = stage(
        items_df.select("item_id", F.explode("pieces").alias("piece")), "pieces"
    )
    numbered_df = number_rows(pieces_df, pieces_df.columns, "place")
    block_size = -(-matching.windows_per_block // _WINDOWS_PER_PIECE)
    for offset in range(0, pieces_df.count(), block_size):
        block = numbered_df.filter(
            F.col("place").between(offset + 1, offset + block_size)
        ).toArrow()
        yield _BenchmarkBlock(
            block["item_id"].to_pylist(), strings(block["piece"]), matching
        )


def _normalise(chars: CodePointBatch, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points, with `gap` zeros after each text, and their original positions."""
    table = np.where(
        np.strings.isalnum(chars.alphabet),
        chars.lower_case(str.casefold),
        np.uint32(_SPACE),
    )
    codes = table.take(chars.codes)
    codes[
        concat_ranges(chars.bounds[1:] - gap, np.full(len(chars.bounds) - 1, gap))
    ] = 0
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return codes.compress(keep_mask), np.flatnonzero(keep_mask)


def _pieces(texts: pa.Array, matching: MatchConfig) -> list[list[list[str]]]:
    codes, _ = _normalise(CodePointBatch(texts), 1)
    item_pieces = []
    piece_size = _WINDOWS_PER_PIECE * matching.window
    for item in map(str.strip, codes.tobytes().decode("utf-32-le").split("\0")[:-1]):
        last_start = max(len(item) - piece_size, 0)
        starts = [*range(0, last_start, piece_size // 2), last_start] if item else []
        item_pieces.append(
            sorted({item[start : start + piece_size] for start in starts})
        )
    return [item_pieces]


@dataclass
class _BenchmarkBlock:
    """Benchmark pieces and their item ids. The much larger indexes are built once per worker and reused by tasks."""

    item_ids: list[int | None]
    pieces: list[str]
    matching: MatchConfig

    @cached_property
    def _long(self) -> list[int]:
        return [
            piece_idx
            for piece_idx, piece in enumerate(self.pieces)
            if len(piece) >= self.matching.exact_below
        ]

    @cached_property
    def _index(self) -> PatternIndex | None:
        long_pieces = [self.pieces[piece_idx] for piece_idx in self._long]
        config = self.matching
        return (
            PatternIndex(long_pieces, config.q, config.error_rate, config.window)
            if long_pieces
            else None
        )

    @cached_property
    def _short(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece_idx, piece in enumerate(self.pieces):
            if len(piece) < self.matching.exact_below:
                automaton.add_word(piece, [*automaton.get(piece, ()), piece_idx])
        automaton.make_automaton()
        return automaton

    def _copies(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (piece index, start, end, edits) for each occurrence in the normalised text."""
        if self._index:
            yield from (
                (self._long[pattern_idx], *hit)
                for pattern_idx, *hit in self._index.search(codes)
            )
        if len(self._short):
            text = f"\0{codes.tobytes().decode('utf-32-le')}"
            for end, piece_indices in self._short.iter(text):
                start = end - len(self.pieces[piece_indices[0]])
                if all(
                    _WORD_BOUNDARY_PATTERN.search(text, edge, edge + 2)
                    for edge in (start, end)
                ):
                    yield from (
                        (piece_idx, start, end, 0) for piece_idx in piece_indices
                    )

    def search(self, texts: pa.Array) -> list[list[list[dict]]]:
        # Pad between texts by more than the maximum edit budget so that no match can span two texts.
        gap = self._index.most_edits + 1 if self._index else 1
        chars = CodePointBatch(texts, gap)
        codes, source_positions = _normalise(chars, gap)
        extents = [
            (offset, next_offset - gap - offset)
            for offset, next_offset in pairwise(chars.bounds.tolist())
        ]
        hits_by_row = [[] for _ in extents]
        for piece_idx, start, end, edits in self._copies(codes):
            row_idx = (
                chars.bounds.searchsorted(source_positions[(start + end) // 2], "right")
                - 1
            )
            offset, length = extents[row_idx]
            span = max(source_positions[start] - offset, 0), min(
                source_positions[end - 1] + 1 - offset, length
            )
            hits_by_row[row_idx].append((*span, edits, piece_idx))
        return [[self._merge(hits) for hits in hits_by_row]]

    def _merge(self, hits: list[tuple]) -> list[dict]:
        """Merge each run of overlapping hits for the same item into one match."""
        matches, last_match_by_item = [], {}
        for start, end, edits, piece_idx in sorted(hits):
            item_id = self.item_ids[piece_idx]
            if (match := last_match_by_item.get(item_id)) and start <= match["end"]:
                match.update(
                    end=max(end, match["end"]), edits=min(edits, match["edits"])
                )
            else:
                last_match_by_item[item_id] = {
                    "item_id": item_id,
                    "start": start,
                    "end": end,
                    "edits": edits,
                }
                matches.append(last_match_by_item[item_id])
        return matches
