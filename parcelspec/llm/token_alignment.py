"""Align the output of two tokenizers by byte span, for cross-vocabulary distillation.

Within a batch, an as-of join keyed by document matches each token's start offset to the other tokenizer's
token that contains it. When two tokens overlap, one starts inside the other, so joining in both directions
finds every overlap. A link is a pair of overlapping tokens with the same end offset. Each link ends a group:
the shortest span of text that both tokenizers encode with whole tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelspec.llm.batches import iter_chunks, release_memory, sanitise_text
from parcelspec.llm.characters import offsets, offsets_to_segment_ids
from parcelspec.llm.pieces import CHUNK_BYTES, get_byte_buffers, decode_ids
from parcelspec.llm.segmenters import ByteLevelSegmenter, PieceSegmenter, Segmenter
from parcelspec.storage.scratch import stage

_SPANS_SCHEMA = """a_ids array<int>, a_ends array<long>, b_ids array<int>, b_ends array<long>,
    overlaps array<struct<a: int, b: int>>, links array<struct<a: int, b: int>>"""
LINKED_IDS_SCHEMA = "linked_ids array<struct<a_id: int, b_id: int, links: int>>"


class TokenBatch(NamedTuple):
    """One tokenizer's output for a batch of texts: token ids, byte spans and per-text offsets (`bounds`)."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Alignment(NamedTuple):
    """Token alignment for a batch of texts.

    `overlaps` and `links` each hold one row of indices into `a` and one into `b`, in text order.
    """

    a: TokenBatch
    b: TokenBatch
    overlaps: np.ndarray
    links: np.ndarray

    def bounds_of(self, pairs: np.ndarray) -> np.ndarray:
        """Return each text's start offset into the overlaps or links, followed by the final end offset."""
        return np.searchsorted(pairs[0], self.a.bounds)

    def linked_ids(self) -> pa.ListArray:
        """Return each text's distinct linked token id pairs and their counts, as `LINKED_IDS_SCHEMA`."""
        a_ids = self.a.ids[self.links[0]]
        b_ids = self.b.ids[self.links[1]]
        num_bounds = len(self.a.bounds)
        shape = num_bounds, a_ids.max(initial=0) + 1, b_ids.max(initial=0) + 1
        flat_indices = np.ravel_multi_index(
            (offsets_to_segment_ids(self.bounds_of(self.links)), a_ids, b_ids), shape
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, *ids = np.unravel_index(flat_indices, shape)
        return _to_struct_list_array(
            np.searchsorted(rows, np.arange(num_bounds)),
            a_id=ids[0],
            b_id=ids[1],
            links=counts,
        )


@dataclass(frozen=True)
class Aligner:
    """Aligns two tokenizers, each encoding the text with a leading space and no special tokens.

    A text gets no tokens from either tokenizer if it is null or empty, or if either encoding fails to
    round-trip exactly, as happens with texts containing U+2581. Long texts are aligned in full.
    """

    a: Segmenter = field(default_factory=ByteLevelSegmenter)
    b: Segmenter = field(default_factory=PieceSegmenter)

    def align(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `a_ids`, `a_ends`, `b_ids`, `b_ends`, `overlaps` and `links` for each row.

        Ends are byte offsets that include the leading space. Each overlap or link is a pair of zero-based
        indices into the two id lists; a group starts after one link and ends at the next. Duplicate rows and
        null ids are preserved, and empty input gives empty output. Requires no shuffle.
        """
        return self.summarise(docs, _to_span_arrays, _SPANS_SCHEMA)

    def summarise(
        self,
        docs: DataFrame,
        summary_fn: Callable[[Alignment], Sequence],
        summary_schema: str,
    ) -> DataFrame:
        """Return each row's `doc_id` and the `summary_schema` columns computed by `summary_fn`.

        `summary_fn` takes a batch's alignment and returns one sequence per column. Alignments are many times
        larger than their texts, so they are reduced within the task.
        """
        sanitised_docs = docs.select("doc_id", sanitise_text("text").alias("text"))
        output_schema = StructType(
            [sanitised_docs.schema["doc_id"], *StructType.fromDDL(summary_schema)]
        )
        arrow_schema = to_arrow_schema(output_schema)

        def summarise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in map(
                    batch.__getitem__, iter_chunks(batch["text"], CHUNK_BYTES)
                ):
                    for row_slice, alignment in self.alignments(chunk["text"]):
                        yield pa.record_batch(
                            [chunk["doc_id"][row_slice], *summary_fn(alignment)],
                            schema=arrow_schema,
                        )
                    release_memory()

        return sanitised_docs.mapInArrow(summarise_batches, output_schema)

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Compute `count_links` over the corpus, for mapping one vocabulary to the other."""
        return count_links(
            self.summarise(
                docs, lambda alignment: [alignment.linked_ids()], LINKED_IDS_SCHEMA
            )
        )

    def alignments(self, texts: pa.Array) -> Iterator[tuple[slice, Alignment]]:
        """Yield the row slice and alignment for each chunk of `texts`, which must not contain nulls."""
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
        for (row_slice, *a), (_, *b) in zip(
            self.a.encode(prefixed_texts), self.b.encode(prefixed_texts), strict=True
        ):
            expected, encodings = prefixed_texts[row_slice].cast(pa.large_binary()), [
                (self.a.spellings, *a),
                (self.b.spellings, *b),
            ]
            is_valid = pc.binary_length(expected).to_numpy() > 1
            for encoding in encodings:
                is_valid &= pc.equal(decode_ids(*encoding), expected).to_numpy(
                    zero_copy_only=False
                )
            yield row_slice, _align_tokens(
                *(_build_token_batch(*encoding, is_valid) for encoding in encodings)
            )


def count_links(docs: DataFrame) -> DataFrame:
    """Aggregate `LINKED_IDS_SCHEMA` rows into a link `count` and `best` flag per (`a_id`, `b_id`) pair.

    A pair is best if it has the highest count for its `b_id`. In a linked pair, one token is a suffix of the
    other, so the output size is bounded regardless of corpus size: about one row per vocabulary byte.
    """
    counts = (
        docs.select(F.inline("linked_ids"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("links").alias("count"))
    )
    return counts.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(docs: DataFrame) -> DataFrame:
    """Replace `linked_ids` with corpus support metrics for each row's links: `n_links`, `n_best` and `count_sum`.

    `n_best` counts links whose pair is flagged `best`, including ties. `count_sum` sums the corpus-wide pair
    count over all links. Rows without links get zeros. Duplicate rows are each counted and preserved.
    """
    passthrough = F.struct(
        *(docs[name] for name in docs.columns if name != "linked_ids")
    ).alias("row")
    keyed_docs = stage(
        docs.select(
            F.monotonically_increasing_id().alias("serial"), passthrough, "linked_ids"
        ),
        "linked-ids",
    )
    pairs = keyed_docs.select("serial", F.inline("linked_ids")).join(
        F.broadcast(count_links(keyed_docs)), ["a_id", "b_id"]
    )
    metrics = {
        "n_links": "links",
        "n_best": "IF(best, links, 0)",
        "count_sum": "links * count",
    }
    support = pairs.groupBy("serial").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in metrics.items())
    )
    return (
        keyed_docs.join(support, "serial", "left")
        .fillna(0, list(metrics))
        .select("row.*", *metrics)
    )


def _build_token_batch(
    token_bytes: pa.Array, ids: np.ndarray, bounds: np.ndarray, is_valid: np.ndarray
) -> TokenBatch:
    """Build a `TokenBatch` from the valid texts. Offsets are batch-relative, as the as-of join needs sorted keys."""
    if not is_valid.all():
        ids = ids[is_valid[offsets_to_segment_ids(bounds)]]
        bounds = offsets(np.diff(bounds) * is_valid)
    byte_offsets = offsets(np.diff(get_byte_buffers(token_bytes)[1]).take(ids))
    return TokenBatch(ids, byte_offsets[:-1], byte_offsets[1:], bounds)


def _find_covering_tokens(source: TokenBatch, target: TokenBatch) -> np.ndarray:
    """Return the index of the `target` token containing the first byte of each `source` token."""
    left = pd.DataFrame(
        {"document": offsets_to_segment_ids(source.bounds), "start": source.starts},
        copy=False,
    )
    right = {
        "document": offsets_to_segment_ids(target.bounds),
        "start": target.starts,
        "place": np.arange(len(target.ids)),
    }
    return pd.merge_asof(
        left, pd.DataFrame(right, copy=False), on="start", by="document"
    )["place"].to_numpy()


def _align_tokens(a: TokenBatch, b: TokenBatch) -> Alignment:
    a_to_b = _find_covering_tokens(a, b)
    b_to_a = _find_covering_tokens(b, a)
    # Tokens with the same start offset match in both directions, so keep only the a-to-b match.
    inner_b = np.flatnonzero(b.starts != a.starts.take(b_to_a))
    covering_a = b_to_a.take(inner_b)
    overlaps = np.stack(
        [
            np.insert(np.arange(len(a_to_b)), covering_a + 1, covering_a),
            np.insert(a_to_b, covering_a + 1, inner_b),
        ]
    )
    return Alignment(
        a,
        b,
        overlaps,
        overlaps.compress(a.ends.take(overlaps[0]) == b.ends.take(overlaps[1]), 1),
    )


def _to_struct_list_array(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    field_arrays = [values.astype(np.int32) for values in fields.values()]
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(field_arrays, list(fields))
    )


def _to_span_arrays(alignment: Alignment) -> list[pa.Array]:
    """Convert an alignment to `_SPANS_SCHEMA` columns, with offsets and indices relative to each text."""
    a, b, columns = alignment.a, alignment.b, []
    for tokens in (a, b):
        ends = (
            tokens.ends
            - tokens.starts[tokens.bounds[offsets_to_segment_ids(tokens.bounds)]]
        )
        columns += [
            pa.ListArray.from_arrays(tokens.bounds, values)
            for values in (tokens.ids, ends)
        ]
    for pairs in (alignment.overlaps, alignment.links):
        rows = offsets_to_segment_ids(bounds := alignment.bounds_of(pairs))
        columns.append(
            _to_struct_list_array(
                bounds, a=pairs[0] - a.bounds[rows], b=pairs[1] - b.bounds[rows]
            )
        )
    return columns


class GroupWriter:
    """Serialises each text's groups as `a1,a2|b1;a3|b2,b3` with decimal ids. Texts without tokens give empty output."""

    def __init__(self, aligner: Aligner) -> None:
        self._ids = max(len(aligner.a.spellings), len(aligner.b.spellings))
        formatted_ids = (
            f"{delimiter}{token_id}"
            for delimiter in (",", "|", ";", "")
            for token_id in range(self._ids)
        )
        self._numbers = pa.array(formatted_ids, pa.large_binary())

    def __call__(self, alignment: Alignment) -> pa.Array:
        a, b = alignment.a, alignment.b
        a_group_bounds, b_group_bounds = np.pad(alignment.links + 1, ((0, 0), (1, 0)))
        group_sizes = np.column_stack(
            [np.diff(a_group_bounds), np.diff(b_group_bounds)]
        )
        is_a_token = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        lookup_indices = np.empty(len(is_a_token), np.int32)
        bounds = a.bounds + b.bounds
        (
            lookup_indices[np.flatnonzero(is_a_token)],
            lookup_indices[np.flatnonzero(~is_a_token)],
        ) = (a.ids, b.ids)
        # Each increment of `_ids` selects the next delimiter: "|" for side b, ";" for a new group, none for a new text.
        lookup_indices[a_group_bounds[1:] + b_group_bounds[:-1]] += self._ids
        lookup_indices[a_group_bounds[:-1] + b_group_bounds[:-1]] += 2 * self._ids
        lookup_indices[bounds[:-1][np.diff(bounds) > 0]] += self._ids
        return decode_ids(self._numbers, lookup_indices, bounds)
