"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): if two fingerprints
differ in at most `radius` bits, at least one mask excludes all of those bits, so the two share a bucket.
Oversized buckets are split with additional masks over their unmasked bits, again without false negatives.
Buckets emit a spanning forest of their edges rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.llm.batches import map_text_batches
from parcelspec.llm.characters import strings
from parcelspec.operators.components import connected_components
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import first_per_key
from parcelspec.storage.scratch import stage

_VOTE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1 << 18


def fingerprint(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time.
    A text with fewer than `shingle_words` words forms one shingle. Null texts and texts without words hash to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _simhash(text, shingle_words, seed)
                for text in strings(texts.cast(pa.large_binary()))
            ]
        ]

    return map_text_batches(text, fingerprint_batch, "bits long")["bits"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_bucket: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Rows are connected, transitively, if their fingerprints are within Hamming distance `radius`.
    Null and empty texts are matched normally, with fingerprint zero. Duplicate rows are preserved.
    Rows with null ids are matched too; `component_id` is null only if every id in the component is null.
    Empty input gives empty output. `max_bucket` limits the work per task and does not affect the result.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    return _with_component_min_rank(
        fingerprints, "doc_id", radius, max_bucket
    ).selectExpr("doc_id", "fingerprint", "smallest AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_bucket: int = 2048
) -> DataFrame:
    """Keep exactly one full row per `near_duplicates` component: the one with the smallest id.

    Null ids rank last. Ties on id are broken by a hash of the text, and rows with the same id and text
    are deduplicated.
    """
    # Use a string key: a struct would be cast for the join below, causing a second shuffle.
    join_key = F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("identity")
    rank = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", join_key).alias(
        "rank"
    )
    fingerprints = stage(
        docs.select(rank, fingerprint("text", shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    canonical_keys = (
        _with_component_min_rank(fingerprints, "rank", radius, max_bucket)
        .filter("rank = smallest")
        .select("rank.identity")
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = first_per_key(
        docs.select(join_key, F.struct("*").alias("row")), ["identity"], [tiebreaker]
    )
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket: int = 2048
) -> DataFrame:
    """Return edges (`node`, `parent`) over distinct `fingerprint` values that span each near-duplicate component."""
    if max_bucket < 1 << radius:
        raise ValueError(
            "max_bucket must be at least 2 ** radius, or a bucket may be impossible to split"
        )

    @F.arrow_udf("array<long>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded_masks = masks.dictionary_encode()
        refined_masks = [
            build_covering_masks(radius, mask)
            for mask in encoded_masks.dictionary.to_pylist()
        ]
        return pa.array(refined_masks, pa.list_(pa.int64())).take(encoded_masks.indices)

    bucket_keys, edge_dfs = ["visible", "mask"], []
    pending = fingerprints.withColumn(
        "masks", F.lit(build_covering_masks(radius)).cast("array<long>")
    )
    while True:
        entries = pending.select("fingerprint", F.explode("masks").alias("mask"))
        entries = entries.withColumn("visible", F.expr("fingerprint & mask"))
        oversized_buckets = stage(
            entries.groupBy(*bucket_keys).count().filter(F.col("count") > max_bucket),
            "crowded-buckets",
        )
        small_bucket_entries = skew_join(
            entries, oversized_buckets, bucket_keys, "left_anti"
        ).select("fingerprint", "mask")
        partition_keys = [F.expr("fingerprint & mask"), "mask"]
        sorted_entries = small_bucket_entries.repartition(
            *partition_keys
        ).sortWithinPartitions(*partition_keys)
        edge_dfs.append(
            sorted_entries.mapInArrow(
                partial(_link_buckets, radius=radius), "node long, parent long"
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pending = skew_join(
            entries,
            oversized_buckets.withColumn("masks", refine_masks("mask")),
            bucket_keys,
        )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build signed 64-bit masks containing `fixed_mask`, such that any `radius` other bits are excluded by some mask.

    Each free bit is assigned a non-zero vector of `radius` + 1 bits. Each such vector also defines a mask: the
    bits whose vectors have an odd dot product with it. No `radius` vectors span the space, so some mask's
    vector is orthogonal to all of them. Unit vectors are assigned first, so that every mask gains a bit,
    followed by odd-weight vectors, which keeps the mask sizes balanced.
    """
    vectors = sorted(
        range(1, 2 << radius),
        key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count()),
    )
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -1 << 63)
        if not fixed_mask & bit
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return sorted(
        {
            fixed_mask
            + sum(
                bit
                for bit, bit_vector in assignments
                if (bit_vector & vector).bit_count() % 2
            )
            for vector in vectors
        }
    )


def _with_component_min_rank(
    fingerprints: DataFrame, rank_col: str, radius: int, max_bucket: int
) -> DataFrame:
    """Add `smallest`, the minimum `rank_col` in the row's component. Fingerprints are deduplicated for the search."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(rank_col).alias("own")),
        "distinct-fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), radius, max_bucket)
    )
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = stage(
        members.withColumn("component", F.coalesce("component", "fingerprint")),
        "components",
    )
    min_ranks = members.groupBy("component").agg(F.min("own").alias("smallest"))
    fingerprint_ranks = skew_join(members, min_ranks, ["component"]).select(
        "fingerprint", "smallest"
    )
    return skew_join(fingerprints, fingerprint_ranks, ["fingerprint"])


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        votes += bits.reshape(-1, 64).sum(0, np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from entries sorted by bucket, buffering rows to process complete buckets in batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["fingerprint"].to_numpy(), batch["mask"].to_numpy()]]
        )
        if buffer.shape[1] >= _ROW_BATCH_SIZE:
            complete_buckets, buffer = np.hsplit(buffer, [_bucket_bounds(*buffer)[-2]])
            yield _build_component_forest(*complete_buckets, radius)
    yield _build_component_forest(*buffer, radius)


def _bucket_bounds(fingerprints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    is_boundary = (masks[1:] != masks[:-1]) | (
        (fingerprints[1:] ^ fingerprints[:-1]) & masks[1:] != 0
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(fingerprints)]])


def _build_component_forest(
    fingerprints: np.ndarray, masks: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to the smallest one it is connected to within these buckets."""
    bounds = _bucket_bounds(fingerprints, masks)
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    positions = np.arange(len(fingerprints))
    offset = 1
    while len(positions := positions[positions + offset < bucket_ends[positions]]):
        matches = positions[
            np.bitwise_count(bits[positions] ^ bits[positions + offset]) <= radius
        ]
        _union_components(roots, node_indices[matches], node_indices[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "parent": nodes[roots[non_roots]]}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
