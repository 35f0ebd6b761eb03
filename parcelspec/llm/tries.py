"""Assign node ids in a distributed trie that is too large for a single machine.

Sorted keys visit a trie's nodes in depth-first order, so each task assigns ids for its range partition
with only one path in memory. Only nodes on the path of a partition's first key can also have an id in an
earlier partition. The first and last key of every partition are enough to find and list these aliases.
Prefixes are never materialized, so the work is linear in the total length of the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.llm.characters import strings
from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

_NUMBERED_SCHEMA = (
    "key string, value long, node long, path array<long>, outermost boolean"
)
_NODES_PER_RANGE = 1 << 40
_ROW_BATCH_SIZE = 4096


class Trie(NamedTuple):
    """A distributed trie. `keys` holds each `key` with its `value`, terminal `node` and `path`.

    Terminal node ids increase in key order. A path starts at the root and covers at least the longest
    prefix shared with any other key; deeper nodes are unique to the key. An id in a path may be one
    of the `aliases`, which `resolve` replaces with the canonical id.
    """

    keys: DataFrame
    aliases: DataFrame

    def resolve(self, df: DataFrame, node_col: str) -> DataFrame:
        """Canonicalize a column of ids taken from paths, so that each node has exactly one id."""
        joined_df = skew_join(
            df, self.aliases.toDF(node_col, "_node"), [node_col], "left"
        )
        return joined_df.withColumn(node_col, F.coalesce("_node", node_col)).drop(
            "_node"
        )


def build_trie(entries: DataFrame) -> Trie:
    """Build a trie from two columns: distinct non-null keys and their non-null long values."""
    sorted_df = (
        entries.toDF("key", "value")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    keys_df = stage(sorted_df.mapInArrow(_number_range, _NUMBERED_SCHEMA), "trie")
    # Only two rows per shuffle partition.
    boundary_df = (
        keys_df.filter("outermost")
        .select("key", "path")
        .repartition(1)
        .sortWithinPartitions("key")
    )
    aliases_df = boundary_df.mapInArrow(
        _find_node_aliases, "alias long, node long"
    ).distinct()
    return Trie(keys_df.drop("outermost"), stage(aliases_df, "trie-aliases"))


def _number_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(
        zip(strings(batch["key"]), strings(batch["value"])) for batch in batches
    )
    for rows in batched(
        _generate_trie_rows(
            entries, TaskContext.get().partitionId() * _NODES_PER_RANGE
        ),
        _ROW_BATCH_SIZE,
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))),
            ["key", "value", "node", "path", "outermost"],
        )


def _generate_trie_rows(
    entries: Iterator[tuple[str, int]], root_id: int
) -> Iterator[tuple]:
    """Yield one row per key. The first and last keep their full paths, as adjacent partitions' keys are unknown."""
    path, prev_prefix_len = [root_id], None
    for (key, value), (next_key, _) in pairwise(chain(entries, [(None, None)])):
        shared_depth = prev_prefix_len or 0
        path[shared_depth + 1 :] = range(
            path[-1] + 1, path[-1] + 1 + len(key) - shared_depth
        )
        next_prefix_len = (
            None if next_key is None else len(commonprefix([key, next_key]))
        )
        is_boundary = prev_prefix_len is None or next_prefix_len is None
        yield key, value, path[-1], path[
            : None if is_boundary else max(prev_prefix_len, next_prefix_len) + 1
        ], is_boundary
        prev_prefix_len = next_prefix_len


def _find_node_aliases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prev_key, canonical_path = "", []
    for batch in batches:
        aliases = {}
        for key, path in zip(strings(batch["key"]), batch["path"].to_pylist()):
            shared_path = canonical_path[: len(commonprefix([prev_key, key])) + 1]
            aliases |= {
                local_id: canonical_id
                for local_id, canonical_id in zip(path, shared_path)
                if local_id != canonical_id
            }
            prev_key = key
            canonical_path = shared_path + path[len(shared_path) :]
        yield pa.record_batch(
            {
                "alias": pa.array(list(aliases), "int64"),
                "node": pa.array(aliases.values(), "int64"),
            }
        )
