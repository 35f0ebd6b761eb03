"""Exact deduplication behind a two-pass Bloom filter, in built-in functions only.

Texts are read once and reduced to digests. The first pass over the digests fills a counting Bloom
filter and keeps the cells that are hit twice. The second pass probes it: a digest with a cell that is
hit only once is certainly unique, and its row passes straight through. Only the others are shuffled
and compared in full, so a false positive costs time but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

# A digest hits this many cells of one 64-cell block. Only cells that are hit take any room while
# counting, so there can be so many blocks that unlike digests seldom meet.
NUM_PROBES = 3
BLOCKS_PER_ROW = 16

# The runs of white space other than a single space, which needs no replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalise_whitespace(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space. Null is empty; nothing is trimmed."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_blocks: int = 1 << 22
) -> DataFrame:
    """For every row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Of the rows whose `normalised` texts are equal exactly one is kept, that with the smallest id.
    A null id ranks last, and of rows repeated with the same id just one is kept. Null and empty texts
    form one group. No rows give no rows.

    The filter is broadcast with at most `max_filter_blocks` pairs of longs. A corpus with more
    repeated texts than that can tell apart shuffles more of its digests, with the same result.
    """
    digest = F.unhex(F.sha2(normalise_whitespace("text"), 256)).alias("digest")
    digests = stage(
        docs.select("doc_id", digest, F.monotonically_increasing_id().alias("serial")),
        "digests",
    )
    probed = flag_duplicate_candidates(digests, max_filter_blocks)
    unique = probed.filter("NOT maybe_repeated").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    verdicts = unique.unionByName(_group_by_digest(probed.filter("maybe_repeated")))
    return verdicts.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def flag_duplicate_candidates(digests: DataFrame, max_filter_blocks: int) -> DataFrame:
    """Add `maybe_repeated`, which is true wherever a binary `digest` occurs twice. Shuffles no row."""
    blocks = max(1, digests.count() * BLOCKS_PER_ROW)
    hashed = F.xxhash64("digest")
    block = F.shiftrightunsigned(hashed, 6 * NUM_PROBES) % blocks
    places = [
        F.shiftright(hashed, 6 * probe).bitwiseAND(63) for probe in range(NUM_PROBES)
    ]

    hits = digests.select(
        F.explode(F.array_distinct(F.array(*(block * 64 + p for p in places)))).alias(
            "cell"
        )
    )
    twice = hits.groupBy("cell").count().filter("count > 1")
    # Few cells are hit twice, so many blocks can share a slot of the filter that is broadcast.
    folded = twice.groupBy((F.shiftright("cell", 6) % max_filter_blocks).alias("slot"))
    bloom = stage(
        folded.agg(F.bit_or(_bit_mask(F.col("cell") % 64)).alias("cells")),
        "bloom-filter",
    )

    all_set = F.least(
        *(F.bit_get("cells", place.cast("int")) for place in places)
    ).eqNullSafe(1)
    looked_up = digests.withColumn("slot", block % max_filter_blocks).join(
        F.broadcast(bloom), "slot", "left"
    )
    return looked_up.select(*digests.columns, all_set.alias("maybe_repeated"))


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _group_by_digest(suspects: DataFrame) -> DataFrame:
    """Group by the whole digest. A huge group is combined before its shuffle and split in the join."""
    rank = F.struct(F.isnull("doc_id"), "doc_id", "serial")
    groups = suspects.groupBy("digest").agg(
        F.min(rank).alias("first"), F.count("*").alias("group_size")
    )
    return skew_join(suspects, groups, ["digest"]).selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "serial = first.serial AS kept",
        "digest",
    )
