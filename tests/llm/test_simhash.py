"""Tests for SimHash and the covering-mask search, checked against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from parcelspec.llm import simhash
from parcelspec.session import configured
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.making import make_df


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_near_duplicate_groups(fingerprints, radius):
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]
    return sorted(map(sorted, brute_force.components(fingerprints, pairs)))


@pytest.mark.parametrize(
    ("radius", "fixed"), [(0, 0), (3, 0), (4, 0), (4, -1 << 20), (4, (1 << 59) - 1)]
)
def test_masks_cover_all_bit_differences_within_radius(radius, fixed):
    masks = simhash.build_covering_masks(radius, fixed)
    free_bits = [bit for bit in range(64) if not fixed >> bit & 1]
    mask_bitsets = [
        sum((mask >> bit & 1) << n for n, mask in enumerate(masks)) for bit in free_bits
    ]
    unions = {0}
    for _ in range(radius):
        unions = {union | bitset for union in unions for bitset in mask_bitsets}
    assert (1 << len(masks)) - 1 not in unions
    assert all(mask & fixed == fixed != mask and mask == signed(mask) for mask in masks)


@pytest.mark.together
@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 2048), (4, 40), (2, 4)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, radius, max_bucket
):
    rng = Random(radius)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for n_noisy_bits, n_flips in ((22, 9), (64, 3), (9, 4)):
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), n_noisy_bits)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, n_flips))
            for _ in range(150)
        }
    fingerprints = set(map(signed, fingerprints))
    edges = simhash.find_near_duplicate_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), radius, max_bucket
    ).collect()
    assert sorted(
        map(sorted, brute_force.components(fingerprints, edges))
    ) == reference_near_duplicate_groups(fingerprints, radius)


@pytest.mark.together
def test_near_duplicate_groups_match_brute_force(spark):
    rng = Random(5)
    texts = ["One", "one  TWO", "one two", "É a b c", "é a b c", "a b c d e"]
    for _ in range(12):
        words = prose(rng, 400).split()
        for _ in range(6):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [
        *zip(rng.sample(range(500), len(texts)), texts),
        *make_edge_case_rows(long_words=40_000),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = []
    for group in reference_near_duplicate_groups({bits for _, bits in fingerprints}, 4):
        members = [row for row in fingerprints if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    assert_rows_equal(simhash.near_duplicates(documents(spark, rows)), expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20


@pytest.mark.together
def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, "A b c d", "x"),
        (3, "a b c d", "z"),
        (3, "a b c d", "y"),
        (None, "a b c d"),
        (3, "another text"),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows(long_words=5000))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = (3, 9000, 9003, 9004, 9005, 9006, None)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "lang"),
        [(3, "y"), *((doc_id, None) for doc_id in ids)],
    )


@pytest.mark.together
@pytest.mark.parametrize(
    "operator", [simhash.near_duplicates, simhash.drop_near_duplicates]
)
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_deduplication_shuffles_texts_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = simhash.drop_near_duplicates(
            documents(spark, [(1, "a"), (2, "a")])
        )
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*identity", plan)) == 2
    ), "one for texts, one for those staying"
