"""Tests for spelling variants, checked against a brute-force pairwise comparison. All misspellings are synthetic."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelspec.llm.spelling import (
    SPELLING_VARIANTS_SQL,
    SpellingConfig,
    extract_words,
    find_spelling_variants,
)
from parcelspec.llm.tries import build_trie
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.making import make_df

pytestmark = pytest.mark.together


@pytest.fixture(scope="module")
def spread(spark):
    """Return a session with AQE partition coalescing disabled, so that small tries still span many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


def one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_variants(counts, config):
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.shortest and n >= config.least_count
    }
    neighbours = {
        word: [other for other in words if one_edit_apart(word, other)]
        for word in words
    }
    best = {
        word: min(others, key=lambda other: (-words[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: form
        for word, form in best.items()
        if words[form] >= config.dominance * words[word]
    }
    for word, n in words.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), words.get(
            corrections.get(word)
        )


def make_words_df(spark, counts):
    return with_conflicting_columns(
        make_df(spark, "word string", [(word,) for word in Counter(counts).elements()])
    )


def make_dense_word_counts(seed, alphabet, lengths):
    rng = Random(seed)
    words = ("".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(500))
    return {word: rng.choice([1, 2, 2, 2, 4, 9, 20, 20, 45]) for word in words}


def test_trie_nodes_map_one_to_one_to_prefixes(spread):
    keys = sorted(
        {
            *make_dense_word_counts(1, "ab😀", range(7)),
            *(f"{'a' * 40}{n}" for n in range(300)),
        }
    )
    trie = build_trie(
        make_df(
            spread,
            "key string, value long",
            [(key, index) for index, key in enumerate(keys)],
        )
    )
    assert [
        (row.value, row.key) for row in trie.keys.orderBy("node").collect()
    ] == list(enumerate(keys))
    path_rows = (
        trie.resolve(trie.keys.select("key", F.posexplode("path")), "col")
        .select("key", "pos", "col")
        .collect()
    )
    prefix_nodes = {(key[:depth], node) for key, depth, node in path_rows}
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
        and not trie.aliases.isEmpty()
    )
    expected_counts = Counter(
        key[:depth] for key in keys for depth in range(len(key) + 1)
    )
    actual_counts = Counter(key[:depth] for key, depth, _ in path_rows)
    assert all(
        actual_counts[prefix] == count
        for prefix, count in expected_counts.items()
        if count > 1
    )


@pytest.mark.parametrize("alphabet", ["ab", "aÿ\N{FULLWIDTH TILDE}😀"])
def test_variants_match_brute_force(spread, alphabet):
    counts = make_dense_word_counts(2, alphabet, range(9))
    config = SpellingConfig(shortest=1, dominance=2)
    expected = list(reference_variants(counts, config))
    assert_rows_equal(
        find_spelling_variants(make_words_df(spread, counts), config), expected
    )
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_variants_match_reference_sql(spark, tmp_path):
    words_df = make_words_df(
        spark, make_dense_word_counts(3, "aé", range(6, 10)) | {"aaaaaaa": 450}
    )
    words_df.write.parquet(f"{tmp_path}/occurrences.parquet")
    assert_matches_sql(
        find_spelling_variants(words_df), SPELLING_VARIANTS_SQL, tmp_path
    )


def test_variants_match_hand_computed_example(spark):
    counts = {
        "committee": 200,
        "commitee": 20,
        "comitee": 2,
        "commitie": 3,
        "commitea": 20,
        "commitei": 2,
    }
    counts |= {"committe": 1, "comite": 900, "ocmmittee": 2, None: 5}
    assert_rows_equal(
        find_spelling_variants(make_words_df(spark, counts)),
        [
            ("committee", None, "committee", 200, 1, None),
            ("commitee", "committee", "committee", 20, 5, 200),
            ("comitee", "commitee", "committee", 2, 1, 20),
            ("commitie", None, "commitie", 3, 1, None),
            ("commitea", None, "commitea", 20, 2, None),
            ("commitei", "commitea", "commitea", 2, 2, 20),
            ("ocmmittee", None, "ocmmittee", 2, 0, None),
        ],
    )


def test_scales_to_very_long_words(spark):
    half = "ab" * 25_000
    counts = {
        half + half: 20,
        f"{half}x{half}": 2,
        half + half[1:]: 2,
        f"x{half}{half}x": 2,
    }
    assert_rows_equal(
        find_spelling_variants(make_words_df(spark, counts)),
        reference_variants(counts, SpellingConfig()),
    )


def test_extract_words_matches_greedily_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLIÈRE Straßenbahn,x×y÷zzzz short HELLOWORLD9againāagainst ÉÉÉÉÉÉé"),
        (None, "nameless"),
    ] * 2
    words = ["ÉcoliÈre", "straßenbahn", "x×y÷zzzz", "helloworld", "against", "ÉÉÉÉÉÉé"]
    assert_rows_equal(
        extract_words(documents(spark, rows)),
        [*((1, word) for word in words), (None, "nameless")] * 2,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows(long_words=9000)
    counts = Counter(
        word for _, text in rows for word in (text or "").rstrip(".").split()
    )
    assert_rows_equal(
        find_spelling_variants(extract_words(documents(spark, rows))),
        reference_variants(counts, SpellingConfig()),
    )
    assert find_spelling_variants(extract_words(documents(spark, []))).collect() == []


def test_config_requires_dominance_greater_than_one():
    with pytest.raises(ValueError):
        SpellingConfig(dominance=1)
