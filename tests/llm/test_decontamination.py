"""Test decontamination against full edit-distance matrices. The benchmark and leaked passages are synthetic."""

from random import Random

import numpy as np
import pytest

from parcelspec.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    decontaminate,
)
from parcelspec.llm.qgrams import PatternIndex
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.making import make_df

pytestmark = pytest.mark.together

BENCHMARK_ITEMS = [
    prose(Random(seed), n_words, lang)
    for seed, n_words, lang in ((1, 70, "de"), (2, 14, "fi"), (3, 30, "ru"))
]


def codes(text):
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits, alphabet):
    chars = list(text)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(chars)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        chars[pos : pos + n_deleted] = rng.choices(alphabet, k=n_inserted)
    return "".join(chars)


def make_benchmark_df(spark, rows=None):
    edge_cases = [(None, None), (7, ""), (8, " ?! "), (1, BENCHMARK_ITEMS[1])]
    return make_df(
        spark,
        "item_id long, text string",
        [*enumerate(BENCHMARK_ITEMS), *edge_cases] if rows is None else rows,
    )


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_qgram_filter_has_no_false_negatives_and_banded_edit_distance_is_exact(
    alphabet,
):
    rng, outcomes = Random(alphabet), set()
    patterns = [
        "".join(rng.choices(alphabet, k=length)) for length in (9, 20, 31, 40, 40)
    ]
    index = PatternIndex(patterns, q=4, error_rate=0.15)
    for _ in range(150):
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 3, 17, 26])))
            for _ in range(2)
        )
        text = (
            prefix
            + apply_random_edits(rng, rng.choice(patterns), rng.randrange(9), alphabet)
            + suffix
        )
        matches = list(index.search(codes(text)))
        for pattern_id, pattern in enumerate(patterns):
            distance = min_substring_edit_distance(pattern, text)
            outcomes.add(is_match := distance <= 0.15 * len(pattern))
            assert min((m[3] for m in matches if m[0] == pattern_id), default=None) == (
                distance if is_match else None
            )
        assert all(
            min_substring_edit_distance(patterns[n], text[start:end]) <= distance
            for n, start, end, distance in matches
        )
    assert outcomes == {True, False}


def has_fuzzy_substring_match(pattern, text, min_length, error_rate):
    """Check every pattern substring of at least `min_length` characters using full edit-distance matrices."""
    text_codes = codes(text)
    positions = np.arange(len(text) + 1)
    for start in range(len(pattern) - min_length + 1):
        row = np.zeros_like(positions)
        for length, pattern_code in enumerate(codes(pattern[start:]), 1):
            row = np.append(
                length, np.minimum(row[:-1] + (text_codes != pattern_code), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - positions) + positions
            if length >= min_length and row.min() <= error_rate * length + 1e-9:
                return True
    return False


@pytest.mark.parametrize("alphabet", ["abc", "abcdefgh"])
def test_fuzzy_substring_search_matches_brute_force(alphabet):
    rng, outcomes = Random(alphabet), set()
    for _ in range(150):
        pattern, prefix, suffix = (
            "".join(rng.choices(alphabet, k=k)) for k in (55, rng.randrange(20), 5)
        )
        excerpt = pattern[rng.randrange(35) :][: rng.randrange(16, 50)]
        text = (
            prefix
            + apply_random_edits(rng, excerpt, rng.randrange(10), alphabet)
            + suffix
        )
        outcomes.add(expected := has_fuzzy_substring_match(pattern, text, 20, 0.15))
        assert (
            any(PatternIndex([pattern], 4, 0.15, least=20).search(codes(text)))
            == expected
        )
    assert outcomes == {True, False}


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz ", "aбc語😀 "])
def test_seed_matching_tolerates_adversarially_spaced_edits(alphabet):
    """Use the production lengths, with regularly spaced synthetic edits that exhaust the edit budget."""
    rng = Random(alphabet)
    patterns = [
        "".join(rng.choices(alphabet, k=length))
        for length in (32, 39, 40, 47, 71, 72, 80, 200, 288)
    ]
    index = PatternIndex(patterns, 8, 0.1, 72)
    for _ in range(700):
        pattern_id = rng.randrange(len(patterns))
        burst_size = rng.choice([1, 1, 2, 3])
        spacing = rng.choice([8, 9])
        size = min(rng.choice([72, 80, 81, 90, 100]), len(patterns[pattern_id]))
        chars = list(
            patterns[pattern_id][rng.randint(0, len(patterns[pattern_id]) - size) :][
                :size
            ]
        )
        offset, edit_template = rng.randrange(16), rng.choice(["", "#", "#{}", None])
        for edit in range(size // 10):
            pos = min(
                offset + edit // burst_size * burst_size * spacing + edit % burst_size,
                size - 1,
            )
            chars[pos] = (
                rng.choice(["", "#", "#{}"]) if edit_template is None else edit_template
            ).format(chars[pos])
        assert pattern_id in {match[0] for match in index.search(codes("".join(chars)))}


def test_short_items_require_full_match_at_word_boundaries(spark):
    items = [
        (1, "What is the capital of France?"),
        (2, "2+2"),
        (3, "法国的首都"),
        (4, "2 + 2"),
        (5, BENCHMARK_ITEMS[1]),
    ]
    cases = {
        "What is the capital of France?": [(1, 0, 29, 0)],
        "😀 Q: what IS the\ncapital of france": [(1, 5, 34, 0)],
        "What is the capital of Frances?": [],
        "Somewhat is the capital of France": [],
        "What is the capital of Greece?": [],
        "12+2 or 2+21 or 2+2": [(2, 16, 19, 0), (4, 16, 19, 0)],
        "请问法国的首都是哪里": [(3, 2, 7, 0)],
    }
    for benchmark_rows in (items, items[:-1]):
        result_df = detect_contamination(
            documents(spark, enumerate(cases)), make_benchmark_df(spark, benchmark_rows)
        ).orderBy("doc_id")
        assert [row.matches for row in result_df.collect()] == list(cases.values())


def test_detects_excerpts_at_any_offset(spark):
    item = BENCHMARK_ITEMS[0][:-1]
    filler = prose(Random(6), 20)
    excerpts = [
        item[start : start + size]
        for size in (72, 110)
        for start in range(len(item) - size + 1)
    ]
    # Cluster synthetic edits in the middle so that no shorter substring is within its edit budget.
    excerpts += [
        f"{item[pos : pos + 45]}{'x' * 10}{item[pos + 55 : pos + 100]}"
        for pos in range(len(item) - 99)
    ]
    docs_df = documents(
        spark,
        [(n, f"{filler} {excerpt} {filler}") for n, excerpt in enumerate(excerpts)],
    )
    results = detect_contamination(docs_df, make_benchmark_df(spark)).collect()
    assert [[match.item_id for match in row.matches] for row in results] == [[0]] * len(
        excerpts
    )
    for doc_id, _, (match,) in results:
        assert (
            excerpts[doc_id].strip()
            in f"{filler} {excerpts[doc_id]} {filler}"[match.start : match.end]
        )


def test_chunked_search_finds_match_in_repetitive_text():
    pattern = "a" * 12 + "bcdefghijklmnopqrstuvwxyz0123456789"
    text = "a" * 249_980 + pattern + "a" * 250_000
    assert (0, 249_980, 249_980 + len(pattern), 0) in PatternIndex(
        [pattern], 4, 0.1
    ).search(codes(text))


@pytest.mark.parametrize("windows_per_block", [50_000, 5])
def test_flags_only_documents_with_injected_passages(spark, windows_per_block):
    rng = Random(4)
    filler = prose(rng, 60)
    leaks = {
        1: (f"{filler} 😀 {BENCHMARK_ITEMS[0]} {filler}", [0]),
        2: (BENCHMARK_ITEMS[2].upper().replace(" ", "!!\n"), [2]),
        3: (filler + apply_random_edits(rng, BENCHMARK_ITEMS[0], 20, "xyz"), [0]),
        4: (filler + BENCHMARK_ITEMS[0][130:285] + filler, [0]),
        5: (
            f"{prose(rng, 100_000)} {BENCHMARK_ITEMS[2]} {filler} {BENCHMARK_ITEMS[1]}",
            [1, 2],
        ),
    }
    half = len(BENCHMARK_ITEMS[1]) // 2
    clean_rows = [
        (6, filler + BENCHMARK_ITEMS[0][130:190]),
        (7, BENCHMARK_ITEMS[1][:half]),
        (8, BENCHMARK_ITEMS[1][half:]),
        (9, " ?! "),
        *make_edge_case_rows(),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in leaks.items()] + clean_rows
    ).orderBy("doc_id")
    results = detect_contamination(
        docs_df,
        make_benchmark_df(spark),
        MatchConfig(windows_per_block=windows_per_block),
    ).collect()
    items_by_doc = {
        row.doc_id: sorted({match.item_id for match in row.matches})
        for row in results
        if row.contaminated
    }
    assert items_by_doc == {doc_id: expected for doc_id, (_, expected) in leaks.items()}
    assert_rows_equal(
        [(row.doc_id,) for row in results if not row.matches],
        [row[:1] for row in clean_rows],
    )
    exact_matches = next(row.matches for row in results if row.doc_id == 1)
    assert (
        leaks[1][0][
            min(m.start for m in exact_matches) : max(m.end for m in exact_matches)
        ]
        + "."
        == BENCHMARK_ITEMS[0]
    )


@pytest.mark.parametrize("windows_per_block", [50_000, 7])
def test_decontaminate_preserves_clean_rows(spark, windows_per_block):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[0]),
            (1, "same id, clean text"),
            (None, BENCHMARK_ITEMS[1]),
            *make_edge_case_rows(long_words=9),
        ],
    )
    expected = [row for row in docs_df.collect() if row.text not in BENCHMARK_ITEMS]
    assert_rows_equal(
        decontaminate(
            docs_df,
            make_benchmark_df(spark),
            MatchConfig(windows_per_block=windows_per_block),
        ),
        expected,
    )


def test_matches_are_independent_of_block_size(spark):
    duplicate_rows = [
        (
            doc_id,
            f"{BENCHMARK_ITEMS[0]} {prose(Random(5), 30)} {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[0]}",
        )
        for doc_id in (1, 1, 2, None)
    ]
    docs_df = documents(spark, [*duplicate_rows, (3, BENCHMARK_ITEMS[1]), (4, None)])
    single_block_rows = detect_contamination(
        docs_df, make_benchmark_df(spark)
    ).collect()
    multi_block_rows = detect_contamination(
        docs_df, make_benchmark_df(spark), MatchConfig(windows_per_block=5)
    ).collect()
    assert sorted(multi_block_rows, key=str) == sorted(single_block_rows, key=str)
    assert {row.doc_id: len(row.matches) for row in multi_block_rows} == {
        1: 3,
        2: 3,
        None: 3,
        3: 1,
        4: 0,
    }


def test_handles_empty_inputs(spark):
    assert (
        detect_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert detect_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[0])]), make_benchmark_df(spark, [])
    ).collect() == [(1, False, [])]
