"""Tests for secret scanning. All keys, passwords and tokens in this file are synthetic."""

import math
import re
from collections import defaultdict
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pytest

from parcelspec.llm import ordinary_tokens, randomness
from parcelspec.llm.secret_scan import find_secrets
from tests.comparing import assert_rows_equal
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, prose

pytestmark = pytest.mark.together


def key(rng, encoding, length):
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def scan_texts(spark, texts, **options):
    rows = (
        find_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


@pytest.mark.parametrize(
    ("statistic", "freedom"), [(3.8415, 1), (5.9915, 2), (24.9958, 15), (82.5287, 63)]
)
def test_chi_squared_tail_matches_critical_values(statistic, freedom):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        0.05, abs=1e-5
    )


def test_randomness_tests_detect_non_random_patterns():
    assert randomness.uniformity_test(np.array([30, 2]), np.array([1, 1])) < 1e-5
    assert (
        max(
            randomness.runs_test(np.arange(40) % 2 == 0),
            randomness.runs_test(np.arange(40) < 20),
        )
        < 1e-5
    )
    assert randomness.serial_correlation_test(np.arange(40)) < 1e-5
    assert randomness.p_value("0123456789abcdef" * 3, "hex") < 1e-3


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_random_tokens_have_correct_encoding_and_calibrated_p_values(encoding):
    rng = Random(encoding)
    assert randomness.infer_encoding(key(rng, encoding, 400)) == encoding
    for length in (20, 64):
        p_values = np.array(
            [
                randomness.p_value(key(rng, encoding, length), encoding)
                for _ in range(1500)
            ]
        )
        assert (p_values <= 0.01).mean() <= 0.017 and (p_values <= 0.1).mean() <= 0.11


def test_patterns_take_leftmost_matches_and_drop_short_ones(spark):
    digest = "ab" * 12
    cases = {
        '😀 API_Key\' : "s3cr.t==" and Passwd=short': [
            ("assign", "API_Key' : \"s3cr.t==")
        ],
        f"token = {digest}": [("assign", f"token = {digest}"), ("hex", digest)],
        "secret=token = abcdefgh": [],
        "secret=token=abc": [("assign", "secret=token=abc")],
        "toKen=abcdefgh password\t=abcdefgh": [],
        f"x{'AKIA' * 5}! AKIA{'B' * 15} g{digest[1:]}g": [("access", "AKIA" * 5)],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    rows = [
        (1, f"é my_token: 'AKIA{'B' * 16}'"),
        (2, "password = abcde"),
        (3, "password = abcdef"),
    ]
    spans_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(
        spans_df, [(1, "assign", 5, 33), (1, "access", 13, 33), (3, "assign", 0, 17)]
    )


def test_detects_random_keys_but_not_long_words_or_identifiers(spark):
    rng = Random(1)
    keys = [
        key(rng, encoding, length)
        for encoding in randomness.ENCODINGS
        for length in (32, 44) * 10
    ]
    words = [
        "".join(rng.choices(SYLLABLES["en"], k=rng.randint(10, 16))) for _ in range(300)
    ]
    benign = [
        *words,
        *map(str.upper, words),
        "getUserAccountBalanceByIdentifier",
        "usr/local/share/applications",
    ]
    benign += [
        "1234567890" * 3,
        "a1" * 30,
        "-" * 40,
        "test_each_file_loads_once_wherever",
    ]
    results = scan_texts(
        spark, [f"{prose(rng, 5)} {token} {prose(rng, 5)}" for token in keys + benign]
    )
    assert (
        np.mean([("random", token) in spans for token, spans in zip(keys, results)])
        > 0.96
    )
    assert not [
        span for spans in results[len(keys) :] for span in spans if span[0] == "random"
    ]


def make_benign_tokens(rng, count):
    """Generate realistic identifiers, paths and version strings that are not secrets."""
    words = "xml http json sql utf8 sha256 x509 ipv6 request upload server push handler date time max ctx buf".split()
    formatters = [
        lambda parts: "".join(
            rng.choice([word.title(), word.title(), word.upper()]) for word in parts
        )
        + "V2",
        lambda parts: parts[0] + "".join(map(str.title, parts[1:])),
        lambda parts: "_".join(parts).upper(),
        lambda parts: "/usr/lib64/" + "/".join(parts),
        lambda parts: f"{parts[0]}-{rng.randrange(20)}_{rng.randrange(99)}-rc{len(parts)}-cp312-linux_x86_64",
    ]
    return [
        rng.choice(formatters)(rng.sample(words, rng.randint(2, 6)))
        for _ in range(count)
    ]


@cache
def character_cost(earlier, before, character):
    in_run = any(
        earlier in char_class and before in char_class
        for char_class in ordinary_tokens.KINDS
    )
    return int(
        -16
        * math.log2(ordinary_tokens.character_probability(before, in_run, character))
    )


def reference_token_cost(token):
    return sum(map(character_cost, f"  {token}", f" {token}", token))


def reference_discoveries(rows, rate=0.01, significance=0.005):
    """Score each token character by character, then apply the textbook Benjamini-Hochberg procedure."""
    by_length = defaultdict(list)
    for doc_id, text in rows:
        patterns = ("[A-Za-z0-9+/_-]+", "[A-Za-z0-9]+")
        for start, end in {
            match.span()
            for pattern in patterns
            for match in re.finditer(pattern, text or "")
        }:
            token, p_value = text[start:end], 1
            if len(token) > 6 and (encoding := randomness.infer_encoding(token)):
                bits = len(token) * math.log2(
                    len("".join(randomness.ENCODINGS[encoding]))
                )
                cost = reference_token_cost(token.lower() if token.isupper() else token)
                p_value = 2 ** -(
                    max(math.floor(min(cost - 16 * (bits + 3), 16 * (bits - 36))), 0)
                    / 16
                )
                p_value = (
                    p_value
                    if p_value < 1
                    and randomness.p_value(token, encoding) > significance
                    else 1
                )
            by_length[int(2 * math.log2(len(token)))].append(
                (p_value, doc_id, start, end)
            )
    for tests in map(sorted, by_length.values()):
        passing_ranks = [
            rank
            for rank, (p_value, *_) in enumerate(tests, 1)
            if p_value <= rate * rank / len(tests)
        ]
        yield from (
            discovery[1:] for discovery in tests[: max(passing_ranks, default=0)]
        )


def test_character_probabilities_sum_to_one():
    for context in product(" aAbB7_", (False, True)):
        assert sum(
            ordinary_tokens.character_probability(*context, char)
            for char in "".join(ordinary_tokens.KINDS)
        ) == pytest.approx(1)


def test_detections_match_reference_benjamini_hochberg(spark):
    rng = Random(4)
    tokens = [
        key(rng, encoding, length)
        for encoding in randomness.ENCODINGS
        for length in [*range(2, 30)] * 2
    ]
    rows = list(
        enumerate(
            f"é {prose(rng, 3)} {token}"
            for token in tokens + make_benign_tokens(rng, 300)
        )
    )
    spans_df = (
        find_secrets(documents(spark, rows))
        .selectExpr("doc_id", "inline(spans)")
        .filter("kind = 'random'")
    )
    assert_rows_equal(
        spans_df.drop("kind"), expected := list(reference_discoveries(rows))
    )
    assert len(tokens) / 3 < len(expected) < len(tokens)


def test_false_discovery_rate_stays_low_when_benign_tokens_dominate(spark):
    rng = Random(5)
    keys = [
        key(rng, encoding, length)
        for encoding in randomness.ENCODINGS
        for length in (24, 32, 40) * 10
    ]
    detected = [
        bool(dict(spans).get("random"))
        for spans in scan_texts(spark, keys + make_benign_tokens(rng, 12_000))
    ]
    true_positives = sum(detected[: len(keys)])
    false_positives = sum(detected[len(keys) :])
    assert true_positives >= 0.9 * len(keys) and false_positives <= 0.01 * (
        true_positives + false_positives
    )


def test_detection_does_not_depend_on_length_alone(spark):
    benign = [
        "XMLHttpRequestUploadV2",
        "ISO8601DateTimeFormatter",
        "HTTP2ServerPushHandler",
        "#3fa9c2",
        "SW1A1AA",
    ]
    short_keys = [key(Random(seed), "base62", 16) for seed in range(200)]
    results = scan_texts(spark, short_keys + benign)
    # Sixteen characters provide little statistical evidence, so some of these keys look like identifiers.
    assert (
        np.mean(
            [spans == [("random", token)] for token, spans in zip(short_keys, results)]
        )
        > 0.75
    )
    assert not any(results[len(short_keys) :])


def test_benign_tokens_only_affect_threshold_of_their_length_bucket(spark):
    def is_detected(filler_token):
        return bool(scan_texts(spark, ["x7Qk2ZpV9", f"{filler_token} " * 30_000])[0])

    assert is_detected("a" * 22) and not is_detected("a" * 9)


def test_detects_prefixed_key_at_end_of_long_text(spark):
    token = key(Random(3), "base62", 32)
    (spans,) = scan_texts(spark, [f"{prose(Random(3), 200_000)} a/b-c_{token}"])
    assert spans == [("random", token)]


def test_handles_edge_case_rows_and_empty_input(spark):
    span_counts_df = find_secrets(documents(spark, make_edge_case_rows())).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows_equal(
        span_counts_df, [(doc_id, 0) for doc_id, _ in make_edge_case_rows()]
    )
    assert scan_texts(spark, []) == []
