"""Test language identification for held-out accuracy and against a reference Viterbi. Languages are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from parcelspec.llm import language
from parcelspec.llm.viterbi import decode_spans
from tests.comparing import assert_rows_equal
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, prose

pytestmark = pytest.mark.together


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, prose(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20 + ["en"] * 60)
    ]
    return language.train(
        documents(
            spark, [*rows, (1, None, "en"), (2, "42", "xx"), (3, "unlabelled", None)]
        )
    )


def identify_languages(spark, model, texts):
    return (
        language.identify(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    ("steps", "penalty"), [(1, 5), (127, 3), (900, 0), (900, 12), (900, 400)]
)
def test_vectorized_viterbi_matches_reference_path_score(steps, penalty):
    rng = np.random.default_rng(steps + penalty)
    scores = rng.integers(-9, 1, (4, steps), np.int32)
    penalties = np.where(rng.random(steps) < 0.003, 0, penalty)
    best_scores = np.zeros(4)
    for step_scores, switch_cost in zip(scores.T, penalties):
        best_scores = (
            np.maximum(best_scores, best_scores.max() - switch_cost) + step_scores
        )
    span_starts, labels = decode_spans(scores, penalties)
    path = np.repeat(labels, np.diff([*span_starts, steps]))
    assert (
        scores[path, np.arange(steps)].sum() - penalties[1:][np.diff(path) != 0].sum()
        == best_scores.max()
    )
    assert set(np.flatnonzero(penalties == 0)) <= set(span_starts)


def test_identifies_language_of_held_out_texts(spark, model):
    rng, langs = Random(2), [*SYLLABLES] * 25
    predictions = identify_languages(
        spark, model, [prose(rng, rng.randint(2, 30), lang).title() for lang in langs]
    )
    assert model.languages[0] == "en" and set(model.languages) == set(SYLLABLES)
    assert [row.lang_pred for row in predictions] == langs


def test_segments_mixed_language_text_into_spans(spark, model):
    rng = Random(3)
    segments = [
        (lang, prose(rng, n_words, lang))
        for lang, n_words in (("de", 15), ("en", 60), ("ru", 1), ("fi", 12))
    ]
    foreign_word_text = prose(rng, 20) + " verschungkeit " + prose(rng, 20)
    mixed_text = "😀 " + " ".join(text for _, text in segments)
    mixed_row, foreign_word_row = identify_languages(
        spark, model, [mixed_text, foreign_word_text]
    )
    assert [
        (span.lang, mixed_text[span.start : span.end] + ".") for span in mixed_row.spans
    ] == segments
    letter_counts = [sum(map(str.isalpha, text)) for _, text in segments]
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "en",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert [span.lang for span in foreign_word_row.spans] == ["en"]


def test_unknown_script_scores_zero_regardless_of_language_count(spark, model):
    english = prose(Random(4), 50)
    for trained_model in (
        model,
        language.train(documents(spark, [(1, english, "en")])),
    ):
        unknown_row, mixed_row = identify_languages(
            spark,
            trained_model,
            ["漢字 ελληνικά", f"{english} {'λ' * sum(map(str.isalpha, english))}"],
        )
        assert (unknown_row.lang_pred, unknown_row.score, mixed_row.score) == (
            "en",
            0,
            pytest.approx(0.5),
        )


def reference_word_scores(word, model, penalty):
    def hash_ngram(ngram):
        value = 0
        for length, code in enumerate(ngram, 1):
            value = (
                ((value ^ value >> 15) + code + (length << 24)) * 0x9E3779B1 % 2**32
                if code is not None
                else 0
            )
        return value >> 32 - language.NGRAM_HASH_BITS

    codes = [*[None] * 3, *map(ord, word.lower()), 0]
    hashes = [
        hash_ngram(codes[end - size : end])
        for size in (1, 2, 3, 4)
        for end in range(4, len(codes) + 1)
    ]
    script = 1 + list(language.SCRIPTS).index("Latin" if word < "Α" else "Cyrillic")
    raw_scores = {
        lang: model.weights[lang, hashes].sum()
        for lang in np.flatnonzero(model.written_in[:, script])
    }
    quantized_scores = {
        lang: round(16 * max(score - max(raw_scores.values()), -6))
        for lang, score in raw_scores.items()
    }
    return [
        quantized_scores.get(lang, -2 * penalty - 1)
        for lang in range(len(model.languages))
    ]


def test_predicted_labels_achieve_brute_force_optimal_score(spark, model):
    rng, penalty = Random(5), 4 * 16
    texts = [
        " ".join(prose(rng, 1, rng.choice([*SYLLABLES])).title() for _ in range(5))
        for _ in range(60)
    ]
    predictions = (
        language.identify(documents(spark, enumerate(texts)), model, switch_penalty=4)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, predictions):
        words = list(re.finditer(r"\w+", text))
        scores = [reference_word_scores(word[0], model, penalty) for word in words]

        def score_path(labels):
            return sum(
                word_scores[label] for word_scores, label in zip(scores, labels)
            ) - penalty * np.count_nonzero(np.diff(labels))

        word_langs = [
            next(
                span.lang for span in row.spans if span.start <= word.start() < span.end
            )
            for word in words
        ]
        assert score_path(list(map(model.languages.index, word_langs))) == max(
            map(score_path, product(range(4), repeat=5))
        )


def test_handles_edge_case_rows(spark, model):
    predictions = language.identify(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert_rows_equal(
        [(row.doc_id,) for row in predictions],
        [row[:1] for row in make_edge_case_rows()],
    )
    undetermined = [
        (row.doc_id, row.score, len(row.spans))
        for row in predictions
        if row.lang_pred == "und"
    ]
    assert_rows_equal(undetermined, [(doc_id, 0, 0) for doc_id in range(9000, 9004)])
    long_doc_row = next(row for row in predictions if row.doc_id == 9005)
    assert long_doc_row.spans == [("en", 0, len(make_edge_case_rows()[5][1]) - 1)]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(spark, model, []) == []
    assert identify_languages(
        spark, language.train(documents(spark, [])), ["text"]
    ) == [(0, "und", 0, [])]


def test_train_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.train(
            documents(spark, [(1, "a", lang) for lang in "xyz"]), max_languages=2
        )
