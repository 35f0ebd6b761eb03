"""Score text quality with an additive model over document-level features.

The features do not depend on any vocabulary or language, so one model serves a multilingual corpus.
Each of the model's lookup tables shows how one feature affects the odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.llm import additive_model
from parcelspec.llm.additive_model import AdditiveModel, BoostingConfig
from parcelspec.llm.batches import select_document_fields, map_text_batches
from parcelspec.llm.characters import (
    LINE_FEED,
    CodePointBatch,
    Runs,
    offsets_to_segment_ids,
    find_runs,
)
from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

FEATURE_COLS = (
    "characters",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "line_length",
    "repeated_line_share",
    "finished_line_share",
)

# Sentence terminators and other common prose punctuation. Any other mark counts as a symbol.
SENTENCE_ENDS = '.!?…。！？؟।"”»'
PUNCTUATION = SENTENCE_ENDS + ",;:'()-–—‘’“„«¿¡、，"

_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SPACE = range(6)


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on `labels_df` (`doc_id`, `quality`) and return `doc_id`, `score` and `predicted` for every row.

    Texts are read once; only their features are joined with the labels. `predicted` is 1 when the score is at
    least `threshold`. Null and empty texts have all-zero features and are scored normally. Duplicate rows are
    each scored, rows with a null id are scored but excluded from training, and empty input yields empty output.
    """
    features_df = stage(extract_features(docs_df), "text-measures")
    scored_df = score(
        features_df, fit(features_df, labels_df, max_training_rows, boosting)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and the `FEATURE_COLS` for every document."""
    return select_document_fields(
        docs_df,
        map_text_batches(
            "text",
            _compute_features,
            ", ".join(f"{name} float" for name in FEATURE_COLS),
        ),
    )


def fit(
    features_df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on at most `max_training_rows` labelled rows, sampled by lowest `doc_id` hash.

    Labels are deduplicated, and values other than 0 and 1 are ignored. Without labels every
    score is 0.5. The model does not depend on row order or partitioning.
    """
    valid_labels_df = labels_df.filter("quality IN (0, 1)").select(
        F.col("doc_id").cast(features_df.schema["doc_id"].dataType),
        F.col("quality").cast("double"),
    )
    labelled_df = stage(
        skew_join(features_df, valid_labels_df.distinct(), ["doc_id"]),
        "labelled-measures",
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample before the top-k; otherwise every task would return up to `max_training_rows` rows.
    candidates_df = labelled_df.filter(
        sample_key <= (1.1 * max_training_rows + 100) / max(labelled_df.count(), 1)
    )
    sample = (
        candidates_df.orderBy(sample_key, "quality", *FEATURE_COLS)
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = np.column_stack(
        [sample[name].to_numpy() for name in FEATURE_COLS]
    ).astype(np.float64)
    return additive_model.fit(feature_matrix, sample["quality"].to_numpy(), boosting)


def score(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability that the document is high quality."""

    @F.arrow_udf("double")
    def predict_probability(features: pa.Array) -> pa.Array:
        feature_matrix = features.flatten().to_numpy().reshape(-1, len(FEATURE_COLS))
        return pa.array(model.probability(feature_matrix.astype(np.float64)))

    return features_df.select(
        "doc_id", predict_probability(F.array(*FEATURE_COLS)).alias("score")
    )


def _compute_features(texts: pa.Array) -> list[np.ndarray]:
    chars = CodePointBatch(texts)
    char_classes = _kinds(chars.alphabet).take(chars.codes)
    words = find_runs(chars.lower_case().take(chars.codes), char_classes != _SPACE)
    features = (
        _compute_character_features(char_classes, chars.bounds)
        | _compute_word_features(words, chars.bounds)
        | _of_lines(chars)
    )
    return [features[name].astype(np.float32) for name in FEATURE_COLS]


def _kinds(alphabet: np.ndarray) -> np.ndarray:
    table = np.full(len(alphabet), _SYMBOL, np.uint8)
    table[np.strings.isalpha(alphabet)] = _SMALL
    table[np.strings.isupper(alphabet)] = _CAPITAL
    table[np.strings.isdigit(alphabet)] = _DIGIT
    table[np.strings.isspace(alphabet)] = _SPACE
    table[[code for code in map(ord, PUNCTUATION) if code < len(table)]] = _PUNCTUATION
    return table


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_ids_per_text(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, id) pairs and their counts. Ids must be below 2**40."""
    pairs, counts = np.unique(text_indices << 40 | ids, return_counts=True)
    return pairs >> 40, pairs & (1 << 40) - 1, counts


def _compute_character_features(
    char_classes: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    symbols, lowercase, uppercase, digits, punctuation = (
        np.add.reduceat(char_classes == char_class, bounds[:-1], dtype=np.int32)
        for char_class in (_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION)
    )
    length = np.diff(bounds) - 1
    return {
        "characters": length,
        "letter_share": _safe_ratio(lowercase + uppercase, length),
        "capital_share": _safe_ratio(uppercase, lowercase + uppercase),
        "digit_share": _safe_ratio(digits, length),
        "punctuation_share": _safe_ratio(punctuation, length),
        "symbol_share": _safe_ratio(symbols, length),
    }


def _compute_word_features(words: Runs, bounds: np.ndarray) -> dict[str, np.ndarray]:
    word_offsets = np.searchsorted(words.starts, bounds)
    text_indices = offsets_to_segment_ids(word_offsets)
    num_words = np.diff(word_offsets)
    term_text_indices, _, term_counts = _count_ids_per_text(text_indices, words.ids)
    max_term_counts = np.zeros(len(num_words), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    # Phrases are word trigrams. Dictionary-encode them in two steps to avoid integer overflow.
    trigram_ids = words.ids[:-2]
    for next_word_ids in (words.ids[1:-1], words.ids[2:]):
        trigram_ids = (
            pa.array(trigram_ids << 31 | next_word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    in_same_text = text_indices[:-2] == text_indices[2:]
    trigram_text_indices, _, trigram_counts = _count_ids_per_text(
        text_indices[:-2][in_same_text], trigram_ids[in_same_text]
    )
    return {
        "word_length": _safe_ratio(
            np.bincount(text_indices, words.lengths, len(num_words)), num_words
        ),
        "short_word_share": _safe_ratio(
            np.bincount(text_indices, words.lengths <= 3, len(num_words)), num_words
        ),
        "distinct_word_share": _safe_ratio(
            np.bincount(term_text_indices, minlength=len(num_words)), num_words
        ),
        "top_word_share": _safe_ratio(max_term_counts, num_words),
        "repeated_phrase_share": _safe_ratio(
            np.bincount(trigram_text_indices, trigram_counts - 1, len(num_words)),
            num_words,
        ),
    }


def _of_lines(chars: CodePointBatch) -> dict[str, np.ndarray]:
    lines = find_runs(
        chars.codes, (chars.codes != LINE_FEED) & (chars.codes != ord("\r"))
    )
    line_offsets = np.searchsorted(lines.starts, chars.bounds)
    text_indices = offsets_to_segment_ids(line_offsets)
    num_lines = np.diff(line_offsets)
    total_length = np.bincount(text_indices, lines.lengths, len(num_lines))
    line_text_indices, line_ids, occurrences = _count_ids_per_text(
        text_indices, lines.ids
    )
    duplicate_length = np.bincount(
        line_text_indices,
        (occurrences - 1) * np.diff(lines.distinct_bounds)[line_ids],
        len(num_lines),
    )
    ends_sentence = np.isin(
        chars.codes[lines.starts + lines.lengths - 1], list(map(ord, SENTENCE_ENDS))
    )
    return {
        "line_length": _safe_ratio(total_length, num_lines),
        "repeated_line_share": _safe_ratio(duplicate_length, total_length),
        "finished_line_share": _safe_ratio(
            np.bincount(text_indices, ends_sentence, len(num_lines)), num_lines
        ),
    }
