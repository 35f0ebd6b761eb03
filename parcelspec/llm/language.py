"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. The script determines its candidate languages, which are
scored by character n-grams. Viterbi decoding then finds the labelling of the whole text that maximises
the sum of word scores minus a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.llm.batches import (
    iter_chunks,
    select_document_fields,
    map_text_batches,
    sanitise_text,
)
from parcelspec.llm.characters import (
    CodePointBatch,
    Runs,
    offsets,
    offsets_to_segment_ids,
    find_runs,
)
from parcelspec.llm.viterbi import decode_spans
from parcelspec.storage.scratch import stage

UNDETERMINED = "und"

# Inclusive Unicode code point ranges of widely used scripts. All other letters share one fallback script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(SCRIPTS) + 1

# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 17
# Interpolation weight for smoothing each language's n-gram distribution towards the mean of all languages.
SMOOTHING = 0.01
# Word scores are quantised to `STEPS_PER_NAT` steps per nat and clipped at `MAX_WORD_EVIDENCE` nats below the best.
STEPS_PER_NAT = 16
MAX_WORD_EVIDENCE = 6


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters `weights[language, n-gram hash]` and `written_in[language, script]`, most frequent language first."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray


def train(labelled_df: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model from script and n-gram counts over `text` and `lang`. Rows with a null `lang` are ignored.

    Each task pre-aggregates its counts before the shuffle, so a dominant language does not cause skew.
    The model takes 0.5 MB per language; more than `max_languages` languages raises a ValueError.
    """
    train_df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitise_text("text").alias("text")
    )
    partial_counts_df = train_df.mapInArrow(
        _count_features, "lang string, feature int, count long"
    )
    totals_df = stage(
        partial_counts_df.groupBy("lang", "feature").agg(F.sum("count").alias("count")),
        "n-gram-counts",
    )
    sizes_df = (
        totals_df.groupBy("lang")
        .agg(F.sum("count").alias("size"))
        .orderBy(F.desc("size"), "lang")
    )
    languages = tuple(row.lang for row in sizes_df.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    totals_table = totals_df.toArrow()
    counts = np.zeros((len(languages), (1 << NGRAM_HASH_BITS) + _OTHER_SCRIPT + 1))
    language_ids = pc.index_in(
        totals_table["lang"], pa.array(languages, totals_table["lang"].type)
    )
    counts[language_ids.to_numpy(), totals_table["feature"].to_numpy()] = totals_table[
        "count"
    ].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(1, keepdims=True)
        for part in np.hsplit(counts, [1 << NGRAM_HASH_BITS])
    )
    smoothed = (
        (1 - SMOOTHING) * ngram_freqs
        + SMOOTHING * ngram_freqs.sum(0) / max(len(languages), 1)
        + 1e-12
    )
    # A word's n-grams overlap, so scale the weights to avoid counting each letter several times.
    weights = np.log(smoothed) / MAX_NGRAM_LENGTH
    return LanguageModel(
        languages, weights.astype(np.float32), script_freqs >= MIN_SCRIPT_SHARE
    )


def identify(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return each row's `doc_id` with the fields of `predict_language`. Duplicate rows and null ids are preserved."""
    return select_document_fields(
        docs_df, predict_language("text", model, switch_penalty)
    )


def predict_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Return a struct of `lang_pred`, `score` and `spans` (`lang`, `start`, `end` in code points, end exclusive).

    `lang_pred` is the language whose spans contain the most letters; ties go to the one with more training
    text. `score` is the expected fraction of letters in that language; letters in a script that no known
    language uses count towards no language. Text that is null or has no letters returns `und`,
    0 and no spans, as does any text if the model has no languages.
    `switch_penalty` is in nats: the higher it is, the longer a passage in another language must be to get a span.
    """
    schema = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
    return map_text_batches(
        text,
        partial(
            _label_texts, model=model, penalty=round(switch_penalty * STEPS_PER_NAT)
        ),
        schema,
    )


def _build_script_table(size: int) -> np.ndarray:
    table = np.full(size, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table


def _extract_words(chars: CodePointBatch) -> tuple[Runs, np.ndarray]:
    """Return the lowercased words and the script id of each distinct word."""
    script_table = _build_script_table(len(chars.alphabet)) * np.strings.isalpha(
        chars.alphabet
    )
    char_scripts = script_table.take(chars.codes)
    words = find_runs(chars.lower_case().take(chars.codes), char_scripts)
    scripts = np.zeros(len(words.distinct_bounds) - 1, np.int64)
    scripts[words.ids] = char_scripts.take(words.starts)
    return words, scripts


def _hash_ngrams(words: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hashes of the distinct words in order and the n-gram count per word.

    Words are zero-padded on both sides. One n-gram ends at each letter and one at the trailing
    zero; all positions before the start of the word are treated as zero.
    """
    ngram_counts = np.diff(words.distinct_bounds) + 1
    codes = np.insert(words.distinct_codes, words.distinct_bounds[1:], 0)
    word_starts = offsets(ngram_counts)[:-1]
    hashes = np.zeros(len(codes), np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[word_starts] = 0
        hashes = (
            (prefix_hashes ^ prefix_hashes >> 15) + codes + (length << 24)
        ) * np.uint32(0x9E3779B1)
        yield (hashes >> 32 - NGRAM_HASH_BITS).astype(np.int64), ngram_counts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts per language: n-grams by hash, followed by letters by script."""
    totals = defaultdict(lambda: np.zeros((1 << NGRAM_HASH_BITS) + _OTHER_SCRIPT + 1))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = totals[language.as_py()]
            for chunk in iter_chunks(texts):
                words, scripts = _extract_words(CodePointBatch(texts[chunk]))
                word_counts = np.bincount(words.ids).astype(np.float64)
                counts += np.bincount(
                    (1 << NGRAM_HASH_BITS) + scripts,
                    word_counts * np.diff(words.distinct_bounds),
                    len(counts),
                )
                for hashes, ngram_counts in _hash_ngrams(words):
                    counts += np.bincount(
                        hashes, np.repeat(word_counts, ngram_counts), len(counts)
                    )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "count": counts[feature_ids].astype(np.int64),
            }
        )


def _score_words(
    words: Runs, scripts: np.ndarray, model: LanguageModel, penalty: int
) -> np.ndarray:
    """Return `scores[language, word]`. A language excluded by the word's script costs more than two switches."""
    log_likelihood = np.zeros((len(model.languages), len(scripts)), np.float32)
    for hashes, ngram_counts in _hash_ngrams(words):
        word_starts = offsets(ngram_counts)[:-1]
        for language_scores, weights in zip(log_likelihood, model.weights):
            language_scores += np.add.reduceat(weights.take(hashes), word_starts)
    is_unknown_script = ~model.written_in.any(0)[scripts]
    log_likelihood[:, is_unknown_script] = 0
    is_candidate = model.written_in[:, scripts] | is_unknown_script
    relative_scores = log_likelihood - log_likelihood.max(
        0, where=is_candidate, initial=-np.inf
    )
    quantised_scores = np.rint(
        np.maximum(relative_scores, -MAX_WORD_EVIDENCE) * STEPS_PER_NAT
    ).astype(np.int32)
    return np.where(is_candidate, quantised_scores, np.int32(-2 * penalty - 1)).take(
        words.ids, 1
    )


def _label_texts(texts: pa.Array, model: LanguageModel, penalty: int) -> tuple:
    chars = CodePointBatch(texts)
    words, scripts = _extract_words(chars)
    if not model.languages or not len(words.ids):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    word_text_ids = offsets_to_segment_ids(np.searchsorted(words.starts, chars.bounds))
    scores = _score_words(words, scripts, model, penalty)
    first_words, labels = decode_spans(
        scores, np.where(np.diff(word_text_ids, prepend=-1), 0, penalty)
    )
    last_words = np.append(first_words[1:], len(word_text_ids)) - 1
    span_text_ids = word_text_ids[first_words]

    letter_counts = np.add.reduceat(words.lengths, first_words)
    known_letter_counts = np.add.reduceat(
        words.lengths * model.written_in.any(0)[scripts].take(words.ids), first_words
    )
    span_scores = (
        np.add.reduceat(scores, first_words, 1, dtype=np.int64) / STEPS_PER_NAT
    )
    odds = np.exp(span_scores - span_scores.max(0))
    labelled_counts, expected_counts = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(labelled_counts, (span_text_ids, labels), letter_counts)
    np.add.at(
        expected_counts, span_text_ids, (known_letter_counts * odds / odds.sum(0)).T
    )
    best_labels = labelled_counts.argmax(1)
    total_letters = labelled_counts.sum(1)

    label_names = pa.array([*model.languages, UNDETERMINED])
    starts = words.starts[first_words] - chars.bounds[span_text_ids]
    ends = (
        words.starts[last_words]
        + words.lengths[last_words]
        - chars.bounds[span_text_ids]
    )
    spans = pa.StructArray.from_arrays(
        [label_names.take(labels), starts, ends], ["lang", "start", "end"]
    )
    return (
        label_names.take(
            np.where(total_letters > 0, best_labels, len(model.languages))
        ),
        np.minimum(
            expected_counts[np.arange(len(texts)), best_labels]
            / np.maximum(total_letters, 1),
            1,
        ),
        pa.ListArray.from_arrays(
            offsets(np.bincount(span_text_ids, minlength=len(texts))), spans
        ),
    )
