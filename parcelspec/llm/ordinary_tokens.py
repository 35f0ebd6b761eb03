"""Score how unlikely a token is to be ordinary text: a word, identifier, path, version or short code.

Randomness tests have little power on short tokens, so each token is also scored against a character-level
Markov model of ordinary tokens: letter frequencies are non-uniform, letter cases and digits occur in runs, and
vowels alternate with consonants. Under that model, the likelihood ratio of random output to ordinary text
has an expected value of at most one. By Markov's inequality, its reciprocal is therefore a p-value.
"""

from __future__ import annotations

import math
from itertools import compress, product
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from parcelspec.llm.characters import offsets
from parcelspec.llm.randomness import ENCODINGS, infer_encoding

# Scores are quantised to integer levels so that a small table can rank all tokens in a corpus.
LEVELS_PER_BIT = 16
# Random codes up to this many bits, such as colours and part numbers, are ordinary. Each extra bit halves that probability.
ORDINARY_CODE_BITS = 36

SEPARATORS = "+/_-"
# Transition probabilities between character classes: one row for a character that starts a run of its class,
# and one for a character that continues a run. The start of a token is treated as following a separator.
KINDS = {
    ascii_uppercase: ((0.30, 0.60, 0.07, 0.03), (0.62, 0.20, 0.11, 0.07)),
    ascii_lowercase: ((0.01, 0.94, 0.025, 0.025), (0.15, 0.74, 0.05, 0.06)),
    digits: ((0.20, 0.06, 0.58, 0.16), (0.18, 0.06, 0.62, 0.14)),
    SEPARATORS: ((0.20, 0.62, 0.15, 0.03), (0.20, 0.62, 0.15, 0.03)),
}
# English frequencies of a to z per thousand letters, with additive smoothing for other languages and acronyms.
LETTER_COUNTS = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)
LETTER_FLOOR = 15
VOWELS = "aeiouy"
# Probability that a letter is a vowel after a vowel, after a consonant, and after any other character.
VOWEL_PROBABILITIES = (0.25, 0.38, 0.28)

# Equivalence classes of characters that no encoding distinguishes.
_CHARACTER_GROUPS = (
    "0189",
    "234567",
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
    "+/",
    "_-",
)


def character_probability(prev_char: str, in_run: bool, char: str) -> float:
    """Return the probability of `char` in an ordinary token, given `prev_char` and whether `prev_char` continues a run."""
    transition_probs = next(
        (probs for char_class, probs in KINDS.items() if prev_char in char_class),
        KINDS[SEPARATORS],
    )[in_run]
    char_class, class_prob = next(
        pair for pair in zip(KINDS, transition_probs) if char in pair[0]
    )
    if not char.isalpha():
        return class_prob / len(char_class)
    counts = {
        letter: count + LETTER_FLOOR
        for letter, count in zip(ascii_lowercase, LETTER_COUNTS)
    }
    is_vowel = char.lower() in VOWELS
    vowel_prob = VOWEL_PROBABILITIES[
        0 if prev_char.lower() in VOWELS else 1 if prev_char.isalpha() else 2
    ]
    category_total = sum(
        count for letter, count in counts.items() if (letter in VOWELS) == is_vowel
    )
    return (
        class_prob
        * (vowel_prob if is_vowel else 1 - vowel_prob)
        * counts[char.lower()]
        / category_total
    )


class TokenScorer:
    """Vectorised scorer for all tokens in a text, backed by lookup tables."""

    def __init__(self) -> None:
        self._costs, (self._groups, self._kinds) = np.zeros(
            (2, 128, 128), np.int16
        ), np.zeros((2, 128), np.uint8)
        for bit, group in enumerate(_CHARACTER_GROUPS):
            self._groups[list(group.encode())] = 1 << bit
        for class_id, char_class in enumerate(KINDS, 1):
            self._kinds[list(char_class.encode())] = class_id
            for in_run, char in product(range(2), char_class):
                bits = -np.log2(
                    [
                        character_probability(chr(prev_code), in_run, char)
                        for prev_code in range(128)
                    ]
                )
                self._costs[in_run, :, ord(char)] = bits * LEVELS_PER_BIT
        self._lower_case = np.array(list(bytes(range(128)).lower()), np.uint16)
        charsets = (
            "".join(compress(_CHARACTER_GROUPS, (mask >> bit & 1 for bit in range(8))))
            for mask in range(256)
        )
        alphabet_sizes = (
            len("".join(ENCODINGS.get(infer_encoding(charset), ())))
            for charset in charsets
        )
        self._bits_per_character = np.array(
            [math.log2(size or 1) for size in alphabet_sizes]
        )

    def of_tokens(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and level of each token in `codes`, which must end with a non-token code point.

        Keys often follow a prefix or appear in a path, so separator-delimited parts are also scored as tokens. A token's
        p-value is 2 ** (-level / `LEVELS_PER_BIT`); a token that matches no encoding has a negative level.
        """
        ascii_codes = np.minimum(codes, 127).astype(np.uint16)
        char_masks = self._groups.take(ascii_codes)
        token_spans = _find_run_bounds(char_masks > 0)
        part_spans = _find_run_bounds(
            (char_masks > 0) & (char_masks < self._groups[ord(SEPARATORS[0])])
        )
        spans = (
            token_spans,
            part_spans[
                (char_masks[part_spans[:, 0] - 1] | char_masks[part_spans[:, 1]]) > 0
            ],
        )
        token_masks = np.concatenate(
            [
                np.bitwise_or.reduceat(char_masks, bounds.ravel())[::2]
                for bounds in spans
            ]
        )
        starts, ends = np.concatenate(spans).T
        bits = (ends - starts) * self._bits_per_character.take(token_masks)
        # A token with no lowercase letters takes the cost of its lowercased form.
        original_costs, lowercase_costs = (
            self._cost(variant, starts, ends)
            for variant in (ascii_codes, self._lower_case.take(ascii_codes))
        )
        costs = np.where(
            token_masks & (self._groups[ord("a")] | self._groups[ord("z")]),
            original_costs,
            lowercase_costs,
        )
        log_ratio = costs - (bits + math.log2(len(ENCODINGS))) * LEVELS_PER_BIT
        return (
            starts,
            ends,
            np.floor(
                np.minimum(log_ratio, (bits - ORDINARY_CODE_BITS) * LEVELS_PER_BIT)
            ).astype(np.int64),
        )

    def _cost(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        class_ids = self._kinds.take(codes)
        contexts = (class_ids == np.roll(class_ids, 1)).astype(np.uint16) << 7 | codes
        cumulative_costs = offsets(self._costs.take(np.roll(contexts, 1) << 7 | codes))
        return cumulative_costs.take(ends) - cumulative_costs.take(starts)


def _find_run_bounds(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2)
