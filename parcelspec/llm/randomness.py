"""Statistical tests of whether a token could have been drawn at random from an encoding's alphabet."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Common binary-to-text encodings and their character classes, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None.

    Single-case encodings match only if the token has both letters and digits. Otherwise
    every long word or number would be tested against an alphabet that was chosen to fit it.
    """
    token_chars = set(token)
    for name, char_classes in ENCODINGS.items():
        if token_chars.issubset("".join(char_classes)) and (
            len(char_classes) > 2 or not any(map(token_chars.isdisjoint, char_classes))
        ):
            return name
    return None


def p_value(token: str, encoding: str) -> float:
    """Return the p-value for the null hypothesis that the token is random, combining the tests with Simes' method."""
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes).encode()
    values = np.frombuffer(
        token.encode().translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        ),
        np.uint8,
    )
    counts = np.bincount(values, minlength=len(alphabet))
    class_sizes = np.array([len(chars) for chars in char_classes])
    p_values = [
        uniformity_test(counts, np.ones(len(alphabet))),
        # Per-character counts are too sparse for short tokens, but skew across character classes is still detectable.
        uniformity_test(
            np.add.reduceat(counts, class_sizes.cumsum() - class_sizes), class_sizes
        ),
        runs_test(values >= len(alphabet) / 2),
        serial_correlation_test(values),
    ]
    return min(len(p_values) * p / rank for rank, p in enumerate(sorted(p_values), 1))


def uniformity_test(counts: np.ndarray, weights: np.ndarray) -> float:
    """Run Pearson's chi-squared test that counts are proportional to weights, with Yates' correction for two bins."""
    expected = counts.sum() * weights / weights.sum()
    deviations = np.maximum(
        np.abs(counts - expected) - (0.5 if len(counts) == 2 else 0), 0
    )
    return chi_squared_tail(float((deviations**2 / expected).sum()), len(counts) - 1)


def runs_test(is_high: np.ndarray) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test on a boolean sequence."""
    length = len(is_high)
    num_high = int(is_high.sum())
    expected_transitions = 2 * num_high * (length - num_high) / length
    variance = expected_transitions * (expected_transitions - 1) / (length - 1)
    if variance <= 0:
        return 2.0 ** (1 - length)
    deviation = max(
        abs(np.count_nonzero(is_high[1:] != is_high[:-1]) - expected_transitions) - 0.5,
        0,
    )
    return math.erfc(deviation / math.sqrt(2 * variance))


def serial_correlation_test(values: np.ndarray) -> float:
    """Return the two-sided p-value for the null hypothesis of no lag-1 autocorrelation."""
    centred = values - values.mean()
    sum_of_squares = (centred * centred).sum()
    correlation = (
        (centred[1:] * centred[:-1]).sum() / sum_of_squares if sum_of_squares else 1.0
    )
    return math.erfc(abs(correlation + 1 / len(values)) * math.sqrt(len(values) / 2))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function, which is a finite sum for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    terms = (
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(dof % 2 * math.erfc(math.sqrt(half_statistic)) + sum(terms), 1.0)
