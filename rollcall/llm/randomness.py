"""Statistical tests of whether a token was drawn at random from the alphabet of its encoding."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import erfc, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token, or None for numbers and mixed alphabets.

    Letter-only tokens are treated as base62, since long words would otherwise be mistaken for keys.
    """
    if token.isdigit():
        return None
    if token.isalpha():
        return "base62"
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected minimum p-value of all tests. The null hypothesis is that the token is random."""
    alphabet = _SYMBOL_VALUES[encoding]
    values = [alphabet[symbol] for symbol in token]
    counts = Counter(token)
    mean_count = len(token) / len(alphabet)
    by_class = [
        (sum(counts[s] for s in counts if s in chars), mean_count * len(chars))
        for chars in ENCODINGS[encoding]
    ]
    p_values = (
        chi_squared_tail(
            sum(count**2 for count in counts.values()) / mean_count - len(token),
            len(alphabet) - 1,
        ),
        chi_squared_tail(
            sum(
                (observed - expected) ** 2 / expected for observed, expected in by_class
            ),
            len(by_class) - 1,
        ),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values),
    )
    return min(1.0, len(p_values) * min(p_values))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (
        erfc(((max(statistic, 0) / dof) ** (1 / 3) - 1 + variance) / sqrt(2 * variance))
        / 2
    )


def runs_test(values: list[int], size: int) -> float:
    """Return the runs test p-value. Random symbols switch between the halves of the alphabet with probability 1/2."""
    n_switches = sum(
        (2 * left < size) != (2 * right < size) for left, right in pairwise(values)
    )
    n_pairs = len(values) - 1
    return _two_sided_p_value((2 * n_switches - n_pairs) / sqrt(n_pairs))


def serial_correlation_test(values: list[int]) -> float:
    """Return the p-value for lag-1 autocorrelation, which detects counting sequences and keyboard walks."""
    mean = sum(values) / len(values)
    sum_of_squares = sum((value - mean) ** 2 for value in values)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum((left - mean) * (right - mean) for left, right in pairwise(values))
        / sum_of_squares
    )
    return _two_sided_p_value((correlation + 1 / len(values)) * sqrt(len(values)))


def _two_sided_p_value(z_score: float) -> float:
    return erfc(abs(z_score) / sqrt(2))
