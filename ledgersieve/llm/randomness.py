"""Statistical tests of whether a string is uniformly random over its encoding's alphabet (Knuth, vol. 2)."""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# The character classes that make up each encoding's alphabet, ordered from smallest alphabet to largest.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
# The 12 most common letters in English and source code. They are overrepresented in identifiers but not in secret keys.
COMMON_LETTERS = "acdeilnorstu"
# A string that cannot hold this many bits of entropy is too short to be a secret key or to be tested reliably.
MIN_BITS = 96


class RandomnessResult(NamedTuple):
    """Test result for one string. Statistical power is similar for strings with the same encoding and length band."""

    encoding: str
    length_band: int
    p_value: float


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains the token, or None if there is no match.

    All-letter tokens may be ordinary words, so they are not treated as evidence of a narrow alphabet.
    """
    characters = set(token)
    if token.isalpha():
        characters |= set("0Aa")
    return next(
        (
            name
            for name, classes in ENCODINGS.items()
            if characters.issubset("".join(classes))
        ),
        None,
    )


def run_randomness_tests(token: str) -> RandomnessResult | None:
    """Run all tests with a Bonferroni correction, as they are not independent. A small p-value means not random."""
    if (encoding := infer_encoding(token)) is None:
        return None
    classes = ENCODINGS[encoding]
    alphabet = "".join(classes)
    if len(token) * math.log2(len(alphabet)) < MIN_BITS:
        return None
    char_to_index = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(token.encode().translate(char_to_index), np.uint8)
    class_ids = np.repeat(
        np.arange(len(classes)), [len(char_class) for char_class in classes]
    )
    is_common = np.array(
        [
            char in COMMON_LETTERS
            for char in (alphabet if "a" in alphabet else alphabet.lower())
        ]
    )
    letter_bonus = np.array(
        [char.isalpha() + (char.lower() in COMMON_LETTERS) for char in alphabet]
    )
    p_values = (
        uniformity_test(*_count_by_bin(symbols, np.arange(len(alphabet)))),
        uniformity_test(*_count_by_bin(symbols, class_ids)),
        uniformity_test(*_count_by_bin(symbols, is_common)),
        runs_test(symbols >= len(alphabet) / 2),
        class_runs_test(symbols, class_ids, letter_bonus),
        serial_correlation_test(symbols),
    )
    return RandomnessResult(
        encoding,
        int(2 * math.log2(len(token))),
        min(1.0, len(p_values) * min(p_values)),
    )


def uniformity_test(counts: np.ndarray, bin_sizes: np.ndarray) -> float:
    """Return the p-value of Pearson's chi-squared test, with expected counts proportional to ``bin_sizes``."""
    expected = counts.sum() * bin_sizes / bin_sizes.sum()
    return chi_squared_tail(
        float(((counts - expected) ** 2 / expected).sum()), len(counts) - 1
    )


def runs_test(bits: np.ndarray) -> float:
    """Return the two-sided p-value for the number of runs, assuming each bit ends a run with probability 1/2."""
    n_pairs = len(bits) - 1
    deviation = abs(np.count_nonzero(bits[1:] != bits[:-1]) - n_pairs / 2)
    return _two_sided_normal_p_value(max(0.0, deviation - 0.5) / math.sqrt(n_pairs / 4))


def class_runs_test(
    symbols: np.ndarray, class_ids: np.ndarray, bonus: np.ndarray
) -> float:
    """Return the one-sided p-value for long runs of digits, uppercase or lowercase letters, as in words and acronyms.

    Each symbol scores 1 if it continues a run, plus its ``bonus``, so weak evidence from both signals accumulates.
    """
    scores = (class_ids[:, None] == class_ids) + bonus
    n_pairs = len(symbols) - 1
    scores = scores - scores.mean()
    variance = (
        n_pairs * (scores**2).mean()
        + 2 * (n_pairs - 1) * (scores.mean(axis=0) * scores.mean(axis=1)).mean()
    )
    deviation = scores[symbols[:-1], symbols[1:]].sum() - 0.5
    return (
        _two_sided_normal_p_value(deviation / math.sqrt(variance)) / 2
        if variance
        else 1.0
    )


def serial_correlation_test(symbols: np.ndarray) -> float:
    """Return the two-sided p-value for the circular lag-1 autocorrelation of the symbols."""
    centred = symbols - symbols.mean()
    n = len(symbols)
    if not centred.any():
        return 0.0
    correlation = centred @ np.roll(centred, 1) / (centred @ centred)
    return _two_sided_normal_p_value(
        abs(correlation + 1 / (n - 1)) * (n - 1) / math.sqrt(n * (n - 3) / (n + 1))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function using the finite series for integer degrees of freedom."""
    if statistic <= 0 or dof == 0:
        return 1.0
    half = statistic / 2
    powers = (dof / 2 - k for k in range(1, dof // 2 + 1))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return series + dof % 2 * math.erfc(math.sqrt(half))


def _count_by_bin(
    symbols: np.ndarray, bin_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of observed symbols and the number of alphabet characters in each bin."""
    bin_sizes = np.bincount(bin_ids)
    return np.bincount(bin_ids[symbols], minlength=len(bin_sizes)), bin_sizes


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2))
