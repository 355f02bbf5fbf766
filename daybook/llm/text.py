"""Extract characters, words and n-grams from a batch of texts. Words and n-grams are stored as 64-bit hashes."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from daybook.llm.arrays import MULTIPLIER, Ragged, mix64, prefix_sums, concat_ranges

# Polynomial hashes modulo 2 ** 64 collide on certain long, regular strings.
_MAX_POLYNOMIAL_LENGTH = 64


class Words(NamedTuple):
    """The word hashes of each text, with each word's start and end character offsets in the batch."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def all_unicode_characters() -> np.ndarray:
    """Return all Unicode characters in code point order, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def is_letter() -> np.ndarray:
    """Return a boolean mask of letters, indexed by code point."""
    return np.strings.isalpha(all_unicode_characters())


@cache
def letters() -> np.ndarray:
    """Return an alphabet (lookup table) that lowercases letters, keeps combining marks and maps separators to 0."""
    all_chars = all_unicode_characters()
    table = np.where(is_letter(), all_chars.view("<u4"), 0)
    combining_marks = [
        code
        for code in range(0x20000)
        if unicodedata.category(chr(code)).startswith("M")
    ]
    table[combining_marks] = combining_marks
    uppercase_codes = np.flatnonzero(is_letter() & np.strings.isupper(all_chars))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


@cache
def letters_and_digits() -> np.ndarray:
    """Return a case-insensitive alphanumeric alphabet that treats punctuation as a separator."""
    all_chars = all_unicode_characters()
    return np.where(np.strings.isdigit(all_chars), all_chars.view("<u4"), letters())


@cache
def all_but_spaces() -> np.ndarray:
    """Return an alphabet that splits only on ASCII whitespace and lowercases only A to Z."""
    table = all_unicode_characters().view("<u4") + np.uint32(1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[[ord(char) for char in " \t\n\v\f\r"]] = 0
    return table


def to_code_points(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return each text's code points plus a trailing newline, so words never span texts. Null is treated as empty."""
    terminated = [(text or "") + "\n" for text in texts.to_pylist()]
    return Ragged(
        np.frombuffer("".join(terminated).encode("utf-32-le"), "<u4"),
        prefix_sums(list(map(len, terminated))),
    )


def words(chars: Ragged, alphabet: np.ndarray) -> Words:
    """Split texts into words on the separators of ``alphabet``, which must include the newline."""
    codes = alphabet.take(chars.values)
    boundaries = np.flatnonzero(np.diff(codes != 0, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        Ragged(
            span_hashes(codes, starts, ends), np.searchsorted(starts, chars.offsets)
        ),
        starts,
        ends,
    )


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the codes in each span. Spans must be sorted, and all codes between and after them must be zero."""
    # Compute polynomial terms over the whole array, then divide each span's sum by the power at its start.
    powers = np.cumprod(np.broadcast_to(MULTIPLIER, len(codes)))
    inverses = powers[::-1][starts] * np.uint64(
        pow(int(MULTIPLIER), -len(codes), 1 << 64)
    )
    hashes = np.add.reduceat(np.multiply(powers, codes, out=powers), starts) * inverses
    lengths = ends - starts
    for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
        hashes[span] = xxhash.xxh3_64_intdigest(codes[starts[span] : ends[span]])
    return mix64(hashes * MULTIPLIER + lengths.view(np.uint64))


def ngrams(items: Ragged, n: int) -> Ragged:
    """Hash every ``n`` consecutive items in each list. A non-empty list shorter than ``n`` yields one n-gram."""
    padded = np.insert(
        items.values.astype(np.uint64, copy=False),
        np.repeat(items.offsets[1:], n - 1),
        0,
    )
    n_windows = max(len(padded) - n + 1, 0)
    rolling_hashes = padded[:n_windows].copy()
    for shift in range(1, n):
        rolling_hashes *= MULTIPLIER
        rolling_hashes += padded[shift : shift + n_windows]
    counts = np.maximum(items.lengths - n + 1, items.lengths > 0)
    starts = items.offsets[:-1] + (n - 1) * np.arange(len(items))
    return Ragged(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), prefix_sums(counts)
    )
