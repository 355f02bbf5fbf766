"""Compression-based toxicity classifier: toxic passages compress better with a dictionary trained on toxic text.

Each class has its own zstandard dictionary. A text is split into overlapping windows, and each window is
compressed with both. Its *gain* is the number of bytes the toxic dictionary saves over the non-toxic one.
The raw score is a weighted sum of features counting the windows that reach each gain threshold. It is calibrated
to a probability on all labelled texts, using out-of-fold dictionaries.

Toxic text consists mostly of common words, so zstandard's built-in trainer fills both dictionaries with them
and sampling noise dominates the signal. Instead, each dictionary here keeps only the segments that are far
more frequent in its class than in the other.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from daybook.llm import text
from daybook.llm.arrays import Ragged, prefix_sums, sigmoid, unique_counts
from daybook.llm.sampling import sample_per_label
from daybook.llm.tasks import (
    Columns,
    slice_batches,
    sum_by_slot,
    make_text_udf,
    valid_text,
)

WINDOW_BYTES, WINDOW_STEP = 128, 112
PASSAGE_WINDOWS = 8
GAIN_THRESHOLDS = (1, 2, 3, 4, 6, 8)
_N_FEATURES = 1 + 2 * len(GAIN_THRESHOLDS)
# The compressor's minimum match length, and therefore the n-gram size used to select segments.
_MATCH_BYTES = 6
# To be selected for a class, an n-gram needs this minimum frequency ratio over the other class,
# log-likelihood ratio, and fraction of the class's n-grams.
_MIN_ENRICHMENT = 12.0
_MIN_EVIDENCE = 10.0
_MIN_FRACTION = 1.2e-5
_FOLDS = 4
# Raw scores are binned on this grid, so all labelled texts can be summarised in one histogram.
_SUM_GRID = np.linspace(-32, 96, 2_049)
# Prepended to each window. Without it, zstandard stores short windows uncompressed, which hides small gains,
# and undersizes its hash table, which misses matches. Dictionaries are padded for the latter reason too.
_PRIMER = b"\x01" * 1_024
_DICTIONARY_PADDING = bytes(1 << 15)
# Appended to each window, because zstandard does not search for matches in the last eight bytes.
_TRAILER = bytes(range(2, 10))
_PARAMETERS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": _MATCH_BYTES,
    "target_length": 1,
    "hash_log": 16,
    "window_log": 20,
}


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the non-toxic and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    def gains(self, texts: list[bytes]) -> Ragged:
        """Return the bytes saved by the toxic dictionary for each window of each normalised text."""
        overlap = WINDOW_BYTES - WINDOW_STEP
        starts_per_text = [
            range(0, max(len(content) - overlap, 1), WINDOW_STEP) for content in texts
        ]
        windows = (
            b"".join((_PRIMER, content[start : start + WINDOW_BYTES], _TRAILER))
            for content, starts in zip(texts, starts_per_text, strict=True)
            for start in starts
        )
        compress_ordinary = _compressor(self.ordinary).compress
        compress_toxic = _compressor(self.toxic).compress
        gains = np.fromiter(
            (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ),
            np.int64,
        )
        return Ragged(gains, prefix_sums(list(map(len, starts_per_text))))


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier holding two compression dictionaries and calibrated gain-threshold weights."""

    dictionaries: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_bytes_per_label: int = 6 << 20,
        dictionary_bytes: int = 64 << 10,
    ) -> "ToxicityModel":
        """Fit on ``text`` and ``label`` (1 toxic, 0 non-toxic). Other labels are ignored.

        Dictionaries and weights are trained on at most ``max_bytes_per_label`` of each class, then calibrated on
        all rows. If either class is missing, every text is scored as non-toxic.
        """
        df = examples.where(col("label").isin(0, 1)).select(
            valid_text().alias("text"), col("label").cast("int")
        )
        fold_col = pmod(xxhash64("text"), lit(_FOLDS)).alias("fold")
        sample = (
            sample_per_label(df, max_bytes_per_label).select("*", fold_col).toArrow()
        )
        sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
        is_toxic = sample["label"].to_numpy() == 1
        folds = sample["fold"].to_numpy()
        if is_toxic.all() or not is_toxic.any():
            return cls(
                Dictionaries(b"", b""),
                np.append(_SUM_GRID[0], np.zeros(_N_FEATURES - 1)),
            )

        texts = [
            content
            for batch in slice_batches(sample.to_batches(), "text")
            for content in _normalise_texts(batch["text"])
        ]
        trainer = _DictionaryTrainer(texts, is_toxic, dictionary_bytes)
        fold_dicts = [trainer.train(folds != fold) for fold in range(_FOLDS)]
        weights = _fit_logistic_regression(
            _out_of_fold_features(fold_dicts, texts, folds),
            is_toxic,
            np.ones(len(texts)),
        )
        return cls(
            trainer.train(folds >= 0),
            _calibrate_weights(weights, fold_dicts, df.select("*", fold_col)),
        )

    def judge(self, spark: SparkSession, texts: Column | str = "text") -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_windows`` and ``best_gain`` (largest window gain in bytes).

        Null is treated as empty text, which has one window and zero gain.
        """
        return make_text_udf(
            spark, self._judge, "score double, n_windows long, best_gain int"
        )(texts)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``judge`` fields for every row, including duplicates and rows with a null id."""
        return documents.select(
            "doc_id", self.judge(documents.sparkSession).alias("j")
        ).select("doc_id", "j.*")

    def _judge(self, texts: pa.Array) -> Columns:
        gains = self.dictionaries.gains(_normalise_texts(texts))
        score = sigmoid((_features(gains) * self.weights).sum(axis=1))
        return {
            "score": score,
            "n_windows": gains.lengths,
            "best_gain": gains.reduce(gains.values, np.maximum),
        }


class _DictionaryTrainer:
    """Selects each class's dictionary segments by byte n-gram frequency. Words are deduplicated within each text."""

    def __init__(self, texts: list[bytes], is_toxic: np.ndarray, size: int) -> None:
        self._texts = texts
        self._is_toxic = is_toxic
        self._size = size
        self._strings = [
            _byte_ngrams(b" %b " % b" ".join(set(content.split()))) for content in texts
        ]

    def train(self, mask: np.ndarray) -> Dictionaries:
        ordinary, toxic = (
            self._frequencies(mask & class_mask)
            for class_mask in (~self._is_toxic, self._is_toxic)
        )
        return Dictionaries(
            self._content(ordinary, toxic), self._content(toxic, ordinary)
        )

    def _frequencies(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return unique_counts(
            np.concatenate(
                [
                    np.zeros(1, np.uint64),
                    *(self._strings[row] for row in np.flatnonzero(mask)),
                ]
            )
        )

    def _content(
        self,
        target: tuple[np.ndarray, np.ndarray],
        other: tuple[np.ndarray, np.ndarray],
    ) -> bytes:
        (ngrams, counts), (other_ngrams, other_counts) = target, other
        prior = counts.sum() / (counts.sum() + other_counts.sum())
        indices = np.minimum(
            np.searchsorted(other_ngrams, ngrams), len(other_ngrams) - 1
        )
        counts_in_other = np.where(
            other_ngrams[indices] == ngrams, other_counts[indices], 0
        )
        total_counts = counts + counts_in_other
        llr = counts * np.log(counts / (total_counts * prior))
        llr += counts_in_other * np.log(
            np.maximum(counts_in_other, 1) / (total_counts * (1 - prior))
        )
        is_selected = (
            counts / prior >= _MIN_ENRICHMENT * counts_in_other / (1 - prior)
        ) & (llr >= _MIN_EVIDENCE)
        is_selected &= counts >= _MIN_FRACTION * counts.sum()
        ranked_ngrams = ngrams[is_selected][
            np.argsort(-counts[is_selected], kind="stable")
        ]
        segments = _merge_overlapping_strings(
            [int(ngram).to_bytes(_MATCH_BYTES) for ngram in ranked_ngrams]
        )
        # Put the most frequent segments last: matches near the end of a dictionary are the cheapest to encode.
        return b"\0".join(reversed(segments))[-self._size :]


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to lowercase UTF-8, replace non-alphanumerics with spaces and pad both ends with a space."""
    chars = text.to_code_points(texts)
    normalised = Ragged(
        np.maximum(text.letters_and_digits().take(chars.values), ord(" ")),
        chars.offsets,
    )
    return [
        b" " + normalised[row].tobytes().decode("utf-32-le").encode()
        for row in range(len(normalised))
    ]


def _byte_ngrams(content: bytes) -> np.ndarray:
    """Return the ``_MATCH_BYTES``-byte n-grams within each word and its surrounding spaces, packed as integers."""
    codes = np.frombuffer(content, np.uint8)
    n_ngrams = max(len(codes) - _MATCH_BYTES + 1, 0)
    ngrams = np.zeros(n_ngrams, np.uint64)
    within_word = np.ones(n_ngrams, bool)
    for shift in range(_MATCH_BYTES):
        ngrams = ngrams << np.uint64(8) | codes[shift : shift + n_ngrams]
        if 0 < shift < _MATCH_BYTES - 1:
            within_word &= codes[shift : shift + n_ngrams] != ord(" ")
    return ngrams[within_word]


def _merge_overlapping_strings(ngrams: list[bytes]) -> list[bytes]:
    """Greedily merge n-grams that overlap by all but one byte into segments, in input order, using each once."""
    by_suffix = {}
    by_prefix = {}
    unused = set(ngrams)
    segments = []
    for ngram in reversed(ngrams):
        by_suffix[ngram[1:]], by_prefix[ngram[:-1]] = ngram, ngram
    for segment in ngrams:
        if segment not in unused:
            continue
        unused.remove(segment)
        while (ngram := by_prefix.get(segment[1 - _MATCH_BYTES :])) in unused:
            unused.remove(ngram)
            segment += ngram[-1:]
        while (ngram := by_suffix.get(segment[: _MATCH_BYTES - 1])) in unused:
            unused.remove(ngram)
            segment = ngram[:1] + segment
        segments.append(segment)
    return segments


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
    padded = _DICTIONARY_PADDING + content + bytes(len(_TRAILER) + _MATCH_BYTES)
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _features(gains: Ragged) -> np.ndarray:
    """Return an intercept plus scaled counts of windows reaching each threshold, per text and in its top passage."""
    passage_ends = np.minimum(
        np.arange(len(gains.values)) + PASSAGE_WINDOWS, gains.offsets[1:][gains.owners]
    )
    columns = [np.ones(len(gains))]
    for threshold in GAIN_THRESHOLDS:
        cumulative_hits = prefix_sums(gains.values >= threshold)
        columns.append(
            np.sqrt(np.diff(cumulative_hits[gains.offsets]) / (gains.lengths + 4))
        )
        columns.append(
            gains.reduce(
                cumulative_hits[passage_ends] - cumulative_hits[:-1], np.maximum
            )
            / PASSAGE_WINDOWS
        )
    return np.column_stack(columns)


def _out_of_fold_features(
    fold_dicts: list[Dictionaries], texts: list[bytes], folds: np.ndarray
) -> np.ndarray:
    """Compute each text's features using the dictionaries trained with its fold held out."""
    features = np.zeros((len(texts), _N_FEATURES))
    for fold, dictionaries in enumerate(fold_dicts):
        held_out = np.flatnonzero(folds == fold)
        features[held_out] = _features(
            dictionaries.gains([texts[row] for row in held_out])
        )
    return features


def _calibrate_weights(
    weights: np.ndarray, fold_dicts: list[Dictionaries], examples: DataFrame
) -> np.ndarray:
    """Apply Platt scaling, fitted on all examples, so the weighted feature sum is the log odds of toxicity."""

    def bin_scores(batch: pa.RecordBatch) -> tuple[np.ndarray, int]:
        scores = (
            _out_of_fold_features(
                fold_dicts, _normalise_texts(batch["text"]), batch["fold"].to_numpy()
            )
            @ weights
        )
        return (
            np.searchsorted(_SUM_GRID[:-1], scores)
            + len(_SUM_GRID) * batch["label"].to_numpy(),
            1,
        )

    counts = sum_by_slot(examples, "text", bin_scores, 2 * len(_SUM_GRID))
    features = np.column_stack([np.ones(len(counts)), np.tile(_SUM_GRID, 2)])
    intercept, slope = _fit_logistic_regression(
        features, np.repeat([0, 1], len(_SUM_GRID)), counts
    )
    return slope * weights + np.append(intercept, np.zeros(_N_FEATURES - 1))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, l2_reg: float = 0.02
) -> np.ndarray:
    """Fit using Newton's method. Features with negative weights are dropped so the score is monotonic in gain."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = sigmoid(features @ weights)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + l2_reg * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (counts * (predicted - labels)) + l2_reg * weights
        )
    if weights[1:].min() >= 0:
        return weights
    return _fit_logistic_regression(
        features * (np.arange(len(weights)) != 1 + weights[1:].argmin()),
        labels,
        counts,
        l2_reg,
    )
