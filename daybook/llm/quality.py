"""Text quality classification using regularised quadratic discriminant analysis (QDA) on document statistics.

Each class is modelled as a Gaussian over the statistics, which are transformed to be approximately normal. Class
covariances are shrunk towards the pooled covariance and a scaled identity matrix (Friedman, 1989), so they stay
positive definite even with few or near-identical examples. The Cholesky factors are computed once, at fit time.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.llm import text
from daybook.llm.arrays import sigmoid
from daybook.llm.tasks import Columns, sum_by_slot, make_text_udf, valid_text

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "top_word",
    "repeated_trigrams",
)
_LOWER, _CAPITAL, _DIGIT, _SPACE, _LINE_END, _PUNCTUATION, _SYMBOL = _KINDS = range(7)
# Variance floor, relative to each statistic's variance over all examples.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, stored as its mean and the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -0.5 * (squared Mahalanobis distance + log determinant)."""
        whitened = np.einsum("ij,nj->ni", self.whitener, points - self.mean)
        return np.log(np.diag(self.whitener)).sum() - 0.5 * np.square(whitened).sum(
            axis=1
        )


@dataclass(frozen=True)
class QualityModel:
    """A QDA classifier holding the poor and good class distributions and the prior log odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
    ) -> "QualityModel":
        """Fit on all rows of ``text`` and ``label`` (1 good, 0 poor) in a single pass. Other labels are ignored.

        ``pooling`` and ``shrinkage`` (0 to 1) weight the pooled covariance and the scaled identity; small classes
        get more pooling. If either class is missing, every text's score is the smoothed fraction of good examples.
        """
        moments = _class_moments(examples.where(col("label").isin(0, 1)))
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        identity = np.eye(len(STATISTICS))
        if not counts.all():
            standard_normal = Gaussian.of(np.zeros(len(STATISTICS)), identity)
            return cls(standard_normal, standard_normal, prior)

        means = sums / counts[:, None]
        scatter_matrices = products - sums[:, :, None] * means[:, None, :]
        variances = np.diag(products.sum(axis=0)) / counts.sum() - np.square(
            sums.sum(axis=0) / counts.sum()
        )
        scale = np.sqrt(np.outer(*[np.maximum(variances, _MIN_VARIANCE)] * 2))
        pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()

        def fit_regularised_gaussian(label: int) -> Gaussian:
            weight = max(pooling, len(STATISTICS) / (len(STATISTICS) + counts[label]))
            blended_cov = (
                (1 - weight) * scatter_matrices[label] / counts[label]
                + weight * pooled_cov
            ) / scale
            scaled_identity = identity * (
                shrinkage * np.trace(blended_cov) / len(STATISTICS) + _MIN_VARIANCE
            )
            return Gaussian.of(
                means[label], ((1 - shrinkage) * blended_cov + scaled_identity) * scale
            )

        return cls(fit_regularised_gaussian(0), fit_regularised_gaussian(1), prior)

    def judge(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return a struct of ``score`` (probability of good quality) and ``log_odds``. Null is treated as empty."""
        return make_text_udf(spark, self._judge, "score double, log_odds double")(
            text_col
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``judge`` fields for every row, including duplicates and rows with a null id."""
        return documents.select(
            "doc_id", self.judge(documents.sparkSession).alias("j")
        ).select("doc_id", "j.*")

    def _judge(self, texts: pa.Array) -> Columns:
        features = document_statistics(texts)
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return {"score": sigmoid(log_odds), "log_odds": log_odds}


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` for each full text, applying log1p to sizes and arcsine square root to proportions."""
    chars = text.to_code_points(texts)
    bin_indices = chars.owners * len(_KINDS) + _character_classes().take(chars.values)
    char_counts = (
        np.bincount(bin_indices, minlength=len(chars) * len(_KINDS))
        .reshape(-1, len(_KINDS))
        .T
    )
    n_letters = char_counts[_LOWER] + char_counts[_CAPITAL]

    words = text.words(chars, text.letters_and_digits()).hashes
    vocabulary, word_counts = words.tallied()
    trigrams = text.ngrams(words, 3)

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log1p((n_letters + char_counts[_DIGIT]) / np.maximum(words.lengths, 1)),
            np.log1p(words.lengths / char_counts[_LINE_END]),
            arcsine_ratio(char_counts[_CAPITAL], n_letters),
            arcsine_ratio(char_counts[_DIGIT], chars.lengths),
            arcsine_ratio(char_counts[_PUNCTUATION], chars.lengths),
            arcsine_ratio(char_counts[_SYMBOL], chars.lengths),
            arcsine_ratio(words.lengths - vocabulary.lengths, words.lengths),
            arcsine_ratio(vocabulary.reduce(word_counts, np.maximum), words.lengths),
            arcsine_ratio(
                trigrams.lengths - trigrams.tallied()[0].lengths, trigrams.lengths
            ),
        ]
    )


@cache
def _character_classes() -> np.ndarray:
    all_chars = text.all_unicode_characters()
    classes = np.full(len(all_chars), _SYMBOL, np.uint8)
    classes[text.letters() != 0] = _LOWER
    classes[np.strings.isupper(all_chars)] = _CAPITAL
    classes[np.strings.isdigit(all_chars)] = _DIGIT
    classes[np.strings.isspace(all_chars)] = _SPACE
    classes[[ord(char) for char in ".,;:!?'\"()-‘’“”«»¿¡。、"]] = _PUNCTUATION
    classes[ord("\n")] = _LINE_END
    return classes


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class, giving the count, sums and second moments."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def compute_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        features = np.column_stack(
            [np.ones(len(batch)), document_statistics(batch["text"])]
        )
        features_by_class = [
            features[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        return np.arange(np.prod(shape)), np.ravel(
            [matrix.T @ matrix for matrix in features_by_class]
        )

    labelled_df = examples.select(
        valid_text().alias("text"), col("label").cast("int").alias("label")
    )
    return sum_by_slot(
        labelled_df, "text", compute_moments, int(np.prod(shape))
    ).reshape(shape)
