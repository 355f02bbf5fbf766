"""Language identification with a bit-sliced Bloom filter over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and
are stored transposed: each slot holds one bit per language. ANDing a few probes therefore returns the
bitmask of all languages that contain an n-gram. The predicted language is the one with the most hits in a
text after correcting for expected false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, row_number

from daybook.llm import text
from daybook.llm.arrays import Ragged
from daybook.llm.sampling import sample_per_label
from daybook.llm.tasks import Columns, map_slices, make_text_udf

UNDETERMINED = "und"
_PROBES = 3
_SLOTS_PER_NGRAM = 8
# Lookup table: row m holds the eight bits of mask m, one per language.
_MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``: ``planes[p, slot]`` holds the bits of languages ``8p`` to ``8p + 7``.

    ``usual_hit_rates`` is each filter's expected hit rate on text in its own language.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray
    usual_hit_rates: np.ndarray | float
    n: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n: int = 4,
        max_bytes_per_language: int = 4 << 20,
        max_ngrams: int = 30_000,
        min_relative_rate: float = 0.25,
    ) -> "LanguageFilters":
        """Train on ``text`` with a non-null ``lang``, sampling at most ``max_bytes_per_language`` for each language.

        Each filter stores a language's ``max_ngrams`` most frequent n-grams, among those whose rate is at least
        ``min_relative_rate`` times their highest rate in any language. This excludes quotations from other languages.
        """
        labelled = examples.select("text", col("lang").cast("string").alias("label"))
        sample = sample_per_label(labelled, max_bytes_per_language)

        def count_ngrams(batch: pa.RecordBatch) -> Columns:
            labels = pc.dictionary_encode(batch["label"])
            ngrams = _ngrams(text.to_code_points(batch["text"]), n).tallied()[0]
            order = np.argsort(labels.indices.to_numpy(), kind="stable")
            sorted_ngrams = ngrams.take(order)
            label_offsets = np.searchsorted(
                labels.indices.to_numpy()[order], np.arange(len(labels.dictionary) + 1)
            )
            distinct_ngrams, doc_freqs = Ragged(
                sorted_ngrams.values, sorted_ngrams.offsets[label_offsets]
            ).tallied()
            languages = labels.dictionary.take(distinct_ngrams.owners)
            return {
                "lang": languages,
                "gram": distinct_ngrams.values.view(np.int64),
                "holders": doc_freqs,
            }

        counts = map_slices(
            sample,
            "text",
            count_ngrams,
            "lang string, gram long, holders long",
            size=1 << 20,
        )
        counts = counts.groupBy("lang", "gram").agg(F.sum("holders").alias("holders"))
        lang_window = Window.partitionBy("lang")
        rates = counts.withColumn(
            "rate", col("holders") / F.sum("holders").over(lang_window)
        )
        rates = rates.withColumn(
            "top_rate", F.max("rate").over(Window.partitionBy("gram"))
        )
        candidates = rates.where(col("rate") >= min_relative_rate * col("top_rate"))
        ranked = candidates.withColumn(
            "rank", row_number().over(lang_window.orderBy(desc("holders"), "gram"))
        )
        top_ngrams = ranked.where(col("rank") <= max_ngrams).groupBy("lang")
        profiles = (
            top_ngrams.agg(
                collect_list("gram").alias("grams"), F.sum("rate").alias("rate")
            )
            .toArrow()
            .sort_by("lang")
        )
        ngrams = [
            entry.values.to_numpy().view(np.uint64) for entry in profiles["grams"]
        ]
        return cls.of(
            dict(zip(profiles["lang"].to_pylist(), ngrams, strict=True)),
            n,
            profiles["rate"].to_numpy(),
        )

    @classmethod
    def of(
        cls,
        profiles: dict[str, np.ndarray],
        n: int,
        usual_hit_rates: np.ndarray | float = 1.0,
    ) -> "LanguageFilters":
        """Build the filters from the hashed n-grams of each language."""
        n_slots = (
            1
            << (
                _SLOTS_PER_NGRAM * max(map(len, profiles.values()), default=1)
            ).bit_length()
        )
        planes = np.zeros((-(-len(profiles) // 8), n_slots), np.uint8)
        fp_rates = []
        for lang_idx, ngrams in enumerate(profiles.values()):
            is_set = np.zeros(n_slots, np.uint8)
            is_set[np.concatenate(_probe_slots(ngrams, n_slots))] = 1
            planes[lang_idx // 8] |= is_set << lang_idx % 8
            fp_rates.append(is_set.mean() ** _PROBES)
        return cls(tuple(profiles), planes, np.array(fp_rates), usual_hit_rates, n)

    def hits(self, ngrams: Ragged) -> np.ndarray:
        """Return an unbiased estimate of the number of matching n-grams for each list and language."""
        probes = _probe_slots(ngrams.values, self.planes.shape[1])
        bin_offsets = ngrams.owners << 8
        counts = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
            counts.append(
                np.bincount(bin_offsets | masks, minlength=len(ngrams) << 8).reshape(
                    -1, 256
                )
                @ _MASK_BITS
            )
        raw_hits = np.hstack(counts)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        return (raw_hits - ngrams.lengths[:, None] * fp_rates) / (1 - fp_rates)

    def judge(self, spark: SparkSession, texts: Column | str = "text") -> Column:
        """Predict each text's language as a struct column of ``lang_pred``, ``score`` and ``coverage``.

        The score is the predicted language's share of all hits; coverage estimates the fraction of the text in that
        language. Ties go to the language whose name sorts first. Texts that are null or contain no letters are
        ``und`` with score 0, as is every text if the model has no languages.
        """
        return make_text_udf(
            spark, self._judge, "lang_pred string, score double, coverage double"
        )(texts)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the fields of ``judge`` for every row, including duplicates and rows with null ids."""
        return documents.select(
            "doc_id", self.judge(documents.sparkSession).alias("j")
        ).select("doc_id", "j.*")

    def _judge(self, texts: pa.Array) -> Columns:
        chars = text.to_code_points(texts)
        ngrams = _ngrams(chars, self.n)
        hits = (
            np.maximum(self.hits(ngrams), 0)
            if self.languages
            else np.zeros((len(chars), 1))
        )
        has_letter = chars.reduce(text.is_letter().take(chars.values), np.logical_or)
        max_hits = hits.max(axis=1) * has_letter
        pred_idx = hits.argmax(axis=1)
        expected_rates = (
            np.broadcast_to(self.usual_hit_rates, len(self.languages))[pred_idx]
            if self.languages
            else 1.0
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(has_letter, pred_idx, len(self.languages))
            ),
            "score": max_hits / np.maximum(hits.sum(axis=1), 1),
            "coverage": np.minimum(
                max_hits / np.maximum(ngrams.lengths, 1) / expected_rates, 1
            ),
        }


def _ngrams(chars: Ragged, n: int) -> Ragged:
    """Hash lowercased character n-grams, with a leading separator and each non-letter run collapsed to one separator."""
    codes = Ragged(text.letters().take(chars.values), chars.offsets)
    is_letter = codes.values != 0
    collapsed = codes.where(is_letter | np.roll(is_letter, 1))
    return text.ngrams(
        Ragged(
            np.insert(collapsed.values, collapsed.offsets[:-1], 0),
            collapsed.offsets + np.arange(len(collapsed) + 1),
        ),
        n,
    )


def _probe_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Compute each n-gram's Bloom filter slots using double hashing."""
    base_hash = ngrams.view(np.int64)
    step = (ngrams >> np.uint64(32)).view(np.int64) | 1
    return [(base_hash + probe * step) & (n_slots - 1) for probe in range(_PROBES)]
