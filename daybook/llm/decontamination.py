"""Detect benchmark contamination in training texts, allowing for word substitutions, insertions and deletions.

*Seeds* are an item's rare word trigrams: those with low probability under corpus-wide word frequencies,
however many items contain them. A map-side hash join on the seeds generates candidate passage-item pairs.
A word-level Smith-Waterman alignment then scores each pair. Case and punctuation are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from daybook.llm import text
from daybook.llm.arrays import (
    Ragged,
    indices_within_runs,
    prefix_sums,
    concat_ranges,
    run_offsets,
)
from daybook.llm.sampling import join_document_attributes
from daybook.llm.tasks import (
    Columns,
    select_id_and_text,
    map_slices,
    sum_by_slot,
    valid_text,
)
from daybook.runtime.workspace import new_folder, stored

MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum benchmark text to index and broadcast at once. Larger benchmarks are searched block by block.
MAX_BLOCK_BYTES = 8 << 20

_PREFILTER_SLOTS = 1 << 22
# Approximate number of (seed hit, item) pairs held in memory at once. Remaining items go into later chunks.
_HITS_PER_CHUNK = 1 << 18
_MATCHES_SCHEMA = "doc_id long, row_hash long, item_id long, score int, similarity double, start long, end long"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for selecting seeds and accepting matches.

    An n-gram is a seed if its probability at a given position is at most ``max_seed_chance``. The rarest
    quarter of an item's n-grams are always seeds, so even heavily duplicated items stay searchable. So is the
    top quarter after ranking n-grams found in more than ``max_seed_items`` items of the whole benchmark last,
    which stops template text from displacing item-specific seeds. A match must reach either ``passage_score``
    (ten consecutive words by default) or ``min_similarity`` times the item's self-alignment score. The latter
    threshold is at least the score of six consecutive words, or of the whole item if it is shorter.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    max_seed_items: int = 8
    passage_score: int = 10 * MATCH
    min_similarity: float = 0.5

    def required_score(self, n_words: int) -> float:
        """Return the minimum alignment score needed to match an item of ``n_words`` words."""
        return min(
            self.passage_score,
            max(self.min_similarity * n_words, min(n_words, 6)) * MATCH,
        )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, start and end in the passage. Ties go to the earliest end."""
    # Each cell packs its score into the high bits and its alignment's start position into the low bits.
    columns = np.arange(len(passage) + 1, dtype=np.int64)
    match, mismatch, gap = (score << 32 for score in (MATCH, MISMATCH, GAP))
    gap_penalties = columns * gap
    row = columns.copy()
    best = columns.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + gap), columns[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best >> 32).argmax())
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end


class _Aligner:
    """Memoized ``align``. Pairs that differ only in words that cannot match share a cache entry."""

    def __init__(self) -> None:
        self._align = lru_cache(256)(
            lambda *pair: align(*(np.frombuffer(words, np.uint64) for words in pair))
        )

    def __call__(self, item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
        item_idx = _matching_indices(item, passage)
        passage_idx = _matching_indices(passage, item)
        if not len(passage_idx):
            return 0, 0, 0
        score, start, end = self._align(
            _mask_unmatched_words(item, item_idx, 0),
            _mask_unmatched_words(passage, passage_idx, 1),
        )
        return score, passage_idx[0] + start, passage_idx[0] + end


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score``, ``similarity``, ``start`` and ``end`` for each passage-item match.

    Similarity is the score divided by the item's self-alignment score; start and end are zero-based character
    offsets. ``row_hash`` hashes the document's id and text together, so it also distinguishes rows with null or
    duplicate ids. Texts and items that are null or shorter than a seed never match.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), valid_text().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / max_block_bytes
    )
    texts = select_id_and_text(documents).withColumn(
        "row_hash", xxhash64("doc_id", "text")
    )
    folder = new_folder(documents.sparkSession, "matches")
    block_matches = []
    items = items.withColumn("block", pmod(xxhash64("item_id", "text"), lit(n_blocks)))
    common_ngrams = stored(_common_ngrams(items, criteria), f"{folder}/shared")
    for block_id in range(n_blocks):
        block, ngrams = (
            df.where(col("block") == block_id).toArrow()
            for df in (items, common_ngrams)
        )
        common_hashes = ngrams["gram"].to_numpy().view(np.uint64)
        block_matches.append(
            _search_block(
                texts, block, common_hashes, criteria, f"{folder}/block-{block_id}"
            )
        )
    return reduce(DataFrame.union, block_matches)


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the best match for every row. Ties go to the lowest item id.

    Clean documents have a score and similarity of 0, and a null item id, start and end.
    """
    matches = benchmark_matches(documents, benchmark, criteria)
    details = struct("item_id", "score", "similarity", "start", "end")
    sort_key = struct(-col("score"), "item_id", "start")
    best_matches = matches.groupBy("row_hash").agg(
        min_by(details, sort_key).alias("best")
    )
    doc_keys = select_id_and_text(documents).select(
        "doc_id", xxhash64("doc_id", "text").alias("row_hash")
    )
    joined = join_document_attributes(
        doc_keys, best_matches, "row_hash", "left", matches.count()
    )
    report = joined.select(
        "doc_id", col("best").isNotNull().alias("contaminated"), "best.*"
    )
    return report.fillna(0, ["score", "similarity"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop rows whose text matches a benchmark item, preserving all columns and any duplicate clean rows."""
    matches = benchmark_matches(documents, benchmark, criteria)
    row_hash = xxhash64(col("doc_id").cast("long"), valid_text()).alias("row_hash")
    keyed = documents.select(row_hash, struct("*").alias("row"))
    return join_document_attributes(
        keyed,
        matches.select("row_hash").distinct(),
        "row_hash",
        "anti",
        matches.count(),
    ).select("row.*")


class _SeedIndex:
    """Inverted index from seeds to (item, position) postings for one block, along with the items' words."""

    def __init__(
        self,
        item_ids: pa.Array,
        words: Ragged,
        log_probs: np.ndarray,
        common_hashes: np.ndarray,
        criteria: MatchCriteria,
    ) -> None:
        self._item_ids = item_ids
        self._words = words
        self._criteria = criteria
        n = criteria.seed_words
        ngrams = _full_length_ngrams(words, n)
        items = ngrams.owners
        positions = concat_ranges(0, ngrams.lengths)
        ngram_log_probs = sum(
            log_probs[words.offsets[items] + positions + shift] for shift in range(n)
        )
        candidates = pd.DataFrame(
            {
                "gram": ngrams.values,
                "item": items,
                "place": positions,
                "log_chance": ngram_log_probs,
            }
        )
        candidates = candidates.drop_duplicates(["gram", "item"])
        is_rare = candidates["log_chance"] <= math.log(criteria.max_seed_chance)
        candidates = candidates.assign(
            is_seed=is_rare, is_shared=np.isin(candidates["gram"], common_hashes)
        )
        for sort_cols in (
            ["item", "log_chance", "place"],
            ["item", "is_shared", "log_chance", "place"],
        ):
            candidates = candidates.sort_values(sort_cols)
            candidates["is_seed"] |= (
                indices_within_runs(candidates["item"].to_numpy())
                < ngrams.lengths[candidates["item"]] / 4
            )

        seeds = candidates[candidates["is_seed"]].sort_values("gram")
        self._seeds, self._items, self._places = (
            seeds[name].to_numpy() for name in ("gram", "item", "place")
        )
        self._screen = np.zeros(_PREFILTER_SLOTS, bool)
        self._screen[_prefilter_slots(self._seeds)] = True

    def matches(self, batch: pa.RecordBatch) -> Columns:
        chars = text.to_code_points(batch["text"])
        words = text.words(chars, text.letters_and_digits())
        results, aligner = [], _Aligner()
        for row, item, passage_start, passage_end in self._passages(words.hashes):
            score, start, end = aligner(
                self._words[item], words.hashes.values[passage_start:passage_end]
            )
            if score >= self._criteria.required_score(self._words.lengths[item]):
                results.append(
                    (
                        row,
                        item,
                        score,
                        words.starts[passage_start + start],
                        words.ends[passage_start + end - 1],
                    )
                )
        rows, items, scores, starts, ends = np.array(results, np.int64).reshape(-1, 5).T
        return {
            "doc_id": batch["doc_id"].take(rows),
            "row_hash": batch["row_hash"].take(rows),
            "item_id": self._item_ids.take(items),
            "score": scores,
            "similarity": scores / (MATCH * self._words.lengths[items]),
            "start": starts - chars.offsets[rows],
            "end": ends - chars.offsets[rows],
        }

    def _passages(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, start word, end word) for each cluster of seed hits, padded by the item's length."""
        ngrams = text.ngrams(words, self._criteria.seed_words)
        candidates = np.flatnonzero(self._screen.take(_prefilter_slots(ngrams.values)))
        candidates = candidates[np.argsort(ngrams.values[candidates])]
        positions = Ragged(candidates, run_offsets(ngrams.values[candidates]))
        distinct_ngrams = ngrams.values[candidates[positions.offsets[:-1]]]
        low, high = (
            np.searchsorted(self._seeds, distinct_ngrams, side)
            for side in ("left", "right")
        )
        seeds = np.repeat(np.arange(len(positions)), high - low)
        postings = concat_ranges(low, high - low)
        items = self._items[postings]
        chunk_ids = (
            prefix_sums(np.bincount(items, positions.lengths[seeds]))[items]
            // _HITS_PER_CHUNK
        )
        for chunk_id in np.unique(chunk_ids):
            hits = positions.take(seeds[chunk_ids == chunk_id])
            yield from self._clusters(
                words, ngrams, hits.values, postings[chunk_ids == chunk_id][hits.owners]
            )

    def _clusters(
        self, words: Ragged, ngrams: Ragged, hits: np.ndarray, postings: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        rows = np.searchsorted(ngrams.offsets, hits, "right") - 1
        items = self._items[postings]
        diagonals = hits - ngrams.offsets[rows] - self._places[postings]

        order = np.lexsort((diagonals, items, rows))
        rows = rows[order]
        items = items[order]
        diagonals = diagonals[order]
        item_lengths = self._words.lengths[items]
        is_cluster_start = np.ones(len(rows), bool)
        is_cluster_start[1:] = (
            (np.diff(rows) != 0)
            | (np.diff(items) != 0)
            | (np.diff(diagonals) > 3 * item_lengths[1:])
        )
        cluster_offsets = run_offsets(np.cumsum(is_cluster_start))
        first_hits = cluster_offsets[:-1]
        last_hits = cluster_offsets[1:] - 1
        rows = rows[first_hits]
        item_lengths = item_lengths[first_hits]
        starts = words.offsets[rows] + np.maximum(
            diagonals[first_hits] - item_lengths, 0
        )
        ends = words.offsets[rows] + np.minimum(
            diagonals[last_hits] + 2 * item_lengths, words.lengths[rows]
        )
        return zip(rows, items[first_hits], starts, ends, strict=True)


def _common_ngrams(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return n-grams found in more than ``max_seed_items`` items benchmark-wide, one row per ``gram`` and ``block``."""

    def extract_distinct_ngrams(batch: pa.RecordBatch) -> Columns:
        words = text.words(
            text.to_code_points(batch["text"]), text.letters_and_digits()
        ).hashes
        ngrams, _ = _full_length_ngrams(words, criteria.seed_words).tallied()
        return {
            "gram": ngrams.values.view(np.int64),
            "block": batch["block"].take(ngrams.owners),
        }

    item_ngrams = map_slices(
        items, "text", extract_distinct_ngrams, "gram long, block long"
    )
    item_counts = item_ngrams.groupBy("gram").agg(
        count("*").alias("n_items"), collect_set("block").alias("blocks")
    )
    return item_counts.where(col("n_items") > criteria.max_seed_items).select(
        "gram", explode("blocks").alias("block")
    )


def _search_block(
    texts: DataFrame,
    items: pa.Table,
    common_hashes: np.ndarray,
    criteria: MatchCriteria,
    path: str,
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    words = text.words(
        text.to_code_points(items["text"]), text.letters_and_digits()
    ).hashes
    word_ids, distinct_words = pd.factorize(words.values)
    vocabulary = sc.broadcast(pd.Index(distinct_words))

    def count_words(batch: pa.RecordBatch) -> tuple[np.ndarray, int]:
        """Map each word to its counter slot with weight 1. Slot 0 counts out-of-vocabulary words."""
        hashes = text.words(
            text.to_code_points(batch["text"]), text.letters_and_digits()
        ).hashes
        return vocabulary.value.get_indexer(hashes.values) + 1, 1

    counts = sum_by_slot(
        texts.select("text"), "text", count_words, len(distinct_words) + 1
    )
    # The denominator omits the block's vocabulary size, so probabilities do not depend on benchmark partitioning.
    log_probs = np.log((counts + 1) / (counts.sum() + 1))[word_ids + 1]
    index = sc.broadcast(
        _SeedIndex(
            items["item_id"].combine_chunks(), words, log_probs, common_hashes, criteria
        )
    )
    matches = stored(
        map_slices(
            texts, "text", lambda batch: index.value.matches(batch), _MATCHES_SCHEMA
        ),
        path,
    )
    vocabulary.destroy()
    index.destroy()
    return matches


def _full_length_ngrams(words: Ragged, n: int) -> Ragged:
    ngrams = text.ngrams(words, n)
    return ngrams.where(words.lengths[ngrams.owners] >= n)


def _matching_indices(words: np.ndarray, other_words: np.ndarray) -> np.ndarray:
    other_words = np.sort(other_words)
    return np.flatnonzero(
        np.searchsorted(other_words, words, "left")
        < np.searchsorted(other_words, words, "right")
    )


def _mask_unmatched_words(
    words: np.ndarray, indices: np.ndarray, fill_value: int
) -> bytes:
    """Serialize the words spanned by ``indices``, replacing those not listed in it with ``fill_value``."""
    masked = np.full(indices[-1] - indices[0] + 1, fill_value, np.uint64)
    masked[indices - indices[0]] = words[indices]
    return masked.tobytes()


def _prefilter_slots(ngrams: np.ndarray) -> np.ndarray:
    return ngrams.view(np.int64) & (_PREFILTER_SLOTS - 1)
