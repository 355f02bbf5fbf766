"""Pack documents into training sequences, grouping documents with similar vocabulary.

Terms are token ids, so the size of the BM25 corpus statistics is bounded by the vocabulary size. Documents
are ordered by their highest-weighted term and partitioned into equal-sized shards, so related documents tend
to share a shard, and no hot term or group of duplicates can skew one. Each shard builds an inverted index.
A sequence starts with a seed document, whose terms form the query, and is filled with the highest-scoring
unused documents. The document that is split at the end of a sequence becomes the next seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from daybook.llm.arrays import Ragged, ShardLayout, prefix_sums, concat_ranges
from daybook.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_slices,
    sum_by_slot,
)
from daybook.llm.tokenizer import TokenizerFile
from daybook.runtime.workspace import new_folder, stored

# A posting list covering more than this fraction of a shard is stored as a dense row, which is faster to sum.
_DENSE_FRACTION = 1 / 16
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Bm25:
    """BM25 corpus statistics, with the standard term frequency saturation ``k1`` and length normalisation ``b``."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def weigh(self, ids: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the distinct terms of each document and their BM25 weights."""
        terms, counts = ids.tallied()
        length_norm = np.repeat(
            self.k1 * (1 - self.b + self.b * ids.lengths / self.mean_length),
            terms.lengths,
        )
        return terms, (
            self.idf.take(terms.values)
            * counts
            * (self.k1 + 1)
            / (counts + length_norm)
        ).astype(np.float32)

    def best_terms(self, ids: Ragged) -> np.ndarray:
        """Return the highest-weighted term of each document."""
        terms, weights = self.weigh(ids)
        # Positive floats sort in the same order as their integer bit patterns.
        return (
            terms.reduce(
                weights.view(np.int32).astype(np.int64) << 32 | terms.values, np.maximum
            )
            & 0xFFFFFFFF
        )


class InvertedIndex:
    """Maps each term to the documents in one shard that contain it, with their BM25 weights."""

    def __init__(self, ids: Ragged, bm25: Bm25) -> None:
        self._terms, weights = bm25.weigh(ids)
        terms = self._terms.values
        doc_indices = self._terms.owners
        doc_freqs = np.bincount(terms, minlength=len(bm25.idf))
        is_dense = doc_freqs > _DENSE_FRACTION * len(ids)
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
        self._dense = np.zeros((is_dense.sum(), len(ids)), np.float32)
        dense_mask = is_dense[terms]
        self._dense[self._dense_rows[terms[dense_mask]], doc_indices[dense_mask]] = (
            weights[dense_mask]
        )

        sparse_positions = np.flatnonzero(~dense_mask)
        sparse_positions = sparse_positions[
            np.argsort(terms[sparse_positions], kind="stable")
        ]
        self._postings = Ragged(
            doc_indices[sparse_positions], prefix_sums(np.where(is_dense, 0, doc_freqs))
        )
        self._weights = weights[sparse_positions]

    def scores(self, seed_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document ``seed_index`` as the query."""
        query_terms = self._terms[seed_index]
        dense_rows = self._dense_rows.take(query_terms)
        sparse_terms = query_terms[dense_rows < 0]
        positions = concat_ranges(
            self._postings.offsets.take(sparse_terms),
            self._postings.lengths.take(sparse_terms),
        )
        sparse_scores = np.bincount(
            self._postings.values.take(positions),
            self._weights.take(positions),
            len(self._terms),
        )
        return sparse_scores + self._dense.take(
            dense_rows[dense_rows >= 0], axis=0
        ).sum(axis=0)


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    window: int = 2048,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, its ``ids`` as uint32
    bytes, ``doc_tokens``, its ``sequence_id`` and its ``offset`` in that sequence. The upper 32 bits of a
    sequence id hold the shard id. Only the last sequence of a shard can be incomplete. A larger ``shard_tokens``
    gives more candidate neighbours but makes each search more expensive.

    A null text is treated as empty and yields only ``end_id``; a long text spans consecutive sequences. Every
    row is packed, including duplicates and rows with a null id. Ties are broken by the smaller ``doc_id``.
    """
    tokenizer.require_id(end_id)
    dtype = tokenizer.dtype

    def encode(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": tokenizer.encode(batch["text"], end_id).to_binary(),
        }

    encoded = map_slices(
        select_id_and_text(documents), "text", encode, "doc_id long, ids binary"
    )
    encoded = stored(encoded, new_folder(documents.sparkSession, "encoded"))
    bm25 = _corpus_statistics(encoded, tokenizer)

    def get_top_terms_and_lengths(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = Ragged.from_binary(batch["ids"], dtype)
        return bm25.best_terms(ids), ids.lengths

    layout = ShardLayout.of(
        sum_by_slot(encoded, "ids", get_top_terms_and_lengths, tokenizer.n_ids),
        shard_tokens,
    )

    def assign_shards(batch: pa.RecordBatch) -> Columns:
        shards = layout.place(
            get_top_terms_and_lengths(batch)[0], batch["draw"].to_numpy()
        )
        return {"shard": shards, "doc_id": batch["doc_id"], "ids": batch["ids"]}

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids = Ragged.from_binary(shard["ids"], dtype)
        rows, starts, lengths = np.array(
            list(fill_windows(InvertedIndex(ids, bm25), ids.lengths, window))
        ).T
        packed = ids.values.take(concat_ranges(ids.offsets[rows] + starts, lengths))
        pieces = Ragged(packed.astype("<u4"), prefix_sums(lengths))
        return {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "ids": pieces.to_binary(),
            "doc_tokens": ids.lengths[rows],
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + pieces.offsets[:-1] // window,
            "offset": pieces.offsets[:-1] % window,
        }

    hashed = encoded.withColumn("draw", xxhash64("doc_id", "ids"))
    sharded = map_slices(
        hashed, "ids", assign_shards, "shard long, doc_id long, ids binary"
    )
    return map_groups(sharded, ["shard"], pack_shard, _PIECES_SCHEMA)


def fill_windows(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily fill consecutive windows, yielding (document index, start, length) for each piece in order."""
    used_penalty = np.zeros(len(lengths))
    scores, remaining = used_penalty.copy(), window
    for _ in range(len(lengths)):
        doc_index = int(scores.argmax())
        used_penalty[doc_index] = scores[doc_index] = -np.inf
        start = 0
        doc_length = int(lengths[doc_index])
        is_seed = False
        while start < doc_length:
            is_seed = remaining == window
            piece_length = min(remaining, doc_length - start)
            yield doc_index, start, piece_length
            start = start + piece_length
            remaining = remaining - piece_length or window
        if is_seed:
            scores = index.scores(doc_index) + used_penalty


def _corpus_statistics(encoded: DataFrame, tokenizer: TokenizerFile) -> Bm25:
    vocab_size = tokenizer.n_ids
    dtype = tokenizer.dtype

    def count_frequencies(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Count each term's document frequency; two extra slots hold the total document and token counts."""
        ids = Ragged.from_binary(batch["ids"], dtype)
        frequencies = np.bincount(ids.tallied()[0].values, minlength=vocab_size + 2)
        frequencies[vocab_size:] = len(ids), len(ids.values)
        nonzero_slots = np.flatnonzero(frequencies)
        return nonzero_slots, frequencies[nonzero_slots]

    totals = sum_by_slot(encoded, "ids", count_frequencies, vocab_size + 2)
    doc_freqs, (n_documents, n_tokens) = totals[:vocab_size], np.maximum(
        totals[vocab_size:], 1
    )
    return Bm25(
        np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        n_tokens / n_documents,
    )
