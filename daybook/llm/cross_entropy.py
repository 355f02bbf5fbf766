"""Score documents by cross-entropy difference (Moore and Lewis, 2010), using exact corpus-wide counts.

The target and background word bigram models share a vocabulary and smoothing, so their per-token losses
can be subtracted. The models and the vocabulary stay distributed and are never collected on one node. The
corpus is stored as blocks, and each block sends its distinct word hashes and their counts to the shards
that own them. Each shard aggregates the counts, assigns ids to its part of the vocabulary, and returns the
ids and totals that each block requested. A second exchange does the same for bigrams of those ids, after
which each block has all the counts needed to score its documents. Pre-aggregation limits skew: even the
most frequent word or bigram costs only one entry per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from daybook.llm import text
from daybook.llm.arrays import Ragged, mix64, prefix_sums, run_offsets, unique_counts
from daybook.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    slice_batches,
    valid_text,
)
from daybook.runtime.workspace import new_folder, stored

UNKNOWN, BOUNDARY = range(2)
# The lowest hash sorts first in the first shard, so it is assigned the word id BOUNDARY.
_BOUNDARY_HASH = 0
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class BigramModel:
    """Bigram model smoothed towards add-one unigrams: ``(count(v, w) + prior * p(w)) / (count(v) + prior)``.

    Stores totals only; unigram and bigram counts are fetched from the shards and passed to ``loss``.
    """

    n_tokens: int
    n_words: int
    prior: float

    def loss(
        self,
        prev_counts: np.ndarray,
        word_counts: np.ndarray,
        bigram_counts: np.ndarray,
        leave_out: int,
    ) -> np.ndarray:
        """Return each word's loss in bits given the previous word. Set ``leave_out`` to 1 for leave-one-out counts."""
        unigram_prob = (word_counts + (1 - leave_out)) / (
            self.n_tokens - leave_out + self.n_words
        )
        return -np.log2(
            (bigram_counts - leave_out + self.prior * unigram_prob)
            / (prev_counts - leave_out + self.prior)
        )


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    prior: float = 500.0,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_tokens`` and ``score`` (mean loss difference in bits) for every row.

    The target model is trained on rows where ``in_target`` is true, the background model on all rows. Lower
    scores mean greater similarity to the target. Each token is excluded from the counts used to score it.

    The vocabulary contains words that occur at least twice in the target; all others map to one unknown token.
    Case and punctuation are ignored. Each text ends with a boundary token, the only token of a null or empty text.
    Duplicate rows are counted once per occurrence, and ids may be null.
    """
    spark = documents.sparkSession
    is_target = coalesce(in_target, lit(False)).alias("in_target")
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        valid_text().alias("text"),
        is_target,
    )
    blocks = stored(_blocks(texts), new_folder(spark, "blocks"))
    n_entries, *n_tokens = (
        total or 0
        for total in blocks.agg(F.sum("n_words"), *_sums_by_model("n_tokens")).first()
    )
    n_word_shards, n_shards = (
        max(math.ceil(count / shard_tokens), 1) for count in (n_entries, n_tokens[1])
    )

    vocabulary = stored(
        _build_sharded_vocabulary(blocks, n_word_shards),
        new_folder(spark, "vocabulary"),
    )
    shard_stats = vocabulary.groupBy("shard").agg(
        F.max("shard_words").alias("words"), *_sums_by_model("n_unknown")
    )
    totals = shard_stats.agg(
        F.max("words"), *map(F.sum, ("words", "target", "background"))
    ).first()
    max_shard_words, n_words, *n_unknown = (total or 0 for total in totals)
    id_space_size = max_shard_words * n_word_shards + 1
    target_model, background_model = (
        BigramModel(count, n_words + 1, prior) for count in n_tokens
    )

    def build_bigram_requests(group: pa.Table) -> Columns:
        block, entries, tokens = _read_block(group.sort_by("shard"))
        bigrams, counts = unique_counts(_bigrams(entries[tokens, 0], id_space_size))
        order, shards = _order_by_shard(bigrams, n_shards)
        offsets = run_offsets(shards)
        return {
            **_routing_columns(block, shards[offsets[:-1]]),
            "steps": _to_varints(_steps(Ragged(bigrams[order], offsets))),
            "counts": _to_varints(Ragged(counts[order], offsets)),
        }

    def aggregate_bigram_counts(shard_requests: pa.Table) -> Columns:
        counts = _from_varints(shard_requests["counts"])
        bigram_indices, _ = pd.factorize(
            _delta_decode(_from_varints(shard_requests["steps"]))
        )
        bigram_totals = _counts_by_model(
            bigram_indices, counts, shard_requests["in_target"]
        )[bigram_indices]
        packed = _to_varints(Ragged(bigram_totals.ravel(), 2 * counts.offsets))
        return {
            "block": shard_requests["block"],
            "shard": shard_requests["shard"],
            "together": packed,
        }

    def score_block(group: pa.Table) -> Columns:
        group = group.sort_by("shard")
        block, entries, tokens = _read_block(group)
        entries[entries[:, 0] == UNKNOWN, 1:] = n_unknown
        word_ids = entries[tokens, 0]
        is_target_block = block["in_target"][0].as_py()
        bigrams, bigram_indices = np.unique(
            _bigrams(word_ids, id_space_size), return_inverse=True
        )
        bigram_totals = np.empty((len(bigrams), 2), np.int64)
        bigram_totals[_order_by_shard(bigrams, n_shards)[0]] = _from_varints(
            group["together"].drop_null()
        ).values.reshape(-1, 2)

        def compute_losses(
            model: BigramModel,
            word_counts: np.ndarray,
            bigram_counts: np.ndarray,
            leave_out: int,
        ) -> np.ndarray:
            token_counts = word_counts[tokens]
            return model.loss(
                np.roll(token_counts, 1),
                token_counts,
                bigram_counts[bigram_indices],
                leave_out,
            )

        loss_diffs = compute_losses(
            target_model,
            entries[:, 1],
            bigram_totals[:, 0],
            leave_out=int(is_target_block),
        )
        loss_diffs -= compute_losses(
            background_model, entries[:, 2], bigram_totals[:, 1], leave_out=1
        )
        diffs_by_doc = Ragged(
            loss_diffs, np.append(0, np.flatnonzero(word_ids == BOUNDARY) + 1)
        )
        return {
            "doc_id": block["doc_ids"][0].values,
            "in_target": np.full(len(diffs_by_doc), is_target_block),
            "n_tokens": diffs_by_doc.lengths,
            "score": diffs_by_doc.reduce(loss_diffs) / diffs_by_doc.lengths,
        }

    contents = blocks.select("block", "doc_ids", "in_target", "counts", "content")
    blocks_with_vocab = vocabulary.select("block", "shard", "entries").unionByName(
        contents, allowMissingColumns=True
    )
    request_schema = (
        "block long, in_target boolean, shard long, steps binary, counts binary"
    )
    requests = map_groups(
        blocks_with_vocab.drop("doc_ids"),
        ["block"],
        build_bigram_requests,
        request_schema,
    )
    responses = map_groups(
        requests,
        ["shard"],
        aggregate_bigram_counts,
        "block long, shard long, together binary",
    )
    scoring_input = responses.unionByName(blocks_with_vocab, allowMissingColumns=True)
    return map_groups(
        scoring_input,
        ["block"],
        score_block,
        "doc_id long, in_target boolean, n_tokens long, score double",
    )


def _blocks(texts: DataFrame) -> DataFrame:
    """Encode documents into blocks, each with a single ``in_target`` value.

    A block stores its distinct word hashes in ascending order (``words``), their ``counts``, and each
    token's frequency rank within the block (``content``).
    """

    def hash_tokens(batch: pa.RecordBatch) -> np.ndarray:
        words = text.words(
            text.to_code_points(batch["text"]), text.letters_and_digits()
        ).hashes
        return np.insert(words.values, words.offsets[1:], _BOUNDARY_HASH)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            for in_target in pc.unique(batch["in_target"]).to_pylist():
                block = batch.filter(pc.equal(batch["in_target"], in_target))
                codes, words = pd.factorize(
                    np.concatenate(
                        list(map(hash_tokens, slice_batches([block], "text")))
                    ),
                    sort=True,
                )
                counts = np.bincount(codes)
                yield {
                    "doc_ids": [block["doc_id"].to_pylist()],
                    "in_target": [in_target],
                    "n_tokens": [len(codes)],
                    "n_words": [len(words)],
                    "words": [words.tobytes()],
                    "counts": [_compress_word_ids(counts)],
                    "content": [
                        _compress_word_ids(
                            np.argsort(_argsort_by_frequency(counts))[codes]
                        )
                    ],
                }

    size_fields = "n_tokens long, n_words long"
    binary_fields = "words binary, counts binary, content binary"
    blocks = map_batches(
        texts,
        encode_blocks,
        f"doc_ids array<long>, in_target boolean, {size_fields}, {binary_fields}",
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _build_sharded_vocabulary(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Build the vocabulary, range-partitioned by word hash, with one row per block and shard.

    ``entries`` holds each word's id, target count and corpus count, all 0 for out-of-vocabulary words.
    ``n_unknown`` counts the block's tokens of such words, and ``shard_words`` is the shard's vocabulary size.
    """

    def build_word_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            word_hashes = Ragged.from_binary(block["words"], np.uint64).values
            shards = ((word_hashes >> 32) * n_shards >> 32).astype(np.int64)
            offsets = run_offsets(shards)
            yield {
                **_routing_columns(block, shards[offsets[:-1]]),
                "words": Ragged(word_hashes, offsets).to_binary(),
                "counts": _to_varints(
                    Ragged(_decompress_word_ids(block["counts"][0].as_py()), offsets)
                ),
            }

    def build_shard(shard_requests: pa.Table) -> Columns:
        counts = _from_varints(shard_requests["counts"])
        codes, word_hashes = pd.factorize(
            Ragged.from_binary(shard_requests["words"], np.uint64).values, sort=True
        )
        word_totals = _counts_by_model(codes, counts, shard_requests["in_target"])
        in_vocab = (word_totals[:, 0] > 1) | (word_hashes == _BOUNDARY_HASH)
        # Interleave ids across shards so that no shard needs the others' vocabulary sizes.
        word_ids = (
            BOUNDARY
            + shard_requests["shard"][0].as_py()
            + n_shards * prefix_sums(in_vocab)[:-1]
        )
        entries = np.column_stack([word_ids, word_totals]) * in_vocab[:, None]
        return {
            **{name: shard_requests[name] for name in ("block", "in_target", "shard")},
            "entries": _to_varints(Ragged(entries[codes].ravel(), 3 * counts.offsets)),
            "n_unknown": counts.reduce(counts.values * ~in_vocab[codes]),
            "shard_words": np.full(len(shard_requests), in_vocab.sum()),
        }

    routing_fields = "block long, in_target boolean, shard long"
    block_words = blocks.select("block", "in_target", "words", "counts")
    requests = map_batches(
        block_words,
        build_word_requests,
        f"{routing_fields}, words binary, counts binary",
    )
    return map_groups(
        requests,
        ["shard"],
        build_shard,
        f"{routing_fields}, entries binary, n_unknown long, shard_words long",
    )


def _read_block(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's content row, its vocabulary entries, and each token's index into those entries.

    ``group`` must be sorted by shard. The content row has a null shard, so it sorts last.
    """
    block = group.slice(len(group) - 1)
    entries = _from_varints(group["entries"].drop_null()).values.reshape(-1, 3)
    counts, tokens = (
        _decompress_word_ids(block[name][0].as_py()) for name in ("counts", "content")
    )
    return block, entries[_argsort_by_frequency(counts)], tokens


def _routing_columns(block: pa.Table | pa.RecordBatch, shards: np.ndarray) -> Columns:
    return {
        "shard": shards,
        **{
            name: pa.repeat(block[name][0], len(shards))
            for name in ("block", "in_target")
        },
    }


def _sums_by_model(col_name: str) -> tuple[Column, Column]:
    return F.sum(when(col("in_target"), col(col_name))).alias("target"), F.sum(
        col_name
    ).alias("background")


def _counts_by_model(
    codes: np.ndarray, counts: Ragged, in_target: pa.ChunkedArray
) -> np.ndarray:
    """Sum the counts for each factorized code, over target blocks and over all blocks."""
    target_counts = counts.values * np.repeat(in_target.to_numpy(), counts.lengths)
    return np.column_stack(
        [
            np.bincount(codes, weights).astype(np.int64)
            for weights in (target_counts, counts.values)
        ]
    )


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    return np.argsort(-counts, kind="stable")


def _bigrams(word_ids: np.ndarray, id_space_size: int) -> np.ndarray:
    """Encode each bigram as one integer. The block's final boundary token wraps around to precede its first word."""
    return np.ravel_multi_index(
        (np.roll(word_ids, 1), word_ids), (id_space_size, id_space_size)
    )


def _order_by_shard(
    bigrams: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort bigrams by shard, and the sorted shards. Requests and responses use this order."""
    shards = (mix64(bigrams.view(np.uint64)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    return order, shards[order]


def _steps(lists: Ragged) -> Ragged:
    """Delta-encode each list. Lists must be non-empty and sorted in ascending order."""
    deltas = np.diff(lists.values, prepend=0)
    starts = lists.offsets[:-1]
    deltas[starts] = lists.values[starts]
    return Ragged(deltas, lists.offsets)


def _delta_decode(deltas: Ragged) -> np.ndarray:
    """Invert the delta encoding of ``_steps`` and return the flattened values."""
    values = deltas.values.copy()
    values[deltas.offsets[1:-1]] -= deltas.reduce(deltas.values)[:-1]
    return np.cumsum(values, out=values)


def _to_varints(lists: Ragged) -> pa.Array:
    """Varint-encode lists of mostly small non-negative integers: seven data bits and a continuation bit per byte."""
    byte_offsets = prefix_sums(
        np.searchsorted(1 << np.arange(7, 63, 7), lists.values, "right") + 1
    )
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = lists.values
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return Ragged(encoded, byte_offsets[lists.offsets]).to_binary()


def _from_varints(column: pa.Array | pa.ChunkedArray) -> Ragged:
    encoded = Ragged.from_binary(column, np.uint8)
    end_positions = np.flatnonzero(encoded.values < 128)
    values = encoded.values[end_positions].astype(np.int64)
    sizes = np.diff(end_positions, prepend=-1).astype(np.uint8)
    for offset in range(1, sizes.max()):
        pending = np.flatnonzero(sizes > offset)
        values[pending] = (
            values[pending] << 7 | encoded.values[end_positions[pending] - offset] & 127
        )
    return Ragged(values, np.searchsorted(end_positions, encoded.offsets))


def _compress_word_ids(word_ids: np.ndarray) -> bytes:
    """Compress ids with zstd as byte planes, which compress well because frequent words have small ids."""
    return zstandard.compress(
        word_ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_word_ids(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.column_stack(list(planes)).view("<u4").ravel().astype(np.int64)
