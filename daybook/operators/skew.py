"""Detect hot keys with too many rows for one task, and salt them to avoid skewed joins.

Hot keys are estimated from a fixed-size sample. The estimate only affects partitioning:
every row is processed, and the result is the same for any estimate.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from daybook.operators.joins import MAX_BROADCAST_ROWS
from daybook.runtime.session import shuffle_partitions

# Minimum rows per chunk when splitting a key. Smaller inputs are not sampled.
MIN_PIECE_ROWS = 1_000

# Chunks are hash-partitioned, so the load is balanced only if each partition gets several.
_CHUNKS_PER_PARTITION = 16
_MAX_CHUNKS = 20_000
_SAMPLES_PER_CHUNK = 20


class SkewSample(NamedTuple):
    """A uniform sample of a DataFrame, in which ``step`` rows represent one of its ``n_pieces`` chunks."""

    rows: DataFrame
    step: int
    n_pieces: int


def sample_for_skew(rows: DataFrame, max_rows: int | None = None) -> SkewSample | None:
    """Sample a DataFrame, or return None if it fits in one chunk. An upper bound ``max_rows`` avoids a count."""
    n_rows = rows.count() if max_rows is None else max_rows
    n_chunks = min(
        _CHUNKS_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        _MAX_CHUNKS,
        n_rows // MIN_PIECE_ROWS,
    )
    if n_chunks < 2:
        return None
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, n_rows // n_chunks)
    return SkewSample(
        rows.sample(samples_per_chunk * n_chunks / n_rows, seed=0),
        samples_per_chunk,
        n_chunks,
    )


class HotKeys:
    """The values of a column whose rows exceed one chunk. Their number is bounded by the number of chunks."""

    def __init__(
        self, rows: DataFrame, column: str, max_rows: int | None = None
    ) -> None:
        self._hashes: list[int] = []
        self._salts = 1
        if sample := sample_for_skew(rows.select(column), max_rows):
            key_counts = (
                sample.rows.groupBy(xxhash64(column))
                .count()
                .where(col("count") > sample.step)
                .collect()
            )
            self._hashes = [key_hash for key_hash, _ in key_counts]
            self._salts = max(
                (count // sample.step + 1 for _, count in key_counts), default=1
            )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to ``lookup_df`` (one row per key), salting only the hot keys with a hash of ``spread_by``."""
        if not self._hashes:
            return df.join(lookup_df, on, how)
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(spread_by), self._salts_of(on))
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), self._salts_of(on) - 1))
        )
        return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")

    def _salts_of(self, key: str) -> Column:
        return (
            when(xxhash64(key).isin(self._hashes), self._salts)
            .otherwise(1)
            .cast("long")
        )


def semi_join(df: DataFrame, keys_df: DataFrame, on: str, spread_by: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``. Broadcast the keys if small, otherwise salt hot keys."""
    if keys_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(keys_df.select(on)), on, "semi")
    return HotKeys(df, on).join(
        df, keys_df.select(on).distinct(), on, spread_by, "semi"
    )
