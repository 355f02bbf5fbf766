"""Single-pass approximate aggregations in bounded memory. ``changes`` must have audit columns and a ``feed`` column."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from daybook.functions.arrays import evaluate_once
from daybook.operators.envelope import lag_micros

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5_000
# 2 ** 14 registers: 16 KB per sketch, and a standard error of 0.8 percent.
DISTINCT_PRECISION = 14
# With this many counters, the error in a key's count is below 0.1 percent of the total row count.
HOT_KEY_COUNTERS = 4_096

_MERGE_GROUPS = 256


def estimate_lag_percentiles(
    changes: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact count, exact maximum and approximate percentiles of replication lag per feed and commit day."""
    lags = changes.select(
        "feed", _commit_day(), evaluate_once(lag_micros()).alias("lag")
    ).dropna(subset="lag")
    stats = lags.groupBy("feed", "commit_day").agg(
        count("*").alias("n_rows"),
        F.max("lag").alias("max_lag_us"),
        percentile_approx(
            "lag", [percent / 100 for percent in percentiles], RANK_ACCURACY
        ).alias("lags"),
    )
    return stats.withColumns(
        {f"p{percent}_us": col("lags")[i] for i, percent in enumerate(percentiles)}
    ).drop("lags")


def build_daily_record_sketches(changes: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of record ids per feed and commit day. Store the result for reuse."""
    valid_rows = changes.select("feed", _commit_day(), "recid").dropna()
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("recid"), DISTINCT_PRECISION)
    return valid_rows.groupBy("feed", "commit_day").agg(
        count("*").alias("n_rows"), sketch.alias("records")
    )


def estimate_distinct_records(
    sketches: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate distinct records per feed from daily sketches, for each day in a range and the whole range (``ALL``)."""
    in_range = sketches.where(
        col("commit_day").between(start_date.isoformat(), end_date.isoformat())
    )
    periods = in_range.withColumn(
        "period_name", explode(array(col("commit_day").cast("string"), lit("ALL")))
    )
    return periods.groupBy("feed", "period_name").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("records")).alias("approx_records"),
    )


def find_hot_keys(
    changes: DataFrame, key_columns: Sequence[str], min_share: float = 0.015
) -> DataFrame:
    """Return the values per feed and key column whose estimated share of the feed's rows is at least ``min_share``.

    Only the sketches are shuffled, whereas an exact count would shuffle every distinct key. They are
    merged in two stages so that no single task receives a sketch from every input partition.
    """
    top_k = lit(int(2 / min_share))
    n_counters = lit(max(HOT_KEY_COUNTERS, int(20 / min_share)))

    def apply_to_key_columns(function: str, argument: Column) -> list[Column]:
        return [
            call_function(function, col(name), argument).alias(name)
            for name in key_columns
        ]

    groups = changes.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "feed", "group"
    )
    per_group = groups.agg(
        count("*").alias("rows"),
        *apply_to_key_columns("approx_top_k_accumulate", n_counters),
    )
    merged = per_group.groupBy("feed").agg(
        F.sum("rows").alias("feed_rows"),
        *apply_to_key_columns("approx_top_k_combine", n_counters),
    )
    per_feed = merged.select(
        "feed", "feed_rows", *apply_to_key_columns("approx_top_k_estimate", top_k)
    )
    per_column = per_feed.unpivot(
        ["feed", "feed_rows"], list(key_columns), "key_column", "top"
    )
    key_counts = per_column.select(
        "feed",
        "key_column",
        "feed_rows",
        inline("top").alias("key_value", "approx_rows"),
    )
    hot_keys = key_counts.where(
        col("key_value").isNotNull()
        & (col("approx_rows") >= min_share * col("feed_rows"))
    )
    return hot_keys.select(
        "feed", "key_column", "key_value", "feed_rows", "approx_rows"
    )


def _commit_day() -> Column:
    return col("commit_ts").cast("date").alias("commit_day")
