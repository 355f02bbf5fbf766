"""Stateful streaming queries: deduplication, running lag metrics and per-record position tracking.

None of them uses a watermark: changes can arrive days late or without a valid timestamp, and must not be dropped.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, pandas_udf, struct, when
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.arrays import evaluate_once
from daybook.functions.convert import hour_start
from daybook.operators.envelope import (
    CHANGE_ORDER,
    DELETE,
    deduplicate_changes,
    lag_micros,
    with_audit,
)
from daybook.operators.newest import newest
from daybook.operators.positions import LIVE
from daybook.plans.job import Job
from daybook.runtime.workspace import cached
from daybook.sinks.batches import StreamBatch
from daybook.sinks.table import FILE_BYTES, ParquetTable
from daybook.sources.changes import repartition_if_few_splits
from daybook.streaming.writers import for_each_batch, to_stage

_DAY = "commit_day"
_OFF_HEAP_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def state_settings(num_partitions: int, off_heap: bool = False) -> dict[str, str]:
    """Return session settings for a stateful query. They cannot be changed after the query first starts.

    Each state partition costs one task and one file per batch. Use ``off_heap`` for state that grows with the feed.
    """
    settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
    if off_heap:
        settings["spark.sql.streaming.stateStore.providerClass"] = _OFF_HEAP_STORE
        settings[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return settings


def lag_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the target table for :func:`lag_windows`, partitioned by commit day."""
    return ParquetTable(spark, path, _DAY)


def positions_table(
    spark: SparkSession, path: str, file_bytes: int = FILE_BYTES
) -> ParquetTable:
    """Return the target table for :func:`upsert_live_positions`, partitioned only by record ID hash bucket."""
    return ParquetTable(spark, path, None, file_bytes)


def deduplicate_stream(changes: DataFrame, path: str) -> DataStreamWriter:
    """Write each change once, with all columns, however late its duplicates arrive. State holds one ``pos`` per change.

    In streaming queries, Spark shuffles every duplicate to its key's state partition and has no built-in
    map-side deduplication. A pandas UDF that reads only ``pos`` pre-filters duplicates within each Arrow batch.
    """

    @pandas_udf("boolean")
    def is_first_in_arrow_batch(pos: pd.Series) -> pd.Series:
        return ~pos.duplicated()

    prefiltered = changes.where(is_first_in_arrow_batch.asNondeterministic()("pos"))
    return to_stage(deduplicate_changes(prefiltered), path)


def lag_windows(
    changes: DataFrame, table: ParquetTable, slow_threshold_seconds: int = 60
) -> DataStreamWriter:
    """Upsert replication lag metrics per company and commit hour into a :func:`lag_table`."""
    lag = col("lag_us")
    with_lag = (
        with_audit(changes)
        .select("lookup_key", "commit_ts", evaluate_once(lag_micros()).alias("lag_us"))
        .dropna()
    )
    metrics = with_lag.groupBy(
        "lookup_key", hour_start(col("commit_ts")).alias("window_start")
    ).agg(
        count("*").alias("n_rows"),
        count_if(lag > slow_threshold_seconds * 1_000_000).alias("n_slow"),
        F.max(lag).alias("max_lag_us"),
        # Use an exact decimal sum so the mean does not depend on batch order.
        (F.sum(lag.cast("decimal(28,0)")).cast("double") / count("*")).alias(
            "mean_lag_us"
        ),
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.withColumn(_DAY, col("window_start").cast("date"))
        ) as rows:
            table.upsert(rows, key=["lookup_key", "window_start"], order=["n_rows"])

    return metrics.writeStream.outputMode("update").foreachBatch(write_batch)


def upsert_live_positions(
    changes: DataFrame, job: Job, table: ParquetTable
) -> DataStreamWriter:
    """Upsert one row per (record, position) ever seen, marked live only if present in the record's latest change.

    The :func:`positions_table` itself holds the state. Each batch rewrites only the affected buckets.
    """
    output_columns = ["recid", "v_m", "v_s", *job.columns, "flag_status", *CHANGE_ORDER]
    job_with_pos = job.replace(carry=["pos"])

    def resolve_conflicts(candidates: DataFrame) -> DataFrame:
        return _flag_superseded(
            newest(candidates, ["recid", "v_m", "v_s"]), job.columns
        )

    def write_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        keyed_changes = batch_df.dropna(subset="recid")
        rows = job_with_pos.rows(repartition_if_few_splits(keyed_changes)).select(
            *output_columns
        )
        if not table.has_applied(batch_id):
            table.merge(
                rows,
                resolve_conflicts,
                by="recid",
                touched=keyed_changes,
                batch=batch_id,
            )

    return for_each_batch(changes, write_batch)


def _flag_superseded(positions: DataFrame, fields: list[str]) -> DataFrame:
    """Soft-delete positions that are not live in their record's latest change, setting their fields to null.

    The input already has one row per position, so window size depends on a record's positions, not its changes.
    """
    order_key = struct(*CHANGE_ORDER)
    rows = positions.withColumn(
        "_latest", F.max(order_key).over(Window.partitionBy("recid"))
    )
    is_live = (order_key == col("_latest")) & (col("flag_status") == LIVE)
    return rows.withColumns(
        {
            **{name: when(is_live, col(name)) for name in fields},
            **{name: col("_latest")[name] for name in CHANGE_ORDER},
            "flag_status": when(is_live, LIVE).otherwise(DELETE),
        }
    ).drop("_latest")
