"""An append-only Parquet log, partitioned by message key like a Kafka topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from daybook.operators.joins import KEY, Lookup
from daybook.operators.rekey import (
    PARTITION_NO,
    TOPIC_PARTITIONS,
    assign_topic_partitions,
)
from daybook.runtime.files import Folder
from daybook.sinks.batches import BatchFolder, StreamBatch

_PARTITION_COUNT = "_partitions"


class KeyedLog:
    """Rows in folders ``batch=<number>/partition_no=<number>``. Rows that are written never move.

    A reader of one partition takes its files in the order of their paths, and meets each key's rows in the order
    in which they were appended. The number of partitions is stored with the log, so a key keeps its partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = TOPIC_PARTITIONS
    ) -> None:
        self._partitions = partitions
        self._batches = BatchFolder(spark, path)
        self._folder = Folder(spark, path)

    def append(self, df: DataFrame, batch_id: StreamBatch) -> None:
        """Append a batch, skipping it if it is already committed. The rows must be in key order."""
        partitioned_df = assign_topic_partitions(df, self._partitions)
        if not self._folder.exists(_PARTITION_COUNT):
            self._folder.publish_text(_PARTITION_COUNT, str(self._partitions))
        if (
            stored_count := int(self._folder.read_text(_PARTITION_COUNT))
        ) != self._partitions:
            raise ValueError(
                f"the log at {self._folder.path} has {stored_count} partitions, not {self._partitions}"
            )
        self._batches.append(partitioned_df, batch_id, partition_by=[PARTITION_NO])

    def read(self) -> DataFrame:
        """Read all rows with their ``batch_no``, ``partition_no`` and zero-based, per-partition ``sink_offset``."""
        log_df = self._batches.read()
        indexed_df = log_df.withColumns(
            {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
        )
        path_pattern = rf"batch=(\d+)/{PARTITION_NO}=(\d+)/[^/]*$"
        file_stats_df = (
            indexed_df.groupBy(col("_file").alias(KEY))
            .agg(count("*").alias("_size"))
            .withColumns(
                {
                    "batch_no": regexp_extract(KEY, path_pattern, 1).cast("long"),
                    PARTITION_NO: regexp_extract(KEY, path_pattern, 2).cast("int"),
                }
            )
        )
        base_offset = F.sum("_size").over(
            Window.partitionBy(PARTITION_NO).orderBy(KEY)
        ) - col("_size")
        offset_lookup = Lookup(
            file_stats_df.withColumn("_base", base_offset), len(log_df.inputFiles())
        )
        joined_df = offset_lookup.join(
            indexed_df, col("_file") == col(KEY), spread_by=col("_row")
        )
        return joined_df.withColumn("sink_offset", col("_base") + col("_row")).drop(
            "_file", "_row", "_size", "_base"
        )
