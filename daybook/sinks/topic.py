"""Serialize sink rows as keyed messages, with the ``key`` and ``value`` columns that Spark's ``kafka`` sink expects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from daybook.functions import avro
from daybook.operators.rekey import (
    MESSAGE_KEY,
    PARTITION_NO,
    TOPIC_PARTITIONS,
    assign_topic_partitions,
)
from daybook.runtime.workspace import stored
from daybook.sinks.batches import BatchId
from daybook.sources.messages import AVRO_HEADER_BYTES, AVRO_MAGIC, Codec

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class KafkaTopic:
    """A sink that writes messages to a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str

    def append(self, messages_df: DataFrame, batch_id: BatchId) -> None:
        """Send a batch with at-least-once delivery. Unlike the file sinks, this does not skip replayed batches."""
        writer = repartition_by_key(messages_df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


def repartition_by_key(messages_df: DataFrame) -> DataFrame:
    """Repartition so one task sends each key's messages in order, since Kafka only preserves order per producer."""
    indexed_df = messages_df.withColumn("_place", monotonically_increasing_id())
    return indexed_df.repartition("key").sortWithinPartitions("_place").drop("_place")


def write_topic_folder(
    messages_df: DataFrame, path: str, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Write messages in order to a new Parquet directory that emulates a topic, and read them back."""
    return stored(
        assign_topic_partitions(messages_df, partitions, key="key"),
        path,
        partition_by=[PARTITION_NO],
    )


def to_messages(
    df: DataFrame,
    codec: Codec,
    value_columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    schema_id: int | None = None,
) -> DataFrame:
    """Serialize each row as a message keyed by ``rowkey``.

    Args:
        df: Sink rows, or the output of any pipeline stage.
        codec: The serialization format of the value.
        value_columns: The columns to serialize into the value, in order. Defaults to all columns except the key.
        keep: Columns to pass through alongside ``key`` and ``value``.
        schema_id: The schema registry id for the header of Avro values. If omitted, no header is written.
    """
    column_names = value_columns or [name for name in df.columns if name != MESSAGE_KEY]
    if codec is Codec.JSON:
        value = to_json(struct(*column_names), _JSON_OPTIONS).cast("binary")
    else:
        value = avro.encode_record([df.schema[name] for name in column_names])
        if schema_id is not None:
            value = concat(
                lit(AVRO_MAGIC + schema_id.to_bytes(AVRO_HEADER_BYTES - 1, "big")),
                value,
            )
    return df.select(
        *keep, col(MESSAGE_KEY).cast("binary").alias("key"), value.alias("value")
    )


def from_json_messages(messages_df: DataFrame, value_schema: StructType) -> DataFrame:
    """Parse published JSON messages, returning the key and value as strings followed by the typed value fields."""
    decoded_df = messages_df.select(
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
    return decoded_df.select(
        "*", inline(array(from_json("msg_value", value_schema, _JSON_OPTIONS)))
    )
