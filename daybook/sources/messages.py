"""Deserialize keyed topic messages into the change envelope."""

from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructType

from daybook.functions import avro
from daybook.functions.arrays import let, evaluate_once
from daybook.functions.json import read_object
from daybook.functions.text import try_decode_utf8
from daybook.runtime.workspace import stored
from daybook.sources.schemas import PayloadKind, change_schema

MESSAGE_COLUMNS = (
    "topic",
    "msg_partition",
    "msg_offset",
    "msg_ts",
    "msg_key",
    "msg_value",
)
# The Schema Registry wire format starts with a zero magic byte and a four-byte schema ID.
AVRO_MAGIC = b"\x00"
AVRO_HEADER_BYTES = 5


class Codec(Enum):
    """Serialization format of a message value."""

    JSON = "json"
    AVRO = "avro"


def stream_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic, by default from the earliest offsets. Requires Spark's Kafka package on the classpath."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return from_kafka(spark.readStream.format("kafka").options(**kafka_options).load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Map batch or streaming rows from Spark's ``kafka`` source to ``MESSAGE_COLUMNS``."""
    timestamp = col("timestamp").cast("timestamp_ntz")
    return records.select(
        "topic", "partition", "offset", timestamp, "key", "value"
    ).toDF(*MESSAGE_COLUMNS)


def from_topic_folder(records: DataFrame, topic: str) -> DataFrame:
    """Map Parquet key-value rows to ``MESSAGE_COLUMNS``, treating files as partitions and row indexes as offsets."""
    partition_and_offset = F.hash("_metadata.file_path"), "_metadata.row_index"
    timestamp = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return records.select(
        lit(topic), *partition_and_offset, timestamp, "key", "value"
    ).toDF(*MESSAGE_COLUMNS)


def decode_messages(
    messages: DataFrame, codec: Codec, kind: PayloadKind = PayloadKind.TEXT
) -> DataFrame:
    """Decode messages, adding ``is_readable`` and the eleven change columns. The message key becomes ``rowkey``.

    If a value cannot be fully decoded, all ten of its columns are null. Partial results are discarded.
    """
    value_schema = StructType(
        [field for field in change_schema(kind) if field.name != "rowkey"]
    )
    deserialize = read_object if codec is Codec.JSON else _read_avro
    decoded = messages.withColumn(
        "_change", evaluate_once(deserialize(col("msg_value"), value_schema))
    )
    return decoded.select(
        *messages.columns,
        col("_change").isNotNull().alias("is_readable"),
        try_decode_utf8(col("msg_key")).alias("rowkey"),
        *[f"_change.{name}" for name in value_schema.names],
    )


def unreadable(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed to decode, so they can be traced by offset."""
    return decoded.where(~col("is_readable")).select(*MESSAGE_COLUMNS)


def persist_readable_changes(decoded: DataFrame, path: str) -> DataFrame:
    """Materialize decoded messages in a new directory so each is parsed only once, and return the readable ones.

    Unreadable messages remain in the ``is_readable=false`` partition with their offsets and raw values.
    """
    pruned = decoded.withColumn(
        "msg_value", when(~col("is_readable"), col("msg_value"))
    )
    return stored(pruned, path, partition_by=["is_readable"]).where("is_readable")


def _read_avro(value: Column, members: StructType) -> Column:
    """Decode a wire-format Avro record into a struct. Returns null if it is malformed or any string is invalid UTF-8."""

    def to_typed_struct(raw_fields: Column) -> Column:
        columns = [
            raw_fields[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(members)
        ]
        string_columns = [
            column
            for column, field in zip(columns, members)
            if field.dataType == StringType()
        ]
        return when(
            raw_fields.isNotNull() & is_valid_utf8(concat_ws(" ", *string_columns)),
            struct(*columns),
        )

    has_magic_byte = substring(value, 1, 1) == lit(AVRO_MAGIC)
    return when(
        has_magic_byte,
        let(
            avro.decode_record_fields(value, len(members), skip=AVRO_HEADER_BYTES),
            to_typed_struct,
        ),
    )
