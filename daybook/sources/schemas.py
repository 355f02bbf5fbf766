"""Explicit schemas for all job inputs."""

from enum import Enum

from pyspark.sql.types import BinaryType, StringType, StructField, StructType

# Envelope columns of a raw change. All ten are strings, exactly as the CDC tool wrote them.
ENVELOPE = (
    "rowkey",
    "lookup_key",
    "recid",
    "src_table",
    "scn",
    "op_type",
    "op_ts",
    "current_ts",
    "pos",
    "xid",
)
PAYLOAD = "xmlrecord"

CONTROL = """
    update_id bigint, rowkey string, recid string, is_cob_completed boolean, commit_scn bigint,
    today string, last_working_day string, valid_from timestamp_ntz
"""

DICTIONARY_SCHEMA = "field_id bigint, schema_name string, field_name string, field_pos int, xml_tag string"

MESSAGES_SCHEMA = """
    msg_offset bigint, topic string, msg_partition int, msg_ts timestamp_ntz, msg_key binary, msg_value binary
"""

REQUESTS_SCHEMA = """
    proc_name string, source_table string, schema_name string, proc_type string, blob_delim string,
    proc_data array<struct<
        field_name: string, should_parse_sv: boolean, should_parse_vm: boolean, should_parse_vs: boolean,
        transformation: string, wrap_expr: string, cast_type: string
    >>
"""


class PayloadKind(Enum):
    """Whether a feed's payload is text or binary."""

    TEXT = "text"
    BINARY = "binary"


def change_schema(kind: PayloadKind) -> StructType:
    """Return the schema of a raw change: ten envelope columns and the payload."""
    payload_type = StringType() if kind is PayloadKind.TEXT else BinaryType()
    envelope = [StructField(name, StringType()) for name in ENVELOPE]
    return StructType([*envelope, StructField(PAYLOAD, payload_type)])


def widened(existing: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, keeping all columns. Type changes are rejected because existing files retain the old type."""
    for field in incoming:
        if (
            field.name in existing.names
            and existing[field.name].dataType.simpleString()
            != field.dataType.simpleString()
        ):
            raise ValueError(
                f"column {field.name} is stored as {existing[field.name].dataType.simpleString()}"
            )
    return StructType(
        [*incoming, *[field for field in existing if field.name not in incoming.names]]
    )
