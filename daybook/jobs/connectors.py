"""Source and sink jobs for landing files and for JSON and Avro topics.

Topics are simulated with Parquet directories of key-value pairs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2

from daybook.fields import Field
from daybook.jobs.bank import (
    ACCOUNTS,
    COLLATERAL,
    FEEDS,
    MONEY_TYPE,
    RUN_TIMESTAMP,
    TRANSFERS,
    BankTables,
)
from daybook.jobs.sinks import COLLATERAL_REVIEW_FIELDS
from daybook.operators.envelope import deduplicate_changes
from daybook.plans.job import Job
from daybook.runtime.threads import run_concurrently
from daybook.runtime.workspace import new_folder, stored
from daybook.sinks.topic import from_json_messages, to_messages, write_topic_folder
from daybook.sources.changes import (
    land_changes,
    read_landed,
    repartition_if_few_splits,
    union_feeds,
)
from daybook.sources.messages import (
    Codec,
    from_topic_folder,
    persist_readable_changes,
    decode_messages,
)
from daybook.sources.schemas import ENVELOPE, PAYLOAD

MESSAGE_ID = ("msg_partition", "msg_offset")
# Schema registry ID of the envelope with a binary payload.
COLLATERAL_SCHEMA_ID = 2
OUTGOING_TRANSFER_FIELDS = (
    Field("DEBIT_ACCT_NO"),
    Field("CREDIT_ACCT_NO"),
    Field("AMOUNT", "double"),
)


def source_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip a text feed and a binary feed through JSON Lines, with payload checksums to detect data loss."""
    bank = BankTables(spark, folder)
    landing_dir = new_folder(spark, "landing")

    def round_trip_feed(feed: str) -> DataFrame:
        land_changes(bank.feed(feed), f"{landing_dir}/{feed}")
        landed = read_landed(
            spark,
            f"{landing_dir}/{feed}",
            FEEDS[feed],
            keep_in=f"{landing_dir}/{feed}-parsed",
        )
        size = octet_length(PAYLOAD)
        digest = sha2(col(PAYLOAD).cast("binary"), 256)
        return landed.changes.select(
            *ENVELOPE, size.alias("payload_bytes"), digest.alias("payload_sha256")
        )

    feeds = (ACCOUNTS, COLLATERAL)
    return union_feeds(
        dict(
            zip(
                feeds,
                run_concurrently(
                    spark, [partial(round_trip_feed, feed) for feed in feeds]
                ),
            )
        )
    )


def source_topic_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decode JSON transfer messages into changes, flagging unreadable messages."""
    return _select_change_columns(
        decode_messages(BankTables(spark, folder).messages("transfer.json"), Codec.JSON)
    )


def source_topic_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Avro transfer messages into changes, flagging unreadable messages."""
    return _select_change_columns(
        decode_messages(BankTables(spark, folder).messages("transfer.avro"), Codec.AVRO)
    )


def sink_topic_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish deduplicated collateral changes as JSON messages, and read them back as a consumer would."""
    bank = BankTables(spark, folder)
    job = Job(
        bank.record(COLLATERAL),
        [Field("DESCRIPTION", join=" "), Field("NOMINAL_VALUE", MONEY_TYPE)],
        carry=["pos"],
    )
    sink_df = job.rows(deduplicate_changes(bank.feed(COLLATERAL)), bank.control())
    value_columns = [
        "pos",
        "recid",
        "commit_scn",
        "commit_action",
        *job.columns,
        "banking_date",
    ]
    topic_df = stored(
        to_messages(sink_df, Codec.JSON, value_columns), new_folder(spark, "topic")
    )
    return from_json_messages(topic_df, sink_df.select(*value_columns).schema).select(
        "pos", "msg_key", "msg_value", *value_columns[1:]
    )


def avro_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume Avro transfer changes and publish Avro sink messages with typed fields and a banking date."""
    bank = BankTables(spark, folder)
    path = new_folder(spark, "topic")
    changes_df = persist_readable_changes(
        decode_messages(
            repartition_if_few_splits(bank.messages("transfer.avro")), Codec.AVRO
        ),
        f"{path}/consumed",
    )
    outgoing_df = transfer_messages(
        build_transfer_job(bank).keyed_rows(changes_df, bank.control())
    )
    return format_messages_as_hex(write_topic_folder(outgoing_df, f"{path}/outgoing"))


def blob_topic_job(
    spark: SparkSession, folder: str, clock: datetime | None = RUN_TIMESTAMP
) -> DataFrame:
    """Consume binary collateral changes and explode them into one keyed Avro message per pledge and review.

    Each sink row is stored alongside its message. If ``clock`` is None, rows are stamped with the current time.
    """
    bank = BankTables(spark, folder)
    path = new_folder(spark, "topic")
    encoded_df = to_messages(
        bank.to_decode(COLLATERAL), Codec.AVRO, schema_id=COLLATERAL_SCHEMA_ID
    )
    messages_df = from_topic_folder(
        stored(encoded_df, f"{path}/incoming"), "collateral.avro"
    )
    changes_df = persist_readable_changes(
        decode_messages(messages_df, Codec.AVRO, FEEDS[COLLATERAL]), f"{path}/consumed"
    )

    sink_df = Job(bank.record(COLLATERAL), COLLATERAL_REVIEW_FIELDS).keyed_rows(
        changes_df, bank.control(), clock
    )
    sink_columns = sink_df.drop("rowkey").columns
    return format_messages_as_hex(
        write_topic_folder(
            to_messages(sink_df, Codec.AVRO, keep=sink_columns), f"{path}/outgoing"
        ),
        after=sink_columns,
    )


def build_transfer_job(bank: BankTables) -> Job:
    """Build the job for the outgoing transfer topic. Rows retain their source message's partition and offset."""
    return Job(bank.record(TRANSFERS), OUTGOING_TRANSFER_FIELDS, carry=MESSAGE_ID)


def transfer_messages(rows: DataFrame) -> DataFrame:
    """Serialize the transfer job's sink rows as Avro messages."""
    field_columns = [field.column for field in OUTGOING_TRANSFER_FIELDS]
    value_columns = [
        "lookup_key",
        "recid",
        "commit_ts",
        "commit_scn",
        "commit_action",
        *field_columns,
        "banking_date",
    ]
    return to_messages(rows, Codec.AVRO, value_columns, keep=MESSAGE_ID)


def format_messages_as_hex(topic_df: DataFrame, after: Sequence[str] = ()) -> DataFrame:
    """Format messages for display: source message ID if present, key, ``after`` columns and hex-encoded value."""
    id_columns = [name for name in MESSAGE_ID if name in topic_df.columns]
    return topic_df.select(
        *id_columns,
        col("key").cast("string").alias("rowkey"),
        *after,
        F.hex("value").alias("value_hex"),
    )


def _select_change_columns(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.select(*MESSAGE_ID, "is_readable", *ENVELOPE, PAYLOAD)
