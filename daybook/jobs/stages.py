"""Standalone pipeline stages: control table lookup, decoding, exploding and re-keying."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.fields import SEGMENT, Field, Level, call
from daybook.functions.convert import parse_date
from daybook.jobs.bank import (
    ACCOUNTS,
    COLLATERAL,
    CONTROL_KEYS,
    ENTRIES,
    MONEY_TYPE,
    RATES,
    RUN_TIMESTAMP,
    BankTables,
)
from daybook.operators.control import Dating
from daybook.operators.envelope import deduplicate_changes
from daybook.operators.records import SEGMENT_NO, PackedRecord, SegmentList
from daybook.operators.rekey import TOPIC_PARTITIONS, assign_sequence_numbers
from daybook.plans.job import Job
from daybook.plans.stages import field_rows, mapped_stage
from daybook.runtime.workspace import new_folder, stored
from daybook.sources.changes import union_feeds
from daybook.sources.schemas import ENVELOPE, PAYLOAD


def current_control(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row per key from the update logs of both control tables."""

    def get_current_rows(table: str) -> DataFrame:
        control = BankTables(spark, folder).control(table=table)
        date_columns = [
            parse_date(col(name)).alias(name) for name in ("today", "last_working_day")
        ]
        state_columns = [
            "update_id",
            "is_cob_completed",
            "commit_scn",
            *date_columns,
            "valid_from",
            "n_versions",
        ]
        return control.current().select(
            col(control.key).alias("control_key"), *state_columns
        )

    return union_feeds(
        {table: get_current_rows(table) for table in CONTROL_KEYS},
        label="control_table",
    )


def control_asof_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Join each account change to the control version as of its delivery time and derive its banking date."""
    bank = BankTables(spark, folder)
    dated_df = bank.control(Dating.AT_DELIVERY).date(bank.audited(ACCOUNTS))
    return dated_df.select(
        "pos",
        "recid",
        "lookup_key",
        "commit_scn",
        "replicat_ts",
        "control.update_id",
        "banking_date",
    )


def rekey_changes(
    spark: SparkSession, folder: str, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Write deduplicated account changes to topic partitions by message key.

    Each row gets a banking date and a sequence number assigned in change order.
    """
    bank = BankTables(spark, folder)
    changes_df = bank.audited(ACCOUNTS)
    dated_df = (
        bank.control()
        .date(changes_df)
        .select(*ENVELOPE, PAYLOAD, "commit_scn", "banking_date")
    )
    dated_df = deduplicate_changes(dated_df, within=["rowkey"])
    sequenced_df = assign_sequence_numbers(dated_df, changes_df, partitions)
    output_df = stored(
        sequenced_df, new_folder(spark, "rekeyed"), partition_by=["partition_no"]
    )
    return output_df.select(
        "pos", "rowkey", "commit_scn", "banking_date", "partition_no", "seq_no"
    )


def mapped_stage_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mapped stage of the XML account feed and return one row per change and field."""
    fields_df = _publish_stage_fields(BankTables(spark, folder), ACCOUNTS)
    return fields_df.select(
        *fields_df.drop("is_damaged").columns, col("is_damaged").alias("is_malformed")
    )


def mapped_stage_blob(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mapped stage of the binary collateral feed and return one row per change and field."""
    return _publish_stage_fields(BankTables(spark, folder), COLLATERAL).drop(
        "is_damaged"
    )


def multivalue_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploded, untyped stage of the rate feed, with tombstones for records that have no tiers."""
    bank = BankTables(spark, folder)
    tier_fields = [
        Field("CR_BASIC_RATE", level=Level.VM),
        Field("CR_LIMIT_AMT", level=Level.VM),
        Field("FEE_CODE", level=Level.VS),
    ]
    job = Job(
        bank.record(RATES), [Field("CR_MINIMUM_BAL"), *tier_fields], carry=["pos"]
    )
    stage_df = stored(
        job.multivalue_stage(bank.to_decode(RATES), RUN_TIMESTAMP),
        new_folder(spark, "multivalue"),
    )
    change_columns = ["pos", "recid", "commit_action", "cr_minimum_bal"]
    return stage_df.select(
        *change_columns,
        "marker_recid",
        "idx",
        "idx_s",
        *[field.column for field in tier_fields]
    )


def split_blob_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Split each entry list into its non-empty segments, preserving their original indexes."""
    segments = SegmentList(delimiter="FE", drop_empty=True)
    segments_df = segments.decode(BankTables(spark, folder).feed(ENTRIES))
    segment_columns = col(SEGMENT_NO), segments.scalar(SEGMENT), segments.size()
    return segments_df.select("pos", "recid", *segment_columns).toDF(
        "pos", "recid", "idx", "segment_text", "n_bytes"
    )


def explode_subvalues_only(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each rate change into one row per fee, using sub-value fields without any value-level field."""
    bank = BankTables(spark, folder)
    fields = [
        Field("FEE_CODE", level=Level.VS),
        Field("FEE_AMT", MONEY_TYPE, level=Level.VS),
    ]
    job = Job(bank.record(RATES), fields, carry=["pos"])
    return job.rows(bank.to_decode(RATES)).select(
        "pos", "recid", "v_m", "v_s", *job.columns, "flag_status"
    )


def explode_packed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each customer change into one row per identity document and date.

    The packed lists may differ in length and are aligned by position.
    """
    stage_df = BankTables(spark, folder).customer_stage()
    fields = [
        Field("DOC_TYPE", level=Level.VM),
        Field("DOC_NO", level=Level.VM),
        Field("DOC_DATE", "date", level=Level.VS),
    ]
    job = Job(PackedRecord(stage_df.columns), fields, carry=["msg_id"])
    return job.rows(stage_df).select(
        "msg_id", "recid", "v_m", "v_s", *job.columns, "flag_status"
    )


def carry_single_values(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each account change into one row per alternative ID.

    Record-level columns are computed from the full lists and repeated on each row.
    """
    bank = BankTables(spark, folder)
    fields = [
        Field("LOCALREF_CHANNEL"),
        Field("ALT_ACCT_ID", join=",", alias="all_alt_ids"),
        Field("ACCOUNT_TITLE", entry=2, alias="second_title"),
        Field(
            "INPUTTER", entry=2, transform=call("token_field"), alias="previous_user"
        ),
        Field("ALT_ACCT_TYPE", level=Level.VM),
        Field("ALT_ACCT_ID", level=Level.VM),
    ]
    job = Job(bank.record(ACCOUNTS), fields, carry=["pos"])
    return job.rows(bank.to_decode(ACCOUNTS)).select(
        "pos", "recid", *job.columns, "v_m"
    )


def tombstone_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rate change's tiers and fees, plus a tombstone for each one it removed from the record."""
    bank = BankTables(spark, folder)
    fields = [Field("CR_BASIC_RATE", level=Level.VM), Field("FEE_CODE", level=Level.VS)]
    job = Job(bank.record(RATES), fields, carry=["pos", "origin"])
    exploded_df = job.shape_with_removed(bank.audited(RATES))
    return exploded_df.select(
        "pos", "recid", "v_m", "v_s", *job.columns, "origin", "flag_status"
    )


def _publish_stage_fields(bank: BankTables, feed: str) -> DataFrame:
    stage_df = mapped_stage(
        bank.to_decode(feed), bank.record(feed), RUN_TIMESTAMP
    ).drop("cells")
    return field_rows(
        stored(stage_df, new_folder(bank.spark, "mapped")).drop("current_ts")
    )
