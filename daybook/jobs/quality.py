"""Data quality checks for corrupt payloads, lost values, and missing, dropped, late or misdated changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from daybook.analysis import delivery, payloads
from daybook.analysis.payloads import RecordFeed
from daybook.fields import Field, Level
from daybook.jobs.bank import (
    ACCOUNTS,
    FEEDS,
    MONEY_TYPE,
    RATES,
    RECORD_FEEDS,
    BankTables,
)
from daybook.operators.control import Dating
from daybook.operators.envelope import with_audit
from daybook.plans.job import Job
from daybook.runtime.workspace import new_folder, stored
from daybook.sources.schemas import ENVELOPE, PAYLOAD

CANDIDATE_SEPARATORS = ("#", "|", "~", "^", "*")


def decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine changes with a missing or corrupt payload, and list them for re-extraction."""
    invalid_df = payloads.find_invalid_changes(
        _load_record_feeds(BankTables(spark, folder))
    )
    quarantine_df = with_audit(stored(invalid_df, new_folder(spark, "quarantine")))
    payload_size = zeroifnull(length(PAYLOAD)).alias("payload_bytes")
    return quarantine_df.select(
        "feed", "pos", "recid", "commit_scn", "reason", payload_size
    )


def conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in account changes that type conversion would silently turn into null."""
    bank = BankTables(spark, folder)
    fields = [
        Field("CATEGORY", "int"),
        Field("WORKING_BALANCE", MONEY_TYPE),
        Field("OPENING_DATE", "date"),
        Field("DATE_TIME", "timestamp"),
    ]
    return payloads.find_conversion_failures(
        bank.to_decode(ACCOUNTS), bank.record(ACCOUNTS), fields
    )


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every dictionary field to help choose its level, type and width before declaring it."""
    bank = BankTables(spark, folder)
    return payloads.profile_fields(
        {name: RecordFeed(bank.feed(name), bank.record(name)) for name in RECORD_FEEDS}
    )


def dictionary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift: source fields missing from the dictionary, and when each first appeared."""
    return payloads.detect_dictionary_drift(
        _load_record_feeds(BankTables(spark, folder))
    )


def separator_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Count collisions per candidate separator to show which are safe for each feed's delimited lists."""
    return payloads.count_separator_collisions(
        _load_record_feeds(BankTables(spark, folder)), CANDIDATE_SEPARATORS
    )


def unmatched_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Persist changes dropped by the control join for replay, partitioned by feed, and count them by lookup key."""
    bank = BankTables(spark, folder)
    control = bank.control()
    unmatched_df = delivery.find_unmatched_changes(bank.all_changes(), control).select(
        "feed", *ENVELOPE, PAYLOAD
    )
    persisted_df = stored(
        unmatched_df, new_folder(spark, "unmatched"), partition_by=["feed"]
    )
    return delivery.summarize_unmatched_keys(with_audit(persisted_df), control)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each feed's delivered rows as duplicate, unmatched, rejected, superseded or stored."""
    bank = BankTables(spark, folder)
    return delivery.reconcile_load(
        bank.all_changes(), list(FEEDS), bank.control(Dating.AT_DELIVERY)
    )


def stale_live_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale interest tiers that a plain upsert retains after they are removed from the source record."""
    bank = BankTables(spark, folder)
    fields = [
        Field("CR_BASIC_RATE", level=Level.VM),
        Field("CR_LIMIT_AMT", level=Level.VM),
    ]
    tiers_df = Job(bank.record(RATES), fields, carry=["pos"]).rows(
        bank.to_decode(RATES), bank.control()
    )
    return delivery.find_stale_live_positions(tiers_df).drop("v_s")


def misdated_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find account changes assigned the wrong banking date because they or the control update arrived late."""
    bank = BankTables(spark, folder)
    return delivery.find_misdated_changes(
        bank.audited(ACCOUNTS), bank.control(Dating.AT_DELIVERY)
    )


def out_of_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes in any feed that were delivered after a later commit of the same record."""
    return delivery.find_out_of_order_changes(BankTables(spark, folder).all_changes())


def version_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect account changes missed by CDC, using gaps in each record's version counter."""
    bank = BankTables(spark, folder)
    versions_df = Job(
        bank.record(ACCOUNTS), [Field("CURR_NO", "int")], carry=["recid"]
    ).values(bank.to_decode(ACCOUNTS))
    return delivery.find_version_gaps(versions_df, "curr_no")


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize source transactions across feeds: their size and how long each remained partially delivered."""
    return delivery.summarize_transactions(BankTables(spark, folder).all_changes())


def close_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the account changes committed during each close-of-business window."""
    bank = BankTables(spark, folder)
    return delivery.summarize_close_window_activity(
        bank.audited(ACCOUNTS), bank.control()
    )


def _load_record_feeds(bank: BankTables) -> dict[str, RecordFeed]:
    return {
        name: RecordFeed(bank.to_decode(name), bank.record(name))
        for name in RECORD_FEEDS
    }
