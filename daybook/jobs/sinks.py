"""End-to-end batch jobs that read a feed and write it to a sink."""

from pyspark.sql import DataFrame, SparkSession

from daybook.fields import SEGMENT, Field, Level, call
from daybook.jobs.bank import (
    ACCOUNTS,
    COLLATERAL,
    ENTRIES,
    FEEDS,
    MONEY_TYPE,
    RATES,
    RUN_TIMESTAMP,
    BankTables,
)
from daybook.operators.control import Control
from daybook.operators.records import PackedRecord, SegmentList
from daybook.plans.job import Job
from daybook.plans.requests import RequestReader
from daybook.plans.runner import column_report, run_requests
from daybook.runtime.workspace import new_folder

ACCOUNT_FIELDS = (
    Field("CUSTOMER"),
    Field("CATEGORY", "int"),
    Field("ACCOUNT_TITLE", join=" "),
    Field("ACCOUNT_TITLE", transform=call("substring"), alias="short_title"),
    Field("CURRENCY"),
    Field("WORKING_BALANCE", MONEY_TYPE),
    Field("OPENING_DATE", transform=call("parse_date")),
    Field("ALT_ACCT_ID", entry=2),
    Field("LOCALREF_CHANNEL", transform=call("token_field")),
    Field("DATE_TIME", transform=call("parse_timestamp")),
)
RATE_FEE_FIELDS = (
    Field("CR_MINIMUM_BAL", MONEY_TYPE),
    Field("CR_BASIC_RATE", level=Level.VM),
    Field("CR_MARGIN_OPER", level=Level.VM),
    Field("CR_LIMIT_AMT", MONEY_TYPE, level=Level.VM),
    Field("FEE_CODE", level=Level.VS),
    Field("FEE_AMT", MONEY_TYPE, level=Level.VS),
)
CREDIT_INTEREST_FIELDS = (
    Field("CR_MINIMUM_BAL", "double"),
    Field("CR_BASIC_RATE", level=Level.VM, join="*", alias="account_title_1"),
    Field("CR_OFFSET_ONLY", "double"),
    Field("CR_BASIC_RATE", level=Level.VM),
    Field("CR_MARGIN_OPER", level=Level.VM),
    Field("CR_MAX_RATE", level=Level.VM),
    Field("CR_MARGIN_RATE", level=Level.VM),
    Field("CR_LIMIT_AMT", level=Level.VM),
    Field("CR_MIN_RATE", level=Level.VM),
)
COLLATERAL_FIELDS = (
    Field("COLLATERAL_TYPE", "int"),
    Field("DESCRIPTION", join=" "),
    Field("CURRENCY"),
    Field("NOMINAL_VALUE", MONEY_TYPE),
    Field("VALUE_DATE", "date"),
    Field("EXPIRY_DATE", "date"),
    Field("INPUTTER", transform=call("token_field")),
)
COLLATERAL_REVIEW_FIELDS = (
    Field("CURRENCY"),
    Field("NOMINAL_VALUE", MONEY_TYPE),
    Field("ACCOUNT_NO", level=Level.VM),
    Field("SHARE_PCT", "decimal(5,2)", level=Level.VM),
    Field("REVIEW_DATE", "date", level=Level.VS),
    Field("REVIEW_VALUE", MONEY_TYPE, level=Level.VS),
)
SEGMENT_TEXT = Field(SEGMENT, alias="segment_text")
ENTRY_FIELDS = (
    SEGMENT_TEXT,
    Field(SEGMENT, transform=call("token_field", "*", 1), alias="entry_id"),
    Field(SEGMENT, MONEY_TYPE, transform=call("token_field", "*", 2), alias="amount"),
)
CUSTOMER_SINK_FIELDS = (
    Field("NAME", join=" ", alias="full_name"),
    Field("STREET", join=", "),
    Field("DOC_NO", entry=1),
    Field("DOC_DATE", "date", entry=1),
)


def xml_single_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write XML account changes as typed sink rows with audit columns and a banking date."""
    bank = BankTables(spark, folder)
    return _write_sink(
        Job(bank.record(ACCOUNTS), ACCOUNT_FIELDS), bank.feed(ACCOUNTS), bank.control()
    )


def xml_multivalue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Explode XML rate changes into one sink row per interest tier and fee, with a status flag and banking date."""
    bank = BankTables(spark, folder)
    return _write_sink(
        Job(bank.record(RATES), RATE_FEE_FIELDS), bank.feed(RATES), bank.control()
    )


def credit_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one sink row per credit interest tier, with banking dates from the priority control table.

    Field columns are returned in the order declared in ``CREDIT_INTEREST_FIELDS``.
    """
    bank = BankTables(spark, folder)
    job = Job(bank.record(RATES), CREDIT_INTEREST_FIELDS)
    sink_df = _write_sink(job, bank.feed(RATES), bank.control(table="cob_priority"))
    declared_columns = (field.column for field in CREDIT_INTEREST_FIELDS)
    return sink_df.select(
        *[
            next(declared_columns) if name in job.columns else name
            for name in sink_df.columns
        ]
    )


def blob_single_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write binary collateral records as typed sink rows with audit columns and a banking date."""
    bank = BankTables(spark, folder)
    return _write_sink(
        Job(bank.record(COLLATERAL), COLLATERAL_FIELDS),
        bank.feed(COLLATERAL),
        bank.control(),
    )


def blob_multivalue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Explode binary collateral records into one sink row per pledged account and review.

    Each row includes a status flag and banking date.
    """
    bank = BankTables(spark, folder)
    return _write_sink(
        Job(bank.record(COLLATERAL), COLLATERAL_REVIEW_FIELDS),
        bank.feed(COLLATERAL),
        bank.control(),
    )


def blob_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split binary entry lists into one sink row per segment, with a status flag and banking date."""
    bank = BankTables(spark, folder)
    return _write_sink(
        Job(SegmentList(), ENTRY_FIELDS), bank.feed(ENTRIES), bank.control()
    )


def mapped_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer stage as typed sink rows with a banking date.

    Only the final stage runs, because another team has already decoded the input.
    """
    bank = BankTables(spark, folder)
    stage_df = bank.customer_stage()
    return _write_sink(
        Job(PackedRecord(stage_df.columns), CUSTOMER_SINK_FIELDS, carry=["msg_id"]),
        stage_df,
        bank.control(),
    )


def requested_jobs_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and run all declared job requests, and return column statistics for each sink written."""
    bank = BankTables(spark, folder)
    reader = RequestReader(bank.dictionaries)
    feeds = {name: bank.feed(name) for name in FEEDS}
    results = run_requests(
        bank.requests(),
        reader,
        feeds,
        bank.control(),
        new_folder(spark, "requests"),
        RUN_TIMESTAMP,
    )
    return column_report(spark, results)


def _write_sink(job: Job, changes_df: DataFrame, control: Control) -> DataFrame:
    return job.run(
        changes_df, control, new_folder(changes_df.sparkSession, "sink"), RUN_TIMESTAMP
    )
