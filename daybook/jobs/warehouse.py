"""Batch loads and constraint checks for the keyed warehouse tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from daybook.analysis.audit import reconcile_table_with_feed
from daybook.fields import Field, Level
from daybook.jobs.bank import (
    ACCOUNTS,
    COLLATERAL,
    ENTRIES,
    MONEY_TYPE,
    RATES,
    RECORD_FEEDS,
    RUN_TIMESTAMP,
    BankTables,
)
from daybook.jobs.sinks import SEGMENT_TEXT
from daybook.operators.constraints import duplicate_keys, with_reject_reasons
from daybook.operators.control import Dating
from daybook.operators.envelope import (
    CHANGE_ORDER,
    deduplicate_changes,
    is_delete,
    with_audit,
)
from daybook.operators.records import SegmentList
from daybook.plans.backfill import Backfill
from daybook.plans.job import Job
from daybook.plans.load import WarehouseLoad
from daybook.runtime.threads import run_concurrently
from daybook.runtime.workspace import new_folder, stored
from daybook.sinks.batches import BatchFolder
from daybook.sinks.database import DatabaseTable, embedded_database
from daybook.sinks.table import ParquetTable
from daybook.sources.changes import union_feeds

ACCOUNT_TABLE_FIELDS = (
    Field("CUSTOMER"),
    Field("CURRENCY"),
    Field("WORKING_BALANCE", MONEY_TYPE),
)
ADDED_ACCOUNT_FIELDS = (
    Field("CATEGORY", "int"),
    Field("ACCOUNT_TITLE", join=" "),
    Field("OPENING_DATE", "date"),
)
RATE_TIER_FIELDS = (
    Field("CR_BASIC_RATE", level=Level.VM),
    Field("CR_LIMIT_AMT", MONEY_TYPE, level=Level.VM),
    Field("FEE_AMT", MONEY_TYPE, level=Level.VS),
)
PLEDGE_FIELDS = (
    Field("ACCOUNT_NO", level=Level.VM),
    Field("SHARE_PCT", "decimal(5,2)", level=Level.VM),
)
COLLATERAL_TABLE_FIELDS = (
    Field("COLLATERAL_TYPE", "int"),
    Field("NOMINAL_VALUE", MONEY_TYPE),
    Field("EXPIRY_DATE", "date"),
)


def create_warehouse_load(
    spark: SparkSession,
    job: Job,
    order: Sequence[str] = CHANGE_ORDER,
    flag_removed: bool = False,
) -> WarehouseLoad:
    """Create a load that targets a new, empty Parquet table, with a sibling directory for rejected rows."""
    path = new_folder(spark, "warehouse")
    return WarehouseLoad(
        job,
        ParquetTable(spark, f"{path}/table"),
        BatchFolder(spark, f"{path}/rejects"),
        order,
        flag_removed,
    )


def account_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account table with the latest change per record and banking date."""
    bank = BankTables(spark, folder)
    warehouse = create_warehouse_load(
        spark, Job(bank.record(ACCOUNTS), ACCOUNT_TABLE_FIELDS)
    )
    warehouse.load(bank.feed(ACCOUNTS), bank.control(), RUN_TIMESTAMP)
    return warehouse.content()


def rate_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exploded rate table, keyed by record, banking date and position."""
    bank = BankTables(spark, folder)
    warehouse = create_warehouse_load(
        spark,
        Job(
            bank.record(RATES), [Field("CR_MINIMUM_BAL", MONEY_TYPE), *RATE_TIER_FIELDS]
        ),
    )
    warehouse.load(bank.feed(RATES), bank.control(), RUN_TIMESTAMP)
    return warehouse.content()


def collateral_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exploded pledge table with full history, flagging removed pledges as soft deletes."""
    return _load_pledges(BankTables(spark, folder)).content()


def pledges_as_of_date(
    spark: SparkSession, folder: str, day: date = date(2024, 3, 15)
) -> DataFrame:
    """Load the pledge table and return the pledges that were active at the end of a past banking date."""
    pledges_df = (
        _load_pledges(BankTables(spark, folder)).as_of(day).dropna(subset="account_no")
    )
    return pledges_df.select(
        "recid", "v_m", "account_no", "share_pct", "commit_scn", "banking_date"
    )


def entry_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the entry list table, keyed by record, banking date and segment."""
    bank = BankTables(spark, folder)
    warehouse = create_warehouse_load(spark, Job(SegmentList(), [SEGMENT_TEXT]))
    warehouse.load(bank.feed(ENTRIES), bank.control(), RUN_TIMESTAMP)
    return warehouse.content()


def warehouse_merge_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a copy of the stored account table. An older change never overwrites a newer row."""
    bank = BankTables(spark, folder)
    warehouse = _copy_stored_accounts(bank)
    warehouse.load(bank.feed(ACCOUNTS), bank.control(Dating.AT_DELIVERY), RUN_TIMESTAMP)
    return warehouse.content()


def warehouse_reload_date(
    spark: SparkSession, folder: str, day: date = date(2024, 3, 6)
) -> DataFrame:
    """Reload one banking date from the feed into a copy of the stored account table."""
    bank = BankTables(spark, folder)
    warehouse = _copy_stored_accounts(bank)
    warehouse.reload_date(
        bank.feed(ACCOUNTS), bank.control(Dating.AT_DELIVERY), day, RUN_TIMESTAMP
    )
    return warehouse.content()


def warehouse_add_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Add three columns to a copy of the stored account table and backfill them from the feed."""
    bank = BankTables(spark, folder)
    warehouse = _copy_stored_accounts(bank, ADDED_ACCOUNT_FIELDS)
    warehouse.add_fields(
        bank.feed(ACCOUNTS),
        BatchFolder(spark, new_folder(spark, "without-source")),
        RUN_TIMESTAMP,
    )
    return warehouse.content()


def warehouse_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored account table with the feed, reporting whether each key is equal, behind or ahead."""
    bank = BankTables(spark, folder)
    dated_df = bank.control(Dating.AT_DELIVERY).date(
        with_audit(bank.to_decode(ACCOUNTS))
    )
    return reconcile_table_with_feed(
        bank.stored_accounts(),
        dated_df,
        Job(bank.record(ACCOUNTS), ACCOUNT_TABLE_FIELDS),
    )


def warehouse_backfill(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Backfill a table of all dictionary fields for each record feed, and return totals per feed and banking date.

    To resume an interrupted backfill, pass the same ``target`` again.
    """
    bank = BankTables(spark, folder)
    target = target or new_folder(spark, "backfill")
    control = bank.control(Dating.AT_DELIVERY)
    records = {feed: bank.record(feed) for feed in RECORD_FEEDS}

    def backfill_feed(feed: str) -> DataFrame:
        job = Job(
            records[feed],
            [Field(name, alias=name.lower()) for name in records[feed].places],
        )
        path = f"{target}/{feed}"
        warehouse = WarehouseLoad(
            job,
            ParquetTable(spark, f"{path}/table"),
            BatchFolder(spark, f"{path}/rejects"),
        )
        Backfill(warehouse, f"{path}/progress").run(
            bank.feed(feed), control, RUN_TIMESTAMP
        )
        non_null_count = sum(
            (col(name).isNotNull().cast("int") for name in job.columns), lit(0)
        )
        return warehouse.content().select(
            "banking_date",
            "commit_action",
            "commit_scn",
            non_null_count.alias("values"),
        )

    control.prepare()
    feed_dfs = run_concurrently(
        spark, [partial(backfill_feed, feed) for feed in RECORD_FEEDS]
    )
    by_feed_and_date = union_feeds(dict(zip(RECORD_FEEDS, feed_dfs))).groupBy(
        "feed", "banking_date"
    )
    return by_feed_and_date.agg(
        count("*").alias("n_rows"),
        count_if(is_delete()).alias("n_deletes"),
        F.sum("values").alias("n_values"),
        F.max("commit_scn").alias("max_scn"),
    )


def warehouse_database_load(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Create the collateral table in a relational database, load it and read it back.

    Without a JDBC ``url``, this uses an embedded database that is private to this process, so it
    only works in local mode.
    """
    if url is None:
        with embedded_database(spark) as embedded_url:
            return stored(
                warehouse_database_load(spark, folder, embedded_url),
                new_folder(spark, "database-export"),
            )
    bank = BankTables(spark, folder)
    job = Job(bank.record(COLLATERAL), COLLATERAL_TABLE_FIELDS)
    reject_sink = BatchFolder(spark, new_folder(spark, "rejects"))
    warehouse = WarehouseLoad(job, DatabaseTable(spark, url, "collateral"), reject_sink)
    warehouse.load(bank.feed(COLLATERAL), bank.control(), RUN_TIMESTAMP)
    return warehouse.content()


def warehouse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write all dated changes partitioned by rejection status, and return the rejected rows with all their reasons."""
    bank = BankTables(spark, folder)
    validated_df = with_reject_reasons(
        bank.control().date(bank.all_changes()), extra=["feed"]
    )
    flagged_df = deduplicate_changes(validated_df, within=["feed"]).withColumn(
        "is_rejected", col("reasons") != ""
    )
    written_df = stored(
        flagged_df, new_folder(spark, "checked"), partition_by=["is_rejected"]
    )
    return written_df.where("is_rejected").select(
        "feed", "pos", "recid", "banking_date", "reasons"
    )


def warehouse_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the exploded rate rows, which show why the table needs an upsert rather than an insert."""
    bank = BankTables(spark, folder)
    job = Job(
        bank.record(RATES),
        [Field("CR_BASIC_RATE", level=Level.VM), Field("FEE_AMT", level=Level.VS)],
        carry=["pos"],
    )
    rates_df = job.rows(bank.to_decode(RATES), bank.control(Dating.AT_DELIVERY)).dropna(
        subset=["recid", "banking_date"]
    )
    return duplicate_keys(rates_df, ["recid", "banking_date", "v_m", "v_s"])


def _load_pledges(bank: BankTables) -> WarehouseLoad:
    warehouse = create_warehouse_load(
        bank.spark, Job(bank.record(COLLATERAL), PLEDGE_FIELDS), flag_removed=True
    )
    warehouse.load(
        bank.feed(COLLATERAL), bank.control(Dating.AT_DELIVERY), RUN_TIMESTAMP
    )
    return warehouse


def _copy_stored_accounts(
    bank: BankTables, extra_fields: Sequence[Field] = ()
) -> WarehouseLoad:
    warehouse = create_warehouse_load(
        bank.spark, Job(bank.record(ACCOUNTS), [*ACCOUNT_TABLE_FIELDS, *extra_fields])
    )
    warehouse.table.replace(bank.stored_accounts())
    return warehouse
