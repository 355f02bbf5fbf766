"""Jobs that derive the source tables' current state, history and relationships from the change feeds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from daybook.analysis import balances, links, versions
from daybook.fields import Field, Level
from daybook.jobs.bank import (
    ACCOUNTS,
    COLLATERAL,
    ENTRIES,
    MONEY_TYPE,
    RATES,
    BankTables,
)
from daybook.jobs.warehouse import PLEDGE_FIELDS
from daybook.operators.control import Dating
from daybook.operators.envelope import CHANGE_ORDER
from daybook.operators.newest import latest_live_records
from daybook.plans.job import Job
from daybook.runtime.workspace import new_folder, stored
from daybook.sources.schemas import PAYLOAD

BALANCE_FIELD = Field("WORKING_BALANCE", MONEY_TYPE)


def account_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Write a current snapshot of the account table, rebuilt from its change feed."""
    bank = BankTables(spark, folder)
    fields = [
        Field("CUSTOMER"),
        Field("CATEGORY", "int"),
        Field("CURRENCY"),
        BALANCE_FIELD,
    ]
    state_df = _decode_live_values(
        bank, ACCOUNTS, fields, carry=["recid", "commit_scn", "commit_ts"]
    )
    # Count changes separately so that payloads are shuffled only once, after partial aggregation.
    counts_df = (
        bank.feed(ACCOUNTS)
        .groupBy("recid")
        .agg(count_distinct("pos").alias("n_changes"))
    )
    columns = [
        "recid",
        *[field.column for field in fields],
        "commit_scn",
        "commit_ts",
        "n_changes",
    ]
    return stored(
        state_df.join(counts_df, "recid").select(*columns),
        new_folder(spark, "snapshot"),
    )


def account_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of each account's customer, category and currency, as commit SCN intervals."""
    bank = BankTables(spark, folder)
    intervals_df = versions.build_history_intervals(
        bank.audited(ACCOUNTS),
        bank.record(ACCOUNTS),
        ["CUSTOMER", "CATEGORY", "CURRENCY"],
    )
    return stored(intervals_df, new_folder(spark, "history"))


def field_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells modified by each account change, with their old and new values."""
    bank = BankTables(spark, folder)
    return versions.get_cell_changes(bank.audited(ACCOUNTS), bank.record(ACCOUNTS))


def entry_list_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries added or removed by each change to an entry list."""
    return versions.compute_list_deltas(BankTables(spark, folder).audited(ENTRIES))


def daily_balance_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute end-of-day balance totals by banking date and currency."""
    bank = BankTables(spark, folder)
    job = Job(bank.record(ACCOUNTS), [Field("CURRENCY"), BALANCE_FIELD], carry=["pos"])
    return balances.compute_daily_balance_totals(
        job.rows(bank.to_decode(ACCOUNTS), bank.control(Dating.AT_DELIVERY))
    )


def applicable_rate_tier(
    spark: SparkSession, folder: str, day: date = date(2024, 3, 25)
) -> DataFrame:
    """Return the interest tier for each live account's balance, using the rate condition effective on ``day``."""
    bank = BankTables(spark, folder)
    fields = [
        Field("CR_BASIC_RATE", level=Level.VM),
        Field("CR_LIMIT_AMT", MONEY_TYPE, level=Level.VM),
    ]
    conditions_df = balances.get_effective_conditions(
        _get_live_changes(bank, RATES), day
    )
    tiers_df = Job(bank.record(RATES), fields, carry=["account", "recid"]).values(
        conditions_df
    )
    return balances.get_applicable_tiers(
        _decode_live_values(bank, ACCOUNTS, [BALANCE_FIELD]), tiers_df
    )


def collateral_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute collateral coverage per account, including pledges to deleted or unknown accounts."""
    bank = BankTables(spark, folder)
    pledges_df = _decode_live_values(
        bank, COLLATERAL, [Field("NOMINAL_VALUE", MONEY_TYPE), *PLEDGE_FIELDS]
    )
    return balances.compute_collateral_coverage(
        pledges_df, _decode_live_values(bank, ACCOUNTS, [BALANCE_FIELD])
    )


def master_account_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Find each live account's root master account, flagging accounts whose parent chain reaches a cycle."""
    accounts_df = _decode_live_values(
        BankTables(spark, folder), ACCOUNTS, [Field("MASTER_ACCOUNT")]
    )
    return links.find_hierarchy_roots(accounts_df, parent="master_account")


def collateral_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group live collateral records into connected components linked by shared accounts."""
    bank = BankTables(spark, folder)
    record = bank.record(COLLATERAL)
    collateral_df = record.decode(_get_live_changes(bank, COLLATERAL)).withColumn(
        "accounts", record.entries("ACCOUNT_NO")
    )
    return links.find_connected_components(collateral_df, "accounts").toDF(
        "recid", "group_id", "n_collaterals", "n_accounts"
    )


def _get_live_changes(bank: BankTables, feed: str) -> DataFrame:
    return latest_live_records(
        bank.audited(feed).select(
            "recid", *CHANGE_ORDER, "commit_action", "commit_ts", PAYLOAD
        )
    )


def _decode_live_values(
    bank: BankTables,
    feed: str,
    fields: Sequence[Field],
    carry: Sequence[str] = ("recid",),
) -> DataFrame:
    return Job(bank.record(feed), fields, carry=carry).values(
        _get_live_changes(bank, feed)
    )
