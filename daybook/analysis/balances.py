"""Banking metrics computed across decoded feeds: daily balances, interest tiers and collateral coverage."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from daybook.functions.convert import parse_date
from daybook.functions.text import token
from daybook.operators.envelope import CHANGE_ORDER, is_delete
from daybook.operators.newest import newest
from daybook.operators.positions import LIVE
from daybook.runtime.workspace import new_folder, stored


def compute_daily_balance_totals(sink_rows: DataFrame) -> DataFrame:
    """Compute end-of-day account counts and balances per banking date and currency, forward-filling unchanged accounts.

    ``sink_rows`` are dated sink rows with ``pos``, ``currency`` and ``working_balance``. To avoid one row
    per account per date, each account state emits a positive delta on its own date and a negative delta
    on the next state's date. The running totals are computed over the daily sums of these deltas.
    """
    currency = when(~is_delete(), col("currency")).alias("currency")
    valid_rows = sink_rows.dropna(subset=["recid", "banking_date"])
    states = newest(
        valid_rows.select(
            "recid", "banking_date", *CHANGE_ORDER, currency, "working_balance"
        ),
        ["recid", "banking_date"],
    )
    # After deduplication, an account has one state per banking date regardless of its number of changes.
    intervals = states.withColumn(
        "until",
        lead("banking_date").over(Window.partitionBy("recid").orderBy("banking_date")),
    )
    deltas = intervals.select(
        "currency",
        "working_balance",
        inline(
            array(
                _signed_day_struct("banking_date", 1), _signed_day_struct("until", -1)
            )
        ),
    )
    daily_deltas = deltas.dropna(subset="day").groupBy("currency", "day")
    daily_deltas = daily_deltas.agg(
        F.sum("sign").alias("accounts"),
        count_if(col("sign") > 0).alias("changed"),
        F.sum(col("working_balance") * col("sign")).alias("balance"),
    )
    daily_deltas = stored(
        daily_deltas, new_folder(sink_rows.sparkSession, "balance-moves")
    )

    currency_window = Window.partitionBy("currency").orderBy("day")
    running_totals = daily_deltas.dropna(subset="currency").select(
        "*",
        F.sum("accounts").over(currency_window).alias("n_accounts"),
        zeroifnull(F.sum("balance").over(currency_window))
        .cast("decimal(28,2)")
        .alias("total_balance"),
        lead("day").over(currency_window).alias("next_day"),
    )
    calendar = daily_deltas.agg(collect_set("day")).scalar()
    fill_dates = F.filter(
        "calendar",
        lambda day: (day >= col("day")) & coalesce(day < col("next_day"), lit(True)),
    )
    filled = (
        running_totals.where(col("n_accounts") > 0)
        .withColumn("calendar", calendar)
        .withColumn("banking_date", explode(fill_dates))
    )
    n_changed = when(col("banking_date") == col("day"), col("changed")).otherwise(0)
    return filled.select(
        "banking_date",
        "currency",
        "n_accounts",
        n_changed.alias("n_changed"),
        "total_balance",
    )


def get_effective_conditions(conditions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the latest rate condition per ``account`` on or before ``as_of_date``. Ids are ``account-yyyyMMdd``."""
    id_parts = {
        "account": token(col("recid"), "-", 1),
        "effective": parse_date(token(col("recid"), "-", 2)),
    }
    return newest(
        conditions.withColumns(id_parts).where(col("effective") <= lit(as_of_date)),
        ["account"],
        ["effective", "recid"],
    )


def get_applicable_tiers(accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each account's lowest interest tier whose limit is null (unbounded) or at least its balance.

    Args:
        accounts: One row per ``recid``, with its ``working_balance``.
        tiers: The exploded rows of one condition per ``account``, with ``cr_limit_amt`` and ``cr_basic_rate``.
    """
    tier = when(
        col("flag_status") == LIVE, struct("v_m", "cr_limit_amt", "cr_basic_rate")
    )
    candidate_tiers = tiers.select(
        col("account").alias("recid"),
        col("recid").alias("rate_recid"),
        tier.alias("tier"),
    )
    balance = col("working_balance")
    is_within_limit = coalesce("tier.cr_limit_amt", balance) >= balance
    by_account = accounts.join(candidate_tiers, "recid", "left").groupBy(
        "recid", "working_balance", "rate_recid"
    )
    return by_account.agg(
        F.min(when(is_within_limit, col("tier"))).alias("tier")
    ).select("recid", "working_balance", "rate_recid", "tier.*")


def compute_collateral_coverage(pledges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the exact pledged value per account and flag whether the account is live.

    Args:
        pledges: Exploded collateral rows with ``recid``, ``account_no``, ``nominal_value`` and ``share_pct``.
        accounts: The live accounts: ``recid`` and ``working_balance``.
    """
    pledged_value = col("nominal_value") * col("share_pct") * lit(Decimal("0.01"))
    coverage = pledges.dropna(subset="account_no").groupBy("account_no")
    coverage = coverage.agg(
        count("*").alias("n_pledges"),
        count_distinct("recid").alias("n_collaterals"),
        zeroifnull(F.sum(pledged_value)).cast("decimal(38,6)").alias("cover_amount"),
    )
    live_accounts = accounts.select(
        col("recid").alias("account_no"),
        lit(True).alias("account_live"),
        "working_balance",
    )
    return coverage.join(live_accounts, "account_no", "left").fillna(
        {"account_live": False}
    )


def _signed_day_struct(date_col: str, sign: int) -> Column:
    return struct(col(date_col).alias("day"), lit(sign).alias("sign"))
