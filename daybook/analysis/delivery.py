"""Reports on change delivery and date assignment: dropped, missing, late, out-of-order and stale data.

Unless noted otherwise, ``changes`` are changes with audit columns and a ``feed`` column. Only
envelope columns are used, so the payload column can be pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    inline,
    lag,
    max_by,
    shiftright,
    sort_array,
    struct,
    transform,
    trim,
    upper,
    when,
)

from daybook.operators.constraints import fits_table
from daybook.operators.control import Control
from daybook.operators.envelope import CHANGE_ORDER, is_delete
from daybook.operators.history import History, preceding_max
from daybook.operators.newest import newest
from daybook.operators.positions import LIVE
from daybook.sources.literals import literal_rows

# Version numbers are bucketed into blocks of 2 ** 12 to bound the size of each group.
_BLOCK_BITS = 12


def find_unmatched_changes(changes: DataFrame, control: Control) -> DataFrame:
    """Return the changes that the control join drops because their lookup key has no control row."""
    joined = control.join_current(changes, col("lookup_key"), "left")
    return joined.where(col("control").isNull()).drop("control")


def summarize_unmatched_keys(unmatched: DataFrame, control: Control) -> DataFrame:
    """Count unmatched changes per feed and lookup key, and flag keys that match once trimmed and uppercased."""
    key_cols = ["feed", "lookup_key"]
    per_change = unmatched.groupBy(*key_cols, "recid", "pos", "commit_scn").count()
    per_key = per_change.groupBy(*key_cols).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_changes"),
        count_distinct("recid").alias("n_records"),
        F.min("commit_scn").alias("min_scn"),
        F.max("commit_scn").alias("max_scn"),
    )
    joined = control.join_current(per_key, upper(trim("lookup_key")), "left")
    return joined.withColumn("is_near_match", col("control").isNotNull()).drop(
        "control"
    )


def reconcile_load(
    changes: DataFrame, feeds: Sequence[str], control: Control
) -> DataFrame:
    """Count each feed's delivered rows by load outcome: duplicate, unmatched, rejected, superseded or stored."""
    change_cols = [
        "feed",
        "pos",
        "lookup_key",
        "recid",
        "commit_scn",
        "commit_action",
        "replicat_ts",
    ]
    dated_changes = control.date(
        changes.groupBy(*change_cols).count(), keep_unmatched=True
    )
    # Changes that are not loaded are grouped under a null key and only counted.
    table_key = [
        when(fits_table(), col(name)).alias(name) for name in ("recid", "banking_date")
    ]
    per_key = dated_changes.groupBy(*table_key, "feed").agg(
        F.sum("count").alias("rows"),
        count("*").alias("changes"),
        count_if(col("control").isNull()).alias("unmatched"),
        max_by(is_delete(), struct(*CHANGE_ORDER)).alias("ends_deleted"),
    )
    is_stored = col("recid").isNotNull()
    totals = per_key.groupBy("feed").agg(
        F.sum("rows").alias("n_rows"),
        F.sum(col("rows") - col("changes")).alias("n_copies"),
        F.sum("unmatched").alias("n_unmatched"),
        F.sum(when(~is_stored, col("changes") - col("unmatched"))).alias("n_rejected"),
        F.sum(when(is_stored, col("changes") - 1)).alias("n_superseded"),
        count_if(is_stored).alias("n_stored"),
        count_if(is_stored & col("ends_deleted")).alias("n_stored_deletes"),
    )
    all_feeds = literal_rows(
        changes.sparkSession, [[feed] for feed in feeds], "feed string"
    )
    return all_feeds.join(totals, "feed", "left").fillna(0)


def find_misdated_changes(changes: DataFrame, control: Control) -> DataFrame:
    """Return one feed's changes whose date from ``control`` differs from that opened by the last close before commit."""
    booked = (
        control.date(changes)
        .withColumnRenamed("banking_date", "booked_date")
        .drop("control")
    )
    joined = control.join_last_close(booked).withColumn(
        "due_date", col("control.today_date")
    )
    misdated = joined.where(col("booked_date") != col("due_date"))
    days_off = datediff("booked_date", "due_date").alias("days_off")
    return misdated.select(
        "pos", "recid", "lookup_key", "commit_scn", "booked_date", "due_date", days_off
    ).distinct()


def find_out_of_order_changes(changes: DataFrame) -> DataFrame:
    """Return changes captured after a later commit of the same record, which a last-write-wins loader would keep."""
    keyed_changes = changes.select("feed", "pos", "recid", "commit_scn").dropna(
        subset="recid"
    )
    history = History(keyed_changes, ["feed", "recid"], ["pos"])
    annotated = history.annotate(
        keyed_changes.dropna().distinct(),
        highest_earlier_scn=preceding_max(col("commit_scn")),
    )
    return annotated.where(col("commit_scn") < col("highest_earlier_scn"))


def find_version_gaps(versions: DataFrame, version_col: str) -> DataFrame:
    """Return the ranges of integers missing between the values of ``version_col`` for each ``recid``.

    Gaps within a block are found in the block's aggregated array. Only each block's min and max go
    through the window, so a record with millions of versions contributes just a few hundred rows to it.
    """
    version = col(version_col).cast("long")
    blocks = (
        versions.dropna(subset="recid")
        .groupBy("recid", shiftright(version, _BLOCK_BITS).alias("block"))
        .agg(sort_array(collect_set(version)).alias("seen"))
    )
    seen = col("seen")
    intra_block_pairs = blocks.select(
        "recid",
        inline(
            transform(seen, lambda after, i: _bounds_struct(get(seen, i - 1), after))
        ),
    )
    block_bounds = blocks.select(
        "recid", "block", array_min(seen).alias("low"), array_max(seen).alias("high")
    )
    prev_block_max = lag("high").over(Window.partitionBy("recid").orderBy("block"))
    inter_block_pairs = block_bounds.select(
        "recid", prev_block_max.alias("before"), col("low").alias("after")
    )
    before, after = col("before"), col("after")
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .where(after - before > 1)
        .select(
            "recid",
            (before + 1).alias("first_missing"),
            (after - 1).alias("last_missing"),
            (after - before - 1).alias("n_missing"),
        )
    )


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Return one row per source transaction across all feeds, with its size, commit SCN and delivery time range."""
    transaction_changes = changes.select(
        "xid",
        "feed",
        "pos",
        "recid",
        "commit_scn",
        "replicat_ts",
        is_delete().alias("is_delete"),
    )
    by_transaction = transaction_changes.dropna(subset="xid").distinct().groupBy("xid")
    return by_transaction.agg(
        count("*").alias("n_changes"),
        array_size(collect_set("feed")).cast("long").alias("n_feeds"),
        count_distinct("feed", "recid").alias("n_records"),
        count_if("is_delete").alias("n_deletes"),
        F.max("commit_scn").alias("commit_scn"),
        F.min("replicat_ts").alias("first_delivery"),
        F.max("replicat_ts").alias("last_delivery"),
    )


def summarize_close_window_activity(changes: DataFrame, control: Control) -> DataFrame:
    """Count one feed's changes committed during each close-of-business (COB) window."""
    cob_changes = control.join_in_force(changes, col("commit_ts")).where(
        ~col("control.is_cob_completed")
    )
    deduplicated = cob_changes.select(
        "control.update_id", "pos", "recid", is_delete().alias("is_delete")
    ).distinct()
    counts = deduplicated.groupBy("update_id").agg(
        count("*").alias("n_changes"),
        count_distinct("recid").alias("n_records"),
        count_if("is_delete").alias("n_deletes"),
    )
    cob_periods = control.periods().where(~col("is_cob_completed"))
    windows = cob_periods.select("update_id", control.key, "valid_from", "valid_until")
    windows = windows.toDF("update_id", "lookup_key", "window_start", "window_end")
    return windows.join(counts, "update_id", "left").fillna(0)


def find_stale_live_positions(sink_rows: DataFrame) -> DataFrame:
    """Find exploded sink rows (with ``pos``) that an upsert leaves live although the day's latest change omits them."""
    key_cols = ["recid", "banking_date", "v_m", "v_s"]
    projected = sink_rows.dropna(subset=key_cols[:2]).select(
        *key_cols, *CHANGE_ORDER, "flag_status", is_delete().alias("deletes")
    )
    # Every row of the latest change survives deduplication, so the window only needs one row per position.
    latest_change = F.max(struct(*CHANGE_ORDER, "deletes")).over(
        Window.partitionBy("recid", "banking_date")
    )
    upserted = newest(projected, key_cols).withColumn("last", latest_change)
    stale = upserted.where(
        (col("flag_status") == LIVE) & (col("pos") != col("last.pos"))
    )
    return stale.select(
        *key_cols,
        col("pos").alias("stale_pos"),
        col("last.pos").alias("newest_pos"),
        when(col("last.deletes"), "DELETED").otherwise("SHRUNK").alias("cause"),
    )


def _bounds_struct(before: Column, after: Column) -> Column:
    return struct(before.alias("before"), after.alias("after"))
