"""Reconcile a warehouse table against its source feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, struct, when

from daybook.operators.constraints import fits_table
from daybook.operators.newest import newest
from daybook.plans.job import Job


def reconcile_table_with_feed(
    table: DataFrame, dated_changes: DataFrame, job: Job
) -> DataFrame:
    """Return one row per stored or expected key with its ``status``, both commit SCNs and the ``differing`` columns.

    The first matching status applies: ``FEED_ONLY`` or ``STORED_ONLY``; ``BEHIND`` or ``AHEAD`` if the stored SCN
    is lower or higher (nulls sort first); ``DIFFERENT`` if a field or the action differs; otherwise ``EQUAL``.
    """
    key_cols = ["recid", "banking_date", *(["v_m", "v_s"] if job.is_exploded else [])]
    compare_cols = [*job.columns, "commit_action"]
    values = struct("commit_scn", *[f"`{name}`" for name in compare_cols])
    feed_rows = job.replace(carry=["pos"]).shape(dated_changes.where(fits_table()))
    expected_df = newest(
        feed_rows.select(*key_cols, "commit_scn", "pos", values.alias("due")), key_cols
    ).select(*key_cols, "due")
    joined = table.select(*key_cols, values.alias("held")).join(
        expected_df, key_cols, "full"
    )

    actual, expected = col("held"), col("due")
    mismatched_cols = concat_ws(
        ",",
        *[
            when(~actual[name].eqNullSafe(expected[name]), name)
            for name in compare_cols
        ],
    )
    # Wrap the SCNs in arrays so that null compares as the lowest value.
    actual_scn = array(actual.commit_scn)
    expected_scn = array(expected.commit_scn)
    status = (
        when(actual.isNull(), "FEED_ONLY")
        .when(expected.isNull(), "STORED_ONLY")
        .when(actual_scn < expected_scn, "BEHIND")
        .when(actual_scn > expected_scn, "AHEAD")
        .when(mismatched_cols != "", "DIFFERENT")
        .otherwise("EQUAL")
    )
    differing = when(actual.isNotNull() & expected.isNotNull(), mismatched_cols)
    return joined.select(
        *key_cols,
        status.alias("status"),
        actual.commit_scn.alias("stored_scn"),
        expected.commit_scn.alias("feed_scn"),
        differing.alias("differing"),
    )
