"""Not-null, length and key constraints of the warehouse tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, nullif, when

from daybook.sources.schemas import ENVELOPE, PAYLOAD

# Maximum lengths of the warehouse's string columns, in characters.
MAX_LENGTHS = {"recid": 200, "commit_action": 255, "flag_status": 255}


def constraint_violations() -> dict[str, Column]:
    """Map each reject reason to the predicate that detects it on a change with a banking date."""
    return {
        "RECID_NULL": col("recid").isNull(),
        "RECID_TOO_LONG": _exceeds_max_length("recid"),
        "ACTION_TOO_LONG": _exceeds_max_length("commit_action"),
        "DATE_NULL": col("banking_date").isNull(),
    }


@cache
def fits_table() -> Column:
    """Return whether a dated change, or a sink row derived from it, violates no constraint."""
    is_valid = lit(True)
    for is_violated in constraint_violations().values():
        is_valid &= ~is_violated
    return is_valid


def delivered_columns(changes: DataFrame, extra: Sequence[str] = ()) -> list[str]:
    """Return the quoted names of the ``extra`` columns, then the source columns, skipping any that are absent."""
    return [
        f"`{name}`"
        for name in dict.fromkeys([*extra, *ENVELOPE, PAYLOAD])
        if name in changes.columns
    ]


def with_reject_reasons(
    changes: DataFrame, extra: Sequence[str] = (), extra_reasons: Column | None = None
) -> DataFrame:
    """Select the source columns, banking date and reject ``reasons``, with ``extra_reasons`` appended."""
    reasons = [
        when(is_violated, reason)
        for reason, is_violated in constraint_violations().items()
    ]
    reasons += [] if extra_reasons is None else [nullif(extra_reasons, lit(""))]
    return changes.select(
        *delivered_columns(changes, extra),
        "banking_date",
        concat_ws(",", *reasons).alias("reasons"),
    )


def duplicate_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate keys in these sink rows, with their row count, change count and SCN range."""
    per_change = rows.groupBy(*key_columns, "pos").agg(
        count("*").alias("n_rows"), F.max("commit_scn").alias("scn")
    )
    per_key = per_change.groupBy(*key_columns).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_changes"),
        F.min("scn").alias("min_scn"),
        F.max("scn").alias("max_scn"),
    )
    return per_key.where(col("n_rows") > 1)


def _exceeds_max_length(column: str) -> Column:
    return col(column).isNotNull() & (length(column) > MAX_LENGTHS[column])
