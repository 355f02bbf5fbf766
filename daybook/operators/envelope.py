"""The CDC envelope: stage column names, typed audit columns and processing timestamps."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, date_format, lit

from daybook.functions.convert import (
    AUDIT_TIME_PATTERN,
    micros_between,
    parse_timestamp,
    to_long,
)

DELETE = "D"
# A record's changes are ordered by commit SCN, nulls first, then by position in the capture log.
CHANGE_ORDER = ("commit_scn", "pos")

# The envelope columns of a published stage, and the leading columns of every sink row.
STAGE_COLUMNS = (
    "rowkey",
    "lookup_key",
    "recid",
    "op_ts",
    "rep_ts",
    "current_ts",
    "table_name",
    "commit_scn",
    "commit_action",
)
SINK_COLUMNS = (
    *STAGE_COLUMNS[:6],
    "commit_ts",
    "replicat_ts",
    "stream_ts",
    *STAGE_COLUMNS[6:],
)

_STAGE_NAMES = {
    "current_ts": "rep_ts",
    "src_table": "table_name",
    "scn": "commit_scn",
    "op_type": "commit_action",
}


def normalize_envelope(changes: DataFrame) -> DataFrame:
    """Copy a raw feed's envelope columns to their stage names. A published stage is returned unchanged.

    The raw columns are retained until a job's final projection, so rejected changes can be stored as delivered.
    """
    if "rep_ts" in changes.columns:
        return changes
    return changes.withColumns(
        {stage_name: col(raw_name) for raw_name, stage_name in _STAGE_NAMES.items()}
    )


def with_audit(changes: DataFrame) -> DataFrame:
    """Add a numeric ``commit_scn``, ``commit_ts`` and the delivery time ``replicat_ts`` to a feed or stage."""
    return normalize_envelope(changes).withColumns(_audit_columns())


def with_clock(rows: DataFrame, processing_time: datetime | None = None) -> DataFrame:
    """Add the processing time (default: now) as the string ``current_ts`` and the timestamp ``stream_ts``."""
    if processing_time is None:
        formatted_ts = date_format(current_timestamp(), AUDIT_TIME_PATTERN)
    else:
        formatted_ts = lit(processing_time.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return rows.withColumns(
        {"current_ts": formatted_ts, "stream_ts": formatted_ts.cast("timestamp_ntz")}
    )


def is_delete() -> Column:
    """Return whether a change is a delete; false for a null action."""
    return col("commit_action").eqNullSafe(DELETE)


def lag_micros() -> Column:
    """Return the lag from ``commit_ts`` to ``replicat_ts`` in microseconds. Clock skew can make it negative."""
    return micros_between(col("commit_ts"), col("replicat_ts"))


def deduplicate_changes(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate changes by ``pos``, since delivery is at-least-once.

    Include ``feed`` in ``within`` when feeds are mixed, and any column whose filters should be pushed down.
    """
    return changes.dropDuplicates([*within, "pos"])


@cache
def _audit_columns() -> dict[str, Column]:
    """Build the audit column expressions. Cached because a stream uses them in every micro-batch."""
    return {
        "commit_scn": to_long(col("commit_scn")),
        "commit_ts": parse_timestamp(col("op_ts"), AUDIT_TIME_PATTERN),
        "replicat_ts": parse_timestamp(col("rep_ts"), AUDIT_TIME_PATTERN),
    }
