"""Explode changes into one row per position, with tombstones for removed positions."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    inline,
    lit,
    shiftleft,
    shiftright,
    transform,
    when,
)

from daybook.operators.envelope import CHANGE_ORDER, DELETE, is_delete
from daybook.operators.history import History, adjacent_value

LIVE = "LIVE"
TOMBSTONE_SUFFIX = "_TOMBSTONE"
POSITION_COLUMNS = ("v_m", "v_s", "flag_status")
# The struct of raw field values on an exploded row; null for a tombstone.
POSITION = "_position"


class RowOrigin(StrEnum):
    """The reason an exploded row was emitted."""

    PRESENT = "PRESENT"
    REMOVED = "REMOVED"
    EMPTY = "EMPTY"


def explode_positions(changes: DataFrame, positions: Column) -> DataFrame:
    """Emit one row per element of ``positions``, or one tombstone at (1, 1) for a change without positions."""
    exploded = changes.withColumn(POSITION, explode_outer(positions))
    return with_position_columns(exploded, col(POSITION).m, col(POSITION).s)


def explode_with_removed(
    changes: DataFrame,
    positions: Column,
    history: History,
    existing_rows: DataFrame | None = None,
) -> DataFrame:
    """Explode like :func:`explode_positions`, adding tombstones for positions removed since the previous change.

    Args:
        changes: Deduplicated changes with audit columns.
        positions: The array of position structs for each change.
        history: The change order per ``recid``.
        existing_rows: Exploded rows from previous loads, used in place of the changes that produced them.
    """
    df = changes.withColumn("_own", positions)
    df = df.withColumn(
        "_keys",
        coalesce(transform("_own", lambda p: _key(p.m, p.s)), _empty_key_array()),
    )
    df = df.withColumn("_incoming", lit(True))
    if existing_rows is not None:
        df = df.unionByName(
            _stored_changes(existing_rows, changes), allowMissingColumns=True
        )
    with_previous = history.annotate(df, _before=adjacent_value(col("_keys"))).where(
        "_incoming"
    )

    removed = array_except(coalesce("_before", _empty_key_array()), "_keys")
    needs_empty_row = (array_size("_keys") == 0) & ~array_contains(
        removed, _key(lit(1), lit(1))
    )
    keys = concat(
        "_keys",
        removed,
        when(needs_empty_row, array(lit(None))).otherwise(_empty_key_array()),
    )
    # Current positions come first, so arrays_zip pads only the tombstones with null.
    current_positions = coalesce("_own", array()).alias(POSITION)
    exploded = with_previous.select(
        *changes.columns, inline(arrays_zip(keys.alias("_at"), current_positions))
    )
    m = shiftright("_at", 32).cast("int")
    s = col("_at").bitwiseAND(0xFFFFFFFF).cast("int")
    return with_position_columns(exploded, m, s, is_removed=col(POSITION).isNull())


def with_position_columns(
    rows: DataFrame, m: Column, s: Column, is_removed: Column | None = None
) -> DataFrame:
    """Add ``v_m``, ``v_s``, ``origin`` and ``flag_status``. A null ``m`` marks a change without positions."""
    origin = when(m.isNull(), RowOrigin.EMPTY.value)
    if is_removed is not None:
        origin = origin.when(is_removed, RowOrigin.REMOVED.value)
    origin = origin.otherwise(RowOrigin.PRESENT.value)
    return rows.withColumns(
        {
            "v_m": coalesce(m, lit(1)),
            "v_s": coalesce(s, lit(1)),
            "origin": origin,
            "flag_status": _flag_status(origin != RowOrigin.PRESENT.value),
        }
    )


def with_segment_columns(rows: DataFrame, segment_no: Column) -> DataFrame:
    """Add the position columns for a list split into segments. Segment 0 represents an empty list."""
    return rows.withColumns(
        {"v_m": segment_no, "v_s": lit(1), "flag_status": _flag_status(segment_no == 0)}
    )


def marker_recid() -> Column:
    """Return an exploded row's ``recid``, with ``TOMBSTONE_SUFFIX`` appended for tombstones."""
    return when(
        col(POSITION).isNull(), concat("recid", lit(TOMBSTONE_SUFFIX))
    ).otherwise(col("recid"))


def _flag_status(is_tombstone: Column) -> Column:
    return when(is_tombstone | is_delete(), DELETE).otherwise(LIVE)


def _stored_changes(existing_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Collect the live position keys per stored change of the incoming records, excluding redelivered changes."""
    change_key = ["recid", *CHANGE_ORDER]
    live_key = when(col("flag_status") == LIVE, _key(col("v_m"), col("v_s")))
    affected_rows = existing_rows.join(
        changes.select("recid").distinct(), "recid", "left_semi"
    )
    stored_changes = affected_rows.groupBy(*change_key).agg(
        collect_set(live_key).alias("_keys")
    )
    return stored_changes.join(changes.select("pos"), "pos", "left_anti")


def _key(m: Column, s: Column) -> Column:
    """Pack a position into a long, because array set operations hash numbers but compare structs pairwise."""
    return shiftleft(m.cast("long"), 32) + s


def _empty_key_array() -> Column:
    return array().cast("array<bigint>")
