"""Derive validity intervals, cell-level changes and list deltas from full-record change events.

Every function takes one feed's audited changes and compares each with the previous change to the same record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    explode,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from daybook.fields import Field
from daybook.functions import binary
from daybook.functions.arrays import let, group_consecutive
from daybook.functions.binary import Marks
from daybook.functions.text import null_text
from daybook.operators.envelope import CHANGE_ORDER, deduplicate_changes, is_delete
from daybook.operators.history import History, adjacent_value, row_count
from daybook.operators.newest import newest
from daybook.operators.records import PayloadRecord
from daybook.runtime.workspace import new_folder, stored
from daybook.sources.schemas import PAYLOAD


def build_history_intervals(
    changes_df: DataFrame, record: PayloadRecord, field_names: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity intervals per record, tracking the first value of each named field.

    ``to_scn`` is exclusive, and null for the current interval. A delete closes an interval without
    opening a new one. Changes with no commit SCN, and non-deletes that cannot be decoded, are skipped.
    """
    keyed_df = changes_df.dropna(subset="recid")
    history = History(keyed_df, ["recid"], ["commit_scn"])
    tracked_values = struct(
        *[record.scalar(name).alias(Field(name).column) for name in field_names]
    )
    valid_df = record.decode(keyed_df.dropna(subset="commit_scn")).where(
        record.is_decodable() | is_delete()
    )
    states_df = valid_df.select(
        "recid", *CHANGE_ORDER, when(~is_delete(), tracked_values).alias("state")
    )
    # Both windows and their range summaries read these rows; materialize them to decode only once.
    commits_df = stored(
        newest(states_df, ["recid", "commit_scn"], ["pos"]).drop("pos"),
        new_folder(changes_df.sparkSession, "states"),
    )

    lagged_df = history.annotate(
        commits_df, before=adjacent_value(col("state")), later=row_count(forward=True)
    )
    transitions_df = lagged_df.where(~col("state").eqNullSafe(col("before")))
    intervals_df = history.annotate(
        transitions_df,
        following=adjacent_value(struct("commit_scn", "later"), forward=True),
    )
    return intervals_df.where(col("state").isNotNull()).select(
        "recid",
        col("commit_scn").alias("from_scn"),
        col("following.commit_scn").alias("to_scn"),
        "state.*",
        (col("later") - coalesce("following.later", lit(-1))).alias("n_changes"),
    )


def with_edits(
    changes_df: DataFrame, record: PayloadRecord, carry: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated, decodable, non-delete changes with ``previous_pos`` and the ``edits`` since that change.

    ``edits`` holds ``place``, ``v_m``, ``v_s``, ``old_text`` and ``new_text`` for every cell that
    differs. Missing and empty cells compare as equal. Both columns are null on a record's first change.
    """
    keyed_df = changes_df.where(col("recid").isNotNull() & ~is_delete())
    history = History(keyed_df, ["recid"], CHANGE_ORDER)
    passthrough_cols = ["recid", *CHANGE_ORDER, *carry]
    decoded_df = record.decode(
        deduplicate_changes(
            keyed_df.select(*passthrough_cols, PAYLOAD), within=["recid"]
        )
    )
    valid_df = decoded_df.where(record.is_decodable()).select(
        *passthrough_cols, record.lines().alias("lines")
    )
    lagged_df = history.annotate(
        valid_df, before=adjacent_value(struct("pos", "lines"))
    )
    edits = _diff_versions(col("before.lines"), col("lines"), record)
    return lagged_df.select(
        *passthrough_cols, col("before.pos").alias("previous_pos"), edits.alias("edits")
    )


def get_cell_changes(changes_df: DataFrame, record: PayloadRecord) -> DataFrame:
    """Return the audit trail, with one row per change and edited cell."""
    change_cols = ["pos", "recid", "previous_pos"]
    # A plain inline makes the optimizer add a size filter, which would compute the edits two more times.
    edits_df = with_edits(changes_df, record).select(
        *change_cols, inline_outer("edits")
    )
    field_name = explode(record.names_at(col("place"))).alias("field_name")
    return edits_df.select(
        *change_cols, field_name, "v_m", "v_s", "old_text", "new_text"
    )


def compute_list_deltas(
    changes_df: DataFrame, delimiter: str = Marks.segment
) -> DataFrame:
    """Return the segments ``ADDED`` or ``REMOVED`` by each change to a binary list. A delete empties the list."""
    keyed_df = changes_df.dropna(subset="recid")
    history = History(keyed_df, ["recid"], CHANGE_ORDER)
    empty_array = array().cast("array<string>")
    texts = transform(
        binary.segments(col(PAYLOAD), delimiter),
        lambda segment: binary.decode_segment(segment),
    )
    members = coalesce(
        when(~is_delete(), array_except(texts, array(lit(""), null_text()))),
        empty_array,
    )
    members_df = deduplicate_changes(keyed_df, within=["recid"]).select(
        "pos", "recid", "commit_scn", members.alias("members")
    )
    lagged_df = history.annotate(members_df, before=adjacent_value(col("members")))

    previous_members = coalesce("before", empty_array)
    added = array_except("members", previous_members)
    removed = array_except(previous_members, "members")
    deltas = explode(create_map(lit("ADDED"), added, lit("REMOVED"), removed)).alias(
        "delta", "texts"
    )
    change_cols = ["pos", "recid", "commit_scn"]
    return lagged_df.select(*change_cols, deltas).select(
        *change_cols, explode("texts").alias("segment_text"), "delta"
    )


def _diff_versions(
    old_lines: Column, new_lines: Column, record: PayloadRecord
) -> Column:
    """Compute the cell-level diff of two record versions, parsing only the lines that differ."""

    def parse_unmatched_lines(
        lines: Column, other_lines: Column, is_new: bool
    ) -> Column:
        def tag_cell(cell: Column) -> Column:
            # Use a string key, because comparing nested structs inside a lambda is many times slower.
            cell_key = concat_ws(" ", cell.place, cell.m, cell.s)
            return struct(
                cell_key.alias("at"), lit(is_new).alias("is_new"), cell.alias("cell")
            )

        return transform(
            array_except(lines, other_lines),
            lambda line: let(record.cell_of(line), tag_cell),
        )

    def build_edit(cell_versions: Column) -> Column:
        old = cell_versions[0]
        new = element_at(cell_versions, -1)
        return struct(
            old.cell.place.alias("place"),
            old.cell.m.alias("v_m"),
            old.cell.s.alias("v_s"),
            when(~old.is_new & (old.cell.text != ""), old.cell.text).alias("old_text"),
            when(new.is_new & (new.cell.text != ""), new.cell.text).alias("new_text"),
        )

    diff_cells = concat(
        parse_unmatched_lines(old_lines, new_lines, is_new=False),
        parse_unmatched_lines(new_lines, old_lines, is_new=True),
    )
    edits = transform(group_consecutive(sort_array(diff_cells), "at"), build_edit)
    return F.filter(edits, lambda edit: ~edit.old_text.eqNullSafe(edit.new_text))
