"""Flag removed positions in a date-keyed table from a stream of possibly out-of-order changes.

A change's tombstones depend on the previous change, so a late arrival can add or retract the next
change's tombstones, and retracting one can restore an older row. The table alone lacks that history.
Each batch's decoded rows are therefore appended to a journal, and the table rows for the affected
records and dates are recomputed from it. Nothing is decoded twice.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    flatten,
    greatest,
    inline_outer,
    lit,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from daybook.fields import DeclarationError, Level
from daybook.operators.constraints import fits_table
from daybook.operators.envelope import CHANGE_ORDER, DELETE, with_audit
from daybook.operators.history import RANGE, History, adjacent_value
from daybook.operators.newest import newest
from daybook.operators.positions import POSITION_COLUMNS, RowOrigin
from daybook.operators.skew import semi_join
from daybook.plans.load import WarehouseLoad
from daybook.runtime.threads import run_concurrently
from daybook.runtime.workspace import cached
from daybook.sinks.batches import BatchFolder, StreamBatch
from daybook.sinks.table import IS_STORED
from daybook.sources.changes import repartition_if_few_splits
from daybook.streaming.writers import ReadControl, for_each_batch

_RECORD_DAY_KEY = ["recid", "banking_date"]


def to_warehouse_with_removals(
    changes: DataFrame,
    load: WarehouseLoad,
    control: ReadControl,
    journal: BatchFolder,
    clock: datetime | None = None,
) -> DataStreamWriter:
    """Keep the Parquet table of ``load`` consistent with all changes received, regardless of batching.

    Each change produces its own rows plus a tombstone for each position removed since the record's previous change.
    Dropped and rejected changes are ignored when determining the previous change.
    """
    if not load.job.has_positions:
        raise DeclarationError(
            "only a job with VM or VS fields has positions to remove"
        )
    job = load.job.replace(carry=["pos", "origin"])

    def write_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        if load.table.has_applied(batch_id):
            return
        date_lookup = control()
        dated = date_lookup.date(with_audit(batch_df))
        to_decode = date_lookup.date(with_audit(repartition_if_few_splits(batch_df)))
        decoded = job.shape(to_decode.where(fits_table()), clock).withColumn(
            "time_update", col("stream_ts")
        )
        decoded = decoded.select(*[f"`{name}`" for name in load.columns], *job.carry)
        steps = [
            lambda: journal.append(decoded, batch_id),
            lambda: load.set_aside(dated, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, steps)
        with _journal_entries(journal, batch_id) as entries:
            _refresh_record_days(load, entries, batch_id)

    return for_each_batch(changes, write_batch)


@contextmanager
def _journal_entries(
    journal: BatchFolder, batch_id: StreamBatch
) -> Iterator[DataFrame]:
    """Yield a batch's journal rows, flagged ``_is_due`` for refresh, plus other batches' rows for the same records."""
    current_batch = journal.read(batch_id).withColumn("_is_due", lit(True))
    other_batches = journal.read_others(batch_id)
    if other_batches is None:
        yield current_batch
    else:
        with cached(current_batch.select("recid").distinct()) as record_ids:
            matched = semi_join(other_batches, record_ids, "recid", spread_by="pos")
            yield matched.withColumn("_is_due", lit(False)).unionByName(current_batch)


def _refresh_record_days(
    load: WarehouseLoad, entries: DataFrame, batch_id: StreamBatch
) -> None:
    """Replace the rows for every (record, date) that contains a new change or its immediate successor."""
    multivalue_columns = [
        field.column for field in load.job.fields if field.level is not Level.SV
    ]
    per_position_columns = [*POSITION_COLUMNS, "origin", *multivalue_columns]
    per_change_columns = entries.drop(*per_position_columns, "pos", "_is_due").columns
    # A duplicate of a change may arrive in a later batch. Keep the earliest entry.
    first_entry = min_by(
        _struct(per_change_columns), struct("stream_ts", "banking_date")
    )
    by_change = entries.groupBy("pos").agg(
        first_entry.alias("_change"),
        collect_set(_struct(per_position_columns)).alias("_own"),
        F.max("_is_due").alias("_is_due"),
    )
    with cached(by_change.select("*", "_change.*").drop("_change")) as changes:
        # Tombstones have a null origin, so a change's own row at the same position takes precedence.
        latest = newest(
            _rows_with_tombstones(changes),
            load.key,
            [*CHANGE_ORDER, "origin"],
            _any_due=F.max("_is_due"),
        )
        affected = latest.withColumn(
            "_is_due", F.max("_any_due").over(Window.partitionBy(*_RECORD_DAY_KEY))
        ).where("_is_due")
        with cached(affected.drop("_is_due", "_any_due", "origin")) as rows:
            load.table.merge(rows, _replace_record_days, by="recid", batch=batch_id)


def _rows_with_tombstones(changes: DataFrame) -> DataFrame:
    """Return each change's rows plus tombstones for the previous change's positions, on potentially affected dates."""
    row_type = changes.schema["_own"].dataType.elementType

    def to_tombstone(row: Column) -> Column:
        nulls = [lit(None)] * (len(row_type) - len(POSITION_COLUMNS))
        return struct(row.v_m, row.v_s, lit(DELETE), *nulls).cast(row_type)

    present_rows = F.filter("_own", lambda row: row.origin == RowOrigin.PRESENT.value)
    lag_input = struct(
        transform(present_rows, to_tombstone).alias("tombstones"), "_is_due"
    )
    history = History(changes, ["recid"], CHANGE_ORDER)
    with_previous = history.annotate(
        changes, keep_placed=True, _before=adjacent_value(lag_input)
    )
    candidates = _filter_from_first_affected_date(
        with_previous.withColumn("_is_due", greatest("_is_due", "_before._is_due")),
        history,
    )
    rows = flatten(array_compact(array("_own", "_before.tombstones")))
    return candidates.select("*", inline_outer(rows)).drop("_own", "_before", RANGE)


def _filter_from_first_affected_date(changes: DataFrame, history: History) -> DataFrame:
    """Drop rows before each record's first affected date. Hot keys span multiple tasks, so all their dates are kept."""
    first_affected_date = F.min(when(col("_is_due"), col("banking_date"))).over(
        Window.partitionBy(*history.placement)
    )
    may_be_affected = history.is_hot() | (col("banking_date") >= first_affected_date)
    return changes.withColumn("_keep", may_be_affected).where("_keep").drop("_keep")


def _struct(names: list[str]) -> Column:
    return struct(*[f"`{name}`" for name in names])


def _replace_record_days(rivals: DataFrame) -> DataFrame:
    is_unaffected = F.min(IS_STORED).over(Window.partitionBy(*_RECORD_DAY_KEY))
    return (
        rivals.withColumn("_keep", ~col(IS_STORED) | is_unaffected)
        .where("_keep")
        .drop("_keep")
    )
