"""Load a job's sink rows into a keyed warehouse table."""

import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, struct, when

from daybook.fields import Field, check_reserved_names
from daybook.operators.constraints import (
    delivered_columns,
    fits_table,
    with_reject_reasons,
)
from daybook.operators.control import Control
from daybook.operators.envelope import CHANGE_ORDER, is_delete, with_audit
from daybook.operators.newest import newest
from daybook.operators.positions import LIVE
from daybook.plans.job import Job
from daybook.runtime.session import cores
from daybook.runtime.threads import run_concurrently
from daybook.runtime.workspace import cached, new_folder, stored
from daybook.sinks.batches import BatchFolder, BatchId, StreamBatch
from daybook.sinks.database import WIDTH, DatabaseTable
from daybook.sinks.table import BUCKET, ParquetTable
from daybook.sources.changes import has_few_splits, repartition_if_few_splits
from daybook.sources.schemas import ENVELOPE

# Columns of a dated change that are not needed to build its table row or to order the record's changes.
_UNSTORED_COLUMNS = {*ENVELOPE, "rep_ts", "table_name", "control"} - {"recid", "pos"}


@dataclass
class WarehouseLoad:
    """Maintains a table with one row per record and banking date, and per position if the job is exploded.

    Each row takes all its values from the latest change for its key. Deletes are stored like any other
    change. Loads are idempotent and can run in any order.

    Attributes:
        job: The job whose fields are stored alongside the fixed key and audit columns.
        table: The target table, created by the first load.
        rejects: Destination for changes that violate table constraints, stored as delivered with reject reasons.
        order: The columns that determine which change is the latest. They are also stored.
        flag_removed: Also flag the positions that a change removes from its record. This is exact
            within a load, and across loads as long as each record's changes arrive in order.
            For out-of-order changes, use ``streaming.removals``.
    """

    job: Job
    table: ParquetTable | DatabaseTable
    rejects: BatchFolder
    order: Sequence[str] = CHANGE_ORDER
    flag_removed: bool = False

    def __post_init__(self) -> None:
        check_reserved_names(self.job.columns, ["time_update", BUCKET, *self.order])

    @property
    def key(self) -> list[str]:
        """The table's primary key."""
        return [
            "recid",
            "banking_date",
            *(["v_m", "v_s"] if self.job.is_exploded else []),
        ]

    @property
    def columns(self) -> list[str]:
        """The table's columns, excluding those used only as tie-breakers between changes."""
        position, status = (
            (["v_m", "v_s"], ["flag_status"]) if self.job.is_exploded else ([], [])
        )
        ts_cols = ["commit_ts", "replicat_ts", "stream_ts", "time_update"]
        return [
            "recid",
            *position,
            *self.job.columns,
            "commit_scn",
            "commit_action",
            *status,
            *ts_cols,
            "banking_date",
        ]

    @property
    def has_widths(self) -> bool:
        """Whether a change can also be rejected for exceeding a field's length limit, which requires decoding it."""
        return bool(self._widths)

    @property
    def needs_envelope(self) -> bool:
        """Whether a field may read the envelope or control row, or cause a reject that is stored as delivered."""
        return self.has_widths or any(
            not isinstance(f, Field) or f.transform or f.wrap for f in self.job.fields
        )

    def trimmed(self, dated_df: DataFrame) -> DataFrame:
        """Null out the unused columns of valid changes, making them cheaper to cache or store."""
        if self.needs_envelope:
            return dated_df
        unused_cols = [
            name
            for name in dated_df.columns
            if name in _UNSTORED_COLUMNS and name not in self.order
        ]
        return dated_df.withColumns(
            {name: when(~fits_table(), col(name)) for name in unused_cols}
        )

    def content(self) -> DataFrame:
        """Return the table's current contents."""
        return self.table.read().select(*[f"`{name}`" for name in self.columns])

    def as_of(self, day: date) -> DataFrame:
        """Return an end-of-day snapshot of the source: the live rows of each record's latest change up to ``day``.

        Later banking dates are not read. Positions missing from that change are excluded, even if never flagged.
        """
        history_df = self.table.read().where(col("banking_date") <= lit(day))
        version = struct(
            *[name for name in self.order if name in history_df.columns], "banking_date"
        )
        flagged_df = history_df.withColumn(
            "_is_newest", version == F.max(version).over(Window.partitionBy("recid"))
        )
        is_live = col("flag_status") == LIVE if self.job.is_exploded else ~is_delete()
        return flagged_df.where(col("_is_newest") & is_live).select(
            *[f"`{name}`" for name in self.columns]
        )

    def load(
        self,
        changes: DataFrame,
        control: Control,
        clock: datetime | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        """Upsert a feed or one of its batches. Replaying a ``batch_id`` does not duplicate its rejects.

        A micro-batch already applied to the table is not reapplied, as it might now get different banking dates.
        """
        df = control.date(with_audit(changes), keep_unmatched=True)
        batch = batch_id if isinstance(batch_id, StreamBatch) else None
        df = self.trimmed(df) if batch else df
        upsert_df = (
            df.repartition(cores(changes.sparkSession))
            if has_few_splits(changes)
            else df
        )
        steps = [
            lambda: self.upsert(upsert_df, clock, batch, touched=df),
            lambda: self.set_aside(df, batch_id),
        ]
        # Cache only micro-batches: they would be reread in full, whereas scans of a stored feed get column pruning.
        with cached(df) if batch else nullcontext():
            # Run micro-batch steps sequentially, or both would miss the cache and repeat the read and date assignment.
            run_concurrently(
                changes.sparkSession, steps, width=1 if batch else len(steps)
            )

    def load_sink_rows(self, df: DataFrame, batch: StreamBatch) -> None:
        """Like :meth:`load`, but for a batch of the job's final sink rows that also include the ``order`` columns."""
        length_errors = self._overlong(df)
        rejected_df = df.where(~fits_table() | (length_errors != ""))
        self.rejects.append(
            with_reject_reasons(
                rejected_df, df.drop("banking_date").columns, length_errors
            ),
            batch,
        )
        if not self.table.has_applied(batch):
            self.table.upsert(
                self._as_stored(df.where(fits_table())),
                self.key,
                self.order,
                batch=batch,
            )

    def add_fields(
        self, changes: DataFrame, unmatched: BatchFolder, clock: datetime | None = None
    ) -> list[str]:
        """Add the job's missing fields to a Parquet table, backfill them for every row, and return their names.

        Each row is filled from its source change: the latest one with the same record ID and commit number.
        A row with no matching change gets nulls and keeps its ``time_update``, and its key is written to ``unmatched``.
        """
        existing_df = self.table.read()
        new_cols = [
            name for name in self.job.columns if name not in existing_df.columns
        ]
        if not new_cols:
            return []
        join_keys = [
            *[name for name in self.key if name != "banking_date"],
            "commit_scn",
        ]
        values = struct(*[f"`{name}`" for name in new_cols], "stream_ts").alias(
            "_source"
        )
        source_df = self._job.rows(
            repartition_if_few_splits(changes), clock=clock
        ).select(*join_keys, *self._tie_breaks, values)
        df = existing_df.join(
            newest(source_df, join_keys, self.order).drop(*self._tie_breaks),
            join_keys,
            "left",
        )
        df = stored(df, new_folder(changes.sparkSession, "widened"))

        unmatched.append(
            df.where(col("_source").isNull()).select(*self.key),
            f"{crc32(str(new_cols).encode()):x}",
        )
        new_values = {name: col("_source")[name] for name in new_cols}
        timestamp_update = {"time_update": coalesce("_source.stream_ts", "time_update")}
        self.table.replace(
            df.withColumns(new_values | timestamp_update).drop("_source")
        )
        return new_cols

    def reload_date(
        self,
        changes: DataFrame,
        control: Control,
        day: date,
        clock: datetime | None = None,
    ) -> None:
        """Rebuild one banking date from the feed, overwriting its existing rows. Other dates are unaffected."""
        dated_df = control.date(with_audit(changes), keep_unmatched=True)
        is_target_date = col("banking_date") == lit(day)
        replacement_df = self._table_rows(dated_df, clock).where(is_target_date)
        steps = [
            lambda: self.table.rebuild(day, replacement_df, self.key, self.order),
            lambda: self.set_aside(dated_df.where(is_target_date)),
        ]
        run_concurrently(changes.sparkSession, steps)

    def upsert(
        self,
        dated_df: DataFrame,
        clock: datetime | None = None,
        batch: StreamBatch | None = None,
        touched: DataFrame | None = None,
    ) -> None:
        """Upsert the dated changes that satisfy the table constraints, unless ``batch`` was already applied.

        ``touched`` optionally provides the same changes in a form whose envelope is cheaper to read.
        """
        if batch and self.table.has_applied(batch):
            return
        existing_df = (
            self.table.read() if self.flag_removed and self.table.exists() else None
        )
        updates_df = self._table_rows(dated_df, clock, existing_df)
        touched = (dated_df if touched is None else touched).where(fits_table())
        self.table.upsert(updates_df, self.key, self.order, touched, batch)

    def set_aside(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Quarantine dated changes that violate table constraints. Payloads are decoded only to check length limits."""
        matched_df = df.where(col("control").isNotNull())
        rejected_df = with_reject_reasons(
            matched_df.where(~fits_table()), self._tie_breaks
        )
        if self._widths:
            valid_df = matched_df.where(fits_table()).withColumn(
                "_raw", struct(*delivered_columns(df, self._tie_breaks))
            )
            sink_df = self.job.replace(carry=["_raw"]).shape(valid_df)
            checked_df = sink_df.select(
                "_raw.*", "banking_date", self._overlong(sink_df).alias("reasons")
            )
            rejected_df = rejected_df.unionByName(
                checked_df.where(col("reasons") != "")
            )
        self.rejects.append(
            rejected_df, uuid.uuid4().hex if batch_id is None else batch_id
        )

    def _table_rows(
        self,
        df: DataFrame,
        clock: datetime | None,
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        if self.flag_removed:
            # Filter last: a dropped or rejected change is still needed to detect the positions the next one removed.
            return self._as_stored(
                self._job.shape_with_removed(df, clock, existing_df).where(fits_table())
            )
        return self._as_stored(self._job.shape(df.where(fits_table()), clock))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Project sink rows to the table schema, dropping rows with a string that exceeds its length limit."""
        valid_df = df.where(self._overlong(df) == "") if self._widths else df
        exprs = {
            name: col(f"`{name}`").alias(name, metadata={WIDTH: width})
            for name, width in self._widths.items()
        }
        timestamped_df = valid_df.withColumn("time_update", col("stream_ts"))
        return timestamped_df.select(
            *[exprs.get(name, f"`{name}`") for name in self.columns], *self._tie_breaks
        )

    def _overlong(self, df: DataFrame) -> Column:
        """Return comma-separated reject reasons for string fields over their length limit; empty if there are none."""
        str_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in self._widths
        ]
        reasons = [
            when(length(f"`{name}`") > self._widths[name], f"{name.upper()}_TOO_LONG")
            for name in str_cols
        ]
        return concat_ws(",", *reasons)

    @cached_property
    def _widths(self) -> dict[str, int]:
        """Each field's maximum length in characters (strings only): the declared limit or the database default."""
        default = (
            self.table.dialect.text_length
            if isinstance(self.table, DatabaseTable)
            else None
        )
        widths = {
            field.column: isinstance(field, Field) and field.max_length or default
            for field in self.job.fields
        }
        return {name: width for name, width in widths.items() if width}

    @property
    def _tie_breaks(self) -> list[str]:
        return [name for name in self.order if name != "commit_scn"]

    @cached_property
    def _job(self) -> Job:
        return self.job.replace(carry=self._tie_breaks)
