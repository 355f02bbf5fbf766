"""Backfill a warehouse table from a feed's full history in resumable steps."""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from daybook.operators.constraints import fits_table
from daybook.operators.control import Control
from daybook.operators.envelope import with_audit
from daybook.plans.load import WarehouseLoad
from daybook.runtime.files import Folder

_REJECTS = "rejects"
_DATED, _TRIMMED = "dated", "dated-trimmed"
_DATE_PREFIX = "banking_date="
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_REJECTED_DATE = "_rejected_date"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backfill:
    """Loads several banking dates per step and checkpoints each completed step in the ``progress`` folder.

    The feed is read once, assigned banking dates and staged in that folder, partitioned by date so that each step
    reads only its own partitions. An interrupted run resumes with the dates that are not checkpointed. A step that
    was written but not yet checkpointed is reapplied, which is idempotent.
    """

    load: WarehouseLoad
    progress: str
    dates_per_step: int = 10

    def run(
        self, changes: DataFrame, control: Control, clock: datetime | None = None
    ) -> list[date]:
        """Run the remaining steps and return the banking dates loaded by this run.

        Use a control that assigns dates as of delivery time, so that backfilled dates match the live stream's.
        """
        checkpoint = Folder(changes.sparkSession, self.progress)
        completed = _read_completed_items(checkpoint)
        dated_df = control.date(with_audit(changes))
        # A trimmed copy uses a separate folder, as a resumed run cannot reuse it if its fields need the envelope.
        staging_dir = (
            _DATED
            if self.load.needs_envelope or checkpoint.exists(_DATED)
            else _TRIMMED
        )
        routed_df = _route_rejects(
            dated_df if staging_dir == _DATED else self.load.trimmed(dated_df)
        )
        if not checkpoint.exists(staging_dir):
            temp_dir = f"_{uuid.uuid4().hex}"
            routed_df.write.parquet(checkpoint / temp_dir, partitionBy="banking_date")
            checkpoint.publish(temp_dir, staging_dir)
        staged_df = changes.sparkSession.read.schema(routed_df.schema).parquet(
            checkpoint / staging_dir
        )

        if _REJECTS not in completed:
            reject_candidates_df = (
                staged_df
                if self.load.has_widths
                else staged_df.where(col("banking_date").isNull())
            )
            original_date = coalesce("banking_date", _REJECTED_DATE)
            self.load.set_aside(
                reject_candidates_df.withColumn("banking_date", original_date),
                batch_id="backfill",
            )
            _mark_completed(checkpoint, [_REJECTS])

        days = [
            d.removeprefix(_DATE_PREFIX)
            for d in checkpoint.names(staging_dir)
            if d.startswith(_DATE_PREFIX)
        ]
        pending_dates = [
            date.fromisoformat(day)
            for day in days
            if day != _NO_DATE and day not in completed
        ]
        for start in range(0, len(pending_dates), self.dates_per_step):
            step_dates = pending_dates[start : start + self.dates_per_step]
            self.load.upsert(
                staged_df.where(col("banking_date").isin(step_dates)), clock
            )
            _mark_completed(checkpoint, [str(day) for day in step_dates])
            _log.info(
                "backfill: %d of %d pending dates are loaded",
                start + len(step_dates),
                len(pending_dates),
            )
        if not self.load.table.exists():
            self.load.upsert(dated_df.where(lit(False)), clock)
        return pending_dates


def _route_rejects(dated_df: DataFrame) -> DataFrame:
    """Route changes that violate table constraints to the null partition, saving their date in a separate column."""
    day = col("banking_date")
    is_valid = fits_table()
    return dated_df.withColumns(
        {_REJECTED_DATE: when(~is_valid, day), "banking_date": when(is_valid, day)}
    )


def _read_completed_items(folder: Folder) -> set[str]:
    return {
        item
        for name in folder.names()
        if name.endswith(".json")
        for item in json.loads(folder.read_text(name))
    }


def _mark_completed(folder: Folder, items: list[str]) -> None:
    folder.publish_text(f"{uuid.uuid4().hex}.json", json.dumps(items))
