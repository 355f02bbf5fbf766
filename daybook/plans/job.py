"""Build the query plan that produces a job's sink rows from its record format and field list."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from daybook.fields import (
    INPUTTER_HISTORY,
    RECID,
    DeclarationError,
    Field,
    Level,
    SqlColumn,
    validate_and_order_fields,
    check_reserved_names,
)
from daybook.functions.cells import FieldExtractor, align_by_position
from daybook.operators.control import Control
from daybook.operators.envelope import (
    CHANGE_ORDER,
    SINK_COLUMNS,
    STAGE_COLUMNS,
    deduplicate_changes,
    normalize_envelope,
    with_audit,
    with_clock,
)
from daybook.operators.free_sql import CustomSql
from daybook.operators.history import History
from daybook.operators.positions import (
    POSITION,
    POSITION_COLUMNS,
    explode_positions,
    explode_with_removed,
    marker_recid,
    with_position_columns,
    with_segment_columns,
)
from daybook.operators.projection import (
    Functions,
    position_reading,
    record_text,
    with_field_values,
)
from daybook.operators.records import SEGMENT_NO, Record, SegmentList
from daybook.operators.rekey import sort_by_rowkey
from daybook.runtime.workspace import stored
from daybook.sources.changes import has_few_splits

# Suffix of the extra member of the position struct that holds a field's raw value for custom SQL.
_RAW_ROW = "_as_read"
_ORDER = "_order"
_STAGE_MARKER_COLUMNS = ("marker_recid", "idx", "idx_s")


class Job:
    """Transforms batch or streaming changes into typed sink rows with audit columns and banking dates.

    A job emits one row per change, or one per position if it has any VM or VS field, or one per segment for a
    :class:`SegmentList`. Exploded rows also have ``v_m``, ``v_s`` and ``flag_status``.

    Args:
        record: The payload format.
        fields: The output columns.
        carry: Additional input columns to pass through as the first output columns, such as ``pos``.
        functions: Custom Column functions, keyed by the names used in the field list.
        strict: Fail if a field cannot be converted, instead of storing null.
    """

    def __init__(
        self,
        record: Record,
        fields: Sequence[Field | SqlColumn],
        *,
        carry: Sequence[str] = (),
        functions: Functions | None = None,
        strict: bool = False,
    ) -> None:
        self.record = record
        self.carry = tuple(carry)
        self.fields = validate_and_order_fields(
            fields, reserved=(*carry, *SINK_COLUMNS, *POSITION_COLUMNS, "banking_date")
        )
        self.functions = {
            name.lower(): function for name, function in (functions or {}).items()
        }
        self.strict = strict

        # Fields use numbered aliases until the final projection to avoid collisions with input column names.
        self._slots = {f"_field_{i}": field for i, field in enumerate(self.fields)}
        self._read = {
            alias: field
            for alias, field in self._slots.items()
            if isinstance(field, Field)
        }
        self._sql = CustomSql(self.fields)
        self._splits = isinstance(record, SegmentList)
        self.has_positions = not self._splits and any(
            field.level is not Level.SV for field in self.fields
        )
        self._per_position = {
            alias: field
            for alias, field in self._read.items()
            if self.has_positions
            and field.level is not Level.SV
            and field.name not in (RECID, INPUTTER_HISTORY)
        }

    @property
    def is_exploded(self) -> bool:
        """Whether a change can produce more than one row."""
        return self.has_positions or self._splits

    @property
    def has_multivalue_stage(self) -> bool:
        """Whether the job has positions and needs only the raw values of its declared fields."""
        return self.has_positions and not self._sql

    @property
    def columns(self) -> list[str]:
        """The names of the declared columns, in output order."""
        return [field.column for field in self.fields]

    def mentions(self, name: str) -> bool:
        """Return whether any SQL in the field list may reference ``name``."""
        expressions = [
            field.sql if isinstance(field, SqlColumn) else field.wrap
            for field in self.fields
        ]
        return any(
            isinstance(expr, str) and name.lower() in expr.lower()
            for expr in expressions
        )

    def replace(self, **overrides: object) -> "Job":
        """Return a copy of this job with the given constructor arguments overridden."""
        kwargs = {
            name: getattr(self, name)
            for name in ("record", "fields", "carry", "functions", "strict")
        }
        return Job(**{**kwargs, **overrides})

    def rows(
        self,
        changes: DataFrame,
        control: Control | None = None,
        clock: datetime | None = None,
    ) -> DataFrame:
        """Return a feed's sink rows without a shuffle. The banking date is added only if ``control`` is given."""
        audited_df = with_audit(changes)
        return self.shape(control.date(audited_df) if control else audited_df, clock)

    def keyed_rows(
        self, changes: DataFrame, control: Control, clock: datetime | None = None
    ) -> DataFrame:
        """Return a batch's sink rows, sorted by ``rowkey`` and then by change order.

        The shuffle runs where the data is smallest: before the explode if there is one, otherwise after decoding.
        Inputs with too few splits to use all cores are also shuffled first, to parallelize decoding.
        """
        audited_df = with_audit(changes)
        if self.is_exploded or has_few_splits(changes):
            return self.shape(
                sort_by_rowkey(control.date(audited_df), audited_df), clock
            )
        # Keep the change order in a separate column, because a declared field may also be named ``pos``.
        sort_key = struct(
            *[name for name in CHANGE_ORDER if name in audited_df.columns]
        )
        sink_df = self._ordered.shape(
            control.date(audited_df).withColumn(_ORDER, sort_key), clock
        )
        return sort_by_rowkey(
            sink_df, audited_df.withColumn(_ORDER, sort_key), order=[_ORDER]
        ).drop(_ORDER)

    def run(
        self,
        changes: DataFrame,
        control: Control,
        path: str,
        clock: datetime | None = None,
    ) -> DataFrame:
        """Write :meth:`keyed_rows` to a new Parquet folder at ``path`` and return the rows read back from it."""
        return stored(self.keyed_rows(changes, control, clock), path)

    def shape(self, changes: DataFrame, clock: datetime | None = None) -> DataFrame:
        """Build sink rows from changes that already have audit columns and, optionally, a banking date."""
        return self._finish(self._per_row(changes), self._late, clock)

    def values(self, changes: DataFrame) -> DataFrame:
        """Return only the passthrough, declared and position columns, for reports that need no sink envelope."""
        if self._sql:
            raise DeclarationError(
                "free SQL sees the sink envelope, so it needs whole sink rows"
            )
        df = with_field_values(
            self._per_row(changes), self._late, self.functions, self.strict
        )
        return df.select(*self.carry, *self._named(), *self._position_columns)

    def shape_with_removed(
        self,
        changes: DataFrame,
        clock: datetime | None = None,
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`shape`, but add a tombstone for each position removed since the record's previous change.

        Duplicates and changes without a ``recid`` are dropped. ``existing_df`` holds previously loaded
        rows, used for records whose previous change is not in ``changes``.
        """
        if not self.has_positions:
            raise DeclarationError(
                "only a job with VM or VS fields has positions to remove"
            )
        keyed_df = changes.where(col("recid").isNotNull())
        history = History(keyed_df, ["recid"], CHANGE_ORDER)
        decoded_df = self._per_change(deduplicate_changes(keyed_df, within=["recid"]))
        exploded_df = explode_with_removed(
            decoded_df, self._positions, history, existing_df
        )
        return self._finish(self._with_position_texts(exploded_df), self._late, clock)

    def multivalue_stage(
        self, changes: DataFrame, clock: datetime | None = None
    ) -> DataFrame:
        """Build the exploded, untyped stage, with each field's raw value at position ``idx`` and ``idx_s``.

        A change without positions yields one row with a null position, flagged by its ``marker_recid``.
        """
        if not self.has_multivalue_stage:
            raise DeclarationError(
                "a multivalue stage needs VM or VS fields, and cannot serve SQL over the record"
            )
        check_reserved_names(self.columns, _STAGE_MARKER_COLUMNS)
        decoded_df = self.record.decode(normalize_envelope(changes)).withColumns(
            self._record_texts
        )
        df = with_clock(
            self._with_position_texts(explode_positions(decoded_df, self._positions)),
            clock,
        )
        markers = zip(
            (marker_recid(), col(POSITION).m, col(POSITION).s), _STAGE_MARKER_COLUMNS
        )
        return df.select(
            *self.carry,
            *STAGE_COLUMNS,
            *self._named(),
            *[expr.alias(name) for expr, name in markers],
        )

    def shape_stage(
        self, stage_df: DataFrame, clock: datetime | None = None
    ) -> DataFrame:
        """Like :meth:`shape`, but for rows from this job's :meth:`multivalue_stage`."""
        aliased_df = stage_df.withColumnsRenamed(
            {field.column: alias for alias, field in self._read.items()}
        )
        return self._finish(
            with_position_columns(aliased_df, col("idx"), col("idx_s")),
            self._read,
            clock,
        )

    def _per_change(self, changes: DataFrame) -> DataFrame:
        """Decode the payload and evaluate record-level fields before the row is exploded by position."""
        names = {field.source for field in self._read.values()}
        reads_payload = self._splits or any(
            name in names or self._sql.mentions(name) for name in self.record.places
        )
        df = (self.record.decode(changes) if reads_payload else changes).withColumns(
            self._record_texts
        )
        if self._splits:
            df = with_segment_columns(df, col(SEGMENT_NO))
        if self._sql:
            raw_values = {
                self._read[alias].column: col(alias) for alias in self._record_texts
            }
            df = self._sql.with_record(df, self.record, raw_values)
        record_fields = {
            alias: field
            for alias, field in self._read.items()
            if alias not in self._late
        }
        return with_field_values(df, record_fields, self.functions, self.strict)

    def _per_row(self, changes: DataFrame) -> DataFrame:
        df = self._per_change(changes)
        return (
            self._with_position_texts(explode_positions(df, self._positions))
            if self.has_positions
            else df
        )

    def _with_position_texts(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {alias: col(POSITION)[alias] for alias in self._per_position}
        )

    def _finish(
        self, df: DataFrame, untyped_fields: dict[str, Field], clock: datetime | None
    ) -> DataFrame:
        df = with_clock(df, clock)
        if self._sql:
            exprs = {
                alias: F.expr(field.sql)
                for alias, field in self._slots.items()
                if isinstance(field, SqlColumn)
            }
            df = self._sql.with_data(df, self._row_entries()).withColumns(exprs)
        df = with_field_values(df, untyped_fields, self.functions, self.strict)
        date_cols = ["banking_date"] if "banking_date" in df.columns else []
        return df.select(
            *self.carry,
            *SINK_COLUMNS,
            *self._named(),
            *self._position_columns,
            *date_cols,
        )

    def _named(self) -> list[Column]:
        return [col(alias).alias(field.column) for alias, field in self._slots.items()]

    def _row_entries(self) -> dict[str, Column]:
        """Return the record map entries exposed to custom SQL for each exploded row."""
        entries = {}
        if self.is_exploded:
            entries |= {
                "IDX": col("v_m").cast("string"),
                "IDX_S": col("v_s").cast("string"),
            }
        if self.has_positions:
            entries[RECID] = marker_recid()
            entries |= {
                field.name: col(POSITION)[alias + _RAW_ROW]
                for alias, field in self._per_position.items()
            }
        return entries

    @property
    def _position_columns(self) -> Sequence[str]:
        return POSITION_COLUMNS if self.is_exploded else ()

    @cached_property
    def _ordered(self) -> "Job":
        return self.replace(carry=[*self.carry, _ORDER])

    @cached_property
    def _late(self) -> dict[str, Field]:
        """The fields whose evaluation must be deferred until the sink row exists."""
        return {
            alias: field
            for alias, field in self._read.items()
            if alias in self._per_position or field.reads_row
        }

    @cached_property
    def _record_texts(self) -> dict[str, Column]:
        return {
            alias: record_text(f, self.record)
            for alias, f in self._read.items()
            if alias not in self._per_position
        }

    @cached_property
    def _positions(self) -> Column:
        fields = dict(self._per_position)
        if self._sql:
            fields |= {
                alias + _RAW_ROW: Field(f.name, level=f.level)
                for alias, f in self._per_position.items()
            }

        def build_extractors(level: Level) -> dict[str, FieldExtractor]:
            return {
                alias: position_reading(f, self.record)
                for alias, f in fields.items()
                if f.level is level
            }

        cells = self.record.cells(field.name for field in fields.values())
        return align_by_position(
            cells, build_extractors(Level.VM), build_extractors(Level.VS)
        )
