"""Expose a change's data to the custom SQL expressions in a field list."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, struct

from daybook.fields import RECID, Field, SqlColumn
from daybook.operators.envelope import SINK_COLUMNS
from daybook.operators.records import LIST_SUFFIX, Record
from daybook.sources.schemas import PAYLOAD

_ENTRIES = "_sql_entries"
_TEXTS = "_sql_texts"


class CustomSql:
    """The SQL expressions in a field list that read beyond a single value. Falsy if there are none."""

    def __init__(self, fields: Iterable[Field | SqlColumn]) -> None:
        exprs = [
            (
                field.sql
                if isinstance(field, SqlColumn)
                else field.reads_row and field.wrap
            )
            for field in fields
        ]
        self._text = "\n".join(filter(None, exprs)).lower()

    def __bool__(self) -> bool:
        return bool(self._text)

    def mentions(self, name: str) -> bool:
        """Return whether the SQL may reference ``name``. Only names that appear in its text are decoded for it."""
        return name.lower() in self._text

    def with_record(
        self, decoded: DataFrame, record: Record, raw_values: Mapping[str, Column]
    ) -> DataFrame:
        """Extract the record values the SQL references, so exploded rows do not need to carry the payload.

        ``raw_values`` maps each record-level column name to its raw string value.
        """
        entries = {RECID: col("recid")}
        for name in filter(self.mentions, record.places):
            entries[name] = record.scalar(name)
            if self.mentions(name + LIST_SUFFIX):
                entries[name + LIST_SUFFIX] = record.packed(name)
        referenced = {
            name: value
            for name, value in raw_values.items()
            if self.mentions(f"data.{name}")
        }
        return decoded.withColumns(
            {_ENTRIES: _struct(entries), _TEXTS: _struct(referenced)}
        )

    def with_data(self, rows: DataFrame, overrides: Mapping[str, Column]) -> DataFrame:
        """Add the ``data`` struct: the sink envelope, the raw record-level values and the ``xmlrecord`` map.

        ``overrides`` holds an exploded row's map entries, which take precedence over record-level entries.
        """
        entries = _struct_fields(rows, _ENTRIES) | {
            key: value for key, value in overrides.items() if self.mentions(key)
        }
        payload_map = create_map(
            *[item for key, value in entries.items() for item in (lit(key), value)]
        )
        envelope = {name: col(name) for name in SINK_COLUMNS}
        return rows.withColumn(
            "data",
            _struct(envelope | _struct_fields(rows, _TEXTS) | {PAYLOAD: payload_map}),
        )


def _struct(columns: Mapping[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in columns.items()])


def _struct_fields(rows: DataFrame, struct_name: str) -> dict[str, Column]:
    return {
        name: col(struct_name)[name] for name in rows.schema[struct_name].dataType.names
    }
