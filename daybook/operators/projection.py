"""Project declared fields to columns: extract the raw string, then transform, wrap and cast it."""

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    call_function,
    col,
    expr,
    format_string,
    get,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StringType

from daybook.fields import (
    INPUTTER_HISTORY,
    RECID,
    DeclarationError,
    Field,
    Level,
    SqlColumn,
)
from daybook.functions import cells, packed
from daybook.functions.convert import convert, parse_date, parse_timestamp
from daybook.functions.text import token, trim, truncate
from daybook.operators.records import Record

Functions = Mapping[str, Callable[..., Column]]

TRANSFORMS: Functions = {
    "parse_date": parse_date,
    "parse_timestamp": parse_timestamp,
    "substring": truncate,
    "token_field": token,
    "trim": trim,
}

_TIME_PARSERS = (parse_date, parse_timestamp)
# Source timestamps have no time zone, and requests declare varchar without a length.
_TYPE_NAMES = {"timestamp": "timestamp_ntz", "varchar": "string"}
_PLACEHOLDER = re.compile(r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|\$""", re.DOTALL)


def record_text(field: Field, record: Record) -> Column:
    """Extract a field's raw string value at record level."""
    if field.name == INPUTTER_HISTORY:
        return packed.inputter_history(record.packed(field.source))
    if field.entry is None and field.join is None:
        return col("recid") if field.name == RECID else record.scalar(field.name)
    return _join_or_select_entry(
        field,
        (
            packed.entries(col("recid"))
            if field.name == RECID
            else record.entries(field.name)
        ),
    )


def position_reading(field: Field, record: Record) -> cells.FieldExtractor:
    """Build a repeating field's per-position extractor. ``entry`` and ``join`` use only that position's cells."""

    def extract(position_cells: Column) -> Column:
        text = (
            cells.value_text(position_cells)
            if field.level is Level.VM
            else cells.subvalue_text(position_cells)
        )
        if field.entry is None and field.join is None:
            return text
        return _join_or_select_entry(
            field, when(text.isNotNull(), array_remove(position_cells.text, ""))
        )

    return cells.FieldExtractor(record.places.get(field.name), extract)


def with_field_values(
    rows: DataFrame, fields: Mapping[str, Field], functions: Functions, strict: bool
) -> DataFrame:
    """Replace each named string column with its field's transformed, wrapped and cast value.

    The three steps are separate projections, so a step that references its input twice does not
    recompute it, and the cast can depend on its input type.
    """
    transformed = {
        name: _transform(col(name), f, functions, strict)
        for name, f in fields.items()
        if f.transform
    }
    if transformed:
        rows = rows.withColumns(transformed)
    if wrapped := {
        name: _apply_sql_wrapper(name, field)
        for name, field in fields.items()
        if field.wrap
    }:
        rows = rows.withColumns(wrapped)
    if fields_to_cast := {
        name: field for name, field in fields.items() if field.dtype != "string"
    }:
        schema = rows.schema
        rows = rows.withColumns(
            {
                name: _cast(col(name), schema[name].dataType, f, strict)
                for name, f in fields_to_cast.items()
            }
        )
    return rows


def check_time_patterns(
    spark: SparkSession, fields: Iterable[Field | SqlColumn]
) -> None:
    """Fail fast on an invalid explicit datetime pattern, which Spark would only detect on the first row."""
    for field in fields:
        transform = field.transform if isinstance(field, Field) else None
        if (
            transform
            and transform.args
            and (parse := TRANSFORMS.get(transform.name.lower())) in _TIME_PARSERS
        ):
            spark.range(1).select(parse(lit(""), *transform.args)).first()


def fill_placeholder(sql: str, value: str) -> str:
    """Replace each ``$`` in Spark SQL with ``value``, except inside string literals."""
    return _PLACEHOLDER.sub(lambda match: match[1] or value, sql)


def data_type(name: str) -> DataType:
    """Resolve a declared type name to a Spark data type."""
    try:
        return DataType.fromDDL(_TYPE_NAMES.get(name.lower(), name))
    except ParseException as error:
        raise DeclarationError(f"unknown type {name!r}") from error


def _join_or_select_entry(field: Field, entries: Column) -> Column:
    return (
        array_join(entries, field.join)
        if field.entry is None
        else get(entries, field.entry - 1)
    )


def _transform(
    text: Column, field: Field, functions: Functions, strict: bool
) -> Column:
    name = field.transform.name
    args = field.transform.args
    function = functions.get(name.lower()) or TRANSFORMS.get(name.lower())
    if function is None:
        return call_function(name, text, *map(lit, args))
    try:
        value = function(text, *args)
    except (TypeError, ValueError) as error:
        raise DeclarationError(
            f"{field.column}: {name} does not take the arguments {args}: {error}"
        ) from error
    return (
        _check_conversion(text, value, field)
        if strict and function in _TIME_PARSERS
        else value
    )


def _apply_sql_wrapper(column: str, field: Field) -> Column:
    if callable(field.wrap):
        return field.wrap(col(column))
    return expr(fill_placeholder(field.wrap, f"`{column}`"))


def _cast(value: Column, source_type: DataType, field: Field, strict: bool) -> Column:
    target_type = data_type(field.dtype)
    converted = (
        convert(value, target_type)
        if isinstance(source_type, StringType)
        else value.try_cast(target_type)
    )
    return (
        _check_conversion(value.cast("string"), converted, field)
        if strict
        else converted
    )


def _check_conversion(text: Column, converted: Column, field: Field) -> Column:
    """Return the converted value, failing the job if a non-empty string converts to null."""
    message = format_string(
        "%s of record %s does not convert: '%s'", lit(field.column), "recid", text
    )
    return when(converted.isNull() & (text != ""), raise_error(message)).otherwise(
        converted
    )
