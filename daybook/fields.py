"""Field definitions that declare a job's output columns."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import KW_ONLY, dataclass
from enum import IntEnum

from pyspark.sql import Column

# Special field names: the change's record id, the users who entered the record, and
# the text of a segment in a job that splits binary lists.
RECID = "RECID"
INPUTTER_HISTORY = "INPUTTER_HIS"
SEGMENT = "SEGMENT"

# Prefix of site-specific fields added to a standard record. It is stripped from output column names.
LOCAL_PREFIX = "LOCALREF_"


class DeclarationError(ValueError):
    """Raised when a field list or job request is invalid."""


class Level(IntEnum):
    """The cardinality of a field within a record. Output columns are sorted in this order."""

    SV = 1
    """A single value, repeated on every row of its change."""
    VM = 2
    """A repeating value: one row per value."""
    VS = 3
    """A repeating sub-value: one row per value and sub-value."""


@dataclass(frozen=True)
class FunctionCall:
    """A function name and the arguments to pass after the field's value."""

    name: str
    args: tuple = ()


def call(name: str, *args: object) -> FunctionCall:
    """Reference a transform by name: a library transform, one supplied to the job, or any Spark function.

    ``parse_date``, ``parse_timestamp``, ``substring`` and ``token_field`` have default arguments,
    which explicit arguments override.
    """
    return FunctionCall(name, args)


@dataclass(frozen=True)
class Field:
    """An output column definition. The source text is read, transformed, wrapped and cast, in that order.

    Attributes:
        name: The field name in the dictionary. A field missing from the dictionary is always null.
        dtype: A Spark type. Text that fails conversion becomes null; ``string`` means no conversion.
        level: Whether the field is read once per change, per value or per sub-value.
        entry: Read the n-th non-empty entry (1-based) of the field's list instead of its first value.
        join: Read the whole list, joined by this separator.
        transform: A function to apply; see :func:`call`.
        wrap: A SQL template with ``$`` as the value placeholder, or a function from Column to Column.
        alias: The output name. Defaults to ``name`` in lower case, without the local prefix.
        max_length: The maximum length in characters that a warehouse table accepts. Longer values are rejected.
    """

    name: str
    dtype: str = "string"
    _: KW_ONLY
    level: Level = Level.SV
    entry: int | None = None
    join: str | None = None
    transform: FunctionCall | None = None
    wrap: str | Callable[[Column], Column] | None = None
    alias: str | None = None
    max_length: int | None = None

    def __post_init__(self) -> None:
        if self.entry is not None and self.entry < 1:
            raise DeclarationError(
                f"{self.name}: entries count from 1, not from {self.entry}"
            )
        if self.entry is not None and self.join is not None:
            raise DeclarationError(
                f"{self.name}: read either one entry or the joined list"
            )

    @property
    def column(self) -> str:
        """The name of the output column."""
        return self.alias or self.name.removeprefix(LOCAL_PREFIX).lower()

    @property
    def source(self) -> str:
        """The name of the source field in the record."""
        return "INPUTTER" if self.name == INPUTTER_HISTORY else self.name

    @property
    def reads_row(self) -> bool:
        """Whether the ``wrap`` SQL references the change (``data``) or its control row (``control``)."""
        return (
            isinstance(self.wrap, str)
            and re.search(r"(?i)\b(data|control)\.", self.wrap) is not None
        )


@dataclass(frozen=True)
class SqlColumn:
    """An output column defined by a raw SQL expression.

    The SQL can reference the envelope as ``data.recid``, ``data.commit_scn`` and so on, the decoded record as
    ``data.xmlrecord['NAME']`` and ``data.xmlrecord['NAME_multivalue']``, and the joined control
    row as ``control``. ``level`` only affects column order.
    """

    column: str
    sql: str
    level: Level = Level.SV


def validate_and_order_fields(
    fields: Sequence[Field | SqlColumn], reserved: Collection[str]
) -> tuple[Field | SqlColumn, ...]:
    """Sort fields by level, then declaration order. Reject an empty list and empty, duplicate or reserved names."""
    if not fields:
        raise DeclarationError("a job needs at least one field")
    name_counts = Counter(field.column.lower() for field in fields)
    if "" in name_counts:
        raise DeclarationError("every column needs a name")
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise DeclarationError(f"column names repeat: {', '.join(duplicates)}")
    check_reserved_names(name_counts, reserved)
    return tuple(sorted(fields, key=lambda field: field.level))


def check_reserved_names(columns: Collection[str], reserved: Collection[str]) -> None:
    """Raise ``DeclarationError`` if a declared column name conflicts with a reserved output column."""
    if conflicts := sorted({name.lower() for name in columns} & set(reserved)):
        raise DeclarationError(
            f"column names belong to the standard columns: {', '.join(conflicts)}"
        )
