"""Operations on cells, the decoded representation shared by all payload formats.

A record is an ``array<struct<m int, s int, place string, text string>>`` sorted by its struct fields.
``m`` and ``s`` are the value and sub-value indices, ``place`` is the field identifier (an XML tag, a
segment number or a name) and ``text`` may be empty, but is never null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    arrays_zip,
    concat,
    element_at,
    exists,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from daybook.functions.arrays import let, group_consecutive

CELLS_TYPE = "array<struct<m:int,s:int,place:string,text:string>>"
LIST_SEPARATOR = "#"


def cell(m: Column, s: Column, field_id: Column, text: Column) -> Column:
    """Build a cell struct."""
    return struct(
        m.alias("m"), s.alias("s"), field_id.alias("place"), text.alias("text")
    )


def empty_cells() -> Column:
    """Return an empty cell array."""
    return array().cast(CELLS_TYPE)


def filter_by_field(cells: Column, field_id: str | None) -> Column:
    """Return the cells that belong to the given field."""
    return F.filter(cells, lambda c: c.place == field_id)


def sort_by_field(cells: Column) -> Column:
    """Sort cells by field first, then by position."""
    return sort_array(
        arrays_zip(*[cells[name].alias(name) for name in ("place", "m", "s", "text")])
    )


def field_end_indices(sorted_cells: Column) -> Column:
    """Return the index of each field's last cell in a column sorted with :func:`sort_by_field`."""
    indices = sequence(lit(0), array_size(sorted_cells))
    return F.filter(
        indices,
        lambda i: ~get(sorted_cells, i).place.eqNullSafe(
            get(sorted_cells, i + 1).place
        ),
    )


def scalar_and_packed(
    sorted_cells: Column, start: Column, end: Column, separator: str = LIST_SEPARATOR
) -> Column:
    """Return an array of :func:`scalar` and :func:`pack` for cells ``start`` to ``end``, without copying them."""
    first_cell = sorted_cells[start]
    indices = sequence(start, end)

    def format_cell(i: Column) -> Column:
        return _format_tagged_cell(
            sorted_cells[i], when(i > start, sorted_cells[i - 1].m), separator
        )

    fallback_cell = sorted_cells[
        get(F.filter(indices, lambda i: _is_scalar(sorted_cells[i])), 0)
    ]
    scalar_text = when(_is_scalar(first_cell), first_cell.text).otherwise(
        fallback_cell.text
    )
    multi_cell_result = array(
        scalar_text, array_join(transform(indices, format_cell), separator)
    )
    single_cell_result = array(first_cell.text, concat(lit("1:"), first_cell.text))
    return when((start == end) & _is_scalar(first_cell), single_cell_result).otherwise(
        multi_cell_result
    )


def filter_scalars(cells: Column) -> Column:
    """Return the non-empty cells at position (1, 1)."""
    return F.filter(cells, _is_scalar)


def scalar(cells: Column) -> Column:
    """Return a field's text at position (1, 1); null if it is missing or empty."""
    return get(filter_scalars(cells), 0).text


def entries(cells: Column) -> Column:
    """Return a field's non-empty strings in order; null if it has no cells."""
    return let(
        cells.text, lambda texts: when(array_size(texts) > 0, array_remove(texts, ""))
    )


def pack(cells: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Serialize a field as a packed string, such as ``1:A#s2:B#3:#s2:C``; null if it has no cells."""

    def serialize(field_cells: Column) -> Column:
        tagged = transform(
            field_cells,
            lambda c, i: _format_tagged_cell(c, get(field_cells, i - 1).m, separator),
        )
        return when(array_size(field_cells) > 0, array_join(tagged, separator))

    return let(cells, serialize)


def value_text(cells: Column) -> Column:
    """Format a field's cells for one value as plain text, or as ``s1:A#s2:B`` if it has sub-values."""
    last = try_element_at(cells, lit(-1))
    packed_subvalues = array_join(
        transform(cells, _format_tagged_subvalue), LIST_SEPARATOR
    )
    return when(last.s > 1, packed_subvalues).when(
        (last.s == 1) & (last.text != ""), last.text
    )


def subvalue_text(cells: Column) -> Column:
    """Return the text of a field's cell for one sub-value; null if it is missing or empty."""
    text = get(cells, 0).text
    return when(text != "", text)


def _is_scalar(c: Column) -> Column:
    return (c.m == 1) & (c.s == 1) & (c.text != "")


def _format_tagged_cell(c: Column, previous_m: Column, separator: str) -> Column:
    value_tag = concat(c.m.cast("string"), lit(":"))
    return (
        when(c.s == 1, concat(value_tag, c.text))
        .when(previous_m == c.m, _format_tagged_subvalue(c))
        .otherwise(concat(value_tag, lit(separator), _format_tagged_subvalue(c)))
    )


def _format_tagged_subvalue(c: Column) -> Column:
    return concat(lit("s"), c.s.cast("string"), lit(":"), c.text)


@dataclass(frozen=True)
class FieldExtractor:
    """A column of an aligned row: ``place`` identifies the field and ``read`` extracts a value from its cells."""

    place: str | None
    read: Callable[[Column], Column]


def align_by_position(
    cells: Column,
    value_fields: Mapping[str, FieldExtractor],
    subvalue_fields: Mapping[str, FieldExtractor],
) -> Column:
    """Align ragged fields into one ``struct<m, s, ...fields>`` per position, in position order.

    Positions are the union of (m, 1) over the cells of ``value_fields`` and (m, s) over the cells of
    ``subvalue_fields``, never their Cartesian product, and gaps are not filled. A value repeats on every
    row with the same m. ``cells`` must contain no other fields. The cost is linear in the number of cells.
    """

    def extract_fields(
        extractors: Mapping[str, FieldExtractor], group: Column
    ) -> list[Column]:
        return [
            let(filter_by_field(group, e.place), e.read).alias(name)
            for name, e in extractors.items()
        ]

    def build_value_row(group: Column) -> Column:
        return struct(
            group[0].m.alias("m"),
            lit(1).alias("s"),
            *extract_fields(value_fields, group)
        )

    def build_subvalue_rows(group: Column) -> Column:
        is_single_subvalue = (group[0].s == 1) & (element_at(group, -1).s == 1)
        by_subvalue = group_consecutive(
            _subvalue_cells(group, _places(value_fields), _places(subvalue_fields)), "s"
        )
        subgroups = when(is_single_subvalue, array(group)).otherwise(by_subvalue)

        def build_row(value_row: Column, subgroup: Column) -> Column:
            value_cols = [value_row[name].alias(name) for name in value_fields]
            return struct(
                value_row.m.alias("m"),
                subgroup[0].s.alias("s"),
                *value_cols,
                *extract_fields(subvalue_fields, subgroup)
            )

        return let(
            build_value_row(group),
            lambda value_row: transform(
                subgroups, lambda subgroup: build_row(value_row, subgroup)
            ),
        )

    if not subvalue_fields:
        return transform(group_consecutive(cells, "m"), build_value_row)
    return flatten(transform(group_consecutive(cells, "m"), build_subvalue_rows))


def _places(extractors: Mapping[str, FieldExtractor]) -> list[str]:
    return sorted(
        {
            extractor.place
            for extractor in extractors.values()
            if extractor.place is not None
        }
    )


def _subvalue_cells(
    group: Column, value_field_ids: Sequence[str], subvalue_field_ids: Sequence[str]
) -> Column:
    """Return one value's sub-value cells, plus a placeholder at s = 1 if a value-level field needs that row."""
    if not value_field_ids:
        return group
    subvalue_cells = F.filter(group, lambda c: c.place.isin(*subvalue_field_ids))
    placeholder = array(cell(group[0].m, lit(1), lit(""), lit("")))
    has_value_field = exists(group, lambda c: c.place.isin(*value_field_ids))
    return when(
        has_value_field, sort_array(concat(placeholder, subvalue_cells))
    ).otherwise(subvalue_cells)
