"""Packed lists: a whole field as one text, such as ``1:A#s2:B#2:C``.

The text is cut at every separator and each piece loses one leading tag. ``N:`` starts value N,
``sN:`` is sub-value N of the current value, and an untagged piece starts the next value.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    flatten,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from daybook.functions.arrays import let
from daybook.functions.cells import LIST_SEPARATOR, cell
from daybook.functions.text import pieces, token

_VALUE_TAG = r"\d{1,9}:"
_SUBVALUE_TAG = r"s\d{1,9}:"
_LEADING_TAG = r"\As?\d{1,9}:"

# Width of the warehouse column that lists a record's inputters.
INPUTTER_HISTORY_LENGTH = 4000


def entries(text: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Return the non-empty tokens with tags stripped, in input order; null for null input."""
    return array_remove(transform(pieces(text, separator), _strip_tag), "")


def unpack(text: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Parse every token into ``struct<m, s, text>`` in input order, including empty and duplicate tokens.

    A token's value index depends on the preceding tokens. Splitting on value tags, then on untagged
    tokens and finally on sub-value tags replaces that running state with plain array indices.
    """
    separator_regex = re.escape(separator)

    def parse_value(value: Column, m: Column) -> Column:
        return transform(
            pieces(value, separator),
            lambda piece: struct(
                m.alias("m"),
                _parse_tag_number(piece, "s").alias("s"),
                _strip_tag(piece).alias("text"),
            ),
        )

    def parse_block(block: Column) -> Column:
        split_values = split(block, f"{separator_regex}(?!{_SUBVALUE_TAG})")
        values = when(block.contains(separator), split_values).otherwise(array(block))
        return let(
            _parse_tag_number(block, ""),
            lambda first_m: flatten(
                transform(values, lambda value, i: parse_value(value, first_m + i))
            ),
        )

    return flatten(
        transform(split(text, f"{separator_regex}(?={_VALUE_TAG})"), parse_block)
    )


def cells(text: Column, field_id: str, separator: str = LIST_SEPARATOR) -> Column:
    """Parse packed text into sorted cells, deduplicating by position and keeping the first occurrence."""

    def add_index(c: Column, i: Column) -> Column:
        return struct(
            c.m.alias("m"), c.s.alias("s"), i.alias("i"), c.text.alias("text")
        )

    def deduplicate(sorted_cells: Column) -> Column:
        def is_first(c: Column, i: Column) -> Column:
            previous = get(sorted_cells, i - 1)
            return (i == 0) | (c.m != previous.m) | (c.s != previous.s)

        return F.filter(sorted_cells, is_first)

    distinct_cells = let(
        sort_array(transform(unpack(text, separator), add_index)), deduplicate
    )
    return transform(distinct_cells, lambda c: cell(c.m, c.s, lit(field_id), c.text))


def inputter_history(text: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Extract the users from a packed ``terminal_user`` list, space-separated as in the audit column.

    An entry without a user is written as ``null`` and every ``'null '`` is then removed, so only a
    trailing one remains. Tags do not need to be stripped because they precede the first ``_``.
    """
    users = transform(pieces(text, separator), lambda entry: token(entry, "_", 2))
    joined = array_join(users, " ", "null")
    return substring(replace(joined, lit("null ")), 1, INPUTTER_HISTORY_LENGTH)


def _strip_tag(piece: Column) -> Column:
    return regexp_replace(piece, _LEADING_TAG, "")


def _parse_tag_number(piece: Column, prefix: str) -> Column:
    """Parse the number in a token's leading tag with the given prefix, defaulting to 1 if there is none."""
    digits = regexp_extract_all(piece, lit(rf"\A{prefix}(\d{{1,9}}):"), 1)
    return coalesce(get(digits, 0).cast("int"), lit(1))
