"""Parse binary payloads whose segments, values and sub-values are separated by single-byte delimiters.

The delimiters are not valid UTF-8, so a payload is split as ISO-8859-1, where one character is one byte.
Each token is then decoded as UTF-8 separately, so a corrupt byte affects only its own cell.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    encode,
    flatten,
    length,
    lit,
    replace,
    substring_index,
    transform,
    when,
)

from daybook.functions.cells import cell, empty_cells
from daybook.functions.text import null_if_empty, pieces, try_decode_utf8

_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class Marks:
    """The delimiter bytes, in hex, for a record's segments, values and sub-values."""

    segment: str = "FE"
    value: str = "FD"
    subvalue: str = "FC"

    def __post_init__(self) -> None:
        for delimiter in astuple(self):
            _hex_to_char(delimiter)


def segments(payload: Column, delimiter: str) -> Column:
    """Split the payload on a delimiter byte into ISO-8859-1 strings; null if the payload is null or empty."""
    data = payload.cast("binary")
    return when(
        length(data) > 0, pieces(decode(data, _BYTE_CHARSET), _hex_to_char(delimiter))
    )


def decode_segment(raw_text: Column) -> Column:
    """Decode the bytes of an ISO-8859-1 string as UTF-8; null if they are not valid UTF-8."""
    return try_decode_utf8(encode(raw_text, _BYTE_CHARSET))


def scalar(segment: Column, delimiters: Marks) -> Column:
    """Return the text of a segment's first token; null if it is empty or not valid UTF-8."""
    first_value = substring_index(segment, _hex_to_char(delimiters.value), 1)
    return null_if_empty(
        decode_segment(
            substring_index(first_value, _hex_to_char(delimiters.subvalue), 1)
        )
    )


def cells(segment: Column, field_id: str, delimiters: Marks) -> Column:
    """Parse a segment into ordered cells. A corrupt token becomes an empty cell; an empty segment has no cells."""

    def parse_value(value: Column, m: Column) -> Column:
        return transform(
            pieces(value, _hex_to_char(delimiters.subvalue)),
            lambda subvalue, s: cell(
                m + 1, s + 1, lit(field_id), coalesce(decode_segment(subvalue), lit(""))
            ),
        )

    parsed_cells = flatten(
        transform(pieces(segment, _hex_to_char(delimiters.value)), parse_value)
    )
    return when(segment != "", parsed_cells).otherwise(empty_cells())


def is_damaged(payload: Column, delimiters: Marks) -> Column:
    """Check whether any token between delimiters is invalid UTF-8; false for a null payload."""
    raw_text = decode(payload.cast("binary"), _BYTE_CHARSET)
    for delimiter in astuple(delimiters):
        raw_text = replace(raw_text, lit(_hex_to_char(delimiter)), lit(" "))
    return payload.isNotNull() & decode_segment(raw_text).isNull()


def _hex_to_char(delimiter: str) -> str:
    if not re.fullmatch("[0-9A-Fa-f]{2}", delimiter):
        raise ValueError(
            f"a delimiter is one byte in hex, such as 'FE', not {delimiter!r}"
        )
    return chr(int(delimiter, 16))
