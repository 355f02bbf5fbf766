"""String column expressions shared by the decoders and the field transforms."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    nullif,
    split,
    substring,
    try_validate_utf8,
)


def null_text() -> Column:
    """Return a null literal of type string."""
    return lit(None).cast("string")


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def pieces(text: Column, delimiter: str) -> Column:
    """Split text on a literal delimiter, keeping empty tokens."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    return split(text, re.escape(delimiter))


def token(text: Column, delimiter: str = "_", n: int = 2) -> Column:
    """Split text on a literal delimiter and return token ``n`` (1-based), or null if there are fewer tokens."""
    if n < 1:
        raise ValueError(f"tokens count from 1, not from {n}")
    return get(pieces(text, delimiter), n - 1)


def truncate(text: Column, start: int = 1, length: int = 35) -> Column:
    """Return ``length`` characters from ``start``. The default fits one 35-character line of a bank form."""
    return substring(text, start, length)


def trim(text: Column, characters: str = " ") -> Column:
    """Strip the given characters from both ends of the text."""
    return btrim(text, lit(characters))


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))
