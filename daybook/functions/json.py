"""Strict parsing of JSON objects."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from daybook.functions.arrays import let
from daybook.functions.text import try_decode_utf8

# Spark accepts these extensions by default; the source never writes them.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"


def read_object(data: Column, members: StructType) -> Column:
    """Parse exactly one complete UTF-8 JSON object, or return null. Binary fields are decoded from base64.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is
    parsed as the first of two array elements. The second is a hash-based sentinel that the input cannot forge.
    """
    checksum = xxhash64(data)
    wrapped_json = concat(
        lit("["),
        try_decode_utf8(data),
        lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    schema = ArrayType(StructType([*members, StructField(_SENTINEL_FIELD, LongType())]))
    return let(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            get(parsed, 1)[_SENTINEL_FIELD] == checksum, get(parsed, 0)
        ),
    )
