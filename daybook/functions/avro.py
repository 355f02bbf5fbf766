"""Encode and decode flat Avro records whose fields are all unions of null (first) and one primitive type.

The topics use no other kind of schema. Spark's own ``from_avro`` requires an optional package and
ignores trailing bytes after a record, so these expressions replace it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    lpad,
    octet_length,
    reflect,
    regexp_replace,
    rpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    unhex,
    unix_date,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from daybook.functions.arrays import let
from daybook.functions.convert import epoch_micros

_NULL_BRANCH = 0x00
_VALUE_BRANCH = 0x02
# A length prefix is a varint of at most this many bytes, with seven data bits per byte.
_MAX_LENGTH_BYTES = 5
_MAX_LONG_DIGITS = 18
# Matches the redundant sign-extension bytes of a hex-encoded two's-complement number.
_SIGN_EXTENSION_PATTERN = "^(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))"

_AVRO_TYPES = {
    StringType: "string",
    BinaryType: "bytes",
    BooleanType: "boolean",
    IntegerType: "int",
    LongType: "long",
    DoubleType: "double",
    DecimalType: "string",
    DateType: {"type": "int", "logicalType": "date"},
    TimestampNTZType: {"type": "long", "logicalType": "local-timestamp-micros"},
}


def decode_record_fields(data: Column, num_fields: int, skip: int = 0) -> Column:
    """Decode ``num_fields`` string or bytes fields after ``skip`` header bytes into an ``array<binary>``.

    Return null unless the data contains exactly one such record.
    """

    def build_state(offset: Column, field_values: Column) -> Column:
        return struct(offset.cast("int").alias("at"), field_values.alias("members"))

    def read_next_field(state: Column, header: Column) -> Column:
        def read_value(length_prefix: Column) -> Column:
            start = state.at + 1 + length_prefix.width
            value = substring(data, start, length_prefix.length.cast("int"))
            in_bounds = start + length_prefix.length <= length(data) + 1
            return when(
                in_bounds,
                build_state(
                    start + length_prefix.length, array_append(state.members, value)
                ),
            )

        branch = shiftright(header, 8 * _MAX_LENGTH_BYTES)
        state_after_null = build_state(
            state.at + 1, array_append(state.members, lit(None).cast("binary"))
        )
        return when(
            branch == _VALUE_BRANCH, let(_decode_length(header), read_value)
        ).when(branch == _NULL_BRANCH, state_after_null)

    return aggregate(
        sequence(lit(1), lit(num_fields)),
        build_state(lit(skip + 1), array().cast("array<binary>")),
        lambda state, _: let(
            _read_field_header(data, state.at),
            lambda header: read_next_field(state, header),
        ),
        lambda final_state: when(
            final_state.at == length(data) + 1, final_state.members
        ),
    )


def encode_record(fields: Sequence[StructField]) -> Column:
    """Encode the named columns as one Avro binary record, using the schema from :func:`build_avro_schema`."""
    encoded_fields = []
    for field in fields:
        value = col(f"`{field.name}`")
        encoded_value = concat(
            lit(bytes([_VALUE_BRANCH])), _encode_value(value, field.dataType)
        )
        encoded_fields.append(
            when(value.isNotNull(), encoded_value).otherwise(lit(bytes([_NULL_BRANCH])))
        )
    return concat(*encoded_fields)


def build_avro_schema(fields: Sequence[StructField], name: str) -> dict:
    """Build the Avro schema for consumers. Decimals with precision above 18 are encoded losslessly as strings."""
    avro_fields = [
        {"name": f.name, "type": ["null", _avro_type(f.dataType)], "default": None}
        for f in fields
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


def _avro_type(dtype: DataType) -> str | dict:
    if isinstance(dtype, DecimalType) and dtype.precision <= _MAX_LONG_DIGITS:
        return {
            "type": "bytes",
            "logicalType": "decimal",
            "precision": dtype.precision,
            "scale": dtype.scale,
        }
    return _AVRO_TYPES[type(dtype)]


def _read_field_header(data: Column, offset: Column) -> Column:
    """Read a field's union branch byte and the bytes that may hold its length prefix into one long."""
    size = 1 + _MAX_LENGTH_BYTES
    return conv(rpad(F.hex(substring(data, offset, size)), 2 * size, "F"), 16, 10).cast(
        "long"
    )


def _decode_length(header: Column) -> Column:
    """Decode a header's length varint and its width in bytes; null if it is unterminated or negative."""
    octets = [
        shiftright(header, 8 * shift).bitwiseAND(0xFF)
        for shift in reversed(range(_MAX_LENGTH_BYTES))
    ]
    zigzag, candidates = lit(0), []
    for i, octet in enumerate(octets):
        zigzag = zigzag + shiftleft(octet.bitwiseAND(0x7F), 7 * i)
        length_prefix = struct(
            shiftright(zigzag, 1).alias("length"), lit(i + 1).alias("width")
        )
        candidates.append(when(octet < 0x80, length_prefix))
    return when(octets[0].bitwiseAND(1) == 0, coalesce(*candidates))


def _encode_value(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StringType() | BinaryType():
            return concat(
                _encode_zigzag_varint(octet_length(value)), value.cast("binary")
            )
        case DecimalType(precision=precision, scale=scale) if (
            precision <= _MAX_LONG_DIGITS
        ):
            unscaled = lpad(
                F.hex((value * lit(10**scale).cast("decimal(19,0)")).cast("long")),
                16,
                "0",
            )
            return _encode_value(
                unhex(regexp_replace(unscaled, _SIGN_EXTENSION_PATTERN, "")),
                BinaryType(),
            )
        case DecimalType():
            return _encode_value(value.cast("string"), StringType())
        case BooleanType():
            return when(value, lit(b"\x01")).otherwise(lit(b"\x00"))
        case IntegerType() | LongType():
            return _encode_zigzag_varint(value)
        case DateType():
            return _encode_zigzag_varint(unix_date(value))
        case TimestampNTZType():
            return _encode_zigzag_varint(epoch_micros(value))
        case DoubleType():
            bits = reflect(
                lit("java.lang.Double"), lit("doubleToLongBits"), value
            ).cast("long")
            return unhex(
                regexp_replace(
                    lpad(F.hex(bits), 16, "0"), "(..)" * 8, "$8$7$6$5$4$3$2$1"
                )
            )
    raise ValueError(
        f"Avro messages cannot carry a column of type {dtype.simpleString()}"
    )


def _encode_zigzag_varint(value: Column) -> Column:
    """Encode an integer as a zigzag varint: little-endian 7-bit groups, with the high bit as the continuation bit."""

    def to_varint_hex(zigzag: Column) -> Column:
        def encode_byte(shift: Column) -> Column:
            remaining_bits = call_function("shiftrightunsigned", zigzag, shift)
            continuation_bit = when(
                shiftrightunsigned(remaining_bits, 7) != 0, 0x80
            ).otherwise(0)
            return lpad(
                F.hex(remaining_bits.bitwiseAND(0x7F) + continuation_bit), 2, "0"
            )

        shifts = sequence(lit(0), length(F.bin(zigzag)) - 1, lit(7))
        return when(zigzag.between(0, 0x7F), F.hex(zigzag)).otherwise(
            array_join(transform(shifts, encode_byte), "")
        )

    zigzag = let(
        value.cast("long"), lambda n: shiftleft(n, 1).bitwiseXOR(shiftright(n, 63))
    )
    return unhex(let(zigzag, to_varint_hex))
