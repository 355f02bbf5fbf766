"""Test the Avro expressions against the Avro library bundled with Spark."""

import json
import struct
from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.java_gateway import JavaObject

from daybook.functions import avro
from tests.hostile_tables import avro_strings
from tests.support import evaluate_column_function, make_df


def read_with_avro_library(spark, schema, data):
    jvm_avro = spark._jvm.org.apache.avro
    reader = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(json.dumps(schema))
    )
    decoder = jvm_avro.io.DecoderFactory.get().binaryDecoder(bytearray(data), None)
    record = reader.read(None, decoder)
    assert decoder.isEnd()

    def to_python(value, avro_type):
        if not isinstance(value, JavaObject):
            return value
        return value.toString() if avro_type == "string" else bytes(value.array())

    return tuple(
        to_python(record.get(i), field["type"][1])
        for i, field in enumerate(schema["fields"])
    )


def test_encoded_records_are_readable_by_avro_library(spark):
    rows = [
        (
            "é" * 200,
            -(2**63),
            63,
            -0.0,
            True,
            Decimal("1.50"),
            date(1969, 12, 31),
            datetime(1970, 1, 1, 0, 0, 1, 5),
        ),
        (
            "",
            2**63 - 1,
            64,
            5e-324,
            False,
            Decimal("-2.00"),
            date(1970, 1, 1),
            datetime(1970, 1, 1),
        ),
        (None,) * 8,
    ]
    df = make_df(
        spark,
        rows,
        "a string, b long, c int, d double, e boolean, f decimal(5,2), g date, h timestamp_ntz",
    )
    encoded = [
        row[0] for row in df.select(avro.encode_record(df.schema.fields)).collect()
    ]
    decoded = [
        read_with_avro_library(
            spark, avro.build_avro_schema(df.schema.fields, "row"), data
        )
        for data in encoded
    ]
    assert decoded == [
        (*rows[0][:5], b"\x00\x96", -1, 1_000_005),
        (*rows[1][:5], b"\xff\x38", 0, 0),
        rows[2],
    ]
    assert struct.pack("<d", -0.0) in encoded[0]


def test_decimals_use_minimal_byte_length(spark):
    unscaled_values = [
        0,
        1,
        -1,
        127,
        128,
        -128,
        -129,
        255,
        32_768,
        -32_768,
        10**18 - 1,
        1 - 10**18,
    ]
    rows = [
        (Decimal(n).scaleb(-2), Decimal(n).scaleb(-18), Decimal(n))
        for n in unscaled_values
    ]
    df = make_df(spark, rows, "a decimal(18,2), b decimal(18,18), wide decimal(30,0)")
    encoded = [
        row[0] for row in df.select(avro.encode_record(df.schema.fields)).collect()
    ]
    expected_bytes = [
        n.to_bytes(max(n, ~n).bit_length() // 8 + 1, signed=True)
        for n in unscaled_values
    ]
    decoded = [
        read_with_avro_library(
            spark, avro.build_avro_schema(df.schema.fields, "row"), data
        )
        for data in encoded
    ]
    assert decoded == [
        (data, data, str(n)) for data, n in zip(expected_bytes, unscaled_values)
    ]


def test_rejects_unsupported_column_types(spark):
    with pytest.raises(ValueError, match="array"):
        avro.encode_record(make_df(spark, [], "a array<int>").schema.fields)


def test_decodes_fields_of_any_length(spark):
    records = [
        [b"x" * size, None, b"\xfe"] for size in (0, 1, 63, 64, 8191, 8192, 1_100_000)
    ]
    assert (
        evaluate_column_function(
            spark,
            lambda data: avro.decode_record_fields(data, 3),
            map(avro_strings, records),
            "binary",
        )
        == records
    )


def test_malformed_records_decode_to_null(spark):
    # Synthetic corruption: truncation, trailing bytes, an invalid union index, and negative, oversized or unterminated lengths.
    valid = avro_strings(["ab", None])
    malformed = [
        None,
        b"",
        valid[:-1],
        valid[:3],
        valid + b"\x00",
        b"\x04\x00",
        b"\x02\x01\x00",
        b"\x00\x02",
    ]
    malformed += [b"\x02\xfe\xff\xff\xff\x7f\x00", b"\x02" + b"\x80" * 9]
    assert evaluate_column_function(
        spark, lambda data: avro.decode_record_fields(data, 2), malformed, "binary"
    ) == [None] * len(malformed)
