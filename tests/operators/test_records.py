"""Test that all record formats decode equivalent payloads to the same fields. Corrupt bytes are synthetic."""

import pytest

from daybook import BinaryRecord, DictionaryField, Marks, SegmentList, XmlRecord
from daybook.fields import SEGMENT
from daybook.operators.records import SEGMENT_NO
from tests.support import DICTIONARY, change, feed, collect_sorted_tuples

XML = """<row><FEE m="2">20</FEE><NAME>Nguyễn</NAME><RATE>5.5</RATE><RATE m="2"/><RATE m="3">6.5</RATE>
<FEE>10</FEE><FEE m="1" s="2">11</FEE></row>"""
BINARY = "Nguyễn".encode() + b"\xfe5.5\xfd\xfd6.5\xfe10\xfc11\xfd20"
EXPECTED_FIELDS = {
    "NAME": ("Nguyễn", ["Nguyễn"], "1:Nguyễn"),
    "RATE": ("5.5", ["5.5", "6.5"], "1:5.5#2:#3:6.5"),
    "FEE": ("10", ["10", "11", "20"], "1:10#s2:11#2:20"),
    "INPUTTER": (None, None, None),
    "UNKNOWN": (None, None, None),
}
WIDE_DICTIONARY = [
    *DICTIONARY,
    *[DictionaryField(f"F{n}", 10 + n, f"f{n}") for n in range(100)],
]


def read_fields(record, changes_df):
    decoded_df = record.decode(changes_df)
    return {
        name: tuple(
            decoded_df.select(
                record.scalar(name), record.entries(name), record.packed(name)
            ).first()
        )
        for name in EXPECTED_FIELDS
    }


@pytest.mark.parametrize(
    ("record", "payload"),
    [
        (XmlRecord(DICTIONARY), XML),
        (XmlRecord(DICTIONARY), XML.encode()),
        (XmlRecord(WIDE_DICTIONARY), XML),
        (
            XmlRecord(DICTIONARY, ("no", "m")),
            XML.replace(" m=", " no=").replace(" s=", " m="),
        ),
        (
            XmlRecord(DICTIONARY, ("no", "m")),
            XML.replace(" m=", " no = ").replace(" s=", " m="),
        ),
        (BinaryRecord(DICTIONARY), BINARY),
        (
            BinaryRecord(DICTIONARY, Marks("7C", "2a", "5E")),
            "Nguyễn|5.5**6.5|10^11*20".encode(),
        ),
    ],
    ids=[
        "xml",
        "xml-as-bytes",
        "wide-xml",
        "other-attributes",
        "spaced-attributes",
        "binary",
        "other-marks",
    ],
)
def test_payload_formats_decode_to_same_fields(spark, record, payload):
    assert read_fields(record, feed(spark, change(1, payload))) == EXPECTED_FIELDS


def test_unrelated_dictionary_fields_do_not_affect_decoded_values(spark):
    duplicate_element_df = feed(spark, change(1, "<r><NAME></NAME><NAME>x</NAME></r>"))
    assert read_fields(XmlRecord(WIDE_DICTIONARY), duplicate_element_df) == read_fields(
        XmlRecord(DICTIONARY), duplicate_element_df
    )


def test_corrupt_bytes_empty_only_the_affected_value(spark):
    record = BinaryRecord(DICTIONARY)
    decoded_df = record.decode(
        feed(
            spark,
            change(1, b"\xc3\xfd\xa9\xfe5.5"),
            change(2, b"a\xfe\xfe\xfe\xfe\xfeb"),
            change(3, None),
        )
    )
    columns = (
        "pos",
        record.is_damaged(),
        record.packed("NAME"),
        record.scalar("RATE"),
        record.unknown_places(),
    )
    assert [row[1:] for row in collect_sorted_tuples(decoded_df, *columns)] == [
        (True, "1:#2:", "5.5", []),
        (False, "1:a", None, ["6"]),
        (False, None, None, None),
    ]


@pytest.mark.parametrize(
    ("payload", "drop_empty", "expected"),
    [
        (b"A\xfe\xfeC\xfe", False, [(1, "A"), (2, ""), (3, "C"), (4, "")]),
        (b"A\xfe\xfeC\xfe", True, [(1, "A"), (3, "C")]),
        (b"\x4f\xe1", False, [(1, None)]),
        (b"\xfe", True, [(0, None)]),
        (b"", False, [(0, None)]),
    ],
)
def test_preserves_segment_numbers(spark, payload, drop_empty, expected):
    record = SegmentList(drop_empty=drop_empty)
    assert (
        collect_sorted_tuples(
            record.decode(feed(spark, change(1, payload))),
            SEGMENT_NO,
            record.scalar(SEGMENT),
        )
        == expected
    )


def test_rejects_multibyte_delimiter():
    with pytest.raises(ValueError, match="one byte"):
        SegmentList("FEFE")
