"""Round-trip tests for the file and message connectors. Malformed lines and values are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from daybook import PayloadKind
from daybook.sinks.topic import to_messages
from daybook.sources.changes import land_changes, read_landed
from daybook.sources.messages import Codec, from_kafka, unreadable, decode_messages
from tests.support import change, feed, make_df, collect_sorted_tuples

PAYLOADS = {
    PayloadKind.TEXT: ['<r a="é">\n\\ 😀</r>', "", None],
    PayloadKind.BINARY: [bytes(range(256)), b"", None],
}


def make_edge_case_changes(spark, kind):
    return feed(
        spark,
        *[
            change(i, payload, scn=" 007", xid="", op_ts=None)
            for i, payload in enumerate(PAYLOADS[kind])
        ]
    )


def simulate_kafka_read(messages_df):
    kafka_metadata = {
        "topic": lit("t"),
        "partition": lit(0),
        "offset": lit(7),
        "timestamp": lit(datetime.now(UTC)),
    }
    return from_kafka(messages_df.withColumns(kafka_metadata))


@pytest.mark.parametrize("kind", PayloadKind)
def test_landing_files_round_trip_and_malformed_lines_are_quarantined(
    spark, tmp_path, kind
):
    changes_df = make_edge_case_changes(spark, kind)
    land_changes(changes_df, str(tmp_path / "landing"))
    malformed_lines = [
        '{"pos": "1", "recid": "cut',
        "heartbeat",
        '{"pos": "2"}{"pos": "3"}',
    ]
    (tmp_path / "landing" / "damaged.json").write_text("\n".join(malformed_lines))
    landed = read_landed(spark, str(tmp_path / "landing"), kind)
    assert collect_sorted_tuples(landed.changes) == collect_sorted_tuples(changes_df)
    assert landed.changes.count() == 3
    assert collect_sorted_tuples(landed.unparsed, "line") == sorted(
        (line,) for line in malformed_lines
    )


@pytest.mark.parametrize("kind", PayloadKind)
@pytest.mark.parametrize("codec", Codec)
def test_changes_round_trip_through_kafka_messages(spark, codec, kind):
    changes_df = make_edge_case_changes(spark, kind)
    decoded_df = decode_messages(
        simulate_kafka_read(to_messages(changes_df, codec, schema_id=41)), codec, kind
    )
    assert collect_sorted_tuples(
        decoded_df, *changes_df.columns
    ) == collect_sorted_tuples(changes_df)
    assert unreadable(decoded_df).count() == 0


def test_json_message_must_be_a_single_complete_object(spark):
    valid_json = b'{"recid": "A"}'
    malformed_values = [
        None,
        b"",
        b"null",
        b"7",
        b"[]",
        b"[" + valid_json + b"]",
        valid_json[:-1],
        b"{'recid': 'A'}",
        b'{"recid": "\xff"}',
    ]
    malformed_values += [
        valid_json + suffix
        for suffix in (
            b"x",
            b"]",
            b",",
            valid_json,
            b"," + valid_json,
            b',{"_seal": 0}]',
        )
    ]
    messages_df = make_df(
        spark,
        [
            (None, value)
            for value in [*malformed_values, b" " + valid_json + b"\n", b"{}"]
        ],
        "key binary, value binary",
    )
    decoded_df = decode_messages(simulate_kafka_read(messages_df), Codec.JSON)
    assert collect_sorted_tuples(decoded_df, "is_readable", "recid") == [
        (False, None)
    ] * len(malformed_values) + [(True, None), (True, "A")]


def test_json_messages_preserve_microsecond_precision(spark):
    df = make_df(
        spark,
        [("k", datetime(2024, 1, 15, 1, 2, 3, 4))],
        "rowkey string, at timestamp_ntz",
    )
    key, value = to_messages(df, Codec.JSON).first()
    assert (key, json.loads(value)) == (b"k", {"at": "2024-01-15T01:02:03.000004"})
