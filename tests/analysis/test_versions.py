import pytest

from daybook import BinaryRecord, XmlRecord
from daybook.analysis import delivery, versions
from daybook.operators.envelope import with_audit
from tests.support import DICTIONARY, change, feed, make_df, collect_sorted_tuples


@pytest.mark.parametrize(
    ("record", "old", "new"),
    [
        (
            XmlRecord(DICTIONARY),
            '<r><NAME>a&amp;b</NAME><RATE>1 %</RATE><RATE m="2">2</RATE><FEE/></r>',
            "<r><RATE m='3'>3</RATE><RATE>9 %</RATE><NAME>a&#38;b</NAME></r>",
        ),
        (BinaryRecord(DICTIONARY), b"a&b\xfe1 %\xfd2\xfe\xfd", b"a&b\xfe9 %\xfd\xfd3"),
    ],
    ids=["xml", "binary"],
)
def test_cell_changes_exclude_unchanged_text(spark, record, old, new):
    cell_changes = versions.get_cell_changes(
        with_audit(feed(spark, change(1, old), change(2, new))), record
    )
    assert collect_sorted_tuples(
        cell_changes, "field_name", "v_m", "old_text", "new_text"
    ) == [
        ("RATE", 1, "1 %", "9 %"),
        ("RATE", 2, "2", None),
        ("RATE", 3, None, "3"),
    ]


def test_history_intervals_close_on_delete_and_merge_unchanged_versions(spark):
    payload = "<r><NAME>Ann</NAME></r>"
    events = [
        (payload, "I"),
        (None, "U"),
        (payload, "U"),
        (payload, "D"),
        (payload, "I"),
    ]
    changes = feed(
        spark,
        *[
            change(scn, xml, scn=scn, op_type=op_type)
            for scn, (xml, op_type) in enumerate(events, 1)
        ],
    )
    intervals = versions.build_history_intervals(
        with_audit(changes), XmlRecord(DICTIONARY), ["NAME"]
    )
    assert collect_sorted_tuples(intervals) == [
        ("R1", 1, 4, "Ann", 2),
        ("R1", 5, None, "Ann", 1),
    ]


def test_finds_version_gaps_within_and_across_blocks(spark):
    counters = make_df(
        spark,
        [("a", n) for n in (None, -1, 1, 1, 2, 4095, 4096, 20_000)],
        "recid string, n int",
    )
    assert collect_sorted_tuples(
        delivery.find_version_gaps(counters, "n"), "first_missing", "last_missing"
    ) == [
        (0, 0),
        (3, 4094),
        (4097, 19_999),
    ]
