from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, length, localtimestamp, pandas_udf, reverse

from daybook import (
    BinaryRecord,
    DeclarationError,
    DictionaryField,
    Field,
    Job,
    Level,
    SqlColumn,
    XmlRecord,
    call,
)
from daybook.operators.envelope import SINK_COLUMNS, with_audit
from tests.support import (
    FIXED_TIMESTAMP,
    DICTIONARY,
    change,
    control,
    feed,
    collect_sorted_tuples,
)

RECORD = XmlRecord(DICTIONARY)
FULL_PAYLOAD = """<row><NAME>Ann</NAME><RATE>5.5</RATE><RATE m="2">6.0</RATE><RATE m="3">6.5</RATE>
<FEE>10</FEE><FEE m="1" s="2">11</FEE><FEE m="2">20</FEE>
<INPUTTER>1_ANN</INPUTTER><INPUTTER m="2">2_BOB</INPUTTER></row>"""
MULTIVALUE_FIELDS = [Field("RATE", level=Level.VM), Field("FEE", level=Level.VS)]
EXPLODED_COLUMNS = ("v_m", "v_s", "rate", "fee", "flag_status")
EXPECTED_FULL_ROWS = [
    (1, 1, "5.5", "10", "LIVE"),
    (1, 2, "5.5", "11", "LIVE"),
    (2, 1, "6.0", "20", "LIVE"),
    (3, 1, "6.5", None, "LIVE"),
]


def run_job(spark, fields, payload=FULL_PAYLOAD, **options):
    job = Job(RECORD, fields, **options)
    return collect_sorted_tuples(
        job.rows(feed(spark, change(1, payload)), control(spark)), *job.columns
    )


def test_sink_row_has_envelope_audit_field_and_date_columns(spark):
    row = (
        Job(RECORD, [Field("RATE", "decimal(5,2)")])
        .rows(feed(spark, change(1, FULL_PAYLOAD)), control(spark), FIXED_TIMESTAMP)
        .first()
    )
    assert list(row.asDict().items()) == [
        ("rowkey", "R1"),
        ("lookup_key", "L1"),
        ("recid", "R1"),
        ("op_ts", "2024-01-15 10:30:00.123456"),
        ("rep_ts", "2024-01-15 10:30:02.000000"),
        ("current_ts", "2024-04-01 00:00:00.000000"),
        ("commit_ts", datetime(2024, 1, 15, 10, 30, 0, 123456)),
        ("replicat_ts", datetime(2024, 1, 15, 10, 30, 2)),
        ("stream_ts", FIXED_TIMESTAMP),
        ("table_name", "ACCOUNT"),
        ("commit_scn", 101),
        ("commit_action", "U"),
        ("rate", Decimal("5.50")),
        ("banking_date", date(2024, 1, 16)),
    ]


def test_processing_time_defaults_to_wall_clock(spark):
    row = (
        Job(RECORD, [Field("NAME")])
        .rows(feed(spark, change(1, FULL_PAYLOAD)))
        .withColumn("now", localtimestamp())
        .first()
    )
    assert datetime.fromisoformat(row.current_ts) == row.stream_ts
    assert abs(row.stream_ts - row.now) < timedelta(minutes=1)


def test_orders_columns_by_level_and_strips_localref_prefix(spark):
    result_df = Job(
        RECORD, [*reversed(MULTIVALUE_FIELDS), Field("LOCALREF_NAME")]
    ).rows(feed(spark), control(spark))
    assert result_df.columns == [
        *SINK_COLUMNS,
        "name",
        "rate",
        "fee",
        "v_m",
        "v_s",
        "flag_status",
        "banking_date",
    ]


@pytest.mark.parametrize(
    ("record", "payload"),
    [
        (RECORD, FULL_PAYLOAD),
        (BinaryRecord(DICTIONARY), b"Ann\xfe5.5\xfd6.0\xfd6.5\xfe10\xfc11\xfd20"),
    ],
)
def test_explode_unions_field_positions_and_repeats_values_across_subvalues(
    spark, record, payload
):
    assert (
        collect_sorted_tuples(
            Job(record, MULTIVALUE_FIELDS).rows(feed(spark, change(1, payload))),
            *EXPLODED_COLUMNS
        )
        == EXPECTED_FULL_ROWS
    )


@pytest.mark.parametrize(
    ("payload", "op_type", "expected"),
    [
        ("<row><NAME>Bo</NAME></row>", "I", [(1, 1, None, None, "D")]),
        (None, "D", [(1, 1, None, None, "D")]),
        ('<row><RATE m="2">1</RATE></row>', "D", [(2, 1, "1", None, "D")]),
        ('<row><FEE m="2" s="3"/></row>', None, [(2, 3, None, None, "LIVE")]),
        (
            '<row><RATE>A</RATE><RATE m="1" s="3">C</RATE></row>',
            "d",
            [(1, 1, "s1:A#s3:C", None, "LIVE")],
        ),
    ],
    ids=[
        "no-positions",
        "bare-delete",
        "delete",
        "lone-empty-cell",
        "value-with-subvalues",
    ],
)
def test_tombstones_deletes_and_gaps(spark, payload, op_type, expected):
    assert (
        collect_sorted_tuples(
            Job(RECORD, MULTIVALUE_FIELDS).rows(
                feed(spark, change(1, payload, op_type=op_type))
            ),
            *EXPLODED_COLUMNS
        )
        == expected
    )


def test_emits_one_tombstone_per_removed_position(spark):
    reduced_payload = "<row><RATE>1</RATE></row>"
    changes_df = feed(
        spark,
        change(3, FULL_PAYLOAD, scn=9),
        change(1, reduced_payload, scn=10),
        change(2, None, scn=10),
        change(4, None, scn=11),
    )
    result_df = Job(
        RECORD, MULTIVALUE_FIELDS, carry=["pos", "origin"]
    ).shape_with_removed(with_audit(changes_df.union(changes_df)))
    assert collect_sorted_tuples(
        result_df.where("commit_scn > 9"),
        col("pos").cast("int"),
        "v_m",
        "v_s",
        "origin",
        "flag_status",
    ) == [
        (1, 1, 1, "PRESENT", "LIVE"),
        (1, 1, 2, "REMOVED", "D"),
        (1, 2, 1, "REMOVED", "D"),
        (1, 3, 1, "REMOVED", "D"),
        (2, 1, 1, "REMOVED", "D"),
        (4, 1, 1, "EMPTY", "D"),
    ]


def test_record_level_fields_are_unaffected_by_explode(spark):
    fields = [
        Field("FEE", join="*", alias="fees"),
        Field("INPUTTER", entry=2, transform=call("lower")),
        Field("INPUTTER_HIS"),
        Field("RECID", transform=call("substring", 2, 1), alias="serial"),
    ]
    assert run_job(spark, fields) == [("10*11*20", "2_bob", "ANN BOB", "1")]
    assert [
        row[:4] for row in run_job(spark, [*fields, *MULTIVALUE_FIELDS])
    ] == run_job(spark, fields) * 4


def test_staged_and_direct_paths_return_same_rows(spark):
    job = Job(
        RECORD, [Field("FEE", "int", entry=2, alias="second"), *MULTIVALUE_FIELDS]
    )
    changes_df = feed(spark, change(1, FULL_PAYLOAD), change(2, None, recid=None))
    control_table = control(spark)
    staged_df = job.multivalue_stage(changes_df, datetime(2030, 1, 1))
    assert collect_sorted_tuples(
        job.shape_stage(control_table.date(with_audit(staged_df)), FIXED_TIMESTAMP)
    ) == collect_sorted_tuples(job.rows(changes_df, control_table, FIXED_TIMESTAMP))


def test_field_is_transformed_then_wrapped_then_cast(spark):
    fields = [
        Field(
            "RATE", "int", transform=call("token_field", ".", 1), wrap="concat($, $)"
        ),
        Field("NAME", wrap="concat('$', $)"),
        Field("FEE", "double", wrap=length),
    ]
    assert run_job(spark, fields) == [(55, "$Ann", 2.0)]


def test_string_type_skips_cast(spark):
    fields = [Field("NAME", "string", transform=call("parse_date"))]
    assert run_job(spark, fields, "<r><NAME>20240115</NAME></r>") == [
        (date(2024, 1, 15),)
    ]


def test_resolves_user_defined_functions_by_name(spark):
    @pandas_udf("string")
    def repeat_text(text: pd.Series, times: pd.Series) -> pd.Series:
        return text * times

    spark.udf.register("site_repeat", repeat_text)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION site_greet(name STRING) RETURNS STRING RETURN 'Dear ' || name"
    )
    fields = [
        Field("NAME", transform=call("site_repeat", 2), alias="a"),
        Field("NAME", transform=call("site_greet"), alias="b"),
        Field("NAME", transform=call("BACKWARDS"), alias="c"),
    ]
    assert run_job(spark, fields, functions={"backwards": reverse}) == [
        ("AnnAnn", "Dear Ann", "nnA")
    ]


def test_custom_sql_can_reference_envelope_row_and_control_columns(spark):
    sql = "concat_ws('|', data.recid, data.name, data.xmlrecord['RATE'], data.xmlrecord['IDX'], control.today)"
    fields = [
        Field("NAME", wrap="concat($, data.commit_scn)"),
        SqlColumn("fees", "data.xmlrecord['FEE_multivalue']"),
        SqlColumn("all", sql),
        MULTIVALUE_FIELDS[0],
    ]
    assert run_job(spark, fields)[1] == (
        "Ann101",
        "1:10#s2:11#2:20",
        "R1|Ann|6.0|2|20240116",
        "6.0",
    )


def test_column_names_can_match_internal_columns_or_contain_dots(spark):
    names = ["POS", "XMLRECORD", "CONTROL", "DATA", "ORIGIN", "SHORT.NAME"]
    job = Job(
        XmlRecord([DictionaryField(name, 1, "NAME") for name in names]),
        [Field(n, level=Level.VM) for n in names],
    )
    assert (
        job.rows(feed(spark, change(1, FULL_PAYLOAD)), control(spark)).first()[12:18]
        == ("Ann",) * 6
    )


@pytest.mark.parametrize(
    "field", [Field("NAME", "int"), Field("NAME", transform=call("parse_date"))]
)
def test_strict_mode_reports_value_that_fails_conversion(spark, field):
    assert run_job(spark, [field]) == [(None,)]
    assert run_job(spark, [field], "<row><NAME/></row>", strict=True) == [(None,)]
    with pytest.raises(
        SparkRuntimeException, match="name of record R1 does not convert: 'Ann'"
    ):
        run_job(spark, [field], strict=True)


@pytest.mark.parametrize(
    ("declare", "reason"),
    [
        (lambda: [], "at least one"),
        (lambda: [Field("NAME", entry=0)], "count from 1"),
        (lambda: [Field("NAME", entry=1, join=" ")], "either"),
        (lambda: [Field("RATE"), Field("RATE", level=Level.VM)], "repeat: rate"),
        (lambda: [Field("RECID")], "standard columns: recid"),
        (
            lambda: [Field("NAME", transform=call("token_field", "_", 0))],
            "count from 1",
        ),
        (
            lambda: [Field("NAME", transform=call("substring", 1, 2, 3))],
            "does not take",
        ),
    ],
)
def test_rejects_invalid_field_declarations(spark, declare, reason):
    with pytest.raises(DeclarationError, match=reason):
        Job(RECORD, declare()).rows(feed(spark))
