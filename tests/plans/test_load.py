import re
from datetime import date, datetime

import pytest

from daybook import (
    Backfill,
    BatchFolder,
    DatabaseTable,
    Dating,
    Field,
    Job,
    Level,
    ParquetTable,
    WarehouseLoad,
    XmlRecord,
)
from daybook.sinks.batches import StreamBatch
from daybook.sinks.database import embedded_database
from tests.support import (
    FIXED_TIMESTAMP,
    DICTIONARY,
    change,
    control,
    feed,
    get_physical_plan,
    collect_sorted_tuples,
    make_control_row,
)

OLD_DAY = date(2024, 1, 15)
NEW_DAY = date(2024, 1, 16)


def make_name_change(pos, name, **overrides):
    return change(pos, f"<row><NAME>{name}</NAME></row>", **overrides)


def warehouse(spark, path, fields=(Field("NAME"),), table=None, **options):
    table = table or ParquetTable(spark, path / "table")
    return WarehouseLoad(
        Job(XmlRecord(DICTIONARY), fields),
        table,
        BatchFolder(spark, path / "rejects"),
        **options,
    )


@pytest.fixture(params=["parquet", "database"])
def load(request, spark, tmp_path):
    if request.param == "parquet":
        yield warehouse(spark, tmp_path)
    else:
        with embedded_database(spark) as url:
            yield warehouse(spark, tmp_path, table=DatabaseTable(spark, url, "names"))


def test_keeps_latest_change_regardless_of_load_order(spark, load):
    control_table = control(spark)
    load.load(
        feed(
            spark,
            make_name_change(9, "a", scn=9),
            make_name_change(2, "c", scn=10),
            make_name_change(1, "b", scn=10),
        ),
        control_table,
        FIXED_TIMESTAMP,
    )
    load.load(
        feed(
            spark,
            make_name_change(8, "late", scn=9),
            make_name_change(7, "no scn", scn=None),
            make_name_change(1, "b", scn=10),
        ),
        control_table,
    )
    assert collect_sorted_tuples(
        load.content(), "banking_date", "name", "time_update"
    ) == [(OLD_DAY, "c", FIXED_TIMESTAMP)]
    load.load(
        feed(spark, make_name_change(3, "d", scn=10), change(4, None, op_type="D")),
        control_table,
    )
    stored_rows = collect_sorted_tuples(
        load.content(), "banking_date", "name", "commit_action"
    )
    assert stored_rows == [(OLD_DAY, "d", "U"), (NEW_DAY, None, "D")]


def test_load_is_idempotent_for_rows_and_rejects(spark, load):
    recids = ["A", "A ", "a", "", "😀" * 200, "x" * 201, None]
    changes_df = feed(
        spark,
        *[make_name_change(i, "é", recid=recid) for i, recid in enumerate(recids)],
        make_name_change(9, "x", op_type="U" * 256),
    )
    load.load(changes_df, control(spark), batch_id=1)
    initial_rows = collect_sorted_tuples(load.content())
    load.load(changes_df, control(spark), batch_id=1)
    assert collect_sorted_tuples(load.content()) == initial_rows
    assert [row[0] for row in initial_rows] == sorted(recids[:5])
    assert collect_sorted_tuples(load.rejects.read(), "reasons", "xmlrecord") == [
        ("ACTION_TOO_LONG", "<row><NAME>x</NAME></row>"),
        ("RECID_NULL", "<row><NAME>é</NAME></row>"),
        ("RECID_TOO_LONG", "<row><NAME>é</NAME></row>"),
    ]


@pytest.mark.parametrize("name", ["TIME_UPDATE", "_BUCKET", "POS"])
def test_rejects_field_with_reserved_column_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="standard columns"):
        warehouse(spark, tmp_path, [Field(name)])


def test_micro_batch_is_applied_once_even_if_banking_date_changes(spark, load):
    changes_df = feed(spark, make_name_change(1, "a"))
    for is_cob_completed in (False, True):
        load.load(
            changes_df,
            control(spark, make_control_row(is_cob_completed=is_cob_completed)),
            batch_id=StreamBatch("query", 7),
        )
    assert collect_sorted_tuples(load.content(), "banking_date") == [(OLD_DAY,)]
    assert not any(
        map(load.table.has_applied, [StreamBatch("query", 8), StreamBatch("other", 0)])
    )


def test_text_exceeding_database_column_length_is_rejected_with_reason(spark, tmp_path):
    fields = [Field("NAME"), Field("RATE", max_length=20_000), Field("FEE", "int")]
    rate_changes = [
        change(n, f"<row><RATE>😀{'é' * (n - 1)}</RATE></row>", recid=str(n))
        for n in (20_000, 20_001)
    ]
    with embedded_database(spark) as url:
        load = warehouse(spark, tmp_path, fields, DatabaseTable(spark, url, "notes"))
        load.load(
            feed(
                spark,
                make_name_change(1, "short"),
                make_name_change(2, "x" * 20_000),
                *rate_changes,
            ),
            control(spark),
        )
        assert collect_sorted_tuples(load.content(), "name", "rate") == [
            (None, "😀" + "é" * 19_999),
            ("short", None),
        ]
    assert collect_sorted_tuples(load.rejects.read(), "recid", "reasons") == [
        ("20001", "RATE_TOO_LONG"),
        ("R1", "NAME_TOO_LONG"),
    ]


def test_add_fields_backfills_once_using_only_the_stored_change(spark, tmp_path):
    def make_rate_change(pos, **overrides):
        return change(pos, f"<row><NAME>n</NAME><RATE>{pos}</RATE></row>", **overrides)

    warehouse(spark, tmp_path).load(
        feed(spark, make_rate_change(1), make_rate_change(2, recid="R2")),
        control(spark),
        FIXED_TIMESTAMP,
    )
    evolved_load = warehouse(spark, tmp_path, [Field("NAME"), Field("RATE", "int")])
    unmatched_sink = BatchFolder(spark, tmp_path / "unmatched")
    retained_df = feed(
        spark,
        make_rate_change(1),
        make_rate_change(3, scn=102),
        make_rate_change(4, recid="R2", scn=102),
    )
    update_ts = datetime(2024, 5, 1)
    assert [
        evolved_load.add_fields(retained_df, unmatched_sink, update_ts)
        for _ in range(2)
    ] == [["rate"], []]
    rows = collect_sorted_tuples(
        evolved_load.content(), "recid", "name", "rate", "time_update"
    )
    assert rows == [("R1", "n", 1, update_ts), ("R2", "n", None, FIXED_TIMESTAMP)]
    assert collect_sorted_tuples(unmatched_sink.read()) == [("R2", NEW_DAY)]


def test_empty_feed_creates_empty_table(spark, load):
    load.load(feed(spark), control(spark))
    assert load.content().columns == load.columns
    assert load.content().count() == 0


def test_schema_evolution_keeps_existing_rows_readable(spark, tmp_path, load):
    payload = "<row><NAME>n</NAME><RATE>5</RATE></row>"
    load.load(
        feed(spark, change(1, payload, scn=1), change(2, payload)), control(spark)
    )
    evolved_load = warehouse(
        spark, tmp_path, [Field("NAME"), Field("RATE", "int")], load.table
    )
    evolved_load.load(feed(spark, change(3, payload, recid="R2")), control(spark))
    assert collect_sorted_tuples(evolved_load.content(), "recid", "name", "rate") == [
        ("R1", "n", None),
        ("R1", "n", None),
        ("R2", "n", 5),
    ]


def test_as_of_returns_point_in_time_snapshot(spark, load):
    changes_df = feed(
        spark,
        make_name_change(1, "a", scn=1),
        change(2, None, op_type="D"),
        make_name_change(3, "b", recid="R2", scn=1),
    )
    load.load(changes_df, control(spark))
    days = (date(2024, 1, 1), OLD_DAY, NEW_DAY)
    assert [collect_sorted_tuples(load.as_of(day), "name") for day in days] == [
        [],
        [("a",), ("b",)],
        [("b",)],
    ]


def test_reload_date_overwrites_existing_rows_even_with_empty_feed(spark, load):
    control_table = control(spark)
    load.load(
        feed(
            spark,
            make_name_change(1, "kept", scn=1),
            make_name_change(2, "wrong", scn=900),
            make_name_change(3, "gone", recid="R2"),
        ),
        control_table,
    )
    load.reload_date(
        feed(
            spark, make_name_change(4, "right"), make_name_change(5, "other day", scn=2)
        ),
        control_table,
        NEW_DAY,
    )
    assert collect_sorted_tuples(load.content(), "name") == [("kept",), ("right",)]
    load.reload_date(feed(spark), control_table, NEW_DAY)
    assert collect_sorted_tuples(load.content(), "name") == [("kept",)]


def test_flags_positions_removed_since_previous_load(spark, tmp_path):
    load = warehouse(
        spark, tmp_path, [Field("RATE", level=Level.VM)], flag_removed=True
    )
    load.load(
        feed(spark, change(1, '<r><RATE>1</RATE><RATE m="2">2</RATE></r>', scn=1)),
        control(spark),
    )
    for _ in range(2):
        load.load(feed(spark, change(2, "<r><RATE>3</RATE></r>")), control(spark))
        assert collect_sorted_tuples(
            load.content(), "banking_date", "v_m", "rate", "flag_status"
        ) == [
            (OLD_DAY, 1, "1", "LIVE"),
            (OLD_DAY, 2, "2", "LIVE"),
            (NEW_DAY, 1, "3", "LIVE"),
            (NEW_DAY, 2, None, "D"),
        ]


def test_interrupted_backfill_resumes_with_pending_dates(spark, tmp_path, monkeypatch):
    days = range(1, 6)
    versions = [
        make_control_row(day, today=f"2024020{day}", valid_from=datetime(2024, 2, day))
        for day in days
    ]
    control_table = control(spark, *versions, dating=Dating.AT_DELIVERY)
    rows = [
        make_name_change(day, day, current_ts=f"2024-02-0{day} 12:00:00.000000")
        for day in days
    ]
    changes_df = feed(spark, *rows, rows[0] | {"recid": None, "pos": "rejected"})
    backfill = Backfill(
        warehouse(spark, tmp_path), str(tmp_path / "progress"), dates_per_step=2
    )

    with monkeypatch.context() as patch:
        remaining_upserts = iter([backfill.load.upsert])
        patch.setattr(
            backfill.load, "upsert", lambda *args: next(remaining_upserts)(*args)
        )
        with pytest.raises(StopIteration):
            backfill.run(changes_df, control_table)
    committed_files = set(backfill.load.table.read().inputFiles())

    assert backfill.run(changes_df, control_table) == [
        date(2024, 2, day) for day in (3, 4, 5)
    ]
    assert backfill.run(changes_df, control_table) == []
    assert collect_sorted_tuples(backfill.load.content(), "banking_date", "name") == [
        (date(2024, 2, day), str(day)) for day in days
    ]
    assert committed_files < set(backfill.load.table.read().inputFiles())
    assert backfill.load.rejects.read().count() == 1


def test_backfill_step_prunes_date_partitions(spark, tmp_path, monkeypatch):
    backfill = Backfill(
        warehouse(spark, tmp_path), str(tmp_path / "progress"), dates_per_step=1
    )
    plans = []
    monkeypatch.setattr(
        backfill.load,
        "upsert",
        lambda dated_df, _: plans.append(get_physical_plan(dated_df)),
    )
    backfill.run(
        feed(spark, make_name_change(1, "a", scn=1), make_name_change(2, "b")),
        control(spark),
    )
    for plan, day in zip(plans[:2], (OLD_DAY, NEW_DAY), strict=True):
        assert re.search(rf"PartitionFilters: \[[^]]*= {day}", plan)
