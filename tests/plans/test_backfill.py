"""Tests for how a backfill reads and stages its change feed. All changes, including invalid ones, are synthetic."""

import pytest
from pyspark.sql.functions import concat

from daybook import Backfill, Dating, Field, Level, SqlColumn
from daybook.operators.envelope import with_audit
from tests.plans.test_load import NEW_DAY, OLD_DAY, make_name_change, warehouse
from tests.support import (
    FIXED_TIMESTAMP,
    change,
    control,
    feed,
    get_physical_plan,
    collect_sorted_tuples,
    make_control_row,
)

EDGE_CASE_CHANGES = [
    *[make_name_change(1, "copied")] * 2,
    make_name_change(2, "no scn", scn=None),
    make_name_change(3, "older", scn=1, xid="X2"),
    make_name_change(4, "newer", scn=2),
    change(5, None, recid="", op_type=None),
    change(6, "", recid="R2", op_type="D", op_ts=None),
    *[make_name_change(7, "no id", recid=None)] * 2,
    make_name_change(8, "long id", recid="x" * 201, scn=1),
    make_name_change(9, "long action", op_type="U" * 256),
    make_name_change(10, "no date", lookup_key="L2"),
    make_name_change(11, "no company", lookup_key=None, recid=None),
]
EDGE_CASE_CONTROL_ROWS = [
    make_control_row(),
    make_control_row(2, recid="L2", today=None),
]
LOAD_CONFIGS = {
    "plain": {},
    "exploded": {"fields": [Field("NAME", level=Level.VM)]},
    "width": {"fields": [Field("NAME", max_length=5)]},
    "sql": {"fields": [SqlColumn("source", "data.rowkey || xid || control.today")]},
    "wrapper": {
        "fields": [Field("NAME", wrap=lambda name: concat(name, "lookup_key"))]
    },
    "order": {"order": ["xid", "commit_scn", "pos"]},
}


def stop(*_, **__):
    raise OSError("stopped")


@pytest.mark.parametrize("kind", LOAD_CONFIGS)
def test_backfill_rows_and_rejects_match_single_load(spark, tmp_path, kind):
    changes_df = feed(spark, *EDGE_CASE_CHANGES)
    control_table = control(spark, *EDGE_CASE_CONTROL_ROWS)
    single_load, backfill_load = [
        warehouse(spark, tmp_path / name, **LOAD_CONFIGS[kind])
        for name in ("whole", "stepped")
    ]
    single_load.load(changes_df, control_table, FIXED_TIMESTAMP)
    assert Backfill(backfill_load, str(tmp_path / "progress")).run(
        changes_df, control_table, FIXED_TIMESTAMP
    ) == [OLD_DAY, NEW_DAY]
    assert collect_sorted_tuples(backfill_load.table.read()) == collect_sorted_tuples(
        single_load.table.read()
    )
    assert collect_sorted_tuples(backfill_load.rejects.read()) == collect_sorted_tuples(
        single_load.rejects.read()
    )


@pytest.mark.parametrize("rows", [[], [make_name_change(1, "no id", recid=None)]])
def test_feed_without_valid_rows_creates_empty_table(spark, tmp_path, rows):
    load = warehouse(spark, tmp_path)
    assert (
        Backfill(load, str(tmp_path / "progress")).run(
            feed(spark, *rows), control(spark)
        )
        == []
    )
    assert (load.content().count(), load.rejects.read().count()) == (0, len(rows))


def test_feed_is_read_once_when_run_fails_before_writing_rejects(
    spark, tmp_path, monkeypatch
):
    backfill = Backfill(warehouse(spark, tmp_path), str(tmp_path / "progress"))
    plans = []
    changes_df = feed(
        spark, make_name_change(1, "a"), make_name_change(2, "b", recid=None)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            backfill.load,
            "set_aside",
            lambda dated_df, **_: stop(plans.append(get_physical_plan(dated_df))),
        )
        backfill.run(changes_df, control(spark))
    assert "PartitionFilters: [isnull(banking_date" in plans[0]

    assert backfill.run(feed(spark), control(spark)) == [NEW_DAY]
    assert collect_sorted_tuples(backfill.load.content(), "name") == [("a",)]
    assert collect_sorted_tuples(
        backfill.load.rejects.read(), "banking_date", "xid", "reasons"
    ) == [(NEW_DAY, "X1", "RECID_NULL")]


def test_field_added_on_resume_can_access_all_change_columns(
    spark, tmp_path, monkeypatch
):
    changes_df = feed(spark, make_name_change(1, "a"))
    progress_path = str(tmp_path / "progress")
    initial_load = warehouse(spark, tmp_path)
    resumed_load = warehouse(spark, tmp_path, **LOAD_CONFIGS["sql"])
    monkeypatch.setattr(initial_load, "upsert", stop)
    with pytest.raises(OSError, match="stopped"):
        Backfill(initial_load, progress_path).run(changes_df, control(spark))
    Backfill(resumed_load, progress_path).run(changes_df, control(spark))
    assert collect_sorted_tuples(resumed_load.content(), "source") == [
        ("R1X120240116",)
    ]


@pytest.mark.parametrize("dating", Dating)
def test_prepared_control_table_does_not_recompute_statistics(
    spark, monkeypatch, dating
):
    control_table = control(spark, dating=dating)
    changes_df = feed(spark, make_name_change(1, "a"))
    control_table.prepare()
    for action in ("count", "first"):
        monkeypatch.setattr(type(changes_df), action, stop)
    assert collect_sorted_tuples(
        control_table.date(with_audit(changes_df)), "banking_date"
    ) == [(NEW_DAY,)]
