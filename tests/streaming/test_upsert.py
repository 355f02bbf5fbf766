"""Tests for what a streaming upsert retains from a micro-batch and how often it scans it. All data is synthetic."""

import pytest

from daybook import Field, Level, WarehouseLoad
from daybook.sinks.batches import StreamBatch
from tests.plans.test_backfill import (
    LOAD_CONFIGS,
    EDGE_CASE_CHANGES,
    EDGE_CASE_CONTROL_ROWS,
)
from tests.plans.test_load import make_name_change, warehouse
from tests.support import (
    FIXED_TIMESTAMP,
    control,
    feed,
    get_physical_plan,
    collect_sorted_tuples,
)

BATCH = StreamBatch("query", 0)
STREAMING_LOAD_CONFIGS = LOAD_CONFIGS | {
    "flagged": {"fields": [Field("NAME", level=Level.VM)], "flag_removed": True}
}


def test_rejects_are_read_from_cache_populated_by_upsert(spark, tmp_path, monkeypatch):
    load = warehouse(spark, tmp_path)

    def set_aside_spy(dated_df, batch_id):
        assert load.table.has_applied(batch_id)
        assert "InMemoryTableScan" in get_physical_plan(dated_df.select("recid"))
        assert collect_sorted_tuples(dated_df, "recid", "xid", "control.today") == [
            (None, "X1", "20240116"),
            ("R1", None, None),
        ]
        WarehouseLoad.set_aside(load, dated_df, batch_id)

    monkeypatch.setattr(load, "set_aside", set_aside_spy)
    load.load(
        feed(spark, make_name_change(1, "a"), make_name_change(2, "b", recid=None)),
        control(spark),
        FIXED_TIMESTAMP,
        BATCH,
    )
    assert collect_sorted_tuples(load.rejects.read(), "xid", "reasons") == [
        ("X1", "RECID_NULL")
    ]


@pytest.mark.parametrize(
    ("kind", "rows"),
    [*[(kind, EDGE_CASE_CHANGES) for kind in STREAMING_LOAD_CONFIGS], ("plain", [])],
)
def test_streaming_load_writes_same_rows_and_rejects_as_batch_load(
    spark, tmp_path, kind, rows
):
    changes_df = feed(spark, *rows)
    control_table = control(spark, *EDGE_CASE_CONTROL_ROWS)
    batch_load, streaming_load = [
        warehouse(spark, tmp_path / name, **STREAMING_LOAD_CONFIGS[kind])
        for name in ("plain", "streamed")
    ]
    batch_load.load(changes_df, control_table, FIXED_TIMESTAMP)
    for _ in range(2):
        streaming_load.load(changes_df, control_table, FIXED_TIMESTAMP, BATCH)
    assert collect_sorted_tuples(streaming_load.table.read()) == collect_sorted_tuples(
        batch_load.table.read()
    )
    assert collect_sorted_tuples(
        streaming_load.rejects.read()
    ) == collect_sorted_tuples(batch_load.rejects.read())
