"""Tests for stream failures, restarts and side outputs across micro-batches. Corrupt payloads are synthetic."""

import os
from datetime import datetime

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id

from daybook import Field, Job, Level, XmlRecord
from daybook.runtime.session import configured
from daybook.sources.changes import stream_changes
from daybook.sources.schemas import PayloadKind
from daybook.streaming import state
from daybook.streaming.replay import DeliveryPlan, Replay
from tests.support import DICTIONARY, change, control, feed, collect_sorted_tuples

NAME_JOB = Job(XmlRecord(DICTIONARY), [Field("NAME")])
RATES = Job(XmlRecord(DICTIONARY), [Field("RATE", level=Level.VM)])


def make_replay(spark, path, *deliveries):
    """Build a Replay from the given deliveries, storing each change's delivery index in its transaction ID."""
    changes = [
        row | {"xid": str(delivery_index)}
        for delivery_index, rows in enumerate(deliveries)
        for row in rows
    ]
    return Replay(
        feed(spark, *changes),
        DeliveryPlan(col("xid"), len(deliveries)),
        str(path / "replay"),
    )


def test_positions_are_current_after_every_batch_and_restart(spark, tmp_path):
    two_rates_xml = '<r><RATE>a</RATE><RATE m="2">b</RATE></r>'
    one_rate_xml = "<r><RATE>c</RATE></r>"
    late_xml = '<r><RATE m="3">d</RATE></r>'
    steps = [
        (change(1, two_rates_xml, scn=2), [(1, "a", "LIVE", 2), (2, "b", "LIVE", 2)]),
        (change(2, one_rate_xml, scn=3), [(1, "c", "LIVE", 3), (2, None, "D", 3)]),
        (
            change(3, late_xml, scn=1),
            [(1, "c", "LIVE", 3), (2, None, "D", 3), (3, None, "D", 3)],
        ),
        (change(4, None, scn=4, op_type="D"), [(m, None, "D", 4) for m in (1, 2, 3)]),
    ]
    replay = make_replay(spark, tmp_path, *[[row] for row, _ in steps])
    for _, expected in steps:
        table = state.positions_table(spark, tmp_path / "table")
        replay.run(
            state.upsert_live_positions(replay.stream, RATES, table), deliveries=1
        )
        assert (
            collect_sorted_tuples(
                table.read(), "v_m", "rate", "flag_status", "commit_scn"
            )
            == expected
        )


def test_lag_metrics_include_late_rows_after_restart(spark, tmp_path):
    later_day_change = change(
        2,
        None,
        op_ts="2024-02-01 00:00:00.000000",
        current_ts="2024-02-01 00:00:00.000000",
    )
    late_change = change(3, None, current_ts="2024-01-15 10:31:00.123457")
    replay = make_replay(
        spark, tmp_path, [change(1, None), later_day_change], [late_change]
    )
    table = state.lag_table(spark, tmp_path / "table")
    for expected in [(1, 0, 1_876_544), (2, 1, 60_000_001)]:
        replay.run(state.lag_windows(replay.stream, table), deliveries=1)
        metrics = collect_sorted_tuples(
            table.read(), "window_start", "n_rows", "n_slow", "max_lag_us"
        )
        assert metrics == [
            (datetime(2024, 1, 15, 10), *expected),
            (datetime(2024, 2, 1), 1, 0, 0),
        ]


def test_duplicate_is_dropped_across_restart(spark, tmp_path):
    changes_df = feed(
        spark, change(1, "<r/>"), change(2, "<r/>"), change(1, "<r/>")
    ).coalesce(1)
    replay = Replay(
        changes_df,
        DeliveryPlan(monotonically_increasing_id(), 3),
        str(tmp_path / "replay"),
    )
    with configured(spark, state.state_settings(2, off_heap=True)):
        for n_deliveries in (2, 1):
            replay.run(
                state.deduplicate_stream(replay.stream, str(tmp_path / "sink")),
                deliveries=n_deliveries,
            )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "sink"))
    ) == collect_sorted_tuples(changes_df.distinct())


def test_bulk_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    feed(spark, *[change(1, None)] * 5000, change(2, None)).coalesce(1).write.parquet(
        str(tmp_path / "inbox")
    )
    changes_df = stream_changes(spark, str(tmp_path / "inbox"), PayloadKind.TEXT)
    writer = state.deduplicate_stream(changes_df, str(tmp_path / "sink")).trigger(
        availableNow=True
    )
    query = writer.option("checkpointLocation", str(tmp_path / "progress")).start()
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "sink")).count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
