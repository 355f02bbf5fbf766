"""Tests for streaming writes to keyed tables and logs: retries, new checkpoints and out-of-order changes."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from daybook import BatchFolder, ParquetTable, WarehouseLoad
from daybook.runtime.session import configured
from daybook.streaming import state
from daybook.streaming.removals import to_warehouse_with_removals
from tests.streaming.test_streams import RATES, make_replay
from tests.support import change, control, collect_sorted_tuples

OLD_DAY = date(2024, 1, 15)
NEW_DAY = date(2024, 1, 16)


def warehouse(spark, path, job):
    return WarehouseLoad(
        job, ParquetTable(spark, path / "table"), BatchFolder(spark, path / "rejects")
    )


def tiers(pos, scn, *positions, **overrides):
    return change(
        pos,
        "<r>" + "".join(f'<RATE m="{m}">{pos}</RATE>' for m in positions) + "</r>",
        scn=scn,
        **overrides,
    )


def test_restart_with_different_settings_does_not_duplicate_positions(spark, tmp_path):
    deliveries = [
        [tiers(100 * scn + n, scn, 1, recid=str(n)) for n in range(20)]
        for scn in (1, 2, 3)
    ]
    replay = make_replay(spark, tmp_path, *deliveries)
    for scn, (shuffle_partitions, file_bytes) in enumerate(
        [(4, 1_000), (16, 10**9), (2, 500)], 1
    ):
        table = state.positions_table(spark, tmp_path / "table", file_bytes)
        with configured(
            spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
        ):
            replay.run(
                state.upsert_live_positions(replay.stream, RATES, table), deliveries=1
            )
        assert collect_sorted_tuples(table.read(), "recid", "commit_scn") == sorted(
            (str(n), scn) for n in range(20)
        )


def test_late_change_adds_and_retracts_tombstones_of_next_change(spark, tmp_path):
    initial_rows = [(OLD_DAY, 1, 1, "1"), (OLD_DAY, 2, 1, "1")]
    steps = [
        ([tiers(1, 1, 1, 2)], initial_rows),
        (
            [tiers(2, 103, 1), tiers(1, 1, 1, 2)],
            [*initial_rows, (NEW_DAY, 1, 103, "2"), (NEW_DAY, 2, 103, None)],
        ),
        # SCN 2 arrives late: it removes position 2 a day earlier and adds position 3, which SCN 103 then removes.
        (
            [tiers(3, 2, 3), tiers(4, 102, 9, op_type="U" * 256)],
            [
                *[(OLD_DAY, 1, 2, None), (OLD_DAY, 2, 2, None), (OLD_DAY, 3, 2, "3")],
                *[(NEW_DAY, 1, 103, "2"), (NEW_DAY, 3, 103, None)],
            ],
        ),
    ]
    replay = make_replay(spark, tmp_path, *[changes for changes, _ in steps])
    for _, expected in steps:
        load = warehouse(spark, tmp_path, RATES)
        journal = BatchFolder(spark, tmp_path / "journal")
        replay.run(
            to_warehouse_with_removals(
                replay.stream, load, partial(control, spark), journal
            ),
            deliveries=1,
        )
        expected_with_status = [(*row, "LIVE" if row[-1] else "D") for row in expected]
        assert (
            collect_sorted_tuples(
                load.content(),
                "banking_date",
                "v_m",
                "commit_scn",
                "rate",
                "flag_status",
            )
            == expected_with_status
        )
    assert collect_sorted_tuples(load.rejects.read(), "reasons") == [
        ("ACTION_TOO_LONG",)
    ]
