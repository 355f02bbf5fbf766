"""Tests for what each micro-batch reads and recomputes to track removed positions. All change events are synthetic."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from daybook import BatchFolder
from daybook.operators.history import History
from daybook.operators.newest import newest
from daybook.operators.skew import semi_join
from daybook.streaming import removals
from tests.streaming.test_streams import RATES, make_replay
from tests.streaming.test_tables import NEW_DAY, OLD_DAY, tiers, warehouse
from tests.support import change, control, collect_sorted_tuples, make_control_row


def build_removals_stream(spark, path, *deliveries, read_control=None):
    replay = make_replay(spark, path, *deliveries)
    load = warehouse(spark, path, RATES)
    read_control = read_control or partial(control, spark)
    journal = BatchFolder(spark, path / "journal")
    return (
        replay,
        load,
        removals.to_warehouse_with_removals(replay.stream, load, read_control, journal),
    )


def test_lookup_uses_distinct_keys_and_searches_only_earlier_batches(
    spark, tmp_path, monkeypatch
):
    lookups = []

    def semi_join_spy(df, keys_df, *args, **kwargs):
        lookups.append(
            (collect_sorted_tuples(df, "rate"), collect_sorted_tuples(keys_df, "recid"))
        )
        return semi_join(df, keys_df, *args, **kwargs)

    monkeypatch.setattr(removals, "semi_join", semi_join_spy)
    replay, _, writer = build_removals_stream(
        spark, tmp_path, [tiers(1, 1, 1)], [tiers(2, 2, 1, 2), tiers(3, 3, 1)]
    )
    replay.run(writer)
    assert lookups == [([("1",)], [("R1",)])]


def test_dates_before_first_affected_date_of_record_are_not_recomputed(
    spark, tmp_path, monkeypatch
):
    computed_batches = []

    def newest_spy(df, *args, **kwargs):
        computed_batches.append(
            collect_sorted_tuples(df, "banking_date", "v_m", "rate")
        )
        return newest(df, *args, **kwargs)

    monkeypatch.setattr(removals, "newest", newest_spy)
    replay, load, writer = build_removals_stream(
        spark, tmp_path, [tiers(1, 1, 1)], [tiers(2, 102, 2)]
    )
    replay.run(writer)
    assert computed_batches == [
        [(OLD_DAY, 1, "1")],
        [(NEW_DAY, 1, None), (NEW_DAY, 2, "2")],
    ]
    assert collect_sorted_tuples(load.content(), "banking_date", "v_m", "rate") == [
        *computed_batches[0],
        *computed_batches[1],
    ]


def test_retried_batch_keeps_tombstones_when_control_row_is_missing(
    spark, tmp_path, monkeypatch
):
    def fail_merge(*_, **__):
        raise OSError("crashed")

    control_tables = iter(
        [
            control(spark),
            control(spark),
            control(spark, make_control_row(recid="other")),
        ]
    )
    deliveries = [tiers(1, 1, 1)], [tiers(2, 102, 2)]
    replay, load, writer = build_removals_stream(
        spark, tmp_path, *deliveries, read_control=lambda: next(control_tables)
    )
    replay.run(writer, deliveries=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(load.table, "merge", fail_merge)
        replay.run(writer)
    with replay.running(writer):
        spark.streams.active[0].processAllAvailable()
    actual = collect_sorted_tuples(load.content(), "banking_date", "v_m", "rate")
    assert actual == [(OLD_DAY, 1, "1"), (NEW_DAY, 1, None), (NEW_DAY, 2, "2")]


@pytest.mark.parametrize(("n_changes", "is_cut"), [(200, False), (5_000, True)])
def test_stream_matches_full_recompute_with_duplicate_null_empty_and_out_of_order_changes(
    spark, tmp_path, monkeypatch, n_changes, is_cut
):
    rng = random.Random(1)
    deliveries = [[], [], [], []]
    valid_changes = []
    for pos in range(n_changes):
        recid = rng.choice(
            [
                None,
                "",
                "x" * 201,
                *["hot"] * 10,
                *[str(rng.randrange(n_changes // 10))] * 7,
            ]
        )
        scn = rng.choice([None, *range(90, 112)])
        company = rng.choice([None, "unknown", *["L1"] * 18])
        positions = sorted(rng.sample(range(1, 6), rng.randrange(4)))
        overrides = {
            "recid": recid,
            "lookup_key": company,
            "op_type": rng.choice([None, "D", "U", "U"]),
        }
        row = (
            tiers(pos, scn, *positions, **overrides)
            if positions or pos % 2
            else change(pos, None, scn=scn, **overrides)
        )
        for delivery_index in rng.choices([0, 1, 3], k=rng.choice([1, 1, 2])):
            deliveries[delivery_index].append(row)
        if company == "L1" and recid is not None and len(recid) <= 200:
            valid_changes.append(
                (scn or 0, pos, recid, positions, overrides["op_type"])
            )

    expected, previous_positions = {}, {}
    for scn, pos, recid, positions, op_type in sorted(valid_changes):
        current_values = dict.fromkeys(
            positions, (str(pos), "D" if op_type == "D" else "LIVE")
        ) or {1: (None, "D")}
        for m, value in (
            dict.fromkeys(previous_positions.get(recid, ()), (None, "D"))
            | current_values
        ).items():
            expected[recid, NEW_DAY if scn > 100 else OLD_DAY, m] = (
                f"{pos:020d}",
                *value,
            )
        previous_positions[recid] = positions

    histories = []

    def history_spy(*args):
        histories.append(History(*args))
        return histories[-1]

    monkeypatch.setattr(removals, "History", history_spy)
    replay, load, writer = build_removals_stream(spark, tmp_path, *deliveries)
    replay.run(writer)
    assert any(history.n_cuts for history in histories) == is_cut
    actual = collect_sorted_tuples(
        load.table.read(), "recid", "banking_date", "v_m", "pos", "rate", "flag_status"
    )
    assert actual == sorted((*key, *value) for key, value in expected.items())
