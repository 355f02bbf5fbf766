import random
from datetime import date, datetime, timedelta

import pytest

from daybook import Control, Dating
from daybook.operators.envelope import with_audit
from daybook.sources import schemas
from tests.support import (
    change,
    control,
    feed,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
    make_control_row,
)

NEW_DAY = date(2024, 1, 16)
OLD_DAY = date(2024, 1, 15)


def get_banking_dates(spark, control_table, *changes):
    return [
        day
        for _, day in collect_sorted_tuples(
            control_table.date(with_audit(feed(spark, *changes))), "pos", "banking_date"
        )
    ]


@pytest.mark.parametrize(
    ("completed", "expected"),
    [
        (True, [NEW_DAY, OLD_DAY, OLD_DAY, OLD_DAY]),
        (False, [OLD_DAY] * 4),
        (None, [OLD_DAY] * 4),
    ],
)
def test_only_commits_after_completed_cob_get_new_banking_date(
    spark, completed, expected
):
    changes = [change(i, None, scn=scn) for i, scn in enumerate([101, 100, 99, None])]
    assert (
        get_banking_dates(
            spark,
            control(spark, make_control_row(is_cob_completed=completed)),
            *changes,
        )
        == expected
    )


def test_drops_changes_without_matching_control_row(spark):
    changes = [
        change(i, None, lookup_key=key)
        for i, key in enumerate(["L1", "l1", "L1 ", None])
    ]
    assert get_banking_dates(spark, control(spark), *changes) == [NEW_DAY]


def test_join_key_is_configurable(spark):
    assert get_banking_dates(
        spark,
        control(spark, make_control_row(recid="other"), key="rowkey"),
        change(1, None),
    ) == [NEW_DAY]


@pytest.mark.parametrize("dating", Dating)
def test_empty_control_table_matches_no_changes(spark, dating):
    assert (
        get_banking_dates(
            spark,
            Control(make_df(spark, [], schemas.CONTROL), dating=dating),
            change(1, None),
        )
        == []
    )


@pytest.mark.parametrize("dating", Dating)
@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_joins_correct_control_version_with_and_without_broadcast(
    spark, dating, broadcast_limit, join
):
    rng = random.Random(1)

    def random_timestamp():
        return datetime(2024, 3, 1) + timedelta(hours=rng.randrange(600))

    versions = [
        make_control_row(i, recid=rng.choice("AAAB"), valid_from=random_timestamp())
        for i in range(300)
    ]
    deliveries = [
        (
            rng.choice("AABC"),
            random_timestamp() + timedelta(days=rng.choice([0, 0, -20, 400])),
        )
        for _ in range(500)
    ]
    changes = [
        change(i, None, lookup_key=key, current_ts=f"{delivery_ts}.000000")
        for i, (key, delivery_ts) in enumerate(deliveries)
    ]
    expected = []
    for row, (key, delivery_ts) in zip(changes, deliveries):
        candidates = [
            v
            for v in versions
            if v["recid"] == key
            and (dating is Dating.CURRENT or v["valid_from"] <= delivery_ts)
        ]
        expected.append(
            (
                row["pos"],
                max(
                    [(v["valid_from"], v["update_id"]) for v in candidates],
                    default=[None],
                )[-1],
            )
        )

    control_table = control(
        spark, *versions, dating=dating, broadcast_limit=broadcast_limit
    )
    dated_df = control_table.date(
        with_audit(feed(spark, *changes)), keep_unmatched=True
    )
    assert join in get_physical_plan(dated_df)
    assert collect_sorted_tuples(dated_df, "pos", "control.update_id") == expected
