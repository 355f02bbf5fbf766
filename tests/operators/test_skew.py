import random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from daybook.operators import skew
from daybook.operators.history import History, preceding_max, adjacent_value, row_count
from daybook.operators.rekey import sort_by_rowkey, assign_sequence_numbers
from daybook.runtime.session import configured
from daybook.sinks.topic import repartition_by_key
from tests.support import make_df


@pytest.mark.parametrize("piece_rows", [1, 50, 10_000])
def test_window_results_are_independent_of_split_points(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", piece_rows)
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(50)}"]),
            rng.choice([None, *range(9)]),
            i,
            rng.choice([None, i % 97]),
        )
        for i in range(900)
    ]
    expected = {}
    for key in {row[0] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        values = [None, *[row[3] for row in key_rows], None]
        for n, row in enumerate(key_rows):
            max_before = max(
                (value for value in values[: n + 1] if value is not None), default=None
            )
            expected[row[2]] = (
                values[n],
                values[n + 2],
                n,
                len(key_rows) - n - 1,
                max_before,
            )

    df = make_df(spark, rows, "key string, scn int, pos int, value int")
    history = History(df, ["key"], ["scn", "pos"])
    value = col("value")
    annotated_df = history.annotate(
        df,
        before=adjacent_value(value),
        after=adjacent_value(value, forward=True),
        n_before=row_count(),
        n_after=row_count(forward=True),
        highest=preceding_max(value),
    )
    assert (history.n_cuts > 5) == (piece_rows < len(rows))
    assert {row.pos: row[4:] for row in annotated_df.collect()} == expected


def make_skewed_changes(spark, hot_scn, hot_pos):
    is_hot = col("id") % 3 == 0
    return spark.range(0, 240_000, numPartitions=12).select(
        when(is_hot, "hot")
        .otherwise((col("id") % 5_000).cast("string"))
        .alias("rowkey"),
        when(is_hot, expr(hot_scn)).otherwise(col("id")).alias("commit_scn"),
        when(is_hot, expr(hot_pos)).otherwise(col("id")).cast("string").alias("pos"),
    )


@pytest.mark.parametrize(
    ("scn", "pos"),
    [("id", "id"), ("NULL", "id"), ("1", "1")],
    ids=["versions", "no-scn", "copies"],
)
def test_sort_by_rowkey_splits_only_hot_key_across_partitions(spark, scn, pos):
    changes_df = make_skewed_changes(spark, scn, pos)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_pdf = (
            sort_by_rowkey(changes_df, changes_df)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(result_pdf) == 240_000
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 4
    partitions_per_key = result_pdf.groupby("rowkey").task.nunique()
    assert list(partitions_per_key[partitions_per_key > 1].index) == ["hot"]
    assert (
        result_pdf.fillna(-1)
        .groupby(["task", "rowkey"])
        .commit_scn.is_monotonic_increasing.all()
    )


def test_repartition_by_key_keeps_each_key_ordered_in_one_partition(spark):
    changes_df = make_skewed_changes(spark, "-id", "id")
    messages_df = sort_by_rowkey(changes_df, changes_df).withColumnRenamed(
        "rowkey", "key"
    )
    by_key = (
        repartition_by_key(messages_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("key")
    )
    assert by_key.task.nunique().max() == 1
    assert by_key.commit_scn.is_monotonic_increasing.all()


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    changes_df = make_skewed_changes(spark, "id", "id")
    key_counts_df = changes_df.groupBy("rowkey").count()
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = skew.HotKeys(changes_df, "rowkey").join(
            changes_df, key_counts_df, "rowkey", spread_by="pos"
        )
        result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        result_pdf["count"] == result_pdf.groupby("rowkey").pos.transform("size")
    ).all()
    assert result_pdf.task.value_counts().max() < 240_000 / 4 == len(result_pdf) / 4


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_semi_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    keys_df = make_df(
        spark, [("hot",), ("hot",), ("7",), ("unknown",)], "rowkey string"
    )
    matched_df = skew.semi_join(
        make_skewed_changes(spark, "id", "id"), keys_df, "rowkey", spread_by="pos"
    )
    assert dict(matched_df.groupBy("rowkey").count().collect()) == {
        "hot": 80_000,
        "7": 32,
    }


def test_assigns_topic_partitions_by_key_and_consecutive_sequence_numbers(spark):
    changes_df = make_skewed_changes(spark, "id", "id")
    sequenced_pdf = (
        assign_sequence_numbers(changes_df, changes_df, partitions=5)
        .toPandas()
        .sort_values("commit_scn")
    )
    by_key = sequenced_pdf.groupby("rowkey")
    assert (sequenced_pdf.seq_no == by_key.cumcount() + 1).all()
    assert by_key.partition_no.nunique().max() == 1
    key_fractions = by_key.partition_no.first().value_counts(normalize=True)
    assert sorted(key_fractions.index) == [0, 1, 2, 3, 4]
    assert key_fractions.min() > 0.15
