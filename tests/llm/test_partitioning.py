"""Check that repartitioning changes the query plan without changing results."""

from daybook.llm.tasks import repartition_small_scan
from tests.support import collect_sorted_tuples


def test_scan_is_repartitioned_only_when_using_at_most_half_the_cores(
    spark, monkeypatch
):
    monkeypatch.setattr("daybook.llm.tasks.cores", lambda _: 8)
    four_partition_df, five_partition_df = (
        spark.range(100, numPartitions=n) for n in (4, 5)
    )
    assert repartition_small_scan(four_partition_df).rdd.getNumPartitions() == 8
    assert collect_sorted_tuples(
        repartition_small_scan(four_partition_df)
    ) == collect_sorted_tuples(four_partition_df)
    assert repartition_small_scan(five_partition_df) is five_partition_df
