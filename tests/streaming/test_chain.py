"""Tests for the read and shuffle cost of chained stages and their replay source."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from daybook.runtime.session import cores
from daybook.streaming.replay import DeliveryPlan, Replay
from tests.support import control, get_physical_plan, collect_sorted_tuples


def test_replay_skips_shuffle_when_source_has_one_partition_per_core(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    Replay(
        spark.range(90, numPartitions=cores(spark)),
        DeliveryPlan(col("id") % 3, 3),
        str(tmp_path),
    )
    assert ["Exchange" in plan for plan in plans] == [False]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "waiting"))) == [
        (n, n % 3) for n in range(90)
    ]
