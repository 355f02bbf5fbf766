"""Repartition changes by message key after the control join has keyed them by company."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from daybook.functions.arrays import count_below
from daybook.operators.envelope import CHANGE_ORDER
from daybook.operators.history import History, row_count
from daybook.runtime.session import shuffle_partitions

MESSAGE_KEY = "rowkey"
PARTITION_NO = "partition_no"
# Number of partitions in a sink topic.
TOPIC_PARTITIONS = 3

# Repartitioned changes may be decoded next. Spark sizes tasks by bytes, which gives too little parallelism for that.
_MIN_TASK_ROWS = 1_500
# Sample sizes for estimating range boundaries. The estimate does not affect the output order.
_SAMPLES_PER_TASK = 200
_MAX_SAMPLES = 400_000


def sort_by_rowkey(
    df: DataFrame, source_df: DataFrame, order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Sort globally by key and ``order``, so that the output files are also sorted when read in filename order.

    Only hot keys are split, across consecutive partitions. ``source_df`` is the audited feed that ``df`` derives from.
    Range boundaries are sampled from its envelope, because ``repartitionByRange`` would compute all of ``df`` twice.
    """
    order = [MESSAGE_KEY, *[name for name in order if name in df.columns]]
    # The input partition ID breaks ties between duplicates of a change, in case they alone are too many for one task.
    sort_key = struct(*order, spark_partition_id().alias("split")).alias("_point")
    sort_keys_df = source_df.select(sort_key)
    bounds = _cuts(sort_keys_df)
    bounds_array = sort_array(
        from_json(lit(json.dumps(bounds)), ArrayType(sort_keys_df.schema[0].dataType))
    )
    partition_id = (
        count_below(bounds_array, len(bounds), col("_point")) if bounds else lit(0)
    )
    assigned_df = (
        df.select("*", sort_key).withColumn("_task", partition_id).drop("_point")
    )
    return (
        assigned_df.repartitionById(len(bounds) + 1, "_task")
        .drop("_task")
        .sortWithinPartitions(*order)
    )


def assign_topic_partitions(
    df: DataFrame, partitions: int = TOPIC_PARTITIONS, key: str = MESSAGE_KEY
) -> DataFrame:
    """Hash the key into a ``partition_no`` column for partitioned writes, preserving row order within each partition.

    The topic partition is a column because using three Spark partitions would limit the feed to three tasks.
    """
    out_df = df.withColumns(
        {
            PARTITION_NO: _partition_no(key, partitions),
            "_place": monotonically_increasing_id(),
        }
    )
    return out_df.sortWithinPartitions(PARTITION_NO, "_place").drop("_place")


def assign_sequence_numbers(
    dated_df: DataFrame, source_df: DataFrame, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Return distinct changes sorted by key, with a ``partition_no`` and a per-key ``seq_no``."""
    df = History(source_df, [MESSAGE_KEY], CHANGE_ORDER).annotate(
        dated_df, seq_no=row_count()
    )
    return assign_topic_partitions(
        sort_by_rowkey(df.withColumn("seq_no", col("seq_no") + 1), source_df),
        partitions,
    )


def _partition_no(key: str, partitions: int) -> Column:
    if partitions < 1:
        raise ValueError("there must be at least one partition")
    return pmod(xxhash64(key), lit(partitions)).cast("int")


def _cuts(sort_keys_df: DataFrame) -> list[dict]:
    """Pick evenly spaced range boundaries from a sample, splitting a key only if it fills over half a task."""
    n_rows = sort_keys_df.count()
    n_tasks = min(
        n_rows // _MIN_TASK_ROWS + 1, shuffle_partitions(sort_keys_df.sparkSession)
    )
    if n_tasks == 1:
        return []
    sample_df = sort_keys_df.sample(
        min(_SAMPLES_PER_TASK * n_tasks, _MAX_SAMPLES) / n_rows, seed=0
    )
    json_rows = sample_df.select(
        to_json("_point", {"ignoreNullFields": "false"})
    ).collect()
    samples = sorted((json.loads(text) for (text,) in json_rows), key=_nulls_first_key)
    key_counts = Counter(sample[MESSAGE_KEY] for sample in samples)
    bounds = [samples[len(samples) * i // n_tasks] for i in range(1, n_tasks)]
    hot_keys = {
        key for key, count in key_counts.items() if 2 * count * n_tasks > len(samples)
    }
    return [
        bound if bound[MESSAGE_KEY] in hot_keys else {MESSAGE_KEY: bound[MESSAGE_KEY]}
        for bound in bounds
    ]


def _nulls_first_key(value: object) -> tuple:
    return value is not None, (
        tuple(map(_nulls_first_key, value.values()))
        if isinstance(value, dict)
        else value
    )
