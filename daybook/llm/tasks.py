"""Run NumPy code on a DataFrame's Arrow batches, slicing them to limit task memory.

On first use, the Arrow batch size limit is set to ``BATCH_BYTES`` unless the session already configures one.
"""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.llm.arrays import prefix_sums, run_offsets
from daybook.runtime.files import Folder
from daybook.runtime.session import cores
from daybook.runtime.workspace import new_folder

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17

# Transferring a batch to Python keeps several copies of it off-heap. Spark's default is 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

Columns = Mapping[str, Any]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def valid_text(text_col: Column | str = "text") -> Column:
    """Sanitise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    text_col = col(text_col) if isinstance(text_col, str) else text_col
    return coalesce(make_valid_utf8(text_col.cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), valid_text().alias("text")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if at least half would be idle. A large corpus is never shuffled."""
    n_cores = cores(df.sparkSession)
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def slice_bounds(
    column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the [start, end) row range of each slice of a string or binary column."""
    byte_offsets = prefix_sums(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    return pairwise(run_offsets(byte_offsets // size).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of ``column``, not counting each slice's last row."""
    for batch in batches:
        for start, end in slice_bounds(batch[column], size):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It may yield any number of column mappings."""
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(to_batch, func(batches))
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of about ``size`` bytes of ``column``, producing one batch per slice."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column, size)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, producing one batch per group. The caller must limit group sizes."""
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([to_batch(func(group))])
        if group.nbytes > SLICE_BYTES:
            _release_freed_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that maps a text column to a struct. It must return one row per text."""
    to_batch = _make_batch_builder(spark, schema)

    @arrow_udf(StructType.fromDDL(schema))
    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            to_batch(func(texts[start:end])) for start, end in slice_bounds(texts)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return lambda text_col: process_texts(valid_text(text_col))


def sum_by_slot(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | float]],
    n_slots: int,
) -> np.ndarray:
    """Sum the (slots, amounts) of all slices. Each task and the final aggregation emit at most one row per slot."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(n_slots)
        for batch in slice_batches(batches, column):
            slots, amounts = func(batch)
            np.add.at(sums, slots, np.asarray(amounts, np.float64))
        nonzero_slots = np.flatnonzero(sums)
        yield {"slot": nonzero_slots, "amount": sums[nonzero_slots]}

    partial_sums_df = map_batches(df, sum_partition, "slot int, amount double")
    slot_sums = (
        partial_sums_df.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    )
    totals = np.zeros(n_slots)
    totals[slot_sums["slot"].to_numpy()] = slot_sums["amount"].to_numpy()
    return totals


def _release_freed_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    fields = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in fields], fields
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to current and future executors, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("daybook"), "daybook"):
            archive.writestr(name, source)
    folder = Folder(spark, new_folder(spark, "library"))
    name = f"daybook-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder / name)
    _contexts_with_library.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
