"""Replay a stored feed through streaming queries, one delivery (batch of input files) at a time.

Use this to backfill history with the same queries that later run in production, or to test a
deployment. Rows pass through unchanged; this module only controls how they are grouped into deliveries.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from daybook.functions.convert import timestamp_ntz_literal
from daybook.runtime.files import Folder
from daybook.sources.changes import repartition_if_few_splits, stream_files

# A time-ordered feed produces few files per delivery. Small row groups allow parallel reads without a shuffle.
_ROW_GROUP_BYTES = 8 << 20


class DeliveryPlan(NamedTuple):
    """Assignment of each row to one of ``count`` deliveries, numbered from 0."""

    number: Column
    count: int


def split_by_time(timestamp: Column, boundaries: Sequence[datetime]) -> DeliveryPlan:
    """Split rows by ``timestamp``, starting a new delivery at each boundary. Null timestamps go in the last delivery."""
    boundary_flags = [
        coalesce(timestamp >= timestamp_ntz_literal(boundary), lit(True)).cast("int")
        for boundary in boundaries
    ]
    return DeliveryPlan(sum(boundary_flags, lit(0)), len(boundaries) + 1)


def split_randomly(count: int) -> DeliveryPlan:
    """Split rows by a hash of file name and row index, so duplicates can arrive separately. Requires a Parquet source."""
    return DeliveryPlan(
        pmod(xxhash64("_metadata.file_name", "_metadata.row_index"), lit(count)), count
    )


class Replay:
    """Stages a feed as deliveries under ``path`` and publishes them to :attr:`stream` on demand.

    Query checkpoints are also stored under ``path``, so each run resumes from the previous one.
    """

    def __init__(self, rows: DataFrame, deliveries: DeliveryPlan, path: str) -> None:
        self._folder = Folder(rows.sparkSession, path)
        self._waiting = [f"delivery={index}" for index in range(deliveries.count)]
        with_delivery = repartition_if_few_splits(
            rows.withColumn("delivery", deliveries.number)
        )
        writer = with_delivery.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(self._folder / "waiting")
        for name in self._waiting:
            if not self._folder.exists(f"waiting/{name}"):
                rows.where(lit(False)).write.parquet(self._folder / f"waiting/{name}")
        self._folder.make("delivered")
        self.stream = stream_files(
            rows.sparkSession, self._folder / "delivered", rows.schema
        )

    @contextmanager
    def running(self, *writers: DataStreamWriter) -> Iterator[Callable[[int], None]]:
        """Run chained queries until the context exits. Yields a function that processes the next n deliveries."""
        with ExitStack() as stack:
            queries = []
            for index, writer in enumerate(writers):
                queries.append(
                    writer.option(
                        "checkpointLocation", self._folder / f"progress/{index}"
                    ).start()
                )
                stack.callback(queries[-1].stop)

            def process_deliveries(count: int) -> None:
                for _ in range(count):
                    name = self._waiting.pop(0)
                    self._folder.publish(f"waiting/{name}", f"delivered/{name}")
                    for query in queries:
                        query.processAllAvailable()

            yield process_deliveries

    def run(self, *writers: DataStreamWriter, deliveries: int | None = None) -> None:
        """Start the queries, process the given number of deliveries (default: all remaining), and stop."""
        with self.running(*writers) as process_deliveries:
            process_deliveries(len(self._waiting) if deliveries is None else deliveries)
