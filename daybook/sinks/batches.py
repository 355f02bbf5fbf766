"""An append-only Parquet sink that writes each batch exactly once."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.runtime.files import Folder
from daybook.sources.schemas import widened

_PREFIX = "batch="
_STREAMS, _SCHEMAS = "_streams", "_schemas"


class StreamBatch(NamedTuple):
    """Identifies a micro-batch of a streaming query. The query id is stable for the lifetime of its checkpoint."""

    stream: str
    number: int


BatchId = StreamBatch | int | str


class BatchFolder:
    """Batches stored in ``batch=<id>`` subdirectories, which any Parquet reader sees as one table.

    Each batch is written to a hidden staging directory and committed with an atomic rename. Readers never see
    a partial batch, and replaying a committed batch after a crash is a no-op. A stream's directory names sort
    in batch order. A stream that starts from a new checkpoint gets higher ids than all earlier streams.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(
        self, df: DataFrame, batch_id: BatchId, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a batch, skipping it if its id is already committed."""
        batch_dir = self._name(batch_id)
        if not self._folder.exists(batch_dir):
            self._widen(df.drop(*partition_by).schema)
            staging_dir = f"_drafts/{uuid.uuid4().hex}"
            df.write.parquet(
                self._folder / staging_dir, partitionBy=list(partition_by) or None
            )
            self._folder.publish(staging_dir, batch_dir)

    def batch_ids(self) -> list[str]:
        """Return the ids of the committed batches as strings."""
        return [
            name.removeprefix(_PREFIX)
            for name in self._folder.names()
            if name.startswith(_PREFIX)
        ]

    def read(self, batch_id: BatchId | None = None) -> DataFrame:
        """Read all batches, or only ``batch_id``. Columns added by later batches are null in earlier rows."""
        version, schema = self._schema()
        if not version:
            raise FileNotFoundError(f"no batch has been added to {self._folder.path}")
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(
            self._folder.path
            if batch_id is None
            else self._folder / self._name(batch_id)
        )

    def read_others(self, batch_id: BatchId) -> DataFrame | None:
        """Read all batches except ``batch_id``, or return ``None`` if there are no others."""
        batch_dirs = {
            f"{_PREFIX}{committed_id}" for committed_id in self.batch_ids()
        } - {self._name(batch_id)}
        if not batch_dirs:
            return None
        reader = self._spark.read.schema(self._schema()[1]).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            *[self._folder / batch_dir for batch_dir in sorted(batch_dirs)]
        )

    def _schema(self) -> tuple[int, StructType]:
        """Return the current version and merged schema, which are stored separately to avoid opening data files."""
        schema_files = self._folder.names(_SCHEMAS)
        if not schema_files:
            return 0, StructType()
        return len(schema_files), StructType.fromJson(
            json.loads(self._folder.read_text(f"{_SCHEMAS}/{schema_files[-1]}"))
        )

    def _widen(self, incoming_schema: StructType) -> None:
        version, current_schema = self._schema()
        if len(merged_schema := widened(current_schema, incoming_schema)) > len(
            current_schema
        ):
            self._folder.publish_text(
                f"{_SCHEMAS}/{version:06d}.json", merged_schema.json()
            )

    def _name(self, batch_id: BatchId) -> str:
        if not isinstance(batch_id, StreamBatch):
            return f"{_PREFIX}{batch_id}"
        stream_ids = [name.partition("-")[2] for name in self._folder.names(_STREAMS)]
        if batch_id.stream not in stream_ids:
            self._folder.write_text(
                f"{_STREAMS}/{len(stream_ids):04d}-{batch_id.stream}", ""
            )
            stream_ids.append(batch_id.stream)
        return f"{_PREFIX}{stream_ids.index(batch_id.stream):04d}{batch_id.number:010d}"
