"""A keyed, copy-on-write table readable by any Parquet reader. Each load rewrites only the files it changes."""

import json
import logging
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from daybook.operators.joins import MAX_BROADCAST_ROWS
from daybook.operators.newest import newest
from daybook.runtime.files import Folder
from daybook.sinks.batches import StreamBatch
from daybook.sources.literals import literal_rows
from daybook.sources.schemas import widened

IS_STORED = "_is_stored"
BUCKET = "_bucket"
FILE_BYTES = 64 << 20

# Estimated on-disk size of an incoming record.
_RECORD_BYTES = 200
# Existing rows must outnumber incoming records by this factor to justify scanning them twice.
_SMALL_BATCH_RATIO = 10
_MANIFESTS = "_manifests"
_DRAFTS = "_drafts"
_RETIRED = "_retired"

_log = logging.getLogger(__name__)

# A partition directory, such as "banking_date=2024-03-04/", and a bucket number within it.
_PartitionBucket = tuple[str, int]


class _Manifest(NamedTuple):
    number: int
    schema: StructType
    by: str | None
    buckets: dict[str, int]
    applied: dict[str, int]
    moves: list[tuple[str, str]]


class _WritePlan(NamedTuple):
    """The buckets a load may write (``pieces``), their existing ``files``, and the partitions to rebucket (``whole``)."""

    manifest: _Manifest
    pieces: set[_PartitionBucket]
    whole: set[str]
    files: dict[_PartitionBucket, str]
    n_records: int
    n_stored_bytes: int


class ParquetTable:
    """A table hash-bucketed by record id, with one ``<partition>=<value>/part-<bucket>-<load>.parquet`` per bucket.

    A partition's bucket count is based on its size and increases once that size has doubled. A load writes to a
    hidden staging directory and commits by atomically publishing a manifest of the bucket counts, the last batch
    of each stream, and the files to swap. A load that fails before the commit has no visible effect; one that fails
    after it is completed on the next table access. Files replaced from earlier runs are retained in a directory that
    Parquet readers skip. Only one writer is supported at a time, and reads that overlap the swap must be retried.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        partition: The partition column, if any. Its values must be non-null dates or numbers.
        file_bytes: The target file size in bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = "banking_date",
        file_bytes: int = FILE_BYTES,
    ) -> None:
        self.partition = partition
        self._layout = [partition, BUCKET] if partition else [BUCKET]
        self._file_bytes = file_bytes
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._manifest().number > 0

    def has_applied(self, batch: StreamBatch) -> bool:
        """Return whether this batch has already been committed."""
        return self._manifest().applied.get(batch.stream, -1) >= batch.number

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        manifest = self._manifest()
        if not manifest.number:
            raise FileNotFoundError(f"there is no table at {self._folder.path}")
        existing_dirs = manifest.buckets.keys() & {
            "",
            *[f"{name}/" for name in self._folder.names()],
        }
        requested_dirs = (
            existing_dirs if partitions is None else map(self._folder_of, partitions)
        )
        return self._read(manifest, existing_dirs.intersection(requested_dirs))

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        touched: DataFrame | None = None,
        batch: StreamBatch | None = None,
    ) -> None:
        """Upsert ``df``, keeping the latest row per key by ``order`` across existing and incoming rows.

        Ties keep the existing row, so reapplying the same rows changes no files. The key must start with the record
        id and determine the partition. See :meth:`merge` for ``touched`` and ``batch``.
        """
        plan = self._plan(df if touched is None else touched, key[0])
        incoming_df = newest(df, key, order)
        if not plan.files:
            self._commit(plan, self._placed(incoming_df, plan), batch)
            return
        combined_df = self._placed(
            _union_with_stored(
                incoming_df, self._read(plan.manifest, plan.files.values())
            ),
            plan,
        )
        key_window = Window.partitionBy(*dict.fromkeys([*self._layout, *key])).orderBy(
            *map(desc, [*order, IS_STORED])
        )
        latest_df = combined_df.withColumn(
            "_rank", row_number().over(key_window)
        ).where("_rank = 1")
        is_unchanged = F.min(IS_STORED).over(
            Window.partitionBy(*self._layout)
        ) & ~self._folders().isin(*plan.whole)
        changed_df = latest_df.withColumn("_is_unchanged", is_unchanged).where(
            "NOT _is_unchanged"
        )
        self._commit(
            plan,
            changed_df.drop("_rank", "_is_unchanged", IS_STORED),
            batch,
            keeps_unwritten=True,
        )

    def merge(
        self,
        df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        by: str,
        touched: DataFrame | None = None,
        batch: StreamBatch | None = None,
    ) -> None:
        """Merge ``df`` into the table, reading and rewriting only the files that may contain its record ids.

        Args:
            df: The incoming rows.
            resolve: Takes the union of incoming and existing rows, flagged by ``IS_STORED``, and returns those to keep.
            by: The record id column. Incoming rows can only affect existing rows with the same id and partition.
            touched: A DataFrame with the same partitions and record ids as ``df``, if one is cheaper to compute.
            batch: The streaming batch to record as applied.
        """
        touched = df if touched is None else touched
        plan = self._plan(touched, by)
        affected_df, unaffected_df = _split_affected_rows(
            self._read(plan.manifest, plan.files.values()), touched.select(by), plan
        )
        merged_df = (
            resolve(_union_with_stored(df, affected_df))
            .drop(IS_STORED)
            .unionByName(unaffected_df, allowMissingColumns=True)
        )
        self._commit(plan, self._placed(merged_df, plan), batch)

    def replace(self, df: DataFrame, by: str = "recid") -> None:
        """Overwrite the entire table with ``df``."""
        plan = self._plan(df, by, emptied=self._manifest().buckets)
        self._commit(plan, self._placed(df, plan))

    def rebuild(
        self,
        partition_value: object,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
    ) -> None:
        """Overwrite one partition with the latest row per key from ``df``. An empty ``df`` clears the partition."""
        plan = self._plan(
            df.where(col(self.partition) == lit(partition_value)),
            key[0],
            [self._folder_of(partition_value)],
        )
        self._commit(plan, self._placed(newest(df, key, order), plan))

    def obsolete_folders(self) -> list[str]:
        """List the staging and retired directories that a retention job can delete while no load is running."""
        self._manifest()
        return [
            self._folder / f"{parent}/{name}"
            for parent in (_DRAFTS, _RETIRED)
            for name in self._folder.names(parent)
        ]

    def _plan(
        self, touched: DataFrame, by: str, emptied: Collection[str] = ()
    ) -> _WritePlan:
        manifest = self._manifest()
        if manifest.by not in (None, by):
            raise ValueError(f"the table's record id is {manifest.by}, not {by}")
        manifest = manifest._replace(by=by)
        bucket_stats = (
            touched.groupBy(self._folders(), self._buckets(manifest))
            .agg(approx_count_distinct(by, 0.1))
            .collect()
        )
        target_buckets, record_counts, rebucketed_dirs, affected_files, all_sizes = (
            set(),
            Counter(),
            set(),
            {},
            {},
        )
        for partition_dir, bucket, count in bucket_stats:
            target_buckets.add((partition_dir, bucket))
            record_counts[partition_dir] += count

        for partition_dir in {*record_counts, *emptied}:
            file_sizes = self._folder.data_files(partition_dir)
            if file_sizes and partition_dir not in manifest.buckets:
                raise FileExistsError(
                    f"{self._folder / partition_dir} holds files that are not this table's"
                )
            retained_bytes = 0 if partition_dir in emptied else sum(file_sizes.values())
            n_buckets = max(
                math.ceil(
                    (retained_bytes + _RECORD_BYTES * record_counts[partition_dir])
                    / self._file_bytes
                ),
                1,
            )
            if partition_dir in emptied or n_buckets > 2 * manifest.buckets.get(
                partition_dir, 0
            ):
                manifest.buckets[partition_dir] = n_buckets
                rebucketed_dirs.add(partition_dir)
                target_buckets |= {
                    (partition_dir, bucket) for bucket in range(n_buckets)
                }
            existing_files = {
                (
                    partition_dir,
                    int(name.removeprefix(partition_dir).split("-")[1]),
                ): name
                for name in file_sizes
            }
            affected_files |= {
                bucket_key: name
                for bucket_key, name in existing_files.items()
                if partition_dir in rebucketed_dirs or bucket_key in target_buckets
            }
            all_sizes |= file_sizes
        return _WritePlan(
            manifest,
            target_buckets,
            rebucketed_dirs,
            affected_files,
            record_counts.total(),
            sum(all_sizes[name] for name in affected_files.values()),
        )

    def _placed(self, df: DataFrame, plan: _WritePlan) -> DataFrame:
        return df.withColumn(BUCKET, self._buckets(plan.manifest)).repartition(
            len(plan.pieces) or 1, *self._layout
        )

    def _commit(
        self,
        plan: _WritePlan,
        bucketed_df: DataFrame,
        batch: StreamBatch | None = None,
        keeps_unwritten: bool = False,
    ) -> None:
        """Write new files and swap them for the plan's. With ``keeps_unwritten``, only rewritten buckets are replaced."""
        base_manifest = plan.manifest
        schema = widened(base_manifest.schema, bucketed_df.drop(BUCKET).schema)
        load_id = f"n{base_manifest.number + 1}_{uuid.uuid4().hex[:12]}"
        self._require_current(base_manifest)
        file_per_bucket_writer = bucketed_df.write.option("maxRecordsPerFile", 0)
        file_per_bucket_writer.parquet(
            self._folder / f"{_DRAFTS}/{load_id}", partitionBy=self._layout
        )

        staged_files = {}
        for name in self._folder.data_files(f"{_DRAFTS}/{load_id}/"):
            partition_dir, bucket = re.match(
                rf"{_DRAFTS}/{load_id}/(.*){BUCKET}=(\d+)/", name
            ).groups()
            staged_files[partition_dir, int(bucket)] = name
        if unplanned_buckets := sorted(staged_files.keys() - plan.pieces):
            raise RuntimeError(
                f"the load has rows for {unplanned_buckets}, whose stored rows it did not take into account"
            )
        new_files = {
            staged_file: f"{partition_dir}part-{bucket:05d}-{load_id}.parquet"
            for (partition_dir, bucket), staged_file in staged_files.items()
        }
        unchanged_buckets = {
            bucket_key
            for bucket_key in plan.files.keys() - staged_files.keys()
            if keeps_unwritten and bucket_key[0] not in plan.whole
        }
        retired_files = {
            name: f"{_RETIRED}/{name}"
            for bucket_key, name in plan.files.items()
            if bucket_key not in unchanged_buckets
        }

        applied_batches = base_manifest.applied | (
            {batch.stream: batch.number} if batch else {}
        )
        self._publish(
            base_manifest._replace(
                schema=schema,
                applied=applied_batches,
                moves=[*retired_files.items(), *new_files.items()],
            )
        )
        self._folder.discard_own(f"{_DRAFTS}/{load_id}")
        # Delete replaced files that this instance wrote, so they do not accumulate in a long-running stream.
        for name in self._written & retired_files.keys():
            self._folder.discard_own(retired_files[name])
        self._written = self._written - retired_files.keys() | set(new_files.values())
        _log.info(
            "%s: load %s wrote %d files in place of %d",
            self._folder.path,
            load_id,
            len(new_files),
            len(retired_files),
        )

    def _publish(self, manifest: _Manifest) -> None:
        """Write the manifest as the next version and apply its file moves."""
        self._require_current(manifest)
        previous_file = _manifest_file(manifest.number)
        next_manifest = manifest._replace(
            number=manifest.number + 1, schema=manifest.schema.jsonValue()
        )
        self._folder.publish_text(
            _manifest_file(next_manifest.number), json.dumps(next_manifest._asdict())
        )
        self._written.add(_manifest_file(next_manifest.number))
        self._swap(manifest)
        if previous_file in self._written:
            self._folder.discard_own(previous_file)
            self._written.remove(previous_file)

    def _require_current(self, manifest: _Manifest) -> None:
        if self._manifest().number != manifest.number:
            raise RuntimeError(
                f"another writer changed {self._folder.path}; run the load again"
            )

    def _manifest(self) -> _Manifest:
        """Load the latest manifest and complete any pending file moves. Version 0 means the table does not exist yet."""
        manifest_files = [
            name for name in self._folder.names(_MANIFESTS) if name.endswith(".json")
        ]
        if not manifest_files:
            return _Manifest(0, StructType(), None, {}, {}, [])
        manifest = _Manifest(
            **json.loads(self._folder.read_text(f"{_MANIFESTS}/{manifest_files[-1]}"))
        )
        if manifest.moves and self._folder.exists(manifest.moves[-1][0]):
            self._swap(manifest)
        return manifest._replace(schema=StructType.fromJson(manifest.schema))

    def _swap(self, manifest: _Manifest) -> None:
        for source, target in manifest.moves:
            if self._folder.exists(source):
                self._folder.make(target.rpartition("/")[0])
                self._folder.publish(source, target)

    def _read(self, manifest: _Manifest, paths: Collection[str]) -> DataFrame:
        if not paths:
            return literal_rows(self._spark, [], manifest.schema)
        reader = self._spark.read.schema(manifest.schema).option(
            "basePath", self._folder.path
        )
        df = reader.parquet(*[self._folder / path for path in sorted(paths)])
        return df.select(*[f"`{name}`" for name in manifest.schema.names])

    def _folder_of(self, partition_value: object) -> str:
        return f"{self.partition}={partition_value}/"

    def _folders(self) -> Column:
        if not self.partition:
            return lit("")
        return concat(
            lit(f"{self.partition}="), col(self.partition).cast("string"), lit("/")
        )

    def _buckets(self, manifest: _Manifest) -> Column:
        bucket_counts = from_json(
            lit(json.dumps({k: n for k, n in manifest.buckets.items() if n > 1})),
            "map<string,int>",
        )
        return pmod(
            xxhash64(manifest.by), coalesce(bucket_counts[self._folders()], lit(1))
        )


def _manifest_file(version: int) -> str:
    return f"{_MANIFESTS}/{version:012d}.json"


def _union_with_stored(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    flagged_df = incoming_df.withColumn(IS_STORED, lit(False))
    return flagged_df.unionByName(
        existing_df.withColumn(IS_STORED, lit(True)), allowMissingColumns=True
    )


def _split_affected_rows(
    existing_df: DataFrame, keys_df: DataFrame, plan: _WritePlan
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those that may match the single-column ``keys_df`` and those that cannot.

    A micro-batch is usually small relative to the files it updates. In that case its key hashes are broadcast,
    and unmatched rows are copied unchanged. Otherwise all rows are treated as affected. A batch estimated to be
    at least as large as those files cannot be small, so the row count is skipped.
    """
    is_large_batch = (
        plan.n_records > MAX_BROADCAST_ROWS
        or _RECORD_BYTES * plan.n_records >= plan.n_stored_bytes
    )
    if is_large_batch or existing_df.count() <= _SMALL_BATCH_RATIO * plan.n_records:
        return existing_df, existing_df.where(lit(False))
    key_hash = xxhash64(*keys_df.columns)
    hashes_df = broadcast(keys_df.select(key_hash.alias("_hash")).distinct())
    join_condition = key_hash == col("_hash")
    return existing_df.join(hashes_df, join_condition, "left_semi"), existing_df.join(
        hashes_df, join_condition, "left_anti"
    )
