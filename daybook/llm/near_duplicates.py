"""Cluster a corpus into connected components of near duplicates, without enumerating all pairs in a cluster.

1. Sketch every document once, and collapse documents with identical shingle sets into one representative.
2. Treat representatives that share an LSH band key as candidate pairs, and filter them by b-bit signature.
   The connected components of the remaining pairs are *neighbourhoods*: matches never cross them.
3. Group the texts by neighbourhood once, and verify matches on the full shingle sets.

Buckets and neighbourhoods can be too large for one task, and both cases are handled exactly. Oversized
buckets fall back to prefix and positional filtering (Xiao et al., 2008), which separates documents that only
share boilerplate or a template. A large neighbourhood is split into blocks that each include its most central
text, the pivot. Texts connected to the pivot form the core, and only the rest are compared against all blocks.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm.arrays import Ragged, mix64, concat_ranges
from daybook.llm.minhash import MinHash
from daybook.llm.sampling import join_document_attributes
from daybook.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    map_slices,
    sum_by_slot,
    valid_text,
)
from daybook.operators.graph import connected_components
from daybook.operators.skew import HotKeys
from daybook.runtime.session import shuffle_partitions
from daybook.runtime.workspace import new_folder, stored

MAX_BUCKET_SIZE = 256
MAX_BLOCK_SHINGLES = 500_000
# Blocks shrink to keep all tasks busy, but not below this size.
_MIN_BLOCK_SHINGLES = 30_000
# Approximate fixed cost of comparing a document, in shingles. This also bounds the row count of a block.
_DOCUMENT_OVERHEAD = 256
_FREQUENCY_SLOTS = 1 << 20
_BUCKETS_PER_CHUNK = 1_024
# Row limit for broadcasting a lookup table with a few numeric values per key.
_MAX_BROADCAST_KEYS = 500_000


def near_duplicate_components(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    max_bucket_size: int = MAX_BUCKET_SIZE,
    max_block_shingles: int = MAX_BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_hash`` and ``n_rows`` per document.
    A component's id is its smallest ``doc_id``, and that document is marked ``kept``. The two limits control
    task size and do not affect the result. Texts that are null or have no words match nothing. Rows that share
    an id count as one document, using the text with the lowest hash. Rows with a null id are excluded.
    """
    return _DeduplicationRun(
        select_id_and_text(documents), minhash, max_bucket_size, max_block_shingles
    ).components()


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one full row per component, plus all rows with a null id, which cannot be compared."""
    components = near_duplicate_components(documents, minhash)
    canonical = components.where("kept").select(
        "doc_id", "text_hash", (col("n_rows") > 1).alias("is_repeated")
    )
    canonical = stored(canonical, new_folder(documents.sparkSession, "kept"))
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text_hash = xxhash64(valid_text()).alias("text_hash")
    keyed = documents.select(doc_id, text_hash, struct("*").alias("row"))
    deduped = join_document_attributes(keyed, canonical, ["doc_id", "text_hash"])
    if not canonical.where("is_repeated").isEmpty():
        deduped = deduped.where("NOT is_repeated").union(
            deduped.where("is_repeated").dropDuplicates(["doc_id"])
        )
    return deduped.select("row.*").union(documents.where(col("doc_id").isNull()))


class _DeduplicationRun:
    """A single deduplication run.

    Each step is checkpointed to shared storage to truncate its lineage and survive executor loss.
    """

    def __init__(
        self,
        texts: DataFrame,
        minhash: MinHash,
        max_bucket_size: int,
        max_block_shingles: int,
    ) -> None:
        self._texts = texts.where(col("doc_id").isNotNull()).withColumn(
            "text_hash", xxhash64("text")
        )
        self._minhash = minhash
        self._max_bucket_size = max_bucket_size
        self._max_block_shingles = max_block_shingles
        self._folder = new_folder(texts.sparkSession, "duplicates")
        self._steps = count()
        self._n_tasks = shuffle_partitions(texts.sparkSession)

    def components(self) -> DataFrame:
        sketches = self._store(self._sketches())
        summary = sketches.select("doc_id", "n_shingles", "text_hash", "fingerprint")
        exact_duplicates = (
            summary.where("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"), _size())
        )
        exact_duplicates = self._store(exact_duplicates.where("size > 1").drop("size"))
        resolved = self._attach(
            sketches, exact_duplicates, "fingerprint", "left"
        ).withColumn("first", coalesce("first", "doc_id"))

        labels = self._labels(resolved.where("n_shingles > 0 AND first = doc_id")).toDF(
            "first", "label"
        )
        labelled = self._attach(
            resolved.drop("fingerprint", "bands", "signature"), labels, "first", "left"
        )
        component = coalesce("label", "first")
        is_canonical = (component == col("doc_id")).alias("kept")
        return labelled.select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            is_canonical,
            "text_hash",
            "n_rows",
        )

    def _sketches(self) -> DataFrame:
        minhash = self._minhash

        def sketch_batch(batch: pa.RecordBatch) -> Columns:
            shingle_sets = minhash.sets(batch["text"])
            bands, signatures = minhash.sketch(shingle_sets)
            fingerprints = np.column_stack(
                [
                    shingle_sets.reduce(shingle_sets.values),
                    shingle_sets.reduce(mix64(shingle_sets.values)),
                ]
            )
            array_columns = {
                "fingerprint": fingerprints,
                "bands": bands,
                "signature": signatures,
            }
            scalar_columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": shingle_sets.lengths,
            }
            return scalar_columns | {
                name: _to_fixed_size_lists(matrix)
                for name, matrix in array_columns.items()
            }

        array_fields = (
            "fingerprint array<long>, bands array<long>, signature array<long>"
        )
        sketches = map_slices(
            self._texts,
            "text",
            sketch_batch,
            f"doc_id long, text_hash long, n_shingles long, {array_fields}",
        )
        first_row = min_by(struct("*"), "text_hash").alias("row")
        n_rows = F.count("*").alias("n_rows")
        deduped = (
            sketches.groupBy("doc_id").agg(first_row, n_rows).select("row.*", "n_rows")
        )
        return deduped.withColumn("fingerprint", col("fingerprint").cast("string"))

    def _labels(self, representatives: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the smallest id in its component, for each representative with a candidate match."""
        banded = representatives.select(
            "doc_id", "text_hash", "signature", explode("bands").alias("key")
        )
        members = self._store(self._in_shared_buckets(banded))
        is_oversized = col("size") > self._max_bucket_size
        oversized_members = members.where(is_oversized).select("doc_id", "text_hash")
        if oversized_members.isEmpty():
            edges = self._likely_links(members.withColumn("in_crowd", lit(False)))
        else:
            oversized_members = self._store(oversized_members.distinct())
            flags = oversized_members.select("doc_id", lit(True).alias("in_crowd"))
            regular_members = self._attach(
                members.where(~is_oversized), flags, "doc_id", "left"
            ).fillna(False, "in_crowd")
            edges = self._likely_links(regular_members).union(
                self._prefix_links(self._with_texts(oversized_members))
            )
        neighbourhoods = connected_components(edges.distinct()).toDF(
            "doc_id", "neighbourhood"
        )

        centrality = members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
        weight = (col("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight")
        weights = representatives.select("doc_id", "text_hash", weight)
        return self._confirm(
            self._store(
                neighbourhoods.join(centrality, "doc_id").join(weights, "doc_id")
            )
        )

    def _in_shared_buckets(self, members: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the rows with a non-unique ``key``, adding their bucket's ``size`` and any extra ``aggregates``."""
        buckets = members.groupBy("key").agg(_size(), *aggregates).where("size > 1")
        return self._attach(members, self._store(buckets), "key")

    def _likely_links(self, members: DataFrame) -> DataFrame:
        """Return candidate edges that connect members with similar signatures within each bucket.

        Buckets whose members are all ``in_crowd`` (also in an oversized bucket) are skipped, because prefix
        filtering already finds every match among them.
        """
        minhash = self._minhash

        def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start in range(0, len(batch), _BUCKETS_PER_CHUNK):
                    member_lists = batch["members"][start : start + _BUCKETS_PER_CHUNK]
                    ids, signatures = member_lists.flatten().flatten()
                    ids = ids.to_numpy()
                    signatures = signatures.flatten().to_numpy().view(np.uint64)
                    bucket_indices = member_lists.value_parent_indices().to_numpy()
                    roots = minhash.likely_roots(
                        bucket_indices, signatures.reshape(len(ids), -1)
                    )
                    is_edge = ids != ids[roots]
                    yield {"a": ids[is_edge], "b": ids[roots[is_edge]]}

        # Sort the members so that a retried task produces the same edges.
        sorted_members = sort_array(collect_list(struct("doc_id", "signature")))
        buckets = members.groupBy("key").agg(
            sorted_members.alias("members"), bool_and("in_crowd").alias("in_crowd")
        )
        return map_batches(
            buckets.where("NOT in_crowd").select("members"),
            generate_edges,
            "a long, b long",
        )

    def _prefix_links(self, texts: DataFrame) -> DataFrame:
        """Return candidate edges between texts that share one of their rarest shingles, as all matching pairs do.

        Two texts have no overlap before their first shared shingle, so its position bounds the size of a
        possible match (``reach``). A shingle yields no edge for a text if all other texts that contain it fail
        this positional filter.

        Shingle frequencies are counted in a fixed-size hash table. Collisions change the shingle ordering,
        but the filter is exact under any ordering.
        """
        minhash = self._minhash

        def hash_to_slots(shingle_sets: Ragged) -> np.ndarray:
            return shingle_sets.values.view(np.int64) & (_FREQUENCY_SLOTS - 1)

        slot_counts = sum_by_slot(
            texts,
            "text",
            lambda batch: (hash_to_slots(minhash.sets(batch["text"])), 1),
            _FREQUENCY_SLOTS,
        )
        frequencies = texts.sparkSession.sparkContext.broadcast(
            slot_counts.astype(np.float32)
        )

        def extract_prefixes(batch: pa.RecordBatch) -> Columns:
            shingle_sets = minhash.sets(batch["text"])
            rarest_first = np.lexsort(
                (frequencies.value[hash_to_slots(shingle_sets)], shingle_sets.owners)
            )
            positions = concat_ranges(
                shingle_sets.offsets[:-1], minhash.prefix_lengths(shingle_sets.lengths)
            )
            rows = shingle_sets.owners[positions]
            return {
                "doc_id": batch["doc_id"].take(rows),
                "key": shingle_sets.values[rarest_first[positions]].view(np.int64),
                "n_shingles": shingle_sets.lengths[rows],
                "reach": minhash.reach(
                    shingle_sets.lengths[rows],
                    shingle_sets.offsets[rows + 1] - positions,
                ),
            }

        prefixes = self._store(
            map_slices(
                texts,
                "text",
                extract_prefixes,
                "doc_id long, key long, n_shingles int, reach int",
            )
        )
        bounds = F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")
        candidates = self._in_shared_buckets(
            prefixes, F.min("doc_id").alias("first"), *bounds
        )
        return candidates.where("smallest <= reach AND n_shingles <= furthest").select(
            "doc_id", "first"
        )

    def _confirm(self, members: DataFrame) -> DataFrame:
        """Verify the matches in each neighbourhood and label its members by connected component."""
        pivot = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
        n_members, total_weight = members.agg(F.count("*"), F.sum("weight")).first()
        n_blocks = self._blocks(
            F.sum("weight"), (total_weight or 0) / self._n_tasks
        ).alias("n_blocks")
        large_neighbourhoods = self._store(
            members.groupBy("neighbourhood").agg(pivot, n_blocks).where("n_blocks > 1")
        )
        member_texts = self._with_texts(
            self._attach(members, large_neighbourhoods, "neighbourhood", "left"),
            n_members,
        )
        hashed_block = array(pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1))))
        block_ids = when(
            col("doc_id") == col("pivot"), _index_range(col("n_blocks"))
        ).otherwise(hashed_block)
        minhash = self._minhash

        def label_block(block: pa.Table) -> Columns:
            ids = block["doc_id"].to_numpy()
            pivot_id = block["pivot"][0].as_py()
            labels = minhash.merge_labels(block["text"], ids)
            if pivot_id is not None:
                labels[labels == labels[ids == pivot_id][0]] = pivot_id
            should_emit = (ids != pivot_id) | (block["block"][0].as_py() == 0)
            return (
                block.drop_columns("text")
                .append_column("label", [labels])
                .filter(should_emit)
            )

        schema = "doc_id long, text_hash long, neighbourhood long, weight long, pivot long, label long"
        exploded = member_texts.withColumn("block", explode(block_ids))
        labelled = self._store(
            map_groups(exploded, ["neighbourhood", "block"], label_block, schema)
        )
        single_block_labels = labelled.where(col("pivot").isNull()).select(
            "doc_id", "label"
        )
        return (
            single_block_labels
            if large_neighbourhoods.isEmpty()
            else single_block_labels.union(
                self._confirm_across(labelled.dropna(subset="pivot"))
            )
        )

    def _confirm_across(self, members: DataFrame) -> DataFrame:
        """Finish labelling large neighbourhoods by comparing each non-core block against every block once."""
        in_core = col("label") == col("pivot")
        outer_weight, core_weight = (
            F.sum(when(condition, col("weight"))).cast("double")
            for condition in (~in_core, in_core)
        )
        weights = self._store(
            members.groupBy("neighbourhood")
            .agg(outer_weight.alias("outer"), core_weight.alias("core"))
            .dropna()
        )
        (total_cost,) = weights.agg(
            F.sum(col("outer") * (col("outer") + col("core")))
        ).first()
        target_weight = math.sqrt((total_cost or 0) / self._n_tasks)
        block_counts = weights.select(
            "neighbourhood",
            self._blocks(col("outer"), target_weight),
            self._blocks(col("core"), target_weight),
        )
        with_block_counts = self._attach(
            members,
            block_counts.toDF("neighbourhood", "n_outer", "n_core"),
            "neighbourhood",
        )
        id_hash = xxhash64("doc_id")
        block_id = when(in_core, col("n_outer") + pmod(id_hash, "n_core")).otherwise(
            pmod(id_hash, "n_outer")
        )
        n_paired_blocks = col("n_outer") + when(in_core, 0).otherwise(col("n_core"))
        exploded = self._with_texts(with_block_counts, members.count()).select(
            "neighbourhood",
            "label",
            "text",
            block_id.alias("side"),
            explode(_index_range(n_paired_blocks)).alias("other"),
        )
        minhash = self._minhash

        def match_block_pair(pair: pa.Table) -> Columns:
            old_labels = pair["label"].to_numpy()
            is_diagonal = pair["low"][0] == pair["high"][0]
            new_labels = minhash.merge_labels(
                pair["text"],
                old_labels,
                None if is_diagonal else pair["side"].to_numpy(),
            )
            changed = np.unique(
                np.column_stack([old_labels, new_labels])[old_labels != new_labels],
                axis=0,
            )
            return {"a": changed[:, 0], "b": changed[:, 1]}

        block_pairs = exploded.withColumns(
            {"low": least("side", "other"), "high": greatest("side", "other")}
        )
        edges = map_groups(
            block_pairs,
            ["neighbourhood", "low", "high"],
            match_block_pair,
            "a long, b long",
        )
        merged_labels = self._store(connected_components(edges).toDF("label", "merged"))
        group = coalesce("merged", "label").alias("group")
        grouped = self._attach(members, merged_labels, "label", "left").select(
            "doc_id", group
        )
        group_labels = self._store(
            grouped.groupBy("group").agg(F.min("doc_id").alias("label"))
        )
        return self._attach(grouped, group_labels, "group").select("doc_id", "label")

    def _blocks(self, weight: Column, target_weight: float) -> Column:
        return ceil(
            weight
            / min(max(target_weight, _MIN_BLOCK_SHINGLES), self._max_block_shingles)
        )

    def _with_texts(
        self, attributes: DataFrame, max_rows: int | None = None
    ) -> DataFrame:
        return join_document_attributes(
            self._texts, attributes, ["doc_id", "text_hash"], max_rows=max_rows
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return stored(df, f"{self._folder}/step-{next(self._steps)}")

    @staticmethod
    def _attach(
        df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join a checkpointed lookup table that is unique on ``join_key``: broadcast if small, else salt hot keys."""
        if lookup.count() <= _MAX_BROADCAST_KEYS:
            return df.join(broadcast(lookup), join_key, how)
        return HotKeys(df, join_key).join(df, lookup, join_key, "doc_id", how)


def _size() -> Column:
    return F.count("*").alias("size")


def _index_range(limit: Column) -> Column:
    return sequence(lit(0).cast("long"), limit - 1)


def _to_fixed_size_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.ravel().view(np.int64), matrix.shape[1]
    )
