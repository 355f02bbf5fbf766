"""Read and write a tokenised corpus as flat binary files that a training loop can memory-map.

A folder holds shards in ascending ``doc_id`` order. Each shard consists of three headerless little-endian files:

``<name>.tokens``   the concatenated token ids of its documents: uint16, or uint32 for a larger vocabulary
``<name>.offsets``  uint64: the start offset of each document, followed by the total token count
``<name>.docs``     int64: the ``doc_id`` of each document

``manifest.json`` lists the shards in order, each with its *base*: the token count of all preceding shards.
It is written last and references only files from successful task attempts, so a lost executor leaves
at worst orphan files that are never read. Tasks access the folder through Arrow's filesystem API.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.arrays import Ragged, prefix_sums, run_offsets
from daybook.llm.tasks import Columns, select_id_and_text, map_batches, slice_batches
from daybook.llm.tokenizer import TokenizerFile
from daybook.runtime.files import Folder

MANIFEST = "manifest.json"
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    folder: str,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenise each text in full, append ``end_id`` and write the token ids to a new folder.

    Null text is treated as empty and stored as just ``end_id``. Every row is written: null ids sort
    first, and rows with the same id are ordered by text. An empty DataFrame produces no shards.
    """
    tokenizer.require_id(end_id)
    target = Folder(documents.sparkSession, folder)
    if target.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    target.make("")
    location = target.location()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            (batch["doc_id"], tokenizer.encode(batch["text"], end_id))
            for batch in slice_batches(batches, "text")
        )
        for first_slice in encoded:
            yield _write_shard(
                location, _take_slices(first_slice, encoded, shard_tokens)
            )

    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards_df = map_batches(
        sorted_df,
        write_partition,
        "name string, n_documents long, n_without_id long, n_tokens long",
    )
    # One row per shard, in partition order.
    shards = [row.asDict() for row in shards_df.collect()]
    base_offsets = accumulate((shard["n_tokens"] for shard in shards), initial=0)
    manifest = {
        "dtype": tokenizer.dtype.str,
        "end_id": end_id,
        "shards": [
            shard | {"base": base}
            for shard, base in zip(shards, base_offsets, strict=False)
        ],
    }
    temp_name = f"_{uuid.uuid4().hex}"
    target.write_text(temp_name, json.dumps(manifest))
    target.publish(temp_name, MANIFEST)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` (uint32 bytes)."""
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text(MANIFEST))
    location = source.location()
    dtype = manifest["dtype"]
    shards = manifest["shards"]

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (
            shards[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            doc_ids, tokens = open_shard(location, shard["name"], dtype)
            for start, end in pairwise(
                run_offsets(tokens.offsets[:-1] // _TOKENS_PER_READ)
            ):
                offsets = tokens.offsets[start : end + 1]
                token_ids = Ragged(
                    tokens.values[offsets[0] : offsets[-1]].astype("<u4"),
                    offsets - offsets[0],
                )
                yield {
                    "doc_id": pa.array(
                        doc_ids[start:end],
                        mask=np.arange(start, end) < shard["n_without_id"],
                    ),
                    "start": shard["base"] + offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_binary(),
                }

    shard_indices_df = spark.range(0, len(shards), numPartitions=max(len(shards), 1))
    return map_batches(
        shard_indices_df,
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def open_shard(folder: str, name: str, dtype: str) -> tuple[np.ndarray, Ragged]:
    """Return a shard's ``doc_id`` values and token ids. Local files are memory-mapped; remote files are downloaded."""
    filesystem, path = _file_system(folder)

    def load_array(suffix: str, array_dtype: str) -> np.ndarray:
        if isinstance(filesystem, fs.LocalFileSystem):
            return np.memmap(f"{path}/{name}.{suffix}", array_dtype, mode="r")
        with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), array_dtype)

    return load_array("docs", "<i8"), Ragged(
        load_array("tokens", dtype), load_array("offsets", "<i8")
    )


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _take_slices(
    first: tuple, remaining: Iterator[tuple], n_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield encoded slices until they total at least ``n_tokens``, leaving the rest of ``remaining`` unconsumed."""
    current = first
    while current:
        yield current
        n_tokens -= len(current[1].values)
        current = next(remaining, None) if n_tokens > 0 else None


def _write_shard(folder: str, slices: Iterable[tuple[pa.Array, Ragged]]) -> Columns:
    filesystem, path = _file_system(folder)
    name = f"shard-{uuid.uuid4().hex}"
    doc_id_chunks = []
    lengths = []
    with filesystem.open_output_stream(f"{path}/{name}.tokens") as file:
        for doc_ids, token_ids in slices:
            file.write(token_ids.values)
            doc_id_chunks.append(pa.concat_arrays([doc_ids]))
            lengths.append(token_ids.lengths)
    doc_ids = pa.concat_arrays(doc_id_chunks)
    offsets = prefix_sums(np.concatenate(lengths))
    for suffix, values in (
        ("offsets", offsets.astype("<u8")),
        ("docs", doc_ids.fill_null(0).to_numpy().astype("<i8")),
    ):
        with filesystem.open_output_stream(f"{path}/{name}.{suffix}") as file:
            file.write(values)
    counts = {
        "n_documents": [len(doc_ids)],
        "n_without_id": [doc_ids.null_count],
        "n_tokens": offsets[-1:],
    }
    return {"name": [name], **counts}
