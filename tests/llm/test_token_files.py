import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from daybook.llm import jobs
from daybook.llm.token_files import (
    MANIFEST,
    open_shard,
    read_token_files,
    write_token_files,
)
from daybook.llm.tokenizer import TokenizerFile
from daybook.runtime.session import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    reference_token_ids,
    random_text,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile(spark, TOKENIZER_FILE)


def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, tokenizer):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, random_text(n, 20)) for n in range(40)]]
    output_dir = tmp_path / "with a space"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows), tokenizer, 0, str(output_dir), shard_tokens=500
        )
    (output_dir / "shard-of-a-lost-task.tokens").write_bytes(b"\1\2")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    expected = reference_token_ids(TOKENIZER_FILE, [text for _, text in rows], 0)
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    shards = json.loads((output_dir / MANIFEST).read_text())["shards"]
    token_arrays = [
        np.fromfile(output_dir / f"{shard['name']}.tokens", "<u2") for shard in shards
    ]
    assert len(shards) > 8
    assert np.concatenate(token_arrays).tolist() == sum(expected, [])
    assert [shard["base"] for shard in shards] == [
        0,
        *accumulate(map(len, token_arrays[:-1])),
    ]
    assert isinstance(
        open_shard(output_dir.as_uri(), shards[0]["name"], "<u2")[1].values, np.memmap
    )


def test_replaces_invalid_utf8_bytes(spark, tmp_path, tokenizer):
    # The malformed text is synthetic.
    documents_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff b").cast("string").alias("text")
    )
    write_token_files(documents_df, tokenizer, 0, str(tmp_path))
    assert [
        unpack_token_ids(read_token_files(spark, str(tmp_path)).first().ids)
    ] == reference_token_ids(TOKENIZER_FILE, ["a\ufffd b"], 0)


def test_empty_input_writes_no_shards_and_output_is_not_overwritten(
    spark, tmp_path, tokenizer
):
    write_token_files(documents(spark, []), tokenizer, 0, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), tokenizer, 0, str(tmp_path))


def test_rejects_out_of_vocabulary_eos_id(spark, tmp_path, tokenizer):
    with pytest.raises(ValueError, match="vocabulary"):
        write_token_files(documents(spark, []), tokenizer, 70_000, str(tmp_path))


def test_job_digests_match_reference_tokenizer(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    expected_ids = reference_token_ids(TOKENIZER_FILE, table["text"].to_pylist(), 0)
    start_offsets = accumulate(map(len, expected_ids), initial=0)
    assert sorted(map(tuple, jobs.token_file_digests(spark, sample).collect())) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            table["doc_id"].to_pylist(), start_offsets, expected_ids
        )
    ]
