import math
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from daybook.llm.arrays import Ragged, prefix_sums
from daybook.llm.packing import Bm25, InvertedIndex, fill_windows, pack_documents
from daybook.llm.tokenizer import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    reference_token_ids,
    random_text,
)

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile(spark, TOKENIZER_FILE)


def packed(spark, tokenizer, rows, **options):
    chunks = pack_documents(documents(spark, rows), tokenizer, 1, **options).collect()
    return sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))


def build_bm25_index(token_lists):
    doc_freqs = np.bincount(
        [term for ids in token_lists for term in set(ids)], minlength=400
    )
    idf = np.log(1 + (len(token_lists) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    ids = Ragged(
        np.array(sum(token_lists, []), "<u2"), prefix_sums(list(map(len, token_lists)))
    )
    return InvertedIndex(ids, Bm25(idf, ids.lengths.mean())), idf, ids.lengths


def test_packs_each_token_once_and_fills_sequences(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, random_text(n, 5 + n)) for n in range(80)]]
    chunks = packed(spark, tokenizer, rows, window=128, shard_tokens=5_000)

    rebuilt_docs = []
    for chunk in chunks:
        rebuilt_docs += (
            [(chunk.doc_id, chunk.doc_tokens, [])] if chunk.start == 0 else []
        )
        assert (chunk.doc_id, chunk.start, chunk.length) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
            len(chunk.ids) // 4,
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(chunk.ids))
    expected = zip(
        rows, reference_token_ids(TOKENIZER_FILE, [text for _, text in rows], 1)
    )
    assert sorted(rebuilt_docs, key=str) == sorted(
        [(row[0], len(ids), ids) for row, ids in expected], key=str
    )

    underfilled_per_shard = Counter()
    for sequence_id, sequence_chunks in groupby(
        chunks, lambda chunk: chunk.sequence_id
    ):
        offsets, lengths = zip(
            *[(chunk.offset, chunk.length) for chunk in sequence_chunks]
        )
        assert list(offsets) == prefix_sums(lengths)[:-1].tolist()
        assert sum(lengths) <= 128
        underfilled_per_shard[sequence_id >> 32] += sum(lengths) < 128
    assert len(underfilled_per_shard) > 2
    assert max(underfilled_per_shard.values()) == 1
    assert (
        packed(spark, tokenizer, rows[::-1], window=128, shard_tokens=5_000) == chunks
    )


def test_same_topic_documents_are_packed_together(spark, tokenizer):
    topics = [
        words.split("|")
        for words in (
            "cat |dog |fish ",
            "red |blue |tan ",
            "one |two |six ",
            "sun |moon |sky ",
        )
    ]
    rows = [(n, random_text(n, 6, topics[n % 4])) for n in range(120)]
    sequences = groupby(
        packed(spark, tokenizer, rows, window=64), lambda chunk: chunk.sequence_id
    )
    assert (
        sum(
            len({chunk.doc_id % 4 for chunk in sequence_chunks}) > 1
            for _, sequence_chunks in sequences
        )
        <= 3
    )


def test_duplicate_texts_are_distributed_across_shards(spark, tokenizer):
    shard_sizes = Counter()
    for chunk in packed(
        spark,
        tokenizer,
        [(n, "the same text") for n in range(3_000)],
        shard_tokens=1_200,
    ):
        shard_sizes[chunk.sequence_id >> 32] += chunk.length
    assert sum(shard_sizes.values()) == 12_000
    assert max(shard_sizes.values()) < 1_500


def test_empty_table_produces_no_chunks(spark, tokenizer):
    assert packed(spark, tokenizer, []) == []


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    token_lists = [
        np.minimum(rng.zipf(1.3, rng.integers(1, 60)), 399).tolist() for _ in range(100)
    ]
    index, idf, lengths = build_bm25_index(token_lists)

    def compute_bm25(query, ids):
        length_norm = 1.2 * (0.25 + 0.75 * len(ids) / lengths.mean())
        return math.fsum(
            idf[term] * ids.count(term) * 2.2 / (ids.count(term) + length_norm)
            for term in set(query)
        )

    for query_id in (0, 17, 99):
        assert index.scores(query_id) == pytest.approx(
            [compute_bm25(token_lists[query_id], ids) for ids in token_lists], rel=1e-5
        )


def test_split_document_seeds_next_window():
    index, _, lengths = build_bm25_index([[1, 2], [9, 9], [5, 6], [1, 2, 5], [2, 8]])
    assert list(fill_windows(index, lengths, 4))[:4] == [
        (0, 0, 2),
        (3, 0, 2),
        (3, 2, 1),
        (2, 0, 2),
    ]
