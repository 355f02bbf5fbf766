import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr

from daybook.llm import jobs
from daybook.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted_tuples

IS_EVEN = "doc_id % 2 = 0"


def reference_cross_entropy(rows, prior):
    """Compute cross-entropy differences with in-memory bigram models, using even ids as the target set."""
    target_mask = [doc_id is not None and doc_id % 2 == 0 for doc_id, _ in rows]
    texts = [re.findall(r"[^\W_]+", (text or "").lower()) for _, text in rows]
    target_counts = Counter(
        word
        for words, is_target in zip(texts, target_mask)
        if is_target
        for word in words
    )
    texts = [
        [
            "<s>",
            *[word if target_counts[word] > 1 else "<unk>" for word in words],
            "<s>",
        ]
        for words in texts
    ]
    vocab_size = sum(count > 1 for count in target_counts.values()) + 2

    def fit_bigram_model(corpus):
        unigrams = Counter(word for words in corpus for word in words[1:])
        bigrams = Counter(pair for words in corpus for pair in pairwise(words))
        total = unigrams.total()

        def loss(prev_word, word, leave_out):
            unigram_prob = (unigrams[word] - leave_out + 1) / (
                total - leave_out + vocab_size
            )
            return -math.log2(
                (bigrams[prev_word, word] - leave_out + prior * unigram_prob)
                / (unigrams[prev_word] - leave_out + prior)
            )

        return loss

    target_loss = fit_bigram_model(
        [words for words, is_target in zip(texts, target_mask) if is_target]
    )
    background_loss = fit_bigram_model(texts)
    loss_diffs = [
        sum(
            target_loss(*p, is_target) - background_loss(*p, 1) for p in pairwise(words)
        )
        for is_target, words in zip(target_mask, texts)
    ]
    token_counts = [len(words) - 1 for words in texts]
    return [
        (row[0], is_target, n, loss_diff / n)
        for row, is_target, n, loss_diff in zip(
            rows, target_mask, token_counts, loss_diffs
        )
    ]


@pytest.mark.parametrize("shard_tokens", [1_000, 10**9])
def test_scores_match_in_memory_reference(spark, shard_tokens):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (100 + n, f"{random_text(n, 60)}, Of The {random_text(n % 3, 10)}.")
            for n in range(60)
        ],
    ]
    docs_df = documents(spark, rows)
    actual = cross_entropy_difference(
        docs_df, expr(IS_EVEN), prior=20, shard_tokens=shard_tokens
    ).collect()
    actual, expected = (
        sorted(result, key=lambda row: (str(row[:3]), row[3]))
        for result in (actual, reference_cross_entropy(rows, 20))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )


def test_large_vocabulary_counts_each_repeated_target_word_separately(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 1_000))
        for start in range(0, 210_000, 1_000)
    ]
    rows = [(2 * n, text) for n, text in enumerate(2 * texts)] + [
        (2 * n + 1, texts[n % 7]) for n in range(20)
    ]
    actual = cross_entropy_difference(
        documents(spark, rows), expr(IS_EVEN), shard_tokens=100_000
    ).collect()
    expected = {
        doc_id: score for doc_id, _, _, score in reference_cross_entropy(rows, 500)
    }
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        expected, abs=1e-5
    )


def test_empty_tables_and_empty_targets(spark):
    assert cross_entropy_difference(documents(spark, []), expr(IS_EVEN)).count() == 0
    rows = [(1, "a b a"), (3, None)]
    actual = collect_sorted_tuples(
        cross_entropy_difference(documents(spark, rows), expr(IS_EVEN)),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(
        [row[3] for row in reference_cross_entropy(rows, 500)], abs=1e-5
    )


def test_job_scores_low_quality_documents_further_from_target(spark, sample):
    scores_df = jobs.target_likeness(spark, sample).join(
        jobs.read_table(spark, sample, "labels"), "doc_id"
    )
    (_, low_quality_avg), (_, high_quality_avg) = collect_sorted_tuples(
        scores_df.groupBy("quality").avg("score")
    )
    assert low_quality_avg > high_quality_avg + 0.5
