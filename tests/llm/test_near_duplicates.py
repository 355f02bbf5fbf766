import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import jobs, jobs_sql
from daybook.llm.minhash import MinHash
from daybook.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from daybook.operators.graph import connected_components
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    components,
    documents,
    replace_random_words,
    random_text,
    shingles,
)
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

REMOVED_WORDS = st.sets(st.integers(0, 15), max_size=4)
ADDED_WORDS = st.sets(st.integers(16, 40), max_size=4)


def make_numbered_text(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def make_near_duplicate_corpus():
    """Build a corpus with pairs above and below the threshold, a long chain, boilerplate and exact duplicates."""
    base = random_text(1, 120)
    boilerplate = random_text(2, 60)
    texts = [replace_random_words(base, n, n % 6) for n in range(150)]
    texts += [make_numbered_text(8 * n, 8 * n + 100) for n in range(40)]
    texts += [
        f"{boilerplate} {random_text(100 + n // 2, 5 + n // 2)} {'end' * (n % 2)}"
        for n in range(80)
    ]
    # One pair exactly at the similarity threshold, and another one shingle below it.
    texts += [
        make_numbered_text(1000, 1103),
        make_numbered_text(1000, 1083),
        make_numbered_text(2000, 2103),
        make_numbered_text(2000, 2082),
    ]
    doc_ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return dict(zip(doc_ids, texts))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimate_is_unbiased_for_any_bit_width(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        make_numbered_text(1000 * n + shift, 1000 * n + shift + 200)
        for n in range(100)
        for shift in (0, 200 - shared)
    ]
    signatures = minhash.sketch(minhash.sets(pa.array(texts))).signatures
    assert signatures.shape[1] == 4 * bits
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(shared / (400 - shared), abs=0.02)


@pytest.mark.parametrize("size", [5, 50])
def test_pairs_at_threshold_pass_lsh_and_estimate_filters(size):
    minhash = MinHash(shingle_words=1)
    texts = [
        make_numbered_text(100 * n, 100 * n + length)
        for n in range(3_000)
        for length in (size, size * 4 // 5)
    ]
    bands, signatures = minhash.sketch(minhash.sets(pa.array(texts)))
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert (
        minhash.estimate(signatures[::2], signatures[1::2]).min()
        >= minhash.lowest_estimate
    )


def test_reach_returns_largest_set_size_meeting_threshold():
    sizes, overlaps = np.tril_indices(200)
    max_sizes = MinHash().reach(sizes, overlaps)
    assert (100 * overlaps >= 80 * (sizes + max_sizes - overlaps)).all()
    assert (100 * overlaps < 80 * (sizes + max_sizes + 1 - overlaps)).all()


@given(st.lists(st.tuples(REMOVED_WORDS, ADDED_WORDS), min_size=1))
@settings(deadline=None, max_examples=200, derandomize=True)
def test_block_labels_match_all_pairs_reference(edits):
    texts = [
        " ".join(map(str, set(range(16)) - removed | added)) for removed, added in edits
    ]
    labels = MinHash(shingle_words=1).merge_labels(
        pa.chunked_array([texts]), np.arange(len(texts))
    )
    assert dict(enumerate(labels)) == components(dict(enumerate(texts)), 1)


def test_pages_sharing_only_boilerplate_are_not_compared(spark, monkeypatch):
    compared_nodes = set()

    def connected_components_spy(edges):
        components_df = connected_components(edges)
        compared_nodes.update(row.node for row in components_df.collect())
        return components_df

    monkeypatch.setattr(
        "daybook.llm.near_duplicates.connected_components", connected_components_spy
    )
    # Every pair has a Jaccard similarity of 100 / 134, except that the last page is a near duplicate of the first.
    texts = {
        n: f"{make_numbered_text(0, 104)} {make_numbered_text(1000 + 20 * n, 1017 + 20 * n)}"
        for n in range(300)
    }
    texts[300] = f"{texts[0]} end"
    result_df = near_duplicate_components(
        documents(spark, texts.items()), max_bucket_size=16
    )
    assert collect_sorted_tuples(
        result_df.where("NOT kept"), "doc_id", "component_id"
    ) == [(300, 0)]
    assert len(compared_nodes) < 10


def test_oversized_buckets_and_neighbourhoods_preserve_components(spark, monkeypatch):
    monkeypatch.setattr("daybook.llm.near_duplicates._MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr("daybook.llm.sampling.MAX_BROADCAST_IDS", 10)
    monkeypatch.setattr("daybook.operators.skew.MIN_PIECE_ROWS", 10)
    texts = make_near_duplicate_corpus()
    result_df = near_duplicate_components(
        documents(spark, texts.items()),
        MinHash(shingle_words=4),
        max_bucket_size=6,
        max_block_shingles=6_000,
    )
    expected = components(texts, 4)
    assert 40 < len(set(expected.values())) < 150
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (doc_id, len(shingles(texts[doc_id], 4)), label, doc_id == label)
        for doc_id, label in sorted(expected.items())
    ]


def test_keeps_one_complete_row_per_duplicate_group(spark):
    long_text = EDGE_CASE_ROWS[6][1]
    rows = [*EDGE_CASE_ROWS, (20, "ONE\n"), (21, "one two"), (5, "one")]
    rows += [
        (22, replace_random_words(long_text, 1, 500)),
        (23, replace_random_words(long_text, 2, 2_000)),
    ]
    rows.remove((9, random_text(10, 30)))
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (30, "two texts"), (30, "under one id")])
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    doc_ids = [
        doc_id for doc_id, _ in collect_sorted_tuples(deduplicated_df, "doc_id", "kept")
    ]
    assert doc_ids == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        21,
        23,
        30,
        2**63 - 1,
    ]


def test_empty_table_has_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample):
    assert_same_rows(
        jobs.duplicate_components(spark, sample).toArrow(),
        run_sql(sample, jobs_sql.DUPLICATE_COMPONENTS),
    )
