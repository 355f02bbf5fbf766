import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import decontamination
from daybook.llm.decontamination import (
    align,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import make_df, collect_sorted_tuples

TOKEN_LISTS = st.lists(st.integers(0, 3), max_size=14)
ITEM = random_text(1001, 40)
OTHER_ITEM = random_text(1002, 14)


def benchmark(
    spark,
    rows=((1, ITEM), (1, ITEM), (2, OTHER_ITEM), (3, None), (4, "one"), (None, "")),
):
    return make_df(spark, rows, "item_id long, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + (2 if a == b else -1),
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
    return scores.max()


@given(TOKEN_LISTS, TOKEN_LISTS)
@settings(deadline=None, max_examples=300)
def test_align_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("max_block_bytes", [200, 10**6])
def test_detects_exact_edited_and_partial_copies(spark, max_block_bytes):
    words = ITEM.split()
    passages = {
        100: ITEM,
        101: ITEM.upper().replace(" ", ",\n"),
        102: replace_random_words(ITEM, 1, 10),
        103: " ".join(
            [*words[:10], "some", "new", "words", *words[10:20], *words[25:]]
        ),
        104: " ".join(words[10:24]),
        105: " ".join(words[10:15]),
        106: " ".join(reversed(words)),
    }
    texts = {
        doc_id: f"😀 {random_text(doc_id, 300)}. {passage}! {random_text(-doc_id - 500, 300)}"
        for doc_id, passage in passages.items()
    }
    texts[107] = f"{OTHER_ITEM} {random_text(107, 30_000)} {ITEM}"
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *texts.items()])
    matches = collect_sorted_tuples(
        benchmark_matches(
            docs_df, benchmark(spark), max_block_bytes=max_block_bytes
        ).drop("row_hash")
    )
    assert [row[:2] for row in matches] == [
        (100, 1),
        (101, 1),
        (102, 1),
        (103, 1),
        (104, 1),
        (107, 1),
        (107, 2),
    ]
    assert [
        texts[doc_id][start:end] for doc_id, _, _, _, start, end in matches[:2]
    ] == [passages[100], passages[101]]
    assert [matches[n][2:4] for n in (0, 3)] == [(80, 1.0), (62, 0.775)]


def test_detects_item_present_in_a_third_of_documents(spark):
    rows = [
        *[
            (100 + n, OTHER_ITEM if n % 3 == 0 else random_text(n, 14))
            for n in range(300)
        ],
        (None, OTHER_ITEM),
        (1, None),
    ]
    report = collect_sorted_tuples(
        contamination_report(documents(spark, rows), benchmark(spark))
    )
    assert [row[0] for row in report if row[1]] == [None, *range(100, 400, 3)]
    assert report[1:3] == [
        (1, False, None, 0, 0.0, None, None),
        (100, True, 2, 28, 1.0, 0, len(OTHER_ITEM)),
    ]


@pytest.mark.parametrize("max_block_bytes", [2_000, 10**6])
def test_detects_passage_shared_by_many_items_regardless_of_block_size(
    spark, max_block_bytes
):
    passage = " ".join(f"shared{n}" for n in range(10))
    items = [(n, f"{random_text(2000 + n, 20)} {passage}") for n in range(12)]
    contaminated_text = f"{random_text(1, 300)} {passage}"
    docs_df = documents(spark, [(1, contaminated_text), (2, random_text(3, 5_000))])
    matches_df = benchmark_matches(
        docs_df, benchmark(spark, items), max_block_bytes=max_block_bytes
    )
    expected = [
        (1, n, reference_alignment_score(item.split(), contaminated_text.split()))
        for n, item in items
    ]
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "score") == expected


def test_passage_shared_by_many_items_is_aligned_once(monkeypatch):
    calls, aligner = [], decontamination._Aligner()
    monkeypatch.setattr(
        decontamination, "align", lambda *args: calls.append(args) or align(*args)
    )
    items = [
        np.array([*[100 + n] * n, *range(10, 20), 200 + n], np.uint64)
        for n in range(12)
    ]
    assert {aligner(item, np.arange(5, 30, dtype=np.uint64)) for item in items} == {
        (20, 5, 15)
    }
    assert len(calls) == 1


@given(TOKEN_LISTS, TOKEN_LISTS)
@settings(deadline=None, max_examples=300)
def test_unmatchable_words_do_not_change_alignment(item, passage):
    item = np.array(item, np.uint64) + 2
    passage = np.array(passage, np.uint64) + 3
    assert decontamination._Aligner()(item, passage) == align(item, passage)


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, [*EDGE_CASE_ROWS, (9, ITEM), (None, ITEM)]), benchmark(spark)
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_empty_tables(spark):
    assert contamination_report(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark(spark, [])).count()
        == 1
    )
