"""Tests for the language, quality and toxicity classifiers. The languages and insults are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from daybook.llm import jobs
from daybook.llm.arrays import Ragged
from daybook.llm.language import LanguageFilters
from daybook.llm.quality import STATISTICS, Gaussian, QualityModel, document_statistics
from daybook.llm.sampling import labelled_texts, sample_per_label
from daybook.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import make_df, collect_sorted_tuples

INSULTS = ("grobnik", "zwerfle", "blurgast")


def make_examples(spark, rows):
    return make_df(
        spark,
        [*rows, (None, 1), ("", 0), ("no label", None), ("other label", 7)],
        "text string, label int",
    )


def make_toxic_text(seed, n_words=60):
    return " ".join(
        f"{random_text(seed * 9 + n, n_words // 3)} {INSULTS[(seed + n) % 3].title()}!"
        for n in range(3)
    )


def held_out(spark, job, input_dir, table_name):
    scores = job(spark, str(input_dir)).toPandas()
    assert scores.score.between(0, 1).all()
    return scores[scores.held_out].merge(
        pq.read_table(f"{input_dir}/{table_name}.parquet").to_pandas(), on="doc_id"
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [
        *[(random_text(n, 20), 0) for n in range(300)],
        *[("a copy", 1)] * 500,
        ("rare", 1),
        ("x" * 5_000, 1),
    ]
    sampled = collect_sorted_tuples(sample_per_label(make_examples(spark, rows), 3_000))
    assert sampled == collect_sorted_tuples(
        sample_per_label(make_examples(spark, rows[::-1]).repartition(5), 3_000)
    )
    assert 2_500 < sum(len(text) for label, text in sampled if label == 0) <= 3_000
    assert [text for label, text in sampled if label == 1] == ["a copy", "rare"]


def test_null_and_conflicting_labels(spark):
    labels_df = make_df(
        spark,
        [(1, 0), (1, 1), (2, None), (3, 0), (3, 0), (None, 1)],
        "doc_id long, toxic int",
    )
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert collect_sorted_tuples(labelled_texts(docs_df, labels_df, "toxic")) == [
        ("a", 1),
        ("c", 0),
    ]


def test_corrected_hits_estimate_exact_membership():
    ngrams = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    profiles = {
        f"l{n}": ngrams[1_000 * n : 1_000 * n + 4_000 - 300 * n] for n in range(11)
    }
    filters = LanguageFilters.of(profiles, 4)
    assert filters.false_positive_rates[0] * len(ngrams) > 5_000
    hits = filters.hits(Ragged(ngrams, np.array([0, len(ngrams)])))[0]
    assert hits == pytest.approx(list(map(len, profiles.values())), abs=300)


def test_identify_handles_more_than_eight_languages_and_edge_cases(spark):
    alphabets = [
        "abc",
        "def",
        "ghi",
        "jkl",
        "mno",
        "pqr",
        "stu",
        "αβγ",
        "абв",
        "漢字語",
    ]
    rows = [
        (random_text(n, 40, letters), letters)
        for letters in alphabets
        for n in range(5)
    ]
    filters = LanguageFilters.fit(
        make_df(
            spark, [*rows, (None, "abc"), ("vwx", None)], "text string, lang string"
        )
    )
    unseen_rows = [
        (100 + n, random_text(50 + n, 8, letters).upper())
        for n, letters in enumerate(alphabets)
    ]
    # The second language appears only in the last part of this document.
    mixed_row = (
        200,
        f"{random_text(1, 30_000, 'abc')} {random_text(2, 40_000, 'def')}",
    )
    actual = collect_sorted_tuples(
        filters.identify(documents(spark, [*EDGE_CASE_ROWS, *unseen_rows, mixed_row]))
    )
    predictions = {row[0]: row[1:] for row in actual}
    assert len(actual) == len(EDGE_CASE_ROWS) + 11
    assert [predictions[doc_id][0] for doc_id, _ in [*unseen_rows, mixed_row]] == [
        *alphabets,
        "def",
    ]
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 4)] == [("und", 0.0, 0.0)] * 4
    assert predictions[8] == ("abc", 0.0, 0.0)
    assert all(
        0 <= score <= 1 and 0 <= coverage <= 1 for _, _, score, coverage in actual
    )


def test_document_statistics_match_known_values():
    stats = dict(
        zip(STATISTICS, document_statistics(pa.array(["AB ab, ab ab\n#1"]))[0])
    )
    assert np.expm1(
        [stats["words"], stats["word_length"], stats["words_per_line"]]
    ) == pytest.approx([5, 1.8, 2.5])
    arcsine_ratios = [
        stats[name]
        for name in (
            "capitals",
            "symbols",
            "repeated_words",
            "top_word",
            "repeated_trigrams",
        )
    ]
    assert np.sin(arcsine_ratios) ** 2 == pytest.approx(
        [2 / 8, 1 / 16, 3 / 5, 4 / 5, 1 / 3]
    )


def test_cholesky_log_density_matches_closed_form():
    rng = np.random.default_rng(0)
    covariance = np.cov(rng.normal(size=(4, 9)))
    mean = rng.normal(size=4)
    points = rng.normal(size=(5, 4))
    distances = [
        (point - mean) @ np.linalg.inv(covariance) @ (point - mean) for point in points
    ]
    expected = -0.5 * (np.array(distances) + np.log(np.linalg.det(covariance)))
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_quality_model_fits_when_one_class_is_all_duplicates(spark):
    good_texts = [random_text(n, 50 + n) for n in range(40)]
    model = QualityModel.fit(
        make_examples(
            spark,
            [*[(text, 1) for text in good_texts], *[("BUY ### NOW " * 20, 0)] * 20],
        )
    )
    assert model.good.mean == pytest.approx(
        document_statistics(pa.array([*good_texts, ""])).mean(axis=0)
    )
    actual = collect_sorted_tuples(
        model.score(
            documents(
                spark,
                [
                    *EDGE_CASE_ROWS,
                    (100, random_text(99, 70)),
                    (101, "WIN $$$ BIG " * 25),
                ],
            )
        )
    )
    scores_by_id = {doc_id: score for doc_id, score, _ in actual}
    assert len(actual) == len(EDGE_CASE_ROWS) + 2
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert scores_by_id[100] > 0.9 > 0.1 > scores_by_id[101]
    assert scores_by_id[1] == scores_by_id[2]


def test_toxicity_dictionaries_contain_class_specific_terms(spark):
    rows = [
        *[(make_toxic_text(n), 1) for n in range(60)],
        *[(f"{random_text(-n, 60)} kindregards", 0) for n in range(600, 800)],
    ]
    model = ToxicityModel.fit(make_examples(spark, rows))
    assert all(insult.encode() in model.dictionaries.toxic for insult in INSULTS)
    assert b"kindregards" in model.dictionaries.ordinary

    text_with_toxic_suffix = (
        f"{random_text(5, 600)} {' '.join(make_toxic_text(n) for n in range(20))}"
    )
    actual = collect_sorted_tuples(
        model.score(
            documents(
                spark,
                [
                    *EDGE_CASE_ROWS,
                    (100, make_toxic_text(999)),
                    (101, text_with_toxic_suffix),
                ],
            )
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 2
    assert [row[0] for row in actual if not 0 <= row[1] < 0.5] == [100, 101]


@pytest.mark.parametrize("rows", [[], [("only one class", 1)]])
def test_too_few_examples_give_constant_scores(spark, rows):
    train_df = make_df(spark, rows, "text string, label int")
    docs_df = documents(spark, [(1, "text"), (2, None)])
    assert [
        round(row.score, 3)
        for row in ToxicityModel.fit(train_df).score(docs_df).collect()
    ] == [0, 0]
    assert [
        round(row.score, 3)
        for row in QualityModel.fit(train_df).score(docs_df).collect()
    ] == [0.667 if rows else 0.5] * 2
    filters = LanguageFilters.fit(train_df.withColumnRenamed("label", "lang"))
    assert collect_sorted_tuples(filters.identify(docs_df), "doc_id", "lang_pred") == [
        (1, "1" if rows else "und"),
        (2, "und"),
    ]
    assert filters.identify(docs_df.where(lit(False))).count() == 0


def test_language_accuracy_on_held_out_documents(spark, sample):
    pdf = held_out(spark, jobs.document_languages, sample, "documents")
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98


def test_quality_recall_on_held_out_documents(spark, data_dir):
    pdf = held_out(spark, jobs.quality_scores, data_dir / "sf0.1", "labels")
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() > 0.95


def test_toxicity_recall_on_held_out_documents(spark, data_dir):
    pdf = held_out(spark, jobs.toxicity_scores, data_dir / "sf0.1", "labels")
    non_toxic_recall, toxic_recall = (
        (pdf.predicted == pdf.toxic).groupby(pdf.toxic).mean()
    )
    assert non_toxic_recall > 0.98
    assert toxic_recall > 0.85
