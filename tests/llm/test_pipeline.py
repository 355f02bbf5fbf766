from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from daybook.runtime.workspace import stored
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    reference_token_ids,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def tables(sample):
    return {
        name: pq.read_table(f"{sample}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }


def test_each_stage_drops_expected_rows_and_remainder_is_packed(
    spark, sample, tables, tmp_path
):
    labelled_pdf = (
        tables["documents"]
        .join(tables["labels"], "doc_id", join_type="inner")
        .to_pandas()
        .sort_values("doc_id")
    )
    english_pdf = labelled_pdf[
        (labelled_pdf.lang == "en")
        & (labelled_pdf.quality == 1)
        & (labelled_pdf.n_chars > 1_500)
    ]
    clean_texts, toxic_texts = (
        english_pdf[english_pdf.toxic == flag].text.tolist() for flag in (0, 1)
    )
    # Synthetic test documents derived from the sample texts.
    valid_docs = {1: clean_texts[0], 2: clean_texts[1], None: clean_texts[2]}
    dropped_by_stage = {
        "toxicity": {10: toxic_texts[0]},
        "language": {
            20: None,
            21: "",
            22: "12 34 !?",
            23: "Совсем другой язык, которого здесь нет",
        },
        "near_duplicates": {
            30: clean_texts[0].upper(),
            31: replace_random_words(clean_texts[1], 0, 2),
            2: clean_texts[1],
        },
        "decontamination": {
            40: f"{clean_texts[3]} {replace_random_words(tables['benchmark']['text'][0].as_py(), 0, 3)}"
        },
    }
    rows = [
        *valid_docs.items(),
        *[row for cases in dropped_by_stage.values() for row in cases.items()],
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    columns = docs_df.columns
    remaining_ids = Counter(doc_id for doc_id, _ in rows)

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = stored(stage(spark, docs_df, sample), str(tmp_path / name))
        remaining_ids -= Counter(dropped_by_stage[name].keys())
        assert (
            name,
            docs_df.columns,
            Counter(row.doc_id for row in docs_df.collect()),
        ) == (name, columns, remaining_ids)

    token_counts = dict(
        pack(spark, docs_df, sample).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == dict(
        zip(
            valid_docs,
            map(len, reference_token_ids("word_bpe_49k.json", valid_docs.values(), 1)),
        )
    )


def test_empty_tables_pass_through_every_stage(spark, tables, tmp_path):
    for name, table in tables.items():
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
