"""Pipeline that turns raw documents into packed training sequences: four filter stages, then packing.

Each stage takes the session, the output of the previous stage, and the directory of the input tables
(described in ``daybook.llm.jobs``). Filter stages preserve the input schema. Null text is treated as
empty, so the language stage removes it. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, TOXIC_FROM, read_table
from daybook.llm.language import LanguageFilters
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.packing import pack_documents
from daybook.llm.sampling import labelled_texts
from daybook.llm.tokenizer import TokenizerFile
from daybook.llm.toxicity import ToxicityModel
from daybook.runtime.workspace import new_folder, stored

# Minimum fraction of a document that must be in a single known language.
MIN_LANGUAGE_COVERAGE = 0.6


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents."""
    training_df = labelled_texts(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return docs.where(ToxicityModel.fit(training_df).judge(spark)["score"] < TOXIC_FROM)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the corpus languages, regardless of their ``lang`` column."""
    filters = LanguageFilters.fit(read_table(spark, sf_dir, "documents"))
    return docs.where(filters.judge(spark)["coverage"] >= MIN_LANGUAGE_COVERAGE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the segments with their ids."""
    return pack_documents(docs, TokenizerFile(spark, PACKING_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
