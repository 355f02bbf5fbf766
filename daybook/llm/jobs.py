"""Jobs that run each operator on a folder of Parquet tables with production parameters.

``documents``   doc_id, text, lang
``labels``      doc_id, quality, toxic: binary labels for a subset of the documents
``benchmark``   item_id, text: test items that must be excluded from training
``embeddings``  vec_id, embedding
``pages``       page_id, url

Classifier jobs hold out one fold of the documents, so accuracy can be measured from their output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, lit, struct

from daybook.llm.cross_entropy import cross_entropy_difference
from daybook.llm.decontamination import contamination_report
from daybook.llm.language import LanguageFilters
from daybook.llm.minhash import MinHash
from daybook.llm.near_duplicates import near_duplicate_components
from daybook.llm.neighbours import PostingIndex
from daybook.llm.packing import pack_documents
from daybook.llm.quality import QualityModel
from daybook.llm.sampling import join_document_attributes, labelled_texts
from daybook.llm.tasks import repartition_small_scan
from daybook.llm.token_files import read_token_files, write_token_files
from daybook.llm.tokenizer import TokenizerFile
from daybook.llm.toxicity import ToxicityModel
from daybook.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from daybook.runtime.workspace import new_folder

GOOD_FROM, TOXIC_FROM = 0.7, 0.5
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and token id checksum."""
    output_dir = new_folder(spark, "tokens")
    tokenizer = TokenizerFile(spark, "byte_bpe_50k.json")
    write_token_files(read_table(spark, folder, "documents"), tokenizer, 0, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector and report the measured search recall."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.where(col("vec_id") % 50 == 0)
    index = PostingIndex.build(embeddings)
    calibration = index.calibrate(queries, k=5)
    return index.search(queries, 5, calibration.ratio).withColumn(
        "measured_recall", lit(calibration.recall)
    )


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component of exact and near duplicates, using four-word shingles."""
    components = near_duplicate_components(
        read_table(spark, folder, "documents"), MinHash(shingle_words=4)
    )
    return components.drop("text_hash", "n_rows")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference, using documents labelled high quality as the target."""
    target_labels = (
        read_table(spark, folder, "labels")
        .where("quality = 1")
        .select("doc_id", "quality")
        .distinct()
    )
    documents = repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cross_entropy_difference(
        join_document_attributes(documents, target_labels, "doc_id", "left"),
        col("quality") == 1,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = LanguageFilters.fit(documents.where(~held_out)).identify(documents)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "coverage")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three quarters of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    examples = labelled_texts(
        documents, read_table(spark, folder, "labels").where(~held_out), "quality"
    )
    return (
        QualityModel.fit(examples)
        .score(documents)
        .select("doc_id", held_out, "score", _predicted(GOOD_FROM))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on four fifths of the labels."""
    documents = repartition_small_scan(read_table(spark, folder, "documents"))
    held_out = _in_fold(0, of=5)
    examples = labelled_texts(
        documents, read_table(spark, folder, "labels").where(~held_out), "toxic"
    )
    return (
        ToxicityModel.fit(examples)
        .score(documents)
        .select("doc_id", held_out, "score", _predicted(TOXIC_FROM))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, along with its best match."""
    return contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and token id checksum."""
    tokenizer = TokenizerFile(spark, PACKING_TOKENIZER)
    pieces = pack_documents(
        repartition_small_scan(read_table(spark, folder, "documents")),
        tokenizer,
        PACKING_END_ID,
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _predicted(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
