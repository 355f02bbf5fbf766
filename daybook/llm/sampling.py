"""Join labels to documents and draw size-limited training samples for classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    xxhash64,
)

from daybook.llm.tasks import valid_text

# Row limit for broadcasting a narrow table (an id and a few numeric columns): roughly 100 MB.
MAX_BROADCAST_IDS = 1_000_000
MAX_CLASSES = 1_024


def join_document_attributes(
    documents: DataFrame,
    attributes: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join narrow ``attributes`` (at most one row per document), broadcasting them if small to avoid shuffling text.

    Pass ``max_rows`` as an upper bound on their row count to skip the ``count()``.
    """
    n_rows = attributes.count() if max_rows is None else max_rows
    return documents.join(
        broadcast(attributes) if n_rows <= MAX_BROADCAST_IDS else attributes, on, how
    )


def labelled_texts(documents: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Return ``text`` and ``label`` for documents labelled 0 or 1 in ``column``. Conflicting labels resolve to 1."""
    doc_labels = (
        labels.where(col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
    )
    return join_document_attributes(
        documents.select("doc_id", "text"), doc_labels, "doc_id"
    ).select("text", "label")


def sample_per_label(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts by hash, up to ``max_bytes`` for each non-null ``label``.

    The sample is deterministic for a given set of texts and labels, and duplicates count only once.
    Empty texts and texts larger than ``max_bytes`` are excluded.
    """
    size = octet_length("text")
    text_hash = xxhash64("text")
    df = examples.select("label", valid_text().alias("text"))
    df = df.where(col("label").isNotNull() & size.between(1, max_bytes))
    distinct_sizes = df.select("label", text_hash, size.alias("size")).distinct()
    totals = distinct_sizes.groupBy("label").agg(F.sum("size")).take(MAX_CLASSES + 1)
    if len(totals) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    if not totals:
        return df

    # Pre-sample about twice max_bytes per label to bound the window partitions used for the exact cutoff below.
    fractions = create_map(
        *[
            lit(item)
            for label, total in totals
            for item in (label, 2.0 * max_bytes / total)
        ]
    )
    sampled_df = df.where(
        text_hash / 2.0**64 + 0.5 <= fractions[col("label")]
    ).distinct()
    cumulative_bytes = F.sum(size).over(Window.partitionBy("label").orderBy(text_hash))
    return (
        sampled_df.withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= max_bytes)
        .drop("so_far")
    )
