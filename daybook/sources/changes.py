"""Read and write file-based change feeds: Parquet tables and JSON Lines landing files."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, when
from pyspark.sql.types import StructType

from daybook.functions.arrays import evaluate_once
from daybook.functions.json import read_object
from daybook.runtime.session import cores
from daybook.runtime.workspace import stored
from daybook.sources.schemas import PayloadKind, change_schema

# By default, Spark ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


class LandedChanges(NamedTuple):
    """Parsed changes and malformed lines read from a landing directory."""

    changes: DataFrame
    unparsed: DataFrame


def read_changes(spark: SparkSession, path: str, kind: PayloadKind) -> DataFrame:
    """Read a change feed from Parquet."""
    return spark.read.schema(change_schema(kind)).parquet(path)


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a file scan or micro-batch has fewer partitions than there are cores.

    Returns False if the plan already contains a shuffle, since counting its partitions would execute it.
    """
    is_shuffled = (
        df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
    )
    return not is_shuffled and df.rdd.getNumPartitions() < cores(df.sparkSession)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a file scan or micro-batch if it has too few splits to use all cores.

    Decoding costs far more per byte than reading, so a small file is worth one shuffle. A large
    feed already has enough splits and is returned unchanged.
    """
    return df.repartition(cores(df.sparkSession)) if has_few_splits(df) else df


def stream_changes(
    spark: SparkSession,
    path: str,
    kind: PayloadKind,
    max_bytes: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream Parquet change files recursively from a directory, with a soft limit of ``max_bytes`` per batch.

    The query tracks file names for ``max_file_age`` and ignores files older than that, relative to the latest
    file. If the directory has a retention period, pass it as ``max_file_age`` to keep memory use bounded.
    """
    return stream_files(spark, path, change_schema(kind), max_bytes, max_file_age)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream Parquet files with the given schema. See :func:`stream_changes` for the options."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(path)


def land_changes(changes: DataFrame, path: str) -> None:
    """Write changes as JSON Lines, the CDC tool's exchange format. Binary values are base64-encoded."""
    changes.write.json(path)


def read_landed(
    spark: SparkSession, path: str, kind: PayloadKind, keep_in: str | None = None
) -> LandedChanges:
    """Read JSON Lines landing files. Lines that are not one complete object are returned raw, with their file path.

    If ``keep_in`` (a new directory) is given, both results are materialized there so each line is parsed only once.
    """
    schema = change_schema(kind)
    is_parsed = col("change").isNotNull()
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
    parsed = lines.where(trim("line") != "").withColumn(
        "change", evaluate_once(read_object(col("line"), schema))
    )
    malformed_line = when(~is_parsed, col("line")).alias("line")
    rows = parsed.select(
        "change.*", "file", malformed_line, is_parsed.alias("is_parsed")
    )
    rows = stored(rows, keep_in, partition_by=["is_parsed"]) if keep_in else rows
    return LandedChanges(
        rows.where("is_parsed").select(*schema.names),
        rows.where("NOT is_parsed").select("file", "line"),
    )


def union_feeds(feeds: Mapping[str, DataFrame], label: str = "feed") -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label`` column with each row's source feed."""
    labeled_dfs = [df.select(lit(name).alias(label), "*") for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, labeled_dfs)
