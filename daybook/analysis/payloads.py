"""Payload data quality reports: corrupt payloads, conversion failures and fields missing from the dictionary.

Reports on rare issues filter before deduplicating, so only the matching rows are shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    octet_length,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from daybook.fields import Field, Level
from daybook.functions.cells import cell
from daybook.functions.convert import convert, parse_date
from daybook.functions.text import null_text
from daybook.operators.envelope import deduplicate_changes, is_delete, with_audit
from daybook.operators.records import PayloadRecord
from daybook.plans.job import Job
from daybook.sources.changes import union_feeds
from daybook.sources.literals import literal_rows
from daybook.sources.schemas import ENVELOPE, PAYLOAD, PayloadKind

_CORRUPTION_REASONS = {PayloadKind.TEXT: "MALFORMED", PayloadKind.BINARY: "BAD_TEXT"}
_TYPED_AUDIT_COLUMNS = {
    "scn": "commit_scn",
    "op_ts": "commit_ts",
    "current_ts": "replicat_ts",
}


class RecordFeed(NamedTuple):
    """A feed's raw changes and their payload format."""

    changes: DataFrame
    record: PayloadRecord


def find_invalid_changes(feeds: Mapping[str, RecordFeed]) -> DataFrame:
    """Return the distinct raw changes to refetch, with their ``feed`` and ``reason``. Payloads are cast to binary.

    A delete may have no payload, but a corrupt payload is invalid for any change.
    """

    def find_invalid(changes: DataFrame, record: PayloadRecord) -> DataFrame:
        is_missing = (zeroifnull(octet_length(PAYLOAD)) == 0) & ~is_delete()
        reason = when(is_missing, "NO_PAYLOAD").when(
            record.is_damaged(), _CORRUPTION_REASONS[record.payload_kind]
        )
        decoded = record.decode(with_audit(changes))
        return decoded.select(
            *ENVELOPE, col(PAYLOAD).cast("binary"), reason.alias("reason")
        ).dropna(subset="reason")

    return deduplicate_changes(
        union_feeds({name: find_invalid(*feed) for name, feed in feeds.items()}),
        within=["feed"],
    )


def find_conversion_failures(
    changes: DataFrame, record: PayloadRecord, fields: Sequence[Field]
) -> DataFrame:
    """Return the non-empty raw values in the envelope or in typed record-level fields that convert to null."""
    raw_fields = [
        replace(
            field,
            dtype="string",
            transform=None,
            wrap=None,
            alias=f"{field.column}_text",
        )
        for field in fields
    ]
    job = Job(
        record,
        [*fields, *raw_fields],
        carry=["pos", "recid", *_TYPED_AUDIT_COLUMNS, *_TYPED_AUDIT_COLUMNS.values()],
    )
    conversions = [
        (raw_col, raw_col, typed_col)
        for raw_col, typed_col in _TYPED_AUDIT_COLUMNS.items()
    ]
    conversions += [
        (field.column, raw_field.column, field.column)
        for field, raw_field in zip(fields, raw_fields)
    ]
    failures = [
        when(
            (col(raw_col) != "") & col(typed_col).isNull(),
            struct(
                lit(name.upper()).alias("field_name"), col(raw_col).alias("raw_text")
            ),
        )
        for name, raw_col, typed_col in conversions
    ]
    return (
        job.values(with_audit(changes))
        .select("pos", "recid", inline(array_compact(array(*failures))))
        .distinct()
    )


def profile_fields(feeds: Mapping[str, RecordFeed]) -> DataFrame:
    """Profile the non-empty cells of each feed's dictionary fields and suggest a level for each field."""

    def extract_non_empty_cells(changes: DataFrame, record: PayloadRecord) -> DataFrame:
        decoded = record.decode(deduplicate_changes(changes.select("pos", PAYLOAD)))
        non_empty = decoded.select(
            F.filter(record.cells(), lambda c: c.text != "").alias("cells")
        )
        # Add one null-text marker per change and field so that a plain count can replace a distinct count.
        null_index = lit(None).cast("int")
        markers = transform(
            array_distinct("cells.place"),
            lambda place: cell(null_index, null_index, place, null_text()),
        )
        return non_empty.select(inline(concat("cells", markers)))

    text = col("text")
    counts = {
        "n_changes": count_if(text.isNull()),
        "n_cells": count(text),
        "n_numeric": count(convert(text, DecimalType(18, 2))),
        "n_dates": count(parse_date(text)),
    }
    maxima = {
        "max_m": F.max("m"),
        "max_s": F.max("s"),
        "max_length": F.max(length(text)),
    }
    cells = union_feeds(
        {name: extract_non_empty_cells(*feed) for name, feed in feeds.items()}
    )
    stats = cells.groupBy("feed", "place").agg(
        *[value.alias(name) for name, value in (counts | maxima).items()]
    )

    field_rows = [
        (name, field, place)
        for name, feed in feeds.items()
        for field, place in feed.record.places.items()
    ]
    fields = literal_rows(
        cells.sparkSession, field_rows, "feed string, field_name string, place string"
    )
    level = (
        when(col("max_s") > 1, Level.VS.name)
        .when(col("max_m") > 1, Level.VM.name)
        .when(col("n_cells") > 0, Level.SV.name)
    )
    profile = fields.join(stats, ["feed", "place"], "left").fillna(0, list(counts))
    return profile.drop("place").withColumn("suggested_level", level)


def detect_dictionary_drift(feeds: Mapping[str, RecordFeed]) -> DataFrame:
    """Return each feed's tags or segments that are missing from the dictionary, with their first and last SCN."""

    def find_unknown_fields(changes: DataFrame, record: PayloadRecord) -> DataFrame:
        decoded = record.decode(with_audit(changes))
        return decoded.select(
            "pos", "commit_scn", explode(record.unknown_places()).alias("place")
        )

    unknown_fields = union_feeds(
        {name: find_unknown_fields(*feed) for name, feed in feeds.items()}
    ).distinct()
    return unknown_fields.groupBy("feed", "place").agg(
        count("*").alias("n_changes"),
        F.min("commit_scn").alias("first_scn"),
        F.max("commit_scn").alias("last_scn"),
    )


def count_separator_collisions(
    feeds: Mapping[str, RecordFeed], candidates: Sequence[str]
) -> DataFrame:
    """Count the values containing each candidate list separator, per feed. A separator is safe only if none do."""
    # Only decode payloads that contain a candidate, or an XML reference that might decode to one.
    may_contain_separator = (
        col(PAYLOAD).cast("string").rlike("|".join(map(re.escape, ["&", *candidates])))
    )

    def find_collisions(changes: DataFrame, record: PayloadRecord) -> DataFrame:
        cells = record.decode(changes.where(may_contain_separator)).select(
            "pos", inline(record.cells())
        )
        matches = cells.withColumn(
            "list_separator", explode(_find_separators(col("text"), candidates))
        )
        return matches.select(
            "pos",
            "m",
            "s",
            "list_separator",
            explode(record.names_at(col("place"))).alias("field"),
        )

    collisions = union_feeds(
        {name: find_collisions(*feed) for name, feed in feeds.items()}
    ).distinct()
    counts = {
        "n_cells": count("*"),
        "n_changes": count_distinct("pos"),
        "n_fields": array_size(collect_set("field")).cast("long"),
    }
    stats = collisions.groupBy("feed", "list_separator").agg(
        *[value.alias(name) for name, value in counts.items()]
    )
    pair_rows = [(name, candidate) for name in feeds for candidate in candidates]
    pairs = literal_rows(
        collisions.sparkSession, pair_rows, "feed string, list_separator string"
    )
    report = pairs.join(stats, ["feed", "list_separator"], "left").fillna(
        0, list(counts)
    )
    return report.withColumn("is_safe", col("n_cells") == 0)


def _find_separators(text: Column, candidates: Sequence[str]) -> Column:
    return F.filter(lit(list(candidates)), lambda candidate: text.contains(candidate))
