"""Compute an anomaly score for each change relative to its feed, to detect faulty bulk updates.

Each change has three features: the fields it edits, the magnitude of its amount change, and the
fields whose inferred type it changes. The model is a frequency table of feature values. The score is
the rarity (surprisal) of the features, in bits, plus a burst score for similar changes in the same window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log10,
    log2,
    signum,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from daybook.analysis.versions import with_edits
from daybook.functions.arrays import let
from daybook.functions.convert import convert, epoch_micros
from daybook.operators.envelope import is_delete
from daybook.operators.joins import KEY, Lookup
from daybook.operators.records import PayloadRecord
from daybook.runtime.workspace import new_folder, stored

FEATURE_COLUMNS = ("edited_fields", "amount_move", "retyped_fields")
BURST_MINUTES = 10
# Minimum number of similar changes in one window to count as a bulk update, regardless of their rarity.
MIN_BURST_CHANGES = 5

_FIRST_CHANGE_LABEL = "(first)"


def extract_change_features(
    changes: DataFrame,
    record: PayloadRecord,
    amount_field: str,
    ignored_fields: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct change, with its ``FEATURE_COLUMNS``.

    Args:
        changes: The changes of one feed, with audit columns.
        record: The payload format.
        amount_field: The numeric field to monitor, such as a balance.
        ignored_fields: Fields to ignore because every change edits them, such as a timestamp.
    """
    passthrough_cols = ["pos", "recid", "commit_scn", "commit_ts"]
    ignored_places = [
        record.places[name] for name in ignored_fields if name in record.places
    ]
    diffs = with_edits(changes, record, carry=["commit_ts"])
    diffs = diffs.withColumn(
        "edits", F.filter("edits", lambda edit: ~edit.place.isin(ignored_places))
    )
    type_changes = F.filter(
        "edits",
        lambda edit: _infer_value_type(edit.old_text)
        != _infer_value_type(edit.new_text),
    )
    amount_edit = get(
        F.filter("edits", lambda edit: edit.place == record.places.get(amount_field)), 0
    )
    diff_features = diffs.select(
        *passthrough_cols,
        coalesce(
            _edited_field_names(col("edits"), record), lit(_FIRST_CHANGE_LABEL)
        ).alias("edited_fields"),
        let(amount_edit, _amount_change_bucket).alias("amount_move"),
        _edited_field_names(type_changes, record).alias("retyped_fields"),
    )

    special_label = when(is_delete(), "(delete)").when(col("recid").isNull(), "(no id)")
    special_label = special_label.when(~record.is_decodable(), "(unreadable)").alias(
        "edited_fields"
    )
    special_cases = (
        record.decode(changes)
        .select(*passthrough_cols, special_label)
        .dropna(subset="edited_fields")
        .distinct()
    )
    return diff_features.unionByName(special_cases, allowMissingColumns=True).fillna(
        "", list(FEATURE_COLUMNS)
    )


def fit_frequency_model(features: DataFrame) -> DataFrame:
    """Count the changes for each value of each feature."""
    values = features.unpivot([], list(FEATURE_COLUMNS), "trait", "value")
    return values.groupBy("trait", "value").agg(count("*").alias("n_changes"))


def score_changes(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``rarity``, ``burst`` and their sum ``score``. Both inputs are read repeatedly, so materialize them first."""
    n_values, total_count = model.agg(count("*"), F.sum("n_changes")).first()
    n_samples = (total_count or 0) / len(FEATURE_COLUMNS)
    scored = features.withColumn("rarity", lit(0.0))
    for feature in FEATURE_COLUMNS:
        frequencies = Lookup(
            model.where(col("trait") == feature).select(
                col("value").alias(KEY), "n_changes"
            ),
            n_values,
        )
        scored = frequencies.join(scored, col(feature) == col(KEY), col("pos"), "left")
        surprisal = log2((n_samples + 1) / (zeroifnull("n_changes") + 1))
        scored = scored.withColumns(
            {"rarity": col("rarity") + surprisal, f"_{feature}": surprisal}
        ).drop("n_changes")

    # The frequency of the rarest feature value is an upper bound on the frequency of the combination.
    expected_share = F.pow(
        2.0, -greatest(*[f"_{feature}" for feature in FEATURE_COLUMNS])
    )
    window_id = floor(epoch_micros(col("commit_ts")) / (BURST_MINUTES * 60e6))
    scored = scored.withColumns({"_share": expected_share, "_window": window_id})
    bursts = stored(_detect_bursts(scored), new_folder(features.sparkSession, "bursts"))
    scored = Lookup(bursts, bursts.count()).join(
        scored, _burst_key() == col(KEY), col("pos"), "left"
    )
    burst = zeroifnull("burst")
    return scored.select(
        *features.columns,
        "rarity",
        burst.alias("burst"),
        (col("rarity") + burst).alias("score"),
    )


def _detect_bursts(scored: DataFrame) -> DataFrame:
    """Find windows with more similar changes than expected, scored as ``log2(observed / expected) * log2(observed)``.

    A significance test is unsuitable: in a large feed it flags even slight drift in a common pattern.
    Each record's first change is excluded, because these cluster at the start of every feed.
    """
    windowed = scored.dropna(subset="_window")
    pattern_counts = (
        windowed.where(col("edited_fields") != _FIRST_CHANGE_LABEL)
        .groupBy("_window", "_share", *FEATURE_COLUMNS)
        .count()
    )
    window_totals = windowed.groupBy("_window").agg(count("*").alias("total"))
    observed = col("count")
    expected = col("_share") * col("total")
    bursts = pattern_counts.join(window_totals, "_window").where(
        (observed >= MIN_BURST_CHANGES) & (observed > expected)
    )
    return bursts.select(
        _burst_key().alias(KEY),
        (log2(observed / expected) * log2(observed)).alias("burst"),
    )


def _burst_key() -> Column:
    return struct("_window", *FEATURE_COLUMNS)


def _edited_field_names(edits: Column, record: PayloadRecord) -> Column:
    names = flatten(
        transform(array_distinct(edits.place), lambda place: record.names_at(place))
    )
    return array_join(sort_array(names), ",")


def _infer_value_type(text: Column) -> Column:
    return (
        when(text.isNull(), "none")
        .when(convert(text, DoubleType()).isNull(), "text")
        .otherwise("number")
    )


def _amount_change_bucket(edit: Column) -> Column:
    """Bucket an amount edit by its order-of-magnitude change, with ``-`` for a sign flip: ``x1e2``, ``-x1e0``."""
    old, new = (convert(edit[side], DoubleType()) for side in ("old_text", "new_text"))
    exponent = F.round(log10(F.abs(new) + 1) - log10(F.abs(old) + 1)).cast("int")
    return concat(
        when(signum(old) * signum(new) < 0, "-x1e").otherwise("x1e"),
        exponent.cast("string"),
    )
