"""Select the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from daybook.operators.envelope import CHANGE_ORDER, is_delete


def newest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = CHANGE_ORDER,
    **aggs: Column,
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), plus any named aggregates.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    non_key_struct = struct(*[f"`{name}`" for name in rows.columns if name not in keys])
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    latest = rows.groupBy(*keys).agg(
        max_by(non_key_struct, struct(*order)).alias("_newest"), *agg_exprs
    )
    columns = [
        f"`{name}`" if name in keys else f"_newest.`{name}`" for name in rows.columns
    ]
    return latest.select(*columns, *aggs)


def latest_live_records(changes: DataFrame, **aggs: Column) -> DataFrame:
    """Return the latest change per record, excluding deleted records. Requires the audit columns.

    Decoding is left to the caller, so it runs once per record instead of once per change.
    """
    return newest(changes.where(col("recid").isNotNull()), ["recid"], **aggs).where(
        ~is_delete()
    )
