"""Skew-resistant ordered window functions over each key's history.

A regular window sends all rows of a key to one task. Here a hot key's history is split into
consecutive ranges, each smaller than one task's share. Every range gets a seed row that aggregates
all preceding ranges, and the window is evaluated within the range. Range boundaries are estimated,
but only affect partitioning: any boundaries give the same, exact result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    from_json,
    lag,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from daybook.functions.arrays import count_below
from daybook.operators.skew import SkewSample, sample_for_skew

RANGE = "_range"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over the preceding rows, or the following rows if ``forward`` is set.

    Attributes:
        value: The input expression for each row.
        fold: Aggregates the preceding values in a window; applied to both rows and range summaries.
        summarize: Reduces a range's values to one, given their sort key.
        finish: Converts a row's aggregated value to the final result.
    """

    value: Column
    fold: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column]
    forward: bool = False

    def sorted_by(self, order: Sequence[str]) -> list[Column]:
        """Return the sort expressions for this measure's direction."""
        return [
            desc_nulls_last(name) if self.forward else asc_nulls_first(name)
            for name in order
        ]


def adjacent_value(value: Column, forward: bool = False) -> WindowMeasure:
    """Build a lag measure, or a lead measure if ``forward`` is set. It is null if there is no adjacent row."""
    return WindowMeasure(
        struct(value.alias("value")),
        lambda values, window: lag(values).over(window),
        min_by if forward else max_by,
        lambda acc: acc["value"],
        forward,
    )


def row_count(forward: bool = False) -> WindowMeasure:
    """Build a measure that counts the preceding rows, or the following rows if ``forward`` is set."""
    return WindowMeasure(
        lit(1),
        lambda values, window: F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda values, _: F.sum(values),
        zeroifnull,
        forward,
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Build a measure for the maximum value over all preceding rows."""
    return WindowMeasure(
        value,
        lambda values, window: F.max(values).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda values, _: F.max(values),
        lambda acc: acc,
    )


class History:
    """The sort order of each key's rows, and the range boundaries for hot keys.

    The constructor samples the key and order columns of ``rows``, and counts the rows unless ``n_rows``
    is given. Pass the cheapest DataFrame with those columns: the raw feed rather than the decoded one.
    Null is treated as a regular key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._key_hash = xxhash64(*keys)
        self._point = struct(self._key_hash.alias("_hash"), *order)
        self._point_type = rows.select(self._point).schema[0].dataType
        self._cuts = self._find_cuts(
            sample_for_skew(rows.select(*keys, *order), n_rows)
        )

    @property
    def n_cuts(self) -> int:
        """The number of range boundaries, which does not grow with the data size."""
        return len(self._cuts)

    @property
    def placement(self) -> list[str]:
        """The partition columns: the keys, plus ``RANGE`` if there are hot keys."""
        return [*self.keys, RANGE] if self._cuts else self.keys

    def is_hot(self) -> Column:
        """Return whether a row has a hot key, whose history is split into ranges."""
        hashes = sorted({boundary["_hash"] for boundary in self._cuts})
        return self._key_hash.isin(hashes) if hashes else lit(False)

    def range_no(self) -> Column:
        """Return a row's range index, which increases at each boundary of a hot key and is 0 for other keys."""
        if not self._cuts:
            return lit(0)
        boundaries = sort_array(
            from_json(lit(json.dumps(self._cuts)), ArrayType(self._point_type))
        )
        return when(
            self.is_hot(), count_below(boundaries, self.n_cuts, self._point)
        ).otherwise(0)

    def annotate(
        self, rows: DataFrame, *, keep_placed: bool = False, **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per named measure. The order columns must be unique within a key.

        With ``keep_placed``, the result retains the ``RANGE`` column and is partitioned by :attr:`placement`, so
        a downstream window or aggregation that includes those columns needs no shuffle.
        """
        partition_cols = self.placement if keep_placed else [*self.keys, RANGE]
        is_seed = col("_seed").isNotNull()
        bucketed = rows.withColumn(RANGE, self.range_no())
        seeded = bucketed.unionByName(
            self._seeds(bucketed, measures), allowMissingColumns=True
        )

        def compute_measure(name: str, measure: WindowMeasure) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                is_seed.desc(), *measure.sorted_by(self.order)
            )
            return measure.finish(
                measure.fold(
                    when(is_seed, col("_seed")[name]).otherwise(measure.value), window
                )
            )

        # Repartition first so the window inputs, which duplicate other columns, are not shuffled.
        partitioned = seeded.repartition(*partition_cols)
        windowed = partitioned.withColumns(
            {name: compute_measure(name, measure) for name, measure in measures.items()}
        )
        annotated = windowed.where(~is_seed).drop("_seed")
        return annotated if keep_placed else annotated.drop(RANGE)

    def _seeds(
        self, bucketed: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Build one seed row per range of a hot key, aggregating the preceding ranges."""
        summaries = [
            m.summarize(m.value, struct(*self.order)).alias(name)
            for name, m in measures.items()
        ]
        ranges = (
            bucketed.where(self.is_hot()).groupBy(*self.keys, RANGE).agg(*summaries)
        )
        key_window = Window.partitionBy(*self.keys)
        seed_values = [
            m.fold(col(name), key_window.orderBy(*m.sorted_by([RANGE]))).alias(name)
            for name, m in measures.items()
        ]
        return ranges.select(*self.keys, RANGE, struct(*seed_values).alias("_seed"))

    def _find_cuts(self, sample: SkewSample | None) -> list[dict]:
        """Pick a range boundary every ``sample.step`` rows of each key's sorted sample."""
        if sample is None:
            return []
        by_key = sample.rows.groupBy(*self.keys).agg(
            sort_array(collect_list(self._point)).alias("points")
        )
        boundaries = by_key.select(
            explode(
                F.filter("points", lambda _, i: (i > 0) & (i % sample.step == 0))
            ).alias("cut")
        )
        return [
            json.loads(row[0]) for row in boundaries.select(to_json("cut")).collect()
        ]
