"""Join a large, skewed feed to a much smaller lookup table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from daybook.runtime.session import shuffle_partitions

# Maximum number of lookup rows to broadcast: about 100 MB of control rows.
MAX_BROADCAST_ROWS = 500_000
# A salted join replicates the lookup table once per salt value.
_MAX_SALTS = 1_024

KEY, START, END = "_key", "_start", "_end"


@dataclass(frozen=True)
class Lookup:
    """A lookup table of at most ``max_rows`` rows, with its join key in the ``KEY`` column."""

    rows: DataFrame
    max_rows: int
    broadcast_limit: int = MAX_BROADCAST_ROWS

    def join(
        self, facts: DataFrame, condition: Column, spread_by: Column, how: str = "inner"
    ) -> DataFrame:
        """Use a broadcast join if the table is small enough, otherwise a sort-merge join salted by ``spread_by``.

        One company can account for a third of a feed, so the join never shuffles on the unsalted key.
        """
        if self.max_rows <= self.broadcast_limit:
            return facts.join(broadcast(self.rows), condition, how).drop(KEY)
        n_salts = min(shuffle_partitions(facts.sparkSession), _MAX_SALTS)
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        salt_matches = pmod(xxhash64(spread_by), lit(n_salts)) == col("_salt")
        return facts.join(replicated.hint("merge"), condition & salt_matches, how).drop(
            KEY, "_salt"
        )


class PeriodLookup:
    """A range join lookup of non-overlapping periods [``START``, ``END``) per key. A null end is unbounded.

    Joining on the key alone would compare each fact with its key's full history. Instead, the overall
    range is split into as many equal-width bins as the average number of periods per key. Each period
    is replicated to the bins it overlaps, and a fact is matched only within its own bin. This at most
    doubles the table size. ``scale`` maps a bound to a number and must preserve order.
    """

    def __init__(
        self,
        periods: DataFrame,
        scale: Callable[[Column], Column],
        broadcast_limit: int = MAX_BROADCAST_ROWS,
    ) -> None:
        self._scale = scale
        start = scale(col(START)).cast("double")
        n_periods, n_keys, low, high = periods.agg(
            count("*"), count_distinct(KEY), F.min(start), F.max(start)
        ).first()
        self._slots = max(1, n_periods // max(1, n_keys))
        self._low = low or 0.0
        self._width = ((high or 0.0) - self._low + 1) / self._slots

        last_bin = when(col(END).isNull(), self._slots - 1).otherwise(
            self._slot(col(END))
        )
        binned = periods.where(col(END).isNull() | (col(START) < col(END))).withColumn(
            "_slot", explode(sequence(self._slot(col(START)), last_bin))
        )
        self._lookup = Lookup(binned, 2 * n_periods, broadcast_limit)

    def join(
        self,
        facts: DataFrame,
        key: Column,
        point: Column,
        spread_by: Column,
        how: str = "inner",
    ) -> DataFrame:
        """Join each fact to the period for its ``key`` that contains ``point``. A null point never matches."""
        in_period = (col(START) <= point) & (col(END).isNull() | (point < col(END)))
        condition = (key == col(KEY)) & (self._slot(point) == col("_slot")) & in_period
        return self._lookup.join(facts, condition, spread_by, how).drop(
            "_slot", START, END
        )

    def _slot(self, bound: Column) -> Column:
        offset = (self._scale(bound).cast("double") - self._low) / self._width
        return least(greatest(offset, lit(0.0)), lit(self._slots - 1.0)).cast("int")
