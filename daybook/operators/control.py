"""Assign banking dates to changes using the close-of-business (COB) control table."""

from collections.abc import Sequence
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    struct,
    try_subtract,
    unix_date,
    when,
)

from daybook.functions.convert import parse_date
from daybook.operators.joins import (
    END,
    KEY,
    MAX_BROADCAST_ROWS,
    START,
    Lookup,
    PeriodLookup,
)
from daybook.operators.newest import newest

VERSION_ORDER = ("valid_from", "update_id")


class Dating(Enum):
    """Which version of a company's control row determines the banking date of its changes."""

    CURRENT = "current"
    """Use the latest version. Suitable for a live stream."""
    AT_DELIVERY = "at-delivery"
    """Use the version as of delivery time. Reproduces the live stream's results in a replay."""


class Control:
    """A versioned control table, whose ``key`` column joins to a change's ``lookup_key``."""

    def __init__(
        self,
        versions: DataFrame,
        key: str = "recid",
        dating: Dating = Dating.CURRENT,
        broadcast_limit: int = MAX_BROADCAST_ROWS,
    ) -> None:
        self.versions = versions
        self.key = key
        self.dating = dating
        self.broadcast_limit = broadcast_limit

    def current(self) -> DataFrame:
        """Return the latest version per key, with the version count as ``n_versions``."""
        return newest(self._compact, [self.key], VERSION_ORDER, n_versions=count("*"))

    def periods(self) -> DataFrame:
        """Return all versions with ``valid_until``: the next version's ``valid_from``, or null for the latest."""
        key_window = Window.partitionBy(self.key).orderBy(*VERSION_ORDER)
        return self._compact.withColumn(
            "valid_until", lead("valid_from").over(key_window)
        )

    def prepare(self) -> None:
        """Eagerly initialize the lookup for :meth:`date`, so concurrent threads do not each compute it."""
        _ = self._current if self.dating is Dating.CURRENT else self._in_force

    def date(self, changes: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Add the ``control`` struct and ``banking_date`` to changes that have audit columns.

        A change gets the new banking date if COB is complete and the change committed after it.
        Otherwise, including when either condition is null, it gets the last working day. Changes
        without a control row are dropped, or get nulls if ``keep_unmatched`` is set.
        """
        how = "left" if keep_unmatched else "inner"
        if self.dating is Dating.CURRENT:
            joined = self.join_current(changes, col("lookup_key"), how)
        else:
            joined = self.join_in_force(changes, col("replicat_ts"), how)
        row = col("control")
        is_after_cob = row.is_cob_completed & (col("commit_scn") > row.commit_scn)
        return joined.withColumn(
            "banking_date",
            when(is_after_cob, row.today_date).otherwise(row.last_working_date),
        )

    def join_current(
        self, changes: DataFrame, key: Column, how: str = "inner"
    ) -> DataFrame:
        """Join the current version for ``key`` as the ``control`` struct."""
        return self._current.join(
            changes, key == col(KEY), _salt_key(changes.columns), how
        )

    def join_in_force(
        self, changes: DataFrame, as_of: Column, how: str = "inner"
    ) -> DataFrame:
        """Join the version effective at ``as_of`` as the ``control`` struct (a point-in-time join)."""
        return self._in_force.join(
            changes, col("lookup_key"), as_of, _salt_key(changes.columns), how
        )

    def join_last_close(self, changes: DataFrame) -> DataFrame:
        """Join the latest completed COB that committed before each change as the ``control`` struct."""
        previous_scn = try_subtract("commit_scn", lit(1))
        return self._closes.join(
            changes, col("lookup_key"), previous_scn, _salt_key(changes.columns)
        )

    @cached_property
    def _size(self) -> int:
        """The number of versions, capped at ``broadcast_limit + 1``."""
        return self.versions.coalesce(1).limit(self.broadcast_limit + 1).count()

    @cached_property
    def _compact(self) -> DataFrame:
        """The versions, coalesced to one partition to avoid shuffles if small enough to broadcast."""
        return (
            self.versions.coalesce(1)
            if self._size <= self.broadcast_limit
            else self.versions
        )

    @cached_property
    def _current(self) -> Lookup:
        rows = self.current().select(col(self.key).alias(KEY), self._row())
        return Lookup(rows, self._size, self.broadcast_limit)

    @cached_property
    def _in_force(self) -> PeriodLookup:
        bounds = col("valid_from").alias(START), col("valid_until").alias(END)
        periods = self.periods().select(col(self.key).alias(KEY), *bounds, self._row())
        return PeriodLookup(
            periods, lambda ts: unix_date(ts.cast("date")), self.broadcast_limit
        )

    @cached_property
    def _closes(self) -> PeriodLookup:
        completed = self._compact.where(
            col("is_cob_completed") & col("commit_scn").isNotNull()
        )
        commit_window = Window.partitionBy(self.key).orderBy(
            "commit_scn", *VERSION_ORDER
        )
        bounds = col("commit_scn").alias(START), lead("commit_scn").over(
            commit_window
        ).alias(END)
        periods = completed.select(col(self.key).alias(KEY), *bounds, self._row())
        return PeriodLookup(periods, lambda scn: scn, self.broadcast_limit)

    def _row(self) -> Column:
        """Build the ``control`` struct. Dates are parsed here, once per version instead of once per change."""
        return struct(
            *self.versions.columns,
            parse_date(col("today")).alias("today_date"),
            parse_date(col("last_working_day")).alias("last_working_date"),
        ).alias("control")


def _salt_key(columns: Sequence[str]) -> Column:
    """Build a salt key from the available columns that distinguish a company's changes."""
    return struct(
        *[name for name in ("lookup_key", "recid", "pos", "op_ts") if name in columns]
    )
