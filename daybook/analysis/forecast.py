"""Forecast each feed's hourly change volume from its weekly seasonality."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    sequence,
    sqrt,
    timestamp_add,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from daybook.functions.convert import hour_start
from daybook.sources.literals import literal_rows

# Days below this fraction of the median working-day or weekend volume are treated as holidays or outages.
QUIET_DAY_SHARE = 0.5
# Hourly volume is capped at this many standard deviations above its median; the excess is treated as a bulk run.
BURST_DEVIATIONS = 3
# Weight of the prior, in days, used to shrink each weekday's level toward the average.
LEVEL_PRIOR_DAYS = 2


def compute_hourly_volume(
    changes: DataFrame, feeds: Sequence[str], start_date: date, n_days: int
) -> DataFrame:
    """Count distinct changes per feed and commit hour, filling empty hours with zero. Requires audit columns."""
    start = lit(start_date).cast("timestamp_ntz")
    hours = literal_rows(
        changes.sparkSession, [[feed] for feed in feeds], "feed string"
    )
    hours = hours.withColumn("hour_no", explode(sequence(lit(0), lit(24 * n_days - 1))))
    hours = hours.select(
        "feed", timestamp_add("HOUR", "hour_no", start).alias("hour_start")
    )
    deduplicated = changes.select(
        "feed", "pos", hour_start(col("commit_ts")).alias("hour_start")
    ).distinct()
    counts = deduplicated.groupBy("feed", "hour_start").agg(
        count("*").alias("actual_changes")
    )
    return hours.join(counts, ["feed", "hour_start"], "left").fillna(0)


def forecast_volume(volume: DataFrame, start_date: date) -> DataFrame:
    """Add ``predicted_changes`` to the hours from ``start_date`` onward, training only on earlier hours.

    Working days share one hourly profile and weekend days another. Pooling averages out the noise
    that a seasonal naive forecast would repeat. Holidays are excluded and bulk runs are capped. Each
    weekday then scales its profile by its own level. Windows run over hourly aggregates, not raw changes.
    """
    hour = col("hour_start")
    is_training = hour.cast("date") < lit(start_date)
    hourly = volume.withColumns(
        {
            "seen": when(is_training, col("actual_changes")),
            "day": hour.cast("date"),
            "weekday": weekday(hour.cast("date")),
            "is_weekend": weekday(hour.cast("date")) >= 5,
            "hour": F.hour(hour),
        }
    )
    hourly = hourly.withColumn("day_total", _over_feed_window(F.sum("seen"), "day"))
    is_regular = col("day_total") >= QUIET_DAY_SHARE * _over_feed_window(
        median("day_total"), "is_weekend"
    )
    hourly = hourly.withColumn("regular", when(is_regular, col("seen")))
    hourly = hourly.withColumn(
        "usual", _over_feed_window(median("regular"), "is_weekend", "hour")
    )
    upper_bound = col("usual") + BURST_DEVIATIONS * sqrt(col("usual") + 1)
    hourly = hourly.withColumn(
        "calm",
        when(col("regular") > upper_bound, upper_bound).otherwise(col("regular")),
    )
    hourly = hourly.withColumn(
        "profile", _deterministic_mean("calm", "is_weekend", "hour")
    )

    observed_days = _over_feed_window(count("calm"), "weekday") / 24
    raw_level = try_divide(
        _deterministic_mean("calm", "weekday"),
        _deterministic_mean("profile", "weekday"),
    )
    level = (observed_days * coalesce(raw_level, lit(1)) + LEVEL_PRIOR_DAYS) / (
        observed_days + LEVEL_PRIOR_DAYS
    )
    predicted = hourly.withColumn("predicted_changes", zeroifnull("profile") * level)
    return predicted.where(~is_training).select(*volume.columns, "predicted_changes")


def _deterministic_mean(column: str, *partition_cols: str) -> Column:
    """Compute a window mean, summing in a fixed order so that forecasts are exactly reproducible."""
    window = Window.partitionBy("feed", *partition_cols).orderBy("hour_start")
    return avg(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _over_feed_window(aggregate: Column, *partition_cols: str) -> Column:
    return aggregate.over(Window.partitionBy("feed", *partition_cols))
