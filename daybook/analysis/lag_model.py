"""Model each feed's expected replication lag from payload size and the evening close of business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    hour,
    log,
    log1p,
    octet_length,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from daybook.functions.arrays import evaluate_once
from daybook.operators.envelope import lag_micros
from daybook.operators.joins import KEY, Lookup
from daybook.sources.schemas import PAYLOAD

# Longer lags are treated as outages, and non-positive lags as clock errors.
MAX_NORMAL_LAG_SECONDS = 300
EVENING_HOUR = 19


def fit_lag_model(changes: DataFrame) -> DataFrame:
    """Fit ``ln(lag) = intercept + size_coef * size + evening_coef * evening`` per feed by least squares.

    ``size`` is ln(1 + payload bytes). A single aggregation computes the covariances, from which the two
    normal equations are solved. The coefficients and RMSE are null if there is no unique solution.
    """
    lag = col("lag")
    inliers = changes.withColumn("lag", evaluate_once(lag_micros() / 1e6)).where(
        (lag > 0) & (lag <= MAX_NORMAL_LAG_SECONDS)
    )
    samples = inliers.select(
        "feed",
        "pos",
        log(lag).alias("y"),
        _size().alias("x"),
        _evening_indicator().alias("e"),
    ).distinct()

    def size_range(evening: int) -> Column:
        size = when(col("e") == evening, col("x"))
        return F.max(size) - F.min(size)

    moments = samples.groupBy("feed").agg(
        count("*").alias("n_changes"),
        *[avg(name).alias(name) for name in "xey"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("xx", "xe", "ee", "xy", "ey", "yy")
        ],
        # The solution is unique iff both times of day occur and size varies within one. This check has no rounding error.
        (size_range(0) + size_range(1) > 0).alias("is_unique"),
    )
    m = moments
    determinant = when(m.is_unique, m.xx * m.ee - m.xe * m.xe)
    size_coef = try_divide(m.xy * m.ee - m.ey * m.xe, determinant)
    evening_coef = try_divide(m.ey * m.xx - m.xy * m.xe, determinant)
    return moments.select(
        "feed",
        "n_changes",
        (m.y - size_coef * m.x - evening_coef * m.e).alias("intercept"),
        size_coef.alias("size_coef"),
        evening_coef.alias("evening_coef"),
        sqrt(F.abs(m.yy - size_coef * m.xy - evening_coef * m.ey)).alias("rmse"),
    )


def find_slow_deliveries(
    changes: DataFrame, model: DataFrame, min_excess: float = 3.0
) -> DataFrame:
    """Return distinct changes whose log lag is at least ``min_excess`` RMSEs above a materialized model's prediction."""
    model_lookup = Lookup(model.withColumnRenamed("feed", KEY), model.count())
    lag = lag_micros() / 1e6
    expected_log_lag = (
        col("intercept")
        + col("size_coef") * _size()
        + col("evening_coef") * _evening_indicator()
    )
    scored = model_lookup.join(
        changes, col("feed") == col(KEY), spread_by=col("pos")
    ).select(
        "feed",
        "pos",
        "commit_ts",
        lag.alias("lag_seconds"),
        exp(expected_log_lag).alias("expected_seconds"),
        evaluate_once(try_divide(log(lag) - expected_log_lag, "rmse")).alias("excess"),
    )
    return scored.where(col("excess") >= min_excess).distinct()


def _size() -> Column:
    return log1p(zeroifnull(octet_length(PAYLOAD)))


def _evening_indicator() -> Column:
    return (hour("commit_ts") >= EVENING_HOUR).cast("int")
