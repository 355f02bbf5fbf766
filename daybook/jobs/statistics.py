"""Approximate statistics and models for monitoring feeds: lag, volume, skew and anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from daybook.analysis import forecast, lag_model, sketches, unusual
from daybook.jobs.bank import ACCOUNTS, FEEDS, BankTables
from daybook.runtime.workspace import new_folder, stored

# Fields that the source system updates on every account change.
ROUTINE_ACCOUNT_FIELDS = ("CURR_NO", "INPUTTER", "DATE_TIME", "AUTHORISER")


def approx_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily replication lag percentiles for each feed."""
    return sketches.estimate_lag_percentiles(BankTables(spark, folder).all_changes())


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Save daily sketches of changed records and use them to estimate daily and overall distinct counts."""
    sketches_df = stored(
        sketches.build_daily_record_sketches(BankTables(spark, folder).all_changes()),
        new_folder(spark, "sketches"),
    )
    return sketches.estimate_distinct_records(sketches_df)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find message and lookup keys that are frequent enough to skew a shuffle."""
    return sketches.find_hot_keys(
        BankTables(spark, folder).all_changes(), ["rowkey", "lookup_key"]
    )


def lag_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a per-feed regression of baseline lag on payload size and the evening close-of-business window."""
    return stored(
        lag_model.fit_lag_model(BankTables(spark, folder).all_changes()),
        new_folder(spark, "lag-model"),
    )


def slow_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes whose lag far exceeds the model's prediction for their payload size and hour."""
    return lag_model.find_slow_deliveries(
        BankTables(spark, folder).all_changes(), lag_regression(spark, folder)
    )


def volume_forecast(
    spark: SparkSession,
    folder: str,
    week: date = date(2024, 3, 18),
    training_days: int = 14,
) -> DataFrame:
    """Return forecast and actual hourly volume per feed for the week starting on ``week``.

    The forecast is trained on the preceding ``training_days`` days.
    """
    training_start = week - timedelta(training_days)
    volume_df = forecast.compute_hourly_volume(
        BankTables(spark, folder).all_changes(),
        list(FEEDS),
        training_start,
        training_days + 7,
    )
    return forecast.forecast_volume(volume_df, week)


def unusual_change_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a frequency model of account changes, then compute an anomaly score for each distinct change."""
    bank = BankTables(spark, folder)
    path = new_folder(spark, "unusual")
    features_df = unusual.extract_change_features(
        bank.audited(ACCOUNTS),
        bank.record(ACCOUNTS),
        "WORKING_BALANCE",
        ROUTINE_ACCOUNT_FIELDS,
    )
    features_df = stored(features_df, f"{path}/traits")
    return unusual.score_changes(
        features_df, stored(unusual.fit_frequency_model(features_df), f"{path}/model")
    )
