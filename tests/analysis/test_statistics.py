"""Validate estimates and models against exact pandas and NumPy results and against held-out data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from daybook.analysis import forecast, lag_model, sketches
from daybook.jobs import statistics
from daybook.jobs.bank import FEEDS, BankTables
from daybook.jobs.terms_sql import build_query
from daybook.operators.envelope import with_audit
from tests.support import change, feed, run_sql, collect_sorted_tuples

FORECAST_START = datetime(2024, 3, 18)


@pytest.fixture(scope="module", params=["large", "hostile"])
def tables(request, data_dir, hostile):
    return hostile if request.param == "hostile" else str(data_dir / "sf0.1")


def all_changes(tables):
    sql = "SELECT *, commit_ts::DATE AS commit_day, epoch_us(replicat_ts) - epoch_us(commit_ts) AS lag FROM all_changes"
    return run_sql(tables, build_query(sql)).to_pandas()


def design_matrix(changes):
    return np.column_stack(
        [
            np.ones(len(changes)),
            np.log1p(changes.payload_bytes),
            changes.commit_ts.dt.hour >= 19,
        ]
    )


def test_lag_percentiles_are_within_rank_error_bound(spark, tables):
    groups = (
        all_changes(tables).dropna(subset="lag").groupby(["feed", "commit_day"]).lag
    )
    rows = statistics.approx_lag_percentiles(spark, tables).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        lags = groups.get_group((row.feed, row.commit_day))
        n, tolerance = len(lags), 0.005 * len(lags) + 1
        assert (row.n_rows, row.max_lag_us) == (n, lags.max())
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.95, row.p95_us),
            (0.99, row.p99_us),
        ):
            assert (lags == estimate).any()
            assert (
                (lags < estimate).sum() + 1 - tolerance
                <= quantile * n
                <= (lags <= estimate).sum() + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    changes = (
        all_changes(tables)
        .dropna(subset=["recid", "commit_ts"])
        .assign(period=lambda df: df.commit_day.astype(str))
    )
    exact = (
        pd.concat([changes, changes.assign(period="ALL")])
        .groupby(["feed", "period"])
        .recid.agg(["size", "nunique"])
    )
    rows = statistics.approx_distinct_records(spark, tables).collect()
    assert len(rows) == len(exact)
    for row in rows:
        row_count, distinct_count = exact.loc[row.feed, row.period_name]
        assert row.n_rows == row_count
        assert abs(row.approx_records - distinct_count) <= max(2, 0.05 * distinct_count)


def test_daily_sketches_estimate_distinct_counts_for_date_range(spark, sample):
    start_date = date(2024, 3, 6)
    end_date = date(2024, 3, 12)
    daily_sketches = sketches.build_daily_record_sketches(
        BankTables(spark, sample).all_changes()
    )
    estimates = dict(
        collect_sorted_tuples(
            sketches.estimate_distinct_records(
                daily_sketches, start_date, end_date
            ).where("period_name = 'ALL'"),
            "feed",
            "approx_records",
        )
    )
    changes = all_changes(sample).dropna(subset="commit_day")
    exact = (
        changes[changes.commit_day.between(start_date, end_date)]
        .groupby("feed")
        .recid.nunique()
    )
    assert estimates == pytest.approx(exact.to_dict(), rel=0.05)


def test_hot_keys_include_heavy_hitters_and_exclude_rare_keys(spark, tables):
    result = statistics.approx_hot_keys(spark, tables).toPandas()
    for name, changes in all_changes(tables).groupby("feed"):
        for column in ("rowkey", "lookup_key"):
            hot_keys = result[
                (result.feed == name) & (result.key_column == column)
            ].set_index("key_value")
            frequencies = changes[column].value_counts() / len(changes)
            assert (
                set(frequencies.index[frequencies >= 0.02])
                <= set(hot_keys.index)
                <= set(frequencies.index[frequencies >= 0.01])
            )
            assert (hot_keys.feed_rows == len(changes)).all()
            assert (
                abs(hot_keys.approx_rows / len(changes) - frequencies[hot_keys.index])
                <= 0.005
            ).all()


def test_lag_model_matches_least_squares_and_detects_slow_deliveries(spark, tables):
    models = {
        row.feed: row for row in statistics.lag_regression(spark, tables).collect()
    }
    expected_slow = []
    for name, changes in (
        all_changes(tables)
        .drop_duplicates(["feed", "pos"])
        .query("lag > 0")
        .groupby("feed")
    ):
        train_df = changes[changes.lag <= 300e6]
        coefficients, rss, *_ = np.linalg.lstsq(
            design_matrix(train_df), np.log(train_df.lag / 1e6)
        )
        rmse = np.sqrt(rss[0] / len(train_df))
        assert models[name][1:] == pytest.approx(
            (len(train_df), *coefficients, rmse), rel=1e-8
        )
        expected_slow += [
            (name, pos)
            for pos in changes.pos[
                np.log(changes.lag / 1e6) - design_matrix(changes) @ coefficients
                >= 3 * rmse
            ]
        ]
    assert collect_sorted_tuples(
        statistics.slow_deliveries(spark, tables), "feed", "pos"
    ) == sorted(expected_slow)


@pytest.mark.parametrize(
    "points",
    [
        [(1, 10), (2, 10), (3, 10)],
        [(5, 10), (5, 20), (5, 20)],
        [(5, 10), (5, 10), (7, 20), (7, 20)],
    ],
)
def test_rank_deficient_fit_returns_nulls(spark, points):
    changes = [
        change(
            i,
            "x" * size,
            op_ts=f"2024-01-15 {hour}:00:00.000000",
            current_ts=f"2024-01-15 {hour}:00:0{i + 1}.000000",
        )
        for i, (size, hour) in enumerate(points)
    ]
    model = lag_model.fit_lag_model(
        with_audit(feed(spark, *changes)).withColumn("feed", lit("f"))
    )
    assert collect_sorted_tuples(model) == [("f", len(points), None, None, None, None)]


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, tables):
    result = statistics.volume_forecast(spark, tables).toPandas()
    hours = pd.date_range("2024-03-04", periods=504, freq="h")
    assert len(result) == 672
    assert (
        np.isfinite(result.predicted_changes).all()
        and (result.predicted_changes >= 0).all()
    )
    for name, changes in (
        all_changes(tables).drop_duplicates(["feed", "pos"]).groupby("feed")
    ):
        counts = (
            changes.commit_ts.dt.floor("h")
            .value_counts()
            .reindex(hours, fill_value=0)
            .to_numpy()
        )
        holdout = result[result.feed == name].sort_values("hour_start")
        assert (list(holdout.hour_start), list(holdout.actual_changes)) == (
            list(hours[336:]),
            list(counts[336:]),
        )
        if counts[:336].sum() >= 4000:
            assert (
                abs(holdout.predicted_changes - counts[336:]).sum()
                < 0.8 * abs(counts[168:336] - counts[336:]).sum()
            )


def test_forecast_does_not_use_future_data(spark, sample):
    def predict(changes):
        volume = forecast.compute_hourly_volume(
            changes, [*FEEDS, "silent"], date(2024, 3, 4), 21
        )
        return collect_sorted_tuples(
            forecast.forecast_volume(volume, FORECAST_START.date()),
            "feed",
            "hour_start",
            "predicted_changes",
        )

    changes = BankTables(spark, sample).all_changes()
    assert predict(changes) == predict(
        changes.where(col("op_ts") < str(FORECAST_START)).repartition(5)
    )
