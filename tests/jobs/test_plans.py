"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from daybook import Dating, Job
from daybook.jobs import (
    connectors,
    history,
    quality,
    sinks,
    stages,
    statistics,
    transforms,
)
from daybook.jobs.bank import ACCOUNTS, RATES, BankTables
from daybook.runtime.session import configured
from daybook.sources.changes import repartition_if_few_splits
from tests.support import get_physical_plan

# This regex fragment appears only in the XML well-formedness check.
DECODER_MARKER = r"\A(?=["


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Prevent plan truncation and disable the automatic broadcast joins that these small tables would trigger."""
    settings = {
        "maxMetadataStringLength": "2000",
        "debug.maxToStringFields": "200",
        "autoBroadcastJoinThreshold": "-1",
    }
    with configured(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        yield


def feed_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "_changes.parquet" in line
    ]


@pytest.mark.parametrize("dating", Dating)
@pytest.mark.parametrize(
    ("name", "fields"),
    [(ACCOUNTS, sinks.ACCOUNT_FIELDS), (RATES, sinks.RATE_FEE_FIELDS)],
)
def test_job_scans_and_decodes_once_without_python_udfs_or_feed_shuffle(
    spark, sample, name, fields, dating
):
    bank = BankTables(spark, sample)
    job = Job(bank.record(name), fields)
    df = job.rows(bank.feed(name), bank.control(dating))
    plan = get_physical_plan(df.dropna(subset=job.columns[:3]))
    assert len(feed_scans(plan)) == 1
    assert plan.count(DECODER_MARKER) == 1
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]
    assert "Python" not in plan


def test_single_value_job_decodes_payloads_before_shuffle(spark, sample, monkeypatch):
    monkeypatch.setattr("daybook.sources.changes.cores", lambda _: 1)
    bank = BankTables(spark, sample)
    plan = get_physical_plan(
        Job(bank.record(ACCOUNTS), sinks.ACCOUNT_FIELDS).keyed_rows(
            bank.feed(ACCOUNTS), bank.control()
        )
    )
    feed_plan = plan[: plan.index("BroadcastExchange")]
    assert feed_plan.count("Exchange") == feed_plan.count(DECODER_MARKER) == 1
    assert feed_plan.index("Exchange") < feed_plan.index(DECODER_MARKER)


@pytest.mark.parametrize("job", [connectors.avro_topic_job, connectors.blob_topic_job])
def test_topic_job_parses_each_message_once(spark, sample, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(job(spark, sample)))
    assert sum("msg_value" in plan for plan in plans) == 1


def test_envelope_filters_are_pushed_down_through_explode(spark, sample):
    bank = BankTables(spark, sample)
    df = Job(bank.record(RATES), sinks.RATE_FEE_FIELDS).rows(
        bank.feed(RATES), bank.control()
    )
    (scan,) = feed_scans(get_physical_plan(df.where(col("rep_ts") >= "2024-03-20")))
    assert "GreaterThanOrEqual(current_ts,2024-03-20)" in scan
    assert "xid" not in scan


@pytest.mark.parametrize(
    "job",
    [
        stages.control_asof_dates,
        transforms.recid_columns,
        quality.load_reconciliation,
        quality.misdated_changes,
        quality.out_of_order_changes,
        quality.transaction_summary,
        quality.close_window_activity,
        statistics.approx_lag_percentiles,
        statistics.approx_hot_keys,
        statistics.volume_forecast,
    ],
)
def test_envelope_reports_prune_payload_column(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert feed_scans(plan)
    assert not re.search(
        "xmlrecord|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [history.applicable_rate_tier, history.collateral_cover, quality.version_gaps],
)
def test_feeds_are_never_broadcast(spark, sample, job):
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition",
        get_physical_plan(job(spark, sample)),
    )


def test_repartitions_only_inputs_with_too_few_splits(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_if_few_splits(spark.range(100, numPartitions=cores))
    )
    assert (
        repartition_if_few_splits(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
