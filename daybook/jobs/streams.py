"""Streaming jobs that run to completion over the stored change feeds.

Each job replays its feed in batches, restarts from its checkpoint partway through unless noted
otherwise, and returns the final contents of its sink.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from daybook.fields import Field, Level, SqlColumn
from daybook.functions.convert import (
    AUDIT_TIME_PATTERN,
    parse_timestamp,
    timestamp_ntz_literal,
)
from daybook.jobs.bank import (
    ACCOUNTS,
    COLLATERAL,
    ENTRIES,
    FEEDS,
    MONEY_TYPE,
    RATES,
    RUN_TIMESTAMP,
    TRANSFERS,
    BankTables,
)
from daybook.jobs.connectors import (
    format_messages_as_hex,
    build_transfer_job,
    transfer_messages,
)
from daybook.jobs.sinks import SEGMENT_TEXT
from daybook.jobs.warehouse import (
    ACCOUNT_TABLE_FIELDS,
    RATE_TIER_FIELDS,
    create_warehouse_load,
)
from daybook.operators.control import Control, Dating
from daybook.operators.envelope import CHANGE_ORDER, with_audit
from daybook.operators.positions import POSITION_COLUMNS
from daybook.operators.records import SegmentList, XmlRecord
from daybook.operators.rekey import TOPIC_PARTITIONS
from daybook.plans.job import Job
from daybook.plans.requests import RequestReader
from daybook.runtime.session import configured, cores
from daybook.runtime.threads import run_concurrently
from daybook.runtime.workspace import new_folder
from daybook.sinks.batches import BatchFolder
from daybook.sinks.log import KeyedLog
from daybook.sources.changes import read_changes
from daybook.sources.messages import Codec
from daybook.sources.schemas import PayloadKind
from daybook.streaming import state, writers
from daybook.streaming.chain import StageChain
from daybook.streaming.removals import to_warehouse_with_removals
from daybook.streaming.replay import Replay, split_by_time, split_randomly
from daybook.streaming.requests import deploy_requests, stage_report

WEEK_STARTS = (datetime(2024, 3, 11), datetime(2024, 3, 18))
# Time at which the control table is refreshed and the job is redeployed with additional fields.
CUTOVER_TIME = datetime(2024, 3, 15)
# One week boundary falls on each side of the cutover, so each phase has two deliveries.
DELIVERIES_PER_PHASE = 2
# Lag is pre-aggregated before the shuffle, and state holds one row per company and hour regardless of volume.
LAG_STATE_PARTITIONS = 4
# Most stages of a deployment are idle at any given time, and by default each polls its input every 10 ms.
STAGE_POLLING_DELAY = "200ms"

ACCOUNT_STREAM_FIELDS = (
    Field("CUSTOMER"),
    Field("ACCOUNT_TITLE", join=" "),
    Field("CURRENCY"),
    Field("WORKING_BALANCE", MONEY_TYPE),
    Field("OPENING_DATE", "date"),
)
STAGED_RATE_FIELDS = (
    Field("CR_MINIMUM_BAL", MONEY_TYPE),
    Field("CR_BASIC_RATE", level=Level.VM),
    Field("CR_LIMIT_AMT", MONEY_TYPE, level=Level.VM),
    Field("FEE_CODE", level=Level.VS),
    Field("FEE_AMT", MONEY_TYPE, level=Level.VS),
)
COLLATERAL_STREAM_FIELDS = (
    Field("DESCRIPTION", join=" "),
    Field("CURRENCY"),
    Field("NOMINAL_VALUE", MONEY_TYPE),
    Field("VALUE_DATE", "date"),
)
TRANSFER_FIELDS = (
    Field("DEBIT_ACCT_NO"),
    Field("CREDIT_ACCT_NO"),
    Field("AMOUNT", MONEY_TYPE),
    Field("VALUE_DATE", "date"),
    Field("RECORD_STATUS"),
)


def stream_xml_single(spark: SparkSession, folder: str) -> DataFrame:
    """Run the account job as a stream, appending each change exactly once."""
    bank = BankTables(spark, folder)
    job = Job(bank.record(ACCOUNTS), ACCOUNT_STREAM_FIELDS, carry=["pos"])
    replay = _replay_changes(bank.feed(ACCOUNTS))
    sink = _new_sink(spark)
    _run_with_restart(replay, writers.to_sink(replay.stream, job, bank.control, sink))
    audit_columns = ["commit_ts", "replicat_ts", "commit_scn", "commit_action"]
    return sink.read().select(
        "pos", "rowkey", "recid", *audit_columns, *job.columns, "banking_date"
    )


def stream_staged_multivalue(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploded rate job as three streaming stages that each publish their output: mapped, multivalue, sink."""
    bank = BankTables(spark, folder)
    job = Job(bank.record(RATES), STAGED_RATE_FIELDS, carry=["pos"])
    replay = _replay_changes(bank.feed(RATES))
    sink = _new_sink(spark)
    chain = StageChain(
        replay.stream, job, bank.control, new_folder(spark, "stages"), sink
    )
    _run_with_restart(replay, *chain.writers)
    return sink.read().select(
        "pos",
        "recid",
        "rep_ts",
        "commit_scn",
        *job.columns,
        *POSITION_COLUMNS,
        "banking_date"
    )


def stream_requested_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run each job request as a streaming pipeline into its keyed sink and table, and return per-stage counts."""
    bank = BankTables(spark, folder)
    replays = dict(
        zip(
            FEEDS,
            run_concurrently(
                spark, [partial(_replay_changes, bank.feed(name)) for name in FEEDS]
            ),
        )
    )
    feeds = {name: replay.stream for name, replay in replays.items()}
    reader = RequestReader(bank.dictionaries)
    output_dir = new_folder(spark, "deployed")
    deployments = deploy_requests(
        bank.requests(), reader, feeds, bank.control, output_dir, RUN_TIMESTAMP
    )

    def process_feed(feed: str) -> None:
        chains = [
            deployment.chain for deployment in deployments if deployment.feed == feed
        ]
        _run_with_restart(
            replays[feed], *[writer for chain in chains for writer in chain.writers]
        )

    with configured(spark, {"spark.sql.streaming.pollingDelay": STAGE_POLLING_DELAY}):
        run_concurrently(spark, [partial(process_feed, feed) for feed in FEEDS])
    return stage_report(spark, deployments)


def stream_rekeyed_sink(
    spark: SparkSession, folder: str, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Stream accounts into a log partitioned by message key, returning rows with their batch, partition and offset."""
    bank = BankTables(spark, folder)
    job = Job(
        bank.record(ACCOUNTS), [Field("WORKING_BALANCE", MONEY_TYPE)], carry=["pos"]
    )
    replay = _replay_changes(bank.feed(ACCOUNTS))
    log = KeyedLog(spark, new_folder(spark, "log"), partitions)
    _run_with_restart(replay, writers.to_sink(replay.stream, job, bank.control, log))
    log_columns = ["batch_no", "partition_no", "sink_offset"]
    return log.read().select(
        "pos",
        "rowkey",
        "recid",
        "commit_scn",
        *job.columns,
        "banking_date",
        *log_columns
    )


def stream_blob_record(spark: SparkSession, folder: str) -> DataFrame:
    """Stream binary collateral records. Corrupt ones are flagged and quarantined raw without failing the query."""
    bank = BankTables(spark, folder)
    job = Job(
        bank.record(COLLATERAL), COLLATERAL_STREAM_FIELDS, carry=["pos", "is_damaged"]
    )
    replay = _replay_changes(bank.feed(COLLATERAL))
    sink = _new_sink(spark)
    flagged_df = replay.stream.withColumn("is_damaged", job.record.is_damaged())
    _run_with_restart(
        replay,
        writers.to_sink(
            flagged_df, job, bank.control, sink, damaged=_new_sink(spark, "damaged")
        ),
    )
    return sink.read().select(
        "pos",
        "recid",
        "commit_scn",
        "commit_action",
        *job.columns,
        "is_damaged",
        "banking_date"
    )


def stream_blob_split(spark: SparkSession, folder: str) -> DataFrame:
    """Explode a stream of binary entry lists into segments, each with a status flag and banking date."""
    bank = BankTables(spark, folder)
    job = Job(SegmentList(), [SEGMENT_TEXT], carry=["pos"])
    replay = _replay_changes(bank.feed(ENTRIES))
    sink = _new_sink(spark)
    _run_with_restart(replay, writers.to_sink(replay.stream, job, bank.control, sink))
    return sink.read().select(
        "pos", "recid", "commit_scn", *job.columns, *POSITION_COLUMNS, "banking_date"
    )


def stream_warehouse_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the account change stream into the warehouse table."""
    bank = BankTables(spark, folder)
    job = Job(bank.record(ACCOUNTS), ACCOUNT_TABLE_FIELDS)
    audit_columns = ["commit_scn", "commit_action", "commit_ts", "replicat_ts"]
    return _run_streaming_upsert(bank, ACCOUNTS, job).select(
        "recid", "banking_date", "pos", *job.columns, *audit_columns
    )


def stream_multivalue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the rate change stream and upsert it into the warehouse table."""
    bank = BankTables(spark, folder)
    job = Job(bank.record(RATES), RATE_TIER_FIELDS)
    rates_df = _run_streaming_upsert(bank, RATES, job)
    return rates_df.select(
        "recid", "pos", "commit_scn", *job.columns, *POSITION_COLUMNS, "banking_date"
    )


def stream_live_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Track every tier and fee seen for each rate record, marking only those in its latest version as live."""
    bank = BankTables(spark, folder)
    job = Job(
        bank.record(RATES),
        [Field("CR_BASIC_RATE", level=Level.VM), Field("FEE_CODE", level=Level.VS)],
    )
    replay = _replay_changes(bank.feed(RATES))
    table = state.positions_table(spark, new_folder(spark, "positions"))
    _run_with_restart(replay, state.upsert_live_positions(replay.stream, job, table))
    return table.read().select(
        "recid", "v_m", "v_s", *job.columns, "flag_status", "commit_scn"
    )


def stream_removed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rate stream by banking date, soft-deleting removed tiers and fees even when changes arrive late."""
    bank = BankTables(spark, folder)
    job = Job(
        bank.record(RATES),
        [
            Field("CR_BASIC_RATE", level=Level.VM),
            Field("FEE_AMT", MONEY_TYPE, level=Level.VS),
        ],
    )
    replay = _replay_changes(bank.feed(RATES))
    warehouse = create_warehouse_load(spark, job)
    read_control = partial(bank.control, Dating.AT_DELIVERY)
    journal = _new_sink(spark, "journal")
    _run_with_restart(
        replay,
        to_warehouse_with_removals(replay.stream, warehouse, read_control, journal),
    )
    return warehouse.table.read().select(
        *warehouse.key, "pos", "commit_scn", *job.columns, "flag_status"
    )


def stream_control_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the control table mid-stream without a restart. Rows already written keep their banking dates."""
    bank = BankTables(spark, folder)
    columns = [
        SqlColumn("phase", "control.phase"),
        SqlColumn("update_id", "control.update_id"),
    ]
    job = Job(XmlRecord(()), columns, carry=["pos"])
    replay = _replay_changes(bank.feed(ACCOUNTS), CUTOVER_TIME)
    sink = _new_sink(spark)
    versions_df = bank.control().versions
    control_sink = _new_sink(spark, "control")
    is_before_cutover = col("valid_from") < timestamp_ntz_literal(CUTOVER_TIME)

    def read_control() -> Control:
        return Control(
            control_sink.read().withColumn("phase", lit(len(control_sink.batch_ids())))
        )

    with replay.running(
        writers.to_sink(replay.stream, job, read_control, sink)
    ) as deliver:
        for phase, phase_filter in enumerate(
            (is_before_cutover, ~is_before_cutover), 1
        ):
            control_sink.append(versions_df.where(phase_filter), batch_id=phase)
            deliver(DELIVERIES_PER_PHASE)
    return sink.read().select(
        "pos", "recid", "lookup_key", "commit_scn", *job.columns, "banking_date"
    )


def stream_redeploy_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Redeploy a job with additional fields, resuming from the same checkpoint and writing to the same sink."""
    bank = BankTables(spark, folder)
    initial_fields = [Field("CUSTOMER"), Field("CURRENCY")]
    extended_fields = [
        *initial_fields,
        Field("WORKING_BALANCE", MONEY_TYPE),
        Field("OPENING_DATE", "date"),
    ]
    replay = _replay_changes(bank.feed(ACCOUNTS), CUTOVER_TIME)
    sink = _new_sink(spark)
    for deployment_id, fields in enumerate((initial_fields, extended_fields), 1):
        job = Job(
            bank.record(ACCOUNTS),
            [SqlColumn("deployment", str(deployment_id)), *fields],
            carry=["pos"],
        )
        replay.run(
            writers.to_sink(replay.stream, job, bank.control, sink),
            deliveries=DELIVERIES_PER_PHASE,
        )
    return sink.read().select(
        "pos", "recid", "commit_scn", *job.columns, "banking_date"
    )


def stream_topic_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Deserialize JSON transfer messages and upsert them into the transfer table in one streaming query."""
    bank = BankTables(spark, folder)
    job = Job(bank.record(TRANSFERS), TRANSFER_FIELDS)
    warehouse = create_warehouse_load(
        spark, job, order=[*CHANGE_ORDER, "msg_offset", "msg_partition"]
    )
    replay = _replay_topic(bank, "transfer.json")
    read_control = partial(bank.control, Dating.AT_DELIVERY)
    dead_letters = _new_sink(spark, "unreadable")
    _run_with_restart(
        replay,
        writers.messages_to_warehouse(
            replay.stream, Codec.JSON, warehouse, read_control, dead_letters
        ),
    )
    return warehouse.content().select(
        "recid", "banking_date", *job.columns, "commit_scn", "commit_action"
    )


def stream_avro_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the Avro transfer topic and write to the Avro sink topic in one streaming query."""
    bank = BankTables(spark, folder)
    replay = _replay_topic(bank, "transfer.avro")
    topic = _new_sink(spark, "topic")
    job = build_transfer_job(bank)
    dead_letters = _new_sink(spark, "unreadable")
    writer = writers.messages_to_topic(
        replay.stream,
        Codec.AVRO,
        job,
        bank.control,
        transfer_messages,
        topic,
        dead_letters,
    )
    _run_with_restart(replay, writer)
    return format_messages_as_hex(topic.read())


def stream_drop_redeliveries(
    spark: SparkSession, folder: str, state_partitions: int | None = None
) -> DataFrame:
    """Deduplicate the account feed across micro-batches.

    ``state_partitions`` defaults to one per core and cannot change after the first run. Size it for the feed's lifetime.
    """
    replay = Replay(
        BankTables(spark, folder).feed(ACCOUNTS),
        split_randomly(3),
        new_folder(spark, "replay"),
    )
    output_dir = new_folder(spark, "distinct")
    with configured(
        spark, state.state_settings(state_partitions or cores(spark), off_heap=True)
    ):
        _run_with_restart(replay, state.deduplicate_stream(replay.stream, output_dir))
    changes = with_audit(read_changes(spark, output_dir, PayloadKind.TEXT))
    return changes.select(
        "pos",
        "rowkey",
        "lookup_key",
        "recid",
        "commit_scn",
        "commit_action",
        "commit_ts",
    )


def stream_lag_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a streaming aggregate of the account feed's replication lag by company and commit hour."""
    replay = _replay_changes(BankTables(spark, folder).feed(ACCOUNTS))
    table = state.lag_table(spark, new_folder(spark, "lag"))
    with configured(spark, state.state_settings(LAG_STATE_PARTITIONS)):
        _run_with_restart(replay, state.lag_windows(replay.stream, table))
    return table.read().drop(table.partition)


def _replay_changes(changes: DataFrame, *cuts: datetime) -> Replay:
    """Create a replay in delivery-time order, split at week boundaries and at the timestamps in ``cuts``."""
    delivery_ts = parse_timestamp(col("current_ts"), AUDIT_TIME_PATTERN)
    deliveries = split_by_time(delivery_ts, [*WEEK_STARTS, *cuts])
    return Replay(changes, deliveries, new_folder(changes.sparkSession, "replay"))


def _replay_topic(bank: BankTables, topic: str) -> Replay:
    return Replay(
        bank.messages(topic),
        split_by_time(col("msg_ts"), WEEK_STARTS),
        new_folder(bank.spark, "replay"),
    )


def _run_with_restart(replay: Replay, *stream_writers: DataStreamWriter) -> None:
    replay.run(*stream_writers, deliveries=1)
    replay.run(*stream_writers)


def _new_sink(spark: SparkSession, label: str = "sink") -> BatchFolder:
    return BatchFolder(spark, new_folder(spark, label))


def _run_streaming_upsert(bank: BankTables, feed: str, job: Job) -> DataFrame:
    replay = _replay_changes(bank.feed(feed))
    warehouse = create_warehouse_load(bank.spark, job)
    _run_with_restart(
        replay,
        writers.to_warehouse(
            replay.stream, warehouse, partial(bank.control, Dating.AT_DELIVERY)
        ),
    )
    return warehouse.table.read()
