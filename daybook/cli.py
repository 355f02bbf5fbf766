"""The command line: run a job request as a batch, a load, a backfill or a stream, or run a ready-made job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybook import jobs
from daybook.fields import DeclarationError
from daybook.operators.control import Control, Dating
from daybook.plans.backfill import Backfill
from daybook.plans.job import Job
from daybook.plans.load import WarehouseLoad
from daybook.plans.requests import RequestReader
from daybook.runtime.session import build_session
from daybook.sinks.batches import BatchFolder
from daybook.sinks.database import DatabaseTable
from daybook.sinks.log import KeyedLog
from daybook.sinks.table import ParquetTable
from daybook.sources import schemas
from daybook.sources.changes import UNLIMITED_FILE_AGE, read_changes, stream_changes
from daybook.sources.dictionary import read_dictionaries
from daybook.streaming import writers


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except DeclarationError as error:
        parser.exit(2, f"refused: {error}\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a request's sink rows to a new folder."""
    job = _job(spark, options)
    job.run(
        _changes(spark, options, job),
        _read_control(spark, options),
        options.target,
        options.clock,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a request's sink rows into a warehouse table."""
    load = _build_warehouse_load(spark, options)
    load.load(
        _changes(spark, options, load.job), _read_control(spark, options), options.clock
    )


def _reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild one banking date of a warehouse table."""
    load = _build_warehouse_load(spark, options)
    load.reload_date(
        _changes(spark, options, load.job),
        _read_control(spark, options),
        options.date,
        options.clock,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fill a warehouse table from a feed's whole history. Run it again to resume."""
    load = _build_warehouse_load(spark, options)
    backfill = Backfill(load, options.progress, options.dates_per_step)
    backfill.run(
        _changes(spark, options, load.job), _read_control(spark, options), options.clock
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a request over arriving files: into a sink folder or, given --rejects, into a warehouse table."""
    job = _job(spark, options)
    changes_df = stream_changes(
        spark,
        options.source,
        job.record.payload_kind,
        options.batch_bytes,
        options.max_file_age,
    )

    def load_control() -> Control:
        return _read_control(spark, options)

    if options.rejects:
        writer = writers.to_warehouse(
            changes_df,
            _build_warehouse_load(spark, options),
            load_control,
            options.clock,
        )
    else:
        target = options.target
        num_partitions = options.partitions
        sink = (
            KeyedLog(spark, target, num_partitions)
            if num_partitions
            else BatchFolder(spark, target)
        )
        writer = writers.to_sink(changes_df, job, load_control, sink, options.clock)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).option(
        "checkpointLocation", options.progress
    ).start().awaitTermination()


def _ready_made(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the jobs in daybook.jobs over a folder of tables."""
    result_df = _discover_builtin_jobs()[options.job](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _job(spark: SparkSession, options: argparse.Namespace) -> Job:
    dictionaries = read_dictionaries(spark, options.dictionary)
    reader = RequestReader(
        dictionaries, free_sql=options.free_sql, synonyms=dict(options.synonym)
    )
    return reader.job(json.loads(options.request.read_text())).replace(
        strict=options.strict
    )


def _changes(spark: SparkSession, options: argparse.Namespace, job: Job) -> DataFrame:
    return read_changes(spark, options.source, job.record.payload_kind)


def _read_control(spark: SparkSession, options: argparse.Namespace) -> Control:
    return Control(
        spark.read.schema(schemas.CONTROL).parquet(options.control),
        options.control_key,
        Dating(options.dating),
    )


def _build_warehouse_load(
    spark: SparkSession, options: argparse.Namespace
) -> WarehouseLoad:
    table = (
        DatabaseTable(spark, options.jdbc, options.target)
        if options.jdbc
        else ParquetTable(spark, options.target)
    )
    rejects_sink = BatchFolder(spark, options.rejects)
    return WarehouseLoad(
        _job(spark, options), table, rejects_sink, flag_removed=options.flag_removed
    )


def _discover_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``daybook.jobs`` whose first parameters are ``spark`` and ``folder``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]:
                jobs_by_name[name] = function
    return jobs_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    _add_request_options(add_command("run", _run), Dating.CURRENT)
    _add_table_options(_add_request_options(add_command("load", _load), Dating.CURRENT))

    reload_parser = _add_table_options(
        _add_request_options(add_command("reload", _reload), Dating.AT_DELIVERY)
    )
    reload_parser.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the banking date to rebuild",
    )

    backfill_parser = _add_table_options(
        _add_request_options(add_command("backfill", _backfill), Dating.AT_DELIVERY)
    )
    backfill_parser.add_argument(
        "--progress", required=True, help="folder that records finished steps"
    )
    backfill_parser.add_argument(
        "--dates-per-step", type=int, default=Backfill.dates_per_step
    )

    stream_parser = _add_table_options(
        _add_request_options(add_command("stream", _stream), Dating.CURRENT),
        required=False,
    )
    stream_parser.add_argument(
        "--progress", required=True, help="the stream's checkpoint folder"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="about how much of the feed one batch may take"
    )
    stream_parser.add_argument(
        "--max-file-age",
        default=UNLIMITED_FILE_AGE,
        help="how long arrived files are remembered, such as 90d",
    )
    stream_parser.add_argument(
        "--partitions",
        type=int,
        help="write the sink as a log with so many partitions by message key",
    )

    job_parser = add_command("job", _ready_made)
    job_summaries = {
        name: function.__doc__.splitlines()[0]
        for name, function in _discover_builtin_jobs().items()
    }
    job_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    job_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name:28}{summary}" for name, summary in job_summaries.items()
    )
    job_parser.add_argument(
        "job", choices=job_summaries, metavar="job", help="one of the jobs below"
    )
    job_parser.add_argument("tables", help="folder of the Parquet tables")
    job_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; else its first rows are shown",
    )
    return parser


def _add_request_options(
    parser: argparse.ArgumentParser, default_dating: Dating
) -> argparse.ArgumentParser:
    parser.add_argument("request", type=Path, help="JSON file of one job request")
    parser.add_argument("--source", required=True, help="the feed, as Parquet")
    parser.add_argument(
        "--dictionary", required=True, help="the field dictionary, as Parquet"
    )
    parser.add_argument(
        "--control", required=True, help="all versions of the control table, as Parquet"
    )
    parser.add_argument("--target", required=True, help="where the rows go")
    parser.add_argument(
        "--control-key",
        default="recid",
        help="the control column that lookup keys refer to",
    )
    parser.add_argument(
        "--dating",
        choices=[mode.value for mode in Dating],
        default=default_dating.value,
    )
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="processing time to stamp; else the wall clock",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a field that does not convert"
    )
    parser.add_argument(
        "--free-sql",
        action="store_true",
        help="accept any Spark SQL expression as a transformation",
    )
    parser.add_argument(
        "--synonym",
        nargs=2,
        action="append",
        default=[],
        metavar=("OWN", "KNOWN"),
        help="a site's name",
    )
    return parser


def _add_table_options(
    parser: argparse.ArgumentParser, required: bool = True
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--rejects",
        required=required,
        help="folder for changes that break the table's limits",
    )
    parser.add_argument(
        "--jdbc", metavar="URL", help="the target is a table in this database"
    )
    parser.add_argument(
        "--flag-removed",
        action="store_true",
        help="flag the positions that a change removes",
    )
    return parser
