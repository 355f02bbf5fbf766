import json
from datetime import date

import pytest

from daybook import ParquetTable
from daybook.cli import main
from daybook.runtime.session import SETTINGS, configured
from daybook.sources import schemas
from tests.support import (
    FIXED_TIMESTAMP,
    change,
    control,
    feed,
    make_df,
    collect_sorted_tuples,
)

REQUEST = {
    "procName": "RATES",
    "schemaName": "S",
    "procType": "OWN_BLOB",
    "blobDelim": "7C",
    "procData": [
        {
            "name": "RATE",
            "should_parse_sv": True,
            "transformation": "",
            "nested": "",
            "type": ["null", "double"],
        }
    ],
}


@pytest.fixture
def command(spark, tmp_path):
    feed(spark, change(1, b"x|1.5"), change(2, b"x|2.5")).write.parquet(
        str(tmp_path / "source")
    )
    control(spark).versions.write.parquet(str(tmp_path / "control"))
    make_df(
        spark, [(1, "S", "RATE", 2, "c2")], schemas.DICTIONARY_SCHEMA
    ).write.parquet(str(tmp_path / "dictionary"))
    (tmp_path / "request.json").write_text(json.dumps(REQUEST))

    def run_command(name, folders=(), options=("--synonym", "OWN_BLOB", "BLOB_PARSE")):
        path_args = [
            f"--{folder}={tmp_path / folder}"
            for folder in ("source", "control", "dictionary", "target", *folders)
        ]
        main(
            [
                *name.split(),
                str(tmp_path / "request.json"),
                *path_args,
                "--clock",
                str(FIXED_TIMESTAMP),
                *options,
            ]
        )

    with configured(
        spark, {"spark.sql.session.timeZone": SETTINGS["spark.sql.session.timeZone"]}
    ):
        yield run_command


@pytest.mark.parametrize(("name", "folders"), [("run", []), ("stream", ["progress"])])
def test_sink_commands(spark, tmp_path, command, name, folders):
    command(name, folders)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "target")), "rate", "stream_ts"
    ) == [(1.5, FIXED_TIMESTAMP), (2.5, FIXED_TIMESTAMP)]


@pytest.mark.parametrize(
    ("name", "folders"),
    [
        ("load", []),
        ("reload --date 2024-01-16", []),
        ("backfill", ["progress"]),
        ("stream", ["progress"]),
    ],
)
def test_warehouse_commands(spark, tmp_path, command, name, folders):
    command(name, ["rejects", *folders])
    assert collect_sorted_tuples(
        ParquetTable(spark, tmp_path / "target").read(), "rate", "banking_date"
    ) == [(2.5, date(2024, 1, 16))]


def test_invalid_request_exits_with_error_message(command, capsys):
    with pytest.raises(SystemExit):
        command("run", options=())
    assert "unknown proc_type 'OWN_BLOB'" in capsys.readouterr().err


@pytest.mark.usefixtures("command")
def test_builtin_jobs_are_listed_and_run_by_name(sample, capsys):
    main(["job", "current_control", sample])
    assert "control_key" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "xml_single_job" in capsys.readouterr().out
