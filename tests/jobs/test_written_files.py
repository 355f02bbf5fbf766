"""Tests for the output files that jobs write for downstream consumers."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit, pmod, when, xxhash64

from daybook import Field, Job, Level, XmlRecord, read_changes
from daybook.functions import avro
from daybook.jobs import connectors, quality, sinks, stages, warehouse
from daybook.jobs.bank import FEEDS, BankTables
from tests.functions.test_avro import read_with_avro_library
from tests.support import DICTIONARY, change, control, feed, collect_sorted_tuples


def input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_sink_files_have_disjoint_keys_in_commit_order(spark, sample):
    file_pdfs = [
        pq.read_table(path).to_pandas()
        for path in input_paths(sinks.xml_single_job(spark, sample))
    ]
    keys = [key for pdf in file_pdfs for key in pdf.rowkey.dropna().unique()]
    assert len(file_pdfs) > 1
    assert len(keys) == len(set(keys))
    for pdf in file_pdfs:
        assert pdf.rowkey.dropna().is_monotonic_increasing
        assert (
            pdf.fillna({"commit_scn": -1})
            .groupby("rowkey")
            .commit_scn.is_monotonic_increasing.all()
        )


def test_topic_partitions_are_written_separately_in_change_order(spark, sample):
    paths = input_paths(stages.rekey_changes(spark, sample, partitions=4))
    assert {path.parent.name for path in paths} == {
        f"partition_no={partition_no}" for partition_no in range(4)
    }
    for path in paths:
        assert (
            pq.read_table(path)
            .to_pandas()
            .groupby("rowkey")
            .seq_no.is_monotonic_increasing.all()
        )


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return bank tables with 60,000 unordered account changes, a third of them on one hot key."""
    input_dir = tmp_path_factory.mktemp("skewed")
    row_id = col("id")
    column_overrides = {
        "rowkey": when(row_id % 3 == 0, "500").otherwise(
            (row_id % 1_000).cast("string")
        ),
        "scn": pmod(xxhash64(row_id), lit(5_000)).cast("string"),
        "pos": format_string("%020d", row_id),
    }
    changes_df = spark.range(60_000).join(
        feed(spark, change(0, '<r><RATE>1</RATE><RATE m="2">2</RATE></r>'))
    )
    changes_df.withColumns(column_overrides).write.parquet(
        str(input_dir / "account_changes.parquet")
    )
    control(spark).versions.write.parquet(str(input_dir / "cob_control.parquet"))
    return BankTables(spark, str(input_dir))


@pytest.mark.parametrize(
    "level", [None, Level.SV, Level.VM], ids=["topic", "single", "exploded"]
)
def test_hot_key_keeps_change_order_across_files_sorted_by_name(
    spark, skewed, tmp_path, monkeypatch, level
):
    monkeypatch.setattr("daybook.sources.changes.cores", lambda _: 1)
    if level:
        job = Job(XmlRecord(DICTIONARY), [Field("RATE", level=level)], carry=["pos"])
        output_df = job.run(
            skewed.feed("account_changes"), skewed.control(), str(tmp_path / "sink")
        )
    else:
        output_df = stages.rekey_changes(spark, skewed.folder)
    file_pdfs = [
        pq.ParquetFile(path).read().to_pandas()
        for path in sorted(input_paths(output_df))
    ]
    combined_pdf = pd.concat(file_pdfs)
    order_cols = ["commit_scn", "pos", *["v_m"] * (level is Level.VM)]
    assert len(combined_pdf) == (120_000 if level is Level.VM else 60_000)
    assert max((pdf.rowkey == "500").sum() for pdf in file_pdfs) < len(combined_pdf) / 6
    assert (
        combined_pdf.sort_values("rowkey", kind="stable")
        .set_index(["rowkey", *order_cols])
        .index.is_monotonic_increasing
    )


def test_exploded_messages_decode_to_batch_sink_rows(spark, hostile):
    def to_avro_primitive(value):
        if isinstance(value, datetime):
            return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        if isinstance(value, Decimal):
            return int(value * 100)
        return (value - date(1970, 1, 1)).days if isinstance(value, date) else value

    topic_df = connectors.blob_topic_job(spark, hostile)
    sink_df = sinks.blob_multivalue_job(spark, hostile)
    schema = avro.build_avro_schema(sink_df.schema.fields[1:], "review")
    decoded = []
    key_partitions = set()
    for path in input_paths(topic_df):
        for message in pq.ParquetFile(path).read(["key", "value"]).to_pylist():
            key = None if message["key"] is None else message["key"].decode()
            values = read_with_avro_library(spark, schema, message["value"])
            decoded.append(
                (
                    key,
                    *[
                        int.from_bytes(v, signed=True) if isinstance(v, bytes) else v
                        for v in values
                    ],
                )
            )
            key_partitions.add((key, path.parent.name))
    assert sorted(decoded, key=str) == sorted(
        [tuple(map(to_avro_primitive, row)) for row in collect_sorted_tuples(sink_df)],
        key=str,
    )
    assert len(key_partitions) == len(dict(key_partitions))
    assert set(dict(key_partitions).values()) == {
        f"partition_no={partition_no}" for partition_no in range(3)
    }


def test_accepted_and_rejected_outputs_cover_all_dated_changes(spark, hostile):
    output_dir = input_paths(warehouse.warehouse_rejects(spark, hostile))[0].parents[1]
    accepted, rejected = (
        pq.read_table(output_dir / f"is_rejected={flag}") for flag in ("false", "true")
    )
    bank = BankTables(spark, hostile)
    dated_df = (
        bank.control()
        .date(bank.all_changes())
        .select("feed", "pos", "xmlrecord")
        .distinct()
    )
    written_rows = [
        tuple(row.values())
        for table in (accepted, rejected)
        for row in table.select(dated_df.columns).to_pylist()
    ]
    assert sorted(written_rows) == sorted(map(tuple, dated_df.collect()))


def test_unmatched_changes_can_be_read_back_as_source_feed(spark, hostile):
    paths = input_paths(quality.unmatched_lookup_keys(spark, hostile))
    output_dir = next(
        path.parents[1] for path in paths if path.parent.name.startswith("feed=")
    )
    for name, kind in FEEDS.items():
        unmatched_df = read_changes(spark, str(output_dir / f"feed={name}"), kind)
        assert unmatched_df.count() > 0
        assert unmatched_df.exceptAll(BankTables(spark, hostile).feed(name)).isEmpty()


def test_json_payloads_match_row_values(spark, hostile):
    for row in connectors.sink_topic_json(spark, hostile).drop("msg_key").collect():
        fields = row.asDict() | {
            "banking_date": row.banking_date and row.banking_date.isoformat()
        }
        payload = json.loads(fields.pop("msg_value"), parse_float=Decimal)
        assert payload == {
            name: value for name, value in fields.items() if value is not None
        }
