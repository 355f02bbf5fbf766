from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from daybook import DatabaseTable
from daybook.sinks.database import (
    DIALECTS,
    SqlDialect,
    create_statement,
    embedded_database,
    merge_statement,
)
from tests.support import make_df, collect_sorted_tuples

SCHEMA = "recid string, v_m int, fee decimal(18,2), rate double, commit_scn long, at timestamp_ntz, banking_date date"
KEY_COLUMNS = ["recid", "banking_date", "v_m"]


@pytest.fixture
def table(spark):
    with embedded_database(spark) as url:
        yield DatabaseTable(spark, url, "rates")


def test_values_round_trip_through_partitioned_read(spark, table):
    rows = [
        (
            "é😀'",
            m,
            Decimal("-1.25"),
            0.1,
            scn,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            date(2024, 1, 15),
        )
        for m, scn in enumerate([None, -(2**63), 0, 5, 2**63 - 1])
    ]
    table.upsert(make_df(spark, rows, SCHEMA), KEY_COLUMNS, ["commit_scn"])
    assert collect_sorted_tuples(table.read()) == rows
    assert table.read().rdd.getNumPartitions() > 1


def test_upsert_deduplicates_rows_inserted_by_task_retry(spark, table, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: [original_jdbc(*args) for _ in range(2)]
    )
    table.upsert(
        make_df(
            spark, [{"recid": "a", "v_m": 1, "banking_date": date(2024, 1, 15)}], SCHEMA
        ),
        KEY_COLUMNS,
        ["commit_scn"],
    )
    assert table.read().count() == 1


def test_create_statement_includes_primary_key_and_column_lengths(spark):
    schema = StructType.fromDDL(
        "recid string, commit_scn long, commit_action string, banking_date date"
    )
    assert create_statement("t", schema, SqlDialect(), ["recid", "banking_date"]) == (
        'CREATE TABLE "T" ("RECID" VARCHAR(200) NOT NULL, "COMMIT_SCN" BIGINT, "COMMIT_ACTION" VARCHAR(255), '
        '"BANKING_DATE" DATE NOT NULL, CONSTRAINT "T_PK" PRIMARY KEY ("RECID", "BANKING_DATE"))'
    )
    assert '"RECID" VARCHAR2(200 CHAR), "COMMIT_SCN" NUMBER(19)' in create_statement(
        "t", schema, DIALECTS["oracle"]
    )


def test_merge_condition_placement_follows_dialect():
    args = "t", "s", ["id", "scn"], ["id"], ["scn"]
    assert 'WHEN MATCHED AND (s."SCN" > t."SCN"' in merge_statement(*args, SqlDialect())
    assert 'SET "SCN" = s."SCN" WHERE (s."SCN" > t."SCN"' in merge_statement(
        *args, DIALECTS["oracle"]
    )
