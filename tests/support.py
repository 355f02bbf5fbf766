"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from daybook import Control, Dating, DictionaryField, PayloadKind
from daybook.sources import schemas

FIXED_TIMESTAMP = datetime(2024, 4, 1)
DICTIONARY = [
    DictionaryField(name, number, name)
    for number, name in enumerate(["NAME", "RATE", "FEE", "INPUTTER"], 1)
]


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_column_function(spark, function, values, dtype="string"):
    """Apply a Column function to each value and return the results in input order."""
    df = make_df(spark, list(enumerate(values)), f"i int, value {dtype}").repartition(2)
    return [
        row[1]
        for row in sorted(
            df.select("i", function(df.value)).collect(), key=lambda row: row[0]
        )
    ]


def change(pos, payload, recid="R1", scn=101, op_type="U", **overrides):
    """Build a raw change event for company L1."""
    return {
        "rowkey": recid,
        "lookup_key": "L1",
        "recid": recid,
        "src_table": "ACCOUNT",
        "scn": None if scn is None else str(scn),
        "op_type": op_type,
        "op_ts": "2024-01-15 10:30:00.123456",
        "current_ts": "2024-01-15 10:30:02.000000",
        "pos": f"{pos:020d}",
        "xid": "X1",
        "xmlrecord": payload,
        **overrides,
    }


def feed(spark, *changes):
    """Create a DataFrame of raw change events, using the binary schema if any payload is bytes."""
    is_binary = any(isinstance(row["xmlrecord"], bytes) for row in changes)
    return make_df(
        spark,
        changes,
        schemas.change_schema(PayloadKind.BINARY if is_binary else PayloadKind.TEXT),
    )


def make_control_row(update_id=1, **overrides):
    """Build a control row for company L1, whose close of business at SCN 100 rolled the date to 16 January."""
    return {
        "update_id": update_id,
        "rowkey": "L1",
        "recid": "L1",
        "is_cob_completed": True,
        "commit_scn": 100,
        "today": "20240116",
        "last_working_day": "20240115",
        "valid_from": datetime(2024, 1, 1),
        **overrides,
    }


def control(spark, *versions, dating=Dating.CURRENT, **options):
    """Build a control table from the given versions, defaulting to a single version."""
    return Control(
        make_df(spark, versions or [make_control_row()], schemas.CONTROL),
        dating=dating,
        **options,
    )


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def to_row_multiset(table):
    """Return an Arrow table's rows as a multiset, rounding floats to 12 significant digits."""
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet files in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=str)[:2]
    missing = sorted(expected_rows - actual_rows, key=str)[:2]
    assert not (extra or missing), f"\nextra   {extra}\nmissing {missing}"


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
