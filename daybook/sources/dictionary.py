"""Read the field dictionary and other small job metadata tables."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from daybook.sources import schemas

# Declarations are used to build query plan expressions, so they are collected to the driver.
MAX_DECLARATIONS = 200_000


class DictionaryField(NamedTuple):
    """A field's name, its segment number in binary records and its tag in XML records."""

    name: str
    position: int
    xml_tag: str


Dictionary = Sequence[DictionaryField]


def read_dictionaries(spark: SparkSession, path: str) -> dict[str, Dictionary]:
    """Read a Parquet dictionary table and return its fields grouped by schema name."""
    dictionaries = defaultdict(list)
    rows = collect_declarations(
        spark.read.schema(schemas.DICTIONARY_SCHEMA).parquet(path)
    )
    for row in sorted(rows, key=lambda row: row.field_id):
        dictionaries[row.schema_name].append(
            DictionaryField(row.field_name, row.field_pos, row.xml_tag)
        )
    return dict(dictionaries)


def collect_declarations(df: DataFrame) -> list[Row]:
    """Collect a declarations table. Raises ``ValueError`` rather than truncating above ``MAX_DECLARATIONS`` rows."""
    rows = df.take(MAX_DECLARATIONS + 1)
    if len(rows) > MAX_DECLARATIONS:
        raise ValueError(
            f"a table of declarations may have at most {MAX_DECLARATIONS} rows"
        )
    return rows
