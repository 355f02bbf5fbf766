"""Readers for the bank's Parquet tables, stored in one directory, and constants shared by the jobs."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.operators.control import Control, Dating
from daybook.operators.envelope import STAGE_COLUMNS, with_audit
from daybook.operators.records import (
    LIST_SUFFIX,
    BinaryRecord,
    PayloadRecord,
    XmlRecord,
)
from daybook.sources import schemas
from daybook.sources.changes import read_changes, repartition_if_few_splits, union_feeds
from daybook.sources.dictionary import (
    Dictionary,
    collect_declarations,
    read_dictionaries,
)
from daybook.sources.schemas import PAYLOAD, PayloadKind

ACCOUNTS = "account_changes"
RATES = "rate_changes"
COLLATERAL = "collateral_changes"
ENTRIES = "entry_changes"
TRANSFERS = "transfer_messages"

FEEDS = {
    ACCOUNTS: PayloadKind.TEXT,
    RATES: PayloadKind.TEXT,
    COLLATERAL: PayloadKind.BINARY,
    ENTRIES: PayloadKind.BINARY,
}
RECORD_FEEDS = (ACCOUNTS, RATES, COLLATERAL)
# Field dictionary schema name for each source with record payloads.
SCHEMA_NAMES = {
    ACCOUNTS: "ACCOUNT",
    RATES: "CREDIT_RATE",
    COLLATERAL: "COLLATERAL",
    TRANSFERS: "TRANSFER",
}
# Join key of each control table, matched against a change's lookup key.
CONTROL_KEYS = {"cob_control": "recid", "cob_priority": "rowkey"}
CUSTOMER_FIELDS = (
    "name",
    "street",
    "call_time",
    "doc_type",
    "doc_no",
    "doc_date",
    "inputter",
    "date_time",
)

MONEY_TYPE = "decimal(18,2)"
# Jobs use a fixed processing timestamp so that reruns produce identical rows.
RUN_TIMESTAMP = datetime(2024, 4, 1)

_CUSTOMER_STAGE_SCHEMA = ", ".join(
    [
        "msg_id bigint",
        *[
            f"{name} string"
            for name in (*STAGE_COLUMNS, *[f + LIST_SUFFIX for f in CUSTOMER_FIELDS])
        ],
    ]
)
_STORED_ACCOUNTS_SCHEMA = f"""
    recid string, customer string, currency string, working_balance {MONEY_TYPE}, commit_scn bigint, commit_action string,
    commit_ts timestamp_ntz, replicat_ts timestamp_ntz, stream_ts timestamp_ntz, time_update timestamp_ntz,
    banking_date date
"""


class BankTables:
    """Reads the tables in ``folder``, each with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def feed(self, name: str) -> DataFrame:
        """Read a raw change feed."""
        return read_changes(self.spark, self._path(name), FEEDS[name])

    def to_decode(self, name: str) -> DataFrame:
        """Read a raw change feed, repartitioned if it has few splits, for jobs that decode before any shuffle."""
        return repartition_if_few_splits(self.feed(name))

    def audited(self, name: str) -> DataFrame:
        """Read a change feed and add typed audit columns."""
        return with_audit(self.feed(name))

    def all_changes(self) -> DataFrame:
        """Union all four feeds, with audit columns, the feed name in ``feed`` and payloads cast to binary."""
        feeds = {
            name: self.feed(name).withColumn(PAYLOAD, col(PAYLOAD).cast("binary"))
            for name in FEEDS
        }
        return with_audit(union_feeds(feeds))

    def record(self, source: str) -> PayloadRecord:
        """Return the payload decoder for a source, configured with its field dictionary."""
        dictionary = self.dictionaries.get(SCHEMA_NAMES[source], ())
        return (
            BinaryRecord(dictionary)
            if FEEDS.get(source) is PayloadKind.BINARY
            else XmlRecord(dictionary)
        )

    def control(
        self, dating: Dating = Dating.CURRENT, table: str = "cob_control"
    ) -> Control:
        """Read a close-of-business control table. The table is reloaded on every call."""
        return Control(self._table(table, schemas.CONTROL), CONTROL_KEYS[table], dating)

    def messages(self, topic: str) -> DataFrame:
        """Read the raw transfer messages for a topic."""
        return self._table(TRANSFERS, schemas.MESSAGES_SCHEMA).where(
            col("topic") == topic
        )

    def customer_stage(self) -> DataFrame:
        """Read the customer changes published by another team's decoding stage."""
        return self._table("customer_mapped", _CUSTOMER_STAGE_SCHEMA)

    def stored_accounts(self) -> DataFrame:
        """Read the account warehouse table written by a previous loader."""
        return self._table("dw_account", _STORED_ACCOUNTS_SCHEMA)

    def requests(self) -> list[dict]:
        """Collect the user-defined job requests as dictionaries."""
        return [
            row.asDict(recursive=True)
            for row in collect_declarations(
                self._table("job_requests", schemas.REQUESTS_SCHEMA)
            )
        ]

    @cached_property
    def dictionaries(self) -> dict[str, Dictionary]:
        """Field dictionaries, keyed by schema name."""
        return read_dictionaries(self.spark, self._path("field_dictionary"))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
