"""Daybook: load core-banking change data capture (CDC) feeds into dated warehouse tables with Spark."""

from daybook.fields import DeclarationError, Field, Level, SqlColumn, call
from daybook.functions.binary import Marks
from daybook.operators.control import Control, Dating
from daybook.operators.records import BinaryRecord, PackedRecord, SegmentList, XmlRecord
from daybook.plans.backfill import Backfill
from daybook.plans.job import Job
from daybook.plans.load import WarehouseLoad
from daybook.runtime.session import build_session
from daybook.sinks.batches import BatchFolder
from daybook.sinks.database import DatabaseTable
from daybook.sinks.log import KeyedLog
from daybook.sinks.table import ParquetTable
from daybook.sources.changes import read_changes, stream_changes
from daybook.sources.dictionary import DictionaryField, read_dictionaries
from daybook.sources.schemas import PayloadKind

__all__ = [
    "Backfill",
    "BatchFolder",
    "BinaryRecord",
    "Control",
    "DatabaseTable",
    "Dating",
    "DeclarationError",
    "DictionaryField",
    "Field",
    "Job",
    "KeyedLog",
    "Level",
    "Marks",
    "PackedRecord",
    "ParquetTable",
    "PayloadKind",
    "SegmentList",
    "SqlColumn",
    "WarehouseLoad",
    "XmlRecord",
    "build_session",
    "call",
    "read_changes",
    "read_dictionaries",
    "stream_changes",
]
