"""Record formats that extract named fields from the payload of a change."""

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline_outer,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    sort_array,
    split,
    transform,
    when,
)

from daybook.fields import SEGMENT
from daybook.functions import binary, cells, packed, xml
from daybook.functions.arrays import let, evaluate_once
from daybook.functions.binary import Marks
from daybook.functions.cells import LIST_SEPARATOR
from daybook.functions.text import null_text, try_decode_utf8
from daybook.functions.xml_form import POSITION_ATTRIBUTES, normalize_xml
from daybook.sources.dictionary import Dictionary
from daybook.sources.schemas import PAYLOAD, PayloadKind

LIST_SUFFIX = "_multivalue"
SEGMENT_NO = "_segment_no"

_DECODED = "_decoded"


class Record(ABC):
    """Base class for record formats. Its column expressions apply to DataFrames returned by :meth:`decode`."""

    payload_kind: PayloadKind | None = None

    @property
    @abstractmethod
    def places(self) -> dict[str, str]:
        """Mapping from each known field name to its location in the payload (a cell's ``place``)."""

    @abstractmethod
    def _cells_at(self, locations: Sequence[str]) -> Column:
        """Return the sorted cells at one or more payload locations."""

    def decode(self, changes: DataFrame) -> DataFrame:
        """Apply the per-change decoding shared by all fields."""
        return changes

    def cells(self, names: Iterable[str] | None = None) -> Column:
        """Return the sorted cells of the given fields (all by default); null or empty if there are none."""
        field_names = self.places if names is None else names
        locations = sorted(
            {self.places[name] for name in field_names if name in self.places}
        )
        return self._cells_at(locations) if locations else cells.empty_cells()

    def names_at(self, location: Column) -> Column:
        """Return the field names at a location. A dictionary may map several names to the same location."""
        names_by_location = defaultdict(list)
        for name, field_location in self.places.items():
            names_by_location[field_location].append(name)
        return from_json(
            lit(json.dumps(names_by_location)), "map<string,array<string>>"
        )[location]

    def scalar(self, name: str) -> Column:
        """Return the field's first value, or null if it is missing or empty."""
        return cells.scalar(self.cells([name]))

    def entries(self, name: str) -> Column:
        """Return the field's non-empty values, or null if it has no cells."""
        return cells.entries(self.cells([name]))

    def packed(self, name: str) -> Column:
        """Return the whole field as a packed string, or null if it has no cells."""
        return cells.pack(self.cells([name]))


class PayloadRecord(Record):
    """Base class for raw payload formats whose fields are defined by a dictionary."""

    def __init__(self, dictionary: Dictionary) -> None:
        self.dictionary = dictionary

    def is_decodable(self) -> Column:
        """Return false if the payload is missing or completely unreadable."""
        return col(_DECODED).isNotNull()

    @abstractmethod
    def is_damaged(self) -> Column:
        """Return whether the payload is present but partially or completely unreadable."""

    @abstractmethod
    def unknown_places(self) -> Column:
        """Return the distinct payload locations that are not defined in the dictionary."""

    def lines(self) -> Column:
        """Serialize each cell to a string, which is far cheaper to shuffle and compare and preserves equality."""
        return transform(
            self.cells(), lambda c: concat_ws(" ", c.m, c.s, c.place, c.text)
        )

    def cell_of(self, line: Column) -> Column:
        """Deserialize one element of :meth:`lines` into a cell."""
        return let(
            split(line, " ", 4),
            lambda p: cells.cell(p[0].cast("int"), p[1].cast("int"), p[2], p[3]),
        )


class XmlRecord(PayloadRecord):
    """XML payloads with one child element per cell, located by tag and indexed by two position ``attributes``."""

    payload_kind = PayloadKind.TEXT

    def __init__(
        self, dictionary: Dictionary, attributes: tuple[str, str] = POSITION_ATTRIBUTES
    ) -> None:
        super().__init__(dictionary)
        self.attributes = attributes

    @cached_property
    def places(self) -> dict[str, str]:
        return {field.name: field.xml_tag for field in self.dictionary}

    def decode(self, changes: DataFrame) -> DataFrame:
        is_binary = dict(changes.dtypes)[PAYLOAD] == "binary"
        normalized = (
            normalize_xml(try_decode_utf8(col(PAYLOAD)), self.attributes)
            if is_binary
            else self._plain_form
        )
        return changes.withColumn(_DECODED, evaluate_once(normalized))

    def scalar(self, name: str) -> Column:
        return (
            xml.scalar(col(_DECODED), self.places[name])
            if name in self.places
            else null_text()
        )

    def is_damaged(self) -> Column:
        return coalesce(octet_length(PAYLOAD) > 0, lit(False)) & ~self.is_decodable()

    def unknown_places(self) -> Column:
        return xml.extract_other_tags(col(_DECODED), sorted(self.places.values()))

    def lines(self) -> Column:
        return xml.extract_elements(col(_DECODED), sorted(self.places.values()))

    def cell_of(self, line: Column) -> Column:
        return xml.cell_of(line)

    def _cells_at(self, locations: Sequence[str]) -> Column:
        return xml.cells(col(_DECODED), locations)

    @cached_property
    def _plain_form(self) -> Column:
        """The normalized XML expression, cached because streams reuse it in every micro-batch."""
        return normalize_xml(col(PAYLOAD), self.attributes)


class BinaryRecord(PayloadRecord):
    """Delimited binary payloads with one segment per field, located by segment number."""

    payload_kind = PayloadKind.BINARY

    def __init__(self, dictionary: Dictionary, delimiters: Marks | None = None) -> None:
        super().__init__(dictionary)
        self.marks = delimiters or Marks()

    @cached_property
    def places(self) -> dict[str, str]:
        return {field.name: str(field.position) for field in self.dictionary}

    def decode(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn(
            _DECODED, evaluate_once(binary.segments(col(PAYLOAD), self.marks.segment))
        )

    def scalar(self, name: str) -> Column:
        return (
            binary.scalar(self._segment(self.places[name]), self.marks)
            if name in self.places
            else null_text()
        )

    def is_damaged(self) -> Column:
        return binary.is_damaged(col(PAYLOAD), self.marks)

    def unknown_places(self) -> Column:
        populated_locations = transform(
            _DECODED, lambda segment, i: when(segment != "", (i + 1).cast("string"))
        )
        return array_except(
            populated_locations, array(null_text(), *map(lit, self.places.values()))
        )

    def _cells_at(self, locations: Sequence[str]) -> Column:
        arrays = [
            binary.cells(self._segment(loc), loc, self.marks) for loc in locations
        ]
        return arrays[0] if len(arrays) == 1 else sort_array(concat(*arrays))

    def _segment(self, location: str) -> Column:
        return get(_DECODED, int(location) - 1)


class SegmentList(Record):
    """Binary payloads that are flat lists. Decoding yields one row per segment, exposed as the ``SEGMENT`` field.

    Segments are numbered from 1 before empty ones are dropped. A change with no remaining segments
    yields a single row, numbered 0.
    """

    payload_kind = PayloadKind.BINARY

    def __init__(
        self, delimiter: str = Marks.segment, drop_empty: bool = False
    ) -> None:
        self.marks = Marks(segment=delimiter)
        self.drop_empty = drop_empty

    @property
    def places(self) -> dict[str, str]:
        return {SEGMENT: SEGMENT}

    def decode(self, changes: DataFrame) -> DataFrame:
        segments = col("_segments")
        segment_numbers = sequence(lit(1), array_size(segments))
        numbered_segments = arrays_zip(
            segment_numbers.alias(SEGMENT_NO), segments.alias(_DECODED)
        )
        if self.drop_empty:
            numbered_segments = F.filter(
                numbered_segments, lambda segment: segment[_DECODED] != ""
            )
        split_df = changes.withColumn(
            "_segments", binary.segments(col(PAYLOAD), self.marks.segment)
        )
        exploded_df = split_df.select(*changes.columns, inline_outer(numbered_segments))
        return exploded_df.withColumn(SEGMENT_NO, coalesce(SEGMENT_NO, lit(0)))

    def scalar(self, name: str) -> Column:
        """Return the segment as a string. Empty segments stay empty, and invalid UTF-8 becomes null."""
        return binary.decode_segment(col(_DECODED)) if name == SEGMENT else null_text()

    def size(self) -> Column:
        """Return the segment's length in bytes."""
        return coalesce(length(_DECODED), lit(0))

    def _cells_at(self, locations: Sequence[str]) -> Column:
        text = self.scalar(SEGMENT)
        return when(
            text.isNotNull(), array(cells.cell(lit(1), lit(1), lit(SEGMENT), text))
        )


class PackedRecord(Record):
    """An externally decoded stage that stores each field as a packed string in a ``name_multivalue`` column."""

    def __init__(self, columns: Iterable[str], separator: str = LIST_SEPARATOR) -> None:
        self.columns = [column for column in columns if column.endswith(LIST_SUFFIX)]
        self.separator = separator

    @cached_property
    def places(self) -> dict[str, str]:
        return {
            column.removesuffix(LIST_SUFFIX).upper(): column for column in self.columns
        }

    def entries(self, name: str) -> Column:
        """Return the field's non-empty values in source order, including duplicate positions."""
        return packed.entries(self._text(name), self.separator)

    def packed(self, name: str) -> Column:
        return replace(self._text(name), lit(self.separator), lit(LIST_SEPARATOR))

    def _cells_at(self, locations: Sequence[str]) -> Column:
        arrays = [
            coalesce(packed.cells(col(loc), loc, self.separator), cells.empty_cells())
            for loc in locations
        ]
        return sort_array(concat(*arrays))

    def _text(self, name: str) -> Column:
        return col(self.places[name]) if name in self.places else null_text()


class StagedRecord(Record):
    """The mapped stage published by this library for ``source``, read from its lossless ``cells`` column."""

    def __init__(self, source: Record) -> None:
        self.source = source

    @property
    def places(self) -> dict[str, str]:
        return self.source.places

    def decode(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn(_DECODED, cells.filter_scalars(col("cells")))

    def scalar(self, name: str) -> Column:
        if name not in self.places:
            return null_text()
        scalars = col(_DECODED)
        return get(
            scalars, array_position(scalars.place, self.places[name]).cast("int") - 1
        ).text

    def _cells_at(self, locations: Sequence[str]) -> Column:
        return F.filter("cells", lambda c: c.place.isin(*locations))


class StagedSegments(SegmentList):
    """The mapped stage published by this library for a :class:`SegmentList`, already exploded by segment."""

    def decode(self, changes: DataFrame) -> DataFrame:
        return changes.withColumn(SEGMENT_NO, col(PAYLOAD)["IDX"].cast("int"))

    def scalar(self, name: str) -> Column:
        return col(PAYLOAD)["VALUE"] if name == SEGMENT else null_text()


def staged_format(record: Record) -> Record:
    """Return the record format for reading the mapped stage of a feed in the given format."""
    return StagedSegments() if isinstance(record, SegmentList) else StagedRecord(record)
