"""Extract cells from flat XML records: ``<row><c3>5.5</c3><c3 m="2" s="2">6</c3><c4/></row>``.

``from_xml`` is unsuitable for this source. It accepts text after the root, matches tags case-insensitively,
loses text around comments, cannot list tags outside its schema, and parses every element even
when a job reads only a few. Instead, each payload is normalized once by ``xml_form``, after which
cells can be extracted with a simple regex.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
)

from daybook.functions.arrays import let
from daybook.functions.cells import cell
from daybook.functions.text import null_if_empty
from daybook.functions.xml_form import unescape_xml


def scalar(normalized_xml: Column, tag: str) -> Column:
    """Return the text of ``tag`` at position (1, 1), or null if it is missing or empty."""
    start_tag = f"<{re.escape(tag)}>"
    return null_if_empty(
        unescape_xml(
            regexp_extract(normalized_xml, rf"{start_tag}(?<!\A{start_tag})([^<]*+)", 1)
        )
    )


def extract_elements(normalized_xml: Column, tags: Sequence[str]) -> Column:
    """Extract the unparsed elements for the given tags in one pass, e.g. ``c3 m="2" s="4">text``."""
    tag_pattern = "|".join(re.escape(tag) for tag in tags)
    return regexp_extract_all(
        normalized_xml,
        lit(rf"<(?!/)(?<!\A<)((?:{tag_pattern})(?: [^/>]*+)?+(?:>[^<]*+|/>))"),
        1,
    )


def cells(normalized_xml: Column, tags: Sequence[str]) -> Column:
    """Return a sorted array of cells for the given tags."""
    return sort_array(transform(extract_elements(normalized_xml, tags), cell_of))


def extract_other_tags(normalized_xml: Column, tags: Sequence[str]) -> Column:
    """Return the distinct tags of the root's children, excluding ``tags``."""
    exclude_pattern = "".join(rf"|{re.escape(tag)}[ />]" for tag in tags)
    return array_distinct(
        regexp_extract_all(
            normalized_xml, lit(rf"<(?<!\A<)(?!/{exclude_pattern})([^ />]++)"), 1
        )
    )


def cell_of(element: Column) -> Column:
    """Parse one element returned by :func:`extract_elements` into a cell."""

    def build_cell(tag_parts: Column) -> Column:
        m, s = (coalesce(get(tag_parts, i).try_cast("int"), lit(1)) for i in (1, 3))
        tag = substring_index(substring_index(tag_parts[0], " ", 1), "/", 1)
        return cell(m, s, tag, unescape_xml(substr(element, instr(element, ">") + 1)))

    start_tag = replace(substring_index(element, ">", 1), lit("'"), lit('"'))
    return let(split(start_tag, '"'), build_cell)
