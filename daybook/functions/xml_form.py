"""Validate that a payload is a well-formed, flat XML record, and convert it to *normalized form*.

In normalized form the root comes first, a cell at (1, 1) has no attributes, other cells have ``m="N"`` or
``m="N" s="N"``, and text contains no markup except standard entities. Nearly all payloads arrive in this
form and need only one regex match. The rest are validated against the full grammar and rewritten.

Quantifiers are possessive (``*+``), so matching takes linear time and the stack does not grow with payload length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    conv,
    decode,
    forall,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    unhex,
    when,
)

from daybook.functions.arrays import let

# Attributes holding a cell's value index and sub-value index.
POSITION_ATTRIBUTES = ("m", "s")

# References allowed in normalized XML, in the order they are unescaped.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&amp;": "&",
}

# List control characters individually: Java matches a list with a lookup table, and ranges are ten times slower.
_FORBIDDEN_CHARS = (
    "".join(rf"\x{code:02X}" for code in range(32) if chr(code) not in "\t\n\r")
    + r"\uFFFE-\uFFFF"
)

# Regex fragments for the XML 1.0 grammar. PI stands for processing instruction.
_SPACE = r"[ \t\r\n]"
_EQUALS = rf"{_SPACE}*+={_SPACE}*+"
_NAME = r"(?:(?!\d)\w|:|\p{L})(?:\w++|[-.:·]|\p{L}|\p{M}|\p{N})*+"
_REFERENCE = r"&(?:amp|lt|gt|quot|apos|#\d++|#x\p{XDigit}++);"
_QUOTED = rf"""(?:"(?:[^<&"{_FORBIDDEN_CHARS}]++|{_REFERENCE})*+"|'(?:[^<&'{_FORBIDDEN_CHARS}]++|{_REFERENCE})*+')"""
_ATTRIBUTE = rf"{_SPACE}++{_NAME}{_EQUALS}{_QUOTED}"
_NUMBER = rf"""{_EQUALS}["'][\s+0]*+(\d++)\s*+["']"""
_CDATA = r"<!\[CDATA\[(?s:.*?)\]\]>"
_COMMENT_OR_PI = (
    rf"<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?]){_NAME}(?:{_SPACE}(?s:.*?))?\?>"
)
_DECLARATION = rf"<\?xml{_SPACE}++version[^?]*+\?>"
_DOCTYPE = rf"<!DOCTYPE{_SPACE}[^\[>]*+(?:\[[^\]]*+\]{_SPACE}*+)?>"

# Normalization tokenizes the document, adds both m and s to every start tag, then drops the redundant attributes.
_TAG = rf"""<(?![!?])(?:[^>"']++|{_QUOTED})*+>"""
_TOKEN = rf"(?:[^<&]++|{_TAG})++|{_REFERENCE}|{_CDATA}|{_COMMENT_OR_PI}|{_DECLARATION}|{_DOCTYPE}"
_REDUNDANT_MARKUP = r'\A[^<]++|(<[^ <>]++)(?: m="1?"|( m="\d++")) s="1?"'


def _attributes_pattern(group_name: str) -> str:
    """Build a regex for zero or more unique attributes. The ``group_name`` capture group detects duplicates."""
    duplicate = rf"(?:{_ATTRIBUTE})*?{_SPACE}++\k<{group_name}>{_EQUALS}"
    return rf"(?:{_SPACE}++(?<{group_name}>{_NAME}){_EQUALS}{_QUOTED}(?!{duplicate}))*+{_SPACE}*+"


def _element_pattern(group_name: str, content: str) -> str:
    """Build a regex for an element with any amount of ``content``. The end tag backreferences ``group_name``."""
    return rf"<(?<{group_name}>{_NAME}){_attributes_pattern(group_name + 'Attribute')}(?:/>|>(?:{content})*+</\k<{group_name}>{_SPACE}*+>)"


def _well_formed_pattern(m: str, s: str) -> str:
    """Build a regex for a well-formed, flat document: a root with text-only children whose positions are numeric."""
    content = rf"[^<&\]]++|\](?!\]>)|{_REFERENCE}|{_CDATA}|{_COMMENT_OR_PI}"
    invalid_position = (
        rf"<{_NAME}(?:{_ATTRIBUTE})*?{_SPACE}++(?:{m}|{s})(?={_EQUALS})(?!{_NUMBER})"
    )
    root = _element_pattern(
        "root", f"(?!{invalid_position}){_element_pattern('child', content)}|{content}"
    )
    ignorable = rf"(?:{_SPACE}++|{_COMMENT_OR_PI})*+"
    return rf"\A(?=[^{_FORBIDDEN_CHARS}]*+\z)\uFEFF?+(?:{_DECLARATION})?+{ignorable}(?:{_DOCTYPE}{ignorable})?+{root}{ignorable}\z"


def _normalized_pattern(m: str, s: str) -> str:
    """Build a regex for a normalized document. The position lookaheads reject m="1" on its own and any s="1"."""
    number = r"""(?:"(?!0)\d++"|'(?!0)\d++')"""
    position = rf"(?: {m}=(?!.1\b.[/>]){number}(?: {s}=(?!.1\b){number})?+)?+"
    char_data = rf"[^<>&\r{_FORBIDDEN_CHARS}]*+"
    text = rf"{char_data}(?:(?=&)(?:{'|'.join(_ENTITIES)}){char_data})*+"
    cell = rf"<(?<child>(?!\d)\w++){position}(?:>{text}</\k<child>>|/>)"
    return r"\A" + _element_pattern("root", rf"{cell}|{_SPACE}++") + rf"{_SPACE}*+\z"


def _start_tag_pattern(m: str, s: str) -> str:
    """Build a regex for a start tag, capturing its name, m, s and the slash of a self-closing element."""
    return rf"<({_NAME})(?:{_SPACE}++(?:{m}{_NUMBER}|{s}{_NUMBER})|{_ATTRIBUTE})*+{_SPACE}*+(/?)>"


def normalize_xml(
    payload: Column, attributes: tuple[str, str] = POSITION_ATTRIBUTES
) -> Column:
    """Return the normalized payload, or null if it is null, empty, malformed or not flat."""
    m, s = map(re.escape, attributes)
    normalized = _normalize_payload(payload, _start_tag_pattern(m, s))
    return when(payload.rlike(_normalized_pattern(m, s)), payload).when(
        payload.rlike(_well_formed_pattern(m, s)), normalized
    )


def unescape_xml(text: Column) -> Column:
    """Unescape the entities in text extracted from normalized XML."""
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def _normalize_payload(payload: Column, start_tag_pattern: str) -> Column:
    """Normalize a well-formed payload, returning null if it references a character that XML forbids."""
    tokens = regexp_extract_all(regexp_replace(payload, r"\r\n?", "\n"), lit(_TOKEN), 0)
    joined = let(
        transform(tokens, lambda token: _normalize_token(token, start_tag_pattern)),
        lambda normalized: when(
            forall(normalized, lambda token: token.isNotNull()),
            array_join(normalized, ""),
        ),
    )
    return regexp_replace(joined, _REDUNDANT_MARKUP, "$1$2")


def _normalize_token(token: Column, start_tag_pattern: str) -> Column:
    return (
        when(token.startswith("&#"), _escape_xml(_decode_char_reference(token)))
        .when(
            token.startswith("<![CDATA["),
            _escape_xml(regexp_extract(token, r"(?s)\A.{9}(.*).{3}\z", 1)),
        )
        .when(token.rlike(r"\A<[!?]"), "")
        .otherwise(regexp_replace(token, start_tag_pattern, '<$1 m="$2" s="$3"$4>'))
    )


def _decode_char_reference(reference: Column) -> Column:
    """Decode a reference such as ``&#233;`` or ``&#xE9;``, returning null if XML forbids the character."""
    digits = regexp_extract(reference, r"\A&#x?0*(\w{1,7});", 1)
    code_point = (
        when(reference.startswith("&#x"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )

    def decode_code_point(code: Column) -> Column:
        is_allowed = (
            code.isin(9, 10, 13)
            | code.between(0x20, 0xD7FF)
            | code.between(0xE000, 0xFFFD)
        )
        is_allowed |= code.between(0x10000, 0x10FFFF)
        return when(
            is_allowed,
            decode(unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32"),
        )

    return let(code_point, decode_code_point)


def _escape_xml(text: Column) -> Column:
    return replace(replace(text, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))
