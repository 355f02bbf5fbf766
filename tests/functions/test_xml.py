"""Compare the XML parser with the standard library's ElementTree. The malformed documents are synthetic."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import struct, when

from daybook.functions import xml
from daybook.functions.arrays import let
from daybook.functions.xml_form import normalize_xml
from tests.support import evaluate_column_function

TAGS = ["a", "ab", "A", "a.b", "é"]
KNOWN = ["a", "ab", "a.b"]

WELL_FORMED = [
    "<row/>",
    "<row></row>",
    "<a><a>root and child share a name</a></a>",
    "<a/>",
    "<row><a/> <ab>after an empty element</ab></row>",
    "<row><a> padded </a><a m='2' s='3'>x</a><a s=\"2\" m=\"4\">y</a><a s='5'>z</a></row>",
    '<row><a m="1">explicit</a><ab m="1" s="1">ones</ab><ab m="10" s="1">ten</ab><ab m="1" s="11">eleven</ab></row>',
    '<row><a  m = "02"\n note="m=\'9\' >" >x</a ></row >\n',
    "<row id='1' xml:space='preserve'><a>&amp;lt; &lt;&gt;&quot;&apos;&#39;</a></row>",
    "<row><a>&#38;amp;&#x3C;&#0065;&#x1F600;&#xFEFF;</a></row>",
    "<row><a>one<!-- <a>hidden</a> -->two<![CDATA[<&amp;>]]>three<?note x?></a></row>",
    '\ufeff<?xml version="1.0"?>\n<!-- c --><!DOCTYPE row><row>loose<a>a>b ]] c</a>text</row><!-- d -->',
    "<row><a>line\r\nbreaks\r&#13;</a><A>upper</A><é>accent</é><a.b>dot</a.b><aXb>no dot</aXb></row>",
    "<row>"
    + "".join(f'<a m="{m}">{"&amp;x" * 50}</a>' for m in range(5000, 0, -1))
    + "</row>",
    "<row><a><![CDATA[" + "long] " * 20000 + "]]>" + "&#233;" * 5000 + "</a></row>",
]
MALFORMED = [
    "",
    " ",
    "text",
    "<row>",
    "<row><a>x</a></row",
    "<row><a>x</a></rox>",
    "<row><a>x</A></row>",
    "<row><a><a>x</a></row>",
    "<row/><row/>",
    "<row><a>x</a></row>junk",
    "<row><ab>R & D</ab><a>x</a></row>",
    "<row><a>&nbsp;</a></row>",
    "<row><a>&#0;</a></row>",
    "<row><a>&#xD800;</a></row>",
    "<row><a>&#99999999999;</a></row>",
    "<row><a>\x01</a></row>",
    "<row><a>\uffff</a></row>",
    "<row><a>]]></a></row>",
    '<row><a m="2" m="3">x</a></row>',
    '<row id="1" id="2"/>',
    '<row id="\x01"/>',
    "<row><a m=2>x</a></row>",
    "<row><a m=\"2'>x</a></row>",
    "<row><1a>x</1a></row>",
    "<row><!-- a -- b --></row>",
    ' <?xml version="1.0"?><row/>',
]


def parse_with_library(document):
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    cells = sorted(
        (int(child.get("m", 1)), int(child.get("s", 1)), child.tag, child.text or "")
        for child in root
    )
    scalar_value = next(
        (text for m, s, tag, text in cells if (m, s, tag) == (1, 1, "a") and text), None
    )
    unknown_tags = sorted({child.tag for child in root} - set(KNOWN))
    return [cell for cell in cells if cell[2] in KNOWN], scalar_value, unknown_tags


def parse_with_spark(spark, documents):
    def parse(normalized):
        extracted_cols = xml.scalar(normalized, "a"), xml.extract_other_tags(
            normalized, KNOWN
        )
        return when(
            normalized.isNotNull(),
            struct(xml.cells(normalized, KNOWN), *extracted_cols),
        )

    results = evaluate_column_function(
        spark, lambda document: let(normalize_xml(document), parse), documents
    )
    return [
        row and ([tuple(cell) for cell in row[0]], row[1], sorted(row[2]))
        for row in results
    ]


def random_document(rng):
    texts = [
        "",
        "x",
        " ",
        "\n",
        "é😀",
        ">",
        "'\"",
        "&amp;",
        "&#x3c;",
        "&#39;",
        "<![CDATA[&<]]>",
        "<!--c-->",
        ' m="2">',
    ]
    elements = []
    for tag, m, s in rng.sample(
        [(t, m, s) for t in TAGS for m in (1, 2, 10) for s in (1, 2, 11)],
        rng.randrange(8),
    ):
        quote = rng.choice("'\"")
        attributes = [
            f" {name}={quote}{n}{quote}"
            for name, n in (("m", m), ("s", s))
            if n > 1 or rng.random() < 0.1
        ]
        start_tag = tag + "".join(attributes[:: rng.choice([1, 1, 1, -1])])
        text = "".join(rng.choices(texts, k=rng.randrange(3)))
        elements.append(rng.choice([f"<{start_tag}/>", f"<{start_tag}>{text}</{tag}>"]))
    return f"<row>{rng.choice(['', '', ' ']).join(elements)}</row>"


def test_parses_well_formed_documents(spark):
    expected = [parse_with_library(document) for document in WELL_FORMED]
    assert None not in expected
    assert parse_with_spark(spark, WELL_FORMED) == expected


def test_malformed_documents_return_null(spark):
    assert [document for document in MALFORMED if parse_with_library(document)] == []
    results = parse_with_spark(spark, [None, *MALFORMED])
    assert [
        document for document, result in zip([None, *MALFORMED], results) if result
    ] == []


@pytest.mark.parametrize("damage", [None, "cut", "drop"])
def test_random_documents_match_elementtree(spark, damage):
    rng = random.Random(damage or "whole")
    documents = [random_document(rng) for _ in range(1500)]
    if damage:
        offsets = [
            rng.choice([i for i, char in enumerate(d) if char in "<>&;='\""])
            for d in documents
        ]
        documents = [
            d[:offset] + ("" if damage == "cut" else d[offset + 1 :])
            for d, offset in zip(documents, offsets)
        ]
    results = parse_with_spark(spark, documents)
    assert [
        d for d, result in zip(documents, results) if result != parse_with_library(d)
    ] == []


def test_rejects_nested_elements(spark):
    assert parse_with_spark(spark, ["<row><a><ab>x</ab></a></row>"]) == [None]


def test_rejects_invalid_cell_position_attributes(spark):
    invalid_documents = [
        '<row><a m="x">1</a></row>',
        '<row><a m="2" s="&#50;">1</a></row>',
        '<row><a m="0">1</a></row>',
    ]
    assert parse_with_spark(spark, invalid_documents) == [None] * 3
    assert parse_with_spark(spark, ['<row s="x"><a ms="x">1</a></row>']) == [
        ([(1, 1, "a", "1")], "1", [])
    ]


def test_declared_entities_are_never_expanded(spark):
    assert parse_with_spark(
        spark, ['<!DOCTYPE row [<!ENTITY e "x">]><row><a>&e;</a></row>']
    ) == [None]
