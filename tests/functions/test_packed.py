import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size

from daybook.functions import cells, packed
from tests.support import evaluate_column_function

PARTS = st.sampled_from(["1", "2", "0", "s", ":", "1:", "s2:", "_", "A", "null", " "])
PIECES = st.lists(PARTS, max_size=4).map("".join)
TEXTS = st.lists(
    st.lists(PIECES, min_size=1, max_size=6).map("#".join), min_size=60, max_size=60
)
property_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def reference_unpack(text):
    parsed_cells, m = [], None
    for token in text.split("#"):
        is_subvalue, index, value = re.fullmatch(
            r"(?:(s?)(\d{1,9}):)?(.*)", token
        ).groups()
        if is_subvalue:
            m, s = 1 if m is None else m, int(index)
        else:
            m, s = int(index) if index else (m or 0) + 1, 1
        parsed_cells.append((m, s, value))
    return parsed_cells


@property_settings
@given(texts=TEXTS)
def test_unpack_matches_reference_implementation(spark, texts):
    results = evaluate_column_function(spark, packed.unpack, texts)
    assert [[tuple(cell) for cell in result] for result in results] == [
        reference_unpack(text) for text in texts
    ]


def test_entries_skips_empty_values_and_flattens_subvalues(spark):
    cases = {
        "1:A#2:#3:C": ["A", "C"],
        "1:A#s2:B#2:C": ["A", "B", "C"],
        "2:B#1:A#1:A": ["B", "A", "A"],
        "1:10:30#2:11:45": ["10:30", "11:45"],
        "10:30#11:45": ["30", "45"],
        ":A#s:B": [":A", "s:B"],
        "": [],
        None: None,
    }
    assert evaluate_column_function(spark, packed.entries, cases) == list(
        cases.values()
    )


def test_cells_keeps_first_value_for_duplicate_position(spark):
    assert evaluate_column_function(
        spark, lambda text: packed.cells(text, "F").text, ["2:late#1:first#1:again"]
    ) == [["first", "late"]]


def test_pack_round_trips_with_custom_separator(spark):
    texts = ["1:A", "1:a#b|s2:B|3:|s2:C", "1:", None]
    assert (
        evaluate_column_function(
            spark, lambda text: cells.pack(packed.cells(text, "F", "|"), "|"), texts
        )
        == texts
    )


def test_pack_fills_missing_first_subvalue_with_empty_string(spark):
    assert evaluate_column_function(
        spark, cells.pack, [[(3, 2, "F", "C")]], cells.CELLS_TYPE
    ) == ["3:#s2:C"]


def test_inputter_history(spark):
    cases = {
        "1:11_ANN_OFS#2:12_BOB": "ANN BOB",
        "1:11_ANN#2:SYS#3:13_CY": "ANN CY",
        "1:11_ANN#2:SYS": "ANN null",
        "1:1_Xnull#2:2_B": "XB",
        "": "null",
        None: None,
        "#".join(["1_USER"] * 1000): ("USER " * 1000)[:4000],
    }
    assert evaluate_column_function(spark, packed.inputter_history, cases) == list(
        cases.values()
    )


def test_align_by_position_does_not_truncate_large_lists(spark):
    def count_aligned_rows(text):
        extractors = {"text": cells.FieldExtractor("F", cells.subvalue_text)}
        return array_size(
            cells.align_by_position(packed.cells(text, "F"), {}, extractors)
        )

    assert evaluate_column_function(
        spark, count_aligned_rows, ["#".join(["a#s2:b"] * 100_000)]
    ) == [200_000]
