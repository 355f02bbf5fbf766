"""Test reports on small change feeds against hand-computed expected rows. Malformed values are synthetic.

Unless a test says otherwise, commit numbers up to 100 get the banking date 15 January and higher ones 16 January.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from daybook.jobs import history, quality, warehouse
from daybook.jobs.bank import ACCOUNTS, COLLATERAL, ENTRIES, FEEDS, RATES
from daybook.sources import schemas
from tests.support import change, collect_sorted_tuples, make_control_row

OLD_DAY = date(2024, 1, 15)
NEW_DAY = date(2024, 1, 16)
FIELDS = {
    "ACCOUNT": ["CURRENCY", "WORKING_BALANCE", "CATEGORY", "OPENING_DATE", "DATE_TIME"],
    "CREDIT_RATE": ["CR_BASIC_RATE", "CR_LIMIT_AMT"],
    "COLLATERAL": ["NOMINAL_VALUE", "ACCOUNT_NO", "SHARE_PCT"],
}


def pos(number):
    return f"{number:020d}"


def xml(**fields):
    """Build an XML record from field names and their ``|``-delimited values."""
    cells = [
        (name.upper(), m, text)
        for name, values in fields.items()
        for m, text in enumerate(values.split("|"), 1)
    ]
    return (
        "<row>"
        + "".join(f'<{tag} m="{m}">{text}</{tag}>' for tag, m, text in cells)
        + "</row>"
    )


def make_blob(*segments):
    return b"\xfe".join(segment.encode().replace(b"|", b"\xfd") for segment in segments)


@pytest.fixture
def report(spark, tmp_path):
    def write_table(name, rows, schema):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            tmp_path / f"{name}.parquet",
        )

    def run_report(
        job,
        *args,
        accounts=(),
        rates=(),
        collateral=(),
        entries=(),
        control=(make_control_row(),),
    ):
        for (name, payload_type), changes in zip(
            FEEDS.items(), (accounts, rates, collateral, entries), strict=True
        ):
            write_table(name, changes, schemas.change_schema(payload_type))
        write_table("cob_control", control, schemas.CONTROL)
        field_specs = [
            (schema, name, n)
            for schema, names in FIELDS.items()
            for n, name in enumerate(names, 1)
        ]
        dictionary = [
            {
                "field_id": i,
                "schema_name": schema,
                "field_name": name,
                "field_pos": n,
                "xml_tag": name,
            }
            for i, (schema, name, n) in enumerate(field_specs)
        ]
        write_table("field_dictionary", dictionary, schemas.DICTIONARY_SCHEMA)
        return collect_sorted_tuples(job(spark, str(tmp_path), *args))

    return run_report


def test_pledges_as_of_date(report):
    changes = [
        # The change that removes B has no company lookup key and is dropped. The next change also omits B.
        change(1, make_blob("", "A|B"), scn=1),
        change(2, make_blob("", "A"), scn=2, lookup_key=None),
        change(3, make_blob("", "A", "50"), scn=3),
        # An older, late-arriving change is assigned to the next banking date.
        change(4, make_blob("", "C"), recid="R2", scn=5),
        change(
            5,
            make_blob("", "D|E"),
            recid="R2",
            scn=4,
            current_ts="2024-01-17 09:00:00.000000",
        ),
        change(6, make_blob("", "|F", "10|20"), recid="R3", scn=6),
        change(7, make_blob("", "G"), recid="R4", scn=7),
        change(8, None, recid="R4", op_type="D"),
        change(
            9,
            make_blob("", "H"),
            recid="R3",
            scn=201,
            current_ts="2024-01-17 09:00:00.000000",
        ),
    ]
    banking_dates = {"today": "20240117", "last_working_day": "20240116"}
    next_close = make_control_row(
        2, commit_scn=200, valid_from=datetime(2024, 1, 17), **banking_dates
    )
    assert report(
        warehouse.pledges_as_of_date,
        NEW_DAY,
        collateral=changes,
        control=[make_control_row(), next_close],
    ) == [
        ("R1", 1, "A", Decimal(50), 3, OLD_DAY),
        ("R2", 1, "C", None, 5, OLD_DAY),
        ("R3", 2, "F", Decimal(20), 6, OLD_DAY),
    ]


def test_applicable_rate_tier(report):
    balances = {"A": "100", "B": "100.01", "C": "n/a", "D": "5", "E": "9"}
    accounts = [
        change(n, xml(working_balance=balance), recid=recid)
        for n, (recid, balance) in enumerate(balances.items())
    ]
    multi_tier = xml(cr_basic_rate="1|2|3", cr_limit_amt="50|100|")
    single_tier = xml(cr_basic_rate="9", cr_limit_amt="1")
    rate_payloads = {
        "A-20240325": multi_tier,
        "A-20240326": single_tier,
        "A-20240101": single_tier,
        "B-20240101": multi_tier,
    }
    rate_payloads |= {
        "B-20240230": single_tier,
        "C-20240101": multi_tier,
        "D-20240101": multi_tier,
        "E-20240101": single_tier,
    }
    rates = [
        change(n, payload, recid=recid)
        for n, (recid, payload) in enumerate(rate_payloads.items())
    ]
    rates.append(change(20, multi_tier, recid="D-20240101", op_type="D"))
    assert report(history.applicable_rate_tier, accounts=accounts, rates=rates) == [
        ("A", Decimal(100), "A-20240325", 2, Decimal(100), "2"),
        ("B", Decimal("100.01"), "B-20240101", 3, None, "3"),
        ("C", None, "C-20240101", None, None, None),
        ("D", Decimal(5), None, None, None, None),
        ("E", Decimal(9), "E-20240101", None, None, None),
    ]


def test_collateral_coverage(report):
    collateral = [
        change(1, make_blob("999", "Z", "100"), scn=1),
        change(2, make_blob("0.01", "A|A||B", "33.33|50|10|x")),
        change(3, make_blob("200", "A", "25"), recid="R2"),
        change(4, make_blob("500", "A", "100"), recid="R3", op_type="D"),
    ]
    accounts = [change(1, xml(working_balance="7"), recid="A")]
    accounts.append(change(2, xml(working_balance="8"), recid="B", op_type="D"))
    assert report(
        history.collateral_cover, accounts=accounts, collateral=collateral
    ) == [
        ("A", 3, 2, Decimal("50.008333"), True, Decimal(7)),
        ("B", 1, 1, Decimal(0), False, None),
    ]


def test_daily_balance_totals(report):
    accounts = [
        change(1, xml(currency="EUR", working_balance="1"), recid="carried", scn=1),
        change(2, xml(currency="EUR", working_balance="10"), recid="carried", scn=2),
        change(3, xml(currency="EUR", working_balance="200"), recid="moved", scn=3),
        change(4, xml(currency="USD", working_balance="n/a"), recid="moved"),
        change(5, xml(currency="CHF", working_balance="3000"), recid="closed", scn=4),
        change(
            6, xml(currency="CHF", working_balance="3000"), recid="closed", op_type="D"
        ),
        change(7, xml(working_balance="5"), recid="no currency"),
    ]
    assert report(history.daily_balance_totals, accounts=[*accounts, accounts[1]]) == [
        (OLD_DAY, "CHF", 1, 1, Decimal(3000)),
        (OLD_DAY, "EUR", 2, 2, Decimal(210)),
        (NEW_DAY, "EUR", 1, 0, Decimal(10)),
        (NEW_DAY, "USD", 1, 1, Decimal(0)),
    ]


def test_misdated_changes(report):
    # Close of business committed at SCN 200, but its control row arrived an hour after the changes delivered at 10:30.
    late_close = make_control_row(
        2, commit_scn=200, today="20240119", valid_from=datetime(2024, 1, 15, 11, 30)
    )
    correctly_dated = change(4, None, scn=202, current_ts="2024-01-15 11:30:00.000000")
    accounts = [
        change(1, None, scn=200),
        *[change(2, None, scn=201)] * 2,
        change(3, None, scn=None),
        correctly_dated,
    ]
    assert report(
        quality.misdated_changes,
        accounts=accounts,
        control=[make_control_row(), late_close],
    ) == [(pos(2), "R1", "L1", 201, NEW_DAY, date(2024, 1, 19), -3)]


def test_close_window_activity(report):
    hours = [datetime(2024, 1, 15, hour) for hour in (10, 11, 12, 13)]
    flags = (False, True, None, False)
    control = [
        make_control_row(n, is_cob_completed=flag, valid_from=hour)
        for n, (flag, hour) in enumerate(zip(flags, hours))
    ]
    accounts = [
        *[change(1, None, op_ts="2024-01-15 10:00:00.000000")] * 2,
        change(2, None, op_type="D"),
        change(3, None, recid=None),
        change(4, None, op_ts="2024-01-15 11:00:00.000000"),
        change(5, None, op_ts="2024-01-15 10:30"),
        change(6, None, lookup_key="L2"),
    ]
    assert report(
        quality.close_window_activity, accounts=accounts, control=control
    ) == [
        (0, "L1", hours[0], hours[1], 3, 1, 1),
        (3, "L1", hours[3], None, 0, 0, 0),
    ]


def test_load_reconciliation(report):
    duplicates = [change(1, None, recid=None, lookup_key="L2")] * 3
    unmatched = [change(2, None, current_ts="2023-12-31 23:59:59.999999")]
    rejected = [
        change(3, None, recid="x" * 201),
        change(4, None, recid=None),
        change(5, None, op_type="U" * 256),
    ]
    versions = [change(6, None), change(7, None, op_type="D"), change(8, None, scn=100)]
    versions.append(change(9, None, recid="x" * 200))
    assert report(
        quality.load_reconciliation,
        accounts=[*duplicates, *unmatched, *rejected, *versions],
    ) == [
        (ACCOUNTS, 11, 2, 2, 3, 1, 3, 1),
        *[(feed, 0, 0, 0, 0, 0, 0, 0) for feed in (COLLATERAL, ENTRIES, RATES)],
    ]


def test_transaction_summary(report):
    accounts = [
        *[change(1, None, scn=9)] * 2,
        change(2, None, scn=10, op_type="D"),
        change(3, None, xid=None),
    ]
    entries = [
        change(1, None, scn="x", current_ts="2024-01-16 00:00:00.000000"),
        change(2, None, recid=None, scn=None, current_ts="soon", xid="x1"),
    ]
    assert report(quality.transaction_summary, accounts=accounts, entries=entries) == [
        ("X1", 3, 2, 2, 1, 10, datetime(2024, 1, 15, 10, 30, 2), datetime(2024, 1, 16)),
        ("x1", 1, 1, 0, 0, None, None, None),
    ]


def test_field_profile(report):
    accounts = [
        *[change(1, xml(currency="é😀|", category="20240229||1.5e1"))] * 2,
        change(2, xml(category="20230229")),
    ]
    rows = report(
        quality.field_profile,
        accounts=accounts,
        collateral=[change(1, b"\xfe\xfcA\xfc\xff", op_type="D")],
    )
    assert [row for row in rows if row[2]] == [
        (ACCOUNTS, "CATEGORY", 2, 3, 3, 1, 3, 1, 8, "VM"),
        (ACCOUNTS, "CURRENCY", 1, 1, 0, 0, 1, 1, 2, "SV"),
        (COLLATERAL, "ACCOUNT_NO", 1, 1, 0, 0, 1, 2, 1, "VS"),
    ]
    assert [row[2:] for row in rows if not row[2]] == [
        (0, 0, 0, 0, None, None, None, None)
    ] * 7


def test_dictionary_drift(report):
    accounts = [
        *[
            change(
                1,
                '<row><new/><new m="2">x</new><currency>EUR</currency></row>',
                scn=None,
            )
        ]
        * 2,
        change(2, "<row><new/></row>", scn=9),
        change(3, "<row><new/></row>", scn=10),
        change(4, "<row><cut/>"),
    ]
    collateral = [change(1, make_blob("1", "", "", "", "x", ""))]
    assert report(
        quality.dictionary_drift, accounts=accounts, collateral=collateral
    ) == [
        (ACCOUNTS, "currency", 1, None, None),
        (ACCOUNTS, "new", 3, 9, 10),
        (COLLATERAL, "5", 1, 101, 101),
    ]


def test_separator_collisions(report):
    accounts = [
        *[change(1, xml(currency="a#b#|#", category="#"))] * 2,
        change(2, xml(currency="&#94;", unknown="~")),
    ]
    rows = report(
        quality.separator_collisions,
        accounts=accounts,
        collateral=[change(1, make_blob("*"))],
    )
    assert [row for row in rows if not row[-1]] == [
        (ACCOUNTS, "#", 3, 1, 2, False),
        (ACCOUNTS, "^", 1, 1, 1, False),
        (COLLATERAL, "*", 1, 1, 1, False),
    ]
    assert [row[2:] for row in rows if row[-1]] == [(0, 0, 0, True)] * 12


def test_entry_list_deltas(report):
    entries = [
        *[change(1, make_blob("b", "", "A", "b") + b"\xfe\xff", scn=10)] * 2,
        change(2, make_blob("a", "b"), scn=9),
        change(3, make_blob("b"), scn=10, op_type="D"),
        change(4, make_blob("z"), recid=None),
    ]
    assert report(history.entry_list_deltas, entries=entries) == [
        (pos(1), "R1", 10, "A", "ADDED"),
        (pos(1), "R1", 10, "a", "REMOVED"),
        (pos(2), "R1", 9, "a", "ADDED"),
        (pos(2), "R1", 9, "b", "ADDED"),
        (pos(3), "R1", 10, "A", "REMOVED"),
        (pos(3), "R1", 10, "b", "REMOVED"),
    ]


def test_stale_live_positions(report):
    three_tiers = xml(cr_basic_rate="1|2|3")
    one_tier = xml(cr_limit_amt="1")
    rates = [
        change(1, three_tiers),
        change(2, xml(cr_basic_rate="1|2")),
        change(3, one_tier),
    ]
    rates += [
        change(4, xml(cr_basic_rate="1|2"), recid="R2"),
        change(5, None, recid="R2", op_type="D"),
    ]
    rates += [
        change(6, three_tiers, recid="other day", scn=1),
        change(7, one_tier, recid="other day"),
    ]
    assert report(quality.stale_live_positions, rates=rates) == [
        ("R1", NEW_DAY, 2, pos(2), pos(3), "SHRUNK"),
        ("R1", NEW_DAY, 3, pos(1), pos(3), "SHRUNK"),
        ("R2", NEW_DAY, 2, pos(4), pos(5), "DELETED"),
    ]


def test_out_of_order_changes(report):
    accounts = [
        change(n, None, scn=scn) for n, scn in enumerate([10, 10, 8, 9, None, 11])
    ]
    accounts += [
        accounts[2],
        change(7, None, recid=None, scn=50),
        change(8, None, recid=None, scn=1),
    ]
    assert report(
        quality.out_of_order_changes, accounts=accounts, rates=[change(9, None, scn=1)]
    ) == [
        (ACCOUNTS, pos(2), "R1", 8, 10),
        (ACCOUNTS, pos(3), "R1", 9, 10),
    ]


def test_conversion_failures(report):
    valid = xml(
        category=" +7 ",
        working_balance="1.005",
        opening_date="|bad",
        date_time="2402291030",
    )
    invalid = xml(
        category="2147483648",
        working_balance="1,000",
        opening_date="20230229",
        date_time=" 2402291030",
    )
    accounts = [
        change(1, valid, scn=""),
        *[change(2, invalid)] * 2,
        change(3, invalid[:-1], scn="1.0", op_ts="2024-01-15"),
    ]
    assert [
        (row[0], *row[2:])
        for row in report(quality.conversion_failures, accounts=accounts)
    ] == [
        (pos(2), "CATEGORY", "2147483648"),
        (pos(2), "DATE_TIME", " 2402291030"),
        (pos(2), "OPENING_DATE", "20230229"),
        (pos(2), "WORKING_BALANCE", "1,000"),
        (pos(3), "OP_TS", "2024-01-15"),
        (pos(3), "SCN", "1.0"),
    ]
