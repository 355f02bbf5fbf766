"""Generate small synthetic test tables in which nearly every row is an edge case.

Record IDs and commit numbers have low cardinality, so ties, deletes and re-inserts often coincide.
Each feed is skewed: one hot key accounts for a third of its rows.
"""

import json
import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from daybook.sources.schemas import ENVELOPE, PAYLOAD

START = datetime(2024, 3, 4)
ACCOUNT_IDS = [
    "79927398713",
    "18",
    "A",
    "A ",
    "a",
    "",
    "é😀",
    "😀" * 200,
    "x" * 201,
    *map(str, range(100, 112)),
]
TEXTS = [
    "",
    " ",
    "Ann",
    " Ann ",
    "ann",
    "a#b",
    "1:x",
    "s2:y",
    "R&D <1>",
    "&amp;",
    "null",
    "1_Xnull",
    "7_ANN_X",
    "_",
    "SYS",
]
TEXTS += ["a|b~", "^*", "Nguyễn 😀", 'it\'s "so"', "two\nlines\t", "\u00a0", "x" * 60]
NUMBERS = [
    "0",
    "-0.00",
    "12",
    " 12 ",
    "+7",
    "007",
    "1.005",
    "-1.005",
    ".5",
    "5.",
    "1e3",
    "1E-2",
    "999.995",
    "50",
    "33.33",
]
NUMBERS += [
    "1,000.00",
    "1d",
    "NaN",
    "Infinity",
    "1e400",
    "0x1F",
    "١٢",
    "\t1",
    "2147483648",
    "99999999999999999",
    "",
    "-",
]
DATES = [
    "20240229",
    "20230229",
    "20240310",
    "2024011",
    "202401150",
    " 20240115",
    "2024-01-15",
    "00010101",
    "00000101",
    "",
]
MINUTES = ["2403100230", "9901151030", "2413011030", "2401012400", "240101103", ""]
VALUES_BY_KIND = {
    "DATE_TIME": MINUTES,
    "DATE": DATES,
    "CURR_NO": [
        "1",
        "2",
        "3",
        "7",
        "4095",
        "4097",
        "-3",
        "2147483647",
        "-2147483648",
        "x",
    ],
    "MASTER_ACCOUNT": [*ACCOUNT_IDS, "nobody"],
    "ACCOUNT_NO": [*ACCOUNT_IDS, *map(str, range(200, 260))],
    "CURRENCY": ["USD", "USD", "USD", "usd", " EUR", ""],
    "CUSTOMER": ["1", "1", "1", "1 "],
    **dict.fromkeys(
        [
            "BAL",
            "RATE",
            "AMT",
            "AMOUNT",
            "VALUE",
            "PCT",
            "CATEGORY",
            "COLLATERAL_TYPE",
            "ONLY",
        ],
        NUMBERS,
    ),
}


def write_edge_case_tables(sample_dir, output_dir, seed=7, num_rows=260):
    """Write all job input tables, reusing the schemas, field dictionary and job requests from ``sample_dir``."""
    for name in ("field_dictionary", "job_requests"):
        shutil.copyfile(sample_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    generator = _TableGenerator(
        seed, pq.read_table(sample_dir / "field_dictionary.parquet").to_pylist()
    )
    rate_ids = [
        f"{a}-{d}"
        for a in ACCOUNT_IDS[:14]
        for d in ("20240325", "20240325-2", "20230101-x", "20240326")
    ]
    tables = {
        "account_changes": generator.feed(
            num_rows, ACCOUNT_IDS, lambda: generator.xml("ACCOUNT")
        ),
        "rate_changes": generator.feed(
            num_rows, [*rate_ids, "18", "-"], lambda: generator.xml("CREDIT_RATE")
        ),
        "collateral_changes": generator.feed(
            num_rows, ACCOUNT_IDS, generator.binary_record
        ),
        "entry_changes": generator.feed(num_rows, ACCOUNT_IDS, generator.binary_list),
        "transfer_messages": generator.messages(num_rows),
        "customer_mapped": generator.customers(num_rows),
        "dw_account": generator.stored_accounts(),
        "cob_control": generator.control(),
        "cob_priority": [row | {"recid": None} for row in generator.control()],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            rows, pq.read_schema(sample_dir / f"{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def avro_strings(values):
    """Encode nullable strings or bytes as a binary Avro record."""
    record = b""
    for value in values:
        if value is None:
            record += b"\x00"
            continue
        data = value.encode() if isinstance(value, str) else value
        record = record + b"\x02"
        zigzag_length = 2 * len(data)
        while zigzag_length > 127:
            record = record + bytes([zigzag_length % 128 + 128])
            zigzag_length = zigzag_length // 128
        record += bytes([zigzag_length]) + data
    return record


class _TableGenerator:
    def __init__(self, seed, dictionary):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.dictionary = dictionary

    def mostly(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.15 else default

    def time(self):
        return START + timedelta(
            days=self.random.randrange(20), minutes=self.pick([0, 150, 1140])
        )

    def time_text(self, timestamp):
        edge_cases = [
            None,
            "",
            "2024-03-10 02:30:00.000001",
            "2024-02-30 00:00:00.000000",
            "2024-03-05T01:00:00.000000",
        ]
        return self.mostly(
            f"{timestamp:%Y-%m-%d %H:%M:%S.%f}",
            *edge_cases,
            "1969-12-31 23:59:59.999999",
            "2024-03-05 01:00:00",
        )

    def feed(self, num_rows, recids, make_payload):
        changes = []
        for position in self.random.sample(range(10 * num_rows), num_rows):
            recid = self.pick(
                [recids[0], self.pick(recids), self.pick([*recids, None])]
            )
            commit_ts = self.time()
            scn = str(self.random.randrange(90, 120))
            changes.append(
                {
                    "rowkey": self.mostly(recid, None, ""),
                    "lookup_key": self.mostly(
                        self.pick(["L1", "L1", "L2", "L3"]),
                        None,
                        "",
                        "l1",
                        " L2 ",
                        "L9",
                    ),
                    "recid": recid,
                    "src_table": self.mostly("T", None, ""),
                    "scn": self.mostly(
                        scn,
                        None,
                        "",
                        " 099 ",
                        "1.0",
                        "-9223372036854775808",
                        "9223372036854775808",
                    ),
                    "op_type": self.mostly(
                        self.pick("IUUUUD"), None, "d", "D ", "U" * 255, "U" * 256
                    ),
                    "op_ts": self.time_text(commit_ts),
                    "current_ts": self.time_text(
                        commit_ts
                        + timedelta(seconds=self.pick([0, 1.5, 60, 300, -5, 86400]))
                    ),
                    "pos": f"{position:020d}",
                    "xid": self.mostly(f"x{self.random.randrange(40)}", None, ""),
                    PAYLOAD: make_payload(),
                }
            )
        return changes + self.random.choices(changes, k=num_rows // 6)

    def text(self, field):
        return self.pick(
            next(
                (texts for kind, texts in VALUES_BY_KIND.items() if kind in field),
                TEXTS,
            )
        )

    def fields(self, schema_name):
        return [row for row in self.dictionary if row["schema_name"] == schema_name]

    def xml(self, schema_name):
        elements = []
        fields = [
            (row["field_name"], row["xml_tag"]) for row in self.fields(schema_name)
        ] + [("", "c99"), ("", "C1")]
        for field, tag in self.mostly(fields, [], fields[:1]):
            extra_positions = self.random.sample(
                [(1, 2), (2, 1), (2, 3), (10, 1), (2000000000, 11)],
                self.pick([0, 0, 0, 1, 3]),
            )
            for m, s in self.mostly([(1, 1)], []) + extra_positions:
                quote = self.pick("\"'")
                attr_pairs = [
                    (name, n)
                    for name, n in (("m", m), ("s", s))
                    if n > 1 or self.mostly(False, True)
                ]
                attributes = "".join(
                    f" {name}={quote}{n}{quote}"
                    for name, n in self.mostly(attr_pairs, attr_pairs[::-1])
                )
                text = escape(
                    self.text(field),
                    self.mostly({}, {"#": "&#35;", "😀": "&#x1F600;", '"': "&quot;"}),
                )
                elements.append(
                    f"<{tag}{attributes}>{text}</{tag}>"
                    if text
                    else f"<{tag}{attributes}/>"
                )
        self.random.shuffle(elements)
        document = f'<row id="1">{self.mostly("", "\n ").join(elements)}</row>'
        malformed = [
            document[:-1],
            document[: len(document) // 2],
            document + "x",
            document.replace("</row>", "<c1></row>"),
        ]
        return self.mostly(
            document, None, "", " ", "<row/>", "<row><c9>R & D</c9></row>", *malformed
        )

    def piece(self, field):
        return self.mostly(
            self.text(field).encode(), b"", b"\xc3", b"O\xe1", b"\xed\xa0\x80"
        )

    def binary_record(self):
        def make_value(field):
            return b"\xfc".join(self.piece(field) for _ in range(self.mostly(1, 2, 3)))

        names = [row["field_name"] for row in self.fields("COLLATERAL")] + ["", ""]
        segments = [
            b"\xfd".join(make_value(name) for _ in range(self.pick([0, 1, 1, 2, 4])))
            for name in names
        ]
        return self.mostly(
            b"\xfe".join(segments[: self.pick([3, 13, 13, 13, 15])]),
            None,
            b"",
            b"\xfe",
            b"7\xfe\xfd",
        )

    def binary_list(self):
        entries = [
            b"",
            b"E1*1.005",
            b"E1*1.005",
            b"e1*x*r",
            b"*",
            b"E2",
            b"E3*2\xfd",
            b"\xff",
            "é*5".encode(),
            b" ",
        ]
        return self.mostly(
            b"\xfe".join(self.random.choices(entries, k=self.random.randrange(6))),
            None,
            b"\xfe\xfe",
        )

    def messages(self, num_rows):
        messages = []
        for offset, change in enumerate(
            self.feed(num_rows, ACCOUNT_IDS, lambda: self.xml("TRANSFER"))
        ):
            record = {
                name: change[name] for name in (*ENVELOPE[1:], PAYLOAD)
            } | self.mostly({}, {"pos": None})
            if offset % 2:
                value = b"\x00\x00\x00\x01\x02" + avro_strings(record.values())
                edge_cases = [
                    b"\x01" + value[1:],
                    value + b"\x00",
                    b"\x00" * 15,
                    b"\x00" * 14,
                    b"\x00" * 5 + b"\x04" * 10,
                ]
                edge_cases += [
                    b"\x00" * 5 + avro_strings([b"\xff", *[None] * 9]),
                    b"\x00" * 5 + b"\x02\x01" + b"\x00" * 9,
                ]
            else:
                sparse_record = {
                    name: text for name, text in record.items() if text is not None
                } | {"RECID": "other"}
                value = json.dumps(
                    self.pick([record, sparse_record]),
                    ensure_ascii=self.pick([True, False]),
                ).encode()
                edge_cases = [
                    value + b"x",
                    value + b"]",
                    value + b"," + value,
                    b" " + value + b"\n",
                    b"[" + value + b"]",
                ]
                edge_cases += [
                    b"{}",
                    b"null",
                    b'"text"',
                    b"{'recid': 'A'}",
                    b'{"recid": "\xff"}',
                ]
            key = change["rowkey"] and change["rowkey"].encode()
            messages.append(
                {
                    "msg_offset": offset // 3,
                    "topic": "transfer.avro" if offset % 2 else "transfer.json",
                    "msg_partition": offset % 3,
                    "msg_ts": self.time(),
                    "msg_key": self.mostly(key, b"\xff"),
                    "msg_value": self.mostly(
                        self.mostly(value, *edge_cases),
                        None,
                        b"",
                        value[:-1],
                        *edge_cases,
                    ),
                }
            )
        return messages

    def packed(self, field):
        prefixes = [
            "",
            "",
            "1:",
            "2:",
            "2:",
            "s2:",
            "s3:",
            "s1:",
            "0:",
            "s0:",
            ":",
            "s:",
            "007:",
            "999999999:",
            "1234567890:",
        ]
        return self.mostly(
            "#".join(
                self.pick(prefixes) + self.text(field)
                for _ in range(self.random.randrange(6))
            ),
            None,
        )

    def customers(self, num_rows):
        fields = [
            "name",
            "street",
            "call_time",
            "doc_type",
            "doc_no",
            "doc_date",
            "inputter",
            "date_time",
        ]
        column_mapping = {
            "rep_ts": "current_ts",
            "table_name": "src_table",
            "commit_scn": "scn",
            "commit_action": "op_type",
        }
        return [
            change
            | {"msg_id": msg_id}
            | {
                target_col: change[source_col]
                for target_col, source_col in column_mapping.items()
            }
            | {f"{field}_multivalue": self.packed(field.upper()) for field in fields}
            for msg_id, change in enumerate(
                self.feed(num_rows, ACCOUNT_IDS, lambda: None)
            )
        ]

    def stored_accounts(self):
        return [
            {
                "recid": recid,
                "working_balance": Decimal("1.50"),
                "commit_scn": self.mostly(self.random.randrange(90, 120), None),
                "time_update": START,
                "banking_date": date(2024, 3, day),
            }
            for recid in ACCOUNT_IDS[:8]
            for day in (1, 5, 6, 7)
        ]

    def control(self):
        def generate_date():
            return self.mostly(
                f"202403{self.random.randrange(4, 10):02d}", None, "20240230"
            )

        completed_state = {
            "is_cob_completed": True,
            "commit_scn": 105,
            "today": "20240307",
            "last_working_day": "20240306",
        }
        versions = [
            {
                "recid": "L1",
                "valid_from": START + timedelta(days=19, hours=20),
                **completed_state,
            }
        ]
        for key in self.random.choices(["L1", "L1", "L2", "L3", "", "L1 "], k=60):
            state = {
                "is_cob_completed": self.mostly(self.pick([True, False]), None),
                "today": generate_date(),
            }
            state |= {
                "commit_scn": self.mostly(self.random.randrange(90, 120), None),
                "last_working_day": generate_date(),
            }
            versions.append(
                {"recid": key, "valid_from": self.mostly(self.time(), START), **state}
            )
        self.random.shuffle(versions)
        return [
            row | {"update_id": update_id, "rowkey": row["recid"]}
            for update_id, row in enumerate(versions)
        ]
