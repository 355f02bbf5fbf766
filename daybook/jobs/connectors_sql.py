"""DuckDB reference queries for the file and topic connector jobs."""

from collections.abc import Callable

from daybook.jobs.sinks_sql import COLLATERAL_REVIEW_SINK_ROWS
from daybook.jobs.terms_sql import (
    MESSAGE_FIELDS,
    dated,
    joined,
    number,
    deduplicate,
    build_query,
)

_CHANGE_COLUMNS = (
    f"msg_partition, msg_offset, is_readable, rowkey, {', '.join(MESSAGE_FIELDS)}"
)


def _avro_long(value: str) -> str:
    zigzag = f"if({value} < 0, -2 * ({value})::HUGEINT - 1, 2 * ({value})::HUGEINT)"
    varint_groups = f"[{zigzag} >> shift FOR shift IN range(0, 70, 7) IF shift = 0 OR {zigzag} >> shift > 0]"
    return f"array_to_string([printf('%02X', (rest % 128 + if(rest > 127, 128, 0))::INT) FOR rest IN {varint_groups}], '')"


def _avro_string(value: str) -> str:
    return f"{_avro_long(f'strlen({value})')} || hex({value})"


def _avro_double(value: str) -> str:
    return f"array_to_string(list_reverse(regexp_extract_all(hex({value}::BIT::BLOB), '..')), '')"


def _avro_cents(value: str) -> str:
    cents = f"({value}::DECIMAL(38, 2) * 100)::BIGINT"
    num_bytes = f"[n FOR n IN range(1, 9) IF {cents} >> (8 * n - 1) IN (0, -1)][1]"
    return f"printf('%02X', 2 * {num_bytes}) || right(lpad(hex({cents}), 16, '0'), 2 * {num_bytes})"


def _avro_record(field_encoders: dict[str, Callable[[str], str]]) -> str:
    return " || ".join(
        f"if({value} IS NULL, '00', '02' || {encode(value)})"
        for value, encode in field_encoders.items()
    )


_TRANSFER_ENCODERS = {
    "lookup_key": _avro_string,
    "recid": _avro_string,
    "epoch_us(commit_ts)": _avro_long,
    "commit_scn": _avro_long,
    "commit_action": _avro_string,
    "sv['DEBIT_ACCT_NO']": _avro_string,
    "sv['CREDIT_ACCT_NO']": _avro_string,
    "amount": _avro_double,
    "(banking_date - DATE '1970-01-01')": _avro_long,
}
_REVIEW_ENCODERS = {
    **dict.fromkeys(
        ["lookup_key", "recid", "op_ts", "rep_ts", "current_ts"], _avro_string
    ),
    **dict.fromkeys(
        ["epoch_us(commit_ts)", "epoch_us(replicat_ts)", "epoch_us(stream_ts)"],
        _avro_long,
    ),
    "table_name": _avro_string,
    "commit_scn": _avro_long,
    "commit_action": _avro_string,
    "currency": _avro_string,
    "nominal_value": _avro_cents,
    "account_no": _avro_string,
    "share_pct": _avro_cents,
    "(review_date - DATE '1970-01-01')": _avro_long,
    "review_value": _avro_cents,
    "v_m": _avro_long,
    "v_s": _avro_long,
    "flag_status": _avro_string,
    "(banking_date - DATE '1970-01-01')": _avro_long,
}

LANDED_DIGESTS = """
    SELECT 'account_changes' AS feed, * EXCLUDE (xmlrecord),
        strlen(xmlrecord)::INT AS payload_bytes, sha256(xmlrecord) AS payload_sha256
    FROM account_changes
    UNION ALL
    SELECT 'collateral_changes', * EXCLUDE (xmlrecord), octet_length(xmlrecord)::INT, sha256(xmlrecord)
    FROM collateral_changes
"""

JSON_CHANGES = build_query(
    f"SELECT {_CHANGE_COLUMNS} FROM messages WHERE topic = 'transfer.json'"
)

AVRO_CHANGES = build_query(
    f"SELECT {_CHANGE_COLUMNS} FROM messages WHERE topic = 'transfer.avro'"
)

# Exclude the raw message text, since its whitespace and escaping depend on the JSON writer.
PUBLISHED_JSON_MEMBERS = build_query(f"""
    SELECT pos, rowkey AS msg_key, recid, commit_scn, commit_action, {joined("lists['DESCRIPTION']")} AS description,
        {number("sv['NOMINAL_VALUE']")} AS nominal_value, banking_date
    FROM {dated(deduplicate("collaterals"))}
""")

PUBLISHED_AVRO_MESSAGES = build_query(f"""
    SELECT msg_partition, msg_offset, rowkey, {_avro_record(_TRANSFER_ENCODERS)} AS value_hex
    FROM (SELECT *, {number("sv['AMOUNT']", "DOUBLE")} AS amount FROM {dated("transfers")})
    WHERE topic = 'transfer.avro'
""")

PUBLISHED_REVIEW_MESSAGES = f"""
    SELECT *, {_avro_record(_REVIEW_ENCODERS)} AS value_hex FROM ({COLLATERAL_REVIEW_SINK_ROWS})
"""
