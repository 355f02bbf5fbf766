"""DuckDB SQL queries for the expected results of the standalone pipeline stages."""

from daybook.jobs.terms_sql import (
    CHANGE_ORDER,
    dated,
    day,
    exploded,
    joined,
    number,
    deduplicate,
    build_query,
    split_part,
)

_STAGE_COLUMNS = "pos, rowkey, lookup_key, recid, op_ts, rep_ts, table_name, scn AS commit_scn, commit_action"


def _current(table: str, key: str) -> str:
    return f"""
        SELECT '{table}' AS control_table, {key} AS control_key, update_id, is_cob_completed, commit_scn,
            {day("today")} AS today, {day("last_working_day")} AS last_working_day, valid_from,
            count(*) OVER (PARTITION BY {key}) AS n_versions
        FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY valid_from DESC, update_id DESC) = 1"""


def _field_rows_sql(source: str) -> str:
    return f"""
        SELECT id, xmlrecord, {_STAGE_COLUMNS}, field_name, sv[field_name] AS scalar_text, packed[field_name] AS packed_text
        FROM (SELECT *, unnest(coalesce(map_keys(packed), [NULL])) AS field_name FROM {source})"""


CURRENT_CONTROL_ROWS = (
    f"{_current('cob_control', 'recid')} UNION ALL {_current('cob_priority', 'rowkey')}"
)

DATES_AT_DELIVERY = build_query(f"""
    SELECT pos, recid, lookup_key, commit_scn, replicat_ts, control.update_id, banking_date
    FROM {dated("all_changes", at_delivery=True)} WHERE feed = 'account_changes'
""")

# The partition number is omitted because partition assignment depends on the hash function.
SEQUENCE_WITHIN_KEYS = build_query(f"""
    SELECT pos, rowkey, commit_scn, banking_date,
        row_number() OVER (PARTITION BY rowkey ORDER BY {CHANGE_ORDER}) AS seq_no
    FROM {dated(deduplicate("all_changes"))} WHERE feed = 'account_changes'
""")

MAPPED_ACCOUNT_FIELDS = build_query(f"""
    SELECT * EXCLUDE (id, xmlrecord),
        (xmlrecord <> '' AND id NOT IN (SELECT id FROM accounts_documents)) IS TRUE AS is_malformed
    FROM ({_field_rows_sql("accounts")})
""")

MAPPED_COLLATERAL_FIELDS = build_query(
    f"SELECT * EXCLUDE (id, xmlrecord) FROM ({_field_rows_sql('collaterals')})"
)

MULTIVALUE_STAGE_ROWS = build_query(f"""
    SELECT pos, recid, commit_action, sv['CR_MINIMUM_BAL'] AS cr_minimum_bal,
        if(is_tombstone, recid || '_TOMBSTONE', recid) AS marker_recid,
        if(is_tombstone, NULL, v_m) AS idx, if(is_tombstone, NULL, v_s) AS idx_s,
        vm['CR_BASIC_RATE'] AS cr_basic_rate, vm['CR_LIMIT_AMT'] AS cr_limit_amt, vs['FEE_CODE'] AS fee_code
    FROM {exploded("rates", ["CR_BASIC_RATE", "CR_LIMIT_AMT"], ["FEE_CODE"])}
""")

NON_EMPTY_SEGMENTS = build_query("""
    SELECT pos, recid, coalesce(v_m, 0) AS idx, segment_text, coalesce(n_bytes, 0) AS n_bytes
    FROM entries LEFT JOIN (SELECT DISTINCT pos, v_m, segment_text, n_bytes FROM segments WHERE n_bytes > 0) USING (pos)
""")

FEE_ROWS = build_query(f"""
    SELECT pos, recid, v_m, v_s, vs['FEE_CODE'] AS fee_code, {number("vs['FEE_AMT']")} AS fee_amt, flag_status
    FROM {exploded("rates", vs=["FEE_CODE", "FEE_AMT"])}
""")

DOCUMENT_ROWS = build_query(f"""
    SELECT msg_id, recid, v_m, v_s, vm['DOC_TYPE'] AS doc_type, vm['DOC_NO'] AS doc_no,
        {day("vs['DOC_DATE']")} AS doc_date, flag_status
    FROM {exploded("customers", ["DOC_TYPE", "DOC_NO"], ["DOC_DATE"])}
""")

ALTERNATIVE_ID_ROWS = build_query(f"""
    SELECT pos, recid, sv['LOCALREF_CHANNEL'] AS channel, {joined("lists['ALT_ACCT_ID']", ",")} AS all_alt_ids,
        lists['ACCOUNT_TITLE'][2] AS second_title, {split_part("lists['INPUTTER'][2]")} AS previous_user,
        vm['ALT_ACCT_TYPE'] AS alt_acct_type, vm['ALT_ACCT_ID'] AS alt_acct_id, v_m
    FROM {exploded("accounts", ["ALT_ACCT_TYPE", "ALT_ACCT_ID"])}
""")

PRESENT_AND_REMOVED_POSITIONS = build_query(f"""
    WITH ordered AS (
        SELECT *, lag(pos) OVER (PARTITION BY recid ORDER BY {CHANGE_ORDER}) AS before
        FROM {deduplicate("rates")} WHERE recid IS NOT NULL
    ),
    own AS (FROM {exploded("rates", ["CR_BASIC_RATE"], ["FEE_CODE"], rows="ordered")})
    FROM (
        SELECT pos, recid, v_m, v_s, vm['CR_BASIC_RATE'] AS cr_basic_rate, vs['FEE_CODE'] AS fee_code,
            if(is_tombstone, 'EMPTY', 'PRESENT') AS origin, flag_status
        FROM own
        UNION ALL
        SELECT c.pos, c.recid, v_m, v_s, NULL, NULL, 'REMOVED', 'D'
        FROM ordered c JOIN own ON own.pos = c.before AND NOT is_tombstone
    )
    QUALIFY row_number() OVER (
        PARTITION BY pos, v_m, v_s ORDER BY list_position(['PRESENT', 'REMOVED', 'EMPTY'], origin)
    ) = 1
""")
