"""DuckDB SQL reference queries for the warehouse loads and constraint checks."""

from daybook.jobs.terms_sql import (
    CHANGE_ORDER,
    RUN_TIMESTAMP_SQL,
    MEETS_TABLE_CONSTRAINTS,
    dated,
    day,
    exploded,
    joined,
    newest,
    number,
    deduplicate,
    build_query,
    whole,
)

_KEY = "recid, banking_date"
_POSITION_KEY = "recid, banking_date, v_m, v_s"
_TIME_COLUMNS = f"commit_ts, replicat_ts, {RUN_TIMESTAMP_SQL} AS stream_ts, {RUN_TIMESTAMP_SQL} AS time_update, banking_date"


def _account_rows_sql(at_delivery: bool) -> str:
    return f"""
        SELECT recid, sv['CUSTOMER'] AS customer, sv['CURRENCY'] AS currency,
            {number("sv['WORKING_BALANCE']")} AS working_balance, commit_scn, commit_action, {_TIME_COLUMNS}
        FROM {newest(dated("accounts", at_delivery), _KEY, MEETS_TABLE_CONSTRAINTS)}"""


ACCOUNT_TABLE = build_query(_account_rows_sql(at_delivery=False))

RATE_TABLE = build_query(f"""
    SELECT recid, v_m, v_s, {number("sv['CR_MINIMUM_BAL']")} AS cr_minimum_bal, vm['CR_BASIC_RATE'] AS cr_basic_rate,
        {number("vm['CR_LIMIT_AMT']")} AS cr_limit_amt, {number("vs['FEE_AMT']")} AS fee_amt,
        commit_scn, commit_action, flag_status, {_TIME_COLUMNS}
    FROM {newest(dated(exploded("rates", ["CR_BASIC_RATE", "CR_LIMIT_AMT"], ["FEE_AMT"])), _POSITION_KEY, MEETS_TABLE_CONSTRAINTS)}
""")

_PLEDGE_ROWS = f"""
    WITH own AS (FROM {exploded("collaterals", ["ACCOUNT_NO", "SHARE_PCT"], rows=deduplicate("collaterals"))}),
    yielded AS (
        FROM own
        UNION ALL BY NAME
        SELECT c.*, earlier.v_m, earlier.v_s, 'D' AS flag_status
        FROM (
            SELECT *, lag(pos) OVER (PARTITION BY recid ORDER BY {CHANGE_ORDER}) AS before FROM {deduplicate("collaterals")}
        ) c
        JOIN own earlier ON earlier.pos = c.before AND NOT earlier.is_tombstone
        ANTI JOIN own ON own.pos = c.pos AND own.v_m = earlier.v_m
    )
    SELECT recid, v_m, v_s, vm['ACCOUNT_NO'] AS account_no, {number("vm['SHARE_PCT']", "DECIMAL(5, 2)")} AS share_pct,
        commit_scn, commit_action, flag_status, {_TIME_COLUMNS}, pos
    FROM {newest(dated("yielded", at_delivery=True), _POSITION_KEY, MEETS_TABLE_CONSTRAINTS)}
"""
PLEDGE_TABLE = build_query(f"SELECT * EXCLUDE (pos) FROM ({_PLEDGE_ROWS})")

# Derived from the feed rather than the table: the pledges in each record's latest change as of the given date.
_KNOWN_COLLATERAL = newest(
    dated("collaterals", at_delivery=True),
    "recid",
    f"{MEETS_TABLE_CONSTRAINTS} AND banking_date <= DATE '2024-03-15'",
)
ACTIVE_PLEDGES = build_query(f"""
    SELECT recid, v_m, vm['ACCOUNT_NO'] AS account_no, {number("vm['SHARE_PCT']", "DECIMAL(5, 2)")} AS share_pct,
        commit_scn, banking_date
    FROM {exploded("collaterals", ["ACCOUNT_NO", "SHARE_PCT"], rows=_KNOWN_COLLATERAL)}
    WHERE NOT is_delete AND account_no IS NOT NULL
""")

ENTRY_TABLE = build_query(f"""
    SELECT recid, v_m, v_s, segment_text, commit_scn, commit_action, flag_status, {_TIME_COLUMNS}
    FROM {newest(dated("segments"), _POSITION_KEY, MEETS_TABLE_CONSTRAINTS)}
""")

MERGED_ACCOUNT_TABLE = build_query(f"""
    WITH candidates AS (
        SELECT *, true AS is_incoming FROM ({_account_rows_sql(at_delivery=True)})
        UNION ALL BY NAME SELECT *, false AS is_incoming FROM dw_account
    )
    SELECT * EXCLUDE (is_incoming)
    FROM {newest("candidates", _KEY, order="commit_scn DESC NULLS LAST, is_incoming DESC")}
""")

RELOADED_ACCOUNT_TABLE = build_query(f"""
    FROM ({_account_rows_sql(at_delivery=True)}) WHERE banking_date = DATE '2024-03-06'
    UNION ALL BY NAME FROM dw_account WHERE banking_date <> DATE '2024-03-06'
""")

WIDENED_ACCOUNT_TABLE = build_query(f"""
    SELECT t.recid, customer, currency, working_balance, {whole("sv['CATEGORY']")} AS category,
        {joined("lists['ACCOUNT_TITLE']")} AS account_title, {day("sv['OPENING_DATE']")} AS opening_date,
        t.commit_scn, t.commit_action, t.commit_ts, t.replicat_ts, stream_ts,
        if(pos IS NULL, time_update, {RUN_TIMESTAMP_SQL}) AS time_update, banking_date
    FROM dw_account t LEFT JOIN {newest("accounts", "recid, commit_scn")} USING (recid, commit_scn)
""")

_COLUMN_DIFF_EXPRS = [
    f"if(held.{name} IS DISTINCT FROM due.{name}, '{name}', NULL)"
    for name in ("customer", "currency", "working_balance", "commit_action")
]
ACCOUNT_TABLE_RECONCILIATION = build_query(f"""
    SELECT {_KEY},
        CASE WHEN NOT is_held THEN 'FEED_ONLY' WHEN NOT is_due THEN 'STORED_ONLY'
            WHEN stored_scn IS DISTINCT FROM feed_scn
                THEN if(stored_scn IS NULL OR stored_scn < feed_scn, 'BEHIND', 'AHEAD')
            ELSE if(unequal = '', 'EQUAL', 'DIFFERENT') END AS status,
        stored_scn, feed_scn, if(is_held AND is_due, unequal, NULL) AS differing
    FROM (
        SELECT {_KEY}, held.recid IS NOT NULL AS is_held, due.recid IS NOT NULL AS is_due,
            held.commit_scn AS stored_scn, due.commit_scn AS feed_scn, concat_ws(',', {", ".join(_COLUMN_DIFF_EXPRS)}) AS unequal
        FROM dw_account held FULL JOIN ({_account_rows_sql(at_delivery=True)}) due USING ({_KEY})
    )
""")

BACKFILL_TOTALS = build_query(f"""
    WITH records AS (
        SELECT * EXCLUDE (xmlrecord) FROM accounts
        UNION ALL SELECT * EXCLUDE (xmlrecord) FROM rates
        UNION ALL SELECT * EXCLUDE (xmlrecord) FROM collaterals
    )
    SELECT feed, banking_date, count(*) AS n_rows, count(*) FILTER (is_delete) AS n_deletes,
        coalesce(sum(list_count(map_values(sv))), 0)::BIGINT AS n_values, max(commit_scn) AS max_scn
    FROM {newest(dated("records", at_delivery=True), f"feed, {_KEY}", MEETS_TABLE_CONSTRAINTS)}
    GROUP BY ALL
""")

COLLATERAL_TABLE = build_query(f"""
    SELECT recid, {whole("sv['COLLATERAL_TYPE']")} AS collateral_type, {number("sv['NOMINAL_VALUE']")} AS nominal_value,
        {day("sv['EXPIRY_DATE']")} AS expiry_date, commit_scn, commit_action, {_TIME_COLUMNS}
    FROM {newest(dated("collaterals"), _KEY, MEETS_TABLE_CONSTRAINTS)}
""")

REJECTED_CHANGES = build_query(f"""
    SELECT feed, pos, recid, banking_date, concat_ws(',',
        if(recid IS NULL, 'RECID_NULL', NULL), if(length(recid) > 200, 'RECID_TOO_LONG', NULL),
        if(length(commit_action) > 255, 'ACTION_TOO_LONG', NULL), if(banking_date IS NULL, 'DATE_NULL', NULL)
    ) AS reasons
    FROM {dated(deduplicate("all_changes"))} WHERE NOT ({MEETS_TABLE_CONSTRAINTS})
""")

DUPLICATE_RATE_KEYS = build_query(f"""
    SELECT {_POSITION_KEY}, count(*) AS n_rows, count(DISTINCT pos) AS n_changes,
        min(commit_scn) AS min_scn, max(commit_scn) AS max_scn
    FROM {dated(exploded("rates", ["CR_BASIC_RATE"], ["FEE_AMT"]), at_delivery=True)}
    WHERE recid IS NOT NULL AND banking_date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
""")
