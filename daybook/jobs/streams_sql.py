"""DuckDB reference queries for the streaming jobs' final sink contents, independent of micro-batch boundaries."""

from daybook.jobs.sinks_sql import REJECTED_REQUESTS, STORED_REQUESTS
from daybook.jobs.terms_sql import (
    CHANGE_ORDER,
    MEETS_TABLE_CONSTRAINTS,
    NEWEST_FIRST,
    dated,
    day,
    exploded,
    joined,
    newest,
    number,
    deduplicate,
    build_query,
)

_IS_BEFORE_CUTOVER = "(replicat_ts < TIMESTAMP '2024-03-15') IS TRUE"

STREAMED_ACCOUNTS = build_query(f"""
    SELECT pos, rowkey, recid, commit_ts, replicat_ts, commit_scn, commit_action, sv['CUSTOMER'] AS customer,
        {joined("lists['ACCOUNT_TITLE']")} AS account_title, sv['CURRENCY'] AS currency,
        {number("sv['WORKING_BALANCE']")} AS working_balance, {day("sv['OPENING_DATE']")} AS opening_date, banking_date
    FROM {dated("accounts")}
""")

STREAMED_RATE_FEES = build_query(f"""
    SELECT pos, recid, rep_ts, commit_scn, {number("sv['CR_MINIMUM_BAL']")} AS cr_minimum_bal,
        vm['CR_BASIC_RATE'] AS cr_basic_rate, {number("vm['CR_LIMIT_AMT']")} AS cr_limit_amt,
        vs['FEE_CODE'] AS fee_code, {number("vs['FEE_AMT']")} AS fee_amt, v_m, v_s, flag_status, banking_date
    FROM {dated(exploded("rates", ["CR_BASIC_RATE", "CR_LIMIT_AMT"], ["FEE_CODE", "FEE_AMT"]))}
""")

STREAMED_COLLATERAL = build_query(f"""
    SELECT pos, recid, commit_scn, commit_action, {joined("lists['DESCRIPTION']")} AS description,
        sv['CURRENCY'] AS currency, {number("sv['NOMINAL_VALUE']")} AS nominal_value,
        {day("sv['VALUE_DATE']")} AS value_date,
        id IN (SELECT id FROM collaterals_cells WHERE is_damaged) AS is_damaged, banking_date
    FROM {dated("collaterals")}
""")

STREAMED_SEGMENTS = build_query(f"""
    SELECT pos, recid, commit_scn, segment_text, v_m, v_s, flag_status, banking_date FROM {dated("segments")}
""")

UPSERTED_ACCOUNTS = build_query(f"""
    SELECT recid, banking_date, pos, sv['CUSTOMER'] AS customer, sv['CURRENCY'] AS currency,
        {number("sv['WORKING_BALANCE']")} AS working_balance, commit_scn, commit_action, commit_ts, replicat_ts
    FROM {newest(dated("accounts", at_delivery=True), "recid, banking_date", MEETS_TABLE_CONSTRAINTS)}
""")

UPSERTED_RATE_TIERS = build_query(f"""
    WITH tiers AS {dated(exploded("rates", ["CR_BASIC_RATE", "CR_LIMIT_AMT"], ["FEE_AMT"]), at_delivery=True)}
    SELECT recid, pos, commit_scn, vm['CR_BASIC_RATE'] AS cr_basic_rate, {number("vm['CR_LIMIT_AMT']")} AS cr_limit_amt,
        {number("vs['FEE_AMT']")} AS fee_amt, v_m, v_s, flag_status, banking_date
    FROM {newest("tiers", "recid, banking_date, v_m, v_s", MEETS_TABLE_CONSTRAINTS)}
""")

LIVE_POSITIONS = build_query(f"""
    WITH own AS (FROM {exploded("rates", ["CR_BASIC_RATE"], ["FEE_CODE"])})
    SELECT DISTINCT ever.recid, ever.v_m, ever.v_s, own.vm['CR_BASIC_RATE'] AS cr_basic_rate,
        own.vs['FEE_CODE'] AS fee_code, coalesce(own.flag_status, 'D') AS flag_status, latest.commit_scn
    FROM (SELECT DISTINCT recid, v_m, v_s FROM own) ever
    JOIN {newest("rates", "recid")} latest ON latest.recid = ever.recid
    LEFT JOIN own ON own.pos = latest.pos AND own.v_m = ever.v_m AND own.v_s = ever.v_s AND own.flag_status = 'LIVE'
""")

RATE_TABLE_WITH_REMOVALS = build_query(f"""
    WITH remaining AS (
        SELECT *, lag(pos) OVER (PARTITION BY recid ORDER BY {CHANGE_ORDER}) AS before
        FROM {dated(deduplicate("rates"), at_delivery=True)} WHERE {MEETS_TABLE_CONSTRAINTS}
    ),
    own AS (FROM {exploded("rates", ["CR_BASIC_RATE"], ["FEE_AMT"], rows="remaining")}),
    yielded AS (
        FROM own
        UNION ALL BY NAME
        SELECT c.*, earlier.v_m, earlier.v_s, 'D' AS flag_status
        FROM remaining c JOIN own earlier ON earlier.pos = c.before AND NOT earlier.is_tombstone
        ANTI JOIN own ON own.pos = c.pos AND own.v_m = earlier.v_m AND own.v_s = earlier.v_s
    )
    SELECT recid, banking_date, v_m, v_s, pos, commit_scn, vm['CR_BASIC_RATE'] AS cr_basic_rate,
        {number("vs['FEE_AMT']")} AS fee_amt, flag_status
    FROM {newest("yielded", "recid, banking_date, v_m, v_s")}
""")

# Excludes batch, partition and offset, which are assigned by the writer.
LOGGED_ACCOUNTS = build_query(f"""
    SELECT pos, rowkey, recid, commit_scn, {number("sv['WORKING_BALANCE']")} AS working_balance, banking_date
    FROM {dated("accounts")}
""")


def _build_request_stages_query() -> str:
    source_by_prefix = {
        "ACCOUNT": "accounts",
        "RATE": "rates",
        "COLLATERAL": "collaterals",
        "ENTRY": "segments",
    }
    queries = []
    for (name, rows), columns in STORED_REQUESTS.items():
        source = source_by_prefix[name.split("_")[0]]
        key = "recid, banking_date" + (
            ", v_m, v_s" if rows != source or rows == "segments" else ""
        )
        null_metrics = "NULL::BIGINT AS n_values, NULL::BIGINT AS n_dates"
        metrics = (
            " + ".join(f"count({expr})" for expr in columns.values())
            + ", count(DISTINCT banking_date)"
        )
        stages = [
            ("MAPPED", source, null_metrics),
            *([("MULTIVALUE", rows, null_metrics)] if rows != source else []),
        ]
        stages += [
            ("SINK", dated(rows), metrics),
            ("TABLE", newest(dated(rows), key, MEETS_TABLE_CONSTRAINTS), metrics),
        ]
        counts = "count(*) AS n_rows, count(DISTINCT recid) AS n_records"
        queries += [
            f"SELECT '{name}' AS proc_name, '{stage}' AS stage, {counts}, {aggs} FROM {rel}"
            for stage, rel, aggs in stages
        ]
    rejected_query = (
        f"SELECT unnest({REJECTED_REQUESTS}), 'REFUSED', NULL, NULL, NULL, NULL"
    )
    return build_query(" UNION ALL ".join([*queries, rejected_query]))


REQUEST_STAGES = _build_request_stages_query()

DATES_BY_CONTROL_PHASE = build_query(f"""
    WITH early_control AS (FROM cob_control WHERE valid_from < TIMESTAMP '2024-03-15')
    SELECT pos, recid, lookup_key, commit_scn, phase, control.update_id, banking_date
    FROM (
        SELECT *, 1 AS phase FROM {dated("all_changes", control="early_control")} WHERE {_IS_BEFORE_CUTOVER}
        UNION ALL SELECT *, 2 FROM {dated("all_changes")} WHERE NOT ({_IS_BEFORE_CUTOVER})
    )
    WHERE feed = 'account_changes'
""")

ROWS_BY_DEPLOYMENT = build_query(f"""
    SELECT pos, recid, commit_scn, if({_IS_BEFORE_CUTOVER}, 1, 2) AS deployment, sv['CUSTOMER'] AS customer,
        sv['CURRENCY'] AS currency, if(deployment = 2, {number("sv['WORKING_BALANCE']")}, NULL) AS working_balance,
        if(deployment = 2, {day("sv['OPENING_DATE']")}, NULL) AS opening_date, banking_date
    FROM {dated("accounts")}
""")

UPSERTED_TRANSFERS = build_query(f"""
    WITH incoming AS (FROM {dated("transfers", at_delivery=True)} WHERE topic = 'transfer.json')
    SELECT recid, banking_date, sv['DEBIT_ACCT_NO'] AS debit_acct_no, sv['CREDIT_ACCT_NO'] AS credit_acct_no,
        {number("sv['AMOUNT']")} AS amount, {day("sv['VALUE_DATE']")} AS value_date,
        sv['RECORD_STATUS'] AS record_status, commit_scn, commit_action
    FROM {newest("incoming", "recid, banking_date", MEETS_TABLE_CONSTRAINTS, f"{NEWEST_FIRST}, msg_offset DESC, msg_partition DESC")}
""")

DISTINCT_ACCOUNT_CHANGES = build_query("""
    SELECT DISTINCT pos, rowkey, lookup_key, recid, commit_scn, commit_action, commit_ts
    FROM all_changes WHERE feed = 'account_changes'
""")

HOURLY_LAG = build_query("""
    SELECT lookup_key, date_trunc('hour', commit_ts) AS window_start, count(*) AS n_rows,
        count(*) FILTER (lag > 60000000) AS n_slow, max(lag) AS max_lag_us, sum(lag)::DOUBLE / count(*) AS mean_lag_us
    FROM (SELECT *, epoch_us(replicat_ts) - epoch_us(commit_ts) AS lag FROM all_changes)
    WHERE feed = 'account_changes' AND lookup_key IS NOT NULL AND lag IS NOT NULL
    GROUP BY ALL
""")
