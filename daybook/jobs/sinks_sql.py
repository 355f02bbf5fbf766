"""DuckDB SQL queries for the expected results of the end-to-end batch jobs."""

from daybook.jobs.terms_sql import (
    SINK_ENVELOPE,
    dated,
    day,
    exploded,
    inputter_history_sql,
    joined,
    parse_record_time,
    number,
    build_query,
    split_part,
    whole,
)

ACCOUNT_SINK_ROWS = build_query(f"""
    SELECT {SINK_ENVELOPE}, sv['CUSTOMER'] AS customer, {whole("sv['CATEGORY']")} AS category,
        {joined("lists['ACCOUNT_TITLE']")} AS account_title, left(sv['ACCOUNT_TITLE'], 35) AS short_title,
        sv['CURRENCY'] AS currency, {number("sv['WORKING_BALANCE']")} AS working_balance,
        {day("sv['OPENING_DATE']")} AS opening_date, lists['ALT_ACCT_ID'][2] AS alt_acct_id,
        {split_part("sv['LOCALREF_CHANNEL']")} AS channel, {parse_record_time("sv['DATE_TIME']")} AS date_time, banking_date
    FROM {dated("accounts")}
""")

RATE_FEE_SINK_ROWS = build_query(f"""
    SELECT {SINK_ENVELOPE}, {number("sv['CR_MINIMUM_BAL']")} AS cr_minimum_bal, vm['CR_BASIC_RATE'] AS cr_basic_rate,
        vm['CR_MARGIN_OPER'] AS cr_margin_oper, {number("vm['CR_LIMIT_AMT']")} AS cr_limit_amt,
        vs['FEE_CODE'] AS fee_code, {number("vs['FEE_AMT']")} AS fee_amt, v_m, v_s, flag_status, banking_date
    FROM {dated(exploded("rates", ["CR_BASIC_RATE", "CR_MARGIN_OPER", "CR_LIMIT_AMT"], ["FEE_CODE", "FEE_AMT"]))}
""")

_TIER_FIELDS = [
    "CR_BASIC_RATE",
    "CR_MARGIN_OPER",
    "CR_MAX_RATE",
    "CR_MARGIN_RATE",
    "CR_LIMIT_AMT",
    "CR_MIN_RATE",
]
CREDIT_INTEREST_SINK_ROWS = build_query(f"""
    SELECT {SINK_ENVELOPE}, {number("sv['CR_MINIMUM_BAL']", "DOUBLE")} AS cr_minimum_bal,
        {joined("vm_lists['CR_BASIC_RATE']", "*")} AS account_title_1,
        {number("sv['CR_OFFSET_ONLY']", "DOUBLE")} AS cr_offset_only,
        {", ".join(f"vm['{name}'] AS {name.lower()}" for name in _TIER_FIELDS)}, v_m, v_s, flag_status, banking_date
    FROM {dated(exploded("rates", _TIER_FIELDS), control="cob_priority", key="rowkey")}
""")

COLLATERAL_SINK_ROWS = build_query(f"""
    SELECT {SINK_ENVELOPE}, {whole("sv['COLLATERAL_TYPE']")} AS collateral_type,
        {joined("lists['DESCRIPTION']")} AS description, sv['CURRENCY'] AS currency,
        {number("sv['NOMINAL_VALUE']")} AS nominal_value, {day("sv['VALUE_DATE']")} AS value_date,
        {day("sv['EXPIRY_DATE']")} AS expiry_date, {split_part("sv['INPUTTER']")} AS inputter, banking_date
    FROM {dated("collaterals")}
""")

COLLATERAL_REVIEW_SINK_ROWS = build_query(f"""
    SELECT {SINK_ENVELOPE}, sv['CURRENCY'] AS currency, {number("sv['NOMINAL_VALUE']")} AS nominal_value,
        vm['ACCOUNT_NO'] AS account_no, {number("vm['SHARE_PCT']", "DECIMAL(5, 2)")} AS share_pct,
        {day("vs['REVIEW_DATE']")} AS review_date, {number("vs['REVIEW_VALUE']")} AS review_value,
        v_m, v_s, flag_status, banking_date
    FROM {dated(exploded("collaterals", ["ACCOUNT_NO", "SHARE_PCT"], ["REVIEW_DATE", "REVIEW_VALUE"]))}
""")

ENTRY_SINK_ROWS = build_query(f"""
    SELECT {SINK_ENVELOPE}, segment_text, {split_part("segment_text", "*", 1)} AS entry_id,
        {number(split_part("segment_text", "*", 2))} AS amount, v_m, v_s, flag_status, banking_date
    FROM {dated("segments")}
""")

CUSTOMER_SINK_ROWS = build_query(f"""
    SELECT msg_id, {SINK_ENVELOPE}, {joined("lists['NAME']")} AS full_name, {joined("lists['STREET']", ", ")} AS street,
        lists['DOC_NO'][1] AS doc_no, {day("lists['DOC_DATE'][1]")} AS doc_date, banking_date
    FROM {dated("customers")}
""")

# SQL cannot interpret job requests, so the stored requests are hardcoded here as
# (request name, source relation) -> {column name: SQL expression}.
STORED_REQUESTS = {
    ("ACCOUNT_CORE", "accounts"): {
        "CUSTOMER": "sv['CUSTOMER']",
        "CATEGORY": whole("sv['CATEGORY']"),
        "ACCOUNT_TITLE": joined("lists['ACCOUNT_TITLE']"),
        "CCY": "upper(trim(sv['CURRENCY'], ' '))",
        "OPENING_DATE": day("sv['OPENING_DATE']"),
        "WORKING_BALANCE": number("coalesce(sv['WORKING_BALANCE'], '0')"),
        "CHANNEL": split_part("sv['LOCALREF_CHANNEL']"),
        "INPUTTER_HIS": inputter_history_sql("packed['INPUTTER']"),
        "RISK_CLASS": "NULL",
    },
    ("ACCOUNT_ALT_IDS", exploded("accounts", ["ALT_ACCT_TYPE", "ALT_ACCT_ID"])): {
        "ACCOUNT_TITLE": "lists['ACCOUNT_TITLE'][2]",
        "CHANNEL": "sv['LOCALREF_CHANNEL']",
        "CHANGED_AT": parse_record_time("lists['DATE_TIME'][1]"),
        "ALT_ACCT_TYPE": "vm['ALT_ACCT_TYPE']",
        "ALT_ACCT_ID": "vm['ALT_ACCT_ID']",
    },
    ("RATE_FEES", exploded("rates", ["CR_BASIC_RATE"], ["FEE_AMT", "FEE_CODE"])): {
        "CR_MINIMUM_BAL": number("sv['CR_MINIMUM_BAL']", "DOUBLE"),
        "ACCOUNT_NO": split_part("recid", "-", 1),
        "CR_BASIC_RATE": joined("vm_lists['CR_BASIC_RATE']", "*"),
        "FEE_AMT": number("vs['FEE_AMT']"),
        "FEE_CODE": split_part("vs['FEE_CODE']"),
    },
    ("COLLATERAL_CORE", "collaterals"): {
        "COLLATERAL_TYPE": whole("sv['COLLATERAL_TYPE']"),
        "DESCRIPTION": "left(sv['DESCRIPTION'], 35)",
        "VALUE_DATE": day("sv['VALUE_DATE']"),
        "SECOND_LINE": "left(lists['DESCRIPTION'][2], 10)",
        "DATE_TIME": parse_record_time("sv['DATE_TIME']"),
    },
    (
        "COLLATERAL_REVIEWS",
        exploded("collaterals", vs=["REVIEW_DATE", "REVIEW_VALUE"]),
    ): {
        "CURRENCY": "sv['CURRENCY']",
        "REVIEW_DATE": day("vs['REVIEW_DATE']"),
        "REVIEW_VALUE": number("vs['REVIEW_VALUE']"),
    },
    ("ENTRY_LIST", "segments"): {"ACCOUNT_RANGE": "left(recid, 8)"},
}
REJECTED_REQUESTS = ["ACCOUNT_KEYS", "LOAN_CORE", "RATE_LIMITS"]


def _build_request_columns_query() -> str:
    queries = []
    for (request_name, source), columns in STORED_REQUESTS.items():
        column_stats = [
            f"{{column_no: {i}, column_name: '{column}', n_rows: count(*), n_filled: count({expr}),"
            f" n_distinct: count(DISTINCT {expr})}}"
            for i, (column, expr) in enumerate(columns.items(), 1)
        ]
        unnest_expr = f"unnest([{', '.join(column_stats)}], recursive := true)"
        queries.append(
            f"SELECT '{request_name}' AS proc_name, {unnest_expr} FROM {dated(source)}"
        )
    return build_query(
        " UNION ALL ".join(
            [*queries, f"SELECT unnest({REJECTED_REQUESTS}), 0, NULL, NULL, NULL, NULL"]
        )
    )


REQUEST_COLUMNS = _build_request_columns_query()
