"""DuckDB SQL reference queries for the field transform jobs."""

from daybook.jobs.terms_sql import (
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

LIST_CELLS = build_query("""
    SELECT id AS msg_id, field AS field_name, piece_no, m AS v_m, s AS v_s, text AS cell_text
    FROM customer_pieces WHERE text <> ''
""")

JOINED_AND_PICKED_LISTS = build_query(f"""
    SELECT msg_id, {joined("lists['NAME']")} AS name_joined, {joined("lists['STREET']", "*")} AS street_joined,
        {joined("lists['DOC_NO']", "")} AS doc_no_joined, {joined("lists['CALL_TIME']", ",")} AS call_times,
        lists['STREET'][2] AS second_street, lists['NAME'][3] AS third_name
    FROM customers
""")

INPUTTER_HISTORIES = f"SELECT msg_id, recid, {inputter_history_sql('inputter_multivalue')} AS inputter_his FROM customer_mapped"

TRANSFORMED_ENTRIES = build_query(f"""
    SELECT msg_id, {day("lists['DOC_DATE'][1]")} AS first_doc_date,
        {parse_record_time("lists['DATE_TIME'][2]")} AS previous_change,
        left(lists['NAME'][2], 35) AS second_name, {split_part("lists['INPUTTER'][1]")} AS last_user,
        {split_part("lists['INPUTTER'][1]", n=1)} AS last_terminal, left(lists['STREET'][1], 10) AS street_start
    FROM customers
""")

FUNCTION_COLUMNS = build_query(f"""
    SELECT pos, recid, upper(sv['CURRENCY']) AS ccy, trim(sv['ACCOUNT_TITLE'], ' ') AS title_trimmed,
        length(sv['ACCOUNT_TITLE'])::INT AS title_length, substring(sv['ACCOUNT_TITLE'], 5, 10) AS title_middle,
        replace(sv['AUTHORISER'], '_', '-') AS authoriser_dashed,
        {split_part("sv['LOCALREF_CHANNEL']", n=3)} AS channel_detail
    FROM accounts
""")

WRAPPED_COLUMNS = build_query(f"""
    SELECT pos, recid, {number("replace(sv['WORKING_BALANCE'], ',', '')")} AS balance_plain,
        {number("coalesce(sv['WORKING_BALANCE'], '0')")} AS balance_or_zero,
        coalesce({split_part("sv['LOCALREF_CHANNEL']")}, 'UNKNOWN') AS channel,
        year({day("sv['OPENING_DATE']")})::INT AS opening_year,
        left({joined("lists['ACCOUNT_TITLE']", " / ")}, 50) AS title_start
    FROM accounts
""")

PASSES_LUHN = """CASE WHEN recid SIMILAR TO '[0-9]{2,}' THEN list_sum(list_transform(
    string_split(reverse(recid), ''), lambda d, i: if(i % 2 = 0, 2 * d::INT - if(d > '4', 9, 0), d::INT)
)) % 10 = 0 WHEN recid IS NOT NULL THEN false END"""
MASKED_ALT_ID = "repeat('*', length(lists['ALT_ACCT_ID'][1]) - 4) || right(lists['ALT_ACCT_ID'][1], 4)"

CHECKED_AND_MASKED_COLUMNS = build_query(f"""
    SELECT pos, recid, {PASSES_LUHN} AS check_ok, {MASKED_ALT_ID} AS masked_alt_id,
        repeat('*', length(sv['ACCOUNT_TITLE']) - 2) || right(sv['ACCOUNT_TITLE'], 2) AS masked_title
    FROM accounts
""")

RECORD_ID_PARTS = f"""
    SELECT pos, recid, {split_part("recid", "-", 1)} AS account_no, {day(split_part("recid", "-", 2))} AS effective_date,
        {whole(split_part("recid", "-", 3))} AS revision, left(recid, 8) AS account_range
    FROM rate_changes
"""

FREE_FORM_COLUMNS = build_query(f"""
    SELECT pos, src_table || '/' || recid AS record_ref, try(commit_scn - control.commit_scn) AS scn_after_close,
        CASE WHEN control.is_cob_completed THEN 'DONE' WHEN NOT control.is_cob_completed THEN 'RUNNING'
            ELSE 'UNKNOWN' END AS close_state,
        ({day("control.today")} - {day("sv['OPENING_DATE']")})::INT AS age_days,
        {split_part("sv['INPUTTER']")} = {split_part("sv['AUTHORISER']")} AS self_approved
    FROM {dated("accounts")}
""")

TRANSFORMED_CELLS = build_query(f"""
    SELECT pos, recid, v_m, v_s, {number("vm_lists['CR_BASIC_RATE'][1]", "DECIMAL(9, 4)")} AS first_rate,
        {number("vm_lists['CR_BASIC_RATE'][2]", "DECIMAL(9, 4)")} AS second_rate,
        left(vm['CR_MARGIN_OPER'], 3) AS margin_oper,
        {number("coalesce(vm['CR_MARGIN_RATE'], '0')", "DECIMAL(9, 4)")} AS margin_rate,
        {split_part("vs['FEE_CODE']")} AS fee_kind
    FROM {exploded("rates", ["CR_BASIC_RATE", "CR_MARGIN_OPER", "CR_MARGIN_RATE"], ["FEE_CODE"])}
""")
