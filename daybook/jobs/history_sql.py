"""DuckDB reference queries for the current state, history and relationship jobs."""

from daybook.jobs.terms_sql import (
    CHANGE_ORDER,
    dated,
    day,
    exploded,
    latest_live_records,
    newest,
    number,
    deduplicate,
    build_query,
    split_part,
    whole,
)

_BALANCE = number("sv['WORKING_BALANCE']")
_LIVE_BALANCES = f"(SELECT recid, {_BALANCE} AS working_balance FROM {latest_live_records('accounts')})"
_IS_DECODABLE = "id IN (SELECT id FROM accounts_documents)"

ACCOUNT_SNAPSHOT = build_query(f"""
    SELECT recid, sv['CUSTOMER'] AS customer, {whole("sv['CATEGORY']")} AS category, sv['CURRENCY'] AS currency,
        {_BALANCE} AS working_balance, commit_scn, commit_ts, n_changes
    FROM {latest_live_records("accounts")}
    JOIN (SELECT recid, count(DISTINCT pos) AS n_changes FROM accounts GROUP BY recid) USING (recid)
""")

ACCOUNT_INTERVALS = build_query(f"""
    WITH states AS (
        SELECT recid, commit_scn, if(is_delete, NULL, [sv['CUSTOMER'], sv['CATEGORY'], sv['CURRENCY']]) AS state
        FROM {newest("accounts", "recid, commit_scn", f"is_delete OR {_IS_DECODABLE}")}
        WHERE recid IS NOT NULL AND commit_scn IS NOT NULL
    ),
    runs AS (
        SELECT recid, state, min(commit_scn) AS from_scn, count(*) AS n_changes
        FROM (
            SELECT *, row_number() OVER (PARTITION BY recid ORDER BY commit_scn)
                - row_number() OVER (PARTITION BY recid, state ORDER BY commit_scn) AS run
            FROM states
        )
        GROUP BY recid, state, run
    )
    SELECT recid, from_scn, lead(from_scn) OVER (PARTITION BY recid ORDER BY from_scn) AS to_scn,
        state[1] AS customer, state[2] AS category, state[3] AS currency, n_changes
    FROM runs QUALIFY state IS NOT NULL
""")

EDITED_CELLS = build_query(f"""
    WITH pairs AS (
        SELECT pos, recid, lag(pos) OVER (PARTITION BY recid ORDER BY {CHANGE_ORDER}) AS previous_pos
        FROM {deduplicate("accounts")} WHERE recid IS NOT NULL AND NOT is_delete AND {_IS_DECODABLE}
        QUALIFY previous_pos IS NOT NULL
    ),
    filled AS (
        SELECT id, field AS field_name, m AS v_m, s AS v_s, text
        FROM accounts_cells WHERE field IS NOT NULL AND text <> ''
    )
    SELECT pos, recid, previous_pos, field_name, v_m, v_s, earlier.text AS old_text, later.text AS new_text
    FROM (FROM pairs JOIN filled ON id = previous_pos) earlier
    FULL JOIN (FROM pairs JOIN filled ON id = pos) later USING (pos, recid, previous_pos, field_name, v_m, v_s)
    WHERE old_text IS DISTINCT FROM new_text
""")

ENTRY_DELTAS = build_query(f"""
    WITH pairs AS (
        SELECT pos, recid, commit_scn, lag(pos) OVER (PARTITION BY recid ORDER BY {CHANGE_ORDER}) AS before
        FROM {deduplicate("entries")} WHERE recid IS NOT NULL
    ),
    members AS (SELECT DISTINCT id, segment_text FROM segments WHERE segment_text <> '' AND NOT is_delete)
    SELECT pos, recid, commit_scn, segment_text, any_value(delta) AS delta
    FROM (
        SELECT *, 'ADDED' AS delta FROM pairs JOIN members ON id = pos
        UNION ALL SELECT *, 'REMOVED' FROM pairs JOIN members ON id = before
    )
    GROUP BY ALL HAVING count(*) = 1
""")

DAILY_BALANCES = build_query(f"""
    WITH states AS (
        SELECT recid, banking_date AS since, is_delete, sv['CURRENCY'] AS currency, {_BALANCE} AS balance,
            lead(banking_date) OVER (PARTITION BY recid ORDER BY banking_date) AS until
        FROM {newest(dated("accounts", at_delivery=True), "recid, banking_date")}
        WHERE recid IS NOT NULL AND banking_date IS NOT NULL
    )
    SELECT banking_date, currency, count(*) AS n_accounts, count(*) FILTER (since = banking_date) AS n_changed,
        coalesce(sum(balance), 0)::DECIMAL(28, 2) AS total_balance
    FROM (SELECT DISTINCT since AS banking_date FROM states)
    JOIN states ON since <= banking_date AND banking_date < coalesce(until, 'infinity')
    WHERE NOT is_delete AND currency IS NOT NULL
    GROUP BY ALL
""")

APPLICABLE_TIERS = build_query(f"""
    WITH conditions AS (
        SELECT *, {split_part("recid", "-", 1)} AS account, {day(split_part("recid", "-", 2))} AS effective
        FROM {latest_live_records("rates")} WHERE effective <= DATE '2024-03-25'
        QUALIFY row_number() OVER (PARTITION BY account ORDER BY effective DESC, recid DESC) = 1
    ),
    tiers AS (
        SELECT recid, v_m, {number("vm['CR_LIMIT_AMT']")} AS cr_limit_amt, vm['CR_BASIC_RATE'] AS cr_basic_rate
        FROM {exploded("rates", ["CR_BASIC_RATE", "CR_LIMIT_AMT"], rows="conditions")} WHERE NOT is_tombstone
    )
    SELECT a.recid, working_balance, c.recid AS rate_recid, v_m, cr_limit_amt, cr_basic_rate
    FROM {_LIVE_BALANCES} a
    LEFT JOIN conditions c ON account = a.recid
    LEFT JOIN tiers ON tiers.recid = c.recid AND working_balance IS NOT NULL
        AND (cr_limit_amt IS NULL OR cr_limit_amt >= working_balance)
    QUALIFY row_number() OVER (PARTITION BY a.recid ORDER BY v_m) = 1
""")

COLLATERAL_COVERAGE = build_query(f"""
    SELECT account_no, count(*) AS n_pledges, count(DISTINCT p.recid) AS n_collaterals,
        (coalesce(sum(nominal_value * share_pct), 0) * 0.01)::DECIMAL(38, 6) AS cover_amount,
        a.recid IS NOT NULL AS account_live, working_balance
    FROM (
        SELECT recid, vm['ACCOUNT_NO'] AS account_no, {number("sv['NOMINAL_VALUE']")}::DECIMAL(28, 2) AS nominal_value,
            {number("vm['SHARE_PCT']", "DECIMAL(5, 2)")} AS share_pct
        FROM {exploded("collaterals", ["ACCOUNT_NO", "SHARE_PCT"], rows=latest_live_records("collaterals"))}
    ) p
    LEFT JOIN {_LIVE_BALANCES} a ON a.recid = account_no
    WHERE account_no IS NOT NULL
    GROUP BY ALL
""")

MASTER_ROOTS = build_query(f"""
    WITH RECURSIVE links AS (SELECT recid, sv['MASTER_ACCOUNT'] AS master FROM {latest_live_records("accounts")}),
    below AS (
        SELECT recid, recid AS root_recid, 0 AS depth FROM links WHERE (master IN (SELECT recid FROM links)) IS NOT TRUE
        UNION ALL SELECT links.recid, root_recid, depth + 1 FROM below JOIN links ON master = below.recid
    )
    SELECT recid, root_recid, depth, depth IS NULL AS reaches_loop FROM links LEFT JOIN below USING (recid)
""")

COLLATERAL_GROUPS = build_query(f"""
    WITH RECURSIVE pledges AS (
        SELECT DISTINCT recid, unnest(lists['ACCOUNT_NO']) AS account FROM {latest_live_records("collaterals")}
    ),
    reached AS (
        SELECT account, min(recid) AS origin FROM pledges GROUP BY account
        UNION
        SELECT b.account, origin FROM reached JOIN pledges a USING (account) JOIN pledges b ON a.recid = b.recid
    ),
    labelled AS (
        SELECT recid, coalesce(min(origin), recid) AS group_id
        FROM {latest_live_records("collaterals")} LEFT JOIN pledges USING (recid) LEFT JOIN reached USING (account)
        GROUP BY recid
    )
    SELECT recid, group_id, n_collaterals, n_accounts
    FROM labelled JOIN (
        SELECT group_id, count(DISTINCT recid) AS n_collaterals, count(DISTINCT account) AS n_accounts
        FROM labelled LEFT JOIN pledges USING (recid) GROUP BY group_id
    ) USING (group_id)
""")
