"""DuckDB SQL queries for the expected results of the feed data quality checks."""

from daybook.jobs.terms_sql import (
    MEETS_TABLE_CONSTRAINTS,
    dated,
    day,
    exploded,
    parse_record_time,
    newest,
    number,
    deduplicate,
    build_query,
    whole,
)

_RECORD_FEEDS = """(
    VALUES ('account_changes', 'ACCOUNT'), ('rate_changes', 'CREDIT_RATE'), ('collateral_changes', 'COLLATERAL')
) feeds(feed, schema_name)"""

INVALID_PAYLOADS = build_query(f"""
    SELECT feed, pos, recid, commit_scn,
        CASE WHEN payload_bytes = 0 THEN if(is_delete, NULL, 'NO_PAYLOAD')
            WHEN feed = 'account_changes' AND id NOT IN (SELECT id FROM accounts_documents) THEN 'MALFORMED'
            WHEN feed = 'rate_changes' AND id NOT IN (SELECT id FROM rates_documents) THEN 'MALFORMED'
            WHEN feed = 'collateral_changes' AND id IN (SELECT id FROM collaterals_cells WHERE is_damaged)
                THEN 'BAD_TEXT'
        END AS reason,
        payload_bytes
    FROM {deduplicate("all_changes")} WHERE feed <> 'entry_changes' AND reason IS NOT NULL
""")

CONVERSION_FAILURES = build_query(f"""
    SELECT pos, recid, field_name, raw_text
    FROM {deduplicate("accounts")}, LATERAL (VALUES
        ('SCN', scn, commit_scn IS NULL),
        ('OP_TS', op_ts, commit_ts IS NULL),
        ('CURRENT_TS', current_ts, replicat_ts IS NULL),
        ('CATEGORY', sv['CATEGORY'], {whole("sv['CATEGORY']")} IS NULL),
        ('WORKING_BALANCE', sv['WORKING_BALANCE'], {number("sv['WORKING_BALANCE']")} IS NULL),
        ('OPENING_DATE', sv['OPENING_DATE'], {day("sv['OPENING_DATE']")} IS NULL),
        ('DATE_TIME', sv['DATE_TIME'], {parse_record_time("sv['DATE_TIME']")} IS NULL)
    ) tested(field_name, raw_text, is_lost)
    WHERE is_lost AND raw_text <> ''
""")

FIELD_PROFILES = build_query(f"""
    SELECT feeds.feed, field_name, count(DISTINCT id) AS n_changes, count(text) AS n_cells,
        count({number("text")}) AS n_numeric, count({day("text")}) AS n_dates,
        max(m) AS max_m, max(s) AS max_s, max(length(text))::INT AS max_length,
        CASE WHEN max_s > 1 THEN 'VS' WHEN max_m > 1 THEN 'VM' WHEN n_cells > 0 THEN 'SV' END AS suggested_level
    FROM {_RECORD_FEEDS}
    JOIN field_dictionary USING (schema_name)
    LEFT JOIN all_cells c ON c.feed = feeds.feed AND field = field_name AND text <> ''
    GROUP BY feeds.feed, field_name
""")

DICTIONARY_DRIFT = build_query("""
    SELECT feed, place, count(DISTINCT id) AS n_changes, min(commit_scn) AS first_scn, max(commit_scn) AS last_scn
    FROM all_cells JOIN all_changes USING (feed, id) WHERE field IS NULL
    GROUP BY ALL
""")

SEPARATOR_COLLISIONS = build_query(f"""
    SELECT candidates.feed, list_separator, count(text) AS n_cells, count(DISTINCT id) AS n_changes,
        count(DISTINCT field) AS n_fields, n_cells = 0 AS is_safe
    FROM (SELECT feed, unnest(['#', '|', '~', '^', '*']) AS list_separator FROM {_RECORD_FEEDS}) candidates
    LEFT JOIN all_cells c ON c.feed = candidates.feed AND field IS NOT NULL AND contains(text, list_separator)
    GROUP BY candidates.feed, list_separator
""")

UNMATCHED_KEYS = build_query("""
    SELECT feed, lookup_key, count(*) AS n_rows, count(DISTINCT pos) AS n_changes, count(DISTINCT recid) AS n_records,
        min(commit_scn) AS min_scn, max(commit_scn) AS max_scn,
        (upper(trim(lookup_key, ' ')) IN (SELECT recid FROM cob_control)) IS TRUE AS is_near_match
    FROM all_changes WHERE (lookup_key IN (SELECT recid FROM cob_control)) IS NOT TRUE
    GROUP BY feed, lookup_key
""")

LOAD_RECONCILIATION = build_query(f"""
    WITH matched AS {dated(deduplicate("all_changes"), at_delivery=True)},
    reached AS (
        SELECT feed, 'delivered' AS step, is_delete FROM all_changes
        UNION ALL SELECT feed, 'distinct', is_delete FROM {deduplicate("all_changes")}
        UNION ALL SELECT feed, 'matched', is_delete FROM matched
        UNION ALL SELECT feed, 'accepted', is_delete FROM matched WHERE {MEETS_TABLE_CONSTRAINTS}
        UNION ALL SELECT feed, 'stored', is_delete FROM {newest("matched", "feed, recid, banking_date", MEETS_TABLE_CONSTRAINTS)}
    )
    SELECT feed, count(*) FILTER (step = 'delivered') AS n_rows,
        n_rows - count(*) FILTER (step = 'distinct') AS n_copies,
        count(*) FILTER (step = 'distinct') - count(*) FILTER (step = 'matched') AS n_unmatched,
        count(*) FILTER (step = 'matched') - count(*) FILTER (step = 'accepted') AS n_rejected,
        count(*) FILTER (step = 'accepted') - count(*) FILTER (step = 'stored') AS n_superseded,
        count(*) FILTER (step = 'stored') AS n_stored,
        count(*) FILTER (step = 'stored' AND is_delete) AS n_stored_deletes
    FROM (SELECT unnest(['account_changes', 'rate_changes', 'collateral_changes', 'entry_changes']) AS feed)
    LEFT JOIN reached USING (feed)
    GROUP BY feed
""")

STALE_POSITIONS = build_query(f"""
    WITH tiers AS {dated(exploded("rates", ["CR_BASIC_RATE", "CR_LIMIT_AMT"]))}
    SELECT recid, banking_date, v_m, kept.pos AS stale_pos, latest.pos AS newest_pos,
        if(latest.is_delete, 'DELETED', 'SHRUNK') AS cause
    FROM {newest("tiers", "recid, banking_date, v_m")} kept
    JOIN {newest(dated("rates"), "recid, banking_date")} latest USING (recid, banking_date)
    WHERE kept.flag_status = 'LIVE' AND kept.pos <> latest.pos
""")

MISDATED_CHANGES = build_query(f"""
    SELECT *, (booked_date - due_date)::INT AS days_off
    FROM (
        SELECT pos, a.recid, lookup_key, a.commit_scn, banking_date AS booked_date, {day("c.today")} AS due_date
        FROM {dated("all_changes", at_delivery=True)} a
        JOIN cob_control c ON c.recid = lookup_key AND is_cob_completed AND c.commit_scn < a.commit_scn
        WHERE feed = 'account_changes'
        QUALIFY row_number() OVER (PARTITION BY pos ORDER BY c.commit_scn DESC, valid_from DESC, update_id DESC) = 1
    )
    WHERE booked_date <> due_date
""")

OUT_OF_ORDER_CHANGES = build_query(f"""
    SELECT feed, pos, recid, commit_scn,
        max(commit_scn) OVER (PARTITION BY feed, recid ORDER BY pos) AS highest_earlier_scn
    FROM {deduplicate("all_changes")} WHERE recid IS NOT NULL
    QUALIFY commit_scn < highest_earlier_scn
""")

VERSION_GAPS = build_query(f"""
    SELECT recid, lag(version) OVER (PARTITION BY recid ORDER BY version) + 1 AS first_missing,
        version - 1 AS last_missing, version - first_missing AS n_missing
    FROM (SELECT DISTINCT recid, {whole("sv['CURR_NO']")}::BIGINT AS version FROM accounts)
    WHERE recid IS NOT NULL AND version IS NOT NULL
    QUALIFY n_missing > 0
""")

TRANSACTIONS = build_query(f"""
    SELECT xid, count(*) AS n_changes, count(DISTINCT feed) AS n_feeds, count(DISTINCT feed || recid) AS n_records,
        count(*) FILTER (is_delete) AS n_deletes, max(commit_scn) AS commit_scn,
        min(replicat_ts) AS first_delivery, max(replicat_ts) AS last_delivery
    FROM {deduplicate("all_changes")} WHERE xid IS NOT NULL
    GROUP BY xid
""")

CLOSE_WINDOW_ACTIVITY = build_query(f"""
    SELECT update_id, w.recid AS lookup_key, valid_from AS window_start, window_end, count(pos) AS n_changes,
        count(DISTINCT a.recid) AS n_records, count(*) FILTER (is_delete) AS n_deletes
    FROM (
        SELECT *, lead(valid_from) OVER (PARTITION BY recid ORDER BY valid_from, update_id) AS window_end
        FROM cob_control QUALIFY NOT is_cob_completed
    ) w
    LEFT JOIN {deduplicate("all_changes")} a ON feed = 'account_changes' AND a.lookup_key = w.recid
        AND commit_ts >= valid_from AND commit_ts < coalesce(window_end, 'infinity')
    GROUP BY ALL
""")
