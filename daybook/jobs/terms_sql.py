"""Shared expressions and CTEs for the jobs' DuckDB reference queries.

This is an independent, purely relational implementation: each cell is a row and positions are
resolved with joins. It shares no code with the Spark jobs, so tests can cross-check the two.

Each source is a relation with audit columns: ``accounts``, ``rates``, ``collaterals``,
``entries``, ``customers`` and ``transfers``. A record's fields are in the maps ``sv`` (first
values), ``lists`` and ``packed``; its cells are in ``<source>_cells``, joined on ``id``.
"""

import re
from collections.abc import Sequence
from textwrap import dedent

RUN_TIMESTAMP_SQL = "TIMESTAMP '2024-04-01 00:00:00'"
NEWEST_FIRST = "commit_scn DESC NULLS LAST, pos DESC NULLS LAST"
CHANGE_ORDER = "commit_scn NULLS FIRST, pos"
MEETS_TABLE_CONSTRAINTS = "(length(recid) <= 200 AND banking_date IS NOT NULL AND length(concat(commit_action)) <= 255) IS TRUE"
SINK_ENVELOPE = f"""
    rowkey, lookup_key, recid, op_ts, rep_ts, '2024-04-01 00:00:00.000000' AS current_ts, commit_ts, replicat_ts,
    {RUN_TIMESTAMP_SQL} AS stream_ts, table_name, commit_scn, commit_action"""
MESSAGE_FIELDS = (
    "lookup_key",
    "recid",
    "src_table",
    "scn",
    "op_type",
    "op_ts",
    "current_ts",
    "pos",
    "xid",
    "xmlrecord",
)


def whole(expr: str, dtype: str = "INT") -> str:
    """Return SQL that parses a string as an integer."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+) *$', 1) AS {dtype})"


def number(expr: str, dtype: str = "DECIMAL(18, 2)") -> str:
    """Return SQL that parses a string as a decimal or floating-point number."""
    number_regex = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = (
        f"TRY_CAST(regexp_extract({expr}, '^ *({number_regex}) *$', 1) AS {dtype})"
    )
    return (
        f"nullif(nullif({cast_expr}, 'inf'), '-inf')"
        if dtype == "DOUBLE"
        else cast_expr
    )


def day(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` string as a date."""
    return _parse_timestamp(expr, "[0-9]{8}", "%Y%m%d") + "::DATE"


def parse_record_time(expr: str) -> str:
    """Return SQL that parses a ``yyMMddHHmm`` string as a timestamp."""
    return _parse_timestamp(f"('20' || {expr})", "[0-9]{12}", "%Y%m%d%H%M")


def parse_audit_time(expr: str) -> str:
    """Return SQL that parses a commit or delivery time as a timestamp."""
    regex = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}"
    return _parse_timestamp(expr, regex, "%Y-%m-%d %H:%M:%S.%f")


def split_part(expr: str, delimiter: str = "_", n: int = 2) -> str:
    """Return SQL that extracts token ``n`` (1-based) from a delimited string."""
    return f"string_split({expr}, '{delimiter}')[{n}]"


def joined(list_expr: str, separator: str = " ") -> str:
    """Return SQL that concatenates a list. An empty list yields an empty string; a null list yields null."""
    return f"CASE WHEN {list_expr} IS NOT NULL THEN coalesce(array_to_string({list_expr}, '{separator}'), '') END"


def inputter_history_sql(packed_expr: str) -> str:
    """Return SQL for the audit column that lists the users in a packed inputter list."""
    entries = f"string_split_regex(regexp_replace({packed_expr}, '^s?[0-9]+:', ''), '#(s?[0-9]*:)?')"
    users = f"list_transform({entries}, lambda entry: coalesce({split_part('entry')}, 'null'))"
    return f"left(replace(array_to_string({users}, ' '), 'null ', ''), 4000)"


def dated(
    source: str,
    at_delivery: bool = False,
    control: str = "cob_control",
    key: str = "recid",
) -> str:
    """Return SQL that inner-joins ``source`` to the control table, adding a ``control`` struct and ``banking_date``."""
    as_of_condition = "c.valid_from <= replicat_ts AND replicat_ts < coalesce(c.valid_until, 'infinity')"
    return f"""(
        SELECT s.*, c AS control,
            CASE WHEN c.is_cob_completed AND s.commit_scn > c.commit_scn
                THEN {day("c.today")} ELSE {day("c.last_working_day")} END AS banking_date
        FROM {source} s
        JOIN (
            SELECT *, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from, update_id) AS valid_until
            FROM {control}
        ) c ON c.{key} = s.lookup_key AND {as_of_condition if at_delivery else "c.valid_until IS NULL"}
    )"""


def exploded(
    source: str, vm: Sequence[str] = (), vs: Sequence[str] = (), rows: str | None = None
) -> str:
    """Return SQL for one row per position of each change (or a tombstone), with ``vm``, ``vm_lists`` and ``vs`` maps."""
    vm_filter, vs_filter = (
        f"field IN (SELECT unnest({list(names)}::VARCHAR[]))" for names in (vm, vs)
    )
    return f"""(
        SELECT c.*, coalesce(p.m, 1) AS v_m, coalesce(p.s, 1) AS v_s, p.m IS NULL AS is_tombstone, vm, vm_lists, vs,
            CASE WHEN p.m IS NULL OR is_delete THEN 'D' ELSE 'LIVE' END AS flag_status
        FROM {rows or source} c
        LEFT JOIN (
            SELECT id, m, 1 AS s FROM {source}_cells WHERE {vm_filter}
            UNION SELECT id, m, s FROM {source}_cells WHERE {vs_filter}
        ) p ON p.id = c.id
        LEFT JOIN (
            SELECT id, m, {_map_by_field("value")} AS vm, {_map_by_field("if(value IS NULL, NULL, texts)")} AS vm_lists
            FROM (
                SELECT id, m, field, list_filter(list(text ORDER BY s), lambda t: t <> '') AS texts,
                    CASE WHEN max(s) > 1 THEN string_agg('s' || s || ':' || text, '#' ORDER BY s)
                        ELSE max(text) FILTER (s = 1 AND text <> '') END AS value
                FROM {source}_cells WHERE {vm_filter} GROUP BY id, m, field
            ) GROUP BY id, m
        ) v ON v.id = p.id AND v.m = p.m
        LEFT JOIN (
            SELECT id, m, s, {_map_by_field("nullif(text, '')")} AS vs FROM {source}_cells WHERE {vs_filter} GROUP BY id, m, s
        ) w ON w.id = p.id AND w.m = p.m AND w.s = p.s
    )"""


def newest(
    source: str, key: str, where: str = "true", order: str = NEWEST_FIRST
) -> str:
    """Return SQL that selects the latest row of ``source`` for each key."""
    return f"(FROM {source} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def deduplicate(source: str) -> str:
    """Return SQL that deduplicates changes on ``feed`` and ``pos``."""
    return newest(source, "feed, pos")


def latest_live_records(source: str) -> str:
    """Return SQL that selects each record's latest change, excluding records whose latest change is a delete."""
    return f"(FROM {newest(source, 'recid', 'recid IS NOT NULL')} WHERE NOT is_delete)"


def build_query(sql: str) -> str:
    """Build a single statement by prepending the CTEs that the query depends on."""
    ctes: list[str] = []
    search_text = sql
    for name, definition in reversed(_RELATIONS.items()):
        if re.search(rf"\b{name}\b", search_text):
            ctes.insert(0, f"{name} AS MATERIALIZED ({dedent(definition)})")
            search_text += f"\n{definition}"
    return f"WITH RECURSIVE {', '.join(ctes)}\nSELECT * FROM ({sql})" if ctes else sql


def _parse_timestamp(expr: str, regex: str, fmt: str) -> str:
    return f"if({expr} SIMILAR TO '{regex}' AND {expr} >= '0001', try_strptime({expr}, '{fmt}'), NULL)"


def _map_by_field(value_expr: str) -> str:
    return f"map_from_entries(list((field, {value_expr})))"


def _with_audit_columns(source: str) -> str:
    return f"""
        SELECT *, current_ts AS rep_ts, src_table AS table_name, op_type AS commit_action,
            op_type IS NOT DISTINCT FROM 'D' AS is_delete, {whole("scn", "BIGINT")} AS commit_scn,
            {parse_audit_time("op_ts")} AS commit_ts, {parse_audit_time("current_ts")} AS replicat_ts
        FROM {source}"""


def _select_feed(table: str) -> str:
    return _with_audit_columns(f"(SELECT '{table}' AS feed, pos AS id, * FROM {table})")


def _with_fields(rows: str, cells: str) -> str:
    tagged_text = "CASE WHEN s = 1 THEN m || ':' WHEN is_first THEN m || ':#s' || s || ':' ELSE 's' || s || ':' END || text"
    return f"""
        SELECT * FROM ({rows}) LEFT JOIN (
            SELECT id, {_map_by_field("scalar")} AS sv, {_map_by_field("texts")} AS lists, {_map_by_field("written")} AS packed
            FROM (
                SELECT id, field, max(text) FILTER (m = 1 AND s = 1 AND text <> '') AS scalar,
                    list_filter(list(text ORDER BY m, s), lambda t: t <> '') AS texts,
                    string_agg({tagged_text}, '#' ORDER BY m, s) AS written
                FROM (SELECT *, s = min(s) OVER (PARTITION BY id, field, m) AS is_first FROM {cells})
                WHERE field IS NOT NULL GROUP BY id, field
            ) GROUP BY id
        ) USING (id)"""


def _xml_source(name: str, rows: str, schema: str) -> dict[str, str]:
    """Build CTEs that parse the source's XML subset: elements, attributes and references, but no comments or CDATA."""
    text_regex = "(?:[^<&]|&(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)*"
    attributes_regex = r"""(?:\s+[\w:]+\s*=\s*(?:"[^<"]*"|''[^<'']*''))*\s*"""
    child_regex = rf"<(\w+)({attributes_regex})(?:/>|>({text_regex})</(\w+)\s*>)"
    document_regex = (
        rf"^\s*<(\w+){attributes_regex}(?:/>|>((?:\s*{child_regex})*)\s*</(\w+)>)\s*$"
    )
    unescape_expr = """CASE WHEN part LIKE '&#%' THEN chr(('0' || part[3:-2])::INT)
        ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[part], part) END"""
    unescaped_parts = f"list_transform(regexp_extract_all(c.text, '&[^;]*;|[^&]+'), lambda part: {unescape_expr})"
    position_sql = r"coalesce(TRY_CAST(regexp_extract(c.attributes, '\s{}\s*=\s*.([0-9]+)', 1) AS INT), 1)"
    return {
        f"{name}_documents": f"""
            SELECT id, list_transform(
                regexp_extract_all(regexp_extract(xmlrecord, '{document_regex}', 2), '{child_regex}'),
                lambda element: regexp_extract(element, '{child_regex}', ['tag', 'attributes', 'text', 'closing'])
            ) AS children
            FROM (SELECT DISTINCT id, xmlrecord FROM ({rows}))
            WHERE regexp_matches(xmlrecord, '{document_regex}')
                AND regexp_extract(xmlrecord, '</(\\w+)>\\s*$', 1) IN ('', regexp_extract(xmlrecord, '<(\\w+)', 1))
                AND len(list_filter(children, lambda c: c.closing NOT IN ('', c.tag))) = 0""",
        f"{name}_cells": f"""
            SELECT id, c.tag AS place, field_name AS field, {position_sql.format("m")} AS m, {position_sql.format("s")} AS s,
                {joined(unescaped_parts, "")} AS text
            FROM (SELECT id, unnest(children) AS c FROM {name}_documents)
            LEFT JOIN field_dictionary ON schema_name = '{schema}' AND xml_tag = c.tag""",
        name: _with_fields(rows, f"{name}_cells"),
    }


def _split_hex(source: str, column: str, delimiter: str, index_column: str) -> str:
    """Return SQL that splits space-separated hex on a delimiter byte, producing one row per token."""
    tokens = f"string_split({column}, '{delimiter} ')"
    indices = f"generate_subscripts({tokens}, 1)::INT"
    return f"(SELECT * REPLACE (unnest({tokens}) AS {column}), {indices} AS {index_column} FROM {source})"


def _segments(table: str) -> str:
    spaced_hex = r"regexp_replace(hex(xmlrecord), '(..)', '\1 ', 'g')"
    payloads = f"(SELECT DISTINCT pos AS id, {spaced_hex} AS piece FROM {table} WHERE octet_length(xmlrecord) > 0)"
    return _split_hex(payloads, "piece", "FE", "segment_no")


_PIECE_TEXT = "try(decode(unhex(replace(piece, ' ', ''))))"
_COLLATERAL_PIECES = _split_hex(
    _split_hex(
        f"(FROM {_segments('collateral_changes')} WHERE piece <> '')",
        "piece",
        "FD",
        "m",
    ),
    "piece",
    "FC",
    "s",
)
_CHANGE_COLUMNS = """feed, id, rowkey, lookup_key, recid, pos, xid, commit_action, is_delete, commit_scn, commit_ts,
    replicat_ts"""

_RELATIONS = {
    **_xml_source("accounts", _select_feed("account_changes"), "ACCOUNT"),
    **_xml_source("rates", _select_feed("rate_changes"), "CREDIT_RATE"),
    "collaterals_cells": f"""
        SELECT id, segment_no::VARCHAR AS place, field_name AS field, m, s, coalesce({_PIECE_TEXT}, '') AS text,
            {_PIECE_TEXT} IS NULL AS is_damaged
        FROM {_COLLATERAL_PIECES}
        LEFT JOIN field_dictionary ON schema_name = 'COLLATERAL' AND field_pos = segment_no""",
    "collaterals": _with_fields(
        _select_feed("collateral_changes"), "collaterals_cells"
    ),
    "entries": _select_feed("entry_changes"),
    "segments": f"""
        SELECT e.*, coalesce(segment_no, 0) AS v_m, 1 AS v_s, {_PIECE_TEXT} AS segment_text,
            coalesce(length(piece) // 3, 0)::INT AS n_bytes,
            CASE WHEN segment_no IS NULL OR is_delete THEN 'D' ELSE 'LIVE' END AS flag_status
        FROM entries e LEFT JOIN {_segments("entry_changes")} USING (id)""",
    "all_changes": " UNION ALL ".join(
        f"SELECT {_CHANGE_COLUMNS}, coalesce({length_func}(xmlrecord), 0)::INT AS payload_bytes FROM ({_select_feed(table)})"
        for table, length_func in {
            "account_changes": "strlen",
            "rate_changes": "strlen",
            "collateral_changes": "octet_length",
            "entry_changes": "octet_length",
        }.items()
    ),
    "all_cells": """
        SELECT 'account_changes' AS feed, * FROM accounts_cells
        UNION ALL SELECT 'rate_changes', * FROM rates_cells
        UNION ALL SELECT 'collateral_changes', * EXCLUDE (is_damaged) FROM collaterals_cells""",
    "customer_pieces": r"""
        SELECT id, field, piece_no, regexp_replace(piece, '^s?[0-9]{1,9}:', '') AS text, coalesce(s_tag, 1) AS s,
            (coalesce(last_value(m_tag - steps IGNORE NULLS) OVER written, 1) + steps)::INT AS m
        FROM (
            SELECT *, count(*) FILTER (m_tag IS NULL AND s_tag IS NULL AND piece_no > 1) OVER written AS steps
            FROM (
                SELECT *, TRY_CAST(regexp_extract(piece, '^([0-9]{1,9}):', 1) AS INT) AS m_tag,
                    TRY_CAST(regexp_extract(piece, '^s([0-9]{1,9}):', 1) AS INT) AS s_tag
                FROM (
                    SELECT msg_id AS id, upper(replace(name, '_multivalue', '')) AS field,
                        unnest(string_split(body, '#')) AS piece,
                        generate_subscripts(string_split(body, '#'), 1)::INT AS piece_no
                    FROM (UNPIVOT customer_mapped ON COLUMNS('_multivalue$') INTO NAME name VALUE body)
                )
            )
            WINDOW written AS (PARTITION BY id, field ORDER BY piece_no)
        )
        WINDOW written AS (PARTITION BY id, field ORDER BY piece_no)""",
    "customers_cells": "SELECT id, field, m, s, arg_min(text, piece_no) AS text FROM customer_pieces GROUP BY ALL",
    "customers": f"""
        SELECT c.* REPLACE ({whole("commit_scn", "BIGINT")} AS commit_scn), msg_id AS id, lists,
            {parse_audit_time("op_ts")} AS commit_ts, {parse_audit_time("rep_ts")} AS replicat_ts,
            commit_action IS NOT DISTINCT FROM 'D' AS is_delete
        FROM customer_mapped c LEFT JOIN (
            SELECT id AS msg_id, {_map_by_field("texts")} AS lists
            FROM (
                SELECT id, field, list_filter(list(text ORDER BY piece_no), lambda t: t <> '') AS texts
                FROM customer_pieces GROUP BY id, field
            ) GROUP BY id
        ) USING (msg_id)""",
    "avro_steps": """
        SELECT msg_partition, msg_offset, []::VARCHAR[] AS members, hex(msg_value)[11:] AS rest
        FROM transfer_messages WHERE topic = 'transfer.avro' AND hex(msg_value) LIKE '00________%'
        UNION ALL
        SELECT msg_partition, msg_offset, list_append(members, member), if(is_null, rest[3:], body[2 * size + 1:])
        FROM (
            SELECT *, rest LIKE '00%' AS is_null, regexp_extract(rest, '^02((?:[89A-F].){0,4}[0-7].)', 1) AS digits,
                list_sum(list_transform(
                    regexp_extract_all(digits, '..'), lambda b, i: (('0x' || b)::BIGINT & 127) << (7 * (i - 1))
                ))::BIGINT AS zigzag,
                zigzag // 2 AS size, rest[3 + length(digits):] AS body,
                if(is_null, NULL, try(decode(unhex(body[1:2 * size])))) AS member
            FROM avro_steps WHERE len(members) < 10
        )
        WHERE is_null OR (zigzag % 2 = 0 AND length(body) >= 2 * size AND member IS NOT NULL)""",
    "messages": f"""
        SELECT topic, msg_partition, msg_offset, concat_ws('/', topic, msg_partition, msg_offset) AS id,
            members IS NOT NULL AS is_readable, try(decode(msg_key)) AS rowkey,
            {", ".join(f"members[{i}] AS {name}" for i, name in enumerate(MESSAGE_FIELDS, 1))}
        FROM transfer_messages LEFT JOIN (
            SELECT 'transfer.avro' AS topic, msg_partition, msg_offset, members
            FROM avro_steps WHERE len(members) = 10 AND rest = ''
            UNION ALL
            SELECT topic, msg_partition, msg_offset, try(json_extract_string(decode(msg_value), {list(MESSAGE_FIELDS)}))
            FROM transfer_messages WHERE topic = 'transfer.json' AND try(json_type(decode(msg_value))) = 'OBJECT'
        ) USING (topic, msg_partition, msg_offset)""",
    **_xml_source(
        "transfers",
        _with_audit_columns("(FROM messages WHERE is_readable)"),
        "TRANSFER",
    ),
}
