"""Jobs that derive columns from field definitions: list operations, named functions, SQL wrappers and raw SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from daybook.fields import INPUTTER_HISTORY, RECID, Field, Level, SqlColumn, call
from daybook.functions import packed
from daybook.jobs.bank import ACCOUNTS, MONEY_TYPE, RATES, BankTables
from daybook.jobs.site_functions import SITE_FUNCTIONS
from daybook.operators.records import PackedRecord, XmlRecord
from daybook.plans.job import Job

RATE = "decimal(9,4)"


def list_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Explode packed customer lists into one row per non-empty element, with its ordinal and multivalue position."""
    stage_df = BankTables(spark, folder).customer_stage()
    columns = [
        col(column).alias(name)
        for name, column in PackedRecord(stage_df.columns).places.items()
    ]
    unpivoted_df = stage_df.unpivot("msg_id", columns, "field_name", "text")
    exploded_df = unpivoted_df.select(
        "msg_id",
        "field_name",
        posexplode(packed.unpack(col("text"))).alias("index", "cell"),
    )
    cells_df = exploded_df.select("msg_id", "field_name", col("index") + 1, "cell.*")
    return cells_df.toDF(
        "msg_id", "field_name", "piece_no", "v_m", "v_s", "cell_text"
    ).where(col("cell_text") != "")


def list_join_and_pick(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate customer lists with custom separators and select individual entries by index."""
    fields = [
        Field("NAME", join=" ", alias="name_joined"),
        Field("STREET", join="*", alias="street_joined"),
        Field("DOC_NO", join="", alias="doc_no_joined"),
        Field("CALL_TIME", join=",", alias="call_times"),
        Field("STREET", entry=2, alias="second_street"),
        Field("NAME", entry=3, alias="third_name"),
    ]
    return _decode_customer_fields(BankTables(spark, folder), fields)


def inputter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the audit column that lists the users who entered each customer record."""
    return _decode_customer_fields(
        BankTables(spark, folder), [Field(INPUTTER_HISTORY)], carry=["msg_id", "recid"]
    )


def apply_to_nth(spark: SparkSession, folder: str) -> DataFrame:
    """Apply transforms to individual list entries, using default or explicit arguments."""
    fields = [
        Field(
            "DOC_DATE", entry=1, transform=call("parse_date"), alias="first_doc_date"
        ),
        Field(
            "DATE_TIME",
            entry=2,
            transform=call("parse_timestamp"),
            alias="previous_change",
        ),
        Field("NAME", entry=2, transform=call("substring"), alias="second_name"),
        Field("INPUTTER", entry=1, transform=call("token_field"), alias="last_user"),
        Field(
            "INPUTTER",
            entry=1,
            transform=call("token_field", "_", 1),
            alias="last_terminal",
        ),
        Field(
            "STREET", entry=1, transform=call("substring", 1, 10), alias="street_start"
        ),
    ]
    return _decode_customer_fields(BankTables(spark, folder), fields)


def apply_function(spark: SparkSession, folder: str) -> DataFrame:
    """Derive account columns using the function names, arguments and aliases in the field definitions."""
    fields = [
        Field("CURRENCY", transform=call("upper"), alias="ccy"),
        Field("ACCOUNT_TITLE", transform=call("trim"), alias="title_trimmed"),
        Field("ACCOUNT_TITLE", transform=call("length"), alias="title_length"),
        Field(
            "ACCOUNT_TITLE", transform=call("substring", 5, 10), alias="title_middle"
        ),
        Field(
            "AUTHORISER", transform=call("replace", "_", "-"), alias="authoriser_dashed"
        ),
        Field(
            "LOCALREF_CHANNEL",
            transform=call("token_field", "_", 3),
            alias="channel_detail",
        ),
    ]
    return _decode_account_fields(BankTables(spark, folder), fields)


def wrap_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Wrap account columns in SQL expressions, applied after the transform and before the type cast."""
    fields = [
        Field(
            "WORKING_BALANCE",
            MONEY_TYPE,
            wrap="replace($, ',', '')",
            alias="balance_plain",
        ),
        Field(
            "WORKING_BALANCE",
            MONEY_TYPE,
            wrap="coalesce($, '0')",
            alias="balance_or_zero",
        ),
        Field(
            "LOCALREF_CHANNEL",
            transform=call("token_field"),
            wrap="coalesce($, 'UNKNOWN')",
        ),
        Field(
            "OPENING_DATE",
            "int",
            transform=call("parse_date"),
            wrap="year($)",
            alias="opening_year",
        ),
        Field("ACCOUNT_TITLE", join=" / ", wrap="left($, 50)", alias="title_start"),
    ]
    return _decode_account_fields(BankTables(spark, folder), fields)


def user_function(spark: SparkSession, folder: str) -> DataFrame:
    """Derive account columns using the bank's custom functions for Luhn validation and masking."""
    fields = [
        Field(RECID, transform=call("passes_luhn"), alias="check_ok"),
        Field(
            "ALT_ACCT_ID",
            entry=1,
            transform=call("mask_all_but", 4),
            alias="masked_alt_id",
        ),
        Field("ACCOUNT_TITLE", transform=call("mask_all_but", 2), alias="masked_title"),
    ]
    return _decode_account_fields(BankTables(spark, folder), fields)


def recid_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Split each rate record's composite ID into typed columns without reading the payload."""
    fields = [
        Field(RECID, transform=call("token_field", "-", 1), alias="account_no"),
        Field(
            RECID, "date", transform=call("token_field", "-", 2), alias="effective_date"
        ),
        Field(RECID, "int", transform=call("token_field", "-", 3), alias="revision"),
        Field(RECID, transform=call("substring", 1, 8), alias="account_range"),
    ]
    return Job(XmlRecord(()), fields, carry=["pos", "recid"]).values(
        BankTables(spark, folder).feed(RATES)
    )


def raw_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Derive columns from raw SQL expressions that reference the envelope, decoded record and control row."""
    bank = BankTables(spark, folder)
    columns = [
        SqlColumn("record_ref", "concat(data.table_name, '/', data.recid)"),
        SqlColumn(
            "scn_after_close", "try_subtract(data.commit_scn, control.commit_scn)"
        ),
        SqlColumn(
            "close_state",
            "CASE control.is_cob_completed WHEN true THEN 'DONE' WHEN false THEN 'RUNNING' ELSE 'UNKNOWN' END",
        ),
        SqlColumn(
            "age_days",
            r"""datediff(
                control.today_date,
                try_to_date(regexp_substr(data.xmlrecord['OPENING_DATE'], r'\A(?!0000)\d{8}\z'), 'yyyyMMdd')
            )""",
        ),
        SqlColumn(
            "self_approved",
            "get(split(data.xmlrecord['INPUTTER'], '_'), 1) = get(split(data.xmlrecord['AUTHORISER'], '_'), 1)",
        ),
    ]
    job = Job(bank.record(ACCOUNTS), columns, carry=["pos"])
    return job.rows(bank.to_decode(ACCOUNTS), bank.control()).select(
        "pos", *job.columns
    )


def transform_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """Apply entry selection, transforms, SQL wrappers and type casts to the cells of exploded rate rows."""
    bank = BankTables(spark, folder)
    fields = [
        Field("CR_BASIC_RATE", RATE, level=Level.VM, entry=1, alias="first_rate"),
        Field("CR_BASIC_RATE", RATE, level=Level.VM, entry=2, alias="second_rate"),
        Field(
            "CR_MARGIN_OPER",
            level=Level.VM,
            transform=call("substring", 1, 3),
            alias="margin_oper",
        ),
        Field(
            "CR_MARGIN_RATE",
            RATE,
            level=Level.VM,
            wrap="coalesce($, '0')",
            alias="margin_rate",
        ),
        Field(
            "FEE_CODE", level=Level.VS, transform=call("token_field"), alias="fee_kind"
        ),
    ]
    job = Job(bank.record(RATES), fields, carry=["pos"])
    return job.rows(bank.to_decode(RATES)).select(
        "pos", "recid", "v_m", "v_s", *job.columns
    )


def _decode_account_fields(bank: BankTables, fields: Sequence[Field]) -> DataFrame:
    job = Job(
        bank.record(ACCOUNTS), fields, carry=["pos", "recid"], functions=SITE_FUNCTIONS
    )
    return job.values(bank.to_decode(ACCOUNTS))


def _decode_customer_fields(
    bank: BankTables, fields: Sequence[Field], carry: Sequence[str] = ("msg_id",)
) -> DataFrame:
    stage_df = bank.customer_stage()
    return Job(PackedRecord(stage_df.columns), fields, carry=carry).values(stage_df)
