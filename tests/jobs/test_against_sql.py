"""Compare every job expressible in SQL with its reference query, on both realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.jobs import (
    connectors,
    connectors_sql,
    history,
    history_sql,
    quality,
    quality_sql,
    sinks,
    sinks_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
    transforms,
    transforms_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    sinks.xml_single_job: sinks_sql.ACCOUNT_SINK_ROWS,
    sinks.xml_multivalue_job: sinks_sql.RATE_FEE_SINK_ROWS,
    sinks.credit_interest_job: sinks_sql.CREDIT_INTEREST_SINK_ROWS,
    sinks.blob_single_job: sinks_sql.COLLATERAL_SINK_ROWS,
    sinks.blob_multivalue_job: sinks_sql.COLLATERAL_REVIEW_SINK_ROWS,
    sinks.blob_split_job: sinks_sql.ENTRY_SINK_ROWS,
    sinks.mapped_sink_job: sinks_sql.CUSTOMER_SINK_ROWS,
    sinks.requested_jobs_run: sinks_sql.REQUEST_COLUMNS,
    warehouse.account_warehouse_load: warehouse_sql.ACCOUNT_TABLE,
    warehouse.rate_warehouse_load: warehouse_sql.RATE_TABLE,
    warehouse.collateral_warehouse_load: warehouse_sql.PLEDGE_TABLE,
    warehouse.pledges_as_of_date: warehouse_sql.ACTIVE_PLEDGES,
    warehouse.entry_warehouse_load: warehouse_sql.ENTRY_TABLE,
    warehouse.warehouse_merge_stored: warehouse_sql.MERGED_ACCOUNT_TABLE,
    warehouse.warehouse_reload_date: warehouse_sql.RELOADED_ACCOUNT_TABLE,
    warehouse.warehouse_add_fields: warehouse_sql.WIDENED_ACCOUNT_TABLE,
    warehouse.warehouse_feed_audit: warehouse_sql.ACCOUNT_TABLE_RECONCILIATION,
    warehouse.warehouse_backfill: warehouse_sql.BACKFILL_TOTALS,
    warehouse.warehouse_database_load: warehouse_sql.COLLATERAL_TABLE,
    warehouse.warehouse_rejects: warehouse_sql.REJECTED_CHANGES,
    warehouse.warehouse_duplicate_keys: warehouse_sql.DUPLICATE_RATE_KEYS,
    streams.stream_xml_single: streams_sql.STREAMED_ACCOUNTS,
    streams.stream_staged_multivalue: streams_sql.STREAMED_RATE_FEES,
    streams.stream_blob_record: streams_sql.STREAMED_COLLATERAL,
    streams.stream_blob_split: streams_sql.STREAMED_SEGMENTS,
    streams.stream_warehouse_upsert: streams_sql.UPSERTED_ACCOUNTS,
    streams.stream_multivalue_upsert: streams_sql.UPSERTED_RATE_TIERS,
    streams.stream_live_positions: streams_sql.LIVE_POSITIONS,
    streams.stream_removed_positions: streams_sql.RATE_TABLE_WITH_REMOVALS,
    streams.stream_requested_jobs: streams_sql.REQUEST_STAGES,
    streams.stream_control_refresh: streams_sql.DATES_BY_CONTROL_PHASE,
    streams.stream_redeploy_fields: streams_sql.ROWS_BY_DEPLOYMENT,
    streams.stream_topic_warehouse: streams_sql.UPSERTED_TRANSFERS,
    streams.stream_avro_topic: connectors_sql.PUBLISHED_AVRO_MESSAGES,
    streams.stream_drop_redeliveries: streams_sql.DISTINCT_ACCOUNT_CHANGES,
    streams.stream_lag_windows: streams_sql.HOURLY_LAG,
    connectors.source_landed_files: connectors_sql.LANDED_DIGESTS,
    connectors.source_topic_json: connectors_sql.JSON_CHANGES,
    connectors.source_topic_avro: connectors_sql.AVRO_CHANGES,
    connectors.avro_topic_job: connectors_sql.PUBLISHED_AVRO_MESSAGES,
    connectors.blob_topic_job: connectors_sql.PUBLISHED_REVIEW_MESSAGES,
    stages.current_control: stages_sql.CURRENT_CONTROL_ROWS,
    stages.control_asof_dates: stages_sql.DATES_AT_DELIVERY,
    stages.mapped_stage_xml: stages_sql.MAPPED_ACCOUNT_FIELDS,
    stages.mapped_stage_blob: stages_sql.MAPPED_COLLATERAL_FIELDS,
    stages.multivalue_stage: stages_sql.MULTIVALUE_STAGE_ROWS,
    stages.split_blob_nonempty: stages_sql.NON_EMPTY_SEGMENTS,
    stages.explode_subvalues_only: stages_sql.FEE_ROWS,
    stages.explode_packed_lists: stages_sql.DOCUMENT_ROWS,
    stages.carry_single_values: stages_sql.ALTERNATIVE_ID_ROWS,
    stages.tombstone_removed: stages_sql.PRESENT_AND_REMOVED_POSITIONS,
    transforms.list_unpack: transforms_sql.LIST_CELLS,
    transforms.list_join_and_pick: transforms_sql.JOINED_AND_PICKED_LISTS,
    transforms.inputter_history: transforms_sql.INPUTTER_HISTORIES,
    transforms.apply_to_nth: transforms_sql.TRANSFORMED_ENTRIES,
    transforms.apply_function: transforms_sql.FUNCTION_COLUMNS,
    transforms.wrap_expression: transforms_sql.WRAPPED_COLUMNS,
    transforms.user_function: transforms_sql.CHECKED_AND_MASKED_COLUMNS,
    transforms.recid_columns: transforms_sql.RECORD_ID_PARTS,
    transforms.raw_expression: transforms_sql.FREE_FORM_COLUMNS,
    transforms.transform_exploded: transforms_sql.TRANSFORMED_CELLS,
    quality.decode_quarantine: quality_sql.INVALID_PAYLOADS,
    quality.conversion_failures: quality_sql.CONVERSION_FAILURES,
    quality.field_profile: quality_sql.FIELD_PROFILES,
    quality.dictionary_drift: quality_sql.DICTIONARY_DRIFT,
    quality.separator_collisions: quality_sql.SEPARATOR_COLLISIONS,
    quality.unmatched_lookup_keys: quality_sql.UNMATCHED_KEYS,
    quality.load_reconciliation: quality_sql.LOAD_RECONCILIATION,
    quality.stale_live_positions: quality_sql.STALE_POSITIONS,
    quality.misdated_changes: quality_sql.MISDATED_CHANGES,
    quality.out_of_order_changes: quality_sql.OUT_OF_ORDER_CHANGES,
    quality.version_gaps: quality_sql.VERSION_GAPS,
    quality.transaction_summary: quality_sql.TRANSACTIONS,
    quality.close_window_activity: quality_sql.CLOSE_WINDOW_ACTIVITY,
    history.account_current_state: history_sql.ACCOUNT_SNAPSHOT,
    history.account_history_intervals: history_sql.ACCOUNT_INTERVALS,
    history.field_change_audit: history_sql.EDITED_CELLS,
    history.entry_list_deltas: history_sql.ENTRY_DELTAS,
    history.daily_balance_totals: history_sql.DAILY_BALANCES,
    history.applicable_rate_tier: history_sql.APPLICABLE_TIERS,
    history.collateral_cover: history_sql.COLLATERAL_COVERAGE,
    history.master_account_roots: history_sql.MASTER_ROOTS,
    history.collateral_groups: history_sql.COLLATERAL_GROUPS,
}
# Jobs with columns that the reference SQL cannot reproduce. Other tests cover those columns.
PARTIAL_STATEMENTS = {
    connectors.sink_topic_json: (connectors_sql.PUBLISHED_JSON_MEMBERS, "msg_value"),
    stages.rekey_changes: (stages_sql.SEQUENCE_WITHIN_KEYS, "partition_no"),
    streams.stream_rekeyed_sink: (
        streams_sql.LOGGED_ACCOUNTS,
        "batch_no",
        "partition_no",
        "sink_offset",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected job, keyed by (job, tables). The results are small, so jobs run concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data_dir):
        return job(spark.newSession(), data_dir).toArrow()

    # Initialize the foreachBatch callback server up front; PySpark's lazy initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with pytest.MonkeyPatch.context() as patch:
        # Lower the skew threshold so that even these small tables have hot keys.
        patch.setattr("daybook.operators.skew.MIN_PIECE_ROWS", 10)
        pool = ThreadPoolExecutor(4)
        yield {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize(
    "job", [*STATEMENTS, *PARTIAL_STATEMENTS], ids=lambda job: job.__name__
)
def test_job_matches_reference_sql(request, results, job, tables):
    sql, *excluded_columns = PARTIAL_STATEMENTS.get(job) or [STATEMENTS[job]]
    expected = run_sql(request.getfixturevalue(tables), sql)
    assert expected.num_rows > 0
    assert_same_rows(
        results[job, tables].result().drop_columns(excluded_columns), expected
    )
