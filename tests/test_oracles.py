"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from eventide.oracles import oracle_queries
from eventide.plans import churn, counts, logs, streams, wordcount

JOBS = {
    "decode_text_lines": wordcount.decode_text_lines,
    "line_tokens": wordcount.line_tokens_table,
    "token_totals": wordcount.token_totals,
    "window_word_counts": wordcount.window_word_counts,
    "windowed_word_count": wordcount.windowed_word_count,
    "text_to_alerts": wordcount.text_to_alerts,
    "publish_window_counts": wordcount.publish_window_counts,
    "late_line_records": wordcount.late_line_records,
    "window_top_words": wordcount.window_top_words,
    "window_text_stats": wordcount.window_text_stats,
    "heavy_hitter_words": wordcount.heavy_hitter_words,
    "word_first_last_seen": wordcount.word_first_last_seen,
    "gateway_profile": wordcount.gateway_profile,
    "word_count_run_metrics": wordcount.word_count_run_metrics,
    "word_alert_episodes": wordcount.word_alert_episodes,
    "late_count_corrections": wordcount.late_count_corrections,
    "word_spike_alerts": wordcount.word_spike_alerts,
    "word_count_scheduled_runs": streams.word_count_scheduled_runs,
    "slot_outages_stream": streams.slot_outages_stream,
    "tester_flow": churn.tester_flow,
    "slot_load_hourly": churn.slot_load_hourly,
    "board_double_placements": churn.board_double_placements,
    "board_locations_stream": streams.board_locations_stream,
    "ingest_slot_readings": churn.ingest_slot_readings,
    "slot_payload_quarantine": churn.slot_payload_quarantine,
    "slot_reading_audit": churn.slot_reading_audit,
    "republish_slot_readings": churn.republish_slot_readings,
    "slot_transitions": churn.slot_transitions,
    "board_churn": churn.board_churn,
    "board_event_json": churn.board_event_json_job,
    "slot_state": churn.slot_state,
    "slot_state_stream": streams.slot_state_stream,
    "slot_state_at_time": churn.slot_state_at_time,
    "board_dwell_times": churn.board_dwell_times,
    "slot_occupancy": churn.slot_occupancy,
    "board_move_alerts": churn.board_move_alerts,
    "board_slot_history": churn.board_slot_history,
    "busiest_slots": churn.busiest_slots,
    "tester_utilization": churn.tester_utilization,
    "tester_conflicts": churn.tester_conflicts,
    "direct_swaps": churn.direct_swaps,
    "slot_reading_changes": churn.slot_reading_changes,
    "slot_churn_hourly": churn.slot_churn_hourly,
    "snapshot_slot_readings": churn.snapshot_slot_readings,
    "slot_state_merge": churn.slot_state_merge,
    "board_event_log_readback": churn.board_event_log_readback,
    "log_end_offsets": logs.log_end_offsets,
    "log_snapshot": logs.log_snapshot,
    "snapshot_completeness": logs.snapshot_completeness,
    "topic_snapshot": logs.topic_snapshot,
    "dedupe_log_records": logs.dedupe_log_records,
    "log_partition_profile": logs.log_partition_profile,
    "out_of_order_records": logs.out_of_order_records,
    "producer_retry_records": logs.producer_retry_records,
    "hot_keys_report": logs.hot_keys_report,
    "compacted_view": logs.compacted_view,
    "ingest_counts": counts.ingest_counts,
    "count_value_quarantine": counts.count_value_quarantine,
    "word_count_alerts": counts.word_count_alerts,
    "alert_counts_per_word": counts.alert_counts_per_word,
    "count_log_reconcile": counts.count_log_reconcile,
    "count_log_drift": counts.count_log_drift,
}


def test_every_reference_sql_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    con = duckdb_connection(data_dir)
    got = spark_rows(JOBS[name](spark, data_dir))
    expected = duckdb_rows(con, oracle_queries()[name])
    assert not diff(got, expected), diff(got, expected)
