"""Named queries against their DuckDB reference SQL, on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from tallyflow.plans import combined, envelopes, feed_reports, queue, requests, socket, static
from tallyflow.plans.reference_sql import load
from tallyflow.testing.compare import diff

# (query function, reference SQL file)
CASES = {
    "text_scan": (static.text_scan, "text_scan"),
    "static_counts": (static.static_counts, "static_counts"),
    "queue_messages": (queue.queue_messages, "queue_messages"),
    "queue_counts_by_queue": (queue.queue_counts_by_queue, "queue_counts_by_queue"),
    "queue_dedup_word_counts": (queue.queue_dedup_word_counts, "queue_dedup_word_counts"),
    "tokenize": (socket.tokenize_feed, "tokenize"),
    "batch_preview": (socket.batch_preview, "batch_preview"),
    "vocabulary_per_interval": (socket.vocabulary_per_interval, "vocabulary_per_interval"),
    "sender_batch_counts": (socket.sender_batch_counts, "sender_batch_counts"),
    "top_words_per_window": (socket.top_words_per_window, "top_words_per_window"),
    "new_words_per_interval": (socket.new_words_per_interval, "new_words_per_interval"),
    "running_counts_snapshot": (socket.running_counts_snapshot, "running_counts_snapshot"),
    "running_top_words": (socket.running_top_words, "running_top_words"),
    "socket_dedup_word_counts": (socket.socket_dedup_word_counts, "socket_dedup_word_counts"),
    "distinct_line_counts": (socket.distinct_line_counts, "socket_dedup_word_counts"),
    "first_delivery_counts": (queue.first_delivery_counts, "queue_dedup_word_counts"),
    "keyed_state_update": (socket.keyed_state_update, "socket_running_counts_10s"),
    "sliding_joined_counts": (socket.sliding_joined_counts, "sliding_joined_counts"),
    "socket_joined_word_counts_job": (socket.socket_joined_word_counts_job, "socket_joined_counts"),
    "resume_running_counts_from_state": (socket.resume_running_counts_from_state,
                                         "resume_running_counts_from_state"),
    "queue_recoverable_running_counts_job": (queue.queue_recoverable_running_counts_job,
                                             "queue_running_counts"),
    "stream_lines": (socket.stream_lines, "stream_lines"),
    "word_pairs": (static.word_pairs, "word_pairs"),
    "stream_static_join": (socket.stream_static_join, "stream_static_join"),
    "assign_batches": (socket.assign_batches, "assign_batches"),
    "merge_interval_counts": (socket.merge_interval_counts, "socket_interval_counts"),
    "socket_sql_word_counts_job": (socket.socket_sql_word_counts_job, "socket_interval_counts"),
    "user_sessions_job": (requests.user_sessions_job, "user_sessions"),
    "error_request_trace_job": (requests.error_request_trace_job, "error_request_trace"),
    "request_report_job": (requests.request_report_job, "request_report"),
    "queue_redelivery_per_interval": (requests.queue_redelivery_per_interval, "queue_redelivery_per_interval"),
    "watermark_loss_report": (envelopes.watermark_loss_report, "watermark_loss"),
    "fading_word_scores_job": (feed_reports.fading_word_scores_job, "fading_word_scores"),
    "sql_reports_job": (feed_reports.sql_reports_job, "sql_reports"),
    "checkout_funnel_job": (requests.checkout_funnel_job, "checkout_funnel"),
    "active_users_report": (requests.active_users_report, "active_users"),
    "surge_alerts_job": (combined.surge_alerts_job, "surge_alerts"),
    "path_outages_job": (requests.path_outages_job, "path_outages"),
    "known_phrase_alerts_job": (feed_reports.known_phrase_alerts_job, "known_phrase_alerts"),
    "phrase_counts": (feed_reports.phrase_counts, "phrase_counts"),
    "sender_skew_report": (feed_reports.sender_skew_report, "sender_skew"),
    "late_line_report": (feed_reports.late_line_report, "late_lines"),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_log_is_complete_and_in_order(spark, folder, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    log = os.path.join(scratch_dir, "log")
    rows = sorted(tuple(r) for r in combined.replay_log_job(spark, data_dir, log).collect())
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    order = [(r[3], r[1], r[2]) for r in rows]
    assert order == sorted(order)
    texts = "SELECT line AS text FROM line_feed UNION ALL SELECT body FROM amqp_deliveries"
    got = spark.read.parquet(log).where("source != 'envelope'").select("text")
    assert diff(got, texts, data_dir) is None
    lines = sorted((r.event_seq, r.line) for r in envelopes.decode_bodies(spark, data_dir).collect())
    assert sorted((r[2], r[5]) for r in rows if r[1] == "envelope") == lines
    assert [tuple(r) for r in combined.read_log(spark, log, 5, 9).collect()] == rows[4:9]
