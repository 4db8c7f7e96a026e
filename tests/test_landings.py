"""Jobs give the same result however their input lands: in shuffled pieces, with a restart after
each piece and a micro-batch that is replayed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import feed_reports, requests, socket
from tallyflow.plans.reference_sql import load
from tallyflow.sources.tables import read_table, table_path
from tallyflow.streaming.jobs import JobFolders
from tallyflow.testing.compare import diff, duckdb_rows

from test_recovery import _drop_last_commit

PIECES = 3
CASES = {
    "user_sessions": (requests.user_sessions_job, "amqp_deliveries"),
    "error_request_trace": (requests.error_request_trace_job, "amqp_deliveries"),
    "path_outages": (requests.path_outages_job, "amqp_deliveries"),
    "request_report": (requests.request_report_job, "amqp_deliveries"),
    "fading_word_scores": (feed_reports.fading_word_scores_job, "line_feed"),
    "sql_reports": (feed_reports.sql_reports_job, "line_feed"),
    "socket_interval_counts": (socket.merge_interval_counts, "line_feed"),
}


def _pieces(spark, source, table, scratch_dir):
    """Rows of a table dealt to files at random, which the caller lands one by one."""
    rows = read_table(spark, source, table).withColumn("piece", F.pmod(F.xxhash64("ts", F.lit("deal")), F.lit(PIECES)))
    folder = os.path.join(scratch_dir, "pieces")
    rows.repartition(1).write.partitionBy("piece").parquet(folder)
    for n in range(PIECES):
        piece = os.path.join(folder, f"piece={n}")
        (name,) = (f for f in os.listdir(piece) if f.endswith(".parquet"))
        yield os.path.join(piece, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffled_landings_and_restarts_change_nothing(spark, odd_dir, scratch_dir, name):
    job, table = CASES[name]
    landed = table_path(scratch_dir, table)
    os.makedirs(landed)
    work_dir = os.path.join(scratch_dir, "job")
    for n, piece in enumerate(_pieces(spark, odd_dir, table, scratch_dir)):
        os.rename(piece, os.path.join(landed, f"{n}.parquet"))
        job(spark, scratch_dir, work_dir=work_dir)
        _drop_last_commit(JobFolders.under(work_dir).checkpoint)
    assert diff(job(spark, scratch_dir, work_dir=work_dir), load(name), odd_dir) is None


def test_merged_counts_are_stored_once_per_interval_and_word(spark, odd_dir, scratch_dir):
    socket.merge_interval_counts(spark, odd_dir, work_dir=scratch_dir)
    stored = spark.read.parquet(JobFolders.under(scratch_dir).of_run(spark))
    assert stored.groupBy("batch_end", "word").count().where("count > 1").isEmpty()


def test_unreadable_requests_are_kept_unchanged(spark, odd_dir, scratch_dir):
    report = requests.request_report_job(spark, odd_dir, work_dir=scratch_dir)
    aside = requests.unreadable_messages(spark, scratch_dir)
    sql = "SELECT delivery_id, body FROM amqp_deliveries WHERE vhost = '/' AND queue = 'request_q'"
    every = dict(duckdb_rows(sql, odd_dir)[1])
    assert aside.count() > 0 and all(every[r.delivery_id] == r.body for r in aside.collect())
    assert report.agg(F.sum("requests")).first()[0] + aside.count() == len(every)


@pytest.mark.parametrize("body, readable", [
    ("GET /cart u17 200 35ms", True), ("get / u1 500 0ms ", True), ("Post /a u1 200 1ms x\ny", True),
    ("GET /cart u17 200 35ms\n", False), ("GET  /cart u17 200 35ms", False), ("GET cart u17 200 35ms", False),
    ("GET /cart u 200 35ms", False), ("GET /cart u17 20 35ms", False), ("GET /cart u17 200 1234567890ms", False),
    (" GET /cart u17 200 35ms", False), ("", False)])
def test_only_well_formed_requests_are_readable(spark, body, readable):
    # made-up log lines
    assert spark.createDataFrame([(body,)], "body string").select(F.col("body").rlike(requests.REQUEST)).first()[0] == readable


def test_statements_run_as_written_on_the_words_of_one_hour(spark, odd_dir, scratch_dir):
    statements = {"longest": "with w as (select distinct word from words) select word, length(word) as total from w "
                             "where length(word) = (select max(length(word)) from words)"}
    got = feed_reports.sql_reports_job(spark, odd_dir, statements=statements)
    words = f"WITH r AS ({load('sql_reports').lstrip()}), w AS (SELECT batch_end, word, length(word) AS total " \
            "FROM r WHERE report = 'counts')"
    expected = f"{words} SELECT 'longest' AS report, * FROM w " \
               "WHERE total = (SELECT max(total) FROM w AS o WHERE o.batch_end = w.batch_end)"
    assert diff(got, expected, odd_dir) is None
