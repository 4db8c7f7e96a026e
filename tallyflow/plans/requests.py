"""Jobs over the request log that the broker delivers: sessions, traces, load and redeliveries.

Messages of the request queue read ``VERB /path user status duration``, those of the error queue
``error ... /path user ...``, cut at every space.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.time import interval_end, seconds_of
from tallyflow.operators.asof import latest_before
from tallyflow.operators.dedup import first_per_key
from tallyflow.operators.ordered import total_before
from tallyflow.operators.percentiles import counted_percentiles
from tallyflow.operators.sessions import sessions
from tallyflow.plans.common import REQUEST_QUEUE, REQUEST_VHOST, job_folders, queue_stream_with
from tallyflow.sources.streams import stream_table
from tallyflow.sources.tables import read_deliveries, table_path
from tallyflow.streaming.jobs import JobFolders, kept_rows_job, run_foreach_batch
from tallyflow.streaming.sinks import read_batches, write_batch

ERROR_QUEUE = "error_q"
USER = r"\Au[0-9]+\z"
#: Verb, path, user, status and duration, then nothing or a space and anything.
REQUEST = r"(?s)\A[A-Za-z]+ (/[^ ]*) u[0-9]+ ([0-9]{3}) ([0-9]{1,9})ms(?: .*)?\z"
#: The first of all deliveries of a message: the earliest, then that with the smallest id.
FIRST_DELIVERY = ["ts", "delivery_id"]


def piece(line: str | Column, number: int) -> Column:
    """A message's piece by number from 1, cut at every space; null if there are fewer."""
    return F.get(F.split(line, " ", -1), number - 1)


def first_requests(spark: SparkSession, data_dir: str, folders: JobFolders, trigger: dict | None,
                   **columns: Column) -> DataFrame:
    """The request queue's messages read as a stream, each once, at its first delivery.

    Returns ``delivery_id``, ``ts`` and ``columns`` of the message.  A micro-batch keeps the first
    delivery it knows of; which one is first over all is settled when the table is read.
    """
    def first(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, ["message_id"], FIRST_DELIVERY)

    stream = queue_stream_with(spark, data_dir, ["message_id"]).select(
        "delivery_id", "ts", "message_id", *(c.alias(name) for name, c in columns.items()))
    return first(kept_rows_job(stream, folders, first, trigger)).drop("message_id")


def user_sessions_job(spark, data_dir, work_dir=None, trigger=None, pause: str = "30 minutes") -> DataFrame:
    """Follow each user through sessions that end after ``pause`` without a request.

    A redelivered message is one request.  Messages without a proper user are left out.  Late
    requests count at their time and may join two sessions.
    """
    requests = first_requests(spark, data_dir, job_folders(spark, "user_sessions", work_dir), trigger,
                              user_id=piece("line", 3), path=piece("line", 2))
    return sessions(requests.where(F.col("user_id").rlike(USER)), pause).withColumnRenamed("events", "requests")


def error_request_trace_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Trace each message of the error queue to the latest request of its user to its path."""
    folders = job_folders(spark, "error_request_trace", work_dir)
    is_error = F.col("queue") == ERROR_QUEUE
    messages = (
        stream_table(spark, table_path(data_dir, "amqp_deliveries"), "amqp_deliveries")
        .where((F.col("vhost") == REQUEST_VHOST) & F.col("queue").isin(ERROR_QUEUE, REQUEST_QUEUE))
        .select("delivery_id", "ts", is_error.alias("is_error"),
                F.when(is_error, piece("body", 3)).otherwise(piece("body", 2)).alias("path"),
                F.when(is_error, piece("body", 4)).otherwise(piece("body", 3)).alias("user_id"),
                F.when(~is_error, F.col("body")).alias("request")))
    kept = kept_rows_job(messages, folders, trigger=trigger)
    errors = kept.where("is_error").select("delivery_id", "ts", "path", "user_id")
    requests = kept.where("not is_error").drop("is_error")
    return latest_before(errors, requests, ["path", "user_id"]).select(
        F.col("delivery_id").alias("error_id"), F.col("ts").alias("error_ts"),
        F.col("latest.delivery_id").alias("request_id"), F.col("latest.ts").alias("request_ts"), "latest.request")


DURATION_SCHEMA = T.StructType([
    T.StructField("batch_end", T.TimestampType()),
    T.StructField("path", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("failures", T.LongType()),
])


def request_report_job(spark, data_dir, work_dir=None, trigger=None) -> DataFrame:
    """Load, failures and response times of each path and minute.

    Messages that don't read like a request are written unchanged to the table ``unreadable``
    beside the counts (see :func:`unreadable_messages`).  Durations are counted, not listed, so
    percentiles are exact and add up over micro-batches.
    """
    folders = job_folders(spark, "request_report", work_dir)
    output = folders.of_run(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        readable = F.col("body").rlike(REQUEST)
        write_batch(batch.where(~readable), batch_id, os.path.join(output, "unreadable"))
        part = lambda n: F.regexp_extract("body", REQUEST, n)
        counts = batch.where(readable).groupBy(
            interval_end("ts", "1 minute").alias("batch_end"), part(1).alias("path"),
            part(3).cast("long").alias("duration_ms"),
        ).agg(F.count("*").alias("n"), F.count_if(part(2).startswith("5")).alias("failures"))
        write_batch(counts, batch_id, os.path.join(output, "durations"))
        batch.unpersist()

    stream = stream_table(spark, table_path(data_dir, "amqp_deliveries"), "amqp_deliveries").where(
        (F.col("vhost") == REQUEST_VHOST) & (F.col("queue") == REQUEST_QUEUE))
    run_foreach_batch(stream, handle, folders.checkpoint, trigger)
    counts = (read_batches(spark, os.path.join(output, "durations"), DURATION_SCHEMA)
              .groupBy("batch_end", "path", "duration_ms").agg(F.sum("n").alias("n"), F.sum("failures").alias("failures")))
    return counted_percentiles(
        counts, ["batch_end", "path"], {"median_ms": 50, "p99_ms": 99}, value_col="duration_ms",
        requests=F.sum("n"), failures=F.sum("failures"))


def unreadable_messages(spark: SparkSession, work_dir: str) -> DataFrame:
    """The deliveries that :func:`request_report_job` set aside in ``work_dir``, as they came."""
    output = JobFolders.under(work_dir).of_run(spark)
    return spark.read.parquet(os.path.join(output, "unreadable")).drop("batch_id")


def queue_redelivery_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries per ten seconds, and how long after the first delivery they came.

    Only redelivered messages are joined, to one row per message id; those without an id are
    counted but never matched.
    """
    rows = read_deliveries(spark, data_dir).where(
        (F.col("vhost") == REQUEST_VHOST) & (F.col("queue") == REQUEST_QUEUE)).select(
        "delivery_id", "ts", "message_id", "redelivered", interval_end("ts", "10 seconds").alias("batch_end"))
    first = rows.where("message_id is not null").groupBy("message_id").agg(
        F.min(F.struct(*FIRST_DELIVERY)).alias("first"))
    delay = F.unix_micros("ts") - F.unix_micros("first.ts")
    matched = rows.where("redelivered").join(first, "message_id").where("delivery_id != first.delivery_id").select(
        "batch_end", F.lit(0).alias("deliveries"), F.lit(0).alias("redeliveries"), delay.alias("delay"))
    counted = rows.select("batch_end", F.lit(1), F.col("redelivered").cast("int"), F.lit(None).cast("long"))
    seconds = lambda micros: micros / 1_000_000
    return matched.union(counted).groupBy("batch_end").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("redeliveries").alias("redeliveries"),
        F.count("delay").alias("matched"), seconds(F.avg("delay")).alias("mean_delay_s"),
        seconds(F.max("delay")).alias("max_delay_s"))


def path_outages_job(spark, data_dir, work_dir=None, trigger=None, least_failures: int = 3) -> DataFrame:
    """Outages of each path: ``least_failures`` or more failures in a row, up to the next success.

    Failures with the same number of successes before them are one run, and the success that ends
    it has that number too.  The number is carried over ranges of all requests by path and time,
    so a busy path is spread over tasks.
    """
    requests = first_requests(spark, data_dir, job_folders(spark, "path_outages", work_dir), trigger,
                              path=piece("line", 2), user_id=piece("line", 3), status=piece("line", 4))
    rows = requests.where(F.col("status").rlike(r"\A[0-9]{3}\z")).select(
        "delivery_id", "ts", "path", "user_id", (~F.col("status").startswith("5")).cast("int").alias("success"))
    failed = F.col("success") == 0
    runs = total_before(rows, "success", ["path", "ts", "delivery_id"], "run").groupBy("path", "run").agg(
        F.min(F.when(failed, F.struct("ts", "delivery_id"))).alias("first"),
        F.max(F.when(~failed, F.col("ts"))).alias("recovered_at"),
        F.count_if(failed).alias("failures"), F.count_distinct(F.when(failed, F.col("user_id"))).alias("users"))
    return runs.where(F.col("failures") >= least_failures).select(
        F.col("first.delivery_id").alias("first_id"), F.col("first.ts").alias("started_at"), "path",
        "recovered_at", "failures", "users")


FUNNEL = ("/login", "/search", "/cart", "/checkout")


def checkout_funnel_job(spark, data_dir, work_dir=None, trigger=None, within: str = "60 minutes") -> DataFrame:
    """How many logins of each hour led to a search, then a cart, then a checkout ``within`` a time.

    Each login takes the earliest way through the steps.  Requests are sorted by user and hour;
    those that an earlier hour's logins can still reach are copied there, so a busy user is spread
    over the hours.
    """
    requests = first_requests(spark, data_dir, job_folders(spark, "checkout_funnel", work_dir), trigger,
                              user_id=piece("line", 3), path=piece("line", 2))
    reach = seconds_of(within) * 1_000_000
    login, search, cart, checkout = (F.col("path") == path for path in FUNNEL)
    at, slot = F.unix_micros("ts"), F.floor(F.unix_micros("ts") / reach)
    rows = requests.where(F.col("user_id").isNotNull() & F.col("path").isin(*FUNNEL)).select(
        "user_id", "path", "ts", at.alias("at"), F.explode(F.when(login, F.array(slot)).otherwise(F.array(slot, slot - 1))).alias("slot"))
    later = Window.partitionBy("user_id", "slot").orderBy("at").rangeBetween(1, reach)
    soonest = lambda kind, when: F.min(F.when(kind, when)).over(later)
    rows = rows.withColumns({"to_cart": soonest(cart, F.col("at")), "to_checkout": soonest(checkout, F.col("at"))})
    rows = rows.withColumn("through_cart", soonest(cart, F.col("to_checkout")))
    rows = rows.select("path", "ts", "at", *(soonest(search, F.col(c)).alias(f"step_{n}") for n, c in (
        (2, "at"), (3, "to_cart"), (4, "through_cart"))))
    reached = [F.count("*")] + [F.count_if(F.col(f"step_{n}") <= F.col("at") + reach) for n in (2, 3, 4)]
    hours = rows.where(login).groupBy(interval_end("ts", "1 hour").alias("batch_end")).agg(F.array(*reached).alias("n"))
    return hours.select("batch_end", F.posexplode("n").alias("step", "logins")).withColumn("step", F.col("step") + 1)


def active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every minute, the users with a request in the last ten minutes, hour and day.

    A user's minute counts from its end until the look-back ends or the user's next minute takes
    over, so users are counted by adding up arrivals and departures, and none is counted twice.
    """
    deliveries = read_deliveries(spark, data_dir).where(
        (F.col("vhost") == REQUEST_VHOST) & (F.col("queue") == REQUEST_QUEUE)).select(
        "delivery_id", "ts", "message_id", piece("body", 3).alias("user_id"))
    minutes = (first_per_key(deliveries, ["message_id"], FIRST_DELIVERY).where(F.col("user_id").rlike(USER))
               .select("user_id", F.floor(F.unix_seconds("ts") / 60).alias("minute")).distinct())
    following = F.lead("minute").over(Window.partitionBy("user_id").orderBy("minute"))
    spans = {"active_10m": 10, "active_1h": 60, "active_1d": 1440}
    step = lambda minute, value, name: F.struct(
        minute.alias("minute"), *(F.lit(value if n == name else 0).alias(n) for n in spans))
    changes = F.array(*(s for name, length in spans.items() for s in (
        step(F.col("minute") + 1, 1, name), step(F.least(F.col("minute") + length, F.col("following")) + 1, -1, name))))
    per_minute = (minutes.withColumn("following", following).select(F.explode(changes).alias("c"))
                  .groupBy("c.minute").agg(*(F.sum(f"c.{n}").alias(n) for n in spans)))
    # one row per minute at most, so these windows grow with time and not with the requests
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = per_minute.select(*(F.sum(n).over(so_far).alias(n) for n in spans), F.sequence(
        "minute", F.coalesce(F.lead("minute").over(Window.orderBy("minute")) - 1, F.col("minute"))).alias("minutes"))
    return active.where("active_1d > 0").select(F.explode("minutes").alias("minute"), *spans).select(
        F.timestamp_seconds(F.col("minute") * 60).alias("batch_end"), *spans)
