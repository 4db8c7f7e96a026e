"""Named queries over a folder of landed tables.

Each function takes ``(spark, data_dir)`` (plus optional job folders and a
trigger for streaming jobs) and returns a DataFrame.  ``data_dir`` holds one
Parquet table per input: ``line_feed``, ``flume_events``, ``amqp_deliveries``,
``static_files`` and ``word_state``.
"""
