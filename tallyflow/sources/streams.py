"""Streaming readers over landed Parquet files.

A landed folder is read with ``readStream`` and a declared schema; each trigger
picks up the files that arrived since the last one, and the checkpoint of the
consuming query records which files were read, so a restart neither re-reads
nor skips a file.  A limit on bytes or files bounds the work of one micro-batch, so
that a long backlog is worked off in steps and a failure repeats one step only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import path_is_dir
from tallyflow.sources.tables import SCHEMAS

#: Landed bytes that one micro-batch takes, unless a number of files is given.
MAX_BATCH_BYTES = 4 << 30


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a landed table as a stream of files, with the table's declared schema.

    ``path`` is either a folder of Parquet files or a single Parquet file; a
    single file is streamed from its folder through ``pathGlobFilter`` because
    the file source only lists folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if not path_is_dir(spark, path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
    return reader.parquet(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live text lines from a TCP peer as a stream of ``(ts, line)``.

    This is Spark's built-in socket source with its arrival timestamp.  It
    runs in the driver and cannot replay after a failure, so production jobs
    should read what receivers land (see :func:`stream_table`); it suits
    demonstrations and interactive use.
    """
    return (spark.readStream.format("socket")
            .option("host", host).option("port", int(port))
            .option("includeTimestamp", True).load()
            .selectExpr("timestamp AS ts", "value AS line"))
