"""tallyflow: word counting over text streams and tables on Spark.

The library reads landed line feeds, event envelopes and broker message logs,
splits their text into words and counts them per time interval, over sliding
windows and as running totals; it joins those counts to static text, runs SQL
on each micro-batch, keeps user-defined keyed state and resumes jobs from a
checkpoint.  Every operator is a plain function from DataFrame to DataFrame
built on the DataFrame, SQL and Structured Streaming APIs, so Catalyst plans
the work and the same code runs on one laptop core or a large cluster.

Packages:
    functions  column expressions (tokenizing, decoding, interval arithmetic)
    sources    declared schemas and readers for tables and streams
    operators  counting, ranking, running totals, de-duplication, sketches, state
    streaming  sinks and end-to-end Structured Streaming jobs
    plans      named queries over a folder of tables, one function each
"""

__version__ = "0.1.0"
