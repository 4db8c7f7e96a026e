"""DataFrame -> DataFrame operators: tokens, counts, ranks, running totals,
de-duplication, sketches and keyed state.  They accept batch DataFrames and,
where Structured Streaming allows the operation, streaming ones."""
