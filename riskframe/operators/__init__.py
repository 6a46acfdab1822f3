"""DataFrame -> DataFrame building blocks: cleaning, aggregates, joins, windows, set
operations, profiling, encoding and ranking metrics."""
