"""DataFrame -> DataFrame building blocks: cleaning, profiling, aggregates, windows, joins,
ranking, storage layout and catalog tables."""
