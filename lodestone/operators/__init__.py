"""DataFrame-to-DataFrame operators: cleaning, joins, aggregates, statistics, models."""
