"""DataFrame -> DataFrame operators: cleaning, joins, aggregates and CDC."""
