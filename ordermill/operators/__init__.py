"""DataFrame operators: header renames, row filters, joins, aggregates, quality checks."""
