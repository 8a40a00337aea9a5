"""Relational operators: filters, projections, cleaning, joins, aggregates, windows."""
