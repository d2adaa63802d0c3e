"""Reusable table operators: projections, filters, aggregates, joins,
ordering, record versions and one-pass sketches."""
