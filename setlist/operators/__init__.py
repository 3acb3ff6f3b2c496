"""DataFrame operators: flattening, cleaning, joins, keys, checks and request bookkeeping."""
