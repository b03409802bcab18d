"""DataFrame-in, DataFrame-out operators: extraction, loading, joins, audits,
merges and the sequence and graph building blocks the plans share."""
